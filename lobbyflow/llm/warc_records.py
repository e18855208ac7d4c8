"""Encode and decode WARC 1.1 records (ISO 28500). Each record is a separate gzip member to allow random access."""

from __future__ import annotations

import string
import uuid
import zlib
from typing import NamedTuple
from urllib.parse import quote

_VERSION = "WARC/1.1"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_COMPRESSION_LEVEL = 3


class CorruptRecord(ValueError):
    """Raised when the bytes at an indexed offset do not match the record that was written there."""


class Capture(NamedTuple):
    page_id: int | None
    url: str | None

    @property
    def target(self) -> str:
        """The URL percent-encoded for use in a header, or ``about:blank`` if it is missing."""
        return quote(self.url or "about:blank", safe=string.punctuation)

    def record_id(self, digest: str, date: str) -> str:
        """Return a deterministic record id, so that a revisit can reference a record written by another task."""
        return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{self.page_id} {self.target} {digest} {date}')}>"


class Record(NamedTuple):
    page_id: int | None
    record_type: str
    refers_to: int | None
    payload_digest: str
    payload: bytes


def encode(
    page: Capture,
    original: Capture | None,
    payload: bytes,
    payload_size: int,
    digest: str,
    date: str,
) -> bytes:
    """Encode a response record with ``payload``, or a revisit with only HTTP headers if ``original`` is given."""
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {payload_size}"
    block = http_headers.encode() + _BLANK_LINE + (b"" if original else payload)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": page.record_id(digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": page.target,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": page.page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": original.record_id(digest, date),
            "WARC-Refers-To-Target-URI": original.target,
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original.page_id,
        }
    header = "\r\n".join(
        [
            _VERSION,
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return zlib.compress(
        b"".join([header.encode(), _BLANK_LINE, block, _BLANK_LINE]),
        _COMPRESSION_LEVEL,
        _GZIP_WBITS,
    )


def decode(member: bytes) -> Record:
    try:
        header, _, body = zlib.decompress(member, _GZIP_WBITS).partition(_BLANK_LINE)
    except zlib.error as error:
        raise CorruptRecord(f"not an intact gzip member: {error}") from error
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.partition(": ")[::2] for line in lines)
    if version != _VERSION or fields.get("Content-Length") != str(
        len(body) - len(_BLANK_LINE)
    ):
        raise CorruptRecord("not a whole WARC record")
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    return Record(
        page_id,
        fields["WARC-Type"],
        refers_to,
        digest,
        body[: -len(_BLANK_LINE)].partition(_BLANK_LINE)[2],
    )
