"""Write and read indexed WARC archives.

The writer produces ``.warc.gz`` files and a Parquet index with the file, offset, length, URL and digest
of every record. The reader filters the index and fetches only the matching byte ranges, sorting them
and coalescing nearby ones. Archives are never scanned, and large files are read by multiple tasks.

    index = write_archives(pages, "hdfs:///crawl/2024-05")
    read_pages(spark, "hdfs:///crawl/2024-05", where=F.col("url").contains(".example.org/"))
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct
from pyspark.sql.pandas.types import from_arrow_schema

from lobbyflow import settings
from lobbyflow.llm.arrays import chunk_slices
from lobbyflow.llm.warc_records import Capture, CorruptRecord, decode, encode
from lobbyflow.operators.lookup import lookup
from lobbyflow.storage import HadoopPath

MIN_REVISIT_BYTES = 100
MAX_FILE_BYTES = 1 << 30

# Limits for coalescing byte ranges into one read: the maximum gap between ranges and the maximum total span.
_MAX_GAP_BYTES, _MAX_READ_BYTES = 1 << 16, 1 << 23
_BYTES_PER_READER = 1 << 24
_PAYLOAD_BYTES_PER_CHUNK = 1 << 24
_MAX_RECORDS_PER_FILE = 100_000

_INDEX_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "shares_payload": pa.bool_(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "file": pa.string(),
    }
)
_PAGES_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


class ByteRange(NamedTuple):
    file: str
    offset: int
    length: int

    @property
    def end(self) -> int:
        return self.offset + self.length


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    max_file_bytes: int = MAX_FILE_BYTES,
) -> DataFrame:
    """Write one record per row (``page_id``, ``url``, ``html``) into a new ``folder``, and return the index.

    The payload is the UTF-8 encoded HTML, or empty if that is null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: only the lowest page id stores the payload, and the other rows,
    including those with a null id, become revisit records. Rows tied for the lowest id are all responses.
    The index stores the URL as given; the header stores it percent-encoded, or ``about:blank`` if missing.
    Extra columns are ignored, and empty input produces an empty index and no archives.

    Each task writes its own input partition, so pages are shuffled only if the table of duplicate
    digests is too large to broadcast. Completed files are renamed to include a content hash, so task
    retries cannot corrupt files referenced by the index. Executors access ``folder`` through
    PyArrow, which supports shared mounts, HDFS, S3 and GCS.
    """
    spark = pages.sparkSession
    root = HadoopPath.of(spark, folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payloads = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "make_valid_utf8(url) AS url",
        "binary(coalesce(html, '')) AS payload",
    ).selectExpr(
        "*", "sha2(payload, 256) AS payload_digest", "length(payload) AS payload_bytes"
    )
    duplicate_digests = (
        payloads.where(col("payload_bytes") >= min_revisit_bytes)
        .groupBy("payload_digest")
        .agg(
            expr(
                "min(struct(page_id, url)) FILTER (WHERE page_id IS NOT NULL) AS first"
            ),
            expr("count(*) AS n"),
        )
        .where("n > 1 AND first IS NOT NULL")
        .drop("n")
    )
    records = (
        lookup(payloads, duplicate_digests, ["payload_digest"], "left")
        .selectExpr(
            "*",
            "first IS NOT NULL AS shares_payload",
            "if(first.page_id = page_id, NULL, first) AS original",
        )
        .withColumn("payload", expr("if(original IS NULL, payload, X'')"))
        .drop("first")
    )
    write = partial(
        _write_partition,
        folder=str(root / "archives"),
        date=date,
        max_file_bytes=max_file_bytes,
    )
    records.mapInArrow(write, from_arrow_schema(_INDEX_SCHEMA)).write.parquet(
        str(root / "index")
    )
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index, which has one row per record. ``file`` is relative, so the folder can be moved as a whole."""
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        f"{folder}/index"
    )


def read_pages(
    spark: SparkSession, folder: str, where: Column | str = "true"
) -> DataFrame:
    """Read the records whose index rows satisfy ``where``.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to`` (for a revisit, the page id of the
    response), ``payload_digest`` and the full ``payload``. The task that reads a revisit also fetches its
    payload from the original response, even if that is filtered out, so a page with millions of
    revisits does not cause task skew. A digest mismatch raises `CorruptRecord`.
    """
    index = read_index(spark, folder).withColumn("own", struct(*ByteRange._fields))
    shared_responses = index.where(
        "shares_payload AND record_type = 'response'"
    ).groupBy("payload_digest")
    read_requests = (
        lookup(
            index.where(where),
            shared_responses.agg(F.min("own").alias("shared")),
            ["payload_digest"],
            "left",
        )
        .repartition(
            settings.SHUFFLE_PARTITIONS.get(spark),
            "file",
            expr(f"offset div {_BYTES_PER_READER}"),
        )
        .sortWithinPartitions("file", "offset")
        .selectExpr(
            "url",
            "payload_digest",
            "payload_bytes",
            "own",
            "if(record_type = 'revisit', shared, own) AS body",
        )
    )
    archive_dir = str(HadoopPath.of(spark, folder) / "archives")
    return read_requests.mapInArrow(
        partial(_read_partition, folder=archive_dir), from_arrow_schema(_PAGES_SCHEMA)
    )


def coalesce_ranges(ranges: Iterable[ByteRange]) -> Iterator[list[ByteRange]]:
    """Deduplicate and sort byte ranges, then group those that are cheaper to fetch in a single request."""
    group: list[ByteRange] = []
    for byte_range in sorted(set(ranges)):
        if group and not (
            byte_range.file == group[0].file
            and byte_range.offset - group[-1].end <= _MAX_GAP_BYTES
            and byte_range.end - group[0].offset <= _MAX_READ_BYTES
        ):
            yield group
            group = []
        group.append(byte_range)
    if group:
        yield group


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the PyArrow filesystem and path for a Hadoop-style URI."""
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return LocalFileSystem(), path
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(path, safe='/:@')}"
    )


def _write_partition(
    batches: Iterator[pa.RecordBatch], folder: str, date: str, max_file_bytes: int
) -> Iterator[pa.RecordBatch]:
    fs, path = _resolve_filesystem(folder)
    rows = (
        row
        for batch in batches
        for chunk in chunk_slices(
            batch["payload_bytes"].to_numpy(), _PAYLOAD_BYTES_PER_CHUNK
        )
        for row in batch[chunk].to_pylist()
    )
    for file_number, first_row in enumerate(rows):
        fs.create_dir(path)
        temp_path, content_hash, index_entries = (
            f"{path}/_{uuid.uuid4().hex}.open",
            hashlib.sha256(),
            [],
        )
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=_MAX_READ_BYTES
        ) as archive:
            for row in chain([first_row], rows):
                page, original = Capture(row["page_id"], row["url"]), row[
                    "original"
                ] and Capture(**row["original"])
                member = encode(
                    page,
                    original,
                    row.pop("payload"),
                    row["payload_bytes"],
                    row["payload_digest"],
                    date,
                )
                record_type = "revisit" if original else "response"
                index_entries.append(
                    row
                    | {
                        "record_type": record_type,
                        "offset": archive.tell(),
                        "length": len(member),
                    }
                )
                archive.write(member)
                content_hash.update(member)
                if (
                    archive.tell() >= max_file_bytes
                    or len(index_entries) >= _MAX_RECORDS_PER_FILE
                ):
                    break
        file_name = f"{TaskContext.get().partitionId():06}-{file_number:04}-{content_hash.hexdigest()[:16]}.warc.gz"
        fs.move(temp_path, f"{path}/{file_name}")
        yield pa.RecordBatch.from_pylist(
            [entry | {"file": file_name} for entry in index_entries], _INDEX_SCHEMA
        )


def _fetch_ranges(
    fs: FileSystem, path: str, ranges: Iterable[ByteRange]
) -> Iterator[tuple[ByteRange, bytes]]:
    for file_name, groups in groupby(
        coalesce_ranges(ranges), key=lambda group: group[0].file
    ):
        with fs.open_input_file(f"{path}/{file_name}") as archive:
            for group in groups:
                start = group[0].offset
                data = archive.read_at(group[-1].end - start, start)
                yield from (
                    (
                        byte_range,
                        data[byte_range.offset - start : byte_range.end - start],
                    )
                    for byte_range in group
                )


def _read_partition(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    fs, path = _resolve_filesystem(folder)
    for batch in batches:
        for chunk in chunk_slices(
            batch["payload_bytes"].to_numpy(), _PAYLOAD_BYTES_PER_CHUNK
        ):
            rows = batch[chunk].to_pylist()
            range_pairs = [
                (ByteRange(**row["own"]), ByteRange(**row["body"])) for row in rows
            ]
            records = {
                byte_range: decode(member)
                for byte_range, member in _fetch_ranges(
                    fs, path, chain.from_iterable(range_pairs)
                )
            }
            digests = {
                body_range: hashlib.sha256(records[body_range].payload).hexdigest()
                for body_range in {body_range for _, body_range in range_pairs}
            }
            pages = []
            for row, (record_range, body_range) in zip(rows, range_pairs):
                if (
                    not row["payload_digest"]
                    == records[record_range].payload_digest
                    == digests[body_range]
                ):
                    raise CorruptRecord(
                        f"the payload of the record at {record_range} does not match its digest"
                    )
                pages.append(
                    records[record_range]._asdict()
                    | {"url": row["url"], "payload": records[body_range].payload}
                )
            yield pa.RecordBatch.from_pylist(pages, _PAGES_SCHEMA)
