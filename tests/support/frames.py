"""Record-at-a-time reference encoder and decoder for wire frames, used to verify the vectorised decoder."""

from __future__ import annotations

import io
import json
import struct
from collections.abc import Mapping


def record_schema(name: str, **fields: object) -> str:
    avro_fields = [
        {"name": field, "type": avro_type} for field, avro_type in fields.items()
    ]
    return json.dumps({"type": "record", "name": name, "fields": avro_fields})


def long(value: int) -> bytes:
    zigzag = (value << 1) ^ (value >> 63)
    groups = [
        zigzag >> shift & 0x7F for shift in range(0, max(zigzag.bit_length(), 1), 7)
    ]
    return bytes([group | 0x80 for group in groups[:-1]] + groups[-1:])


def string(value: str | bytes) -> bytes:
    encoded = value.encode() if isinstance(value, str) else value
    return long(len(encoded)) + encoded


def encode_frame(schema_id: int, *fields: bytes) -> bytes:
    return struct.pack(">bi", 0, schema_id) + b"".join(fields)


def _read_bytes(body: io.BytesIO, size: int) -> bytes:
    if size < 0 or len(data := body.read(size)) < size:
        raise ValueError("the record ends early")
    return data


def _read_field(body: io.BytesIO, avro_type: object) -> tuple[str, object]:
    """Read one field of a flat record and return its resolved Avro type and value."""
    if isinstance(avro_type, dict):
        return _read_field(body, avro_type["type"])
    if isinstance(avro_type, list):
        _, branch = _read_field(body, "long")
        if not 0 <= branch < len(avro_type):
            raise ValueError("no such branch")
        return _read_field(body, avro_type[branch])
    if avro_type == "string":
        return avro_type, _read_bytes(body, _read_field(body, "long")[1]).decode(
            errors="replace"
        )
    if avro_type not in ("int", "long"):
        data = _read_bytes(body, {"null": 0, "boolean": 1, "double": 8}[avro_type])
        return avro_type, (
            None
            if avro_type == "null"
            else (
                data == b"\x01"
                if avro_type == "boolean"
                else struct.unpack("<d", data)[0]
            )
        )
    zigzag = 0
    for shift in range(0, 64, 7):
        [byte] = _read_bytes(body, 1)
        zigzag = (zigzag | (byte & 0x7F) << shift) % 2**64
        if byte < 0x80:
            return avro_type, (zigzag >> 1) ^ -(zigzag & 1)
    raise ValueError("the number is too long")


def decode_field_values(
    payload: bytes, definition: str
) -> dict[tuple[str, str], object]:
    """Return the field values keyed by (field name, resolved Avro type)."""
    body, field_values = io.BytesIO(payload[5:]), {}
    for field in json.loads(definition)["fields"]:
        avro_type, value = _read_field(body, field["type"])
        field_values[field["name"], avro_type] = value
    return field_values


def decode(payload: bytes | None, definitions: Mapping[int, str]) -> tuple:
    """Decode a frame into (status, schema ID, record name, event time, player ID)."""
    if payload is None:
        return "tombstone", None, None, None, None
    if len(payload) < 5 or payload[0]:
        return "bad_header", None, None, None, None
    schema_id = int.from_bytes(payload[1:5], signed=True)
    try:
        schema = json.loads(definitions[schema_id])
        name, _ = schema["name"], schema["fields"]
    except (KeyError, TypeError, ValueError):
        return "unknown_schema", schema_id, None, None, None
    try:
        values = decode_field_values(payload, definitions[schema_id])
    except ValueError:
        return "bad_body", schema_id, None, None, None
    return (
        "ok",
        schema_id,
        name.split(".")[-1],
        values.get(("eventTime", "long")),
        values.get(("playerId", "string")),
    )
