"""Vectorized field extraction from batches of Avro records.

Spark's ``from_avro`` needs an extra package and a single fixed schema, while a topic mixes many
writer schemas. This module decodes all records that share a schema together, field by field,
using NumPy arrays of read positions, so Python runs once per field rather than once per record.

This module is serialized to the executors by value and must not import the rest of the package.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# The name and expected Avro type of the two fields that the jobs require.
TIME_FIELD = ("eventTime", "long")
PLAYER_FIELD = ("playerId", "string")

PRIMITIVE_TYPES = ("int", "long", "double", "string", "boolean")

_FIXED_BYTE_WIDTHS = {"null": 0, "boolean": 1, "float": 4, "double": 8}
_VARINT_TYPES = ("int", "long", "enum")
_LENGTH_PREFIXED_TYPES = ("string", "bytes")


@dataclass(frozen=True)
class AvroType:
    """A resolved Avro type. ``parts`` holds a record's fields, a union's branches or a collection's entry type."""

    kind: str
    parts: tuple[AvroType, ...] = ()
    width: int | None = None

    def offers(self, kind: str) -> bool:
        return any(
            branch.kind == kind
            for branch in (self.parts if self.kind == "union" else (self,))
        )


@dataclass(frozen=True)
class WriterSchema:
    name: str
    fields: tuple[tuple[str, AvroType], ...]

    @classmethod
    def parse(cls, definition: str) -> WriterSchema | None:
        """Parse ``definition`` as a record schema. Return None if it is invalid or recursive."""
        try:
            node = json.loads(definition)
            root_type = _resolve_type(node, {})
            names = [field["name"] for field in node["fields"]]
            return (
                cls(_strip_namespace(node["name"]), tuple(zip(names, root_type.parts)))
                if root_type.kind == "record"
                else None
            )
        except (ValueError, KeyError, TypeError, AttributeError, RecursionError):
            return None

    def has(self, name: str, kind: str) -> bool:
        return any(
            field_name == name and avro_type.offers(kind)
            for field_name, avro_type in self.fields
        )

    def plain_fields(self) -> dict[str, str]:
        """Return the type of each field that is one of `PRIMITIVE_TYPES`, alone or in a union with null."""
        primitive_fields = {}
        for name, field_type in dict(self.fields).items():
            kinds = {
                branch.kind
                for branch in (
                    field_type.parts if field_type.kind == "union" else (field_type,)
                )
            } - {"null"}
            if len(kinds) == 1 and (kind := kinds.pop()) in PRIMITIVE_TYPES:
                primitive_fields[name] = kind
        return primitive_fields


def _strip_namespace(name: str) -> str:
    return name.rpartition(".")[2]


def _resolve_type(node, named_types: dict[str, AvroType]) -> AvroType:
    if isinstance(node, list):
        return AvroType(
            "union", tuple(_resolve_type(branch, named_types) for branch in node)
        )
    if isinstance(node, str):
        is_primitive = node in (
            *_FIXED_BYTE_WIDTHS,
            "int",
            "long",
            *_LENGTH_PREFIXED_TYPES,
        )
        return (
            AvroType(node, width=_FIXED_BYTE_WIDTHS.get(node))
            if is_primitive
            else named_types[_strip_namespace(node)]
        )
    match node["type"]:
        case "array":
            return AvroType("blocks", (_resolve_type(node["items"], named_types),))
        case "map":
            return AvroType(
                "blocks",
                (
                    _build_record_type(
                        [AvroType("string"), _resolve_type(node["values"], named_types)]
                    ),
                ),
            )
        case "record":
            resolved = _build_record_type(
                [_resolve_type(field["type"], named_types) for field in node["fields"]]
            )
        case "fixed":
            resolved = AvroType("fixed", width=max(int(node["size"]), 0))
        case "enum":
            resolved = AvroType("enum")
        case underlying_type:
            return _resolve_type(underlying_type, named_types)
    named_types[_strip_namespace(node["name"])] = resolved
    return resolved


def _build_record_type(fields: list[AvroType]) -> AvroType:
    widths = [field.width for field in fields]
    return AvroType("record", tuple(fields), None if None in widths else sum(widths))


class _BatchCursors:
    """One read position per record in a batch. ``rows`` arguments are arrays of record indices."""

    def __init__(self, bodies: pa.Array):
        bodies = bodies.cast(pa.large_binary())
        _, offsets_buffer, data_buffer = bodies.buffers()
        offsets = np.frombuffer(offsets_buffer, np.int64)[
            bodies.offset : bodies.offset + len(bodies) + 1
        ]
        self.data = np.frombuffer(data_buffer or b"", np.uint8)
        self.start, self.end = offsets[:-1], offsets[1:]
        self.position = self.start.copy()
        self.intact = np.ones(len(bodies), bool)

    def require(self, rows: np.ndarray, condition: np.ndarray) -> None:
        self.intact[rows[~condition]] = False

    def advance(self, rows: np.ndarray, length: np.ndarray | int) -> None:
        in_bounds = (length >= 0) & (length <= self.end[rows] - self.position[rows])
        self.require(rows, in_bounds)
        self.position[rows] += np.where(in_bounds, length, 0)

    def read_long(self, rows: np.ndarray) -> np.ndarray:
        """Decode a zigzag varint: seven bits per byte, low bits first, with the top bit as the continuation flag."""
        bits = np.zeros(len(rows), np.uint64)
        has_more = np.ones(len(rows), bool)
        for shift in range(0, 64, 7):
            active = np.flatnonzero(has_more & (self.position[rows] < self.end[rows]))
            if not len(active):
                break
            byte = self.data[self.position[rows[active]]]
            self.position[rows[active]] += 1
            bits[active] |= (byte & 0x7F).astype(np.uint64) << np.uint64(shift)
            has_more[active] = byte >= 0x80
        self.require(rows, ~has_more)
        return (bits >> np.uint64(1)).astype(np.int64) ^ -(bits & np.uint64(1)).astype(
            np.int64
        )

    def read_bytes(self, rows: np.ndarray, length: np.ndarray | int) -> pa.Array:
        """Read the next ``length`` bytes of each record. Truncated records yield an empty value."""
        starts = self.position[rows]
        self.advance(rows, length)
        lengths = self.position[rows] - starts
        offsets = np.append(0, np.cumsum(lengths))
        data = self.data[
            np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])
        ]
        return pa.Array.from_buffers(
            pa.large_binary(),
            len(rows),
            [None, pa.py_buffer(offsets), pa.py_buffer(data)],
        )

    def read_fixed(self, rows: np.ndarray, dtype: str) -> np.ndarray:
        """Read a fixed-width number from each record. The value is undefined for truncated records."""
        starts = self.position[rows]
        width = np.dtype(dtype).itemsize
        self.advance(rows, width)
        data = self.data if len(self.data) else np.zeros(1, np.uint8)
        return (
            data.take(starts[:, None] + np.arange(width), mode="clip")
            .view(dtype)
            .ravel()
        )

    def branches(
        self, rows: np.ndarray, avro_type: AvroType
    ) -> list[tuple[np.ndarray, AvroType]]:
        """Read each row's union branch index and group the rows by branch. A non-union type gives one group."""
        if avro_type.kind != "union":
            return [(rows, avro_type)]
        branch_indices = self.read_long(rows)
        self.require(
            rows, (branch_indices >= 0) & (branch_indices < len(avro_type.parts))
        )
        return [
            (rows[branch_indices == index], branch)
            for index, branch in enumerate(avro_type.parts)
        ]

    def skip(self, rows: np.ndarray, avro_type: AvroType) -> None:
        rows = rows[self.intact[rows]]
        if avro_type.width is not None:
            self.advance(rows, avro_type.width)
        elif avro_type.kind in _VARINT_TYPES:
            self.read_long(rows)
        elif avro_type.kind in _LENGTH_PREFIXED_TYPES:
            self.advance(rows, self.read_long(rows))
        elif avro_type.kind == "blocks":
            self._skip_blocks(rows, *avro_type.parts)
        elif avro_type.kind == "record":
            for field in avro_type.parts:
                self.skip(rows, field)
        else:
            for branch_rows, branch in self.branches(rows, avro_type):
                self.skip(branch_rows, branch)

    def _skip_blocks(self, rows: np.ndarray, entry_type: AvroType) -> None:
        """Skip array or map blocks up to the terminating count of 0. A negative count is followed by a byte size."""
        while len(rows):
            counts = self.read_long(rows)
            size_prefixed_rows = rows[counts < 0]
            self.advance(size_prefixed_rows, self.read_long(size_prefixed_rows))
            num_skipped = 0
            while entry_type.width != 0 and len(
                remaining_rows := rows[(counts > num_skipped) & self.intact[rows]]
            ):
                self.skip(remaining_rows, entry_type)
                num_skipped += 1
            rows = rows[(counts != 0) & self.intact[rows]]


def _group_by_schema(
    keys: pa.Array, registry: Mapping[int, str] | None
) -> tuple[pa.Array, Iterator[tuple]]:
    """Return each record's name and an iterator of (schema, row indices) for every parseable schema."""
    encoded_keys = keys.dictionary_encode()
    definitions = [
        key if registry is None else registry.get(key)
        for key in encoded_keys.dictionary.to_pylist()
    ]
    schemas = [WriterSchema.parse(definition) for definition in definitions]
    schema_indices = encoded_keys.indices.fill_null(-1).to_numpy()
    record_names = pa.array(
        [schema and schema.name for schema in schemas], pa.string()
    ).take(encoded_keys.indices)
    return record_names, (
        (schema, np.flatnonzero(schema_indices == i))
        for i, schema in enumerate(schemas)
        if schema
    )


LOCATED_FIELDS_SCHEMA = (
    "record_name STRING, intact BOOLEAN, event_time_ms BIGINT,"
    " player_start INT, player_length INT, mistyped_player BOOLEAN"
)


def locate_fields(
    keys: pa.Array, bodies: pa.Array, registry: Mapping[int, str] | None = None
) -> pa.Array:
    """Decode each body with its writer schema and return a struct array matching `LOCATED_FIELDS_SCHEMA`.

    ``keys`` are schema ids in ``registry``, or schema definitions if no registry is given. ``record_name``
    is null if the definition is missing or cannot be parsed. The player id is returned as a zero-based
    byte range within the body to avoid copying strings here.
    """
    cursors = _BatchCursors(bodies)
    event_time_ms, player_start, player_length = np.zeros((3, len(bodies)), np.int64)
    has_time, has_player, mistyped_player = np.zeros((3, len(bodies)), bool)

    record_names, schema_groups = _group_by_schema(keys, registry)
    for schema, schema_rows in schema_groups:
        for name, field_type in schema.fields:
            for rows, branch in cursors.branches(schema_rows, field_type):
                if (name, branch.kind) == TIME_FIELD:
                    event_time_ms[rows], has_time[rows] = cursors.read_long(rows), True
                elif (name, branch.kind) == PLAYER_FIELD:
                    player_length[rows], has_player[rows] = (
                        cursors.read_long(rows),
                        True,
                    )
                    player_start[rows] = cursors.position[rows] - cursors.start[rows]
                    cursors.advance(rows, player_length[rows])
                else:
                    mistyped_player[rows] |= (
                        name == PLAYER_FIELD[0] and branch.kind != "null"
                    )
                    cursors.skip(rows, branch)

    player_null_mask = ~(has_player & cursors.intact)
    columns = {
        "record_name": record_names,
        "intact": pa.array(cursors.intact),
        "event_time_ms": pa.array(event_time_ms, mask=~(has_time & cursors.intact)),
        "player_start": pa.array(player_start.astype(np.int32), mask=player_null_mask),
        "player_length": pa.array(
            player_length.astype(np.int32), mask=player_null_mask
        ),
        "mistyped_player": pa.array(mistyped_player),
    }
    return pa.StructArray.from_arrays(list(columns.values()), names=list(columns))


DECODED_VALUES_SCHEMA = (
    "record_name STRING, intact BOOLEAN, fields MAP<STRING,"
    " STRUCT<long_value: BIGINT, double_value: DOUBLE, string_value: BINARY, boolean_value: BOOLEAN>>"
)
_VALUE_ARROW_SCHEMA = pa.schema(
    {
        "long_value": pa.int64(),
        "double_value": pa.float64(),
        "string_value": pa.binary(),
        "boolean_value": pa.bool_(),
    }
)


def read_values(
    keys: pa.Array, bodies: pa.Array, registry: Mapping[int, str] | None = None
) -> pa.Array:
    """Like `locate_fields`, but decode all non-null `PRIMITIVE_TYPES` fields into `DECODED_VALUES_SCHEMA` structs."""
    cursors = _BatchCursors(bodies)
    readers = {
        "int": ("long_value", cursors.read_long),
        "long": ("long_value", cursors.read_long),
        "double": ("double_value", lambda rows: cursors.read_fixed(rows, "<f8")),
        "string": (
            "string_value",
            lambda rows: cursors.read_bytes(rows, cursors.read_long(rows)).cast(
                pa.binary()
            ),
        ),
        "boolean": ("boolean_value", lambda rows: cursors.read_fixed(rows, "u1") == 1),
    }
    value_tables = [
        pa.schema(
            [("row", pa.int64()), ("name", pa.string()), *_VALUE_ARROW_SCHEMA]
        ).empty_table()
    ]
    record_names, schema_groups = _group_by_schema(keys, registry)
    for schema, schema_rows in schema_groups:
        primitive_fields = schema.plain_fields()
        for name, field_type in schema.fields:
            for rows, branch in cursors.branches(schema_rows, field_type):
                if primitive_fields.get(name) == branch.kind:
                    column, read = readers[branch.kind]
                    value_tables.append(
                        pa.table(
                            {
                                "row": rows,
                                "name": pa.repeat(name, len(rows)),
                                column: read(rows),
                            }
                        )
                    )
                else:
                    cursors.skip(rows, branch)

    values = pa.concat_tables(value_tables, promote_options="default").sort_by("row")
    offsets = np.searchsorted(
        values["row"].to_numpy(), np.arange(len(bodies) + 1)
    ).astype(np.int32)
    items = pa.StructArray.from_arrays(
        [values[name].combine_chunks() for name in _VALUE_ARROW_SCHEMA.names],
        _VALUE_ARROW_SCHEMA.names,
    )
    fields = pa.MapArray.from_arrays(offsets, values["name"].combine_chunks(), items)
    return pa.StructArray.from_arrays(
        [record_names, cursors.intact, fields],
        names=["record_name", "intact", "fields"],
    )


FIELD_PRESENCE_SCHEMA = "has_time BOOLEAN, has_player BOOLEAN"


def offered_fields(definitions: pa.Array) -> pa.Array:
    """Return whether each definition declares the two required fields, as `FIELD_PRESENCE_SCHEMA` structs."""
    schemas = [WriterSchema.parse(definition) for definition in definitions.to_pylist()]
    presence_flags = [
        pa.array(
            [schema is not None and schema.has(*field) for schema in schemas],
            pa.bool_(),
        )
        for field in (TIME_FIELD, PLAYER_FIELD)
    ]
    return pa.StructArray.from_arrays(presence_flags, names=["has_time", "has_player"])
