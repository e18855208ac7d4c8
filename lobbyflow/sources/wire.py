"""Decode the topic's wire format: magic byte 0, a four-byte big-endian schema id, then one Avro record."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr

from lobbyflow.operators.lookup import fits_broadcast, lookup
from lobbyflow.sources import avro

HEADER_BYTES = 5

# Pickle the decoder by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(avro)


def header_schema_id() -> Column:
    """Extract the signed schema id from the ``payload`` header, or null if the header is invalid."""
    unsigned_id = "cast(conv(hex(substring(payload, 2, 4)), 16, 10) as bigint)"
    return expr(
        f"""CASE WHEN length(payload) >= {HEADER_BYTES} AND substring(payload, 1, 1) = X'00'
                 THEN shiftright(shiftleft({unsigned_id}, 32), 32) END AS schema_id"""
    )


def _with_decoded_record(
    frames: DataFrame,
    schemas: DataFrame,
    decoder: Callable[..., pa.Array],
    record_type: str,
) -> DataFrame:
    """Add each frame's ``schema_id``, the ``record`` that ``decoder`` parses from its body, and its ``status``.

    If the registry is small enough to broadcast, the UDF captures it and looks up schemas by id.
    Otherwise the schema definition is joined to each frame.
    """
    df = frames.select("*", header_schema_id())
    definitions = schemas.select("schema_id", "definition")
    if fits_broadcast(definitions):
        key_col, registry = "schema_id", dict(definitions.collect())
    else:
        key_col, registry, df = (
            "definition",
            None,
            lookup(df, definitions, ["schema_id"], "left"),
        )

    def read_batch(keys: pa.Array, bodies: pa.Array) -> pa.Array:
        return decoder(keys, bodies, registry)

    record = arrow_udf(read_batch, record_type)(
        key_col, expr(f"substring(payload, {HEADER_BYTES + 1})")
    )
    status = """CASE WHEN payload IS NULL THEN 'tombstone'
                     WHEN schema_id IS NULL THEN 'bad_header'
                     WHEN record.record_name IS NULL THEN 'unknown_schema'
                     WHEN NOT record.intact THEN 'bad_body'
                     ELSE 'ok' END"""
    return df.withColumn("record", record).withColumn("status", expr(status))


def decode_frames(frames: DataFrame, schemas: DataFrame) -> DataFrame:
    """Add ``schema_id``, ``status`` and the record's name, event time and player id to each frame.

    ``schemas`` is the schema registry, with one ``definition`` per ``schema_id``. The status is either
    ``ok`` or the reason decoding failed, in which case the three record columns are null. A column
    is also null if the schema lacks the field or declares a different type. ``mistyped_player``
    flags such a type mismatch for the player id.
    """
    return _with_decoded_record(
        frames, schemas, avro.locate_fields, avro.LOCATED_FIELDS_SCHEMA
    ).selectExpr(
        *frames.columns,
        "status",
        "schema_id",
        "if(record.intact, record.record_name, NULL) AS record_name",
        "record.event_time_ms",
        f"make_valid_utf8(string(substring(payload, record.player_start + {HEADER_BYTES + 1}, record.player_length)))"
        " AS player_id",
        "record.mistyped_player",
    )


def decode_values(frames: DataFrame, schemas: DataFrame) -> DataFrame:
    """Like `decode_frames`, but add all of a record's primitive ``fields`` as a map keyed by field name."""
    utf8_value_expr = (
        "struct(value.long_value, value.double_value, make_valid_utf8(string(value.string_value)) AS string_value,"
        " value.boolean_value)"
    )
    return _with_decoded_record(
        frames, schemas, avro.read_values, avro.DECODED_VALUES_SCHEMA
    ).selectExpr(
        *frames.columns,
        "status",
        "schema_id",
        f"transform_values(record.fields, (name, value) -> {utf8_value_expr}) AS fields",
    )


def fatal_frame_reason() -> Column:
    """Return the reason a decoded, classified frame would fail in strict mode, or null if it would pass."""
    return expr(
        """CASE WHEN status = 'tombstone' THEN 'tombstone'
                WHEN status != 'ok' THEN 'undecodable'
                WHEN event_time_ms IS NULL THEN 'bad_time'
                WHEN mistyped_player OR reason = 'bad_player_id' THEN 'bad_player_id' END"""
    )


def describe_schemas(schemas: DataFrame) -> DataFrame:
    """Return ``has_time`` and ``has_player`` per ``schema_id``, using the same rules as `decode_frames`."""
    field_presence_udf = arrow_udf(avro.offered_fields, avro.FIELD_PRESENCE_SCHEMA)
    return schemas.select(
        "schema_id", field_presence_udf("definition").alias("offered")
    ).select("schema_id", "offered.*")
