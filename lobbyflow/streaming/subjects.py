"""Ingest every record of the raw topic, with all its fields, into one table per subject.

The schema registry defines those tables, so it is the only input collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce
from urllib.parse import quote

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    expr,
    inline,
    lit,
    map_from_arrays,
    struct,
    when,
)

from lobbyflow.sinks.increments import Increment, Journal
from lobbyflow.sinks.tables import AppendTable, Table
from lobbyflow.sources.avro import PRIMITIVE_TYPES, WriterSchema
from lobbyflow.sources.tables import RECORD_SCHEMAS, WIRE_FRAMES
from lobbyflow.sources.wire import decode_values
from lobbyflow.storage import materialize
from lobbyflow.streaming.engagement import FRAME_QUARANTINE
from lobbyflow.streaming.landing import (
    LandedBatch,
    deduplicate_by_sequence,
    process_stream,
)
from lobbyflow.streaming.runner import Run

# Map each Avro type to its value column, and each value column to its SQL type.
_VALUE_COLUMN_BY_TYPE = {
    avro_type: f"{'long' if avro_type == 'int' else avro_type}_value"
    for avro_type in PRIMITIVE_TYPES
}
_VALUE_COLUMN_TYPES = {
    "long_value": "BIGINT",
    "double_value": "DOUBLE",
    "string_value": "STRING",
    "boolean_value": "BOOLEAN",
}
_FIELD_VALUES = Table(
    "field_values",
    "frame_id BIGINT, field_name STRING, subject STRING, version_no INT, "
    + ", ".join(f"{name} {sql_type}" for name, sql_type in _VALUE_COLUMN_TYPES.items()),
)


def build_subject_table(subject: str, columns: Sequence[dict]) -> AppendTable:
    """Define a subject's table. Each entry in ``columns`` has a ``name``, source ``field`` and Avro type (``kind``)."""
    fields_ddl = "".join(
        f", `{column['name']}` {_VALUE_COLUMN_TYPES[_VALUE_COLUMN_BY_TYPE[column['kind']]]}"
        for column in columns
    )
    schema = f"frame_id BIGINT, schema_id BIGINT, version_no INT{fields_ddl}"
    return AppendTable(f"subject-{quote(subject, safe='')}", schema)


def wire_subject_tables(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Append each decodable frame to its subject's table, and return all field values from those tables.

    Each table has a ``FIELD_TYPE`` column for every primitive field in any schema version, so a type
    change adds a column instead of casting values. Versions registered later only add columns,
    which are null for existing rows. Frames that cannot be decoded are quarantined.
    """
    run = run or Run.one_off(spark)

    def process_batch(arrivals: LandedBatch, increment: Increment) -> None:
        schemas = materialize(RECORD_SCHEMAS.read(spark, data_dir))
        registry = schemas.collect()
        frames = decode_values(
            deduplicate_by_sequence(arrivals, increment, "frame_id", in_order=False),
            schemas,
        )
        frames = materialize(
            frames.withColumn("payload", expr("if(status = 'ok', NULL, payload)"))
        )
        layouts = increment.state["subject_columns"] = _evolve_layouts(
            increment.state.get("subject_columns", {}), registry
        )
        used_schema_ids = {
            schema_id
            for [schema_id] in frames.where("status = 'ok'")
            .select("schema_id")
            .distinct()
            .collect()
        }
        for subject in {
            schema.subject for schema in registry if schema.schema_id in used_schema_ids
        }:
            versions = {
                schema.schema_id: schema.version_no
                for schema in registry
                if schema.subject == subject
            }
            rows = _build_typed_rows(frames, versions, layouts[subject])
            increment.meanwhile(
                partial(
                    increment.append,
                    build_subject_table(subject, layouts[subject]),
                    rows,
                )
            )
        increment.append(
            FRAME_QUARANTINE,
            frames.where("status != 'ok'").withColumnRenamed("status", "reason"),
        )

    process_stream(
        WIRE_FRAMES.stream(spark, data_dir, run.files_per_batch), run, process_batch
    )
    layouts = Journal(spark, run.output, run.checkpoint).state.get(
        "subject_columns", {}
    )
    unpivoted_tables = (
        _unpivot_fields(
            build_subject_table(subject, columns).read(spark, run.output),
            subject,
            columns,
        )
        for subject, columns in layouts.items()
        if columns
    )
    return reduce(DataFrame.unionByName, unpivoted_tables, _FIELD_VALUES.empty(spark))


def _evolve_layouts(
    layouts: dict[str, list[dict]], registry: Sequence[Row]
) -> dict[str, list[dict]]:
    """Return ``layouts`` with columns added for new schema versions, tracking the ``schema_ids`` that declare each."""
    layouts = {
        subject: [dict(column) for column in columns]
        for subject, columns in layouts.items()
    }
    for schema in sorted(
        registry, key=lambda schema: (schema.version_no, schema.schema_id)
    ):
        columns, writer_schema = layouts.setdefault(
            schema.subject, []
        ), WriterSchema.parse(schema.definition)
        for field, avro_type in (
            writer_schema.plain_fields().items() if writer_schema else ()
        ):
            column = next(
                (
                    existing
                    for existing in columns
                    if (existing["field"], existing["kind"]) == (field, avro_type)
                ),
                None,
            )
            if column is None:
                name = f"{quote(field, safe='').replace('.', '_')}_{avro_type}"
                # Spark column names are case-insensitive, while Avro field names are case-sensitive.
                if any(
                    existing["name"].lower() == name.lower() for existing in columns
                ):
                    name += f"_{len(columns)}"
                columns.append(
                    column := {
                        "name": name,
                        "field": field,
                        "kind": avro_type,
                        "schema_ids": [],
                    }
                )
            column["schema_ids"] = sorted({*column["schema_ids"], schema.schema_id})
    return layouts


def _build_typed_rows(
    frames: DataFrame, versions: dict[int, int], columns: Sequence[dict]
) -> DataFrame:
    schema_id = col("schema_id")
    version_map = map_from_arrays(
        lit(list(versions)).cast("array<bigint>"), lit(list(versions.values()))
    )
    value_exprs = {
        column["name"]: when(
            schema_id.isin(column["schema_ids"]),
            col("fields")[column["field"]][_VALUE_COLUMN_BY_TYPE[column["kind"]]],
        )
        for column in columns
    }
    subject_frames = frames.where(schema_id.isin(*versions) & (col("status") == "ok"))
    return subject_frames.withColumns(
        {"version_no": version_map[schema_id], **value_exprs}
    )


def _unpivot_fields(
    table: DataFrame, subject: str, columns: Sequence[dict]
) -> DataFrame:
    """Unpivot to one row per frame and field, keeping only fields declared in the frame's writer schema."""
    field_structs = [
        struct(
            col("schema_id").isin(column["schema_ids"]).alias("declared"),
            lit(column["field"]).alias("field_name"),
            *(
                (
                    col(column["name"])
                    if name == _VALUE_COLUMN_BY_TYPE[column["kind"]]
                    else lit(None)
                )
                .cast(sql_type)
                .alias(name)
                for name, sql_type in _VALUE_COLUMN_TYPES.items()
            ),
        )
        for column in columns
    ]
    unpivoted = table.select(
        "frame_id",
        lit(subject).alias("subject"),
        "version_no",
        inline(array(*field_structs)),
    )
    return unpivoted.where("declared").drop("declared")
