"""Decoding and auditing a dump of raw topic frames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr, isnull, when

from lobbyflow.functions.clock import utc_day
from lobbyflow.operators.ordered import running_sum, scan
from lobbyflow.plans.engagement import ONLINE_DELTA, REGISTRATION_DELTA
from lobbyflow.session import run_concurrently
from lobbyflow.sinks.files import OutputFolder
from lobbyflow.sources.records import classify_records, event_type_column
from lobbyflow.sources.tables import RECORD_SCHEMAS, WIRE_FRAMES
from lobbyflow.sources.wire import (
    decode_frames,
    describe_schemas,
    fatal_frame_reason,
    header_schema_id,
)
from lobbyflow.storage import materialize


def wire_frames_decode(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Decode each frame once using its registered writer schema, and report the reason for any failure.

    Decoded records are written to one table. Failed frames are quarantined with their raw payload
    so they can be reprocessed once a missing schema is registered.
    """
    frames = WIRE_FRAMES.read(spark, data_dir).distinct()
    decoded = materialize(
        decode_frames(frames, RECORD_SCHEMAS.read(spark, data_dir))
        .withColumn("payload", expr("if(status = 'ok', NULL, payload)"))
        .drop("mistyped_player")
    )
    output_folder = OutputFolder(spark, output)
    failed_frames = decoded.where("status != 'ok'").drop(
        "record_name", "event_time_ms", "player_id"
    )
    records, quarantined = run_concurrently(
        spark,
        lambda: output_folder.table(
            "records", decoded.where("status = 'ok'").drop("payload")
        ),
        lambda: output_folder.table("quarantine", failed_frames),
    )
    return records.unionByName(quarantined, allowMissingColumns=True).select(
        "frame_id", "status", "schema_id", "record_name", "event_time_ms", "player_id"
    )


def engagement_strict_from_wire(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every frame that would fail the main job in strict mode, with the running totals at that point.

    `lobbyflow.streaming.engagement.engagement_rate_from_wire` runs in this mode when ``strict`` is set,
    and ignores the frames listed in ``skip``.
    """
    frames = decode_frames(
        WIRE_FRAMES.read(spark, data_dir).distinct(),
        RECORD_SCHEMAS.read(spark, data_dir),
    )
    classified = classify_records(frames).select(
        "frame_id",
        fatal_frame_reason().alias("reason"),
        when(isnull("reason"), event_type_column()).alias("event_type"),
    )
    running_totals = scan(
        materialize(classified),
        ["frame_id"],
        events_before=running_sum("int(event_type IS NOT NULL)"),
        registrations=running_sum(f"coalesce({REGISTRATION_DELTA}, 0)"),
        online=running_sum(f"coalesce({ONLINE_DELTA}, 0)"),
    )
    return running_totals.where("reason IS NOT NULL").drop("event_type")


def wire_schema_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each registered schema's usage and whether it has the fields that jobs require.

    If a schema in use lacks these fields, a producer's records are being quarantined.
    """
    usage = (
        WIRE_FRAMES.read(spark, data_dir)
        .groupBy(header_schema_id())
        .agg(
            count_distinct("frame_id").alias("frames"),
            F.min("appended_at").alias("first_seen"),
            F.max("appended_at").alias("last_seen"),
        )
    )
    schemas = describe_schemas(RECORD_SCHEMAS.read(spark, data_dir))
    return schemas.join(usage, "schema_id", "left").fillna({"frames": 0})


def wire_schema_rollout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track producer adoption of the latest registered schema version per day and subject.

    An old version can be retired once ``oldest_version`` stays above it.
    """
    schemas = RECORD_SCHEMAS.read(spark, data_dir).withColumn(
        "is_newest",
        col("version_no") == F.max("version_no").over(Window.partitionBy("subject")),
    )
    return (
        WIRE_FRAMES.read(spark, data_dir)
        .groupBy(
            utc_day("unix_millis(appended_at)").alias("appended_day"),
            header_schema_id(),
        )
        .agg(count_distinct("frame_id").alias("frames"))
        .join(schemas, "schema_id")
        .groupBy("appended_day", "subject")
        .agg(
            F.sum("frames").alias("frames"),
            F.min("version_no").alias("oldest_version"),
            expr("sum(if(is_newest, frames, 0)) / sum(frames) AS newest_share"),
        )
    )
