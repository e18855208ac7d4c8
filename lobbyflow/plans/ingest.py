"""Ingest the raw topic into typed events, quarantined records and development samples."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr, timestamp_millis, xxhash64

from lobbyflow.functions.clock import utc_day
from lobbyflow.operators.lookup import lookup
from lobbyflow.session import run_concurrently
from lobbyflow.sinks.files import OutputFolder
from lobbyflow.sources.records import (
    HAS_DATE,
    classify_records,
    fail_on_fatal,
    player_events,
    read_events,
)
from lobbyflow.sources.tables import TOPIC_RECORDS

log = logging.getLogger(__name__)


def player_events_normalize(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Write the topic's player events to a typed table partitioned by event date.

    Late, very old and future-dated events are kept; filtering them is left to downstream consumers.
    Only `undated_events` cannot be stored there; they are written to a separate table and logged.
    Malformed records are skipped, or fail the job if ``strict`` is set.
    """
    records = TOPIC_RECORDS.read_checked(spark, data_dir)
    events = player_events(fail_on_fatal(records) if strict else records).where(
        HAS_DATE
    )
    typed_events = events.select(
        "record_id",
        timestamp_millis("event_time_ms").alias("event_time"),
        "event_type",
        "player_id",
        utc_day("event_time_ms").alias("event_day"),
    )
    sink = OutputFolder(spark, output)
    written_events, undated_count = run_concurrently(
        spark,
        lambda: sink.table("player_events", typed_events, partition_by="event_day"),
        lambda: sink.table("undated_events", undated_events(spark, data_dir)).count(),
    )
    if undated_count:
        log.warning(
            "%d events have a time beyond any date; see the table undated_events",
            undated_count,
        )
    return written_events.drop("event_day")


def undated_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events outside the supported date range, which calendar-day reports must exclude."""
    out_of_range_events = read_events(spark, data_dir).where(f"NOT {HAS_DATE}")
    return out_of_range_events.select(
        "record_id",
        "topic_partition",
        "log_offset",
        "record_name",
        "event_time_ms",
        "player_id",
    )


def record_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine records that are not valid player events, with their original values and rejection reason.

    Row counts per reason are written alongside the quarantine table and logged.
    """
    sink = OutputFolder(spark, output)
    rejected = sink.table(
        "quarantine",
        classify_records(TOPIC_RECORDS.read(spark, data_dir)).where(
            "reason IS NOT NULL"
        ),
    )
    for reason, row_count in sink.table(
        "rows_per_reason", rejected.groupBy("reason").count()
    ).collect():
        log.info("quarantined %d records as %s", row_count, reason)
    return rejected.select(
        "record_id", "topic_partition", "log_offset", "reason", "fatal"
    )


def strict_ingest_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the offset at which a strict read would fail in each partition, and how many events it would block.

    This check only reports. Use `lobbyflow.sources.records.fail_on_fatal` to fail the read.
    """
    records = classify_records(TOPIC_RECORDS.read(spark, data_dir)).selectExpr(
        "topic_partition", "log_offset", "fatal", "reason IS NULL AS is_event"
    )
    first_fatal_offsets = (
        records.where("fatal")
        .groupBy("topic_partition")
        .agg(F.min("log_offset").alias("stop"))
    )
    return (
        lookup(records, first_fatal_offsets, ["topic_partition"], "left")
        .groupBy("topic_partition")
        .agg(
            F.min("stop").alias("first_fatal_offset"),
            count_if("fatal").alias("fatal_rows"),
            expr(
                "count_if(is_event AND (stop IS NULL OR log_offset < stop)) AS events_before"
            ),
            expr("count_if(is_event AND log_offset >= stop) AS events_blocked"),
        )
    )


def sample_players(events: DataFrame, share: float) -> DataFrame:
    """Return all events for a sample of approximately ``share`` of the players.

    Sampling hashes the player ID, so it is deterministic and a larger sample is always a superset
    of a smaller one.
    """
    return events.where(xxhash64("player_id") / 2.0**64 + 0.5 < share)


def player_history_sample(
    spark: SparkSession, data_dir: str, output: str | None = None, share: float = 0.1
) -> DataFrame:
    """Write the full histories of a deterministic player sample (10% by default) for replaying jobs."""
    sample = sample_players(read_events(spark, data_dir), share)
    return OutputFolder(spark, output).table(
        "player_sample",
        sample.select("record_id", "player_id", "record_name", "event_time_ms"),
    )
