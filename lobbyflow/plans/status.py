"""Player status history and validation of registration, login and logout sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lobbyflow.operators.ordered import (
    SlicedOrder,
    lead_value,
    key_total,
    lag_non_null,
    running_count,
    running_sum,
    scan,
)
from lobbyflow.plans.engagement import REGISTRATION_DELTA
from lobbyflow.sinks.files import OutputFolder
from lobbyflow.sources.records import EVENT_ORDER, read_events


def build_status_periods(status_events: DataFrame) -> DataFrame:
    """Collapse each player's consecutive same-status events into contiguous, non-overlapping periods (SCD Type 2)."""
    order = SlicedOrder.sampled(status_events, EVENT_ORDER, key=["player_id"])
    status_changes = order.scan(
        status_events,
        before=lag_non_null("event_type"),
        nth=running_count(),
        total=key_total("1"),
    ).where("NOT before <=> event_type")
    return order.scan(
        status_changes,
        version=running_count(),
        next_change=lead_value("struct(event_time_ms, nth)"),
    ).selectExpr(
        "player_id",
        "version",
        "event_type AS status",
        "event_time_ms AS valid_from_ms",
        "next_change.event_time_ms AS valid_to_ms",
        "coalesce(next_change.nth, total + 1) - nth AS events",
    )


def player_status_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each player's online and offline periods for point-in-time status lookups."""
    periods = build_status_periods(read_events(spark, data_dir, "ONLINE", "OFFLINE"))
    return OutputFolder(spark, output).table("status_history", periods)


def status_sequence_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List events that violate the registration, login, logout sequence and therefore distort the totals.

    Activity without any registration is not a violation, because the registration may predate the topic.
    """
    history = scan(
        read_events(spark, data_dir),
        EVENT_ORDER,
        key=["player_id"],
        status=lag_non_null("nullif(event_type, 'REGISTERED')"),
        registered_so_far=running_sum(REGISTRATION_DELTA),
        registered_ever=key_total(REGISTRATION_DELTA),
    )
    checks_sql = """stack(5,
        'repeated_registration', event_type = 'REGISTERED' AND registered_so_far > 1,
        'before_registration', registered_so_far = 0 AND registered_ever > 0,
        'double_online', event_type = 'ONLINE' AND status = 'ONLINE',
        'double_offline', event_type = 'OFFLINE' AND status = 'OFFLINE',
        'offline_first', event_type = 'OFFLINE' AND status IS NULL
    ) AS (violation, violated)"""
    return (
        history.selectExpr("record_id", "player_id", checks_sql)
        .where("violated")
        .select("record_id", "violation", "player_id")
    )
