"""Registration counts, online counts and the engagement rate over the full history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, max_by

from lobbyflow.functions.clock import HOUR_MS, MINUTE_MS, floor_to
from lobbyflow.functions.messages import engagement_message, percent
from lobbyflow.operators.ordered import (
    SlicedOrder,
    lag_non_null,
    running_count,
    running_min,
    running_sum,
    scan,
)
from lobbyflow.sinks.files import OutputFolder
from lobbyflow.sources.records import EVENT_ORDER, player_events, read_events
from lobbyflow.sources.tables import TOPIC_RECORDS
from lobbyflow.storage import materialize

# Per-event deltas for the registration and online counters.
REGISTRATION_DELTA = "int(event_type = 'REGISTERED')"
ONLINE_DELTA = "int(event_type = 'ONLINE') - int(event_type = 'OFFLINE')"

_RUNNING_TOTALS = {
    "registrations": running_sum(REGISTRATION_DELTA),
    "online": running_sum(ONLINE_DELTA),
}


def running_totals(
    events: DataFrame, order_by: Sequence[str], cut_like: DataFrame | None = None
) -> DataFrame:
    """Add the ``registrations`` and ``online`` running totals after each event, ordered by ``order_by``.

    Events are not deduplicated, and missing logins can make ``online`` negative.
    """
    return scan(events, order_by, cut_like=cut_like, **_RUNNING_TOTALS)


def engagement_rate_backfill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill the running totals and engagement rate message for every event, in event-time order."""
    records = TOPIC_RECORDS.read(spark, data_dir)
    totals = running_totals(
        player_events(records), EVENT_ORDER, cut_like=records
    ).select("record_id", "event_time_ms", "registrations", "online")
    return OutputFolder(spark, output).table_and_lines(
        "totals", totals, engagement_message()
    )


def hourly_totals(events: DataFrame, cut_like: DataFrame | None = None) -> DataFrame:
    """Return the end-of-hour totals and rate, and the min and max of ``online``, for each hour with events."""
    return (
        scan(
            events,
            EVENT_ORDER,
            cut_like=cut_like,
            nth=running_count(),
            **_RUNNING_TOTALS,
        )
        .groupBy(floor_to("event_time_ms", HOUR_MS).alias("hour_start"))
        .agg(
            count("*").alias("events"),
            F.max("registrations").alias("registrations"),
            max_by("online", "nth").alias("online"),
            F.min("online").alias("min_online"),
            F.max("online").alias("max_online"),
        )
        .withColumn("rate", percent("online", "registrations"))
    )


def engagement_rate_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample the running totals to one row per event-time hour for charting."""
    records = TOPIC_RECORDS.read(spark, data_dir)
    return hourly_totals(player_events(records), cut_like=records)


def engagement_rate_distinct_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distinct-player engagement rate and the raw online counter's drift after every event.

    The first pass detects state changes in each player's history. The second pass computes
    running sums of those changes across all events.
    """
    events = read_events(spark, data_dir).withColumn(
        "registers", expr("event_type = 'REGISTERED'")
    )
    deltas = scan(
        events,
        EVENT_ORDER,
        key=["player_id", "registers"],
        before=lag_non_null("event_type"),
    ).selectExpr(
        *EVENT_ORDER,
        "int(registers AND before IS NULL) AS newly_registered",
        "int(event_type = 'ONLINE') - int(before <=> 'ONLINE') AS true_step",
        f"{ONLINE_DELTA} AS counted_step",
    )
    return scan(
        materialize(deltas),
        EVENT_ORDER,
        registered_players=running_sum("newly_registered"),
        online_players=running_sum("true_step"),
        drift=running_sum("counted_step - true_step"),
    ).select(
        "record_id",
        "registered_players",
        "online_players",
        "drift",
        percent("online_players", "registered_players").alias("rate"),
    )


def online_count_floored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the online count in arrival order, ignoring logouts that would make it negative.

    No sequential loop is needed: the number of ignored logouts equals the furthest the raw counter
    has fallen below zero so far, so a running sum and its running minimum are sufficient.
    """
    records = TOPIC_RECORDS.read(spark, data_dir)
    arrival_order = SlicedOrder.sampled(records, ["record_id"])
    raw_counts = arrival_order.scan(
        player_events(records), balance=running_sum(ONLINE_DELTA)
    )
    counts_with_min = arrival_order.scan(
        raw_counts, deepest=running_min("least(balance, 0)")
    )
    return counts_with_min.selectExpr(
        "record_id", "balance - deepest AS online", "-deepest AS ignored"
    )


def online_count_live_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the published online count with the final event-time count, per minute.

    At the end of each minute with activity, ``live`` is the count by arrival time and
    ``settled`` is the count by event time. The two diverge while a server is stalled.
    """
    minute_deltas = materialize(
        read_events(spark, data_dir, "ONLINE", "OFFLINE")
        .selectExpr("arrived_at", "event_time_ms", f"{ONLINE_DELTA} AS step")
        .selectExpr(
            "stack(2, unix_millis(arrived_at), step, 0, event_time_ms, 0, step) AS (at_ms, arrived, happened)"
        )
        .groupBy(floor_to("at_ms", MINUTE_MS).alias("minute_start"))
        .agg(F.sum("arrived").alias("arrived"), F.sum("happened").alias("happened"))
    )
    counters = scan(
        minute_deltas,
        ["minute_start"],
        live=running_sum("arrived"),
        settled=running_sum("happened"),
    )
    return counters.selectExpr(
        "minute_start", "live", "settled", "live - settled AS live_error"
    )
