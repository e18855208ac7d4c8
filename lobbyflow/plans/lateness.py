"""Measure watermark data loss from events that arrive after their windows have closed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, expr, inline

from lobbyflow.operators.ordered import running_max, scan
from lobbyflow.operators.windows import EVENT_WINDOWS, OUT_OF_ORDER_MS
from lobbyflow.plans.offline import rewindow
from lobbyflow.sources.records import player_events
from lobbyflow.sources.tables import TOPIC_RECORDS

CANDIDATE_BOUNDS_MS = (0, 1000, 2000, 5000, 10_000, 30_000, 60_000, 300_000, 3_600_000)


def events_with_max_event_time(records: DataFrame) -> DataFrame:
    """Return player events with ``newest_ms``, the running maximum event time in arrival order.

    Including the current event's time is safe because an event cannot close its own windows.
    """
    return scan(
        player_events(records),
        ["record_id"],
        cut_like=records,
        newest_ms=running_max("event_time_ms"),
    )


def late_event_audit(
    spark: SparkSession, data_dir: str, bound_ms: int = OUT_OF_ORDER_MS
) -> DataFrame:
    """List the events that an out-of-order bound would drop from some or all of their windows.

    A single future-dated event makes all subsequent events late, which is easy to spot in this report.
    """
    return (
        events_with_max_event_time(TOPIC_RECORDS.read(spark, data_dir))
        .withColumn("watermark_ms", expr(f"newest_ms - {bound_ms}"))
        .select(
            "record_id",
            "topic_partition",
            "watermark_ms",
            expr("watermark_ms - event_time_ms AS behind_ms"),
            EVENT_WINDOWS.closed_windows("event_time_ms", "watermark_ms").alias(
                "windows_missed"
            ),
        )
        .where("windows_missed > 0")
    )


def offline_count_late_corrections(
    spark: SparkSession, data_dir: str, bound_ms: int = OUT_OF_ORDER_MS
) -> DataFrame:
    """List the windows in which the stream undercounts offline players, with the corrected count.

    The replay advances the watermark after every event, which is the worst case for a stream that
    advances it between micro-batches.
    """
    logouts = events_with_max_event_time(TOPIC_RECORDS.read(spark, data_dir)).where(
        "event_type = 'OFFLINE'"
    )
    is_window_open = f"window_start + {EVENT_WINDOWS.size_ms} > newest_ms - {bound_ms}"
    player_windows = EVENT_WINDOWS.presence(
        logouts, "event_time_ms", "player_id", in_time=is_window_open
    )
    counts = player_windows.groupBy("window_start").agg(
        count_if("in_time").alias("live_n"), count("*").alias("full_n")
    )
    return rewindow(counts, "live_n", "full_n").where("live_n < full_n")


def watermark_bound_tuning(
    spark: SparkSession, data_dir: str, bounds_ms: Sequence[int] = CANDIDATE_BOUNDS_MS
) -> DataFrame:
    """Count late events, lost events and missed windows for each candidate out-of-order bound in one pass."""
    missed_windows = events_with_max_event_time(
        TOPIC_RECORDS.read(spark, data_dir)
    ).select(
        *(
            EVENT_WINDOWS.closed_windows("event_time_ms", f"newest_ms - {bound}").alias(
                f"under_{bound}"
            )
            for bound in bounds_ms
        )
    )
    metrics_per_bound = ", ".join(
        f"""struct({bound}L AS bound_ms,
                   count(*) AS events,
                   count_if(under_{bound} > 0) AS late_events,
                   count_if(under_{bound} = {EVENT_WINDOWS.overlap}) AS lost_events,
                   coalesce(sum(under_{bound}), 0) AS missed_windows)"""
        for bound in bounds_ms
    )
    return missed_windows.selectExpr(f"array({metrics_per_bound}) AS bounds").select(
        inline("bounds")
    )
