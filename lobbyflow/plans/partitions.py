"""Health metrics for each topic partition, and thus each game server: idle gaps, delays and failovers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr, struct, unix_millis

from lobbyflow.functions.clock import SECOND_MS, floor_to, utc_day
from lobbyflow.operators.ordered import lag_non_null, running_max, scan
from lobbyflow.operators.ranking import nearest_rank_percentile, cumulative_histogram
from lobbyflow.operators.windows import OUT_OF_ORDER_MS
from lobbyflow.plans.sessions import MAX_BREAK_MS
from lobbyflow.sources.records import EVENT_ORDER, read_events
from lobbyflow.storage import materialize

# A partition with no arrivals for longer than this is considered idle.
IDLE_TIMEOUT_MS = 2 * SECOND_MS


def _read_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_events(spark, data_dir).withColumn(
        "arrived_ms", unix_millis("arrived_at")
    )


def _aggregate_per_tick(arrivals: DataFrame, *agg_exprs: str) -> DataFrame:
    """Aggregate arrivals to one row per partition and tick, bounding the row count even for hot partitions."""
    tick_start = floor_to("arrived_ms", IDLE_TIMEOUT_MS).alias("tick_start")
    return materialize(
        arrivals.groupBy("topic_partition", tick_start).agg(*map(expr, agg_exprs))
    )


def partition_idle_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the number and duration of idle gaps per partition, grouped by the day each gap ends.

    The tick length equals the idle timeout, so only gaps between ticks can exceed it.
    """
    ticks = _aggregate_per_tick(
        _read_arrivals(spark, data_dir),
        "count(*) AS events",
        "min(arrived_ms) AS first_ms",
        "max(arrived_ms) AS last_ms",
    )
    return (
        scan(
            ticks,
            ["tick_start"],
            key=["topic_partition"],
            silent_since=lag_non_null("last_ms"),
        )
        .withColumn(
            "gap_ms",
            expr(
                f"if(first_ms - silent_since > {IDLE_TIMEOUT_MS}, first_ms - silent_since, NULL)"
            ),
        )
        .groupBy("topic_partition", utc_day("tick_start").alias("arrival_day"))
        .agg(
            F.sum("events").alias("events"),
            count("gap_ms").alias("idle_gaps"),
            expr(f"coalesce(sum(gap_ms - {IDLE_TIMEOUT_MS}), 0) AS idle_ms"),
            expr("coalesce(max(gap_ms), 0) AS longest_gap_ms"),
        )
    )


def partition_watermark_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the global watermark per tick and identify the slowest active partition, which limits it.

    A partition's watermark is its running maximum event time minus the out-of-order bound. Only
    partitions with an arrival in a tick can hold back the global watermark, which never decreases.
    """
    ticks = _aggregate_per_tick(
        _read_arrivals(spark, data_dir), "max(event_time_ms) AS newest_ms"
    )
    slowest_per_tick = (
        scan(
            ticks,
            ["tick_start"],
            key=["topic_partition"],
            mark_ms=running_max(f"newest_ms - {OUT_OF_ORDER_MS}"),
        )
        .groupBy("tick_start")
        .agg(
            count("*").alias("active_partitions"),
            F.min(struct("mark_ms", "topic_partition")).alias("slowest"),
        )
        .selectExpr(
            "tick_start",
            "active_partitions",
            "slowest.topic_partition AS slowest_partition",
            "slowest.mark_ms AS slowest_mark_ms",
        )
    )
    return scan(
        materialize(slowest_per_tick),
        ["tick_start"],
        watermark_ms=running_max("slowest_mark_ms"),
    )


def arrival_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact delivery delay percentiles per partition and day.

    High tail latency suggests a stalled server. Negative delays suggest clock skew (a clock running ahead).
    """
    partition_day_key = ["topic_partition", "arrival_day"]
    delays = _read_arrivals(spark, data_dir).select(
        "topic_partition",
        utc_day("arrived_ms").alias("arrival_day"),
        expr("arrived_ms - event_time_ms AS delay_ms"),
    )
    return (
        cumulative_histogram(delays, partition_day_key, "delay_ms")
        .groupBy(*partition_day_key)
        .agg(
            F.sum("frequency").alias("events"),
            expr("sum(if(delay_ms < 0, frequency, 0)) AS ahead"),
            expr(f"sum(if(delay_ms > {OUT_OF_ORDER_MS}, frequency, 0)) AS over_bound"),
            nearest_rank_percentile("delay_ms", 50).alias("p50_ms"),
            nearest_rank_percentile("delay_ms", 99).alias("p99_ms"),
            F.max("delay_ms").alias("max_ms"),
        )
    )


def server_switch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count logins where the player switched game servers, per source and destination server.

    ``failovers`` are switches within a minute of a logout. They show which servers take the
    load when another server disconnects its players.
    """
    events = read_events(spark, data_dir, "ONLINE", "OFFLINE")
    is_failover = f"before.event_type = 'OFFLINE' AND event_time_ms - before.event_time_ms <= {MAX_BREAK_MS}"
    return (
        scan(
            events,
            EVENT_ORDER,
            ["player_id"],
            before=lag_non_null("struct(topic_partition, event_type, event_time_ms)"),
        )
        .where("event_type = 'ONLINE' AND topic_partition != before.topic_partition")
        .groupBy(
            expr("before.topic_partition AS from_partition"),
            expr("topic_partition AS to_partition"),
        )
        .agg(
            count("*").alias("switches"),
            count_distinct("player_id").alias("players"),
            expr(f"count_if({is_failover}) AS failovers"),
        )
    )
