"""Detect connection incidents: per-player flapping and outages that disconnect many players at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    sequence,
)

from lobbyflow.functions.clock import HOUR_MS, MINUTE_MS, floor_to
from lobbyflow.operators.lookup import lookup
from lobbyflow.operators.windows import EVENT_WINDOWS
from lobbyflow.plans.offline import count_players_per_window, offline_player_windows
from lobbyflow.plans.sessions import match_reconnects
from lobbyflow.sources.records import EVENT_ORDER, read_events
from lobbyflow.storage import materialize

RECOVERY_MINUTES = (1, 5, 30)

_RUN_END_EXPR = f"max(window_start) + {EVENT_WINDOWS.size_ms} AS end_ms"


def _flapping_windows(logouts: DataFrame, min_disconnects: int) -> DataFrame:
    """Return each player's flapping windows, with disconnect counts for the last 1, 2, ... panes.

    Event times are first collected into a set per player and window-start minute. Set size is bounded at
    millisecond resolution, and nearly all sets are small enough to filter out before windowing.
    """
    size_ms = EVENT_WINDOWS.size_ms
    slide_ms = EVENT_WINDOWS.slide_ms
    first_minute = floor_to(f"event_time_ms - {size_ms - slide_ms}", MINUTE_MS)
    minutes = sequence(first_minute, col("event_time_ms"), lit(MINUTE_MS))
    trailing_pane_counts = ", ".join(
        f"count_if(event_time_ms >= window_start + {offset})"
        for offset in reversed(range(0, size_ms, slide_ms))
    )
    return (
        logouts.withColumn("minute", explode(minutes))
        .groupBy("player_id", "minute")
        .agg(collect_set("event_time_ms").alias("times"))
        .where(f"size(times) >= {min_disconnects}")
        .select("player_id", "minute", explode("times").alias("event_time_ms"))
        .select("*", EVENT_WINDOWS.starts("event_time_ms"))
        .where(floor_to("window_start", MINUTE_MS) == col("minute"))
        .groupBy("player_id", "minute", "window_start")
        .agg(expr(f"array({trailing_pane_counts}) AS in_last_panes"))
        .where(f"array_max(in_last_panes) >= {min_disconnects}")
    )


def flapping_episodes(
    spark: SparkSession, data_dir: str, min_disconnects: int = 3
) -> DataFrame:
    """Find periods in which a player disconnects repeatedly.

    A player is flapping in a window if it has logouts at ``min_disconnects`` or more distinct times.
    Overlapping or adjacent flapping windows are merged into one episode.
    """
    flapping_windows = _flapping_windows(
        read_events(spark, data_dir, "OFFLINE"), min_disconnects
    )
    return (
        EVENT_WINDOWS.merge_runs(flapping_windows, key=["player_id"])
        .groupBy("player_id", "start_ms")
        .agg(
            expr(_RUN_END_EXPR),
            count("*").alias("windows"),
            expr("sum(element_at(in_last_panes, new_panes)) AS disconnects"),
        )
    )


def _find_offline_spikes(
    logouts: DataFrame, min_players: int, times_usual: int
) -> DataFrame:
    """Find windows whose offline count far exceeds the previous clock hour's mean, and group them into runs."""
    counts = materialize(
        count_players_per_window(offline_player_windows(logouts))
    ).withColumn("hour", floor_to("window_start", HOUR_MS))
    previous_hour_totals = counts.groupBy(expr(f"hour + {HOUR_MS} AS hour")).agg(
        F.sum("n").alias("n_hour_before")
    )
    windows_per_hour = HOUR_MS // EVENT_WINDOWS.slide_ms
    spike_windows = (
        counts.where(f"n >= {min_players}")
        .join(previous_hour_totals, "hour", "left")
        .where(f"n * {windows_per_hour} >= {times_usual} * coalesce(n_hour_before, 0)")
        .select("window_start", "n")
    )
    return materialize(EVENT_WINDOWS.merge_runs(spike_windows))


def _join_logouts_to_runs(runs: DataFrame, logouts: DataFrame) -> DataFrame:
    """Return the logouts in each run with its ``start_ms``. Runs are exploded into panes to allow an equi-join."""
    run_panes = runs.selectExpr(
        "*", "explode(sequence(1, new_panes)) AS back"
    ).selectExpr(
        "start_ms",
        f"window_start + {EVENT_WINDOWS.size_ms} - back * {EVENT_WINDOWS.slide_ms} AS pane",
    )
    return lookup(
        logouts.select("*", EVENT_WINDOWS.pane("event_time_ms")), run_panes, ["pane"]
    )


def mass_disconnect_incidents(
    spark: SparkSession, data_dir: str, min_players: int = 3, times_usual: int = 20
) -> DataFrame:
    """Detect outages: runs of windows whose offline player count is far above the baseline.

    A window's baseline is the mean count over all windows in the previous clock hour.
    """
    logouts = read_events(spark, data_dir, "OFFLINE")
    runs = _find_offline_spikes(logouts, min_players, times_usual)
    incidents = runs.groupBy("start_ms").agg(
        expr(_RUN_END_EXPR), F.max("n").alias("peak_n")
    )
    impact = (
        _join_logouts_to_runs(runs, logouts)
        .groupBy("start_ms")
        .agg(
            count_distinct("player_id").alias("players"),
            count_distinct("topic_partition").alias("partitions"),
        )
    )
    return incidents.join(impact, "start_ms")


def incident_recovery(
    spark: SparkSession, data_dir: str, min_players: int = 3, times_usual: int = 20
) -> DataFrame:
    """Count each outage's disconnects that were followed by a reconnect within 1, 5 and 30 minutes.

    This distinguishes transient failures from outages that lost players. Outages are detected as in
    `mass_disconnect_incidents`, and only logins during an outage or its recovery period are shuffled.
    """
    max_recovery_ms = max(RECOVERY_MINUTES) * MINUTE_MS
    logouts = read_events(spark, data_dir, "OFFLINE")
    runs = _find_offline_spikes(logouts, min_players, times_usual)
    recovery_buckets = sequence(
        floor_to("window_start", MINUTE_MS),
        EVENT_WINDOWS.end() + max_recovery_ms,
        lit(MINUTE_MS),
    )
    logins = lookup(
        read_events(spark, data_dir, "ONLINE").withColumn(
            "minute", floor_to("event_time_ms", MINUTE_MS)
        ),
        runs.select(explode(recovery_buckets).alias("minute")).distinct(),
        ["minute"],
        "left_semi",
    )
    events = _join_logouts_to_runs(runs, logouts).unionByName(
        logins, allowMissingColumns=True
    )
    events = materialize(
        events.select("start_ms", "player_id", "event_type", *EVENT_ORDER)
    )
    reconnect_exprs = [
        f"count_if(away_ms <= {minutes * MINUTE_MS}) AS back_in_{minutes}_min"
        for minutes in RECOVERY_MINUTES
    ]
    return (
        match_reconnects(events, max_recovery_ms)
        .groupBy("start_ms")
        .agg(count("*").alias("disconnects"), *map(expr, reconnect_exprs))
    )
