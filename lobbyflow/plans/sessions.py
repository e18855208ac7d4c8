"""Sessionization, and the play time and concurrency metrics derived from sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    lit,
    percentile_approx,
    sequence,
)

from lobbyflow.functions.clock import (
    DAY_MS,
    HOUR_MS,
    MINUTE_MS,
    floor_div,
    floor_to,
    utc_day,
)
from lobbyflow.operators.ordered import (
    SlicedOrder,
    lead_value,
    lag_non_null,
    running_count,
    running_sum,
    scan,
)
from lobbyflow.operators.ranking import top_per_group
from lobbyflow.sources.records import (
    EVENT_ORDER,
    HAS_TIME_AND_PLAYER,
    player_events,
    read_dated_events,
    read_events,
)
from lobbyflow.sources.tables import TOPIC_RECORDS
from lobbyflow.storage import materialize

# A logout more than this long after a login belongs to another session whose login event is missing.
MAX_SESSION_MS = DAY_MS

# A gap up to this long is treated as a dropped connection rather than the end of a visit.
MAX_BREAK_MS = MINUTE_MS

# Record types for actions a player takes while online.
ACTION_RECORD_NAMES = ("MatchJoined", "ItemBought")

# The relative rank error of percentile_approx is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 1000


def _build_player_order(status_events: DataFrame) -> SlicedOrder:
    return SlicedOrder.sampled(status_events, EVENT_ORDER, key=["player_id"])


def _pair_logins_with_logouts(
    status_events: DataFrame, order: SlicedOrder
) -> DataFrame:
    return (
        order.scan(status_events, after=lead_value("struct(event_type, event_time_ms)"))
        .where(
            "event_type = 'ONLINE' AND after.event_type = 'OFFLINE'"
            f" AND after.event_time_ms - event_time_ms <= {MAX_SESSION_MS}"
        )
        .selectExpr("*", "event_time_ms AS start_ms", "after.event_time_ms AS end_ms")
        .withColumn("duration_ms", expr("end_ms - start_ms"))
    )


def build_sessions(status_events: DataFrame) -> DataFrame:
    """Build a session for each login where the player's next status event is a logout within a day.

    Only the last of several consecutive logins can start a session. Unpaired events are dropped.
    """
    sessions = _pair_logins_with_logouts(
        status_events, _build_player_order(status_events)
    )
    return sessions.select(
        "record_id", "player_id", "start_ms", "end_ms", "duration_ms"
    )


def merge_sessions_into_visits(sessions: DataFrame) -> DataFrame:
    """Merge sessions from `build_sessions` across short gaps into visits, numbered from 1 per player.

    Sessions that start within ``MAX_BREAK_MS`` of each other always share a visit, so they are
    pre-aggregated to at most one row per player and minute.
    """
    aggregates = [
        F.min("start_ms").alias("start_ms"),
        F.max("end_ms").alias("end_ms"),
        F.sum("sessions").alias("sessions"),
        F.sum("play_ms").alias("play_ms"),
    ]
    minute_totals = materialize(
        sessions.selectExpr("*", "1 AS sessions", "duration_ms AS play_ms")
        .groupBy("player_id", floor_to("start_ms", MAX_BREAK_MS).alias("minute"))
        .agg(*aggregates)
    )
    order = SlicedOrder.sampled(minute_totals, ["minute"], key=["player_id"])
    with_prev_end = order.scan(minute_totals, left_ms=lag_non_null("end_ms"))
    with_visit_no = order.scan(
        with_prev_end,
        visit_no=running_sum(
            f"int(coalesce(start_ms - left_ms > {MAX_BREAK_MS}, true))"
        ),
    )
    return with_visit_no.groupBy("player_id", "visit_no").agg(*aggregates)


def match_reconnects(status_events: DataFrame, within_ms: int) -> DataFrame:
    """Return every logout, matched to the player's first strictly later login if it is within ``within_ms``.

    Events are scanned in reverse time order, so each logout matches the most recently scanned login.
    Unlike an interval join, this stays linear for an account that reconnects thousands of times.
    """
    with_reverse_keys = status_events.selectExpr(
        "*",
        "~event_time_ms AS time_back",
        "event_type = 'ONLINE' AS is_login",
        "~record_id AS id_back",
    )
    is_reconnect = f"login.event_time_ms - event_time_ms <= {within_ms}"
    return (
        scan(
            with_reverse_keys,
            key=["player_id"],
            by=["time_back", "is_login", "id_back"],
            login=lag_non_null("if(is_login, struct(event_time_ms, record_id), NULL)"),
        )
        .where("NOT is_login")
        .selectExpr(
            *status_events.columns,
            f"if({is_reconnect}, login.record_id, NULL) AS online_record_id",
            f"if({is_reconnect}, login.event_time_ms - event_time_ms, NULL) AS away_ms",
        )
    )


def read_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build sessions from the stored status events that have a valid calendar date."""
    return build_sessions(read_dated_events(spark, data_dir, "ONLINE", "OFFLINE"))


def session_activity_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each match and purchase to the session in which it occurred, if any.

    A player's sessions never overlap, so only the latest one starting at or before an action can
    contain it. An ordered scan performs this as-of join and, unlike an interval join, stays linear.
    """
    records = (
        TOPIC_RECORDS.read(spark, data_dir)
        .where(
            col("record_name").isin(
                "PlayerOnline", "PlayerOffline", *ACTION_RECORD_NAMES
            )
        )
        .where(HAS_TIME_AND_PLAYER)
        .selectExpr(
            "record_id", "record_name", "lower(player_id) AS player_id", "event_time_ms"
        )
        .withColumn("is_action", col("record_name").isin(*ACTION_RECORD_NAMES))
    )
    session_starts = build_sessions(player_events(records)).selectExpr(
        "record_id",
        "player_id",
        "start_ms AS event_time_ms",
        "false AS is_action",
        "end_ms",
    )
    timeline = materialize(
        records.where("is_action").unionByName(session_starts, allowMissingColumns=True)
    )
    latest_session = lag_non_null(
        "if(is_action, NULL, struct(record_id, event_time_ms, end_ms))"
    )
    return (
        scan(
            timeline,
            ["event_time_ms", "is_action", "record_id"],
            key=["player_id"],
            session=latest_session,
        )
        .where("is_action")
        .withColumn(
            "session", expr("if(event_time_ms < session.end_ms, session, NULL)")
        )
        .selectExpr(
            "record_id",
            "record_name",
            "player_id",
            "session.record_id AS session_record_id",
            "event_time_ms - session.event_time_ms AS since_login_ms",
        )
    )


def _split_sessions_by_period(sessions: DataFrame, period_ms: int) -> DataFrame:
    """Split sessions at period boundaries into one non-empty interval per overlapping period."""
    period_starts = sequence(
        floor_to("start_ms", period_ms), expr("end_ms - 1"), lit(period_ms)
    )
    return (
        sessions.where("duration_ms > 0")
        .withColumn("period_start", explode(period_starts))
        .selectExpr(
            "player_id",
            "period_start",
            "greatest(start_ms, period_start) AS start_ms",
            f"least(end_ms, period_start + {period_ms}) AS end_ms",
        )
    )


def player_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair logins with logouts into play sessions, numbered from 1 per player."""
    events = read_events(spark, data_dir, "ONLINE", "OFFLINE")
    order = _build_player_order(events)
    return order.scan(
        _pair_logins_with_logouts(events, order), session_no=running_count()
    ).select(
        "record_id", "player_id", "session_no", "start_ms", "end_ms", "duration_ms"
    )


def daily_peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each day's peak number of concurrent sessions and when it was first reached.

    Uses a sweep line: sessions are split at midnight and converted to +1/-1 deltas. Each minute's peak
    is computed relative to its start, then offset by a running sum over the day's minutes (at most 1441).
    """
    deltas = (
        _split_sessions_by_period(read_sessions(spark, data_dir), DAY_MS)
        .selectExpr(
            "period_start", "stack(2, start_ms, 1, end_ms, -1) AS (at_ms, step)"
        )
        .groupBy("period_start", floor_div("at_ms", MINUTE_MS).alias("minute"), "at_ms")
        .agg(F.sum("step").alias("step"))
    )
    minute_peaks = (
        deltas.withColumn(
            "level",
            F.sum("step").over(
                Window.partitionBy("period_start", "minute").orderBy("at_ms")
            ),
        )
        .groupBy("period_start", "minute")
        .agg(
            F.sum("step").alias("net"),
            expr("min(struct(-level AS depth, at_ms)) AS best"),
        )
    )
    closing_concurrency = F.sum("net").over(
        Window.partitionBy("period_start").orderBy("minute")
    )
    return (
        minute_peaks.withColumn("opening_level", closing_concurrency - col("net"))
        .groupBy("period_start")
        .agg(
            expr("min(struct(best.depth - opening_level AS depth, best.at_ms)) AS best")
        )
        .select(
            utc_day("period_start").alias("event_day"),
            expr("-best.depth AS peak"),
            expr("best.at_ms AS peak_at_ms"),
        )
    )


def hourly_play_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute play time, distinct players and average concurrency per hour, splitting sessions at hour boundaries."""
    return (
        _split_sessions_by_period(read_sessions(spark, data_dir), HOUR_MS)
        .groupBy(col("period_start").alias("hour_start"))
        .agg(
            expr("sum(end_ms - start_ms) AS play_ms"),
            count_distinct("player_id").alias("players"),
        )
        .withColumn("avg_online", expr(f"play_ms / {HOUR_MS}"))
    )


def top_players_by_play_time(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Rank each day's top players by play time. Sessions are attributed to their login day."""
    daily_totals = (
        read_sessions(spark, data_dir)
        .groupBy(utc_day("start_ms").alias("event_day"), "player_id")
        .agg(F.sum("duration_ms").alias("play_ms"), count("*").alias("sessions"))
    )
    return top_per_group(
        daily_totals, ["event_day"], [desc("play_ms"), "player_id"], places
    ).select("event_day", "place", "player_id", "play_ms", "sessions")


def approx_session_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 session duration per day using a mergeable quantile sketch."""
    return (
        read_sessions(spark, data_dir)
        .groupBy(utc_day("start_ms").alias("event_day"))
        .agg(
            count("*").alias("sessions"),
            percentile_approx(
                "duration_ms", [0.5, 0.9, 0.99], _PERCENTILE_ACCURACY
            ).alias("lengths"),
        )
        .selectExpr(
            "event_day",
            "sessions",
            "lengths[0] AS p50_ms",
            "lengths[1] AS p90_ms",
            "lengths[2] AS p99_ms",
        )
    )
