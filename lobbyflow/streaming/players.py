"""Per-player tables that remain correct with arbitrarily late or duplicate events.

These jobs do not use watermarks. Each increment identifies the stored rows its events can affect
and recomputes only those. History tables are sorted by event time and read only around the new
events, so the cost of an increment does not grow with the size of the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lead, lit, sequence

from lobbyflow.functions.clock import HOUR_MS, SECOND_MS, floor_div, floor_to
from lobbyflow.operators.lookup import lookup
from lobbyflow.operators.ordered import key_total, running_count, scan
from lobbyflow.operators.pruning import (
    prune_by_key,
    prune_by_range,
    overlap_predicate,
    compute_covering_ranges,
)
from lobbyflow.plans.sessions import (
    MAX_BREAK_MS,
    MAX_SESSION_MS,
    match_reconnects,
    build_sessions,
    merge_sessions_into_visits,
)
from lobbyflow.sinks.increments import Increment
from lobbyflow.sinks.tables import AppendTable, KeyedTable
from lobbyflow.sources.records import (
    EVENT_DEDUP_KEY,
    IS_EVENT,
    event_type_column,
    player_events,
)
from lobbyflow.sources.tables import TOPIC_RECORDS
from lobbyflow.storage import materialize
from lobbyflow.streaming.aggregates import maintain_aggregate
from lobbyflow.streaming.landing import LandedBatch, process_stream, anti_join_history
from lobbyflow.streaming.runner import Run

DISTINCT_EVENTS = AppendTable(
    "events",
    "record_id BIGINT, record_name STRING, event_time_ms BIGINT, player_id STRING",
)
SEEN_EVENTS = KeyedTable(
    "seen_events",
    "event_time_ms BIGINT, record_name STRING, player_id STRING",
    key=["event_time_ms", "record_name", "player_id"],
)
STATUS_EVENTS = KeyedTable(
    "status_events",
    "record_id BIGINT, event_type STRING, event_time_ms BIGINT, player_id STRING",
    key=["event_time_ms", "record_id"],
)
PLAYER_STATE = KeyedTable(
    "player_state",
    "player_id STRING, events BIGINT, registered_ms BIGINT,"
    " latest STRUCT<event_time_ms: BIGINT, record_id: BIGINT, event_type: STRING>",
    key=["player_id"],
)
VISITS = KeyedTable(
    "visits",
    "player_id STRING, visit_no BIGINT, start_ms BIGINT, end_ms BIGINT, sessions BIGINT, play_ms BIGINT",
    key=["end_ms", "start_ms", "player_id"],
)
VISIT_TOTALS = KeyedTable(
    "visit_totals", "player_id STRING, visits BIGINT", key=["player_id"]
)
RECONNECTS = KeyedTable(
    "reconnects",
    "record_id BIGINT, player_id STRING, online_record_id BIGINT, away_ms BIGINT",
    key=["record_id"],
)
STATUS_PERIODS = KeyedTable(
    "status_periods",
    "player_id STRING, period BIGINT, first_ms BIGINT,"
    " latest STRUCT<event_time_ms: BIGINT, record_id: BIGINT, event_type: STRING>",
    key=["player_id", "period"],
)
LATEST_PERIODS = KeyedTable("latest_periods", STATUS_PERIODS.schema, key=["player_id"])
STALE_ALERTS = KeyedTable(
    "alerts",
    "record_id BIGINT, player_id STRING, deadline_ms BIGINT, next_event_ms BIGINT",
    key=["record_id"],
)
PENDING_ALERTS = KeyedTable("pending_alerts", STALE_ALERTS.schema, key=["record_id"])

# A login within this interval after a logout indicates a dropped connection.
MAX_RECONNECT_MS = 20 * SECOND_MS

# If a login is followed by this much inactivity, its logout event was most likely lost.
STALE_AFTER_MS = 6 * HOUR_MS

# An event can complete or invalidate a session up to a day away, which can merge with a visit one break beyond that.
_VISIT_IMPACT_RANGE_MS = MAX_SESSION_MS + MAX_BREAK_MS

# Taking the max of this struct gives a player's latest status event.
_STATUS_STRUCT_SQL = "struct(event_time_ms, record_id, event_type)"


def _read_event_stream(
    spark: SparkSession, data_dir: str, run: Run, *event_types: str
) -> DataFrame:
    events = player_events(
        TOPIC_RECORDS.stream(spark, data_dir, run.files_per_batch), *event_types
    )
    return events.select(
        "record_id", "record_name", "event_type", "event_time_ms", "player_id"
    )


def player_events_dedup_stream(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Deduplicate player events, keeping the first occurrence regardless of how late duplicates arrive.

    Duplicates have the same event time, so the history scan is pruned to the times of the new events.
    """
    run = run or Run.one_off(spark)

    def process_batch(arrivals: LandedBatch, increment: Increment) -> None:
        deduplicated = arrivals.new.groupBy(*EVENT_DEDUP_KEY).agg(
            F.min("record_id").alias("record_id")
        )
        if not increment.is_first:
            deduplicated = anti_join_history(
                deduplicated,
                prune_by_range(
                    increment.stored(SEEN_EVENTS), arrivals.new, "event_time_ms"
                ),
                EVENT_DEDUP_KEY,
            )
        increment.upsert(SEEN_EVENTS, increment.append(DISTINCT_EVENTS, deduplicated))

    process_stream(
        _read_event_stream(spark, data_dir, run).select("record_id", *EVENT_DEDUP_KEY),
        run,
        process_batch,
    )
    return DISTINCT_EVENTS.read(spark, run.output)


def player_state_upsert(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Maintain each player's current status. Late events are counted but never overwrite a newer status."""
    run = run or Run.one_off(spark)
    players = (
        _read_event_stream(spark, data_dir, run)
        .groupBy("player_id")
        .agg(
            count("*").alias("events"),
            expr(
                "min(event_time_ms) FILTER (WHERE event_type = 'REGISTERED') AS registered_ms"
            ),
            expr(
                f"max({_STATUS_STRUCT_SQL}) FILTER (WHERE event_type != 'REGISTERED') AS latest"
            ),
        )
    )
    return maintain_aggregate(players, PLAYER_STATE, run).selectExpr(
        "player_id",
        "events",
        "registered_ms",
        "latest.event_type AS status",
        "latest.event_time_ms AS status_ms",
    )


def _explode_time_buckets(intervals: DataFrame) -> DataFrame:
    """Explode each row into one row per time bucket (``cell``) from ``start_ms`` to ``end_ms``."""
    first_bucket, last_bucket = (
        floor_div(bound_col, _VISIT_IMPACT_RANGE_MS)
        for bound_col in ("start_ms", "end_ms")
    )
    return intervals.withColumn("cell", explode(sequence(first_bucket, last_bucket)))


def _compute_visit_changes(new_events: DataFrame, increment: Increment) -> DataFrame:
    """Return the visits added (``sign`` 1) or retracted (-1) by new events, without visit numbers.

    Time buckets are as wide as an event's impact range, so every affected visit overlaps a new
    event's bucket or an adjacent one. Visits are rebuilt from the events in those buckets and in
    any other buckets spanned by the affected stored visits.
    """
    impact_ranges = new_events.selectExpr(
        "player_id",
        f"event_time_ms - {_VISIT_IMPACT_RANGE_MS} AS start_ms",
        f"event_time_ms + {_VISIT_IMPACT_RANGE_MS} AS end_ms",
    )
    join_keys = ["player_id", "cell"]
    affected_buckets = materialize(
        _explode_time_buckets(impact_ranges).select(*join_keys).distinct()
    )

    def filter_affected(visits: DataFrame) -> DataFrame:
        return (
            lookup(
                _explode_time_buckets(visits.drop("visit_no")),
                affected_buckets,
                join_keys,
                "left_semi",
            )
            .drop("cell")
            .distinct()
        )

    def get_time_ranges(buckets: DataFrame) -> list[tuple[int, int]]:
        return compute_covering_ranges(
            buckets,
            f"cell * {_VISIT_IMPACT_RANGE_MS} + {_VISIT_IMPACT_RANGE_MS // 2}",
            margin=_VISIT_IMPACT_RANGE_MS // 2,
        )

    stored_visits = materialize(
        filter_affected(
            increment.stored(VISITS).where(
                overlap_predicate(
                    get_time_ranges(affected_buckets), "start_ms", "end_ms"
                )
            )
        )
    )
    required_buckets = materialize(
        affected_buckets.union(
            _explode_time_buckets(stored_visits).select(*join_keys)
        ).distinct()
    )
    history = increment.stored(STATUS_EVENTS).where(
        overlap_predicate(get_time_ranges(required_buckets), "event_time_ms")
    )
    stored_events = lookup(
        history.withColumn("cell", floor_div("event_time_ms", _VISIT_IMPACT_RANGE_MS)),
        required_buckets,
        join_keys,
        "left_semi",
    )
    rebuilt_visits = filter_affected(
        merge_sessions_into_visits(
            build_sessions(
                materialize(new_events.unionByName(stored_events.drop("cell")))
            )
        )
    )
    signed_visits = rebuilt_visits.withColumn("sign", lit(1)).unionByName(
        stored_visits.withColumn("sign", lit(-1))
    )
    return (
        signed_visits.groupBy(*stored_visits.columns)
        .agg(F.sum("sign").alias("sign"))
        .where("sign != 0")
    )


def _update_visits(arrivals: LandedBatch, increment: Increment) -> None:
    """Apply the result of `_compute_visit_changes` and renumber each player's visits from the first change onward."""
    increment.meanwhile(lambda: increment.upsert(STATUS_EVENTS, arrivals.new))
    if increment.is_first:
        stored_visits = increment.replace(
            VISITS, merge_sessions_into_visits(build_sessions(arrivals.new))
        )
        increment.replace(
            VISIT_TOTALS,
            stored_visits.groupBy("player_id").agg(count("*").alias("visits")),
        )
        return
    changes = materialize(_compute_visit_changes(arrivals.new, increment))
    [[earliest_ms]] = changes.agg(F.min("end_ms")).collect()
    if earliest_ms is None:
        return
    player_totals = materialize(
        changes.groupBy("player_id")
        .agg(F.min("end_ms").alias("changed_ms"), F.sum("sign").alias("gained"))
        .join(
            prune_by_key(increment.stored(VISIT_TOTALS), changes, "player_id"),
            "player_id",
            "left",
        )
        .selectExpr("player_id", "changed_ms", "coalesce(visits, 0) + gained AS visits")
    )
    increment.meanwhile(lambda: increment.upsert(VISIT_TOTALS, player_totals))
    retracted_visits = changes.where("sign < 0")
    retained_visits = (
        increment.stored(VISITS)
        .where(f"end_ms >= {earliest_ms}L")
        .join(retracted_visits, list(VISITS.key), "left_anti")
    )
    current_visits = retained_visits.drop("visit_no").unionByName(
        changes.where("sign > 0").drop("sign")
    )
    visits_to_renumber = materialize(
        lookup(current_visits, player_totals, ["player_id"]).where(
            "end_ms >= changed_ms"
        )
    )
    ranked_visits = scan(
        visits_to_renumber,
        ["end_ms"],
        key=["player_id"],
        nth=running_count(),
        total=key_total("1"),
    )
    increment.upsert(
        VISITS,
        ranked_visits.withColumn("visit_no", expr("visits - total + nth")),
        removed=retracted_visits,
    )


def player_visits_stream(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Maintain a table of visits, which are sessions merged across short disconnects.

    The table is updated when a late event extends, splits, merges or renumbers visits.
    """
    run = run or Run.one_off(spark)
    process_stream(
        _read_event_stream(spark, data_dir, run, "ONLINE", "OFFLINE").drop(
            "record_name"
        ),
        run,
        _update_visits,
    )
    return VISITS.read(spark, run.output)


def _update_reconnects(arrivals: LandedBatch, increment: Increment) -> None:
    """Match new logouts to logins, and rematch stored logouts that a new login could affect.

    Time buckets are as wide as the reconnect limit, so those logouts fall in a new event's bucket
    or the previous one, and their candidate logins at most one bucket after the new event's.
    """
    increment.meanwhile(lambda: increment.upsert(STATUS_EVENTS, arrivals.new))
    events = arrivals.new.withColumn("restate", lit(True))
    if not increment.is_first:
        time_bucket = floor_to("event_time_ms", MAX_RECONNECT_MS)
        nearby_buckets = materialize(
            arrivals.new.withColumn(
                "shift",
                expr(f"explode(array(-{MAX_RECONNECT_MS}, 0, {MAX_RECONNECT_MS}))"),
            )
            .groupBy("player_id", (time_bucket + col("shift")).alias("cell"))
            .agg(expr("bool_or(shift <= 0) AS restate"))
        )
        history = prune_by_range(
            increment.stored(STATUS_EVENTS),
            arrivals.new,
            "event_time_ms",
            margin=2 * MAX_RECONNECT_MS,
        )
        history = history.withColumn("cell", time_bucket)
        events = materialize(
            events.unionByName(
                lookup(history, nearby_buckets, ["player_id", "cell"]).drop("cell")
            )
        )
    increment.upsert(
        RECONNECTS, match_reconnects(events, MAX_RECONNECT_MS).where("restate")
    )


def reconnects_stream(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Match each logout to a login in the next 20 seconds to distinguish dropped connections from real logouts."""
    run = run or Run.one_off(spark)
    process_stream(
        _read_event_stream(spark, data_dir, run, "ONLINE", "OFFLINE").drop(
            "record_name"
        ),
        run,
        _update_reconnects,
    )
    return RECONNECTS.read(spark, run.output)


def _get_periods_to_recompute(
    new_periods: DataFrame, increment: Increment
) -> DataFrame:
    """Return each affected player's latest stored period, or all their periods if a new event precedes it."""
    if increment.is_first:
        return STATUS_PERIODS.empty(increment.spark)
    earliest_times = new_periods.groupBy("player_id").agg(
        F.min("first_ms").alias("new_ms")
    )
    latest_periods = materialize(
        prune_by_key(increment.stored(LATEST_PERIODS), new_periods, "player_id").join(
            earliest_times, "player_id"
        )
    )
    full_histories = prune_by_key(
        increment.stored(STATUS_PERIODS),
        latest_periods.where("new_ms < first_ms"),
        "player_id",
    )
    return materialize(
        latest_periods.where("new_ms >= first_ms")
        .drop("new_ms")
        .unionByName(full_histories)
    )


def _update_alerts(arrivals: LandedBatch, increment: Increment) -> None:
    """Recompute the alerts affected by new events, and emit pending alerts whose deadline has passed.

    A login followed by six hours of inactivity is the last event of its six-hour period, and the
    next event is the first of a later period. The state therefore only needs the first and last
    event per player and period.
    """
    [[max_arrival_ms]] = arrivals.new.selectExpr(
        "unix_millis(max(arrived_at))"
    ).collect()
    increment.state["clock_ms"] = now_ms = max(
        increment.state.get("clock_ms", max_arrival_ms), max_arrival_ms
    )

    new_periods = materialize(
        arrivals.new.where("player_id IS NOT NULL")
        .groupBy(
            "player_id", floor_div("event_time_ms", STALE_AFTER_MS).alias("period")
        )
        .agg(
            F.min("event_time_ms").alias("first_ms"),
            expr(f"max({_STATUS_STRUCT_SQL}) AS latest"),
        )
    )
    stored_periods = _get_periods_to_recompute(new_periods, increment)
    periods = materialize(
        new_periods.withColumn("is_new", lit(True))
        .unionByName(stored_periods, allowMissingColumns=True)
        .repartition("player_id")
        .groupBy("player_id", "period")
        .agg(
            F.min("first_ms").alias("first_ms"),
            F.max("latest").alias("latest"),
            F.max("is_new").alias("is_new"),
        )
        .withColumn(
            "next_event_ms",
            lead("first_ms").over(Window.partitionBy("player_id").orderBy("period")),
        )
    )
    recomputed_login_ids = stored_periods.where("latest.event_type = 'ONLINE'").select(
        "latest.record_id"
    )
    candidate_alerts = (
        periods.withColumn(
            "deadline_ms", expr(f"latest.event_time_ms + {STALE_AFTER_MS}")
        )
        .where(
            "latest.event_type = 'ONLINE' AND (next_event_ms IS NULL OR next_event_ms > deadline_ms)"
        )
        .select("latest.record_id", "player_id", "deadline_ms", "next_event_ms")
        .unionByName(
            increment.stored(PENDING_ALERTS).join(
                recomputed_login_ids, "record_id", "left_anti"
            )
        )
    )
    increment.meanwhile(
        lambda: increment.upsert(STATUS_PERIODS, periods.where("is_new"))
    )
    increment.meanwhile(
        lambda: increment.upsert(
            LATEST_PERIODS, periods.where("is_new AND next_event_ms IS NULL")
        )
    )
    increment.meanwhile(
        lambda: increment.replace(
            PENDING_ALERTS, candidate_alerts.where(f"deadline_ms > {now_ms}")
        )
    )
    increment.upsert(
        STALE_ALERTS,
        candidate_alerts.where(f"deadline_ms <= {now_ms}"),
        removed=recomputed_login_ids,
    )


def stale_online_alerts_stream(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Alert on logins followed by six hours of inactivity, since missing logouts inflate the online count.

    Deadlines are checked against the latest arrival time across all record types. A late event
    within the six-hour window retracts the alert.
    """
    run = run or Run.one_off(spark)
    records = (
        TOPIC_RECORDS.stream(spark, data_dir, run.files_per_batch)
        .withColumn("event_type", event_type_column())
        .withColumn(
            "player_id",
            expr(
                f"if({IS_EVENT} AND event_type != 'REGISTERED', lower(player_id), NULL)"
            ),
        )
        .select("record_id", "arrived_at", "event_type", "event_time_ms", "player_id")
    )
    process_stream(records, run, _update_alerts)
    return STALE_ALERTS.read(spark, run.output)
