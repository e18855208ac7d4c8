"""Player activity metrics: active players, retention, growth and streaks.

A player is active on the UTC day of each of their logins. Logins are first reduced to one row
per player and day or week, so a per-player window is bounded by the date range regardless of
how many events that player sent.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    expr,
    inline,
    lag,
    lead,
    least,
    lit,
    row_number,
    trunc,
    unix_date,
    when,
)

from lobbyflow.functions.clock import (
    DAY_MS,
    WEEK_MS,
    floor_div,
    utc_day,
    utc_hour_of_day,
)
from lobbyflow.operators.lookup import lookup
from lobbyflow.operators.ranking import nearest_rank_percentile, cumulative_histogram
from lobbyflow.sources.records import (
    EVENT_TYPES,
    get_arrival_range_ms,
    read_dated_events,
)

WEEK_DAYS = 7
MONTH_DAYS = 28
RETENTION_DAYS = (1, 3, 7, 14, 28)

# Sentinel values that mark a rolled-up dimension in subtotal rows.
_ROLLUP_SENTINELS = {"weekday": -1, "hour_of_day": -1, "event_type": "ALL"}


def active_days(logins: DataFrame) -> DataFrame:
    """Deduplicate logins to one row per ``player_id`` and ``event_day``."""
    return logins.select(
        "player_id", utc_day("event_time_ms").alias("event_day")
    ).distinct()


def _player_window(period_col: str = "event_day") -> WindowSpec:
    return Window.partitionBy("player_id").orderBy(period_col)


def _last_arrival_day(spark: SparkSession, data_dir: str) -> Column:
    _, last_ms = get_arrival_range_ms(spark, data_dir)
    return utc_day(f"{last_ms}L")


def active_players_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active players per day and over the trailing 7 and 28 days (DAU, WAU and MAU).

    Each active day is forward-filled until the player's next one. Each player then appears at most
    once per day, so the rolling distinct counts reduce to sums.
    """
    days_until_next = datediff(lead("event_day").over(_player_window()), "event_day")
    return (
        active_days(read_dated_events(spark, data_dir, "ONLINE"))
        .withColumn("stands_for", least(days_until_next, lit(MONTH_DAYS)))
        .groupBy("event_day", "stands_for")
        .agg(count("*").alias("players"))
        .withColumn("age", expr("explode(sequence(0, stands_for - 1))"))
        .groupBy(expr("date_add(event_day, age) AS event_day"))
        .agg(
            expr("sum(if(age = 0, players, 0)) AS daily_players"),
            expr(f"sum(if(age < {WEEK_DAYS}, players, 0)) AS weekly_players"),
            F.sum("players").alias("monthly_players"),
        )
        .where("daily_players > 0")
        .withColumn("stickiness", expr("daily_players / monthly_players"))
    )


def registration_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each daily registration cohort active exactly 1, 3, 7, 14 and 28 days later.

    Days past the end of the data are omitted rather than reported as zero.
    """
    cohort_day = F.min(when(col("registered"), col("event_day"))).over(
        Window.partitionBy("player_id")
    )
    retention_structs = ", ".join(
        f"struct({days} AS day_offset, count_if(active AND age = {days}) AS retained)"
        for days in RETENTION_DAYS
    )
    return (
        read_dated_events(spark, data_dir, "REGISTERED", "ONLINE")
        .groupBy("player_id", utc_day("event_time_ms").alias("event_day"))
        .agg(
            expr("bool_or(event_type = 'REGISTERED') AS registered"),
            expr("bool_or(event_type = 'ONLINE') AS active"),
        )
        .withColumn("cohort_day", cohort_day)
        .withColumn("age", datediff("event_day", "cohort_day"))
        .where("age >= 0")
        .groupBy("cohort_day")
        .agg(
            expr("count_if(age = 0) AS cohort_size"),
            expr(f"array({retention_structs}) AS offsets"),
        )
        .select("cohort_day", "cohort_size", inline("offsets"))
        .where(
            expr("date_add(cohort_day, day_offset)")
            <= _last_arrival_day(spark, data_dir)
        )
        .selectExpr(
            "cohort_day",
            "day_offset",
            "cohort_size",
            "retained",
            "retained / cohort_size AS share",
        )
    )


def registration_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each daily cohort's funnel: registration, first login within a day, return 1 to 7 days after that."""
    registrations = (
        read_dated_events(spark, data_dir, "REGISTERED")
        .groupBy("player_id")
        .agg(F.min("event_time_ms").alias("registered_ms"))
    )
    events = read_dated_events(spark, data_dir, "REGISTERED", "ONLINE").selectExpr(
        "player_id", "if(event_type = 'ONLINE', event_time_ms, NULL) AS login_ms"
    )
    # The return period is longer than a day, so if it contains any login it also contains the first
    # or last login of some day. Only those two need to be kept per day.
    login_days = (
        lookup(events, registrations, ["player_id"])
        .where("login_ms IS NULL OR login_ms >= registered_ms")
        .groupBy("player_id", "registered_ms", floor_div("login_ms", DAY_MS))
        .agg(F.min("login_ms").alias("earliest"), F.max("login_ms").alias("latest"))
        .withColumn(
            "first_login", F.min("earliest").over(Window.partitionBy("player_id"))
        )
    )
    in_return_period = f"- first_login BETWEEN {DAY_MS} AND {WEEK_MS}"
    players = (
        login_days.groupBy("player_id", "registered_ms", "first_login")
        .agg(
            expr(
                f"bool_or(earliest {in_return_period} OR latest {in_return_period}) AS came_back"
            )
        )
        .select(
            utc_day("registered_ms").alias("cohort_day"),
            expr(
                f"if(first_login - registered_ms <= {DAY_MS}, first_login - registered_ms, NULL) AS wait_ms"
            ),
            "came_back",
        )
    )
    returned_count = expr("count_if(came_back AND wait_ms IS NOT NULL) AS returned")
    return (
        cumulative_histogram(players, ["cohort_day"], "wait_ms", returned_count)
        .groupBy("cohort_day")
        .agg(
            F.sum("frequency").alias("registered"),
            F.max("ranked").alias("logged_in"),
            F.sum("returned").alias("returned"),
            nearest_rank_percentile("wait_ms", 50).alias("median_wait_ms"),
        )
    )


def weekly_growth_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the weekly change in active players into new, retained, reactivated and churned players."""
    week_window = _player_window("week")
    active_weeks = (
        read_dated_events(spark, data_dir, "ONLINE")
        .select("player_id", trunc(utc_day("event_time_ms"), "week").alias("week"))
        .distinct()
        .select(
            "week",
            datediff("week", lag("week").over(week_window)).alias("since_last"),
            datediff(lead("week").over(week_window), "week").alias("until_next"),
        )
    )
    transitions_sql = f"""stack(2,
        week, CASE WHEN since_last IS NULL THEN 'first_time'
                   WHEN since_last = {WEEK_DAYS} THEN 'retained'
                   ELSE 'came_back' END,
        date_add(week, {WEEK_DAYS}), if(until_next <=> {WEEK_DAYS}, NULL, 'lost')
    ) AS (week_start, movement)"""
    return (
        active_weeks.selectExpr(transitions_sql)
        .where(col("week_start") <= _last_arrival_day(spark, data_dir))
        .groupBy("week_start")
        .agg(
            expr("count_if(movement != 'lost') AS active"),
            *(
                expr(f"count_if(movement = '{movement}') AS {movement}")
                for movement in ("first_time", "retained", "came_back", "lost")
            ),
        )
    )


def player_day_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each player's longest streak of consecutive active days, breaking ties by earliest start."""
    return (
        active_days(read_dated_events(spark, data_dir, "ONLINE"))
        .withColumn(
            "streak", unix_date("event_day") - row_number().over(_player_window())
        )
        .groupBy("player_id", "streak")
        .agg(count("*").alias("days"), F.min("event_day").alias("first_day"))
        .groupBy("player_id")
        .agg(
            F.sum("days").alias("active_days"),
            count("*").alias("streaks"),
            F.max("days").alias("longest_days"),
            expr("min_by(first_day, struct(-days, first_day)) AS longest_start"),
        )
    )


def _count_players_per_cell(events: DataFrame) -> DataFrame:
    """Count the distinct ``players`` in every cube cell, shuffling only one row per player.

    That row has a bitmask of active hours per weekday and event type, and a subtotal is the bitwise OR
    of the relevant masks. A distinct count in the cube itself would shuffle each player once per cell.
    """
    weekdays = range(1, WEEK_DAYS + 1)
    event_types = EVENT_TYPES.values()
    day_sets = {day: [day] for day in weekdays} | {
        _ROLLUP_SENTINELS["weekday"]: weekdays
    }
    type_sets = {type_name: [type_name] for type_name in event_types} | {
        _ROLLUP_SENTINELS["event_type"]: event_types
    }

    def build_cell_sql(weekday: int, event_type: str) -> str:
        masks = (
            f"bit_or(if(weekday = {day} AND event_type = '{type_name}', shiftleft(1, hour_of_day), 0))"
            for day, type_name in product(day_sets[weekday], type_sets[event_type])
        )
        return f"struct({weekday} AS weekday, '{event_type}' AS event_type, {' | '.join(masks)} AS hours)"

    return (
        events.groupBy("player_id")
        .agg(
            expr(
                f"array({', '.join(build_cell_sql(*cell) for cell in product(day_sets, type_sets))}) AS cells"
            )
        )
        .select(inline("cells"))
        .where("hours != 0")
        .withColumn("hour_of_day", expr("explode(sequence(-1, 23))"))
        .where("if(hour_of_day < 0, true, getbit(hours, hour_of_day) = 1)")
        .groupBy(*_ROLLUP_SENTINELS)
        .agg(count("*").alias("players"))
    )


def activity_by_weekday_and_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and distinct players by weekday, hour and event type, with all subtotals.

    Monday is 1. In subtotal rows, a rolled-up weekday or hour is -1 and a rolled-up event type is ``ALL``.
    """
    events = read_dated_events(spark, data_dir).select(
        (F.weekday(utc_day("event_time_ms")) + 1).alias("weekday"),
        utc_hour_of_day("event_time_ms").alias("hour_of_day"),
        "event_type",
        "player_id",
    )
    counts = (
        events.groupBy(*_ROLLUP_SENTINELS)
        .count()
        .cube(*_ROLLUP_SENTINELS)
        .agg(F.sum("count").alias("events"))
    )
    return counts.fillna(_ROLLUP_SENTINELS).join(
        _count_players_per_cell(events), list(_ROLLUP_SENTINELS)
    )
