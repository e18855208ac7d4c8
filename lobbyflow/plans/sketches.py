"""Approximate distinct player counts from one small stored theta sketch per day.

Theta sketches support both intersection and union, are exact until they reach capacity,
and are unaffected by duplicates or event order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
)

from lobbyflow.functions.clock import utc_day
from lobbyflow.plans.activity import MONTH_DAYS, WEEK_DAYS

# 2^14 hashes: at most 256 KiB per day, with a standard error of 0.8 percent.
_LG_NOMINAL_ENTRIES = 14


def build_daily_sketches(logins: DataFrame) -> DataFrame:
    """Return the ``logins`` count and a ``players`` theta sketch for each ``event_day``."""
    return logins.groupBy(utc_day("event_time_ms").alias("event_day")).agg(
        count("*").alias("logins"),
        theta_sketch_agg("player_id", _LG_NOMINAL_ENTRIES).alias("players"),
    )


def sketch_merge_aggregates() -> list[Column]:
    """Return the aggregate expressions that merge `build_daily_sketches` rows for the same day."""
    return [
        F.sum("logins").alias("logins"),
        theta_union_agg("players", _LG_NOMINAL_ENTRIES).alias("players"),
    ]


def estimate_active_players(sketches: DataFrame) -> DataFrame:
    """Estimate daily and rolling weekly active players using only the output of `build_daily_sketches`."""
    return (
        sketches.withColumn("age", expr(f"explode(sequence(0, {WEEK_DAYS - 1}))"))
        .groupBy(expr("date_add(event_day, age) AS event_day"))
        .agg(
            expr("max(if(age = 0, logins, NULL)) AS logins"),
            expr(
                "max(if(age = 0, theta_sketch_estimate(players), NULL)) AS daily_estimate"
            ),
            theta_sketch_estimate(
                theta_union_agg("players", _LG_NOMINAL_ENTRIES)
            ).alias("weekly_estimate"),
        )
        .where("logins IS NOT NULL")
    )


def estimate_player_overlap(
    sketches: DataFrame, max_days_apart: int = MONTH_DAYS
) -> DataFrame:
    """Estimate player intersection and union sizes for pairs of daily sketches within ``max_days_apart`` days."""
    first_sketches = sketches.selectExpr(
        "event_day AS first_day",
        "players AS first_players",
        f"explode(sequence(1, {max_days_apart})) AS apart",
    ).withColumn("later_day", expr("date_add(first_day, apart)"))
    later_sketches = sketches.selectExpr(
        "event_day AS later_day", "players AS later_players"
    )
    return first_sketches.join(later_sketches, "later_day").selectExpr(
        "first_day",
        "later_day",
        "theta_sketch_estimate(theta_intersection(first_players, later_players)) AS both_estimate",
        f"theta_sketch_estimate(theta_union(first_players, later_players, {_LG_NOMINAL_ENTRIES})) AS either_estimate",
    )
