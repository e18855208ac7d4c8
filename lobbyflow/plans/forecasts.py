"""Login forecasting, active player projection and churn prediction."""

from __future__ import annotations

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lead, lit

from lobbyflow.functions.clock import DAY_MS, HOUR_MS, WEEK_MS, floor_div
from lobbyflow.session import create_local_dataframe
from lobbyflow.sources.records import get_arrival_range_ms, read_events
from lobbyflow.storage import materialize

STATES = ("active", "lapsing", "dormant")

# A player becomes dormant this many days after their last login.
DORMANT_AFTER_DAYS = 7

_HOURS_PER_WEEK = WEEK_MS // HOUR_MS

# Fraction of the fitted weekly growth carried into the forecast.
_TREND_DAMPING = 0.8

# An hour is an outlier if it deviates by more than this fraction of its expected count plus this many standard deviations.
_OUTLIER_SHARE = 0.25
_OUTLIER_DEVIATIONS = 4

CHURN_LOOKBACK_MS = 2 * WEEK_MS
_CHURN_FEATURES = {
    "days_away": f"(cutoff_ms - max(last_ms)) / {DAY_MS}",
    "log_days_away": f"log1p((cutoff_ms - max(last_ms)) / {DAY_MS})",
    "log_active_days": "ln(count(*))",
}
_CHURN_REGULARIZATION = 0.001


def _last_week_start(last_arrival_ms: int) -> int:
    """Return the midnight cutoff that holds out the last seven calendar days of data."""
    return (last_arrival_ms // DAY_MS - 6) * DAY_MS


def engagement_projection(
    spark: SparkSession, data_dir: str, days_ahead: int = 30
) -> DataFrame:
    """Project active, lapsing and dormant player counts with a Markov chain of observed daily transitions.

    Transitions are derived from the gap between each login day and the next one (or the end of
    the data), which avoids generating a row for every player and calendar day.
    """
    first_day, last_day = (
        time_ms // DAY_MS for time_ms in get_arrival_range_ms(spark, data_dir)
    )
    dormant_days = DORMANT_AFTER_DAYS
    end_state_conditions = [
        "quiet = 0",
        f"quiet > 0 AND quiet < {dormant_days}",
        f"quiet >= {dormant_days}",
    ]
    transition_exprs = [
        [
            f"count_if(returns AND {end_state_conditions[0]})",
            "count_if(quiet > 0)",
            "0",
        ],
        [
            f"count_if(returns AND {end_state_conditions[1]})",
            f"sum(greatest(least(quiet, {dormant_days - 1}) - 1, 0))",
            f"count_if(quiet >= {dormant_days})",
        ],
        [
            f"count_if(returns AND {end_state_conditions[2]})",
            "0",
            f"sum(greatest(quiet - {dormant_days}, 0))",
        ],
    ]
    final_state_exprs = [
        f"count_if(NOT returns AND {condition})" for condition in end_state_conditions
    ]
    [counts_row] = (
        read_events(spark, data_dir, "ONLINE")
        .select("player_id", floor_div("event_time_ms", DAY_MS).alias("day"))
        .where(f"day BETWEEN {first_day} AND {last_day}")
        .distinct()
        .withColumn(
            "next_day", lead("day").over(Window.partitionBy("player_id").orderBy("day"))
        )
        .selectExpr(
            "next_day IS NOT NULL AS returns",
            f"coalesce(next_day - 1, {last_day}) - day AS quiet",
        )
        .selectExpr(
            *(
                f"coalesce({expr}, 0)"
                for row in [*transition_exprs, final_state_exprs]
                for expr in row
            )
        )
        .collect()
    )

    counts = np.array(counts_row, float).reshape(-1, len(STATES))
    transition_counts = counts[:-1]
    state_counts = counts[-1]
    row_totals = transition_counts.sum(axis=1, keepdims=True)
    transition_matrix = np.divide(
        transition_counts, row_totals, out=np.eye(len(STATES)), where=row_totals > 0
    )
    projection = [
        (day, state, float(expected))
        for day in range(days_ahead + 1)
        for state, expected in zip(
            STATES, state_counts @ np.linalg.matrix_power(transition_matrix, day)
        )
    ]
    return create_local_dataframe(
        spark, projection, "days_ahead INT, state STRING, players DOUBLE"
    )


def _replace_outliers(weeks: np.ndarray) -> np.ndarray:
    """Replace outlier hours, such as outages and launches, with the expected count estimated across weeks."""
    daily_totals = weeks.sum(axis=2) + 1
    weekly_levels = np.median(daily_totals / np.median(daily_totals, axis=0), axis=1)[
        :, None, None
    ]
    expected = weekly_levels * np.median(weeks / weekly_levels, axis=0)
    tolerance = _OUTLIER_SHARE * expected + _OUTLIER_DEVIATIONS * np.sqrt(expected + 1)
    return np.where(np.abs(weeks - expected) > tolerance, expected, weeks)


def forecast_week(history: np.ndarray) -> np.ndarray:
    """Forecast the 168 hours after ``history``, a series of hourly counts covering whole days.

    The weekly total follows a damped linear trend. Seasonality is the product of a day-of-week and
    an hour-of-day profile, which averages out most noise. It is blended with each hour's median,
    weighted by how consistent the residuals are across weeks. Each forecast is the median of a
    Poisson distribution with the resulting mean, since the median minimizes absolute error.
    """
    num_weeks = len(history) // _HOURS_PER_WEEK
    if not num_weeks:
        return (
            np.tile(history.reshape(-1, 24).mean(axis=0), 7)
            if len(history)
            else np.zeros(_HOURS_PER_WEEK)
        )
    weeks = _replace_outliers(
        history[-num_weeks * _HOURS_PER_WEEK :].reshape(num_weeks, 7, 24)
    )
    weekly_totals = weeks.sum(axis=(1, 2))
    if not weekly_totals.any():
        return np.zeros(_HOURS_PER_WEEK)

    shares = weeks[weekly_totals > 0] / weekly_totals[weekly_totals > 0, None, None]
    pooled_shares = weeks.sum(axis=0) / weekly_totals.sum()
    seasonality = np.outer(pooled_shares.sum(axis=1), pooled_shares.sum(axis=0))
    residuals = np.median(shares, axis=0) - seasonality
    noise_variance = (
        np.median(shares.var(axis=0, ddof=1)) / len(shares) * np.pi / 2
        if len(shares) > 1
        else np.inf
    )
    residual_weight = (
        max(1 - noise_variance / np.mean(residuals**2), 0) if residuals.any() else 0
    )

    slope = (
        np.polyfit(np.arange(num_weeks), weekly_totals, 1)[0] if num_weeks > 1 else 0
    )
    level = weekly_totals.mean() + slope * ((num_weeks - 1) / 2 + _TREND_DAMPING)
    return np.floor(
        np.maximum(level * (seasonality + residual_weight * residuals), 0) + 1 / 3
    ).ravel()


def login_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the distinct players logging in per hour in the last week of data from the preceding weeks.

    Spark aggregates logins into hourly counts since the first arrival, which `forecast_week`
    extrapolates. Actual and previous-week counts are included for comparison.
    """
    first_ms, last_ms = get_arrival_range_ms(spark, data_dir)
    cutoff_ms = _last_week_start(last_ms)
    start_ms = min(first_ms // DAY_MS * DAY_MS, cutoff_ms - WEEK_MS)
    hourly_counts = (
        read_events(spark, data_dir, "ONLINE")
        .where(f"event_time_ms >= {start_ms} AND event_time_ms < {cutoff_ms + WEEK_MS}")
        .groupBy(floor_div(f"event_time_ms - {start_ms}", HOUR_MS))
        .agg(count_distinct("player_id"))
    )
    series = np.zeros((cutoff_ms + WEEK_MS - start_ms) // HOUR_MS, np.int64)
    for hour, player_count in hourly_counts.collect():
        series[hour] = player_count

    history = series[:-_HOURS_PER_WEEK]
    actual = series[-_HOURS_PER_WEEK:]
    unobserved_days = max(first_ms - start_ms, 0) // DAY_MS
    rows = zip(
        range(cutoff_ms, cutoff_ms + WEEK_MS, HOUR_MS),
        actual.tolist(),
        history[-_HOURS_PER_WEEK:].tolist(),
        forecast_week(history[unobserved_days * 24 :]).tolist(),
    )
    return create_local_dataframe(
        spark,
        rows,
        "hour_start BIGINT, actual BIGINT, week_before BIGINT, forecast DOUBLE",
    )


def churn_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict which recently active players will not log in during the last week of data.

    A logistic regression is trained on earlier weekly cutoffs, whose labels were all known
    before that week began. ``churned`` is the actual outcome, included for comparison.
    """
    first_ms, last_ms = get_arrival_range_ms(spark, data_dir)
    cutoff_ms = _last_week_start(last_ms)
    # Train only on cutoffs with a complete lookback period, unless that would leave none.
    covered_weeks = (
        cutoff_ms - first_ms // DAY_MS * DAY_MS - CHURN_LOOKBACK_MS
    ) // WEEK_MS
    first_cutoff_ms = cutoff_ms - max(covered_weeks, 1) * WEEK_MS
    examples = materialize(
        _churn_examples(
            read_events(spark, data_dir, "ONLINE"), first_cutoff_ms, cutoff_ms
        )
    )
    examples = VectorAssembler(
        inputCols=list(_CHURN_FEATURES), outputCol="features"
    ).transform(examples)
    training = examples.where(f"cutoff_ms < {cutoff_ms}").withColumn(
        "label", F.expr("double(churned)")
    )
    holdout = examples.where(f"cutoff_ms = {cutoff_ms}")

    [[num_examples, num_churned]] = training.agg(
        count("*"), count_if("churned")
    ).collect()
    if num_churned in (0, num_examples):
        return holdout.select(
            "player_id",
            "churned",
            lit((num_churned + 1) / (num_examples + 2)).alias("probability"),
        )
    model = GeneralizedLinearRegression(
        family="binomial",
        regParam=_CHURN_REGULARIZATION,
        tol=1e-3,
        predictionCol="probability",
    ).fit(training)
    return model.transform(holdout).select("player_id", "churned", "probability")


def _churn_examples(
    logins: DataFrame, first_cutoff_ms: int, last_cutoff_ms: int
) -> DataFrame:
    """Build lookback features and a next-week churn label per weekly cutoff and recently active player."""
    week_start = f"last_ms - pmod(last_ms - {last_cutoff_ms}L, {WEEK_MS}L)"
    player_days = (
        logins.where(f"event_time_ms >= {first_cutoff_ms - CHURN_LOOKBACK_MS}")
        .where(f"event_time_ms < {last_cutoff_ms + WEEK_MS}")
        .groupBy("player_id", floor_div("event_time_ms", DAY_MS))
        .agg(F.max("event_time_ms").alias("last_ms"))
        .withColumn(
            "ahead_ms",
            F.expr(f"explode(sequence(0L, {CHURN_LOOKBACK_MS}L, {WEEK_MS}L))"),
        )
        .withColumn("cutoff_ms", F.expr(f"{week_start} + ahead_ms"))
        .where(f"cutoff_ms BETWEEN {first_cutoff_ms} AND {last_cutoff_ms}")
    )
    churned = F.max("last_ms").over(Window.partitionBy("player_id", "cutoff_ms")) < col(
        "cutoff_ms"
    )
    return (
        player_days.withColumn("churned", churned)
        .where("last_ms < cutoff_ms")
        .groupBy("player_id", "cutoff_ms", "churned")
        .agg(
            *(F.expr(feature).alias(name) for name, feature in _CHURN_FEATURES.items())
        )
    )
