"""Player segmentation and bot detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from lobbyflow.functions.clock import DAY_MS, MINUTE_MS, floor_div
from lobbyflow.operators.clustering import refine_clusters, standardize
from lobbyflow.operators.lookup import lookup
from lobbyflow.operators.ordered import key_total, lag_non_null, running_count, scan
from lobbyflow.plans.engagement import hourly_totals
from lobbyflow.plans.sessions import read_sessions
from lobbyflow.sources.records import EVENT_ORDER, read_events
from lobbyflow.storage import materialize

# Log base for bucketing login gaps. Gaps in one bucket differ by less than this factor and count as equal.
_GAP_RESOLUTION = 1.05

# Number of observed gaps at which an account can reach half of the maximum score.
_HALF_EVIDENCE_GAPS = 20

_DAY_QUARTERS = range(4)


def player_segments(spark: SparkSession, data_dir: str, segments: int = 4) -> DataFrame:
    """Cluster players by play frequency and duration, using standardised log-scaled features.

    k-means is initialised with equal-sized groups ordered by session count. This makes the result
    deterministic and never worse than that baseline split.
    """
    player_stats = materialize(
        read_sessions(spark, data_dir)
        .groupBy("player_id")
        .agg(
            count("*").alias("sessions"),
            count_distinct(floor_div("start_ms", DAY_MS)).alias("active_days"),
            F.sum("duration_ms").alias("play_ms"),
        )
    )
    feature_exprs = {
        "often": "log1p(sessions)",
        "widely": "log1p(active_days)",
        "long": f"log1p(play_ms / {MINUTE_MS})",
    }
    player_features = scan(
        player_stats,
        ["sessions", "player_id"],
        nth=running_count(),
        total=key_total("1"),
    ).selectExpr(
        *player_stats.columns,
        f"int((nth - 1) * {segments} div total) AS segment",
        *(f"{expr} AS {name}" for name, expr in feature_exprs.items()),
    )
    player_features = standardize(materialize(player_features), list(feature_exprs))
    return refine_clusters(
        player_features, list(feature_exprs), "segment", settled_share=0.98
    ).drop(*feature_exprs)


def compute_bot_scores(logins: DataFrame) -> DataFrame:
    """Compute a bot ``score`` in [0, 1] per player from three signals, each also in [0, 1].

    - ``rapid``: the fraction of logins within a minute of the previous login.
    - ``regular``: the fraction of login gaps that have the most common length.
    - ``sleepless``: logins in the least active quarter of the day, relative to a uniform distribution.

    Human players show moderate values of each signal, so the signals are cubed before being combined
    as independent probabilities (noisy-OR). One strong signal is enough, but the score is
    down-weighted for accounts with few logins.
    """
    distinct_logins = (
        scan(
            logins,
            EVENT_ORDER,
            key=["player_id"],
            before_ms=lag_non_null("event_time_ms"),
        )
        .withColumn("gap_ms", F.expr("event_time_ms - before_ms"))
        .where("NOT gap_ms <=> 0")
        .withColumn(
            "quarter", F.expr(f"pmod(event_time_ms, {DAY_MS}) div {DAY_MS // 4}")
        )
    )
    min_quarter_logins = (
        f"least({', '.join(f'sum(quarter_{quarter})' for quarter in _DAY_QUARTERS)})"
    )
    evidence_weight = f"(logins - 1) / (logins - 1 + {_HALF_EVIDENCE_GAPS})"
    combined_signal = (
        "1 - (1 - pow(rapid, 3)) * (1 - pow(regular, 3)) * (1 - pow(sleepless, 3))"
    )
    return (
        distinct_logins.groupBy(
            "player_id", F.expr(f"floor(log({_GAP_RESOLUTION}, gap_ms))")
        )
        .agg(
            count("*").alias("logins"),
            count("gap_ms").alias("gaps"),
            F.expr(f"count_if(gap_ms <= {MINUTE_MS}) AS rapid_gaps"),
            *(
                F.expr(f"count_if(quarter = {quarter}) AS quarter_{quarter}")
                for quarter in _DAY_QUARTERS
            ),
        )
        .groupBy("player_id")
        .agg(
            F.sum("logins").alias("logins"),
            F.expr("sum(rapid_gaps) / greatest(sum(gaps), 1) AS rapid"),
            F.expr("max(gaps) / greatest(sum(gaps), 1) AS regular"),
            F.expr(f"4 * {min_quarter_logins} / sum(logins) AS sleepless"),
        )
        .withColumn("score", F.expr(f"{evidence_weight} * ({combined_signal})"))
    )


def bot_account_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score accounts by how bot-like their login pattern is; see `compute_bot_scores`."""
    return compute_bot_scores(read_events(spark, data_dir, "ONLINE"))


def engagement_rate_without_bots(
    spark: SparkSession, data_dir: str, max_score: float = 0.5
) -> DataFrame:
    """Compute hourly totals and engagement rate, excluding accounts with a bot score above ``max_score``."""
    bots = (
        bot_account_scores(spark, data_dir)
        .where(col("score") > max_score)
        .select("player_id")
    )
    events = read_events(spark, data_dir).select(
        "player_id", "event_type", *EVENT_ORDER
    )
    return hourly_totals(
        materialize(lookup(events, bots, ["player_id"], "left_anti").drop("player_id"))
    )
