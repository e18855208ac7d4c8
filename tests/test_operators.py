"""Skew-resistant operators match their native Spark equivalents and distribute work across partitions."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    spark_partition_id,
    timestamp_millis,
    try_add,
)

from lobbyflow.operators.clustering import refine_clusters, standardize
from lobbyflow.operators.lookup import fits_broadcast, lookup
from lobbyflow.operators.ordered import (
    SlicedOrder,
    lead_value,
    key_total,
    lag_non_null,
    running_count,
    running_max,
    running_min,
    running_sum,
    scan,
)
from lobbyflow.operators.ranking import (
    nearest_rank_percentile,
    cumulative_histogram,
    top_per_group,
)
from lobbyflow.operators.windows import EVENT_WINDOWS, SlidingWindows
from lobbyflow.plans.offline import (
    count_players_per_window,
    offline_player_windows,
    rewindow,
)
from lobbyflow.session import create_local_dataframe
from tests.support.results import get_physical_plan, collect_sorted_rows

MEASURES = {
    "nth": (running_count(), "count(*) OVER (ROWS UNBOUNDED PRECEDING)"),
    "total": (running_sum("v"), "sum(v) OVER (ROWS UNBOUNDED PRECEDING)"),
    "high": (running_max("v"), "max(v) OVER (ROWS UNBOUNDED PRECEDING)"),
    "low": (running_min("v"), "min(v) OVER (ROWS UNBOUNDED PRECEDING)"),
    "whole": (
        key_total("v"),
        "sum(v) OVER (ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)",
    ),
    "before": (lag_non_null("v"), "lag(v) IGNORE NULLS OVER ()"),
    "after": (lead_value("id"), "lead(id) OVER ()"),
}


@pytest.fixture(scope="module")
def skewed(strained_spark):
    """Build a DataFrame where half the rows share a key, half of those share a timestamp, and values have long null runs."""
    rng = random.Random(0)
    rows = [
        (
            row_id,
            rng.choice(["hot", "hot", "warm", f"cold{rng.randrange(200)}"]),
            rng.choice([5, rng.randrange(-50, 50)]),
            rng.randrange(-9, 9) if row_id % 1000 < 300 else None,
        )
        for row_id in range(3000)
    ]
    return create_local_dataframe(
        strained_spark, rows, "id BIGINT, k STRING, t BIGINT, v BIGINT"
    )


def largest_partition_share(df):
    sizes = [
        size
        for _, size in collect_sorted_rows(
            df.groupBy(spark_partition_id()).agg(count(try_add("id", "nth")))
        )
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("key", [[], ["k"], ["id"]])
@pytest.mark.parametrize("sampled_from", ["true", "t > 20", "false"])
def test_scan_matches_native_window_for_any_slice_boundaries(skewed, key, sampled_from):
    order = SlicedOrder.sampled(skewed.where(sampled_from), ["t", "id"], key)
    actual_df = order.scan(
        skewed, **{name: measure for name, (measure, _) in MEASURES.items()}
    )
    over_clause = f"OVER (PARTITION BY {', '.join(key) or 0} ORDER BY t, id "
    expected_df = skewed.selectExpr(
        "id",
        *(sql_expr.replace("OVER (", over_clause) for _, sql_expr in MEASURES.values()),
    )
    assert collect_sorted_rows(
        actual_df.select("id", *MEASURES)
    ) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize("key", [[], ["k"]])
def test_scan_distributes_hot_key_and_timestamp_across_partitions(skewed, key):
    assert (
        largest_partition_share(scan(skewed, ["t", "id"], key, nth=running_count()))
        < 0.08
    )


def test_scan_without_skew_uses_single_native_window(spark):
    df = spark.range(100_000).selectExpr("id", "id % 1000 AS k")
    plan = get_physical_plan(scan(df, ["id"], ["k"], nth=running_count()))
    assert plan.count("Exchange") == 1 and "Join" not in plan


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_native_join(skewed, how):
    lookup_df = skewed.where("k != 'warm'").groupBy("k", expr("t > 0 AS late")).count()
    assert collect_sorted_rows(
        lookup(skewed, lookup_df, ["k"], how)
    ) == collect_sorted_rows(skewed.join(lookup_df, "k", how))


def test_lookup_too_large_to_broadcast_distributes_hot_key(strained_spark):
    df = strained_spark.range(600_000).selectExpr(
        "id", "if(id % 10 = 0, id, 0) AS k", "xxhash64(id) AS ballast"
    )
    joined_df = lookup(
        df,
        strained_spark.range(0, 600_000, 10).selectExpr("id AS k", "1 AS one"),
        ["k"],
    )
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert (
        largest_partition_share(joined_df.withColumn("nth", expr("ballast % 2 + one")))
        < 0.6
    )


def test_fits_broadcast_checks_byte_size_not_just_row_count(spark):
    assert fits_broadcast(spark.range(1000).selectExpr("repeat('x', 10) AS text"))
    assert not fits_broadcast(
        spark.range(1000).selectExpr("array(repeat('x', 40000)) AS texts")
    )


def test_top_per_group_applies_limit_before_shuffle(skewed):
    plan = get_physical_plan(top_per_group(skewed, ["k"], ["t", "id"], 3))
    assert "Partial" in plan[plan.index("Exchange") :]


def test_percentiles_are_exact(skewed):
    actual_df = (
        cumulative_histogram(skewed, ["k"], "v")
        .groupBy("k")
        .agg(nearest_rank_percentile("v", 50), nearest_rank_percentile("v", 99))
    )
    native_percentiles = [
        expr(f"percentile_disc({quantile}) WITHIN GROUP (ORDER BY v)")
        for quantile in (0.5, 0.99)
    ]
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(
        skewed.groupBy("k").agg(*native_percentiles)
    )


@pytest.mark.parametrize(
    "windows", [SlidingWindows(4, 1), SlidingWindows(3, 3), SlidingWindows(80, 2)]
)
def test_presence_matches_native_window_aggregation(skewed, windows):
    window = F.window(
        timestamp_millis("t"),
        f"{windows.size_ms} milliseconds",
        f"{windows.slide_ms} milliseconds",
    )
    expected_df = skewed.groupBy(window, "k").agg(expr("count_if(v > 6) > 0 AS high"))
    actual_df = windows.presence(skewed, "t", "k", high="v > 6")
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(
        expected_df.selectExpr("unix_millis(window.start)", "k", "high")
    )


def test_rewindow_spreads_single_logout_over_seven_windows(spark):
    logouts_df = spark.sql("SELECT 7000L AS event_time_ms, 'a' AS player_id")
    assert [
        start for start, _ in collect_sorted_rows(offline_player_windows(logouts_df))
    ] == [-10_000, -5000, 0, 5000]
    counts = collect_sorted_rows(
        rewindow(count_players_per_window(offline_player_windows(logouts_df)), "n")
    )
    assert counts == [
        (-10_000 + 5000 * i, 10_000 + 5000 * i, n)
        for i, n in enumerate([1, 2, 3, 4, 3, 2, 1])
    ]


def test_adjacent_windows_merge_into_one_run(spark):
    windows_df = spark.sql(
        "SELECT explode(array(0L, 5000, 25000, 50000)) AS window_start"
    )
    assert collect_sorted_rows(EVENT_WINDOWS.merge_runs(windows_df)) == [
        (0, 0, 4),
        (5000, 0, 1),
        (25_000, 0, 4),
        (50_000, 50_000, 4),
    ]


@pytest.mark.parametrize("size_ms, slide_ms", [(20, 0), (20, 3), (5, 20)])
def test_window_size_must_be_multiple_of_slide(size_ms, slide_ms):
    with pytest.raises(ValueError, match="multiple of its slide"):
        SlidingWindows(size_ms, slide_ms)


def test_refine_clusters_recovers_from_poor_initialization(spark):
    points_df = spark.range(90).selectExpr(
        "id", "if(id < 70, id, id + 900) AS x", "3 AS flat", "int(id >= 20) AS cluster"
    )
    scaled_df = standardize(points_df, ["x", "flat"])
    _, x, flat, cluster = np.array(
        collect_sorted_rows(
            refine_clusters(scaled_df, ["x", "flat"], "cluster", settled_share=1)
        )
    ).T
    assert (x.mean(), x.std()) == pytest.approx((0, 1))
    assert not flat.any()
    assert cluster.tolist() == [0] * 70 + [1] * 20
