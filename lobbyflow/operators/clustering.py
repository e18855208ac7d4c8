"""k-means from a given initial assignment, which MLlib's Python API does not support."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import avg, col, count, count_if, expr, lit


def standardize(points: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Scale each feature to mean 0 and variance 1; a constant feature becomes 0."""
    [stats] = points.selectExpr(
        *(
            f"struct(avg({name}), if(min({name}) < max({name}), stddev_pop({name}), NULL))"
            for name in feature_cols
        )
    ).collect()
    scaled = {
        name: (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, (mean, stddev) in zip(feature_cols, stats)
    }
    return points.withColumns(scaled)


def refine_clusters(
    points: DataFrame,
    feature_cols: Sequence[str],
    cluster_col: str,
    settled_share: float,
) -> DataFrame:
    """Refine the cluster assignment in ``cluster_col`` using Lloyd's algorithm.

    Each iteration is one aggregation that collects a row per cluster and never increases the sum of
    squared distances. Stops once at least ``settled_share`` of the points are nearest their own centroid.
    """

    def compute_centroids(assignment: Column, is_reassigned: Column) -> list[Row]:
        counts = [count("*").alias("members"), count_if(is_reassigned).alias("moved")]
        means = [avg(name).alias(name) for name in feature_cols]
        return points.groupBy(assignment.alias("label")).agg(*counts, *means).collect()

    def assign_nearest_centroid(centroids: list[Row]) -> Column:
        def squared_distance_sql(centroid: Row) -> str:
            return " + ".join(
                f"pow({name} - {centroid[name]!r}D, 2)" for name in feature_cols
            )

        candidates = ", ".join(
            f"struct({squared_distance_sql(c)} AS distance, {c.label} AS label)"
            for c in centroids
        )
        return expr(f"array_min(array({candidates})).label")

    assignment = col(cluster_col)
    centroids = compute_centroids(assignment, lit(False))
    while centroids:
        new_assignment = assign_nearest_centroid(centroids)
        centroids = compute_centroids(new_assignment, new_assignment != assignment)
        if sum(c.moved for c in centroids) <= (1 - settled_share) * sum(
            c.members for c in centroids
        ):
            break
        assignment = new_assignment
    return points.withColumn(cluster_col, assignment)
