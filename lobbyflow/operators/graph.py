"""Connected components and PageRank of an undirected graph.

A graph is a materialized DataFrame with one row per edge, from its ``low`` to its ``high`` node.
"""

from __future__ import annotations

import math
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from lobbyflow import settings
from lobbyflow.operators.lookup import lookup, make_bounded_lookup
from lobbyflow.storage import HadoopPath, materialize, get_shared_folder

_STEPS_PER_CHECKPOINT = 6


def degrees(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its degree in ``links``."""
    return (
        edges.selectExpr("explode(array(low, high)) AS node")
        .groupBy("node")
        .agg(F.count("*").alias("links"))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the minimum node ID of its ``component``.

    Alternates the large-star and small-star operations of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), until every component is a star around its minimum node. The
    edge count never grows, and a path graph converges in a logarithmic number of iterations.
    """
    spark = edges.sparkSession
    join = make_bounded_lookup(edges)

    def find_min_neighbours(graph: DataFrame, key_col: str) -> DataFrame:
        return graph.groupBy(col("high").alias(key_col)).agg(
            F.min("low").alias("lowest")
        )

    with HadoopPath.of(spark, get_shared_folder(spark)).workspace() as temp_dir:
        for iteration in count():
            if _is_star_forest(edges):
                members = edges.selectExpr(
                    "explode(array(low, high)) AS node", "low AS component"
                )
                return materialize(members.distinct())
            large_star = join(
                edges, find_min_neighbours(edges, key_col="low"), ["low"], "left"
            ).selectExpr("coalesce(lowest, low) AS low", "high")
            small_star = join(
                large_star, find_min_neighbours(large_star, key_col="high"), ["high"]
            ).selectExpr("lowest AS low", "if(low = lowest, high, low) AS high")
            # A checkpoint would inherit the size estimate of these self-joins, whose digit count multiplies
            # each iteration until planning stalls. A Parquet round trip resets it to the actual size.
            small_star.distinct().write.parquet(f"{temp_dir}/{iteration}")
            edges = spark.read.schema(small_star.schema).parquet(
                f"{temp_dir}/{iteration}"
            )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower-ID neighbour has degree 1."""
    endpoints = edges.selectExpr(
        "stack(2, low, false, high, true) AS (node, has_lower)"
    )
    return (
        endpoints.groupBy("node")
        .agg(expr("bool_or(has_lower) AND count(*) > 1 AS inner"))
        .where("inner")
        .isEmpty()
    )


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Return each ``node`` with its degree (``links``) and PageRank ``score``. Scores average 1.

    An undirected graph has a real spectrum, which allows a momentum term: the error then shrinks by a
    factor of about 0.56 per iteration rather than 0.85, requiring under a third of the shuffles.
    Stops when no score's relative change in an iteration exceeds ``tolerance``.
    """
    momentum = 2 / (1 + math.sqrt(1 - damping**2))
    links_per_shard = settings.MIN_SLICE_ROWS.get(edges.sparkSession)
    num_shards_sql = f"links div {links_per_shard} + 1"

    nodes = materialize(degrees(edges))
    has_hubs = not nodes.where(f"links >= {links_per_shard}").isEmpty()
    out_edges = lookup(
        edges.selectExpr("stack(2, low, high, high, low) AS (node, target)"),
        nodes,
        ["node"],
    )
    # Self-loops pass each node's state through the same shuffle as its neighbours' contributions.
    sharded_edges = materialize(
        out_edges.selectExpr(
            "node",
            f"pmod(hash(target), {num_shards_sql}) AS shard",
            "target",
            "false AS own",
        ).union(nodes.selectExpr("node", "0L", "node", "true"))
    )

    def update_scores(state: DataFrame) -> DataFrame:
        if has_hubs:
            state = state.withColumn(
                "shard", expr(f"explode(sequence(0, {num_shards_sql} - 1))")
            )
        # Each iteration leaves the state partitioned by node, so without hubs this join does not shuffle it.
        messages = sharded_edges.join(
            state.hint("merge"), ["node", "shard"] if has_hubs else "node"
        )
        base_score_sql = f"{1 - damping}D + {damping}D * sum(if(own, 0, score / links))"
        return messages.groupBy(col("target").alias("node")).agg(
            expr("max(if(own, links, 0)) AS links"),
            expr(
                f"{momentum}D * ({base_score_sql}) + {1 - momentum}D * sum(if(own, before, 0)) AS score"
            ),
            expr("sum(if(own, score, 0)) AS before"),
        )

    state = nodes.selectExpr("node", "links", "1D AS score", "1D AS before")
    while True:
        for _ in range(_STEPS_PER_CHECKPOINT):
            state = update_scores(state)
        state = materialize(state)
        if state.where(f"abs(score - before) > {tolerance} * abs(score)").isEmpty():
            return state.drop("before")
