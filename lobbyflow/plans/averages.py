"""Integer averages over each key's stored values.

Sums are exact beyond 64 bits, and averages are truncated toward zero.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from lobbyflow.functions.exact import truncated_integer_mean, widen
from lobbyflow.operators.ordered import (
    WindowMeasure,
    SlicedOrder,
    running_count,
    running_sum,
)
from lobbyflow.sources.tables import KEYED_VALUES
from lobbyflow.sources.values import create_keyed_values, filter_valid_values


def _scan_keys(df: DataFrame, **measures: WindowMeasure) -> DataFrame:
    """Compute measures over each key's deduplicated values. Boundaries are sampled before the deduplication shuffle."""
    valid_df = filter_valid_values(df)
    return SlicedOrder.sampled(valid_df, ["seq_no"], key=["stream_key"]).scan(
        valid_df.distinct(), **measures
    )


def block_averages(df: DataFrame, size: int) -> DataFrame:
    """Sum and average each key's consecutive blocks of ``size`` values; a partial last block has a null average."""
    return (
        _scan_keys(df, nth=running_count())
        .groupBy("stream_key", expr(f"(nth - 1) div {size} + 1 AS block_no"))
        .agg(
            expr("int(count(*)) AS n"),
            F.max("seq_no").alias("last_seq_no"),
            expr(f"sum({widen('stream_value')}) AS total"),
        )
        .withColumn(
            "average",
            expr(f"if(n = {size}, {truncated_integer_mean('total', size)}, NULL)"),
        )
    )


def pair_averages(df: DataFrame) -> DataFrame:
    """Average every two values per key, matching the streaming job's output for the same rows."""
    return (
        block_averages(df, 2)
        .where("average IS NOT NULL")
        .selectExpr(
            "stream_key", "block_no AS pair_no", "last_seq_no AS seq_no", "average"
        )
    )


def pair_average_inline(
    spark: SparkSession, pairs: Sequence[tuple[int, int]]
) -> DataFrame:
    """Average every two values per key in a short list of (key, value) pairs, as a demo of the job."""
    return pair_averages(create_keyed_values(spark, pairs))


def block_average_batch(spark: SparkSession, data_dir: str, size: int = 5) -> DataFrame:
    """Average every ``size`` values per key, and report the partial blocks a stream would still hold in state."""
    return block_averages(KEYED_VALUES.read(spark, data_dir), size)


def running_average_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each key's running count, sum and average after every value."""
    totals = _scan_keys(
        KEYED_VALUES.read(spark, data_dir),
        n=running_count(),
        total=running_sum(widen("stream_value")),
    )
    return totals.selectExpr(
        "seq_no",
        "stream_key",
        "n",
        "total",
        f"{truncated_integer_mean('total', 'n')} AS average",
    )
