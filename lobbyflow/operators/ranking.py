"""Top-k lists and exact percentiles per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from lobbyflow.operators.ordered import key_total, running_sum, scan
from lobbyflow.storage import materialize


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in ``rank_col``.

    Spark plans a filtered row number as a partial top-k before the shuffle, so each task shuffles
    at most ``k`` rows per group regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(f"{rank_col} <= {k}")


def cumulative_histogram(
    df: DataFrame, group_cols: Sequence[str], value_col: str, *aggregates: Column
) -> DataFrame:
    """Build each group's cumulative histogram: one row per distinct ``value_col``, with any ``aggregates``.

    ``frequency`` is the value's row count, ``last_rank`` is the cumulative count in ascending order,
    and ``ranked`` is the group's non-null count. Nulls are kept but excluded from ranking.
    """
    histogram = materialize(
        df.groupBy(*group_cols, value_col).agg(
            count("*").alias("frequency"), *aggregates
        )
    )
    weight = f"if({value_col} IS NULL, 0, frequency)"
    return scan(
        histogram,
        key=group_cols,
        by=[value_col],
        last_rank=running_sum(weight),
        ranked=key_total(weight),
    )


def nearest_rank_percentile(value_col: str, percent: int) -> Column:
    """Return an aggregate over `cumulative_histogram` for the value at rank ``ceil(ranked * percent / 100)``."""
    return expr(
        f"min({value_col}) FILTER (WHERE last_rank * 100 >= ranked * {percent})"
    )
