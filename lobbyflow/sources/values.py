"""Keyed 64-bit values, ordered by sequence number."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from lobbyflow.session import create_local_dataframe
from lobbyflow.sources.tables import KEYED_VALUES


def filter_valid_values(df: DataFrame) -> DataFrame:
    """Drop rows with a null key or value."""
    return df.where("stream_key IS NOT NULL AND stream_value IS NOT NULL")


def create_keyed_values(
    spark: SparkSession, pairs: Iterable[tuple[int, int]]
) -> DataFrame:
    """Create a DataFrame from a short list of (key, value) pairs, assigning ``seq_no`` in input order."""
    rows = [(seq_no, key, value) for seq_no, (key, value) in enumerate(pairs, start=1)]
    return create_local_dataframe(spark, rows, KEYED_VALUES.schema)
