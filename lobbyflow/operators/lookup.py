"""Lookup joins that handle heavily skewed join keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    desc,
    explode,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from lobbyflow import settings
from lobbyflow.storage import materialize

_MAX_SALTS = 1024
_SAMPLES_PER_HOT_KEY = 16
_BYTES_PER_FIELD = 16


def lookup(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` with few rows per key, using an inner, left, semi or anti join.

    ``table`` is materialized and its size estimated. If it is small it is broadcast, which avoids shuffling
    ``rows``. Otherwise both sides are shuffled, with the hot keys of ``rows`` salted across many tasks.
    The join keys must have the same types on both sides.
    """
    table = materialize(table)
    join = _broadcast_join if fits_broadcast(table) else _salted_join
    return join(rows, table, on, how)


def make_bounded_lookup(largest_table: DataFrame) -> Callable[..., DataFrame]:
    """Choose a join function once for a loop whose lookup tables never exceed ``largest_table`` in size."""
    return _broadcast_join if fits_broadcast(largest_table) else lookup


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the estimated size of ``table`` is within `settings.MAX_BROADCAST_BYTES`."""
    size_exprs = [f"{_BYTES_PER_FIELD * len(table.schema)}L"]
    for field in table.schema:
        if isinstance(
            field.dataType, (StringType, BinaryType, ArrayType, MapType, StructType)
        ):
            size_exprs.append(
                f"coalesce(octet_length(cast(`{field.name}` as string)), 0)"
            )
    [[size_bytes]] = table.selectExpr(
        f"coalesce(sum({' + '.join(size_exprs)}), 0)"
    ).collect()
    return size_bytes <= settings.MAX_BROADCAST_BYTES.get(table.sparkSession)


def _broadcast_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    return rows.join(broadcast(table), list(on), how)


def _find_hot_keys(key_hashes: DataFrame, at_most: int) -> list[int]:
    """Return the most frequent ``key_hash`` values that are worth salting, estimated from a sample."""
    fraction = min(
        1.0, _SAMPLES_PER_HOT_KEY / settings.MIN_SLICE_ROWS.get(key_hashes.sparkSession)
    )
    counts = key_hashes.sample(fraction=fraction, seed=1).groupBy("key_hash").count()
    hot_keys = (
        counts.where(f"count >= {_SAMPLES_PER_HOT_KEY}")
        .orderBy(desc("count"))
        .limit(at_most)
    )
    return [row.key_hash for row in hot_keys.collect()]


def _salted_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join with hot keys salted, replicating only those keys' lookup rows for every salt.

    The salt is derived from the row's input partition ID. Unlike a row hash, this also spreads
    exact duplicates, and unlike a random number, it is stable across task retries.
    """
    num_salts = min(4 * settings.SHUFFLE_PARTITIONS.get(rows.sparkSession), _MAX_SALTS)
    key_hash = xxhash64(*on)
    is_hot = key_hash.isin(
        _find_hot_keys(rows.select(key_hash.alias("key_hash")), at_most=num_salts)
    )
    salt = when(is_hot, spark_partition_id() % num_salts).otherwise(0)
    exploded_salts = explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0)))
    return (
        rows.withColumn("_salt", salt)
        .join(
            table.withColumn("_salt", exploded_salts).hint("merge"), [*on, "_salt"], how
        )
        .drop("_salt")
    )
