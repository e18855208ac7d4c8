"""Size-balanced sharding that keeps groups of rows together, using minimax contiguous partitioning.

Groups are ordered by hash, which also randomizes the corpus order for training. A binary search finds
the minimum capacity at which greedy packing in that order fits into the requested number of shards,
and the shard boundaries are derived from that capacity.

The search collects only the total sizes of hash ranges, rather than every group. Placing boundaries
between ranges gives an upper bound on the capacity, and assuming a range can be split anywhere gives a
lower bound. Spark refines the ranges that may still contain a boundary until the bounds converge.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    get,
    greatest,
    lit,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)

from lobbyflow.llm.columns import pack_docs, text_bytes, unpack_docs
from lobbyflow.operators.ordered import running_count, scan
from lobbyflow.storage import HadoopPath, materialize

ROW_OVERHEAD_BYTES = 16

_KEY_BITS = 62
# Per-step limits on the number of ranges to split and the total number of subranges produced.
_SPLITS_PER_STEP, _RANGES_PER_STEP = 2048, 16384


class _KeyRange(NamedTuple):
    """An inclusive range of group keys and its total size. Both ``first`` and ``last`` occur in the data."""

    first: int
    last: int
    size: int


def stored_size() -> Column:
    """Return the UTF-8 byte length of ``text`` (0 if null) plus a fixed per-row overhead."""
    return text_bytes() + ROW_OVERHEAD_BYTES


def with_shards(
    docs: DataFrame,
    shards: int,
    size: Column | None = None,
    group: Column | None = None,
    tolerance: float = 0.0,
) -> DataFrame:
    """Add each row's zero-based ``shard`` and its ``slot``, a consecutive zero-based index within the shard.

    ``size`` defaults to `stored_size`; nulls and values below 1 are treated as 1. Rows in the same
    ``group`` (by default, rows with identical text) get adjacent slots ordered by id, with ties
    broken arbitrarily. Null and empty texts form a single group.
    Duplicate rows and null ids are preserved, empty input gives empty output, and other columns pass
    through unless overwritten by an added column.

    The boundaries minimize the largest shard for this ordering. A group larger than the capacity the
    other groups need gets its own shard, and the others are balanced independently of it. Trailing
    shards are left empty only if there are fewer groups than shards.

    The exact search collects O(``shards`` ** 2) ranges, regardless of the number of groups. For
    thousands of shards, set a relative ``tolerance`` such as 0.01 to allow a capacity above the optimum.
    """
    if shards < 1 or tolerance < 0:
        raise ValueError(
            "there must be at least one shard, and the tolerance cannot be negative"
        )
    group = coalesce("text", lit("")) if group is None else group
    rows = pack_docs(
        docs,
        doc_id=col("doc_id"),
        key=shiftrightunsigned(xxhash64(group), 64 - _KEY_BITS),
        size=greatest((stored_size() if size is None else size).cast("long"), lit(1)),
    )
    doc_stats = materialize(rows.drop("doc"))
    boundaries = _find_shard_boundaries(doc_stats, shards, tolerance)
    numbered = scan(
        _with_bucket_index(rows.drop("size"), boundaries, "shard"),
        key=["shard"],
        by=["key", "doc_id"],
        cut_like=_with_bucket_index(doc_stats, boundaries, "shard"),
        place=running_count(),
    )
    return unpack_docs(numbered, shard=col("shard"), slot=col("place") - 1)


def shard_and_write(
    docs: DataFrame, folder: str, shards: int, tolerance: float = 0.0
) -> None:
    """Apply `with_shards` and write the result to a new directory with `store_shards`, using a single shuffle."""
    store_shards(with_shards(docs, shards, tolerance=tolerance), folder)


def store_shards(sharded: DataFrame, folder: str) -> None:
    """Write the result of `with_shards` to a new directory as Parquet, partitioned by shard.

    A large shard is written by several tasks. Reading its files in name order yields the rows in slot order.
    Empty input produces no partition directories, but the output is still readable with the same columns.
    """
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        folder
    )
    if not HadoopPath.of(sharded.sparkSession, folder).names():
        sharded.limit(0).drop("shard").withColumn("shard", lit(0)).write.mode(
            "append"
        ).parquet(folder)


class _KeyDistribution:
    """A size histogram over ordered key ranges. A position is the cumulative size of all preceding data."""

    def __init__(self, ranges: Sequence[_KeyRange], shards: int):
        self.ranges, self.shards = ranges, shards
        self.edges = [0, *accumulate(key_range.size for key_range in ranges)]
        self.total = self.edges[-1]

    def index_at(self, position: int) -> int:
        return bisect_right(self.edges, position) - 1

    def is_divisible(self, index: int) -> bool:
        return (
            index < len(self.ranges)
            and self.ranges[index].first < self.ranges[index].last
        )

    def reach(self, start: int, capacity: int, hopeful: bool = False) -> int:
        """Return the end position of a greedily packed shard. It includes at least one range, even if oversized."""
        if start == self.total:
            return start
        end_index = self.index_at(start + capacity)
        end = (
            start + capacity
            if hopeful and self.is_divisible(end_index)
            else self.edges[end_index]
        )
        return max(end, self.edges[self.index_at(start) + 1])

    def greedy_ends(self, capacity: int, hopeful: bool = False) -> list[int]:
        ends = [self.reach(0, capacity, hopeful)]
        while len(ends) < self.shards:
            ends.append(self.reach(ends[-1], capacity, hopeful))
        return ends

    def least_capacity(self, hopeful: bool = False) -> int:
        def is_feasible(capacity: int) -> bool:
            return self.greedy_ends(capacity, hopeful)[-1] == self.total

        return bisect_left(range(self.total), True, key=is_feasible)

    def undecided(self, tolerance: float) -> list[int]:
        """Return the indices of the ranges that must be split to determine the capacity."""
        low = self.least_capacity(hopeful=True)
        high = self.least_capacity()
        if oversized := [
            i
            for i, key_range in enumerate(self.ranges)
            if key_range.size > low and self.is_divisible(i)
        ]:
            return oversized
        if high - low <= low * tolerance:
            return []
        candidates, next_index = [], 0
        for min_end, max_end in zip(
            self.greedy_ends(low), self.greedy_ends(high, hopeful=True)
        ):
            candidates += range(
                max(self.index_at(min_end), next_index),
                next_index := self.index_at(max_end) + 1,
            )
        return [i for i in candidates if self.is_divisible(i)]

    def cuts(self) -> list[int]:
        """Return the starting range index of every shard except the first.

        Greedy packing would leave all spare capacity in the last shard. Instead, each boundary is placed as
        close to an even split as the capacity allows, for both the current shard and the remaining ones.
        """
        capacity = self.least_capacity()
        num_ranges = len(self.ranges)
        reverse_ends = _KeyDistribution(self.ranges[::-1], self.shards).greedy_ends(
            capacity
        )
        capped_cumsum = [
            0,
            *accumulate(min(key_range.size, capacity) for key_range in self.ranges),
        ]
        starts = [0]
        for remaining in range(min(self.shards, num_ranges) - 1, 0, -1):
            min_start = max(
                starts[-1] + 1, self.index_at(self.total - reverse_ends[remaining - 1])
            )
            max_start = min(
                num_ranges - remaining,
                self.index_at(self.reach(self.edges[starts[-1]], capacity)),
            )
            target = capped_cumsum[starts[-1]] + (
                capped_cumsum[-1] - capped_cumsum[starts[-1]]
            ) / (remaining + 1)
            starts.append(
                min(
                    range(min_start, max_start + 1),
                    key=lambda i: abs(capped_cumsum[i] - target),
                )
            )
        return starts[1:]


def _find_shard_boundaries(
    measured: DataFrame, shards: int, tolerance: float
) -> list[int]:
    """Return the minimum key of every shard except the first."""
    histogram = _KeyDistribution(
        _split(measured, [_KeyRange(0, 2**_KEY_BITS - 1, 0)]), shards
    )
    while candidates := histogram.undecided(tolerance):
        largest = sorted(
            (histogram.ranges[i] for i in candidates), key=lambda r: -r.size
        )[:_SPLITS_PER_STEP]
        unchanged = set(histogram.ranges).difference(largest)
        histogram = _KeyDistribution(
            sorted([*unchanged, *_split(measured, sorted(largest))]), shards
        )
    return [histogram.ranges[i].first for i in histogram.cuts()]


def _split(measured: DataFrame, ranges: Sequence[_KeyRange]) -> list[_KeyRange]:
    """Split the sorted ranges into equal-width subranges and sum their sizes, in one pass with partial aggregation."""
    parts_per_range = _RANGES_PER_STEP // len(ranges)
    edges = [
        edge for key_range in ranges for edge in (key_range.first, key_range.last + 1)
    ]
    range_index = shiftright("rank", 1)
    first_key = get(_long_array_literal([r.first for r in ranges]), range_index)
    width = get(
        _long_array_literal(
            [(r.last - r.first) // parts_per_range + 1 for r in ranges]
        ),
        range_index,
    )
    subrange_stats = (
        _with_bucket_index(measured, edges, "rank")
        .groupBy(
            when(
                col("rank") % 2 == 1, col("key") - (col("key") - first_key) % width
            ).alias("part")
        )
        .agg(F.min("key"), F.max("key"), F.sum("size"))
    )
    return sorted(
        _KeyRange(*stats)
        for part, *stats in subrange_stats.collect()
        if part is not None
    )


def _with_bucket_index(rows: DataFrame, edges: Sequence[int], name: str) -> DataFrame:
    """Add the number of sorted ``edges`` at or below ``key``, using a binary search with one projection per step."""
    rows = rows.withColumn(name, lit(0))
    for bit in reversed(range(len(edges).bit_length())):
        pivot = get(_long_array_literal(edges[2**bit - 1 :: 2 ** (bit + 1)]), name)
        rows = rows.withColumn(
            name, shiftleft(name, 1) + when(pivot <= col("key"), 1).otherwise(0)
        )
    return rows


def _long_array_literal(values: Sequence[int]) -> Column:
    """Build an array literal, sent to the JVM as a single JSON string instead of element by element."""
    return from_json(lit(str(list(values))), "array<bigint>")
