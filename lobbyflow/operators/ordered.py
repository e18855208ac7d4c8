"""Skew-resistant running totals, lags and leads that split large keys across tasks.

``Window.partitionBy(key).orderBy(...)`` sorts all rows of a key in a single task, or the whole
table if there is no key. A `SlicedOrder` range-partitions the rows into slices of equal size.
Each slice is windowed in its own task, and for a key that spans several slices, one summary row per
slice supplies the contribution of the others. The result matches the standard window regardless
of the slice boundaries.

    scan(events, key=["player_id"], by=["event_time_ms", "record_id"], before=lag_non_null("event_type"))

The input is read up to three times: to sample boundaries, summarise slices and evaluate the window.
Only the last pass shuffles the full input. Materialize an input that costs more than a table scan.
"""

from __future__ import annotations

import json
import math
import uuid
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    from_json,
    get,
    greatest,
    last,
    lead,
    least,
    lit,
    max_by,
    min_by,
    shiftleft,
    struct,
    to_json,
    when,
)

from lobbyflow import settings
from lobbyflow.storage import materialize

# Limit the size of the sample collected to choose slice boundaries, and of the broadcast summaries.
_MAX_SLICES = 65_536
_MAX_SAMPLE_ROWS = 500_000
_SAMPLES_PER_SLICE = 64


@dataclass(frozen=True)
class WindowMeasure:
    """A window calculation that can be computed per slice and then merged across slices.

    ``within`` computes it inside a slice and ``summary`` reduces a slice to one value, given the
    rows' sort key. ``carry`` computes the other slices' contribution from the ordered
    summaries, and ``merge`` combines that with the result of ``within``.
    """

    value: Column | str
    within: Callable[[Column, WindowSpec], Column]
    summary: Callable[[Column, Column], Column]
    carry: Callable[[Column, WindowSpec], Column]
    merge: Callable[[Column, Column], Column]

    @property
    def column(self) -> Column:
        return expr(self.value) if isinstance(self.value, str) else self.value


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _null_safe_add(own: Column, carried: Column) -> Column:
    return coalesce(own + carried, own, carried)


def _running(
    value: Column | str, aggregate: Callable, merge: Callable
) -> WindowMeasure:
    return WindowMeasure(
        value,
        within=lambda column, window: aggregate(column).over(_cumulative_frame(window)),
        summary=lambda column, _: aggregate(column),
        carry=lambda column, window: aggregate(column).over(_preceding_frame(window)),
        merge=merge,
    )


def running_sum(value: Column | str) -> WindowMeasure:
    """Return a measure for the cumulative sum per key, including the current row."""
    return _running(value, F.sum, _null_safe_add)


def running_count() -> WindowMeasure:
    """Return a measure for the 1-based row number within each key."""
    return running_sum("1")


def running_max(value: Column | str) -> WindowMeasure:
    return _running(value, F.max, greatest)


def running_min(value: Column | str) -> WindowMeasure:
    return _running(value, F.min, least)


def key_total(value: Column | str) -> WindowMeasure:
    """Return a measure for the sum over all rows of the key."""

    def sum_over_partition(column: Column, window: WindowSpec) -> Column:
        return F.sum(column).over(_unbounded_frame(window))

    return WindowMeasure(
        value,
        within=sum_over_partition,
        summary=lambda column, _: F.sum(column),
        carry=sum_over_partition,
        merge=lambda own, carried: coalesce(carried, own),
    )


def lag_non_null(value: Column | str) -> WindowMeasure:
    """Return a measure for the last non-null value among the key's preceding rows."""

    def last_non_null(column: Column, window: WindowSpec) -> Column:
        return last(column, ignorenulls=True).over(_preceding_frame(window))

    return WindowMeasure(
        value,
        within=last_non_null,
        summary=lambda column, sort_key: max_by(
            column, when(column.isNotNull(), sort_key)
        ),
        carry=last_non_null,
        merge=coalesce,
    )


def lead_value(value: Column | str) -> WindowMeasure:
    """Return a measure for the key's next value. It must be non-null, so wrap nullable values in a struct."""

    def next_value(column: Column, window: WindowSpec) -> Column:
        return lead(column).over(window)

    return WindowMeasure(
        value, within=next_value, summary=min_by, carry=next_value, merge=coalesce
    )


@dataclass(frozen=True)
class SlicedOrder:
    """An ascending sort order within each key, together with its slice boundaries.

    The ``key`` columns must not be null, and ``by`` must be unique within a key. ``cuts`` holds the
    boundary sort keys as JSON, and ``split_keys`` the hashes of the keys that span multiple slices.
    """

    key: Sequence[str]
    by: Sequence[str]
    cuts: Sequence[str] = ()
    split_keys: Sequence[int] = ()
    slice_column: str = field(default_factory=lambda: f"_slice_{uuid.uuid4().hex[:8]}")

    @classmethod
    def sampled(
        cls, rows: DataFrame, by: Sequence[str], key: Sequence[str] = ()
    ) -> SlicedOrder:
        """Place boundaries at the quantiles of a bounded sample of ``rows``, if any key is larger than a slice.

        Boundaries use the full sort key, so even many rows with the same key and timestamp can be
        split. A boundary inside a smaller key moves to the start of that key, keeping it in one slice.
        """
        sample, num_slices = _sample_sort_keys(
            rows.select(_sort_key(key, by).alias("position"))
        )
        key_counts = Counter(sort_key["key_hash"] for sort_key in sample)
        split_keys = {
            key_hash
            for key_hash, count in key_counts.items()
            if count * num_slices > len(sample)
        }
        if not split_keys:
            return cls(key, by)
        quantiles = (
            sample[len(sample) * i // num_slices] for i in range(1, num_slices)
        )
        boundaries = [
            q if q["key_hash"] in split_keys else {"key_hash": q["key_hash"]}
            for q in quantiles
        ]
        return cls(
            key,
            by,
            [json.dumps(boundary) for boundary in boundaries],
            sorted(split_keys),
        )

    def scan(self, rows: DataFrame, **measures: WindowMeasure) -> DataFrame:
        """Add one new column per measure.

        The result includes the slice column. If it is still present in a later scan with the same
        order, the rows are not shuffled again.
        """
        if not self.cuts:
            return self._windowed(rows, self.key, measures)

        partition_cols = [*self.key, self.slice_column]
        partitioned = rows
        if self.slice_column not in rows.columns:
            rows = self._with_slice(rows)
            partitioned = rows.repartitionById(len(self.cuts) + 1, self.slice_column)
        merged = {
            name: m.merge(col(name), col(f"_carried.{name}"))
            for name, m in measures.items()
        }
        return (
            self._windowed(partitioned, partition_cols, measures)
            .join(broadcast(self._carries(rows, measures)), partition_cols, "left")
            .withColumns(merged)
            .drop("_carried")
        )

    def _windowed(
        self,
        rows: DataFrame,
        partition_cols: Sequence[str],
        measures: dict[str, WindowMeasure],
    ) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(*self.by)
        return rows.withColumns(
            {name: m.within(m.column, window) for name, m in measures.items()}
        )

    def _carries(
        self, rows: DataFrame, measures: dict[str, WindowMeasure]
    ) -> DataFrame:
        """Compute the other slices' contribution to each slice of a split key: at most two rows per boundary."""
        sort_key = struct(*self.by) if len(self.by) > 1 else col(self.by[0])
        summary_window = Window.partitionBy(*self.key).orderBy(self.slice_column)
        carried = struct(
            *(
                m.carry(col(name), summary_window).alias(name)
                for name, m in measures.items()
            )
        )
        return (
            rows.where(
                f"{_key_hash(self.key)} IN ({', '.join(f'{key_hash}L' for key_hash in self.split_keys)})"
            )
            .groupBy(*self.key, self.slice_column)
            .agg(
                *(
                    m.summary(m.column, sort_key).alias(name)
                    for name, m in measures.items()
                )
            )
            .select(*self.key, self.slice_column, carried.alias("_carried"))
        )

    def _with_slice(self, rows: DataFrame) -> DataFrame:
        """Add the slice ID, the number of boundaries at or before each row, using binary search.

        One projection per step stays inside whole-stage code generation, unlike a loop in a higher-order function.
        """
        rows = rows.withColumns(
            {"_position": _sort_key(self.key, self.by), self.slice_column: lit(0)}
        )
        schema = f"array<{rows.schema['_position'].dataType.simpleString()}>"
        for bit in reversed(range(len(self.cuts).bit_length())):
            midpoints = from_json(
                lit(f"[{', '.join(self.cuts[2**bit - 1 :: 2 ** (bit + 1)])}]"), schema
            )
            upper_half = when(
                get(midpoints, self.slice_column) <= col("_position"), 1
            ).otherwise(0)
            rows = rows.withColumn(
                self.slice_column, shiftleft(self.slice_column, 1) + upper_half
            )
        return rows.drop("_position")


def scan(
    rows: DataFrame,
    by: Sequence[str],
    key: Sequence[str] = (),
    cut_like: DataFrame | None = None,
    **measures: WindowMeasure,
) -> DataFrame:
    """Sample slice boundaries and add one column per measure to ``rows``.

    ``cut_like`` is a cheaper DataFrame to sample instead, such as the table before an expensive filter.
    """
    order = SlicedOrder.sampled(rows if cut_like is None else cut_like, by, key)
    return order.scan(rows, **measures).drop(order.slice_column)


def _key_hash(key: Sequence[str]) -> str:
    return f"xxhash64({', '.join(key)})" if key else "0L"


def _sort_key(key: Sequence[str], by: Sequence[str]) -> Column:
    return expr(f"struct({_key_hash(key)} AS key_hash, {', '.join(by)})")


def _sample_sort_keys(sort_keys: DataFrame) -> tuple[list[dict], int]:
    """Return a sorted sample of the sort keys and the number of slices the input needs.

    A single pass samples enough rows for the minimum slice size. That sample is used to estimate
    the input row count, then downsampled to a size that is safe to collect on the driver.
    """
    spark = sort_keys.sparkSession
    min_slice_rows = settings.MIN_SLICE_ROWS.get(spark)
    max_slice_rows = settings.MAX_SLICE_ROWS.get(spark)
    fraction = min(1.0, _SAMPLES_PER_SLICE / min_slice_rows)
    initial_sample = materialize(sort_keys.sample(fraction=fraction, seed=1))
    initial_size = initial_sample.count()
    if not initial_size:
        return [], 1
    estimated_rows = initial_size / fraction
    parallelism = min(
        settings.SHUFFLE_PARTITIONS.get(spark), estimated_rows / min_slice_rows
    )
    num_slices = math.ceil(
        min(max(parallelism, estimated_rows / max_slice_rows, 2), _MAX_SLICES)
    )
    target_size = min(num_slices * _SAMPLES_PER_SLICE, _MAX_SAMPLE_ROWS)
    sample = (
        initial_sample.sample(fraction=min(1.0, target_size / initial_size), seed=2)
        .orderBy("position")
        .limit(2 * target_size)
    )
    return [
        json.loads(text) for [text] in sample.select(to_json("position")).collect()
    ], num_slices
