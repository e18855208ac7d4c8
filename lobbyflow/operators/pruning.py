"""Pushdown predicates that skip historical data irrelevant to a small incremental batch.

Each is a disjunction of simple comparisons, which Parquet checks against row group and page
statistics; it would treat a long ``IN`` list as a single range. A predicate may produce false
positives but never false negatives, so an exact join follows it.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lobbyflow.operators.lookup import lookup

# Limit the data collected to build a predicate, and the size of the predicate.
_MAX_BUCKETS = 4096
_MAX_RANGES = 64
_MAX_KEYS = 256

_COARSENING_BITS = 8
_LEAST, _GREATEST = -(2**63), 2**63 - 1


def compute_covering_ranges(
    rows: DataFrame, value: str, margin: int = 0
) -> list[tuple[int, int]]:
    """Return a bounded list of inclusive ranges covering every int64 ``value`` in ``rows``, padded by ``margin``."""
    for bits in range(_COARSENING_BITS, 64, _COARSENING_BITS):
        bucket_rows = (
            rows.selectExpr(f"shiftright({value}, {bits})")
            .distinct()
            .limit(_MAX_BUCKETS + 1)
            .collect()
        )
        if len(bucket_rows) <= _MAX_BUCKETS:
            break
    buckets = sorted(bucket for [bucket] in bucket_rows)
    gaps = [
        (left, right)
        for left, right in pairwise(buckets)
        if (right - left - 1) << bits > 2 * margin
    ]
    widest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_RANGES - 1]
    )
    bounds = [
        *buckets[:1],
        *(bucket for gap in widest_gaps for bucket in gap),
        *buckets[-1:],
    ]
    return [
        (
            max((first << bits) - margin, _LEAST),
            min((last + 1 << bits) - 1 + margin, _GREATEST),
        )
        for first, last in zip(bounds[::2], bounds[1::2])
    ]


def overlap_predicate(
    ranges: Sequence[tuple[int, int]],
    start: str,
    end: str | None = None,
    literal: str = "{}L",
) -> str:
    """Build a SQL predicate for rows whose ``start``, or interval ``[start, end]``, overlaps any of the ranges."""
    return _balanced_or(
        [
            f"({end or start} >= {literal} AND {start} <= {literal})".format(*bounds)
            for bounds in ranges
        ]
    )


def prune_by_range(
    history: DataFrame, rows: DataFrame, column: str, margin: int = 0
) -> DataFrame:
    """Return a superset of the ``history`` rows whose ``column`` is within ``margin`` of a value in ``rows``."""
    return history.where(
        overlap_predicate(compute_covering_ranges(rows, column, margin), column)
    )


def prune_by_key(history: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Return exactly the ``history`` rows whose ``key``, an integer or string column, occurs in ``rows``."""
    keys = rows.select(key).distinct()
    key_values = [value for [value] in keys.limit(_MAX_KEYS + 1).collect()]
    if len(key_values) > _MAX_KEYS:
        return lookup(history, keys, [key], "left_semi")
    literals = (
        f"string(X'{value.encode().hex()}')" if isinstance(value, str) else f"{value}L"
        for value in key_values
    )
    return history.where(
        expr(_balanced_or([f"{key} = {literal}" for literal in literals]))
    )


def _balanced_or(conditions: Sequence[str]) -> str:
    """Combine conditions into a balanced OR tree to avoid deep recursion in planner rules."""
    if len(conditions) < 2:
        return conditions[0] if conditions else "false"
    mid = len(conditions) // 2
    return f"({_balanced_or(conditions[:mid])} OR {_balanced_or(conditions[mid:])})"
