"""SQL builders for exact integer arithmetic beyond 64 bits. Arguments are column names or SQL expressions."""

from __future__ import annotations

_MAX_LONG = 2**63 - 1


def widen(value: str) -> str:
    """Cast a 64-bit value to ``decimal(38, 0)`` so it can be summed without overflow."""
    return f"cast({value} AS decimal(38, 0))"


def wide_product(left: str, right: str) -> str:
    """Multiply two counts as decimals to avoid 64-bit overflow."""
    return f"cast({left} AS decimal(18, 0)) * cast({right} AS decimal(18, 0))"


def truncated_integer_mean(total: str, count: str | int) -> str:
    """Divide a decimal total (see `widen`) by its count, truncating toward zero.

    Nearly all totals fit in 64 bits and use BIGINT division, which is much faster than decimal division.
    """
    return f"if(abs({total}) <= {_MAX_LONG}L, bigint({total}) div {count}, ({total}) div {count})"
