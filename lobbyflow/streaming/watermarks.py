"""Watermark tracking for landed streams. Windows ending at or before the watermark are closed.

The watermark is stored in the increment's state as integer milliseconds, so it can represent any
record timestamp. It is computed before an increment's rows are aggregated, so closed windows in a
backlog are written directly to the output and only open windows are kept in state.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lobbyflow.sinks.increments import Increment

BEGINNING, END = -(2**63), 2**63 - 1


class Watermark(NamedTuple):
    """The previous and current watermark. An increment closes windows that end in ``(before, now]``."""

    before: int
    now: int


def advance_watermark(
    increment: Increment, rows: DataFrame, time_col: str, delay_ms: int, is_last: bool
) -> Watermark:
    """Advance the watermark to the maximum ``time_col`` (in ms) minus ``delay_ms``, or to `END` at end of input.

    The maximum is taken across all partitions, so an idle partition does not stall the watermark.
    """
    previous_ms = increment.state.get("watermark_ms", BEGINNING)
    current_ms = END
    if not is_last:
        [[max_time_ms]] = rows.agg(F.max(time_col)).collect()
        current_ms = (
            previous_ms
            if max_time_ms is None
            else max(previous_ms, max_time_ms - delay_ms)
        )
    increment.state["watermark_ms"] = current_ms
    return Watermark(previous_ms, current_ms)
