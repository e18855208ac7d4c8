"""Sliding windows over epoch milliseconds."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from lobbyflow.functions.clock import SECOND_MS, floor_to
from lobbyflow.operators.ordered import SlicedOrder, lag_non_null, running_max
from lobbyflow.storage import materialize

_WINDOWS_PER_MASK = 32


@dataclass(frozen=True)
class SlidingWindows:
    """Windows ``[start, start + size_ms)`` for every start that is a multiple of ``slide_ms``.

    A *pane* is the interval between two consecutive starts. All timestamps in a pane belong to the same
    windows, so rows can be pre-aggregated per pane before they are exploded into their windows.
    """

    size_ms: int
    slide_ms: int

    def __post_init__(self) -> None:
        if not 0 < self.slide_ms <= self.size_ms or self.size_ms % self.slide_ms:
            raise ValueError(
                "the size of a window must be a positive multiple of its slide"
            )

    @property
    def overlap(self) -> int:
        """The number of windows that contain any given timestamp."""
        return self.size_ms // self.slide_ms

    def pane(self, time_ms: str) -> Column:
        return floor_to(time_ms, self.slide_ms).alias("pane")

    def starts(self, time_ms: str) -> Column:
        """Explode the timestamp into one ``window_start`` per window that contains it."""
        pane_start = f"({time_ms}) - pmod({time_ms}, {self.slide_ms}L)"
        starts = ", ".join(
            f"{pane_start} - {offset_ms}"
            for offset_ms in range(0, self.size_ms, self.slide_ms)
        )
        return expr(f"explode(array({starts}))").alias("window_start")

    def end(self) -> Column:
        return expr(f"window_start + {self.size_ms}").alias("window_end")

    def closed_windows(self, time_ms: str, watermark_ms: str) -> Column:
        """Count the windows that contain the timestamp and end at or before the watermark."""
        elapsed_ms = (
            f"({watermark_ms}) - ({time_ms}) + pmod({time_ms}, {self.slide_ms}L)"
        )
        return expr(
            f"cast(least(greatest(({elapsed_ms}) div {self.slide_ms}, 0), {self.overlap}) as int)"
        )

    def presence(
        self, df: DataFrame, time_ms: str, key: str, **flags: str
    ) -> DataFrame:
        """Return one row per ``key`` and ``window_start`` with data; a flag is true if any row matches it.

        Equivalent to exploding rows into windows and grouping by key and window, but a key's adjacent
        windows are packed into a bitmask, so each row is shuffled about once instead of
        once per window.
        """
        block_ms = _WINDOWS_PER_MASK * self.slide_ms
        bit = f"shiftleft(1L, int(pmod(window_start, {block_ms}L) div {self.slide_ms}))"
        return (
            df.select("*", self.starts(time_ms))
            .groupBy(key, floor_to("window_start", block_ms).alias("block"))
            .agg(
                expr(f"bit_or({bit}) AS present"),
                *(
                    expr(f"bit_or(if({condition}, {bit}, 0)) AS {name}")
                    for name, condition in flags.items()
                ),
            )
            .withColumn("bit", expr(f"explode(sequence(0, {_WINDOWS_PER_MASK - 1}))"))
            .where("getbit(present, bit) = 1")
            .selectExpr(
                f"block + bit * {self.slide_ms}L AS window_start",
                key,
                *(f"getbit({name}, bit) = 1 AS {name}" for name in flags),
            )
        )

    def merge_runs(self, windows: DataFrame, key: Sequence[str] = ()) -> DataFrame:
        """Group each key's overlapping or adjacent windows into runs, given one row per key and ``window_start``.

        ``start_ms`` is the start of the run. ``new_panes`` counts the window's trailing panes that
        extend the run, so that every pane of a run is attributed to exactly one window.
        """
        windows = materialize(windows)
        order = SlicedOrder.sampled(windows, ["window_start"], key)
        delta_ms = "(window_start - previous_start)"
        lagged = order.scan(windows, previous_start=lag_non_null("window_start"))
        return (
            order.scan(
                lagged,
                start_ms=running_max(
                    f"if({delta_ms} <= {self.size_ms}, NULL, window_start)"
                ),
            )
            .withColumn(
                "new_panes",
                expr(f"int(least({delta_ms} div {self.slide_ms}, {self.overlap}))"),
            )
            .drop("previous_start", order.slice_column)
        )


# Sliding windows for monitoring player events, and the tolerance for out-of-order events.
EVENT_WINDOWS = SlidingWindows(size_ms=20 * SECOND_MS, slide_ms=5 * SECOND_MS)
OUT_OF_ORDER_MS = 2 * SECOND_MS

# Tumbling windows for chat word counts.
WORD_WINDOWS = SlidingWindows(size_ms=20 * SECOND_MS, slide_ms=20 * SECOND_MS)
