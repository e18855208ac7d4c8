"""Streaming counts over sliding event-time windows.

The offline job finalizes each window using a two-second watermark delay. The other jobs keep
all windows open and upsert their rows into an output table, however late an event arrives.
"""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnull,
    lower,
    when,
    xxhash64,
)

from lobbyflow.functions.messages import offline_message
from lobbyflow.operators.windows import EVENT_WINDOWS, OUT_OF_ORDER_MS
from lobbyflow.plans.offline import count_players_per_window, rewindow
from lobbyflow.sinks.increments import Increment
from lobbyflow.sinks.tables import AppendTable, KeyedTable
from lobbyflow.sources.records import classify_records, event_type_column, player_events
from lobbyflow.sources.tables import RECORD_SCHEMAS, TOPIC_RECORDS, WIRE_FRAMES
from lobbyflow.streaming.aggregates import maintain_aggregate
from lobbyflow.streaming.engagement import QUARANTINE, run_on_frames
from lobbyflow.streaming.landing import LandedBatch, process_stream
from lobbyflow.streaming.runner import Run
from lobbyflow.streaming.watermarks import BEGINNING, END, advance_watermark

log = logging.getLogger(__name__)

OFFLINE_COUNTS = AppendTable(
    "offline_counts", "window_start BIGINT, window_end BIGINT, n BIGINT"
)
RECENT_PANES = KeyedTable(
    "recent_panes",
    "pane BIGINT, player_id STRING, is_logout BOOLEAN, open_after BIGINT",
    key=["pane", "player_id", "is_logout"],
)
EVENT_COUNTS = KeyedTable(
    "event_counts",
    "window_start BIGINT, registrations BIGINT, logins BIGINT, logouts BIGINT",
    key=["window_start"],
)
OFFLINE_SKETCHES = KeyedTable(
    "offline_sketches",
    "window_start BIGINT, logouts BIGINT, players BINARY",
    key=["window_start"],
)

_COUNTED_TYPES = {
    "registrations": "REGISTERED",
    "logins": "ONLINE",
    "logouts": "OFFLINE",
}

# How far an event's second window can extend past it. For timestamps near 2^63, the bounds would overflow a BIGINT.
_WINDOW_MARGIN_MS = 2 * EVENT_WINDOWS.size_ms
_HAS_WINDOWS = f"event_time_ms BETWEEN {BEGINNING + _WINDOW_MARGIN_MS}L AND {END - _WINDOW_MARGIN_MS}L"

# 2^12 HyperLogLog registers: at most 4 KiB per window, with a standard error of 1.6 percent.
_HLL_LG_CONFIG_K = 12


def _count_offline(
    arrivals: LandedBatch, increment: Increment, lines: str, without: bool
) -> None:
    """Emit counts for newly closed windows: deduplicate by player and window, then count per window.

    Applies the backfill plan to the new events and the few stored events that still affect an open
    window. ``open_after`` records the watermark at the time each event arrived.
    """
    events = arrivals.new.where(f"event_type IS NOT NULL AND {_HAS_WINDOWS}")
    watermark = advance_watermark(
        increment, events, "event_time_ms", OUT_OF_ORDER_MS, arrivals.is_last
    )
    new_panes = (events if without else events.where("event_type = 'OFFLINE'")).select(
        EVENT_WINDOWS.pane("event_time_ms"),
        lower("player_id").alias("player_id"),
        expr("event_type = 'OFFLINE' AS is_logout"),
        expr(f"{watermark.before}L AS open_after"),
    )
    panes = new_panes.unionByName(increment.stored(RECENT_PANES))
    is_on_time = f"window_start + {EVENT_WINDOWS.size_ms} > open_after"

    def log_late_events() -> None:
        if (
            late_count := new_panes.select("open_after", EVENT_WINDOWS.starts("pane"))
            .where(f"NOT {is_on_time}")
            .count()
        ):
            log.warning("%d hits came after their windows had closed", late_count)

    if not increment.is_first:
        increment.meanwhile(log_late_events)
    if not arrivals.is_last:
        recent = panes.where(f"pane + {_WINDOW_MARGIN_MS} > {watermark.now}L").groupBy(
            *RECENT_PANES.key
        )
        increment.meanwhile(
            lambda: increment.replace(
                RECENT_PANES, recent.agg(expr("min(open_after) open_after"))
            )
        )

    presence = EVENT_WINDOWS.presence(
        panes,
        "pane",
        "player_id",
        counted=is_on_time,
        went_offline=f"{is_on_time} AND is_logout",
    )
    counts = rewindow(
        count_players_per_window(
            presence.where(f"counted AND went_offline != {without}")
        ),
        "n",
    )
    closed_counts = counts.where(
        f"window_end > {watermark.before}L AND window_end <= {watermark.now}L"
    )
    messages = increment.append(OFFLINE_COUNTS, closed_counts).withColumn(
        "message", offline_message()
    )
    increment.append_lines(lines, messages, arrivals.landed_ms)


def offline_count_stream(
    spark: SparkSession, data_dir: str, run: Run | None = None, without: bool = False
) -> DataFrame:
    """Count the players with a logout per sliding window, and write one line per closed window.

    All event types advance the watermark, and late events are excluded from windows that have
    already closed. See `lobbyflow.plans.offline.offline_count_backfill` for complete counts and
    the meaning of ``without``. Malformed records are quarantined.
    """
    run = run or Run.one_off(spark)

    def process_batch(arrivals: LandedBatch, increment: Increment) -> None:
        increment.meanwhile(
            lambda: increment.append(QUARANTINE, arrivals.new.where("fatal"))
        )
        _count_offline(arrivals, increment, "lines", without)

    records = (
        classify_records(TOPIC_RECORDS.stream(spark, data_dir, run.files_per_batch))
        .withColumn("event_type", when(isnull("reason"), event_type_column()))
        .withColumn(
            "player_id",
            expr(f"if(fatal OR {without} OR event_type = 'OFFLINE', player_id, NULL)"),
        )
    )
    # Only quarantined records need these columns, so set them to null on all other records before landing.
    quarantine_columns = (
        "record_id",
        "topic_partition",
        "log_offset",
        "arrived_at",
        "record_name",
    )
    pruned_records = records.withColumns(
        {name: expr(f"if(fatal, {name}, NULL)") for name in quarantine_columns}
    )
    process_stream(pruned_records, run, process_batch, closes_windows=True)
    return OFFLINE_COUNTS.read(spark, run.output).withColumn(
        "message", offline_message()
    )


def offline_count_from_wire(
    spark: SparkSession, data_dir: str, run: Run | None = None, without: bool = False
) -> DataFrame:
    """Run the offline job alongside the main job on raw frames, decoding each frame once for both.

    Window messages are written to ``window_lines``; all other output matches the main job's.
    """
    run = run or Run.one_off(spark)
    run_on_frames(
        WIRE_FRAMES.stream(spark, data_dir, run.files_per_batch),
        lambda: RECORD_SCHEMAS.read(spark, data_dir),
        run,
        beside=partial(_count_offline, lines="window_lines", without=without),
        closes_windows=True,
    )
    return OFFLINE_COUNTS.read(spark, run.output).withColumn(
        "message", offline_message()
    )


def event_counts_sliding_stream(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Maintain a table of registration, login and logout counts per sliding window, including late events."""
    run = run or Run.one_off(spark)
    counts = (
        player_events(TOPIC_RECORDS.stream(spark, data_dir, run.files_per_batch))
        .select(EVENT_WINDOWS.starts("event_time_ms"), "event_type")
        .groupBy("window_start")
        .agg(
            *(
                expr(f"count_if(event_type = '{event_type}') AS {name}")
                for name, event_type in _COUNTED_TYPES.items()
            )
        )
    )
    return maintain_aggregate(counts, EVENT_COUNTS, run).select(
        "window_start", EVENT_WINDOWS.end(), *_COUNTED_TYPES
    )


def approx_offline_players_stream(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Estimate the distinct players going offline, using one bounded HyperLogLog sketch per sliding window."""
    run = run or Run.one_off(spark)
    sketches = (
        player_events(
            TOPIC_RECORDS.stream(spark, data_dir, run.files_per_batch), "OFFLINE"
        )
        .select(
            EVENT_WINDOWS.starts("event_time_ms"),
            xxhash64("player_id").alias("player_hash"),
        )
        .groupBy("window_start")
        .agg(
            count("*").alias("logouts"),
            hll_sketch_agg("player_hash", _HLL_LG_CONFIG_K).alias("players"),
        )
    )
    return maintain_aggregate(sketches, OFFLINE_SKETCHES, run).select(
        "window_start",
        EVENT_WINDOWS.end(),
        "logouts",
        hll_sketch_estimate("players").alias("players_estimate"),
    )
