"""Word counts over a stream of text lines."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    desc,
    explode,
    expr,
    unix_millis,
)

from lobbyflow.functions.clock import floor_to
from lobbyflow.functions.messages import word_message
from lobbyflow.functions.text import all_words, nonempty_words, without_cr
from lobbyflow.operators.ranking import top_per_group
from lobbyflow.operators.windows import WORD_WINDOWS
from lobbyflow.sinks.increments import Increment, Journal
from lobbyflow.sinks.tables import KeyedTable
from lobbyflow.sources.live import read_line_stream
from lobbyflow.sources.tables import SOCKET_LINES
from lobbyflow.sources.text import repartition_to_cores
from lobbyflow.storage import materialize
from lobbyflow.streaming.aggregates import maintain_aggregate
from lobbyflow.streaming.landing import LandedBatch, process_stream
from lobbyflow.streaming.runner import Run, Until, parquet_sink, run_queries
from lobbyflow.streaming.watermarks import BEGINNING, advance_watermark

MESSAGE_FILE = "word_counts.txt"

# Includes open windows. ``revision`` is the increment that last updated the count or closed its window.
WINDOW_COUNTS = KeyedTable(
    "window_counts",
    "window_start BIGINT, word STRING, n BIGINT, revision INT",
    key=["window_start", "word"],
)
TOP_WORDS = KeyedTable(
    "top_words",
    "window_start BIGINT, place INT, word STRING, n BIGINT",
    key=["window_start", "place"],
)
WORD_TOTALS = KeyedTable(
    "word_totals",
    "word STRING, n BIGINT, first_seen TIMESTAMP, last_seen TIMESTAMP",
    key=["word"],
)
HEAVY_WORDS = KeyedTable("heavy_words", "word STRING, n BIGINT", key=["word"])


def line_echo_stream(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Pass the line stream through to an output table, to show exactly what arrives."""
    run = run or Run.one_off(spark)
    lines = SOCKET_LINES.stream(spark, data_dir, run.files_per_batch)
    output_df = lines.select("line_id", without_cr("line").alias("line"))
    output_dir = f"{run.output}/lines"
    run_queries(spark, run, {"lines": parquet_sink(output_df, output_dir)})
    return spark.read.schema(output_df.schema).parquet(output_dir)


def line_echo_console(spark: SparkSession, run: Run, source: str) -> None:
    """Print lines from a socket or directory as they arrive, to check the connection.

    Every line is printed, one partition at a time. The most recent lines may be repeated after a crash.
    """

    def process_batch(arrivals: LandedBatch, increment: Increment) -> None:
        sorted_lines = arrivals.new.orderBy(
            "_metadata.file_path", "_metadata.row_index"
        )
        for [line] in sorted_lines.toLocalIterator():
            print(line)

    process_stream(
        read_line_stream(spark, source).select(without_cr("line").alias("line")),
        run,
        process_batch,
    )


class _WindowCountChanges(NamedTuple):
    """Previous (``before``) and current (``now``) counts for the closed windows affected by an increment."""

    before: DataFrame
    now: DataFrame


def _count_windows(
    lines: DataFrame,
    run: Run,
    publish: Callable[[_WindowCountChanges, LandedBatch, Increment], None],
    wall_clock: bool = False,
) -> None:
    """Upsert word counts into `WINDOW_COUNTS`, and ``publish`` each window when the watermark reaches its end.

    Lines are windowed by ``received_at``, or by processing time if ``wall_clock`` is set. Late lines
    are never dropped: their window and all later closed windows are republished.
    """
    window_ms = WORD_WINDOWS.size_ms

    def process_batch(arrivals: LandedBatch, increment: Increment) -> None:
        watermark = advance_watermark(
            increment, arrivals.new, "received_ms", 0, arrivals.is_last
        )
        new_lines = arrivals.new.where("line IS NOT NULL").select(
            floor_to("received_ms", window_ms).alias("window_start"), "line"
        )
        start_ms = BEGINNING
        if not increment.is_first:
            [[start_ms]] = new_lines.selectExpr(
                f"least(min(window_start), {watermark.before - window_ms + 1}L)"
            ).collect()

        def filter_closed(counts: DataFrame, watermark_ms: int) -> DataFrame:
            return counts.where(
                f"window_start BETWEEN {start_ms}L AND {max(watermark_ms - window_ms, BEGINNING)}L"
            )

        stored_counts = increment.stored(WINDOW_COUNTS).where(
            f"window_start >= {start_ms}L"
        )
        is_changed = f"bool_or(revision IS NULL) OR window_start + {window_ms} > {watermark.before}L"
        counts = (
            repartition_to_cores(new_lines)
            .select(
                "window_start",
                explode(all_words("line")).alias("word"),
                expr("1L AS n"),
            )
            .unionByName(stored_counts, allowMissingColumns=True)
            .groupBy("window_start", "word")
            .agg(
                F.sum("n").alias("n"),
                expr(
                    f"if({is_changed}, {increment.number}, max(revision)) AS revision"
                ),
            )
        )
        updated_counts = increment.upsert(WINDOW_COUNTS, counts)
        publish(
            _WindowCountChanges(
                filter_closed(stored_counts, watermark.before),
                filter_closed(updated_counts, watermark.now),
            ),
            arrivals,
            increment,
        )

    received_ms = unix_millis(
        current_timestamp() if wall_clock else "received_at"
    ).alias("received_ms")
    timestamped_lines = lines.select(received_ms, without_cr("line").alias("line"))
    if wall_clock and run.until is Until.STOPPED:
        heartbeat = (
            lines.sparkSession.readStream.format("rate")
            .option("numPartitions", 1)
            .load()
        )
        timestamped_lines = timestamped_lines.unionByName(
            heartbeat.select(received_ms), allowMissingColumns=True
        )
    process_stream(timestamped_lines, run, process_batch, closes_windows=True)


def _format_messages(counts: DataFrame) -> DataFrame:
    return counts.select("window_start", "word", WORD_WINDOWS.end(), "n").withColumn(
        "message", word_message()
    )


def _write_to_one_file(
    counts: _WindowCountChanges, arrivals: LandedBatch, increment: Increment
) -> None:
    """Write messages to `MESSAGE_FILE`. It is sorted by window, so republished windows overwrite only its tail."""
    [[stale_bytes]] = (
        _format_messages(counts.before)
        .selectExpr("coalesce(sum(octet_length(message) + 1), 0)")
        .collect()
    )
    messages = _format_messages(counts.now.orderBy("window_start", "word"))
    increment.write_to_file(
        MESSAGE_FILE, messages, at=increment.file_size(MESSAGE_FILE) - stale_bytes
    )


def _write_to_hourly_folders(
    counts: _WindowCountChanges, arrivals: LandedBatch, increment: Increment
) -> None:
    changed_counts = counts.now.where(col("revision") == increment.number)
    increment.append_lines(
        "lines", _format_messages(changed_counts), arrivals.landed_ms
    )


def _write_window_messages(
    lines: DataFrame, run: Run, single_file: bool, wall_clock: bool
) -> DataFrame:
    """Write one message per window and word, either to `MESSAGE_FILE` or to hourly directories."""
    spark = lines.sparkSession
    if single_file:
        Journal(spark, run.output, run.checkpoint).start_file(MESSAGE_FILE)
    _count_windows(
        lines,
        run,
        _write_to_one_file if single_file else _write_to_hourly_folders,
        wall_clock,
    )
    watermark = Journal(spark, run.output, run.checkpoint).state.get(
        "watermark_ms", BEGINNING
    )
    return _format_messages(WINDOW_COUNTS.read(spark, run.output)).where(
        f"window_end <= {watermark}L"
    )


def word_window_count_stream(
    spark: SparkSession, data_dir: str, run: Run | None = None, single_file: bool = True
) -> DataFrame:
    """Count each word per 20-second window of ``received_at``, and write the messages to one text file.

    A fresh run overwrites the file, and a resumed run appends to it. Each message appears exactly once,
    and counts include late lines. File systems that cannot concatenate part files, such as object stores,
    are rejected at startup. For those, disable ``single_file`` to write hourly directories instead. In
    that mode, a message corrected by a late line is written again and supersedes the earlier version.
    """
    run = run or Run.one_off(spark)
    lines = SOCKET_LINES.stream(spark, data_dir, run.files_per_batch)
    return _write_window_messages(lines, run, single_file, wall_clock=False)


def word_window_count_live(
    spark: SparkSession, data_dir: str, run: Run | None = None, single_file: bool = True
) -> DataFrame:
    """Simulate `word_window_count_wall_clock` by replaying recorded lines with processing-time timestamps."""
    run = run or Run.one_off(spark)
    lines = SOCKET_LINES.stream(spark, data_dir, run.files_per_batch)
    return _write_window_messages(lines, run, single_file, wall_clock=True)


def word_window_count_wall_clock(
    spark: SparkSession, run: Run, source: str, single_file: bool = True
) -> DataFrame:
    """Count words from a socket or directory in 20-second processing-time windows.

    Use `Until.STOPPED` so that windows close on time even when the source is idle. A socket source
    cannot be replayed, so it needs a new checkpoint on every start, which overwrites the output file.
    """
    return _write_window_messages(
        read_line_stream(spark, source), run, single_file, wall_clock=True
    )


def top_words_per_window_stream(
    spark: SparkSession, data_dir: str, run: Run | None = None, places: int = 3
) -> DataFrame:
    """Upsert the most frequent non-empty words of each 20-second window when it closes or receives late data."""
    run = run or Run.one_off(spark)

    def upsert_top_words(
        counts: _WindowCountChanges, arrivals: LandedBatch, increment: Increment
    ) -> None:
        words = counts.now.where("word != ''")
        increment.upsert(
            TOP_WORDS,
            top_per_group(words, ["window_start"], [desc("n"), "word"], places),
        )

    _count_windows(
        SOCKET_LINES.stream(spark, data_dir, run.files_per_batch), run, upsert_top_words
    )
    return TOP_WORDS.read(spark, run.output)


def word_count_running_stream(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Maintain a table of running word counts with first-seen and last-seen timestamps."""
    run = run or Run.one_off(spark)
    totals = (
        SOCKET_LINES.stream(spark, data_dir, run.files_per_batch)
        .select("received_at", without_cr("line").alias("line"))
        .select("received_at", explode(all_words("line")).alias("word"))
        .groupBy("word")
        .agg(
            count("*").alias("n"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )
    return maintain_aggregate(totals, WORD_TOTALS, run)


def _build_misra_gries_summaries(lines: DataFrame, counters: int) -> DataFrame:
    """Build a Misra-Gries summary per partition: up to ``counters`` (``word``, ``n``) rows plus a totals row."""

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summary = pa.schema({"word": pa.string(), "n": pa.int64()}).empty_table()
        total_words = 0
        total_decrement = 0
        for batch in batches:
            words = batch["words"].flatten().cast(pa.string())
            combined = pa.concat_tables(
                [
                    summary,
                    pa.table(words.value_counts().flatten(), summary.column_names),
                ]
            )
            summary = (
                combined.group_by("word", use_threads=False)
                .aggregate([("n", "sum")])
                .rename_columns(["word", "n"])
            )
            decrement = (
                summary["n"].sort("descending")[counters].as_py()
                if len(summary) > counters
                else 0
            )
            summary = summary.set_column(
                1, "n", pc.subtract(summary["n"], decrement)
            ).filter(pc.field("n") > 0)
            total_words = total_words + len(words)
            total_decrement = total_decrement + decrement
        totals = pa.table({"added": [total_words], "lowered": [total_decrement]})
        yield from pa.concat_tables(
            [summary, totals], promote_options="default"
        ).to_batches()

    words = lines.select(without_cr("line").alias("line")).select(
        nonempty_words("line").alias("words")
    )
    return words.mapInArrow(
        summarize_partition, "word STRING, n BIGINT, added BIGINT, lowered BIGINT"
    )


def approx_heavy_words_stream(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    one_in: int = 1000,
    counters: int = 4000,
) -> DataFrame:
    """Find heavy hitters (words with a relative frequency of at least 1 / ``one_in``) using bounded state.

    The state is a mergeable Misra-Gries summary (Agarwal et al., "Mergeable Summaries", 2012).
    Each task counts one batch of words at a time, then decrements all counts just enough to retain at
    most ``counters`` words. Only these summaries are landed, and they are merged the same way. Estimates
    never overcount, and undercount by at most ``total_words / counters``, so no frequent word is missed.
    """
    run = run or Run.one_off(spark)
    if counters < one_in:
        raise ValueError(
            "the summary needs at least as many counters as there can be frequent words"
        )

    def process_batch(arrivals: LandedBatch, increment: Increment) -> None:
        new_counts = arrivals.new.where("word IS NOT NULL").select("word", "n")
        counts = materialize(
            new_counts.union(increment.stored(HEAVY_WORDS))
            .groupBy("word")
            .agg(F.sum("n").alias("n"))
        )
        [[batch_word_count, task_decrement]] = arrivals.new.selectExpr(
            "sum(added)", "sum(lowered)"
        ).collect()
        top_counts = counts.select("n").orderBy(desc("n")).limit(counters + 1)
        [[merge_decrement]] = top_counts.selectExpr(
            f"if(count(*) > {counters}, min(n), 0)"
        ).collect()
        increment.replace(
            HEAVY_WORDS,
            counts.selectExpr("word", f"n - {merge_decrement} AS n").where("n > 0"),
        )
        increment.state["total_words"] = (
            increment.state.get("total_words", 0) + batch_word_count
        )
        increment.state["lowered_by"] = (
            increment.state.get("lowered_by", 0) + task_decrement + merge_decrement
        )

    process_stream(
        _build_misra_gries_summaries(
            SOCKET_LINES.stream(spark, data_dir, run.files_per_batch), counters
        ),
        run,
        process_batch,
    )
    state = Journal(spark, run.output, run.checkpoint).state
    return (
        HEAVY_WORDS.read(spark, run.output)
        .selectExpr(
            "word", "n AS n_estimate", f"{state.get('total_words', 0)}L AS total_words"
        )
        .where(f"(n_estimate + {state.get('lowered_by', 0)}) * {one_in} >= total_words")
    )
