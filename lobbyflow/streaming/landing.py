"""Exactly-once stream ingestion and incremental processing of the landed data.

Structured Streaming reads the source, applies row-level transformations, and appends the result to
Parquet files in the checkpoint directory. The micro-batches committed since the last increment are
then passed to the job as a batch DataFrame. Running totals, windows and retractions can therefore
use the full batch API, including adaptive execution and skew handling, and can rescan their input
without reading from the broker again. Jobs persist any state they need in their own tables, so the
files landed by a run are deleted as soon as they are published.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, unix_millis

from lobbyflow.operators.lookup import lookup
from lobbyflow.operators.pruning import prune_by_range
from lobbyflow.sinks.increments import Increment, Journal
from lobbyflow.sinks.tables import KeyedTable
from lobbyflow.storage import HadoopPath
from lobbyflow.streaming.runner import Run, Until, parquet_sink, run_queries

SEEN_SEQUENCE_NUMBERS = KeyedTable("seen_numbers", "number BIGINT", key=["number"])

# With compaction disabled, the sink log has one entry per micro-batch, listing only that batch's files.
_NO_LOG_COMPACTION_SETTINGS = {
    "spark.sql.streaming.fileSink.log.compactInterval": str(2**31 - 1)
}


class OutOfOrderError(ValueError):
    """Raised when new rows precede already published rows, which would produce incorrect results."""


@dataclass(frozen=True)
class LandedBatch:
    """A batch of ``new`` rows, with a non-decreasing landing timestamp and an end-of-input flag."""

    new: DataFrame
    landed_ms: int
    is_last: bool


Step = Callable[[LandedBatch, Increment], None]


def process_stream(
    rows: DataFrame, run: Run, process_batch: Step, closes_windows: bool = False
) -> None:
    """Land the stream ``rows`` and call ``process_batch`` on each landed batch.

    Progress is tracked by the last published micro-batch id, so clock skew and delays cannot cause
    data loss. If ``closes_windows`` is set, ``process_batch`` is called at end of input even when
    there are no new rows, and the checkpoint cannot be resumed afterwards.
    """
    spark = rows.sparkSession
    journal = Journal(spark, run.output, run.checkpoint)
    if journal.state.get("has_ended") and run.until is not Until.INPUT_ENDS:
        raise ValueError(
            f"the input of {run.checkpoint} has ended; continue under a new checkpoint"
        )
    sink_reader = _FileSinkReader(HadoopPath.of(spark, run.checkpoint) / "landed")

    def publish(is_last: bool) -> None:
        batch_id, files = sink_reader.after(journal.state.get("published_batch", -1))
        should_close_windows = (
            closes_windows
            and is_last
            and not journal.is_new
            and not journal.state.get("has_ended")
        )
        if not (files or should_close_windows):
            return
        partition_times = {
            int(file.rpartition("landed_ms=")[2].partition("/")[0]) for file in files
        }
        landed_ms = max([journal.state.get("landed_ms", 0), *partition_times])
        with journal.increment() as increment:
            increment.state.update(
                published_batch=batch_id,
                landed_ms=landed_ms,
                has_ended=closes_windows and is_last,
            )
            process_batch(
                LandedBatch(
                    spark.read.schema(rows.schema).parquet(*files), landed_ms, is_last
                ),
                increment,
            )
        sink_reader.expire(batch_id, partition_times)

    timestamped = rows.withColumn("landed_ms", unix_millis(current_timestamp()))
    sink = parquet_sink(timestamped, str(sink_reader.folder)).partitionBy("landed_ms")
    run_queries(spark, run, {"landed": sink}, publish, _NO_LOG_COMPACTION_SETTINGS)


class _FileSinkReader:
    """Reads a file sink's directory through its metadata log, which lists only committed files."""

    def __init__(self, folder: HadoopPath):
        self.folder = folder
        self._log = folder / "_spark_metadata"
        self._inherited = {*folder.names(), *self._log.names()}

    def after(self, batch_id: int) -> tuple[int, list[str]]:
        """Return the latest micro-batch id and all files committed after ``batch_id``."""
        new_batch_ids = [
            log_id for log_id in map(int, self._log.names()) if log_id > batch_id
        ]
        entries = (
            line
            for log_id in new_batch_ids
            for line in (self._log / str(log_id)).read_text().splitlines()[1:]
        )
        return max(new_batch_ids, default=batch_id), [
            unquote(json.loads(entry)["path"]) for entry in entries
        ]

    def expire(self, batch_id: int, partition_times: set[int]) -> None:
        """Delete the files this run landed up to ``batch_id``, keeping the log entry the sink resumes from."""
        for name in {
            f"landed_ms={landed_ms}" for landed_ms in partition_times
        } - self._inherited:
            (self.folder / name).remove()
        for name in set(self._log.names()) - self._inherited:
            if int(name) < batch_id:
                (self._log / name).remove()


def require_order(rows: DataFrame, increment: Increment, sequence_col: str) -> None:
    """Raise `OutOfOrderError`, aborting the commit, unless all ``sequence_col`` values exceed those published."""
    [[min_sequence, max_sequence]] = rows.agg(
        F.min(sequence_col), F.max(sequence_col)
    ).collect()
    if min_sequence is None:
        return
    max_published = increment.state.get("highest_number", min_sequence - 1)
    if min_sequence <= max_published:
        raise OutOfOrderError(
            f"{sequence_col} {min_sequence} came after {max_published} was published; replay under a new checkpoint"
        )
    increment.state["highest_number"] = max_sequence


def deduplicate_by_sequence(
    arrivals: LandedBatch,
    increment: Increment,
    sequence_col: str,
    in_order: bool = True,
) -> DataFrame:
    """Deduplicate new rows within and across batches, assuming rows with equal ``sequence_col`` are identical.

    The scan of stored sequence numbers is pruned to ranges around the new ones. For ``in_order``, see `require_order`.
    """
    rows = unseen_rows = arrivals.new
    sequence_numbers = rows.select(col(sequence_col).alias("number"))
    if not increment.is_first:
        history = prune_by_range(
            increment.stored(SEEN_SEQUENCE_NUMBERS), sequence_numbers, "number"
        )
        duplicates = lookup(
            history, sequence_numbers.distinct(), ["number"], "left_semi"
        ).distinct()
        unseen_rows = lookup(
            rows, duplicates.toDF(sequence_col), [sequence_col], "left_anti"
        )
    increment.meanwhile(
        lambda: increment.upsert(SEEN_SEQUENCE_NUMBERS, sequence_numbers)
    )
    if in_order:
        increment.meanwhile(lambda: require_order(unseen_rows, increment, sequence_col))
    return unseen_rows.distinct()


def anti_join_history(
    rows: DataFrame, history: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return the ``rows`` with no match in the much larger ``history``. ``rows`` must be unique on ``join_keys``.

    A plain anti join would shuffle the history. This only scans it for the new keys.
    """
    existing_keys = (
        lookup(history, rows.select(*join_keys), join_keys, "left_semi")
        .select(*join_keys)
        .distinct()
    )
    return rows.join(existing_keys, list(join_keys), "left_anti")
