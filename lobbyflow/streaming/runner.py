"""Start streaming queries, monitor their progress, and restart them on failure."""

from __future__ import annotations

import enum
import logging
import threading
from collections.abc import Callable, Mapping
from contextlib import ExitStack
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lobbyflow.session import (
    ROCKSDB_STATE_STORE_SETTINGS,
    is_local,
    overriding,
    set_defaults,
)
from lobbyflow.storage import generate_unique_path

log = logging.getLogger(__name__)

_POLL_SECONDS = 0.25

# A query captures the session config when it starts, so queries must not start concurrently.
_QUERY_START_LOCK = threading.Lock()


class Until(enum.Enum):
    """Termination condition for a run."""

    CAUGHT_UP = "caught-up"
    """Stop after processing all available input. Open windows stay open for the next run."""

    INPUT_ENDS = "input-ends"
    """Stop after processing all available input and close all windows, as no more input will arrive."""

    STOPPED = "stopped"
    """Run until ``Run.stop`` is set. Progress is saved every ``Run.interval_seconds``."""


@dataclass(frozen=True)
class Run:
    """A job's output location, checkpoint location and termination condition.

    The restart settings apply to the live jobs, which use `run_with_restarts`.
    """

    output: str
    checkpoint: str
    until: Until = Until.CAUGHT_UP
    interval_seconds: float = 10
    files_per_batch: int | None = None
    restarts: int = 5
    restart_delay_seconds: float = 60
    stop: threading.Event = field(default_factory=threading.Event, compare=False)

    def __post_init__(self) -> None:
        if not self.checkpoint:
            raise ValueError(
                "a checkpoint location is required: without one a restart would double the output"
            )
        if not self.output:
            raise ValueError("an output location is required")

    @classmethod
    def one_off(cls, spark: SparkSession) -> Run:
        """A single pass over a finished input, in a new folder under ``spark.checkpoint.dir``."""
        folder = generate_unique_path(spark, "run")
        return cls(f"{folder}/output", f"{folder}/checkpoint", Until.INPUT_ENDS)

    def query_checkpoint(self, name: str) -> str:
        return f"{self.checkpoint}/queries/{name}"


def parquet_sink(rows: DataFrame, folder: str) -> DataStreamWriter:
    return rows.writeStream.format("parquet").option("path", folder)


def run_queries(
    spark: SparkSession,
    run: Run,
    writers: Mapping[str, DataStreamWriter],
    publish: Callable[[bool], None] = lambda is_last: None,
    settings: Mapping[str, str] | None = None,
) -> None:
    """Run the named streaming queries with ``settings`` until ``run`` terminates, propagating any failure.

    ``publish`` is called whenever the first query makes progress, and once more on termination with
    a flag indicating whether the input has ended. It runs concurrently with the query, so if it
    lags, its next call covers several micro-batches.
    """
    if not is_local(spark):
        set_defaults(spark, ROCKSDB_STATE_STORE_SETTINGS)
    with ExitStack() as exit_stack:
        with _QUERY_START_LOCK, overriding(spark, settings or {}):
            queries = [
                _start_query(exit_stack, name, writer, run)
                for name, writer in writers.items()
            ]
        last_progress_timestamp = None
        while (
            not all([query.awaitTermination(_POLL_SECONDS) for query in queries])
            and not run.stop.is_set()
        ):
            if (
                progress := queries[0].lastProgress
            ) and progress.timestamp != last_progress_timestamp:
                last_progress_timestamp = progress.timestamp
                publish(False)
    publish(run.until is Until.INPUT_ENDS and not run.stop.is_set())


def _start_query(
    exit_stack: ExitStack, name: str, writer: DataStreamWriter, run: Run
) -> StreamingQuery:
    if run.until is Until.STOPPED:
        writer = writer.trigger(processingTime=f"{run.interval_seconds} seconds")
    else:
        writer = writer.trigger(availableNow=True)
    checkpoint = run.query_checkpoint(name)
    query = writer.start(queryName=checkpoint, checkpointLocation=checkpoint)
    exit_stack.callback(query.stop)
    return query


def run_with_restarts(job: Callable[[], None], run: Run) -> None:
    """Run ``job``, restarting it from its checkpoint on failure up to ``run.restarts`` times.

    Non-retryable errors (invalid arguments, an output already in use, or rejected input) are raised immediately.
    """
    for restarts_left in range(run.restarts, -1, -1):
        try:
            return job()
        except Exception as error:
            if not restarts_left or isinstance(error, (ValueError, FileExistsError)):
                raise
            log.exception(
                "job failed; restarting in %s seconds (%d left)",
                run.restart_delay_seconds,
                restarts_left,
            )
            if run.stop.wait(run.restart_delay_seconds):
                raise
