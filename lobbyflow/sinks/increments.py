"""Exactly-once commit protocol for the outputs of an incremental step.

An increment first writes everything to a hidden staging folder. A small commit file then records
the job's state and the outputs to publish, and only then are the staged files renamed into place.
If the job crashes before the commit, no output is visible and the step is rerun.
If it crashes after the commit, the remaining renames are completed on restart.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from datetime import UTC, datetime

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

from lobbyflow import settings
from lobbyflow.functions.clock import format_hour_folder
from lobbyflow.sinks.tables import (
    CHANGES_PREFIX,
    SNAPSHOT_PREFIX,
    AppendTable,
    KeyedTable,
    Table,
)
from lobbyflow.storage import HadoopPath, materialize

_HOUR_COLUMN = "hour"
_PARALLEL_RENAMES = 16
_PARALLEL_WRITES = 8

# Small Parquet pages reduce read amplification when looking up a few keys.
_KEYED_FILE_OPTIONS = {"parquet.page.row.count.limit": 1024}


@dataclass
class _CommitMetadata:
    """The contents of a commit file.

    ``live_parts`` maps each keyed table to its current subfolders and their sizes, so that the next increment
    need not list the table's history. ``appends`` maps each single-file output to the byte offset to write at.
    """

    number: int = -1
    staging: str = ""
    state: dict = field(default_factory=dict)
    live_parts: dict[str, dict[str, int]] = field(default_factory=dict)
    appends: dict[str, int] = field(default_factory=dict)


class Increment:
    """The staged writes of one step. ``state`` is a small JSON object that is committed with them."""

    def __init__(
        self,
        spark: SparkSession,
        commit: _CommitMetadata,
        output: HadoopPath,
        staging: HadoopPath,
    ):
        self.spark = spark
        self.number = commit.number
        self.state = commit.state
        self._commit = commit
        self._earlier_parts = dict(commit.live_parts)
        self._output = output
        self._staging = staging
        self._pool = ThreadPoolExecutor(_PARALLEL_WRITES)
        self._running: list[Future] = []

    def __enter__(self) -> Increment:
        return self

    def __exit__(self, exc_type: type | None, *_) -> None:
        # An action may submit further actions; this loop waits for those too.
        errors = [error for future in self._running if (error := future.exception())]
        self._pool.shutdown()
        if errors and not exc_type:
            raise errors[0]

    @property
    def is_first(self) -> bool:
        return self.number == 0

    def meanwhile(self, action: Callable[[], object]) -> None:
        """Run ``action`` in the background. The commit waits for it and is aborted if it fails."""
        self._running.append(
            self._pool.submit(inheritable_thread_target(self.spark)(action))
        )

    def stored(self, table: KeyedTable) -> DataFrame:
        """Read the table as of the previous increment."""
        return table.assemble(self.spark, self._stored_parts(table))

    def append(self, table: AppendTable, df: DataFrame) -> DataFrame:
        """Append ``df`` to the table and return the written rows."""
        path = str(self._part(table, "rows"))
        table.conform(df).write.parquet(path)
        return self.spark.read.schema(table.schema).parquet(path)

    def replace(self, table: KeyedTable, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the new table."""
        return self._write_keyed(table, 0, SNAPSHOT_PREFIX, table.conform(df))

    def upsert(
        self, table: KeyedTable, df: DataFrame, removed: DataFrame | None = None
    ) -> DataFrame:
        """Delete the keys in ``removed``, then upsert ``df``. Return the updated table."""
        parts = self._stored_parts(table)
        if not parts:
            return self.replace(table, df)
        changes_df = table.changes(self.number, df, removed)
        merge_ratio = settings.MERGE_RATIO.get(self.spark)
        part_names, sizes = zip(*self._earlier_parts[table.name].items())
        num_retained = next(
            (
                i
                for i, size in enumerate(sizes)
                if size * merge_ratio <= sum(sizes[i + 1 :])
            ),
            len(parts),
        )
        if not num_retained:
            return self.replace(
                table,
                table.apply(table.assemble(self.spark, parts), changes_df).hint(
                    "rebalance"
                ),
            )
        if num_retained < len(parts):
            changes_df = table.latest(
                changes_df.unionByName(
                    table.read_changes(self.spark, parts[num_retained:])
                )
            )
        start_increment = int(part_names[num_retained - 1].partition("-")[0]) + 1
        return self._write_keyed(
            table, num_retained, f"{CHANGES_PREFIX}-{start_increment:09d}", changes_df
        )

    def merge(
        self, table: KeyedTable, partial_df: DataFrame, *aggregates: Column
    ) -> DataFrame:
        """Combine ``partial_df`` (one row per key) with the matching stored rows using ``aggregates``, and upsert."""
        if not self._stored_parts(table):
            return self.replace(table, partial_df)
        partial_df = materialize(partial_df)
        existing_df = self.stored(table).join(partial_df, list(table.key), "left_semi")
        return self.upsert(
            table,
            partial_df.unionByName(existing_df).groupBy(*table.key).agg(*aggregates),
        )

    def append_lines(self, name: str, df: DataFrame, time_ms: int) -> None:
        """Append each row's ``message`` as a UTF-8 line under ``name/yyyy-MM-dd--HH``, the hour of ``time_ms``.

        Files are named by increment and partition, so reading them in name order preserves row order.
        """
        hour_folder = datetime.fromtimestamp(time_ms // 1000, UTC).strftime(
            "%Y-%m-%d--%H"
        )
        self._write_text(df.select("message"), self._stage(name) / hour_folder)

    def spread_lines(
        self,
        name: str,
        df: DataFrame,
        time_ms_col: str,
        order_by: Sequence[str],
        under: Sequence[str] = (),
    ) -> None:
        """Like `append_lines`, but partition by the ``under`` columns and the hour of each row's ``time_ms_col``."""
        partition_cols = [*under, _HOUR_COLUMN]
        lines_df = df.withColumn(
            _HOUR_COLUMN, format_hour_folder(time_ms_col)
        ).sortWithinPartitions(*partition_cols, *order_by)
        self._write_text(
            lines_df.select("message", *partition_cols),
            self._stage(name),
            *partition_cols,
        )

    def file_size(self, name: str) -> int:
        return (self._output / name).size()

    def write_to_file(self, name: str, df: DataFrame, at: int) -> None:
        """Write each row's ``message`` as a line of a single file from byte offset ``at``; see `Journal.start_file`."""
        self._write_text(df.select("message"), self._staging / name)
        self._commit.appends[name] = at

    def report(self, name: str, metrics: dict) -> None:
        """Write ``metrics`` under ``name`` as one JSON file per increment, for monitoring."""
        (self._stage(name) / f"{self.number:09d}.json").write_text(
            json.dumps(metrics) + "\n"
        )

    def _stored_parts(self, table: KeyedTable) -> list[str]:
        return [
            str(self._output / table.name / part)
            for part in self._earlier_parts.get(table.name, {})
        ]

    def _part(self, table: Table, suffix: str) -> HadoopPath:
        return self._stage(table.name) / f"{self.number:09d}-{suffix}"

    def _write_keyed(
        self, table: KeyedTable, num_retained: int, suffix: str, df: DataFrame
    ) -> DataFrame:
        """Write a part that supersedes all but the first ``num_retained`` parts, and return the resulting table."""
        part_path = self._part(table, suffix)
        df.sortWithinPartitions(table.key[0]).write.options(
            **_KEYED_FILE_OPTIONS
        ).parquet(str(part_path))
        retained_parts = list(self._earlier_parts.get(table.name, {}).items())[
            :num_retained
        ]
        self._commit.live_parts[table.name] = dict(
            [*retained_parts, (str(part_path).rpartition("/")[2], part_path.size())]
        )
        return table.assemble(
            self.spark, [*self._stored_parts(table)[:num_retained], str(part_path)]
        )

    def _write_text(
        self, lines: DataFrame, folder: HadoopPath, *partition_by: str
    ) -> None:
        writer = lines.write.option("mapreduce.output.basename", f"{self.number:09d}")
        writer.partitionBy(*partition_by).text(str(folder))

    def _stage(self, name: str) -> HadoopPath:
        if self.is_first and (self._output / name).exists():
            raise FileExistsError(
                f"{self._output / name} was written under another checkpoint"
            )
        return self._staging / name


class Journal:
    """The commit log of a job's increments. Opening it completes any interrupted publish."""

    def __init__(self, spark: SparkSession, output: str, checkpoint: str):
        self._spark = spark
        self._output = HadoopPath.of(spark, output)
        self._commits = HadoopPath.of(spark, checkpoint) / "increments"
        self._last = _CommitMetadata()
        if commit_files := self._commits.names():
            self._publish(
                _CommitMetadata(
                    **json.loads((self._commits / commit_files[-1]).read_text())
                )
            )
        self._first_own = self._last.number + 1
        self._retained: deque[_CommitMetadata] = deque()

    @property
    def is_new(self) -> bool:
        return self._last.number < 0

    @property
    def state(self) -> dict:
        """The state committed by the last increment."""
        return self._last.state

    def start_file(self, name: str) -> None:
        """Prepare a file for `Increment.write_to_file`: a new job truncates it, and a resumed job keeps it."""
        path = self._output / name
        if not path.can_join_files():
            raise ValueError(
                f"the store of {path} cannot join parts into one file; write to hourly folders instead"
            )
        if self.is_new:
            path.write_text("")

    @contextmanager
    def increment(self) -> Iterator[Increment]:
        """Yield a new increment, then commit and publish its writes unless the block raises."""
        with (self._output / "_staging").workspace() as staging:
            commit = _CommitMetadata(
                self._last.number + 1,
                str(staging),
                dict(self.state),
                dict(self._last.live_parts),
            )
            with Increment(self._spark, commit, self._output, staging) as increment:
                yield increment
            temp_path = self._commits / "_draft.json"
            temp_path.write_text(json.dumps(asdict(commit)))
            temp_path.move_to(self._commits / f"{commit.number:09d}.json")
            self._publish(commit)
        self._retained.append(commit)
        if len(self._retained) > settings.RETAINED_INCREMENTS.get(self._spark) + 1:
            self._expire(self._retained.popleft(), self._retained[0])

    def _publish(self, commit: _CommitMetadata) -> None:
        """Move the remaining staged outputs into the output folder in name order. This is idempotent."""
        staging = HadoopPath.of(self._spark, commit.staging)
        for name in staging.names():
            if name in commit.appends:
                (self._output / name).join_files(
                    staging / name, at=commit.appends[name]
                )
            else:
                _move_contents(staging / name, self._output / name)
        self._last = commit

    def _expire(self, commit: _CommitMetadata, next_commit: _CommitMetadata) -> None:
        """Delete a commit from this run, along with any parts written by this run that ``next_commit`` supersedes."""
        (self._commits / f"{commit.number:09d}.json").remove()
        for table_name, parts in commit.live_parts.items():
            for part in parts.keys() - next_commit.live_parts[table_name].keys():
                if int(part.partition("-")[0]) >= self._first_own:
                    (self._output / table_name / part).remove()


def _move_contents(source: HadoopPath, target: HadoopPath) -> None:
    def move_entry(name: str) -> None:
        target_name = name.removeprefix(f"{_HOUR_COLUMN}=")
        destination = target / target_name
        if "=" not in target_name and not destination.exists():
            (source / name).move_to(destination)
        # Skip existing files: an object store's copy-then-delete rename has already copied them.
        elif not destination.is_file():
            _move_contents(source / name, destination)

    target.make_folder()
    with ThreadPoolExecutor(_PARALLEL_RENAMES) as pool:
        list(pool.map(move_entry, source.names()))
