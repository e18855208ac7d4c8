"""Helpers for reading job results and comparing them with the reference SQL."""

from __future__ import annotations

import threading
import time
from collections import Counter
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import replace
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from lobbyflow.definitions import definition
from lobbyflow.sources.tables import INPUT_TABLES
from lobbyflow.streaming.runner import Run, Until


def run_duckdb_query(data_dir: str, statement: str) -> pa.Table:
    """Run a DuckDB statement against the tables in a data directory."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for table in INPUT_TABLES:
            path = Path(table.path(data_dir))
            if files := [path] if path.is_file() else list(path.glob("*.parquet")):
                connection.read_parquet([str(file) for file in files]).create_view(
                    table.name
                )
        return pa.table(connection.sql(statement))


def query_reference(
    data_dir: str, name: str, statement: str = "SELECT * FROM it"
) -> list[tuple]:
    """Return the sorted rows of ``statement``, with the reference SQL ``name`` exposed as the CTE ``it``."""
    return collect_sorted_rows(
        run_duckdb_query(data_dir, f"WITH it AS ({definition(name)}) {statement}")
    )


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows in ascending order, nulls first, with timestamps as epoch microseconds."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    rows = zip(*(column.to_pylist() for column in columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _normalize_value(value: object) -> object:
    if isinstance(value, float):
        return f"{value:.10g}"
    return tuple(value) if isinstance(value, list) else value


def assert_matches_reference(
    result: DataFrame | pa.Table, name: str, data_dir: str
) -> None:
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_duckdb_query(data_dir, definition(name))
    assert actual.column_names == expected.column_names
    actual_counts, expected_counts = (
        Counter(tuple(map(_normalize_value, row)) for row in collect_sorted_rows(table))
        for table in (actual, expected)
    )
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not extra and not missing
    ), f"{len(extra)} extra, as {extra[:3]}; {len(missing)} missing, as {missing[:3]}"


def read_lines_in_order(folder: str) -> list[str]:
    """Read the published text files under a directory, returning lines by file name and then line number."""
    files = sorted(
        file for file in Path(folder).rglob("*.txt") if "_staging" not in file.parts
    )
    return [
        line for file in files for line in file.read_bytes().decode().split("\n")[:-1]
    ]


def read_sorted_lines(folder: str) -> list[str]:
    """Return the published lines sorted, for outputs whose order does not matter."""
    return sorted(read_lines_in_order(folder))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def running(
    job: Callable[[Run], object], run: Run
) -> Iterator[Callable[[Callable[[], bool]], None]]:
    """Run a streaming job in the background until the block exits, yielding a function that polls a condition."""
    background_run = replace(
        run, until=Until.STOPPED, interval_seconds=0.2, stop=threading.Event()
    )

    def wait_until(condition: Callable[[], bool]) -> None:
        deadline = time.monotonic() + 60
        while not condition():
            assert not future.done(), future.result()
            assert time.monotonic() < deadline
            time.sleep(0.2)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(job, background_run)
        try:
            yield wait_until
        finally:
            background_run.stop.set()
    future.result()
