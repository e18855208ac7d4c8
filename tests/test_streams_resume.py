"""Streaming jobs produce the same result regardless of input batching and restarts."""

from dataclasses import replace
from itertools import batched
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError

from lobbyflow.catalog import JOBS
from lobbyflow.sources.tables import CONSUMER_COMMITS, RECORD_SCHEMAS
from lobbyflow.streaming.runner import Run, Until
from tests.support import awkward
from tests.support.jobs import JOBS_WITH_REFERENCE_SQL, RESUMABLE_JOBS
from tests.support.results import (
    assert_matches_reference,
    read_lines_in_order,
    collect_sorted_rows,
)
from tests.support.tables import DataFolder

NUM_PARTS = 4

# These jobs depend on batch boundaries by design, through the watermark or the wall clock.
BATCH_SENSITIVE_JOBS = (
    "offline_count_stream",
    "offline_count_from_wire",
    "word_window_count_live",
)


def remove_last_batch_commit(run):
    """Delete each query's latest checkpoint commit to simulate a crash just before the micro-batch commits."""
    for commits_dir in Path(run.checkpoint).glob("queries/*/commits"):
        last_batch_id = max(int(commit.name) for commit in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink()


def fail_at_commit(run_job, run):
    """Run the job so that it writes its next increment but fails to commit it."""
    draft_path = Path(run.checkpoint) / "increments" / "_draft.json"
    if draft_path.parent.exists():
        draft_path.mkdir()
        with pytest.raises(Py4JJavaError):
            run_job(replace(run, restarts=1, restart_delay_seconds=0))
        draft_path.rmdir()


def run_in_parts(spark, job_name, folder):
    data = DataFolder(folder / "data")
    run = Run(str(folder / "output"), str(folder / "checkpoint"))
    batches_by_table = {}
    for table, rows in awkward.TABLES.items():
        if table in (CONSUMER_COMMITS, RECORD_SCHEMAS):
            data.add(table, rows)
        else:
            batches_by_table[table] = batched(rows, len(rows) // NUM_PARTS + 1)

    def add_next_batch():
        for table, batches in batches_by_table.items():
            data.add(table, next(batches))

    def run_job(run):
        return JOBS[job_name](spark, data.path, run)

    add_next_batch()
    run_job(run)
    add_next_batch()
    run_job(run)
    remove_last_batch_commit(run)
    add_next_batch()
    fail_at_commit(run_job, run)
    run_job(run)
    add_next_batch()
    return run_job(replace(run, until=Until.INPUT_ENDS)).toArrow(), run


@pytest.fixture(scope="module")
def results(strained_spark, tmp_path_factory, for_each_job):
    folder = tmp_path_factory.mktemp("resume")
    return for_each_job(lambda job: run_in_parts(strained_spark, job, folder / job))


@pytest.mark.parametrize(
    "job", [job for job in RESUMABLE_JOBS if job not in BATCH_SENSITIVE_JOBS]
)
def test_restarts_do_not_change_results(spark, results, awkward_dir, job):
    result, run = results[job].result()
    if job in JOBS_WITH_REFERENCE_SQL:
        assert_matches_reference(result, job, awkward_dir)
    else:
        assert collect_sorted_rows(result) == collect_sorted_rows(
            JOBS[job](spark, awkward_dir)
        )
    if "message" in result.column_names:
        assert read_lines_in_order(run.output) == [
            message for *_, message in collect_sorted_rows(result)
        ]
