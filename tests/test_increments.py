"""Tests for exactly-once publishing of increments and upserts into keyed tables."""

import os
import random
from pathlib import Path
from types import SimpleNamespace

import pytest

from lobbyflow import settings
from lobbyflow.session import create_local_dataframe
from lobbyflow.sinks.increments import Journal
from lobbyflow.sinks.tables import AppendTable, KeyedTable
from lobbyflow.storage import HadoopPath, generate_unique_path, get_shared_folder
from tests.support.results import (
    read_lines_in_order,
    read_sorted_lines,
    collect_sorted_rows,
)

LOG_TABLE = AppendTable("log", "k BIGINT, message STRING")
LATEST_TABLE = KeyedTable("latest", LOG_TABLE.schema, key=["k"])


class SimulatedCrash(Exception):
    pass


def open_journal(spark, run):
    return Journal(spark, run.output, run.checkpoint)


def publish(spark, run, message, then=lambda: None):
    df = create_local_dataframe(spark, [(1, message)], LOG_TABLE.schema)
    with open_journal(spark, run).increment() as increment:
        increment.append(LOG_TABLE, df)
        increment.append_lines("lines", df, 0)
        increment.state["last"] = message
        then()


def crash():
    raise SimulatedCrash


def test_crash_before_commit_publishes_nothing(spark, run):
    publish(spark, run, "one")
    with pytest.raises(SimulatedCrash):
        publish(spark, run, "two", then=crash)
    assert open_journal(spark, run).state == {"last": "one"}
    assert collect_sorted_rows(LOG_TABLE.read(spark, run.output)) == [(1, "one")]
    assert read_sorted_lines(run.output) == ["one"]


@pytest.mark.parametrize("moves_before_crash", [1, 2])
def test_restart_recovers_from_crash_after_commit(
    spark, run, monkeypatch, moves_before_crash
):
    publish(spark, run, "one")
    moves = iter([HadoopPath.move_to] * moves_before_crash)
    with monkeypatch.context() as patched, pytest.raises(SimulatedCrash):
        patched.setattr(
            HadoopPath,
            "move_to",
            lambda *paths: next(moves, lambda *_: crash())(*paths),
        )
        publish(spark, run, "two")
    assert open_journal(spark, run).state == {"last": "two"}
    assert collect_sorted_rows(LOG_TABLE.read(spark, run.output)) == [
        (1, "one"),
        (1, "two"),
    ]
    assert read_sorted_lines(run.output) == ["one", "two"]


def test_line_order_is_preserved_across_partitions_and_increments(spark, run):
    journal = open_journal(spark, run)
    for start in (0, 120):
        with journal.increment() as increment:
            df = spark.range(start, start + 120, numPartitions=12).selectExpr(
                "string(id) AS message"
            )
            increment.append_lines("lines", df, 3_600_000)
    assert read_lines_in_order(f"{run.output}/lines/1970-01-01--01") == [
        str(number) for number in range(240)
    ]


def test_partial_single_file_write_is_replayed(spark, run, monkeypatch):
    file = Path(run.output) / "all.txt"
    file.parent.mkdir()
    file.write_text("one\n")

    def simulate_partial_write(*_, at):
        file.write_text("one\n????2\n")
        crash()

    with monkeypatch.context() as patched, pytest.raises(SimulatedCrash):
        patched.setattr(HadoopPath, "join_files", simulate_partial_write)
        with open_journal(spark, run).increment() as increment:
            increment.write_to_file(
                file.name, spark.range(3).selectExpr("string(id) AS message"), at=4
            )
    for _ in range(2):
        open_journal(spark, run)
        assert file.read_text() == "one\n0\n1\n2\n"


def test_uses_native_concat_when_filesystem_supports_it(spark, tmp_path):
    class FakeConcatFileSystem:
        """Local filesystem wrapper with an HDFS-style ``concat`` that fails on the first call."""

        failures = [SimulatedCrash]

        def __getattr__(self, name):
            return getattr(local_fs, name)

        def concat(self, target, sources):
            if self.failures:
                raise self.failures.pop()
            target_file, *parts = (
                Path(path.toUri().getPath()) for path in (target, *sources)
            )
            for part in parts:
                assert part.parent == target_file.parent and part.read_text()
                target_file.write_text(target_file.read_text() + part.read_text())
                part.unlink()

    (tmp_path / "parts").mkdir()
    for name, text in {
        "all.txt": "kept outdated",
        "parts/1": "one ",
        "parts/2": "",
        "parts/3": "three",
    }.items():
        (tmp_path / name).write_text(text)
    file, parts_dir = (
        HadoopPath.of(spark, tmp_path) / name for name in ("all.txt", "parts")
    )
    local_fs, file._fs = file._fs, FakeConcatFileSystem()
    with pytest.raises(SimulatedCrash):
        file._concatenate(parts_dir, at=5)
    for _ in range(2):
        file._concatenate(parts_dir, at=5)
        assert (tmp_path / "all.txt").read_text() == "kept one three"


def test_background_task_failure_prevents_commit(spark, run):
    with pytest.raises(SimulatedCrash), open_journal(
        spark, run
    ).increment() as increment:
        increment.meanwhile(lambda: increment.meanwhile(crash))
    assert open_journal(spark, run).is_new


def test_output_of_another_checkpoint_is_not_overwritten(spark, run, tmp_path):
    publish(spark, run, "one")
    with pytest.raises(FileExistsError, match="another checkpoint"):
        publish(
            spark,
            SimpleNamespace(output=run.output, checkpoint=str(tmp_path / "other")),
            "two",
        )
    assert read_sorted_lines(run.output) == ["one"]


def test_keyed_table_matches_dict_and_small_upserts_do_not_rewrite_snapshot(spark, run):
    session = spark.newSession()
    session.conf.set(settings.MERGE_RATIO.name, 1)
    session.conf.set(settings.RETAINED_INCREMENTS.name, 0)
    rng, expected, journal = random.Random(0), {}, open_journal(session, run)
    snapshots = []
    for step, size in enumerate([3000, *[4] * 9, 9000, 4]):
        deleted_keys, upserts = rng.sample(range(12), 3), dict.fromkeys(
            rng.sample(range(3 * size), size), str(step)
        )
        with journal.increment() as increment:
            deleted_keys_df = create_local_dataframe(
                session, zip(deleted_keys), "k BIGINT"
            )
            increment.upsert(
                LATEST_TABLE,
                create_local_dataframe(session, upserts.items(), LATEST_TABLE.schema),
                removed=deleted_keys_df,
            )
        expected = {
            key: value for key, value in expected.items() if key not in deleted_keys
        } | upserts
        assert collect_sorted_rows(LATEST_TABLE.read(session, run.output)) == sorted(
            expected.items()
        )
        live_parts = [
            Path(part).name
            for part in LATEST_TABLE.live_parts(HadoopPath.of(session, run.output))
        ]
        assert (
            live_parts == sorted(os.listdir(f"{run.output}/latest"))
            and len(live_parts) <= 6
        )
        snapshots.append(live_parts[0])
    assert len(set(snapshots[:4])) == 1 and len(set(snapshots)) > 1
    assert len(os.listdir(f"{run.checkpoint}/increments")) == 1


def test_cleanup_preserves_output_of_earlier_runs(spark, run):
    session = spark.newSession()
    session.conf.set(settings.RETAINED_INCREMENTS.name, 0)
    for num_increments in (1, 3):
        journal = open_journal(session, run)
        for _ in range(num_increments):
            with journal.increment() as increment:
                increment.replace(LATEST_TABLE, LATEST_TABLE.empty(session))
    assert sorted(os.listdir(f"{run.output}/latest")) == [
        "000000000-snapshot",
        "000000003-snapshot",
    ]


def test_scratch_paths_are_under_configured_checkpoint_dir(spark):
    assert Path(generate_unique_path(spark, "run")).parent == Path(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_shared_folder_has_no_local_fallback_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
