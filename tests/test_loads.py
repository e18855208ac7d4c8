"""Tests for how incremental loads split their input into batches."""

from pathlib import Path

import pytest

from lobbyflow.functions.clock import DAY_MS
from lobbyflow.plans.activity import active_players_daily
from lobbyflow.plans.ingest import player_events_normalize
from lobbyflow.sources.tables import SOCKET_LINES, TEXT_FILES, TOPIC_RECORDS
from lobbyflow.streaming.loads import (
    UNDATED_EVENTS,
    daily_engagement_upsert,
    load_by_day,
    word_count_latest_files,
)
from tests.support.results import collect_sorted_rows
from tests.support.tables import ONLINE, make_player_id

DAY_US = DAY_MS * 1000


def collect_ids_per_load(spark, data, run, after_each=lambda: None):
    """Run the loader once in two-day batches and return the line IDs of each load."""
    loads = []

    def process_batch(batch_df, increment):
        loads.append([line_id for line_id, _, _ in collect_sorted_rows(batch_df)])
        after_each()

    load_by_day(spark, SOCKET_LINES, data.path, "received_at", run, 2, process_batch)
    return loads


def test_rows_are_loaded_exactly_once_after_partial_day(spark, data, run):
    data.add(
        SOCKET_LINES, [(1, -1, ""), (2, 0, ""), (3, DAY_US - 1, ""), (4, DAY_US, "")]
    )
    assert collect_ids_per_load(spark, data, run) == [[1, 2, 3], [4]]
    assert collect_ids_per_load(spark, data, run) == []
    data.add(SOCKET_LINES, [(5, DAY_US, ""), (6, DAY_US + 1, "")])
    assert collect_ids_per_load(spark, data, run) == [[5, 6]]


def test_stopped_run_finishes_current_load_and_next_run_resumes(spark, data, run):
    data.add(SOCKET_LINES, [(day, day * DAY_US, "") for day in range(5)])
    assert collect_ids_per_load(spark, data, run, after_each=run.stop.set) == [[0, 1]]
    run.stop.clear()
    data.add(SOCKET_LINES, [(9, 0, "")])
    assert collect_ids_per_load(spark, data, run) == [[2, 3], [4], [9]]


def test_file_modified_after_load_raises(spark, data, run):
    data.add(SOCKET_LINES, [(1, 0, "")])
    data.add(SOCKET_LINES, [(2, 0, "longer"), (3, 0, "")])
    collect_ids_per_load(spark, data, run)
    first_file, second_file = sorted(Path(SOCKET_LINES.path(data.path)).iterdir())
    first_file.write_bytes(second_file.read_bytes())
    with pytest.raises(ValueError, match="has changed since it was loaded"):
        collect_ids_per_load(spark, data, run)


def test_late_arriving_partition_file_is_counted(spark, data, run):
    for partition, record_ids in enumerate([(1, 3), (2,)]):
        data.add(
            TOPIC_RECORDS,
            [(n, partition, n, n, ONLINE, 0, make_player_id(1)) for n in record_ids],
        )
        result = daily_engagement_upsert(spark, data.path, run)
    assert collect_sorted_rows(result.select("logins")) == [(3,)]


def test_word_count_uses_latest_upload_regardless_of_load_order(spark, data, run):
    def upload_and_count_words(*uploads):
        data.add(
            TEXT_FILES,
            [
                (file_id, "a", second * 1_000_000, text)
                for file_id, second, text in uploads
            ],
        )
        return collect_sorted_rows(word_count_latest_files(spark, data.path, run))

    assert upload_and_count_words((9, 1, "first"), (2, 5, "second")) == [
        ("second", 1, 1)
    ]
    assert upload_and_count_words((3, 5, "third")) == [("third", 1, 1)]
    assert upload_and_count_words((20, 4, "outdated")) == [("third", 1, 1)]


def test_out_of_range_timestamp_is_quarantined_without_failing_jobs(
    spark, data, run, tmp_path
):
    data.add_records(
        (ONLINE, 17 * 10**17, make_player_id(1)), (ONLINE, 5, make_player_id(2))
    )
    assert collect_sorted_rows(
        daily_engagement_upsert(spark, data.path, run).select("logins")
    ) == [(1,)]
    assert collect_sorted_rows(
        UNDATED_EVENTS.read(spark, run.output).select("record_id")
    ) == [(1,)]
    assert collect_sorted_rows(
        player_events_normalize(spark, data.path, str(tmp_path)).select("record_id")
    ) == [(2,)]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/undated_events").select("record_id")
    ) == [(1,)]
    assert [
        row[1:4] for row in collect_sorted_rows(active_players_daily(spark, data.path))
    ] == [(1, 1, 1)]
