"""Tests for streaming sliding windows: when they close and how late events are handled."""

from dataclasses import replace
from itertools import batched
from pathlib import Path

import pytest

from lobbyflow.plans.offline import offline_count_backfill
from lobbyflow.session import ROCKSDB_STATE_STORE_SETTINGS, set_defaults
from lobbyflow.sources.tables import TOPIC_RECORDS
from lobbyflow.streaming import aggregates
from lobbyflow.streaming.engagement import QUARANTINE
from lobbyflow.streaming.runner import Until, run_queries
from lobbyflow.streaming.windows import (
    RECENT_PANES,
    event_counts_sliding_stream,
    offline_count_stream,
)
from tests.support import awkward
from tests.support.results import (
    assert_matches_reference,
    query_reference,
    read_sorted_lines,
    collect_sorted_rows,
)
from tests.support.tables import OFFLINE, ONLINE, make_player_id


def get_counts_by_window(result):
    return {start: n for start, _, n, _ in collect_sorted_rows(result)}


def test_single_batch_backlog_matches_backfill(spark, sample_dir):
    assert_matches_reference(
        offline_count_stream(spark, sample_dir), "offline_count_backfill", sample_dir
    )


def test_counts_players_without_logout(spark, awkward_dir):
    expected = query_reference(
        awkward_dir,
        "players_without_offline",
        """SELECT window_start + 5000 * range, sum(without_offline)::BIGINT
           FROM it, range(4) WHERE without_offline > 0 GROUP BY 1""",
    )
    assert get_counts_by_window(
        offline_count_backfill(spark, awkward_dir, without=True)
    ) == dict(expected)
    assert get_counts_by_window(
        offline_count_stream(spark, awkward_dir, without=True)
    ) == dict(expected)


def test_watermark_closes_windows_two_seconds_behind_latest_valid_event(
    spark, data, run
):
    data.add_records(
        (OFFLINE, 7000, make_player_id(1)), (ONLINE, 16_999, make_player_id(2))
    )
    assert get_counts_by_window(offline_count_stream(spark, data.path, run)) == {
        -10_000: 1
    }
    data.add_records(
        (ONLINE, 17_000, make_player_id(2)), ("MatchJoined", 90_000, make_player_id(2))
    )
    assert get_counts_by_window(offline_count_stream(spark, data.path, run)) == {
        -10_000: 1,
        -5000: 2,
    }


def test_end_of_input_in_separate_batch_closes_all_windows(spark, data, run):
    data.add_records((OFFLINE, 7000, make_player_id(1)))
    data.add_records((OFFLINE, 9000, make_player_id(2)))
    result = offline_count_stream(
        spark, data.path, replace(run, until=Until.INPUT_ENDS, files_per_batch=1)
    )
    assert list(get_counts_by_window(result).values()) == [2, 4, 6, 8, 6, 4, 2]


def test_final_run_stopped_early_leaves_windows_open(spark, data, run):
    for i in range(3):
        data.add_records((OFFLINE, 7000, make_player_id(i)))
    final_run = replace(run, until=Until.INPUT_ENDS, files_per_batch=1)
    final_run.stop.set()
    assert get_counts_by_window(offline_count_stream(spark, data.path, final_run)) == {}
    final_run.stop.clear()
    assert list(
        get_counts_by_window(offline_count_stream(spark, data.path, final_run)).values()
    ) == [3, 6, 9, 12, 9, 6, 3]


def test_late_logout_counts_only_in_open_windows(spark, data, run, caplog):
    data.add_records((ONLINE, 22_000, make_player_id(2)))
    offline_count_stream(spark, data.path, run)
    data.add_records((OFFLINE, 7000, make_player_id(1)))
    result = offline_count_stream(
        spark, data.path, replace(run, until=Until.INPUT_ENDS)
    )
    assert get_counts_by_window(result) == {5000: 1, 10_000: 1, 15_000: 1, 20_000: 1}
    assert "3 hits came after their windows had closed" in caplog.text
    with pytest.raises(ValueError, match="has ended"):
        offline_count_stream(spark, data.path, run)


def test_restarts_drop_only_late_events_and_write_no_duplicates(
    spark, data, run, awkward_dir
):
    records = awkward.TABLES[TOPIC_RECORDS]
    stop_conditions = [Until.CAUGHT_UP, Until.CAUGHT_UP, Until.INPUT_ENDS]
    for batch, until in zip(batched(records, len(records) // 3 + 1), stop_conditions):
        data.add(TOPIC_RECORDS, batch)
        result = offline_count_stream(spark, data.path, replace(run, until=until))

    max_counts = dict(
        query_reference(
            awkward_dir, "offline_count_backfill", "SELECT window_start, n FROM it"
        )
    )
    min_counts = max_counts | dict(
        query_reference(
            awkward_dir,
            "offline_count_late_corrections",
            "SELECT window_start, live_n FROM it",
        )
    )
    actual = get_counts_by_window(result)
    assert actual != max_counts and actual.keys() <= max_counts.keys()
    assert all(
        min_counts[start] <= actual.get(start, 0) <= max_counts[start]
        for start in max_counts
    )
    assert read_sorted_lines(run.output) == [
        message for [message] in collect_sorted_rows(result.select("message"))
    ]
    quarantined_df = QUARANTINE.read(spark, run.output).select("record_id", "reason")
    fatal_records = query_reference(
        awkward_dir, "record_quarantine", "SELECT record_id, reason FROM it WHERE fatal"
    )
    assert collect_sorted_rows(quarantined_df) == fatal_records


def test_nanosecond_and_microsecond_timestamps_match_backfill(spark, data):
    data.add_records(
        (OFFLINE, 17 * 10**17, make_player_id(1)),
        (OFFLINE, 17 * 10**14, make_player_id(1)),
    )
    actual = get_counts_by_window(offline_count_stream(spark, data.path))
    assert list(actual.values()) == [1, 2, 3, 4, 3, 2, 1] * 2
    assert actual == get_counts_by_window(offline_count_backfill(spark, data.path))


@pytest.mark.parametrize("minutes", [10, 1000])
def test_retained_state_does_not_grow_with_backlog_size(spark, data, run, minutes):
    data.add_records(
        *(
            (OFFLINE, -second * 1000, make_player_id(1))
            for second in range(60 * minutes, 0, -1)
        )
    )
    offline_count_stream(spark, data.path, run)
    assert [
        pane for pane, *_ in collect_sorted_rows(RECENT_PANES.read(spark, run.output))
    ] == list(range(-40_000, 0, 5000))
    assert not any(Path(run.checkpoint).rglob("*.parquet"))


def test_corrections_update_table_with_rocksdb_state_store(spark, data, run):
    session = spark.newSession()
    set_defaults(session, ROCKSDB_STATE_STORE_SETTINGS)
    data.add_records((ONLINE, 900_000, make_player_id(1)))
    event_counts_sliding_stream(session, data.path, run)
    for time_ms in (7000, 895_000, 7000):
        data.add_records((OFFLINE, time_ms, make_player_id(1)))
    result = event_counts_sliding_stream(
        session, data.path, replace(run, files_per_batch=1)
    )
    assert_matches_reference(result, "event_counts_sliding_stream", data.path)
    assert any(Path(run.checkpoint).rglob("*.changelog"))


def test_stale_table_is_rebuilt_from_full_state_after_changes_expire(
    spark, data, run, monkeypatch
):
    session = spark.newSession()
    session.conf.set("spark.sql.streaming.minBatchesToRetain", 2)
    data.add_records((ONLINE, 0, make_player_id(1)))
    event_counts_sliding_stream(session, data.path, run)
    for i in range(5):
        data.add_records((OFFLINE, i * 5000, make_player_id(1)))
    with monkeypatch.context() as patch:
        patch.setattr(aggregates, "run_queries", lambda *args: run_queries(*args[:3]))
        event_counts_sliding_stream(session, data.path, replace(run, files_per_batch=1))

    assert_matches_reference(
        event_counts_sliding_stream(session, data.path, run),
        "event_counts_sliding_stream",
        data.path,
    )
    assert len(list(Path(run.output).glob("event_counts/*-snapshot"))) == 2
