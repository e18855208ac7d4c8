"""Tests for the outputs and lifecycle of the main engagement streaming job."""

import json
import re
from dataclasses import replace
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from lobbyflow.sources.tables import CONSUMER_COMMITS, TOPIC_RECORDS
from lobbyflow.streaming import landing
from lobbyflow.streaming.engagement import (
    PARTITION_COUNTERS,
    COMMITTED_OFFSETS,
    QUARANTINE,
    START_OFFSETS,
    engagement_counters_stream,
    engagement_rate_stream,
    engagement_resume_from_commits,
    summarize_lines,
)
from lobbyflow.streaming.groups import engagement_group_commit_cycle
from lobbyflow.streaming.landing import OutOfOrderError
from lobbyflow.streaming.runner import Run, run_queries, run_with_restarts
from tests.support.results import (
    read_lines_in_order,
    read_sorted_lines,
    collect_sorted_rows,
    running,
)
from tests.support.tables import OFFLINE, ONLINE, REGISTERED, make_player_id


def make_events(*names):
    return [(name, 1000, make_player_id(1)) for name in names]


def test_writes_one_line_per_event_with_quarantine_and_counters(spark, data, run):
    data.add_records(
        *make_events(ONLINE, OFFLINE, OFFLINE, REGISTERED),
        (ONLINE, 5, "made-up-bad-id"),
    )
    data.add_records(
        *make_events("MatchJoined", ONLINE, REGISTERED, REGISTERED, ONLINE)
    )
    result = collect_sorted_rows(
        engagement_rate_stream(spark, data.path, replace(run, files_per_batch=1))
    )

    rates = [message.split()[-1] for *_, message in result]
    assert rates == [
        "Infinity",
        "NaN",
        "-Infinity",
        "-100.00",
        "0.00",
        "0.00",
        "0.00",
        "33.33",
    ]
    assert read_lines_in_order(run.output) == [message for *_, message in result]
    assert all(
        re.fullmatch(r"\d{4}-\d\d-\d\d--\d\d", hour_dir.name)
        for hour_dir in Path(run.output, "lines").iterdir()
    )
    quarantined = collect_sorted_rows(QUARANTINE.read(spark, run.output))
    assert quarantined == [
        (5, 0, 5, 5_000_000, ONLINE, 5, "made-up-bad-id", "bad_player_id")
    ]
    counters = json.loads(max(Path(run.output, "counters").glob("*.json")).read_text())
    assert counters == {
        "records_total": 10,
        "events_total": 8,
        "registrations_total": 3,
        "online_total": 1,
    }


def test_out_of_order_file_fails_before_its_rows_are_published(spark, data, run):
    data.add(TOPIC_RECORDS, [(2, 0, 2, 0, *make_events(ONLINE)[0])])
    engagement_rate_stream(spark, data.path, run)
    data.add(
        TOPIC_RECORDS,
        [
            (record_id, 0, record_id, 0, *make_events(REGISTERED)[0])
            for record_id in (1, 3)
        ],
    )
    for _ in range(2):
        with pytest.raises(OutOfOrderError, match="record_id 1 came after 2"):
            engagement_rate_stream(spark, data.path, run)
    assert len(read_sorted_lines(run.output)) == 1


def test_landed_rows_are_retained_despite_publishing_lag_and_clock_jumps(
    spark, data, run, monkeypatch
):
    def run_in_year(year, should_publish):
        data.add_records(*make_events(ONLINE))
        with monkeypatch.context() as patch:
            patch.setattr(
                F,
                "current_timestamp",
                lambda: expr(f"TIMESTAMP '{year}-01-01 00:00:00Z'"),
            )
            if not should_publish:
                patch.setattr(
                    landing,
                    "run_queries",
                    lambda *args: run_queries(*args[:3], settings=args[4]),
                )
            engagement_rate_stream(spark, data.path, run)

    for year, should_publish in [
        (2030, True),
        (2001, False),
        (2040, False),
        (2002, True),
        (2003, True),
    ]:
        run_in_year(year, should_publish)
    online = [line.split("; ")[1] for line in read_lines_in_order(run.output)]
    assert online == [f"Online players: {n}" for n in range(1, 6)]


def test_strict_mode_fails_on_invalid_record_without_publishing_its_batch(
    spark, data, run
):
    data.add_records(*make_events(ONLINE), (None, None, None))
    with pytest.raises(
        StreamingQueryException, match="tombstone record in partition 0 at offset 2"
    ):
        engagement_rate_stream(spark, data.path, run, strict=True)
    assert read_sorted_lines(run.output) == []


def test_stream_publishes_while_running_and_resumes_after_stop(spark, data, run):
    with running(
        lambda run: engagement_rate_stream(spark, data.path, run), run
    ) as wait_until:
        data.add_records(*make_events(REGISTERED))
        wait_until(lambda: len(read_sorted_lines(run.output)) == 1)
        data.add_records(*make_events(ONLINE))
        wait_until(lambda: len(read_sorted_lines(run.output)) == 2)
    data.add_records(*make_events(ONLINE))
    assert collect_sorted_rows(
        engagement_rate_stream(spark, data.path, run).drop("message")
    ) == [(1, 1, 0), (2, 1, 1), (3, 1, 2)]
    assert len(read_sorted_lines(run.output)) == 3


def test_counters_are_published_while_stream_runs(spark, data, run):
    def read_counters():
        return collect_sorted_rows(PARTITION_COUNTERS.read(spark, run.output))

    with running(
        lambda run: engagement_counters_stream(spark, data.path, run), run
    ) as wait_until:
        data.add_records(*make_events(REGISTERED, "MatchJoined"))
        wait_until(lambda: read_counters() == [(0, 2, 1, 1, 0)])
        data.add_records(*make_events(OFFLINE))
        wait_until(lambda: read_counters() == [(0, 3, 2, 1, -1)])
        [query] = spark.streams.active
        assert query.recentProgress[-1].observedMetrics["engagement"].online_total == -1


def test_empty_source_produces_no_rows(spark, data, run):
    assert collect_sorted_rows(engagement_rate_stream(spark, data.path, run)) == []


def test_consumer_commits_set_start_offsets_only_on_first_run(spark, data, run):
    data.add(
        CONSUMER_COMMITS,
        [(1, "engagement", 0, 3, 0), (2, "engagement", 0, 2, 0), (3, "other", 1, 9, 0)],
    )
    data.add_records(*make_events(REGISTERED, ONLINE))
    data.add(TOPIC_RECORDS, [(0, 1, 0, 0, *make_events(ONLINE)[0])])
    engagement_resume_from_commits(spark, data.path, run)

    data.add(CONSUMER_COMMITS, [(4, "engagement", 0, 99, 0)])
    data.add_records(*make_events(ONLINE))
    result = engagement_resume_from_commits(spark, data.path, run)
    assert collect_sorted_rows(result) == [
        (0, 1, 0, 0, 1),
        (2, 0, 2, 0, 2),
        (3, 0, 3, 0, 3),
    ]
    assert collect_sorted_rows(START_OFFSETS.read(spark, run.output)) == [
        (0, 2),
        (1, None),
    ]
    committed = collect_sorted_rows(
        COMMITTED_OFFSETS.read(spark, run.output).drop("committed_at")
    )
    assert committed == [
        (4, "engagement", 0, 3),
        (5, "engagement", 1, 1),
        (6, "engagement", 0, 4),
    ]


def test_consumer_groups_have_separate_outputs_and_fresh_run_skips_committed_records(
    spark, data, run
):
    data.add(
        CONSUMER_COMMITS,
        [(1, "ahead", 0, 2, 0), (2, "a/b", 0, None, 0), (3, "done", 0, 50, 0)],
    )
    for names in ([REGISTERED, ONLINE], [ONLINE]):
        data.add_records(*make_events(*names))
        result = engagement_group_commit_cycle(spark, data.path, run)
    assert collect_sorted_rows(result) == [
        ("a/b", 0, 1, False, 3, 1, 2, 4),
        ("ahead", 0, 2, True, 2, 0, 2, 4),
        ("done", 0, 50, True, 0, 0, 0, 50),
    ]
    for folder, rates in {
        "a%2Fb": ["0.00", "100.00", "200.00"],
        "ahead": ["Infinity"] * 2,
        "done": [],
    }.items():
        assert [
            line.split()[-1]
            for line in read_lines_in_order(f"{run.output}/lines/group_name={folder}")
        ] == rates

    data.add(
        CONSUMER_COMMITS, collect_sorted_rows(COMMITTED_OFFSETS.read(spark, run.output))
    )
    assert (
        collect_sorted_rows(
            engagement_group_commit_cycle(spark, data.path).select("records")
        )
        == [(0,)] * 3
    )


def test_summarize_lines_rejects_malformed_line(spark, tmp_path):
    # A synthetic line with its last digit truncated.
    line = (
        "Number of registered players: 3; Online players: 1; Rate of online users: 33.3"
    )
    (tmp_path / "part.txt").write_text(f"{line}\n")
    with pytest.raises(Exception, match="not a rate line in .*part.txt"):
        summarize_lines(spark, str(tmp_path)).select("folder", "lines").collect()


def test_run_config_requires_checkpoint():
    with pytest.raises(ValueError, match="checkpoint location is required"):
        Run("output", "")


def test_failed_job_restarts_up_to_five_times_at_one_minute_intervals(run):
    run = replace(run, stop=Mock(**{"wait.return_value": False}))
    run_with_restarts(Mock(side_effect=[OSError] * 5 + [None]), run)
    assert [call.args for call in run.stop.wait.call_args_list] == [(60,)] * 5
    with pytest.raises(OSError):
        run_with_restarts(Mock(side_effect=[OSError] * 6 + [None]), run)


def test_stopped_job_is_not_restarted(run):
    run.stop.set()
    with pytest.raises(OSError):
        run_with_restarts(Mock(side_effect=[OSError, None]), run)


@pytest.mark.parametrize("failure", [FileExistsError, OutOfOrderError])
def test_permanent_failure_is_not_retried(run, failure):
    with pytest.raises(failure):
        run_with_restarts(Mock(side_effect=[failure, None]), run)
