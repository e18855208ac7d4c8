"""The rows an increment reads scale with its own size, not with the size of the history."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lobbyflow.catalog import JOBS
from lobbyflow.functions.clock import DAY_MS, MINUTE_MS
from lobbyflow.operators import pruning
from lobbyflow.session import create_local_dataframe
from lobbyflow.settings import SHUFFLE_PARTITIONS
from lobbyflow.sources.tables import KEYED_VALUES, TEXT_FILES, TOPIC_RECORDS
from lobbyflow.streaming.runner import Run
from tests.support.results import assert_matches_reference, collect_sorted_rows
from tests.support.tables import OFFLINE, ONLINE, DataFolder, make_player_id

ROWS_PER_DAY, ROWS_PER_PAGE = 1440, 1024
STATEFUL_JOBS = (
    "player_events_dedup_stream",
    "player_visits_stream",
    "reconnects_stream",
    "stale_online_alerts_stream",
    "pair_average_stream",
    "moving_average_stream",
    "word_count_latest_files",
)


def add_days(data, days):
    """Add synthetic history: one-minute sessions rotating over 50 players, plus new keys and paths each day."""
    for day in days:
        row_ids = range(day * ROWS_PER_DAY, (day + 1) * ROWS_PER_DAY)
        record_names, arrival_us = (ONLINE, OFFLINE), day * DAY_MS * 1000
        data.add(
            TOPIC_RECORDS,
            [
                (
                    n,
                    0,
                    n,
                    arrival_us,
                    record_names[n % 2],
                    n * MINUTE_MS,
                    make_player_id(n // 2 % 50),
                )
                for n in row_ids
            ],
        )
        data.add(KEYED_VALUES, [(n, n, 1) for n in row_ids])
        data.add(
            TEXT_FILES, [(n, f"path{n}", arrival_us, "some words") for n in row_ids]
        )


def add_increment(data, day):
    """Add a few on-time rows and a few that affect the start of the history."""
    first_id = day * ROWS_PER_DAY
    now_ms = day * DAY_MS
    events = [
        (ONLINE, now_ms, make_player_id(1)),
        (OFFLINE, now_ms + 1, make_player_id(1)),
        (OFFLINE, 30 * MINUTE_MS, make_player_id(2)),
    ]
    data.add(
        TOPIC_RECORDS,
        [(n, 0, n, now_ms * 1000, *event) for n, event in enumerate(events, first_id)],
    )
    data.add(KEYED_VALUES, [(first_id, 3, 1), (first_id + 1, first_id - 1, 1)])
    data.add(
        TEXT_FILES,
        [
            (first_id + n, f"path{old_id}", now_ms * 1000, "other")
            for n, old_id in enumerate([3, first_id - 1])
        ],
    )


def measure_rows_read(spark, action):
    """Run ``action`` and return the number of rows scanned (from the local executor's metrics) and its result."""
    metrics = (
        spark.sparkContext._jsc.sc()
        .env()
        .metricsSystem()
        .getSourcesByName("executor")
        .head()
        .metricRegistry()
    )
    initial_count = metrics.counter("recordsRead").getCount()
    result = action()
    return metrics.counter("recordsRead").getCount() - initial_count, result


def measure_increment_cost(spark, job, history_days, folder):
    data = DataFolder(folder / "data")
    run = Run(str(folder / "output"), str(folder / "checkpoint"))
    add_days(data, range(history_days))
    JOBS[job](spark, data.path, run)
    add_increment(data, history_days)
    rows_read, result = measure_rows_read(
        spark, lambda: JOBS[job](spark, data.path, run)
    )
    assert_matches_reference(result, job, data.path)
    return rows_read


@pytest.mark.parametrize("job", STATEFUL_JOBS)
def test_increment_cost_is_stable_with_10x_history(spark, tmp_path, job):
    short_history_cost, long_history_cost = (
        measure_increment_cost(spark, job, days, tmp_path / str(days))
        for days in (12, 120)
    )
    # Scans read whole pages, so the same few rows may cost one extra page per file in a larger table.
    assert (
        0
        < long_history_cost
        <= short_history_cost + ROWS_PER_PAGE * SHUFFLE_PARTITIONS.get(spark)
    )


@settings(
    max_examples=15,
    deadline=None,
    database=None,
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)
@given(
    values=st.lists(st.integers(-(2**63), 2**63 - 1) | st.integers(-9000, 9000)),
    margin=st.integers(0, 999),
)
def test_ranges_cover_all_values_when_range_count_is_capped(
    spark, monkeypatch, values, margin
):
    monkeypatch.setattr(pruning, "_MAX_RANGES", 3)
    ranges = pruning.compute_covering_ranges(
        create_local_dataframe(spark, zip(values), "value BIGINT"), "value", margin
    )
    required_values = [
        value + offset
        for value in values
        for offset in (-margin, margin)
        if -(2**63) <= value + offset < 2**63
    ]
    assert len(ranges) <= 3 and all(
        any(low <= value <= high for low, high in ranges) for value in required_values
    )


@pytest.mark.parametrize("wanted", [0, 3, 300])
def test_prune_by_key_is_exact_for_small_and_large_key_sets(spark, wanted):
    def make_keys(count):
        return spark.range(count).selectExpr('concat(id, "\'\\\\") AS key')

    assert collect_sorted_rows(
        pruning.prune_by_key(make_keys(1000), make_keys(wanted), "key")
    ) == collect_sorted_rows(make_keys(wanted))
