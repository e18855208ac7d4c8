"""Tests that sketches stay within their error bounds on inputs large enough to saturate them."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date

import pytest

from lobbyflow.functions.clock import DAY_MS
from lobbyflow.plans.sessions import approx_session_percentiles
from lobbyflow.plans.sketches import estimate_active_players
from lobbyflow.sources.tables import SOCKET_LINES
from lobbyflow.streaming.loads import (
    DAILY_SKETCHES,
    approx_active_players,
    approx_day_overlap,
)
from lobbyflow.streaming.windows import OFFLINE_SKETCHES, approx_offline_players_stream
from lobbyflow.streaming.words import HEAVY_WORDS, approx_heavy_words_stream
from tests.support.results import query_reference, collect_sorted_rows
from tests.support.tables import OFFLINE, ONLINE, DataFolder, make_player_id

PLAYERS_ON_DAY = {
    0: range(60_000),
    1: range(30_000, 80_000),
    7: range(5),
    29: range(79_000, 81_000),
    30: range(1),
}


def day_number(day):
    return (day - date(1970, 1, 1)).days


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    data = DataFolder(tmp_path_factory.mktemp("crowded"))
    for day, players in PLAYERS_ON_DAY.items():
        data.add_records(
            *(
                (ONLINE, day * DAY_MS, make_player_id(index))
                for index in [*players, *players[::5]]
            )
        )
        data.add_records(
            *(
                (OFFLINE, day * DAY_MS + index**2 % 60_013, make_player_id(index))
                for index in players
            )
        )
    return data.path


def test_estimates_active_players_from_stored_sketches_of_bounded_size(
    spark, crowded_dir, run
):
    estimates = collect_sorted_rows(
        approx_active_players(spark, crowded_dir, run, days_per_load=1)
    )
    assert [day_number(row[0]) for row in estimates] == list(PLAYERS_ON_DAY)
    for (day, players), (_, logins, daily_estimate, weekly_estimate) in zip(
        PLAYERS_ON_DAY.items(), estimates
    ):
        weekly_players = set().union(
            *(PLAYERS_ON_DAY.get(day - days_ago, ()) for days_ago in range(7))
        )
        assert logins == len(players) + len(players[::5])
        assert (daily_estimate, weekly_estimate) == pytest.approx(
            (len(players), len(weekly_players)), rel=0.05
        )

    sketches_df = DAILY_SKETCHES.read(spark, run.output)
    assert max(len(row.players) for row in sketches_df.collect()) < 260_000
    assert collect_sorted_rows(estimate_active_players(sketches_df)) == estimates


def test_day_overlap_estimates_are_within_tolerance(spark, crowded_dir):
    actual = {
        tuple(map(day_number, row[:2])): row[2:]
        for row in collect_sorted_rows(approx_day_overlap(spark, crowded_dir))
    }
    assert list(actual) == [(0, 1), (0, 7), (1, 7), (1, 29), (7, 29), (7, 30), (29, 30)]
    for days, estimates in actual.items():
        first, later = (set(PLAYERS_ON_DAY[day]) for day in days)
        assert estimates == pytest.approx(
            [len(first & later), len(first | later)], abs=0.05 * len(first | later)
        )


@pytest.mark.parametrize("folder", ["crowded_dir", "awkward_dir"])
def test_offline_player_estimates_per_window_are_within_tolerance(
    spark, request, run, folder
):
    data_dir = request.getfixturevalue(folder)
    window_counts_sql = (
        "SELECT window_start, window_end, count(*), count(DISTINCT player_id) FROM it"
    )
    expected = query_reference(
        data_dir,
        "event_windows",
        f"{window_counts_sql} WHERE event_type = 'OFFLINE' GROUP BY ALL",
    )
    actual = collect_sorted_rows(approx_offline_players_stream(spark, data_dir, run))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], rel=0.05
    )
    assert (
        max(
            len(row.players)
            for row in OFFLINE_SKETCHES.read(spark, run.output).collect()
        )
        < 4200
    )


@pytest.mark.parametrize("folder", ["crowded_dir", "awkward_dir"])
def test_session_percentile_rank_error_is_within_one_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = query_reference(
        data_dir,
        "play_sessions",
        "SELECT event_day, list_sort(list(duration_ms)) FROM it GROUP BY ALL",
    )
    actual = collect_sorted_rows(approx_session_percentiles(spark, data_dir))
    assert [row[:2] for row in actual] == [
        (day, len(durations)) for day, durations in expected
    ]
    for (_, n, *estimates), (_, durations) in zip(actual, expected):
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            ranks = range(
                bisect_left(durations, estimate) + 1,
                bisect_right(durations, estimate) + 1,
            )
            assert min(abs(rank - quantile * n) for rank in ranks) <= n / 100 + 1


def test_finds_heavy_hitters_when_vocabulary_far_exceeds_sketch_capacity(
    spark, data, run
):
    rng, exact_counts = random.Random(0), Counter()
    for batch in range(3):
        # Synthetic chat: a long tail of rare words, plus words on either side of the heavy-hitter threshold.
        words = [f"rare{rng.randrange(20_000)}" for _ in range(30_000)] + [
            f"burst{batch}"
        ] * 110
        words += [
            f"steady{frequency}" for frequency in range(1, 70) for _ in range(frequency)
        ]
        exact_counts.update(words)
        data.add(SOCKET_LINES, [(batch, 0, "  ".join(words))])
        actual = collect_sorted_rows(approx_heavy_words_stream(spark, data.path, run))
        assert HEAVY_WORDS.read(spark, run.output).count() <= 4000

    total = exact_counts.total()
    assert {word for word, n in exact_counts.items() if n * 1000 >= total} <= {
        word for word, _, _ in actual
    }
    for word, estimate, total_words in actual:
        assert total_words == total
        assert 0 <= exact_counts[word] - estimate <= total / 4000
        assert exact_counts[word] >= total / 2000
