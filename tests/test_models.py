"""Tests for forecasts, predictions, segments and scores against held-out data and baseline models."""

import random
from collections import Counter
from itertools import pairwise
from unittest.mock import Mock

import numpy as np
import pytest

from lobbyflow.functions.clock import DAY_MS, HOUR_MS, MINUTE_MS, WEEK_MS
from lobbyflow.plans import forecasts
from lobbyflow.plans.engagement import engagement_rate_hourly
from lobbyflow.plans.forecasts import (
    STATES,
    churn_prediction,
    engagement_projection,
    forecast_week,
    login_forecast,
)
from lobbyflow.plans.profiles import (
    bot_account_scores,
    engagement_rate_without_bots,
    player_segments,
)
from lobbyflow.sources.tables import TOPIC_RECORDS
from tests.support import population
from tests.support.results import query_reference, run_duckdb_query, collect_sorted_rows
from tests.support.tables import ONLINE, DataFolder, make_player_id


@pytest.fixture(scope="module")
def population_dir(tmp_path_factory):
    folder = DataFolder(tmp_path_factory.mktemp("population"))
    folder.add(TOPIC_RECORDS, population.generate_topic_records())
    return folder.path


@pytest.fixture(params=["population_dir", "large_sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def get_logins(data_dir):
    query = "SELECT player_id, list(event_time_ms) FROM it WHERE event_type = 'ONLINE' GROUP BY ALL"
    return dict(query_reference(data_dir, "player_events", query))


def get_arrival_day_range(data_dir):
    [day_range] = query_reference(
        data_dir,
        "arrival_span",
        "SELECT first_day - DATE 'epoch', last_day - DATE 'epoch' FROM it",
    )
    return day_range


def cutoff_ms(data_dir):
    return (get_arrival_day_range(data_dir)[1] - 6) * DAY_MS


def area_under_curve(scores, labels):
    margins = np.subtract.outer(scores[labels], scores[~labels])
    return (np.sign(margins).mean() + 1) / 2


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_engagement_projection_matches_reference_markov_chain(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    first_day, last_day = get_arrival_day_range(data_dir)
    transitions, state_counts = {state: Counter() for state in STATES}, Counter()
    for login_times in get_logins(data_dir).values():
        if active_days := {time_ms // DAY_MS for time_ms in login_times} & set(
            range(first_day, last_day + 1)
        ):
            days_since_login = [
                today - max(day for day in active_days if day <= today)
                for today in range(min(active_days), last_day + 1)
            ]
            states = [
                STATES[(days_inactive > 0) + (days_inactive > 6)]
                for days_inactive in days_since_login
            ]
            state_counts[states[-1]] += 1
            for src, dst in pairwise(states):
                transitions[src][dst] += 1

    expected = {}
    for days_ahead in range(31):
        expected |= {(days_ahead, state): state_counts[state] for state in STATES}
        state_counts = {
            dst: sum(
                state_counts[src] * transitions[src][dst] / transitions[src].total()
                for src in STATES
            )
            for dst in STATES
        }
    assert {
        row[:2]: row[2]
        for row in collect_sorted_rows(engagement_projection(spark, data_dir))
    } == pytest.approx(expected)


def test_login_forecast_beats_seasonal_naive_baseline(spark, data_dir):
    hourly_counts = Counter(
        hour
        for login_times in get_logins(data_dir).values()
        for hour in {ts - ts % HOUR_MS for ts in login_times}
    )
    hours, actual, previous_week, forecast = map(
        np.array, zip(*collect_sorted_rows(login_forecast(spark, data_dir)))
    )
    assert hours.tolist() == list(
        range(cutoff_ms(data_dir), cutoff_ms(data_dir) + WEEK_MS, HOUR_MS)
    )
    assert actual.tolist() == [hourly_counts[hour] for hour in hours]
    assert previous_week.tolist() == [hourly_counts[hour - WEEK_MS] for hour in hours]
    assert np.abs(forecast - actual).mean() < np.abs(previous_week - actual).mean()


def test_login_and_churn_models_train_on_all_twelve_prior_weeks(
    spark, data, monkeypatch
):
    records = [
        (day, 0, day, day * DAY_MS * 1000, ONLINE, day * DAY_MS, make_player_id(day))
        for day in range(13 * 7)
    ]
    data.add(TOPIC_RECORDS, records)
    for name in ("forecast_week", "_churn_examples"):
        monkeypatch.setattr(forecasts, name, Mock(wraps=getattr(forecasts, name)))
    login_forecast(spark, data.path)
    churn_prediction(spark, data.path)
    assert forecasts.forecast_week.call_args.args[0].sum() == 12 * 7
    assert forecasts._churn_examples.call_args.args[1:] == (2 * WEEK_MS, 12 * WEEK_MS)


@pytest.mark.parametrize("days", [0, 3, 7, 30])
def test_forecast_reproduces_stable_daily_pattern(days):
    daily_pattern = np.arange(24.0)
    assert forecast_week(np.tile(daily_pattern, days)) == pytest.approx(
        np.tile(daily_pattern, 7) * bool(days)
    )


@pytest.mark.parametrize("week", range(4))
def test_forecast_ignores_outage_and_launch_day_outliers(week):
    typical_week = np.tile(np.arange(100.0, 340, 10), 7)
    history = np.tile(typical_week, (4, 1))
    history[week, 30] += 8000
    history[week, 48:72] *= 12
    assert forecast_week(history.ravel()) == pytest.approx(typical_week)


def test_churn_ranks_as_well_as_recency_and_is_calibrated(spark, data_dir):
    cutoff = cutoff_ms(data_dir)
    logins = get_logins(data_dir)
    inactive_ms = {
        player_id: cutoff - max((ts for ts in login_times if ts < cutoff), default=0)
        for player_id, login_times in logins.items()
    }
    players, churned, probabilities = map(
        np.array, zip(*collect_sorted_rows(churn_prediction(spark, data_dir)))
    )
    assert players.tolist() == [
        player_id for player_id in logins if inactive_ms[player_id] <= 2 * WEEK_MS
    ]
    assert churned.tolist() == [
        not any(0 <= ts - cutoff < WEEK_MS for ts in logins[player_id])
        for player_id in players
    ]
    recency = np.array([inactive_ms[player_id] for player_id in players])
    assert (
        area_under_curve(probabilities, churned)
        >= area_under_curve(recency, churned) - 0.02
    )
    assert probabilities.mean() == pytest.approx(churned.mean(), abs=0.1)


@pytest.mark.parametrize(
    "job, predicted", [(churn_prediction, "probability"), (login_forecast, "forecast")]
)
def test_predictions_have_no_leakage_from_after_cutoff(
    spark, population_dir, data, job, predicted
):
    mask_expr = f"if(event_time_ms >= {cutoff_ms(population_dir)}, 'Hidden', record_name) AS record_name"
    data.add(
        TOPIC_RECORDS,
        collect_sorted_rows(
            run_duckdb_query(
                population_dir, f"SELECT * REPLACE ({mask_expr}) FROM topic_records"
            )
        ),
    )
    full_predictions, masked_predictions = (
        collect_sorted_rows(job(spark, folder).select(predicted))
        for folder in (population_dir, data.path)
    )
    assert np.ravel(masked_predictions) == pytest.approx(np.ravel(full_predictions))


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_segments_converge_with_lower_inertia_than_session_quartiles(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    rows = collect_sorted_rows(player_segments(spark, data_dir))
    totals_query = "SELECT player_id, count(*), count(DISTINCT event_day), sum(duration_ms)::BIGINT FROM it GROUP BY ALL"
    assert [row[:4] for row in rows] == query_reference(
        data_dir, "play_sessions", totals_query
    )

    points = np.log1p(np.array([row[1:4] for row in rows]) / [1, 1, MINUTE_MS])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    segments = np.array([row[4] for row in rows])
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(4)]
    )
    nearest_centroid = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    quartiles = np.array_split(points[points[:, 0].argsort(kind="stable")], 4)
    assert (nearest_centroid == segments).mean() >= 0.95
    assert ((points - centroids[segments]) ** 2).sum() < sum(
        group.var(axis=0).sum() * len(group) for group in quartiles
    )


def test_probe_account_has_highest_bot_score_and_few_accounts_are_flagged(
    spark, data_dir
):
    logins = get_logins(data_dir)
    scores = dict(
        collect_sorted_rows(
            bot_account_scores(spark, data_dir).select("player_id", "score")
        )
    )
    probe_id = max(logins, key=lambda player_id: len(logins[player_id]))
    assert scores.keys() == logins.keys() and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert scores[probe_id] == max(scores.values()) > 0.5
    assert sum(score > 0.5 for score in scores.values()) < len(scores) / 100


def test_engagement_rate_excludes_account_with_periodic_logins(spark, data):
    rng = random.Random(0)
    evening_logins = [
        (day * DAY_MS + 19 * HOUR_MS + rng.randrange(4 * HOUR_MS))
        for day in rng.sample(range(90), 40)
    ]
    data.add_records(
        *((ONLINE, time_ms, make_player_id(1)) for time_ms in evening_logins)
    )
    human_only_rates = collect_sorted_rows(engagement_rate_hourly(spark, data.path))
    data.add_records(
        *(
            (ONLINE, i * 15 * MINUTE_MS + rng.randrange(500), make_player_id(2))
            for i in range(200)
        )
    )
    assert (
        collect_sorted_rows(engagement_rate_without_bots(spark, data.path))
        == human_only_rates
    )
