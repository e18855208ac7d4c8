"""Tests for how late-arriving events update the per-player tables."""

from lobbyflow.functions.clock import DAY_MS, HOUR_MS, MINUTE_MS
from lobbyflow.sources.tables import TOPIC_RECORDS
from lobbyflow.streaming.players import (
    player_state_upsert,
    player_visits_stream,
    reconnects_stream,
    stale_online_alerts_stream,
)
from tests.support.results import collect_sorted_rows
from tests.support.tables import OFFLINE, ONLINE, REGISTERED, make_player_id

PLAYER = make_player_id(1)


def test_late_event_is_counted_without_overwriting_newer_status(spark, data, run):
    data.add_records((ONLINE, 50, PLAYER))
    assert collect_sorted_rows(player_state_upsert(spark, data.path, run)) == [
        (PLAYER, 1, None, "ONLINE", 50)
    ]
    data.add_records((OFFLINE, 49, PLAYER), (REGISTERED, 99, PLAYER))
    assert collect_sorted_rows(player_state_upsert(spark, data.path, run)) == [
        (PLAYER, 3, 99, "ONLINE", 50)
    ]


def test_late_session_merges_two_visits_and_renumbers_next_visit(spark, data, run):
    def add_sessions_and_get_visits(*sessions):
        for start, end in sessions:
            data.add_records(
                (ONLINE, start * MINUTE_MS, PLAYER), (OFFLINE, end * MINUTE_MS, PLAYER)
            )
        return collect_sorted_rows(
            player_visits_stream(spark, data.path, run).select("visit_no", "sessions")
        )

    assert add_sessions_and_get_visits((0, 10), (20, 30), (9000, 9010)) == [
        (1, 1),
        (2, 1),
        (3, 1),
    ]
    assert add_sessions_and_get_visits((11, 19)) == [(1, 3), (2, 1)]


def test_late_arriving_earlier_login_replaces_reconnect_match(spark, data, run):
    data.add_records((ONLINE, 39_000, PLAYER), (OFFLINE, 19_000, PLAYER))
    assert collect_sorted_rows(reconnects_stream(spark, data.path, run)) == [
        (2, PLAYER, 1, 20_000)
    ]
    data.add_records((ONLINE, 21_000, PLAYER))
    assert collect_sorted_rows(reconnects_stream(spark, data.path, run)) == [
        (2, PLAYER, 3, 2000)
    ]


def test_alert_is_raised_at_deadline_and_retracted_by_late_logout(spark, data, run):
    def add_record_and_get_alerts(record_id, arrival_ms, *record):
        data.add(TOPIC_RECORDS, [(record_id, 0, record_id, arrival_ms * 1000, *record)])
        return collect_sorted_rows(stale_online_alerts_stream(spark, data.path, run))

    assert add_record_and_get_alerts(1, 6 * HOUR_MS - 1, ONLINE, 0, PLAYER) == []
    assert add_record_and_get_alerts(2, 6 * HOUR_MS, None, None, None) == [
        (1, PLAYER, 6 * HOUR_MS, None)
    ]
    assert add_record_and_get_alerts(3, DAY_MS, OFFLINE, 6 * HOUR_MS, PLAYER) == []
