"""Tests for attributing player activity to sessions."""

from lobbyflow.plans.sessions import session_activity_attribution
from tests.support.results import collect_sorted_rows
from tests.support.tables import OFFLINE, ONLINE, make_player_id


def test_session_includes_login_time_and_excludes_logout_time(spark, data):
    status_events = [
        (ONLINE, 10),
        (OFFLINE, 20),
        (ONLINE, 30),
        (OFFLINE, 30),
        (ONLINE, 30),
        (OFFLINE, 35),
        (ONLINE, 40),
    ]
    actions = [
        ("MatchJoined", 9),
        ("ItemBought", 10),
        *(("MatchJoined", time_ms) for time_ms in (19, 20, 30, 41)),
    ]
    data.add_records(
        *(
            (name, time_ms, make_player_id(1))
            for name, time_ms in status_events + actions
        ),
        ("ItemBought", 15, make_player_id(2))
    )
    actual = [
        row[3:]
        for row in collect_sorted_rows(session_activity_attribution(spark, data.path))
    ]
    unattributed = (None, None)
    assert actual == [
        unattributed,
        (1, 0),
        (1, 9),
        unattributed,
        (5, 0),
        unattributed,
        unattributed,
    ]
