"""Five weeks of synthetic player activity with weekly seasonality and churn.

Includes a probe account, an outage, duplicate and malformed records, and extreme clock skew.
"""

from __future__ import annotations

import random

from lobbyflow.functions.clock import DAY_MS, HOUR_MS, MINUTE_MS
from tests.support.awkward import START_MS, corrupt_record
from tests.support.tables import OFFLINE, ONLINE, make_player_id

DAYS = 35
_HOUR_WEIGHTS = [1] * 16 + [3, 6, 9, 9, 6, 3, 2, 1]


def _generate_sessions(rng: random.Random) -> list[tuple[int, int, int]]:
    """Generate (player index, login time, duration) for each session. Player 0 is the probe account."""
    sessions = [
        (0, START_MS + tick * 10 * MINUTE_MS, 1000) for tick in range(DAYS * 144)
    ]
    for player_index in range(1, 900):
        signup_day = rng.randrange(-20, DAYS)
        login_probability = rng.uniform(0.1, 0.9)
        for day in range(
            max(signup_day, 0), min(signup_day + int(rng.expovariate(1 / 25)), DAYS)
        ):
            if rng.random() < login_probability * (1.4 if day % 7 > 4 else 1):
                [hour] = rng.choices(range(24), _HOUR_WEIGHTS)
                login_ms = (
                    START_MS + day * DAY_MS + hour * HOUR_MS + rng.randrange(HOUR_MS)
                )
                sessions.append(
                    (player_index, login_ms, int(rng.expovariate(1 / HOUR_MS)))
                )
            if day == 9:
                sessions.append(
                    (player_index, START_MS + day * DAY_MS + 4 * HOUR_MS, MINUTE_MS)
                )
    return sessions


def generate_topic_records() -> list[tuple]:
    rng, arrivals = random.Random(0), []
    for player_index, login_ms, duration_ms in _generate_sessions(rng):
        for name, time_ms in ((ONLINE, login_ms), (OFFLINE, login_ms + duration_ms)):
            record = (name, time_ms, make_player_id(player_index))
            record = corrupt_record(rng, *record) if rng.random() < 0.03 else record
            if time_ms < START_MS + DAYS * DAY_MS:
                arrivals += [(time_ms * 1000, *record)] * rng.choice([1] * 30 + [2])
    arrivals.sort(key=lambda arrival: arrival[0])
    arrivals.append(
        (arrivals[-1][0], ONLINE, START_MS + 900 * DAY_MS, make_player_id(1))
    )
    return [
        (record_id, record_id % 3, record_id, *arrival)
        for record_id, arrival in enumerate(arrivals)
    ]
