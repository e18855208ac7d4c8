"""Small synthetic tables that cover the edge cases production data may contain.

One hot key holds a third of the rows. Timestamps tie, fall exactly on every boundary that a job
uses, and lie before 1970 or years in the future. Rows arrive late, duplicated, or with nulls.
Each table is listed in arrival order.
"""

from __future__ import annotations

import random
import struct

from lobbyflow.functions.clock import DAY_MS, HOUR_MS, MINUTE_MS, WEEK_MS
from lobbyflow.sources import tables
from tests.support.frames import encode_frame, long, record_schema, string
from tests.support.tables import OFFLINE, ONLINE, REGISTERED, make_player_id

START_MS = 20_000 * DAY_MS

_LIMITS_MS = (2000, 5000, 20_000, MINUTE_MS, HOUR_MS, 6 * HOUR_MS, DAY_MS, WEEK_MS)
_GAPS_MS = [
    0,
    0,
    1,
    700,
    *(limit + delta for limit in _LIMITS_MS for delta in (-1, 0, 0, 1)),
]
_SHORT_GAPS_MS = [gap for gap in _GAPS_MS if gap <= MINUTE_MS + 1]

BAD_IDS = [
    "",
    "1-1-1-1-1",
    f"{make_player_id(1)}\n",
    f" {make_player_id(1)}",
    make_player_id(1).replace("-", ""),
    "\u0660" + make_player_id(1)[1:],
]
_WORDS = ["gg"] * 6 + ["GG", "lag", "", "", "a\tb", "a\rb", "%s'"]
_WORDS += ["\u00a0", "\u00e9", "e\u0301", "\uffee", "\U0001f3ae"]


def _generate_sent_records(rng: random.Random) -> list[tuple]:
    """Generate (send time, partition, record name, event time, player ID) tuples."""
    records = []
    for player_index in range(40):
        time_ms = (
            START_MS
            + rng.randrange(8) * DAY_MS
            + rng.choice([-5000, -1, 0, 3 * HOUR_MS])
        )
        for step in range(560 if player_index == 0 else rng.randrange(1, 45)):
            alternating_name = (ONLINE, OFFLINE)[step % 2]
            name = (
                rng.choice([REGISTERED, ONLINE, OFFLINE])
                if rng.random() < 0.3
                else alternating_name
            )
            records.append(
                (
                    time_ms,
                    rng.choice([0, 0, 0, 1, 7]),
                    name,
                    time_ms,
                    make_player_id(player_index),
                )
            )
            time_ms += rng.choice(
                _GAPS_MS
                if rng.random() < (0.04 if player_index == 0 else 0.5)
                else _SHORT_GAPS_MS
            )
    for day in range(1, 7):
        for player_index in rng.sample(range(30, 50), 15):
            time_ms = (
                START_MS
                + day * DAY_MS
                + (player_index - 40) * 2500
                + rng.choice([-1, 0, 0, 1])
            )
            records.append((time_ms, 1, ONLINE, time_ms, make_player_id(player_index)))
            records.append(
                (
                    time_ms + HOUR_MS,
                    1,
                    OFFLINE,
                    time_ms + HOUR_MS,
                    make_player_id(player_index),
                )
            )
    return [record for record in records if record[0] < START_MS + 33 * DAY_MS]


def corrupt_record(
    rng: random.Random, name: str, time_ms: int, player_id: str
) -> tuple:
    return rng.choice(
        [
            (None, None, None),
            (
                rng.choice(["MatchJoined", name.lower(), f"{name} ", ""]),
                time_ms,
                player_id,
            ),
            (name, rng.choice([None, 0, -1, -DAY_MS - 1, time_ms // 1000]), player_id),
            (name, time_ms, rng.choice([None, *BAD_IDS])),
            (name, time_ms, player_id.upper()),
        ]
    )


def _generate_topic_records(rng: random.Random) -> list[tuple]:
    arrivals = []
    for sent_ms, partition, *record in _generate_sent_records(rng):
        record = corrupt_record(rng, *record) if rng.random() < 0.1 else record
        for _ in range(rng.choice([1] * 15 + [2, 3])):
            delay_ms = (
                rng.choice(_GAPS_MS) if rng.random() < 0.2 else rng.choice([-3, 0, 40])
            )
            arrivals.append(
                ((sent_ms + delay_ms) * 1000 + rng.choice([0, 999]), partition, record)
            )
    arrivals.sort(key=lambda arrival: arrival[0])
    arrivals.insert(
        -8, (arrivals[-8][0], 7, (ONLINE, START_MS + 900 * DAY_MS, make_player_id(3)))
    )

    rows, offsets = [], {0: -70, 1: 0, 7: 2**40}
    for arrived_us, partition, record in arrivals:
        offsets[partition] += rng.choice([1] * 150 + [2, 3, 200])
        rows.append((partition, offsets[partition], arrived_us, *record))
        if rng.random() < 0.01:
            rows += [
                (*row[:2], arrived_us, *row[3:])
                for row in rows[-rng.randrange(1, 12) :]
            ]
    rows.append((9, 5, rows[-1][2], None, None, None))
    return [(7 * index - 100, *row) for index, row in enumerate(rows)]


def _generate_consumer_commits(rng: random.Random) -> list[tuple]:
    start_offsets = {0: -80, 1: 0, 7: 2**40, 11: 0}
    rows = []
    for commit_id in range(150):
        group = rng.choice(["engagement", "engagement", "Engagement", ""])
        partition = rng.choice([0, 0, 1, 7, 11])
        offset = (
            start_offsets[partition] + rng.randrange(1500)
            if rng.random() < 0.85
            else None
        )
        if (group, partition) != ("engagement", 1):
            rows.append(
                (
                    commit_id,
                    group,
                    partition,
                    offset,
                    (START_MS + (commit_id // 3 - 2) * 9 * HOUR_MS) * 1000,
                )
            )
    return rows


def _generate_line(rng: random.Random) -> str:
    words = rng.choices(_WORDS, k=rng.choice([0, 1, 2, 3, 9]))
    return " ".join(words) + rng.choice(["", "", " ", "\r", "\r\r"])


def _text(rng: random.Random) -> str | None:
    lines = [_generate_line(rng) for _ in range(rng.choice([0, 1, 2, 25]))]
    rare_words = [f"rare{rng.randrange(30)}"] if rng.random() < 0.5 else []
    return (
        None
        if rng.random() < 0.15
        else "\n".join(rare_words + lines) + rng.choice(["", "\n", "\n\n"])
    )


def _generate_text_files(rng: random.Random) -> list[tuple]:
    times_us = sorted(
        (START_MS + rng.randrange(80) * DAY_MS // 2) * 1000 for _ in range(90)
    )
    ids = rng.sample(range(-50, 500), len(times_us))
    uploads = [
        (file_id, rng.choice("aaaaAbcdefgh"), time_us, _text(rng))
        for file_id, time_us in zip(ids, times_us)
    ]
    return sorted(uploads, key=lambda upload: (upload[2], upload[0]))


def _generate_socket_lines(rng: random.Random) -> list[tuple]:
    times_ms = [-20_001, -1, 0]
    for hour in [1, 2, 25, 26, 49, 50, 73, 97, 121]:
        times_ms += [
            START_MS + hour * HOUR_MS - MINUTE_MS + 3 * rng.choice(_SHORT_GAPS_MS)
            for _ in range(50)
        ]
    return [
        (
            3 * i,
            time_ms * 1000 + 999,
            (
                _generate_line(rng)
                if rng.random() < 0.7
                else f"surge{time_ms // HOUR_MS % 5}"
            ),
        )
        for i, time_ms in enumerate(sorted(times_ms))
    ]


def _generate_keyed_values(rng: random.Random) -> list[tuple]:
    rows = []
    for seq_no in range(-20, 1200, 3):
        key = rng.choice(
            [7, 7, 7, None, -1, 2**40, rng.randrange(60), rng.randrange(60)]
        )
        rows.append(
            (
                seq_no,
                key,
                rng.choice(
                    [None, 0, 3, -4, -7, 2**63 - 1, 2**63 - 1, -(2**63), -(2**63) + 1]
                ),
            )
        )
        if rng.random() < 0.15:
            rows.append(rng.choice(rows))
    return rows


_AVRO_TIMESTAMP_TYPE = {"type": "long", "logicalType": "timestamp-millis"}
_SCHEMA_DEFINITIONS = {
    1: record_schema(REGISTERED, eventTime="long", playerId="string"),
    2: record_schema(
        f"game.{ONLINE}",
        playerId=["null", "string"],
        ping="double",
        eventTime=["long", "null"],
    ),
    -3: record_schema(
        OFFLINE, eventTime=_AVRO_TIMESTAMP_TYPE, playerId="string", n="int"
    ),
    70_000: record_schema(OFFLINE, eventTime="string", playerId="string"),
    5: record_schema(ONLINE, eventTime="int", PlayerId="string"),
    6: "{not json",
    7: '"string"',
    8: record_schema("Unused", eventTime=["null", "long"]),
}


def _generate_payload(rng: random.Random) -> bytes | None:
    time_ms = long(rng.choice([START_MS, 0, -1, 2**63 - 1, -(2**63)]))
    bad_utf8 = [b"\xff\xe2\x82", b"\xed\xa0\x80"]
    player_id = string(
        rng.choice(
            [make_player_id(1), make_player_id(11).upper()] * 6 + BAD_IDS + bad_utf8
        )
    )
    payload = rng.choice(
        [
            encode_frame(1, time_ms, player_id),
            encode_frame(
                2, long(1), player_id, struct.pack("<d", 0.5), long(0), time_ms
            ),
            encode_frame(-3, time_ms, player_id, long(-9)),
        ]
        * 3
        + [
            encode_frame(2, long(0), bytes(8), long(1)),
            encode_frame(2, long(2), bytes(8), long(1)),
            encode_frame(1, time_ms, long(-1)),
            encode_frame(70_000, string("noon"), player_id),
            encode_frame(rng.choice([5, 6, 7, 99]), long(4), player_id),
        ]
    )
    corrupted = [
        None,
        payload + b"\x00rest",
        b"\x01" + payload[1:],
        payload[: rng.randrange(len(payload))],
    ]
    return (
        rng.choice([*corrupted, payload[:5] + rng.randbytes(30)])
        if rng.random() < 0.3
        else payload
    )


def _generate_wire_frames(rng: random.Random) -> list[tuple]:
    rows = []
    for frame_id in range(500):
        rows.append(
            (
                frame_id,
                (START_MS + rng.randrange(3 * DAY_MS)) * 1000,
                _generate_payload(rng),
            )
        )
        if rng.random() < 0.15:
            rows.append(rng.choice(rows))
    return rows


def _generate_documents(rng: random.Random) -> list[tuple]:
    return [
        (doc_id, _text(rng), rng.choice(["en", "EN", "unknown", None]))
        for doc_id in range(40)
    ]


TABLES = {
    tables.TOPIC_RECORDS: _generate_topic_records(random.Random(1)),
    tables.CONSUMER_COMMITS: _generate_consumer_commits(random.Random(2)),
    tables.WIRE_FRAMES: _generate_wire_frames(random.Random(3)),
    tables.RECORD_SCHEMAS: [
        (key, f"subject{key % 3}", abs(key), text)
        for key, text in _SCHEMA_DEFINITIONS.items()
    ],
    tables.TEXT_FILES: _generate_text_files(random.Random(4)),
    tables.SOCKET_LINES: _generate_socket_lines(random.Random(5)),
    tables.KEYED_VALUES: _generate_keyed_values(random.Random(6)),
    tables.DOCUMENTS: _generate_documents(random.Random(7)),
}
