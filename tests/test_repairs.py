"""Tests for repairing rejected records. Names and IDs are synthetic and deliberately malformed."""

from lobbyflow.streaming.repairs import (
    EVENTS,
    REJECTED_RECORDS,
    quarantine_repair_replay,
)
from tests.support.results import assert_matches_reference, collect_sorted_rows
from tests.support.tables import ONLINE, make_player_id

PLAYER = make_player_id(1)
REPAIRABLE = {
    ("arena.playerONLINE\r\n", PLAYER.upper()): "name",
    (ONLINE, f" {{{PLAYER.replace('-', '')}}}\t"): "id",
    (f" {ONLINE}", f"{PLAYER}\n"): "both",
}
UNREPAIRABLE = [
    (ONLINE, f"{{{{{PLAYER}}}}}"),
    (ONLINE, f"{{ {PLAYER}}}"),
    ("PlayerOnlıne", PLAYER),
    (ONLINE, None),
]


def test_replay_is_idempotent_and_routes_each_record_to_one_table(spark, data, run):
    data.add_records(
        *(
            (name, 5, player_id)
            for name, player_id in [*REPAIRABLE, *UNREPAIRABLE, (ONLINE, PLAYER)]
        )
    )
    for _ in range(2):
        result = quarantine_repair_replay(spark, data.path, run)
        assert collect_sorted_rows(result) == [
            (n, ONLINE, 5, PLAYER, repair_type)
            for n, repair_type in enumerate(REPAIRABLE.values(), 1)
        ]
        originals_df = EVENTS.read(spark, run.output).select(
            "record_id", "original_name", "original_player_id"
        )
        assert collect_sorted_rows(originals_df) == [
            *((n, *raw_values) for n, raw_values in enumerate(REPAIRABLE, 1)),
            (8, None, None),
        ]
        assert collect_sorted_rows(
            REJECTED_RECORDS.read(spark, run.output).select("record_id")
        ) == [(4,), (5,), (6,), (7,)]
    assert_matches_reference(result, "quarantine_repair_replay", data.path)
