"""Tests for averages over keyed values and the state their streaming jobs buffer."""

from lobbyflow.plans.averages import pair_average_inline
from lobbyflow.sources.tables import KEYED_VALUES
from lobbyflow.streaming.averages import (
    BUFFERED_VALUES,
    moving_average_stream,
    pair_average_stream,
)
from tests.support.results import assert_matches_reference, collect_sorted_rows

MAX_LONG = 2**63 - 1


def test_inline_pair_average_truncates_toward_zero_without_overflow(spark):
    pairs = [
        (1, 2),
        (2, -4),
        (1, 6),
        (2, -7),
        (1, 9),
        (1, 4),
        (1, 8),
        (3, MAX_LONG),
        (3, MAX_LONG),
    ]
    assert collect_sorted_rows(pair_average_inline(spark, pairs)) == [
        (1, 1, 3, 4),
        (1, 2, 6, 6),
        (2, 1, 4, -5),
        (3, 1, 9, MAX_LONG),
    ]


def test_value_is_buffered_only_until_paired(spark, data, run):
    data.add(KEYED_VALUES, [(1, 7, 3), (2, 8, 1), (3, 8, 2)])
    assert collect_sorted_rows(pair_average_stream(spark, data.path, run)) == [
        (8, 1, 3, 1)
    ]
    assert collect_sorted_rows(BUFFERED_VALUES.read(spark, run.output)) == [(1, 7, 3)]

    data.add(KEYED_VALUES, [(1, 7, 3), (4, 7, 5)])
    assert collect_sorted_rows(pair_average_stream(spark, data.path, run)) == [
        (7, 1, 4, 4),
        (8, 1, 3, 1),
    ]
    assert collect_sorted_rows(BUFFERED_VALUES.read(spark, run.output)) == []


def test_moving_average_state_is_bounded_to_nine_values_per_key(spark, data, run):
    values = [
        (seq_no, 7, (seq_no**3 % 11 - 5) * (MAX_LONG // 5)) for seq_no in range(3300)
    ]
    for batch in (values[:5], values[5:]):
        data.add(KEYED_VALUES, batch)
        result = moving_average_stream(spark, data.path, run)
    assert_matches_reference(result, "moving_average_stream", data.path)
    assert collect_sorted_rows(BUFFERED_VALUES.read(spark, run.output)) == values[-9:]
