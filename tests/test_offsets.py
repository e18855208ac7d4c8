"""Tests for consumer lag over time."""

from lobbyflow.functions.clock import HOUR_MS
from lobbyflow.plans.offsets import consumer_lag_hourly
from lobbyflow.sources.tables import CONSUMER_COMMITS, TOPIC_RECORDS
from tests.support.results import collect_sorted_rows

HOUR_US = HOUR_MS * 1000


def test_stalled_consumer_group_is_reported_with_growing_lag(spark, data):
    arrivals = [(0, 10, 0), (0, 11, 0), (1, 7, 1), (0, 12, 2), (0, 15, 3)]
    records = [
        (n, *partition_and_offset, hour * HOUR_US, None, None, None)
        for n, (*partition_and_offset, hour) in enumerate(arrivals)
    ]
    data.add(TOPIC_RECORDS, records)
    data.add(CONSUMER_COMMITS, [(1, "stalled", 0, 12, 0)])
    lag_df = consumer_lag_hourly(spark, data.path)
    assert collect_sorted_rows(
        lag_df.selectExpr(
            "topic_partition", f"hour_start div {HOUR_MS}", "committed_offset", "behind"
        )
    ) == [
        *((0, hour, 12, lag) for hour, lag in enumerate([0, 0, 1, 4])),
        *((1, hour, None, 1) for hour in (1, 2, 3)),
    ]
