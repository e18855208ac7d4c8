"""Tests for output message formatting and the date arithmetic used to name output folders."""

import re
from datetime import UTC, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

from lobbyflow.functions.clock import (
    DAY_MS,
    HOUR_MS,
    floor_div,
    floor_to,
    format_hour_folder,
    utc_day,
)
from lobbyflow.functions.messages import (
    ENGAGEMENT_PATTERN,
    engagement_message,
    offline_message,
    word_message,
)
from lobbyflow.session import create_local_dataframe
from tests.support.results import collect_sorted_rows

EXPECTED_RATES = {
    (0, 1): "Infinity",
    (0, 0): "NaN",
    (0, -1): "-Infinity",
    (1, -1): "-100.00",
    (1, 0): "0.00",
    (3, 1): "33.33",
    (800, 1): "0.13",
    (800, -1): "-0.13",
    (1_000_000, -1): "-0.00",
    (1, 10**12): "100000000000000.00",
}


def compute_rates(spark, totals):
    messages_df = create_local_dataframe(
        spark, totals, "registrations BIGINT, online BIGINT"
    ).select(engagement_message())
    parsed = [
        re.match(ENGAGEMENT_PATTERN.replace(r"\z", r"\Z"), line).groups()
        for [line] in collect_sorted_rows(messages_df)
    ]
    return {
        (int(registrations), int(online)): rate
        for registrations, online, rate in parsed
    }


def test_message_formats(spark):
    df = spark.sql(
        "SELECT 3 registrations, 1 online, -5000 window_start, 15000 window_end, 4 n, '%s' word"
    )
    assert collect_sorted_rows(
        df.select(engagement_message(), offline_message(), word_message())
    ) == [
        (
            "Number of registered players: 3; Online players: 1; Rate of online users: 33.33",
            "Window: [TimeWindow{start=-5000, end=15000}]; Number of people without offline event: 4",
            "Word: %s; Window: -5000 - 15000; count: 4",
        )
    ]


def test_rate_edge_cases(spark):
    assert compute_rates(spark, EXPECTED_RATES) == EXPECTED_RATES


def test_rate_rounds_shortest_decimal_repr_half_away_from_zero(spark):
    totals = [
        (registrations, online)
        for registrations in (7, 160, 4000, 20_000)
        for online in range(-500, 500)
    ]
    assert compute_rates(spark, totals) == {
        (registrations, online): str(
            Decimal(repr(online / registrations * 100)).quantize(
                Decimal("0.01"), ROUND_HALF_UP
            )
        )
        for registrations, online in totals
    }


def test_time_functions_use_utc_and_floor_division(strained_spark):
    times = [
        (time_ms,)
        for time_ms in (-DAY_MS - 1, -1, 0, HOUR_MS - 1, DAY_MS, 1_741_046_399_999)
    ]
    columns = [
        floor_to("t", 5000),
        floor_div("t", 5000),
        utc_day("t"),
        format_hour_folder("t"),
    ]
    for time_ms, *actual in collect_sorted_rows(
        create_local_dataframe(strained_spark, times, "t BIGINT").select("t", *columns)
    ):
        instant = datetime.fromtimestamp(0, UTC) + timedelta(milliseconds=time_ms)
        assert actual == [
            time_ms // 5000 * 5000,
            time_ms // 5000,
            instant.date(),
            f"{instant:%Y-%m-%d--%H}",
        ]
