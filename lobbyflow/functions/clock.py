"""UTC calendar arithmetic on epoch milliseconds.

Everything is integer arithmetic, so no result depends on the session's time zone, and times
before 1970 floor downwards like any others. Arguments are column names or SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, date_from_unix_date, expr, lpad

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
WEEK_MS = 7 * DAY_MS

# TIMESTAMP stores microseconds in 64 bits, which covers about 292,000 years either side of 1970.
MAX_TIMESTAMP_MS = (2**63 - 1) // 1000


def floor_to(value: str, step: int) -> Column:
    """Round ``value`` down to a multiple of ``step``."""
    return expr(f"({value}) - pmod({value}, {step}L)")


def floor_div(value: str, step: int) -> Column:
    """Divide ``value`` by ``step``, rounding toward negative infinity."""
    return expr(f"(({value}) - pmod({value}, {step}L)) div {step}L")


def utc_day(time_ms: str) -> Column:
    return date_from_unix_date(floor_div(time_ms, DAY_MS).cast("int"))


def utc_hour_of_day(time_ms: str) -> Column:
    return expr(f"cast(pmod({time_ms}, {DAY_MS}L) div {HOUR_MS} as int)")


def format_hour_folder(time_ms: str) -> Column:
    """Format a timestamp as its hourly output folder name: ``yyyy-MM-dd--HH`` in UTC."""
    hour = lpad(utc_hour_of_day(time_ms).cast("string"), 2, "0")
    return concat_ws("--", utc_day(time_ms).cast("string"), hour)
