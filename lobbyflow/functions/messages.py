"""Output messages published by the jobs. Downstream consumers parse them, so the formats must not change."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Message templates, with one %s placeholder per value.
ENGAGEMENT_TEMPLATE = (
    "Number of registered players: %s; Online players: %s; Rate of online users: %s"
)
OFFLINE_TEMPLATE = (
    "Window: [TimeWindow{start=%s, end=%s}]; Number of people without offline event: %s"
)
WORD_TEMPLATE = "Word: %s; Window: %s - %s; count: %s"

# Matches a full engagement message, capturing registrations, online players and the rate.
ENGAGEMENT_PATTERN = rf"\A{ENGAGEMENT_TEMPLATE}\z" % (
    r"(\d+)",
    r"(-?\d+)",
    r"(-?\d+\.\d\d|NaN|-?Infinity)",
)


def _fill_template(template: str, *exprs: str) -> Column:
    """Fill a template with SQL expressions. Uses ``concat`` because ``format_string`` reparses it for every row."""
    return F.expr(f"concat('{template}')" % tuple(f"', {expr}, '" for expr in exprs))


def percent(numerator: str, denominator: str) -> Column:
    """Return ``numerator / denominator * 100``, or null if ``denominator`` is zero."""
    return F.expr(f"try_divide({numerator}, {denominator}) * 100")


def engagement_message() -> Column:
    """Format the engagement message from the ``registrations`` and ``online`` columns.

    The rate is rounded to two decimals, half away from zero, and keeps its sign even for -0.00.
    With zero registrations it is NaN, Infinity or -Infinity.
    """
    rate = """if(registrations = 0,
                 string(online * double('Infinity')),
                 concat(if(online < 0, '-', ''), cast(abs(online) / registrations * 100 AS decimal(38, 2))))"""
    return _fill_template(ENGAGEMENT_TEMPLATE, "registrations", "online", rate)


def offline_message() -> Column:
    """Format the offline count message from the ``window_start``, ``window_end`` and ``n`` columns."""
    return _fill_template(OFFLINE_TEMPLATE, "window_start", "window_end", "n")


def word_message() -> Column:
    """Format the word count message from the ``word``, ``window_start``, ``window_end`` and ``n`` columns."""
    return _fill_template(WORD_TEMPLATE, "word", "window_start", "window_end", "n")
