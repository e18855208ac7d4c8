"""Logouts per sliding event-time window over the full history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr

from lobbyflow.functions.messages import offline_message
from lobbyflow.operators.windows import EVENT_WINDOWS, SlidingWindows
from lobbyflow.sinks.files import OutputFolder
from lobbyflow.sources.records import read_events


def offline_player_windows(
    logouts: DataFrame, windows: SlidingWindows = EVENT_WINDOWS
) -> DataFrame:
    """Assign logouts to windows and deduplicate to one row per window and player."""
    return windows.presence(logouts, "event_time_ms", "player_id")


def active_player_windows(
    events: DataFrame, windows: SlidingWindows = EVENT_WINDOWS
) -> DataFrame:
    """Return one row per window and player with any event in it, with ``went_offline`` flagging a logout."""
    return windows.presence(
        events, "event_time_ms", "player_id", went_offline="event_type = 'OFFLINE'"
    )


def count_players_per_window(player_windows: DataFrame) -> DataFrame:
    """Return the player count ``n`` for each ``window_start`` with at least one player."""
    return player_windows.groupBy("window_start").agg(count("*").alias("n"))


def rewindow(
    counts: DataFrame, *columns: str, windows: SlidingWindows = EVENT_WINDOWS
) -> DataFrame:
    """Apply a second windowed sum, using each input window's last millisecond as its event time."""
    window_time = f"window_start + {windows.size_ms - 1}"
    return (
        counts.select(windows.starts(window_time), *columns)
        .groupBy("window_start")
        .agg(*(F.sum(column).alias(column) for column in columns))
        .select("window_start", windows.end(), *columns)
    )


def offline_hits_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the players who went offline in each 20-second window, sliding by 5 seconds."""
    return offline_player_windows(read_events(spark, data_dir, "OFFLINE")).select(
        "*", EVENT_WINDOWS.end()
    )


def offline_count_backfill(
    spark: SparkSession, data_dir: str, output: str | None = None, without: bool = False
) -> DataFrame:
    """Backfill the offline stream's counts and messages, including all late events.

    Counts are windowed a second time, which smooths them: a single logout yields 1, 2, 3, 4, 3,
    2, 1 over seven windows. Despite its wording, the message counts players *with* a logout. Set
    ``without`` to count active players with no logout instead.
    """
    if without:
        player_windows = active_player_windows(read_events(spark, data_dir)).where(
            "NOT went_offline"
        )
    else:
        player_windows = offline_player_windows(read_events(spark, data_dir, "OFFLINE"))
    return OutputFolder(spark, output).table_and_lines(
        "counts",
        rewindow(count_players_per_window(player_windows), "n"),
        offline_message(),
    )


def players_without_offline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the active players with and without a logout in each sliding window."""
    return (
        active_player_windows(read_events(spark, data_dir))
        .groupBy("window_start")
        .agg(
            EVENT_WINDOWS.end(),
            count("*").alias("players"),
            count_if("went_offline").alias("with_offline"),
            expr("count_if(NOT went_offline) AS without_offline"),
        )
    )
