"""Topic record validation and player event extraction.

A record is an event if it has one of the three player record names, an event time, and a player id
in canonical UUID form. The transformations are stateless and work on both batches and streams.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    expr,
    format_string,
    inline,
    lower,
    raise_error,
    struct,
    when,
)

from lobbyflow.functions.clock import MAX_TIMESTAMP_MS
from lobbyflow.sources.tables import TOPIC_RECORDS

# Maps each player record name to its event type.
EVENT_TYPES = {
    "PlayerRegistered": "REGISTERED",
    "PlayerOnline": "ONLINE",
    "PlayerOffline": "OFFLINE",
}

# A player's events are ordered by producer event time, with arrival order as the tiebreaker.
EVENT_ORDER = ("event_time_ms", "record_id")

# Events that match on these columns are duplicates, regardless of partition or offset.
EVENT_DEDUP_KEY = ("record_name", "event_time_ms", "player_id")


def _player_id_substring_sql(*byte_ranges: tuple[int, int]) -> str:
    """Build SQL that concatenates the given (start, length) byte ranges of ``player_id`` into a string."""
    substrings = ", ".join(
        f"substring(binary(player_id), {start}, {length})"
        for start, length in byte_ranges
    )
    return f"string(concat({substrings}))"


# Matches exactly 8-4-4-4-12 ASCII hex digits. Nearly every job runs this check on every record, and
# comparing bytes takes a third of the time of a regular expression.
_IS_UUID = (
    "octet_length(player_id) = 36"
    f" AND {_player_id_substring_sql((9, 1), (14, 1), (19, 1), (24, 1))} = '----'"
    f" AND unhex({_player_id_substring_sql((1, 8), (10, 4), (15, 4), (20, 4), (25, 12))}) IS NOT NULL"
)
_IS_PLAYER_RECORD = f"record_name IN {tuple(EVENT_TYPES)}"
HAS_TIME_AND_PLAYER = f"event_time_ms IS NOT NULL AND {_IS_UUID}"
IS_EVENT = f"{_IS_PLAYER_RECORD} AND {HAS_TIME_AND_PLAYER}"

# False for event times outside the TIMESTAMP range, such as values sent in nanoseconds.
HAS_DATE = f"event_time_ms BETWEEN -{MAX_TIMESTAMP_MS} AND {MAX_TIMESTAMP_MS}"

# Rejection reasons for malformed records, which fail a strict read. The others mark irrelevant records.
FATAL_REASONS = ("tombstone", "null_time", "bad_player_id")


def event_type_column() -> Column:
    """Map ``record_name`` to REGISTERED, ONLINE or OFFLINE, or to null for any other name."""
    cases = " ".join(
        f"WHEN '{name}' THEN '{event_type}'" for name, event_type in EVENT_TYPES.items()
    )
    return expr(f"CASE record_name {cases} END")


def rejection_reason() -> Column:
    """Return the first rejection reason that applies to a record, or null for a valid event."""
    return expr(f"""CASE WHEN record_name IS NULL THEN 'tombstone'
                 WHEN event_time_ms IS NULL THEN 'null_time'
                 WHEN player_id IS NULL THEN 'null_player'
                 WHEN NOT ({_IS_UUID}) THEN 'bad_player_id'
                 WHEN NOT ({_IS_PLAYER_RECORD}) THEN 'unknown_type' END""")


def classify_records(records_df: DataFrame) -> DataFrame:
    """Add the rejection ``reason`` and a ``fatal`` flag to every record."""
    return records_df.withColumn("reason", rejection_reason()).withColumn(
        "fatal", expr(f"coalesce(reason IN {FATAL_REASONS}, false)")
    )


def player_events(records_df: DataFrame, *event_types: str) -> DataFrame:
    """Return the valid events in ``records_df``, with ``event_type`` added and ``player_id`` lowercased.

    If ``event_types`` are given, keep only those, using a filter that is pushed down to the scan.
    """
    if event_types:
        record_names = [
            name
            for name, event_type in EVENT_TYPES.items()
            if event_type in event_types
        ]
        records_df = records_df.where(col("record_name").isin(record_names))
    return records_df.where(IS_EVENT).withColumns(
        {"event_type": event_type_column(), "player_id": lower("player_id")}
    )


def fail_on_fatal(records_df: DataFrame) -> DataFrame:
    """Return the records unchanged, but fail the job on a fatal record, reporting its partition and offset."""
    error_message = format_string(
        "%s record in partition %d at offset %d",
        "reason",
        "topic_partition",
        "log_offset",
    )
    # Emit the rows through a generator so that the optimizer cannot push a later filter below the check.
    validated_row = when(col("fatal"), raise_error(error_message)).otherwise(
        array(struct(*records_df.columns))
    )
    return classify_records(records_df).select(inline(validated_row))


def read_events(spark: SparkSession, data_dir: str, *event_types: str) -> DataFrame:
    """Read the player events from the stored topic; see `player_events`."""
    return player_events(TOPIC_RECORDS.read(spark, data_dir), *event_types)


def read_dated_events(
    spark: SparkSession, data_dir: str, *event_types: str
) -> DataFrame:
    """Read the stored events within the TIMESTAMP range. `lobbyflow.plans.ingest.undated_events` lists the rest."""
    return read_events(spark, data_dir, *event_types).where(HAS_DATE)


def get_arrival_range_ms(spark: SparkSession, data_dir: str) -> tuple[int, int]:
    """Return the earliest and latest arrival times in epoch milliseconds, or (0, 0) for an empty topic.

    Producer clocks can be off by years, so arrival times determine the period that the data covers.
    """
    [arrival_range] = (
        TOPIC_RECORDS.read(spark, data_dir)
        .selectExpr("unix_millis(min(arrived_at))", "unix_millis(max(arrived_at))")
        .collect()
    )
    return arrival_range[0] or 0, arrival_range[1] or 0
