"""Repair quarantined records that only have formatting errors and move them to the event table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    expr,
    lit,
    regexp_replace,
    substring_index,
    when,
)

from lobbyflow.sinks.increments import Increment, Journal
from lobbyflow.sinks.tables import AppendTable, KeyedTable
from lobbyflow.sources.records import EVENT_TYPES, classify_records, player_events
from lobbyflow.sources.tables import TOPIC_RECORDS
from lobbyflow.storage import materialize
from lobbyflow.streaming.landing import LandedBatch, process_stream
from lobbyflow.streaming.runner import Run

_RECORD_SCHEMA = (
    "record_id BIGINT, record_name STRING, event_time_ms BIGINT, player_id STRING"
)
EVENTS = AppendTable(
    "events",
    f"{_RECORD_SCHEMA}, repaired STRING, original_name STRING, original_player_id STRING",
)
REJECTED_RECORDS = KeyedTable(
    "quarantine", f"{_RECORD_SCHEMA}, reason STRING", key=["record_id"]
)

_WHITESPACE = " \t\r\n"
_UNDASHED_UUID_PATTERN = (
    r"\A(\p{XDigit}{8})(\p{XDigit}{4})(\p{XDigit}{4})(\p{XDigit}{4})(\p{XDigit}{12})\z"
)


def repair_rejected_records(rejected: DataFrame) -> DataFrame:
    """Normalize the name and player id of ``rejected`` records and return those that become valid events.

    Both fields are trimmed. Names have their namespace stripped and their case corrected, and ids
    have one pair of braces removed and UUID dashes inserted. Missing values are never imputed.
    The ``repaired`` column indicates which fields changed.
    """
    unqualified_name = substring_index(btrim("record_name", lit(_WHITESPACE)), ".", -1)
    canonical_name = coalesce(
        *(
            when(unqualified_name.rlike(rf"(?i)\A{event_name}\z"), event_name)
            for event_name in EVENT_TYPES
        )
    )
    stripped_id = regexp_replace(
        btrim("player_id", lit(_WHITESPACE)), r"\A\{(.*)\}\z", "$1"
    )
    normalized = rejected.select(
        "record_id",
        canonical_name.alias("record_name"),
        "event_time_ms",
        regexp_replace(stripped_id, _UNDASHED_UUID_PATTERN, "$1-$2-$3-$4-$5").alias(
            "player_id"
        ),
        col("record_name").alias("original_name"),
        col("player_id").alias("original_player_id"),
    )
    repaired_field_sql = "CASE WHEN player_id = original_player_id THEN 'name' WHEN record_name = original_name THEN 'id' END"
    return player_events(
        normalized.withColumn(
            "repaired", expr(f"coalesce({repaired_field_sql}, 'both')")
        )
    )


def quarantine_repair_replay(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Route new records to the event or quarantine table, replay repairable ones, and return the repaired events.

    The replay commits as a single increment, so each record ends up in exactly one of the two tables
    despite retries or interruptions. Repaired events also retain their original name and id.
    """
    run = run or Run.one_off(spark)

    def route_records(arrivals: LandedBatch, increment: Increment) -> None:
        increment.meanwhile(
            lambda: increment.upsert(
                REJECTED_RECORDS,
                classify_records(arrivals.new).where("reason IS NOT NULL"),
            )
        )
        increment.append(EVENTS, player_events(arrivals.new))

    records = TOPIC_RECORDS.stream(spark, data_dir, run.files_per_batch)
    process_stream(
        records.select("record_id", "record_name", "event_time_ms", "player_id"),
        run,
        route_records,
    )
    repaired = materialize(
        repair_rejected_records(REJECTED_RECORDS.read(spark, run.output))
    )
    if not repaired.isEmpty():
        with Journal(spark, run.output, run.checkpoint).increment() as increment:
            increment.meanwhile(lambda: increment.append(EVENTS, repaired))
            increment.upsert(
                REJECTED_RECORDS, REJECTED_RECORDS.empty(spark), removed=repaired
            )
    return (
        EVENTS.read(spark, run.output)
        .where("repaired IS NOT NULL")
        .drop("original_name", "original_player_id")
    )
