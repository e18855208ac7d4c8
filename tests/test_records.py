"""Tests for record classification and validation. All IDs are synthetic, and most are deliberately malformed."""

import re

import pytest
from pyspark.errors import SparkRuntimeException

from lobbyflow.plans.ingest import player_events_normalize
from lobbyflow.session import create_local_dataframe
from lobbyflow.sources.records import (
    classify_records,
    fail_on_fatal,
    player_events,
    read_events,
)
from lobbyflow.sources.tables import TOPIC_RECORDS, SchemaMismatchError
from tests.support.awkward import BAD_IDS
from tests.support.results import get_physical_plan, collect_sorted_rows
from tests.support.tables import OFFLINE, ONLINE, make_player_id

RECORD_SCHEMA = "record_name STRING, event_time_ms BIGINT, player_id STRING"
EXPECTED_CLASSIFICATIONS = {
    (ONLINE, 1000, make_player_id(1)): (None, False),
    (ONLINE, -1, make_player_id(1).upper()): (None, False),
    ("PlayerBanned", 1000, make_player_id(1)): ("unknown_type", False),
    ("playeronline", 1000, make_player_id(1)): ("unknown_type", False),
    (ONLINE, 1000, None): ("null_player", False),
    ("PlayerBanned", 1000, None): ("null_player", False),
    (None, None, None): ("tombstone", True),
    (ONLINE, None, make_player_id(1)): ("null_time", True),
    (ONLINE, None, None): ("null_time", True),
    ("PlayerBanned", 1000, "not-a-uuid"): ("bad_player_id", True),
}


def test_records_are_classified_by_first_matching_reason(spark):
    records_df = create_local_dataframe(spark, EXPECTED_CLASSIFICATIONS, RECORD_SCHEMA)
    assert {
        row[:3]: row[3:] for row in collect_sorted_rows(classify_records(records_df))
    } == EXPECTED_CLASSIFICATIONS
    assert collect_sorted_rows(player_events(records_df)) == [
        (ONLINE, -1, make_player_id(1), "ONLINE"),
        (ONLINE, 1000, make_player_id(1), "ONLINE"),
    ]


def test_player_id_validation_matches_uuid_regex(spark):
    valid_id = make_player_id(0xABCDEF)
    edits = [*"-09afAF/:@G`g \n\0+\u00e9\u0663\uff11", "", "00"]
    ids = {
        valid_id[:pos] + edit + valid_id[pos + width :]
        for pos in range(37)
        for edit in edits
        for width in range(4)
    }
    ids.update(BAD_IDS)
    valid_df = classify_records(
        create_local_dataframe(
            spark, [(ONLINE, 0, player_id) for player_id in ids], RECORD_SCHEMA
        )
    ).where("reason IS NULL")
    pattern = re.compile(
        "[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}", re.ASCII | re.IGNORECASE
    )
    assert {row[2] for row in collect_sorted_rows(valid_df)} == set(
        filter(pattern.fullmatch, ids)
    )


@pytest.mark.parametrize(
    "record",
    [record for record, (_, is_fatal) in EXPECTED_CLASSIFICATIONS.items() if is_fatal],
)
def test_strict_read_reports_fatal_record_even_if_filtered_out(spark, data, record):
    data.add_records((OFFLINE, 1, make_player_id(1)), record)
    events_df = player_events(fail_on_fatal(TOPIC_RECORDS.read(spark, data.path)))
    with pytest.raises(
        SparkRuntimeException,
        match=f"{EXPECTED_CLASSIFICATIONS[record][0]} record in partition 0 at offset 2",
    ):
        events_df.where("event_type = 'OFFLINE' AND event_time_ms > 0").count()


def test_strict_read_allows_non_fatal_records(spark, data):
    data.add_records(
        *(
            record
            for record, (_, is_fatal) in EXPECTED_CLASSIFICATIONS.items()
            if not is_fatal
        )
    )
    records_df = TOPIC_RECORDS.read(spark, data.path)
    assert collect_sorted_rows(fail_on_fatal(records_df)) == collect_sorted_rows(
        records_df
    )
    assert (
        len(collect_sorted_rows(player_events_normalize(spark, data.path, strict=True)))
        == 2
    )


def test_schema_mismatch_raises(spark, tmp_path):
    spark.sql("SELECT 1L AS record_id, 'noon' AS event_time_ms").write.parquet(
        TOPIC_RECORDS.path(str(tmp_path))
    )
    with pytest.raises(
        SchemaMismatchError,
        match="event_time_ms should be bigint but is string; player_id .* absent",
    ):
        player_events_normalize(spark, str(tmp_path))


def test_read_events_pushes_down_type_filter_and_prunes_columns(spark, sample_dir):
    plan = get_physical_plan(
        read_events(spark, sample_dir, "OFFLINE").select("event_time_ms")
    )
    assert "EqualTo(record_name,PlayerOffline)" in plan
    assert (
        "ReadSchema: struct<record_name:string,event_time_ms:bigint,player_id:string>"
        in plan
    )
