"""Tests for wire frame decoding. Payloads are synthetic, and many are deliberately corrupted."""

import io
import json
import re
import urllib.request
from collections import Counter
from dataclasses import replace
from itertools import accumulate
from unittest.mock import Mock

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lobbyflow.plans.wire import (
    engagement_strict_from_wire,
    wire_frames_decode,
    wire_schema_audit,
)
from lobbyflow.sources import avro
from lobbyflow.sources.live import to_wire_frames, build_kafka_options, registry_schemas
from lobbyflow.sources.tables import CONSUMER_COMMITS, RECORD_SCHEMAS, WIRE_FRAMES
from lobbyflow.streaming import engagement
from lobbyflow.streaming.engagement import (
    FRAME_QUARANTINE,
    FRAME_TOTALS,
    COMMITTED_OFFSETS,
    FatalFrameError,
    engagement_rate_from_wire,
)
from lobbyflow.streaming.runner import Until
from lobbyflow.streaming.subjects import wire_subject_tables
from lobbyflow.streaming.windows import offline_count_from_wire
from tests.support.frames import (
    decode,
    decode_field_values,
    encode_frame,
    long,
    record_schema,
    string,
)
from tests.support.results import (
    read_sorted_lines,
    run_duckdb_query,
    collect_sorted_rows,
)
from tests.support.tables import OFFLINE, ONLINE, REGISTERED, make_player_id

PLAIN_SCHEMAS = [
    (schema_id, name, 1, record_schema(name, eventTime="long", playerId="string"))
    for schema_id, name in enumerate([REGISTERED, ONLINE, OFFLINE])
]
is_uuid = re.compile("[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}").fullmatch


def reference_decode_frames(data_dir):
    """Return (frame ID, append time, payload, decoded columns) for each distinct frame."""
    definitions = dict(
        collect_sorted_rows(
            run_duckdb_query(
                data_dir, "SELECT schema_id, definition FROM record_schemas"
            )
        )
    )
    frames = collect_sorted_rows(
        run_duckdb_query(data_dir, "SELECT DISTINCT * FROM wire_frames")
    )
    return [
        (frame_id, appended_at, payload, decode(payload, definitions))
        for frame_id, appended_at, payload in frames
    ]


def locate_fields_as_rows(definition, bodies):
    return avro.locate_fields(
        pa.array([definition] * len(bodies)), pa.array(bodies, pa.binary())
    ).to_pylist()


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_decoded_frames_match_reference_decoder(spark, data_dir, tmp_path):
    frames = reference_decode_frames(data_dir)
    result = wire_frames_decode(spark, data_dir, str(tmp_path))
    assert collect_sorted_rows(result) == [
        (frame_id, *columns) for frame_id, _, _, columns in frames
    ]
    quarantined_df = spark.read.parquet(f"{tmp_path}/quarantine").select(
        "frame_id", "payload"
    )
    assert collect_sorted_rows(quarantined_df) == [
        (frame_id, payload)
        for frame_id, _, payload, columns in frames
        if columns[0] != "ok"
    ]


def test_schema_audit_counts_frames_per_schema(spark, awkward_dir):
    expected_field_flags = {
        1: (True, True),
        2: (True, True),
        -3: (True, True),
        70_000: (False, True),
        8: (True, False),
    }
    frames = reference_decode_frames(awkward_dir)
    audit_rows = collect_sorted_rows(wire_schema_audit(spark, awkward_dir))
    assert [row[0] for row in audit_rows] == [-3, 1, 2, 5, 6, 7, 8, 70_000]
    for schema_id, has_time, has_player, *usage_stats in audit_rows:
        append_times = [
            appended_at
            for _, appended_at, _, columns in frames
            if columns[1] == schema_id
        ]
        assert (has_time, has_player) == expected_field_flags.get(
            schema_id, (False, False)
        )
        assert usage_stats == [
            len(append_times),
            min(append_times, default=None),
            max(append_times, default=None),
        ]


def test_engagement_rate_from_wire_matches_python_reference(spark, data_dir, run):
    frames = reference_decode_frames(data_dir)
    event_names = {
        frame_id: name
        for frame_id, _, _, (_, _, name, time_ms, player_id) in frames
        if name in (REGISTERED, ONLINE, OFFLINE)
        and time_ms is not None
        and is_uuid(player_id or "")
    }
    registered_totals = accumulate(
        int(name == REGISTERED) for name in event_names.values()
    )
    online_totals = accumulate(
        (name == ONLINE) - (name == OFFLINE) for name in event_names.values()
    )
    expected = [
        (*row, row[2] / row[1] * 100 if row[1] else None)
        for row in zip(event_names, registered_totals, online_totals)
    ]

    assert (
        collect_sorted_rows(engagement_rate_from_wire(spark, data_dir, run)) == expected
    )
    assert len(read_sorted_lines(run.output)) == len(expected)
    quarantined_rows = set(
        collect_sorted_rows(FRAME_QUARANTINE.read(spark, run.output))
    )
    assert quarantined_rows >= {
        (*raw_frame, columns[0]) for *raw_frame, columns in frames if columns[0] != "ok"
    }


def test_strict_mode_failures_match_python_reference(spark, data_dir):
    expected, event_counts = [], Counter()
    for (
        frame_id,
        _,
        _,
        (status, _, name, time_ms, player_id),
    ) in reference_decode_frames(data_dir):
        failure_checks = {
            "tombstone": status == "tombstone",
            "undecodable": status != "ok",
            "bad_time": time_ms is None,
            "bad_player_id": player_id is not None and not is_uuid(player_id),
        }
        if reason := next(
            (reason for reason, failed in failure_checks.items() if failed), None
        ):
            expected.append(
                (
                    frame_id,
                    reason,
                    event_counts.total(),
                    event_counts[REGISTERED],
                    event_counts[ONLINE] - event_counts[OFFLINE],
                )
            )
        elif player_id and name in (REGISTERED, ONLINE, OFFLINE):
            event_counts[name] += 1
    assert collect_sorted_rows(engagement_strict_from_wire(spark, data_dir)) == expected


def test_strict_mode_fails_until_fatal_frames_are_skipped(spark, data, run):
    data.add(
        RECORD_SCHEMAS,
        [
            *PLAIN_SCHEMAS,
            (9, "x", 1, record_schema("Any", eventTime="long", playerId="long")),
        ],
    )
    login_frame = encode_frame(1, long(5), string(make_player_id(1)))
    payloads = [login_frame, encode_frame(9, long(5), long(7)), None, login_frame]
    data.add(
        WIRE_FRAMES,
        [(frame_id, 0, payload) for frame_id, payload in enumerate(payloads)],
    )
    for skip_ids, message in [((), "frame 1 is fatal: bad_player_id")] * 2 + [
        ((1,), "frame 2 is fatal: tombstone")
    ]:
        with pytest.raises(FatalFrameError, match=message):
            engagement_rate_from_wire(spark, data.path, run, strict=True, skip=skip_ids)
    assert read_sorted_lines(run.output) == []
    assert (
        len(
            collect_sorted_rows(
                engagement_rate_from_wire(
                    spark, data.path, run, strict=True, skip=(1, 2)
                )
            )
        )
        == 2
    )
    assert (
        len(read_sorted_lines(run.output))
        == FRAME_QUARANTINE.read(spark, run.output).count()
        == 2
    )


def test_offline_count_from_wire_matches_python_reference(spark, data_dir):
    player_windows = {
        (player_id.lower(), time_ms // 5000 * 5000 - offset_ms)
        for *_, (_, _, name, time_ms, player_id) in reference_decode_frames(data_dir)
        if name == OFFLINE
        and time_ms is not None
        and abs(time_ms) < 2**62
        and is_uuid(player_id or "")
        for offset_ms in range(0, 20_000, 5000)
    }
    expected = Counter(
        start + offset_ms
        for _, start in player_windows
        for offset_ms in range(0, 20_000, 5000)
    )
    assert collect_sorted_rows(
        offline_count_from_wire(spark, data_dir).select("window_start", "n")
    ) == sorted(expected.items())


def test_both_wire_jobs_resume_together_and_late_event_emits_rate_line(
    spark, data, run
):
    data.add(RECORD_SCHEMAS, PLAIN_SCHEMAS)
    for frame_id, (schema_id, time_ms) in enumerate(
        [(2, 7000), (1, 17_000), (2, -90_000)]
    ):
        data.add(
            WIRE_FRAMES,
            [
                (
                    frame_id,
                    0,
                    encode_frame(schema_id, long(time_ms), string(make_player_id(1))),
                )
            ]
            * 2,
        )
        offline_count_from_wire(spark, data.path, run)
    assert len(read_sorted_lines(f"{run.output}/window_lines")) == 2
    result = collect_sorted_rows(
        offline_count_from_wire(spark, data.path, replace(run, until=Until.INPUT_ENDS))
    )
    assert [n for _, _, n, _ in result] == [1, 2, 3, 4, 3, 2, 1]
    assert read_sorted_lines(f"{run.output}/window_lines") == sorted(
        message for *_, message in result
    )
    assert len(read_sorted_lines(f"{run.output}/lines")) == 3


def test_subject_tables_contain_all_decoded_fields(spark, data_dir):
    schemas = {
        row[0]: row[1:]
        for row in collect_sorted_rows(
            run_duckdb_query(data_dir, "SELECT * FROM record_schemas")
        )
    }
    value_column_types = ["long int", "double", "string", "boolean"]
    expected = [
        (
            frame_id,
            name,
            *schemas[schema_id][:2],
            *(
                value if field_type in types.split() else None
                for types in value_column_types
            ),
        )
        for frame_id, _, payload, (status, schema_id, *_) in reference_decode_frames(
            data_dir
        )
        if status == "ok"
        for (name, field_type), value in sorted(
            decode_field_values(payload, schemas[schema_id][2]).items()
        )
    ]
    assert collect_sorted_rows(wire_subject_tables(spark, data_dir)) == expected


def test_schema_evolution_adds_columns_without_casting(spark, data, run):
    versions = [
        ({"size": "long"}, long(7)),
        ({"Size": "long", "size": "string"}, long(8) + string("big")),
    ]
    for version, (fields, body) in enumerate(versions):
        data.add(
            RECORD_SCHEMAS, [(-version, "a/b", version, record_schema("Any", **fields))]
        )
        data.add(WIRE_FRAMES, [(version, 0, encode_frame(-version, body))])
        result = wire_subject_tables(spark, data.path, run)
    actual = collect_sorted_rows(
        result.select("frame_id", "field_name", "long_value", "string_value")
    )
    assert actual == [
        (0, "size", 7, None),
        (1, "Size", 8, None),
        (1, "size", None, "big"),
    ]


def test_newly_registered_schema_works_with_existing_checkpoint(spark, data, run):
    for schema in PLAIN_SCHEMAS[:2]:
        data.add(RECORD_SCHEMAS, [schema])
        data.add(
            WIRE_FRAMES,
            [
                (
                    schema[0],
                    0,
                    encode_frame(schema[0], long(5), string(make_player_id(1))),
                )
            ],
        )
        result = engagement_rate_from_wire(spark, data.path, run)
    assert collect_sorted_rows(result) == [(0, 1, 0, 0.0), (1, 1, 1, 100.0)]


_PRIMITIVES = st.sampled_from(["long", "int", "string", "boolean", "double"])
_TYPES = _PRIMITIVES | _PRIMITIVES.flatmap(
    lambda field_type: st.permutations(["null", field_type])
)
_WIRE_FRAGMENTS = (
    st.integers(-2, 3).map(long)
    | st.integers(-(2**63), 2**63 - 1).map(long)
    | st.binary(max_size=12)
)


@settings(deadline=None, derandomize=True, database=None)
@given(
    fields=st.dictionaries(
        st.sampled_from(["eventTime", "playerId", "ping", "build"]), _TYPES
    ),
    bodies=st.lists(st.lists(_WIRE_FRAGMENTS, max_size=8).map(b"".join), min_size=1),
)
def test_locate_fields_matches_reference_for_arbitrary_bytes_and_flat_schemas(
    fields, bodies
):
    definition = record_schema("Any", **fields)
    for body, actual in zip(bodies, locate_fields_as_rows(definition, bodies)):
        status, _, _, time_ms, player_id = decode(
            encode_frame(1, body), {1: definition}
        )
        start = actual["player_start"]
        length = actual["player_length"]
        assert (actual["intact"], actual["event_time_ms"]) == (status == "ok", time_ms)
        assert player_id == (
            None
            if start is None
            else body[start : start + length].decode(errors="replace")
        )


def test_nested_fields_are_skipped():
    definition = record_schema(
        ONLINE,
        tags={"type": "array", "items": "string"},
        scores={"type": "map", "values": ["null", "float"]},
        device={
            "type": "record",
            "name": "Device",
            "fields": [{"name": "id", "type": "bytes"}],
        },
        spare="Device",
        mode={"type": "enum", "name": "Mode", "symbols": ["SOLO", "TEAM"]},
        digest={"type": "fixed", "name": "Digest", "size": 3},
        eventTime="long",
    )
    tags = (
        long(1) + string("a") + long(-2) + long(4) + string("b") + string("c") + long(0)
    )
    scores = (
        long(2) + string("x") + long(0) + string("y") + long(1) + bytes(4) + long(0)
    )
    body = tags + scores + string("pc") + string("") + long(1) + b"abc" + long(77)
    complete_record, *truncated_records = locate_fields_as_rows(
        definition, [body] + [body[:length] for length in range(len(body))]
    )
    assert complete_record["event_time_ms"] == 77
    assert not any(record["intact"] for record in truncated_records)


def test_kafka_uses_given_starting_offsets_or_defaults_to_earliest():
    assert (
        build_kafka_options("broker:9092", "players")["startingOffsets"] == "earliest"
    )
    starting_offsets = build_kafka_options("broker:9092", "players", {0: 41, 1: None})[
        "startingOffsets"
    ]
    assert json.loads(starting_offsets) == {"players": {"0": 41, "1": -2}}


def test_kafka_job_resumes_from_group_offsets_and_commits_new_offsets(
    spark, data, run, tmp_path, monkeypatch
):
    kafka_schema = "partition INT, offset BIGINT, timestamp TIMESTAMP, value BINARY"
    body = long(5) + string(make_player_id(1))
    messages = [
        (1, 900, 1, encode_frame(0, body)),
        (0, 7, 2, encode_frame(1, body)),
        (2, 7, 3, encode_frame(2, body)),
    ]
    topic_df = spark.createDataFrame(
        messages, kafka_schema.replace("TIMESTAMP", "BIGINT")
    )
    topic_df.withColumn(
        "timestamp", topic_df.timestamp.cast("timestamp")
    ).write.parquet(f"{tmp_path}/topic")
    data.add(RECORD_SCHEMAS, PLAIN_SCHEMAS)
    data.add(
        CONSUMER_COMMITS,
        [(1, "mine", 1, 900, 0), (2, "other", 0, 99, 0), (3, "mine", 2, None, 0)],
    )
    mock_kafka_frames = Mock(
        return_value=to_wire_frames(
            spark.readStream.schema(kafka_schema).parquet(f"{tmp_path}/topic")
        )
    )
    monkeypatch.setattr(engagement, "kafka_frames", mock_kafka_frames)
    monkeypatch.setattr(
        engagement, "registry_schemas", lambda *_: RECORD_SCHEMAS.read(spark, data.path)
    )

    engagement.engagement_rate_kafka(
        spark, run, "players", group="mine", commits_dir=data.path, partitions=3
    )
    assert json.loads(mock_kafka_frames.call_args.args[1]["startingOffsets"]) == {
        "players": {"0": -2, "1": 900, "2": -2}
    }
    assert collect_sorted_rows(
        FRAME_TOTALS.read(spark, run.output).drop("frame_id")
    ) == [(1, 0), (1, 0), (1, 1)]
    committed_offsets = collect_sorted_rows(
        COMMITTED_OFFSETS.read(spark, run.output).drop("committed_at")
    )
    assert committed_offsets == [
        (4, "mine", 0, 8),
        (5, "mine", 1, 901),
        (6, "mine", 2, 8),
    ]


def test_registry_schemas_are_deduplicated_across_subjects(spark, monkeypatch):
    registry_entries = [
        {"subject": subject, "version": 1, "id": 4, "schema": "{}"} for subject in "ab"
    ]
    responses = {"http://registry.invalid/schemas": json.dumps(registry_entries)}
    monkeypatch.setattr(
        urllib.request, "urlopen", lambda url, timeout: io.StringIO(responses[url])
    )
    assert collect_sorted_rows(registry_schemas(spark, "http://registry.invalid/")) == [
        (4, "{}")
    ]
