"""The main job: compute registrations, players online and the engagement rate after every topic event.

The output folder contains

- ``lines/yyyy-MM-dd--HH``: one UTF-8 line per event, in stream order when the files are sorted by name,
- ``totals``: the same metrics as a table, keyed by the event's position in the stream,
- ``quarantine``: malformed records, with their original values, and
- ``counters``: one JSON file per increment with cumulative counters since the first run.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    assert_true,
    broadcast,
    col,
    count,
    expr,
    format_string,
    isnull,
    lit,
    regexp_replace,
    split,
    timestamp_millis,
    when,
)

from lobbyflow.functions.messages import ENGAGEMENT_PATTERN, engagement_message, percent
from lobbyflow.operators.lookup import fits_broadcast
from lobbyflow.operators.ordered import running_count, scan
from lobbyflow.plans.engagement import ONLINE_DELTA, REGISTRATION_DELTA, running_totals
from lobbyflow.plans.offsets import get_committed_offsets
from lobbyflow.sinks.increments import Increment, Journal
from lobbyflow.sinks.tables import AppendTable, KeyedTable
from lobbyflow.sources.live import (
    kafka_frames,
    build_kafka_options,
    log_positions,
    registry_schemas,
)
from lobbyflow.sources.records import classify_records, event_type_column, fail_on_fatal
from lobbyflow.sources.tables import (
    CONSUMER_COMMITS,
    RECORD_SCHEMAS,
    TOPIC_RECORDS,
    WIRE_FRAMES,
)
from lobbyflow.sources.wire import decode_frames, fatal_frame_reason
from lobbyflow.storage import HadoopPath, materialize
from lobbyflow.streaming.aggregates import maintain_aggregate
from lobbyflow.streaming.landing import (
    LandedBatch,
    Step,
    deduplicate_by_sequence,
    process_stream,
    require_order,
)
from lobbyflow.streaming.runner import Run, run_with_restarts

log = logging.getLogger(__name__)

LINES_FOLDER = "lines"
TOTALS = AppendTable(
    "totals",
    "record_id BIGINT, topic_partition BIGINT, log_offset BIGINT, arrived_at TIMESTAMP,"
    " registrations BIGINT, online BIGINT",
)
QUARANTINE = AppendTable("quarantine", f"{TOPIC_RECORDS.schema}, reason STRING")
FRAME_TOTALS = AppendTable(
    "totals", "frame_id BIGINT, registrations BIGINT, online BIGINT"
)
FRAME_QUARANTINE = AppendTable("quarantine", f"{WIRE_FRAMES.schema}, reason STRING")
START_OFFSETS = AppendTable(
    "start_positions", "topic_partition BIGINT, start_offset BIGINT"
)
COMMITTED_OFFSETS = AppendTable("positions", CONSUMER_COMMITS.schema)

_COUNTERS = {
    "records_total": "count(*)",
    "events_total": "count(event_type)",
    "registrations_total": f"coalesce(sum({REGISTRATION_DELTA}), 0)",
    "online_total": f"coalesce(sum({ONLINE_DELTA}), 0)",
}
PARTITION_COUNTERS = KeyedTable(
    "partition_counters",
    f"topic_partition BIGINT, {', '.join(f'{name} BIGINT' for name in _COUNTERS)}",
    key=["topic_partition"],
)


class FatalFrameError(ValueError):
    """Raised when a malformed frame is encountered in strict mode."""


def _counter_aggregates() -> list[Column]:
    return [expr(aggregate).alias(name) for name, aggregate in _COUNTERS.items()]


def _observe_counters(records: DataFrame) -> DataFrame:
    return records.observe("engagement", *_counter_aggregates())


def _with_event_type(records: DataFrame) -> DataFrame:
    """Classify all records and add ``event_type``, which is null for non-event records."""
    return classify_records(records).withColumn(
        "event_type", when(isnull("reason"), event_type_column())
    )


def _update_counters(increment: Increment, records: DataFrame) -> None:
    [deltas] = records.agg(*_counter_aggregates()).collect()
    counters = {name: increment.state.get(name, 0) + deltas[name] for name in _COUNTERS}
    increment.state.update(counters)
    increment.report("counters", counters)
    log.info("counters after increment %d: %s", increment.number, counters)


def _update_running_totals(
    increment: Increment,
    records: DataFrame,
    order_cols: Sequence[str],
    totals_table: AppendTable,
    quarantine_table: AppendTable,
) -> DataFrame:
    """Update the running totals with new records from `_with_event_type`. Only two prior totals are needed as state.

    Returns each event's ``message``, range-partitioned by ``order_cols`` and sorted within partitions.
    """
    cumulative_cols = {
        name: col(name) + increment.state.get(f"{name}_total", 0)
        for name in ("registrations", "online")
    }
    increment.meanwhile(
        lambda: increment.append(quarantine_table, records.where("fatal"))
    )
    increment.meanwhile(lambda: _update_counters(increment, records))
    totals = running_totals(
        records.where("event_type IS NOT NULL"), order_cols
    ).withColumns(cumulative_cols)
    materialized_totals = materialize(totals_table.conform(totals))
    increment.meanwhile(lambda: increment.append(totals_table, materialized_totals))
    return materialized_totals.withColumn("message", engagement_message())


def commit_offsets(
    end_offsets: DataFrame,
    previous_commits: DataFrame,
    batch: LandedBatch,
    increment: Increment,
) -> None:
    """Append each group's ``next_offset`` per partition to `COMMITTED_OFFSETS`, with ids following ``previous_commits``.

    The commits are part of the increment and are published after its lines.
    """
    if "last_commit_id" not in increment.state:
        [[increment.state["last_commit_id"]]] = previous_commits.selectExpr(
            "coalesce(max(commit_id), 0)"
        ).collect()
    last_commit_id = increment.state["last_commit_id"]
    commits = scan(
        materialize(end_offsets), ["group_name", "topic_partition"], nth=running_count()
    ).withColumns(
        {
            "commit_id": col("nth") + last_commit_id,
            "committed_at": timestamp_millis(lit(batch.landed_ms)),
        }
    )
    increment.state["last_commit_id"] = (
        last_commit_id + increment.append(COMMITTED_OFFSETS, commits).count()
    )


def _make_offset_commit_step(
    group: str,
    previous_commits: DataFrame,
    positions: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> Step:
    """Build a step that commits each batch's end offsets for ``group``; ``positions`` maps rows to log offsets."""

    def commit_batch(batch: LandedBatch, increment: Increment) -> None:
        end_offsets = (
            positions(batch.new)
            .groupBy("topic_partition")
            .agg(expr("max(log_offset) + 1 AS next_offset"))
        )
        commit_offsets(
            end_offsets.withColumn("group_name", lit(group)),
            previous_commits,
            batch,
            increment,
        )

    return commit_batch


def run_on_records(
    records: DataFrame,
    run: Run,
    folders_by_arrival: bool = False,
    beside: Step | None = None,
) -> None:
    """Run the job on a stream of decoded topic records, which must arrive in ``record_id`` order.

    Lines are written to hourly folders by processing time, or by arrival time for historical replays
    (``folders_by_arrival``). ``beside`` is an additional step that runs in the same increments.
    """

    def process_batch(batch: LandedBatch, increment: Increment) -> None:
        increment.meanwhile(lambda: require_order(batch.new, increment, "record_id"))
        if beside:
            increment.meanwhile(lambda: beside(batch, increment))
        lines = _update_running_totals(
            increment, batch.new, ["record_id"], TOTALS, QUARANTINE
        )
        if folders_by_arrival:
            increment.spread_lines(
                LINES_FOLDER, lines, "unix_millis(arrived_at)", ["record_id"]
            )
        else:
            increment.append_lines(LINES_FOLDER, lines, batch.landed_ms)

    # Only quarantined records need their original values, so null them out elsewhere before landing.
    quarantine_cols = {
        name: expr(f"if(fatal, {name}, NULL)")
        for name in ("record_name", "event_time_ms", "player_id")
    }
    process_stream(
        _observe_counters(_with_event_type(records).withColumns(quarantine_cols)),
        run,
        process_batch,
    )


def run_on_frames(
    frames: DataFrame,
    load_schemas: Callable[[], DataFrame],
    run: Run,
    is_dump: bool = True,
    strict: bool = False,
    skip: Sequence[int] = (),
    beside: Step | None = None,
    closes_windows: bool = False,
) -> None:
    """Run the job on a stream of undecoded frames.

    A dump has a global sequence and is deduplicated by frame id. A broker delivers no duplicates, but
    has no ordering across partitions, so its frames are ordered by broker append time.
    The schema registry is reloaded for every increment, so new schemas do not require a restart.

    Malformed frames are quarantined. With ``strict``, one raises `FatalFrameError` instead, on every run
    until its id is listed in ``skip``, and nothing from its increment is published. ``beside`` is an
    additional step that receives the decoded records; set ``closes_windows`` if it finalizes windows.
    """
    order_cols = ["frame_id"] if is_dump else ["appended_at", "frame_id"]

    def process_batch(batch: LandedBatch, increment: Increment) -> None:
        new_frames = (
            deduplicate_by_sequence(batch, increment, "frame_id")
            if is_dump
            else batch.new
        )
        records = materialize(
            _with_event_type(decode_frames(new_frames, load_schemas()))
            .withColumn("stop", fatal_frame_reason())
            .selectExpr(
                "frame_id",
                "appended_at",
                "if(stop IS NULL, NULL, payload) AS payload",
                "CASE WHEN status != 'ok' THEN status WHEN fatal THEN reason ELSE stop END AS reason",
                "stop",
                "stop IS NOT NULL AS fatal",
                "event_type",
                *(("event_time_ms", "player_id") if beside else ()),
            )
        )
        if strict:
            fatal_frames = records.where(col("fatal") & ~col("frame_id").isin(*skip))
            if (
                first_fatal := fatal_frames.select("frame_id", "stop")
                .orderBy("frame_id")
                .first()
            ):
                raise FatalFrameError(
                    f"frame {first_fatal.frame_id} is fatal: {first_fatal.stop}"
                )
        if beside:
            increment.meanwhile(lambda: beside(replace(batch, new=records), increment))
        lines = _update_running_totals(
            increment, records, order_cols, FRAME_TOTALS, FRAME_QUARANTINE
        )
        increment.append_lines(LINES_FOLDER, lines, batch.landed_ms)

    process_stream(frames, run, process_batch, closes_windows)


def engagement_rate_stream(
    spark: SparkSession, data_dir: str, run: Run | None = None, strict: bool = False
) -> DataFrame:
    """Emit one line per player topic event with registrations, players online and the engagement rate.

    Malformed records are quarantined, or fail the job if ``strict`` is set. A file containing a record id
    lower than one already published also fails the job, before any of its records are published.
    """
    run = run or Run.one_off(spark)
    records = TOPIC_RECORDS.stream(spark, data_dir, run.files_per_batch)
    run_on_records(fail_on_fatal(records) if strict else records, run)
    return TOTALS.read(spark, run.output).select(
        "record_id", "registrations", "online", engagement_message().alias("message")
    )


def engagement_rate_from_wire(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    strict: bool = False,
    skip: Sequence[int] = (),
) -> DataFrame:
    """Run the main job on undecoded frames, resolving their schemas from the registry table.

    With ``strict``, the job fails on any malformed frame whose id is not listed in ``skip``.
    """
    run = run or Run.one_off(spark)
    frames = WIRE_FRAMES.stream(spark, data_dir, run.files_per_batch)
    run_on_frames(
        frames,
        lambda: RECORD_SCHEMAS.read(spark, data_dir),
        run,
        strict=strict,
        skip=skip,
    )
    return FRAME_TOTALS.read(spark, run.output).withColumn(
        "rate", percent("online", "registrations")
    )


def engagement_rate_live_topic(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Simulate the live deployment using dumps of the topic and its schema registry.

    Equivalent to `engagement_rate_kafka` with stored tables in place of the two services.
    """
    run = run or Run.one_off(spark)
    frames = WIRE_FRAMES.stream(spark, data_dir, run.files_per_batch)
    run_with_restarts(
        lambda: run_on_frames(
            frames, lambda: RECORD_SCHEMAS.read(spark, data_dir), run
        ),
        run,
    )
    return FRAME_TOTALS.read(spark, run.output).withColumn(
        "message", engagement_message()
    )


def get_group_offsets(
    commits: DataFrame, group: str, partitions: int
) -> dict[int, int | None]:
    """Return the committed offset of ``group`` for each of a topic's ``partitions``, or None if it has none."""
    group_commits = commits.where(
        (col("group_name") == group) & col("topic_partition").between(0, partitions - 1)
    )
    return dict.fromkeys(range(partitions)) | dict(
        get_committed_offsets(group_commits).drop("group_name").collect()
    )


def engagement_rate_kafka(
    spark: SparkSession,
    run: Run,
    topic: str,
    bootstrap_servers: str = "localhost:9092",
    schema_registry_url: str = "http://localhost:8081",
    group: str = "engagement",
    commits_dir: str = "",
    partitions: int = 0,
    positions: Mapping[int, int | None] | None = None,
    strict: bool = False,
    skip: Sequence[int] = (),
    source_options: Mapping[str, str] | None = None,
) -> None:
    """Run the main job against a Kafka broker, restarting up to five times, a minute apart.

    The first run starts from the offsets committed by ``group`` in the ``consumer_commits`` table under
    ``commits_dir``, which requires the topic's number of ``partitions``; or from the given ``positions``;
    or otherwise from the earliest offset. End offsets are committed to the output table ``positions``.
    ``source_options`` are passed through to Spark's Kafka source, e.g. for security settings or a rate limit.
    """
    commits = (
        CONSUMER_COMMITS.read(spark, commits_dir)
        if commits_dir
        else COMMITTED_OFFSETS.empty(spark)
    )
    if commits_dir:
        if positions or partitions < 1:
            raise ValueError(
                "starting from a group's commits takes the number of partitions, and no positions"
            )
        positions = get_group_offsets(commits, group, partitions)
    frames = kafka_frames(
        spark,
        {
            **build_kafka_options(bootstrap_servers, topic, positions),
            **(source_options or {}),
        },
    )
    load_schemas = partial(registry_schemas, spark, schema_registry_url)
    commit_step = _make_offset_commit_step(group, commits, log_positions)
    run_with_restarts(
        partial(
            run_on_frames, frames, load_schemas, run, False, strict, skip, commit_step
        ),
        run,
    )


def engagement_resume_from_commits(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    group: str = "engagement",
) -> DataFrame:
    """Start the main job without saved state, from its consumer group's committed offsets.

    The first run saves each partition's starting offset in ``start_positions``, where null means
    the earliest offset. Later runs use that table and the checkpoint, ignoring newer commits.
    End offsets are committed to the ``positions`` table.
    """
    run = run or Run.one_off(spark)
    journal = Journal(spark, run.output, run.checkpoint)
    commits = CONSUMER_COMMITS.read(spark, data_dir)
    if journal.is_new:
        group_offsets = get_committed_offsets(commits.where(col("group_name") == group))
        partitions = (
            TOPIC_RECORDS.read(spark, data_dir).select("topic_partition").distinct()
        )
        initial_offsets = partitions.join(group_offsets, "topic_partition", "full")
        with journal.increment() as increment:
            increment.append(
                START_OFFSETS,
                initial_offsets.withColumnRenamed("committed_offset", "start_offset"),
            )

    start_offsets = START_OFFSETS.read(spark, run.output)
    unread_records = (
        TOPIC_RECORDS.stream(spark, data_dir, run.files_per_batch)
        .join(
            (
                broadcast(start_offsets)
                if fits_broadcast(start_offsets)
                else start_offsets
            ),
            "topic_partition",
            "left",
        )
        .where("start_offset IS NULL OR log_offset >= start_offset")
        .drop("start_offset")
    )
    run_on_records(unread_records, run, beside=_make_offset_commit_step(group, commits))
    return TOTALS.read(spark, run.output).drop("arrived_at")


def engagement_counters_stream(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Maintain only the main job's counters, for monitoring, and return their latest values.

    While it runs, ``partition_counters`` holds each partition's totals since the first run. Each
    micro-batch's counts also appear in Spark's progress reports, as the observed metric ``engagement``.
    """
    run = run or Run.one_off(spark)
    records = _with_event_type(
        TOPIC_RECORDS.stream(spark, data_dir, run.files_per_batch)
    ).select("topic_partition", "event_type")
    partition_counters = (
        _observe_counters(records)
        .groupBy("topic_partition")
        .agg(*_counter_aggregates())
    )
    return maintain_aggregate(partition_counters, PARTITION_COUNTERS, run).selectExpr(
        *(f"coalesce(sum({name}), 0) AS {name}" for name in _COUNTERS)
    )


def summarize_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the rate lines per hourly folder, failing on any line that does not match the expected format."""
    lines = spark.read.text(folder, lineSep="\n", recursiveFileLookup=True)
    error_message = format_string(
        "not a rate line in %s: %s", "_metadata.file_path", "value"
    )
    fields = split(regexp_replace("value", ENGAGEMENT_PATTERN, "$1 $2 $3"), " ")
    return (
        lines.where(
            assert_true(col("value").rlike(ENGAGEMENT_PATTERN), error_message).isNull()
        )
        .select(
            expr("split_part(_metadata.file_path, '/', -2) AS folder"),
            fields.alias("fields"),
        )
        .groupBy("folder")
        .agg(
            count("*").alias("lines"),
            expr("max(bigint(fields[0])) AS max_registrations"),
            expr("min(bigint(fields[1])) AS min_online"),
            expr("max(bigint(fields[1])) AS max_online"),
            expr(
                "count_if(fields[2] IN ('NaN', 'Infinity', '-Infinity')) AS non_numeric"
            ),
        )
    )


def engagement_lines_readback(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Write the main job's lines into folders by hour of arrival, then read them back to verify them.

    Files appear in those folders only after they are committed, so partial output is never read.
    """
    run = run or Run.one_off(spark)
    run_on_records(
        TOPIC_RECORDS.stream(spark, data_dir, run.files_per_batch),
        run,
        folders_by_arrival=True,
    )
    folder = HadoopPath.of(spark, run.output) / LINES_FOLDER
    folder.make_folder()
    return summarize_lines(spark, str(folder))


def engagement_lines_in_order(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Run the main job and number its published lines, ordered by file name and position within the file."""
    run = run or Run.one_off(spark)
    run_on_records(TOPIC_RECORDS.stream(spark, data_dir, run.files_per_batch), run)
    folder = HadoopPath.of(spark, run.output) / LINES_FOLDER
    folder.make_folder()
    lines = spark.read.text(
        str(folder), lineSep="\n", recursiveFileLookup=True
    ).selectExpr(
        "substring_index(_metadata.file_path, '/', -2) AS file",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS place",
        "value AS message",
    )
    return scan(
        materialize(lines), ["file", "split", "place"], line_no=running_count()
    ).select("line_no", "message")
