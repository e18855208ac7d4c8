"""Run the main job for all consumer groups at once, resuming from their offsets and committing new ones.

The output folder contains

- ``lines/group_name=NAME/yyyy-MM-dd--HH``: each group's rate lines,
- ``positions``: an offset commit log that continues ``consumer_commits``, with the same schema, and
- ``progress``: each group's starting offset per partition, and what it has consumed since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, expr, when, zeroifnull

from lobbyflow.functions.messages import engagement_message
from lobbyflow.operators.lookup import lookup
from lobbyflow.operators.ordered import running_sum, scan
from lobbyflow.plans.engagement import ONLINE_DELTA, REGISTRATION_DELTA
from lobbyflow.plans.offsets import get_committed_offsets, replicate_per_group
from lobbyflow.sinks.increments import Increment
from lobbyflow.sinks.tables import KeyedTable
from lobbyflow.sources.records import IS_EVENT, event_type_column
from lobbyflow.sources.tables import CONSUMER_COMMITS, TOPIC_RECORDS
from lobbyflow.storage import materialize
from lobbyflow.streaming.engagement import LINES_FOLDER, commit_offsets
from lobbyflow.streaming.landing import LandedBatch, process_stream, require_order
from lobbyflow.streaming.runner import Run

_CONSUMER_KEY = ["group_name", "topic_partition"]
_COUNT_COLUMNS = ("records", "registrations", "online")

INITIAL_OFFSETS = KeyedTable(
    "first_positions",
    "group_name STRING, topic_partition BIGINT, committed_offset BIGINT",
    key=_CONSUMER_KEY,
)
PROGRESS = KeyedTable(
    "progress",
    "group_name STRING, topic_partition BIGINT, start_offset BIGINT, from_commit BOOLEAN,"
    " records BIGINT, registrations BIGINT, online BIGINT, committed_offset BIGINT",
    key=_CONSUMER_KEY,
)


def engagement_group_commit_cycle(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Run the main job for every consumer group from its committed offsets, and commit its end offsets.

    The topic is read once for all groups. Existing commits apply only to the first run, and a
    partition without one is read from the earliest offset. New offsets are committed in the same
    increment as the lines they cover. `engagement_resume_from_commits` runs a single group.
    """
    run = run or Run.one_off(spark)
    commits = CONSUMER_COMMITS.read(spark, data_dir)

    def process_batch(batch: LandedBatch, increment: Increment) -> None:
        increment.meanwhile(lambda: require_order(batch.new, increment, "record_id"))
        initial_offsets = increment.stored(INITIAL_OFFSETS)
        if increment.is_first:
            initial_offsets = increment.replace(
                INITIAL_OFFSETS, get_committed_offsets(commits)
            )
        partitions = batch.new.select("topic_partition").distinct()
        consumers = materialize(
            replicate_per_group(partitions, initial_offsets)
            .join(initial_offsets, _CONSUMER_KEY, "left")
            .withColumnRenamed("committed_offset", "start_offset")
        )
        consumed_records = lookup(batch.new, consumers, ["topic_partition"]).where(
            "log_offset >= start_offset IS NOT FALSE"
        )
        increment.meanwhile(lambda: _write_lines(consumed_records, batch, increment))
        progress = increment.replace(
            PROGRESS,
            _advance_progress(consumers, consumed_records, increment.stored(PROGRESS)),
        )
        end_offsets = progress.join(partitions, "topic_partition").withColumnRenamed(
            "committed_offset", "next_offset"
        )
        commit_offsets(end_offsets, commits, batch, increment)

    records = TOPIC_RECORDS.stream(spark, data_dir, run.files_per_batch).select(
        "record_id",
        "topic_partition",
        "log_offset",
        when(expr(IS_EVENT), event_type_column()).alias("event_type"),
    )
    process_stream(records, run, process_batch)
    return PROGRESS.read(spark, run.output)


def _write_lines(
    consumed_records: DataFrame, batch: LandedBatch, increment: Increment
) -> None:
    measures = {
        "registrations": running_sum(REGISTRATION_DELTA),
        "online": running_sum(ONLINE_DELTA),
    }
    totals = scan(
        consumed_records.where("event_type IS NOT NULL"),
        ["record_id"],
        key=["group_name"],
        **measures,
    )
    if not increment.is_first:
        previous_totals = (
            increment.stored(PROGRESS)
            .groupBy("group_name")
            .agg(*(F.sum(n).alias(f"{n}_before") for n in measures))
        )
        totals = lookup(totals, previous_totals, ["group_name"])
        totals = totals.withColumns(
            {name: expr(f"{name} + {name}_before") for name in measures}
        )
    totals = materialize(totals.select("group_name", "record_id", *measures))
    lines = totals.repartitionByRange("group_name", "record_id").withColumn(
        "message", engagement_message()
    )
    increment.spread_lines(
        LINES_FOLDER, lines, f"{batch.landed_ms}L", ["record_id"], under=["group_name"]
    )


def _advance_progress(
    consumers: DataFrame, consumed_records: DataFrame, previous_progress: DataFrame
) -> DataFrame:
    """Merge the offsets and counts of ``consumed_records`` into ``previous_progress``, including idle ``consumers``."""
    initial_progress = consumers.selectExpr(
        "*",
        "start_offset IS NOT NULL AS from_commit",
        "start_offset AS committed_offset",
    )
    deltas = consumed_records.selectExpr(
        *_CONSUMER_KEY,
        "log_offset AS start_offset",
        "log_offset + 1 AS committed_offset",
        "1 AS records",
        f"{REGISTRATION_DELTA} AS registrations",
        f"{ONLINE_DELTA} AS online",
    )
    return (
        previous_progress.unionByName(initial_progress, allowMissingColumns=True)
        .unionByName(deltas, allowMissingColumns=True)
        .groupBy(*_CONSUMER_KEY)
        .agg(
            F.min("start_offset").alias("start_offset"),
            bool_or("from_commit").alias("from_commit"),
            *(zeroifnull(F.sum(name)).alias(name) for name in _COUNT_COLUMNS),
            F.max("committed_offset").alias("committed_offset"),
        )
    )
