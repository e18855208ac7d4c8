"""Consumer offsets and lag, and per-partition audits for missing or duplicate deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_set,
    count,
    desc,
    expr,
    greatest,
    lead,
    lit,
    max_by,
    min_by,
    pmod,
    zeroifnull,
)

from lobbyflow import settings
from lobbyflow.functions.clock import HOUR_MS, floor_to, utc_day
from lobbyflow.operators.lookup import lookup
from lobbyflow.operators.ordered import lag_non_null, running_sum, scan
from lobbyflow.sources.records import EVENT_DEDUP_KEY, read_events
from lobbyflow.sources.tables import CONSUMER_COMMITS, TOPIC_RECORDS
from lobbyflow.storage import materialize

# Sentinel meaning "start from the earliest record", for groups with no committed offset.
_MIN_LONG_LITERAL = f"{-(2**63)}L"

# Offsets are dense, so a 64-bit mask per block of offsets deduplicates re-reads with a small shuffle.
_OFFSET_BLOCK_SQL = "shiftright(log_offset, 6) AS block"
_DISTINCT_OFFSET_COUNT_SQL = "bit_count(bit_or(shiftleft(1L, int(log_offset & 63))))"


def get_committed_offsets(commits: DataFrame) -> DataFrame:
    """Return the latest ``committed_offset`` for each consumer group and partition.

    The latest commit applies even if it rewinds the offset. A null commit clears the offset.
    """
    return commits.groupBy("group_name", "topic_partition").agg(
        max_by("next_offset", "commit_id").alias("committed_offset")
    )


def replicate_per_group(df: DataFrame, commits: DataFrame) -> DataFrame:
    """Replicate ``df`` for each ``group_name`` in ``commits``, for reports covering every group and partition.

    This is a salted cross join: rows are hashed into buckets and the groups are replicated to each.
    No single task has to build the whole result, and the shuffle is bounded by the result's row count.
    """
    num_buckets = min(
        settings.SHUFFLE_PARTITIONS.get(df.sparkSession), max(df.count(), 1)
    )
    groups = (
        commits.select("group_name")
        .distinct()
        .withColumn("block", expr(f"explode(sequence(0, {num_buckets - 1}))"))
    )
    return (
        df.withColumn("block", pmod(F.hash(*df.columns), lit(num_buckets)))
        .join(groups, "block")
        .drop("block")
    )


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the unread offset count and oldest unread arrival time per consumer group and partition.

    To avoid reading the topic once per group, each partition is split into ranges at the committed
    offsets. Each record is counted in exactly one range, and a group's lag is the sum over the
    ranges from its committed offset onwards.
    """
    records = TOPIC_RECORDS.read(spark, data_dir).select(
        "topic_partition", "log_offset", "arrived_at"
    )
    committed_offsets = materialize(
        get_committed_offsets(CONSUMER_COMMITS.read(spark, data_dir))
    )
    backlog = materialize(_compute_backlog_per_offset(records, committed_offsets))
    return (
        replicate_per_group(
            backlog.where(f"position = {_MIN_LONG_LITERAL}").select("topic_partition"),
            committed_offsets,
        )
        .join(committed_offsets, ["group_name", "topic_partition"], "left")
        .withColumn(
            "position", expr(f"coalesce(committed_offset, {_MIN_LONG_LITERAL})")
        )
        .join(backlog, ["topic_partition", "position"])
        .select(
            "group_name",
            "topic_partition",
            "committed_offset",
            "end_offset",
            "unread",
            "oldest_unread_at",
        )
    )


def _compute_backlog_per_offset(
    records: DataFrame, committed_offsets: DataFrame
) -> DataFrame:
    """Compute the unread backlog from the start of each partition and from each committed offset."""
    boundaries = committed_offsets.groupBy("topic_partition").agg(
        collect_set("committed_offset").alias("marks")
    )
    range_start = expr(
        f"coalesce(array_max(filter(marks, mark -> mark <= log_offset)), {_MIN_LONG_LITERAL}) AS position"
    )
    block_stats = (
        lookup(records, boundaries, ["topic_partition"], "left")
        .groupBy("topic_partition", range_start, expr(_OFFSET_BLOCK_SQL))
        .agg(
            expr(f"{_DISTINCT_OFFSET_COUNT_SQL} AS offsets"),
            F.min("arrived_at").alias("oldest"),
            F.max("log_offset").alias("last_offset"),
        )
        .drop("block")
    )
    range_stats = materialize(
        block_stats.groupBy("topic_partition", "position").agg(
            F.sum("offsets").alias("offsets"),
            F.min("oldest").alias("oldest"),
            F.max("last_offset").alias("last_offset"),
        )
    )
    start_offsets = (
        committed_offsets.where("committed_offset IS NOT NULL")
        .selectExpr("topic_partition", "committed_offset AS position")
        .union(range_stats.selectExpr("topic_partition", _MIN_LONG_LITERAL))
        .distinct()
    )
    partition_window = Window.partitionBy("topic_partition")
    backlog_window = partition_window.orderBy(desc("position"))
    return start_offsets.join(
        range_stats, ["topic_partition", "position"], "left"
    ).select(
        "topic_partition",
        "position",
        (F.max("last_offset").over(partition_window) + 1).alias("end_offset"),
        zeroifnull(F.sum("offsets").over(backlog_window)).alias("unread"),
        F.min("oldest").over(backlog_window).alias("oldest_unread_at"),
    )


def consumer_lag_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute end-of-hour lag per consumer group and partition, including hours without a commit.

    A partition's hours run from its first record to the topic's last. Committed offsets are
    forward-filled, so a stalled group's lag keeps growing. Lag is the offset difference, floored at 0.
    Without a committed offset it is measured from the earliest record, where the group would start.
    """
    partition_hour_key = ["topic_partition", "hour_start"]
    consumer_key = ["group_name", "topic_partition"]
    active_hours = materialize(
        TOPIC_RECORDS.read(spark, data_dir)
        .groupBy(
            "topic_partition",
            floor_to("unix_millis(arrived_at)", HOUR_MS).alias("hour_start"),
        )
        .agg(
            F.min("log_offset").alias("first_offset"),
            expr("max(log_offset) + 1 AS end_offset"),
        )
    )
    [[last_hour]] = active_hours.selectExpr("coalesce(max(hour_start), 0)").collect()
    running_window = Window.partitionBy("topic_partition").orderBy("hour_start")
    hourly_offsets = active_hours.withColumns(
        {
            "first_offset": F.min("first_offset").over(running_window),
            "end_offset": F.max("end_offset").over(running_window),
            "until": coalesce(
                lead("hour_start").over(running_window) - 1, lit(last_hour)
            ),
        }
    ).withColumn(
        "hour_start", expr(f"explode(sequence(hour_start, until, {HOUR_MS}L))")
    )

    commits = CONSUMER_COMMITS.read(spark, data_dir)
    first_hours = active_hours.groupBy("topic_partition").agg(
        F.min("hour_start").alias("first_hour")
    )
    latest_commits = (
        lookup(commits, first_hours, ["topic_partition"])
        .groupBy(
            *consumer_key,
            greatest(
                floor_to("unix_millis(committed_at)", HOUR_MS), "first_hour"
            ).alias("hour_start"),
        )
        .agg(expr("max(struct(commit_id, next_offset)) AS commit"))
    )
    forward_filled_offset = (
        F.max("commit")
        .over(Window.partitionBy(*consumer_key).orderBy("hour_start"))
        .next_offset
    )
    lag_sql = "end_offset - least(coalesce(committed_offset, first_offset), end_offset) AS behind"
    return (
        replicate_per_group(hourly_offsets, commits)
        .join(latest_commits, ["group_name", *partition_hour_key], "left")
        .withColumn("committed_offset", forward_filled_offset)
        .selectExpr(
            "group_name", *partition_hour_key, "committed_offset", "end_offset", lag_sql
        )
    )


def commit_rewinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """List commits that rewind a group's offset and cause it to double-count records.

    ``from_offset`` is the previous committed offset. ``to_offset`` is null if the offset was cleared,
    which resets the group to the earliest record.
    """
    return (
        scan(
            CONSUMER_COMMITS.read(spark, data_dir),
            key=["group_name", "topic_partition"],
            by=["commit_id"],
            before=lag_non_null("struct(next_offset)"),
        )
        .selectExpr(
            "commit_id",
            "group_name",
            "topic_partition",
            "committed_at",
            "before.next_offset AS from_offset",
            "next_offset AS to_offset",
        )
        .where(
            "from_offset IS NOT NULL AND (to_offset IS NULL OR to_offset < from_offset)"
        )
    )


def _get_consumed_offset_ranges(records: DataFrame) -> DataFrame:
    """Return consumed offsets as ranges from ``low`` to ``high``, with the duplicate count in ``extra_rows``.

    Nearly every block is contiguous and free of duplicates, so it collapses to a single range.
    Only offsets in the remaining blocks are shuffled individually.
    """
    block_key = ["topic_partition", "block"]
    records = records.selectExpr("topic_partition", "log_offset", _OFFSET_BLOCK_SQL)
    block_stats = materialize(
        records.groupBy(*block_key).agg(
            F.min("log_offset").alias("low"),
            F.max("log_offset").alias("high"),
            expr(
                f"count(*) = {_DISTINCT_OFFSET_COUNT_SQL} AND count(*) > max(log_offset) - min(log_offset) AS sound"
            ),
        )
    )
    single_offset_ranges = (
        lookup(
            records,
            block_stats.where("NOT sound").select(*block_key),
            block_key,
            "left_semi",
        )
        .groupBy("topic_partition", "log_offset")
        .count()
        .selectExpr(
            "topic_partition",
            "log_offset AS low",
            "log_offset AS high",
            "count - 1 AS extra_rows",
        )
    )
    return single_offset_ranges.unionByName(
        block_stats.where("sound").selectExpr(
            "topic_partition", "low", "high", "0L AS extra_rows"
        )
    )


def offset_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the offset ranges in each partition that were skipped or read more than once."""
    offset_ranges = scan(
        materialize(_get_consumed_offset_ranges(TOPIC_RECORDS.read(spark, data_dir))),
        key=["topic_partition"],
        by=["low"],
        before=lag_non_null("high"),
        rereads=running_sum("int(extra_rows > 0)"),
    )
    # Gaps and islands: the offset minus the running re-read count is constant across consecutive re-read offsets.
    candidate_issues = offset_ranges.selectExpr(
        "topic_partition",
        """stack(2,
                 'missing', low - 1 > before, low, before + 1, low - 1, 0L,
                 'reread', extra_rows > 0, low - rereads, low, high, extra_rows
           ) AS (problem, found, run, first_offset, last_offset, extra_rows)""",
    )
    return (
        candidate_issues.where("found")
        .groupBy("topic_partition", "problem", "run")
        .agg(
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
            F.sum("extra_rows").alias("extra_rows"),
        )
        .select(
            "topic_partition", "first_offset", "last_offset", "problem", "extra_rows"
        )
    )


def duplicate_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count first deliveries, producer retries and consumer re-reads per partition and day.

    Both kinds of duplicate inflate the running totals, but they need different fixes. A re-read
    duplicates an event at the same offset, while a retry duplicates it at a new offset.
    """
    partition_day_key = ["topic_partition", "arrival_day"]
    events = read_events(spark, data_dir).withColumn(
        "arrival_day", utc_day("unix_millis(arrived_at)")
    )
    deliveries = materialize(
        events.groupBy(*EVENT_DEDUP_KEY, *partition_day_key, "log_offset").agg(
            F.min("record_id").alias("record_id"), count("*").alias("reads")
        )
    )

    def deduplicate_by(*dedup_key: str) -> DataFrame:
        first_delivery_cols = [
            min_by(name, "record_id").alias(name)
            for name in partition_day_key
            if name not in dedup_key
        ]
        return deliveries.groupBy(*dedup_key).agg(*first_delivery_cols)

    def count_per_partition_day(df: DataFrame, count_col: str) -> DataFrame:
        return df.groupBy(*partition_day_key).agg(count("*").alias(count_col))

    return (
        deliveries.groupBy(*partition_day_key)
        .agg(F.sum("reads").alias("events"))
        .join(
            count_per_partition_day(
                deduplicate_by(*EVENT_DEDUP_KEY, "topic_partition", "log_offset"),
                "sent",
            ),
            partition_day_key,
            "left",
        )
        .join(
            count_per_partition_day(
                deduplicate_by(*EVENT_DEDUP_KEY), "first_deliveries"
            ),
            partition_day_key,
            "left",
        )
        .fillna(0)
        .withColumns(
            {
                "retries": expr("sent - first_deliveries"),
                "rereads": expr("events - sent"),
            }
        )
        .drop("sent")
    )
