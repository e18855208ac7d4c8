"""Tables maintained by scheduled incremental loads, each processing whole days of new rows."""

from __future__ import annotations

import logging
from collections.abc import Callable
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, substr, timestamp_millis

from lobbyflow.functions.clock import DAY_MS, floor_div, utc_day
from lobbyflow.operators.lookup import lookup
from lobbyflow.operators.ordered import running_sum, scan
from lobbyflow.operators.pruning import (
    prune_by_key,
    overlap_predicate,
    compute_covering_ranges,
)
from lobbyflow.operators.ranking import top_per_group
from lobbyflow.plans.sketches import (
    estimate_active_players,
    build_daily_sketches,
    sketch_merge_aggregates,
    estimate_player_overlap,
)
from lobbyflow.plans.words import explode_word_occurrences
from lobbyflow.sinks.increments import Increment, Journal
from lobbyflow.sinks.tables import AppendTable, KeyedTable
from lobbyflow.sources.records import HAS_DATE, player_events
from lobbyflow.sources.tables import TEXT_FILES, TOPIC_RECORDS, InputTable
from lobbyflow.storage import HadoopPath, materialize
from lobbyflow.streaming.runner import Run

log = logging.getLogger(__name__)

LOADED_FILES = KeyedTable(
    "loaded_files", "name STRING, length BIGINT, delivery INT", key=["name"]
)
UNDATED_EVENTS = AppendTable("undated_events", TOPIC_RECORDS.schema)
DAILY_ENGAGEMENT = KeyedTable(
    "daily_engagement",
    "event_day DATE, registrations BIGINT, logins BIGINT, logouts BIGINT, late_events BIGINT,"
    " last_arrival_day DATE, closing_online BIGINT",
    key=["event_day"],
)
DAILY_SKETCHES = KeyedTable(
    "daily_sketches", "event_day DATE, logins BIGINT, players BINARY", key=["event_day"]
)
CURRENT_UPLOADS = KeyedTable(
    "current_uploads",
    "file_path STRING, file_id BIGINT, uploaded_at TIMESTAMP",
    key=["file_path"],
)
CURRENT_WORDS = KeyedTable(
    "word_counts", "word STRING, n BIGINT, files BIGINT", key=["word"]
)

# Maximum days per load when processing a backlog. An up-to-date job loads one day at a time.
DAYS_PER_LOAD = 28


def load_by_day(
    spark: SparkSession,
    table: InputTable,
    data_dir: str,
    time_col: str,
    run: Run,
    days_per_load: int,
    process_batch: Callable[[DataFrame, Increment], None],
) -> None:
    """Call ``process_batch`` on new rows of ``table``, in batches of ``days_per_load`` UTC days of ``time_col``.

    Progress is tracked by file rather than by row timestamp or id, so late-arriving files for days
    already loaded are still picked up. The new files found by a run form one *delivery*; if the run
    is interrupted, the next run completes that delivery first. The source must be append-only:
    a rewritten file raises `ValueError`.
    """
    journal = Journal(spark, run.output, run.checkpoint)
    root = HadoopPath.of(spark, data_dir)

    def load_delivery(files: DataFrame, is_new: bool) -> None:
        delivery_id = journal.state.get("delivery", 0) + is_new
        rows = spark.read.schema(table.schema).parquet(
            *(f"{root}/{name}" for [name] in files.select("name").collect())
        )
        days = journal.state.get("pending_days", [])
        if is_new:
            days = sorted(
                day
                for [day] in rows.select(floor_div(f"unix_millis({time_col})", DAY_MS))
                .distinct()
                .collect()
            )
        for batch_days in batched(days, days_per_load):
            if run.stop.is_set():
                return
            start, end = (
                timestamp_millis(lit(day * DAY_MS))
                for day in (batch_days[0], batch_days[-1] + 1)
            )
            with journal.increment() as increment:
                if increment.state.get("delivery") != delivery_id:
                    increment.upsert(
                        LOADED_FILES, files.withColumn("delivery", lit(delivery_id))
                    )
                increment.state.update(
                    delivery=delivery_id,
                    pending_days=[day for day in days if day > batch_days[-1]],
                )
                process_batch(
                    rows.where((col(time_col) >= start) & (col(time_col) < end)),
                    increment,
                )

    if journal.state.get("pending_days"):
        load_delivery(
            LOADED_FILES.read(spark, run.output).where(
                col("delivery") == journal.state["delivery"]
            ),
            is_new=False,
        )
    source_files = spark.read.load(
        table.path(data_dir), "binaryFile", recursiveFileLookup=True
    )
    file_listing = source_files.select(
        substr("path", lit(len(f"{root}/") + 1)).alias("name"), "length"
    )
    loaded_files = LOADED_FILES.read(spark, run.output).selectExpr(
        "name", "length AS loaded_length"
    )
    changed_files = materialize(
        file_listing.join(loaded_files, "name", "left").where(
            "NOT length <=> loaded_length"
        )
    )
    if rewritten := changed_files.where("loaded_length IS NOT NULL").first():
        raise ValueError(
            f"{rewritten.name} has changed since it was loaded; load anew under a new checkpoint"
        )
    load_delivery(changed_files, is_new=True)


def _quarantine_undated_events(events: DataFrame, increment: Increment) -> DataFrame:
    """Return the events with a valid calendar date. Count the rest and append them to `UNDATED_EVENTS`."""

    def write_undated_events() -> None:
        if undated_count := increment.append(
            UNDATED_EVENTS, events.where(f"NOT {HAS_DATE}")
        ).count():
            increment.state["undated_events"] = (
                increment.state.get("undated_events", 0) + undated_count
            )
            log.warning(
                "%d events have a time beyond any date; see the table %s",
                undated_count,
                UNDATED_EVENTS.name,
            )

    increment.meanwhile(write_undated_events)
    return events.where(HAS_DATE)


def _merge_daily_engagement(records: DataFrame, increment: Increment) -> None:
    """Merge a batch into the daily summary. A late event also changes the closing count of every later day."""
    count_cols = ["registrations", "logins", "logouts", "late_events"]
    new_counts = (
        _quarantine_undated_events(player_events(records), increment)
        .withColumns(
            {
                "event_day": utc_day("event_time_ms"),
                "last_arrival_day": utc_day("unix_millis(arrived_at)"),
            }
        )
        .selectExpr(
            "event_day",
            "last_arrival_day",
            "int(event_type = 'REGISTERED') AS registrations",
            "int(event_type = 'ONLINE') AS logins",
            "int(event_type = 'OFFLINE') AS logouts",
            "int(last_arrival_day > event_day) AS late_events",
        )
    )
    daily_totals = (
        new_counts.unionByName(
            increment.stored(DAILY_ENGAGEMENT).drop("closing_online")
        )
        .groupBy("event_day")
        .agg(
            *(F.sum(name).alias(name) for name in count_cols),
            F.max("last_arrival_day").alias("last_arrival_day"),
        )
    )
    summary = scan(
        materialize(daily_totals),
        ["event_day"],
        closing_online=running_sum("logins - logouts"),
    )
    increment.replace(DAILY_ENGAGEMENT, summary)


def daily_engagement_upsert(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    days_per_load: int = DAYS_PER_LOAD,
) -> DataFrame:
    """Maintain a summary per event day, recomputing earlier days when late events arrive."""
    run = run or Run.one_off(spark)
    load_by_day(
        spark,
        TOPIC_RECORDS,
        data_dir,
        "arrived_at",
        run,
        days_per_load,
        _merge_daily_engagement,
    )
    return DAILY_ENGAGEMENT.read(spark, run.output)


def _load_sketches(
    spark: SparkSession, data_dir: str, run: Run, days_per_load: int
) -> DataFrame:
    """Merge the logins received since the last load into the stored daily sketches."""

    def process_batch(records: DataFrame, increment: Increment) -> None:
        logins = _quarantine_undated_events(player_events(records, "ONLINE"), increment)
        increment.merge(
            DAILY_SKETCHES, build_daily_sketches(logins), *sketch_merge_aggregates()
        )

    load_by_day(
        spark, TOPIC_RECORDS, data_dir, "arrived_at", run, days_per_load, process_batch
    )
    return DAILY_SKETCHES.read(spark, run.output)


def approx_active_players(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    days_per_load: int = DAYS_PER_LOAD,
) -> DataFrame:
    """Maintain daily sketches and estimate daily and weekly active players from the sketches alone."""
    return estimate_active_players(
        _load_sketches(spark, data_dir, run or Run.one_off(spark), days_per_load)
    )


def approx_day_overlap(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    days_per_load: int = DAYS_PER_LOAD,
) -> DataFrame:
    """Maintain daily sketches and estimate the player overlap between days up to four weeks apart.

    Uses the same sketches as `approx_active_players`, so the two jobs can share an output and
    checkpoint when run sequentially.
    """
    return estimate_player_overlap(
        _load_sketches(spark, data_dir, run or Run.one_off(spark), days_per_load)
    )


def _get_texts_with_sign(
    uploads: DataFrame, selected_uploads: DataFrame, sign: int
) -> DataFrame:
    """Return the content of ``selected_uploads`` tagged with ``sign``, pushing an upload-time filter down to the scan."""
    time_ranges = compute_covering_ranges(selected_uploads, "unix_micros(uploaded_at)")
    pruned_uploads = uploads.where(
        overlap_predicate(time_ranges, "uploaded_at", literal="timestamp_micros({}L)")
    )
    texts = lookup(
        pruned_uploads.select("file_id", "content"),
        selected_uploads.select("file_id"),
        ["file_id"],
        "left_semi",
    )
    return texts.select("content", lit(sign).alias("sign"))


def word_count_latest_files(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    days_per_load: int = DAYS_PER_LOAD,
) -> DataFrame:
    """Maintain word counts over the latest upload of each path as files are replaced and deleted.

    Each load adds the counts of its latest uploads and retracts those of the uploads they replace.
    Only the upload id and timestamp are stored per path; replaced content is reread from the source.
    """
    run = run or Run.one_off(spark)

    def process_batch(uploads: DataFrame, increment: Increment) -> None:
        sort_order = [desc("uploaded_at"), desc("file_id")]
        latest_uploads = materialize(
            top_per_group(uploads.drop("content"), ["file_path"], sort_order, 1)
        )
        if increment.is_first:
            texts = _get_texts_with_sign(uploads, latest_uploads, 1)
        else:
            stored_uploads = prune_by_key(
                increment.stored(CURRENT_UPLOADS), latest_uploads, "file_path"
            )
            stored_uploads = stored_uploads.selectExpr(
                "file_path", "struct(uploaded_at, file_id) AS old"
            )
            candidates = latest_uploads.join(stored_uploads, "file_path", "left")
            latest_uploads = materialize(
                candidates.where("old IS NULL OR struct(uploaded_at, file_id) > old")
            )
            replaced_uploads = latest_uploads.where("old IS NOT NULL").select("old.*")
            texts = _get_texts_with_sign(uploads, latest_uploads, 1).union(
                _get_texts_with_sign(
                    TEXT_FILES.read(spark, data_dir), replaced_uploads, -1
                )
            )
        deltas = materialize(
            explode_word_occurrences(texts, "content")
            .groupBy("word")
            .agg(
                expr("sum(if(once, 0, sign)) AS more_n"),
                expr("sum(if(once, sign, 0)) AS more_files"),
            )
        )
        counts = deltas.join(
            prune_by_key(increment.stored(CURRENT_WORDS), deltas, "word"),
            "word",
            "left",
        ).selectExpr(
            "word",
            "coalesce(n, 0) + more_n AS n",
            "coalesce(files, 0) + more_files AS files",
        )
        increment.meanwhile(lambda: increment.upsert(CURRENT_UPLOADS, latest_uploads))
        increment.upsert(
            CURRENT_WORDS, counts.where("n > 0"), removed=counts.where("n = 0")
        )

    load_by_day(
        spark, TEXT_FILES, data_dir, "uploaded_at", run, days_per_load, process_batch
    )
    return CURRENT_WORDS.read(spark, run.output)
