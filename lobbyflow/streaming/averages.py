"""Streaming integer averages per key.

The few values needed as state for each key are buffered in a table. Each increment prepends them
to the key's new values and scans both together, so a hot key can still be split across tasks.
Only the keys present in an increment are looked up and rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from lobbyflow.functions.exact import truncated_integer_mean, widen
from lobbyflow.operators.lookup import lookup
from lobbyflow.operators.ordered import (
    WindowMeasure,
    SlicedOrder,
    key_total,
    lag_non_null,
    running_count,
)
from lobbyflow.operators.pruning import prune_by_key
from lobbyflow.sinks.increments import Increment
from lobbyflow.sinks.tables import AppendTable, KeyedTable
from lobbyflow.sources.tables import KEYED_VALUES
from lobbyflow.sources.values import filter_valid_values
from lobbyflow.storage import materialize
from lobbyflow.streaming.landing import (
    LandedBatch,
    Step,
    deduplicate_by_sequence,
    process_stream,
)
from lobbyflow.streaming.runner import Run

BUFFERED_VALUES = KeyedTable(
    "held_values", KEYED_VALUES.schema, key=["stream_key", "seq_no"]
)
PAIRS_EMITTED = KeyedTable(
    "pairs_emitted", "stream_key BIGINT, pairs BIGINT", key=["stream_key"]
)
PAIR_AVERAGES = AppendTable(
    "averages", "stream_key BIGINT, pair_no BIGINT, seq_no BIGINT, average BIGINT"
)
MOVING_AVERAGES = AppendTable(
    "averages",
    "seq_no BIGINT, stream_key BIGINT, average BIGINT, low BIGINT, high BIGINT",
)


def _read_state_for_batch_keys(
    table: KeyedTable, batch: LandedBatch, increment: Increment
) -> DataFrame:
    state = increment.stored(table)
    return state if increment.is_first else prune_by_key(state, batch.new, "stream_key")


def _merge_buffered_and_new_values(
    batch: LandedBatch, increment: Increment, **measures: WindowMeasure
) -> DataFrame:
    """Union buffered and new values for the batch's keys, adding a per-key row number ``nth`` and count ``total``."""
    new_values = deduplicate_by_sequence(batch, increment, "seq_no").withColumn(
        "is_new", lit(True)
    )
    buffered_values = _read_state_for_batch_keys(
        BUFFERED_VALUES, batch, increment
    ).withColumn("is_new", lit(False))
    order = SlicedOrder.sampled(
        batch.new.withColumn("is_new", lit(True)),
        ["is_new", "seq_no"],
        key=["stream_key"],
    )
    return materialize(
        order.scan(
            new_values.unionByName(buffered_values),
            nth=running_count(),
            total=key_total("1"),
            **measures,
        )
    )


def _update_buffer(
    increment: Increment, values: DataFrame, retain_condition: str
) -> None:
    """Buffer new ``values`` that match ``retain_condition`` and evict buffered ones that no longer do."""
    inserts = values.where(f"is_new AND ({retain_condition})")
    deletes = values.where(f"NOT is_new AND NOT ({retain_condition})")
    increment.meanwhile(
        lambda: increment.upsert(BUFFERED_VALUES, inserts, removed=deletes)
    )


def _with_average(values: DataFrame, exact_sum: str, count: int) -> DataFrame:
    return values.withColumn("sum", expr(exact_sum)).withColumn(
        "average", expr(truncated_integer_mean("sum", count))
    )


def _process_values(spark: SparkSession, data_dir: str, run: Run, step: Step) -> None:
    process_stream(
        filter_valid_values(KEYED_VALUES.stream(spark, data_dir, run.files_per_batch)),
        run,
        step,
    )


def pair_average_stream(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Emit the average of each non-overlapping pair of values per key, truncated toward zero.

    Only an unpaired value is buffered, until the key's next value arrives. The output also stores
    a pair count per key, which is used to number the pairs.
    `lobbyflow.plans.averages.pair_average_inline` does the same for a short list of pairs.
    """
    run = run or Run.one_off(spark)

    def process_batch(batch: LandedBatch, increment: Increment) -> None:
        values = _merge_buffered_and_new_values(
            batch, increment, partner=lag_non_null("stream_value")
        )
        _update_buffer(increment, values, "nth = total AND nth % 2 = 1")
        pairs = _with_average(
            values.where("nth % 2 = 0"), f"{widen('stream_value')} + partner", 2
        )
        if increment.is_first:
            pairs = pairs.withColumn("pairs", lit(0))
        else:
            pairs = lookup(
                pairs,
                _read_state_for_batch_keys(PAIRS_EMITTED, batch, increment),
                ["stream_key"],
                "left",
            )
        pairs = pairs.withColumn("pair_no", expr("coalesce(pairs, 0) + nth div 2"))
        pair_counts = pairs.where("total - nth < 2").selectExpr(
            "stream_key", "pair_no AS pairs"
        )
        increment.meanwhile(lambda: increment.upsert(PAIRS_EMITTED, pair_counts))
        increment.append(PAIR_AVERAGES, pairs)

    _process_values(spark, data_dir, run, process_batch)
    return PAIR_AVERAGES.read(spark, run.output)


def _aggregate_moving_windows(values: DataFrame, size: int) -> DataFrame:
    """Aggregate each value with the ``size - 1`` preceding values of its key, ordered by ``nth``.

    Each key is partitioned into blocks of bounded length. The trailing rows of each block are
    replicated into the next block to complete its first windows. Quotients and remainders are
    summed separately so that the sliding sums do not overflow 64 bits.
    """
    block_length = 100 * size
    block_expr = f"explode(array_distinct(array(nth div {block_length}, (nth + {size - 1}) div {block_length})))"
    sliding_window = (
        Window.partitionBy("stream_key", "block")
        .orderBy("nth")
        .rowsBetween(1 - size, 0)
    )
    aggregated = (
        values.withColumn("block", expr(block_expr))
        .withColumns(
            {
                "quotients": F.sum(expr(f"stream_value div {size}")).over(
                    sliding_window
                ),
                "remainders": F.sum(expr(f"stream_value % {size}")).over(
                    sliding_window
                ),
                "low": F.min("stream_value").over(sliding_window),
                "high": F.max("stream_value").over(sliding_window),
            }
        )
        .where(f"block = nth div {block_length} AND nth >= {size}")
    )
    return _with_average(
        aggregated, f"{widen('quotients')} * {size} + remainders", size
    )


def moving_average_stream(
    spark: SparkSession, data_dir: str, run: Run | None = None, size: int = 10
) -> DataFrame:
    """For each new value, emit the average, minimum and maximum of its key's last ``size`` values."""
    run = run or Run.one_off(spark)

    def process_batch(batch: LandedBatch, increment: Increment) -> None:
        values = _merge_buffered_and_new_values(batch, increment)
        _update_buffer(increment, values, f"total - nth < {size - 1}")
        increment.append(MOVING_AVERAGES, _aggregate_moving_windows(values, size))

    _process_values(spark, data_dir, run, process_batch)
    return MOVING_AVERAGES.read(spark, run.output)
