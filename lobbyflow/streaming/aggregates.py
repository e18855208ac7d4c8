"""Keep an output table in sync with a streaming aggregation that has no watermark.

The aggregation runs in update mode, so rows are partially aggregated before the shuffle and a
micro-batch touches only the state of its own keys. File sinks do not support updates, so changes
are read from the state store's change feed instead, and each increment upserts the unpublished ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc
from pyspark.sql.types import StructType

from lobbyflow.operators.ranking import top_per_group
from lobbyflow.sinks.increments import Journal
from lobbyflow.sinks.tables import KeyedTable
from lobbyflow.streaming.runner import Run, run_queries


def maintain_aggregate(aggregated: DataFrame, table: KeyedTable, run: Run) -> DataFrame:
    """Run the streaming aggregation, sync its results to ``table``, and return that table.

    ``aggregated`` must be grouped by the table's key and have one aggregate per non-key column, in
    the same order. Each aggregate's state must equal its result, as with counts, min/max and sketches.
    """
    spark = aggregated.sparkSession
    checkpoint = run.query_checkpoint(table.name)
    journal = Journal(spark, run.output, run.checkpoint)

    def read_state(**options: int) -> DataFrame:
        return spark.read.format("statestore").options(**options).load(checkpoint)

    def publish(is_last: bool) -> None:
        metadata = spark.read.format("state-metadata").load(checkpoint).first()
        published_batch_id = journal.state.get("published_batch")
        if metadata is None or metadata.maxBatchId in (published_batch_id, -1):
            return
        with journal.increment() as increment:
            increment.state["published_batch"] = metadata.maxBatchId
            # Spark retains changes for a limited number of batches, but the full state is always available.
            if published_batch_id is None or published_batch_id < metadata.minBatchId:
                increment.replace(
                    table,
                    _flatten_state(read_state(batchId=metadata.maxBatchId), table),
                )
            else:
                change_feed = read_state(
                    readChangeFeed=True,
                    changeStartBatchId=published_batch_id + 1,
                    changeEndBatchId=metadata.maxBatchId,
                )
                changes = _flatten_state(change_feed, table, "batch_id")
                increment.upsert(
                    table, top_per_group(changes, table.key, [desc("batch_id")], 1)
                )

    run_queries(
        spark,
        run,
        {table.name: aggregated.writeStream.format("noop").outputMode("update")},
        publish,
    )
    return table.read(spark, run.output)


def _flatten_state(state: DataFrame, table: KeyedTable, *extra_cols: str) -> DataFrame:
    """Flatten the state's ``key`` and ``value`` structs into the table's columns, matching by position."""
    schema = StructType.fromDDL(table.schema)
    key_schema = StructType([schema[name] for name in table.key])
    value_schema = StructType(
        [field for field in schema if field.name not in table.key]
    )
    renamed = state.withColumns(
        {"key": col("key").cast(key_schema), "value": col("value").cast(value_schema)}
    )
    return renamed.select("key.*", "value.*", *extra_cols)
