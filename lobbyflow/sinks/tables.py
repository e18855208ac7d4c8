"""Append-only and keyed Parquet tables maintained by incremental jobs.

Both are stored as folders with one subfolder per increment. Published subfolders are immutable.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit
from pyspark.sql.types import StructType

from lobbyflow.operators.ranking import top_per_group
from lobbyflow.storage import HadoopPath

SNAPSHOT_PREFIX = "snapshot"
CHANGES_PREFIX = "changes-since"


@dataclass(frozen=True)
class Table:
    name: str
    schema: str

    def conform(self, df: DataFrame) -> DataFrame:
        """Select, reorder and cast the columns of ``df`` to match the table schema."""
        return df.to(StructType.fromDDL(self.schema))

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame that the optimizer can prune from joins and unions."""
        return spark.createDataFrame([], self.schema).limit(0)


@dataclass(frozen=True)
class AppendTable(Table):
    """An append-only table, whose folder any Parquet reader can read directly."""

    def read(self, spark: SparkSession, output: str) -> DataFrame:
        folder = HadoopPath.of(spark, output) / self.name
        if not folder.exists():
            return self.empty(spark)
        return spark.read.schema(self.schema).parquet(
            str(folder), recursiveFileLookup=True
        )


@dataclass(frozen=True)
class KeyedTable(Table):
    """A merge-on-read table with one row per ``key``, stored as a snapshot plus subsequent changes.

    An upsert writes only the changed rows, and compaction is size-tiered, so the cost scales with
    the increment rather than the table. Files are sorted by the first key column, and filters on
    key columns are pushed down to the Parquet page level. Subfolders that are not among the
    `live_parts` are no longer read and can be cleaned up by a retention policy.
    """

    key: Sequence[str]

    def read(self, spark: SparkSession, output: str) -> DataFrame:
        return self.assemble(spark, self.live_parts(HadoopPath.of(spark, output)))

    def live_parts(self, output: HadoopPath) -> list[str]:
        """Return the paths of the latest snapshot and the changes after it."""
        folder = output / self.name
        live_names: list[str] = []
        for name in reversed(folder.names()):
            if not live_names or name < live_names[-1].rpartition("-")[2]:
                live_names.append(name)
                if name.endswith(SNAPSHOT_PREFIX):
                    break
        return [str(folder / name) for name in reversed(live_names)]

    def assemble(self, spark: SparkSession, parts: Sequence[str]) -> DataFrame:
        if not parts:
            return self.empty(spark)
        snapshot_df = spark.read.schema(self.schema).parquet(parts[0])
        if len(parts) == 1:
            return snapshot_df
        return self.apply(snapshot_df, self.read_changes(spark, parts[1:]))

    def read_changes(self, spark: SparkSession, parts: Sequence[str]) -> DataFrame:
        return spark.read.schema(
            f"{self.schema}, _increment INT, _removed BOOLEAN"
        ).parquet(*parts)

    def changes(
        self, increment: int, upserts_df: DataFrame, deletes_df: DataFrame | None
    ) -> DataFrame:
        changes_df = self.conform(upserts_df).withColumn("_removed", lit(False))
        if deletes_df is not None:
            changes_df = changes_df.unionByName(
                deletes_df.selectExpr(*self.key, "true AS _removed"),
                allowMissingColumns=True,
            )
        return changes_df.withColumn("_increment", lit(increment))

    def latest(self, changes_df: DataFrame) -> DataFrame:
        """Return the latest change for each key. Within an increment, an upsert takes precedence over a delete."""
        return top_per_group(
            changes_df, self.key, [desc("_increment"), "_removed"], 1, "_place"
        ).drop("_place")

    def apply(self, base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        unchanged_df = base_df.join(changes_df, list(self.key), "left_anti").select(
            *base_df.columns
        )
        return unchanged_df.union(
            self.latest(changes_df).where("NOT _removed").select(*base_df.columns)
        )
