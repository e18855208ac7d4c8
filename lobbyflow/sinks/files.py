"""Batch job outputs, which are fully overwritten on each run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from lobbyflow.storage import HadoopPath, generate_unique_path


class OutputFolder:
    """A job's output folder. Each dataset is written to a named subfolder; other contents are left untouched."""

    def __init__(self, spark: SparkSession, folder: str | None):
        self._spark = spark
        self._folder = HadoopPath.of(
            spark, folder or generate_unique_path(spark, "output")
        )

    def table(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Write ``df`` as Parquet and return a DataFrame that reads it back.

        A partitioned table is rebalanced first, so that a small partition gets one file and a
        large one is still written by many tasks.
        """
        path = self._claim(name)
        if partition_by is None:
            df.write.parquet(path, mode="overwrite")
        else:
            writer = df.hint("rebalance", partition_by).write.option(
                "partitionOverwriteMode", "static"
            )
            writer.parquet(path, mode="overwrite", partitionBy=partition_by)
        return self._spark.read.schema(df.schema).parquet(path).select(*df.columns)

    def table_and_lines(self, name: str, df: DataFrame, message: Column) -> DataFrame:
        """Write ``df`` as a table and ``message`` as UTF-8 text under ``lines``. Return the rows with ``message``."""
        stored_df = self.table(name, df).withColumn("message", message)
        stored_df.select("message").write.mode("overwrite").text(self._claim("lines"))
        return stored_df

    def _claim(self, name: str) -> str:
        """Reserve and return a dataset's path. A sibling marker file ensures only batch output is overwritten."""
        dataset_path = self._folder / name
        marker_path = self._folder / f"_{name}.replaceable"
        if not marker_path.exists():
            if dataset_path.exists():
                raise FileExistsError(
                    f"{dataset_path} is not the output of a batch job; choose another folder"
                )
            marker_path.write_text("")
        return str(dataset_path)
