"""Read lines of text from a table's text column or from a folder of files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    explode,
    expr,
    make_valid_utf8,
    posexplode,
    unix_millis,
)

from lobbyflow.functions.text import nonempty_words, split_raw_lines, without_cr


def repartition_to_cores(df: DataFrame) -> DataFrame:
    """Repartition to the default parallelism if the input has fewer partitions than cores.

    Splitting text costs far more than reading it, so even a few compressed megabytes justify a
    shuffle. A large input already has enough partitions and is returned unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores) if df.rdd.getNumPartitions() < num_cores else df


def split_lines(df: DataFrame, text_col: str) -> DataFrame:
    """Explode ``text_col`` into one row per ``line``, with a 1-based ``line_no``."""
    other_cols = [name for name in df.columns if name != text_col]
    return df.select(
        *other_cols, posexplode(split_raw_lines(text_col)).alias("index", "line")
    ).select(
        *other_cols, expr("index + 1 AS line_no"), without_cr("line").alias("line")
    )


def read_text_folder(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read the UTF-8 files at ``path``, one row per ``line``. Large files are read in splits."""
    lines = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    return lines.select(without_cr(make_valid_utf8("value")).alias("line"))


def explode_chat_words(lines: DataFrame) -> DataFrame:
    """Explode chat lines into one row per non-empty ``word``, with the receive time in ``received_ms``."""
    return lines.select(
        "*",
        unix_millis("received_at").alias("received_ms"),
        explode(nonempty_words(without_cr("line"))).alias("word"),
    ).drop("line")
