"""Word counts, frequency ranks, bigrams and an inverted index over stored texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    sort_array,
)

from lobbyflow import settings
from lobbyflow.functions.text import all_words, lines_of, nonempty_words, tokenize_lines
from lobbyflow.operators.lookup import lookup
from lobbyflow.operators.ordered import key_total, running_count, running_sum, scan
from lobbyflow.sinks.files import OutputFolder
from lobbyflow.sources.tables import DOCUMENTS, TEXT_FILES
from lobbyflow.sources.text import read_text_folder, split_lines, repartition_to_cores
from lobbyflow.storage import materialize


def count_words(lines: DataFrame) -> DataFrame:
    """Return the count ``n`` of each ``word`` in the ``line`` column, including empty tokens."""
    return (
        lines.select(explode(all_words("line")).alias("word"))
        .groupBy("word")
        .agg(count("*").alias("n"))
    )


def explode_word_occurrences(documents: DataFrame, text_col: str) -> DataFrame:
    """Explode ``text_col`` into one row per ``word`` occurrence, plus one row flagged ``once`` per distinct word.

    A single partial aggregation over these rows computes both term and document frequency,
    which avoids shuffling (document, word) pairs.
    """
    other_cols = [name for name in documents.columns if name != text_col]
    return (
        documents.select(*other_cols, tokenize_lines(lines_of(text_col)).alias("words"))
        .selectExpr(
            *other_cols,
            "stack(2, true, array_distinct(words), false, words) AS (once, words)",
        )
        .select(*other_cols, "once", explode("words").alias("word"))
    )


def _read_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_to_cores(
        TEXT_FILES.read(spark, data_dir).select("file_id", "content")
    )


def _read_uploaded_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_lines(_read_uploads(spark, data_dir), "content")


def _explode_words_by_line(uploads: DataFrame) -> DataFrame:
    return split_lines(uploads, "content").select(
        "file_id", "line_no", explode(nonempty_words("line")).alias("word")
    )


def word_count_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count words across all uploads and write the counts."""
    return OutputFolder(spark, output).table(
        "word_counts", count_words(_read_uploaded_lines(spark, data_dir))
    )


def word_count_folder(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Count words across the UTF-8 text files in a folder and write the counts."""
    return OutputFolder(spark, output).table(
        "word_counts", count_words(read_text_folder(spark, folder))
    )


def text_file_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute line and word counts per upload, to check the input to the word count job."""
    return (
        _read_uploads(spark, data_dir)
        .select("file_id", lines_of("content").alias("all_lines"))
        .withColumn("all_words", tokenize_lines("all_lines"))
        .withColumn("real_words", array_remove("all_words", ""))
        .selectExpr(
            "file_id",
            "bigint(size(all_lines)) AS lines",
            "bigint(size(all_words)) AS words",
            "bigint(size(all_words) - size(real_words)) AS empty_words",
            "bigint(size(array_distinct(real_words))) AS distinct_words",
            "bigint(coalesce(array_max(transform(all_lines, line -> length(line))), 0)) AS longest_line",
        )
    )


def word_count_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute term frequency and document frequency per language and word."""
    documents = repartition_to_cores(
        DOCUMENTS.read(spark, data_dir).selectExpr(
            "coalesce(lang, 'unknown') AS lang", "text"
        )
    )
    return (
        explode_word_occurrences(documents, "text")
        .groupBy("lang", "word")
        .agg(expr("count_if(NOT once) AS n"), count_if("once").alias("docs"))
    )


def word_frequency_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the full vocabulary by frequency and compute cumulative corpus coverage at each rank."""
    counts = materialize(
        _explode_words_by_line(_read_uploads(spark, data_dir))
        .groupBy("word")
        .agg(count("*").alias("n"))
    )
    return scan(
        counts.selectExpr("*", "-n AS rarity"),
        by=["rarity", "word"],
        word_rank=running_count(),
        covered=running_sum("n"),
        total=key_total("n"),
    ).selectExpr("word", "n", "word_rank", "covered", "covered / total AS coverage")


def word_file_index(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write an inverted index mapping each word to the files and lines that contain it.

    The table is globally sorted by word, so Parquet statistics prune a lookup to a few row
    groups. The secondary sort on ``file_id`` reduces skew by spreading common words across tasks.
    """
    # Shuffling each file once is far cheaper than shuffling its words, and keeps the per-file aggregation local.
    uploads = TEXT_FILES.read(spark, data_dir).repartition(
        settings.SHUFFLE_PARTITIONS.get(spark), "file_id"
    )
    postings = materialize(
        _explode_words_by_line(uploads)
        .groupBy("file_id", "word")
        .agg(
            count("*").alias("n"),
            sort_array(array_distinct(collect_list("line_no"))).alias("line_numbers"),
        )
    )
    inverted_index = lookup(
        postings, postings.groupBy("word").agg(count("*").alias("files")), ["word"]
    )
    return OutputFolder(spark, output).table(
        "word_index", inverted_index.orderBy("word", "file_id")
    )


def word_pair_counts(
    spark: SparkSession, data_dir: str, min_count: int = 5
) -> DataFrame:
    """Count bigrams (adjacent word pairs) within lines and compute their lift.

    ``lift`` is the observed count divided by the count expected if the first and second words were
    independent. Bigrams below ``min_count`` are omitted but still contribute to the expected counts.
    """
    bigrams_sql = "arrays_zip(slice(words, 1, greatest(size(words) - 1, 0)), slice(words, 2, size(words)))"
    bigram_counts = materialize(
        _read_uploaded_lines(spark, data_dir)
        .select(nonempty_words("line").alias("words"))
        .selectExpr(f"inline({bigrams_sql}) AS (first_word, second_word)")
        .groupBy("first_word", "second_word")
        .agg(count("*").alias("n"))
    )
    frequent_bigrams = bigram_counts.where(f"n >= {min_count}")
    for word_col in ("first_word", "second_word"):
        frequent_bigrams = lookup(
            frequent_bigrams,
            bigram_counts.groupBy(word_col).agg(F.sum("n").alias(f"with_{word_col}")),
            [word_col],
        )
    return frequent_bigrams.withColumn(
        "all_pairs", bigram_counts.agg(F.sum("n")).scalar()
    ).selectExpr(
        "first_word",
        "second_word",
        "n",
        "double(n) * all_pairs / (double(with_first_word) * with_second_word) AS lift",
    )
