"""Jobs that run the corpus operators on the tables in a data directory and return per-row results."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, lit, lower, lpad, xxhash64

from lobbyflow.llm import tokens
from lobbyflow.llm.backoff import backoff_scores
from lobbyflow.llm.columns import text_bytes, word_count
from lobbyflow.llm.decontamination import with_contamination
from lobbyflow.llm.licenses import with_licenses
from lobbyflow.llm.mixing import MixConfig, with_copy_counts
from lobbyflow.llm.quality import train_quality_model, with_quality
from lobbyflow.llm.sharding import stored_size, with_shards
from lobbyflow.llm.simhash import SimHashConfig, near_duplicate_groups
from lobbyflow.llm.toxicity import (
    TOXICITY_THRESHOLD,
    ToxicityModel,
    train_toxicity_model,
    with_toxicity,
)
from lobbyflow.llm.warc import read_pages, write_archives
from lobbyflow.sources.tables import InputTable
from lobbyflow.storage import generate_unique_path, materialize

DOCUMENTS = InputTable(
    "documents",
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
)
LABELS = InputTable("labels", "doc_id BIGINT, quality INT, toxic INT")
BENCHMARK = InputTable("benchmark", "item_id BIGINT, text STRING")
PAGES = InputTable("pages", "page_id BIGINT, url STRING, html STRING")

TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
NEAR_DUPLICATE_CONFIG = SimHashConfig(shingle_words=3, max_distance=3)
SOURCE_MIX = MixConfig(weights=(5, 2, 1), budget=1.0, max_copies=3)
NUM_SHARDS = 40


def is_held_out() -> Column:
    """Return whether a document is in the one-third holdout set for toxicity evaluation. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the documents in ``data_dir``, excluding held-out labels."""
    return train_toxicity_model(
        DOCUMENTS.read(spark, data_dir),
        LABELS.read(spark, data_dir).where(~is_held_out()),
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Count each document's tokens and the number of characters that fit within the token limit.

    The tokenizer defaults to `TOKENIZER` in the directory set by the ``TOKENIZER_DIR`` environment variable.
    """
    counts = tokens.prefix_token_counts(
        tokenizer_file or Path(os.environ["TOKENIZER_DIR"], TOKENIZER)
    )
    tokenized = DOCUMENTS.read(spark, data_dir).select(
        "doc_id", text_bytes().alias("n_bytes"), counts.alias("counts")
    )
    return tokenized.select(
        "doc_id",
        "n_bytes",
        tokens.token_count("counts").alias("n_tokens"),
        (tokens.token_count("counts") > TOKEN_LIMIT).alias("over_limit"),
        tokens.max_prefix_length("counts", TOKEN_LIMIT).alias("chars_within_limit"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity after normalizing leetspeak, spacing and repeated letters."""
    return with_toxicity(
        DOCUMENTS.read(spark, data_dir), toxicity_model(spark, data_dir)
    ).select(
        "doc_id",
        is_held_out().alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each document passes the training quality filter, along with the underlying metrics."""
    docs = DOCUMENTS.read(spark, data_dir).select("doc_id", "text")
    scored = with_quality(docs, train_quality_model(docs, LABELS.read(spark, data_dir)))
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return scored.select("doc_id", *metric_cols, "base_failed", "kept", "quality")


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document and the Dice score of the top match."""
    return with_licenses(DOCUMENTS.read(spark, data_dir)).select(
        "doc_id", "license", "dice", "licenses"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to the mix, counting all copies."""
    doc_sizes = materialize(
        DOCUMENTS.read(spark, data_dir).select(
            "doc_id", "source", word_count().alias("size")
        )
    )
    copy_counts = with_copy_counts(doc_sizes, SOURCE_MIX, size=col("size"))
    return copy_counts.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document under a leave-one-out trigram language model built from all other documents."""
    return backoff_scores(DOCUMENTS.read(spark, data_dir))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its connected component of near-duplicates."""
    groups = near_duplicate_groups(
        DOCUMENTS.read(spark, data_dir), NEAR_DUPLICATE_CONFIG
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def warc_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC archives, read every record back through the index, and return its metadata."""
    archive_dir = output_dir or generate_unique_path(spark, "warc")
    write_archives(PAGES.read(spark, data_dir), archive_dir)
    return read_pages(spark, archive_dir).selectExpr(
        "page_id",
        "bigint(length(payload)) AS payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items that each document contains, either verbatim or with substituted values."""
    flagged = with_contamination(
        DOCUMENTS.read(spark, data_dir), BENCHMARK.read(spark, data_dir)
    )
    return flagged.select("doc_id", "contaminated", "item_ids", "coverage", "reworded")


def shard_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of `NUM_SHARDS` shards balanced by bytes, co-locating exact duplicates.

    ``law`` is the balancing metric. ``grown_shard`` is null because adding a shard would move every boundary.
    """
    text = coalesce("text", lit(""))
    digests = DOCUMENTS.read(spark, data_dir).select(
        "doc_id",
        stored_size().alias("size"),
        crc32(text).alias("text_crc32"),
        xxhash64(text).alias("text_hash"),
    )
    sharded = with_shards(
        materialize(digests), NUM_SHARDS, size=col("size"), group=col("text_hash")
    )
    return sharded.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )
