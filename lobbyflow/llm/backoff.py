"""Stupid-backoff scoring (Brants et al., "Large Language Models in Machine Translation", 2007) using joins.

    S(word | context) = count(context, word) / count(context)     if that n-gram has been seen
                      = discount * S(word | shorter context)      otherwise

The model uses the full, unpruned n-gram counts of a corpus and stays distributed. For each n:

1. Explode the documents into n-grams and partition them by hash.
2. Aggregate each partition into its slice of the count table, and join it with that slice.
3. Join the counts back to their documents and sum the log scores.

Documents are batched into blocks of about 600,000 words, and n-grams are pre-aggregated per block.
Even a very common phrase has only one entry per block, which avoids hot keys. The entries for each
(block, partition) pair are packed into one row, and step 2 runs on the unpacked Arrow columns. One
Spark row per n-gram would double both the shuffle size and the runtime.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id, try_divide

from lobbyflow.llm import arrays
from lobbyflow.llm.batches import sanitized_text
from lobbyflow.session import overriding
from lobbyflow.storage import HadoopPath, materialize, get_shared_folder

_BLOCK_BYTES = 1 << 22

# Prefer small partitions until there are so many that each (block, partition) slice is too small to pack
# efficiently. Beyond that, increase the partition size, up to what a task can safely aggregate in memory.
_MIN_PARTITION_WORDS = 1_000_000
_MAX_PARTITION_WORDS = 4_000_000
_MAX_EFFICIENT_PARTITIONS = 8192

_SPARK_CONF = {
    # Clean up each count table's shuffle files before the next table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Each Arrow batch becomes one block, so limit batches by bytes only.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "0",
}
# Multi-megabyte rows need small row groups, since a reader loads a whole row group at a time.
_WIDE_ROW_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 1 << 23,
    "parquet.page.size.row.check.min": 1,
}


def backoff_scores(
    docs: DataFrame,
    order: int = 3,
    discount: float = 0.4,
    block_bytes: int = _BLOCK_BYTES,
    model_docs: DataFrame | None = None,
) -> DataFrame:
    """Score each row using leave-one-out n-gram counts; with its own counts, a row would never back off.

    If ``model_docs`` is given (e.g. a trusted source), the counts come from all its texts and no others.

    Returns ``doc_id``, ``n_words``, ``n_unseen`` (words found in no other row), ``n_full_order`` (words
    matched at the highest n-gram order), ``log10_score`` (summed over the words) and ``perplexity``
    (``10 ** (-log10_score / n_words)``). Scores are not normalised, so use them only to rank documents.

    Tokenization splits on ASCII whitespace and is case-sensitive. The first words of a text use the
    available context with no discount. An unseen word backs off once more, to a count of one. Duplicate
    texts and rows count toward each other's scores. A text without words scores 0 and has null perplexity.
    ``block_bytes`` limits the text a task holds in memory at a time and does not affect results.
    Evaluation is eager and temporarily overrides a few session settings.
    Null ids are kept, extra columns are ignored, and empty input returns an empty result.
    """
    if order < 1 or not 0 < discount <= 1:
        raise ValueError(
            "the order must be at least 1, and the discount above 0 and at most 1"
        )
    spark = docs.sparkSession
    blocks = _blocks(docs, in_model=model_docs is None)
    if model_docs is not None:
        # Negative block ids mark model blocks, which are counted but not scored.
        model_blocks = _blocks(
            model_docs.select(lit(None).alias("doc_id"), "text"), in_model=True
        )
        blocks = blocks.union(model_blocks.withColumn("block", -1 - col("block")))
    conf = _SPARK_CONF | {
        "spark.sql.execution.arrow.maxBytesPerBatch": str(block_bytes)
    }
    with HadoopPath.of(
        spark, get_shared_folder(spark)
    ).workspace() as scratch_dir, overriding(spark, conf):
        blocks = _materialize_to_parquet(blocks, scratch_dir / "blocks")
        word_counts = dict(blocks.groupBy("in_model").sum("n_words").collect())
        n_model_words = word_counts.get(True, 0)
        n_total_words = sum(word_counts.values())
        partitions = max(
            min(
                math.ceil(n_total_words / _MIN_PARTITION_WORDS),
                _MAX_EFFICIENT_PARTITIONS,
            ),
            math.ceil(n_total_words / _MAX_PARTITION_WORDS),
            spark.sparkContext.defaultParallelism,
        )
        count_dfs = [
            _materialize_to_parquet(
                _corpus_ngram_counts(blocks, length, partitions),
                scratch_dir / f"counts-{length}",
            )
            for length in range(order, 0, -1)
        ]
        scores = materialize(
            blocks.where("block >= 0")
            .repartition(partitions, "block")
            .groupBy("block")
            .cogroup(
                reduce(DataFrame.union, count_dfs)
                .repartition(partitions, "block")
                .groupBy("block")
            )
            .applyInArrow(
                lambda block, counts: _score_block(
                    block, counts, order, discount, n_model_words
                ),
                "doc_id BIGINT, n_words BIGINT, n_unseen BIGINT, n_full_order BIGINT, log10_score DOUBLE",
            )
        )
    return scores.withColumn(
        "perplexity", F.pow(10, -try_divide("log10_score", "n_words"))
    )


def _blocks(docs: DataFrame, in_model: bool) -> DataFrame:
    return (
        docs.select(col("doc_id").cast("long"), sanitized_text().alias("text"))
        .mapInArrow(
            _tokenize_into_blocks,
            "n_words BIGINT, doc_ids ARRAY<BIGINT>, lengths ARRAY<BIGINT>, vocabulary BINARY, words BINARY",
        )
        .withColumns(
            {"block": monotonically_increasing_id(), "in_model": lit(in_model)}
        )
    )


def _corpus_ngram_counts(blocks: DataFrame, length: int, partitions: int) -> DataFrame:
    """Return the model-wide count of each n-gram in each ``block`` to be scored, ordered by n-gram hash."""
    explode_ngrams = partial(_partition_ngrams, length=length, partitions=partitions)
    return (
        blocks.select("block", "in_model", "lengths", "vocabulary", "words")
        .mapInArrow(
            explode_ngrams,
            "part INT, block BIGINT, grams ARRAY<BIGINT>, occurrences ARRAY<INT>",
        )
        .repartitionById(partitions, "part")
        .groupBy("part")
        .applyInArrow(_join_with_count_table, "part INT, block BIGINT, totals BINARY")
        .where("block >= 0")
        .withColumn("length", lit(length))
    )


def _materialize_to_parquet(df: DataFrame, folder: HadoopPath) -> DataFrame:
    df.write.options(**_WIDE_ROW_OPTIONS).parquet(str(folder))
    return df.sparkSession.read.schema(df.schema).parquet(str(folder))


def _encode_varints(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Varint-encode each segment of non-negative integers as one binary value (7 bits per byte, low bits first)."""
    byte_widths = np.searchsorted(1 << np.arange(7, 63, 7), values, "right") + 1
    byte_offsets = arrays.lengths_to_offsets(byte_widths)
    data = np.empty(byte_offsets[-1], np.uint8)
    pos = byte_offsets[:-1]
    while len(values):
        has_more = values > 0x7F
        data[pos] = values & 0x7F | has_more << 7
        values = values[has_more] >> 7
        pos = pos[has_more] + 1
    buffers = [
        None,
        pa.py_buffer(byte_offsets[offsets].astype(np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _decode_varints(varints: bytes) -> np.ndarray:
    data = np.frombuffer(varints, np.uint8)
    pos = np.flatnonzero(data <= 0x7F)
    values = data[pos].astype(np.int64)
    pending = np.arange(len(pos))
    while len(pending := pending[(pos[pending] > 0) & (data[pos[pending] - 1] > 0x7F)]):
        pos[pending] -= 1
        values[pending] = values[pending] << 7 | data[pos[pending]] & 0x7F
    return values


def _tokenize_into_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Tokenize each batch once into a dictionary-encoded block: a vocabulary of word hashes and indices into it."""
    for batch in batches:
        tokens = pc.ascii_split_whitespace(batch["text"])
        is_word = pc.not_equal(tokens.flatten(), "")
        words = tokens.flatten().filter(is_word).dictionary_encode()
        vocabulary = map(
            xxhash.xxh3_64_digest, words.dictionary.cast(pa.binary()).to_numpy(False)
        )
        yield pa.record_batch(
            {
                "n_words": [len(words)],
                "doc_ids": arrays.to_list_array(
                    batch["doc_id"], np.array([0, len(batch)])
                ),
                "lengths": [
                    arrays.segment_sums(
                        is_word.to_numpy(False), tokens.offsets.to_numpy()
                    )
                ],
                "vocabulary": [b"".join(vocabulary)],
                "words": _encode_varints(
                    words.indices.to_numpy(), np.array([0, len(words)])
                ),
            }
        )


def _decode_block_words(
    blocks: pa.RecordBatch | pa.Table, row: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's word hashes and per-document offsets."""
    hashes = np.frombuffer(blocks["vocabulary"][row].as_py(), np.uint64)[
        _decode_varints(blocks["words"][row].as_py())
    ]
    return hashes, arrays.lengths_to_offsets(blocks["lengths"][row].values.to_numpy())


def _range_partition_ids(ngrams: np.ndarray, partitions: int) -> np.ndarray:
    """Assign partition ids by equal-width hash range, so sorting by hash also sorts by partition."""
    return ((ngrams >> 32) * partitions >> 32).astype(np.int32)


def _partition_ngrams(
    batches: Iterator[pa.RecordBatch], length: int, partitions: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, block_id in enumerate(batch["block"].to_pylist()):
            word_hashes, offsets = _decode_block_words(batch, row)
            *_, ngrams = arrays.ngram_hashes(word_hashes, length)
            ngrams, occurrences = np.unique(
                ngrams[arrays.local_positions(offsets) >= length - 1],
                return_counts=True,
            )
            if not batch["in_model"][row].as_py():
                occurrences[:] = 0
            partition_ids = _range_partition_ids(ngrams, partitions)
            partition_offsets = np.flatnonzero(
                np.diff(partition_ids, prepend=-1, append=partitions)
            )
            yield pa.record_batch(
                {
                    "part": partition_ids[partition_offsets[:-1]],
                    "block": np.full(len(partition_offsets) - 1, block_id),
                    "grams": arrays.to_list_array(
                        ngrams.view(np.int64), partition_offsets
                    ),
                    "occurrences": arrays.to_list_array(
                        occurrences.astype(np.int32), partition_offsets
                    ),
                }
            )


def _join_with_count_table(packs: pa.Table) -> pa.Table:
    """Aggregate one partition's n-gram counts and join the totals back. Unmatched n-grams have a count of 1."""
    ngrams = pa.table(
        {
            "gram": pc.list_flatten(packs["grams"]),
            "n": pc.list_flatten(packs["occurrences"]),
        }
    )
    count_table = ngrams.group_by("gram", use_threads=False).aggregate([("n", "sum")])
    non_singletons = count_table.filter(pc.not_equal(count_table["n_sum"], 1))
    totals = (
        non_singletons["n_sum"]
        .take(pc.index_in(ngrams["gram"], non_singletons["gram"]))
        .fill_null(1)
    )
    offsets = arrays.lengths_to_offsets(pc.list_value_length(packs["grams"]).to_numpy())
    return packs.select(["part", "block"]).append_column(
        "totals", _encode_varints(totals.to_numpy(), offsets)
    )


def _leave_one_out_counts(
    ngrams: np.ndarray, doc_indices: np.ndarray, counts: pa.Table, in_model: bool
) -> np.ndarray:
    """Return the model count for each n-gram occurrence in a block, excluding its own document's contribution."""
    totals = _decode_varints(b"".join(counts.sort_by("part")["totals"].to_numpy()))
    _, ngram_indices, block_counts = np.unique(
        ngrams, return_inverse=True, return_counts=True
    )
    if not in_model:
        return totals[ngram_indices]
    in_doc_counts = np.ones(len(ngrams), np.int64)
    repeated = np.flatnonzero((block_counts > 1)[ngram_indices])
    doc_ngram_ids = pd.factorize(
        doc_indices[repeated] * len(totals) + ngram_indices[repeated]
    )[0]
    in_doc_counts[repeated] = np.bincount(doc_ngram_ids)[doc_ngram_ids]
    return totals[ngram_indices] - in_doc_counts


def _score_block(
    block: pa.Table,
    ngram_counts: pa.Table,
    order: int,
    discount: float,
    n_model_words: int,
) -> pa.Table:
    word_hashes, offsets = _decode_block_words(block, 0)
    doc_indices = arrays.parent_indices(offsets)
    positions = arrays.local_positions(offsets)
    lengths = np.diff(offsets)
    in_model = block["in_model"][0].as_py()
    context_counts = np.maximum(n_model_words - lengths * in_model, 1)[doc_indices]
    scores = discount / context_counts
    matched_order = np.zeros(len(word_hashes), np.int64)
    for length, ngrams in enumerate(arrays.ngram_hashes(word_hashes, order), 1):
        is_valid = positions >= length - 1
        counts = np.zeros(len(word_hashes), np.int64)
        order_counts = ngram_counts.filter(pc.equal(ngram_counts["length"], length))
        counts[is_valid] = _leave_one_out_counts(
            ngrams[is_valid], doc_indices[is_valid], order_counts, in_model
        )
        if length > 1:
            scores[is_valid] *= discount
        np.divide(counts, context_counts, out=scores, where=counts > 0)
        matched_order += counts > 0
        context_counts = np.roll(counts, 1)
    return pa.table(
        {
            "doc_id": block["doc_ids"][0].values,
            "n_words": lengths,
            "n_unseen": arrays.segment_sums(matched_order == 0, offsets),
            "n_full_order": arrays.segment_sums(matched_order == order, offsets),
            "log10_score": arrays.segment_sums(np.log10(scores), offsets),
        }
    )
