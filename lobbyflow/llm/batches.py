"""Helpers for running NumPy code over corpus texts in size-limited Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from lobbyflow.llm.arrays import chunk_slices
from lobbyflow.session import set_defaults

# Small enough that the arrays built from one chunk of texts fit in the CPU cache.
CHUNK_BYTES = 1 << 18

# Each batch is copied several times off-heap, so Spark's 64 MB default is too large.
_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(1 << 22)}


def sanitized_text() -> Column:
    """Return ``text`` in a form Python can decode: nulls become empty strings and invalid UTF-8 becomes U+FFFD.

    As a side effect, limits the session's Arrow batches to 4 MB unless a limit is already configured.
    """
    set_defaults(SparkSession.active(), _ARROW_BATCH_CONF)
    return make_valid_utf8(coalesce("text", lit("")))


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[list[str]]:
    """Yield consecutive chunks of whole texts. Only a single-text chunk can exceed ``chunk_bytes``."""
    for row_slice in chunk_slices(pc.binary_length(texts).to_numpy() + 1, chunk_bytes):
        yield texts[row_slice].to_pylist()


def map_texts(
    func: Callable[[list[str]], pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Compute one value per ``text`` with an Arrow UDF that applies ``func`` to each chunk from `iter_text_chunks`.

    Worker memory therefore scales with the longest text rather than the number of rows in a batch.
    """

    def map_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(func, iter_text_chunks(texts, chunk_bytes))

    # Mark the UDF nondeterministic so the optimizer does not inline it into a filter and evaluate it twice.
    return arrow_udf(map_chunks, return_type).asNondeterministic()(sanitized_text())
