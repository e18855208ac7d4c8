"""Toxicity scoring of deobfuscated text.

The model is a logistic regression over term counts. Its features (``cues``) are words and word stems
associated with toxic labels. Weights are non-negative, so benign text around an insult cannot lower the score.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, length, sqrt

from lobbyflow.llm import arrays
from lobbyflow.llm.batches import map_texts
from lobbyflow.llm.columns import pack_docs, unpack_docs, with_struct_fields
from lobbyflow.llm.deobfuscation import (
    Deobfuscator,
    train_deobfuscator,
    deobfuscate_text,
)
from lobbyflow.llm.training import (
    SparseExamples,
    SampleLimits,
    collect_examples,
    fit_logistic,
    labelled_sample,
    sigmoid,
)
from lobbyflow.storage import materialize

TOXICITY_THRESHOLD = 0.7
TRAINING_SAMPLE_LIMITS = SampleLimits(rows=20_000)
MAX_FEATURES = 20_000

_STEM_LENGTHS = range(4, 9)
# Cap each term's count so that length alone cannot make a text score as toxic.
_MAX_TERM_COUNT = 3
# Minimum z-score of a candidate feature's toxic document count, relative to the count expected by chance.
_MIN_EXCESS = 3.0
_REGULARIZATION = 0.2
_MAX_ITERATIONS = 400
_NEGLIGIBLE_WEIGHT = 0.01


@dataclass(frozen=True)
class ToxicityModel:
    """A deobfuscator and a logistic regression: feature hashes (``cues``), their ``weights`` and the intercept."""

    restorer: Deobfuscator
    cues: pd.Index
    weights: np.ndarray
    bias: float

    def scores(self, texts: Sequence[str]) -> pa.Array:
        rows, feature_indices, counts = _count_features(self.restorer(texts), self.cues)
        return pa.array(
            sigmoid(
                self.bias
                + np.bincount(rows, self.weights[feature_indices] * counts, len(texts))
            )
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = TRAINING_SAMPLE_LIMITS,
    max_features: int = MAX_FEATURES,
) -> ToxicityModel:
    """Train the deobfuscator on all ``docs`` and fit the classifier on a sample of ``labels.toxic``.

    ``limits`` caps the sample size (see `labelled_sample` for how invalid labels are handled), and
    ``max_features`` caps the candidate features collected from it. If the sample is missing either
    class, no classifier is fitted and every text scores 0.5.
    """
    deobfuscator = train_deobfuscator(docs)
    sample = materialize(
        labelled_sample(docs, labels, "toxic", limits).withColumn(
            "text", deobfuscate_text(deobfuscator)
        )
    )
    chars_by_label = dict(
        sample.groupBy("label").agg(F.sum(length("text") + 1)).collect()
    )
    if len(chars_by_label) < 2:
        return ToxicityModel(deobfuscator, pd.Index([], np.int64), np.empty(0), 0.0)

    cues = _select_candidate_features(
        sample,
        chars_by_label[1] / (chars_by_label[0] + chars_by_label[1]),
        max_features,
    )
    features = map_texts(
        partial(_feature_vectors, cues=cues),
        "columns ARRAY<INT>, values ARRAY<TINYINT>",
    )
    examples = SparseExamples(
        collect_examples(with_struct_fields(sample, features).drop("text"), limits),
        len(cues),
    )
    weights, bias = fit_logistic(
        examples, _REGULARIZATION, _MAX_ITERATIONS, sparse=True
    )
    is_selected = weights > _NEGLIGIBLE_WEIGHT
    return ToxicityModel(deobfuscator, cues[is_selected], weights[is_selected], bias)


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` column with a score from 0 to 1, computed from the full text only.

    Null and empty texts score the same as any text with no matching features. No shuffle is needed.
    Duplicate rows and null ids are kept, and empty input gives empty output. Other columns pass
    through, except that an existing ``toxicity`` column is replaced.
    """
    return docs.withColumn("toxicity", map_texts(model.scores, "double"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    return unpack_docs(
        pack_docs(docs, score=map_texts(model.scores, "double")).where(
            col("score") < threshold
        )
    )


def _select_candidate_features(
    sample: DataFrame, base_rate: float, max_features: int
) -> pd.Index:
    """Return the terms most overrepresented in toxic documents, ranked by z-score against ``base_rate``."""
    doc_terms = sample.select(
        "label", map_texts(_distinct_terms, "array<bigint>").alias("terms")
    )
    exploded_terms = doc_terms.select("label", explode("terms").alias("term"))
    expected = count("*") * base_rate
    z_score = (F.sum("label") - expected) / sqrt(expected * (1 - base_rate))
    term_stats = exploded_terms.groupBy("term").agg(
        F.sum("label").alias("toxic"), z_score.alias("excess")
    )
    ranked = term_stats.where(f"toxic > 1 AND excess >= {_MIN_EXCESS}").orderBy(
        desc("excess"), "term"
    )
    return pd.Index(
        [row.term for row in ranked.limit(max_features).collect()], np.int64
    )


def _iter_term_hashes(texts: Sequence[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield term hashes and per-text offsets, first for whole words and then for each stem length."""
    code_points, offsets = arrays.to_code_points(texts)
    starts, ends = arrays.find_true_runs(
        arrays.WORD_CLASS(code_points) == arrays.LETTER
    )
    hash_prefix = arrays.make_prefix_hasher(code_points, starts, ends)
    lengths = ends - starts
    yield arrays.splitmix64(hash_prefix(np.arange(len(starts)), lengths)).view(
        np.int64
    ), np.searchsorted(starts, offsets)
    for stem_length in _STEM_LENGTHS:
        word_indices = np.flatnonzero(lengths >= stem_length)
        yield hash_prefix(word_indices, stem_length).view(np.int64), np.searchsorted(
            starts[word_indices], offsets
        )


def _distinct_terms(texts: Sequence[str]) -> pa.Array:
    terms_by_text = zip(
        *(np.split(terms, offsets[1:-1]) for terms, offsets in _iter_term_hashes(texts))
    )
    distinct = [pd.unique(np.concatenate(text_terms)) for text_terms in terms_by_text]
    return arrays.to_list_array(
        np.concatenate(distinct),
        arrays.lengths_to_offsets([len(text_terms) for text_terms in distinct]),
    )


def _count_features(
    texts: Sequence[str], cues: pd.Index
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return capped term counts in COO format (text indices, feature indices, counts), sorted by text."""
    coordinates = []
    for terms, offsets in _iter_term_hashes(texts):
        feature_indices = cues.get_indexer(terms)
        matches = np.flatnonzero(feature_indices >= 0)
        coordinates.append(
            [np.searchsorted(offsets, matches, "right") - 1, feature_indices[matches]]
        )
    (rows, feature_indices), counts = np.unique(
        np.hstack(coordinates), axis=1, return_counts=True
    )
    return rows, feature_indices, np.minimum(counts, _MAX_TERM_COUNT)


def _feature_vectors(texts: Sequence[str], cues: pd.Index) -> pa.StructArray:
    rows, feature_indices, counts = _count_features(texts, cues)
    offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
    return arrays.to_struct_array(
        columns=arrays.to_list_array(feature_indices.astype(np.int32), offsets),
        values=arrays.to_list_array(counts.astype(np.int8), offsets),
    )
