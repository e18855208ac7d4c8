"""Document quality filtering with two heuristic rules and a calibrated classifier over hashed n-grams."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lobbyflow.llm import arrays
from lobbyflow.llm.batches import map_texts
from lobbyflow.llm.columns import with_struct_fields
from lobbyflow.llm.training import (
    SparseExamples,
    SampleLimits,
    collect_examples,
    fit_calibration,
    fit_logistic,
    labelled_sample,
    sigmoid,
)

TRAINING_SAMPLE_LIMITS = SampleLimits(rows=5_000)
# The characters that count as symbols.
SYMBOLS = "#*$%&|<>"

_FEATURE_BITS = 18
_LONGEST_WORD_GRAM, _LONGEST_CHAR_GRAM = 2, 3
_REPEAT_WINDOW = 3
_CALIBRATION_FOLDS = 5
_L2_PENALTY = 1e-4
_MAX_ITERATIONS = 40

_IS_SYMBOL = arrays.CharTable(lambda char: char in SYMBOLS)
_METRICS_SCHEMA = "n_words BIGINT, word_chars BIGINT, n_symbols BIGINT, n_dup_lines BIGINT, n_repeat_words BIGINT, quality DOUBLE"


@dataclass(frozen=True)
class Thresholds:
    min_words: int = 50
    max_repeated_percent: int = 50
    min_quality: float = 0.5


@dataclass(frozen=True)
class QualityModel:
    """A logistic regression over hashed n-grams, with calibration already applied to the weights and bias."""

    weights: np.ndarray
    bias: float

    def measures(self, texts: Sequence[str]) -> pa.StructArray:
        chunk = _Chunk(texts)
        margins = self.bias + sum(
            arrays.segment_sums(self.weights.take(features), offsets)
            / np.maximum(np.diff(offsets), 1)
            for features, offsets in chunk.feature_families()
        )
        return arrays.to_struct_array(
            n_words=np.diff(chunk.word_bounds),
            word_chars=arrays.segment_sums(chunk.word_lengths, chunk.word_bounds),
            n_symbols=arrays.segment_sums(_IS_SYMBOL(chunk.codes), chunk.char_bounds),
            n_dup_lines=np.array([_count_duplicate_lines(text) for text in texts]),
            n_repeat_words=chunk.repeated_words(),
            quality=sigmoid(margins),
        )


def train_quality_model(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits = TRAINING_SAMPLE_LIMITS
) -> QualityModel:
    """Fit a logistic regression to ``labels.quality`` on a sample, and calibrate it on a 20% holdout set.

    ``limits`` caps the sample size; see `labelled_sample` for how invalid labels are handled. If either
    split is missing a class, the model is trained on the full sample without calibration. With fewer
    than two classes, the model predicts 0.5 for every text.
    """
    features = map_texts(_feature_vectors, "columns ARRAY<INT>, values ARRAY<FLOAT>")
    sample = with_struct_fields(
        labelled_sample(docs, labels, "quality", limits), features
    ).drop("text")
    table = collect_examples(sample, limits)
    num_features = 1 << _FEATURE_BITS
    classes = table["label"].to_numpy()
    is_holdout = np.arange(len(table)) % _CALIBRATION_FOLDS == 0
    if len(set(classes)) < 2:
        return QualityModel(np.zeros(num_features), 0.0)
    if len(set(zip(classes, is_holdout))) < 4:
        return QualityModel(
            *fit_logistic(
                SparseExamples(table, num_features), _L2_PENALTY, _MAX_ITERATIONS
            )
        )
    weights, bias = fit_logistic(
        SparseExamples(table.filter(~is_holdout), num_features),
        _L2_PENALTY,
        _MAX_ITERATIONS,
    )
    holdout = SparseExamples(table.filter(is_holdout), num_features)
    slope, intercept = fit_calibration(holdout.margins(weights) + bias, holdout.labels)
    return QualityModel(slope * weights, slope * bias + intercept)


def with_quality(
    docs: DataFrame, model: QualityModel, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Add quality metrics and filter flags in a single pass with no shuffle. Words are split on ASCII whitespace.

    * ``n_words`` and ``word_chars``: the number of words and their total length in code points
    * ``n_symbols``: the number of characters that are in `SYMBOLS`
    * ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line
    * ``n_repeat_words``: the number of words covered by a word trigram that occurs more than once
    * ``quality``: the predicted probability that the text is high quality
    * ``base_failed``: whether the text has too few words or too high a share of repeated words
    * ``kept``: whether the text passes both rules and meets the quality threshold

    Values equal to a threshold pass. Null and empty texts have all counts 0 and therefore fail.
    Duplicate rows and null ids are preserved, empty input gives empty output, and other columns pass
    through unless overwritten by an added column.
    """
    fails_rules = (col("n_words") < thresholds.min_words) | (
        100 * col("n_repeat_words") > thresholds.max_repeated_percent * col("n_words")
    )
    passes_filter = ~fails_rules & (col("quality") >= thresholds.min_quality)
    scored = with_struct_fields(docs, map_texts(model.measures, _METRICS_SCHEMA))
    return scored.withColumns({"base_failed": fails_rules, "kept": passes_filter})


class _Chunk:
    """A batch of texts, stored as flat arrays of code points and word hashes."""

    def __init__(self, texts: Sequence[str]):
        self.codes, self.char_bounds = arrays.to_code_points(texts)
        starts, ends = arrays.find_true_runs(
            (self.codes != 0x20) & ((self.codes < 0x09) | (self.codes > 0x0D))
        )
        self.words = arrays.hash_spans(self.codes, starts, ends)
        self.word_lengths = ends - starts
        self.word_bounds = np.searchsorted(starts, self.char_bounds)

    def feature_families(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield every n-gram's feature index and the per-text offsets, for each word and character n-gram size."""
        # Replace a word that repeats the previous one with a sentinel, so one feature covers all consecutive repeats.
        is_repeat = (self.words == np.roll(self.words, 1)) & (
            arrays.local_positions(self.word_bounds) > 0
        )
        for hashes, offsets, max_n in (
            (
                np.where(is_repeat, np.uint64(1 << 63), self.words),
                self.word_bounds,
                _LONGEST_WORD_GRAM,
            ),
            (arrays.splitmix64(self.codes), self.char_bounds, _LONGEST_CHAR_GRAM),
        ):
            positions = arrays.local_positions(offsets)
            for lookback, ngrams in enumerate(arrays.ngram_hashes(hashes, max_n)):
                features = (ngrams[positions >= lookback] >> (64 - _FEATURE_BITS)).view(
                    np.int64
                )
                yield features, arrays.lengths_to_offsets(
                    np.maximum(np.diff(offsets) - lookback, 0)
                )

    def repeated_words(self) -> np.ndarray:
        *_, window_hashes = arrays.ngram_hashes(self.words, _REPEAT_WINDOW)
        salted_hashes = window_hashes + arrays.splitmix64(
            arrays.parent_indices(self.word_bounds)
        )
        window_ends = np.flatnonzero(
            arrays.local_positions(self.word_bounds) >= _REPEAT_WINDOW - 1
        )
        duplicate_ends = window_ends[
            pd.Index(salted_hashes[window_ends]).duplicated(keep=False)
        ]
        covered = np.zeros(len(self.words), np.int64)
        for lookback in range(_REPEAT_WINDOW):
            covered[duplicate_ends - lookback] = 1
        return arrays.segment_sums(covered, self.word_bounds)


def _count_duplicate_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    return len(lines) - len(set(lines))


def _feature_vectors(texts: Sequence[str]) -> pa.StructArray:
    """Build a sparse vector per text, with counts normalized per feature family as in `QualityModel.measures`."""
    flat_indices, frequencies = [], []
    for features, offsets in _Chunk(texts).feature_families():
        unique_indices, counts = np.unique(
            arrays.parent_indices(offsets) << _FEATURE_BITS | features,
            return_counts=True,
        )
        flat_indices.append(unique_indices)
        frequencies.append(counts / np.diff(offsets)[unique_indices >> _FEATURE_BITS])
    unique_indices, inverse = np.unique(
        np.concatenate(flat_indices), return_inverse=True
    )
    rows, columns = np.divmod(unique_indices, 1 << _FEATURE_BITS)
    offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
    return arrays.to_struct_array(
        columns=arrays.to_list_array(columns.astype(np.int32), offsets),
        values=arrays.to_list_array(
            np.bincount(inverse, np.concatenate(frequencies)).astype(np.float32),
            offsets,
        ),
    )
