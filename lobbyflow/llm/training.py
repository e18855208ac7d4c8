"""Train small logistic regression models on a bounded, deterministic sample of labelled documents."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, min_by, size, xxhash64

from lobbyflow.llm.arrays import lengths_to_offsets, segment_sums
from lobbyflow.llm.simhash import SimHashConfig, fingerprint
from lobbyflow.storage import materialize

_ROWS_PER_BLOCK = 256
_LBFGS_HISTORY_SIZE = 8


@dataclass(frozen=True)
class SampleLimits:
    """Limits on the labelled documents sampled (``rows``) and the feature values collected from them (``entries``)."""

    rows: int
    entries: int = 8_000_000


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, limits: SampleLimits
) -> DataFrame:
    """Return ``text`` and ``label`` for the labelled documents with the lowest ``draw``, a hash of their id.

    Labels other than 0 and 1, null ids and ids with conflicting labels are dropped. If an id has several
    texts, the maximum is used. Texts are deduplicated by SimHash within each label, so heavily
    duplicated documents cannot dominate training.
    """
    sampled_labels = (
        labels.select("doc_id", col(label_col).cast("int").alias("label"))
        .where("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .where("label = highest")
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .select("doc_id", "label", xxhash64("doc_id").alias("draw"))
        .orderBy("draw")
        .limit(limits.rows)
    )
    return (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("draw", "label")
        .agg(F.max("text").alias("text"))
        .withColumn("fingerprint", fingerprint(SimHashConfig.shingle_words))
        .groupBy("fingerprint", "label")
        .agg(F.min("draw").alias("draw"), min_by("text", "draw").alias("text"))
        .drop("fingerprint")
    )


def collect_examples(sample: DataFrame, limits: SampleLimits) -> pa.Table:
    """Collect sample rows to the driver in ``draw`` order, up to ``limits.entries`` feature values in total.

    Each row stores a sparse feature vector in the ``columns`` and ``values`` arrays.
    """
    sample = materialize(sample)
    sizes = (
        sample.select("draw", size("columns").alias("entries"))
        .toArrow()
        .sort_by("draw")
    )
    draws_over_limit = sizes["draw"].to_numpy()[
        np.cumsum(sizes["entries"].to_numpy()) > limits.entries
    ]
    if len(draws_over_limit):
        sample = sample.where(col("draw") < int(draws_over_limit[0]))
    return sample.toArrow().sort_by("draw")


class SparseExamples:
    """Training examples as a sparse matrix, stored in row blocks to limit memory use during multiplication."""

    def __init__(self, table: pa.Table, width: int):
        self.width = width
        self.labels = table["label"].to_numpy().astype(float)
        self._blocks = [
            (
                lengths_to_offsets(pc.list_value_length(block["columns"]).to_numpy()),
                block["columns"].flatten().to_numpy(),
                block["values"].flatten().to_numpy(),
            )
            for block in table.combine_chunks().to_batches(_ROWS_PER_BLOCK)
        ]

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each example's features with ``weights``."""
        products = (
            segment_sums(weights.take(columns) * values, offsets)
            for offsets, columns, values in self._blocks
        )
        return np.concatenate([[], *products])

    def gradient(self, residuals: np.ndarray) -> np.ndarray:
        """Return the sum of the examples' feature vectors, each weighted by its residual."""
        grad, start = np.zeros(self.width), 0
        for offsets, columns, values in self._blocks:
            lengths = np.diff(offsets)
            grad += np.bincount(
                columns,
                np.repeat(residuals[start : start + len(lengths)], lengths) * values,
                self.width,
            )
            start += len(lengths)
        return grad


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def fit_logistic(
    examples: SparseExamples, penalty: float, steps: int, sparse: bool = False
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression with L2 regularization strength ``penalty`` and return its weights and bias.

    With ``sparse``, the square roots of the weights are optimized instead. This keeps the weights
    non-negative and turns the penalty into L1 regularization, which drives uninformative weights to zero.
    """

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        coefs, bias = params[:-1], params[-1]
        loss, residuals = _log_loss(
            examples.margins(coefs**2 if sparse else coefs) + bias, examples.labels
        )
        grad = (
            examples.gradient(residuals) * (2 * coefs if sparse else 1)
            + 2 * penalty * coefs
        )
        return loss + penalty * coefs @ coefs, np.append(grad, residuals.sum())

    solution = _minimize_lbfgs(
        objective, np.append(np.full(examples.width, 0.1 if sparse else 0.0), 0), steps
    )
    return solution[:-1] ** 2 if sparse else solution[:-1], float(solution[-1])


def fit_calibration(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Return the Platt scaling slope and intercept that map held-out margins to log odds (Platt, 1999).

    Targets are smoothed with one pseudo-example per class, so separable data does not give probabilities of 0 or 1.
    """
    positives = labels.sum()
    targets = np.where(
        labels > 0, (positives + 1) / (positives + 2), 1 / (len(labels) - positives + 2)
    )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, residuals = _log_loss(params[0] * margins + params[1], targets)
        return loss, np.array([residuals @ margins, residuals.sum()])

    slope, intercept = _minimize_lbfgs(objective, np.array([1.0, 0.0]), steps=100)
    return float(slope), float(intercept)


def _log_loss(margins: np.ndarray, targets: np.ndarray) -> tuple[float, np.ndarray]:
    return (np.logaddexp(0, margins) - targets * margins).sum(), sigmoid(
        margins
    ) - targets


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    steps: int,
) -> np.ndarray:
    """Minimize ``objective`` using limited-memory BFGS with a backtracking line search."""
    loss, grad = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray, float]] = deque(
        maxlen=_LBFGS_HISTORY_SIZE
    )
    for _ in range(steps):
        direction, alphas = -grad, []
        for param_delta, grad_delta, curvature in reversed(history):
            alphas.append(param_delta @ direction / curvature)
            direction -= alphas[-1] * grad_delta
        direction *= (
            history[-1][2] / (history[-1][1] @ history[-1][1])
            if history
            else 1 / (1 + np.abs(grad).max())
        )
        for param_delta, grad_delta, curvature in history:
            direction += (
                alphas.pop() - grad_delta @ direction / curvature
            ) * param_delta

        while (expected_decrease := -(grad @ direction)) > 1e-9 * (1 + loss):
            new_loss, new_grad = objective(params + direction)
            if new_loss <= loss - 1e-4 * expected_decrease:
                break
            direction /= 2
        else:
            return params
        if (curvature := direction @ (new_grad - grad)) > 0:
            history.append((direction, new_grad - grad, curvature))
        params = params + direction
        loss = new_loss
        grad = new_grad
    return params
