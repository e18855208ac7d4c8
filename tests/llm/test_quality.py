from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from lobbyflow.llm import quality
from lobbyflow.llm.quality import QualityModel, train_quality_model, with_quality
from lobbyflow.llm.queries import DOCUMENTS, LABELS, quality_verdicts
from lobbyflow.llm.training import (
    SparseExamples,
    SampleLimits,
    fit_calibration,
    sigmoid,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    column,
    create_corpus,
    create_documents,
    generate_text,
    select,
    split_words,
)

NUM_FEATURES = 1 << 18
ACCEPT_ALL_MODEL = QualityModel(np.zeros(NUM_FEATURES), 3.0)


def reference_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        sum(line in lines[:i] for i, line in enumerate(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def test_metrics_match_reference(spark):
    rng = random.Random(4)
    random_texts = [
        "".join(rng.choices(["a ", "b ", "é# ", "\n", "\t", "|"], k=size))
        for size in range(150)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c",
        "a b c",
        *random_texts,
        generate_text(1, 120_000),
    ]
    column_names = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    actual = sorted(
        with_quality(create_corpus(spark, texts), ACCEPT_ALL_MODEL)
        .select(column_names)
        .collect()
    )
    assert [row[1:] for row in actual] == [reference_metrics(text) for text in texts]


def test_thresholds_are_inclusive(spark):
    def generate_distinct_words(count: int) -> str:
        return " ".join(f"w{i}" for i in range(count))

    docs_df = create_corpus(
        spark,
        [
            generate_distinct_words(49),
            generate_distinct_words(50),
            generate_distinct_words(25) + " x" * 25,
            generate_distinct_words(25) + " x" * 26,
        ],
    )
    assert column(
        with_quality(docs_df, QualityModel(np.zeros(NUM_FEATURES), 0.0)), "kept"
    ) == [False, True, True, False]
    assert not any(
        column(
            with_quality(docs_df, QualityModel(np.zeros(NUM_FEATURES), -0.01)), "kept"
        )
    )


def test_scoring_and_training_use_same_features():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        "so so so",
        "so",
        generate_text(1, 300),
    ]
    model = QualityModel(np.random.default_rng(5).normal(size=NUM_FEATURES), 0.25)
    table = pa.Table.from_struct_array(quality._feature_vectors(texts)).append_column(
        "label", [[0] * len(texts)]
    )
    expected = sigmoid(
        SparseExamples(table, NUM_FEATURES).margins(model.weights) + model.bias
    )
    assert [
        model.measures([text])[0]["quality"].as_py() for text in texts
    ] == pytest.approx(expected, abs=1e-6)


def test_calibration_recovers_slope_and_intercept():
    rng = np.random.default_rng(6)
    margins = rng.normal(size=50_000) * 10
    labels = rng.random(len(margins)) < sigmoid(0.2 * margins - 1)
    assert fit_calibration(margins, labels.astype(float)) == pytest.approx(
        (0.2, -1), abs=0.04
    )


def test_model_is_accurate_and_calibrated_on_held_out_labels(spark, large_sample_dir):
    docs_df = DOCUMENTS.read(spark, large_sample_dir)
    labels_df = LABELS.read(spark, large_sample_dir)
    model = train_quality_model(
        docs_df, labels_df.where("doc_id % 2 = 0"), SampleLimits(rows=1500)
    )
    held_out_df = docs_df.join(
        labels_df.where("doc_id % 2 = 1").selectExpr("doc_id", "quality AS good"),
        "doc_id",
    )
    true_labels, probabilities = np.array(
        with_quality(held_out_df, model).select("good", "quality").collect()
    ).T
    assert np.mean((probabilities >= 0.5) == true_labels) > 0.98
    assert abs(probabilities.mean() - true_labels.mean()) < 0.02


@pytest.mark.parametrize(
    "labels, ordered",
    [([], False), ([(0, 1), (1, None)], False), ([(0, 1), (1, 0)], True)],
)
def test_training_handles_empty_and_tiny_samples(spark, labels, ordered):
    docs_df = create_corpus(spark, [generate_text(1, 60), "### $$$ " * 30])
    model = train_quality_model(
        docs_df, create_documents(spark, labels, "doc_id BIGINT, quality INT")
    )
    good_score, bad_score = column(with_quality(docs_df, model), "quality")
    assert good_score > 0.5 > bad_score if ordered else good_score == bad_score == 0.5


def test_quality_verdicts_match_reference_metrics_and_labels(spark, sample_dir):
    texts = dict(select(sample_dir, "SELECT doc_id, text FROM documents"))
    labels = dict(select(sample_dir, "SELECT doc_id, quality FROM labels"))
    rows = quality_verdicts(spark, sample_dir).collect()
    assert {row.doc_id: row[1:7] for row in rows} == {
        doc_id: reference_metrics(text) for doc_id, text in texts.items()
    }
    assert not any(row.kept and row.base_failed for row in rows)
    label_matches = [
        row.kept == labels[row.doc_id]
        for row in rows
        if row.doc_id in labels and not row.base_failed
    ]
    assert np.mean(label_matches) > 0.98
