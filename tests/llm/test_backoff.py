from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from lobbyflow.llm import backoff
from lobbyflow.llm.arrays import lengths_to_offsets
from lobbyflow.llm.backoff import backoff_scores
from lobbyflow.llm.definitions import definition
from lobbyflow.llm.queries import language_model_scores
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    column,
    create_corpus,
    create_documents,
    generate_text,
    select,
    split_words,
)


def reference_scores(
    texts: list[str | None], order: int, discount: float
) -> list[float]:
    def count_ngrams(words: list[str]) -> Counter:
        return Counter(
            tuple(words[i : i + n])
            for n in range(1, order + 1)
            for i in range(len(words) - n + 1)
        )

    corpus_counts = sum((count_ngrams(split_words(text)) for text in texts), Counter())
    corpus_counts[()] = sum(len(split_words(text)) for text in texts)

    def score_document(words: list[str]) -> float:
        doc_counts = count_ngrams(words) + Counter({(): len(words)})

        def likelihood(ngram: tuple) -> float:
            if not ngram:
                return 1 / max(corpus_counts[()] - doc_counts[()], 1)
            if count := corpus_counts[ngram] - doc_counts[ngram]:
                return count / (corpus_counts[ngram[:-1]] - doc_counts[ngram[:-1]])
            return discount * likelihood(ngram[1:])

        end_offsets = range(1, len(words) + 1)
        return sum(
            math.log10(likelihood(tuple(words[max(end - order, 0) : end])))
            for end in end_offsets
        )

    return [score_document(split_words(text)) for text in texts]


def test_scores_match_hand_computed_example(spark):
    first, _, _, empty = sorted(
        backoff_scores(
            create_corpus(spark, ["a b c d x", "a b c", "c d", None])
        ).collect()
    )
    # In the other documents, a is 1 of 5 words, b and c always follow, d follows c half the time, and x is unseen.
    likelihood = 1 / 5 * 1 * 1 * (0.4 * 1 / 2) * (0.4**3 / 5)
    assert first == pytest.approx(
        (0, 5, 1, 1, math.log10(likelihood), likelihood ** (-1 / 5))
    )
    assert empty == (3, 0, 0, 0, 0.0, None)


@pytest.mark.parametrize("order, block_bytes", [(1, 400), (3, 400), (5, 1 << 23)])
def test_scores_match_reference_regardless_of_block_size(spark, order, block_bytes):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed % 50, 40) for seed in range(70)),
        "ka " * 500,
        generate_text(1, 30_000),
        "",
        None,
    ]
    scores = backoff_scores(create_corpus(spark, texts), order, 0.3, block_bytes)
    assert column(scores, "log10_score") == pytest.approx(
        reference_scores(texts, order, 0.3)
    )


@pytest.mark.parametrize(
    "model",
    [[*(generate_text(seed, 300) for seed in range(8)), None, "one", "one"], []],
)
def test_separate_model_excludes_scored_documents_from_counts(spark, model):
    texts = [*EDGE_CASE_TEXTS, generate_text(3, 300), *[generate_text(50, 80)] * 3]
    model_docs = create_documents(spark, [(text,) for text in model], "text STRING")
    scores = backoff_scores(
        create_corpus(spark, texts), block_bytes=400, model_docs=model_docs
    )
    assert column(scores, "log10_score") == pytest.approx(
        [reference_scores([text, *model], 3, 0.4)[0] for text in texts]
    )


def test_leave_one_out_excludes_own_row_but_counts_duplicates(spark):
    original_setting = spark.conf.get("spark.sql.requireAllClusterKeysForCoPartition")
    assert backoff_scores(create_documents(spark, [(None, "a b c")])).first()[:4] == (
        None,
        3,
        3,
        0,
    )
    assert [
        row[:4]
        for row in backoff_scores(create_documents(spark, [(1, "a b c")] * 2)).collect()
    ] == [(1, 3, 0, 1)] * 2
    assert (
        spark.conf.get("spark.sql.requireAllClusterKeysForCoPartition")
        == original_setting
    )


@given(st.lists(st.lists(st.integers(0, 2**63 - 1) | st.integers(0, 300))))
def test_varint_encoding_round_trips(sequences):
    encoded = backoff._encode_varints(
        np.array(sum(sequences, []), np.int64),
        lengths_to_offsets([len(seq) for seq in sequences]),
    )
    assert [
        backoff._decode_varints(value).tolist() for value in encoded.to_pylist()
    ] == sequences


def test_job_matches_sql_definition(spark, sample_dir):
    expected = sorted(select(sample_dir, definition("language_model_scores")))
    assert sorted(language_model_scores(spark, sample_dir).collect()) == [
        pytest.approx(row) for row in expected
    ]
