"""Tests for toxicity scoring. All texts and insults here are synthetic test data."""

from __future__ import annotations

import random
import zlib
from itertools import product

import pytest

from lobbyflow.llm import deobfuscation
from lobbyflow.llm.queries import DOCUMENTS, LABELS, is_held_out, toxicity_scores
from lobbyflow.llm.toxicity import (
    TOXICITY_THRESHOLD,
    drop_toxic,
    train_toxicity_model,
    with_toxicity,
)
from lobbyflow.llm.training import SampleLimits, collect_examples, labelled_sample
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    column,
    create_corpus,
    create_documents,
    generate_text,
    select,
)

INSULTS = ["idiot", "stupid", "loser", "worthless"]
OBFUSCATED_INSULTS = {
    "1d10t": "idiot",
    "id!ot": "idiot",
    "L0$ER": "loser",
    "worthle$$": "worthless",
    "s t u p i d": "stupid",
    "i.d.i.o.t": "idiot",
    "l - o - s - e - r": "loser",
    "stu pid": "stupid",
    "id​iot": "idiot",
    "stuuuuupid": "stupid",
    "idioot": "idiot",
    "5 t u u p 1 d": "stupid",
    "1 0 $ 3 r": "loser",
    "idio7": "idiot",
    "ｉｄｉｏｔ": "idiot",
}


def create_labels(spark, rows):
    return create_documents(spark, rows, "doc_id BIGINT, toxic INT")


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(2)
    labels = [i % 4 == 0 for i in range(1200)]
    words = [rng.choice(INSULTS) if is_toxic else "hello" for is_toxic in labels]
    texts = [
        f"{generate_text(i, 20)} {word} {generate_text(-i, 20)}"
        for i, word in enumerate(words)
    ]
    return train_toxicity_model(
        create_corpus(spark, texts), create_labels(spark, enumerate(map(int, labels)))
    )


def test_restores_obfuscated_words(model):
    restored = model.restorer(
        [f"Kalo {obfuscated}, mi ner" for obfuscated in OBFUSCATED_INSULTS]
    )
    assert restored == [f"kalo {word}, mi ner" for word in OBFUSCATED_INSULTS.values()]


def test_unobfuscated_text_is_only_lowercased(spark, model):
    texts = ["Hello kalo! Mi 1984, 3.50 $ | tu!!", "ka lo mi\nner", "", None]
    restored_df = create_corpus(spark, texts).withColumn(
        "restored", deobfuscation.deobfuscate_text(model.restorer)
    )
    assert column(restored_df, "restored") == [(text or "").lower() for text in texts]


def test_decoding_finds_minimum_cost_path(model):
    def compute_path_costs(choices):
        states = [(0, 0)]
        for candidate, edit_cost in choices:
            symbol = deobfuscation._symbol_id(candidate) if candidate else None
            states = [
                (next_context, cost + edit_cost + transition_cost)
                for context, cost in states
                for _, next_context, transition_cost in model.restorer._moves(
                    context, candidate, symbol
                )
            ]
        return [cost for _, cost in states]

    rng = random.Random(3)
    for span in ["".join(rng.choices("il1|0o$s .t", k=7)) for _ in range(60)]:
        lattice = [*deobfuscation.build_lattice(span), [(" ", 0)]]
        assert model.restorer.decode(span)[0] == min(
            min(compute_path_costs(choices)) for choices in product(*lattice)
        )


def test_detects_obfuscated_insults_regardless_of_text_length(spark, model):
    filler = generate_text(7, 100_000)
    toxic_texts = [
        *(f"kalo {obfuscated} ner" for obfuscated in OBFUSCATED_INSULTS),
        f"{filler} 1d10t",
    ]
    clean_texts = [filler, "kalo hello ner", "1 a " * 3000, *EDGE_CASE_TEXTS]
    docs_df = create_corpus(spark, toxic_texts + clean_texts)
    scores = column(with_toxicity(docs_df, model), "toxicity")
    assert [score >= TOXICITY_THRESHOLD for score in scores] == [True] * len(
        toxic_texts
    ) + [False] * len(clean_texts)
    assert all(0 <= score <= 1 for score in scores)
    assert column(drop_toxic(docs_df, model), "text") == clean_texts


@pytest.mark.parametrize(
    "labels", [[], [(0, 1), (1, 1)], [(0, 0), (1, None), (None, 1)]]
)
def test_scores_default_to_half_when_a_class_is_missing(spark, labels):
    docs_df = create_corpus(spark, ["kalo idiot", None])
    assert column(
        with_toxicity(
            docs_df, train_toxicity_model(docs_df, create_labels(spark, labels))
        ),
        "toxicity",
    ) == [0.5, 0.5]


def test_training_sample_is_bounded_and_excludes_duplicates_and_invalid_labels(spark):
    docs_df = create_documents(
        spark,
        [
            (1, "a"),
            (1, "b"),
            (2, "c"),
            (3, "d"),
            (4, None),
            (None, "e"),
            (5, "f"),
            (7, None),
        ],
    )
    labels_df = create_labels(
        spark,
        [
            (1, 1),
            (1, 1),
            (2, 0),
            (2, 1),
            (3, None),
            (4, 0),
            (None, 1),
            (5, 7),
            (6, 1),
            (7, 0),
        ],
    )
    sample_df = labelled_sample(docs_df, labels_df, "toxic", SampleLimits(rows=10))
    assert sorted(sample_df.select("label", "text").collect()) == [(0, None), (1, "b")]
    assert (
        labelled_sample(docs_df, labels_df, "toxic", SampleLimits(rows=1)).count() == 1
    )
    assert (
        len(
            collect_examples(
                sample_df.selectExpr("*", "array(1, 2, 3) AS columns"),
                SampleLimits(10, entries=5),
            )
        )
        == 1
    )


def test_toxicity_scores_meet_precision_and_recall_on_held_out_labels(
    spark, large_sample_dir
):
    labels = dict(select(large_sample_dir, "SELECT doc_id, toxic FROM labels"))
    rows = toxicity_scores(spark, large_sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.7) for row in rows)
    outcomes = [
        (labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    true_positives = outcomes.count((1, 1))
    assert true_positives >= 0.99 * (true_positives + outcomes.count((0, 1)))
    # About 5% of these toxic documents contain no word associated with toxicity in the training data.
    assert true_positives >= 0.9 * (true_positives + outcomes.count((1, 0)))


def test_held_out_labels_do_not_affect_scores(spark, sample_dir, tmp_path):
    DOCUMENTS.read(spark, sample_dir).repartition(3).write.parquet(
        DOCUMENTS.path(tmp_path)
    )
    labels_df = LABELS.read(spark, sample_dir)
    labels_df.withColumn(
        "toxic", labels_df.toxic.bitwiseXOR(is_held_out().cast("int"))
    ).write.parquet(LABELS.path(tmp_path))
    assert column(toxicity_scores(spark, str(tmp_path)), "score") == column(
        toxicity_scores(spark, sample_dir), "score"
    )
