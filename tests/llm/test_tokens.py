from __future__ import annotations

import random
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, explode, lit, sequence
from tokenizers import Tokenizer

from lobbyflow.llm import tokens
from lobbyflow.llm.bpe import PrefixCounter
from lobbyflow.llm.queries import token_counts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_corpus,
    generate_text,
    select,
    tokenizer_file,
)

FRAGMENTS = [
    *" \n\t\r 　\x1c\x85'!.-<|>1٣aAé日😀",
    *"'s 't 're 've 'm 'll 'd 'r 'l 'S the ing aaa === <|endoftext|> <|endof".split(),
    "  ",
    "\n\n",
]


@pytest.fixture(scope="module")
def counter() -> PrefixCounter:
    return PrefixCounter(Path(tokenizer_file()).read_text(encoding="utf-8"))


@pytest.fixture(scope="module")
def encoded_lengths():
    tokenizer = Tokenizer.from_file(tokenizer_file())
    return lambda texts: [
        len(encoding)
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]


def prefixes(text: str) -> list[str]:
    return [text[:end] for end in range(1, len(text) + 1)]


@settings(max_examples=150, deadline=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_prefix_counts_match_reference_tokenizer(counter, encoded_lengths, texts):
    assert counter(texts).to_pylist() == [
        encoded_lengths(prefixes(text)) for text in texts
    ]


def test_batched_prefix_counts_match_reference_tokenizer(counter, encoded_lengths):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices([*FRAGMENTS, *generate_text(seed, 9).split()], k=25))
        for seed in range(400)
    ]
    texts += [char * length for char in "a=\n" for length in (2, 3, 5, 70)]
    assert counter(texts).to_pylist() == [
        encoded_lengths(prefixes(text)) for text in texts
    ]


def test_counts_edge_case_and_long_texts_without_truncation(spark, encoded_lengths):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 400_000), "ab" * 30_000]
    counts_df = create_corpus(spark, texts).withColumn(
        "counts", tokens.prefix_token_counts(tokenizer_file())
    )
    actual = dict(counts_df.select("doc_id", tokens.token_count("counts")).collect())
    assert actual == dict(enumerate(encoded_lengths([text or "" for text in texts])))


def test_truncation_and_prefix_lookup_use_stored_counts(spark, encoded_lengths):
    text = "They're   reconsidering the internationalization\n\n of 😀 things"
    counts = [0, *encoded_lengths(prefixes(text))]
    assert counts != sorted(counts)
    result_df = (
        create_corpus(spark, [text, None])
        .withColumn("counts", tokens.prefix_token_counts(tokenizer_file()))
        .withColumn("n", explode(sequence(lit(0), lit(len(text) + 2))))
        .withColumn("truncated", tokens.truncate_to_tokens("text", "counts", col("n")))
        .select("doc_id", "n", "truncated", tokens.tokens_in_prefix("counts", col("n")))
    )
    for doc_id, n, truncated, prefix_tokens in result_df.collect():
        max_prefix_length = max(end for end, count in enumerate(counts) if count <= n)
        assert (truncated, prefix_tokens) == (
            (None, 0)
            if doc_id
            else (text[:max_prefix_length], counts[min(n, len(text))])
        )


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="prefix counts"):
        tokens.prefix_token_counts(tokenizer_file("word_bpe_49k.json"))


def test_token_counts_match_reference_tokenizer(spark, sample_dir, encoded_lengths):
    ids, texts = zip(
        *select(sample_dir, "SELECT doc_id, text FROM documents ORDER BY doc_id")
    )
    expected = [
        (i, len(text.encode()), n, n > 512)
        for i, text, n in zip(ids, texts, encoded_lengths(list(texts)))
    ]
    actual = sorted(token_counts(spark, sample_dir).collect())
    assert [row[:4] for row in actual] == expected
    assert (
        max(
            encoded_lengths(
                [text[: row.chars_within_limit] for text, row in zip(texts, actual)]
            )
        )
        == 512
    )
