from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from lobbyflow.llm.queries import simhash_groups
from lobbyflow.llm.simhash import (
    SimHashConfig,
    drop_near_duplicates,
    fingerprint,
    near_duplicate_groups,
    find_spanning_edges,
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


def reference_fingerprint(text: str | None) -> int:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_connected_components(nodes, edges) -> dict:
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        (left, right)
        for left, right in edges
        if component_ids[left] != component_ids[right]
    ]:
        for left, right in unmerged_edges:
            component_ids[left] = component_ids[right] = min(
                component_ids[left], component_ids[right]
            )
    return component_ids


def brute_force_similar_pairs(fingerprints: dict, max_distance: int = 3) -> list[tuple]:
    pairs = combinations(fingerprints.items(), 2)
    return [
        (left, right)
        for (left, a), (right, b) in pairs
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def test_fingerprints_match_reference(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "A b C",
        "a B c d",
        "a b c " * 9,
        generate_text(1, 150_000),
    ]
    actual = column(
        create_corpus(spark, texts).withColumn("print", fingerprint(3)), "print"
    )
    assert [value % 2**64 for value in actual] == [
        reference_fingerprint(text) for text in texts
    ]


@pytest.mark.parametrize(
    "method",
    [
        SimHashConfig(),
        SimHashConfig(max_cell_size=24),
        SimHashConfig(max_distance=4),
        SimHashConfig(max_distance=2, segments=3),
    ],
)
def test_spanning_edges_produce_same_components_as_brute_force(strained_spark, method):
    rng, values = random.Random(10), {0, 1 << 63, 2**64 - 1}
    for _ in range(30):
        value = rng.getrandbits(64)
        for _ in range(12):
            values.add(
                value := value
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
            )
    values |= {
        value ^ rng.getrandbits(19) << 45 ^ rng.getrandbits(1) for _ in range(500)
    }
    signed_values = {value - (value >> 63 << 64) for value in values}

    fingerprints_df = create_documents(
        strained_spark, [(value,) for value in signed_values], "fingerprint BIGINT"
    )
    expected = reference_connected_components(
        signed_values,
        brute_force_similar_pairs(
            {value: value for value in signed_values}, method.max_distance
        ),
    )
    assert (
        reference_connected_components(
            signed_values, find_spanning_edges(fingerprints_df, method).collect()
        )
        == expected
    )


def test_edge_count_is_bounded_for_dense_component(spark):
    edges = find_spanning_edges(
        spark.range(4096).toDF("fingerprint"), SimHashConfig()
    ).collect()
    assert set(reference_connected_components(range(4096), edges).values()) == {0}
    assert len(edges) < 4 * 4096


@pytest.mark.parametrize("session", ["spark", "strained_spark"])
def test_deduplication_keeps_one_row_per_group(request, session):
    long_text = generate_text(2, 3000)
    unique_rows = [
        (1, long_text, "a"),
        (2, None, "a"),
        (7, generate_text(3, 30), "a"),
        (7, generate_text(4, 30), "a"),
        (None, generate_text(5, 30), "a"),
    ]
    duplicate_rows = [
        (3, f"{long_text} end", "b"),
        (None, long_text, "b"),
        (4, " ", "b"),
        unique_rows[2],
        unique_rows[4],
    ]
    rows = [
        *duplicate_rows,
        *unique_rows,
        *((doc_id, long_text.upper(), "b") for doc_id in range(100, 200)),
    ]
    docs_df = create_documents(
        request.getfixturevalue(session),
        rows,
        "doc_id BIGINT, text STRING, source STRING",
    )
    assert Counter(map(tuple, drop_near_duplicates(docs_df).collect())) == Counter(
        unique_rows
    )
    assert Counter(
        row.component_id for row in near_duplicate_groups(docs_df).collect()
    ) == {1: 103, 2: 2, 7: 3, None: 2}


def test_simhash_groups_match_brute_force(spark, sample_dir):
    fingerprints = {
        i: reference_fingerprint(text)
        for i, text in select(sample_dir, "SELECT doc_id, text FROM documents")
    }
    component_ids = reference_connected_components(
        fingerprints, brute_force_similar_pairs(fingerprints)
    )
    expected = [
        (doc_id, f"{value:016x}", component_ids[doc_id])
        for doc_id, value in sorted(fingerprints.items())
    ]
    assert sorted(simhash_groups(spark, sample_dir).collect()) == expected
