from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, groupby, pairwise

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from lobbyflow.llm import sharding
from lobbyflow.llm.queries import shard_plan
from lobbyflow.llm.sharding import with_shards, shard_and_write
from tests.llm.support import EDGE_CASE_TEXTS, create_corpus, create_documents, select


def optimal_max_shard_size(sizes: list[int], num_shards: int) -> int:
    """Minimize the largest shard size by dynamic programming over all positions of the last boundary."""
    prefix_sums = best = np.array([0, *accumulate(sizes)])
    for _ in range(num_shards - 1):
        best = np.array(
            [
                np.maximum(best[: n + 1], prefix_sums[n] - prefix_sums[: n + 1]).min()
                for n in range(len(prefix_sums))
            ]
        )
    return best[-1]


def validate_and_measure_shards(
    rows: list, size_fn, group_key_fn
) -> tuple[Counter, list[int]]:
    """Assert that slots are contiguous and no group is split, then return shard sizes and ordered group sizes."""
    rows = sorted(rows, key=lambda row: (row.shard, row.slot))
    shard_sizes = Counter()
    shards_by_group = defaultdict(set)
    for shard, shard_rows in groupby(rows, lambda row: row.shard):
        for slot, row in enumerate(shard_rows):
            assert row.slot == slot
            shard_sizes[shard] += size_fn(row)
            shards_by_group[group_key_fn(row)].add(shard)
    group_sizes = [
        sum(map(size_fn, group_rows)) for _, group_rows in groupby(rows, group_key_fn)
    ]
    assert (
        len(group_sizes)
        == len(shards_by_group)
        == sum(map(len, shards_by_group.values()))
    )
    return shard_sizes, group_sizes


def validate_and_measure_text_shards(rows: list) -> tuple[Counter, list[int]]:
    return validate_and_measure_shards(
        rows,
        lambda row: len((row.text or "").encode()) + 16,
        lambda row: row.text or "",
    )


@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.integers(1, 9) | st.integers(1, 200), min_size=1, max_size=25),
    st.integers(1, 8),
)
def test_boundaries_are_optimal_with_no_empty_shards(sizes, num_shards):
    boundaries = sharding._KeyDistribution(
        [sharding._KeyRange(key, key, size) for key, size in enumerate(sizes)],
        num_shards,
    ).cuts()
    shard_sizes = [
        sum(sizes[start:end]) for start, end in pairwise([0, *boundaries, len(sizes)])
    ]
    assert len(shard_sizes) == min(num_shards, len(sizes)) and min(shard_sizes) > 0
    assert max(shard_sizes) == optimal_max_shard_size(sizes, num_shards)


@pytest.mark.parametrize("tolerance", [0.0, 0.05])
def test_boundary_search_does_not_collect_all_groups(spark, monkeypatch, tolerance):
    collected_ranges = []
    original_split = sharding._split
    monkeypatch.setattr(sharding, "_SPLITS_PER_STEP", 8)
    monkeypatch.setattr(sharding, "_RANGES_PER_STEP", 64)
    monkeypatch.setattr(
        sharding,
        "_split",
        lambda *args: collected_ranges.append(original_split(*args))
        or collected_ranges[-1],
    )
    rng = random.Random(9)
    docs_df = create_documents(
        spark,
        [(n, int(rng.lognormvariate(5, 1)) + 1) for n in range(4000)],
        "doc_id BIGINT, n BIGINT",
    )
    rows = with_shards(docs_df, 5, col("n"), col("doc_id"), tolerance).collect()
    shard_sizes, group_sizes = validate_and_measure_shards(
        rows, lambda row: row.n, lambda row: row.doc_id
    )
    assert max(shard_sizes.values()) <= optimal_max_shard_size(group_sizes, 5) * (
        1 + tolerance
    )
    assert (
        max(map(len, collected_ranges)) <= 64 and sum(map(len, collected_ranges)) < 800
    )


def test_skewed_group_is_isolated_and_other_shards_are_balanced(strained_spark):
    texts = [*(f"text {i:04}" for i in range(1400)), *["the same."] * 700]
    shard_sizes, _ = validate_and_measure_text_shards(
        with_shards(create_corpus(strained_spark, texts), 20).collect()
    )
    *other_sizes, largest_size = sorted(shard_sizes.values())
    assert (
        largest_size == 700 * 25
        and len(other_sizes) == 19
        and max(other_sizes) < 1.1 * sum(other_sizes) / 19
    )


def test_handles_edge_case_rows_with_fewer_groups_than_shards(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "one"),
        (None, "one"),
        (99, "y" * 3_000_000),
    ]
    sharded_rows = with_shards(create_documents(spark, rows), 40).collect()
    shard_sizes, group_sizes = validate_and_measure_text_shards(sharded_rows)
    assert Counter(row[:2] for row in sharded_rows) == Counter(rows)
    assert sorted(shard_sizes) == list(range(len(group_sizes)))


def test_written_shards_are_sorted_by_slot(strained_spark, tmp_path):
    shard_and_write(
        create_corpus(strained_spark, map(str, range(100, 1000))),
        str(tmp_path / "shards"),
        3,
    )
    for shard in range(3):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        assert len(files) > 1
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(300))


def test_shard_plan_is_optimal_for_its_group_order(spark, sample_dir):
    texts = dict(select(sample_dir, "SELECT doc_id, encode(text) FROM documents"))
    rows = shard_plan(spark, sample_dir).collect()
    expected = {
        doc_id: (len(text) + 16, zlib.crc32(text), "bytes", None)
        for doc_id, text in texts.items()
    }
    assert {
        row.doc_id: (row.size, row.text_crc32, row.law, row.grown_shard) for row in rows
    } == expected
    shard_sizes, group_sizes = validate_and_measure_shards(
        rows, lambda row: row.size, lambda row: texts[row.doc_id]
    )
    assert sorted(shard_sizes) == list(range(40)) and max(
        shard_sizes.values()
    ) == optimal_max_shard_size(group_sizes, 40)
