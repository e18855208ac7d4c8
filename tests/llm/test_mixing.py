from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import cycle

import pytest
from pyspark.sql.functions import col, lit

from lobbyflow.llm.mixing import MixConfig, mixed, with_copy_counts
from lobbyflow.llm.queries import source_mix
from tests.llm.support import create_documents, select, split_words
from tests.support.results import get_physical_plan

SCHEMA = "doc_id BIGINT, text STRING, source STRING"


def reference_targets(
    sizes: dict, weights: dict, total_budget: float, max_copies: int = 3
) -> dict:
    capped_targets: dict = {}
    while True:
        uncapped_weight = sum(
            weight for source, weight in weights.items() if source not in capped_targets
        )
        size_per_weight = (
            (total_budget - sum(capped_targets.values())) / uncapped_weight
            if uncapped_weight
            else 0
        )
        targets = {
            source: size_per_weight * weight for source, weight in weights.items()
        } | capped_targets
        newly_capped = {
            source: max_copies * sizes[source]
            for source, target in targets.items()
            if target > max_copies * sizes[source]
        }
        if not newly_capped:
            return targets
        capped_targets |= newly_capped


def assert_near_targets(
    rows: list, weights: dict | None = None, budget: float = 1.0
) -> None:
    rows_by_source = defaultdict(list)
    for row in rows:
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    default_weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([5, 2, 1])
        )
    )
    weights = (
        {source: weights.get(source, 0) for source in sizes}
        if weights
        else default_weights
    )
    for source, target in reference_targets(
        sizes, weights, budget * sum(sizes.values())
    ).items():
        source_rows = rows_by_source[source]
        if "target" in source_rows[0]:
            assert all(
                row.source_size == sizes[source] and row.target == pytest.approx(target)
                for row in source_rows
            )
        assert (
            abs(sum(row.size * row.copies for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2 + 1e-6
        )
        copy_counts = {row.copies for row in source_rows}
        assert max(copy_counts) <= min(min(copy_counts) + 1, 3)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(8)
    sources = ["hot"] * 12 + ["b", "b", "Z", "", "é", "￿", "😀", None, None]
    random_rows = [
        (doc_id, "w " * rng.randint(0, 60), rng.choice(sources))
        for doc_id in range(900)
    ]
    edge_case_rows = [
        (None, "a b", "b"),
        (5, "a b", "b"),
        (5, "a b", "b"),
        (901, None, "void"),
        (902, "w " * 3, "A"),
    ]
    return [*random_rows, *edge_case_rows, (903, "w " * 30_000, "long")]


def test_targets_are_redistributed_and_met_regardless_of_partitioning(
    spark, strained_spark, rows
):
    baseline_rows = with_copy_counts(
        create_documents(spark, rows, SCHEMA), MixConfig((5, 2, 1))
    ).collect()
    assert len(baseline_rows) == len(rows) and all(
        row.size == len(split_words(row.text)) for row in baseline_rows
    )
    assert_near_targets(baseline_rows)
    assert any(row.target == 3 * row.source_size > 0 for row in baseline_rows)
    repartitioned_df = with_copy_counts(
        create_documents(strained_spark, rows[::-1], SCHEMA).repartition(5),
        MixConfig((5, 2, 1)),
    )
    assert Counter(repartitioned_df.collect()) == Counter(baseline_rows)


def test_meets_targets_when_source_count_exceeds_task_capacity(strained_spark):
    rows = [
        (doc_id, "w " * (1 + doc_id % 40), f"site{doc_id % 300}")
        for doc_id in range(400)
    ]
    assert_near_targets(
        with_copy_counts(
            create_documents(strained_spark, rows, SCHEMA), MixConfig((5, 2, 1))
        ).collect()
    )


@pytest.mark.parametrize("budget", [0.3, 10])
def test_applies_named_weights_and_replicates_rows_by_copy_count(spark, rows, budget):
    docs_df = create_documents(spark, rows, SCHEMA)
    config = MixConfig({"hot": 1, None: 2, "absent": 9}, budget)
    planned_rows = with_copy_counts(docs_df, config).collect()
    assert_near_targets(planned_rows, config.weights, budget)
    assert Counter(map(tuple, mixed(docs_df, config).collect())) == Counter(
        row[:3] for row in planned_rows for _ in range(row.copies)
    )


def test_inclusion_rate_is_proportional_to_priority_at_fixed_sample_size(spark):
    docs_df = spark.range(30_000).selectExpr(
        "id AS doc_id", "'s' AS source", "id % 4 AS rating"
    )

    def sample(seed: int) -> set:
        return set(
            mixed(
                docs_df,
                MixConfig([1], 0.3, seed=seed),
                size=lit(1),
                priority=col("rating"),
            ).collect()
        )

    first_sample, second_sample = sample(1), sample(2)
    assert (
        len(first_sample) == len(second_sample) == 9000
        and first_sample != second_sample
    )
    counts_by_rating = Counter(row.rating for row in first_sample)
    assert [counts_by_rating[rating] / 7500 for rating in range(4)] == pytest.approx(
        [0, 0.2, 0.4, 0.6], abs=0.02
    )


def test_source_mix_meets_targets_without_python_udfs(spark, sample_dir):
    result_df = source_mix(spark, sample_dir)
    rows = result_df.collect()
    assert_near_targets(rows)
    sizes = {
        doc_id: len(split_words(text))
        for doc_id, text in select(sample_dir, "SELECT doc_id, text FROM documents")
    }
    assert {row.doc_id: row.size for row in rows} == sizes
    assert all(row.taken == row.size * row.copies for row in rows)
    assert "Python" not in get_physical_plan(
        result_df
    ) and "Arrow" not in get_physical_plan(result_df)
