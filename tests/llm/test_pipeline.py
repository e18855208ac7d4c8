from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Row

import corpus_pipeline
from lobbyflow.llm.queries import BENCHMARK, DOCUMENTS, LABELS
from tests.llm.support import create_documents, select, split_words
from tests.llm.test_mixing import assert_near_targets
from tests.llm.test_simhash import (
    brute_force_similar_pairs,
    reference_connected_components,
    reference_fingerprint,
)


def test_each_stage_processes_full_output_of_previous_stage(
    spark, sample_dir, tmp_path
):
    result_df = corpus_pipeline.run(spark, sample_dir, str(tmp_path))
    stage_dfs = [
        spark.read.parquet(str(stage_dir / "attempt-1"))
        for stage_dir in sorted(tmp_path.iterdir())
    ]
    raw_df = DOCUMENTS.read(spark, sample_dir)
    assert [stage_df.dtypes for stage_df in stage_dfs[:-1]] == [raw_df.dtypes] * 4
    non_toxic, deduplicated, decontaminated, mixed, sharded = (
        stage_df.collect() for stage_df in stage_dfs
    )

    assert set(non_toxic) < set(raw_df.collect())
    retained_ids = {row.doc_id for row in non_toxic}
    outcomes = Counter(
        (toxic, i in retained_ids)
        for i, toxic in select(sample_dir, "SELECT doc_id, toxic FROM labels")
    )
    assert (
        outcomes[1, False] > 4 * outcomes[1, True]
        and outcomes[0, True] > 100 * outcomes[0, False]
    )

    fingerprints = {row.doc_id: reference_fingerprint(row.text) for row in non_toxic}
    representative_ids = set(
        reference_connected_components(
            fingerprints, brute_force_similar_pairs(fingerprints)
        ).values()
    )
    assert sorted(deduplicated) == sorted(
        row for row in non_toxic if row.doc_id in representative_ids
    )

    benchmark_items = [
        text for [text] in select(sample_dir, "SELECT text FROM benchmark")
    ]
    assert sorted(decontaminated) == sorted(
        row
        for row in deduplicated
        if not any(item in row.text for item in benchmark_items)
    )
    assert len(non_toxic) > len(deduplicated) > len(decontaminated)

    assert set(mixed) < set(decontaminated)
    copy_counts = Counter(mixed)
    assert_near_targets(
        [
            Row(
                source=row.source,
                size=len(split_words(row.text)),
                copies=copy_counts[row],
            )
            for row in decontaminated
        ]
    )

    assert Counter(row[:-2] for row in sharded) == Counter(map(tuple, mixed))
    assert {row.shard for row in sharded} == set(range(40)) and sorted(
        result_df.collect()
    ) == sorted(sharded)
    for shard, row_count in Counter(row.shard for row in sharded).items():
        files = sorted(
            (tmp_path / "5-sharding" / "attempt-1" / f"shard={shard}").glob("*.parquet")
        )
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(row_count))


def test_resume_reruns_only_failed_stage(spark, sample_dir, tmp_path, monkeypatch):
    calls = []

    def create_stage(name: str, condition: str):
        return name, lambda _spark, docs_df, _data_dir: calls.append(
            name
        ) or docs_df.where(condition)

    first_stage = create_stage("first", "doc_id < 10")
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [first_stage, create_stage("second", "assert_true(doc_id < 0) IS NULL")],
    )
    with pytest.raises(Exception, match="is not true"):
        corpus_pipeline.run(spark, sample_dir, str(tmp_path))
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [first_stage, create_stage("second", "doc_id > 6")]
    )
    with pytest.raises(FileExistsError):
        corpus_pipeline.run(spark, sample_dir, str(tmp_path))
    assert (
        corpus_pipeline.run(spark, sample_dir, str(tmp_path), resume=True).count() == 3
    )
    assert calls == ["first", "second", "second"]


@pytest.mark.parametrize("rows", [[], [(None,) * 5] * 3], ids=["empty", "nulls"])
def test_empty_or_all_null_corpus_produces_no_rows(spark, tmp_path, rows):
    for table, table_rows in ((DOCUMENTS, rows), (LABELS, []), (BENCHMARK, [])):
        create_documents(spark, table_rows, table.schema).write.parquet(
            table.path(tmp_path)
        )
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.collect() == [] and result_df.dtypes[-2:] == [
        ("slot", "bigint"),
        ("shard", "int"),
    ]
