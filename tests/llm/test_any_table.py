"""Test that every operator handles empty tables, invalid UTF-8, edge-case IDs and arbitrary column names."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from lobbyflow.llm.backoff import backoff_scores
from lobbyflow.llm.decontamination import drop_contaminated, with_contamination
from lobbyflow.llm.licenses import with_licenses
from lobbyflow.llm.mixing import MixConfig, mixed, with_copy_counts
from lobbyflow.llm.quality import train_quality_model, with_quality
from lobbyflow.llm.queries import BENCHMARK, LABELS
from lobbyflow.llm.sharding import with_shards
from lobbyflow.llm.simhash import drop_near_duplicates, near_duplicate_groups
from lobbyflow.llm.tokens import prefix_token_counts
from lobbyflow.llm.toxicity import drop_toxic, train_toxicity_model, with_toxicity
from tests.llm.support import create_documents, generate_text, tokenizer_file

# Names of the operators' intermediate and output columns, plus some names that need quoting.
CONFLICTING_COLUMN_NAMES = """
    doc key size fields score label draw pool priority target copies rank place shard Slot fingerprint leader block
    window coverage license quality kept toxicity counts n_words _salt _position _carried a.b a`b
""".split()


def labels(docs: DataFrame) -> DataFrame:
    return create_documents(
        docs.sparkSession, [(1, 1, 0), (2, 0, 0)], LABELS.schema
    ).withColumn("text", lit(0))


def create_benchmark(docs: DataFrame) -> DataFrame:
    return create_documents(
        docs.sparkSession, [(1, generate_text(99, 20))], BENCHMARK.schema
    ).withColumn("verbatim", lit(0))


# Each operator and the columns it adds to its input, or None if it returns a table with its own schema.
OPERATORS = {
    "tokens": (
        lambda docs: docs.withColumn("counts", prefix_token_counts(tokenizer_file())),
        "counts",
    ),
    "toxicity": (
        lambda docs: with_toxicity(docs, train_toxicity_model(docs, labels(docs))),
        "toxicity",
    ),
    "drop_toxic": (
        lambda docs: drop_toxic(docs, train_toxicity_model(docs, labels(docs))),
        "",
    ),
    "quality": (
        lambda docs: with_quality(docs, train_quality_model(docs, labels(docs))),
        "n_words word_chars n_symbols n_dup_lines n_repeat_words quality base_failed kept",
    ),
    "licenses": (with_licenses, "license_matches licenses license dice"),
    "copies": (
        lambda docs: with_copy_counts(docs, MixConfig([1])),
        "size source_size target copies",
    ),
    "mixed": (lambda docs: mixed(docs, MixConfig([1])), ""),
    "shards": (lambda docs: with_shards(docs, 3), "shard slot"),
    "backoff": (backoff_scores, None),
    "groups": (near_duplicate_groups, None),
    "drop_near_duplicates": (drop_near_duplicates, ""),
    "contamination": (
        lambda docs: with_contamination(docs, create_benchmark(docs)),
        "contaminated item_ids coverage reworded",
    ),
    "drop_contaminated": (
        lambda docs: drop_contaminated(docs, create_benchmark(docs)),
        "",
    ),
}


@pytest.fixture(scope="module")
def docs(spark) -> DataFrame:
    # The last text is deliberately not valid UTF-8.
    texts = [
        generate_text(1, 60).encode(),
        generate_text(2, 60).encode(),
        None,
        generate_text(3, 9).encode(),
        b"broken \xff\xfe bytes \xc3",
    ]
    df = create_documents(
        spark, zip([1, 2, 2, None, -(2**63)], texts), "doc_id BIGINT, text BINARY"
    )
    extra_columns = [
        lit(f"own {name}").alias(name) for name in CONFLICTING_COLUMN_NAMES
    ]
    return df.select(
        "doc_id",
        F.col("text").cast("string"),
        lit(None).cast("string").alias("source"),
        *extra_columns,
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_preserves_passthrough_columns_and_handles_empty_input(docs, name):
    operator, added_columns = OPERATORS[name]
    result = operator(docs)
    passthrough_columns = (
        ["doc_id"]
        if added_columns is None
        else [col for col in docs.columns if col.lower() not in added_columns.split()]
    )
    if added_columns is not None:
        assert sorted(result.columns) == sorted(
            passthrough_columns + added_columns.split()
        )
    actual, expected = (
        Counter(tuple(row[col] for col in passthrough_columns) for row in df.collect())
        for df in (result, docs)
    )
    assert actual == expected

    empty_result = operator(docs.where("doc_id = 42"))
    assert empty_result.dtypes == result.dtypes and not empty_result.collect()
