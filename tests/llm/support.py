"""Helpers for building and querying small test corpora."""

from __future__ import annotations

import os
import random
import re
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

from lobbyflow.llm import queries
from lobbyflow.llm.columns import WORD_PATTERN
from lobbyflow.session import create_local_dataframe

# Synthetic edge cases: null, empty and whitespace-only text, non-Latin scripts, control characters, very long words.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "two words",
    "no break　and\x1cseparators\x85here",
    "ÄÖÜ ǅ İstanbul STRASSE straße ﬁn é",
    "日本語のテキスト 😀😀 \x00 nul",
    "line\nline\n\nline\r\nline",
    "x" * 5000,
]


def tokenizer_file(name: str = queries.TOKENIZER) -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name the folder of the tokenizer files")
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def split_words(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


def generate_text(seed: int, words: int) -> str:
    """Generate a reproducible text of ``words`` synthetic words built from random syllables."""
    rng = random.Random(seed)
    syllables = "ka lo mi ner tu sa vel on ri dam".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(words)
    )


def create_corpus(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of documents from ``texts``, with sequential IDs starting at 0."""
    return create_documents(spark, enumerate(texts))


def create_documents(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema: str = "doc_id BIGINT, text STRING",
) -> DataFrame:
    return create_local_dataframe(spark, rows, schema).coalesce(2)


def column(df: DataFrame, name: str) -> list:
    """Collect a column's values, ordered by ``doc_id``."""
    return [row[name] for row in sorted(df.collect(), key=lambda row: row.doc_id)]


def select(data_dir: str, query: str) -> list[tuple]:
    """Run a DuckDB query against the corpus tables in ``data_dir`` and return its rows."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for table in (
            queries.DOCUMENTS,
            queries.LABELS,
            queries.BENCHMARK,
            queries.PAGES,
        ):
            path = Path(table.path(data_dir))
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table.name)
        return connection.sql(query).fetchall()
