"""Built-in column expressions that the corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    octet_length,
    regexp_count,
    struct,
    xxhash64,
)

# A word is whatever stands between ASCII white space.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_bytes() -> Column:
    return coalesce(octet_length("text"), lit(0)).cast("long")


def word_count() -> Column:
    return coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("long")


def document_join_key() -> Column:
    """What a verdict is joined back by. Unlike a bare id it matches if null, and tells two texts of one id apart."""
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def pack_docs(docs: DataFrame, **working: Column) -> DataFrame:
    """Each row as one struct ``doc`` beside the ``working`` columns, so that no names can clash."""
    return docs.select(
        struct("*").alias("doc"),
        *(column.alias(name) for name, column in working.items()),
    )


def unpack_docs(rows: DataFrame, **added: Column) -> DataFrame:
    """The columns that were `packed`, followed by the ``added`` ones, which replace their namesakes."""
    names = [
        name for name in rows.schema["doc"].dataType.names if name.lower() not in added
    ]
    columns = {name: col("doc")[name] for name in names} | added
    return rows.select(*(column.alias(name) for name, column in columns.items()))


def with_struct_fields(docs: DataFrame, fields: Column) -> DataFrame:
    """Add each field of a struct as a column."""
    rows = pack_docs(docs, fields=fields)
    return unpack_docs(
        rows,
        **{name: col("fields")[name] for name in rows.schema["fields"].dataType.names},
    )
