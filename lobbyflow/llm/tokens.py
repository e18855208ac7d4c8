"""Token counts, budgets and truncation from a table of the exact count at every prefix.

`prefix_counts` is the only step that looks at tokens, and it needs no shuffle. Its column can be
stored with the corpus; every question below is then a built-in expression over it.

    counted = docs.withColumn("counts", prefix_counts(tokenizer_file))
    counted.select(token_count("counts"), truncated("text", "counts", 512), truncated("text", "counts", 4096))
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    coalesce,
    get,
    least,
    left,
    lit,
    nullif,
    reverse,
    size,
    transform,
    try_element_at,
)

from lobbyflow.llm.bpe import PrefixCounter
from lobbyflow.llm.batches import map_texts

# Equal words in a chunk share their work, so larger chunks than usual pay off.
_TOKENIZER_CHUNK_BYTES = 1 << 21


def prefix_token_counts(tokenizer_file: str | Path) -> Column:
    """An array whose k-th element is the number of tokens in the first k characters of ``text``.

    Each element is what the ``tokenizers`` library gives for that prefix alone, with no tokens
    added. The counts do not always rise: one more character can complete a longer token. A null or
    empty text gives an empty array, and a long one takes four bytes per character.

    ``tokenizer_file`` is the JSON file of a byte-level BPE tokenizer; other kinds raise `ValueError`.
    It is read where the job is started, so executors need no copy.
    No other column is looked at, so ids, repeated rows and further columns make no difference.
    """
    return map_texts(
        PrefixCounter(Path(tokenizer_file).read_text(encoding="utf-8")),
        "array<int>",
        _TOKENIZER_CHUNK_BYTES,
    )


def token_count(counts: Column | str) -> Column:
    """The number of tokens in the whole text."""
    return coalesce(try_element_at(counts, lit(-1)), lit(0)).cast("long")


def tokens_in_prefix(counts: Column | str, characters: Column | int) -> Column:
    """The number of tokens in the first ``characters`` of the text, or in all of a shorter one."""
    return coalesce(get(counts, least(lit(characters), size(counts)) - 1), lit(0)).cast(
        "long"
    )


def max_prefix_length(counts: Column | str, budget: Column | int) -> Column:
    """The length of the longest prefix that has at most ``budget`` tokens."""
    from_end = array_position(
        reverse(transform(counts, lambda count: count <= budget)), True
    )
    return coalesce(size(counts) + 1 - nullif(from_end, lit(0)), lit(0)).cast("int")


def truncate_to_tokens(
    text: Column | str, counts: Column | str, budget: Column | int
) -> Column:
    """The longest prefix of ``text`` that has at most ``budget`` tokens. A null text stays null."""
    return left(text, max_prefix_length(counts, budget))
