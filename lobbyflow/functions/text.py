"""Line splitting and word tokenization.

LF is the only line terminator and U+0020 the only word delimiter. No case folding, trimming or
normalisation is applied, so tabs, other whitespace and punctuation remain part of a word.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    flatten,
    left,
    length,
    rtrim,
    split,
    transform,
    when,
)


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def _remove_suffix(text: Column, char: str) -> Column:
    return when(text.endswith(char), left(text, length(text) - 1)).otherwise(text)


def without_cr(line: Column | str) -> Column:
    """Strip one trailing CR, as left over from a CRLF line ending."""
    return _remove_suffix(_to_column(line), "\r")


def split_raw_lines(text: Column | str) -> Column:
    """Split text into an array of lines, keeping CRs. Returns null for null or empty text."""
    text = _to_column(text)
    return when(text != "", split(_remove_suffix(text, "\n"), "\n"))


def lines_of(text: Column | str) -> Column:
    """Split text into lines without line endings. Returns an empty array for null or empty text."""
    return coalesce(transform(split_raw_lines(text), without_cr), array())


def tokenize_lines(lines: Column | str) -> Column:
    """Apply `all_words` to each line in an array and flatten the result."""
    return flatten(transform(lines, all_words))


def all_words(line: Column | str) -> Column:
    """Tokenize a line for the word counts, keeping empty tokens.

    Leading and consecutive spaces produce empty tokens; trailing spaces do not. An empty line
    yields one empty token, while a line containing only spaces yields none.
    """
    line = _to_column(line)
    trimmed = rtrim(line)
    return when((trimmed != "") | (line == ""), split(trimmed, " ")).otherwise(array())


def nonempty_words(line: Column | str) -> Column:
    """Tokenize a line for the vocabulary reports, dropping empty tokens."""
    return array_remove(split(line, " "), "")
