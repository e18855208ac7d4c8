"""Tests for line splitting, tokenization and word counts over tables and folders."""

from collections import Counter
from itertools import product

from pyspark.sql.functions import col

from lobbyflow.functions.text import all_words, lines_of, nonempty_words, tokenize_lines
from lobbyflow.plans.words import word_count_files, word_count_folder
from lobbyflow.session import create_local_dataframe
from lobbyflow.sources.tables import TEXT_FILES
from tests.support import awkward
from tests.support.results import collect_sorted_rows

EXPECTED_WORDS_BY_LINE = {
    "a b  ": ["a", "b"],
    " a": ["", "a"],
    "": [""],
    "   ": [],
    "a  b": ["a", "", "b"],
    "a\tb ": ["a\tb"],
    "a\u00a0b\u3000": ["a\u00a0b\u3000"],
}


def reference_split_lines(text):
    lines = text.split("\n")
    return [line.removesuffix("\r") for line in (lines if lines[-1] else lines[:-1])]


def reference_split_words(line):
    words = line.split(" ")
    while line and words and not words[-1]:
        words.pop()
    return words


def test_only_trailing_empty_words_are_dropped(spark):
    lines_df = create_local_dataframe(
        spark, [(line,) for line in EXPECTED_WORDS_BY_LINE], "line STRING"
    )
    for line, words, nonempty in collect_sorted_rows(
        lines_df.select("line", all_words("line"), nonempty_words("line"))
    ):
        assert words == EXPECTED_WORDS_BY_LINE[line]
        assert nonempty == [word for word in words if word]


def test_splitting_matches_python_reference_for_all_short_texts(spark):
    texts = [
        ("".join(characters),)
        for length in range(6)
        for characters in product("\U0001f3ae \r\n", repeat=length)
    ]
    lines_df = create_local_dataframe(spark, texts, "text STRING").withColumn(
        "lines", lines_of("text")
    )
    for text, lines, words in collect_sorted_rows(
        lines_df.withColumn("words", tokenize_lines(col("lines")))
    ):
        assert lines == reference_split_lines(text)
        assert words == [word for line in lines for word in reference_split_words(line)]


def test_counts_words_across_lines(spark, tmp_path):
    (tmp_path / "words.txt").write_text("good game everyone\ngame over\n")
    assert collect_sorted_rows(word_count_folder(spark, str(tmp_path))) == [
        ("everyone", 1),
        ("game", 2),
        ("good", 1),
        ("over", 1),
    ]


def test_folder_and_table_word_counts_match(spark, awkward_dir, tmp_path):
    texts = [
        content for *_, content in awkward.TABLES[TEXT_FILES] if content is not None
    ]
    (tmp_path / "nested").mkdir()
    for i, text in enumerate(texts):
        (tmp_path / ("nested" if i % 2 else "") / f"{i}.txt").write_bytes(text.encode())
    expected = Counter(
        word
        for text in texts
        for line in reference_split_lines(text)
        for word in reference_split_words(line)
    )
    assert (
        dict(collect_sorted_rows(word_count_folder(spark, str(tmp_path)))) == expected
    )
    assert dict(collect_sorted_rows(word_count_files(spark, awkward_dir))) == expected
