"""Tests for streaming jobs that read lines of text. All chat lines are synthetic."""

import os
import re
from dataclasses import replace
from pathlib import Path

import pytest

from lobbyflow.operators.windows import SlidingWindows
from lobbyflow.sources.live import read_line_stream
from lobbyflow.sources.tables import SOCKET_LINES
from lobbyflow.storage import HadoopPath
from lobbyflow.streaming import words
from lobbyflow.streaming.runner import Until
from tests.support.results import (
    query_reference,
    read_lines_in_order,
    read_sorted_lines,
    collect_sorted_rows,
    running,
)


def test_fresh_run_overwrites_output_file_and_resumed_run_appends(spark, data, run):
    output_file = Path(run.output) / words.MESSAGE_FILE
    output_file.parent.mkdir()
    output_file.write_text("from an earlier start\n")
    data.add(SOCKET_LINES, [(1, 19_999_999, "gg gg\r"), (2, 20_000_000, "\u00e9")])
    words.word_window_count_stream(spark, data.path, run)
    assert output_file.read_bytes() == b"Word: gg; Window: 0 - 20000; count: 2\n"

    data.add(SOCKET_LINES, [(3, 20_000_000, "\u00e9")])
    words.word_window_count_stream(
        spark, data.path, replace(run, until=Until.INPUT_ENDS)
    )
    assert output_file.read_bytes().decode().splitlines()[1:] == [
        "Word: \u00e9; Window: 20000 - 40000; count: 2"
    ]


def test_fails_fast_when_filesystem_cannot_concatenate_files(
    spark, data, run, monkeypatch
):
    monkeypatch.setattr(HadoopPath, "can_join_files", lambda path: False)
    with pytest.raises(ValueError, match="cannot join parts into one file"):
        words.word_window_count_stream(spark, data.path, run)
    assert not Path(run.checkpoint).exists()


def test_writes_hourly_partitions_when_single_file_is_disabled(spark, awkward_dir, run):
    result = words.word_window_count_stream(
        spark, awkward_dir, replace(run, until=Until.INPUT_ENDS), single_file=False
    )
    assert words.MESSAGE_FILE not in os.listdir(run.output)
    assert read_sorted_lines(f"{run.output}/lines") == [
        message for [message] in collect_sorted_rows(result.select("message"))
    ]


def test_late_line_updates_published_window_without_duplicate_messages(
    spark, data, run
):
    def process_lines(*lines, until=Until.CAUGHT_UP):
        data.add(
            SOCKET_LINES, [(0, received_ms * 1000, line) for received_ms, line in lines]
        )
        words.word_window_count_stream(spark, data.path, replace(run, until=until))
        return [
            re.sub(r"[A-Za-z]+: | - -?\d+|;", "", line)
            for line in read_lines_in_order(run.output)
        ]

    assert process_lines((-1, "hi"), (0, "\u00e9 gg"), (20_000, "gg")) == [
        "hi -20000 1",
        "gg 0 1",
        "\u00e9 0 1",
    ]
    assert process_lines((19_999, "gg")) == ["hi -20000 1", "gg 0 2", "\u00e9 0 1"]
    expected = ["ah -40000 1", "hi -20000 1", "gg 0 2", "\u00e9 0 1", "gg 20000 1"]
    assert process_lines((-20_001, "ah"), until=Until.INPUT_ENDS) == expected


def test_late_line_appends_only_corrected_messages_to_hourly_partitions(
    spark, data, run
):
    for lines in ([(1, 0, "gg lag"), (2, 20_000_000, "gg")], [(3, 19_999_000, "gg")]):
        data.add(SOCKET_LINES, lines)
        words.word_window_count_stream(spark, data.path, run, single_file=False)
    assert read_lines_in_order(run.output)[2:] == [
        "Word: gg; Window: 0 - 20000; count: 2"
    ]


def test_late_line_updates_top_words_for_its_window(spark, data, run):
    data.add(SOCKET_LINES, [(1, 0, "gg"), (2, 90_000_000, "gg")])
    assert collect_sorted_rows(
        words.top_words_per_window_stream(spark, data.path, run)
    ) == [(0, 1, "gg", 1)]
    data.add(SOCKET_LINES, [(3, 0, "lag lag")])
    assert collect_sorted_rows(
        words.top_words_per_window_stream(spark, data.path, run)
    ) == [(0, 1, "lag", 2), (0, 2, "gg", 1)]


def test_wall_clock_windows_count_each_word_exactly_once(spark, awkward_dir):
    totals_df = (
        words.word_window_count_live(spark, awkward_dir).groupBy("word").sum("n")
    )
    assert collect_sorted_rows(totals_df) == query_reference(
        awkward_dir, "word_count_running_stream", "SELECT word, n FROM it"
    )


def test_wall_clock_window_closes_when_source_is_idle(
    spark, run, tmp_path, monkeypatch
):
    monkeypatch.setattr(words, "WORD_WINDOWS", SlidingWindows(1000, 1000))
    source_dir = tmp_path / "source"
    source_dir.mkdir()
    (source_dir / "chat").write_bytes(b"gg gg\r\n")
    with running(
        lambda run: words.word_window_count_wall_clock(spark, run, str(source_dir)), run
    ) as wait_until:
        wait_until(lambda: read_sorted_lines(run.output))
    [line] = read_sorted_lines(run.output)
    assert line.startswith("Word: gg; Window: ") and line.endswith("; count: 2")


def test_console_echo_prints_all_lines_in_order(spark, run, tmp_path, capsys):
    source_dir = tmp_path / "source"
    text = "".join(f"line {i}\n" for i in range(10_001))
    source_dir.mkdir()
    (source_dir / "chat").write_text(text, newline="\r\n")
    words.line_echo_console(spark, run, str(source_dir))
    assert capsys.readouterr().out == text


def test_tcp_address_uses_socket_source(spark):
    """Inspect only the analyzed plan, so no connection is opened."""
    plan = (
        read_line_stream(spark, "tcp://chat.invalid:9999")
        ._jdf.queryExecution()
        .analyzed()
        .toString()
    )
    assert "socket" in plan and "chat.invalid" in plan and "9999" in plan
