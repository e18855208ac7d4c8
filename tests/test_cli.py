"""Tests for the command-line interface."""

import inspect
import signal
from pathlib import Path

import pytest

from lobbyflow.catalog import JOBS
from lobbyflow.cli import build_parser, main
from tests.support.results import read_sorted_lines, collect_sorted_rows
from tests.support.tables import ONLINE, REGISTERED, make_player_id


@pytest.fixture
def topic(spark, data, monkeypatch):
    monkeypatch.setattr(signal, "signal", lambda signum, handler: None)
    data.add_records(
        (REGISTERED, 60_000, make_player_id(1)), (ONLINE, 0, make_player_id(1))
    )
    return data.path


def test_stream_writes_to_configured_paths(topic, run):
    main(
        [
            "engagement_rate_stream",
            "--data-dir",
            topic,
            "--output",
            run.output,
            "--checkpoint",
            run.checkpoint,
        ]
    )
    assert [line.split()[-1] for line in read_sorted_lines(run.output)] == [
        "0.00",
        "100.00",
    ]


def test_upserted_table_can_be_exported_as_parquet(spark, topic, run):
    path_args = [
        "--data-dir",
        topic,
        "--output",
        run.output,
        "--checkpoint",
        run.checkpoint,
    ]
    main(["player_state_upsert", *path_args, "--export"])
    assert collect_sorted_rows(
        spark.read.parquet(f"{run.output}/player_state_upsert")
    ) == [(make_player_id(1), 2, 60_000, "ONLINE", 0)]


def test_stream_requires_checkpoint_argument(capsys):
    with pytest.raises(SystemExit):
        main(["engagement_rate_stream", "--data-dir", "in", "--output", "out"])
    assert "required: --checkpoint" in capsys.readouterr().err


def test_report_accepts_parameters_and_is_written_under_job_name(spark, topic, run):
    main(
        [
            "watermark_bound_tuning",
            "--data-dir",
            topic,
            "--bounds-ms",
            "[0, 50000]",
            "--output",
            run.output,
        ]
    )
    report_df = spark.read.parquet(f"{run.output}/watermark_bound_tuning")
    assert collect_sorted_rows(report_df) == [(0, 2, 1, 1, 4), (50_000, 2, 1, 0, 2)]


def test_prints_result_when_output_is_omitted(spark, capsys):
    main(["pair_average_inline", "--pairs", "[[1, 400], [1, 601]]"])
    assert "|500 " in capsys.readouterr().out


def test_every_job_is_documented_in_help_and_readme():
    help_text = build_parser().format_help()
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    for name, job in JOBS.items():
        assert inspect.getdoc(job).splitlines()[0] in help_text
        assert f"`{name}`" in readme
