"""Tests for the outputs written by batch jobs."""

from collections import Counter

import pytest

from lobbyflow.plans.engagement import engagement_rate_backfill
from lobbyflow.plans.ingest import (
    player_events_normalize,
    player_history_sample,
    record_quarantine,
    sample_players,
)
from lobbyflow.plans.offline import offline_count_backfill
from lobbyflow.plans.words import word_file_index
from lobbyflow.sources.tables import TOPIC_RECORDS
from lobbyflow.streaming.engagement import engagement_rate_stream
from tests.support import awkward
from tests.support.results import (
    query_reference,
    read_sorted_lines,
    get_physical_plan,
    collect_sorted_rows,
)
from tests.support.tables import OFFLINE, make_player_id


@pytest.mark.parametrize("job", [engagement_rate_backfill, offline_count_backfill])
def test_backfill_overwrites_only_its_own_output(
    spark, awkward_dir, data, tmp_path, job
):
    output = tmp_path / "output"
    job(spark, awkward_dir, str(output))
    (output / "notes.md").write_text("mine")
    data.add_records((OFFLINE, 7000, make_player_id(1)))
    messages = collect_sorted_rows(job(spark, data.path, str(output)).select("message"))
    assert read_sorted_lines(str(output)) == [message for [message] in messages]
    assert (output / "notes.md").read_text() == "mine"


def test_backfill_does_not_overwrite_streaming_output(spark, data, run):
    data.add_records((OFFLINE, 7000, make_player_id(1)))
    engagement_rate_stream(spark, data.path, run)
    with pytest.raises(FileExistsError, match="not the output of a batch job"):
        engagement_rate_backfill(spark, data.path, run.output)
    assert len(read_sorted_lines(run.output)) == 1


def test_events_are_partitioned_by_date_and_rerun_is_idempotent(
    spark, awkward_dir, tmp_path
):
    first, second = (
        collect_sorted_rows(player_events_normalize(spark, awkward_dir, str(tmp_path)))
        for _ in range(2)
    )
    expected_partitions = query_reference(
        awkward_dir,
        "player_events",
        "SELECT DISTINCT 'event_day=' || event_day FROM it",
    )
    assert first == second
    assert (
        sorted(
            (folder.name,)
            for folder in (tmp_path / "player_events").glob("event_day=*")
        )
        == expected_partitions
    )


def test_quarantine_preserves_original_values_and_counts_rows_per_reason(
    spark, awkward_dir, tmp_path
):
    record_quarantine(spark, awkward_dir, str(tmp_path))
    rejected = collect_sorted_rows(spark.read.parquet(f"{tmp_path}/quarantine"))
    assert {row[:-2] for row in rejected} <= set(awkward.TABLES[TOPIC_RECORDS])
    assert dict(
        collect_sorted_rows(spark.read.parquet(f"{tmp_path}/rows_per_reason"))
    ) == Counter(row[-2] for row in rejected)


def test_word_index_lookup_uses_predicate_pushdown(spark, awkward_dir, tmp_path):
    word_file_index(spark, awkward_dir, str(tmp_path))
    index_df = spark.read.parquet(f"{tmp_path}/word_index")
    words = index_df.toArrow()["word"].to_pylist()
    assert words == sorted(words)
    assert "EqualTo(word,lag)" in get_physical_plan(index_df.where("word = 'lag'"))


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_sample_contains_full_histories_for_about_ten_percent_of_players(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    events = query_reference(
        data_dir,
        "player_events",
        "SELECT record_id, player_id, record_name, event_time_ms FROM it",
    )
    sample = collect_sorted_rows(player_history_sample(spark, data_dir))
    sampled_ids = {row[1] for row in sample}
    player_count = len({row[1] for row in events})
    assert sample == [row for row in events if row[1] in sampled_ids]
    assert (
        abs(len(sampled_ids) - player_count / 10)
        <= 1 + 4 * (0.09 * player_count) ** 0.5
    )


def test_larger_sample_is_superset_of_smaller_sample(spark):
    players = spark.range(2000).selectExpr("string(id) AS player_id")
    assert set(collect_sorted_rows(sample_players(players, 0.1))) < set(
        collect_sorted_rows(sample_players(players, 0.2))
    )
