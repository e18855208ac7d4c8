"""Tests for links between players who log in together and the graph metrics computed from them."""

import random
from itertools import pairwise

import numpy as np
import pytest

from lobbyflow.functions.clock import DAY_MS
from lobbyflow.operators.graph import connected_components, pagerank
from lobbyflow.plans import co_play
from lobbyflow.plans.co_play import co_play_influence, co_play_links
from lobbyflow.session import create_local_dataframe
from lobbyflow.sources.records import read_events
from lobbyflow.storage import materialize
from tests.support.results import query_reference, collect_sorted_rows
from tests.support.tables import ONLINE, make_player_id


def create_graph(spark, edges):
    return materialize(
        create_local_dataframe(
            spark, [tuple(sorted(edge)) for edge in edges], "low BIGINT, high BIGINT"
        )
    )


def assert_solves_pagerank(rows, edges):
    nodes, degrees, scores = zip(*rows)
    assert set(nodes) == {node for edge in edges for node in edge}
    adjacency = np.zeros((len(nodes), len(nodes)))
    for low, high in edges:
        adjacency[nodes.index(low), nodes.index(high)] = adjacency[
            nodes.index(high), nodes.index(low)
        ] = 1
    expected = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * adjacency / adjacency.sum(axis=0),
        np.full(len(nodes), 0.15),
    )
    assert list(degrees) == adjacency.sum(axis=0).tolist()
    assert scores == pytest.approx(expected, rel=1e-8)


def test_long_shuffled_chain_is_one_connected_component(strained_spark):
    chain = random.Random(0).sample(range(5000), 5000)
    components = connected_components(
        create_graph(strained_spark, [*pairwise(chain), (-2, -1)])
    )
    assert collect_sorted_rows(components) == [(-2, -2), (-1, -2)] + [
        (node, 0) for node in range(5000)
    ]


def test_pagerank_handles_high_degree_node_split_across_tasks(strained_spark):
    edges = [(0, leaf) for leaf in range(1, 60)] + [(59, 60), (60, 61), (70, 71)]
    assert_solves_pagerank(
        collect_sorted_rows(pagerank(create_graph(strained_spark, edges))), edges
    )


def test_influence_matches_exact_pagerank(spark, awkward_dir):
    assert_solves_pagerank(
        collect_sorted_rows(co_play_influence(spark, awkward_dir)),
        query_reference(awkward_dir, "co_play_links"),
    )


@pytest.mark.parametrize("session", ["spark", "strained_spark"])
def test_links_match_reference_for_dense_and_sparse_logins(request, data, session):
    rng = random.Random(0)
    data.add_records(
        *(
            (
                ONLINE,
                day * DAY_MS
                + rng.randrange(-spread, spread) * 2500
                + rng.choice([0, 1]),
                make_player_id(player_index),
            )
            for day, spread in enumerate([1, 2, 5, 10, 20, 40, 40])
            for player_index in rng.choices(range(25), k=22)
        )
    )
    links = co_play_links(
        read_events(request.getfixturevalue(session), data.path, "ONLINE")
    )
    assert 20 < len(expected := query_reference(data.path, "co_play_links")) < 200
    assert collect_sorted_rows(links) == expected


def test_two_mass_reconnects_do_not_cause_pair_explosion(spark):
    """Generating all pairs would produce billions of rows, although only one pair co-occurs on a third day."""
    reconnects = spark.range(60_000).selectExpr(
        "string(id) AS player_id", "explode(array(1, 2)) AS day"
    )
    recurring_pair = spark.sql("SELECT explode(array('1', '2')), 3")
    logins = reconnects.union(recurring_pair).selectExpr(
        "player_id", "0L AS topic_partition", f"day * {DAY_MS}L AS event_time_ms"
    )
    assert collect_sorted_rows(co_play_links(logins)) == [("1", "2")]


@pytest.fixture
def meetings(monkeypatch):
    """Capture the candidate pairs generated at each level."""
    captured, generate_pairs = [], co_play._meetings
    monkeypatch.setattr(
        co_play,
        "_meetings",
        lambda members: captured.append(generate_pairs(members)) or captured[-1],
    )
    return captured


def test_group_with_fixed_membership_is_paired_once_per_day(spark, meetings):
    player_days = spark.range(100).selectExpr(
        "string(id) AS player_id", "explode(sequence(1, 20)) AS day"
    )
    logins = player_days.selectExpr(
        "player_id", "0L AS topic_partition", f"day * {DAY_MS}L AS event_time_ms"
    )
    assert co_play_links(logins).count() == 4950
    assert sum(pairs_df.count() for pairs_df in meetings) == 4950 * 20


def test_groups_with_changing_membership_do_not_cause_pair_explosion(spark, meetings):
    """Players form different groups of 211 each day, given by parallel lines in a finite plane.

    No two players co-occur twice, except for one recurring pair and a probe account in every group.
    """
    player_days = spark.range(211**2).selectExpr("id", "explode(sequence(1, 5)) AS day")
    logins = (
        player_days.selectExpr(
            "string(id) AS player_id", "day", "(id div 211 + day * id) % 211 AS crowd"
        )
        .union(player_days.where("id = 0").selectExpr("'friend'", "day", "0"))
        .union(player_days.where("id < 211").selectExpr("'probe'", "day", "id"))
        .selectExpr(
            "player_id",
            "0L AS topic_partition",
            f"day * {DAY_MS}L + crowd * 60000 AS event_time_ms",
        )
    )
    links = collect_sorted_rows(co_play_links(logins))
    assert [link for link in links if "probe" not in link] == [("0", "friend")] and len(
        links
    ) == 211**2 + 2
    assert sum(pairs_df.count() for pairs_df in meetings) < 1.1 * logins.count()
