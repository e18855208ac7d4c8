"""Detect players who repeatedly log in together, such as teammates or one person's accounts.

A *co-login* is two players logging in on the same topic partition within five seconds, dated by
the earlier login. Two players are *linked* if they have co-logins on three or more days.

A self-join of concurrent logins would be quadratic in busy slots, so players are blocked into
*candidate groups* (the ``party`` column) level by level: those who share a five-second slot, then
those who share slots on two days, then on three. Groups with changing membership split at each level,
and single-member groups are pruned. Each player's pairs are generated at the cheapest level. Probe
accounts, whose many logins would cause a combinatorial explosion, are paired at the first level, as
are large groups with fixed membership. A player in the daily peak is paired only with players who
share their slots on other days too. The result is exact: no link is missed at any level.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, count_distinct, expr, least, struct

from lobbyflow import settings
from lobbyflow.functions.clock import DAY_MS, SECOND_MS, floor_div, floor_to
from lobbyflow.operators.graph import connected_components, degrees, pagerank
from lobbyflow.operators.lookup import lookup
from lobbyflow.sources.records import read_events
from lobbyflow.storage import materialize

CO_LOGIN_WINDOW_MS = 5 * SECOND_MS
MIN_LINK_DAYS = 3

_SLOT_KEY = ["topic_partition", "slot"]


def _player_slots(logins: DataFrame) -> DataFrame:
    """Return one row per player and five-second slot in which they could have a co-login.

    A co-login is assigned to the slot of its earlier login, so only two times are needed per player:
    their last login in the slot (``last_ms``) and their first login in the next slot (``next_ms``).
    Every co-login requires at least one *host*, a player with a login in the slot itself.
    """
    return (
        logins.withColumn("own_slot", floor_to("event_time_ms", CO_LOGIN_WINDOW_MS))
        .withColumn(
            "slot", expr(f"explode(array(own_slot, own_slot - {CO_LOGIN_WINDOW_MS}))")
        )
        .groupBy(*_SLOT_KEY, "player_id")
        .agg(
            expr("max(event_time_ms) FILTER (WHERE slot = own_slot) AS last_ms"),
            expr("min(event_time_ms) FILTER (WHERE slot < own_slot) AS next_ms"),
        )
    )


def _filter_co_login_candidates(members: DataFrame) -> DataFrame:
    """Keep ``members`` with a possible co-login in their group's latest slot, and add the group ``size``.

    ``party`` lists the group's slots and ``stays`` the member's login times for each, latest first.
    """
    members = materialize(members)
    group_stats = members.groupBy("party").agg(
        count("*").alias("size"), expr("max(stays[0].last_ms) AS host_ms")
    )
    return materialize(
        lookup(
            members, group_stats.where("size > 1 AND host_ms IS NOT NULL"), ["party"]
        )
        .where(
            f"stays[0].last_ms IS NOT NULL OR stays[0].next_ms - host_ms <= {CO_LOGIN_WINDOW_MS}"
        )
        .drop("host_ms")
    )


def _meetings(members: DataFrame) -> DataFrame:
    """Return each group's co-logins as (``low``, ``high``, ``day``), skipping pairs where both have ``go_on`` set.

    The join key is salted with a block number to spread large groups across tasks.
    """
    num_blocks = f"(size div {settings.MIN_SLICE_ROWS.get(members.sparkSession)} + 1)"
    all_blocks = f"explode(sequence(0, {num_blocks} - 1)) AS block"
    hashed_block = f"pmod(hash(player_id), {num_blocks}) AS block"
    replicated_members = members.where("NOT go_on").selectExpr(
        "party", "player_id", "stays", all_blocks
    )
    salted_members = members.selectExpr(
        "party", "player_id AS other", "stays AS theirs", "go_on", hashed_block
    )
    is_co_login = (
        "stays.last_ms IS NOT NULL AND theirs.last_ms IS NOT NULL"
        f" OR theirs.next_ms - stays.last_ms <= {CO_LOGIN_WINDOW_MS} OR stays.next_ms - theirs.last_ms <= {CO_LOGIN_WINDOW_MS}"
    )
    return (
        replicated_members.join(salted_members.hint("merge"), ["party", "block"])
        .where("player_id < other OR go_on")
        .selectExpr("player_id", "other", "inline(arrays_zip(stays, theirs))")
        .where(is_co_login)
        .selectExpr(
            "least(player_id, other) AS low",
            "greatest(player_id, other) AS high",
            "stays.day",
        )
    )


def _build_levels(first_level: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Return each level's members and each player's cheapest pairing ``level``; omitted players use level 0.

    Expanding to the next level multiplies a player's rows by their slot count. It is attempted only when
    that costs less than the cheapest pairing so far, so it never costs more than it could save.
    """
    crowd_size = settings.CROWD_SIZE.get(first_level.sparkSession)
    slots = first_level.selectExpr("player_id", "party AS slot", "stays AS stay")

    def estimate_pairing_cost(members: DataFrame) -> DataFrame:
        return members.groupBy("player_id").agg(
            count("*").alias("parties"), F.sum("size").alias("company")
        )

    levels = [first_level]
    best_levels = estimate_pairing_cost(first_level).selectExpr(
        "player_id", "parties", "parties AS slots", "company AS cost", "0 AS level"
    )
    for level in range(1, MIN_LINK_DAYS):
        best_levels = materialize(
            best_levels.where(
                f"level > 0 OR parties * greatest(slots, {crowd_size}) < cost"
            )
        )
        players_to_expand = best_levels.where(
            f"parties * greatest(slots, {crowd_size}) < cost"
        ).select("player_id")
        if players_to_expand.isEmpty():
            break
        expanded_members = (
            lookup(levels[-1], players_to_expand, ["player_id"], "left_semi")
            .join(
                lookup(slots, players_to_expand, ["player_id"], "left_semi"),
                "player_id",
            )
            .where("stay[0].day > stays[0].day")
            .selectExpr(
                "player_id",
                "concat(slot, party) AS party",
                "concat(stay, stays) AS stays",
            )
        )
        levels.append(_filter_co_login_candidates(expanded_members))
        level_costs = players_to_expand.join(
            estimate_pairing_cost(levels[-1]), "player_id", "left"
        ).fillna(0)
        updates = {
            "cost": least("cost", "company"),
            "level": expr(f"if(company < cost, {level}, level)"),
        }
        best_levels = (
            best_levels.drop("parties")
            .join(level_costs, "player_id", "left")
            .withColumns(updates)
            .drop("company")
        )
    return levels, best_levels.select("player_id", "level")


def co_play_links(logins: DataFrame) -> DataFrame:
    """Build the exact edge list of linked players: one row per link, with its ``low`` and ``high`` player IDs."""
    login_times = struct(floor_div("slot", DAY_MS).alias("day"), "last_ms", "next_ms")
    slot_members = _player_slots(logins).select(
        "player_id", array(*_SLOT_KEY).alias("party"), array(login_times).alias("stays")
    )
    levels, best_levels = _build_levels(_filter_co_login_candidates(slot_members))
    co_logins = [
        _meetings(
            lookup(members, best_levels, ["player_id"], "left")
            .where(f"coalesce(level, 0) >= {level}")
            .withColumn("go_on", expr(f"coalesce(level, 0) > {level}"))
        )
        for level, members in enumerate(levels)
    ]
    days_per_pair = (
        reduce(DataFrame.union, co_logins)
        .groupBy("low", "high")
        .agg(count_distinct("day").alias("days"))
    )
    return materialize(days_per_pair.where(f"days >= {MIN_LINK_DAYS}").drop("days"))


def co_play_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the co-play graph, each identified by its smallest player ID."""
    links = co_play_links(read_events(spark, data_dir, "ONLINE"))
    members = connected_components(links)
    component_sizes = members.groupBy("component").agg(count("*").alias("group_size"))
    return lookup(
        members.join(degrees(links), "node"), component_sizes, ["component"]
    ).selectExpr("node AS player_id", "component AS group_id", "group_size", "links")


def co_play_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each linked player's PageRank to identify the central players in a community."""
    return pagerank(
        co_play_links(read_events(spark, data_dir, "ONLINE"))
    ).withColumnRenamed("node", "player_id")
