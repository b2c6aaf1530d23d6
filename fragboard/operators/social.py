"""Player graph analysis: frequent opponents, regular squads and disjoint player pools."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    explode,
    posexplode,
    size,
    sort_array,
    struct,
)

from fragboard.functions.packing import with_packed_ids
from fragboard.game import PLAYERS_PER_MATCH
from fragboard.operators.components import connected_components
from fragboard.operators.scores import compute_player_match_totals
from fragboard.operators.skew import SaltedLookup
from fragboard.workspace import materialize, materialized

MIN_SHARED_MATCHES = 3


@with_packed_ids("player_a", "player_b")
def frequent_pairs(rows: DataFrame, min_matches: int = MIN_SHARED_MATCHES) -> DataFrame:
    """Return head-to-head records for player pairs that share at least ``min_matches`` matches."""
    return _compute_head_to_head(_build_lineups(rows), min_matches)


@with_packed_ids("squad_id")
@materialized
def squads(rows: DataFrame, min_matches: int = MIN_SHARED_MATCHES) -> DataFrame:
    """Find connected components of frequent pairs sharing at least half of each one's matches."""
    lineups = materialize(_build_lineups(rows))
    appearances = lineups.select(explode("players.player_id").alias("player_id"))
    match_counts = appearances.groupBy("player_id").agg(count("*").alias("nb_played"))
    count_lookup = SaltedLookup(match_counts, ["player_id"], weight="nb_played")
    edges = _compute_head_to_head(lineups, min_matches).select(
        col("player_a").alias("a"), col("player_b").alias("b"), "nb_matches"
    )
    for key_col, salt_col in (("a", "b"), ("b", "a")):
        joined = count_lookup.attach(
            edges.withColumn("player_id", col(key_col)), spread=salt_col
        )
        edges = joined.filter(2 * col("nb_matches") >= col("nb_played")).select(
            edges.columns
        )
    members = materialize(connected_components(edges.select("a", "b")))
    members_with_stats = _with_component_stats(members)
    return members_with_stats.select(
        col("node").alias("player_id"),
        col("lowest_id").alias("squad_id"),
        col("nb_players").alias("squad_size"),
    )


@with_packed_ids("pool_id")
@materialized
def pools(rows: DataFrame) -> DataFrame:
    """Find components of players connected by a match of any size, with player and match counts.

    Each player gets an edge only to the lowest player id in the match. This star topology yields
    the same components as connecting all pairs.
    """
    match_players = materialize(rows.select("match_id", "player_id").distinct())
    hubs = match_players.groupBy("match_id").agg(
        F.min("player_id").alias("a"), count("*").alias("nb_seats")
    )
    hub_lookup = SaltedLookup(hubs, ["match_id"], weight="nb_seats")
    players_with_hub = hub_lookup.attach(match_players, spread="player_id")
    edges = players_with_hub.select("a", col("player_id").alias("b"))
    hub_counts = hub_lookup.table.groupBy(col("a").alias("node")).agg(
        count("*").alias("nb_led")
    )
    members = materialize(connected_components(edges).join(hub_counts, "node", "left"))
    members_with_stats = _with_component_stats(
        members, F.sum("nb_led").alias("pool_matches")
    )
    return members_with_stats.select(
        col("node").alias("player_id"),
        col("lowest_id").alias("pool_id"),
        col("nb_players").alias("pool_players"),
        "pool_matches",
    )


def _build_lineups(rows: DataFrame) -> DataFrame:
    """Collect each match's ``players`` with their kill totals, sorted by id.

    Matches with more than `PLAYERS_PER_MATCH` players are lobbies or reused ids and are dropped.
    One extra player is enough to detect them, so each partition emits at most that limit plus one
    rows per match, and an oversized match is never collected in full.
    """
    row_number = F.row_number().over(
        Window.partitionBy("match_id").orderBy("player_id")
    )
    ranked = compute_player_match_totals(rows).withColumn("seat_no", row_number)
    return (
        ranked.filter(col("seat_no") <= PLAYERS_PER_MATCH + 1)
        .groupBy("match_id")
        .agg(sort_array(collect_list(struct("player_id", "nb_kills"))).alias("players"))
        .filter(size("players") <= PLAYERS_PER_MATCH)
    )


def _compute_head_to_head(lineups: DataFrame, min_matches: int) -> DataFrame:
    """Count wins and draws for player pairs that share at least ``min_matches`` lineups.

    Ten players form at most 45 pairs, so the cost is linear in the number of matches.
    """
    exploded = lineups.select("players", posexplode("players").alias("position", "a"))
    pairs = exploded.select(
        "a",
        explode(F.slice("players", col("position") + 2, PLAYERS_PER_MATCH)).alias("b"),
    )
    kill_diff = col("a.nb_kills") - col("b.nb_kills")
    pair_stats = pairs.groupBy(
        col("a.player_id").alias("player_a"), col("b.player_id").alias("player_b")
    ).agg(
        count("*").alias("nb_matches"),
        count_if(kill_diff > 0).alias("a_wins"),
        count_if(kill_diff < 0).alias("b_wins"),
        count_if(kill_diff == 0).alias("nb_draws"),
    )
    return pair_stats.filter(col("nb_matches") >= min_matches)


def _with_component_stats(members: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Add the component's lowest id, size and any ``extra_aggs`` to each member."""
    stats = members.groupBy("component").agg(
        F.min("node").alias("lowest_id"), count("*").alias("nb_players"), *extra_aggs
    )
    return SaltedLookup(stats, ["component"], weight="nb_players").attach(
        members, spread="node"
    )
