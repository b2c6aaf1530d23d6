"""Tests for connected components of players, checked against an in-memory breadth-first search."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest

from fragboard.operators.components import connected_components
from fragboard.queries import game_stats
from fragboard.sources.local import create_local_table
from tests import datasets
from tests.support import (
    collect_row_counts,
    player,
    row,
    spark_settings,
    read_valid_log_pdf,
)


def find_connected_components(edges) -> set[frozenset]:
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    components, unvisited = set(), set(neighbours)
    while unvisited:
        component, frontier = set(), {unvisited.pop()}
        while frontier:
            component |= frontier
            frontier = set().union(*(neighbours[node] for node in frontier)) - component
        components.add(frozenset(component))
        unvisited -= component
    return components


def get_players_by_match(data_dir: str) -> list[list[str]]:
    matches = read_valid_log_pdf(data_dir).groupby("match_id").player_id
    return [sorted(set(players)) for _, players in matches]


@pytest.fixture
def tiny_batches(spark):
    """Limit Arrow batches to a few edges so that graph contraction takes many iterations."""
    with spark_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "40"}):
        yield


def test_connected_components_of_chain_star_and_isolated_nodes(
    spark, tiny_shards, tiny_batches
):
    nodes = [f"n{i}" for i in range(130)]
    random.Random(2).shuffle(nodes)
    edges = [*pairwise(nodes[:70]), *[(nodes[70], leaf) for leaf in nodes[71:120]]]
    edges += [(node, node) for node in nodes[118:125]] + [(nodes[126], nodes[127])] * 2

    labels_df = connected_components(
        create_local_table(spark, "a string, b string", edges)
    )
    actual = defaultdict(list)
    for node, component in labels_df.collect():
        actual[component].append(node)
    assert sorted(map(sorted, actual.values())) == sorted(
        map(sorted, find_connected_components(edges))
    )


def test_player_pools(spark, data_dir):
    matches = get_players_by_match(data_dir)
    expected = Counter()
    for pool in find_connected_components(
        (players[-1], other) for players in matches for other in players
    ):
        pool_stats = (
            min(pool),
            len(pool),
            sum(players[0] in pool for players in matches),
        )
        expected.update((member, *pool_stats) for member in pool)
    assert collect_row_counts(game_stats.player_pools(spark, data_dir)) == expected


def test_player_squads(spark, data_dir):
    matches = [
        players for players in get_players_by_match(data_dir) if len(players) <= 10
    ]
    match_counts = Counter(member for players in matches for member in players)
    pair_counts = Counter(
        pair for players in matches for pair in combinations(players, 2)
    )
    squads = find_connected_components(
        (a, b)
        for (a, b), n in pair_counts.items()
        if n >= 3 and 2 * n >= max(match_counts[a], match_counts[b])
    )
    assert squads
    assert collect_row_counts(game_stats.player_squads(spark, data_dir)) == Counter(
        (member, min(squad), len(squad)) for squad in squads for member in squad
    )


def test_long_player_chain_forms_one_pool_and_one_squad(spark, tmp_path):
    chain = random.Random(3).sample(range(3000), 3000)
    player_pairs = 3 * list(pairwise(chain))
    rows = [
        row(member, match_no)
        for match_no, pair in enumerate(player_pairs)
        for member in pair
    ]
    data_dir = datasets.write(tmp_path, match_log=rows)
    expected = Counter((player(member), player(0), len(chain)) for member in chain)
    with spark_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "400"}):
        for query in (game_stats.player_pools, game_stats.player_squads):
            assert (
                Counter(record[:3] for record in query(spark, data_dir).collect())
                == expected
            )
