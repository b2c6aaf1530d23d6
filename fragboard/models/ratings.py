"""Player ratings adjusted for opponent strength.

A player's result in a match is the fraction of opponents they outscored, with ties counting as
half. Every rating starts at 0.5, and each iteration updates all ratings simultaneously:

    rating = (1 + sum over matches of (result - 0.5 + mean opponent rating)) / (2 + matches)

The opponent mean is derived from the match's rating sum minus the player's own rating, which avoids
a pairwise self-join. Terms that do not depend on ratings are precomputed, so an iteration shuffles
one sum per player-match row in each direction.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lit,
    monotonically_increasing_id,
    nullifzero,
    pmod,
    rank,
)

from fragboard.functions.packing import with_packed_ids
from fragboard.operators.by_match import apply_per_match
from fragboard.operators.ranking import with_rank_counts
from fragboard.operators.scores import compute_player_match_totals
from fragboard.operators.skew import SaltedLookup, explode_salts, salt_bucket_count
from fragboard.workspace import materialize, materialized

NUM_ITERATIONS = 10
AVERAGE_RATING = 0.5

# Smoothing prior: every player gets this many average results against average opponents.
_PRIOR_MATCHES = 2
_CHECKPOINT_INTERVAL = 5


@with_packed_ids()
@materialized
def rate_players(rows: DataFrame, sweeps: int = NUM_ITERATIONS) -> DataFrame:
    """Return the rating and match count of every player with at least one opponent."""
    if sweeps < 1:
        raise ValueError(f"Ratings need at least one sweep, not {sweeps}")
    results = materialize(
        apply_per_match(
            rows, _compute_regular_match_results, for_huge=_compute_large_match_results
        )
    )
    player_lookup = _build_player_lookup(results)
    participants = materialize(_seats(results, player_lookup))
    ratings = player_lookup.table.select(
        "player_no", "player_seats", lit(AVERAGE_RATING).alias("rating")
    )
    for iteration in range(1, sweeps + 1):
        ratings = _update_ratings(ratings, participants)
        if iteration % _CHECKPOINT_INTERVAL == 0:
            ratings = materialize(ratings)
    nb_matches = (col("player_seats") - 1).alias("nb_matches")
    rated_players = ratings.select("player_no", nb_matches, "rating").join(
        player_lookup.table, "player_no"
    )
    return rated_players.select("player_id", "nb_matches", "rating")


def _compute_regular_match_results(rows: DataFrame) -> DataFrame:
    """Compute results for matches small enough to sort in one task, with even ``match_no`` keys."""
    match_window = Window.partitionBy("match_id")
    kills_window = match_window.orderBy("nb_kills")
    standings_columns = {
        "match_no": 2 * F.min("serial").over(match_window),
        "match_seats": count("*").over(match_window),
        "nb_lower": rank().over(kills_window) - 1,
        "nb_equal": count("*").over(kills_window) - rank().over(kills_window) + 1,
    }
    totals = compute_player_match_totals(rows).withColumn(
        "serial", monotonically_increasing_id()
    )
    return _standings_to_results(totals.withColumns(standings_columns))


def _compute_large_match_results(rows: DataFrame) -> DataFrame:
    """Compute results for matches of any size, with odd ``match_no`` keys."""
    totals = materialize(compute_player_match_totals(rows))
    match_sizes = totals.groupBy("match_id").agg(count("*").alias("match_seats"))
    keyed_matches = match_sizes.withColumn(
        "match_no", 2 * monotonically_increasing_id() + 1
    )
    match_lookup = SaltedLookup(keyed_matches, ["match_id"], weight="match_seats")
    standings = with_rank_counts(totals, ["match_id"], "nb_kills", member="player_id")
    return _standings_to_results(match_lookup.attach(standings, spread="player_id"))


def _standings_to_results(standings: DataFrame) -> DataFrame:
    """Return one result per player and multiplayer match, using the compact ``match_no`` key."""
    num_opponents = nullifzero(col("match_seats") - 1)
    result = (col("nb_lower") + (col("nb_equal") - 1) / 2) / num_opponents
    multiplayer_standings = standings.filter(col("match_seats") > 1)
    return multiplayer_standings.select(
        "player_id", "match_no", "match_seats", result.alias("result")
    )


def _build_player_lookup(results: DataFrame) -> SaltedLookup:
    """Assign each player a surrogate key and precompute the constant terms of their rating."""
    players = results.groupBy("player_id").agg(
        count("*").alias("player_seats"),
        (_PRIOR_MATCHES * AVERAGE_RATING + F.sum(col("result") - AVERAGE_RATING)).alias(
            "earned"
        ),
        F.sum(1 / (col("match_seats") - 1)).alias("own_weight"),
    )
    keyed_players = players.withColumn("player_no", monotonically_increasing_id())
    return SaltedLookup(keyed_players, ["player_id"], weight="player_seats")


def _seats(results: DataFrame, player_lookup: SaltedLookup) -> DataFrame:
    """Return one row per player and match, with a salt for each of the two join keys.

    Each player also gets a synthetic single-player match, whose sum carries their current rating
    through the aggregation. That row holds the constant terms of their rating.
    """
    participants = player_lookup.attach(results, spread="match_no").select(
        "player_no",
        "match_no",
        _shard("player", by="match_no"),
        _shard("match", by="player_no"),
    )
    synthetic_matches = player_lookup.table.select(
        "player_no",
        (-1 - col("player_no")).alias("match_no"),
        lit(0).alias("player_shard"),
        lit(0).alias("match_shard"),
        "earned",
        "own_weight",
    )
    return participants.unionByName(synthetic_matches, allowMissingColumns=True)


def _shard(entity: str, by: str) -> Column:
    salt = pmod(F.hash(by), salt_bucket_count(col(f"{entity}_seats")))
    return salt.alias(f"{entity}_shard")


def _join_to_participants(
    values: DataFrame, participants: DataFrame, entity: str
) -> DataFrame:
    """Join per-player or per-match values to participants, salting hot keys (bots and lobbies)."""
    salted = values.withColumn(
        f"{entity}_shard", explode_salts(salt_bucket_count(col(f"{entity}_seats")))
    )
    return participants.join(salted, [f"{entity}_no", f"{entity}_shard"])


def _update_ratings(ratings: DataFrame, participants: DataFrame) -> DataFrame:
    row_count = count("*")
    sum_per_opponent = F.sum("rating") / greatest(row_count - 1, lit(1))
    match_sums = (
        _join_to_participants(ratings, participants, "player")
        .groupBy("match_no")
        .agg(row_count.alias("match_seats"), sum_per_opponent.alias("per_other"))
    )
    synthetic_term = col("earned") - col("own_weight") * col("per_other")
    rating = F.sum(coalesce(synthetic_term, "per_other")) / (
        _PRIOR_MATCHES + row_count - 1
    )
    return (
        _join_to_participants(match_sums, participants, "match")
        .groupBy("player_no")
        .agg(row_count.alias("player_seats"), rating.alias("rating"))
    )
