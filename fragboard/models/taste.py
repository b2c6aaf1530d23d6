"""Operator recommendations using a linear autoencoder (EASE; Steck, WWW 2019).

The model predicts a player's preference for each operator from their preferences for all others.
Its weights have a closed form in the operator Gram matrix, computed in one pass over the players.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    concat,
    lit,
    posexplode,
    sort_array,
    sqrt,
    struct,
    transform,
)

from fragboard.functions.packing import with_packed_ids
from fragboard.models.vectors import (
    PickVectors,
    compute_gram_matrix,
    operator_pick_shares,
    sparse_vector,
)
from fragboard.operators.player_stats import aggregate_operator_picks
from fragboard.sources.local import create_local_table
from fragboard.sources.roster import DEFAULT_ROSTER, Roster
from fragboard.workspace import materialize, materialized, ship_package

SUGGESTIONS = 3

# Ridge penalty, relative to the mean of the Gram matrix diagonal so that it scales with the data.
_RELATIVE_PENALTY = 2.0

# Maximum weights per broadcast. Larger matrices are applied sequentially in column blocks.
_WEIGHTS_AT_ONCE = 1 << 22

# Scores are negated so an ascending sort ranks the best first, breaking ties by lowest id.
_OFFERS = "array<struct<negated_score: double, operator_id: bigint>>"


@with_packed_ids()
@materialized
def recommend_operators(
    rows: DataFrame, roster: Roster = DEFAULT_ROSTER, count: int = SUGGESTIONS
) -> DataFrame:
    """Recommend up to ``count`` roster operators that each player has not used, best first."""
    spark = rows.sparkSession
    vectors = PickVectors(materialize(aggregate_operator_picks(rows)))
    if not vectors.size:
        return create_local_table(
            spark, "player_id string, place int, operator_id bigint"
        )
    # The square root gives every player's vector unit L2 norm, regardless of how much they play.
    preferences = transform(operator_pick_shares(), lambda share: sqrt(share)).alias(
        "liking"
    )
    players = materialize(
        vectors.players().select("player_id", "picks.position", preferences)
    )
    vector = sparse_vector(vectors.size, col("position"), col("liking"))
    weights = _fit_weights(compute_gram_matrix(players, vector, vectors.size))

    # Operators that nobody has played all score 0, so only the lowest ids can be recommended.
    lowest_ids = np.array(roster.lowest(vectors.size + count), np.int64)
    unplayed_ids = np.setdiff1d(lowest_ids, vectors.operator_ids)[:count].tolist()
    initial_candidates = array(
        *(struct(lit(0.0), lit(operator)) for operator in unplayed_ids)
    )
    players = players.withColumn("best", initial_candidates.cast(_OFFERS))

    ship_package(spark)
    block_size = max(_WEIGHTS_AT_ONCE // vectors.size, 1)
    for offset in range(0, vectors.size, block_size):
        block = spark.sparkContext.broadcast(weights[:, offset : offset + block_size])
        candidates = _recommend_from_block(
            block, offset, vectors.operator_ids[offset : offset + block_size], count
        )
        top_candidates = F.slice(sort_array(concat("best", candidates)), 1, count)
        players = materialize(players.withColumn("best", top_candidates))
        block.destroy()
    ranked = posexplode("best.operator_id").alias("rank", "operator_id")
    return players.select("player_id", ranked).select(
        "player_id", (col("rank") + 1).alias("place"), "operator_id"
    )


def _recommend_from_block(
    weights: Broadcast, offset: int, operator_ids: np.ndarray, count: int
) -> Column:
    """Return a player's top ``count`` unused operators in the block starting at ``offset``."""

    @arrow_udf(_OFFERS)
    def select_top_unused(positions: pa.Array, preferences: pa.Array) -> pa.Array:
        indices = positions.flatten().to_numpy()
        values = preferences.flatten().to_numpy()
        negated_scores, selected = [], []
        for start, end in pairwise([0, *np.cumsum(positions.value_lengths())]):
            negated = 0 - values[start:end] @ weights.value[indices[start:end]]
            used_indices = indices[start:end] - offset
            negated[
                used_indices[(used_indices >= 0) & (used_indices < len(operator_ids))]
            ] = np.inf
            top_indices = np.argsort(negated, kind="stable")[:count]
            selected.append(top_indices[negated[top_indices] < np.inf])
            negated_scores.append(negated[selected[-1]])
        fields = [
            np.concatenate(negated_scores),
            operator_ids[np.concatenate(selected)],
        ]
        candidates = pa.StructArray.from_arrays(
            fields, ["negated_score", "operator_id"]
        )
        return pa.ListArray.from_arrays(
            np.cumsum([0, *map(len, selected)], dtype=np.int32), candidates
        )

    return select_top_unused("position", "liking")


def _fit_weights(gram: np.ndarray) -> np.ndarray:
    penalty = _RELATIVE_PENALTY * gram.diagonal().mean()
    precision = np.linalg.inv(gram + penalty * np.eye(len(gram)))
    return np.eye(len(gram)) - precision / precision.diagonal()
