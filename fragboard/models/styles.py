"""Play styles: k-means clustering of players by their operator pick shares."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    explode,
    lit,
    map_from_arrays,
    map_from_entries,
    map_values,
    map_zip_with,
    sort_array,
    sqrt,
    struct,
    zeroifnull,
)

from fragboard.functions.packing import with_packed_ids
from fragboard.models.vectors import PickVectors, operator_pick_shares, sparse_vector
from fragboard.operators.player_stats import MIN_PLAYER_ROWS, aggregate_operator_picks
from fragboard.operators.skew import broadcast_if_small
from fragboard.session import run_concurrently
from fragboard.sources.local import create_local_table
from fragboard.workspace import materialize, materialize_counted, materialized

NUM_STYLES = 5

# A single k-means run often converges to a poor local minimum, so keep the best of several.
_NUM_RESTARTS = 5
_MAX_ITERATIONS = 100


@with_packed_ids()
@materialized
def play_styles(
    rows: DataFrame,
    seed: int,
    nb_styles: int = NUM_STYLES,
    min_rows: int = MIN_PLAYER_ROWS,
) -> DataFrame:
    """Return the ``style`` and centroid ``distance`` of players with at least ``min_rows`` rows."""
    vectors = PickVectors(materialize(aggregate_operator_picks(rows)))
    eligible_players = vectors.players().filter(col("nb_rows") >= min_rows)
    features = sparse_vector(
        vectors.size, col("picks.position"), operator_pick_shares()
    )
    pick_shares = map_from_arrays("picks.position", operator_pick_shares())
    features_df, num_players = materialize_counted(
        eligible_players.select(
            "player_id", "nb_rows", pick_shares.alias("mix"), features.alias("features")
        )
    )
    if not num_players:
        schema = "player_id string, nb_rows bigint, style int, distance double"
        return create_local_table(rows.sparkSession, schema)
    estimators = [
        KMeans(
            k=nb_styles,
            seed=seed + restart,
            maxIter=_MAX_ITERATIONS,
            predictionCol="style",
        )
        for restart in range(_NUM_RESTARTS)
    ]
    models = run_concurrently(
        rows.sparkSession, *[partial(kmeans.fit, features_df) for kmeans in estimators]
    )
    clustered_df = min(models, key=lambda model: model.summary.trainingCost).transform(
        features_df
    )

    diffs = map_zip_with(
        "mix", "centre", lambda _, share, mean: zeroifnull(share) - mean
    )
    squared_distance = aggregate(
        map_values(diffs), lit(0.0), lambda acc, x: acc + x * x
    )
    return clustered_df.join(
        broadcast_if_small(_compute_centroids(clustered_df)), "style"
    ).select("player_id", "nb_rows", "style", sqrt(squared_distance).alias("distance"))


def _compute_centroids(clustered_df: DataFrame) -> DataFrame:
    """Return each style's centroid as a map from vector index to mean pick share."""
    shares = clustered_df.select("style", explode("mix").alias("position", "share"))
    share_sums = shares.groupBy("style", "position").agg(F.sum("share").alias("share"))
    mean_shares = sort_array(
        collect_list(struct("position", col("share") / col("count")))
    )
    by_style = share_sums.join(clustered_df.groupBy("style").count(), "style").groupBy(
        "style"
    )
    return by_style.agg(map_from_entries(mean_shares).alias("centre"))
