"""Scores for the operator and match leaderboards, computed from valid log rows.

``by`` lists additional grouping columns, such as ``log_date``. Every score is built from sums,
counts or maxima that Spark partially aggregates before the shuffle, so a very large match or a very
active account does not skew the downstream tasks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, explode, lit, when

# Kill aggregates are stored with packed (binary) ids.
KILL_AGGREGATE_SCHEMA = "match_id binary, operator_id bigint, player_id binary, nb_rows bigint, total_kills bigint"


def compute_operator_match_means(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the row count and mean kills per row for each match and operator."""
    return df.groupBy(*by, "match_id", "operator_id").agg(
        count("*").alias("nb_rows"), avg("nb_kills").alias("nb_kills")
    )


def compute_player_match_totals(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the total kills for each match and player."""
    return df.groupBy(*by, "match_id", "player_id").agg(
        F.sum("nb_kills").alias("nb_kills")
    )


def compute_match_best_totals(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the highest single-player kill total for each match."""
    player_totals = compute_player_match_totals(df, by)
    return player_totals.groupBy(*by, "match_id").agg(
        F.max("nb_kills").alias("nb_kills")
    )


def aggregate_kills(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count rows and kills per match and operator, and per match and player, in a single scan.

    Each output row has either an ``operator_id`` or a ``player_id``. Unlike means and maxima, these
    aggregates are additive, so partial results can be summed. Input that is already partitioned by
    match is not shuffled again.
    """
    match_keys = [*by, "match_id"]
    id_cols = ["operator_id", "player_id"]
    if df.isStreaming:
        # Checkpointed streaming state is keyed by the grouping-set keys.
        grouped = df.groupingSets(
            [[*match_keys, name] for name in id_cols], *match_keys, *id_cols
        )
    else:
        # Spark loses the input partitioning across grouping sets, but preserves it across explode.
        exploded = df.withColumn("side", explode(lit([0, 1])))
        keys = {
            name: when(col("side") == i, col(name)) for i, name in enumerate(id_cols)
        }
        grouped = exploded.withColumns(keys).groupBy(*match_keys, *id_cols)
    return grouped.agg(
        count("*").alias("nb_rows"), F.sum("nb_kills").alias("total_kills")
    )


def merge_kill_aggregates(aggregates: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Merge a union of partial kill aggregates by summing them per key."""
    return aggregates.groupBy(*by, "match_id", "operator_id", "player_id").agg(
        F.sum("nb_rows").alias("nb_rows"), F.sum("total_kills").alias("total_kills")
    )


def compute_scores_from_aggregates(
    aggregates: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return candidate scores for both leaderboards; match scores have a null ``operator_id``."""
    total = col("total_kills")
    score = when(col("operator_id").isNull(), total).otherwise(total / col("nb_rows"))
    return aggregates.groupBy(*by, "operator_id", "match_id").agg(
        F.max(score).alias("nb_kills")
    )
