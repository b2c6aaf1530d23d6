"""Additive model of kills as operator strength plus player skill.

The fit minimises the squared error over all rows plus ``SKILL_PENALTY`` times each squared skill.
Given the strengths, each skill has a closed form. Substituting it leaves one linear equation per
operator, with coefficients summed over players, so the exact minimum is found without iterating.
"""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    greatest,
    least,
    lit,
    sqrt,
    transform,
    zeroifnull,
)

from fragboard.functions.packing import with_packed_ids
from fragboard.game import MAX_KILLS, MIN_KILLS
from fragboard.models.vectors import PickVectors, compute_gram_matrix, sparse_vector
from fragboard.operators.player_stats import aggregate_operator_picks
from fragboard.sources.local import create_local_table
from fragboard.workspace import materialize, materialized, scratch_scope

STRENGTH_SCHEMA = (
    "operator_id bigint, nb_rows bigint, mean_kills double, strength double"
)

# L2 penalty on skill, equivalent to giving each player this many extra rows of average play.
SKILL_PENALTY = 10

# L2 penalty used in forecasts to shrink each strength towards the global mean.
STRENGTH_PENALTY = 50


def fit_strengths(picks: DataFrame, penalty: float = 0) -> DataFrame:
    """Fit operator strengths and return one `STRENGTH_SCHEMA` row per operator.

    ``picks`` is the output of `aggregate_operator_picks` and is scanned twice.
    """
    vectors = PickVectors(picks)
    if not vectors.size:
        return create_local_table(picks.sparkSession, STRENGTH_SCHEMA)
    row_counts = vectors.nb_rows
    total_kills = vectors.total_kills

    scale = sqrt(col("nb_rows") + SKILL_PENALTY)
    picks_and_kills = sparse_vector(
        vectors.size + 1,
        array_append("picks.position", vectors.size),
        transform(
            array_append("picks.nb_rows", col("total_kills")), lambda x: x / scale
        ),
    )
    gram = compute_gram_matrix(vectors.players(), picks_and_kills, vectors.size + 1)
    strengths = np.linalg.solve(
        np.diag(row_counts + penalty) - gram[:-1, :-1],
        total_kills + penalty * total_kills.sum() / row_counts.sum() - gram[:-1, -1],
    )
    rows = zip(
        vectors.operator_ids,
        row_counts,
        total_kills / row_counts,
        strengths,
        strict=True,
    )
    return create_local_table(picks.sparkSession, STRENGTH_SCHEMA, rows)


@with_packed_ids()
@scratch_scope()
def adjusted_strengths(rows: DataFrame) -> DataFrame:
    """Return each operator's raw mean kills and its strength adjusted for player skill."""
    return fit_strengths(materialize(aggregate_operator_picks(rows)))


@materialized
def forecast_kills(rows: DataFrame, cutoff: date) -> DataFrame:
    """Train on the days before ``cutoff`` and predict kills per row for the remaining picks.

    Unseen players and operators are treated as average. The result is empty without training data.
    """
    training_picks = materialize(
        aggregate_operator_picks(rows.filter(col("log_date") < cutoff))
    )
    fitted = fit_strengths(training_picks, STRENGTH_PENALTY)
    (global_mean,) = fitted.selectExpr(
        "sum(nb_rows * mean_kills) / sum(nb_rows)"
    ).first()
    strengths = fitted.select("operator_id", "strength")
    residual_sum = F.sum(col("total_kills") - col("nb_rows") * col("strength"))
    skill = (residual_sum / (F.sum("nb_rows") + SKILL_PENALTY)).alias("skill")
    skills = (
        training_picks.join(strengths, "operator_id").groupBy("player_id").agg(skill)
    )

    test_picks = aggregate_operator_picks(
        rows.filter((col("log_date") >= cutoff) & lit(global_mean is not None))
    )
    enriched_picks = test_picks.join(strengths, "operator_id", "left").join(
        skills, "player_id", "left"
    )
    prediction = coalesce("strength", lit(global_mean)) + zeroifnull("skill")
    return enriched_picks.select(
        "player_id",
        "operator_id",
        "nb_rows",
        (col("total_kills") / col("nb_rows")).alias("actual_mean"),
        least(greatest(prediction, lit(MIN_KILLS)), lit(MAX_KILLS)).alias("predicted"),
    )
