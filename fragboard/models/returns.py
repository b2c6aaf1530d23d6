"""Retention model that predicts which players will return within a few days."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, datediff, exp, explode, when

from fragboard.functions.packing import with_packed_ids
from fragboard.operators.weeks import day_array
from fragboard.workspace import materialize, materialized

HORIZON_DAYS = 3

# Number of training snapshots. Their label windows all end before the cutoff to avoid leakage.
_NUM_TRAINING_CUTOFFS = 3
_HALF_LIFE_DAYS = 3
_REG_PARAM = 0.01
_FEATURES = ("idle_days", "momentum")


@with_packed_ids()
@materialized
def forecast_returns(
    rows: DataFrame, cutoff: date, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Predict each player's probability of playing in the ``horizon`` days starting at ``cutoff``.

    Only players seen before ``cutoff`` are scored. ``returned`` is the actual outcome and does not
    affect ``probability``. If the training data lacks either class, the probability falls back to a
    heuristic that decreases with the days since the player was last active.
    """
    training_cutoffs = [
        cutoff - timedelta(horizon + offset) for offset in range(_NUM_TRAINING_CUTOFFS)
    ]
    snapshots = materialize(
        _build_player_snapshots(rows, [cutoff, *training_cutoffs], horizon)
    )
    probability = _fit_return_probability(snapshots.filter(col("vantage") < cutoff))
    return snapshots.filter(col("vantage") == cutoff).select(
        "player_id", "last_date", "returned", probability.alias("probability")
    )


def _fit_return_probability(training_df: DataFrame) -> Column:
    """Fit a logistic regression and return it as a column expression over the features."""
    if training_df.select("returned").distinct().count() < 2:
        return 1 / (1 + col("idle_days"))
    examples = training_df.select(
        array_to_vector(array(*_FEATURES)).alias("features"),
        col("returned").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=_REG_PARAM).fit(examples)
    weights = zip(_FEATURES, model.coefficients.toArray().tolist(), strict=True)
    return 1 / (
        1 + exp(-model.intercept - sum(col(name) * weight for name, weight in weights))
    )


def _build_player_snapshots(
    rows: DataFrame, snapshot_dates: list[date], horizon: int
) -> DataFrame:
    """Build each player's features and ``returned`` label as of the start of each snapshot date.

    ``momentum`` is an exponentially decayed count of the player's earlier active days.
    """
    active_days = rows.select("player_id", "log_date").distinct()
    age_days = datediff("vantage", "log_date")
    return (
        active_days.withColumn("vantage", explode(day_array(snapshot_dates)))
        .groupBy("player_id", "vantage")
        .agg(
            F.max(when(age_days > 0, col("log_date"))).alias("last_date"),
            F.sum(when(age_days > 0, F.pow(0.5, age_days / _HALF_LIFE_DAYS))).alias(
                "momentum"
            ),
            bool_or(age_days.between(1 - horizon, 0)).alias("returned"),
        )
        .filter(col("last_date").isNotNull())
        .withColumn("idle_days", datediff("vantage", "last_date").cast("double"))
    )
