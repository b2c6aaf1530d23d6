"""Anomaly detection for matches.

Normal play is modelled as a multivariate Gaussian over a few match features. The model is refitted
without the previous fit's outliers, so that a huge lobby or a boosting ring cannot inflate the
baseline variance. A match's anomaly score is its Mahalanobis distance under the final fit.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_pop,
    expr,
    greatest,
    lit,
    sqrt,
    struct,
    when,
)

from fragboard.functions.packing import with_packed_ids, pack_ids, unpack_ids
from fragboard.game import LOG_COLUMNS
from fragboard.operators.boards import rank_boards
from fragboard.operators.by_match import cluster_by_match, apply_per_match
from fragboard.operators.scores import aggregate_kills, compute_scores_from_aggregates
from fragboard.operators.skew import broadcast_if_small
from fragboard.workspace import materialize, materialized

ANOMALY_THRESHOLD = 6.0

# Features as SQL expressions over match metrics. Boosting or replaying a match raises at least one.
_FEATURE_EXPRESSIONS = {
    "many_rows": "ln(nb_rows)",
    "many_rows_per_player": "ln(nb_rows / nb_players)",
    "high_mean_kills": "mean_kills",
    "high_best_total": "ln(1 + best_total)",
    "repeated_rows": "repeat_share",
}

_NUM_REFITS = 2

# 99.9% of a five-dimensional Gaussian lies within this Mahalanobis distance of its mean.
_MAX_INLIER_DISTANCE = 4.53

# A feature explains an anomaly score only if its z-score exceeds this value.
_ELEVATED_FEATURE_THRESHOLD = 3.0

# Variance floor, so that small deviations in a constant feature do not produce infinite scores.
_MIN_VARIANCE = 1e-4


class _Gaussian(NamedTuple):
    mean: np.ndarray
    covariance: np.ndarray

    def distance(self) -> Column:
        """Return a match's Mahalanobis distance from the mean."""
        whitening = np.linalg.inv(np.linalg.cholesky(self.covariance))
        return sqrt(sum(self._weighted_offset(weights) ** 2 for weights in whitening))

    def z_scores(self) -> list[Column]:
        """Return the z-score of each match feature."""
        return [
            self._weighted_offset(w)
            for w in np.diag(self.covariance.diagonal() ** -0.5)
        ]

    def _weighted_offset(self, weights: np.ndarray) -> Column:
        terms = [
            w * col(feature)
            for feature, w in zip(_FEATURE_EXPRESSIONS, weights.tolist(), strict=True)
            if w
        ]
        return sum(terms) - float(weights @ self.mean)


def score_match_anomalies(
    rows: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Return each match's metrics, anomaly ``score`` and ``held_back`` leaderboard exclusion flag.

    A match is flagged if its score exceeds ``threshold`` and a feature, named in ``reason``, is well
    above the mean. Abandoned matches are also outliers, but gain no advantage and are not flagged.
    """
    metrics_df = _compute_match_metrics(rows)
    features_df = materialize(metrics_df).withColumns(
        {name: expr(sql) for name, sql in _FEATURE_EXPRESSIONS.items()}
    )
    model = _fit_gaussian(features_df)
    for _ in range(_NUM_REFITS):
        model = _fit_gaussian(
            features_df.filter(model.distance() <= _MAX_INLIER_DISTANCE)
        )
    top_feature = greatest(
        *[
            struct(z_score.alias("z_score"), lit(feature).alias("trait"))
            for feature, z_score in zip(
                _FEATURE_EXPRESSIONS, model.z_scores(), strict=True
            )
        ]
    )
    is_flagged = (col("score") > threshold) & (
        col("most_raised.z_score") > _ELEVATED_FEATURE_THRESHOLD
    )
    return features_df.withColumns(
        {"score": model.distance(), "most_raised": top_feature}
    ).select(
        *metrics_df.columns,
        "score",
        is_flagged.alias("held_back"),
        when(is_flagged, col("most_raised.trait")).alias("reason"),
    )


@materialized
def screened_boards(rows: DataFrame, threshold: float = ANOMALY_THRESHOLD) -> DataFrame:
    """Return both leaderboards for each day, excluding flagged matches before ranking."""
    group_cols = ["log_date"]
    # Anomaly detection and scoring both shuffle the rows, which is cheap once clustered by match.
    clustered_df = materialize(
        cluster_by_match(pack_ids(rows.select(*group_cols, *LOG_COLUMNS)), group_cols)
    )
    flagged_df = (
        score_match_anomalies(clustered_df, threshold)
        .filter("held_back")
        .select("match_id")
    )
    scores_df = apply_per_match(
        clustered_df,
        lambda df: compute_scores_from_aggregates(
            aggregate_kills(df, group_cols), group_cols
        ),
    )
    eligible_df = scores_df.join(
        broadcast_if_small(pack_ids(flagged_df)), "match_id", "left_anti"
    )
    return unpack_ids(rank_boards(eligible_df, group_cols))


@with_packed_ids()
def _compute_match_metrics(rows: DataFrame) -> DataFrame:
    return apply_per_match(rows, _aggregate_metrics)


def _aggregate_metrics(rows: DataFrame) -> DataFrame:
    row_counts_df = rows.groupBy(*LOG_COLUMNS).agg(count("*").alias("nb_rows"))
    player_stats_df = row_counts_df.groupBy("match_id", "player_id").agg(
        F.sum("nb_rows").alias("nb_rows"),
        count("*").alias("nb_distinct"),
        F.sum(col("nb_rows") * col("nb_kills")).alias("total"),
    )
    return player_stats_df.groupBy("match_id").agg(
        F.sum("nb_rows").alias("nb_rows"),
        count("*").alias("nb_players"),
        (F.sum("total") / F.sum("nb_rows")).alias("mean_kills"),
        F.max("total").alias("best_total"),
        (1 - F.sum("nb_distinct") / F.sum("nb_rows")).alias("repeat_share"),
    )


def _fit_gaussian(features_df: DataFrame) -> _Gaussian:
    means = array(*[avg(feature) for feature in _FEATURE_EXPRESSIONS])
    covariances = array(
        *[covar_pop(x, y) for x in _FEATURE_EXPRESSIONS for y in _FEATURE_EXPRESSIONS]
    )
    moments = features_df.agg(means, covariances).first()
    mean, covariance = (np.nan_to_num(np.array(values, float)) for values in moments)
    regularization = _MIN_VARIANCE * np.eye(len(_FEATURE_EXPRESSIONS))
    return _Gaussian(mean, covariance.reshape(regularization.shape) + regularization)
