"""Queries that fit models to the match log."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fragboard.models import anomalies, ratings, returns, strength, styles, taste
from fragboard.queries.dataset import SEED, Dataset

# Default training cutoff: forecasts are trained on the days before this date.
CUTOFF = date(2024, 10, 25)


def player_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate each player from head-to-head results, adjusted for opponent strength."""
    return ratings.rate_players(Dataset(spark, data_dir).rows)


def operator_adjusted_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each operator's strength, controlling for player skill."""
    return strength.adjusted_strengths(Dataset(spark, data_dir).rows)


def predict_kills(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Return predicted and actual kills per player and operator from ``cutoff`` onward."""
    return strength.forecast_kills(Dataset(spark, data_dir).rows, cutoff)


def recommend_operators(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Recommend three operators per player, training on the picks before ``cutoff``."""
    data = Dataset(spark, data_dir)
    return taste.recommend_operators(
        data.rows.filter(col("log_date") < cutoff), data.roster
    )


def cluster_play_styles(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Cluster regular players into five play styles by operator usage."""
    return styles.play_styles(Dataset(spark, data_dir).rows, seed)


def predict_player_return(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict each known player's probability of playing in the three days from ``cutoff``.

    The result also includes the actual outcome.
    """
    return returns.forecast_returns(Dataset(spark, data_dir).rows, cutoff)


def score_unusual_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score per match and flag those that look boosted or replayed."""
    return anomalies.score_match_anomalies(Dataset(spark, data_dir).rows)


def screened_daily_boards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build both daily leaderboards, excluding lobbies and boosted or replayed matches."""
    return anomalies.screened_boards(Dataset(spark, data_dir).rows)
