"""Queries for operator, player and player co-occurrence statistics."""

from pyspark.sql import DataFrame, SparkSession

from fragboard.game import WEEK_DAYS
from fragboard.operators import operator_stats, player_stats, social
from fragboard.plans.merges import career_table, merge_careers
from fragboard.queries.dataset import Dataset
from fragboard.workspace import create_scratch_folder


def operator_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each operator's daily pick share and mean kills, with a rolling seven-day mean."""
    return operator_stats.compute_daily_trend(Dataset(spark, data_dir).rows)


def operator_week_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each operator's stats in the latest seven logged days with the previous seven."""
    data = Dataset(spark, data_dir)
    days = data.latest_days(2 * WEEK_DAYS)
    return operator_stats.compute_weekly_drift(
        data.rows, days[:-WEEK_DAYS], days[-WEEK_DAYS:]
    )


def operator_pair_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lift of operator pairs used by the same player within one match."""
    return operator_stats.pair_lift(Dataset(spark, data_dir).rows)


def operator_top_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 players by kills per operator over the latest seven logged days."""
    return operator_stats.top_players(Dataset(spark, data_dir).latest_week())


def player_week_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's rank and percentile by kills over the latest seven logged days."""
    return player_stats.kill_ranking(Dataset(spark, data_dir).latest_week())


def player_career_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the earlier days and then the latest day into the career table, and return it."""
    data = Dataset(spark, data_dir)
    careers = career_table(spark, create_scratch_folder(spark, "careers"))
    for batch_days in data.earlier_then_latest():
        merge_careers(careers, data.rows, batch_days)
    return careers.read()


def player_rolling_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's daily kills, rolling seven-day mean and consecutive days played."""
    return player_stats.rolling_form(Dataset(spark, data_dir).rows)


def player_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention on each subsequent logged day for each daily cohort of new players."""
    return player_stats.retention(Dataset(spark, data_dir).rows)


def outlier_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare regular players' kills with their operators' averages and flag high outliers."""
    return player_stats.outliers(Dataset(spark, data_dir).rows)


def frequent_player_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute head-to-head records for player pairs that share at least three matches."""
    return social.frequent_pairs(Dataset(spark, data_dir).rows)


def player_squads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer fixed squads from players who frequently play together."""
    return social.squads(Dataset(spark, data_dir).rows)


def player_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find disconnected pools of players, which indicate closed leagues."""
    return social.pools(Dataset(spark, data_dir).rows)
