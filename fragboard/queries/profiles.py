"""Log profiling queries: exact statistics and sketch-based estimates."""

from pyspark.sql import DataFrame, SparkSession

from fragboard.game import LOG_COLUMNS
from fragboard.operators import cube, profiling, sketches
from fragboard.operators.validation import valid_rows
from fragboard.queries.dataset import Dataset
from fragboard.sources.day_table import DayTable
from fragboard.sources.logs import read_log
from fragboard.workspace import create_scratch_folder


def profile_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the valid rows of all log files combined, with one row per measure and item."""
    data = Dataset(spark, data_dir)
    log_df = read_log(spark, data.as_files(data.log_lines))
    return profiling.profile(valid_rows(log_df, data.roster))


def preview_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five valid rows when sorted by all columns."""
    return profiling.preview_rows(Dataset(spark, data_dir).rows)


def profile_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid rows and the log columns."""
    return profiling.shape(Dataset(spark, data_dir).rows.select(*LOG_COLUMNS))


def profile_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls and distinct values in each column, before validation."""
    return profiling.count_nulls(Dataset(spark, data_dir).match_log)


def profile_operators(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct operators played, in ascending order of id."""
    return (
        _compute_operator_usage(spark, data_dir)
        .select("operator_id")
        .orderBy("operator_id")
    )


def profile_operator_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows per operator, in ascending order of count."""
    return (
        _compute_operator_usage(spark, data_dir)
        .drop("mean_kills")
        .orderBy("nb_rows", "operator_id")
    )


def profile_operator_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean kills per operator, in ascending order of mean."""
    return (
        _compute_operator_usage(spark, data_dir)
        .drop("nb_rows")
        .orderBy("mean_kills", "operator_id")
    )


def profile_kill_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows per kill count, in ascending order of kills."""
    return profiling.compute_kill_histogram(Dataset(spark, data_dir).rows).orderBy(
        "nb_kills"
    )


def profile_distinct_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distinct counts of matches and players."""
    return profiling.distinct_ids(Dataset(spark, data_dir).rows)


def profile_match_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute size metrics per match and flag whether they are within the expected limits."""
    return profiling.match_shapes(Dataset(spark, data_dir).rows)


def profile_match_size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the matches per match size, in ascending order of size."""
    return profiling.compute_match_size_histogram(
        Dataset(spark, data_dir).rows
    ).orderBy("match_size")


def profile_match_size_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of the match sizes."""
    return profiling.compute_match_size_stats(Dataset(spark, data_dir).rows)


def profile_kill_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube over day, operator and kill count; null marks a rolled-up dimension."""
    data = Dataset(spark, data_dir)
    return cube.build_kill_cube(data.rows, data.roster)


def fit_log_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit generator parameters to the log and compute chi-squared statistics for uniformity."""
    data = Dataset(spark, data_dir)
    return profiling.fit_log_model(data.rows, data.roster)


def approx_distinct_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct matches and players by day and operator; null marks a rollup."""
    return sketches.estimate_distinct_ids(Dataset(spark, data_dir).rows)


def approx_rolling_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct players per rolling week from stored daily sketches."""
    sketch_table = DayTable(
        spark, create_scratch_folder(spark, "sketches"), sketches.PLAYER_SKETCH_SCHEMA
    )
    sketch_table.replace(
        sketches.build_daily_player_sketches(Dataset(spark, data_dir).rows)
    )
    return sketches.estimate_rolling_players(sketch_table.read(), sketch_table.days())


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily percentiles of match sizes and scores as a baseline for leaderboard entries."""
    return sketches.score_quantiles(Dataset(spark, data_dir).rows)


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find players, matches and match buckets with at least 1% of the rows (bots and lobbies)."""
    return sketches.find_heavy_keys(Dataset(spark, data_dir).rows)


def _compute_operator_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.compute_operator_usage(Dataset(spark, data_dir).rows)
