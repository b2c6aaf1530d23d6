"""Data quality reports."""

from pyspark.sql import DataFrame, SparkSession

from fragboard.operators import quality
from fragboard.operators.validation import valid_rows
from fragboard.operators.weeks import get_logged_days, filter_by_days
from fragboard.queries.dataset import Dataset
from fragboard.sources.logs import parse_lines


def daily_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per day, the rows failing each validation rule and the matches with invalid rows."""
    data = Dataset(spark, data_dir)
    return quality.daily_quality(data.match_log, data.roster)


def unknown_operator_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report operator ids missing from the roster, so new operators are not silently dropped."""
    data = Dataset(spark, data_dir)
    return quality.unknown_operators(data.match_log, data.roster)


def repeated_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report matches with duplicate rows, the score impact, and likely duplicate deliveries."""
    return quality.repeated_rows(Dataset(spark, data_dir).rows)


def late_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late-arriving rows by the number of days since their match was first logged."""
    return quality.late_rows(Dataset(spark, data_dir).rows)


def resent_log_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the valid rows of each resent file against the original delivery for that day."""
    data = Dataset(spark, data_dir)
    deliveries = (
        filter_by_days(data.log_lines, get_logged_days(data.resent_lines)),
        data.resent_lines,
    )
    return quality.diff_deliveries(
        *[valid_rows(parse_lines(lines_df), data.roster) for lines_df in deliveries]
    )


def snapshot_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each calendar day's status: stored, half_stored, pending, rejected or no_log."""
    data = Dataset(spark, data_dir)
    return quality.compute_snapshot_coverage(
        parse_lines(data.log_lines),
        data.operator_snapshots,
        data.match_snapshots,
        data.roster,
    )
