"""Incremental tables that merge in each new day without reprocessing earlier days."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fragboard.operators.boards import both_boards, rank_boards, union_all
from fragboard.operators.player_stats import CAREER_SCHEMA, extend_careers
from fragboard.operators.weeks import filter_by_days
from fragboard.sources.merged_table import MergedTable

ALL_TIME_SCHEMA = (
    "board string, operator_id bigint, place int, match_id string, log_date date, "
    "nb_kills double, source string"
)

_ENTRY_COLUMNS = ["operator_id", "match_id", "log_date", "nb_kills", "source"]


def career_table(spark: SparkSession, path: str) -> MergedTable:
    """Return the career statistics table, which has one row per player."""
    return MergedTable(spark, path, CAREER_SCHEMA)


def merge_careers(
    table: MergedTable, rows: DataFrame, days: Iterable[date]
) -> list[date]:
    """Merge the valid ``rows`` for any ``days`` not yet merged, and return those days."""
    return table.merge(
        days,
        lambda careers, new_days: extend_careers(
            filter_by_days(rows, new_days), careers
        ),
    )


def all_time_table(spark: SparkSession, path: str) -> MergedTable:
    """Return the table of all-time top entries for both daily leaderboards."""
    return MergedTable(spark, path, ALL_TIME_SCHEMA)


def merge_snapshots_into_all_time(table: MergedTable, snapshots: DataFrame) -> None:
    """Idempotently merge snapshots of both leaderboards whose logs are no longer available."""
    entries = snapshots.withColumn("source", lit("snapshot"))
    table.rewrite(lambda boards: _rank_all_time_entries(boards, entries))


def merge_log_into_all_time(
    table: MergedTable, rows: DataFrame, days: Iterable[date]
) -> list[date]:
    """Merge the daily leaderboards for any ``days`` not yet merged, and return those days."""

    def merge_new_days(boards: DataFrame, new_days: list[date]) -> DataFrame:
        daily_boards = both_boards(filter_by_days(rows, new_days), by=["log_date"])
        return _rank_all_time_entries(
            boards, daily_boards.withColumn("source", lit("log"))
        )

    return table.merge(days, merge_new_days)


def _rank_all_time_entries(*boards: DataFrame) -> DataFrame:
    entries = union_all(board.select(_ENTRY_COLUMNS) for board in boards).distinct()
    return rank_boards(entries, ties=["log_date", "source"])
