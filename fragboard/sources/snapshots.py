"""Storage for daily leaderboard snapshots, the only state that the daily job persists."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fragboard.operators.boards import (
    rank_boards,
    split_boards,
    union_boards,
    select_top_entries,
)
from fragboard.session import run_concurrently
from fragboard.sources.day_table import DayTable
from fragboard.sources.logs import LOSSLESS_CSV_OPTIONS

OPERATOR_SNAPSHOT_SCHEMA = (
    "log_date date, operator_id bigint, match_id string, nb_kills double"
)
MATCH_SNAPSHOT_SCHEMA = "log_date date, match_id string, nb_kills bigint"

# Fail fast if a snapshot has a schema mismatch or a malformed row.
SNAPSHOT_CSV_OPTIONS = {
    **LOSSLESS_CSV_OPTIONS,
    "header": True,
    "enforceSchema": False,
    "mode": "FAILFAST",
    "nullValue": r"\N",
}


class SnapshotStore:
    """Stores the operator and match leaderboards as one CSV file with a header per board and day.

    ``root`` contains the date-partitioned tables ``daily/operator_top_100`` and
    ``daily/match_top_10``, and the text reports in ``rolling_seven_days``.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root)
        self.report_folder = f"{root}/rolling_seven_days"
        self.operator_boards = DayTable(
            spark,
            f"{root}/daily/operator_top_100",
            OPERATOR_SNAPSHOT_SCHEMA,
            "csv",
            SNAPSHOT_CSV_OPTIONS,
        )
        self.match_boards = DayTable(
            spark,
            f"{root}/daily/match_top_10",
            MATCH_SNAPSHOT_SCHEMA,
            "csv",
            SNAPSHOT_CSV_OPTIONS,
        )

    def replace_operator_boards(self, entries_df: DataFrame) -> None:
        """Overwrite the operator leaderboard for each day in ``entries_df``."""
        self._replace(self.operator_boards, entries_df, "operator_id")

    def replace_match_boards(self, entries_df: DataFrame) -> None:
        """Overwrite the match leaderboard for each day in ``entries_df``."""
        self._replace(self.match_boards, entries_df)

    def replace_each(
        self, operator_entries_df: DataFrame, match_entries_df: DataFrame
    ) -> None:
        """Overwrite days in both leaderboards. Not atomic: retry if only one write completes."""
        run_concurrently(
            self.spark,
            lambda: self.replace_operator_boards(operator_entries_df),
            lambda: self.replace_match_boards(match_entries_df),
        )

    def replace(self, boards_df: DataFrame) -> None:
        """Overwrite days in both leaderboards from a combined DataFrame, which is read twice."""
        self.replace_each(*split_boards(boards_df))

    def replace_with_nothing(self, days: Iterable[date]) -> None:
        """Truncate the partitions for ``days`` in both leaderboards."""
        days = list(days)
        self.operator_boards.replace_with_nothing(days)
        self.match_boards.replace_with_nothing(days)

    def read_operator_boards(self) -> DataFrame:
        """Read all operator leaderboard entries, ranked within each day and operator."""
        return select_top_entries(
            self.operator_boards.read(), ["log_date", "operator_id"], size=None
        )

    def read_match_boards(self) -> DataFrame:
        """Read all match leaderboard entries, ranked within each day."""
        return select_top_entries(self.match_boards.read(), ["log_date"], size=None)

    def read(self) -> DataFrame:
        """Read all operator and match entries, ranked within each day and leaderboard."""
        entries_df = union_boards(self.operator_boards.read(), self.match_boards.read())
        return rank_boards(entries_df, by=["log_date"], sizes=None)

    @staticmethod
    def _replace(table: DayTable, entries_df: DataFrame, *group_cols: str) -> None:
        snapshot_df = entries_df.select("log_date", *group_cols, "match_id", "nb_kills")
        sort_cols = ["log_date", *group_cols, snapshot_df.nb_kills.desc(), "match_id"]
        table.replace(
            snapshot_df.repartition("log_date").sortWithinPartitions(*sort_cols)
        )
