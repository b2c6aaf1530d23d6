"""Access to a directory of Parquet tables with one game's logs and leaderboard snapshots."""

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fragboard.functions.packing import pack_ids
from fragboard.game import WEEK_DAYS
from fragboard.operators.validation import valid_rows
from fragboard.operators.weeks import latest_days, get_logged_days, filter_by_days
from fragboard.sources.logs import DATED_LOG_SCHEMA, LINE_SCHEMA, write_lines
from fragboard.sources.roster import Roster
from fragboard.sources.snapshots import (
    MATCH_SNAPSHOT_SCHEMA,
    OPERATOR_SNAPSHOT_SCHEMA,
    SnapshotStore,
)
from fragboard.workspace import create_scratch_folder

# Defaults for the queries that take a run day or a seed.
RUN_DAY = date(2024, 10, 27)
SEED = 1


class Dataset:
    """The tables in ``data_dir``, each stored as ``<name>.parquet``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self._data_dir = data_dir

    @cached_property
    def match_log(self) -> DataFrame:
        """Parsed, unvalidated daily logs. There is no primary key and rows may be duplicated."""
        return self._table("match_log", DATED_LOG_SCHEMA)

    @cached_property
    def log_lines(self) -> DataFrame:
        """Daily log files as raw text, one row per line."""
        return self._table("log_lines", LINE_SCHEMA)

    @cached_property
    def resent_lines(self) -> DataFrame:
        """Raw lines of complete log files that were resent after those in `log_lines`."""
        return self._table("resent_lines", LINE_SCHEMA)

    @cached_property
    def operator_snapshots(self) -> DataFrame:
        """Daily operator leaderboard snapshots from previous runs."""
        return self._table("operator_snapshots", OPERATOR_SNAPSHOT_SCHEMA)

    @cached_property
    def match_snapshots(self) -> DataFrame:
        """Daily match leaderboard snapshots from previous runs."""
        return self._table("match_snapshots", MATCH_SNAPSHOT_SCHEMA)

    @cached_property
    def roster(self) -> Roster:
        """The operators in ``operator_roster``."""
        return Roster(self._table("operator_roster", "operator_id bigint"))

    @cached_property
    def rows(self) -> DataFrame:
        """The valid rows of `match_log`."""
        return valid_rows(self.match_log, self.roster)

    def latest_days(self, count: int = WEEK_DAYS) -> list[date]:
        """Return the latest ``count`` days with valid rows."""
        return latest_days(self.rows, get_logged_days(self.match_log), count)

    def latest_week(self) -> DataFrame:
        """Return the valid rows from the latest seven days with valid data."""
        return filter_by_days(self.rows, self.latest_days())

    def earlier_then_latest(self) -> tuple[list[date], list[date]]:
        """Split the logged days into two batches: all earlier days, then the latest day."""
        days = get_logged_days(self.match_log)
        return days[:-1], days[-1:]

    def count_matches(self) -> int:
        """Count the distinct matches with valid rows."""
        return pack_ids(self.rows.select("match_id")).distinct().count()

    def as_files(self, lines_df: DataFrame) -> str:
        """Write ``lines_df`` back to daily log files and return their scratch directory."""
        log_dir = create_scratch_folder(self.spark, "logs")
        write_lines(lines_df, log_dir)
        return log_dir

    def log_of(self, day: date) -> str:
        """Write one day of `log_lines` to a scratch directory and return its path."""
        return self.as_files(self.log_lines.filter(col("log_date") == day))

    def empty_store(self) -> SnapshotStore:
        """Create an empty snapshot store."""
        return SnapshotStore(self.spark, create_scratch_folder(self.spark, "store"))

    def stocked_store(self) -> SnapshotStore:
        """Create a snapshot store populated with the snapshots from previous runs."""
        store = self.empty_store()
        self.stock(store)
        return store

    def stock(self, store: SnapshotStore) -> None:
        """Load the snapshots from previous runs into ``store``."""
        store.replace_each(self.operator_snapshots, self.match_snapshots)

    def _table(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            f"{self._data_dir}/{name}.parquet"
        )
