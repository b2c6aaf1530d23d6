"""Daily job: compute and store a day's leaderboards, then publish the two rolling reports."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fragboard.operators.boards import both_boards
from fragboard.operators.by_match import PROBE_SHARE
from fragboard.operators.validation import valid_rows
from fragboard.plans.reporting import publish_reports
from fragboard.sources.logs import LogFile, read_log, read_log_files
from fragboard.sources.roster import DEFAULT_ROSTER, Roster
from fragboard.sources.snapshots import SnapshotStore
from fragboard.workspace import materialize_with_days, scratch_scope


class NoValidRowsError(ValueError):
    """Raised when a log has no valid rows, which suggests a broken feed rather than low traffic."""


@scratch_scope()
def store_boards(store: SnapshotStore, boards: DataFrame) -> list[date]:
    """Materialize daily leaderboards, overwrite those days' snapshots and return the days."""
    materialized_boards, days = materialize_with_days(boards)
    if days:
        store.replace(materialized_boards)
    return days


def compute_log_boards(
    spark: SparkSession, log_path: str, roster: Roster = DEFAULT_ROSTER
) -> DataFrame:
    """Compute both leaderboards from the valid rows of the log at ``log_path``."""
    sample_df = valid_rows(read_log(spark, log_path, share=PROBE_SHARE), roster)
    return both_boards(valid_rows(read_log(spark, log_path), roster), probe=sample_df)


@scratch_scope()
def process_day(
    store: SnapshotStore, log_path: str, day: date, roster: Roster = DEFAULT_ROSTER
) -> None:
    """Store both leaderboards of the log at ``log_path`` under ``day``; other days are unchanged.

    Raises `NoValidRowsError` without changing the store if the log has no valid rows.
    """
    boards = compute_log_boards(store.spark, log_path, roster)
    if not store_boards(store, boards.withColumn("log_date", lit(day))):
        raise NoValidRowsError(f"The log {log_path} has no valid row")


def process_and_report(
    store: SnapshotStore, log_path: str, day: date, roster: Roster = DEFAULT_ROSTER
) -> None:
    """Run `process_day`, then publish both rolling reports, named after ``day``."""
    process_day(store, log_path, day, roster)
    publish_reports(store, day)


def process_delivery(
    store: SnapshotStore, files: Sequence[LogFile], roster: Roster = DEFAULT_ROSTER
) -> list[date]:
    """Store the leaderboards for all days in ``files`` in one scan, and return the days written.

    Each day's existing snapshots are fully overwritten. A day without valid rows is skipped and
    keeps its snapshots.
    """
    valid_df = valid_rows(read_log_files(store.spark, files), roster)
    return store_boards(store, both_boards(valid_df, by=["log_date"]))
