"""Jobs that process log files into leaderboard snapshots and text reports."""

import logging
from collections.abc import Callable, Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from fragboard.operators.boards import both_boards
from fragboard.plans import daily, reporting
from fragboard.plans.backfill import backfill, get_preceding_days
from fragboard.plans.catch_up import catch_up
from fragboard.plans.generate import rehearse
from fragboard.plans.quarantine import SortedLines
from fragboard.queries.dataset import RUN_DAY, SEED, Dataset
from fragboard.session import run_concurrently
from fragboard.sources.logs import find_log_files
from fragboard.sources.report_files import read_reports
from fragboard.sources.snapshots import SnapshotStore
from fragboard.workspace import create_scratch_folder, scratch_scope

# IDs of operators released after the roster was last updated.
NEW_OPERATORS = (254,)

_log = logging.getLogger(__name__)


def process_day(spark: SparkSession, data_dir: str, day: date = RUN_DAY) -> DataFrame:
    """Overwrite both leaderboards for ``day`` from its log and return the full snapshot store."""
    return _run_daily_job(Dataset(spark, data_dir), daily.process_day, day).read()


def process_and_report(
    spark: SparkSession, data_dir: str, day: date = RUN_DAY
) -> DataFrame:
    """Run the full daily job for ``day`` and return the lines of both rolling reports."""
    store = _run_daily_job(Dataset(spark, data_dir), daily.process_and_report, day)
    return read_reports(spark, store.report_folder)


def update_rolling_reports(
    spark: SparkSession, data_dir: str, day: date = RUN_DAY
) -> DataFrame:
    """Publish both rolling reports from stored snapshots only and return their lines."""
    store = Dataset(spark, data_dir).stocked_store()
    reporting.publish_reports(store, day)
    return read_reports(spark, store.report_folder)


def catch_up_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the backlog of daily logs and return the lines of every resulting report."""
    data = Dataset(spark, data_dir)
    store = data.empty_store()
    with scratch_scope():
        _, log_dir = run_concurrently(
            spark, lambda: data.stock(store), lambda: data.as_files(data.log_lines)
        )
        catch_up(store, log_dir, data.roster)
    return read_reports(spark, store.report_folder)


def reprocess_resent_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the original and resent logs, and return the snapshots with each day's ``source``."""
    data = Dataset(spark, data_dir)
    store = data.empty_store()
    with scratch_scope():
        original_dir, resent_dir = run_concurrently(
            spark,
            lambda: data.as_files(data.log_lines),
            lambda: data.as_files(data.resent_lines),
        )
        daily.process_delivery(store, find_log_files(spark, original_dir), data.roster)
        replaced_days = daily.process_delivery(
            store, find_log_files(spark, resent_dir), data.roster
        )
    source = when(col("log_date").isin(replaced_days), "resent_lines").otherwise(
        "log_lines"
    )
    return store.read().withColumn("source", source)


def replay_quarantine(
    spark: SparkSession, data_dir: str, new_operators: Iterable[int] = NEW_OPERATORS
) -> DataFrame:
    """Replay quarantined lines after adding ``new_operators`` to the roster.

    Return the daily leaderboards with each day's counts of recovered and still-quarantined lines.
    """
    data = Dataset(spark, data_dir)
    store = data.empty_store()
    root = create_scratch_folder(spark, "lines")
    tables = SortedLines(spark, root, data.roster)
    tables.replace_days(data.log_lines)
    daily.store_boards(store, both_boards(tables.clean.read(), by=["log_date"]))
    SortedLines(spark, root, data.roster.extended(new_operators)).replay(store)
    entries = store.read()
    entries_with_counts = entries.join(tables.daily_counts(), "log_date")
    return entries_with_counts.select(
        *entries.columns, "nb_recovered", "nb_quarantined"
    )


def backfill_snapshots(
    spark: SparkSession, data_dir: str, day: date = RUN_DAY
) -> DataFrame:
    """Backfill the ten days before ``day`` with placeholder leaderboards built from all lines."""
    data = Dataset(spark, data_dir)
    log_path = data.as_files(data.log_lines)
    snapshots = backfill(
        data.empty_store(), log_path, get_preceding_days(day), data.roster
    )
    return snapshots.select(
        "board", "log_date", "operator_id", "place", "match_id", "nb_kills"
    )


def rehearse_daily_run(
    spark: SparkSession, data_dir: str, day: date = RUN_DAY, seed: int = SEED
) -> DataFrame:
    """Load-test the daily job and return the report lines.

    The input is a corrupted synthetic log with as many matches as the archive.
    """
    data = Dataset(spark, data_dir)
    store = data.empty_store()
    with scratch_scope():
        sample_log_path, nb_matches = run_concurrently(
            spark, lambda: data.as_files(data.log_lines), data.count_matches
        )
        if nb_matches:
            rehearse(store, sample_log_path, day, nb_matches, seed, data.roster)
    return read_reports(spark, store.report_folder)


def _run_daily_job(data: Dataset, job: Callable, day: date) -> SnapshotStore:
    store = data.empty_store()
    with scratch_scope():
        _, log_path, roster = run_concurrently(
            data.spark,
            lambda: data.stock(store),
            lambda: data.log_of(day),
            lambda: data.roster,
        )
        try:
            job(store, log_path, day, roster)
        except daily.NoValidRowsError as error:
            _log.error("%s was not processed: %s", day, error)
    return store
