"""Backfill history for a new installation, so that its first rolling reports cover a full week."""

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit

from fragboard.operators.anonymize import rekey_matches
from fragboard.operators.boards import union_all
from fragboard.operators.weeks import day_array, get_logged_days
from fragboard.plans.daily import compute_log_boards
from fragboard.sources.day_table import DayTable
from fragboard.sources.local import create_local_table
from fragboard.sources.logs import find_log_files
from fragboard.sources.roster import DEFAULT_ROSTER, Roster
from fragboard.sources.snapshots import SnapshotStore
from fragboard.workspace import materialize_result

BACKFILL_DAYS = 10

_PLACEHOLDER_SCHEMA = "log_date date, match_id string"
_PLACEHOLDER_KEY = ["log_date", "match_id"]


def get_preceding_days(day: date, num_days: int = BACKFILL_DAYS) -> list[date]:
    """Return the ``num_days`` calendar days before ``day``, oldest first."""
    return [day - timedelta(offset) for offset in range(num_days, 0, -1)]


def backfill(
    store: SnapshotStore,
    log_path: str,
    days: Iterable[date],
    roster: Roster = DEFAULT_ROSTER,
    force: bool = False,
) -> DataFrame:
    """Store one log's leaderboards as placeholders for each of ``days``, and return the copies.

    Each day and leaderboard gets new match ids; ranks and scores are unchanged. The ids are
    recorded before the leaderboards are written, so placeholders can be distinguished from real
    data even after an interrupted run. Unless ``force`` is set, raises ValueError without writing
    anything if any of the days already has real leaderboards.
    """
    days = sorted(set(days))
    placeholder_ids = DayTable(
        store.spark, f"{store.root}/placeholder_ids", _PLACEHOLDER_SCHEMA
    )
    if not force and (
        real_days := _get_non_placeholder_days(store, placeholder_ids, days)
    ):
        raise ValueError(
            f"A backfill would replace the real boards of {', '.join(map(str, real_days))}"
        )
    boards = materialize_result(
        lambda: compute_log_boards(store.spark, log_path, roster)
    )
    daily_copies = boards.withColumn("log_date", explode(day_array(days)))
    placeholders = rekey_matches(daily_copies, by=["board", "log_date"])
    placeholder_ids.append(placeholders.select(_PLACEHOLDER_KEY))
    store.replace(placeholders)
    return placeholders


def _get_non_placeholder_days(
    store: SnapshotStore, placeholder_ids: DayTable, days: list[date]
) -> list[date]:
    tables = (store.operator_boards, store.match_boards)
    if not any(set(days).intersection(table.days()) for table in tables):
        return []
    stored_keys = union_all(
        table.read(days).select(_PLACEHOLDER_KEY) for table in tables
    )
    return get_logged_days(
        stored_keys.join(placeholder_ids.read(days), _PLACEHOLDER_KEY, "left_anti")
    )


def import_snapshots(
    store: SnapshotStore, operator_folder: str, match_folder: str
) -> None:
    """Import leaderboards from daily CSV files with a header row, such as 20241026.csv."""
    store.replace_each(
        _read_dated_entries(store.operator_boards, operator_folder),
        _read_dated_entries(store.match_boards, match_folder),
    )


def _read_dated_entries(table: DayTable, folder: str) -> DataFrame:
    empty_df = create_local_table(table.spark, table.schema)
    typed_cols = [col(field.name).cast(field.dataType) for field in empty_df.schema]
    daily_dfs = [
        table.spark.read.csv(file.path, header=True).withColumn(
            "log_date", lit(file.day)
        )
        for file in find_log_files(table.spark, folder)
    ]
    return union_all([empty_df, *[df.select(typed_cols) for df in daily_dfs]])
