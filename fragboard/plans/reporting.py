"""Publish the rolling reports from stored snapshots without reading any logs."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_format, explode, format_string

from fragboard.game import MATCH_BOARD, OPERATOR_BOARD, WEEK_DAYS
from fragboard.operators.boards import (
    merge_match_boards,
    merge_operator_boards,
    union_all,
)
from fragboard.operators.reports import match_report_lines, operator_report_lines
from fragboard.operators.weeks import day_array, explode_rolling_weeks
from fragboard.sources.day_table import DayTable
from fragboard.sources.report_files import write_reports
from fragboard.sources.snapshots import SnapshotStore


@dataclass(frozen=True)
class Report:
    """A report's file name stem and the functions that merge and format its leaderboard."""

    board: str
    stem: str
    merge: Callable[..., DataFrame]
    to_lines: Callable[..., DataFrame]

    def file_name(self, day: date) -> str:
        return f"{self.stem}_{day:%Y%m%d}.txt"

    def lines(self, entries: DataFrame) -> DataFrame:
        """Return the report lines for each ``as_of`` date, from the union of its week's entries."""
        lines = self.to_lines(self.merge([entries], by=["as_of"]), by=["as_of"])
        file_name = format_string(
            f"{self.stem}_%s.txt", date_format("as_of", "yyyyMMdd")
        )
        return lines.select(file_name.alias("file_name"), "line_no", "line")

    def write(self, entries: DataFrame, folder: str, day: date) -> None:
        """Write the top-ranked ``entries`` to the report file for ``day``."""
        write_reports(
            self.lines(_with_as_of_date(entries, day)), folder, [self.file_name(day)]
        )


OPERATOR_REPORT = Report(
    OPERATOR_BOARD, "operator_top100", merge_operator_boards, operator_report_lines
)
MATCH_REPORT = Report(
    MATCH_BOARD, "match_top10", merge_match_boards, match_report_lines
)
REPORTS = (OPERATOR_REPORT, MATCH_REPORT)


def read_latest_snapshots(
    table: DayTable, count: int = WEEK_DAYS, until: date = date.max
) -> DataFrame:
    """Read the latest ``count`` daily snapshots on or before ``until``, or all if fewer exist."""
    if count < 1:
        raise ValueError(f"A week needs at least one day, not {count}")
    return table.read([day for day in table.days() if day <= until][-count:])


def publish_reports(
    store: SnapshotStore, day: date, week: int = WEEK_DAYS, until: date = date.max
) -> None:
    """Write both reports from `read_latest_snapshots`; ``day`` only affects the file names."""
    _publish_weekly_reports(
        store,
        [day],
        lambda table: _with_as_of_date(read_latest_snapshots(table, week, until), day),
    )


def publish_reports_as_of(store: SnapshotStore, days: Sequence[date]) -> None:
    """Write both reports for each of the stored ``days``, using the rolling week ending on it."""

    def read_weeks(table: DayTable) -> DataFrame:
        stored_days = table.days()
        end_indices = [
            index + 1 for index, day in enumerate(stored_days) if day in days
        ]
        required_days = {
            day for end in end_indices for day in stored_days[:end][-WEEK_DAYS:]
        }
        return explode_rolling_weeks(table.read(required_days), stored_days).filter(
            col("as_of").isin(list(days))
        )

    _publish_weekly_reports(store, days, read_weeks)


def _with_as_of_date(entries: DataFrame, day: date) -> DataFrame:
    return entries.withColumn("as_of", explode(day_array([day])))


def _publish_weekly_reports(
    store: SnapshotStore,
    days: Sequence[date],
    read_weeks: Callable[[DayTable], DataFrame],
) -> None:
    tables = (store.operator_boards, store.match_boards)
    lines = union_all(
        report.lines(read_weeks(table))
        for report, table in zip(REPORTS, tables, strict=True)
    )
    file_names = [report.file_name(day) for day in days for report in REPORTS]
    write_reports(lines, store.report_folder, file_names)
