"""Queries that run each streaming job to completion on a table replayed as micro-batches."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from fragboard.operators.boards import union_all
from fragboard.plans.reporting import REPORTS
from fragboard.queries.dataset import RUN_DAY, Dataset
from fragboard.sources.report_files import read_reports
from fragboard.streaming.boards import (
    StreamingMatchBoards,
    StreamingOperatorBoards,
    StreamingReports,
)
from fragboard.streaming.feeds import replay
from fragboard.streaming.ingest import LineIngest, QualityAlerts
from fragboard.streaming.matches import MatchSummaries
from fragboard.streaming.players import ActivePlayers
from fragboard.workspace import create_scratch_folder, scratch_scope


def stream_ingest_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the log lines and return each exactly once, from the clean or quarantine table."""
    data = Dataset(spark, data_dir)
    job = LineIngest(spark, create_scratch_folder(spark, "ingest"), data.roster)
    _replay(data.log_lines, job.start)
    return job.read()


def stream_quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each day's share of invalid rows and whether it exceeds the alert threshold."""
    data = Dataset(spark, data_dir)
    job = QualityAlerts(spark, create_scratch_folder(spark, "alerts"), data.roster)
    _replay(data.match_log, job.start)
    return job.read()


def stream_active_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily counts of active and new players."""
    data = Dataset(spark, data_dir)
    job = ActivePlayers(spark, create_scratch_folder(spark, "players"), data.roster)
    _replay(data.match_log, job.start)
    return job.read()


def stream_match_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one summary row per match, aggregated across all micro-batches and days."""
    data = Dataset(spark, data_dir)
    job = MatchSummaries(spark, create_scratch_folder(spark, "matches"), data.roster)
    _replay(data.match_log, job.start)
    return job.read()


def stream_operator_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored daily operator leaderboards after the final micro-batch."""
    data = Dataset(spark, data_dir)
    store = data.empty_store()
    _replay(data.match_log, StreamingOperatorBoards(store, data.roster).start)
    return store.read_operator_boards()


def stream_match_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored daily match leaderboards after the final micro-batch."""
    data = Dataset(spark, data_dir)
    store = data.empty_store()
    _replay(data.match_log, StreamingMatchBoards(store, data.roster).start)
    return store.read_match_boards()


def stream_rolling_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines of both rolling reports as published after the final micro-batch."""
    data = Dataset(spark, data_dir)
    store = data.stocked_store()
    job = StreamingReports(store, data.roster)
    _replay(data.log_lines, job.start)
    reports_df = read_reports(spark, store.report_folder)
    report_day = job.report_day() or RUN_DAY
    return union_all(
        reports_df.filter(col("file_name") == report.file_name(report_day)).select(
            lit(report.board).alias("board"), "line_no", "line"
        )
        for report in REPORTS
    )


@scratch_scope()
def _replay(table: DataFrame, start: Callable[[DataFrame], StreamingQuery]) -> None:
    start(
        replay(table, create_scratch_folder(table.sparkSession, "feed"))
    ).awaitTermination()
