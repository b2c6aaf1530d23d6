"""Score and leaderboard queries over the loaded log."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fragboard.game import WEEK_DAYS
from fragboard.operators import board_views, boards, reports, scores
from fragboard.operators.validation import valid_rows
from fragboard.operators.weeks import filter_calendar_week, filter_by_days
from fragboard.queries.dataset import RUN_DAY, Dataset
from fragboard.sources.logs import parse_lines
from fragboard.workspace import materialize_with_days

QUALIFYING_ROWS = 3

_DAY = ["log_date"]


def operator_match_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean kills per operator and match, across all days."""
    return scores.compute_operator_match_means(Dataset(spark, data_dir).rows)


def player_match_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total kills per player and match, across all days."""
    return scores.compute_player_match_totals(Dataset(spark, data_dir).rows)


def match_best_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest single-player kill total per match, across all days."""
    return scores.compute_match_best_totals(Dataset(spark, data_dir).rows)


def operator_top_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the operator leaderboard computed over all days combined."""
    return boards.operator_board(Dataset(spark, data_dir).rows).drop("nb_rows")


def top_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the match leaderboard computed over all days combined."""
    return boards.match_board(Dataset(spark, data_dir).rows)


def qualified_operator_board(
    spark: SparkSession, data_dir: str, min_rows: int = QUALIFYING_ROWS
) -> DataFrame:
    """Return daily operator leaderboards, requiring ``min_rows`` rows per entry to limit noise."""
    return boards.operator_board(Dataset(spark, data_dir).rows, _DAY, min_rows=min_rows)


def rolling_operator_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the operator leaderboard for the latest seven logged days, each scored separately."""
    daily_boards = boards.operator_board(Dataset(spark, data_dir).latest_week(), _DAY)
    board = boards.merge_operator_boards([daily_boards], ties=_DAY)
    return board.select("operator_id", "place", "match_id", "log_date", "nb_kills")


def rolling_match_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the match leaderboard for the latest seven logged days, each scored separately."""
    daily_boards = boards.match_board(Dataset(spark, data_dir).latest_week(), _DAY)
    board = boards.merge_match_boards([daily_boards], ties=_DAY)
    return board.select("place", "match_id", "log_date", "nb_kills")


def calendar_week_boards(
    spark: SparkSession, data_dir: str, day: date = RUN_DAY
) -> DataFrame:
    """Return both leaderboards for the seven calendar days up to ``day``, scored across days."""
    return boards.both_boards(filter_calendar_week(Dataset(spark, data_dir).rows, day))


def merge_operator_boards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge and re-rank the operator leaderboards of the loaded log and the raw log lines."""
    partial_boards = map(
        boards.operator_board, _load_both_logs(Dataset(spark, data_dir))
    )
    return boards.merge_operator_boards(partial_boards).drop("nb_rows")


def merge_match_boards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge and re-rank the match leaderboards of the loaded log and the raw log lines."""
    return boards.merge_match_boards(
        map(boards.match_board, _load_both_logs(Dataset(spark, data_dir)))
    )


def format_operator_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each day's operator leaderboard as report lines."""
    board = boards.operator_board(Dataset(spark, data_dir).rows, _DAY)
    return reports.operator_report_lines(board, _DAY)


def format_match_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each day's match leaderboard as report lines."""
    return reports.match_report_lines(
        boards.match_board(Dataset(spark, data_dir).rows, _DAY), _DAY
    )


def rolling_board_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both rolling leaderboards as of each logged day."""
    daily_boards, days = materialize_with_days(
        boards.both_boards(Dataset(spark, data_dir).rows, _DAY)
    )
    return board_views.compute_rolling_history(daily_boards, days).select(
        "as_of", "board", "operator_id", "place", "match_id", "log_date", "nb_kills"
    )


def rolling_board_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return entries, exits and rank changes on both rolling leaderboards for the latest day."""
    data = Dataset(spark, data_dir)
    days = data.latest_days(WEEK_DAYS + 1)
    return board_views.compute_rolling_changes(
        boards.both_boards(filter_by_days(data.rows, days), _DAY), days
    )


def board_cut_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each daily ranking's cutoff score and how many matches the tie-break excluded."""
    return board_views.cut_ties(Dataset(spark, data_dir).rows)


def top_matches_with_player(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's match leaderboard with the top-scoring player of each match."""
    return board_views.top_match_players(Dataset(spark, data_dir).rows)


def top_match_scoreboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full scoreboard of every match on each day's match leaderboard."""
    return board_views.top_match_scoreboards(Dataset(spark, data_dir).rows)


def _load_both_logs(data: Dataset) -> list[DataFrame]:
    return [data.rows, valid_rows(parse_lines(data.log_lines), data.roster)]
