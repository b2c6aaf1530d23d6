"""Derived leaderboard views: history, ties at the cutoff and player details."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, least, min_by, struct, when

from fragboard.functions.packing import with_packed_ids
from fragboard.game import MATCH_BOARD_SIZE, WEEK_DAYS
from fragboard.operators.boards import (
    DEFAULT_SIZES,
    BoardSizes,
    board_name,
    board_size_limit,
    match_board,
    rank_boards,
    select_top_entries,
)
from fragboard.operators.ranking import with_rank_counts
from fragboard.operators.scores import (
    compute_player_match_totals,
    aggregate_kills,
    compute_scores_from_aggregates,
)
from fragboard.operators.skew import broadcast_if_small
from fragboard.operators.weeks import explode_rolling_weeks
from fragboard.workspace import materialize, materialized

_DAY_KEYS = ["log_date"]
_DAY_MATCH_KEYS = ["log_date", "match_id"]


def compute_rolling_history(
    daily_boards: DataFrame,
    days: Sequence[date],
    sizes: BoardSizes = DEFAULT_SIZES,
    week: int = WEEK_DAYS,
) -> DataFrame:
    """Return a snapshot of both rolling boards for each of ``days``, keyed by ``as_of``."""
    entries = explode_rolling_weeks(daily_boards, days, week)
    return rank_boards(entries, by=["as_of"], sizes=sizes, ties=_DAY_KEYS)


def compute_rolling_changes(
    daily_boards: DataFrame,
    days: Sequence[date],
    sizes: BoardSizes = DEFAULT_SIZES,
    week: int = WEEK_DAYS,
) -> DataFrame:
    """Classify each rolling board entry's rank change between the last two of ``days``."""
    entries = explode_rolling_weeks(daily_boards, days, week).filter(
        col("as_of").isin(days[-2:])
    )
    snapshots = rank_boards(entries, by=["as_of"], sizes=sizes, ties=_DAY_KEYS)
    is_latest = col("as_of").isin(days[-1:])
    places = snapshots.groupBy(
        "board", "operator_id", "match_id", "log_date", "nb_kills"
    ).agg(
        F.max(when(~is_latest, col("place"))).alias("old_place"),
        F.max(when(is_latest, col("place"))).alias("new_place"),
    )
    old_place = col("old_place")
    new_place = col("new_place")
    movement = (
        when(old_place.isNull(), "entered")
        .when(~col("log_date").isin(days[-week:]), "expired")
        .when(new_place.isNull(), "displaced")
        .when(new_place < old_place, "up")
        .when(new_place > old_place, "down")
        .otherwise("same")
    )
    return places.withColumn("movement", movement)


@with_packed_ids()
def cut_ties(rows: DataFrame, sizes: BoardSizes = DEFAULT_SIZES) -> DataFrame:
    """Return each daily ranking's cutoff score and the number of tied matches kept and dropped."""
    ranking_window = Window.partitionBy("log_date", "operator_id")
    cumulative_count = F.sum("nb_tied").over(ranking_window.orderBy(desc("cut_score")))
    score_counts = (
        compute_scores_from_aggregates(aggregate_kills(rows, _DAY_KEYS), _DAY_KEYS)
        .groupBy("log_date", "operator_id", col("nb_kills").alias("cut_score"))
        .agg(count("*").alias("nb_tied"))
        .withColumn("nb_candidates", F.sum("nb_tied").over(ranking_window))
        .withColumn("nb_above", cumulative_count - col("nb_tied"))
    )
    remaining_places = least(board_size_limit(sizes), col("nb_candidates")) - col(
        "nb_above"
    )
    return score_counts.filter(remaining_places.between(1, col("nb_tied"))).select(
        board_name().alias("board"),
        "log_date",
        "operator_id",
        "nb_candidates",
        "cut_score",
        "nb_above",
        remaining_places.alias("nb_tied_in"),
        (col("nb_tied") - remaining_places).alias("nb_tied_out"),
    )


@with_packed_ids()
@materialized
def top_match_players(rows: DataFrame, size: int = MATCH_BOARD_SIZE) -> DataFrame:
    """Return the daily match boards with the count and lowest id of each match's top scorers."""
    totals = materialize(compute_player_match_totals(rows, _DAY_KEYS))
    scores = totals.groupBy(*_DAY_MATCH_KEYS).agg(F.max("nb_kills").alias("nb_kills"))
    board = broadcast_if_small(select_top_entries(scores, _DAY_KEYS, size))
    return (
        totals.join(board, [*_DAY_MATCH_KEYS, "nb_kills"])
        .groupBy(board.columns)
        .agg(F.min("player_id").alias("player_id"), count("*").alias("nb_best_players"))
    )


@materialized
def top_match_scoreboards(rows: DataFrame, size: int = MATCH_BOARD_SIZE) -> DataFrame:
    """Return the rank, totals and best operator of every player in each day's top matches."""
    player_keys = [*_DAY_MATCH_KEYS, "player_id", "match_place"]
    board = match_board(rows, _DAY_KEYS, size).select(
        *_DAY_MATCH_KEYS, col("place").alias("match_place")
    )
    operator_totals = (
        rows.join(broadcast_if_small(board), _DAY_MATCH_KEYS)
        .groupBy(*player_keys, "operator_id")
        .agg(count("*").alias("nb_rows"), F.sum("nb_kills").alias("nb_kills"))
    )
    most_kills_first = struct(-col("nb_kills"), "operator_id")
    player_totals = operator_totals.groupBy(*player_keys).agg(
        F.sum("nb_rows").alias("nb_rows"),
        F.sum("nb_kills").alias("nb_kills"),
        min_by("operator_id", most_kills_first).alias("best_operator_id"),
    )
    ranked = with_rank_counts(
        materialize(player_totals), _DAY_MATCH_KEYS, "nb_kills", member="player_id"
    )
    return ranked.select(
        *player_keys,
        (col("nb_higher") + 1).cast("int").alias("player_place"),
        "nb_rows",
        "nb_kills",
        "best_operator_id",
    )
