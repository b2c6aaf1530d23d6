"""Tests that anomaly screening keeps the rows of each match co-located during shuffles."""

from fragboard.models.anomalies import screened_boards
from fragboard.operators.boards import both_boards
from tests.support import collect_row_counts
from tests.volume.logs import scratch_plans, extract_shuffle_keys, create_unsorted_log


def test_non_skewed_matches_are_screened_and_scored_without_shuffling_by_player_id(
    spark,
):
    log_df = create_unsorted_log(spark)
    with scratch_plans() as plans:
        boards_df = screened_boards(log_df, threshold=float("inf"))
    shuffle_keys = extract_shuffle_keys("\n".join(plans))
    assert shuffle_keys and not any(
        "player_id" in key_cols for key_cols in shuffle_keys
    )
    assert collect_row_counts(boards_df) == collect_row_counts(
        both_boards(log_df, ["log_date"])
    )
