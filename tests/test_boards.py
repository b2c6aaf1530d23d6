"""Test leaderboard and report semantics on logs small enough to verify by hand."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from fragboard.functions.cells import format_decimal
from fragboard.operators import board_views, boards, reports
from fragboard.operators.buckets import with_match_prefix
from fragboard.operators.weeks import latest_days
from fragboard.sources.local import create_local_table
from tests.datasets import generate_random_rows
from tests.support import (
    collect_row_counts,
    create_log_df,
    match,
    october,
    get_physical_plan,
    row,
    spark_settings,
)

THREE_MATCH_ROWS = [
    row(1, 1, 14, 4),
    row(1, 1, 24, 3),
    row(2, 1, 14, 1),
    row(2, 1, 14, 0),
    row(1, 2, 14, 2),
    row(2, 2, 14, 4),
    row(3, 2, 24, 4),
    row(3, 3, 24, 3),
    row(3, 3, 24, 3),
]


def collect_ordered_lines(lines_df) -> list[str]:
    return [record.line for record in lines_df.orderBy("line_no").collect()]


def test_operator_report_ranks_by_mean_kills_per_row_and_breaks_ties_by_id(spark):
    board_df = boards.operator_board(create_log_df(spark, THREE_MATCH_ROWS))
    assert collect_ordered_lines(reports.operator_report_lines(board_df)) == [
        f"14|{match(2)}:3.0,{match(1)}:1.6666666666666667",
        f"24|{match(2)}:4.0,{match(1)}:3.0,{match(3)}:3.0",
    ]


def test_match_report_ranks_by_top_player_kills_and_counts_duplicate_rows(spark):
    board_df = boards.match_board(create_log_df(spark, THREE_MATCH_ROWS))
    expected = [f"{match(1)}:7", f"{match(3)}:6", f"{match(2)}:4"]
    assert collect_ordered_lines(reports.match_report_lines(board_df)) == expected


def test_board_size_limit_is_enforced_with_ties(spark):
    operator_board_df, match_board_df = boards.split_boards(
        boards.both_boards(create_log_df(spark, [row(1, n) for n in range(101, 0, -1)]))
    )
    assert set(collect_row_counts(operator_board_df, "place", "match_id")) == {
        (n, match(n)) for n in range(1, 101)
    }
    assert set(collect_row_counts(match_board_df, "place", "match_id")) == {
        (n, match(n)) for n in range(1, 11)
    }


def test_uses_sharded_top_n_above_window_group_limit_threshold(spark):
    log_df = create_log_df(spark, generate_random_rows(4, [27], 150))
    with spark_settings(spark, {"spark.sql.optimizer.windowGroupLimitThreshold": "2"}):
        sharded_df = boards.operator_board(log_df, size=3)
    assert get_physical_plan(sharded_df).count("Window [") == 2
    assert collect_row_counts(sharded_df) == collect_row_counts(
        boards.operator_board(log_df, size=3)
    )


def test_merge_does_not_deduplicate_matches_across_boards(spark):
    daily_dfs = [create_log_df(spark, [row(1, 1, kills=kills)] * 2) for kills in (4, 3)]
    merged_df = boards.merge_match_boards(map(boards.match_board, daily_dfs))
    assert set(collect_row_counts(merged_df)) == {(1, match(1), 8), (2, match(1), 6)}


def test_merged_bucket_boards_match_global_board(spark):
    log_df = with_match_prefix(
        create_log_df(spark, generate_random_rows(4, [27], 150)).repartition(5)
    )
    bucket_dfs = [
        log_df.filter("match_prefix < '8'"),
        log_df.filter("match_prefix >= '8'"),
    ]
    merged_df = boards.merge_operator_boards(
        [boards.operator_board(df, size=7) for df in bucket_dfs], size=7
    )
    assert collect_row_counts(merged_df) == collect_row_counts(
        boards.operator_board(log_df.coalesce(1), size=7)
    )


def test_rolling_changes_classify_all_movement_types(spark):
    scores = {1: [(1, 8)], 2: [(2, 9), (3, 7), (4, 3), (5, 1)], 3: [(6, 6), (7, 5)]}
    rows = [
        row(1, match_no, day=day)
        for day in scores
        for match_no, total in scores[day]
        for _ in range(total)
    ]
    daily_boards_df = boards.both_boards(create_log_df(spark, rows), ["log_date"])
    changes_df = board_views.compute_rolling_changes(
        daily_boards_df,
        [october(day) for day in scores],
        boards.BoardSizes(match=5),
        week=2,
    )
    movements = ["expired", "same", "up", "down", "displaced", "entered", "entered"]
    assert set(
        collect_row_counts(changes_df.filter("board = 'match'"), "match_id", "movement")
    ) == {(match(n), movement) for n, movement in enumerate(movements, start=1)}


@pytest.mark.parametrize(
    ("count", "expected"), [(1, [9]), (3, [2, 5, 9]), (7, [1, 2, 5, 9])]
)
def test_latest_days_skips_days_without_rows(spark, count, expected):
    log_df = create_log_df(spark, [row(1, 1, day=day) for day in (1, 2, 5, 9)])
    candidates = [october(day) for day in range(1, 13)]
    assert latest_days(log_df, candidates, count) == [october(day) for day in expected]


def test_formats_means_as_shortest_decimals_without_exponent(spark):
    means = [
        kills / row_count
        for row_count in range(1, 90)
        for kills in range(4 * row_count + 1)
    ]
    means += [
        1 / row_count
        for row_count in (999, 1000, 1001, 2000, 3000, 10**4, 12_345_678, 10**12)
    ]
    means_df = create_local_table(spark, "mean double", [(mean,) for mean in means])
    for mean, formatted in means_df.select(
        "mean", format_decimal(col("mean"))
    ).collect():
        assert formatted == np.format_float_positional(mean, trim="0")
