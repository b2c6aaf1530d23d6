"""Tests that rating iterations shuffle little data and that skew handling preserves the ratings."""

import re

from fragboard.models.ratings import rate_players
from tests.support import assert_same_rows, to_pandas, create_log_df, row
from tests.volume.logs import ROWS, scratch_plans


def test_iteration_shuffles_one_sum_per_aggregation_and_skew_handling_preserves_ratings(
    spark, request
):
    log_df = create_log_df(
        spark, ROWS[:400] + [row(n % 50, 99, kills=n % 4) for n in range(120)]
    )
    with scratch_plans() as plans:
        baseline_pdf = to_pandas(rate_players(log_df, sweeps=2))
    partial_aggs = re.findall(r"functions=\[partial_.*", plans[-1])
    assert [agg.count("partial_sum") for agg in partial_aggs] == [1] * 4

    request.getfixturevalue("small_lobbies")
    assert_same_rows(to_pandas(rate_players(log_df, sweeps=2)), baseline_pdf)
