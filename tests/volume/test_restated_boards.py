"""Tests that restatement keeps the aggregates of each match co-located during shuffles."""

from fragboard.plans.restate import RestatedBoards
from fragboard.queries.stored_boards_sql import RESTATE_LATE_MATCHES
from tests import datasets
from tests.support import assert_matches_sql, create_log_df, row
from tests.volume.logs import (
    ROWS,
    scratch_plans,
    extract_shuffle_keys,
    create_unsorted_log,
)


def test_non_skewed_matches_are_not_shuffled_by_player_id(spark, tmp_path):
    with scratch_plans() as plans:
        RestatedBoards(spark, str(tmp_path)).apply(create_unsorted_log(spark))
    shuffle_keys = extract_shuffle_keys("\n".join(plans))
    assert shuffle_keys and not any(
        "player_id" in key_cols for key_cols in shuffle_keys
    )


def test_skewed_match_is_fully_attributed_to_its_first_day(
    spark, tmp_path, small_lobbies
):
    rows = ROWS[:400] + [
        row(n % 9, 99, kills=n % 5, day=26 + n % 2) for n in range(300)
    ]
    rows += [row(n, 99, day=26) for n in range(40)]
    restated = RestatedBoards(spark, str(tmp_path / "restated"))
    restated.apply(create_log_df(spark, rows))
    data_dir = datasets.write(tmp_path, match_log=rows)
    assert_matches_sql(restated.store.read(), RESTATE_LATE_MATCHES, data_dir)
