"""Tests for the physical plan properties that let the jobs scale to large logs."""

import re

import pytest

from fragboard.operators.anonymize import rekey_matches
from fragboard.operators.synthetic import SyntheticLog
from fragboard.queries import boards, game_stats, logs, profiles
from fragboard.queries.dataset import Dataset
from tests.support import get_physical_plan


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


def test_simple_validation_and_date_filters_are_pushed_down(spark, awkward_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    try:
        plan = get_physical_plan(boards.rolling_operator_board(spark, awkward_dir))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    pushed_filters = plan.partition("PushedFilters")[2]
    for predicate in ("In(operator_id", "LessThanOrEqual(nb_kills,4)", "In(log_date"):
        assert predicate in pushed_filters


@pytest.mark.parametrize(
    ("query", "nb_shuffles"),
    [
        (boards.operator_top_matches, 2),
        (boards.calendar_week_boards, 3),
        (game_stats.operator_top_players, 3),
        (game_stats.frequent_player_pairs, 3),
    ],
)
def test_top_n_per_group_applies_partial_limit_before_shuffle(
    spark, awkward_dir, query, nb_shuffles
):
    plan = get_physical_plan(query(spark, awkward_dir))
    assert re.search(r"WindowGroupLimit .* Partial", plan)
    assert (plan.count("FileScan"), count_shuffles(plan)) == (1, nb_shuffles)


@pytest.mark.parametrize("query", [boards.top_matches, profiles.preview_log])
def test_global_top_n_avoids_full_sort(spark, awkward_dir, query):
    assert "TakeOrderedAndProject" in get_physical_plan(query(spark, awkward_dir))


def test_line_is_split_once_for_all_validation_rules(spark, awkward_dir):
    assert get_physical_plan(logs.union_tables(spark, awkward_dir)).count("split(") == 1


def test_generation_and_rekeying_require_no_shuffle(spark, awkward_dir):
    assert (
        count_shuffles(
            get_physical_plan(SyntheticLog(100, 1, 0.01, batch_size=10).rows(spark))
        )
        == 0
    )
    assert (
        count_shuffles(
            get_physical_plan(rekey_matches(Dataset(spark, awkward_dir).rows))
        )
        == 0
    )
