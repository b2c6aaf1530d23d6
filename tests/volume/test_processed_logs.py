"""Tests that the daily job shuffles the log only once and that log files are written compressed."""

from fragboard.operators.boards import both_boards
from fragboard.plans.daily import process_day
from fragboard.sources.local import create_local_table
from fragboard.sources.logs import LINE_SCHEMA, write_lines
from tests.datasets import rows_to_log_lines
from tests.support import collect_row_counts, create_log_df, october, row
from tests.volume.logs import (
    ROWS,
    scratch_plans,
    extract_shuffle_keys,
    read_log_match_ids,
)


def test_compressed_log_is_scored_after_one_shuffle(spark, store, tmp_path):
    log_dir = str(tmp_path / "logs")
    write_lines(
        create_local_table(spark, LINE_SCHEMA, rows_to_log_lines(ROWS)), log_dir
    )
    assert len(read_log_match_ids(log_dir)) == len(ROWS)
    with scratch_plans() as plans:
        process_day(store, log_dir, october(27))
    assert extract_shuffle_keys(plans[-1]) == [["operator_id"], ["match_id"]]


def test_scoring_skewed_match_separately_gives_same_result(spark, small_lobbies):
    log_df = create_log_df(
        spark, ROWS[:400] + [row(n % 9, 99, kills=n % 5) for n in range(100)]
    )
    assert collect_row_counts(both_boards(log_df, probe=log_df)) == collect_row_counts(
        both_boards(log_df)
    )
