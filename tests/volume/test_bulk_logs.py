"""Tests that a log generated in many batches compresses well as log files and as a table."""

import pytest

from fragboard.game import LOG_COLUMNS, PLAYERS_PER_MATCH
from fragboard.plans.generate import generate_bulk_log
from fragboard.sources.logs import read_log
from tests.support import collect_row_counts, to_pandas, read_visible_files
from tests.volume.logs import count_match_id_runs


def test_batches_are_written_compressed_and_returned_clustered_by_match(
    spark, tmp_path
):
    log_df = generate_bulk_log(
        spark, str(tmp_path), millions=0.0003, seed=1, batch_size=100
    )
    log_pdf = to_pandas(log_df)
    assert collect_row_counts(read_log(spark, str(tmp_path))) == collect_row_counts(
        log_df, *LOG_COLUMNS
    )
    assert sum(map(len, read_visible_files(tmp_path).values())) < 45 * len(log_pdf)
    assert count_match_id_runs(log_pdf[log_pdf.fault.isna()].match_id) == 300


@pytest.mark.parametrize(("batch_size", "pool_size"), [(135, 14), (171, 17), (400, 40)])
def test_returned_matches_are_clustered_by_lineup(
    spark, tmp_path, batch_size, pool_size
):
    log_df = generate_bulk_log(
        spark, str(tmp_path), millions=0.0005, seed=1, batch_size=batch_size
    )
    log_pdf = to_pandas(log_df)
    lineup_ids = (
        log_pdf.batch_no * pool_size + PLAYERS_PER_MATCH * log_pdf.match_no % pool_size
    )
    assert count_match_id_runs(lineup_ids) == lineup_ids.nunique()
    assert collect_row_counts(read_log(spark, str(tmp_path))) == collect_row_counts(
        log_df, *LOG_COLUMNS
    )
