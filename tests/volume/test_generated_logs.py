"""Tests that a generated log is stored compactly as a log file and as a table."""

from fragboard.plans.generate import generate_log
from tests.support import to_pandas
from tests.volume.logs import count_match_id_runs, read_log_match_ids


def test_file_is_randomly_ordered_and_returned_rows_are_clustered_by_match(
    spark, tmp_path
):
    log_pdf = to_pandas(generate_log(spark, str(tmp_path), 200, seed=1))
    assert count_match_id_runs(log_pdf.match_id) == 200
    assert count_match_id_runs(read_log_match_ids(tmp_path)) > 0.98 * len(log_pdf)
