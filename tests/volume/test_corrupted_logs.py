"""Tests that fault injection returns rows clustered by match so they compress well."""

from fragboard.operators.sampling import corrupt_rows
from tests.support import collect_row_counts, to_pandas
from tests.volume.logs import (
    NB_MATCHES,
    ROWS,
    create_large_unclustered_log,
    measure_shuffle_write_bytes,
    count_match_id_runs,
    create_unsorted_log,
)


def test_corrupted_log_is_clustered_by_match(spark):
    corrupted_pdf = to_pandas(corrupt_rows(create_unsorted_log(spark), seed=1))
    assert (len(corrupted_pdf), corrupted_pdf.fault.count()) == (len(ROWS), 4)
    assert count_match_id_runs(corrupted_pdf.match_id) == NB_MATCHES


def test_repeated_ids_compress_well_in_shuffle(spark):
    log_df = create_large_unclustered_log(spark)
    assert (
        0
        < measure_shuffle_write_bytes(spark, lambda: corrupt_rows(log_df, seed=1))
        < 18 * log_df.count()
    )


def test_task_count_scales_with_row_count_without_changing_faults(spark, monkeypatch):
    expected = collect_row_counts(
        corrupt_rows(create_unsorted_log(spark), seed=1, ratio=0.1)
    )
    monkeypatch.setattr("fragboard.operators.by_match.PROBE_SHARE", 1.0)
    monkeypatch.setattr("fragboard.operators.by_match._ROWS_PER_TASK", 100)
    corrupted_df = corrupt_rows(create_unsorted_log(spark), seed=1, ratio=0.1)
    assert len(corrupted_df.inputFiles()) > NB_MATCHES / 2
    assert collect_row_counts(corrupted_df) == expected
