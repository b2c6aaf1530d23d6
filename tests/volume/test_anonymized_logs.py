"""Tests that exports still compress well after match IDs are anonymized."""

from fragboard.plans.exports import export_anonymized
from tests.volume.logs import (
    NB_MATCHES,
    ROWS,
    create_large_unclustered_log,
    measure_shuffle_write_bytes,
    count_match_id_runs,
    create_unsorted_log,
    read_log_match_ids,
)


def test_export_is_compressed_and_sorted_by_anonymized_match_id(spark, tmp_path):
    export_anonymized(create_unsorted_log(spark), str(tmp_path))
    match_ids = read_log_match_ids(tmp_path)
    assert (len(match_ids), count_match_id_runs(match_ids)) == (len(ROWS), NB_MATCHES)
    assert match_ids == sorted(match_ids)


def test_repeated_ids_compress_well_in_shuffle(spark, tmp_path):
    log_df = create_large_unclustered_log(spark)
    shuffle_bytes = measure_shuffle_write_bytes(
        spark, lambda: export_anonymized(log_df, str(tmp_path))
    )
    assert 0 < shuffle_bytes < 18 * log_df.count()


def test_matches_stay_contiguous_when_log_exceeds_advisory_partition_size(
    spark, tmp_path
):
    log_df = create_large_unclustered_log(spark).repartition(8)
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "400k")
    try:
        export_anonymized(log_df, str(tmp_path))
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    match_ids = read_log_match_ids(tmp_path)
    assert (len(match_ids), count_match_id_runs(match_ids)) == (
        log_df.count(),
        len(set(match_ids)),
    )
