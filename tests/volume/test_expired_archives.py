"""Tests that archives stay clustered by match across expiry so they compress well."""

from collections import Counter

from fragboard.plans.archive import LogArchive
from tests.support import collect_row_counts
from tests.volume.logs import (
    NB_MATCHES,
    ROWS,
    read_parquet_match_ids,
    count_match_id_runs,
    create_unsorted_log,
)


def test_rows_are_clustered_by_match_before_and_after_expiry(spark, store, tmp_path):
    archive, new_archive = (
        LogArchive(spark, str(tmp_path / name)) for name in ("old", "new")
    )
    archive.load_table(create_unsorted_log(spark), "history")
    archive.expire_into(new_archive, store)
    assert collect_row_counts(new_archive.read()) == Counter(ROWS)
    for name in ("old", "new"):
        assert (
            count_match_id_runs(read_parquet_match_ids(tmp_path / name)) == NB_MATCHES
        )
