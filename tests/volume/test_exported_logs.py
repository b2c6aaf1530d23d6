"""Tests that daily exports are clustered by match so they compress well."""

from collections import Counter

from fragboard.sources.logs import read_exported_logs, write_log
from tests.support import collect_row_counts
from tests.volume.logs import (
    NB_MATCHES,
    ROWS,
    count_match_id_runs,
    create_unsorted_log,
    read_log_match_ids,
)


def test_daily_export_is_compressed_and_clustered_by_match(spark, tmp_path):
    write_log(create_unsorted_log(spark), str(tmp_path), by_day=True)
    assert collect_row_counts(read_exported_logs(spark, str(tmp_path))) == Counter(ROWS)
    assert count_match_id_runs(read_log_match_ids(tmp_path)) == NB_MATCHES
