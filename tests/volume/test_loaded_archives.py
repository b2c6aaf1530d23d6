"""Tests that archived files are clustered for compression and aggregated on binary-encoded IDs."""

from fragboard.plans.archive import LogArchive
from tests.datasets import rows_to_log_lines
from tests.support import october, get_physical_plan, write_text
from tests.volume.logs import (
    NB_MATCHES,
    ROWS,
    read_parquet_match_ids,
    count_match_id_runs,
)


def test_loaded_file_is_clustered_by_match(spark, tmp_path):
    write_text(
        tmp_path / "inbox/20241027.log",
        [text for _, _, text in rows_to_log_lines(ROWS)],
    )
    archive = LogArchive(spark, str(tmp_path / "archive"))
    archive.load_files(str(tmp_path / "inbox"))
    assert (
        count_match_id_runs(read_parquet_match_ids(tmp_path / "archive")) == NB_MATCHES
    )

    summary_df = archive.daily_summary()
    total_kills = sum(values[-1] for values in ROWS)
    assert "unhex(" in get_physical_plan(summary_df)
    assert summary_df.collect() == [
        (october(27), len(ROWS), len(ROWS), total_kills, NB_MATCHES, 7)
    ]
