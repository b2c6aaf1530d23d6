"""Tests that incrementally updated tables are unaffected by load order, reruns and crashes."""

import re
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fragboard.operators.boards import both_boards
from fragboard.operators.weeks import filter_by_days
from fragboard.plans import merges
from fragboard.plans.archive import LogArchive
from fragboard.plans.quarantine import SortedLines
from fragboard.plans.restate import RestatedBoards
from fragboard.sources.local import create_local_table
from fragboard.sources.logs import LINE_SCHEMA
from fragboard.sources.roster import DEFAULT_ROSTER
from tests.datasets import generate_random_rows
from tests.support import (
    collect_row_counts,
    line,
    create_log_df,
    match,
    october,
    row,
    stopped_at,
    table_reads,
    read_visible_files,
    write_text,
)

WRITE_NOTE_PATCH_TARGET = "fragboard.sources.files.Location.write_note"


def test_archive_loads_each_file_exactly_once_after_crash(spark, tmp_path):
    archive, inbox = LogArchive(spark, str(tmp_path / "archive")), tmp_path / "inbox"
    archive.load_table(create_log_df(spark, [row(1, 1), row(1, 1, kills=9)]), "history")
    write_text(inbox / "eu20241027.log", [line(1, 1), line(1, 1), "broken"])
    with stopped_at(WRITE_NOTE_PATCH_TARGET):
        archive.load_files(str(inbox))
    inbox = inbox.rename(tmp_path / "moved inbox")
    write_text(inbox / "us20241027" / "part-0.csv", [line(1, 1)])
    assert len(archive.load_files(str(inbox))) == 2

    write_text(inbox / "eu20241026.log", [line(2, 2)])
    assert [file.name for file in archive.load_files(str(inbox))] == ["eu20241026.log"]
    assert archive.load_files(str(inbox)) == []
    assert collect_row_counts(archive.read()) == Counter(
        {row(1, 1): 4, row(2, 2, day=26): 1}
    )


def test_archive_expiry_compacts_retained_days_and_stores_expired_leaderboards(
    spark, store, tmp_path
):
    archive, new_archive = (
        LogArchive(spark, str(tmp_path / name)) for name in ("old", "new")
    )
    for day in (20, 25, 27):
        for region in ("eu", "us"):
            write_text(tmp_path / f"inbox/{region}202410{day}.log", [line(1, day)])
    archive.load_files(str(tmp_path / "inbox"))
    with stopped_at(WRITE_NOTE_PATCH_TARGET):
        archive.expire_into(new_archive, store, keep_days=2)
    assert archive.expire_into(new_archive, store, keep_days=2) == [october(20)]

    assert collect_row_counts(new_archive.read()) == {
        row(1, 25, day=25): 2,
        row(1, 27): 2,
    }
    assert len(read_visible_files(tmp_path / "new/rows")) == 2
    assert store.read_match_boards().collect() == [(october(20), 1, match(20), 2)]
    assert new_archive.load_files(str(tmp_path / "inbox")) == []
    for invalid_args in ((new_archive, store, 0), (archive, store, 1)):
        with pytest.raises(ValueError):
            archive.expire_into(*invalid_args)


@pytest.mark.parametrize(
    "step",
    [
        "fragboard.plans.quarantine.store_boards",
        "fragboard.sources.day_table.DayTable.replace_with_nothing",
    ],
)
def test_quarantine_replay_moves_newly_valid_lines_exactly_once_after_crash(
    spark, store, tmp_path, step
):
    new_operator_line = line(1, 1, operator=254)
    lines = [
        (25, line(1, 1)),
        (25, "broken"),
        (26, new_operator_line),
        (26, new_operator_line),
        (27, new_operator_line),
        (27, "broken"),
    ]
    dated_lines = [(october(day), n, text) for n, (day, text) in enumerate(lines)]
    SortedLines(spark, str(tmp_path / "lines")).replace_days(
        create_local_table(spark, LINE_SCHEMA, dated_lines)
    )
    tables = SortedLines(spark, str(tmp_path / "lines"), DEFAULT_ROSTER.extended([254]))
    with stopped_at(step):
        tables.replay(store)
    tables.replay(store)

    assert tables.replay(store) == []
    expected_counts = [(october(25), 0, 1), (october(26), 2, 0), (october(27), 1, 1)]
    assert sorted(tables.daily_counts().collect()) == expected_counts
    scores = collect_row_counts(store.read_match_boards(), "log_date", "nb_kills")
    assert set(scores) == {(october(26), 2), (october(27), 1)}


def test_reloading_day_overwrites_clean_and_quarantine_partitions(spark, tmp_path):
    def load_lines(*lines):
        dated_lines = [(october(day), n, text) for n, (day, text) in enumerate(lines)]
        tables.replace_days(create_local_table(spark, LINE_SCHEMA, dated_lines))

    tables = SortedLines(spark, str(tmp_path))
    load_lines((25, "kept"), (25, line(1, 1)), (26, "was broken"), (27, line(1, 2)))
    load_lines((26, line(1, 3)), (27, "now broken"))
    assert collect_row_counts(tables.clean.read(), "match_id") == Counter(
        [(match(1),), (match(3),)]
    )
    assert collect_row_counts(tables.quarantine.read(), "line") == Counter(
        [("kept",), ("now broken",)]
    )


@pytest.mark.parametrize(
    ("open_table", "merge"),
    [
        (merges.career_table, merges.merge_careers),
        (merges.all_time_table, merges.merge_log_into_all_time),
    ],
)
def test_merge_is_idempotent_and_order_independent(spark, tmp_path, open_table, merge):
    log_df = create_log_df(spark, generate_random_rows(5, [1, 2, 3], 60))
    day1, day2, day3 = days = [october(day) for day in (1, 2, 3)]
    bulk_table, incremental_table = (
        open_table(spark, str(tmp_path / name)) for name in ("at_once", "by_day")
    )
    merge(bulk_table, log_df, days)

    merge(incremental_table, log_df, [day3])
    with stopped_at(WRITE_NOTE_PATCH_TARGET):
        merge(incremental_table, log_df, [day1])
    assert incremental_table.merged_days() == {day3}
    assert merge(
        incremental_table, filter_by_days(log_df, [day1, day3]), [day1, day3]
    ) == [day1]
    assert merge(incremental_table, filter_by_days(log_df, [day2]), [day2]) == [day2]
    assert merge(incremental_table, log_df, days) == []
    assert collect_row_counts(incremental_table.read()) == collect_row_counts(
        bulk_table.read()
    )
    superseded = [
        Path(version_dir).name
        for version_dir in incremental_table.superseded_versions(keep=2)
    ]
    assert superseded == ["version-00000001", "version-00000002"]


class TestRestatedBoards:
    @pytest.fixture
    def restated(self, spark, tmp_path, tiny_shards):
        return RestatedBoards(spark, str(tmp_path))

    @staticmethod
    def assert_holds_whole_matches(restated, rows):
        first_day = F.min("log_date").over(Window.partitionBy("match_id"))
        backdated_df = create_log_df(restated.store.spark, rows).withColumn(
            "log_date", first_day
        )
        assert collect_row_counts(restated.store.read()) == collect_row_counts(
            both_boards(backdated_df, ["log_date"])
        )

    def test_late_row_promotes_another_match_without_rewriting_other_days(
        self, spark, restated
    ):
        initial_rows = [row(1, n, kills=4, day=20) for n in range(1, 102)]
        initial_rows += [
            row(1, 200, day=21),
            *[row(n, 2, kills=4, day=21) for n in range(9)],
        ]
        late_rows = [row(2, 1, kills=0, day=22)]
        restated.apply(create_log_df(spark, initial_rows))
        unaffected_partition = (
            f"{restated.store.operator_boards.path}/log_date=2024-10-21"
        )
        files_before = read_visible_files(unaffected_partition)

        for _ in range(2):
            assert restated.apply(create_log_df(spark, late_rows)) == [
                october(20),
                october(22),
            ]

        assert read_visible_files(unaffected_partition) == files_before
        assert (100, match(101)) in collect_row_counts(
            restated.store.read(), "place", "match_id"
        )
        self.assert_holds_whole_matches(restated, initial_rows + late_rows)

    def test_backfilled_or_corrected_log_moves_matches_between_days(
        self, spark, restated
    ):
        later_rows = [row(1, 1, day=22)]
        backfill_rows = [row(2, 1, day=20)]
        corrected_rows = [row(2, 2, day=20)]
        restated.apply(create_log_df(spark, later_rows))
        restated.apply(create_log_df(spark, backfill_rows))
        self.assert_holds_whole_matches(restated, later_rows + backfill_rows)

        with stopped_at("fragboard.plans.restate.store_boards"):
            restated.apply(create_log_df(spark, corrected_rows))
        restated.apply(create_log_df(spark, corrected_rows))
        self.assert_holds_whole_matches(restated, later_rows + corrected_rows)

    def test_multi_day_match_does_not_scan_intermediate_partitions(
        self, spark, restated
    ):
        daily_logs = [
            [row(day, 0, day=day), row(1, day, day=day)] for day in range(20, 26)
        ]
        restated.apply(create_log_df(spark, sum(daily_logs[:-1], [])))
        with table_reads() as reads:
            assert restated.apply(create_log_df(spark, daily_logs[-1])) == [
                october(20),
                october(25),
            ]
        days_read = re.findall(r"/tallies/filed_under=([-\d]+)", str(reads))
        assert set(days_read) == {"2024-10-20", "2024-10-25"}
        self.assert_holds_whole_matches(restated, sum(daily_logs, []))
