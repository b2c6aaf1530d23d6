"""Tests that streaming jobs match batch results despite out-of-order rows and mid-batch crashes."""

import random
from pathlib import Path
from typing import NamedTuple

import pytest

from fragboard.plans.reporting import REPORTS
from fragboard.queries import streams_sql
from fragboard.session import run_concurrently
from fragboard.sources.logs import DATED_LOG_SCHEMA, LINE_SCHEMA
from fragboard.sources.snapshots import SnapshotStore
from fragboard.streaming.boards import (
    StreamingMatchBoards,
    StreamingOperatorBoards,
    StreamingReports,
)
from fragboard.streaming.feeds import read_parquet_stream, replay, start
from fragboard.streaming.ingest import LineIngest, QualityAlerts
from fragboard.streaming.matches import MatchSummaries
from fragboard.streaming.players import ActivePlayers
from tests import datasets
from tests.support import (
    assert_matches_sql,
    collect_row_counts,
    create_log_df,
    match,
    october,
    player,
    row,
    run_sql,
    spark_settings,
    stopped_at,
    table_reads,
    read_visible_files,
)

REPLACE_PATCH_TARGET = "fragboard.sources.day_table.DayTable.replace"
ADD_BATCH_PATCH_TARGET = "fragboard.plans.quarantine.SortedLines.add_batch"


class FileStreamFeeder(NamedTuple):
    """Feeds rows of one table to a streaming job, writing one Parquet file per micro-batch."""

    spark: object
    folder: object
    table: str

    def run(self, job, rows=()) -> None:
        if rows:
            self.folder.mkdir(exist_ok=True)
            file_name = f"{len(list(self.folder.iterdir()))}.parquet"
            datasets.write_table(self.folder / file_name, self.table, rows)
        schema = LINE_SCHEMA if self.table == "log_lines" else DATED_LOG_SCHEMA
        job.start(
            read_parquet_stream(self.spark, self.folder, schema, 1)
        ).awaitTermination()


@pytest.fixture
def crash_and_resume(spark, tmp_path):
    """Run a job on three micro-batches, crashing after a write in the second; return the dataset path."""

    def run(
        job,
        table: str = "match_log",
        patch_target: str = REPLACE_PATCH_TARGET,
        after_crash=lambda: None,
    ) -> str:
        rows = (
            datasets.generate_random_rows(6, [20, 21, 23], 50)
            + [row(1, 1, kills=9, day=21)] * 20
        )
        rows = datasets.rows_to_log_lines(rows) if table == "log_lines" else rows
        rng = random.Random(0)
        rows.sort(key=lambda values: rng.gauss(-values[0].day, 1.5))
        batch_size = len(rows) // 3
        feeder = FileStreamFeeder(spark, tmp_path / "feed", table)
        feeder.run(job, rows[:batch_size])
        with stopped_at(patch_target, after=True):
            feeder.run(job, rows[batch_size:-batch_size])
        after_crash()
        feeder.run(job, rows[-batch_size:])
        return datasets.write(tmp_path, **{table: rows})

    return run


def test_line_ingest(spark, store, crash_and_resume):
    job = LineIngest(spark, store.root)
    data_dir = crash_and_resume(job, "log_lines", ADD_BATCH_PATCH_TARGET)
    assert_matches_sql(job.read(), streams_sql.STREAM_INGEST_LINES, data_dir)
    assert {
        text[-5:]
        for (text,) in collect_row_counts(job.tables.quarantine.read(), "line")
    } == {",14,9"}


def test_quality_alerts(spark, store, crash_and_resume):
    job = QualityAlerts(spark, store.root)
    data_dir = crash_and_resume(job)
    assert_matches_sql(job.read(), streams_sql.STREAM_QUALITY_ALERTS, data_dir)
    assert set(collect_row_counts(job.read().filter("alert"), "log_date")) == {
        (october(21),)
    }


def test_active_players(spark, store, crash_and_resume):
    job = ActivePlayers(spark, store.root)
    data_dir = crash_and_resume(job)
    assert_matches_sql(job.read(), streams_sql.STREAM_ACTIVE_PLAYERS, data_dir)


def test_match_summaries_recover_from_file_corrupted_by_crash(
    spark, store, crash_and_resume
):
    def corrupt_uncommitted_file():
        next(Path(store.root, "summaries/run-0-1").glob("*.parquet")).write_text(
            "cut short"
        )

    job = MatchSummaries(spark, store.root)
    patch_target = "pyspark.sql.readwriter.DataFrameWriter.parquet"
    data_dir = crash_and_resume(
        job, patch_target=patch_target, after_crash=corrupt_uncommitted_file
    )
    assert_matches_sql(job.read(), streams_sql.STREAM_MATCH_SUMMARIES, data_dir)


def test_late_arriving_row_moves_match_summary_to_earlier_day(spark, store, tmp_path):
    job = MatchSummaries(spark, store.root)
    feeder = FileStreamFeeder(spark, tmp_path / "feed", "match_log")
    feeder.run(job, [row(2, 1, kills=3, day=23)])
    feeder.run(job, [row(2, 1, kills=9, day=19)])
    feeder.run(job, [row(1, 1, kills=3, day=20), row(2, 1, kills=0, day=21)])
    assert job.read().collect() == [
        (match(1), october(20), october(23), 3, 2, 6, 3, player(1))
    ]


def test_operator_leaderboards(store, crash_and_resume):
    data_dir = crash_and_resume(StreamingOperatorBoards(store))
    assert_matches_sql(
        store.read_operator_boards(), streams_sql.STREAM_OPERATOR_BOARD, data_dir
    )


def test_match_leaderboards(store, crash_and_resume):
    data_dir = crash_and_resume(StreamingMatchBoards(store))
    assert_matches_sql(
        store.read_match_boards(), streams_sql.STREAM_MATCH_BOARD, data_dir
    )


def test_rolling_reports(store, crash_and_resume):
    data_dir = crash_and_resume(StreamingReports(store), "log_lines")
    lines_pdf = (
        run_sql(streams_sql.STREAM_ROLLING_REPORTS, data_dir)
        .sort_by("line_no")
        .to_pandas()
    )
    published_files = read_visible_files(store.report_folder)
    for report in REPORTS:
        expected = "".join(
            f"{text}\n" for text in lines_pdf[lines_pdf.board == report.board].line
        )
        assert published_files[report.file_name(october(23))].decode() == expected


def test_match_enters_leaderboard_when_another_average_drops(spark, store, tmp_path):
    job = StreamingOperatorBoards(store)
    feeder = FileStreamFeeder(spark, tmp_path / "feed", "match_log")
    feeder.run(job, [row(1, n, kills=4) for n in range(1, 102)])
    assert (match(101),) not in collect_row_counts(
        store.read_operator_boards(), "match_id"
    )
    feeder.run(job, [row(1, 1, kills=0)])
    assert (100, match(101)) in collect_row_counts(
        store.read_operator_boards(), "place", "match_id"
    )


def test_leaderboard_is_recomputed_when_candidate_buffer_is_exhausted(
    spark, store, tmp_path
):
    job = StreamingOperatorBoards(store)
    feeder = FileStreamFeeder(spark, tmp_path / "feed", "match_log")
    feeder.run(job, [row(1, n, kills=4) for n in range(500)])
    for demoted, expected_top in (
        (range(200), range(200, 300)),
        (range(200, 350), range(350, 450)),
    ):
        feeder.run(job, [row(1, n, kills=0) for n in demoted])
        assert set(collect_row_counts(store.read_operator_boards(), "match_id")) == {
            (match(n),) for n in expected_top
        }


def test_rows_read_per_micro_batch_do_not_grow_with_history(spark, store, tmp_path):
    rng, rows = random.Random(1), []
    for table in ("match_log", "log_lines"):
        (tmp_path / table).mkdir()
    for batch_no in range(20):
        match_numbers = [0, *range(1000 * batch_no, 1000 * batch_no + 1100)]
        batch = [
            row(rng.randrange(9), match_no, kills=rng.randrange(5))
            for match_no in match_numbers
        ]
        for table, table_rows in (
            ("match_log", batch),
            ("log_lines", datasets.rows_to_log_lines(batch)),
        ):
            datasets.write_table(
                tmp_path / table / f"{batch_no}.parquet", table, table_rows
            )
        rows += batch
    report_store = SnapshotStore(spark, tmp_path / "r")
    summaries_job = MatchSummaries(spark, store.root)
    log_feeder, line_feeder = (
        FileStreamFeeder(spark, tmp_path / table, table)
        for table in ("match_log", "log_lines")
    )
    with table_reads() as reads, spark_settings(
        spark, {"spark.sql.shuffle.partitions": "2"}
    ):
        run_concurrently(
            spark,
            lambda: log_feeder.run(StreamingOperatorBoards(store)),
            lambda: line_feeder.run(StreamingReports(report_store)),
            lambda: log_feeder.run(summaries_job),
        )

    read_limits = {"/live_operator_boards/": 2, "/live_reports/": 4, "/summaries/": 1}
    for subdir, max_reads_per_row in read_limits.items():
        assert (
            0
            < sum(nb_rows for path, nb_rows in reads if subdir in path)
            < max_reads_per_row * len(rows)
        )
    data_dir = datasets.write(tmp_path, match_log=rows)
    for boards_df in (
        store.read_operator_boards(),
        report_store.read_operator_boards(),
    ):
        assert_matches_sql(boards_df, streams_sql.STREAM_OPERATOR_BOARD, data_dir)
    assert_matches_sql(
        report_store.read_match_boards(), streams_sql.STREAM_MATCH_BOARD, data_dir
    )
    assert_matches_sql(
        summaries_job.read(), streams_sql.STREAM_MATCH_SUMMARIES, data_dir
    )


def test_replay_delivers_each_row_exactly_once_across_micro_batches(spark, tmp_path):
    log_df = create_log_df(spark, datasets.generate_random_rows(7, [27], 20)).coalesce(
        1
    )
    batches = []
    stream_df = replay(log_df, str(tmp_path / "feed"))
    start(
        stream_df,
        lambda batch_df, _: batches.append(collect_row_counts(batch_df)),
        str(tmp_path),
        None,
    ).awaitTermination()
    assert len(batches) == 3
    assert batches[0] + batches[1] + batches[2] == collect_row_counts(log_df)


def test_uses_rocksdb_state_store_without_changing_session_conf(spark, store, tmp_path):
    original_conf = spark.conf.getAll
    stream_df = replay(
        create_log_df(spark, [row(1, 1)]).coalesce(1), str(tmp_path / "feed")
    )
    query = StreamingMatchBoards(store).start(stream_df, every="1 second")
    query.processAllAvailable()
    query.stop()
    assert "rocksdbPutCount" in query.recentProgress[0].stateOperators[0].customMetrics
    assert spark.conf.getAll == original_conf
