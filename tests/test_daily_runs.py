"""End-to-end job tests on real files: outputs, idempotent reruns and failure recovery."""

import gzip
import re
from collections import Counter
from pathlib import Path

import pytest

from fragboard.plans import backfill, catch_up, daily, generate, reporting
from fragboard.queries import daily_runs
from fragboard.queries.common_sql import (
    UUID_V4,
    board_candidates,
    ranked_boards,
    valid_lines,
)
from fragboard.sources.logs import find_log_files
from fragboard.sources.snapshots import SnapshotStore
from tests.datasets import INVALID_LINES, EDGE_CASE_VALID_LINES
from tests.support import (
    collect_row_counts,
    line,
    match,
    october,
    parse_by_hand,
    run_sql,
    stopped_at,
    read_visible_files,
    write_text,
)


def write_logs(folder: Path, lines_by_day: dict[int, list[str]]) -> str:
    for day, lines in lines_by_day.items():
        write_text(folder / f"matches202410{day:02d}.log", lines)
    return str(folder)


def ingest_logs(store, folder: Path, lines_by_day: dict[int, list[str]]) -> list:
    return daily.process_delivery(
        store, find_log_files(store.spark, write_logs(folder, lines_by_day))
    )


def test_daily_run_writes_exact_snapshot_and_report_bytes(store, tmp_path):
    log_path = write_text(
        tmp_path / "a.log", [line(1, 1, 14, 4), line(2, 1, 14, 1), line(1, 2, 253, 3)]
    )
    daily.process_and_report(store, log_path, october(27))

    assert read_visible_files(store.report_folder) == {
        "operator_top100_20241027.txt": f"14|{match(1)}:2.5\n253|{match(2)}:3.0\n".encode(),
        "match_top10_20241027.txt": f"{match(1)}:4\n{match(2)}:3\n".encode(),
    }
    assert list(
        read_visible_files(f"{store.operator_boards.path}/log_date=2024-10-27").values()
    ) == [
        f"operator_id,match_id,nb_kills\n14,{match(1)},2.5\n253,{match(2)},3.0\n".encode()
    ]
    assert list(
        read_visible_files(f"{store.match_boards.path}/log_date=2024-10-27").values()
    ) == [f"match_id,nb_kills\n{match(1)},4\n{match(2)},3\n".encode()]


def test_rerun_overwrites_only_its_partition_and_reports(store, tmp_path):
    ingest_logs(
        store, tmp_path / "first", {26: [line(1, 1)], 27: [line(1, 2, operator=24)]}
    )
    reporting.publish_reports(store, october(27))
    other_partition = read_visible_files(
        f"{store.operator_boards.path}/log_date=2024-10-26"
    )

    daily.process_and_report(
        store, write_text(tmp_path / "b.log", [line(1, 3)]), october(27)
    )

    assert (
        read_visible_files(f"{store.operator_boards.path}/log_date=2024-10-26")
        == other_partition
    )
    report = read_visible_files(store.report_folder)["operator_top100_20241027.txt"]
    assert report == f"14|{match(1)}:1.0,{match(3)}:1.0\n".encode()


def test_log_without_valid_rows_is_rejected_and_store_is_unchanged(store, tmp_path):
    ingest_logs(store, tmp_path / "first", {27: [line(1, 1)]})
    files_before = read_visible_files(store.root)
    with pytest.raises(daily.NoValidRowsError):
        daily.process_and_report(
            store, write_text(tmp_path / "b.log", ["a;b;1;2"]), october(27)
        )
    assert ingest_logs(store, tmp_path / "second", {27: []}) == []
    assert read_visible_files(store.root) == files_before


@pytest.mark.parametrize(
    ("step", "call_no"),
    [
        ("fragboard.sources.snapshots.SnapshotStore.replace_match_boards", 1),
        ("fragboard.sources.files.Location.publish_as", 2),
    ],
)
def test_rerun_recovers_from_interrupted_daily_run(
    spark, store, tmp_path, step, call_no
):
    log_path = write_text(tmp_path / "a.log", [line(1, 1), line(1, 2, kills=4)])
    reference_store = SnapshotStore(spark, str(tmp_path / "unbroken"))
    daily.process_and_report(reference_store, log_path, october(27))

    with stopped_at(step, call_no):
        daily.process_and_report(store, log_path, october(27))
    daily.process_and_report(store, log_path, october(27))

    assert collect_row_counts(store.read()) == collect_row_counts(
        reference_store.read()
    )
    assert read_visible_files(store.report_folder) == read_visible_files(
        reference_store.report_folder
    )


def test_report_window_uses_latest_seven_snapshots_despite_date_gaps(store, tmp_path):
    days = [1, 2, 5, 9, 14, 20, 21, 27]
    ingest_logs(
        store,
        tmp_path / "logs",
        {d: [line(1, d, kills=4 if d == 1 else 1)] for d in days},
    )
    write_text(Path(store.match_boards.path) / "stray-notes.txt", ["not a snapshot"])
    reporting.publish_reports(store, october(27))
    report = read_visible_files(store.report_folder)["match_top10_20241027.txt"]
    assert report.decode().split() == [f"{match(day)}:1" for day in days[1:]]
    assert store.read_match_boards().count() == len(days)


def test_historical_report_can_exclude_later_snapshots(store, tmp_path):
    ingest_logs(store, tmp_path / "logs", {day: [line(1, day)] for day in (1, 2, 5, 9)})
    reporting.publish_reports(store, october(6), week=2, until=october(6))
    report = read_visible_files(store.report_folder)["match_top10_20241006.txt"]
    assert report.decode().split() == [f"{match(2)}:1", f"{match(5)}:1"]


def test_report_window_skips_empty_partitions_and_non_partition_folders(
    store, tmp_path
):
    ingest_logs(store, tmp_path / "logs", {day: [line(1, day)] for day in (1, 2, 3)})
    store.replace_with_nothing([october(2)])
    for invalid_folder in (
        "log_date=2024-10-09.bak",
        "log_date=20241008",
        "backup=2024-10-07",
    ):
        write_text(
            Path(store.match_boards.path, invalid_folder, "part-0.csv"),
            ["not a snapshot"],
        )
    reporting.publish_reports(store, october(3), week=2)
    report = read_visible_files(store.report_folder)["match_top10_20241003.txt"]
    assert report.decode().split() == [f"{match(1)}:1", f"{match(3)}:1"]
    assert store.read_match_boards().count() == 2
    with pytest.raises(ValueError, match="at least one day"):
        reporting.publish_reports(store, october(3), week=0)


def test_empty_store_produces_empty_reports(store):
    reporting.publish_reports(store, october(27))
    assert list(read_visible_files(store.report_folder).values()) == [b"", b""]


def test_catch_up_resumes_after_interruption(spark, store, tmp_path):
    backlog = {
        20: [line(1, 1)],
        21: ["broken"],
        22: [line(1, 2, kills=3)],
        23: [line(1, 3)],
    }
    log_dir = write_logs(tmp_path / "logs", backlog)
    reference_store = SnapshotStore(spark, str(tmp_path / "unbroken"))
    catch_up.catch_up(reference_store, log_dir)

    with stopped_at("fragboard.plans.catch_up.publish_reports_as_of", call_no=2):
        catch_up.catch_up(store, log_dir, days_per_step=2)
    assert catch_up.read_journal(store) == {october(20): "done", october(21): "failed"}
    resumed_statuses = catch_up.catch_up(store, log_dir, days_per_step=2)

    assert resumed_statuses == {
        october(21): "failed",
        october(22): "done",
        october(23): "done",
    }
    reports = read_visible_files(store.report_folder)
    assert reports == read_visible_files(reference_store.report_folder)
    assert len(reports) == 6
    assert reports["match_top10_20241020.txt"] == f"{match(1)}:1\n".encode()


def test_repeated_backfill_writes_one_copy_per_day_without_original_ids(
    store, tmp_path
):
    log_path = write_text(tmp_path / "a.log", [line(1, 1, 14), line(1, 1, 24)])
    for _ in range(2):
        backfilled_df = backfill.backfill(
            store, log_path, [october(17), october(18), october(17)]
        )
    assert collect_row_counts(
        store.read(), *backfilled_df.columns
    ) == collect_row_counts(backfilled_df)
    assert backfilled_df.count() == 6
    assert not any(
        match(1).encode() in content
        for content in read_visible_files(store.root).values()
    )


def test_backfill_overwrites_placeholders_but_not_real_boards_unless_forced(
    store, tmp_path
):
    log_path = write_text(tmp_path / "a.log", [line(1, 1)])
    days = [october(17), october(18)]
    with stopped_at("fragboard.sources.snapshots.SnapshotStore.replace_match_boards"):
        backfill.backfill(store, log_path, days)
    backfill.backfill(store, log_path, days)
    ingest_logs(store, tmp_path / "logs", {18: [line(1, 2)]})
    files_before = read_visible_files(store.root)
    with pytest.raises(ValueError, match="real boards of 2024-10-18$"):
        backfill.backfill(store, log_path, days)
    assert read_visible_files(store.root) == files_before
    backfill.backfill(store, log_path, days, force=True)
    assert (match(2),) not in collect_row_counts(store.read(), "match_id")


def test_placeholders_copy_boards_with_new_unique_match_ids(spark, awkward_dir):
    placeholders = (
        daily_runs.backfill_snapshots(spark, awkward_dir).toArrow().to_pandas()
    )
    boards = run_sql(
        f"FROM {ranked_boards(board_candidates(valid_lines()))}", awkward_dir
    )
    originals = boards.to_pandas().rename(columns={"match_id": "original"})
    joined = placeholders.merge(
        originals, on=["board", "operator_id", "place", "nb_kills"]
    )

    assert len(placeholders) == len(joined) == 10 * len(originals)
    assert set(placeholders.log_date) == {october(day) for day in range(17, 27)}
    assert placeholders.match_id.str.fullmatch(UUID_V4).all()
    id_mapping = joined[["board", "log_date", "original", "match_id"]].drop_duplicates()
    assert id_mapping.match_id.is_unique
    assert not id_mapping.duplicated(["board", "log_date", "original"]).any()


def test_imports_snapshots_from_daily_csv_files(store, tmp_path):
    write_text(
        tmp_path / "o/20241026.csv",
        ["match_id,operator_id,nb_kills", f"{match(1)},14,2.5"],
    )
    write_text(tmp_path / "m/20241025.csv", ["match_id,nb_kills", f"{match(2)},31"])
    backfill.import_snapshots(store, str(tmp_path / "o"), str(tmp_path / "m"))
    assert set(collect_row_counts(store.read())) == {
        ("operator", october(26), 14, 1, match(1), 2.5),
        ("match", october(25), None, 1, match(2), 31.0),
    }


def test_rehearsal_produces_two_complete_reports(spark, sample_dir):
    report_rows = daily_runs.rehearse_daily_run(spark, sample_dir).collect()
    entry_pattern = rf"{UUID_V4}:[0-4]\.\d+"
    assert (
        sum(
            bool(re.fullmatch(rf"\d+\|{entry_pattern}(,{entry_pattern}){{99}}", r.line))
            for r in report_rows
        )
        == 24
    )
    assert sum(bool(re.fullmatch(rf"{UUID_V4}:\d+", r.line)) for r in report_rows) == 10


def test_rehearsal_ranks_only_valid_generated_lines(store, tmp_path):
    sample_path = write_text(
        tmp_path / "sample.log", [*INVALID_LINES, *EDGE_CASE_VALID_LINES[:2]]
    )
    timings = generate.rehearse(store, sample_path, october(27), nb_matches=80, seed=1)

    compressed_logs = read_visible_files(f"{store.root}/rehearsal").values()
    lines = b"".join(map(gzip.decompress, compressed_logs)).decode().splitlines()
    parsed_rows = [fields for fields in map(parse_by_hand, lines) if fields]
    total_kills, max_kills = Counter(), Counter()
    for player_id, match_id, _, kills in parsed_rows:
        total_kills[match_id, player_id] += kills
        max_kills[match_id] = max(max_kills[match_id], total_kills[match_id, player_id])
    top_match_ids = sorted(
        max_kills, key=lambda match_id: (-max_kills[match_id], match_id)
    )[:10]

    assert list(timings) == ["backfill", "generate", "process"]
    assert len(lines) - len(parsed_rows) == len(lines) // 1000 > 0
    assert len(store.match_boards.days()) == 11
    report = read_visible_files(store.report_folder)["match_top10_20241027.txt"]
    assert report.decode().split() == [
        f"{match_id}:{max_kills[match_id]}" for match_id in top_match_ids
    ]


def test_rehearsal_rejects_store_with_existing_snapshots(store, tmp_path):
    ingest_logs(store, tmp_path / "logs", {26: [line(1, 1)]})
    with pytest.raises(ValueError, match="would replace"):
        generate.rehearse(
            store, str(tmp_path / "logs"), october(27), nb_matches=10, seed=1
        )
