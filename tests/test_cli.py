"""End-to-end CLI tests, from an empty directory to the generated reports."""

import pytest

from fragboard.cli import main
from fragboard.plans.quarantine import SortedLines
from fragboard.sources.local import create_local_table
from fragboard.sources.logs import LINE_SCHEMA
from tests.datasets import write_table
from tests.support import line, match, october, read_visible_files, write_text


@pytest.fixture
def run(spark, tmp_path):
    return lambda command: main(command.replace("~", str(tmp_path)).split())


def test_pipeline_runs_end_to_end_on_fresh_install(run, tmp_path, capsys):
    assert run("generate --matches 30 --seed 1 --output ~/sample") == 0
    assert (
        run("generate --millions 0.00004 --batch-size 20 --output ~/logs/20241027") == 0
    )
    assert run("backfill --log ~/sample --day 2024-10-27 --root ~/data") == 0
    assert run("process --log ~/logs/20241027 --day 2024-10-27 --root ~/data") == 0
    assert run("report --day 2024-10-28 --root ~/data") == 0
    assert run("profile --log ~/logs") == 0

    reports = read_visible_files(tmp_path / "data/rolling_seven_days")
    assert reports["operator_top100_20241027.txt"].count(b"\n") == 24
    assert reports["match_top10_20241027.txt"] == reports["match_top10_20241028.txt"]
    assert len(read_visible_files(tmp_path / "data/daily")) == 22
    assert "matches\tall\t40.0\n" in capsys.readouterr().out


def test_anonymizes_and_samples_logs(run, tmp_path):
    write_text(
        tmp_path / "logs/matches20241027.log", [line(1, n) for n in range(9)] * 2
    )
    assert run("anonymize --logs ~/logs --output ~/shared") == 0
    assert run("sample --log ~/shared --matches 4 --output ~/sample") == 0
    lines = b"".join(read_visible_files(tmp_path / "sample").values()).decode().split()
    assert (len(lines), len(set(lines))) == (8, 4)
    assert set(lines).isdisjoint(line(1, n) for n in range(9))


def test_validates_logs_against_roster_table(run, tmp_path, capsys):
    write_text(tmp_path / "logs/matches20241027.log", [line(1, 1, operator=254)])
    write_table(tmp_path / "roster.parquet", "operator_roster", [(254,)])

    assert run("process --log ~/logs --day 2024-10-27 --root ~/data") == 1
    run("catch-up --logs ~/logs --root ~/data")
    run("reprocess --logs ~/logs --root ~/data --roster ~/roster.parquet")
    run("archive --logs ~/logs --output ~/archive --roster ~/roster.parquet")

    captured = capsys.readouterr()
    assert "no valid row" in captured.err
    assert (
        captured.out == "2024-10-27 failed\n2024-10-27 replaced\nLoaded 1 new files\n"
    )


def test_query_prints_or_writes_result_without_overwriting(
    spark, run, tmp_path, lone_dir, capsys
):
    assert run(f"query top_matches --data {lone_dir}") == 0
    assert match(1) in capsys.readouterr().out
    assert run(f"query top_matches --data {lone_dir} --output ~/board") == 0
    assert run(f"query preview_log --data {lone_dir} --output ~/board") == 1
    assert spark.read.parquet(str(tmp_path / "board")).collect() == [(1, match(1), 0)]


def test_archive_expiry_quarantine_replay_and_snapshot_export(
    spark, run, tmp_path, capsys
):
    for day in (25, 26):
        write_text(tmp_path / f"logs/matches202410{day}.log", [line(1, day)])
    rejected_df = create_local_table(
        spark, LINE_SCHEMA, [(october(27), 1, line(1, 1, operator=254))]
    )
    SortedLines(spark, str(tmp_path / "lines")).replace_days(rejected_df)
    write_table(tmp_path / "roster.parquet", "operator_roster", [(254,)])

    assert run("archive --logs ~/logs --output ~/archive") == 0
    assert (
        run("expire-archive --archive ~/archive --output ~/week --days 1 --root ~/data")
        == 0
    )
    assert (
        run("replay-quarantine --lines ~/lines --root ~/data --roster ~/roster.parquet")
        == 0
    )
    assert run("export-snapshots --root ~/data --output ~/flat") == 0

    assert "2024-10-27 corrected" in capsys.readouterr().out
    assert set(read_visible_files(tmp_path / "flat/match_top_10")) == {
        "20241025.csv",
        "20241027.csv",
    }
