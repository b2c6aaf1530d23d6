"""Tests for reading, validating and writing logs. All malformed input here is synthetic."""

import gzip
from collections import Counter
from datetime import timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fragboard.game import LOG_COLUMNS
from fragboard.operators import quality
from fragboard.operators.anonymize import rekey_matches
from fragboard.operators.validation import validate_lines, valid_rows
from fragboard.queries import logs as log_queries
from fragboard.queries.common_sql import UUID_V4
from fragboard.sources import logs
from fragboard.sources.local import create_local_table
from fragboard.sources.roster import Roster
from tests.datasets import INVALID_IDS, INVALID_LINES, EDGE_CASE_VALID_LINES
from tests.support import (
    collect_row_counts,
    line,
    create_log_df,
    october,
    parse_by_hand,
    player,
    row,
    spark_settings,
    read_valid_log_pdf,
    write_text,
)


def create_lines_df(spark, lines):
    return create_local_table(
        spark,
        logs.LINE_SCHEMA,
        [(october(27), n, text) for n, text in enumerate(lines)],
    )


@st.composite
def damaged_lines(draw):
    text = draw(
        st.sampled_from(
            [line(1, 1), *EDGE_CASE_VALID_LINES[:5], EDGE_CASE_VALID_LINES[-1]]
        )
    )
    start = draw(st.integers(0, len(text)) | st.integers(len(text) - 8, len(text)))
    noise = draw(st.text('",;\\ \t\0+-.04aA４é\x7f\x85', max_size=2))
    return text[:start] + noise + text[start + draw(st.integers(0, 2)) :]


def test_log_file_yields_exactly_its_valid_lines(spark, tmp_path):
    path = write_text(tmp_path / "matches.log", INVALID_LINES + EDGE_CASE_VALID_LINES)
    row_counts = collect_row_counts(valid_rows(logs.read_log(spark, path)))
    assert row_counts == Counter(map(parse_by_hand, EDGE_CASE_VALID_LINES))


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(st.lists(damaged_lines(), min_size=150, max_size=150))
def test_file_and_line_table_parsing_match_reference_parser(
    spark, tmp_path_factory, lines
):
    expected = Counter(filter(None, map(parse_by_hand, lines)))
    path = write_text(tmp_path_factory.mktemp("log") / "matches.log", lines)
    assert collect_row_counts(valid_rows(logs.read_log(spark, path))) == expected
    validated_df = validate_lines(create_lines_df(spark, lines))
    assert (
        collect_row_counts(validated_df.filter("reason IS NULL"), *LOG_COLUMNS)
        == expected
    )


def test_bom_invalidates_any_line_unless_skipped_at_file_start(spark, tmp_path):
    lines_with_bom = [f"\ufeff{line(1, 1)}", f"\ufeff{line(2, 1)}", *[line(3, 1)] * 40]
    write_text(tmp_path / "log_date=2024-10-26/a 100%.txt", lines_with_bom)
    write_text(tmp_path / "log_date=2024-10-26/b.txt", [line(4, 1)])
    (tmp_path / "matches20241027.log.gz").write_bytes(
        gzip.compress("\n".join(lines_with_bom).encode())
    )
    strict_counts = Counter({(player(3),): 80, (player(4),): 1})
    with spark_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        for reader in (logs.read_log, logs.read_daily_logs):
            assert (
                collect_row_counts(
                    valid_rows(reader(spark, str(tmp_path))), "player_id"
                )
                == strict_counts
            )
            lenient_df = valid_rows(
                reader(spark, str(tmp_path), skip_byte_order_mark=True)
            )
            assert collect_row_counts(
                lenient_df, "player_id"
            ) == strict_counts + Counter({(player(1),): 2})


def test_every_line_is_either_scanned_or_quarantined(spark, awkward_dir):
    queries = (log_queries.scan_log, log_queries.quarantine_log_lines)
    nb_lines = spark.read.parquet(f"{awkward_dir}/log_lines.parquet").count()
    assert sum(query(spark, awkward_dir).count() for query in queries) == nb_lines


def test_accepts_crlf_and_missing_trailing_newline(spark, tmp_path):
    (tmp_path / "matches.log").write_bytes(f"{line(1, 1)}\r\n{line(2, 1)}".encode())
    assert valid_rows(logs.read_log(spark, str(tmp_path))).count() == 2


def test_roster_and_kill_range_are_configurable(spark):
    log_df = create_log_df(
        spark, [row(1, 1, 14, 5), *[row(1, 1, 254, kills) for kills in (0, 5, 6)]]
    )
    assert valid_rows(log_df, Roster([254]), kills=range(1, 6)).collect() == [
        row(1, 1, 254, 5)
    ]


def test_rejection_reason_is_first_failed_rule(spark):
    expected_reasons = {
        "": "missing_value",
        "x,y,14,-1": "missing_value",
        "x,y,270,1": "missing_value",
        '"x,y",z,0,9': "bad_player_id",
        f"{player(1)},y,0,9": "bad_match_id",
        line(1, 1, 0, 9): "unknown_operator",
        line(1, 1, 14, 200): "kills_out_of_range",
        f"{line(1, 1)},x,y": None,
    }
    validated_df = validate_lines(create_lines_df(spark, expected_reasons))
    assert set(collect_row_counts(validated_df, "line", "reason")) == set(
        expected_reasons.items()
    )


def test_log_date_is_parsed_from_folder_or_file_name(spark, tmp_path):
    paths_by_day = {
        20: "log_date=2024-10-20/a.txt",
        21: "log_date=2024-10-21/with space.txt",
        22: "matches20241022.log",
        23: "eu-2024-10-23/part-0.csv",
    }
    for day, path in paths_by_day.items():
        write_text(tmp_path / path, [line(1, day)])
    for ignored_file in ("notes.txt", "build99999999.log", "_matches20241024.log"):
        write_text(tmp_path / ignored_file, [line(1, 1)])
    assert collect_row_counts(logs.read_daily_logs(spark, str(tmp_path))) == Counter(
        row(1, day, day=day) for day in paths_by_day
    )


def test_missing_log_folder_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        logs.find_log_files(spark, str(tmp_path / "missing"))


def test_export_overwrites_target_and_round_trips_special_characters(spark, tmp_path):
    texts = [text for text in INVALID_IDS if text != ""]
    texts += ['"', '""', "\r", "\n", "\n\n", "a\rb"]
    texts += ["\ufeffa", "#a", "\0", " a ", "\\N", '\\"', "🎯"]
    rows = [
        (october(1) - timedelta(n), text, text, -3, 32767)
        for n, text in enumerate(texts)
    ] * 2
    logs.write_log(
        create_log_df(spark, [row(1, 1, day=31)]), str(tmp_path), by_day=True
    )
    logs.write_log(create_log_df(spark, rows), str(tmp_path), by_day=True)
    assert collect_row_counts(logs.read_exported_logs(spark, str(tmp_path))) == Counter(
        rows
    )


def test_export_does_not_overwrite_folder_with_unrelated_files(spark, tmp_path):
    write_text(tmp_path / "notes.txt", ["keep me"])
    with pytest.raises(FileExistsError):
        logs.write_log(create_log_df(spark, [row(1, 1)]), str(tmp_path))
    assert (tmp_path / "notes.txt").exists()


def test_joined_roster_gives_same_results_as_inlined_roster(spark):
    roster_df = create_local_table(spark, "operator_id bigint", [(14,), (24,), (300,)])
    inlined_roster = Roster(roster_df)
    joined_roster = Roster(roster_df, max_listed=2)
    log_df = create_log_df(
        spark, [row(1, 1, operator) for operator in (14, 15, 300, None)]
    )
    for roster in (inlined_roster, joined_roster):
        assert (roster.lowest(9), roster.size) == ([14, 24, 300], 3)
        assert roster.extended([7, 14]).lowest(3) == [7, 14, 24]
    for transform in (valid_rows, quality.daily_quality, quality.unknown_operators):
        assert collect_row_counts(
            transform(log_df, joined_roster)
        ) == collect_row_counts(transform(log_df, inlined_roster))
    lines_df = create_lines_df(spark, EDGE_CASE_VALID_LINES + INVALID_LINES)
    assert collect_row_counts(
        validate_lines(lines_df, joined_roster)
    ) == collect_row_counts(validate_lines(lines_df, inlined_roster))


def test_rekeying_preserves_match_groups_with_new_valid_ids(spark, awkward_dir):
    def count_match_groups(pdf) -> Counter:
        rows = pdf.set_index("match_id").apply(tuple, axis=1)
        return Counter(rows.groupby(level=0).agg(lambda group: tuple(sorted(group))))

    original = read_valid_log_pdf(awkward_dir)
    rekeyed = log_queries.rekey_matches(spark, awkward_dir).toArrow().to_pandas()
    assert count_match_groups(rekeyed) == count_match_groups(original)
    assert rekeyed.match_id.str.fullmatch(UUID_V4).all()
    assert set(rekeyed.match_id).isdisjoint(original.match_id)


def test_rekeying_is_deterministic_only_with_same_secret(spark):
    log_df = create_log_df(spark, [row(1, 1)])
    assert collect_row_counts(rekey_matches(log_df)) != collect_row_counts(
        rekey_matches(log_df)
    )
    # The secret is a dummy test value.
    assert collect_row_counts(rekey_matches(log_df, secret="s")) == collect_row_counts(
        rekey_matches(log_df, secret="s")
    )
