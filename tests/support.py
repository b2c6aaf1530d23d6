"""Test helpers for building small inputs and comparing results."""

import re
from collections import Counter
from contextlib import contextmanager
from datetime import date
from pathlib import Path
from unittest import mock
from urllib.parse import unquote, urlparse

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameReader

from fragboard.game import OPERATOR_IDS
from fragboard.queries.common_sql import UUID_V4, VALID_ROWS
from fragboard.sources.local import create_local_table
from fragboard.sources.logs import DATED_LOG_SCHEMA

TABLES = (
    "match_log",
    "log_lines",
    "resent_lines",
    "operator_snapshots",
    "match_snapshots",
    "operator_roster",
)


def player(number: int) -> str:
    return f"00000000-0000-4000-8000-{number:012d}"


def match(number: int) -> str:
    return f"aaaaaaaa-0000-4000-8000-{number:012d}"


def october(day: int) -> date:
    return date(2024, 10, day)


def row(
    player_no: int, match_no: int, operator: int = 14, kills: int = 1, day: int = 27
) -> tuple:
    return october(day), player(player_no), match(match_no), operator, kills


def line(
    player_no: int, match_no: int, operator: object = 14, kills: object = 1
) -> str:
    return f"{player(player_no)},{match(match_no)},{operator},{kills}"


def parse_by_hand(text: str) -> tuple | None:
    """Parse a log line without Spark and return its four fields, or None if it is invalid."""
    int_pattern = "[+-]?[0-9]+"
    fields_pattern = ",".join(
        f'("{pattern}"|{pattern})'
        for pattern in (UUID_V4, UUID_V4, int_pattern, int_pattern)
    )
    if not (line_match := re.match(rf"{fields_pattern}(,|\Z)", text)):
        return None
    player_id, match_id, operator, kills = (
        field.strip('"') for field in line_match.groups()[:4]
    )
    is_valid = int(operator) in OPERATOR_IDS and 0 <= int(kills) <= 4
    return (player_id, match_id, int(operator), int(kills)) if is_valid else None


def create_log_df(spark, rows):
    return create_local_table(spark, DATED_LOG_SCHEMA, rows)


def write_text(path: Path, lines) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{text}\n" for text in lines).encode())
    return str(path)


def read_visible_files(directory) -> dict[str, bytes]:
    """Return file contents under ``directory`` by relative path, skipping checksums and markers."""
    files = [path for path in Path(directory).rglob("[!._]*") if path.is_file()]
    return {str(path.relative_to(directory)): path.read_bytes() for path in files}


def collect_row_counts(df, *columns: str) -> Counter:
    """Collect a DataFrame's rows as tuples and count the occurrences of each."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def read_valid_log_pdf(data_dir: str) -> pd.DataFrame:
    """Read the valid rows of a dataset's match log with DuckDB, independently of Spark."""
    return run_sql(f"FROM {VALID_ROWS}", data_dir).to_pandas()


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame) -> None:
    """Assert equal columns and rows, ignoring row order and floating-point rounding errors."""

    def sort_rows(pdf: pd.DataFrame) -> pd.DataFrame:
        sort_keys = pdf.round(6).astype(str)
        return pdf.loc[
            sort_keys.sort_values(list(sort_keys.columns)).index
        ].reset_index(drop=True)

    pd.testing.assert_frame_equal(
        sort_rows(actual), sort_rows(expected), rtol=1e-9, atol=1e-10
    )


def assert_matches_sql(result: DataFrame | pa.Table, sql: str, data_dir: str) -> None:
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names
    assert [field.type.id for field in actual.schema] == [
        f.type.id for f in expected.schema
    ]
    assert_same_rows(actual.to_pandas(), expected.to_pandas())


@contextmanager
def spark_settings(spark, values: dict[str, str]):
    """Temporarily override Spark session configuration values."""
    original_values = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


@contextmanager
def table_reads():
    """Record the path and row count of each Parquet file that the block plans to read."""
    reads = []

    def wrap_reader(read_fn):
        def wrapper(*args, **kwargs):
            df = read_fn(*args, **kwargs)
            files = [unquote(urlparse(uri).path) for uri in df.inputFiles()]
            reads.extend(
                (f, pq.read_metadata(f).num_rows)
                for f in files
                if f.endswith(".parquet")
            )
            return df

        return wrapper

    readers = {
        name: wrap_reader(getattr(DataFrameReader, name))
        for name in ("load", "parquet")
    }
    with mock.patch.multiple(DataFrameReader, **readers):
        yield reads


class SimulatedCrash(Exception):
    """Raised to simulate a crash in fault-injection tests."""


@contextmanager
def stopped_at(target: str, call_no: int = 1, after: bool = False):
    """Inject a crash before or after call ``call_no`` to ``target``; expect the block to raise."""
    original, _ = mock.patch(target).get_original()
    calls = []

    def call_or_crash(*args, **kwargs):
        calls.append(args)
        should_crash = len(calls) == call_no
        result = None if should_crash and not after else original(*args, **kwargs)
        if should_crash:
            raise SimulatedCrash("stopped on purpose")
        return result

    with mock.patch(target, call_or_crash), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield
