"""Test that queries with a SQL equivalent return the same rows as their reference SQL."""

import duckdb
import pytest

from fragboard.llm import queries, queries_sql
from tests.support import assert_same_rows, to_pandas


def assert_matches_sql(df, sql: str, data_dir: str) -> None:
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "pages"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        assert_same_rows(
            to_pandas(df), connection.sql(sql).to_arrow_table().to_pandas()
        )


@pytest.mark.parametrize("query", [queries.url_verdicts, queries.benchmark_overlap])
def test_query_matches_reference_sql(spark, sample_dir, query):
    sql = getattr(queries_sql, query.__name__.upper())
    assert_matches_sql(query(spark, sample_dir), sql, sample_dir)
