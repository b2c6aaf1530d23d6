"""Tests that random row numbers are assigned without physically sorting the rows by them."""

from collections import Counter

from pyspark.sql.functions import col

from fragboard.operators.ranking import with_random_position
from fragboard.operators.sampling import shuffle_rows
from fragboard.sources.local import create_local_table
from tests.support import collect_row_counts, to_pandas, create_log_df, match, october
from tests.volume.logs import NB_MATCHES, ROWS, create_unsorted_log


def test_numbered_rows_stay_roughly_clustered_by_match(spark):
    shuffled_pdf = to_pandas(shuffle_rows(create_unsorted_log(spark), seed=1))
    assert sorted(shuffled_pdf.row_no) == list(range(1, len(ROWS) + 1))
    assert (
        shuffled_pdf.groupby(shuffled_pdf.index // 100).match_id.nunique().median()
        < NB_MATCHES / 2
    )


def test_random_key_ties_are_broken_by_other_columns_across_runs(spark):
    rows = [
        (0, "d", 5),
        (1, "b", 5),
        (1, "c", 5),
        (0, "e", -9),
        (2, "a", 2**62),
        (1, "f", 7),
    ]
    input_df = create_local_table(spark, "run bigint, name string, number bigint", rows)
    numbered_df = with_random_position(
        input_df, 6, lambda df: df.withColumn("draw", col("number"))
    )
    assert collect_row_counts(numbered_df, "position", "name") == Counter(
        enumerate("ebcdfa", start=1)
    )


def test_malformed_ids_are_preserved_in_skewed_and_non_skewed_matches(
    spark, small_lobbies
):
    # These malformed IDs are synthetic test data.
    ids = [
        None,
        "",
        "0123456789abcdef",
        "\0" * 17,
        match(1),
        match(1).upper(),
        f"{match(1)}\n",
    ]
    rows = [
        (october(1), player_id, match_id, 14, 1)
        for player_id in ids
        for match_id in ids
    ]
    rows += [(october(1), "é", None, None, 1)] * 300
    shuffled_rows = shuffle_rows(create_log_df(spark, rows), seed=1).collect()
    assert Counter(record[1:] for record in shuffled_rows) == Counter(rows)
    assert sorted(record.row_no for record in shuffled_rows) == list(
        range(1, len(rows) + 1)
    )
