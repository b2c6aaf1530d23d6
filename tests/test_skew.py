"""Tests that skew-aware operators return the same results as their naive equivalents."""

import random
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql.functions import col, sequence, spark_partition_id

from fragboard.operators.buckets import nest_by_match_prefix
from fragboard.operators.ranking import with_rank_counts
from fragboard.operators.skew import SaltedLookup, expand_copies
from fragboard.sources.local import create_local_table
from tests.datasets import generate_random_rows
from tests.support import collect_row_counts, create_log_df, get_physical_plan, row


@pytest.fixture
def plain_shuffles(spark):
    """Disable auto broadcast joins and AQE coalescing so small inputs shuffle like large ones."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


def compute_max_partition_fraction(df) -> float:
    partition_sizes = collect_row_counts(df.select(spark_partition_id()))
    return max(partition_sizes.values()) / partition_sizes.total()


def test_salted_lookup_distributes_hot_key_and_matches_plain_join(
    spark, tiny_shards, plain_shuffles
):
    rows = [(0 if member < 900 else member % 50, member) for member in range(1000)]
    skewed_df = create_local_table(spark, "key int, member int", rows)
    lookup_df = skewed_df.groupBy("key").count().filter("key != 7")
    joined_df = SaltedLookup(lookup_df, ["key"], weight="count").attach(
        skewed_df, spread="member"
    )
    assert collect_row_counts(joined_df) == collect_row_counts(
        skewed_df.join(lookup_df, "key")
    )
    assert compute_max_partition_fraction(joined_df) < 0.25


def test_expand_copies_distributes_large_counts_across_partitions(spark, tiny_shards):
    counts = {"flood": 1000, "edge": 3, "over": 4, "single": 1}
    expanded_df = expand_copies(
        create_local_table(spark, "name string, nb_copies bigint", counts.items())
    )
    assert collect_row_counts(expanded_df) == Counter(
        (name, n) for name in counts for n in range(counts[name])
    )
    assert compute_max_partition_fraction(expanded_df) < 0.25


def test_with_rank_counts_counts_higher_equal_and_lower_scores(
    spark, tiny_shards, plain_shuffles
):
    rng = random.Random(1)
    scores = [(rng.choice("aab"), member, rng.randrange(6)) for member in range(200)]
    scores_df = create_local_table(spark, "team string, member int, score int", scores)
    ranked_rows = with_rank_counts(scores_df, ["team"], "score", "member").collect()
    assert len(ranked_rows) == len(scores)
    for record in ranked_rows:
        score_diffs = [
            score - record.score for team, _, score in scores if team == record.team
        ]
        assert record.nb_higher == sum(diff > 0 for diff in score_diffs)
        assert record.nb_equal == score_diffs.count(0)
        assert record.nb_lower == sum(diff < 0 for diff in score_diffs)


def test_large_buckets_are_split_into_consecutive_sorted_slices(spark, plain_shuffles):
    rows = generate_random_rows(9, [26, 27], 40) + [row(3, 0)] * 400
    sorted_rows = sorted(rows, key=lambda r: (r[0], r[2], r[1], r[3], r[4]))
    expected = {}
    for (day, prefix), bucket in groupby(sorted_rows, key=lambda r: (r[0], r[2][:3])):
        bucket_rows = [values[1:] for values in bucket]
        for slice_no, start in enumerate(range(0, len(bucket_rows), 25), start=1):
            expected[day, prefix, slice_no] = bucket_rows[start : start + 25]

    slices = nest_by_match_prefix(create_log_df(spark, rows), slice_rows=25).collect()
    assert {
        s[:3]: [tuple(log_row) for log_row in s.log_rows] for s in slices
    } == expected
    assert all(s.nb_rows == len(s.log_rows) for s in slices)


def test_oversized_bucket_is_sliced_in_one_scan_after_counting(spark, tmp_path):
    spark.range(500_100).selectExpr(
        "DATE '2024-10-27' AS log_date",
        "lpad(id % 70, 2, '0') AS player_id",
        "'abc' || lpad(id div 70, 5, '0') AS match_id",
        "id AS operator_id",
        "1S AS nb_kills",
    ).write.parquet(str(tmp_path / "log"))
    slices_df = nest_by_match_prefix(spark.read.parquet(str(tmp_path / "log")))
    assert "Union" not in get_physical_plan(slices_df)
    offset = (col("slice_no") - 1).cast("bigint") * 500_000
    is_sorted = col("log_rows.operator_id") == sequence(
        offset, offset + col("nb_rows") - 1
    )
    actual = slices_df.select("slice_no", "nb_rows", is_sorted).collect()
    assert sorted(actual) == [(1, 500_000, True), (2, 100, True)]
