"""Tests for log generation, corruption, shuffling and sampling: counts, bias and determinism."""

import math

import numpy as np
import pandas as pd
import pytest

from fragboard.game import LOG_COLUMNS, OPERATOR_IDS
from fragboard.operators import sampling
from fragboard.operators.synthetic import SyntheticLog
from fragboard.operators.validation import is_valid
from fragboard.plans.generate import generate_log
from fragboard.queries import synthetic
from fragboard.queries.common_sql import UUID_V4
from fragboard.sources.logs import read_log
from tests.datasets import generate_random_rows
from tests.support import (
    assert_same_rows,
    collect_row_counts,
    to_pandas,
    create_log_df,
    row,
    run_sql,
    read_valid_log_pdf,
)

TOLERANCE_SIGMAS = 5


def assert_proportions(values: pd.Series, proportions: dict) -> None:
    counts = values.value_counts()
    assert set(counts.index) <= set(proportions)
    for value, proportion in proportions.items():
        std_dev = math.sqrt(len(values) * proportion * (1 - proportion))
        assert (
            abs(counts.get(value, 0) - len(values) * proportion)
            <= TOLERANCE_SIGMAS * std_dev
        )


def assert_uniform(values: pd.Series, choices) -> None:
    assert_proportions(values, dict.fromkeys(choices, 1 / len(choices)))


@pytest.fixture(scope="module")
def generated(spark) -> pd.DataFrame:
    return to_pandas(SyntheticLog(5005, seed=3).rows(spark))


def test_match_sizes_follow_clipped_normal_truncated_to_integers(generated):
    sizes = generated.groupby("match_no").size()
    reference = np.clip(
        np.random.default_rng(0).normal(55.833, 9.333, 10**6), 25, 82
    ).astype(int)
    assert list(sizes.index) == list(range(5005))
    assert sizes.between(25, 82).all()
    assert abs(
        sizes.mean() - reference.mean()
    ) < TOLERANCE_SIGMAS * reference.std() / math.sqrt(len(sizes))
    assert abs(
        sizes.std() - reference.std()
    ) < TOLERANCE_SIGMAS * reference.std() / math.sqrt(2 * len(sizes))


def test_player_slots_operators_and_kills_are_uniformly_distributed(generated):
    assert set(generated.player_no) == set(range(500))
    assert_uniform((generated.player_no - 10 * generated.match_no) % 500, range(10))
    assert_uniform(generated.operator_id, OPERATOR_IDS)
    assert_uniform(generated.nb_kills, range(5))


def test_match_and_player_ids_are_unique_uuids(generated):
    ids = pd.concat(
        generated[[f"{entity}_no", f"{entity}_id"]].drop_duplicates()[f"{entity}_id"]
        for entity in ("match", "player")
    )
    assert len(ids) == ids.nunique() == 5005 + 500
    assert ids.str.fullmatch(UUID_V4).all()


def test_generated_rows_are_randomly_ordered(generated):
    nb_adjacent_same_match = (generated.match_no.diff() == 0).sum()
    assert nb_adjacent_same_match < 57 + TOLERANCE_SIGMAS * math.sqrt(57)
    positions = pd.Series(generated.index / len(generated)).groupby(generated.match_no)
    z_scores = (positions.mean() - 0.5) * np.sqrt(12 * positions.size())
    assert z_scores.std() == pytest.approx(1, abs=0.05)


@pytest.mark.parametrize(
    ("nb_matches", "nb_players"), [(-1, 0), (0, 0), (3, 10), (135, 14)]
)
def test_player_pool_is_tenth_of_match_count_but_at_least_one_full_match(
    spark, nb_matches, nb_players
):
    assert (
        to_pandas(SyntheticLog(nb_matches, seed=1).rows(spark)).player_id.nunique()
        == nb_players
    )


def test_generated_log_depends_only_on_seed(spark, monkeypatch):
    def generate_rows(seed):
        return (
            SyntheticLog(40, seed, corruption_ratio=0.1, batch_size=15)
            .rows(spark)
            .collect()
        )

    baseline = generate_rows(1)
    monkeypatch.setattr("fragboard.operators.synthetic._CELLS_PER_TASK", 170)
    monkeypatch.setattr("fragboard.operators.synthetic._MAX_LISTED_CUTOFFS", 2)
    assert generate_rows(1) == baseline != generate_rows(2)


def test_batches_have_disjoint_ids_and_exact_corruption_ratio(spark):
    log_df = SyntheticLog(250, seed=2, corruption_ratio=0.07, batch_size=100).rows(
        spark
    )
    log_pdf = to_pandas(log_df.withColumn("valid", is_valid()))
    batches = log_pdf.groupby("batch_no")
    valid_pdf = log_pdf[log_pdf.valid]

    assert log_pdf.batch_no.is_monotonic_increasing
    assert list(valid_pdf.groupby("batch_no").match_id.nunique()) == [100, 100, 50]
    assert list(batches.fault.count()) == list(batches.size() * 7 // 100)
    assert (log_pdf.valid == log_pdf.fault.isna()).all()
    assert_uniform(log_pdf.fault.dropna(), range(1, 10))
    for column in ("match_id", "player_id"):
        assert valid_pdf.groupby(column).batch_no.nunique().max() == 1


def test_generate_log_overwrites_file_with_returned_rows(spark, tmp_path):
    path = str(tmp_path / "new" / "matches.log")
    generate_log(spark, path, 5, seed=1)
    log_df = generate_log(spark, path, 12, seed=2, corruption_ratio=0.2)
    assert collect_row_counts(read_log(spark, path)) == collect_row_counts(
        log_df, *LOG_COLUMNS
    )


def test_generated_logs_derive_size_and_roster_from_input(spark, awkward_dir):
    nb_matches = read_valid_log_pdf(awkward_dir).match_id.nunique()
    single_pdf = to_pandas(synthetic.generate_log(spark, awkward_dir))
    assert single_pdf.match_id.nunique() == nb_matches
    assert set(single_pdf.operator_id) == {1, 2, 3, 7, 14, 253, 300}
    bulk_pdf = to_pandas(synthetic.generate_log_bulk(spark, awkward_dir))
    matches_per_batch = (
        bulk_pdf[bulk_pdf.fault.isna()].groupby("batch_no").match_id.nunique()
    )
    assert list(matches_per_batch) == [math.ceil(nb_matches / 10)] * 10


def test_each_fault_corrupts_only_its_target_column(spark, data_dir):
    result_pdf = to_pandas(synthetic.corrupt_log(spark, data_dir))
    valid_pdf = read_valid_log_pdf(data_dir)
    assert_same_rows(result_pdf[valid_pdf.columns], valid_pdf)
    assert result_pdf.fault.count() == len(valid_pdf) // 1000
    assert_proportions(
        result_pdf[result_pdf.fault.notna()].log_date,
        dict(valid_pdf.log_date.value_counts(True)),
    )

    nullable_dtypes = {"operator_id": "Int64", "nb_kills": "Int16"}
    expected = result_pdf[list(LOG_COLUMNS)].astype(nullable_dtypes)
    faults = [
        ("player_id", "not-a-uuid"),
        ("match_id", "not-a-uuid"),
        ("operator_id", 0),
    ]
    faults += [
        ("nb_kills", -1),
        ("nb_kills", 200),
        ("player_id", None),
        ("match_id", None),
    ]
    faults += [("operator_id", None), ("nb_kills", None)]
    for fault_code, (column, value) in enumerate(faults, start=1):
        expected.loc[result_pdf.fault == fault_code, column] = value
    corrupted_pdf = result_pdf.filter(like="out_").rename(
        columns=lambda name: name.removeprefix("out_")
    )
    pd.testing.assert_frame_equal(corrupted_pdf.astype(nullable_dtypes), expected)


@pytest.mark.parametrize(
    ("ratio", "nb_faults"), [(0, 0), (0.009, 0), (0.29, 29), (1, 100)]
)
def test_duplicate_rows_are_sampled_separately_for_corruption(
    spark, tiny_shards, ratio, nb_faults
):
    result_pdf = to_pandas(
        sampling.corrupt_rows(create_log_df(spark, [row(1, 1)] * 100), 1, ratio)
    )
    assert (len(result_pdf), result_pdf.fault.count()) == (100, nb_faults)


def test_shuffle_assigns_consecutive_row_numbers_without_bias(
    spark, awkward_dir, tiny_shards
):
    shuffled_pdf = to_pandas(synthetic.shuffle_log(spark, awkward_dir))
    log_pdf = run_sql("FROM match_log", awkward_dir).to_pandas()
    assert_same_rows(shuffled_pdf.drop(columns="row_no"), log_pdf)
    assert sorted(shuffled_pdf.row_no) == list(range(1, len(log_pdf) + 1))
    for column in log_pdf.columns:
        positions = (shuffled_pdf.row_no / (len(shuffled_pdf) + 1)).groupby(
            shuffled_pdf[column]
        )
        assert (
            (positions.mean() - 0.5).abs() * np.sqrt(12 * positions.size())
        ).max() < TOLERANCE_SIGMAS


def test_shuffle_randomly_interleaves_duplicate_rows(spark):
    shuffled_pdf = to_pandas(
        sampling.shuffle_rows(
            create_log_df(spark, [row(1, 1), row(2, 2)] * 500), seed=1
        )
    )
    ordered_ids = shuffled_pdf.sort_values("row_no").match_id
    assert abs(
        (ordered_ids != ordered_ids.shift()).sum() - 500
    ) < TOLERANCE_SIGMAS * math.sqrt(250)


def test_sample_contains_complete_matches_without_date_or_id_bias(spark, sample_dir):
    sample_pdf = to_pandas(synthetic.sample_matches(spark, sample_dir))
    valid_pdf = read_valid_log_pdf(sample_dir)
    assert sample_pdf.match_id.nunique() == 1000
    assert_same_rows(
        sample_pdf, valid_pdf[valid_pdf.match_id.isin(sample_pdf.match_id)]
    )
    start_dates = valid_pdf.groupby("match_id").log_date.min()
    assert_proportions(
        start_dates[sample_pdf.match_id.unique()], dict(start_dates.value_counts(True))
    )
    id_prefixes = start_dates.index.to_series().str[0]
    assert_proportions(
        id_prefixes[sample_pdf.match_id.unique()], dict(id_prefixes.value_counts(True))
    )


def test_sample_returns_all_valid_rows_when_log_has_too_few_matches(spark, awkward_dir):
    assert_same_rows(
        to_pandas(synthetic.sample_matches(spark, awkward_dir)),
        read_valid_log_pdf(awkward_dir),
    )


@pytest.mark.parametrize(
    "draw",
    [
        sampling.shuffle_rows,
        lambda df, seed: sampling.corrupt_rows(df, seed, ratio=0.1),
        lambda df, seed: sampling.sample_matches(df, seed, nb_matches=9),
    ],
    ids=["shuffle", "corrupt", "sample"],
)
def test_result_depends_on_seed_but_not_input_order(spark, draw):
    rows = generate_random_rows(8, [26, 27], 30)
    baseline = collect_row_counts(draw(create_log_df(spark, rows), 1))
    assert (
        collect_row_counts(draw(create_log_df(spark, sorted(rows)).repartition(3), 1))
        == baseline
    )
    assert collect_row_counts(draw(create_log_df(spark, rows), 2)) != baseline
