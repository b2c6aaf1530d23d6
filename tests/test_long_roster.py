"""Tests for jobs with per-operator state when the roster is too large to inline in a query plan."""

import random

import numpy as np
import pandas as pd
import pytest

from fragboard.queries import daily_runs, models, profiles, profiles_sql, synthetic
from tests import datasets
from tests.support import assert_matches_sql, to_pandas, row, read_valid_log_pdf
from tests.test_models import assert_least_squares_strengths, assert_nearest_styles

ROSTER = range(-3, 5997, 3)


@pytest.fixture(scope="module")
def long_dir(tmp_path_factory) -> str:
    rng = random.Random(1)
    log_rows = [
        row(
            n % 60,
            n // 30,
            rng.choice(ROSTER[n % 5 :: 5]),
            rng.randrange(5),
            rng.choice([20, 26]),
        )
        for n in range(9000)
    ]
    folder = tmp_path_factory.mktemp("long")
    return datasets.write(folder, match_log=log_rows, operator_roster=zip(ROSTER))


def test_kill_cube_matches_sql(spark, long_dir):
    cube_df = profiles.profile_kill_cube(spark, long_dir)
    assert_matches_sql(cube_df, profiles_sql.PROFILE_KILL_CUBE, long_dir)


@pytest.mark.parametrize("query", [synthetic.generate_log, synthetic.generate_log_bulk])
def test_generated_logs_sample_from_entire_roster(spark, long_dir, query):
    counts = to_pandas(query(spark, long_dir)).operator_id.value_counts()
    assert set(counts.index) <= set(ROSTER)
    counts = counts.reindex(ROSTER, fill_value=0)
    assert counts.var() == pytest.approx(counts.mean(), rel=0.15)


def test_rehearsal_report_covers_nearly_all_operators(spark, long_dir):
    assert daily_runs.rehearse_daily_run(spark, long_dir).count() > 0.99 * len(ROSTER)


def test_strengths_match_penalised_least_squares_solution(spark, long_dir):
    assert_least_squares_strengths(spark, long_dir)


def test_styles_assign_players_to_nearest_centroid(spark, long_dir):
    assert_nearest_styles(spark, long_dir)


def test_kill_predictions_cover_all_holdout_rows(spark, long_dir):
    forecast = to_pandas(models.predict_kills(spark, long_dir))
    assert (
        forecast.nb_rows.sum()
        == (read_valid_log_pdf(long_dir).log_date >= models.CUTOFF).sum()
    )
    assert np.allclose(forecast.predicted, 2, atol=1)


def test_recommendations_are_unused_operators_from_player_cluster(spark, long_dir):
    recommendations = to_pandas(models.recommend_operators(spark, long_dir))
    log_pdf = read_valid_log_pdf(long_dir)
    assert list(recommendations.groupby("player_id").operator_id.nunique()) == [3] * 60
    assert pd.merge(recommendations, log_pdf[log_pdf.log_date < models.CUTOFF]).empty
    player_clusters = recommendations.player_id.str[-2:].astype(int) % 5
    assert (recommendations.operator_id.map(ROSTER.index) % 5 == player_clusters).all()
