"""Test models against brute-force solutions, baselines on held-out days, and synthetic cases."""

from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from fragboard.game import OPERATOR_IDS
from fragboard.models import anomalies, ratings, returns, strength, styles, taste
from fragboard.operators.synthetic import SyntheticLog
from fragboard.queries import models
from fragboard.queries.common_sql import VALID_ROWS, daily_boards
from fragboard.queries.dataset import Dataset
from fragboard.queries.models import CUTOFF
from fragboard.sources.roster import Roster
from tests import datasets
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_row_counts,
    to_pandas,
    create_log_df,
    match,
    october,
    player,
    row,
    read_valid_log_pdf,
)


def split_at_cutoff(data_dir: str) -> tuple[pd.DataFrame, pd.DataFrame]:
    log_pdf = read_valid_log_pdf(data_dir)
    return log_pdf[log_pdf.log_date < CUTOFF], log_pdf[log_pdf.log_date >= CUTOFF]


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    nb_positive = labels.sum()
    nb_negative = (~labels).sum()
    return (scores.rank()[labels].sum() - nb_positive * (nb_positive + 1) / 2) / (
        nb_positive * nb_negative
    )


def test_ratings_match_reference_implementation(spark, awkward_dir, tiny_shards):
    total_kills = (
        read_valid_log_pdf(awkward_dir)
        .groupby(["match_id", "player_id"])
        .nb_kills.sum()
    )
    results_by_player = defaultdict(list)
    multiplayer_kills = total_kills[
        total_kills.groupby("match_id").transform("size") >= 2
    ]
    for _, scores in multiplayer_kills.groupby("match_id"):
        scores = scores.droplevel("match_id")
        for player_id, score in scores.items():
            opponent_scores = scores.drop(player_id)
            result = (opponent_scores < score).mean() + (
                opponent_scores == score
            ).mean() / 2
            results_by_player[player_id].append((result, opponent_scores.index))
    rating = dict.fromkeys(results_by_player, 0.5)
    for _ in range(10):
        adjusted_wins = {
            player_id: sum(
                result - 0.5 + np.mean([rating[o] for o in opponents])
                for result, opponents in results
            )
            for player_id, results in results_by_player.items()
        }
        rating = {
            player_id: (1 + adjusted_wins[player_id])
            / (2 + len(results_by_player[player_id]))
            for player_id in results_by_player
        }
    expected = pd.DataFrame(
        [
            (player_id, len(results_by_player[player_id]), rating[player_id])
            for player_id in results_by_player
        ],
        columns=["player_id", "nb_matches", "rating"],
    )
    assert_same_rows(to_pandas(models.player_ratings(spark, awkward_dir)), expected)


def test_ratings_ignore_single_player_matches(spark):
    rows = [row(1, 1, kills=3), row(2, 1, kills=0), row(2, 2), row(3, 3)]
    rating_rows = ratings.rate_players(create_log_df(spark, rows), sweeps=1).collect()
    expected = {player(1): 2 / 3, player(2): 1 / 3}
    assert {record.player_id: record.rating for record in rating_rows} == pytest.approx(
        expected
    )


def test_strengths_match_penalised_least_squares_solution(spark, awkward_dir):
    assert_least_squares_strengths(spark, awkward_dir)


def assert_least_squares_strengths(spark, data_dir: str) -> None:
    log_pdf = read_valid_log_pdf(data_dir)
    operator_dummies = pd.get_dummies(log_pdf.operator_id, dtype=float)
    player_dummies = pd.get_dummies(log_pdf.player_id, dtype=float)
    design_matrix = np.hstack([operator_dummies, player_dummies])
    penalty = np.diag([0] * operator_dummies.shape[1] + [10] * player_dummies.shape[1])
    coefficients = np.linalg.solve(
        design_matrix.T @ design_matrix + penalty, design_matrix.T @ log_pdf.nb_kills
    )
    expected = log_pdf.groupby("operator_id").nb_kills.agg(
        nb_rows="size", mean_kills="mean"
    )
    expected["strength"] = coefficients[: len(expected)]
    actual = to_pandas(models.operator_adjusted_strength(spark, data_dir))
    assert_same_rows(actual, expected.reset_index())


def test_kill_predictions_beat_player_mean_baseline(spark, sample_dir):
    training, holdout = split_at_cutoff(sample_dir)
    global_mean = training.nb_kills.mean()
    player_kills = training.groupby("player_id").nb_kills
    baseline = holdout.player_id.map(
        (player_kills.sum() + 10 * global_mean) / (player_kills.size() + 10)
    ).fillna(global_mean)
    scored = holdout.merge(
        to_pandas(models.predict_kills(spark, sample_dir)), validate="many_to_one"
    )

    assert len(scored) == len(holdout)
    assert scored.predicted.between(0, 4).all()
    kills_by_pair = scored.groupby(["player_id", "operator_id"]).nb_kills
    assert (kills_by_pair.transform("size") == scored.nb_rows).all()
    assert np.allclose(kills_by_pair.transform("mean"), scored.actual_mean)
    error = np.linalg.norm(scored.predicted - scored.nb_kills)
    assert error < np.linalg.norm(baseline - holdout.nb_kills)


def test_unseen_pair_is_predicted_from_player_and_operator_effects(spark, tmp_path):
    operator_effects = {14: 0, 24: 2}
    picks = [
        (n, operator, n % 3 + operator_effects[operator])
        for n in range(9)
        for operator in operator_effects
    ]
    training_rows = [
        row(n, 1, operator, kills, day=20) for n, operator, kills in picks[1:-1]
    ] * 200
    invalid_rows = [
        row(0, 1, kills=200, day=20),
        (october(26), None, match(1), 14, 4),
    ] * 500
    holdout_rows = [
        row(n, 2, operator, kills, day=26)
        for n, operator, kills in (picks[0], picks[-1])
    ]
    data_dir = datasets.write(
        tmp_path, match_log=training_rows + invalid_rows + holdout_rows
    )
    forecast = to_pandas(models.predict_kills(spark, data_dir)).sort_values("player_id")
    assert list(forecast.predicted) == pytest.approx([0, 4], abs=0.2)


def test_kill_forecast_handles_new_players_but_requires_training_data(spark):
    new_player_rows = [row(2, 2, operator=24, kills=0, day=27)]
    assert (
        strength.forecast_kills(create_log_df(spark, new_player_rows), CUTOFF).collect()
        == []
    )
    log_df = create_log_df(spark, [row(1, 1, kills=3, day=1), *new_player_rows])
    assert strength.forecast_kills(log_df, CUTOFF).first().predicted == pytest.approx(3)


def test_recommendations_exclude_used_operators_and_beat_popularity_baseline(
    spark, sample_dir
):
    training, holdout = split_at_cutoff(sample_dir)
    popular_operators = training.operator_id.value_counts().index
    unused_by_player = {
        player_id: [
            operator for operator in popular_operators if operator not in set(used)
        ]
        for player_id, used in training.groupby("player_id").operator_id
    }
    recommendations = defaultdict(list)
    for player_id, rank, operator in sorted(
        models.recommend_operators(spark, sample_dir).collect()
    ):
        recommendations[player_id].append(operator)
        assert rank == len(recommendations[player_id])
    for player_id, candidates in unused_by_player.items():
        assert (
            len(set(recommendations[player_id]) & set(candidates))
            == len(recommendations[player_id])
            == len(candidates[:3])
        )

    holdout_pairs = set(zip(holdout.player_id, holdout.operator_id, strict=True))
    hits, baseline_hits = (
        sum(
            (player_id, operator) in holdout_pairs
            for player_id in rankings
            for operator in rankings[player_id][:3]
        )
        for rankings in (recommendations, unused_by_player)
    )
    assert hits > baseline_hits


def test_recommendations_are_limited_to_unused_roster_operators(spark):
    log_df = create_log_df(spark, [row(1, 1, 14), row(1, 1, 24), row(2, 1, 14)])
    assert set(
        collect_row_counts(taste.recommend_operators(log_df, Roster([14, 24, 30])))
    ) == {
        (player(1), 1, 30),
        (player(2), 1, 24),
        (player(2), 2, 30),
    }


def test_recommendations_are_independent_of_weight_block_size(
    spark, sample_dir, monkeypatch
):
    expected = collect_row_counts(models.recommend_operators(spark, sample_dir))
    monkeypatch.setattr(taste, "_WEIGHTS_AT_ONCE", 24 * 11)
    assert collect_row_counts(models.recommend_operators(spark, sample_dir)) == expected


def test_styles_assign_players_to_nearest_centroid(spark, sample_dir):
    assert_nearest_styles(spark, sample_dir)


def assert_nearest_styles(spark, data_dir: str) -> None:
    log_pdf = read_valid_log_pdf(data_dir)
    pick_counts = pd.crosstab(log_pdf.player_id, log_pdf.operator_id)
    pick_rates = pick_counts.div(pick_counts.sum(axis=1), axis=0)[
        pick_counts.sum(axis=1) >= 25
    ]
    assignments = to_pandas(models.cluster_play_styles(spark, data_dir))
    assignments = assignments.set_index("player_id").sort_index()
    centroids = pick_rates.groupby(assignments["style"]).mean()
    distances = np.linalg.norm(
        pick_rates.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )

    assert list(assignments.index) == list(pick_rates.index)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert np.allclose(
        assignments.distance,
        distances[np.arange(len(pick_rates)), assignments["style"]],
    )
    assert (distances.argmin(axis=1) == assignments["style"]).mean() >= 0.99
    # Five centroids span four dimensions, so the residual variance is a lower bound on the cost.
    singular_values = np.linalg.svd(pick_rates - pick_rates.mean(), compute_uv=False)
    assert (assignments.distance**2).sum() <= 1.5 * (singular_values[4:] ** 2).sum()


@pytest.mark.parametrize("nb_planted", [1, 5])
def test_clustering_recovers_synthetic_styles_even_when_rare(spark, nb_planted):
    favourite_operators = [OPERATOR_IDS[0]] * 40 + list(OPERATOR_IDS[1:nb_planted])
    rows = [row(n, 1, operator) for n, operator in enumerate(favourite_operators)] * 25
    assignments = to_pandas(styles.play_styles(create_log_df(spark, rows), seed=1))
    assert assignments["style"].nunique() == nb_planted
    assert assignments.distance.max() == 0


def test_return_probabilities_beat_recency_baseline_on_auc(spark, sample_dir):
    training, holdout = split_at_cutoff(sample_dir)
    expected = (
        training.groupby("player_id").log_date.max().rename("last_date").reset_index()
    )
    expected["returned"] = expected.player_id.isin(
        holdout[holdout.log_date <= october(27)].player_id
    )
    forecast = to_pandas(models.predict_player_return(spark, sample_dir))

    assert_same_rows(forecast.drop(columns="probability"), expected)
    assert forecast.probability.between(0, 1).all()
    baseline_auc = compute_roc_auc(forecast.last_date, forecast.returned)
    assert compute_roc_auc(forecast.probability, forecast.returned) > baseline_auc


def test_holdout_rows_do_not_leak_into_return_probabilities(spark, awkward_dir):
    log_df = Dataset(spark, awkward_dir).rows
    with_holdout, without_holdout = (
        to_pandas(returns.forecast_returns(input_df, CUTOFF).drop("returned"))
        for input_df in (log_df, log_df.filter(log_df.log_date < CUTOFF))
    )
    assert_same_rows(with_holdout, without_holdout)


def test_return_forecast_falls_back_to_recency_for_short_history(spark):
    log_df = create_log_df(
        spark, [row(1, 1, day=24), row(2, 1, day=22), row(2, 1, day=28)]
    )
    forecast_df = returns.forecast_returns(log_df, CUTOFF)
    assert set(
        collect_row_counts(forecast_df, "player_id", "returned", "probability")
    ) == {
        (player(1), False, 0.5),
        (player(2), False, 0.25),
    }


def test_injected_anomalies_are_quarantined_and_normal_matches_are_not(spark):
    generated_rows = (
        SyntheticLog(400, seed=4)
        .rows(spark)
        .drop("batch_no", "player_no", "fault")
        .collect()
    )
    normal_rows = [(october(27), *record[1:]) for record in generated_rows]
    duplicated_rows = [
        (october(27), r.player_id, match(1), *r[3:])
        for r in generated_rows
        if r.match_no == 0
    ] * 2
    high_kill_rows = [row(n % 10, 2, OPERATOR_IDS[n % 23], kills=4) for n in range(55)]
    oversized_rows = [row(n, 3, kills=n % 5) for n in range(10_000)]
    undersized_rows = [row(n, 4, kills=2) for n in range(3)]

    log_df = create_log_df(
        spark,
        normal_rows
        + duplicated_rows
        + high_kill_rows
        + oversized_rows
        + undersized_rows,
    )
    scored = to_pandas(anomalies.score_match_anomalies(log_df)).set_index("match_id")

    assert len(scored) == 404
    assert dict(scored[scored.held_back].reason) == {
        match(1): "repeated_rows",
        match(2): "high_mean_kills",
        match(3): "many_rows",
    }
    assert (
        scored.score[match(4)] > anomalies.ANOMALY_THRESHOLD > 2 * scored.score.median()
    )


def test_screened_boards_exclude_quarantined_matches(spark, data_dir):
    scored = to_pandas(models.score_unusual_matches(spark, data_dir))
    quarantined_ids = list(scored[scored.held_back].match_id)
    assert 0 < len(quarantined_ids) < 0.05 * len(scored)
    filtered_rows_sql = f"(FROM {VALID_ROWS} WHERE match_id NOT IN {quarantined_ids})"
    columns = "board, log_date, operator_id, place, match_id, nb_kills"
    sql = f"SELECT {columns} FROM {daily_boards(filtered_rows_sql)}"
    assert_matches_sql(models.screened_daily_boards(spark, data_dir), sql, data_dir)


def test_single_match_is_not_anomalous(spark):
    scored = anomalies.score_match_anomalies(create_log_df(spark, [row(1, 1)])).first()
    assert (scored.score, scored.held_back) == (pytest.approx(0, abs=1e-9), False)
