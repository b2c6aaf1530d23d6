"""Tests that sketch-based estimates stay within their error bounds of the exact counts."""

import pytest

from fragboard.queries import profiles
from tests.support import read_valid_log_pdf


def assert_approx_distinct_count(estimate: int, values) -> None:
    assert estimate == pytest.approx(values.nunique(), rel=0.05, abs=3)


def test_approx_distinct_ids(spark, data_dir):
    log_pdf = read_valid_log_pdf(data_dir)
    groups = {
        (None, None): log_pdf,
        **dict(iter(log_pdf.groupby(["log_date", "operator_id"]))),
    }
    groups |= {(day, None): group for day, group in log_pdf.groupby("log_date")}
    groups |= {
        (None, operator): group for operator, group in log_pdf.groupby("operator_id")
    }
    for estimate in profiles.approx_distinct_ids(spark, data_dir).collect():
        group = groups.pop((estimate.log_date, estimate.operator_id))
        assert estimate.nb_rows == len(group)
        assert_approx_distinct_count(estimate.approx_matches, group.match_id)
        assert_approx_distinct_count(estimate.approx_players, group.player_id)
    assert not groups


def test_approx_rolling_players(spark, data_dir):
    log_pdf, groups = read_valid_log_pdf(data_dir), {}
    days = sorted(set(log_pdf.log_date))
    for position, as_of in enumerate(days, start=1):
        week_pdf = groups[as_of, None] = log_pdf[
            log_pdf.log_date.isin(days[:position][-7:])
        ]
        groups |= {
            (as_of, operator): group
            for operator, group in week_pdf.groupby("operator_id")
        }
    for estimate in profiles.approx_rolling_players(spark, data_dir).collect():
        group = groups.pop((estimate.as_of, estimate.operator_id))
        assert estimate.nb_rows == len(group)
        assert_approx_distinct_count(estimate.approx_players, group.player_id)
    assert not groups


def test_approx_heavy_keys(spark, data_dir):
    log_pdf = read_valid_log_pdf(data_dir)
    log_pdf["match_prefix"] = log_pdf.match_id.str[:3]
    heavy_keys = profiles.approx_heavy_keys(spark, data_dir).collect()
    for kind in ("player_id", "match_id", "match_prefix"):
        exact_freqs = log_pdf[kind].value_counts(normalize=True)
        approx_freqs = {
            r.key_value: r.approx_rows / len(log_pdf)
            for r in heavy_keys
            if r.kind == kind
        }
        assert set() < set(exact_freqs.index[exact_freqs >= 0.01]) <= set(approx_freqs)
        for value, approx_freq in approx_freqs.items():
            assert exact_freqs[value] >= 0.005
            assert approx_freq == pytest.approx(exact_freqs[value], abs=0.005)
