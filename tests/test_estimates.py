"""Tests that approximate and randomized jobs stay within their documented bounds."""

from itertools import combinations

import numpy as np
import pytest

from shelfcast.plans import evaluation, experiments, exploration
from tests.building import day, make_series_ids, write_tables
from tests.comparing import assert_same_rows, to_pandas, run_sql


def _assert_quantile(
    estimate: float, values: list[float], quantile: float, slack: float
) -> None:
    ranks = np.flatnonzero(np.sort(values) == estimate) + 1
    assert np.abs(ranks - quantile * len(values)).min() <= slack * len(values) + 1


def test_panel_quantiles_are_within_rank_tolerance(spark, any_data):
    query = """
        SELECT dept_id, measure, list(value) AS values
        FROM (SELECT *, demand * sell_price AS revenue FROM demand_panel)
            UNPIVOT (value FOR measure IN (demand, sell_price, revenue))
        GROUP BY ALL ORDER BY ALL"""
    groups = run_sql(any_data, query).to_pylist()
    rows = sorted(exploration.approx_panel_quantiles(spark, any_data).collect())
    for row, group in zip(rows, groups, strict=True):
        values = group["values"]
        assert row[:3] == (group["dept_id"], group["measure"], len(values))
        assert (row.min_value, row.max_value) == (min(values), max(values))
        for percentile in (25, 50, 75, 99):
            _assert_quantile(
                row[f"p{percentile}"], values, percentile / 100, slack=0.001
            )


def test_error_quantiles_are_within_rank_tolerance(spark, any_data):
    query = """
        SELECT model_name, date - origin_date AS step, list(predicted - demand) AS errors
        FROM (SELECT DISTINCT * FROM candidate_forecasts JOIN demand_panel USING (id, date))
        WHERE predicted - demand IS NOT NULL AND step BETWEEN 1 AND 28
        GROUP BY ALL ORDER BY ALL"""
    groups = run_sql(any_data, query).to_pylist()
    rows = sorted(evaluation.approx_error_quantiles(spark, any_data).collect())
    for row, group in zip(rows, groups, strict=True):
        errors = group["errors"]
        assert row[:3] == (group["model_name"], group["step"], len(errors))
        _assert_quantile(row.error_p05, errors, 0.05, slack=0.005)
        _assert_quantile(row.error_p95, errors, 0.95, slack=0.005)
        _assert_quantile(row.median_ae, np.abs(errors), 0.5, slack=0.005)


@pytest.fixture(scope="module")
def many_series(tmp_path_factory) -> str:
    rows = (
        make_series_ids(f"item {n % 30_000}", f"S{n % 7}_1")
        | {"demand": 1, "date": day(1), "wm_yr_wk": n % 2}
        for n in range(90_000)
    )
    return write_tables(tmp_path_factory.mktemp("many_series"), demand_panel=rows)


@pytest.mark.parametrize("tables", ["awkward_data", "empty_data", "many_series"])
def test_distinct_counts_are_within_five_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    query = """
        SELECT ['state_week', 'state', NULL, 'total'][grouping(state_id, wm_yr_wk) + 1]
            AS level_name, state_id, wm_yr_wk, count(*) AS n_rows,
            count(DISTINCT item_id) AS n_items, count(DISTINCT id) AS n_series
        FROM demand_panel WHERE demand > 0
        GROUP BY ROLLUP (state_id, wm_yr_wk) HAVING n_rows > 0"""
    exact = to_pandas(run_sql(data_dir, query))
    estimated = to_pandas(exploration.approx_assortment_counts(spark, data_dir))
    merged = estimated.merge(exact)
    assert len(merged) == len(estimated) == len(exact)
    for name in ("items", "series"):
        exact_counts = merged[f"n_{name}"]
        assert (
            (merged[f"approx_{name}"] - exact_counts).abs()
            <= np.maximum(0.05 * exact_counts, 2)
        ).all()


def _sample_trials(spark, directory, experiment_names):
    data_dir = write_tables(
        directory, training_runs=[{"experiment": n} for n in experiment_names * 2]
    )
    return experiments.sample_search_space(spark, data_dir)


def test_sampled_hyperparameters_follow_expected_distributions(spark, tmp_path):
    trials = to_pandas(
        _sample_trials(spark, tmp_path, [f"experiment {n}" for n in range(100)])
    )
    assert len(trials) == 100 * 140
    sampling_error = 1 / np.sqrt(len(trials))
    ranges = {
        "num_leaves": (8, 128, 1),
        "min_data_in_leaf": (20, 500, 10),
        "feature_fraction": (0.2, 1, 0.01),
        "bagging_fraction": (0.1, 1, 0.01),
        "bagging_freq": (1, 20, 1),
        "max_rounds": (50, 2000, 10),
    }
    for name, (low, high, step) in ranges.items():
        empirical_cdf = trials[name].value_counts(normalize=True).sort_index().cumsum()
        np.testing.assert_allclose(
            empirical_cdf.index, np.arange(low, high + step / 2, step)
        )
        uniform_cdf = np.minimum(
            (empirical_cdf.index + step / 2 - low) / (high - low), 1
        )
        np.testing.assert_allclose(
            empirical_cdf, uniform_cdf, atol=2.5 * sampling_error, err_msg=name
        )
    rate_frequencies = trials.learning_rate.value_counts(normalize=True)
    np.testing.assert_allclose(rate_frequencies, [1 / 9] * 9, atol=2.5 * sampling_error)
    for param_a, param_b in combinations([*ranges, "learning_rate"], 2):
        assert abs(trials[param_a].corr(trials[param_b])) < 5 * sampling_error


def test_sampled_trials_are_independent_of_other_experiments(spark, tmp_path):
    single_df = _sample_trials(spark, tmp_path / "1", ["a"])
    combined_df = _sample_trials(spark, tmp_path / "2", ["A", "a"])
    assert_same_rows(combined_df.where("experiment = 'a'"), single_df, tolerance=0)
    assert combined_df.drop("experiment").distinct().count() == 280
