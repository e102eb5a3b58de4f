"""Tests for the per-series ARIMA and additive models."""

import numpy as np
import pandas as pd
import pytest
from shelfcast.plans.series_forecasts import additive_seasonal_forecast, arima_forecast
from shelfcast.sources.stored import StoredTable
from tests import awkward
from tests.building import day, make_panel_rows, make_series_ids, write_tables
from tests.comparing import assert_same_rows, to_pandas, naive_rmse, rmse

MODELS = [arima_forecast, additive_seasonal_forecast]


@pytest.mark.parametrize("job", MODELS)
def test_models_beat_naive_baseline(spark, medium_data, job):
    forecasts = to_pandas(job(spark, medium_data))
    assert rmse(forecasts.predicted, forecasts.demand) < 0.9 * naive_rmse(
        medium_data, forecasts
    )


@pytest.mark.parametrize("job", MODELS)
def test_forecasts_ignore_future_demand_and_other_series(
    spark, awkward_data, tmp_path, job
):
    cutoff = day(awkward.N_PANEL_DAYS - 28)
    modified = [
        row | {"demand": 1000} if row["date"] > cutoff else row
        for row in reversed(awkward.tables()["demand_panel"])
        if row["id"] == "plain_TX_1"
    ]
    single_series_df = job(spark, write_tables(tmp_path, demand_panel=modified)).drop(
        "demand"
    )
    all_series_df = job(spark, awkward_data).drop("demand")
    assert np.isfinite(to_pandas(all_series_df).predicted).all()
    assert single_series_df.count() == 28
    assert_same_rows(single_series_df, all_series_df.where("id = 'plain_TX_1'"))


@pytest.mark.parametrize("job", MODELS)
def test_forecasts_are_robust_to_single_outlier(spark, tmp_path, job):
    demands = np.random.default_rng(4).poisson(5, 700).tolist()
    demands[500] = 40_000
    data_dir = write_tables(
        tmp_path, demand_panel=make_panel_rows(make_series_ids("x"), demands)
    )
    assert to_pandas(job(spark, data_dir)).predicted.between(4, 6).all()


@pytest.mark.parametrize("job", MODELS)
def test_empty_panel_returns_no_forecasts(spark, empty_data, job):
    assert job(spark, empty_data).collect() == []


def test_arima_falls_back_to_mean_when_it_cannot_fit(spark, tmp_path):
    series = {
        "short": [1, 2] * 56,
        "constant": [4] * 200,
        "purely weekly": [0, 0, 0, 0, 0, 7, 14] * 30,
    }
    rows = (
        row
        for name, demands in series.items()
        for row in make_panel_rows(
            make_series_ids(name), demands, first=301 - len(demands)
        )
    )
    forecasts_df = arima_forecast(spark, write_tables(tmp_path, demand_panel=rows))
    assert sorted(
        forecasts_df.select("id", "model_order", "predicted").distinct().collect()
    ) == [
        ("constant_TX_1", "mean", 4.0),
        ("purely weekly_TX_1", "mean", 3.0),
        ("short_TX_1", "mean", 1.5),
    ]


def test_arima_recovers_parameters_of_simulated_processes(spark, tmp_path, output):
    shocks = np.random.default_rng(3).normal(0, 50, 1500)
    series = {
        "autoregressive": 1000 + np.convolve(shocks, 0.5 ** np.arange(50))[:1500],
        "drifting": 5000 + np.cumsum(shocks - 0.7 * np.roll(shocks, 1)),
    }
    rows = (
        row
        for name, values in series.items()
        for row in make_panel_rows(make_series_ids(name), values.astype(int).tolist())
    )
    arima_forecast(spark, write_tables(tmp_path, demand_panel=rows), output_dir=output)
    stationary, integrated = sorted(
        StoredTable(spark, f"{output}/arima_parameters").read().collect()
    )
    assert ",0," in stationary.model_order
    assert stationary.ar[0] + stationary.ma == pytest.approx(0.5, abs=0.06)
    assert abs(stationary.path[-1]) < 0.2 * abs(stationary.path[0])
    assert ",1,1" in integrated.model_order
    assert integrated.ma == pytest.approx(-0.7, abs=0.1)


def test_additive_model_recovers_simulated_components(spark, tmp_path):
    day_no = np.arange(1, 1101)
    expected = pd.DataFrame(
        {
            "trend": 500 + 0.2 * day_no,
            "weekly": np.array([60, 40, -20, -20, -20, -20, -20])[(day_no - 1) % 7],
            "yearly": 30 * np.sin(2 * np.pi * day_no / 365.25),
            "event_effect": 100 * (day_no % 10 == 0),
        }
    )
    rows = make_panel_rows(
        make_series_ids("x"), expected.sum(axis=1).round().astype(int).tolist()
    )
    for row in rows[9::10]:
        row["event_name_2"] = "Market Day"
    forecasts_df = additive_seasonal_forecast(
        spark, write_tables(tmp_path, demand_panel=rows)
    )
    actual = to_pandas(forecasts_df.orderBy("date"))[expected.columns]
    np.testing.assert_allclose(actual, expected.tail(28), atol=10)


def test_additive_components_satisfy_invariants(spark, awkward_data):
    components = to_pandas(additive_seasonal_forecast(spark, awkward_data))
    total = (
        components.trend
        + components.weekly
        + components.yearly
        + components.event_effect
    )
    np.testing.assert_allclose(components.predicted, total)
    assert "too short_TX_1" not in set(components.id)
    assert list(components.yearly[components.id == "long enough_TX_1"]) == [0] * 28
    weekday_effects = components.groupby(
        ["id", pd.to_datetime(components.date).dt.weekday]
    ).weekly
    assert (weekday_effects.nunique() == 1).all()
    np.testing.assert_allclose(
        weekday_effects.first().groupby("id").sum(), 0, atol=1e-9
    )
    assert (
        components.event_effect[components.date == day(awkward.N_PANEL_DAYS)] == 0
    ).all()
