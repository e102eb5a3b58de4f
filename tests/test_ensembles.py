"""Tests for greedy ensemble selection."""

from collections import Counter

import pytest

from shelfcast.plans.evaluation import select_ensemble_weights, voting_ensemble
from shelfcast.sources.stored import StoredTable
from tests.building import day, make_panel_rows, make_series_ids, write_tables
from tests.comparing import assert_rows, to_pandas, rmse, run_sql


def _compute_expected_selection(data_dir: str) -> list[dict]:
    query = "SELECT DISTINCT * FROM candidate_forecasts LEFT JOIN demand_panel USING (id, date)"
    forecasts = to_pandas(run_sql(data_dir, query)).assign(
        error=lambda pdf: pdf.predicted - pdf.demand
    )
    errors = forecasts.pivot(
        index=["id", "date"], columns="model_name", values="error"
    ).dropna()
    members, steps = [], []
    for step_no in range(1, 16 if len(errors) else 0):
        scores = {
            name: rmse(0, errors[[*members, name]].mean(axis=1)) for name in errors
        }
        name = min(
            name for name in scores if scores[name] <= min(scores.values()) * (1 + 1e-9)
        )
        members.append(name)
        steps.append(
            {"step_no": step_no, "model_name": name, "n_points": len(errors)}
            | {"rmse": scores[name], "weight": members.count(name) / step_no}
        )
    return steps


def test_greedy_selection_matches_reference(spark, any_data, output):
    steps = _compute_expected_selection(any_data)
    assert_rows(select_ensemble_weights(spark, any_data, output_dir=output), steps)
    ensemble_size = min(steps, key=lambda step: step["rmse"])["step_no"] if steps else 0
    selection_counts = Counter(step["model_name"] for step in steps[:ensemble_size])
    for name, weight in (
        StoredTable(spark, f"{output}/ensemble_weights").read().collect()
    ):
        assert weight == pytest.approx(selection_counts[name] / ensemble_size)


def _write_offset_forecasts(directory, **offsets: float) -> str:
    """Write a series with a constant demand of 5 and forecasts with a fixed offset per model."""
    forecasts = [
        {"model_name": name, "id": "x_TX_1", "predicted": 5 + offset}
        | {"origin_date": day(day_no - 1), "date": day(day_no)}
        for name, offset in offsets.items()
        for day_no in range(1, 12)
    ]
    panel = make_panel_rows(make_series_ids("x"), [5] * 10)
    return write_tables(directory, demand_panel=panel, candidate_forecasts=forecasts)


def test_offsetting_biases_give_zero_ensemble_rmse(spark, tmp_path):
    steps = select_ensemble_weights(
        spark, _write_offset_forecasts(tmp_path, high=0.3, low=-0.6)
    ).collect()
    assert [step.model_name for step in steps[:3]] == ["high", "low", "high"]
    assert steps[2].rmse < 1e-12


def test_zero_error_model_dominates_voting_ensemble(spark, tmp_path):
    (row,) = voting_ensemble(
        spark, _write_offset_forecasts(tmp_path, exact=0.0, high=3.0)
    ).collect()
    assert (row.n_models, row.predicted) == (2, pytest.approx(5))
