"""Tests for small examples with hand-calculated results, and for the reports that jobs log."""

import datetime as dt
import json
import logging
import math

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfcast.catalog import JOBS
from shelfcast.operators import ensembles
from shelfcast.sources.stored import StoredTable
from tests.building import day, make_panel_rows, make_series_ids, week, write_tables
from tests.comparing import assert_rows


def _make_timestamp(hour: int) -> dt.datetime:
    return dt.datetime(2021, 1, 1, hour)


def _make_forecasts(
    model: str, series_id: str, values: list, start: int = 1
) -> list[dict]:
    base_row = {"model_name": model, "id": series_id, "origin_date": day(0)}
    return [
        base_row | {"date": day(n), "predicted": value}
        for n, value in enumerate(values, start)
    ]


def _metrics(name: str, *rows: tuple) -> list[dict]:
    """Build metric rows from (run_id, step, value) tuples, timestamped in the order given."""
    return [
        dict(zip(("run_id", "step", "metric_value"), row))
        | {"log_id": -index, "metric_name": name, "logged_at": _make_timestamp(index)}
        for index, row in enumerate(rows)
    ]


def _make_run(
    run_id: int, search_id: int, end_hour: int | None = 1, **overrides
) -> dict:
    defaults = {
        "experiment": "e",
        "search_kind": "tuning",
        "algorithm": "a",
        "status": "Completed",
    }
    ids = {"run_id": run_id, "search_id": search_id}
    return {
        **ids,
        **defaults,
        "ended_at": end_hour and _make_timestamp(end_hour),
        **overrides,
    }


def test_regression_metrics_handle_ties_and_zero_denominators(spark, tmp_path):
    panel = make_panel_rows(make_series_ids("x"), [0, 2, 2, 4, None])
    panel += make_panel_rows(make_series_ids("y"), [0, 0])
    forecasts = _make_forecasts("tied", "x_TX_1", [1, 1, 4, 4, 9]) * 2
    forecasts += _make_forecasts("flat", "y_TX_1", [-1, 3])
    data_dir = write_tables(tmp_path, demand_panel=panel, candidate_forecasts=forecasts)
    # For "tied", the errors are 1, -1, 2, 0 and the demand variance is 2. The Spearman ranks are
    # 1.5, 1.5, 3.5, 3.5 for predictions and 1, 2.5, 2.5, 4 for actuals.
    log_errors = (math.log(2), math.log(2 / 3), math.log(5 / 3))
    tied = {
        "model_name": "tied",
        "n_pairs": 4,
        "mae": 1,
        "median_ae": 1,
        "rmse": 1.5**0.5,
    }
    tied |= {"nrmse": 1.5**0.5 / 4, "mape": 50, "r2": 0.25, "explained_variance": 0.375}
    tied |= {"rmsle": math.hypot(*log_errors) / 2, "spearman": 0.5**0.5}
    flat = {
        "model_name": "flat",
        "n_pairs": 2,
        "mae": 2,
        "median_ae": 2,
        "rmse": 5**0.5,
    }
    flat |= {"rmsle": math.log(4) / 2**0.5}
    assert_rows(JOBS["regression_score_set"](spark, data_dir), [tied, flat])


def test_opposite_errors_offset_at_higher_hierarchy_levels(spark, tmp_path):
    panel = make_panel_rows(make_series_ids("x"), [1, 3]) + make_panel_rows(
        make_series_ids("x", "CA_1"), [2, 2]
    )
    forecasts = _make_forecasts("m", "x_TX_1", [4, 6]) + _make_forecasts(
        "m", "x_CA_1", [0, 0]
    )
    data_dir = write_tables(tmp_path, demand_panel=panel, candidate_forecasts=forecasts)
    combined = (2, 8, 1, 0.5)
    texas = (2, 4, 3, 1.5)
    california = (2, 4, 2, None)
    rows = JOBS["scores_by_hierarchy_level"](spark, data_dir).collect()
    assert {row[1:3]: row[3:] for row in rows} == {
        ("total", "all"): combined,
        ("category", "HOBBIES"): combined,
        ("department", "HOBBIES_2"): combined,
        ("item", "x"): combined,
        ("state", "TX"): texas,
        ("store", "TX_1"): texas,
        ("state", "CA"): california,
        ("store", "CA_1"): california,
    }


def test_early_stopping_at_patience_boundary(spark, tmp_path):
    tie_then_stop = [
        (1, 1, 5.0),
        (1, 10, 4.0),
        (1, 134, 4.0),
        (1, 135, 4.0),
        (1, 200, 1.0),
    ]
    improvement_at_boundary = [(2, 1, 5.0), (2, 126, 4.0), (2, 250, 6.0)]
    duplicate_step = [(3, 1, 1.0), (3, 2, 3.0), (3, 1, math.nan), (3, None, 0.5)]
    metrics = _metrics(
        "valid_rmse", *tie_then_stop, *improvement_at_boundary, *duplicate_step
    )
    replay_df = JOBS["early_stopping_replay"](
        spark, write_tables(tmp_path, run_metrics=metrics)
    )
    assert sorted(replay_df.collect()) == [
        (1, 5, 135, 10, 4.0, 200, 1.0),
        (2, 3, None, 126, 4.0, 250, 6.0),
        (3, 1, None, 2, 3.0, 2, 3.0),
    ]


def test_search_progress_does_not_count_tie_as_improvement(spark, tmp_path):
    runs = [
        _make_run(5, 1, 1),
        _make_run(3, 1, 2),
        _make_run(4, 1, 2),
        _make_run(1, 1, 3),
        _make_run(2, 1, 4),
    ]
    runs += [_make_run(6, 1, None), _make_run(7, 1, 1, status="Failed")]
    scores = {5: 0.5, 3: 0.7, 4: 0.5, 1: 0.2, 2: 0.3, 6: 0.1, 7: 0.1}
    metrics = _metrics(
        "NRMSE", *((run_id, None, score) for run_id, score in scores.items())
    )
    data_dir = write_tables(tmp_path, training_runs=runs, run_metrics=metrics)
    assert JOBS["search_progress"](spark, data_dir).orderBy("finish_no").collect() == [
        (5, 1, 1, 0.5, 0.5, True, 0),
        (3, 1, 2, 0.7, 0.5, False, 1),
        (4, 1, 3, 0.5, 0.5, False, 2),
        (1, 1, 4, 0.2, 0.2, True, 0),
        (2, 1, 5, 0.3, 0.2, False, 1),
    ]


def test_selects_best_run_and_parses_its_arguments(spark, tmp_path):
    arguments = ["--num-leaves", "8", "--num-leaves", " 16 ", "--max-rounds", "1.5"]
    arguments += ["--feature-fraction", "0.123", "--learning-rate"]
    runs = [
        _make_run(1, 1),
        _make_run(2, 1, arguments=arguments),
        _make_run(3, 1, arguments=[]),
    ]
    runs += [
        _make_run(4, 2, search_kind="automatic", arguments=arguments),
        _make_run(5, 3, status="Failed"),
    ]
    scores = [(1, 0.1), (2, 0.3), (3, 0.3), (4, 0.4), (5, 0.1), (1, math.inf)]
    metrics = _metrics("NRMSE", *((run_id, None, score) for run_id, score in scores))
    data_dir = write_tables(tmp_path, training_runs=runs, run_metrics=metrics)
    assert sorted(JOBS["best_run_per_search"](spark, data_dir).collect()) == [
        (1, 2, "e", "a", 0.3, 16, 50, 0.001, 0.123, 1.0, 1, None),
        (2, 4, "e", "a", 0.4, *[None] * 7),
    ]


def test_price_coverage_audit_counts_sold_and_priced_weeks(spark, tmp_path):
    calendar = [
        {"d": f"d_{n}", "date": day(n), "wm_yr_wk": week(n)} for n in range(1, 29)
    ]
    daily_sales = {
        "d_1": 2,
        "d_2": -5,
        "d_3": 1,
        "d_9": -1,
        "d_15": 4,
        "d_22": 7,
        "d_29": 100,
    }
    sales = [
        make_series_ids("x") | daily_sales,
        make_series_ids("unpriced") | {"d_1": 1},
    ]
    prices = [
        make_series_ids("x") | {"wm_yr_wk": week(n), "sell_price": price}
        for n, price in ((8, 0.0), (15, 2.0), (15, 2.0), (22, None), (29, 2.0))
    ]
    data_dir = write_tables(
        tmp_path, retail_calendar=calendar, sales_wide=sales, sell_prices=prices
    )
    assert sorted(JOBS["price_coverage_audit"](spark, data_dir).collect()) == [
        ("unpriced_TX_1", 4, 0, 1, 0, 1, None),
        ("x_TX_1", 4, 2, 2, 1, 10, day(8)),
    ]


def test_requests_are_encoded_with_stored_category_codes(spark, tmp_path, output):
    panel = [
        row
        for item in "ab"
        for row in make_panel_rows(make_series_ids(item), [1] * 120)
    ]
    known_record = make_series_ids("b") | {
        "id": None,
        "date": str(day(122)),
        "sell_price": 2.0,
    }
    unseen_record = make_series_ids("A", "CA_1") | {
        "date": str(day(122)),
        "event_type_1": "Fair",
    }
    requests = [
        {"request_id": 1, "body": json.dumps({"data": [known_record, unseen_record]})}
    ]
    # The second directory has no panel, so that run must use the stored category codes.
    for data_dir in (
        write_tables(tmp_path / "first", demand_panel=panel, score_requests=requests),
        write_tables(tmp_path / "second", score_requests=requests),
    ):
        encoded_df = JOBS["condition_score_requests"](
            spark, data_dir, output_dir=output
        )
        assert sorted(encoded_df.drop("request_id", "date").collect()) == [
            (1, "b_TX_1", 2.0, 0, 1, 1, 0, 0, 0, [1], [0, 1, 2, 3], 4, 0),
            (2, "A_CA_1", None, 1, None, None, None, 0, -1, [0], [0, 2], 4, 2),
        ]


def test_derives_series_ids_when_panel_has_no_id_column(spark, tmp_path, output):
    columns = {
        "item_id": ["a", "a", None],
        "store_id": ["TX_1"] * 3,
        "date": [day(1)] * 3,
    }
    pq.write_table(pa.table(columns), tmp_path / "demand_panel.parquet")
    JOBS["identify_panel_series"](spark, str(tmp_path), output_dir=output)
    assert JOBS["fill_series_gaps"](spark, output).select("id", "demand").collect() == [
        ("a_TX_1", None)
    ]
    assert StoredTable(spark, f"{output}/unnamed_rows").read().count() == 1


def test_ensemble_selection_raises_when_max_models_exceeded(
    spark, small_data, monkeypatch
):
    monkeypatch.setattr(ensembles, "MAX_MODELS", 3)
    with pytest.raises(ValueError, match="at most 3 models"):
        JOBS["select_ensemble_weights"](spark, small_data)


@pytest.fixture
def long_and_short(tmp_path) -> str:
    long_series = make_panel_rows(make_series_ids("long"), [3] * 400)
    short_series = make_panel_rows(make_series_ids("short"), [1, None])
    return write_tables(tmp_path, demand_panel=long_series + short_series)


def test_short_series_are_reported(spark, long_and_short, output, caplog):
    JOBS["drop_short_series"](spark, long_and_short, output_dir=output)
    assert StoredTable(spark, f"{output}/short_series").read().collect() == [
        ("short_TX_1", 1)
    ]
    assert "1 series are too short" in caplog.text


@pytest.mark.parametrize(
    ("name", "line"),
    [
        (
            "validate_training_series",
            ["training data", "n_failed=1, free_of_errors=False"],
        ),
        (
            "publish_feature_sets",
            ["feature sets", "=train", f"={day(366)}", f"={day(372)}"],
        ),
        (
            "publish_forecast_dataset",
            ["=test, n_series=1", f"={day(373)}", f"={day(400)}"],
        ),
        ("split_with_gap", ["time split", "=train", f"={day(1)}", f"={day(365)}"]),
        ("forecast_and_evaluate", ["test scores", "n_pairs=28", "r2=None"]),
    ],
)
def test_reports_are_logged(spark, long_and_short, caplog, name, line):
    with caplog.at_level(logging.INFO, "shelfcast"):
        JOBS[name](spark, long_and_short)
    assert any(
        all(part in message for part in line) for message in caplog.messages
    ), caplog.text
