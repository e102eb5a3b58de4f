"""Tests for selecting, saving, evaluating and serving the forecasting model."""

import datetime as dt
import json
import math
import time

import numpy as np
import pytest
from shelfcast.operators.splits import is_after, rolling_cutoffs
from shelfcast.plans import serving
from shelfcast.plans.experiments import top_runs_per_experiment
from shelfcast.plans.features import build_feature_table
from shelfcast.sources.stored import StoredTable
from shelfcast.sources.tables import read_table
from shelfcast.streaming.scoring import stream_score_requests
from tests import awkward, by_hand
from tests.building import day, read_rows, write_tables
from tests.comparing import assert_same_rows, to_pandas, rmse, run_sql

HELD_OUT_SQL = """
    SELECT DISTINCT id, date, item_id, store_id FROM demand_panel
    WHERE date > (SELECT max(date) - 28 FROM demand_panel)"""

INVALID_SERIES_SQL = """
    SELECT id FROM demand_panel WHERE date <= (SELECT max(date) - 28 FROM demand_panel)
    GROUP BY id HAVING count(*) > count(DISTINCT date) OR count(demand) < 85"""


def test_model_selection_on_empty_panel_scores_no_rows(spark, empty_data):
    leaderboard = to_pandas(
        serving.select_forecast_model(spark, empty_data, time_limit_minutes=0)
    )
    assert list(leaderboard.n_rows) == [0] * 9
    assert leaderboard.mean_nrmse.isna().all()
    assert set(leaderboard.family[leaderboard.is_best]) == {"ensemble"}


def test_forecasts_every_held_out_row_without_target_leakage(
    spark, awkward_data, tmp_path
):
    forecasts = serving.forecast_and_evaluate(spark, awkward_data)
    assert_same_rows(
        forecasts.select(forecasts.columns[:4]), run_sql(awkward_data, HELD_OUT_SQL)
    )
    assert np.isfinite(to_pandas(forecasts).predicted).all()
    modified = [
        row | {"demand": 1000} if row["date"] > day(awkward.N_PANEL_DAYS - 28) else row
        for row in reversed(awkward.tables()["demand_panel"])
    ]
    rerun_df = serving.forecast_and_evaluate(
        spark, write_tables(tmp_path, demand_panel=modified)
    )
    assert_same_rows(rerun_df.drop("demand"), forecasts.drop("demand"))


def test_every_request_gets_expected_status_and_payload(spark, any_data):
    panel = read_rows(any_data, "demand_panel")
    known_series = {(row["store_id"], row["item_id"]) for row in panel}
    last_date = max((row["date"] for row in panel), default=None)
    bodies = {
        row["request_id"]: row["body"] for row in read_rows(any_data, "score_requests")
    }
    responses = serving.score_request_batch(spark, any_data).collect()
    assert sorted(response.request_id for response in responses) == sorted(bodies)
    for response in responses:
        records = by_hand.parse_request(bodies[response.request_id]).get("records", [])
        keys = [
            (record["store_id"], record["item_id"], record["date"])
            for record in records
        ]
        scorable = all(
            key[:2] in known_series and 1 <= (key[2] - last_date).days <= 28
            for key in keys
        )
        payload, rows = json.loads(response.reply), by_hand.parse_reply(response.reply)
        if records and scorable:
            assert (response.status, response.n_forecasts) == ("ok", len(records))
            assert list(payload) == ["forecast", "index"]
            assert [
                (row["store_id"], row["item_id"], row["date"]) for row in rows
            ] == keys
            assert all(math.isfinite(row["forecast"]) for row in rows)
            assert all(entry["date"] % 86_400_000 == 0 for entry in payload["index"])
        else:
            assert response.status == ("unscorable" if records else "invalid")
            assert response.n_forecasts == 0
            assert list(payload) == ["error"] and payload["error"]


def test_known_actuals_are_stored_separately_and_do_not_affect_forecasts(
    spark, tmp_path, output
):
    record = {
        "store_id": "TX_1",
        "item_id": "constant",
        "date": str(day(awkward.N_PANEL_DAYS + 1)),
    }
    body = json.dumps({"data": [record, record | {"y_query": 500}]})
    data_dir = write_tables(
        tmp_path,
        demand_panel=awkward.tables()["demand_panel"],
        score_requests=[{"request_id": 1, "body": body}],
    )
    (response,) = serving.score_request_batch(
        spark, data_dir, output_dir=output
    ).collect()
    assert json.loads(response.reply)["forecast"] == pytest.approx([7, 7])
    actuals_df = StoredTable(spark, f"{output}/known_actuals").read()
    assert actuals_df.select("record_no", "y_query").collect() == [(2, 500)]


def test_future_forecasts_match_request_scoring(spark, awkward_data):
    future = to_pandas(serving.forecast_coming_days(spark, awkward_data))
    assert len(future) == 28 * len(
        {row["id"] for row in read_rows(awkward_data, "demand_panel")}
    )
    forecasts = future.set_index(["store_id", "item_id", "date"]).predicted
    responses = (
        serving.score_request_batch(spark, awkward_data)
        .where("status = 'ok'")
        .collect()
    )
    assert responses
    for row in (
        row for response in responses for row in by_hand.parse_reply(response.reply)
    ):
        expected = forecasts[row["store_id"], row["item_id"], row["date"]]
        assert row["forecast"] == pytest.approx(expected)
