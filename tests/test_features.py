"""Tests for feature engineering and time series preprocessing."""

import statistics

import numpy as np
import pytest

from shelfcast.operators import features
from shelfcast.operators.series import deduplicate_panel
from shelfcast.plans import features as jobs
from shelfcast.plans.conditioning import category_codes, drop_short_series
from shelfcast.plans.datasets import split_with_gap
from shelfcast.plans.inputs import read_series
from shelfcast.sources.literals import create_small_df
from shelfcast.sources.schemas import DEMAND_PANEL
from shelfcast.sources.stored import StoredTable
from tests.awkward import INT_MAX
from tests.building import make_panel_rows, make_series_ids, write_tables
from tests.comparing import assert_rows, assert_same_rows, to_pandas


def _make_series(spark, demands, prices=()):
    return create_small_df(
        spark, make_panel_rows(make_series_ids("x"), demands, prices), DEMAND_PANEL
    )


@pytest.mark.parametrize("horizon", [1, 7, 28, 400])
def test_features_match_pandas_shifted_rolling_windows(spark, horizon):
    rng = np.random.default_rng(horizon)
    demands = rng.poisson(4, 900).tolist()
    prices = rng.uniform(1, 9, 900).round(2).tolist()
    demands[30], prices[50] = None, None
    feature_block = features.history_features(horizon)
    result = to_pandas(
        feature_block.add_to(_make_series(spark, demands, prices)).orderBy("date")
    )
    demand = result.demand.shift(horizon)
    price = result.sell_price
    revenue = (result.demand * price).shift(horizon)
    expected = {
        **{f"lag_t{horizon + offset}": demand.shift(offset) for offset in range(3)},
        **{
            f"rolling_mean_t{n}": demand.rolling(n).mean()
            for n in features.DEMAND_WINDOWS
        },
        **{
            f"rolling_std_t{n}": demand.rolling(n).std()
            for n in features.DEMAND_WINDOWS
        },
        **{
            f"price_change_t{n}": 1 - price / price.rolling(n).max().shift()
            for n in (1, 365)
        },
        **{
            f"rolling_price_std_t{n}": price.rolling(n).std()
            for n in features.PRICE_WINDOWS
        },
        **{
            f"rolling_revenue_{name}_t28": revenue.rolling(28).agg(name)
            for name in ("mean", "std")
        },
        "lag_revenue_t1": revenue,
    }
    assert set(expected) == set(feature_block.features)
    for name, values in expected.items():
        np.testing.assert_allclose(result[name], values, atol=1e-9, err_msg=name)


def test_rolling_std_is_exact_for_extreme_demand(spark):
    demands = (
        [INT_MAX, -INT_MAX - 1] * 100
        + [INT_MAX] * 200
        + [INT_MAX - 1]
        + [-INT_MAX] * 220
    )
    rows = (
        features.rolling_demand()
        .add_to(_make_series(spark, demands))
        .orderBy("date")
        .collect()
    )
    for position, row in list(enumerate(rows))[207:]:
        expected = statistics.stdev(demands[position - 207 : position - 27])
        assert row.rolling_std_t180 == pytest.approx(expected, rel=1e-14, abs=0)


def test_std_and_change_features_are_exactly_zero_for_constant_series(spark):
    features_pdf = to_pandas(
        features.feature_table(_make_series(spark, [3] * 400, [0.1] * 400))
    )
    assert len(features_pdf) == 35
    assert (features_pdf.filter(regex="std|change") == 0).all(axis=None)


def test_features_do_not_leak_demand_within_horizon(spark):
    def build_features(last_demands):
        return features.feature_table(
            _make_series(spark, [*range(400), *last_demands])
        ).drop("demand")

    assert_same_rows(build_features([0] * 28), build_features([999] * 28), tolerance=0)


@pytest.mark.parametrize("horizon", [28, 200])
def test_feature_table_keeps_exactly_the_rows_without_nulls(
    spark, awkward_data, horizon
):
    pdf = to_pandas(
        features.all_features(horizon).add_to(read_series(spark, awkward_data))
    )
    expected = (
        pdf.drop(columns=pdf.filter(like="event").columns).dropna().groupby("id").size()
    )
    counts_df = (
        jobs.build_feature_table(spark, awkward_data, horizon=horizon)
        .groupBy("id")
        .count()
    )
    row_loss_df = jobs.feature_row_loss(spark, awkward_data, horizon=horizon).where(
        "n_kept > 0"
    )
    assert dict(counts_df.collect()) == expected.to_dict()
    assert dict(row_loss_df.select("id", "n_kept").collect()) == expected.to_dict()


def test_deduplicates_heavily_repeated_row(spark):
    rows = make_panel_rows(make_series_ids("x"), [1, 2, 3])
    duplicated_df = create_small_df(spark, rows + rows[1:2] * 20_000, DEMAND_PANEL)
    assert_rows(deduplicate_panel(duplicated_df), rows)


def test_short_series_are_reported_with_history_counts(spark, awkward_data, output):
    retained_df = drop_short_series(spark, awkward_data, output_dir=output)
    dropped = dict(StoredTable(spark, f"{output}/short_series").read().collect())
    assert (dropped["too short_TX_1"], dropped["uncounted_TX_1"]) == (84, 0)
    assert retained_df.where("id = 'long enough_TX_1'").first().n_history == 85


def test_category_encoding_round_trips(spark, awkward_data, output):
    codes = to_pandas(category_codes(spark, awkward_data, output_dir=output))
    decoded = StoredTable(spark, f"{output}/coded_panel").read().toArrow().to_pylist()
    for column, values in codes.groupby("column_name"):
        code_to_value = dict(zip(values.code, values.value_text))
        decoded = [row | {column: code_to_value[row[column]]} for row in decoded]
    assert_rows(read_series(spark, awkward_data).fillna("no_event"), decoded)


def test_split_respects_horizon_and_gap(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, demand_panel=make_panel_rows(make_series_ids("x"), [1] * 60)
    )
    labels = to_pandas(split_with_gap(spark, data_dir, horizon=10, gap=3))
    assert labels.set_name.value_counts().to_dict() == {"train": 47, "test": 13}
    assert labels.strict_set_name.value_counts().to_dict() == {
        "train": 47,
        "gap": 3,
        "test": 10,
    }
    assert labels.inner_set_name.value_counts().to_dict() == {
        "fit": 37,
        "validation": 10,
    }
    with pytest.raises(ValueError, match="gap"):
        split_with_gap(spark, data_dir, gap=-1)
