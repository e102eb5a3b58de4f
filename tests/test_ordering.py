"""Tests for running aggregates, category codes and quantiles when a group spans many partitions."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shelfcast.catalog import JOBS
from shelfcast.definitions import get_sql_definitions
from shelfcast.operators.ordering import (
    OrderedGroups,
    cumulative_counts,
    exact_quantile,
)
from shelfcast.sources.literals import create_small_df
from shelfcast.sources.schemas import INT, TEXT, schema_of
from tests.comparing import assert_rows, assert_same_rows, run_sql

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture(scope="module")
def skewed() -> list[dict]:
    rng = random.Random(1)
    keys = rng.choices(["hot", "cold", "", None], weights=[20, 1, 1, 6], k=3000)
    return [
        {"key": key, "at": i, "value": rng.randint(-i, 50)}
        for i, key in enumerate(keys)
    ]


@pytest.fixture
def rows(spark, skewed):
    return create_small_df(spark, skewed, schema_of(key=TEXT, at=INT, value=INT))


def test_running_aggregates_span_partitions(rows, skewed):
    ordered = OrderedGroups.of(rows, ["key"], ["at"])
    assert ordered.sliced.where("key = 'hot'").select("_slice").distinct().count() > 4
    value = F.col("value")
    result = (
        ordered.row_number("no")
        .running_sum("sum", value, "all")
        .running_min("low", value)
    )
    values = pd.DataFrame(skewed).groupby("key", dropna=False)["value"]
    expected = pd.DataFrame(skewed).assign(
        no=values.cumcount() + 1,
        sum=values.cumsum(),
        all=values.transform("sum"),
        low=values.cummin(),
    )
    assert_rows(result.rows, expected.to_dict("records"))


@pytest.mark.parametrize("share", [0.0, 0.25, 0.5, 0.99, 1.0])
def test_quantiles_are_exact(rows, skewed, share):
    counts = cumulative_counts(
        rows.groupBy("key", "value").agg(F.count("*").alias("n")), ["key"]
    )
    for key, quantile in counts.groupBy("key").agg(exact_quantile(share)).collect():
        values = [row["value"] for row in skewed if row["key"] == key]
        assert quantile == pytest.approx(np.quantile(values, share))


@pytest.mark.parametrize(
    "name",
    [
        *(
            "category_codes",
            "panel_value_counts",
            "describe_day_columns",
            "regression_score_set",
        ),
        *("predicted_versus_actual", "search_progress", "early_stopping_replay"),
        "register_best_models",
    ],
)
def test_ordered_jobs_do_not_depend_on_partitioning(spark, awkward_data, name):
    expected = run_sql(awkward_data, get_sql_definitions()[name])
    assert_same_rows(JOBS[name](spark, awkward_data), expected)
