"""Tests that the task count scales with panel size, keeping the data per task constant."""

import pytest
from pyspark.sql import functions as F

from shelfcast.catalog import JOBS
from shelfcast.plans.inputs import read_series
from shelfcast.sources import sizing
from shelfcast.sources.tables import table_bytes
from tests.building import make_panel_rows, make_series_ids, write_tables
from tests.comparing import assert_same_rows

INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


@pytest.fixture(scope="module")
def panel(tmp_path_factory) -> str:
    demands = {
        f"item{n}": [(n + day * day) % 11 for day in range(130)] for n in range(60)
    }
    rows = [
        row
        for item, values in demands.items()
        for row in make_panel_rows(make_series_ids(item), values)
    ]
    tables = {
        "demand_panel": rows + rows[:200],
        "demand_feed": [],
        "score_requests": [],
    }
    return write_tables(tmp_path_factory.mktemp("panel"), **tables)


@pytest.fixture
def session(spark, panel, monkeypatch):
    """Return a session with one shuffle partition and set TASK_BYTES to a fifth of the panel."""
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.shuffle.partitions", "1")
    new_session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1")
    monkeypatch.setattr(
        sizing, "TASK_BYTES", table_bytes(spark, panel, "demand_panel") // 5 + 1
    )
    return new_session


def test_large_panel_is_split_into_more_partitions(session, panel):
    sizes = (
        read_series(session, panel).groupBy(F.spark_partition_id()).count().collect()
    )
    assert sum(size for _, size in sizes) == 60 * 130
    assert max(size for _, size in sizes) <= 20 * 130


def test_sizing_increases_partition_count_but_not_partition_size(spark):
    new_session = spark.newSession()
    new_session.conf.set(MAX_PARTITION_BYTES_KEY, "1m")
    for n_tasks, expected in ((1, None), (100, "200"), (600, "1200"), (100, "1200")):
        sizing.size_tasks(new_session, n_tasks * sizing.TASK_BYTES)
        assert new_session.conf.get(INITIAL_PARTITIONS_KEY, None) == expected
    assert new_session.conf.get(MAX_PARTITION_BYTES_KEY) == str(2**20)


def test_sizing_can_be_disabled(session, panel):
    session.conf.set("spark.shelfcast.sizeTasks", "false")
    read_series(session, panel)
    assert session.conf.get(INITIAL_PARTITIONS_KEY, None) is None


@pytest.mark.parametrize(
    "name",
    [
        "condition_series",
        "identify_panel_series",
        "condition_score_requests",
        "impute_series_values",
        "upsert_demand_feed",
        "demand_lag_features",
        "drop_short_series",
        "price_features",
        "panel_series_summary",
        "series_time_index",
        "multi_round_splits",
        "additive_seasonal_forecast",
        "revenue_features",
    ],
)
def test_jobs_scale_partitions_without_changing_results(spark, session, panel, name):
    assert_same_rows(JOBS[name](session, panel), JOBS[name](spark, panel))
    assert session.conf.get(INITIAL_PARTITIONS_KEY) == "10"
