import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from shelfcast.session import build_session
from tests import awkward
from tests.building import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=1g",
        "spark.sql.shuffle.partitions": "8",
        # Use a large UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Honolulu",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_partitions(configure) -> None:
    """Disable AQE coalescing so small shuffles use all partitions, as they would at scale."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture(scope="session")
def small_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.tables())


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(awkward.tables(), ())
    )


@pytest.fixture(params=["small_data", "awkward_data", "empty_data"])
def any_data(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")
