"""Demand panel readers shared across jobs."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators.features import feature_table
from shelfcast.operators.series import deduplicate_panel
from shelfcast.operators.splits import get_training_cutoff
from shelfcast.sources.stored import store
from shelfcast.sources.tables import read_table


def _scan_panel(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    panel = read_table(spark, data_dir, "demand_panel")
    return panel.select(*dict.fromkeys(("id", "date", *columns))) if columns else panel


def read_panel(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read one row per `id` and `date`, with `columns` (default: all). Allows filter pushdown."""
    return _scan_panel(spark, data_dir, *columns).filter(F.isnotnull("date")).distinct()


def read_series(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read the `read_panel` rows, partitioned so per-series operations need no further shuffle."""
    return deduplicate_panel(_scan_panel(spark, data_dir, *columns))


def panel_cutoff(spark: SparkSession, data_dir: str, holdout_days: int = 0) -> dt.date:
    """Return the last date before the panel's final `holdout_days`. Reads only the date column."""
    return get_training_cutoff(_scan_panel(spark, data_dir), holdout_days)


def materialize_features(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Write the panel's feature table under `output_dir` for reuse and return it."""
    return store(
        feature_table(read_series(spark, data_dir)), f"{output_dir}/feature_table"
    )
