"""Jobs that build model features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.defaults import HORIZON
from shelfcast.operators import features
from shelfcast.operators.panel import count_day_columns, build_daily_panel
from shelfcast.plans.inputs import read_panel, read_series
from shelfcast.sources.stored import store
from shelfcast.sources.tables import read_raw_sources
from shelfcast.sources.workspace import resolve_output_dir


def build_feature_table(
    spark: SparkSession,
    data_dir: str,
    *,
    horizon: int = HORIZON,
    output_dir: str | None = None,
) -> DataFrame:
    """Add all features to the panel, drop incomplete rows and write the feature table."""
    feature_df = features.feature_table(read_series(spark, data_dir), horizon)
    return store(feature_df, f"{resolve_output_dir(spark, output_dir)}/feature_table")


def demand_lag_features(
    spark: SparkSession, data_dir: str, *, horizon: int = HORIZON
) -> DataFrame:
    """Compute demand lags of `horizon`, `horizon + 1` and `horizon + 2` rows per series."""
    return features.demand_lags(horizon).add_to(read_series(spark, data_dir, "demand"))


def demand_rolling_stats(
    spark: SparkSession, data_dir: str, *, horizon: int = HORIZON
) -> DataFrame:
    """Compute rolling demand mean and standard deviation over four windows, lagged by `horizon`."""
    panel = read_series(spark, data_dir, "demand")
    return features.rolling_demand(horizon).add_to(panel).drop("demand")


def price_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price volatility and the change from the previous price and the one-year high."""
    return features.price_movements().add_to(read_series(spark, data_dir, "sell_price"))


def date_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive calendar features for each series and date."""
    return features.date_parts().add_to(read_panel(spark, data_dir, "date"))


def revenue_features(
    spark: SparkSession, data_dir: str, *, horizon: int = HORIZON
) -> DataFrame:
    """Compute revenue lagged by `horizon`, with its rolling mean and standard deviation."""
    panel = read_series(spark, data_dir, "demand", "sell_price")
    return features.lagged_revenue(horizon).add_to(panel).drop("demand", "sell_price")


def feature_row_loss(
    spark: SparkSession, data_dir: str, *, horizon: int = HORIZON
) -> DataFrame:
    """Count the incomplete rows dropped from the feature table, by series and reason."""
    return features.summarize_dropped_rows(
        read_series(spark, data_dir, "demand", "sell_price"), horizon
    )


def next_horizon_features(
    spark: SparkSession, data_dir: str, *, horizon: int = HORIZON
) -> DataFrame:
    """Build features for the horizon after the last sales day, from history and planned prices.

    Only the day columns within the lookback window are read.
    """
    sources = read_raw_sources(spark, data_dir)
    forecast_start = count_day_columns(sources.sales_wide) + 1
    days = range(
        max(forecast_start - features.lookback(horizon), 1), forecast_start + horizon
    )
    feature_block = features.history_features(horizon)
    return (
        feature_block.add_to(build_daily_panel(*sources, days), order_by="day_no")
        .filter(F.col("day_no") >= forecast_start)
        .select("id", "day", "date", "sell_price", *feature_block.features)
    )
