"""Jobs that fit a separate forecasting model for each series."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.defaults import HORIZON, MIN_HISTORY, N_FOLDS
from shelfcast.functions import metrics
from shelfcast.functions.dates import days_since
from shelfcast.functions.numeric import snap_to_zero
from shelfcast.models import additive, arima, baselines
from shelfcast.models.baselines import coming_days
from shelfcast.operators import splits
from shelfcast.plans.inputs import panel_cutoff, read_panel, read_series
from shelfcast.sources.stored import store
from shelfcast.sources.tables import read_table
from shelfcast.sources.workspace import resolve_output_dir


def _get_history(panel: DataFrame, origin: dt.date) -> DataFrame:
    return panel.filter(splits.is_on_or_before(origin)).withColumn(
        "step", days_since(origin)
    )


def seasonal_naive_forecast(
    spark: SparkSession, data_dir: str, *, horizon: int = HORIZON
) -> DataFrame:
    """Forecast each series using its latest demand on the same weekday."""
    models = baselines.fit_naive(read_table(spark, data_dir, "demand_panel"))
    source_record = baselines.same_weekday()
    return coming_days(models, panel_cutoff(spark, data_dir), horizon).select(
        "id",
        "date",
        F.col("step").alias("horizon_step"),
        source_record["demand"].cast("double").alias("predicted"),
        source_record["date"].alias("source_date"),
    )


def moving_average_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    horizon: int = HORIZON,
    n_rows: int = baselines.MOVING_AVERAGE_ROWS,
) -> DataFrame:
    """Forecast each series using the mean of its last `n_rows` non-null demand values."""
    models = baselines.fit_moving_average(
        read_series(spark, data_dir, "demand"), n_rows=n_rows
    )
    forecast_rows = coming_days(models, panel_cutoff(spark, data_dir), horizon)
    return forecast_rows.select(
        "id", "date", "n_used", F.col("level").alias("predicted")
    )


def linear_trend_forecast(
    spark: SparkSession, data_dir: str, *, horizon: int = HORIZON
) -> DataFrame:
    """Fit a linear trend to each series and extrapolate it over the forecast horizon."""
    origin = panel_cutoff(spark, data_dir)
    models = baselines.fit_linear_trend(
        _get_history(read_panel(spark, data_dir, "demand"), origin)
    )
    return coming_days(models, origin, horizon).select(
        "id",
        "date",
        "n_history",
        "slope",
        "intercept",
        baselines.linear_trend().alias("predicted"),
    )


def exponential_smoothing_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit exponential smoothing with each series' best alpha; the final level is the forecast."""
    models = baselines.fit_exponential_smoothing(read_series(spark, data_dir, "demand"))
    predicted = snap_to_zero(F.col("level")).alias("predicted")
    return models.select("id", "n_history", "alpha", "sse", predicted)


def arima_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    horizon: int = HORIZON,
    output_dir: str | None = None,
) -> DataFrame:
    """Fit and save an ARIMA model for each series, then forecast the holdout period."""
    origin = panel_cutoff(spark, data_dir, horizon)
    models = arima.fit_arima(
        _get_history(read_series(spark, data_dir, "demand"), origin), horizon
    )
    models = store(models, f"{resolve_output_dir(spark, output_dir)}/arima_parameters")
    actuals = read_panel(spark, data_dir, "demand").filter(splits.is_after(origin))
    return (
        coming_days(models, origin, horizon)
        .select(
            "id", "date", "n_history", "model_order", arima.arima().alias("predicted")
        )
        .join(actuals, ["id", "date"], "left")
        .select("id", "date", "n_history", "demand", "model_order", "predicted")
    )


def additive_seasonal_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    horizon: int = HORIZON,
    output_dir: str | None = None,
) -> DataFrame:
    """Fit and save per-series trend, seasonality and event effects; forecast the holdout period."""
    origin = panel_cutoff(spark, data_dir, horizon)
    columns = ("demand", *additive.EVENT_NAMES)
    models = additive.fit_additive(
        _get_history(read_series(spark, data_dir, *columns), origin)
    )
    models = store(
        models.filter(F.col("n_history") >= MIN_HISTORY),
        f"{resolve_output_dir(spark, output_dir)}/additive_parameters",
    )
    components = additive.components()
    return (
        read_panel(spark, data_dir, *columns)
        .filter(splits.is_after(origin))
        .withColumn("step", days_since(origin))
        .join(models, "id")
        .withColumns(components)
        .select(
            "id",
            "date",
            "demand",
            *components,
            sum(map(F.col, components)).alias("predicted"),
        )
    )


def baseline_cross_validation(
    spark: SparkSession,
    data_dir: str,
    *,
    n_folds: int = N_FOLDS,
    horizon: int = HORIZON,
) -> DataFrame:
    """Rank four baselines by cross-validated NRMSE as a benchmark for trained models."""
    panel = read_panel(spark, data_dir, "demand")
    cutoffs = splits.rolling_cutoffs(
        panel_cutoff(spark, data_dir, horizon), n_folds, horizon
    )
    keys = ["id", "fold"]
    # Replicate rows across folds after repartitioning to avoid shuffling the copies.
    history = splits.get_training_rows(read_series(spark, data_dir, "demand"), cutoffs)
    methods = {
        "naive": F.col("latest"),
        "seasonal_naive": baselines.same_weekday()["demand"],
        "moving_average": F.col("level"),
        "average": F.col("mean"),
    }
    scores = (
        splits.get_validation_rows(panel, cutoffs, horizon)
        .join(baselines.fit_naive(history, keys), keys, "left")
        .join(baselines.fit_moving_average(history, keys), keys, "left")
        .select(
            "fold",
            "demand",
            *(F.zeroifnull(v).alias(name) for name, v in methods.items()),
        )
        .unpivot(["fold", "demand"], list(methods), "method", "predicted")
        .groupBy("method", "fold")
        .agg(
            F.count("*").alias("n_rows"),
            metrics.rmse().alias("rmse"),
            metrics.nrmse().alias("nrmse"),
        )
    )
    # An unpartitioned window is safe here: only one row per method and fold remains.
    rank_window = Window.orderBy(F.round("mean_nrmse", 9).asc_nulls_last(), "method")
    scores = scores.withColumn(
        "mean_nrmse", F.avg("nrmse").over(Window.partitionBy("method"))
    )
    return scores.withColumn("method_rank", F.dense_rank().over(rank_window))
