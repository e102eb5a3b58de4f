"""Jobs that evaluate candidate forecasts against actual demand and build ensembles."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.defaults import HORIZON
from shelfcast.functions import metrics
from shelfcast.functions.dates import date_literal
from shelfcast.operators import ensembles, evaluation
from shelfcast.operators.ordering import last_row_per_group
from shelfcast.operators.replies import decode_replies
from shelfcast.operators.splits import get_latest_date, is_on_or_before
from shelfcast.sources.literals import create_small_df
from shelfcast.sources.schemas import DOUBLE, INT, LONG, TEXT, schema_of
from shelfcast.sources.stored import store
from shelfcast.sources.tables import read_table
from shelfcast.sources.workspace import resolve_output_dir, materialize

# Accuracy for percentile_approx: the relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000

_SELECTION_STEPS_SCHEMA = schema_of(
    step_no=INT, model_name=TEXT, n_points=LONG, rmse=DOUBLE, weight=DOUBLE
)


def _read_forecasts_with_actuals(
    spark: SparkSession, data_dir: str, *panel_columns: str
) -> DataFrame:
    forecasts = read_table(spark, data_dir, "candidate_forecasts")
    panel = read_table(spark, data_dir, "demand_panel")
    return evaluation.pair_with_actuals(forecasts, panel, keep=panel_columns)


def _read_latest_forecasts_and_history(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the latest origin's forecasts and the forecast-actual pairs as of that origin."""
    forecasts = read_table(spark, data_dir, "candidate_forecasts")
    origin = get_latest_date(forecasts.select(F.col("origin_date").alias("date")))
    latest_forecasts = forecasts.filter(
        F.col("origin_date") == date_literal(origin)
    ).distinct()
    panel = read_table(spark, data_dir, "demand_panel")
    return latest_forecasts, evaluation.pair_with_actuals(
        forecasts.filter(is_on_or_before(origin)), panel
    )


def regression_score_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full set of regression metrics for each candidate model."""
    return evaluation.regression_scores(
        _read_forecasts_with_actuals(spark, data_dir), ["model_name"]
    )


def scores_by_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics per model and series."""
    n_pairs, *error_metrics = metrics.error_summary()
    by_series = _read_forecasts_with_actuals(spark, data_dir).groupBy(
        "model_name", "id"
    )
    return by_series.agg(n_pairs, F.sum("demand").alias("demand_sum"), *error_metrics)


def scores_by_horizon_step(
    spark: SparkSession, data_dir: str, *, horizon: int = HORIZON
) -> DataFrame:
    """Compute error metrics per model and horizon step."""
    return evaluation.step_scores(
        _read_forecasts_with_actuals(spark, data_dir), horizon
    )


def scores_by_hierarchy_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate daily totals at the item, department, category, store, state and overall levels."""
    return evaluation.hierarchy_scores(
        _read_forecasts_with_actuals(spark, data_dir, *evaluation.HIERARCHY.values())
    )


def predicted_versus_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the distribution of predictions per model and actual demand value."""
    return evaluation.prediction_spread(_read_forecasts_with_actuals(spark, data_dir))


def approx_error_quantiles(
    spark: SparkSession, data_dir: str, *, horizon: int = HORIZON
) -> DataFrame:
    """Estimate the median absolute error and the p5 and p95 errors per model and horizon step."""
    tail_quantiles = F.percentile_approx(
        metrics.error(), [0.05, 0.95], _QUANTILE_ACCURACY
    )
    return (
        evaluation.with_horizon_step(
            _read_forecasts_with_actuals(spark, data_dir), horizon
        )
        .groupBy("model_name", "horizon_step")
        .agg(
            F.count("*").alias("n_pairs"),
            tail_quantiles[0].alias("error_p05"),
            tail_quantiles[1].alias("error_p95"),
            F.percentile_approx(F.abs(metrics.error()), 0.5, _QUANTILE_ACCURACY).alias(
                "median_ae"
            ),
        )
    )


def served_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scoring service's error metrics from its latest reply per series and date."""
    series_keys = ("store_id", "item_id")
    decoded = decode_replies(read_table(spark, data_dir, "score_replies").distinct())
    valid_replies = decoded.dropna(subset=[*series_keys, "date", "forecast"]).drop(
        "status", "message"
    )
    keys = ("service_name", *series_keys, "date")
    latest = last_row_per_group(
        valid_replies, keys, ["replied_at", "reply_id", "record_no"]
    )
    forecasts = materialize(latest.select(*keys, F.col("forecast").alias("predicted")))
    panel = read_table(spark, data_dir, "demand_panel")
    pairs = evaluation.pair_with_actuals(forecasts, panel, on=series_keys)
    return (
        forecasts.groupBy("service_name")
        .agg(F.count("*").alias("n_forecasts"))
        .join(
            pairs.groupBy("service_name").agg(*metrics.error_summary()),
            "service_name",
            "left",
        )
        .fillna({"n_pairs": 0})
    )


def best_model_per_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' latest forecasts from its historically most accurate model."""
    return ensembles.select_best_forecasts_per_series(
        *_read_latest_forecasts_and_history(spark, data_dir)
    )


def voting_ensemble(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Blend the latest forecasts, weighted by inverse historical error, and save the weights."""
    latest_forecasts, historical_pairs = _read_latest_forecasts_and_history(
        spark, data_dir
    )
    weights_path = f"{resolve_output_dir(spark, output_dir)}/voting_weights"
    weights = store(ensembles.inverse_error_weights(historical_pairs), weights_path)
    return ensembles.blend_forecasts(latest_forecasts, weights, ["id", "date"])


def select_ensemble_weights(
    spark: SparkSession,
    data_dir: str,
    *,
    n_steps: int = ensembles.N_SELECTION_STEPS,
    output_dir: str | None = None,
) -> DataFrame:
    """Run greedy ensemble selection, save the best weights and return the selection steps."""
    model_names = (
        read_table(spark, data_dir, "candidate_forecasts")
        .select("model_name")
        .distinct()
    )
    # Collecting MAX_MODELS + 1 names is enough to trigger compute_error_products' limit check.
    models = sorted(
        name for (name,) in model_names.limit(ensembles.MAX_MODELS + 1).collect()
    )
    error_products = ensembles.compute_error_products(
        _read_forecasts_with_actuals(spark, data_dir), models
    )
    steps = ensembles.select_members(error_products, n_steps)
    best_weights = ensembles.get_best_weights(steps)
    weight_rows = (
        {"model_name": name, "weight": best_weights.get(name, 0.0)} for name in models
    )
    store(
        create_small_df(spark, weight_rows, schema_of(model_name=TEXT, weight=DOUBLE)),
        f"{resolve_output_dir(spark, output_dir)}/ensemble_weights",
    )
    return create_small_df(spark, map(asdict, steps), _SELECTION_STEPS_SCHEMA)
