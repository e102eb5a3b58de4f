"""Jobs that select, evaluate and serve the deployed forecasting model."""

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.defaults import HORIZON, N_FOLDS
from shelfcast.functions.dates import days_since
from shelfcast.models.baselines import coming_days
from shelfcast.models.candidates import CANDIDATES, input_columns
from shelfcast.models.forecaster import ServedModel
from shelfcast.models.selection import (
    LeaderboardEntry,
    ModelSearch,
    get_best_entry,
    build_leaderboard,
)
from shelfcast.models.tracking import (
    Metric,
    ModelRegistry,
    RunResult,
    Run,
    RunLog,
    fingerprint,
    stable_id,
    utc_now,
)
from shelfcast.operators import runs, scoring, splits
from shelfcast.operators.conditioning import series_checks
from shelfcast.operators.evaluation import regression_scores
from shelfcast.operators.panel import fill_null_events
from shelfcast.operators.replies import decode_replies
from shelfcast.operators.requests import validate_requests, encode_requests
from shelfcast.operators.series import deduplicate_panel
from shelfcast.plans.deployment import SERVED_MODEL, Deployment
from shelfcast.plans.inputs import panel_cutoff, read_panel
from shelfcast.plans.reporting import log_summary, quarantine_rows
from shelfcast.sources.stored import store
from shelfcast.sources.tables import read_requests, read_table
from shelfcast.sources.workspace import resolve_output_dir, materialize


def select_forecast_model(
    spark: SparkSession,
    data_dir: str,
    *,
    n_folds: int = N_FOLDS,
    horizon: int = HORIZON,
    time_limit_minutes: float = 30.0,
    patience: int = 4,
    model_name: str = SERVED_MODEL,
    output_dir: str | None = None,
) -> DataFrame:
    """Cross-validate per-series models, regressors and their ensemble; refit and register the best.

    Series that fail validation are reported but don't stop the search: duplicates are dropped, and
    the regressors, which train on gap-filled and imputed series, exclude short series. Per-series
    models skip missing days instead, since an imputed 0 would bias their level downward. Every
    candidate is logged as a run, the full leaderboard is stored, and the best candidate in each
    model family is returned. The panel's last `horizon` days are held out.
    """
    output_path = resolve_output_dir(spark, output_dir)
    started_at = utc_now()
    origin = panel_cutoff(spark, data_dir, horizon)
    raw_panel = read_table(spark, data_dir, "demand_panel").filter(
        splits.is_on_or_before(origin)
    )
    invalid_df = series_checks(raw_panel, origin).filter(F.col("verdict") != "ok")
    quarantine_rows(
        invalid_df,
        f"{output_path}/faulty_series",
        "series repeat days or are too short",
    )
    panel = fill_null_events(
        deduplicate_panel(raw_panel.select(*input_columns(list(CANDIDATES))))
    )
    panel = store(panel, f"{output_path}/training_panel")

    search_id = stable_id(
        runs.AUTOMATIC, model_name, origin, n_folds, horizon, fingerprint(panel)
    )
    cutoffs = splits.rolling_cutoffs(origin, n_folds, horizon)
    search = ModelSearch(
        panel, cutoffs, horizon, f"{output_path}/fold_forecasts/{search_id}"
    )
    entries = search.run(
        list(CANDIDATES), dt.timedelta(minutes=time_limit_minutes), patience
    )
    leaderboard = store(build_leaderboard(spark, entries), f"{output_path}/leaderboard")

    def build_run(entry: LeaderboardEntry) -> Run:
        run_id = stable_id(search_id, entry.candidate, entry.weights)
        return Run(
            run_id,
            search_id,
            model_name,
            runs.AUTOMATIC,
            entry.candidate,
            (),
            started_at,
        )

    def build_result(entry: LeaderboardEntry, path: str | None) -> RunResult:
        fold_metrics = (
            Metric("fold_nrmse", score.nrmse, score.fold) for score in entry.folds
        )
        return RunResult(
            build_run(entry),
            [build_run(entry).score(entry.mean_nrmse), *fold_metrics],
            path,
        )

    best_entry = get_best_entry(entries)
    registry = ModelRegistry(spark, output_path)
    if not registry.has_run(model_name, build_run(best_entry).run_id):
        path = registry.save(
            ServedModel.train(raw_panel, origin, best_entry.weights, horizon)
        )
        results = [
            build_result(entry, path if entry is best_entry else None)
            for entry in entries
        ]
        RunLog(spark, output_path).finish_all(results)
        description = f"{best_entry.candidate}, best of {len(entries)} candidates"
        registry.register(model_name, path, description, build_run(best_entry).run_id)
    return leaderboard.filter("leads_family").drop("leads_family")


def forecast_and_evaluate(
    spark: SparkSession,
    data_dir: str,
    *,
    deployment: Deployment = Deployment(),
    output_dir: str | None = None,
) -> DataFrame:
    """Forecast the holdout period with a saved model; store predictions, actuals and metrics."""
    output_path = resolve_output_dir(spark, output_dir)
    model = deployment.load(
        ModelRegistry(spark, output_path), data_dir, HORIZON
    ).forecaster
    holdout_df = read_panel(spark, data_dir).filter(
        splits.is_after(model.origin, model.horizon)
    )
    # Rename the label so that no model reads it, while keeping it on its row for evaluation.
    predictions = model.predict(
        holdout_df.withColumnRenamed("demand", "withheld")
    ).select(
        *("id", "date", "item_id", "store_id"),
        days_since(model.origin).alias("horizon_step"),
        F.col("withheld").alias("demand"),
        "predicted",
    )
    predictions = store(predictions, f"{output_path}/test_predictions")
    eval_df = predictions.withColumn("model_name", F.lit(deployment.model_name))
    log_summary(
        "test scores",
        store(regression_scores(eval_df, ["model_name"]), f"{output_path}/test_scores"),
    )
    return predictions


def forecast_coming_days(
    spark: SparkSession,
    data_dir: str,
    *,
    deployment: Deployment = Deployment(),
    output_dir: str | None = None,
) -> DataFrame:
    """Forecast every series over the horizon with the deployed model, as request scoring would.

    Events and SNAP benefit days come from the calendar. Prices are assumed to stay at their usual
    level.
    """
    output_path = resolve_output_dir(spark, output_dir)
    model = deployment.load(ModelRegistry(spark, output_path), data_dir)
    origin = model.forecaster.origin
    horizon = model.forecaster.horizon
    calendar = read_table(spark, data_dir, "retail_calendar").filter(
        splits.is_after(origin, horizon)
    )
    future_df = (
        coming_days(model.series_ids, origin, horizon)
        .withColumnRenamed("step", "horizon_step")
        .join(F.broadcast(calendar), "date", "left")
        .withColumn("sell_price", F.lit(None).cast("double"))
    )
    forecasts = model.forecaster.predict(future_df)
    columns = ("id", "date", "item_id", "store_id", "horizon_step", "predicted")
    return store(forecasts.select(*columns), f"{output_path}/coming_days")


def score_request_batch(
    spark: SparkSession,
    data_dir: str,
    *,
    deployment: Deployment = Deployment(),
    output_dir: str | None = None,
) -> DataFrame:
    """Score every request and store its reply: forecasts with their index, or an error."""
    output_path = resolve_output_dir(spark, output_dir)
    model = deployment.load(ModelRegistry(spark, output_path), data_dir)
    validated_df = materialize(
        validate_requests(read_requests(spark, data_dir)).drop("body")
    )
    store(scoring.known_actuals(validated_df), f"{output_path}/known_actuals")
    scored_df = scoring.score_requests(validated_df, model.forecast)
    return store(scored_df.drop("answers"), f"{output_path}/replies")


def scoring_round_trip(
    spark: SparkSession,
    data_dir: str,
    *,
    deployment: Deployment = Deployment(),
    output_dir: str | None = None,
) -> DataFrame:
    """Score the holdout rows as JSON requests and compare the replies with direct forecasts."""
    output_path = resolve_output_dir(spark, output_dir)
    model = deployment.load(ModelRegistry(spark, output_path), data_dir, HORIZON)
    forecast_fn = partial(model.forecast, accept_new_series=True)
    holdout_df = read_panel(spark, data_dir).filter(
        splits.is_after(model.forecaster.origin)
    )
    holdout_df = materialize(fill_null_events(holdout_df).drop("day", "demand"))

    requests = encode_requests(holdout_df).select(
        F.col("id").alias("request_id"), "body"
    )
    scored_df = scoring.score_requests(
        materialize(validate_requests(requests).drop("body")), forecast_fn
    )
    replies = scored_df.select("request_id", F.col("reply").alias("body"))
    decoded_df = materialize(decode_replies(replies))
    is_ok = F.col("status") == "ok"
    failed_df = decoded_df.filter(~is_ok).select("request_id", "status", "message")
    quarantine_rows(
        failed_df,
        f"{output_path}/failed_round_trips",
        "requests were answered with an error",
    )

    direct_df = forecast_fn(holdout_df.withColumn("request_id", F.col("id")))
    direct_df = direct_df.select(
        "request_id", "date", F.col("forecast").alias("direct_forecast")
    )
    return (
        decoded_df.filter(is_ok)
        .join(direct_df, ["request_id", "date"], "left")
        .withColumnRenamed("request_id", "id")
        .select("id", "date", "item_id", "store_id", "forecast", "direct_forecast")
    )
