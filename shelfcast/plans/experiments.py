"""Experiment tracking jobs for training runs, run metrics and the model registry."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.defaults import SEED
from shelfcast.models import search_space
from shelfcast.models.boosting import PATIENCE
from shelfcast.models.search_space import SEARCH_SPACE
from shelfcast.models.tracking import ModelRegistry, utc_now
from shelfcast.operators import runs
from shelfcast.operators.ordering import top_n_per_group
from shelfcast.sources.schemas import MODEL_REGISTRY
from shelfcast.sources.tables import read_table
from shelfcast.sources.workspace import resolve_output_dir, materialize

# Approximate number of trials a Bayesian search needs per hyperparameter.
_TRIALS_PER_PARAMETER = 20


def _read_runs_and_metrics(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "training_runs"), read_table(
        spark, data_dir, "run_metrics"
    )


def sample_search_space(
    spark: SparkSession,
    data_dir: str,
    *,
    n_trials: int = _TRIALS_PER_PARAMETER * len(SEARCH_SPACE),
    seed: int = SEED,
) -> DataFrame:
    """Sample reproducible random search hyperparameters for each experiment's trials."""
    return (
        read_table(spark, data_dir, "training_runs")
        .select("experiment")
        .distinct()
        .withColumn("trial_no", F.explode(F.sequence(F.lit(1), F.lit(n_trials))))
        .withColumns(
            search_space.sample_hyperparameters(["experiment", "trial_no"], seed)
        )
    )


def bayesian_next_trials(
    spark: SparkSession, data_dir: str, *, n_proposals: int = 4, seed: int = SEED
) -> DataFrame:
    """Propose each tuning search's next hyperparameters from its completed trials' scores."""
    trials = materialize(
        search_space.tuning_trials(*_read_runs_and_metrics(spark, data_dir))
    )
    searches = trials.select("search_id").distinct()
    return search_space.propose_hyperparameters(
        searches, trials, n_proposals, seed=seed
    )


def latest_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final, minimum and maximum value of each logged metric per run."""
    training_runs, metrics = _read_runs_and_metrics(spark, data_dir)
    return (
        runs.final_metrics(metrics)
        .join(training_runs.select("run_id", "status"), "run_id", "left")
        .select(
            *("run_id", "metric_name", "status", "n_logged"),
            *("last_step", "final_value", "min_value", "max_value"),
        )
    )


def best_run_per_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each search's best run by NRMSE, with hyperparameters parsed from its arguments."""
    run_columns = ("search_id", "run_id", "experiment", "algorithm", "nrmse")
    scored = runs.scored_runs(*_read_runs_and_metrics(spark, data_dir))
    best_runs = runs.best_runs(
        scored.select(*run_columns, "search_kind", "arguments"), ["search_id"]
    )
    return best_runs.withColumns(search_space.parse_logged_hyperparameters()).select(
        *run_columns, *SEARCH_SPACE
    )


def top_runs_per_experiment(
    spark: SparkSession, data_dir: str, *, n_runs: int = 10
) -> DataFrame:
    """Return the `n_runs` runs with the lowest NRMSE in each experiment."""
    scored = runs.scored_runs(*_read_runs_and_metrics(spark, data_dir))
    return top_n_per_group(
        scored, ["experiment"], ["nrmse", "run_id"], n_runs, rank="run_rank"
    ).select(
        "experiment",
        "run_rank",
        "run_id",
        "search_id",
        "search_kind",
        "algorithm",
        "nrmse",
    )


def search_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each search's running best NRMSE in order of run completion."""
    return runs.progress(runs.scored_runs(*_read_runs_and_metrics(spark, data_dir)))


def early_stopping_replay(
    spark: SparkSession, data_dir: str, *, patience: int = PATIENCE
) -> DataFrame:
    """Simulate early stopping on logged learning curves and compare the best and last steps."""
    return runs.replay_early_stopping(
        read_table(spark, data_dir, "run_metrics"), patience
    )


def register_best_models(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Add each search's best model to a stored copy of the registry, unless already registered.

    New versions are committed atomically, so a restart never skips or duplicates a version number.
    """
    registry = ModelRegistry(spark, resolve_output_dir(spark, output_dir)).table
    if not registry.exists():
        registry.overwrite(read_table(spark, data_dir, "model_registry"))
    existing_versions = registry.read()
    scored = runs.scored_runs(*_read_runs_and_metrics(spark, data_dir)).select(
        "search_id",
        "run_id",
        "nrmse",
        "model_path",
        F.col("experiment").alias("model_name"),
    )
    best_runs = runs.best_runs(scored, ["search_id"]).filter(F.isnotnull("model_path"))
    new_versions = (
        runs.new_versions(best_runs, existing_versions, order=["search_id"])
        .withColumn("description", F.lit("best run of search"))
        .withColumn("registered_at", F.lit(utc_now().isoformat()).cast("timestamp_ntz"))
        .select(*MODEL_REGISTRY.names)
    )
    registry.append(new_versions)
    return (
        existing_versions.withColumn("is_new", F.lit(False))
        .unionByName(new_versions.withColumn("is_new", F.lit(True)))
        .drop("registered_at")
    )


def choose_model_to_deploy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each experiment's best model across its hyperparameter tuning and AutoML runs."""
    kinds = (runs.TUNING, runs.AUTOMATIC)
    kind = F.col("search_kind")
    scored = runs.scored_runs(*_read_runs_and_metrics(spark, data_dir)).filter(
        kind.isin(*kinds)
    )
    nrmse_by_kind = {
        f"{name}_nrmse": F.min(F.when(kind == name, F.col("nrmse"))) for name in kinds
    }
    versions = (
        read_table(spark, data_dir, "model_registry")
        .groupBy(F.col("model_name").alias("experiment"), "run_id")
        .agg(F.max("model_version").alias("model_version"))
    )
    candidates = scored.select("experiment", "search_kind", "run_id", "nrmse")
    return (
        runs.best_runs(candidates, ["experiment"], **nrmse_by_kind)
        .join(versions, ["experiment", "run_id"], "left")
        .select(
            "experiment",
            *nrmse_by_kind,
            kind.alias("winner_kind"),
            "run_id",
            "model_version",
        )
    )
