"""Jobs that split the panel by time and publish the resulting datasets for training."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.defaults import HORIZON, N_FOLDS
from shelfcast.functions.dates import date_literal
from shelfcast.functions.numeric import sum_or_zero
from shelfcast.operators import splits
from shelfcast.operators.features import feature_table
from shelfcast.operators.panel import fill_null_events
from shelfcast.operators.series import group_by_series
from shelfcast.plans.inputs import panel_cutoff, read_panel, read_series
from shelfcast.plans.reporting import log_summary
from shelfcast.sources.datasets import Dataset
from shelfcast.sources.schemas import ID_COLUMNS
from shelfcast.sources.tables import read_table, table_bytes
from shelfcast.sources.workspace import resolve_output_dir, materialize, materialized

# Planning lead time, in days, between the last training date and the first forecast date.
PLANNING_GAP = 7

# CSV output is 20 to 80 times the size of the Parquet panel, so gzip it for panels above this size.
PLAIN_CSV_PANEL_BYTES = 16 * 2**20

_SPLIT_LABELS = ("set_name", "strict_set_name", "inner_set_name")


def _summary_aggregates() -> list[Column]:
    demand_sum = sum_or_zero("demand").alias("demand_sum")
    return [F.count("*").alias("n_rows"), *splits.date_span(), demand_sum]


def _csv_dataset(spark: SparkSession, data_dir: str, folder: str) -> Dataset:
    is_large = table_bytes(spark, data_dir, "demand_panel") > PLAIN_CSV_PANEL_BYTES
    return Dataset(spark, folder, compress=is_large)


def publish_feature_sets(
    spark: SparkSession,
    data_dir: str,
    *,
    horizon: int = HORIZON,
    gap: int = 0,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the feature table as full, train and test CSV sets, and summarize the output."""
    dataset = _csv_dataset(
        spark, data_dir, f"{resolve_output_dir(spark, output_dir)}/feature_dataset"
    )
    with materialized(feature_table(read_series(spark, data_dir), horizon)) as features:
        split_label = splits.set_name(
            splits.get_training_cutoff(features, horizon + gap)
        )
        split_df = features.withColumn("set_name", split_label)
        log_summary("feature sets", splits.get_split_bounds(split_df, ["set_name"]))
        dataset.publish(
            features.withColumn("set_name", F.lit("full")).unionByName(split_df)
        )
    checksum = F.sum("rolling_std_t180").alias("rolling_std_t180_sum")
    return (
        dataset.read().groupBy("set_name", "id").agg(*_summary_aggregates(), checksum)
    )


def publish_forecast_dataset(
    spark: SparkSession,
    data_dir: str,
    *,
    horizon: int = HORIZON,
    gap: int = 0,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the cleaned panel as train and test CSV sets, and return the rows read back."""
    split_label = splits.set_name(panel_cutoff(spark, data_dir, horizon + gap)).alias(
        "set_name"
    )
    split_rollup = read_table(spark, data_dir, "demand_panel").rollup(split_label)
    summary = split_rollup.agg(
        F.count_distinct("id").alias("n_series"), *splits.date_span()
    )
    log_summary("dataset", summary.fillna("all"))
    dataset = _csv_dataset(
        spark, data_dir, f"{resolve_output_dir(spark, output_dir)}/forecast_dataset"
    )
    dataset.publish(
        fill_null_events(read_panel(spark, data_dir))
        .drop("day")
        .select(split_label, "*")
    )
    return dataset.read()


def split_bounds(
    spark: SparkSession,
    data_dir: str,
    *,
    horizon: int = HORIZON,
    gap: int = PLANNING_GAP,
) -> DataFrame:
    """Return the first and last date of each set produced by `split_with_gap`."""
    dates = materialize(
        read_table(spark, data_dir, "demand_panel").select("date").distinct()
    )
    labels = splits.gap_split(dates, horizon, gap)
    return splits.get_split_bounds(dates.withColumns(labels), _SPLIT_LABELS)


def split_with_gap(
    spark: SparkSession,
    data_dir: str,
    *,
    horizon: int = HORIZON,
    gap: int = PLANNING_GAP,
) -> DataFrame:
    """Label each panel row as train or test, with a planning gap and a validation period."""
    dates = materialize(
        read_table(spark, data_dir, "demand_panel").select("date").distinct()
    )
    labels = splits.gap_split(dates, horizon, gap)
    log_summary(
        "time split", splits.get_split_bounds(dates.withColumns(labels), _SPLIT_LABELS)
    )
    return read_panel(spark, data_dir, "date").withColumns(labels)


def multi_round_splits(
    spark: SparkSession,
    data_dir: str,
    *,
    n_rounds: int = N_FOLDS,
    horizon: int = HORIZON,
    only_round: int | None = None,
    file_format: str = "parquet",
    output_dir: str | None = None,
) -> DataFrame:
    """Publish train and test sets for successive forecasting rounds, and summarize the output.

    If `only_round` is set, overwrite that round and leave the other rounds' files unchanged.
    """
    cutoffs = splits.rolling_cutoffs(panel_cutoff(spark, data_dir), n_rounds, horizon)
    selected_cutoffs = (
        cutoffs if only_round is None else {only_round: cutoffs[only_round]}
    )
    dataset = Dataset(
        spark, f"{resolve_output_dir(spark, output_dir)}/round_dataset", file_format
    )
    panel = read_table(spark, data_dir, "demand_panel").filter(F.isnotnull("date"))
    # Rows clustered by series and sorted by date compress far better, and every round repeats them.
    sorted_df = group_by_series(panel).select(
        *ID_COLUMNS, F.inline(F.sort_array("days"))
    )
    split_df = splits.split_by_round(
        sorted_df.select(*panel.columns), selected_cutoffs, horizon
    )
    dataset.publish_rounds(split_df, only=only_round)
    cutoff = F.element_at(
        F.array(*map(date_literal, cutoffs.values())), F.col("round_no")
    )
    keys = ("round_no", "set_name", "id", cutoff.alias("cutoff"))
    return dataset.read_rounds().groupBy(*keys).agg(*_summary_aggregates())


def rolling_origin_folds(
    spark: SparkSession,
    data_dir: str,
    *,
    n_folds: int = N_FOLDS,
    horizon: int = HORIZON,
) -> DataFrame:
    """Return each cross-validation fold's validation rows, with training history statistics.

    See `fold_fitting_rows` for each fold's training rows.
    """
    panel = read_panel(spark, data_dir, "demand")
    cutoffs = splits.rolling_cutoffs(
        panel_cutoff(spark, data_dir, horizon), n_folds, horizon
    )
    history_stats = (
        splits.get_training_rows(panel, cutoffs)
        .groupBy("fold", "id")
        .agg(F.count("*").alias("n_history"), F.max("date").alias("last_known_date"))
    )
    return (
        splits.get_validation_rows(panel, cutoffs, horizon)
        .select("fold", "id", "date", "cutoff", "horizon_step", "demand")
        .join(history_stats, ["fold", "id"], "left")
        .fillna({"n_history": 0})
    )


def fold_fitting_rows(
    spark: SparkSession,
    data_dir: str,
    *,
    n_folds: int = N_FOLDS,
    horizon: int = HORIZON,
) -> DataFrame:
    """Return the training rows with non-null demand for each cross-validation fold."""
    cutoffs = splits.rolling_cutoffs(
        panel_cutoff(spark, data_dir, horizon), n_folds, horizon
    )
    train_df = splits.get_training_rows(read_panel(spark, data_dir, "demand"), cutoffs)
    return train_df.select("fold", "id", "date", "cutoff", "demand")
