"""Jobs that ingest CSV files and the daily demand feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.defaults import HORIZON
from shelfcast.operators import csv_lines, feed
from shelfcast.operators.features import history_features
from shelfcast.plans.inputs import read_series
from shelfcast.plans.reporting import quarantine_rows
from shelfcast.sources.datasets import training_file_names
from shelfcast.sources.schemas import DEMAND_PANEL
from shelfcast.sources.stored import StoredTable, store
from shelfcast.sources.tables import read_table
from shelfcast.sources.workspace import resolve_output_dir, materialize


def ingest_panel_csv(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load panel CSV files into a typed table and quarantine lines that fail schema validation.

    Both tables are overwritten, so reruns are idempotent.
    """
    output_root = resolve_output_dir(spark, output_dir)
    lines = read_table(spark, data_dir, "panel_csv_lines")
    validated = materialize(csv_lines.validate_panel_lines(lines))
    is_valid = F.col("status") == "ok"
    store(
        validated.filter(is_valid).select("line_id", *DEMAND_PANEL.names),
        f"{output_root}/ingested_panel",
    )
    rejected = validated.filter(~is_valid).select(
        *lines.columns, F.col("status").alias("reason")
    )
    quarantine_rows(
        rejected, f"{output_root}/rejected_lines", "lines break the panel schema"
    )
    return validated.select("line_id", "status", *DEMAND_PANEL.names)


def infer_csv_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types per file to find numeric columns that bad values turn into strings."""
    return csv_lines.infer_column_types(read_table(spark, data_dir, "panel_csv_lines"))


def load_round_training_file(
    spark: SparkSession,
    data_dir: str,
    *,
    round_no: int = 1,
    horizon: int = HORIZON,
    output_dir: str | None = None,
) -> DataFrame:
    """Select each input folder's training file and report its row count and validation size."""
    lines = read_table(spark, data_dir, "panel_csv_lines")
    training_files = materialize(csv_lines.choose_training_files(lines, round_no))
    quarantine_rows(
        training_files.filter(F.isnull("file_name")).select("folder"),
        f"{resolve_output_dir(spark, output_dir)}/folders_without_training_file",
        "folders have no training file",
    )
    # Aggregate both candidate files before applying the selection, to avoid joining the lines of
    # a large file on its file name.
    candidates = lines.filter(F.col("file_name").isin(*training_file_names(round_no)))
    file_stats = csv_lines.summarize_files(
        csv_lines.validate_panel_lines(candidates), horizon
    )
    return training_files.join(file_stats, list(csv_lines.FILE_KEYS), "left").fillna(0)


def _read_feed(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Return the latest demand and price per series and date; quarantine rows with missing keys."""
    raw_feed = read_table(spark, data_dir, "demand_feed")
    missing_key_rows = raw_feed.filter(~feed.has_keys()).distinct()
    quarantine_rows(
        missing_key_rows,
        f"{folder}/unkeyed_feed_rows",
        "feed rows lack an id or a date",
    )
    records = raw_feed.select(
        *feed.DAY_KEYS, "demand", "sell_price", *feed.PRECEDENCE_COLUMNS
    )
    return feed.with_month(feed.get_latest_records(records))


def upsert_demand_feed(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert new and corrected records into the demand history, initialized from the panel.

    The history is partitioned by month. Only rows affected by the feed are written in a merge.
    """
    output_root = resolve_output_dir(spark, output_dir)
    history = StoredTable(spark, f"{output_root}/demand_history", [feed.MONTH_COLUMN])
    if not history.exists():
        # Rows are clustered by series, so the files and downstream shuffles compress well.
        series = read_series(spark, data_dir, "demand", "sell_price")
        panel = feed.with_month(feed.history_to_feed_rows(series))
        history.overwrite(
            panel.withColumn("in_panel", F.lit(True)).hint(
                "rebalance", feed.MONTH_COLUMN
            )
        )
    updates = _read_feed(spark, data_dir, output_root).withColumn(
        "in_panel", F.lit(False)
    )
    feed.merge_into(history, updates, in_panel=F.bool_or("in_panel"))
    outcome = (
        F.when(F.isnull("feed_id"), "kept")
        .when(F.col("in_panel"), "updated")
        .otherwise("inserted")
    )
    return history.read().select(
        *feed.DAY_KEYS, "demand", "sell_price", outcome.alias("outcome"), "feed_id"
    )


def refresh_demand_features(
    spark: SparkSession,
    data_dir: str,
    *,
    horizon: int = HORIZON,
    output_dir: str | None = None,
) -> DataFrame:
    """Incrementally refresh features for new and corrected records and return the upserted rows.

    The table is initialized from the panel's features. After a refresh it matches a full rebuild.
    """
    output_root = resolve_output_dir(spark, output_dir)
    feature_block = history_features(horizon)
    table = StoredTable(spark, f"{output_root}/demand_features", [feed.MONTH_COLUMN])
    if not table.exists():
        features = feature_block.add_to(
            read_series(spark, data_dir, "demand", "sell_price")
        )
        table.overwrite(
            feed.with_month(feed.history_to_feed_rows(features)).hint(
                "rebalance", feed.MONTH_COLUMN
            )
        )
    updates = _read_feed(spark, data_dir, output_root)
    affected_dates = feed.get_affected_dates(updates)
    existing_rows = feed.filter_by_dates(
        table.read(affected_dates.values()), list(affected_dates)
    )
    resolved_updates = materialize(feed.resolve_updates(updates, existing_rows))
    refreshed = materialize(
        feed.recompute_affected_features(resolved_updates, table.read(), horizon)
    )
    table.upsert(refreshed, feed.DAY_KEYS)
    return refreshed.select(
        *feed.DAY_KEYS, "demand", "sell_price", *feature_block.features
    )
