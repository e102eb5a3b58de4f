"""Streaming jobs over the feed of daily demand counts and corrections.

A correction can arrive months late and must still replace the earlier count, so no watermark could
safely evict state. The current counts are therefore kept in a stored table, not in the state store.
Each batch writes only the affected rows and recomputes the dates or series that depend on them.
"""

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.defaults import HORIZON
from shelfcast.functions import metrics
from shelfcast.functions.numeric import sum_or_zero, total_revenue
from shelfcast.operators import feed
from shelfcast.plans.inputs import read_series
from shelfcast.sources.literals import create_small_df
from shelfcast.sources.schemas import DEMAND_FEED
from shelfcast.sources.stored import StoredTable
from shelfcast.sources.tables import read_table, stream_table
from shelfcast.sources.workspace import resolve_output_dir, materialized
from shelfcast.streaming.batches import TriggerConfig, process_batches

_BUCKET = "bucket"


def _consume_feed(
    spark: SparkSession,
    data_dir: str,
    folder: str,
    pace: TriggerConfig,
    apply: Callable[[DataFrame], None],
) -> None:
    """Pass each batch's latest row per series and date to `apply`; quarantine rows missing keys."""
    quarantine_table = StoredTable(spark, f"{folder}/unkeyed_feed_rows")

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        invalid_df = (
            batch_df.filter(~feed.has_keys())
            .distinct()
            .withColumn("batch_id", F.lit(batch_id))
        )
        quarantine_table.upsert(invalid_df, ["batch_id"])
        apply(feed.get_latest_records(batch_df))

    stream = stream_table(spark, data_dir, "demand_feed", pace.files_per_batch)
    process_batches(stream, handle_batch, folder, pace)


def _create_empty_counts(spark: SparkSession) -> DataFrame:
    return feed.with_month(
        feed.get_latest_records(create_small_df(spark, [], DEMAND_FEED))
    )


def _maintain_daily_summary(
    spark: SparkSession,
    data_dir: str,
    folder: str,
    pace: TriggerConfig,
    summarise: Callable[[DataFrame, list[dt.date]], DataFrame],
) -> DataFrame:
    """Incrementally update a daily summary. `summarise` aggregates all counts for given dates."""
    counts_table = StoredTable(spark, f"{folder}/counts", [feed.MONTH_COLUMN])
    summary_table = StoredTable(spark, f"{folder}/summary", [feed.MONTH_COLUMN])

    def update_summary(updates: DataFrame) -> None:
        updates = feed.with_month(updates)
        month_by_date = feed.merge_into(counts_table, updates)
        summary_df = summarise(
            feed.filter_by_dates(
                counts_table.read(month_by_date.values()), list(month_by_date)
            ),
            list(month_by_date),
        )
        # Replace each affected date in full, which also deletes groups that no longer have rows.
        affected_dates = updates.select("date", feed.MONTH_COLUMN).distinct()
        summary_table.upsert(
            feed.with_month(summary_df), ["date"], cleared=affected_dates
        )

    _consume_feed(spark, data_dir, folder, pace, update_summary)
    return (
        summary_table.read().drop(feed.MONTH_COLUMN)
        if summary_table.exists()
        else summarise(_create_empty_counts(spark), [])
    )


def stream_upsert_demand(
    spark: SparkSession,
    data_dir: str,
    *,
    pace: TriggerConfig = TriggerConfig(),
    output_dir: str | None = None,
) -> DataFrame:
    """Upsert the feed into a table of the latest demand per series and date."""
    job_dir = f"{resolve_output_dir(spark, output_dir)}/current_demand"
    counts_table = StoredTable(spark, f"{job_dir}/counts", [feed.MONTH_COLUMN])

    def upsert_counts(updates: DataFrame) -> None:
        feed.merge_into(counts_table, feed.with_month(updates))

    _consume_feed(spark, data_dir, job_dir, pace, upsert_counts)
    counts = (
        counts_table.read() if counts_table.exists() else _create_empty_counts(spark)
    )
    return counts.select(
        *feed.DAY_KEYS, "feed_id", "item_id", "store_id", "demand", "sell_price"
    )


def stream_store_daily_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    pace: TriggerConfig = TriggerConfig(),
    output_dir: str | None = None,
) -> DataFrame:
    """Update each store's daily units and revenue as late counts and corrections arrive."""

    def aggregate_totals(counts: DataFrame, _dates: list[dt.date]) -> DataFrame:
        return (
            counts.filter(F.isnotnull("store_id"))
            .groupBy("store_id", "date")
            .agg(
                F.count("*").alias("n_series"),
                F.count_if(F.isnull("demand")).alias("n_uncounted"),
                sum_or_zero("demand").alias("units"),
                total_revenue().alias("revenue"),
            )
        )

    job_dir = f"{resolve_output_dir(spark, output_dir)}/store_daily_totals"
    return _maintain_daily_summary(spark, data_dir, job_dir, pace, aggregate_totals)


def stream_forecast_error(
    spark: SparkSession,
    data_dir: str,
    *,
    pace: TriggerConfig = TriggerConfig(),
    output_dir: str | None = None,
) -> DataFrame:
    """Update each model's daily forecast error as actuals arrive."""
    forecasts = (
        read_table(spark, data_dir, "candidate_forecasts").drop("origin_date").dropna()
    )

    def aggregate_errors(counts: DataFrame, dates: list[dt.date]) -> DataFrame:
        return (
            feed.filter_by_dates(forecasts, dates)
            .distinct()
            .join(counts.filter(F.isnotnull("demand")), feed.DAY_KEYS)
            .groupBy("model_name", "date")
            .agg(*metrics.error_summary())
        )

    job_dir = f"{resolve_output_dir(spark, output_dir)}/forecast_errors"
    return _maintain_daily_summary(spark, data_dir, job_dir, pace, aggregate_errors)


def stream_demand_features(
    spark: SparkSession,
    data_dir: str,
    *,
    horizon: int = HORIZON,
    n_buckets: int = 16,
    pace: TriggerConfig = TriggerConfig(),
    output_dir: str | None = None,
) -> DataFrame:
    """Incrementally update each series' rolling demand features for forecasting one horizon ahead.

    Only rows within the longest lookback window are retained, so the stored history stays bounded.
    It is hash-partitioned by series into `n_buckets` buckets; that number must not change across
    restarts.
    """
    job_dir = f"{resolve_output_dir(spark, output_dir)}/current_features"
    history_table = StoredTable(spark, f"{job_dir}/recent_days", [_BUCKET])
    features_table = StoredTable(spark, f"{job_dir}/features")
    columns = (*feed.DAY_KEYS, "demand", *feed.PRECEDENCE_COLUMNS)

    def with_bucket(df: DataFrame) -> DataFrame:
        return df.withColumn(_BUCKET, F.pmod(F.xxhash64("id"), n_buckets))

    def update_features(updates: DataFrame) -> None:
        updates = updates.select(*columns)
        stored_df = history_table.read(
            history_table.partitions_of(with_bucket(updates))
        )
        existing_df = stored_df.select(*columns).join(updates, "id", "left_semi")
        with materialized(
            feed.recent_days(feed.get_latest_records(updates.union(existing_df)))
        ) as recent_df:
            changed_df = recent_df.join(updates, feed.DAY_KEYS, "left_semi").select(
                *columns
            )
            expired_df = existing_df.join(recent_df, feed.DAY_KEYS, "left_anti")
            history_table.upsert(
                with_bucket(changed_df), feed.DAY_KEYS, cleared=with_bucket(expired_df)
            )
            features_table.upsert(feed.current_features(recent_df, horizon), ["id"])

    if not history_table.exists():
        history_df = feed.recent_days(
            feed.history_to_feed_rows(read_series(spark, data_dir, "demand"))
        )
        history_table.overwrite(
            with_bucket(history_df.select(*columns)).hint("rebalance", _BUCKET)
        )
    _consume_feed(spark, data_dir, job_dir, pace, update_features)
    if not features_table.exists():
        return feed.current_features(
            feed.recent_days(history_table.read(partitions=[])), horizon
        )
    return features_table.read()
