"""Incremental processing of the daily feed of demand counts and corrections.

Each feed row holds the full value for one series and date. Deduplication keeps the row received
last, breaking ties by the highest `feed_id`. Stored rows retain both values, so merges are
idempotent and independent of arrival order.
"""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.defaults import HORIZON
from shelfcast.functions.dates import date_literal, month_key
from shelfcast.operators.features import DEMAND_WINDOWS, history_features, lookback
from shelfcast.operators.ordering import last_row_per_group, top_n_per_group
from shelfcast.operators.series import series_window
from shelfcast.sources.schemas import DEMAND_FEED
from shelfcast.sources.stored import StoredTable

DAY_KEYS = ["id", "date"]
PRECEDENCE_COLUMNS = ("received_at", "feed_id")

# The partition column of the tables that the feed updates.
MONTH_COLUMN = "year_month"


def has_keys() -> Column:
    """Return a predicate that is true when both `id` and `date` are non-null."""
    return F.isnotnull("id") & F.isnotnull("date")


def with_month(df: DataFrame) -> DataFrame:
    """Add the partition column `MONTH_COLUMN`."""
    return df.withColumn(MONTH_COLUMN, month_key(F.col("date")))


def history_to_feed_rows(history_df: DataFrame) -> DataFrame:
    """Add null precedence columns to historical rows, so that any feed row overrides them."""
    return history_df.withColumns(
        {
            name: F.lit(None).cast(DEMAND_FEED[name].dataType)
            for name in PRECEDENCE_COLUMNS
        }
    )


def get_latest_records(counts: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Return the latest record for each series and date, plus the aggregates in `extra_aggs`."""
    return last_row_per_group(
        counts.filter(has_keys()), DAY_KEYS, PRECEDENCE_COLUMNS, **extra_aggs
    )


def resolve_updates(
    updates_df: DataFrame, stored_df: DataFrame, **extra_aggs: Column
) -> DataFrame:
    """Return the latest record, incoming or stored, for each key in `updates_df`."""
    matched_df = stored_df.select(*updates_df.columns).join(
        updates_df, DAY_KEYS, "left_semi"
    )
    return get_latest_records(updates_df.unionByName(matched_df), **extra_aggs)


def filter_by_dates(df: DataFrame, dates: Sequence[dt.date]) -> DataFrame:
    return df.filter(F.col("date").isin(*map(date_literal, dates)))


def get_affected_dates(updates_df: DataFrame) -> dict[dt.date, int]:
    """Map each distinct date in `updates_df` to its `MONTH_COLUMN` partition value."""
    return dict(updates_df.select("date", MONTH_COLUMN).distinct().collect())


def merge_into(
    table: StoredTable, updates_df: DataFrame, **extra_aggs: Column
) -> dict[dt.date, int]:
    """Upsert the latest records into a table partitioned by `MONTH_COLUMN`.

    Return a mapping of affected dates to their months. Only the stored rows for those dates are
    read, and only one row per incoming key is written.
    """
    affected_dates = get_affected_dates(updates_df)
    if table.exists():
        updates_df = resolve_updates(
            updates_df,
            filter_by_dates(table.read(affected_dates.values()), list(affected_dates)),
            **extra_aggs,
        )
    table.upsert(updates_df, DAY_KEYS)
    return affected_dates


def recompute_affected_features(
    updates_df: DataFrame, stored_df: DataFrame, horizon: int = HORIZON
) -> DataFrame:
    """Given resolved updates, recompute each series' features from its earliest updated date on.

    Features only look back, so earlier rows and series without updates are unaffected. Earlier
    rows are used as input only within the lookback of the longest window.
    """
    existing_df = stored_df.select(*updates_df.columns).join(
        updates_df.select("id").distinct(), "id", "semi"
    )
    # Sort each update before the stored row that it replaces, to avoid a join on date.
    updates_first = series_window().orderBy("date", F.desc("is_winner"))
    last_update_date = F.max(F.when(F.col("is_winner"), F.col("date"))).over(
        updates_first
    )
    first_update_row = F.min(F.when(F.col("is_winner"), F.col("row_no"))).over(
        Window.partitionBy("id")
    )
    history_df = (
        updates_df.withColumn("is_winner", F.lit(True))
        .unionByName(existing_df, allowMissingColumns=True)
        .withColumn("was_won", last_update_date.eqNullSafe(F.col("date")))
        .filter(F.col("is_winner") | ~F.col("was_won"))
        .withColumn("row_no", F.row_number().over(updates_first))
        .select(
            *updates_df.columns,
            (F.col("row_no") - first_update_row).alias("since_change"),
        )
        .filter(F.col("since_change") >= -lookback(horizon))
    )
    features_df = history_features(horizon).add_to(history_df)
    return features_df.filter(F.col("since_change") >= 0).drop("since_change")


def recent_days(counts: DataFrame) -> DataFrame:
    """Return each series' latest rows, up to the longest window size, ranked by `age` from 1.

    Days are only added or replaced, so rows outside the window are never needed again.
    """
    return top_n_per_group(
        counts, ["id"], [F.desc("date")], max(DEMAND_WINDOWS), rank="age"
    )


def current_features(recent_df: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Compute demand features from `recent_days` for one horizon after each series' last date."""
    rolling_stats = []
    for size in DEMAND_WINDOWS:
        demand = F.when(F.col("age") <= size, F.col("demand"))
        is_complete = F.count(demand) == size
        rolling_stats += [
            F.when(is_complete, F.avg(demand)).alias(f"rolling_mean_t{size}"),
            F.when(is_complete, F.stddev_samp(demand)).alias(f"rolling_std_t{size}"),
        ]
    return recent_df.groupBy("id").agg(
        F.max("date").alias("last_date"),
        F.date_add(F.max("date"), horizon).alias("target_date"),
        F.max_by("demand", "date").alias(f"lag_t{horizon}"),
        *rolling_stats,
    )
