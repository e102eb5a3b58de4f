"""Helpers for processing each series of a panel in date order within a single task.

After deduplication, a series has at most one row per calendar day. This bound is independent of
the number of series, so it is safe to process an entire series in one task.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelfcast.sources.schemas import ID_COLUMNS


def series_id() -> Column:
    """Return `id`, falling back to `<item_id>_<store_id>` (null if either part is null)."""
    return F.coalesce("id", F.concat("item_id", F.lit("_"), "store_id"))


def series_window(order_by: str = "date") -> WindowSpec:
    return Window.partitionBy("id").orderBy(order_by)


def expanding_series_window(order_by: str = "date") -> WindowSpec:
    """Return a window from the first row of a series through the current row."""
    return series_window(order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def deduplicate_panel(panel: DataFrame) -> DataFrame:
    """Remove duplicate rows from a raw panel, leaving it partitioned by `id`.

    Map-side partial aggregation deduplicates each series before the shuffle. This handles any
    number of duplicates within the single shuffle that downstream windows already require.

    Rows with a null date cannot be ordered within a series and are dropped.
    """
    # A generator emits the struct as contiguous bytes, which are much faster to hash and copy.
    day_struct = F.explode(F.array(F.struct(*panel.drop("id").columns))).alias("day")
    dated_df = panel.filter(F.isnotnull("date")).select("id", day_struct)
    series_df = dated_df.groupBy("id").agg(F.collect_set("day").alias("days"))
    return series_df.select("id", F.inline("days")).select(*panel.columns)


def group_by_series(panel: DataFrame) -> DataFrame:
    """Group a raw panel into one row per series, with `ID_COLUMNS` and its distinct `days`.

    ID columns are shuffled, and can be looked up, once per series rather than once per day. Each
    struct in `days` holds all remaining columns, with `date` first.
    """
    value_cols = panel.drop(*ID_COLUMNS, "date").columns
    day_struct = F.explode(F.array(F.struct("date", *value_cols))).alias("day")
    # The aggregation sorts by key. IDs share prefixes, so a leading hash speeds up comparisons.
    keys = (F.xxhash64("id").alias("_hash"), *ID_COLUMNS)
    series_df = (
        panel.select(*ID_COLUMNS, day_struct)
        .groupBy(*keys)
        .agg(F.collect_set("day").alias("days"))
    )
    return series_df.drop("_hash")
