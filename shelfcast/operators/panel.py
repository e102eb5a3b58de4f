"""Build the long-format daily panel from wide sales, calendar and weekly price tables.

The panel has roughly 2,000 times as many rows as the wide table, so all shuffles happen before
the explode, on one compact row per series. The long-format rows are never shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.defaults import NO_EVENT
from shelfcast.operators.ordering import first_row_per_group
from shelfcast.sources.schemas import (
    DAY_PREFIX,
    EVENT_COLUMNS,
    ID_COLUMNS,
    SNAP_COLUMNS,
)

_CALENDAR_COLUMNS = ("date", "wm_yr_wk", *EVENT_COLUMNS, *SNAP_COLUMNS)


def count_day_columns(wide_df: DataFrame) -> int:
    """Return the number of day columns in a wide sales table."""
    return len(wide_df.columns) - len(ID_COLUMNS)


def day_label(day_no: Column) -> Column:
    return F.concat(F.lit(DAY_PREFIX), day_no.cast("string"))


def day_values_array(wide_df: DataFrame, days: range | None = None) -> Column:
    """Return an array of a series' values for `days` (default: all). Future days are null."""
    n_days = count_day_columns(wide_df)
    days = range(1, n_days + 1) if days is None else days
    day_exprs = (f"{DAY_PREFIX}{day}" if day <= n_days else "NULL" for day in days)
    return F.expr(f"array({', '.join(day_exprs)})")


def unpivot_days(wide_df: DataFrame, keep_cols: Sequence[str] = ()) -> DataFrame:
    """Unpivot to one row per series and day, with `keep_cols`, a 1-based `day_no` and `demand`.

    With this many columns, exploding a single array plans and compiles much faster than `unpivot`.
    """
    long_df = wide_df.select(
        *keep_cols, F.posexplode(day_values_array(wide_df)).alias("day_no", "demand")
    )
    return long_df.withColumn("day_no", F.col("day_no") + 1)


def _select_calendar_days(calendar: DataFrame, days: range) -> DataFrame:
    """Return the calendar rows for `days`, deduplicated by `day_no`."""
    day_no = F.regexp_extract("d", rf"\A{DAY_PREFIX}([1-9][0-9]*)\z", 1).try_cast("int")
    numbered_df = calendar.select(day_no.alias("day_no"), *_CALENDAR_COLUMNS)
    filtered_df = numbered_df.filter(F.col("day_no").between(days.start, days.stop - 1))
    return first_row_per_group(filtered_df, ["day_no"], ["date"])


def _build_price_maps(prices: DataFrame, calendar_days: DataFrame) -> DataFrame:
    """Build a week-to-price map per store and item, limited to the weeks in `calendar_days`."""
    weeks = F.broadcast(calendar_days.select("wm_yr_wk"))
    entries = F.collect_set(F.struct("wm_yr_wk", "sell_price"))
    return (
        prices.filter(F.col("sell_price").isNotNull())
        .join(weeks, "wm_yr_wk", "left_semi")
        .groupBy("store_id", "item_id")
        .agg(F.map_from_entries(entries).alias("price_by_week"))
    )


def build_daily_panel(
    wide_df: DataFrame,
    calendar: DataFrame,
    prices: DataFrame,
    days: range | None = None,
    rows_per_task: int | None = None,
) -> DataFrame:
    """Build one row per series and `day_no`, joined with calendar attributes and the weekly price.

    `days` holds day numbers and defaults to those in the wide table. Days beyond the table produce
    rows to forecast. Missing calendar or price data yields nulls; the joins never drop or
    duplicate rows. The result is partitioned by `id`, so per-series operations need no shuffle.
    For downstream sorts, set `rows_per_task` to size the partitions. This triggers a series count.
    """
    days = range(1, count_day_columns(wide_df) + 1) if days is None else days
    calendar_days = _select_calendar_days(calendar, days)
    # Set the count explicitly, or AQE would coalesce partitions based on their pre-explode size.
    n_partitions = int(wide_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if rows_per_task:
        n_partitions = max(n_partitions, wide_df.count() * len(days) // rows_per_task)
    return (
        wide_df.select(*ID_COLUMNS, day_values_array(wide_df, days).alias("cells"))
        .join(_build_price_maps(prices, calendar_days), ["store_id", "item_id"], "left")
        .repartition(n_partitions, "id")
        .select(
            *ID_COLUMNS,
            "price_by_week",
            F.posexplode("cells").alias("offset", "demand"),
        )
        .withColumn("day_no", F.col("offset") + days.start)
        .join(F.broadcast(calendar_days), "day_no", "left")
        .select(
            *ID_COLUMNS,
            "day_no",
            day_label(F.col("day_no")).alias("day"),
            "demand",
            *_CALENDAR_COLUMNS,
            F.try_element_at("price_by_week", F.col("wm_yr_wk")).alias("sell_price"),
        )
    )


def build_sample_panel(
    wide_df: DataFrame,
    calendar: DataFrame,
    prices: DataFrame,
    state: str,
    department: str,
    n_items: int,
) -> DataFrame:
    """Build the daily panel for a department's first `n_items` items across a state's stores.

    Sales and prices are filtered before unpivoting. The only SNAP flags retained are the state's
    own and `snap_tx`, which is present in every panel.
    """
    state_sales = wide_df.filter(F.col("state_id") == state)
    items = (
        state_sales.filter(F.col("dept_id") == department).select("item_id").distinct()
    )
    sample_items = items.orderBy("item_id").limit(n_items)
    panel = build_daily_panel(
        state_sales.join(sample_items, "item_id", "left_semi"),
        calendar,
        filter_state_prices(prices, state, sample_items),
    )
    return panel.drop(
        "day_no", *set(SNAP_COLUMNS) - {"snap_tx", f"snap_{state.lower()}"}
    )


def filter_state_prices(prices: DataFrame, state: str, items: DataFrame) -> DataFrame:
    """Filter prices to `items` in stores whose `store_id` contains `state`."""
    return prices.filter(F.col("store_id").contains(state)).join(
        items, "item_id", "left_semi"
    )


def fill_null_events(panel: DataFrame) -> DataFrame:
    """Fill nulls in any event columns present with `NO_EVENT`, making non-event days a category."""
    return panel.fillna(
        NO_EVENT, [name for name in EVENT_COLUMNS if name in panel.columns]
    )
