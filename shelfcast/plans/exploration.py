"""Exploratory analysis jobs that profile sales, prices and the demand panel."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.numeric import revenue
from shelfcast.operators import profiling
from shelfcast.operators.categories import number_values, value_counts
from shelfcast.operators.panel import filter_state_prices
from shelfcast.sources.tables import read_sales_wide, read_series_list, read_table

# HyperLogLog sketches with 2^14 registers estimate distinct counts with a standard error below 1%.
_SKETCH_BITS = 14

# Accuracy for percentile_approx: the relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 5000


def panel_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each panel column's data type, non-null count and distinct count."""
    return profiling.profile_columns(read_table(spark, data_dir, "demand_panel"))


def panel_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the panel's states, stores, departments, items and events by frequency."""
    columns = ("state_id", "store_id", "dept_id", "item_id", "event_name_1")
    counts = value_counts(read_table(spark, data_dir, "demand_panel"), columns)
    ranked = number_values(counts, order=[F.desc("n_rows"), "value_text"])
    return ranked.select(*counts.columns, (F.col("code") + 1).alias("value_rank"))


def panel_series_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the panel's date range and its series counts by id and by store-item pair."""
    return profiling.summarize_series(read_table(spark, data_dir, "demand_panel"))


def panel_head_tail(
    spark: SparkSession, data_dir: str, *, n_rows: int = 5
) -> DataFrame:
    """Return the first and last `n_rows` rows of the panel, ordered by date and id."""
    panel = read_table(spark, data_dir, "demand_panel").select(
        "id", "date", "demand", "sell_price"
    )
    # The head and tail fall on the earliest and latest dates, so only deduplicate those rows.
    dates = profiling.head_and_tail(panel.select("date").distinct(), ["date"], n_rows)
    boundary_rows = (
        panel.join(F.broadcast(dates), "date", "left_semi")
        .select(*panel.columns)
        .distinct()
    )
    return profiling.head_and_tail(boundary_rows, ["date", "id"], n_rows)


def describe_day_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for each day column of the wide sales table."""
    return profiling.describe_days(read_sales_wide(spark, data_dir))


def department_day_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each column's non-null values per store and department to detect missing days."""
    keys = ("state_id", "store_id", "cat_id", "dept_id")
    return profiling.count_non_null_cells(read_sales_wide(spark, data_dir), keys)


def store_assortment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each store's items and departments, with its state's store and series counts."""
    series = read_series_list(spark, data_dir)
    departments = F.sort_array(F.collect_set("dept_id"))
    stores = series.groupBy("state_id", "store_id").agg(
        F.count_distinct("item_id").alias("n_items"),
        F.size(departments).cast("long").alias("n_depts"),
        departments.alias("depts"),
    )
    return stores.join(profiling.count_stores_and_series(series), "state_id")


def state_department_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual series counts with possible store-item pairs per state and department."""
    series = read_series_list(spark, data_dir)
    possible_series = F.col("state_stores") * F.col("n_items")
    return (
        series.groupBy("state_id", "dept_id")
        .agg(
            F.count_distinct("item_id").alias("n_items"), F.count("*").alias("n_series")
        )
        .join(profiling.count_stores_and_series(series), "state_id")
        .select(
            "state_id",
            "dept_id",
            F.col("state_stores").alias("n_stores"),
            "n_items",
            possible_series.alias("possible_series"),
            "n_series",
            (F.col("n_series") / possible_series).alias("coverage"),
        )
    )


def priced_items_per_store(
    spark: SparkSession, data_dir: str, *, state: str = "TX"
) -> DataFrame:
    """Count priced items per store in a state, limited to items present in the sales table."""
    items = read_series_list(spark, data_dir).select("item_id")
    return (
        filter_state_prices(
            read_table(spark, data_dir, "sell_prices").distinct(), state, items
        )
        .groupBy("store_id")
        .agg(
            F.count_distinct("item_id").alias("n_items"),
            F.count_distinct("wm_yr_wk").alias("n_weeks"),
            F.count("*").alias("n_prices"),
            F.min("sell_price").alias("min_price"),
            F.max("sell_price").alias("max_price"),
        )
    )


def approx_panel_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of demand, price and revenue per department in one pass."""
    percentiles = (25, 50, 75, 99)
    quantiles = F.percentile_approx(
        "value", [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    return (
        read_table(spark, data_dir, "demand_panel")
        .withColumn("revenue", revenue())
        .unpivot("dept_id", ["demand", "sell_price", "revenue"], "measure", "value")
        .filter(F.isnotnull("value"))
        .groupBy("dept_id", "measure")
        .agg(
            F.count("*").alias("n_values"),
            F.min("value").alias("min_value"),
            *(quantiles[i].alias(f"p{p}") for i, p in enumerate(percentiles)),
            F.max("value").alias("max_value"),
        )
    )


def approx_assortment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct items and series sold per state and week, per state and in total.

    HyperLogLog sketches are built once per state and week, then merged for the rollup levels.
    """
    sketch_columns = {"approx_items": "item_id", "approx_series": "id"}
    level_name = F.lit(["state_week", "state", "total"])[F.bit_count(F.grouping_id())]
    return (
        read_table(spark, data_dir, "demand_panel")
        .filter(F.col("demand") > 0)
        .groupBy("state_id", "wm_yr_wk")
        .agg(
            F.count("*").alias("n_rows"),
            # Hash first because hll_sketch_agg ignores empty strings, which are valid values here.
            *(
                F.hll_sketch_agg(F.xxhash64(c), _SKETCH_BITS).alias(name)
                for name, c in sketch_columns.items()
            ),
        )
        .rollup("state_id", "wm_yr_wk")
        .agg(
            level_name.alias("level_name"),
            F.sum("n_rows").alias("n_rows"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in sketch_columns
            ),
        )
        .select("level_name", "state_id", "wm_yr_wk", "n_rows", *sketch_columns)
    )
