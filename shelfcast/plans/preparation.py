"""Data preparation jobs for the raw sources: wide sales, the retail calendar and weekly prices."""

from dataclasses import asdict

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.numeric import sum_or_zero, total_revenue
from shelfcast.operators.narrowing import compute_column_ranges, downcast_integers
from shelfcast.operators.panel import (
    count_day_columns,
    build_daily_panel,
    build_sample_panel,
)
from shelfcast.operators.series import series_id
from shelfcast.plans.reporting import quarantine_rows
from shelfcast.session import run_concurrently
from shelfcast.sources.literals import create_small_df
from shelfcast.sources.schemas import DOUBLE, TEXT, schema_of
from shelfcast.sources.stored import StoredTable, store
from shelfcast.sources.tables import read_partial_table, read_raw_sources
from shelfcast.sources.workspace import resolve_output_dir

_COLUMN_RANGES_SCHEMA = schema_of(
    table_name=TEXT,
    column_name=TEXT,
    min_value=DOUBLE,
    max_value=DOUBLE,
    narrow_type=TEXT,
)


def prepare_sample_panel(
    spark: SparkSession,
    data_dir: str,
    *,
    state: str = "TX",
    department: str = "HOBBIES_2",
    n_items: int = 10,
    output_dir: str | None = None,
) -> DataFrame:
    """Write a daily panel of a department's first `n_items` items in one state as CSV."""
    panel = build_sample_panel(
        *read_raw_sources(spark, data_dir), state, department, n_items
    )
    return store(panel, f"{resolve_output_dir(spark, output_dir)}/demand_panel", "csv")


def prepare_full_panel(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write all sales as a daily panel enriched with calendar attributes and prices.

    The overwrite is committed only if the row count equals the number of series times day columns.
    """
    sources = read_raw_sources(spark, data_dir)
    expected_count = sources.sales_wide.count() * count_day_columns(sources.sales_wide)
    observation = Observation()

    def check_row_count() -> None:
        if expected_count and observation.get["n_rows"] != expected_count:
            raise ValueError(
                f"the panel has {observation.get['n_rows']} rows instead of {expected_count}"
            )

    panel = (
        build_daily_panel(*sources)
        .drop("day_no")
        .observe(observation, F.count("*").alias("n_rows"))
    )
    table = StoredTable(spark, f"{resolve_output_dir(spark, output_dir)}/demand_panel")
    return table.overwrite(panel, before_commit=check_row_count).read()


def identify_panel_series(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Conform a panel keyed only by item and store to the standard panel schema and write it.

    `id` is derived where missing or null, and other missing columns are filled with nulls. Rows
    are deduplicated, and those with no derivable `id` are quarantined.
    """
    output_root = resolve_output_dir(spark, output_dir)
    panel = read_partial_table(spark, data_dir, "demand_panel").withColumn(
        "id", series_id()
    )
    panel = panel.distinct()
    quarantine_rows(
        panel.filter(F.isnull("id")),
        f"{output_root}/unnamed_rows",
        "rows name no series",
    )
    return store(panel.filter(F.isnotnull("id")), f"{output_root}/demand_panel")


def narrow_numeric_types(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Find each numeric column's smallest type and write the sources with downcast integers."""
    output_root = resolve_output_dir(spark, output_dir)
    sources = read_raw_sources(spark, data_dir)._asdict()

    def downcast_table(name: str) -> list[dict]:
        ranges = compute_column_ranges(sources[name])
        downcast_df = downcast_integers(sources[name], ranges)
        StoredTable(spark, f"{output_root}/narrowed/{name}").overwrite(downcast_df)
        return [{"table_name": name, **asdict(column_range)} for column_range in ranges]

    table_ranges = run_concurrently(
        spark, downcast_table, sources, at_once=len(sources)
    )
    return create_small_df(
        spark, (row for rows in table_ranges for row in rows), _COLUMN_RANGES_SCHEMA
    )


def weekly_store_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum units and revenue per store, department and retail week."""
    unpriced_demand = F.when(F.isnull("sell_price"), F.col("demand"))
    return (
        build_daily_panel(*read_raw_sources(spark, data_dir))
        .filter(F.isnotnull("wm_yr_wk"))
        .groupBy("store_id", "dept_id", "wm_yr_wk")
        .agg(
            sum_or_zero("demand").alias("units"),
            total_revenue().alias("revenue"),
            sum_or_zero(unpriced_demand).alias("unpriced_units"),
        )
    )


def price_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each series against the source data rule that weeks without a price have no sales."""
    weekly_sales = (
        build_daily_panel(*read_raw_sources(spark, data_dir))
        .groupBy("id", "wm_yr_wk")
        .agg(
            F.sum(F.greatest("demand", F.lit(0))).alias("units_sold"),
            F.bool_or(F.isnotnull("sell_price")).alias("priced"),
            F.min("date").alias("first_date"),
        )
    )
    # Days missing from the calendar have a null week. Keep them only so their series still appear.
    has_sales = F.isnotnull("wm_yr_wk") & (F.col("units_sold") > 0)
    has_price = F.col("priced")
    return weekly_sales.groupBy("id").agg(
        F.count("wm_yr_wk").alias("n_weeks"),
        F.count_if(has_price).alias("n_priced"),
        F.count_if(has_sales & ~has_price).alias("n_sold_unpriced"),
        F.count_if(has_price & ~has_sales).alias("n_priced_unsold"),
        sum_or_zero(F.when(has_sales & ~has_price, F.col("units_sold"))).alias(
            "unpriced_units"
        ),
        F.min(F.when(has_price, F.col("first_date"))).alias("first_priced_date"),
    )
