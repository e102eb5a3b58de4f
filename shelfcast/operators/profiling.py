"""Data profiling for arbitrary tables and for the wide sales table.

Day column statistics are computed by unpivoting and grouping. One aggregate per column would
require thousands of expressions, which Spark cannot plan or compile in reasonable time.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.numeric import sum_or_zero
from shelfcast.operators.ordering import cumulative_counts, exact_quantile
from shelfcast.operators.panel import day_label, unpivot_days
from shelfcast.operators.splits import date_span
from shelfcast.sources.literals import create_small_df
from shelfcast.sources.schemas import INT, TEXT, schema_of


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's position, data type, and exact row, non-null and distinct counts."""
    metadata_df = create_small_df(
        df.sparkSession,
        (
            {"column_name": name, "column_no": column_no, "data_type": data_type}
            for column_no, (name, data_type) in enumerate(df.dtypes, start=1)
        ),
        schema_of(column_name=TEXT, column_no=INT, data_type=TEXT),
    )
    # Use one struct field per data type so that values are compared without casting.
    data_types = list(dict.fromkeys(data_type for _, data_type in df.dtypes))

    def build_value_struct(column_no: int, name: str, data_type: str) -> Column:
        values = (
            F.col(name) if dtype == data_type else F.lit(None).cast(dtype)
            for dtype in data_types
        )
        fields = (value.alias(f"slot_{i}") for i, value in enumerate(values))
        return F.struct(
            F.lit(column_no).alias("column_no"),
            F.isnotnull(name).alias("known"),
            *fields,
        )

    long_df = df.select(
        F.inline(
            F.array(
                *(
                    build_value_struct(n, *column)
                    for n, column in enumerate(df.dtypes, start=1)
                )
            )
        )
    )
    counts = (
        long_df.groupBy(*long_df.columns)
        .count()
        .groupBy("column_no")
        .agg(
            F.sum("count").alias("n_rows"),
            F.sum(F.when(F.col("known"), F.col("count"))).alias("n_non_null"),
            F.count_if("known").alias("n_distinct"),
        )
    )
    profile = metadata_df.join(counts, "column_no", "left").fillna(0)
    return profile.select(*metadata_df.columns, "n_rows", "n_non_null", "n_distinct")


def head_and_tail(df: DataFrame, order_by: Sequence[str], n: int) -> DataFrame:
    """Return the first and last `n` rows by `order_by`, with a `side` label and a `row_no`."""
    head = df.orderBy(*order_by).limit(n).withColumn("side", F.lit("head"))
    tail = df.orderBy(*map(F.desc, order_by)).limit(n).withColumn("side", F.lit("tail"))
    row_no = F.row_number().over(Window.partitionBy("side").orderBy(*order_by))
    return head.unionByName(tail).select("side", row_no.alias("row_no"), *df.columns)


def summarize_series(panel: DataFrame) -> DataFrame:
    """Return one row with panel counts and ranges, and whether ids map 1:1 to store-item pairs."""
    keys = ("id", "store_id", "item_id")
    # Count distinct dates with 64-bit bitmaps to avoid keeping aggregation state for every row.
    epoch_day = F.unix_date("date")
    day_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.zeroifnull(epoch_day).bitwiseAND(63)
    )
    series_stats = (
        panel.groupBy(*keys, F.shiftright(epoch_day, 6), "demand")
        .agg(
            F.count("*").alias("n_rows"), F.bit_or(day_mask).alias("days"), *date_span()
        )
        .groupBy(*keys)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum(F.bit_count("days")).alias("n_days"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            F.min("demand").alias("min_demand"),
            F.max("demand").alias("max_demand"),
        )
    )
    n_pairs = F.count_distinct("store_id", "item_id")
    n_ids = F.count_distinct("id")
    return series_stats.agg(
        sum_or_zero("n_rows").alias("n_rows"),
        sum_or_zero("n_days").alias("n_distinct_rows"),
        n_pairs.alias("n_series"),
        n_ids.alias("n_ids"),
        ((n_pairs == F.count("*")) & (n_ids == F.count("*"))).alias("ids_match"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.min("min_demand").alias("min_demand"),
        F.max("max_demand").alias("max_demand"),
    )


def describe_days(wide_df: DataFrame) -> DataFrame:
    """Compute the exact count, mean, standard deviation, min, max and quartiles per day column.

    All statistics are derived from per-day histograms, so only distinct values are shuffled.
    """
    long_df = unpivot_days(wide_df).withColumnRenamed("demand", "value")
    histogram = long_df.groupBy("day_no", "value").agg(F.count("value").alias("n"))
    value = F.col("value").cast("decimal(10, 0)")
    n = F.col("n").cast("decimal(14, 0)")
    count, total = F.sum("n"), F.sum(value * n)
    # Decimals keep this subtraction exact; doubles would suffer catastrophic cancellation.
    variance_numerator = (F.sum(value * value * n) * count - total * total).cast(
        "double"
    )
    return (
        cumulative_counts(histogram, ["day_no"])
        .groupBy(day_label(F.col("day_no")).alias("day"))
        .agg(
            count.alias("n_values"),
            F.try_divide(total.cast("double"), count).alias("mean_units"),
            F.sqrt(F.try_divide(variance_numerator, count * (count - 1.0))).alias(
                "std_units"
            ),
            F.min("value").alias("min_units"),
            *(
                exact_quantile(percentile / 100).alias(f"p{percentile}")
                for percentile in (25, 50, 75)
            ),
            F.max("value").alias("max_units"),
        )
    )


def count_non_null_cells(wide_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count non-null values (`n_non_null`) and rows (`n_series`) per group and non-key column.

    Nulls are rare, so they are counted by column number and subtracted from the row count.
    Column number 0 is a sentinel used to count the rows.
    """
    value_cols = [name for name in wide_df.columns if name not in keys]
    null_exprs = (
        f"if({name} IS NULL, {n}, NULL)" for n, name in enumerate(value_cols, start=1)
    )
    column_names = F.split(F.lit(",".join(value_cols)), ",")
    n_series = F.element_at("counts", 0)
    n_nulls = F.zeroifnull(F.try_element_at("counts", F.col("position") + 1))
    return (
        wide_df.select(
            *keys,
            F.explode(F.array_compact(F.expr(f"array(0, {', '.join(null_exprs)})"))),
        )
        .groupBy(*keys, "col")
        .count()
        .groupBy(*keys)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("col", "count"))).alias("counts")
        )
        .select("*", n_series.alias("n_series"))
        .select("*", F.posexplode(column_names).alias("position", "column_name"))
        .select(
            *keys,
            "column_name",
            (F.col("n_series") - n_nulls).alias("n_non_null"),
            "n_series",
        )
    )


def count_stores_and_series(wide_df: DataFrame) -> DataFrame:
    """Count the stores and series for each `state_id`."""
    store_counts = wide_df.groupBy("state_id", "store_id").count()
    return store_counts.groupBy("state_id").agg(
        F.count("*").alias("state_stores"), F.sum("count").alias("state_series")
    )
