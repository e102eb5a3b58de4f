"""Validation, parsing and type inference for input CSV files, loaded as one row per text line."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DoubleType, IntegralType, NumericType

from shelfcast.functions.numeric import sum_or_zero
from shelfcast.functions.text import (
    csv_fields,
    is_decimal,
    is_integer,
    iso_date,
    prevent_pushdown,
)
from shelfcast.operators.ordering import first_row_per_group
from shelfcast.operators.splits import date_span
from shelfcast.sources.datasets import training_file_names
from shelfcast.sources.schemas import DEMAND_PANEL
from shelfcast.sources.workspace import materialize

FILE_KEYS = ("folder", "file_name")
_HEADER_LINE = 1


def _split_lines(lines_df: DataFrame) -> DataFrame:
    """Split non-empty lines into `fields`, after stripping any trailing CR and header BOM."""
    text = F.regexp_replace("line", r"\r\z", "")
    header = F.regexp_replace(text, r"\A\uFEFF", "")
    text = F.when(F.col("line_no") == _HEADER_LINE, header).otherwise(text)
    return (
        lines_df.withColumn("_text", prevent_pushdown(text))
        .filter(F.col("_text") != "")
        .withColumn("fields", prevent_pushdown(csv_fields(F.col("_text"))))
        .drop("_text")
    )


def _parse_as_type(text: Column, data_type: DataType) -> Column:
    """Strictly parse `text` as `data_type`, returning null if it is invalid."""
    if isinstance(data_type, DateType):
        return iso_date(text)
    if isinstance(data_type, IntegralType):
        return F.when(is_integer(text), text.try_cast(data_type))
    if isinstance(data_type, DoubleType):
        return F.when(is_decimal(text), text.try_cast(data_type))
    return text


def validate_panel_lines(lines_df: DataFrame) -> DataFrame:
    """Add `status` and the typed panel columns to every data line.

    The status is `ok`, or the first of `bad_shape`, `missing_key`, `bad_date` and `bad_number` that
    applies. The panel columns are null unless the status is `ok`.
    """
    raw_values = {
        field.name: F.nullif(F.get("fields", position), F.lit(""))
        for position, field in enumerate(DEMAND_PANEL)
    }
    parsed = F.struct(
        *(
            _parse_as_type(raw_values[f.name], f.dataType).alias(f.name)
            for f in DEMAND_PANEL
        )
    )
    values = F.col("values")
    numeric_parse_failures = (
        raw_values[field.name].isNotNull() & values[field.name].isNull()
        for field in DEMAND_PANEL
        if isinstance(field.dataType, NumericType)
    )
    status = (
        F.when(
            F.isnull("fields") | (F.size("fields") != len(DEMAND_PANEL)), "bad_shape"
        )
        .when(raw_values["id"].isNull() | raw_values["date"].isNull(), "missing_key")
        .when(values["date"].isNull(), "bad_date")
        .when(reduce(or_, numeric_parse_failures), "bad_number")
        .otherwise("ok")
    )
    return (
        _split_lines(lines_df.filter(F.col("line_no") != _HEADER_LINE))
        .withColumn("values", prevent_pushdown(parsed))
        .withColumn("status", prevent_pushdown(status))
        .withColumn("values", F.when(F.col("status") == "ok", values))
        .select(*lines_df.columns, "status", "values.*")
    )


def infer_column_types(lines_df: DataFrame) -> DataFrame:
    """Infer each column's narrowest type per file, and count its empty and non-empty values."""
    column_keys = (*FILE_KEYS, "n_fields", "position")

    def explode_fields(df: DataFrame, name: str) -> DataFrame:
        n_fields = F.size("fields").alias("n_fields")
        return df.select(
            *FILE_KEYS, n_fields, F.posexplode("fields").alias("position", name)
        )

    header_lines_df = _split_lines(lines_df.filter(F.col("line_no") == _HEADER_LINE))
    header_df = first_row_per_group(
        header_lines_df.filter(F.isnotnull("fields")), FILE_KEYS, ["line_id"]
    )
    text = F.col("text")
    is_empty = text == ""
    inferred_type = (
        F.when(F.bool_and(is_empty), "empty")
        .when(F.bool_and(is_empty | is_integer(text)), "integer")
        .when(F.bool_and(is_empty | is_decimal(text)), "float")
        .when(F.bool_and(is_empty | iso_date(text).isNotNull()), "date")
        .otherwise("string")
    )
    # Pre-aggregate for every field count before joining to the header, so that a file of any
    # size contributes only a few rows to the join.
    column_stats_df = (
        explode_fields(
            _split_lines(lines_df.filter(F.col("line_no") != _HEADER_LINE)), "text"
        )
        .groupBy(*column_keys)
        .agg(
            inferred_type.alias("inferred_type"),
            F.count_if(~is_empty).alias("n_values"),
            F.count_if(is_empty).alias("n_empty"),
        )
    )
    return (
        explode_fields(header_df, "column_name")
        .join(column_stats_df, list(column_keys), "left")
        .fillna({"inferred_type": "empty", "n_values": 0, "n_empty": 0})
        .withColumn("column_no", F.col("position") + 1)
        .select(
            *FILE_KEYS,
            "column_no",
            "column_name",
            "inferred_type",
            "n_values",
            "n_empty",
        )
    )


def choose_training_files(lines_df: DataFrame, round_no: int) -> DataFrame:
    """Return the training `file_name` for each `folder`, or null if it has none."""
    file_name = F.col("file_name")
    matches = (
        F.when(F.bool_or(file_name == name), name)
        for name in training_file_names(round_no)
    )
    return lines_df.groupBy("folder").agg(F.coalesce(*matches).alias("file_name"))


def summarize_files(validated_df: DataFrame, horizon: int) -> DataFrame:
    """Return each file's row and series counts, date range, and row count in its last horizon."""
    df = materialize(validated_df.select(*FILE_KEYS, "id", "date"))
    # Rejected lines have a null date. Pre-aggregate so the window processes only one row per day.
    age = F.datediff(F.max("date").over(Window.partitionBy(*FILE_KEYS)), "date")
    daily_counts_df = df.groupBy(*FILE_KEYS, "date").count().withColumn("age", age)

    def count_lines_if(condition: Column) -> Column:
        return sum_or_zero(F.when(condition, F.col("count")))

    file_stats_df = daily_counts_df.groupBy(*FILE_KEYS).agg(
        count_lines_if(F.isnotnull("date")).alias("n_rows"),
        count_lines_if(F.isnull("date")).alias("n_rejected"),
        *date_span(),
        count_lines_if(F.col("age") < horizon).alias("n_validation"),
    )
    series_counts_df = df.groupBy(*FILE_KEYS).agg(
        F.count_distinct("id").alias("n_series")
    )
    return file_stats_df.join(series_counts_df, list(FILE_KEYS)).select(
        *FILE_KEYS,
        "n_rows",
        "n_rejected",
        "n_series",
        "first_date",
        "last_date",
        "n_validation",
    )
