"""Validate, parse and encode scoring requests.

A request has the form `{"data": [record, ...]}`, where each record is a panel row without demand.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from shelfcast.functions import json_values
from shelfcast.functions.text import iso_date, prevent_pushdown
from shelfcast.operators.splits import date_span
from shelfcast.sources.schemas import DOUBLE, SCORE_RECORD

# Callers may include observed demand. It is treated as an actual, never as a model input.
KNOWN_ACTUAL = "y_query"

_FIELDS = [*SCORE_RECORD, StructField(KNOWN_ACTUAL, DOUBLE)]
_REQUIRED = ("store_id", "item_id", "date")
_BODY_TYPE = (
    f"struct<data: array<{json_values.object_type(*(f.name for f in _FIELDS))}>>"
)


def _parse_record(record: Column) -> Column:
    """Return a struct of the raw record (`written`) and typed `values` (null on type mismatch)."""
    typed_values = (
        json_values.cast_if_type_matches(record[f.name], f.dataType).alias(f.name)
        for f in _FIELDS
    )
    return F.struct(record.alias("written"), F.struct(*typed_values).alias("values"))


def _first_validation_error(record: Column) -> Column:
    """Return the first validation error for a record from `_parse_record`, or null if valid."""
    raw_values = record["written"]
    typed_values = record["values"]
    missing_by_field = {
        field.name: json_values.is_missing(raw_values[field.name]) for field in _FIELDS
    }
    type_mismatches = (
        typed_values[name].isNull() & ~is_missing
        for name, is_missing in missing_by_field.items()
    )
    return (
        F.when(
            reduce(or_, (missing_by_field[name] for name in _REQUIRED)), "missing_key"
        )
        .when(reduce(or_, type_mismatches), "bad_type")
        .when(iso_date(typed_values["date"]).isNull(), "bad_date")
    )


def validate_requests(requests: DataFrame) -> DataFrame:
    """Validate each request `body` against the input schema, without a shuffle.

    Valid requests have parsed `records` and a null `reason`. Otherwise `reason` is `not_json`,
    `no_data`, or the first invalid record's error: `missing_key`, `bad_type` or `bad_date`. For
    record-level errors, `record_no` is that record's position among the request's `n_records`.
    """
    json_values.allow_repeated_fields(requests.sparkSession)
    parsed = F.col("_parsed")
    errors = F.col("_faults")
    n_records = F.nullif(F.array_size(parsed["data"]), F.lit(0))
    reason = (
        F.when(parsed.isNull(), "not_json")
        .when(n_records.isNull(), "no_data")
        .otherwise(F.get(F.array_compact(errors), 0))
    )
    return (
        requests.withColumn(
            "_parsed",
            prevent_pushdown(json_values.parse_object(F.col("body"), _BODY_TYPE)),
        )
        .withColumn(
            "_records", prevent_pushdown(F.transform(parsed["data"], _parse_record))
        )
        .withColumn(
            "_faults",
            prevent_pushdown(F.transform("_records", _first_validation_error)),
        )
        .withColumn("reason", reason)
        .select(
            *requests.columns,
            "reason",
            F.nullif(F.array_position(errors, F.col("reason")), F.lit(0))
            .cast("int")
            .alias("record_no"),
            n_records.alias("n_records"),
            F.when(F.isnull("reason"), F.col("_records.values")).alias("records"),
        )
    )


def explode_request_records(
    validated_df: DataFrame, keep_cols: Sequence[str] = ("request_id",)
) -> DataFrame:
    """Explode valid requests into typed records with a 1-based `record_no`."""
    return (
        validated_df.select(
            *keep_cols, F.posexplode("records").alias("position", "record")
        )
        .select(*keep_cols, (F.col("position") + 1).alias("record_no"), "record.*")
        .withColumn("date", F.col("date").cast("date"))
    )


def encode_requests(df: DataFrame) -> DataFrame:
    """Serialize each series' rows, one per horizon day, into a single JSON request `body`."""
    dated_record = F.struct("date", F.struct(*SCORE_RECORD.names).alias("record"))
    sorted_records = F.sort_array(F.collect_list(dated_record))["record"]
    options = {"ignoreNullFields": "false", "dateFormat": "yyyy-MM-dd"}
    return df.groupBy("id").agg(
        F.count("*").cast("int").alias("n_records"),
        F.count_if(F.isnull("sell_price")).cast("int").alias("n_unpriced"),
        *date_span(),
        F.to_json(F.struct(sorted_records.alias("data")), options).alias("body"),
    )
