"""Encode and decode scoring responses.

A response holds either two parallel arrays, `{"forecast": [...], "index": [...]}`, or an error.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions import json_values
from shelfcast.functions.dates import from_epoch_millis, to_epoch_millis
from shelfcast.functions.json_values import cast_if_type_matches
from shelfcast.functions.text import prevent_pushdown
from shelfcast.sources.schemas import DOUBLE, LONG, TEXT

_ENTRY_TYPE = json_values.object_type("date", "item_id", "store_id")
_BODY_TYPE = (
    f"struct<error: variant, forecast: array<variant>, index: array<{_ENTRY_TYPE}>>"
)


def forecast_reply(predictions: Column) -> Column:
    """Build a JSON response from an array of (`forecast`, `date`, `item_id`, `store_id`) structs."""

    def build_index_entry(prediction: Column) -> Column:
        date = to_epoch_millis(prediction["date"]).alias("date")
        return F.struct(
            date, *(prediction[name].alias(name) for name in ("item_id", "store_id"))
        )

    index = F.transform(predictions, build_index_entry)
    return F.to_json(
        F.struct(predictions["forecast"].alias("forecast"), index.alias("index"))
    )


def error_reply(message: Column) -> Column:
    return F.to_json(F.struct(message.alias("error")))


def decode_replies(responses: DataFrame) -> DataFrame:
    """Parse and explode each response `body` into forecast rows with a 1-based `record_no`.

    Forecast rows have `status` `ok`. An error response yields one `error` row with its `message`,
    and any other body one `malformed` row; both have `record_no` 0. Empty arrays yield no rows.
    """
    json_values.allow_repeated_fields(responses.sparkSession)
    parsed = F.col("_parsed")
    index_entry = F.col("_pair.index")
    forecast = parsed["forecast"].alias("forecast")
    index = parsed["index"].alias("index")
    status = (
        F.when(F.isnotnull("message"), "error")
        .when(F.array_size(forecast) == F.array_size(index), "ok")
        .otherwise("malformed")
    )
    pairs = F.when(F.col("status") == "ok", F.arrays_zip(forecast, index))
    keep_cols = [name for name in responses.columns if name != "body"]
    return (
        responses.withColumn(
            "_parsed",
            prevent_pushdown(json_values.parse_object(F.col("body"), _BODY_TYPE)),
        )
        .withColumn("message", cast_if_type_matches(parsed["error"], TEXT))
        .withColumn("status", status)
        .select(
            *keep_cols,
            "status",
            "message",
            F.posexplode_outer(pairs).alias("_position", "_pair"),
        )
        .filter(F.isnotnull("_position") | (F.col("status") != "ok"))
        .select(
            *keep_cols,
            F.coalesce(F.col("_position") + 1, F.lit(0)).alias("record_no"),
            "status",
            from_epoch_millis(cast_if_type_matches(index_entry["date"], LONG)).alias(
                "date"
            ),
            cast_if_type_matches(index_entry["item_id"], TEXT).alias("item_id"),
            cast_if_type_matches(index_entry["store_id"], TEXT).alias("store_id"),
            cast_if_type_matches(F.col("_pair.forecast"), DOUBLE).alias("forecast"),
            "message",
        )
    )
