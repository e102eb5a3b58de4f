"""Score requests with a caller-supplied forecasting function."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.replies import error_reply, forecast_reply
from shelfcast.operators.requests import KNOWN_ACTUAL, explode_request_records

_PREDICTION_FIELDS = ("record_no", "store_id", "item_id", "date", "forecast")


def score_requests(
    validated_df: DataFrame, forecast_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return one row per request with its `status`, predictions (`answers`) and JSON `reply`.

    `forecast_fn` must add two columns to the records: `forecast`, and `refusal`, the reason a
    record cannot be scored (null if it can). The status is `invalid` if schema validation failed,
    `unscorable` if any record was rejected, and `ok` otherwise. `validated_df` is read twice and
    should be materialized.
    """
    predictions = forecast_fn(explode_request_records(validated_df).drop(KNOWN_ACTUAL))
    rejected_record_no = F.when(F.isnotnull("refusal"), F.col("record_no"))
    error_message = F.concat_ws(" in record ", "refusal", "record_no")
    # Each group is a single request, so the collected list is bounded by the source row's size.
    scored_df = (
        predictions.groupBy("request_id")
        .agg(
            F.sort_array(F.collect_list(F.struct(*_PREDICTION_FIELDS))).alias(
                "answers"
            ),
            F.min_by(error_message, rejected_record_no).alias("error"),
        )
        .withColumn("status", F.when(F.isnull("error"), "ok").otherwise("unscorable"))
    )
    invalid_df = validated_df.filter(F.isnotnull("reason")).select(
        "request_id",
        F.lit("invalid").alias("status"),
        F.concat_ws(" in record ", "reason", "record_no").alias("error"),
    )
    is_ok = F.col("status") == "ok"
    response = F.when(is_ok, forecast_reply(F.col("answers"))).otherwise(
        error_reply(F.col("error"))
    )
    return scored_df.unionByName(invalid_df, allowMissingColumns=True).select(
        "request_id",
        "status",
        F.when(is_ok, F.size("answers")).otherwise(0).alias("n_forecasts"),
        response.alias("reply"),
        F.when(is_ok, F.col("answers")).alias("answers"),
    )


def explode_predictions(scored_df: DataFrame) -> DataFrame:
    """Return one row per prediction. A request with none yields one row with `record_no` 0."""
    return (
        scored_df.select("request_id", "status", F.inline_outer("answers"))
        .fillna({"record_no": 0})
        .select("request_id", "record_no", "status", *_PREDICTION_FIELDS[1:])
    )


def known_actuals(validated_df: DataFrame) -> DataFrame:
    """Return the actual demand values that callers included in valid requests."""
    records = explode_request_records(validated_df).filter(F.isnotnull(KNOWN_ACTUAL))
    return records.select(
        "request_id", "record_no", "store_id", "item_id", "date", KNOWN_ACTUAL
    )
