"""Jobs that encode and decode the scoring service's JSON messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.defaults import HORIZON
from shelfcast.operators.panel import fill_null_events
from shelfcast.operators.replies import decode_replies
from shelfcast.operators.requests import (
    validate_requests,
    encode_requests,
    explode_request_records,
)
from shelfcast.operators.splits import is_after
from shelfcast.plans.inputs import panel_cutoff, read_panel
from shelfcast.sources.stored import store
from shelfcast.sources.tables import read_requests, read_table
from shelfcast.sources.workspace import resolve_output_dir, materialize


def parse_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid requests into typed records, with any actuals in a separate column."""
    return explode_request_records(validate_requests(read_requests(spark, data_dir)))


def reject_score_requests(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Quarantine requests that fail schema validation, with the reason and the invalid record."""
    validated = validate_requests(read_requests(spark, data_dir))
    rejected = validated.filter(F.isnotnull("reason")).drop("records")
    return store(
        rejected, f"{resolve_output_dir(spark, output_dir)}/rejected_requests"
    ).drop("body")


def encode_score_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    horizon: int = HORIZON,
    output_dir: str | None = None,
) -> DataFrame:
    """Serialize each series' holdout rows into a request and write the requests as JSON Lines."""
    holdout = read_panel(spark, data_dir).filter(
        is_after(panel_cutoff(spark, data_dir, horizon))
    )
    requests = materialize(encode_requests(fill_null_events(holdout)))
    requests_path = f"{resolve_output_dir(spark, output_dir)}/requests"
    store(requests.select(F.col("body").alias("value")), requests_path, "text")
    return requests


def decode_score_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse replies into forecast rows, retaining error replies and malformed bodies."""
    replies = read_table(spark, data_dir, "score_replies").select("reply_id", "body")
    return decode_replies(replies.distinct())
