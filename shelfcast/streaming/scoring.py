"""Structured Streaming job for scoring forecast requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.models.tracking import ModelRegistry
from shelfcast.operators import scoring
from shelfcast.operators.requests import validate_requests
from shelfcast.plans.deployment import Deployment
from shelfcast.sources import files
from shelfcast.sources.literals import create_small_df
from shelfcast.sources.schemas import SCORE_REQUESTS
from shelfcast.sources.stored import StoredTable
from shelfcast.sources.tables import stream_table
from shelfcast.sources.workspace import resolve_output_dir, materialized
from shelfcast.streaming.batches import TriggerConfig, process_batches


def _get_pinned_version(
    deployment: Deployment, registry: ModelRegistry, data_dir: str, folder: str
) -> int:
    """Return the model version pinned for the stream in `folder`, pinning it on the first run."""
    spark = registry.spark
    path = f"{folder}/model.json"
    if not files.exists(spark, path):
        version = deployment.resolve(registry, data_dir)
        # Load the model first to avoid pinning a version that cannot be served.
        deployment.load_version(registry, version)
        files.create_json(
            spark, path, {"name": deployment.model_name, "version": version}
        )
    pinned = files.read_json(spark, path)
    name, version = pinned["name"], pinned["version"]
    if deployment.model_name != name or deployment.model_version not in (None, version):
        raise ValueError(
            f"{folder} is answered by {name}, version {version}; use a new output_dir"
        )
    return version


def stream_score_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    deployment: Deployment = Deployment(),
    pace: TriggerConfig = TriggerConfig(),
    output_dir: str | None = None,
) -> DataFrame:
    """Score each incoming request exactly once and return all forecasts produced so far.

    Duplicates can arrive arbitrarily late, so a watermark cannot safely evict IDs from the state
    store. Instead, each micro-batch is deduplicated against the stored replies in its request ID
    range. The model version is pinned on the stream's first run and stored with every reply.
    """
    registry = ModelRegistry(spark, resolve_output_dir(spark, output_dir))
    folder = f"{registry.folder}/streamed_replies"
    version = _get_pinned_version(deployment, registry, data_dir, folder)
    model = deployment.load_version(registry, version)
    replies_table = StoredTable(spark, f"{folder}/replies")

    def score_batch(validated_df: DataFrame) -> DataFrame:
        scored_df = scoring.score_requests(validated_df, model.forecast)
        return scored_df.withColumn("model_version", F.lit(version))

    def handle_batch(batch_df: DataFrame, _batch_id: int) -> None:
        requests_df = batch_df.select("request_id", "body").distinct()
        if replies_table.exists():
            id_range = batch_df.agg(F.min("request_id"), F.max("request_id")).first()
            existing_df = replies_table.read().filter(
                F.col("request_id").between(*id_range)
            )
            requests_df = requests_df.join(existing_df, "request_id", "left_anti")
        with materialized(validate_requests(requests_df).drop("body")) as validated_df:
            replies_table.append(score_batch(validated_df))

    stream_df = stream_table(spark, data_dir, "score_requests", pace.files_per_batch)
    process_batches(stream_df, handle_batch, folder, pace)
    if not replies_table.exists():
        return scoring.explode_predictions(
            score_batch(validate_requests(create_small_df(spark, [], SCORE_REQUESTS)))
        )
    return scoring.explode_predictions(replies_table.read())
