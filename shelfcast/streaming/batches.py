"""Run a streaming query with a `foreachBatch` handler."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class TriggerConfig:
    """The maximum files per micro-batch and an optional polling interval.

    Without `poll_seconds`, the query stops once all available files are processed.
    """

    files_per_batch: int = 1000
    poll_seconds: int | None = None


def process_batches(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    job_dir: str,
    trigger: TriggerConfig,
) -> None:
    """Pass every micro-batch to `handler`, checkpointing under `job_dir`.

    After a restart, the in-flight batch is replayed with the same batch ID, so the handler must be
    idempotent.
    """
    writer = stream.writeStream.foreachBatch(handler)
    writer = writer.option("checkpointLocation", f"{job_dir}/progress")
    if trigger.poll_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{trigger.poll_seconds} seconds")
    query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
