"""The shared working directory for intermediate results and, by default, job output."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from shelfcast.sources.files import TemporaryFolder

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that the cluster names in `spark.checkpoint.dir`.

    Only a local session may leave it unset. A temporary folder would not be the same folder on two
    machines, nor outlive the loss of one.
    """
    checkpoint_dir = (
        spark.conf.get(_CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="shelfcast-"))
    return spark.sparkContext.getCheckpointDir()


def make_unique_path(parent_dir: str, prefix: str) -> str:
    """Return a unique path under `parent_dir`."""
    return f"{parent_dir}/{prefix}-{uuid.uuid4().hex[:16]}"


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir` if given, otherwise a unique path under the checkpoint directory."""
    if output_dir:
        return output_dir.rstrip("/")
    return make_unique_path(get_checkpoint_dir(spark), "shelfcast")


def enable_checkpoints(spark: SparkSession) -> None:
    """Ensure that checkpoints, including MLlib's, are written to the shared directory."""
    checkpoint_dir = get_checkpoint_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to shared storage, so they are computed once and survive executor loss."""
    enable_checkpoints(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_parquet(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as Parquet, which is much smaller than a checkpoint for a long panel."""
    spark = rows.sparkSession
    path = make_unique_path(get_checkpoint_dir(spark), "columns")
    rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize `rows` and delete the files on exit, so long-running streams don't leak them."""
    spark = rows.sparkSession
    temp_dir = TemporaryFolder(spark, get_checkpoint_dir(spark), "scratch-")
    try:
        rows.write.parquet(temp_dir.path)
        yield spark.read.schema(rows.schema).parquet(temp_dir.path)
    finally:
        temp_dir.delete()
