"""Experiment tracking: a log of training runs and metrics, and a model registry.

The tables share the schemas of the source tables `training_runs`, `run_metrics` and
`model_registry`, so the jobs that analyse those tables also work on a training job's output folder.
"""

import datetime as dt
import hashlib
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, field
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast.operators.runs import COMPLETED, SCORE_METRICS
from shelfcast.sources import schemas
from shelfcast.sources.literals import create_small_df
from shelfcast.sources.stored import StoredTable
from shelfcast.sources.workspace import make_unique_path


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.UTC).replace(tzinfo=None)


def stable_id(*parts: object) -> int:
    """Hash `parts` into a deterministic ID that is stable across restarts."""
    return int.from_bytes(hashlib.sha256(repr(parts).encode()).digest()[:7])


def new_id() -> int:
    return stable_id(uuid.uuid4())


def fingerprint(df: DataFrame) -> int:
    """Return an order-independent hash of distinct rows. Work resumes only if the hash matches."""
    return stable_id(*df.agg(F.count("*"), F.bit_xor(F.xxhash64(*df.columns))).first())


def _read_or_empty(table: StoredTable, schema: StructType) -> DataFrame:
    return table.read() if table.exists() else create_small_df(table.spark, [], schema)


class Metric(NamedTuple):
    """A metric value to log. `step` is set only for metric series, such as a learning curve."""

    metric_name: str
    metric_value: float | None
    step: int | None = None


@dataclass(frozen=True)
class Run:
    """Metadata available at the start of a training run."""

    run_id: int
    search_id: int
    experiment: str
    search_kind: str
    algorithm: str
    arguments: Sequence[str] = ()
    started_at: dt.datetime = field(default_factory=utc_now)

    def score(self, nrmse: float | None) -> Metric:
        """Return the NRMSE as a metric named according to the run's search kind."""
        return Metric(SCORE_METRICS[self.search_kind], nrmse)


class RunResult(NamedTuple):
    """A completed run with its metrics and optional model path."""

    run: Run
    metrics: Iterable[Metric]
    model_path: str | None = None


class RunLog:
    """A thread-safe log of completed runs and their metrics."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._runs = StoredTable(spark, f"{folder}/training_runs")
        self._metrics = StoredTable(spark, f"{folder}/run_metrics")

    def finish(
        self, run: Run, metrics: Iterable[Metric], model_path: str | None = None
    ) -> None:
        self.finish_all([RunResult(run, metrics, model_path)])

    def finish_all(self, results: Sequence[RunResult]) -> None:
        """Upsert runs and their metrics. Run rows are written last and mark the runs complete."""
        now = utc_now()
        metric_rows = (
            {
                "log_id": stable_id(run.run_id, index),
                "run_id": run.run_id,
                "logged_at": now,
            }
            | metric._asdict()
            for run, metrics, _ in results
            for index, metric in enumerate(metrics)
        )
        run_rows = (
            {
                **asdict(run),
                "status": COMPLETED,
                "ended_at": now,
                "model_path": model_path,
            }
            for run, _, model_path in results
        )
        self._metrics.upsert(
            create_small_df(self.spark, metric_rows, schemas.RUN_METRICS), ["run_id"]
        )
        self._runs.upsert(
            create_small_df(self.spark, run_rows, schemas.TRAINING_RUNS), ["run_id"]
        )

    def runs(self) -> DataFrame:
        return _read_or_empty(self._runs, schemas.TRAINING_RUNS)

    def metrics(self) -> DataFrame:
        return _read_or_empty(self._metrics, schemas.RUN_METRICS)


class Saveable(Protocol):
    def save(self, folder: str) -> None: ...


class ModelRegistry:
    """A registry of named, versioned models. A model is fully saved before it is registered."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.table = StoredTable(spark, f"{folder}/model_registry")

    def versions(self, name: str) -> DataFrame:
        return _read_or_empty(self.table, schemas.MODEL_REGISTRY).filter(
            F.col("model_name") == name
        )

    def latest_version(self, name: str) -> int | None:
        return self.versions(name).agg(F.max("model_version")).first()[0]

    def has_run(self, name: str, run_id: int) -> bool:
        return not self.versions(name).filter(F.col("run_id") == run_id).isEmpty()

    def save(self, model: Saveable) -> str:
        """Save a model in a new folder, and return its path."""
        path = make_unique_path(f"{self.folder}/models", "model")
        model.save(path)
        return path

    def register(
        self, name: str, path: str, description: str, run_id: int | None = None
    ) -> int:
        """Register a saved model as the next version of `name`. Idempotent for a given `run_id`."""
        run_version = F.when(F.col("run_id") == run_id, F.col("model_version"))
        existing, latest = (
            self.versions(name).agg(F.max(run_version), F.max("model_version")).first()
        )
        if existing is not None:
            return existing
        row = {
            "model_name": name,
            "model_version": (latest or 0) + 1,
            "run_id": run_id,
            "model_path": path,
            "description": description,
            "registered_at": utc_now(),
        }
        self.table.append(create_small_df(self.spark, [row], schemas.MODEL_REGISTRY))
        return row["model_version"]

    def path_of(self, name: str, version: int | None = None) -> str:
        """Return the path of a model version, defaulting to the latest."""
        versions_df = self.versions(name)
        if version is not None:
            versions_df = versions_df.filter(F.col("model_version") == version)
        row = versions_df.orderBy(F.desc("model_version")).first()
        if row is None:
            raise LookupError(
                f"{self.folder} has no model {name!r}, version {version or 'any'}"
            )
        return row.model_path
