"""Spark session setup for the CLI, and helpers that work with any session."""

import threading
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These settings only affect performance and cleanup; no result depends on them.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. `master` defaults to the one passed to `spark-submit`."""
    builder = SparkSession.builder.appName("shelfcast")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def run_concurrently[T, R](
    spark: SparkSession, func: Callable[[T], R], items: Iterable[T], at_once: int
) -> list[R]:
    """Call `func` on each item in up to `at_once` threads, so the Spark jobs run concurrently."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def run_with_timeout(
    spark: SparkSession, func: Callable[[], None], timeout_seconds: float
) -> bool:
    """Call `func`, cancel its Spark jobs on timeout, and return whether it completed.

    `func` is not called if `timeout_seconds` is zero or negative.
    """
    if timeout_seconds <= 0:
        return False
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    finished = threading.Event()
    timed_out = threading.Event()

    def cancel_on_timeout() -> None:
        # Cancel repeatedly, since `func` may be between two jobs when the timeout expires.
        while not finished.wait(0.05 if timed_out.is_set() else timeout_seconds):
            timed_out.set()
            sc.cancelJobsWithTag(tag)

    sc.addJobTag(tag)
    threading.Thread(target=cancel_on_timeout, daemon=True).start()
    try:
        func()
    except Exception:
        if not timed_out.is_set():
            raise
        return False
    finally:
        finished.set()
        sc.removeJobTag(tag)
    return True
