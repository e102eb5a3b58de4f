"""Helpers for running NumPy and Arrow code in Spark tasks on a few megabytes of text at a time.

Spark sizes Arrow batches for data transfer. Code that allocates several arrays per byte or word
needs smaller slices to keep memory usage independent of the text lengths in a batch.

Unless the session already sets an Arrow batch size, these helpers also lower it to `SLICE_SIZE`,
because each batch is copied off-heap several times in both the JVM and the Python worker. Batch
size does not affect results.
"""

from collections.abc import Callable, Iterable, Iterator
from importlib import import_module
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_SIZE = 2 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def _iter_slices(values: pa.Array) -> Iterator[slice]:
    """Yield slices of rows that start in the same block of `SLICE_SIZE` bytes or list elements."""
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    starts = sizes_to_bounds(length_func(values).fill_null(0).to_numpy())[:-1]
    split_points = np.flatnonzero(np.diff(starts // SLICE_SIZE)) + 1
    return (
        slice(*bounds) for bounds in pairwise([0, *split_points.tolist(), len(values)])
    )


def _configure_session(spark: SparkSession) -> None:
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, str(SLICE_SIZE))
    # Pickle by value so executors don't need this package installed. Task code must reference
    # functions directly: referencing one of the package's modules would serialize all of it.
    cloudpickle.register_pickle_by_value(import_module("shelfcast"))


def make_arrow_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Wrap `func` as an Arrow UDF that runs on slices sized by its first input array."""

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        results = (
            func(*(column[row_slice] for column in columns))
            for row_slice in _iter_slices(columns[0])
        )
        return pa.concat_arrays(list(results))

    _configure_session(SparkSession.active())
    return F.arrow_udf(apply_in_slices, return_type)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[dict]],
    schema: str,
) -> DataFrame:
    """Apply `func` to each partition's Arrow batches. It yields column dicts matching `schema`."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches):
        for columns in func(batches):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)
        # Python workers are reused across tasks and would otherwise hold peak memory while idle.
        pa.default_memory_pool().release_unused()

    _configure_session(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def split_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches to limit the amount of `text` in each. Individual texts are never split."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in _iter_slices(batch["text"])
    )


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and each text's bounds, treating nulls as empty."""
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array whose element `i` is `values[bounds[i]:bounds[i + 1]]`."""
    offsets = (bounds * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def get_segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each segment of `values` along the first axis. Empty segments sum to 0."""
    non_empty = np.diff(bounds) > 0
    sums = np.zeros(
        (len(non_empty), *values.shape[1:]), np.result_type(values, np.int64)
    )
    sums[non_empty] = np.add.reduceat(values, bounds[:-1][non_empty], dtype=sums.dtype)
    return sums
