"""Word shingling, and global shingle frequencies for ordering shingles rarest first."""

from collections import defaultdict
from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from shelfcast.llm.batches import make_arrow_udf, map_partitions, split_text_batches
from shelfcast.llm.words import SpanHashes, Words, mix_hash64

# Number of counters per band. A single task sums each band across all partitions.
_BAND_SIZE = 1 << 16


def shingle_sets(texts: pa.Array, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingles of `shingle_size` words as sorted 64-bit hashes.

    ASCII letters are lowercased. A shorter text has one shingle; a null or blank text has none.
    """
    words = Words.of(pc.ascii_lower(texts))
    starts = np.arange(len(words.codes))
    ends = np.minimum(
        starts + shingle_size, np.repeat(words.bounds[1:], np.diff(words.bounds))
    )
    hashes = mix_hash64(SpanHashes(words.hashes()).of(starts, ends)).view(np.int64)
    for start, end in pairwise(words.bounds.tolist()):
        shingles = np.sort(
            hashes[start : min(end, max(start + 1, end - shingle_size + 1))]
        )
        is_duplicate = shingles[1:] == shingles[:-1]
        yield (
            np.delete(shingles, is_duplicate.nonzero())
            if is_duplicate.any()
            else shingles
        )


def meets_jaccard_threshold(
    left: Column, right: Column, shingle_size: int, threshold: Fraction
) -> Column:
    """Return whether the Jaccard similarity of two texts' shingle sets is at least `threshold`."""

    def is_similar(a: np.ndarray, b: np.ndarray) -> bool:
        n_common = len(np.intersect1d(a, b, assume_unique=True))
        return n_common > 0 and n_common >= threshold * (len(a) + len(b) - n_common)

    def compare_batch(*columns: pa.Array) -> pa.Array:
        sets = (shingle_sets(texts, shingle_size) for texts in columns)
        return pa.array(map(is_similar, *sets), pa.bool_())

    return make_arrow_udf(compare_batch, "boolean")(left, right)


def count_shingles(
    documents: DataFrame, shingle_size: int, counter_bits: int
) -> np.ndarray:
    """Count shingle document frequencies, bucketed by the low `counter_bits` bits of the hash.

    All documents are counted, but the result has a fixed size. Each counter is roughly the
    background noise from collisions plus the frequency of any common shingle in its bucket.
    """
    n_counters = 1 << counter_bits

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        counters = np.zeros(n_counters, np.uint32)
        for batch in split_text_batches(batches):
            shingles = np.concatenate(list(shingle_sets(batch["text"], shingle_size)))
            np.add.at(counters, shingles & (n_counters - 1), np.uint32(1))
        for start in range(0, n_counters, _BAND_SIZE) if counters.any() else ():
            # Group bytes by significance so that small counts compress well.
            byte_planes = (
                counters[start : start + _BAND_SIZE].view(np.uint8).reshape(-1, 4).T
            )
            yield {"start": [start], "counts": [byte_planes.tobytes()]}

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        totals = defaultdict(lambda: np.zeros(min(_BAND_SIZE, n_counters), np.int64))
        for batch in batches:
            for start, counts in zip(batch["start"].to_pylist(), batch["counts"]):
                byte_planes = np.frombuffer(counts.as_buffer(), np.uint8).reshape(4, -1)
                totals[start] += byte_planes.T.ravel().view(np.uint32)
        for start, counts in totals.items():
            yield {"start": [start], "counts": [counts.astype(np.float32).tobytes()]}

    schema = "start long, counts binary"
    bands = map_partitions(documents.select("text"), count_partition, schema)
    counters = np.zeros(n_counters, np.float32)
    for start, counts in map_partitions(
        bands.repartition("start"), merge_counts, schema
    ).collect():
        counters[start : start + _BAND_SIZE] = np.frombuffer(counts, np.float32)
    return counters
