"""Similarity digests built from a text's statistically improbable features (Roussev, 2010).

Each window of `WINDOW_SIZE` bytes is ranked by how rare its entropy score is in the corpus. A
window is selected as a feature if it is the rarest in enough of the neighbourhoods that contain it,
so selection depends only on nearby bytes and is unaffected by edits elsewhere. A digest is a
sequence of Bloom filters holding these features. Two digests are compared by their bit overlap in
excess of chance.

Digests are comparable only if they were computed with the same `Fingerprinter`.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.batches import (
    binary_array,
    sizes_to_bounds,
    make_arrow_udf,
    map_partitions,
    split_text_batches,
    utf8_bytes,
)
from shelfcast.llm.words import mix_hash64

# Bytes per feature, and windows per neighbourhood. Must be a power of two.
WINDOW_SIZE = 32
MIN_POPULARITY = 8

# Entropy is scored from 0 to 1000. The valid range excludes padding (low) and alphabets (high).
_MAX_ENTROPY_SCORE = 1000
_VALID_SCORE_RANGE = range(101, 991)
_INVALID_SCORE = _MAX_ENTROPY_SCORE + 1

FILTER_BYTES = 256
FEATURES_PER_FILTER = 160
_FILTER_BITS = 8 * FILTER_BYTES
_ADDRESS_BITS = 11
_BITS_PER_FEATURE = 5

# Overlap must exceed the mean for unrelated filters by this many standard deviations to count.
_NOISE_STDDEVS = 3

# Windows processed per chunk, sized to fit in the CPU cache.
_CHUNK_SIZE = 1 << 16
_PLACE_BITS, _FRACTION_BITS = 20, 10


def _build_entropy_deltas() -> np.ndarray:
    """Return the fixed-point score decrease from adding a byte already in the window `n` times.

    Integers keep the running total exact, so a score never depends on the text before its window.
    """
    counts = np.arange(1, WINDOW_SIZE + 1)
    terms = counts * np.log2(counts) / (WINDOW_SIZE * math.log2(WINDOW_SIZE))
    return np.diff(
        np.round(terms * (_MAX_ENTROPY_SCORE << _FRACTION_BITS)), prepend=0
    ).astype(np.int32)


def _score_chunk(data: np.ndarray) -> np.ndarray:
    matches_before, matches_after = np.zeros((2, len(data)), np.uint8)
    for distance in range(1, WINDOW_SIZE):
        matches = (data[distance:] == data[:-distance]).view(np.uint8)
        matches_before[distance:] += matches
        matches_after[:-distance] += matches
    deltas = _build_entropy_deltas()
    changes = deltas.take(matches_before)
    changes[WINDOW_SIZE:] -= deltas.take(matches_after[:-WINDOW_SIZE])
    return _MAX_ENTROPY_SCORE - (
        np.cumsum(changes, dtype=np.int32)[WINDOW_SIZE - 1 :] >> _FRACTION_BITS
    )


def compute_entropy_scores(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Score the window at each byte offset. Windows that overrun a text get `_INVALID_SCORE`."""
    scores = np.full(len(data), _INVALID_SCORE, np.uint16)
    for start in range(0, len(data) - WINDOW_SIZE + 1, _CHUNK_SIZE):
        chunk_scores = _score_chunk(data[start : start + _CHUNK_SIZE + WINDOW_SIZE - 1])
        scores[start : start + len(chunk_scores)] = chunk_scores
    invalid_starts = (bounds[1:, None] - np.arange(1, WINDOW_SIZE)).ravel()
    scores[invalid_starts[invalid_starts >= 0]] = _INVALID_SCORE
    return scores


def select_popular_windows(ranks: np.ndarray) -> np.ndarray:
    """Return offsets with the leftmost minimum rank in at least `MIN_POPULARITY` neighbourhoods."""
    padded = np.pad(ranks, WINDOW_SIZE - 1, constant_values=_INVALID_SCORE)
    is_popular = np.zeros(len(padded), bool)
    for start in range(0, len(padded), _CHUNK_SIZE):
        chunk = padded[
            start : start + _CHUNK_SIZE + WINDOW_SIZE + MIN_POPULARITY
        ].astype(np.uint32)
        minima = (chunk << _PLACE_BITS) | np.arange(len(chunk), dtype=np.uint32)
        for level in range(WINDOW_SIZE.bit_length() - 1):
            minima = np.minimum(minima[: -(1 << level)], minima[1 << level :])
        # The neighbourhoods in which a given window is the minimum are consecutive.
        shifted = minima[MIN_POPULARITY - 1 :]
        selected = shifted[shifted == minima[: len(shifted)]]
        is_popular[start + (selected & ((1 << _PLACE_BITS) - 1))] = True
    return np.flatnonzero(is_popular & (padded != _INVALID_SCORE)) - (WINDOW_SIZE - 1)


def _hash_windows(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(offsets), np.uint64)
    if len(offsets):
        for lane in sliding_window_view(data, WINDOW_SIZE)[offsets].view("<u8").T:
            hashes = mix_hash64(hashes ^ lane)
    return hashes


def _build_bloom_filters(
    features: np.ndarray, text_ids: np.ndarray, n_texts: int
) -> pa.Array:
    """Build each text's Bloom filters from its distinct features, in order of first occurrence."""
    _, first_idx = np.unique(
        features ^ mix_hash64(text_ids.astype(np.uint64)), return_index=True
    )
    first_idx = first_idx[np.lexsort((first_idx, text_ids[first_idx]))]
    features = features[first_idx]
    text_ids = text_ids[first_idx]
    counts = np.bincount(text_ids, minlength=n_texts)
    filter_bounds = sizes_to_bounds(-(-counts // FEATURES_PER_FILTER))
    ordinals = np.arange(len(features)) - sizes_to_bounds(counts)[text_ids]
    filter_ids = filter_bounds[text_ids] + ordinals // FEATURES_PER_FILTER
    bits = np.zeros((filter_bounds[-1], _FILTER_BITS), bool)
    for hash_idx in range(_BITS_PER_FEATURE):
        bits[
            filter_ids, (features >> (hash_idx * _ADDRESS_BITS)) & (_FILTER_BITS - 1)
        ] = True
    return binary_array(np.packbits(bits), filter_bounds * FILTER_BYTES)


def _count_entropy_scores(rows: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    counts = np.zeros(_INVALID_SCORE + 1, np.int64)
    for batch in split_text_batches(rows):
        scores = compute_entropy_scores(*utf8_bytes(batch["text"]))
        counts += np.bincount(scores, minlength=len(counts))
    yield {"grade": np.arange(len(counts)), "n": counts}


@dataclass(frozen=True)
class Fingerprinter:
    """Computes similarity digests. `rarest_first` lists the valid entropy scores for features."""

    rarest_first: tuple[int, ...]

    @classmethod
    def fit(cls, documents: DataFrame) -> Self:
        """Rank entropy scores by their frequency across all windows in the `text` column.

        Duplicate rows are counted each time, and other columns are ignored. Ties are broken by
        ascending score, so an empty DataFrame yields the scores in ascending order.
        """
        histograms = map_partitions(
            documents.select("text"), _count_entropy_scores, "grade long, n long"
        )
        counts = dict(histograms.groupBy("grade").agg(F.sum("n")).collect())
        return cls(
            tuple(sorted(_VALID_SCORE_RANGE, key=lambda score: counts.get(score, 0)))
        )

    def digest(self, text: Column | str) -> Column:
        """Return the binary digest of the full text, with roughly one Bloom filter per 4 KB.

        Identical texts have identical digests. Null or empty text yields an empty digest. A text
        that is too short or too repetitive to have features is hashed whole as a single feature.
        """
        return make_arrow_udf(self._digests, "binary")(text)

    def _digests(self, texts: pa.Array) -> pa.Array:
        data, bounds = utf8_bytes(texts)
        rank_by_score = np.full(_INVALID_SCORE + 1, _INVALID_SCORE, np.uint16)
        rank_by_score[list(self.rarest_first)] = np.arange(len(self.rarest_first))
        offsets = select_popular_windows(
            rank_by_score[compute_entropy_scores(data, bounds)]
        )
        text_ids = np.searchsorted(bounds, offsets, side="right") - 1
        featureless = np.flatnonzero(
            np.diff(bounds) * (np.bincount(text_ids, minlength=len(texts)) == 0)
        )
        text_hashes = [
            xxhash.xxh3_64_intdigest(data[bounds[i] : bounds[i + 1]])
            for i in featureless
        ]
        features = np.concatenate(
            [_hash_windows(data, offsets), np.array(text_hashes, np.uint64)]
        )
        return _build_bloom_filters(
            features, np.concatenate([text_ids, featureless]), len(texts)
        )


def _unpack_filters(digest: bytes) -> list[tuple[int, int]]:
    """Return each Bloom filter in the digest as an integer, paired with its popcount."""
    starts = range(0, len(digest), FILTER_BYTES)
    filters = (int.from_bytes(digest[start : start + FILTER_BYTES]) for start in starts)
    return [(bits, bits.bit_count()) for bits in filters]


def _compare_digests(first: bytes, second: bytes) -> float:
    if first == second:
        return 1.0
    filters_a = _unpack_filters(first)
    filters_b = _unpack_filters(second)
    best_a = [0.0] * len(filters_a)
    best_b = [0.0] * len(filters_b)
    for i, (a, n_a) in enumerate(filters_a):
        for j, (b, n_b) in enumerate(filters_b):
            expected = n_a * n_b / _FILTER_BITS
            variance = expected * (1 - n_a / _FILTER_BITS) * (1 - n_b / _FILTER_BITS)
            noise_floor = expected + _NOISE_STDDEVS * math.sqrt(variance)
            if (overlap := (a & b).bit_count()) > noise_floor:
                max_overlap = min(n_a, n_b)
                match_score = max_overlap * (
                    (overlap - noise_floor) / (max_overlap - noise_floor)
                )
                best_a[i] = max(best_a[i], match_score)
                best_b[j] = max(best_b[j], match_score)
    return (sum(best_a) + sum(best_b)) / sum(n for _, n in filters_a + filters_b)


def digest_similarity(first: Column | str, second: Column | str) -> Column:
    """Return the chance-corrected fraction of set bits that filters share with their best matches.

    The score is symmetric, 1 for identical digests and near 0 for unrelated texts. Null is treated
    as an empty digest, which matches only another empty digest.
    """

    def compare_batch(*columns: pa.Array) -> pa.Array:
        digests = (column.fill_null(b"").to_pylist() for column in columns)
        return pa.array(map(_compare_digests, *digests), pa.float64())

    return make_arrow_udf(compare_batch, "double")(first, second)
