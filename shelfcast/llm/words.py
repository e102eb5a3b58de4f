"""Word splitting, hashing and cached per-word transforms for batches of texts."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from shelfcast.llm.batches import binary_array, sizes_to_bounds

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_MIX_1 = 0xBF58476D1CE4E5B9
_MIX_2 = 0x94D049BB133111EB


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 with full avalanche."""
    values = (values ^ (values >> 30)) * _MIX_1
    values = (values ^ (values >> 27)) * _MIX_2
    return values ^ (values >> 31)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words, where text `i` is `distinct[codes[bounds[i]:bounds[i + 1]]]`."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Split texts on ASCII whitespace. A null text has no words."""
        fields = pc.ascii_split_whitespace(texts.fill_null(""))
        is_word = pc.binary_length(fields.values).to_numpy() > 0
        encoded = fields.values.filter(is_word).dictionary_encode()
        bounds = sizes_to_bounds(is_word)[fields.offsets.to_numpy()]
        return cls(encoded.dictionary, encoded.indices.to_numpy(), bounds)

    @classmethod
    def cut(
        cls, data: np.ndarray, bounds: np.ndarray, split_offsets: np.ndarray
    ) -> Self:
        """Split the UTF-8 texts in `data` at the given byte offsets, preserving every byte."""
        is_start = np.zeros(len(data) + 1, bool)
        is_start[split_offsets] = is_start[bounds] = True
        starts = np.flatnonzero(is_start)
        encoded = binary_array(data, starts).view(pa.string()).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(starts, bounds),
        )

    def hashes(self) -> np.ndarray:
        """Return each word's 64-bit hash, which unlike its code is stable across batches."""
        word_bytes = self.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64)[
            self.codes
        ]


class SpanHashes:
    """Polynomial rolling hash over a sequence of word hashes, with O(1) lookup for any span."""

    def __init__(self, values: np.ndarray):
        self._powers = self._powers_of(_GOLDEN, len(values))
        self._inverses = self._powers_of(pow(_GOLDEN, -1, 1 << 64), len(values))
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self._powers[:-1], out=self._sums[1:])

    @staticmethod
    def _powers_of(base: int, max_exponent: int) -> np.ndarray:
        factors = np.full(max_exponent + 1, base, np.uint64)
        factors[0] = 1
        return np.cumprod(factors)

    def of(self, starts: np.ndarray, ends: np.ndarray, placed_at: np.ndarray | int = 0):
        """Hash each span. Sub-span hashes sum to the parent's if `placed_at` is their offset in it."""
        shift = self._inverses[starts] * self._powers[placed_at]
        return (self._sums[ends] - self._sums[starts]) * shift


class WordCache:
    """Memoizes an expensive function that maps each word to a list.

    When full, it evicts the newer half of its entries, since frequent words tend to be seen first.
    """

    def __init__(
        self, transform: Callable[[pa.Array], pa.ListArray], max_bytes: int = 32 << 20
    ):
        self._translate = transform
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.string())
        self._lists = transform(self._words)

    def expand(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened lists of all words and the offsets that delimit each text."""
        n_cached = len(self._words)
        encoded = pa.concat_arrays([self._words, words.distinct]).dictionary_encode()
        lists = pa.concat_arrays(
            [self._lists, self._translate(encoded.dictionary[n_cached:])]
        )
        is_full = encoded.dictionary.nbytes + lists.nbytes > self._max_bytes
        n_retained = len(lists) // 2 if is_full else len(lists)
        self._words, self._lists = encoded.dictionary[:n_retained], lists[:n_retained]
        results = lists.take(encoded.indices[n_cached:]).take(words.codes)
        return results.values.to_numpy(), results.offsets.to_numpy()[
            words.bounds
        ].astype(np.int64)
