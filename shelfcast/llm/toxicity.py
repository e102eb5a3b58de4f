"""Toxicity scoring with a factorization machine over hashed terms.

A text's terms are its case-folded alphanumeric sequences, plus their first `STEM_LENGTH` characters
as stems to group inflected forms. Features are binary, so an insult has the same weight regardless
of text length. Besides a weight per term, the model learns pairwise interactions, such as an insult
and a group name that are only toxic in combination.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.batches import sizes_to_bounds, make_arrow_udf, get_segment_ids
from shelfcast.llm.factorization import FactorizationMachine, TrainingConfig
from shelfcast.llm.samples import labelled_examples
from shelfcast.llm.words import WordCache, Words

STEM_LENGTH = 4

_TERM = regex.compile(r"[\p{L}\p{M}\p{N}]+")

# Critical value of the G-test for independence of term and label at p = 0.001.
_MIN_G_STATISTIC = 10.83


def _hash_terms(words: pa.Array) -> pa.ListArray:
    def hash_word(word: str) -> list[int]:
        return [
            xxhash.xxh32_intdigest(form.encode())
            for term in _TERM.findall(word.casefold())
            for form in (term, f"{term[:STEM_LENGTH]}-")
        ]

    return pa.array(
        map(hash_word, words.to_numpy(zero_copy_only=False)), pa.list_(pa.int64())
    )


def _distinct_terms(cache: WordCache, texts: pa.Array) -> pa.ListArray:
    terms, bounds = cache.expand(Words.of(pc.ascii_lower(texts)))
    pairs = np.sort((get_segment_ids(bounds) << 32) | terms)
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    counts = np.bincount(pairs >> 32, minlength=len(texts))
    return pa.ListArray.from_arrays(sizes_to_bounds(counts), pairs & 0xFFFFFFFF)


def _to_feature_indices(vocabulary: np.ndarray, terms: pa.ListArray) -> pa.ListArray:
    """Map each row's terms to `vocabulary` indices, dropping out-of-vocabulary terms."""
    indices = pc.index_in(terms.flatten(), pa.array(vocabulary))
    valid_offsets = sizes_to_bounds(indices.is_valid().to_numpy(zero_copy_only=False))
    bounds = sizes_to_bounds(terms.value_lengths().to_numpy())
    return pa.ListArray.from_arrays(valid_offsets[bounds], indices.drop_null())


def _select_informative_terms(examples: DataFrame, max_terms: int) -> np.ndarray:
    """Select the terms most significantly associated with the label, using the G-test."""
    n, n_toxic = examples.agg(F.count("*"), F.zeroifnull(F.sum("label"))).first()
    counts = (
        examples.select(F.explode("features").alias("term"), "label")
        .groupBy("term")
        .agg(F.count("*").alias("n"), F.sum("label").alias("n_toxic"))
    )

    def log_likelihood(total: Column, toxic: Column) -> Column:
        class_counts = (toxic, total - toxic)
        return sum(
            F.when(k > 0, k * F.log(k / total)).otherwise(0) for k in class_counts
        )

    g_stat = 2 * (
        log_likelihood(counts.n, counts.n_toxic)
        + log_likelihood(n - counts.n, n_toxic - counts.n_toxic)
        - log_likelihood(F.lit(n), F.lit(n_toxic))
    )
    top_terms = (
        counts.filter(g_stat >= _MIN_G_STATISTIC)
        .orderBy(g_stat.desc(), "term")
        .limit(max_terms)
    )
    return np.array([row.term for row in top_terms.collect()], np.int64)


def _collect_training_data(
    examples: DataFrame, vocabulary: np.ndarray
) -> tuple[pa.ListArray, np.ndarray]:
    """Collect features and labels to the driver in an order independent of partitioning."""
    to_indices = make_arrow_udf(
        lambda terms: _to_feature_indices(vocabulary, terms), "array<int>"
    )
    sort_key = F.xxhash64(*examples.columns).alias("order")
    table = examples.select(
        sort_key, to_indices("features").alias("features"), "label"
    ).toArrow()
    _, features, labels = (
        column.combine_chunks() for column in table.sort_by("order").columns
    )
    return features, labels.to_numpy()


@dataclass(frozen=True)
class ToxicityModel:
    """A factorization machine in which feature `i` is the term with hash `vocabulary[i]`."""

    vocabulary: np.ndarray
    machine: FactorizationMachine

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_examples: int = 40_000,
        max_terms: int = 4096,
        config: TrainingConfig = TrainingConfig(),
    ) -> Self:
        """Train on the documents that `labels` (`doc_id`, `label`) marks as toxic (1) or not (0).

        At most `max_examples` are sampled, and reduced on the executors to the `max_terms` most
        informative terms before being collected. Null and conflicting labels are ignored.
        Documents are not deduplicated, and extra columns are ignored. With no labelled documents
        (e.g. an empty table), every text scores 1/3.
        """
        cache = WordCache(_hash_terms)
        extract_terms = make_arrow_udf(
            lambda texts: _distinct_terms(cache, texts), "array<long>"
        )
        examples = labelled_examples(
            documents, labels, extract_terms("text"), max_examples
        )
        vocabulary = _select_informative_terms(examples, max_terms)
        model = FactorizationMachine.fit(
            *_collect_training_data(examples, vocabulary), len(vocabulary), config
        )
        pa.default_memory_pool().release_unused()
        return cls(vocabulary, model)

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is toxic.

        Null and empty texts score the same as a text with no in-vocabulary terms. The score
        depends only on the text, so duplicate rows get the same score.
        """
        vocabulary, model = self.vocabulary, self.machine
        cache = WordCache(
            lambda words: _to_feature_indices(vocabulary, _hash_terms(words))
        )

        def score_batch(texts: pa.Array) -> pa.Array:
            features = _distinct_terms(cache, texts)
            return pa.array(
                model.probabilities(
                    features.values.to_numpy(), features.offsets.to_numpy()
                )
            )

        return make_arrow_udf(score_batch, "double")(text)
