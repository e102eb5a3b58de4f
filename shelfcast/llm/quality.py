"""Quality filtering based on text statistics, using two fixed rules followed by learned rules."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.batches import (
    make_arrow_udf,
    get_segment_ids,
    segment_sums,
    utf8_bytes,
)
from shelfcast.llm.decision_lists import DecisionList
from shelfcast.llm.samples import labelled_examples
from shelfcast.llm.words import Words

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOLS = b"#*$%&|<>"

_COUNT_FIELDS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_distinct_words",
    "n_capital_words",
    "n_plain_words",
)


def _factorize_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Encode pairs of 31-bit values as zero-based codes, in order of first appearance."""
    return (
        pa.array((first.astype(np.int64) << 32) | second)
        .dictionary_encode()
        .indices.to_numpy()
    )


def _is_first_occurrence(codes: np.ndarray) -> np.ndarray:
    return np.diff(np.maximum.accumulate(codes), prepend=-1) > 0


def _in_repeated_window(word_codes: np.ndarray) -> np.ndarray:
    """Return a mask of the words that belong to a trigram occurring more than once.

    Different texts never share a code in `word_codes`, so a trigram spanning texts cannot repeat.
    """
    trigrams = _factorize_pairs(
        _factorize_pairs(word_codes[:-2], word_codes[1:-1]), word_codes[2:]
    )
    repeat_starts = np.flatnonzero(np.bincount(trigrams)[trigrams] > 1)
    mask = np.zeros(len(word_codes), bool)
    mask[repeat_starts] = mask[repeat_starts + 1] = mask[repeat_starts + 2] = True
    return mask


def _compute_text_counts(texts: pa.Array) -> pa.StructArray:
    words = Words.of(texts)
    word_codes = _factorize_pairs(get_segment_ids(words.bounds), words.codes)
    data, byte_bounds = utf8_bytes(texts)
    symbol_offsets = np.flatnonzero(np.isin(np.arange(256), list(SYMBOLS))[data])
    lines = pc.split_pattern(texts.fill_null(""), "\n")
    line_bounds = lines.offsets.to_numpy()
    has_word = pc.binary_length(pc.ascii_trim_whitespace(lines.values)).to_numpy() > 0
    line_codes = lines.values.dictionary_encode().indices.to_numpy()
    is_new_line = _is_first_occurrence(
        _factorize_pairs(get_segment_ids(line_bounds), line_codes)
    )

    def sum_over_words(metric_fn) -> np.ndarray:
        values = metric_fn(words.distinct).to_numpy(zero_copy_only=False)
        return segment_sums(values[words.codes], words.bounds)

    counts = {
        "n_words": np.diff(words.bounds),
        "word_chars": sum_over_words(pc.utf8_length),
        "n_symbols": np.diff(np.searchsorted(symbol_offsets, byte_bounds)),
        "n_dup_lines": segment_sums(has_word & ~is_new_line, line_bounds),
        "n_repeat_words": segment_sums(_in_repeated_window(word_codes), words.bounds),
        "n_lines": segment_sums(has_word, line_bounds),
        "n_distinct_words": segment_sums(
            _is_first_occurrence(word_codes), words.bounds
        ),
        "n_capital_words": sum_over_words(pc.utf8_is_upper),
        "n_plain_words": sum_over_words(pc.utf8_is_alpha),
    }
    return pa.StructArray.from_arrays(
        [counts[name] for name in _COUNT_FIELDS], _COUNT_FIELDS
    )


def text_statistics(text: Column | str) -> Column:
    """Return a struct of exact counts over the full text. All are 0 for null or empty text.

    - `n_words`, `n_distinct_words`: total and distinct words.
    - `word_chars`: code points in words.
    - `n_capital_words`: words with uppercase letters and no lowercase letters.
    - `n_plain_words`: words containing only letters.
    - `n_symbols`: characters in `SYMBOLS`.
    - `n_lines`: non-blank lines.
    - `n_dup_lines`: non-blank lines that duplicate an earlier line of the same text.
    - `n_repeat_words`: words in any repeated trigram, including its first occurrence.
    """
    fields = ", ".join(f"{name}: long" for name in _COUNT_FIELDS)
    return make_arrow_udf(_compute_text_counts, f"struct<{fields}>")(text)


def _build_features(statistics: Column) -> dict[str, Column]:
    def ratio(numerator: str, denominator: str) -> Column:
        return statistics[numerator] / F.greatest(statistics[denominator], F.lit(1))

    return {
        "n_words": statistics["n_words"],
        "mean_word_length": ratio("word_chars", "n_words"),
        "words_per_line": ratio("n_words", "n_lines"),
        "symbols_per_word": ratio("n_symbols", "n_words"),
        "duplicate_line_share": ratio("n_dup_lines", "n_lines"),
        "repeated_word_share": ratio("n_repeat_words", "n_words"),
        "distinct_word_share": ratio("n_distinct_words", "n_words"),
        "capital_word_share": ratio("n_capital_words", "n_words"),
        "plain_word_share": ratio("n_plain_words", "n_words"),
    }


def learn_quality_rules(
    documents: DataFrame, labels: DataFrame, max_examples: int = 40_000
) -> DecisionList:
    """Fit a decision list that rejects low-quality documents.

    `labels` has the columns `doc_id` and `label` (0 for poor, 1 for good). Training uses the
    statistics of at most `max_examples` labelled documents. Null and conflicting labels are
    ignored, and no rules are learned unless both classes are present.
    """
    examples = labelled_examples(
        documents, labels, text_statistics("text"), max_examples
    )
    features = _build_features(F.col("features"))
    sort_key = F.xxhash64(*examples.columns).alias("order")
    columns = (feature.alias(name) for name, feature in features.items())
    train_pdf = (
        examples.select(sort_key, "label", *columns)
        .toArrow()
        .sort_by("order")
        .to_pandas()
    )
    return DecisionList.fit(
        train_pdf[list(features)], (train_pdf.label == 0).to_numpy()
    )


def evaluate_quality(documents: DataFrame, rules: DecisionList) -> DataFrame:
    """Add `statistics`, `base_failed`, `rejected_by` and `kept` to every row, including duplicates.

    - `base_failed`: the text is null, has fewer than `MIN_WORDS` words, or has more than
      `MAX_REPEAT_PERCENT` percent of its words in repeated trigrams.
    - `rejected_by`: the first matching rule in `rules`, or null.
    - `kept`: the row passed the base checks and matched no rule.

    Existing columns with the same names are overwritten. Empty input produces empty output.
    """
    statistics = F.col("statistics")
    n_words = statistics["n_words"]
    n_repeats = statistics["n_repeat_words"]
    checks = {
        "base_failed": (n_words < MIN_WORDS)
        | (100 * n_repeats > MAX_REPEAT_PERCENT * n_words),
        "rejected_by": rules.first_match(_build_features(statistics)),
    }
    return (
        documents.withColumn("statistics", text_statistics("text"))
        .withColumns(checks)
        .withColumn("kept", ~F.col("base_failed") & F.isnull("rejected_by"))
    )
