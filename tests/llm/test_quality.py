"""Tests for text statistics and learned decision lists."""

import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shelfcast.llm.decision_lists import DecisionList
from shelfcast.llm.jobs import quality_verdicts
from shelfcast.llm.quality import evaluate_quality, learn_quality_rules, text_statistics
from shelfcast.llm.statements import BASE_STATISTICS_SQL
from shelfcast.llm.tables import read_corpus_table, read_labels
from tests.comparing import assert_same_rows, run_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    has_extra_columns,
    labels,
    generate_text,
    split_words,
)


def _compute_expected_counts(text: str) -> dict:
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "n_lines": len(lines),
        "n_distinct_words": len(set(words)),
        "n_capital_words": sum(map(str.isupper, words)),
        "n_plain_words": sum(map(str.isalpha, words)),
    }


def test_text_statistics_match_reference(spark):
    rng = random.Random(20)
    fragments = ["a ", "a ", "b ", "A ", "é#", "<|>", "\n", "\n", " \r\n", "\t"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(500)]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(rng, 100_000, n_distinct=90),
    ]
    rows = (
        documents(spark, enumerate(texts))
        .select("text", text_statistics("text"))
        .collect()
    )
    assert len(rows) == len(texts)
    for text, statistics in rows:
        assert statistics.asDict() == _compute_expected_counts(text or ""), text


def test_recovers_true_rules_despite_label_noise(spark):
    rng = np.random.default_rng(21)
    features = pd.DataFrame(rng.random((6000, 5)), columns=list("abcde"))
    y_true = (
        ((features.a > 0.7) & (features.b <= 0.4)) | (features.c > 0.9)
    ).to_numpy()
    model = DecisionList.fit(
        features[:4000], (y_true ^ (rng.random(6000) < 0.05))[:4000]
    )
    assert {frozenset(c.feature for c in rule) for rule in model.rules[:2]} == {
        frozenset("ab"),
        frozenset("c"),
    }
    test_df = spark.createDataFrame(features.assign(truth=y_true)[4000:])
    match = model.first_match({name: F.col(name) for name in features})
    assert test_df.where(match.isNotNull() == F.col("truth")).count() >= 0.99 * 2000


@pytest.mark.parametrize("is_target", [[], [True] * 9, [False] * 9])
def test_empty_or_single_class_labels_produce_no_rules(is_target):
    features = pd.DataFrame({"a": np.arange(len(is_target))})
    assert DecisionList.fit(features, np.array(is_target, bool)).rules == ()


def test_applies_only_fixed_rules_without_labels(spark):
    rng = random.Random(22)
    rules = learn_quality_rules(documents(spark, []), labels(spark, []))
    repeated_text = f"{generate_text(rng, 25)} " * 2
    texts = [
        generate_text(rng, 50),
        repeated_text + generate_text(rng, 50),
        repeated_text + generate_text(rng, 49),
        generate_text(rng, 49),
        None,
    ]
    rows = sorted(evaluate_quality(documents(spark, enumerate(texts)), rules).collect())
    assert [row.kept for row in rows] == [
        True,
        True,
        False,
        False,
        False,
    ] and has_extra_columns(rows)
    assert evaluate_quality(documents(spark, []), rules).collect() == []


def test_rule_accuracy_on_held_out_documents(spark, medium_data):
    docs_df = read_corpus_table(spark, medium_data, "documents")
    labels_df = read_labels(spark, medium_data, "quality")
    rules = learn_quality_rules(docs_df, labels_df.where("doc_id % 3 > 0"))
    predictions = evaluate_quality(
        docs_df.join(labels_df.where("doc_id % 3 = 0"), "doc_id"), rules
    ).collect()
    assert (
        np.mean([(row.rejected_by is None) == row.label for row in predictions]) >= 0.95
    )


def test_job_matches_reference_sql(spark, small_data):
    actual_df = quality_verdicts(spark, small_data).drop("kept", "rejected_by")
    assert_same_rows(actual_df, run_sql(small_data, BASE_STATISTICS_SQL, ["documents"]))
