"""Tests for URL rules and the URL classifier. All URLs are synthetic."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfcast.llm.jobs import URL_RULES, url_verdicts
from shelfcast.llm.statements import URL_RULES_SQL
from shelfcast.llm.urls import (
    UrlClassifier,
    apply_rules,
    classify_urls,
    lexical_features,
)
from tests.comparing import assert_same_rows, run_sql
from tests.llm.corpus import VOCABULARY, has_extra_columns, table

# Each case is (url, host, path, rule, verdict).
CASES = [
    (
        "https://M.EXAMPLE.com/en/A?x=/es/",
        "m.example.com",
        "/en/A",
        "example.com/en/",
        "block",
    ),
    (
        "http://a.www.example.com/en/#x",
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    (
        "http://awww.example.com/en/",
        "awww.example.com",
        "/en/",
        "example.com/en/",
        "block",
    ),
    ("http://myexample.com/en/", "myexample.com", "/en/", "com/", "allow"),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("x://net/fr/1://com/", "net", "/fr/1://com/", "net/fr/", "block"),
    ("http://example.com", "example.com", "", None, None),
    ("http://example.com?a=/b", "example.com", "", None, None),
    ("http://example.com:80/", "example.com:80", "/", None, None),
    ("http://É.net/es\n/", "É.net", "/es\n/", None, None),
    ("example.com/en/", "", "", None, None),
    ("", "", "", None, None),
    (None, "", "", None, None),
]


def _make_pages(spark, urls):
    return table(spark, zip(urls), url=pa.string())


def test_longest_matching_rule_takes_precedence(spark):
    result_df = apply_rules(_make_pages(spark, [case[0] for case in CASES]), URL_RULES)
    assert set(
        result_df.select("url", "host", "path", "rule", "verdict").collect()
    ) == set(CASES)


def test_lexical_features(spark):
    features_df = _make_pages(
        spark, ["http://a-1.bb.cc/x/12/?p=1&q=%20#z&z"]
    ).withColumns(lexical_features())
    row = features_df.first()
    assert (row.host_depth, row.path_depth, row.n_parameters, row.n_escapes) == (
        3,
        2,
        2,
        1,
    )
    assert (row.path_length, row.path_digit_ratio) == (6, pytest.approx(2 / 6))
    assert row.path_entropy == pytest.approx(0.5 + 0.5 * 2.5849625)


def test_classifier_accuracy_on_held_out_urls(spark):
    rng = random.Random(8)

    def generate_example() -> tuple[str, int]:
        name, page = rng.choices(VOCABULARY, k=2)
        return rng.choice(
            [
                (f"https://{name}.org/{page}.html", 0),
                (f"https://www.{name}.com/{page}/{rng.randrange(99)}?page=2", 0),
                (f"https://{rng.getrandbits(64):x}.com/{page}.html", 1),
                (f"https://{name}.top/{page}.html", 1),
                (f"https://{name}.org/{page}?a=1&b=2&c=3&d=4", 1),
            ]
        )

    train_df, test_df = (
        table(
            spark,
            (generate_example() for _ in range(n)),
            url=pa.string(),
            label=pa.int32(),
        )
        for n in (900, 300)
    )
    predictions = (
        UrlClassifier.fit(train_df, n_trees=5, max_examples=600)
        .score(test_df)
        .collect()
    )
    assert (
        sum((row.block_score >= 0.5) == row.label for row in predictions) >= 0.97 * 300
    )


def test_classifies_all_edge_case_and_duplicate_urls(spark):
    cases = [*CASES, *CASES, ("http://a.org/" + "é/" * 50_000, None)]
    rows = classify_urls(
        _make_pages(spark, [case[0] for case in cases]), URL_RULES
    ).collect()
    assert len(rows) == len(cases) and has_extra_columns(rows)
    rule_verdicts = {case[0]: case[-1] for case in cases}
    for row in rows:
        assert row.verdict == (
            rule_verdicts[row.url] or ("block" if row.block_score >= 0.5 else "allow")
        )


@pytest.mark.parametrize("urls", [[], ["http://a.org/", None]])
def test_allows_all_urls_without_labels(spark, urls):
    verdicts_df = classify_urls(_make_pages(spark, urls), URL_RULES).select(
        "verdict", "block_score"
    )
    assert verdicts_df.collect() == [("allow", 0.0)] * len(urls)


def test_job_matches_reference_sql(spark, small_data):
    rule_verdict = F.when(F.isnotnull("rule"), F.col("verdict"))
    actual_df = (
        url_verdicts(spark, small_data)
        .withColumn("verdict", rule_verdict)
        .drop("block_score")
    )
    assert_same_rows(actual_df, run_sql(small_data, URL_RULES_SQL, ["pages"]))
