"""Tests for secret scanning. All credentials here are fake and grant no access."""

import hashlib
import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shelfcast.llm.jobs import secret_findings
from shelfcast.llm.secret_scan import (
    CLASSES,
    WINDOW_SIZE,
    peak_entropy,
    redact_secrets,
    find_secret_spans,
)
from tests.building import read_rows
from tests.llm import by_hand
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, has_extra_columns

HEX = hashlib.sha1(b"made up").hexdigest()
MIXED = "q7Zr2LxV9bTn4KcW8sYd1HfM6gJp"


def _scan_spans(spark, texts, **options) -> list[list[tuple]]:
    spans_df = documents(spark, enumerate(texts)).select(
        "doc_id", find_secret_spans("text", **options)
    )
    return [list(map(tuple, spans)) for _, spans in sorted(spans_df.collect())]


def test_pattern_spans_match_reference_regexes(spark):
    rng = random.Random(18)
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "apikey",
        "ſecret",
        "=",
        ": ",
        "'",
        '"',
        " ",
        "\n",
        "🙂",
    ]
    fragments += ["abcde", "x.y", "AKIA", "MADEUP00", HEX[:12], HEX[:23]]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(1500)]
    texts += [*EDGE_CASE_TEXTS, "token=token: abcdefgh", f"é secret={HEX} " * 700]
    for text, spans in zip(texts, _scan_spans(spark, texts), strict=True):
        assert [
            span for span in spans if "entropy" not in span[0]
        ] == by_hand.find_pattern_spans(text)
        assert [span[1] for span in spans] == sorted(span[1] for span in spans)


def test_sliding_window_entropy_matches_brute_force(spark):
    rng = random.Random(19)
    alphabet = CLASSES[-1].alphabet
    texts = [
        "".join(rng.choices(alphabet[-n:], k=k))
        for n in (1, 2, 9, 66)
        for k in (20, 21, 300)
    ]

    def entropy(window: str) -> float:
        return -sum(
            n / WINDOW_SIZE * math.log2(n / WINDOW_SIZE)
            for n in Counter(window).values()
        )

    entropy_df = documents(spark, enumerate(texts)).select(
        "text", peak_entropy(F.col("text"), F.lit(alphabet))
    )
    for text, peak in entropy_df.collect():
        windows = (
            text[start : start + WINDOW_SIZE]
            for start in range(len(text) - WINDOW_SIZE + 1)
        )
        assert peak == pytest.approx(max(map(entropy, windows)), abs=1e-5)


def test_detects_secrets_for_each_character_class(spark):
    padded = "a" * 200 + MIXED + "a" * 200
    texts = [
        f"🙂 {MIXED}.",
        padded,
        f"id_{HEX.upper()}",
        "X7QK2M9ZP4WD8RT1LN6VB",
        "a1" * 30,
    ]
    mixed_spans, padded_spans, hex_spans, upper_spans, low_entropy_spans = _scan_spans(
        spark, texts
    )
    assert (
        mixed_spans == [("entropy_mixed", 2, 30)]
        and ("entropy_mixed", 0, 428) in padded_spans
    )
    assert ("entropy_hex", 3, 43) in hex_spans and (
        "entropy_upper",
        0,
        21,
    ) in upper_spans
    assert low_entropy_spans == [("hex", 0, 60)]


def test_allow_list_suppresses_only_entropy_findings(spark):
    false_positives = [
        "quickBrownFoxJumpsOverLazyDog",
        "docs/2021/why-jumping-frogs",
        "QUICK_BROWN_FOX_JUMPS",
    ]
    false_positives += [
        "9f1c2b7e-5d3a-4c68-b0e4-7a2d91c5f836",
        f"sha256-{MIXED}",
        f"{MIXED}EXAMPLE",
    ]
    assert all(_scan_spans(spark, false_positives, allow_list=()))
    assert _scan_spans(spark, [*false_positives, "token=EXAMPLE"]) == [[]] * len(
        false_positives
    ) + [[("assign", 0, 13)]]


def test_redaction_merges_overlapping_spans(spark):
    expected_by_text = {
        f'🙂 token = "{HEX}" and {MIXED}\nend': '🙂 #" and #\nend',
        f"password={HEX}.{HEX}.tail x": "# x",
        f"{HEX} é " * 600: "# é " * 600,
        **{text: text for text in EDGE_CASE_TEXTS[:-1]},
    }
    rows = sorted(
        redact_secrets(
            documents(spark, enumerate([*expected_by_text] * 2)), mask="#"
        ).collect()
    )
    assert [row.text for row in rows] == [
        *expected_by_text.values()
    ] * 2 and has_extra_columns(rows)


def test_empty_input(spark):
    assert redact_secrets(documents(spark, [])).collect() == []


def test_job_uses_no_python_udfs_and_does_not_flag_prose(spark, medium_data):
    findings_df = secret_findings(spark, medium_data)
    assert "Python" not in findings_df._jdf.queryExecution().executedPlan().toString()
    rows_by_id = {row.doc_id: row for row in findings_df.collect()}
    for document in read_rows(medium_data, "documents"):
        row, spans = rows_by_id[document["doc_id"]], by_hand.find_pattern_spans(
            document["text"]
        )
        span_strings = [":".join(map(str, span)) for span in spans]
        kind_counts = Counter(s[0] for s in spans)
        assert (row.n_assign, row.n_access, row.n_hex) == (
            kind_counts["assign"],
            kind_counts["access"],
            kind_counts["hex"],
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(span_strings).encode()).hexdigest()
        )
        assert set(span_strings) <= set(row.spans.split(",")) and bool(
            row.spans
        ) == bool(spans)
