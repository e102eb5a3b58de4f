"""Tests for line deduplication against a reference that compares each line with all earlier ones."""

import random
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelfcast.llm import line_dedup
from shelfcast.llm.jobs import deduplicated_lines
from shelfcast.llm.joins import BROADCAST_SETTING
from shelfcast.llm.line_dedup import LineDedup, is_within_edit_distance
from tests.building import read_rows
from tests.llm import by_hand
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    has_extra_columns,
    generate_text,
)


def _make_texts() -> list:
    rng = random.Random(15)
    lines = [
        generate_text(rng, n_words)
        for n_words in (*range(1, 26), 31, 32, 33, 40, 48, 64)
    ]
    lines += [generate_text(rng, rng.randrange(4, 9), n_distinct=3) for _ in range(40)]
    for _ in range(400):
        lines.append(apply_random_edits(rng, rng.choice(lines), rng.randrange(4)))
    lines += [f"posted on day {number} by the editors" for number in range(60)] + [
        "",
        " ",
    ] * 5
    rng.shuffle(lines)
    texts = ["\n".join(lines[start : start + 7]) for start in range(0, len(lines), 7)]
    return [*EDGE_CASE_TEXTS, *texts, *EDGE_CASE_TEXTS, texts[0].replace(" ", " \t")]


@given(st.text("ab", max_size=7), st.text("ab", max_size=7), st.integers(0, 3))
def test_bounded_edit_distance_matches_levenshtein(a, b, max_edits):
    assert is_within_edit_distance(list(a), list(b), max_edits) == (
        by_hand.levenshtein(a, b) <= max_edits
    )


@pytest.mark.parametrize("max_edits", [0, 1, 2])
def test_drops_lines_within_max_edits_of_earlier_line(
    spark, configure, monkeypatch, max_edits
):
    monkeypatch.setattr(line_dedup, "_VARIANTS_AT_ONCE", 1000)
    configure(BROADCAST_SETTING, "-1")
    texts = _make_texts()
    rows = sorted(
        LineDedup(max_edits).apply(documents(spark, enumerate(texts))).collect()
    )
    assert [row.text for row in rows] == by_hand.deduplicate_lines(texts, max_edits)
    assert has_extra_columns(rows)


def test_no_lines_are_lost_when_results_exceed_broadcast_limit(spark, configure):
    configure(BROADCAST_SETTING, "2000")
    texts = _make_texts()
    rows = sorted(LineDedup().apply(documents(spark, enumerate(texts))).collect())
    assert [row.text for row in rows] == by_hand.deduplicate_lines(
        texts
    ) and has_extra_columns(rows)


def test_handles_edge_case_ids_duplicate_rows_and_long_lines(spark):
    rng = random.Random(16)
    long_line = generate_text(rng, 50_000)
    input_rows = [
        (5, "a\nb\na"),
        (5, "a\nb\na"),
        (None, "b"),
        (6, long_line),
        (7, apply_random_edits(rng, long_line, 1)),
    ]
    rows = (
        LineDedup()
        .apply(documents(spark, [*input_rows, (8, "x\ny"), (8, "x\nz")]))
        .collect()
    )
    results = Counter(
        (row.doc_id, row.text, row.n_lines_dropped) for row in rows if row.doc_id != 8
    )
    assert results == Counter(
        [(5, "a", 2), (5, "a", 2), (None, "b", 0), (6, long_line, 0), (7, "", 1)]
    )
    assert {row.text for row in rows if row.doc_id == 8} in (
        {"x\ny", "z"},
        {"x\nz", "y"},
    )


def test_handles_long_runs_of_repeated_word(spark):
    texts = [
        "x " * 40_000,
        "x " * 40_001,
        "x " * 9 + "y " + "x " * 39_990,
        "x " * 40_003,
    ]
    rows = sorted(LineDedup().apply(documents(spark, enumerate(texts))).collect())
    assert [row.n_lines_dropped for row in rows] == [0, 1, 1, 0]


def test_empty_input(spark):
    assert LineDedup().apply(documents(spark, [])).collect() == []


def test_job_matches_reference(spark, small_data):
    rows = sorted(read_rows(small_data, "documents"), key=lambda row: row["doc_id"])
    expected = by_hand.deduplicate_lines([row["text"] for row in rows])
    assert [
        row.text for row in sorted(deduplicated_lines(spark, small_data).collect())
    ] == expected
