"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

import random
from collections import Counter
from fractions import Fraction

import pytest

from shelfcast.llm import jaccard
from shelfcast.llm.jaccard import JaccardJoin, choose_size_boundary
from shelfcast.llm.jobs import near_duplicate_components
from shelfcast.llm.joins import BROADCAST_SETTING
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
    """Generate clusters of varying size with similarities above and below typical thresholds."""
    rng = random.Random(13)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "ONE", "Émoji", "émoji"]
    for n_words in (4, 8, 12, 20, 21, 40, 60, 110, 250, 700):
        cluster = [generate_text(rng, n_words)]
        for _ in range(9):
            cluster.append(
                apply_random_edits(
                    rng, rng.choice(cluster), rng.randrange(2 + n_words // 30)
                )
            )
        texts += [
            *cluster,
            f"{cluster[0]} {generate_text(rng, 1 + n_words // 10)}",
            cluster[0].partition(" ")[2],
        ]
    base_text = generate_text(rng, 120)
    shared_prefix = generate_text(rng, 60)
    texts += [
        apply_random_edits(rng, base_text, rng.randrange(1, 6)) for _ in range(90)
    ]
    texts += [
        f"{shared_prefix} {generate_text(rng, rng.randrange(1, 20))}" for _ in range(40)
    ]
    texts += [generate_text(rng, rng.randrange(3, 14), n_distinct=3) for _ in range(60)]
    rng.shuffle(texts)
    return texts


TEXTS = _make_texts()


def _class_ids(width: int) -> list[int]:
    shingle_sets = [by_hand.shingles(text, width) for text in TEXTS]
    return [
        shingle_sets.index(shingles) if shingles else doc_id
        for doc_id, shingles in enumerate(shingle_sets)
    ]


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoin(3, 0.9, boundary=0),
        JaccardJoin(5, 0.8, boundary=55, counter_bits=6),
        JaccardJoin(2, 0.6, boundary=20),
    ],
    ids=str,
)
def test_links_are_independent_of_size_boundary_and_frequencies(
    spark, join, monkeypatch
):
    monkeypatch.setattr(jaccard, "_TILE", 16)
    class_ids = _class_ids(join.width)
    pairs = (
        {class_ids[a], class_ids[b]}
        for a, b in by_hand.links(TEXTS, join.width, join.threshold)
    )
    expected = {tuple(sorted(pair)) for pair in pairs if len(pair) == 2}
    assert len(expected) > 100
    assert sorted(join.links(documents(spark, enumerate(TEXTS))).collect()) == sorted(
        expected
    )


def test_components_with_broadcast_disabled(
    spark, configure, many_partitions, monkeypatch
):
    monkeypatch.setattr(jaccard, "_TILE", 16)
    configure(BROADCAST_SETTING, "-1")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    sizes = [len(by_hand.shingles(text, 5)) for text in TEXTS]
    components = by_hand.components(len(TEXTS), by_hand.links(TEXTS, 5, 0.8))
    rows = JaccardJoin().components(documents(spark, enumerate(TEXTS))).collect()
    assert sorted(rows) == list(
        zip(range(len(TEXTS)), sizes, components, _class_ids(5))
    )


@pytest.mark.parametrize("max_broadcast_bytes", [100, 1 << 20])
def test_keeps_one_row_per_component(spark, configure, max_broadcast_bytes):
    configure(BROADCAST_SETTING, str(max_broadcast_bytes))
    rng = random.Random(14)
    a, b, c, d = (generate_text(rng, 50) for _ in range(4))
    expected = [
        (1, a),
        (1, b),
        (7, c),
        (None, d),
        (8, None),
        (8, None),
        (9, ""),
        (10, " "),
    ]
    duplicates = [(1, a), (2, a + " more"), (3, b), (None, c), (None, d)]
    rows = JaccardJoin().keep_first(documents(spark, duplicates + expected)).collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(
        expected
    ) and has_extra_columns(rows)


def test_empty_input(spark):
    assert JaccardJoin().components(documents(spark, [])).collect() == []


def test_size_boundary_is_chosen_by_cost():
    threshold = Fraction(4, 5)
    assert choose_size_boundary({}, threshold) == 0
    assert choose_size_boundary(
        {5: (1, 2), 50: (60, 12), 500: (900, 100)}, threshold
    ) in range(7, 51)
    assert choose_size_boundary(
        {5: (1, 2), 50: (60, 800), 500: (900, 100)}, threshold
    ) in range(63, 501)
    assert choose_size_boundary({5: (9, 2), 50: (60, 12)}, threshold) <= 5


def test_rejects_threshold_reachable_with_one_shared_shingle():
    with pytest.raises(ValueError, match="above 0.5"):
        JaccardJoin(threshold=0.5)


def test_job_matches_reference(spark, medium_data):
    rows = sorted(read_rows(medium_data, "documents"), key=lambda row: row["doc_id"])
    root_indices = by_hand.components(
        len(rows), by_hand.links([row["text"] for row in rows], 3, 0.9)
    )
    result = sorted(near_duplicate_components(spark, medium_data).collect())
    assert [row.component_id for row in result] == [
        rows[index]["doc_id"] for index in root_indices
    ]
