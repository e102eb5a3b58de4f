"""Brute-force reference implementations of the corpus operators."""

import re
from fractions import Fraction
from itertools import combinations

from tests.llm.corpus import split_words


def shingles(text: str | None, shingle_size: int) -> frozenset:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
    return frozenset(tuple(words[start : start + shingle_size]) for start in starts)


def links(texts: list, shingle_size: int, threshold: float) -> set[tuple[int, int]]:
    shingle_sets = [shingles(text, shingle_size) for text in texts]
    min_jaccard = Fraction(str(threshold))
    return {
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(a & b))
        and overlap >= min_jaccard * (len(a) + len(b) - overlap)
    }


def components(n_nodes: int, edges) -> list[int]:
    """Label each node with the smallest node ID in its connected component."""
    labels = list(range(n_nodes))
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels


def levenshtein(a, b) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


def deduplicate_lines(texts: list, max_edits: int = 1, min_words: int = 5) -> list:
    seen = []

    def is_near_duplicate(a: list, b: list) -> bool:
        is_candidate = (
            min(len(a), len(b)) >= min_words and abs(len(a) - len(b)) <= max_edits
        )
        return (
            is_candidate
            and len(set(a) - set(b)) <= max_edits
            and levenshtein(a, b) <= max_edits
        )

    def should_keep(line: str) -> bool:
        words = split_words(line)
        is_duplicate = any(
            words == earlier or is_near_duplicate(words, earlier) for earlier in seen
        )
        seen.append(words)
        return not words or not is_duplicate

    return [text and "\n".join(filter(should_keep, text.split("\n"))) for text in texts]


def find_pattern_spans(text: str | None) -> list[tuple[str, int, int]]:
    assignment_regex = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    patterns = (
        ("assign", re.compile(assignment_regex, re.IGNORECASE | re.ASCII), 2, 6),
        ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
        ("hex", re.compile("[0-9a-f]+"), 0, 24),
    )
    spans = [
        (kind, *match.span())
        for kind, regex, group, min_length in patterns
        for match in regex.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])
