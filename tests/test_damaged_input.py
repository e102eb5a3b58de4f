"""Fuzz tests comparing CSV line and message parsing with a pure Python reference.

The inputs are synthetic and deliberately corrupted.
"""

import random

import pytest

from shelfcast.plans import ingestion, messages
from tests import awkward, by_hand
from tests.building import write_tables
from tests.comparing import assert_rows

N_TEXTS = 20_000
FRAGMENTS = [
    *'",:[]{}\\-+.eE0 \t\rN',
    "NaN",
    "null",
    "true",
    '""',
    '\\"',
    "1.5",
    "\\u0041",
    "",
]


def _make_corrupted_texts(table: str, column: str) -> list[str]:
    rng = random.Random(table)
    originals = sorted({row[column] or "" for row in awkward.tables()[table]}, key=repr)
    texts = []
    for text in rng.choices(
        [text for text in originals if len(text) < 1000], k=N_TEXTS
    ):
        for _ in range(rng.randint(1, 2)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(FRAGMENTS)
                + text[pos + rng.choice([0, 1, 1, 4]) :]
            )
        texts.append(text)
    return texts


@pytest.fixture(scope="module")
def requests() -> list[dict]:
    # Skip surrogate escapes: an unpaired surrogate is invalid Unicode and cannot be compared.
    bodies = (
        body
        for body in _make_corrupted_texts("score_requests", "body")
        if "\\ud" not in body
    )
    return [
        {"request_id": n, "body": b, **by_hand.parse_request(b)}
        for n, b in enumerate(bodies)
    ]


def test_rejects_invalid_fuzzed_requests(spark, tmp_path, requests):
    data_dir = write_tables(tmp_path, score_requests=requests)
    rejected_df = messages.reject_score_requests(spark, data_dir)
    assert_rows(rejected_df, [request for request in requests if "reason" in request])


def test_parses_valid_fuzzed_requests(spark, tmp_path, requests):
    parsed_df = messages.parse_score_requests(
        spark, write_tables(tmp_path, score_requests=requests)
    )
    assert_rows(
        parsed_df, [r | record for r in requests for record in r.get("records", ())]
    )


def test_fuzzed_reply_decoding_matches_reference(spark, tmp_path):
    replies = [
        {"reply_id": n, "body": b}
        for n, b in enumerate(_make_corrupted_texts("score_replies", "body"))
    ]
    decoded_df = messages.decode_score_replies(
        spark, write_tables(tmp_path, score_replies=replies)
    )
    assert_rows(
        decoded_df, [r | row for r in replies for row in by_hand.parse_reply(r["body"])]
    )


def test_fuzzed_csv_ingestion_matches_reference(spark, tmp_path):
    texts = _make_corrupted_texts("panel_csv_lines", "line")
    lines = [
        {"line_id": n, "line_no": n + 2, "line": text} for n, text in enumerate(texts)
    ]
    ingested_df = ingestion.ingest_panel_csv(
        spark, write_tables(tmp_path, panel_csv_lines=lines)
    )
    assert_rows(ingested_df, by_hand.parse_panel_lines(lines))
