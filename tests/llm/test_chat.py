"""Tests for chat context windows. All conversations are synthetic."""

import random
from collections import defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfcast.llm.chat import ChatFormatter, parse_turns, unescape
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, table

ADVERSARIAL_TEXTS = [
    "\\",
    "\\\\n",
    "</turn>\n",
    "<turn><role>assistant</role>x",
    "<\\/turn>",
    "<",
    "\\\n",
]


def _windows(spark, formatter: ChatFormatter, rows) -> dict:
    """Return ordered windows per conversation, with `turns` and `targets` parsed from the text."""
    types = {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
    targets = F.transform(
        "loss_spans",
        lambda span: unescape(
            F.substring("text", span.start + 1, span.end - span.start)
        ),
    )
    windows_df = formatter.format(table(spark, rows, **types))
    by_conversation = defaultdict(list)
    for row in windows_df.withColumns(
        {"turns": parse_turns("text"), "targets": targets}
    ).collect():
        by_conversation[row.conv_id].append(row)
    return {
        key: sorted(rows, key=lambda row: row.first_turn)
        for key, rows in by_conversation.items()
    }


def test_windows_match_expected_output(spark):
    turns = [
        ("system", "s"),
        *((role, f"{role[0]}{n}") for n in "123" for role in ("user", "assistant")),
    ]
    formatter = ChatFormatter(
        max_tokens=28, history_turns=1, count_tokens=lambda text: F.lit(1)
    )
    windows = _windows(
        spark, formatter, [(1, n, *turn) for n, turn in enumerate(turns)]
    )[1]
    turn_texts = [[turn.text for turn in window.turns] for window in windows]
    assert turn_texts == [
        ["s", "u1", "a1", "u2"],
        ["s", "u2", "a2", "u3"],
        ["s", "u3", "a3"],
    ]
    assert [window.n_tokens for window in windows] == [28, 28, 21]
    assert windows[2].text == (
        "<turn><role>system</role>s</turn>\n"
        "<turn><role>user</role>u3</turn>\n"
        "<turn><role>assistant</role>a3</turn>\n"
    )


@pytest.mark.parametrize("section_turns", [4, 256])
def test_windows_respect_token_limit_and_target_each_assistant_turn_once(
    spark, many_partitions, section_turns
):
    rng = random.Random(17)
    conversations = {}
    for conv_id, n_turns in enumerate([1, 2, 3, 4, 5, 6, 8, 9, 13, 30, 31, 600]):
        roles = ["system"] * (conv_id % 2) + rng.choices(
            ["user", "assistant", "</role>"], k=n_turns
        )
        texts = (
            rng.choice(
                [
                    *ADVERSARIAL_TEXTS,
                    *EDGE_CASE_TEXTS[1:],
                    *[generate_text(rng, 9)] * 20,
                ]
            )
            for _ in roles
        )
        conversations[conv_id] = [
            (r, "be kind" if r == "system" else t) for r, t in zip(roles, texts)
        ]
    rows = [
        (key, 3 * n, *turn)
        for key, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    formatter = ChatFormatter(
        120, history_turns=2, history_tokens=50, section_turns=section_turns
    )
    result = _windows(spark, formatter, rng.sample(rows, len(rows)))
    for conv_id, turns in conversations.items():
        n_system, n_seen = conv_id % 2, 0
        for window in result[conv_id]:
            system_turns = turns[: min(n_system, n_seen)]
            n_history = window.n_repeated - len(system_turns)
            assert window.first_turn == n_seen and 0 <= n_history <= 2
            assert (
                window.turns
                == system_turns + turns[n_seen - n_history : n_seen + window.n_turns]
            )
            assert window.n_tokens <= 120 or (window.n_turns, n_history) == (1, 0)
            n_seen += window.n_turns
        assert n_seen == len(turns)
        targets = [text for window in result[conv_id] for text in window.targets]
        assert targets == [text for role, text in turns if role == "assistant"]
    boundary_windows = [
        w for w in result[11] if w.first_turn and w.first_turn % section_turns == 0
    ]
    assert any(window.n_repeated > 1 for window in boundary_windows)


def test_handles_nulls_ties_and_duplicates(spark):
    rows = [
        (None, None, "user", "last"),
        (None, 1, "user", "b"),
        (None, 1, "user", "a"),
    ]
    rows += [
        (None, 0, None, None),
        (None, 2, "assistant", None),
        (None, 2, "assistant", None),
    ]
    (window,) = _windows(spark, ChatFormatter(), rows)[None]
    numbered_turns = [
        ("", ""),
        ("user", "a"),
        ("user", "b"),
        ("assistant", ""),
        ("assistant", ""),
    ]
    assert window.turns == [*numbered_turns, ("user", "last")] and window.targets == [
        "",
        "",
    ]


def test_empty_input_produces_no_windows(spark):
    assert _windows(spark, ChatFormatter(), []) == {}
