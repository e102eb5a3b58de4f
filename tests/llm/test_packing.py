"""Tests for splitting tokenized documents into pieces and packing them into sequences."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfcast.llm.jobs import packed_pieces
from shelfcast.llm.packing import assemble_sequences, pack_pieces, plan_layouts
from shelfcast.llm.tables import resolve_tokenizer_path
from shelfcast.llm.token_pieces import tokenize_and_split
from tests.building import read_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    has_extra_columns,
    generate_text,
    table,
)

TOKENIZER = "byte_bpe_50k.json"


@pytest.fixture(scope="module")
def tokenize():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def _pack_sequentially(lengths: list[int], capacity: int) -> list[int]:
    """Pack pieces one at a time and return the sorted sequence lengths."""
    large_lengths = sorted(length for length in lengths if 3 * length > capacity)
    seq_lengths = []
    while large_lengths:
        seq_lengths.append(large_lengths.pop())
        if paired_length := max(
            (n for n in large_lengths if seq_lengths[-1] + n <= capacity), default=0
        ):
            large_lengths.remove(paired_length)
            seq_lengths[-1] += paired_length
    for length in sorted((n for n in lengths if 3 * n <= capacity), reverse=True):
        if best_fit := max(
            (seq_len for seq_len in seq_lengths if seq_len + length <= capacity),
            default=0,
        ):
            seq_lengths.remove(best_fit)
        seq_lengths.append(best_fit + length)
    return sorted(seq_lengths)


def _get_sequence_lengths(rows, capacity: int) -> list[int]:
    """Return the sorted sequence lengths, asserting that there are no gaps or overflows."""
    seq_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == seq_lengths[row.sequence_id]
        seq_lengths[row.sequence_id] += row.length
    assert (
        sorted(seq_lengths) == list(range(len(seq_lengths)))
        and max(seq_lengths.values()) <= capacity
    )
    return sorted(seq_lengths.values())


@settings(deadline=None)
@given(st.lists(st.integers(1, 30), max_size=80))
def test_plan_matches_sequential_packing(lengths):
    layouts = plan_layouts(Counter(lengths), 30)
    seq_lengths = sorted(
        layout.fill for layout in layouts for _ in range(layout.n_sequences)
    )
    assert seq_lengths == _pack_sequentially(lengths, 30)


def test_plan_size_is_bounded_for_large_corpus():
    rng = random.Random(23)
    counts = {length: rng.randrange(10**11) for length in range(1, 1025)}
    layouts = plan_layouts(counts, 1024)
    assert sum(len(layout.runs) for layout in layouts) < 20_000
    assert sum(layout.fill * layout.n_sequences for layout in layouts) == sum(
        map(math.prod, counts.items())
    )


def test_assigns_sequence_and_offset_to_every_piece(spark, many_partitions):
    lengths = random.Random(24).choices(range(1, 41), k=600) + [7] * 300 + [40] * 50
    rows = pack_pieces(table(spark, zip(lengths), length=pa.int32()), 40).collect()
    assert _get_sequence_lengths(rows, 40) == _pack_sequentially(
        lengths, 40
    ) and has_extra_columns(rows)


@pytest.mark.parametrize("length", [None, 0, 41])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="between 1 and 40"):
        pack_pieces(table(spark, [(5,), (length,)], length=pa.int32()), 40)


def test_piece_token_ids_match_reference_tokenizer(spark, tokenize):
    rng = random.Random(25)
    fragments = [
        *" \n\t\u00a0\u2003\u3000\x1c\x85à'é🙂",
        " ",
        "  ",
        "'s",
        "the",
        "12",
        "!",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(20))) for _ in range(2000)]
    texts += [*EDGE_CASE_TEXTS, generate_text(rng, 30_000), " the" * 15, " the" * 16]
    pieces_df = tokenize_and_split(
        documents(spark, enumerate(texts)), resolve_tokenizer_path(TOKENIZER), 16, 2
    )
    ids_by_doc = defaultdict(list)
    for row in sorted(pieces_df.collect()):
        assert (
            row.start == len(ids_by_doc[row.doc_id]) and row.length == len(row.ids) // 4
        )
        assert row.length == 16 or (row.piece == 0 and 0 < row.length < 16)
        ids_by_doc[row.doc_id] += np.frombuffer(row.ids, "<u4").tolist()
    assert list(ids_by_doc.values()) == list(map(tokenize, texts))


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        tokenize_and_split(
            documents(spark, []), resolve_tokenizer_path("word_bpe_49k.json"), 16, 2
        )


@pytest.mark.parametrize(
    "rows", [[], [(None, "the cat"), (1, None), (1, None), (2, "a b c d")]]
)
def test_assembled_sequences_preserve_piece_order(spark, tokenize, rows):
    pieces_df = tokenize_and_split(
        documents(spark, rows), resolve_tokenizer_path(TOKENIZER), 6, 2
    )
    actual = []
    for sequence in assemble_sequences(pack_pieces(pieces_df, 6)).collect():
        pieces = np.split(np.frombuffer(sequence.ids, "<u4"), sequence.offsets[1:])
        actual += zip(sequence.doc_ids, map(tuple, pieces))
    assert Counter(actual) == Counter(
        (doc_id, tuple(tokenize(text))) for doc_id, text in rows
    )


def test_job_achieves_high_packing_efficiency(spark, medium_data, tokenize):
    ids_by_doc = {
        row["doc_id"]: tokenize(row["text"])
        for row in read_rows(medium_data, "documents")
    }
    rows = packed_pieces(spark, medium_data).collect()
    for row in rows:
        piece = np.array(
            ids_by_doc[row.doc_id][row.start : row.start + row.length], "<u4"
        )
        assert row.ids_crc32 == zlib.crc32(piece)
    seq_lengths = _get_sequence_lengths(rows, 1024)
    assert (
        sum(seq_lengths)
        == sum(map(len, ids_by_doc.values()))
        > 0.98 * 1024 * len(seq_lengths)
    )
