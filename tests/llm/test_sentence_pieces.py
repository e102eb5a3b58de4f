"""Tests for SentencePiece encoding against the reference library's token IDs and offsets."""

import hashlib
import random
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import (
    SentencePieceNormalizer,
    SentencePieceProcessor,
    sentencepiece_model_pb2,
)

from shelfcast.llm.jobs import piece_digests
from shelfcast.llm.sentence_pieces import PieceModel, ids_to_bytes
from shelfcast.llm.tables import resolve_tokenizer_path
from tests.building import read_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text

MODEL_FILE = "piece_bpe_32k.model"
FRAGMENTS = [
    *" \t\n▁\u3000\u00a0\u200b\x00ﬁ①Ａ㍿¨ｶﾞé🙂𠮷",
    "  ",
    "e\u0301",
    "the",
    "Ing",
    "<s>",
    "<Ｘ>",
    "12",
]


def _make_texts() -> list:
    rng = random.Random(12)
    random_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(1, 12))) for _ in range(600)
    ]
    return [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *random_texts,
        generate_text(rng, 60_000),
    ]


def _with_character_map(model) -> None:
    serialized_spec = SentencePieceNormalizer(
        rule_name="nmt_nfkc_cf"
    ).serialized_normalizer_spec()
    model.normalizer_spec.precompiled_charsmap = (
        type(model.normalizer_spec).FromString(serialized_spec).precompiled_charsmap
    )
    model.normalizer_spec.remove_extra_whitespaces = True
    model.pieces.add(piece="<Ｘ>", type="USER_DEFINED")


def _with_unknown_pieces(model) -> None:
    model.trainer_spec.byte_fallback = model.normalizer_spec.add_dummy_prefix = False
    del model.pieces[3:259]
    model.pieces.add(piece="the▁the", score=0)


@pytest.mark.parametrize(
    "change", [lambda model: None, _with_character_map, _with_unknown_pieces]
)
def test_ids_spans_and_decoding_match_sentencepiece(spark, tmp_path, change):
    proto = sentencepiece_model_pb2.ModelProto.FromString(
        Path(resolve_tokenizer_path(MODEL_FILE)).read_bytes()
    )
    change(proto)
    (tmp_path / "changed.model").write_bytes(proto.SerializeToString())
    processor = SentencePieceProcessor(model_proto=proto.SerializeToString())
    model = PieceModel.load(spark, str(tmp_path / "changed.model"))
    texts = _make_texts()
    encoded_df = model.encode(documents(spark, enumerate(texts)))
    rows = sorted(encoded_df.withColumn("decoded", model.decode("ids")).collect())
    for text, row in zip(texts, rows, strict=True):
        text_bytes = (text or "").encode()
        assert row.ids == processor.encode(text or "", add_bos=True, add_eos=True), text
        assert row.decoded == processor.decode(row.ids)
        spans = [
            (piece.begin, piece.end)
            for piece in processor.encode_as_proto(text_bytes).pieces
        ]
        assert list(zip(row.starts, row.ends)) == [
            (0, 0),
            *spans,
            (len(text_bytes),) * 2,
        ], text


def test_spans_are_byte_offsets_into_original_text(spark):
    model = PieceModel.load(spark, resolve_tokenizer_path(MODEL_FILE))
    text = "the café 𠮷"
    row = model.encode(documents(spark, [(None, text)])).first()
    parts = [
        text.encode()[start:end].decode() for start, end in zip(row.starts, row.ends)
    ]
    assert row.doc_id is None and parts == [
        "",
        "the",
        " café",
        " ",
        "",
        "",
        "",
        "𠮷",
        "",
    ]


def test_empty_input_and_null_token_ids(spark):
    model = PieceModel.load(spark, resolve_tokenizer_path(MODEL_FILE))
    assert (
        model.encode(documents(spark, [])).select(model.decode("ids")).collect() == []
    )
    null_ids_df = spark.range(1).select(F.lit(None).cast("array<int>").alias("ids"))
    assert null_ids_df.select(model.decode("ids"), ids_to_bytes("ids")).first() == (
        "",
        b"",
    )


def test_job_digests_match_sentencepiece(spark, small_data):
    processor = SentencePieceProcessor(model_file=resolve_tokenizer_path(MODEL_FILE))

    def compute_expected_row(document: dict) -> tuple:
        ids = processor.encode(document["text"], add_bos=True, add_eos=True)
        payloads = (np.array(ids, "<u4").tobytes(), processor.decode(ids).encode())
        return (
            document["doc_id"],
            len(ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        )

    expected = sorted(map(compute_expected_row, read_rows(small_data, "documents")))
    assert sorted(piece_digests(spark, small_data).collect()) == expected
