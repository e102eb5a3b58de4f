"""SentencePiece encoding and decoding, with offset mapping from pieces to the original text.

Text is normalised here so that the source offset of every normalised byte is known. The model then
tokenises it with its own normalisation disabled, and the piece boundaries are mapped back to the
source. The token ids are identical to those of the `sentencepiece` library.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from shelfcast.llm.batches import (
    binary_array,
    sizes_to_bounds,
    make_arrow_udf,
    map_partitions,
    get_segment_ids,
    split_text_batches,
)
from shelfcast.llm.normalization import WORD_MARK, CharacterMap, Normalizer
from shelfcast.llm.words import WordCache, Words


class _Encoder:
    """Per-task encoder that holds the normaliser, tokeniser and word cache."""

    def __init__(self, model_bytes: bytes):
        model = sentencepiece_model_pb2.ModelProto.FromString(model_bytes)
        if model.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError("models that mark the ends of words are not supported")
        spec = model.normalizer_spec
        user_defined = (
            entry for entry in model.pieces if entry.type == entry.USER_DEFINED
        )
        self._normalizer = Normalizer(
            CharacterMap(spec.precompiled_charsmap),
            tuple(entry.piece.encode() for entry in user_defined),
            spec.add_dummy_prefix,
            spec.remove_extra_whitespaces,
            spec.escape_whitespaces,
        )
        spec.precompiled_charsmap = b""
        spec.add_dummy_prefix = spec.remove_extra_whitespaces = (
            spec.escape_whitespaces
        ) = False
        self._model = model
        self._splitter = SentencePieceProcessor(model_proto=model.SerializeToString())
        self._widths = np.array(
            [
                1 if entry.type == entry.BYTE else len(entry.piece.encode())
                for entry in model.pieces
            ]
        )
        self._cache = WordCache(self._split)

    @cached_property
    def _splits_by_word(self) -> bool:
        """Whether words can be tokenised independently because no merge crosses a word boundary."""
        spec = self._model.trainer_spec
        spans_words = (
            WORD_MARK in entry.piece.lstrip(WORD_MARK) for entry in self._model.pieces
        )
        return spec.model_type == spec.BPE and not any(spans_words)

    def _split(self, words: pa.Array) -> pa.ListArray:
        """Tokenise each word into pieces, each packed as `(byte_width << 32) | id`."""
        words = words.to_numpy(zero_copy_only=False).tolist()
        pieces = pa.array(
            self._splitter.encode(words, num_threads=1), pa.list_(pa.int64())
        )
        ids = pieces.values.to_numpy()
        bounds = pieces.offsets.to_numpy()
        widths = self._widths[ids]
        # An unknown token can cover text of any length, so measure the surface forms instead.
        for index in np.unique(get_segment_ids(bounds)[ids == self._splitter.unk_id()]):
            surfaces = self._splitter.encode_as_pieces(words[index])
            widths[bounds[index] : bounds[index + 1]] = [
                len(text.encode()) for text in surfaces
            ]
        return pa.ListArray.from_arrays(bounds, (widths << 32) | ids)

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        first, second, third = WORD_MARK.encode()
        marks = np.flatnonzero(
            (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
        )
        return marks[(np.diff(marks, prepend=-4) > 3) & self._splits_by_word]

    def encode(self, texts: pa.Array) -> dict[str, pa.ListArray]:
        sources = texts.fill_null("").cast(pa.binary()).to_numpy(zero_copy_only=False)
        normalized, offsets = zip(*map(self._normalizer.normalize, sources))
        data = np.frombuffer(b"".join(normalized), np.uint8)
        text_bounds = sizes_to_bounds([len(text) for text in normalized])
        pieces, bounds = self._cache.expand(
            Words.cut(data, text_bounds, self._word_starts(data))
        )
        # Each text has one source offset per byte, plus an extra one for its end.
        offsets = np.concatenate(offsets)
        ends = np.cumsum(pieces >> 32) + get_segment_ids(bounds)
        output_bounds = bounds + 2 * np.arange(len(bounds))
        is_content = np.ones(output_bounds[-1], bool)
        is_content[output_bounds[:-1]] = is_content[output_bounds[1:] - 1] = False

        def add_bos_eos(bos_value, content: np.ndarray, eos_value) -> pa.ListArray:
            values = np.empty(len(is_content), np.int32)
            values[is_content] = content
            values[output_bounds[:-1]], values[output_bounds[1:] - 1] = (
                bos_value,
                eos_value,
            )
            return pa.ListArray.from_arrays(output_bounds, values)

        sizes = [len(source) for source in sources]
        return {
            "ids": add_bos_eos(
                self._splitter.bos_id(), pieces & 0xFFFFFFFF, self._splitter.eos_id()
            ),
            "starts": add_bos_eos(0, offsets[ends - (pieces >> 32)], sizes),
            "ends": add_bos_eos(0, offsets[ends], sizes),
        }


@dataclass
class _Decoder:
    """Decodes token ids, loading the model once per task."""

    serialized: Broadcast

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.serialized.value)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        rows = id_lists.fill_null([]).to_numpy(zero_copy_only=False)
        return pa.array(
            [self._processor.decode(row.tolist()) or "" for row in rows], pa.string()
        )


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece model broadcast to the executors."""

    serialized: Broadcast

    @classmethod
    def load(cls, spark: SparkSession, model_file: str) -> Self:
        """Read and broadcast a model file. The file only needs to exist on the driver."""
        return cls(spark.sparkContext.broadcast(Path(model_file).read_bytes()))

    def encode(self, documents: DataFrame) -> DataFrame:
        """Tokenise each row, returning its `doc_id` and the arrays `ids`, `starts` and `ends`.

        Piece `i` covers the UTF-8 byte range `[starts[i], ends[i])` of the text. When several
        pieces share a character, the last one covers it and the others have empty spans. BOS and
        EOS have empty spans at the start and end of the text, and are the only tokens for null or
        empty text. Texts are never truncated, duplicate rows are kept, and other columns are
        ignored. Empty input produces empty output.
        """
        broadcast_model = self.serialized

        def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
            encoder = _Encoder(broadcast_model.value)
            for batch in split_text_batches(batches):
                yield {"doc_id": batch["doc_id"], **encoder.encode(batch["text"])}

        return map_partitions(
            documents.select(F.col("doc_id").cast("long"), "text"),
            encode_partition,
            "doc_id long, ids array<int>, starts array<int>, ends array<int>",
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids as `sentencepiece` does. Null decodes to an empty string."""
        return make_arrow_udf(_Decoder(self.serialized).decode, "string")(ids)


def ids_to_bytes(ids: Column | str) -> Column:
    """Serialise an array of token ids as little-endian uint32, the format of the training files."""

    def pack(id_lists: pa.ListArray) -> pa.Array:
        bounds = sizes_to_bounds(id_lists.value_lengths().fill_null(0).to_numpy())
        return binary_array(id_lists.flatten().to_numpy().astype("<u4"), bounds)

    return make_arrow_udf(pack, "binary")(ids)
