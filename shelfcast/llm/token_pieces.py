"""Tokenize documents and split them into pieces that fit in a training sequence."""

import json
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfcast.llm.batches import (
    binary_array,
    sizes_to_bounds,
    map_partitions,
    get_segment_ids,
    split_text_batches,
    utf8_bytes,
)
from shelfcast.llm.words import WordCache, Words

_SPACE = ord(" ")
_MAX_WHITESPACE_CODE_POINT = 0x3000

# Uncached words are tokenized in batches of this size, which gives the best throughput.
_WORDS_PER_CALL = 256


def _check_splits_at_spaces(config: dict) -> None:
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    consumes_spaces = (
        " " in token["content"] or token["lstrip"] or token["rstrip"]
        for token in config["added_tokens"]
    )
    modifies_text = config["normalizer"] or pre_tokenizer.get("add_prefix_space")
    if not is_byte_level or modifies_text or any(consumes_spaces):
        raise ValueError(
            "expected a byte-level tokenizer that leaves the text as it is"
        )


class _WordTokenizer:
    """A byte-level BPE tokenizer that caches the token IDs of each distinct word.

    Byte-level BPE always splits before a space that follows a non-whitespace character, and
    tokenizes the two sides independently. Pre-splitting there therefore gives the same token IDs.
    """

    def __init__(self, config_json: str):
        self._tokenizer = Tokenizer.from_str(config_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        byte_lengths = {
            token_id: len(token)
            for token, token_id in self._tokenizer.get_vocab().items()
        }
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            byte_lengths[token_id] = len(token.content.encode())
        self._widths = np.array(
            [byte_lengths.get(token_id, 0) for token_id in range(max(byte_lengths) + 1)]
        )
        # Lookup table indexed by a text's last two bytes: whether it may end in whitespace.
        self._ends_blank = np.zeros((256, 256), bool)
        for char in filter(
            str.isspace, map(chr, range(_MAX_WHITESPACE_CODE_POINT + 1))
        ):
            self._ends_blank[(..., *char.encode()[-2:])] = True
        self._cache = WordCache(self._tokenize_words)

    def _follows_word(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return whether the byte at each offset is a space not preceded by whitespace."""
        preceding_bytes = (data.take(offsets - lag, mode="clip") for lag in (2, 1))
        return (data[offsets] == _SPACE) & ~self._ends_blank[*preceding_bytes]

    def _tokenize_words(self, words: pa.Array) -> pa.ListArray:
        """Concatenate words where safe, tokenize, and map token IDs back to words by byte offset."""
        data, bounds = utf8_bytes(words)
        is_batch_start = ~self._follows_word(data, bounds[:-1])
        is_batch_start[::_WORDS_PER_CALL] = True
        batches = binary_array(data, bounds[np.append(is_batch_start, True)]).view(
            pa.string()
        )
        ids = []
        for batch in batches.to_numpy(zero_copy_only=False):
            ids += self._tokenizer.encode(batch, add_special_tokens=False).ids
        ids = np.array(ids, np.int32)
        token_bounds = np.searchsorted(sizes_to_bounds(self._widths[ids]), bounds)
        return pa.ListArray.from_arrays(token_bounds, ids)

    def tokenize(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token IDs of all texts and the offsets that delimit each text."""
        data, bounds = utf8_bytes(texts)
        spaces = np.flatnonzero(data == _SPACE)
        return self._cache.expand(
            Words.cut(data, bounds, spaces[self._follows_word(data, spaces)])
        )


def tokenize_and_split(
    documents: DataFrame, tokenizer_path: str, max_length: int, eos_id: int
) -> DataFrame:
    """Tokenize each text in full, append `eos_id`, and split it if it exceeds `max_length` tokens.

    Returns `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length`, and
    `ids` as little-endian uint32. Only a document's first piece can be shorter than `max_length`.
    A null or empty text yields just `eos_id`. Each row is a separate document, including duplicate
    rows and IDs. `tokenizer_path` points to a byte-level BPE in the `tokenizers` library format,
    and only needs to exist on the driver.
    """
    config_json = Path(tokenizer_path).read_text(encoding="utf-8")
    _check_splits_at_spaces(json.loads(config_json))
    broadcast_config = documents.sparkSession.sparkContext.broadcast(config_json)

    def tokenize_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        tokenizer = _WordTokenizer(broadcast_config.value)
        for batch in split_text_batches(batches):
            ids, bounds = tokenizer.tokenize(batch["text"])
            ids = np.insert(ids, bounds[1:], eos_id).astype("<u4")
            sizes = np.diff(bounds) + 1
            piece_bounds = sizes_to_bounds(-(-sizes // max_length))
            doc_index = get_segment_ids(piece_bounds)
            piece_index = np.arange(len(doc_index)) - piece_bounds[doc_index]
            end = (sizes[doc_index] - 1) % max_length + 1 + piece_index * max_length
            length = np.minimum(end, max_length)
            yield {
                "doc_id": batch["doc_id"].take(doc_index),
                "piece": piece_index,
                "start": end - length,
                "length": length,
                "ids": binary_array(ids, sizes_to_bounds(length)),
            }

    return map_partitions(
        documents.select(F.col("doc_id").cast("long"), "text"),
        tokenize_partition,
        "doc_id long, piece int, start long, length long, ids binary",
    )
