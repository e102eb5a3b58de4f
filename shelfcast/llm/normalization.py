"""SentencePiece text normalisation that tracks the source offset of every output byte."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

WORD_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
_SPACE = ord(" ")


class CharacterMap:
    """A model's compiled replacement rules.

    The format is a byte count, a double-array trie of that size keyed by the sequences to replace,
    and the null-terminated replacement strings. Each key maps to the offset of its replacement.
    """

    def __init__(self, charsmap: bytes):
        trie_end = 4 + int.from_bytes(charsmap[:4], "little")
        units = np.frombuffer(charsmap[4:trie_end], "<u4").astype(np.int64)
        self._labels = units & 0x800000FF
        self._ends_key = (units & 0x100) > 0
        self._child_offsets = (units >> 10) << ((units & 0x200) >> 6)
        self._values = units & 0x7FFFFFFF
        self._replacements = charsmap[trie_end:]

    def longest_matches(self, data: np.ndarray) -> dict[int, tuple[int, bytes]]:
        """Map each offset where a key starts to the end and replacement of its longest match.

        The trie traversal is vectorised over all start offsets and advances one level at a time.
        """
        if not len(self._labels):
            return {}
        matches = {}
        starts = np.arange(len(data))
        nodes = np.full(len(data), self._child_offsets[0])
        depth = 0
        while len(starts):
            next_bytes = data[starts + depth]
            nodes = nodes ^ next_bytes
            has_child = self._labels[nodes] == next_bytes
            starts = starts[has_child]
            nodes = nodes[has_child]
            depth = depth + 1
            is_key = self._ends_key[nodes]
            nodes = nodes ^ self._child_offsets[nodes]
            for start, offset in zip(
                starts[is_key].tolist(), self._values[nodes[is_key]].tolist()
            ):
                replacement = self._replacements[
                    offset : self._replacements.index(0, offset)
                ]
                matches[start] = (start + depth, replacement)
            in_bounds = starts + depth < len(data)
            starts = starts[in_bounds]
            nodes = nodes[in_bounds]
        return matches


@dataclass(frozen=True)
class Normalizer:
    """Applies a model's normalisation rules.

    `protected` holds the model's user-defined pieces, which the character map must not change.
    """

    character_map: CharacterMap
    protected: tuple[bytes, ...]
    add_dummy_prefix: bool
    remove_extra_whitespaces: bool
    escape_whitespaces: bool

    def normalize(self, source: bytes) -> tuple[bytes, np.ndarray]:
        """Return the normalised text and the source offset of each byte, plus an end offset."""
        text, offsets = self._replace(source)
        space = WORD_MARK.encode() if self.escape_whitespaces else b" "
        if self.remove_extra_whitespaces:
            text, offsets = _collapse_spaces(text, offsets)
        if self.add_dummy_prefix and source:
            text = b" " + text
            offsets = np.concatenate([offsets[:1], offsets])
        is_space = np.frombuffer(text + b"\0", np.uint8) == _SPACE
        text = text.replace(b" ", space)
        offsets = offsets.repeat(1 + (len(space) - 1) * is_space)
        if self.remove_extra_whitespaces:
            text = text.decode().rstrip(space.decode()).encode()
        return text, offsets[: len(text) + 1]

    def _rewrites(self, source: bytes) -> Iterator[tuple[int, int, bytes]]:
        """Yield non-overlapping leftmost-longest matches as (start, end, replacement)."""
        matches = self.character_map.longest_matches(np.frombuffer(source, np.uint8))
        for piece in sorted(self.protected, key=len):
            start = -1
            while (start := source.find(piece, start + 1)) >= 0:
                matches[start] = (start + len(piece), piece)
        cursor = 0
        for start, (end, replacement) in sorted(matches.items()):
            if start >= cursor:
                yield start, end, replacement
                cursor = end

    def _replace(self, source: bytes) -> tuple[bytes, np.ndarray]:
        """Apply replacements, mapping each byte to the start of its source character or match."""
        is_lead_byte = (np.frombuffer(source + b"\0", np.uint8) & 0xC0) != 0x80
        starts = np.maximum.accumulate(
            np.arange(len(is_lead_byte), dtype=np.int32) * is_lead_byte
        )
        chunks, offsets, cursor = [], [], 0
        for start, end, replacement in self._rewrites(source):
            chunks += [source[cursor:start], replacement]
            offsets += [
                starts[cursor:start],
                np.full(len(replacement), start, np.int32),
            ]
            cursor = end
        return b"".join([*chunks, source[cursor:]]), np.concatenate(
            [*offsets, starts[cursor:]]
        )


def _collapse_spaces(text: bytes, offsets: np.ndarray) -> tuple[bytes, np.ndarray]:
    """Drop leading spaces, and spaces whose source offset differs from the first in their run."""
    data = np.frombuffer(text, np.uint8)
    run_starts = np.maximum.accumulate(
        np.where(data != _SPACE, np.arange(1, len(data) + 1), 0)
    )
    keep_mask = (data != _SPACE) | (
        (run_starts > 0) & (offsets[:-1] == offsets[run_starts])
    )
    return data[keep_mask].tobytes(), offsets[np.append(keep_mask, True)]
