"""Corpus-wide removal of exact and near-duplicate lines.

An edit inserts, deletes or substitutes a word, so boilerplate is detected even when a date or name
in it varies. Two lines within `k` edits become equal after deleting at most `k` words from each
(Bocek, Hunt and Stiller, 2007). Each line emits hashes of these deletion variants, a self-join on
the hash produces candidate pairs, and the edit distance of each pair is then verified.

Two optimisations reduce the cost without changing the result. Exact duplicates are removed first.
Also, since `k` edits leave at least one of `k + 1` segments intact, variants are only generated for
lines that share a segment hash (an anchor) with another line.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.arrays import bind, indices
from shelfcast.llm.batches import (
    sizes_to_bounds,
    make_arrow_udf,
    map_partitions,
    get_segment_ids,
    split_text_batches,
)
from shelfcast.llm.joins import (
    DOCUMENT_KEY_TYPE,
    document_key,
    join_sparse,
    lookup_join_documents,
)
from shelfcast.llm.words import SpanHashes, Words
from shelfcast.sources.workspace import materialize

_LOCATION_TYPE = f"struct<key: {DOCUMENT_KEY_TYPE}, line_no: int>"
_VARIANTS_AT_ONCE = 1 << 18


def is_within_edit_distance(a: list, b: list, max_edits: int) -> bool:
    """Return whether the Levenshtein distance between two sequences is at most `max_edits`."""
    prefix_len = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), None)
    if prefix_len is None:
        return abs(len(a) - len(b)) <= max_edits
    suffixes = (
        (a[prefix_len + i :], b[prefix_len + j :]) for i, j in ((1, 1), (1, 0), (0, 1))
    )
    return max_edits > 0 and any(
        is_within_edit_distance(*pair, max_edits - 1) for pair in suffixes
    )


def _generate_deletions(
    line_ids: np.ndarray, deletions: np.ndarray, sizes: np.ndarray, n_remaining: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of line ids and deleted word positions.

    The input comes first, followed by every extension with up to `n_remaining` later positions.
    """
    yield line_ids, deletions
    if not n_remaining:
        return
    next_position = deletions.max(axis=1, initial=-1) + 1
    bounds = sizes_to_bounds(sizes[line_ids] - next_position)
    for start in range(0, bounds[-1], _VARIANTS_AT_ONCE):
        variant_ids = np.arange(start, min(start + _VARIANTS_AT_ONCE, bounds[-1]))
        parents = np.searchsorted(bounds, variant_ids, side="right") - 1
        new_positions = next_position[parents] + variant_ids - bounds[parents]
        extended = np.column_stack([deletions[parents], new_positions])
        yield from _generate_deletions(
            line_ids[parents], extended, sizes, n_remaining - 1
        )


def _line_location() -> Column:
    return F.struct("key", "line_no").alias("place")


def _group_by_document(locations: DataFrame) -> DataFrame:
    """Collect the distinct `line_nos` per `key`. Array size is bounded by the document's length."""
    return locations.groupBy("place.key").agg(
        F.collect_set("place.line_no").alias("line_nos")
    )


def _estimate_row_bytes() -> Column:
    """Estimate the size in bytes of a `_group_by_document` row in a hash table."""
    return 128 + 4 * F.size("line_nos")


def _keep_duplicate_hashes(df: DataFrame, hash_column: str) -> DataFrame:
    """Return the rows whose value in `hash_column` occurs more than once."""
    duplicates = (
        df.groupBy(hash_column).count().filter(F.col("count") > 1).select(hash_column)
    )
    return join_sparse(df, duplicates, hash_column, row_bytes=40, how="left_semi")


@dataclass(frozen=True)
class LineDedup:
    """Drops each line within `max_edits` word edits of any earlier line, even a dropped one.

    Lines are split on line feeds and compared word by word, ignoring spacing but not case. Lines
    with fewer than `min_words` words only match exactly, and blank lines are always kept. Lines
    are ordered by `doc_id` (nulls first), then by line number. Different texts with the same id are
    ordered by hash. Rows with the same id and text count as one document and get the same result.
    There is no limit on line length, but a line of `n` words has about `n ** max_edits` variants.
    """

    max_edits: int = 1
    min_words: int = 5

    def __post_init__(self):
        if not 0 <= self.max_edits < self.min_words:
            raise ValueError("max_edits must be at least 0 and below min_words")

    def apply(
        self, documents: DataFrame, count_column: str = "n_lines_dropped"
    ) -> DataFrame:
        """Remove duplicate lines from `text` and store the number removed in `count_column`.

        All rows are kept. Null text stays null, and a text that loses all its lines becomes empty.
        Other columns pass through, except that an existing `count_column` is overwritten. Empty
        input produces empty output.
        """
        duplicates = _group_by_document(self.repeated_lines(documents))
        joined, match = lookup_join_documents(
            documents, duplicates, _estimate_row_bytes()
        )

        def drop_duplicate_lines(lines: Column) -> Column:
            kept_line_nos = F.array_except(
                indices(F.lit(0), F.size(lines)), match["line_nos"]
            )
            return F.array_join(
                F.transform(kept_line_nos, lambda line_no: lines[line_no]), "\n"
            )

        text = F.when(
            match.isNotNull(), bind(F.split("text", "\n"), drop_duplicate_lines)
        )
        n_dropped = F.zeroifnull(F.array_size(match["line_nos"])).cast("long")
        updated_columns = {
            "text": text.otherwise(F.col("text")),
            count_column: n_dropped,
        }
        return joined.withColumns(updated_columns).drop(match)

    def repeated_lines(self, documents: DataFrame) -> DataFrame:
        """Return the location of each duplicate line as a `place` struct of `key` and `line_no`.

        A location may appear more than once.
        """
        texts = documents.select(document_key().alias("key"), "text")
        schema = (
            f"key {DOCUMENT_KEY_TYPE}, line_no int, digest binary, anchors array<long>"
        )
        lines = map_partitions(texts, self._describe_lines, schema)
        lines = materialize(lines.select(_line_location(), "digest", "anchors"))
        first_seen = (
            lines.groupBy("digest")
            .agg(F.min("place").alias("first"), F.count("*").alias("n"))
            .filter(F.col("n") > 1)
        )
        lines = join_sparse(
            lines, first_seen.drop("n"), "digest", row_bytes=160, how="left"
        )
        is_duplicate = F.col("place") != F.coalesce("first", "place")
        anchors = lines.filter(~is_duplicate).select(
            "place", F.explode("anchors").alias("anchor")
        )
        candidates = self._fetch(_keep_duplicate_hashes(anchors, "anchor"), texts)
        return (
            lines.filter(is_duplicate)
            .select("place")
            .union(self._near_repeats(candidates))
        )

    def _describe_lines(self, batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in split_text_batches(batches):
            lines = pc.split_pattern(batch["text"].fill_null(""), "\n")
            words = Words.of(lines.values)
            line_bounds = lines.offsets.to_numpy()
            hashes, nonblank_indices = words.hashes(), np.flatnonzero(
                np.diff(words.bounds)
            )
            bounds = np.append(words.bounds[nonblank_indices], len(hashes))
            doc_indices = get_segment_ids(line_bounds)[nonblank_indices]
            digests = [
                xxhash.xxh3_128_digest(hashes[i:j])
                for i, j in pairwise(bounds.tolist())
            ]
            yield {
                "key": batch["key"].take(doc_indices),
                "line_no": nonblank_indices - line_bounds[doc_indices],
                "digest": digests,
                "anchors": self._anchors(SpanHashes(hashes), bounds),
            }

    def _anchors(self, spans: SpanHashes, bounds: np.ndarray) -> pa.ListArray:
        """Hash each line's segments so that lines within `max_edits` share at least one hash.

        The first and last segments are aligned to the ends of the line, while inner segments may be
        shifted by edits. Segment width depends on the shorter line of a pair, which could be either
        one. It is rounded down to three significant bits so that both cases usually agree.
        """
        starts = bounds[:-1]
        ends = bounds[1:]
        k = self.max_edits
        anchors = []
        valid = []
        previous_width = 0
        shifts = range(-k, k + 1)
        for length_diff in range(k + 1):
            shorter_length = ends - starts - length_diff
            width = np.maximum(shorter_length // (k + 1), 1)
            width -= width % (1 << np.maximum(np.frexp(width)[1] - 3, 0))
            inner = (
                (j, starts + j * width + shift) for j in range(1, k) for shift in shifts
            )
            for segment, start in [(0, starts), *inner, (k, ends - width)][
                : None if k else 1
            ]:
                start = np.clip(start, starts, ends - width)
                anchors.append(
                    spans.of(start, start + width, placed_at=segment).view(np.int64)
                )
                valid.append(
                    (shorter_length >= self.min_words) & (width != previous_width)
                )
            previous_width = width
        anchors = np.column_stack(anchors)
        valid = np.column_stack(valid)
        return pa.ListArray.from_arrays(
            sizes_to_bounds(valid.sum(axis=1)), anchors[valid]
        )

    @staticmethod
    def _fetch(locations: DataFrame, texts: DataFrame) -> DataFrame:
        """Look up the `line` text for each distinct `place`."""

        def select_lines(lines: Column) -> Column:
            return F.transform(
                "line_nos",
                lambda n: F.struct(n.alias("line_no"), lines[n].alias("line")),
            )

        matched = join_sparse(
            texts, _group_by_document(locations), "key", _estimate_row_bytes()
        )
        lines = matched.select(
            "key", F.inline(bind(F.split("text", "\n"), select_lines))
        )
        return materialize(lines.select(_line_location(), "line").distinct())

    def _variants(self, batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        """Yield each line's deletion neighbourhood, with the deleted positions encoded in `gaps`.

        Gaps are relative to the variant, so a gap shared by two lines is a single substitution.
        """
        for batch in split_text_batches(batches):
            words = Words.of(batch["text"])
            spans = SpanHashes(words.hashes())
            sizes = np.diff(words.bounds)
            originals = np.arange(len(sizes)), np.empty((len(sizes), 0), np.int64)
            for line_ids, deletions in _generate_deletions(
                *originals, sizes, self.max_edits
            ):
                n_deleted = deletions.shape[1]
                offset = words.bounds[line_ids, None]
                starts = np.column_stack([np.zeros_like(line_ids), deletions + 1])
                ends = np.column_stack([deletions, sizes[line_ids]])
                hashes = spans.of(
                    offset + starts, offset + ends, starts - np.arange(n_deleted + 1)
                )
                gaps = (deletions - np.arange(n_deleted)) * self.max_edits
                for i in range(1, n_deleted):
                    gaps[:, i] = np.maximum(gaps[:, i], gaps[:, i - 1] + 1)
                gap_bounds = np.arange(len(line_ids) + 1) * n_deleted
                yield {
                    "variant": hashes.sum(axis=1).view(np.int64),
                    "place": batch["place"].take(line_ids),
                    "gaps": pa.ListArray.from_arrays(gap_bounds, gaps.ravel()),
                }

    def _near_repeats(self, lines: DataFrame) -> DataFrame:
        """Return the locations of the distinct `lines` within `max_edits` of an earlier line.

        Lines with the same variant and gaps are equally far from any other line with that variant,
        so only the earliest is joined against. This keeps the join linear: a template filled in a
        million ways produces a million pairs.
        """
        variants = map_partitions(
            lines.withColumnRenamed("line", "text"),
            self._variants,
            f"variant long, place {_LOCATION_TYPE}, gaps array<long>",
        )
        variants = materialize(_keep_duplicate_hashes(variants, "variant"))
        earliest = variants.groupBy("variant", F.col("gaps").alias("other_gaps")).agg(
            F.min("place").alias("other_place")
        )
        candidate_pairs = (
            self._by_meeting(variants, "gaps", is_later=True)
            .join(
                self._by_meeting(earliest, "other_gaps", is_later=False),
                ["variant", "meeting"],
            )
            .filter(F.col("other_place") < F.col("place"))
            .filter(F.size(F.array_union("gaps", "other_gaps")) <= self.max_edits)
            .select("place", "other_place")
            .distinct()
            .join(lines, "place")
            .join(lines.toDF("other_place", "other_line"), "other_place")
        )
        is_near_duplicate = make_arrow_udf(self._are_near, "boolean")
        return candidate_pairs.filter(is_near_duplicate("line", "other_line")).select(
            "place"
        )

    def _by_meeting(self, variants: DataFrame, gaps: str, is_later: bool) -> DataFrame:
        """Explode each variant by a secondary join key, `meeting`, with a row per way to match.

        Matching lines either share a gap or have so few gaps that each can count as an edit. In the
        latter case, a negative key encodes both gap counts. Without this key, a run of one repeated
        word, whose deletions all give the same variant, would cross join all of its gaps.
        """

        def count_key(n_other: Column) -> Column:
            n_later, n_earlier = (
                (F.size(gaps), n_other) if is_later else (n_other, F.size(gaps))
            )
            return -1 - n_later * (self.max_edits + 1) - n_earlier

        count_keys = F.transform(
            F.sequence(F.lit(0), self.max_edits - F.size(gaps)), count_key
        )
        return variants.withColumn("meeting", F.explode(F.concat(gaps, count_keys)))

    def _are_near(self, *columns: pa.Array) -> pa.Array:
        left, right = (lines.cast(pa.binary()).to_pylist() for lines in columns)
        matches = (
            is_within_edit_distance(a.split(), b.split(), self.max_edits)
            for a, b in zip(left, right)
        )
        return pa.array(matches, pa.bool_())
