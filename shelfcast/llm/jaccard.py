"""Exact, size-aware Jaccard self-join of documents on word shingles.

Similar sets share several of their rarest shingles, so only that prefix of each set is indexed.
Candidates are generated with the heavy-light overlap join of Deng, Tao and Li (2018):

- A light set is indexed by every two-element subset of its prefix. Light sets that share a subset
  are candidates, which avoids scanning long posting lists even if individual shingles are frequent.
- A heavy set would produce too many subsets. It probes the posting lists of its prefix shingles
  instead, and sets that co-occur with it in enough lists are candidates.
- The size boundary between light and heavy sets is chosen to minimise the estimated cost.

Every candidate pair is verified against the full texts. Frequency and cost estimates affect only
performance, never the result. Identical sets are deduplicated first, so they add no further work.
"""

import logging
import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.arrays import between
from shelfcast.llm.batches import map_partitions, split_text_batches
from shelfcast.llm.components import connected_components, relabel_components
from shelfcast.llm.joins import (
    DOCUMENT_KEY_TYPE,
    broadcast_if_small,
    document_key,
    join_sparse,
    lookup_join,
    lookup_join_documents,
)
from shelfcast.llm.shingles import count_shingles, meets_jaccard_threshold, shingle_sets
from shelfcast.sources.workspace import materialize

_log = logging.getLogger(__name__)

# Candidates must share `_SUBSET_SIZE` prefix shingles. Large sets overlap by chance more often, so
# the required overlap grows by one for every `_SHINGLES_PER_VOTE` shingles in the set.
_SUBSET_SIZE, _SHINGLES_PER_VOTE = 2, 100

# Cost of scanning one posting list entry, relative to shuffling one.
_SCAN_COST = 0.01

# Upper limit on light set size. Above it, subsets would far outnumber shingles.
_MAX_LIGHT_SIZE = 1000

# A prefix is dense (`crowded`) if it includes shingles found in roughly this many documents or more.
_DENSE_THRESHOLD = 24

# Longer posting lists are split into tiles of about this many entries, scanned by separate tasks.
_TILE = 512

_PROFILE_SCHEMA = f"""
    key {DOCUMENT_KEY_TYPE}, digest binary, size long, prefix array<long>, crowded boolean,
    light_cost double, heavy_cost double"""


def choose_size_boundary(
    costs: Mapping[int, tuple[float, float]], threshold: Fraction
) -> int:
    """Choose the minimum size of a heavy set, given the total (light, heavy) cost for each size.

    Light sets large enough to match a heavy set are also indexed by shingle and incur both costs.
    """

    def estimate_cost(boundary: int) -> float:
        min_indexed_size = math.ceil(threshold * boundary)
        return sum(
            light_cost * (size < boundary) + heavy_cost * (size >= min_indexed_size)
            for size, (light_cost, heavy_cost) in costs.items()
        )

    return min(range(_MAX_LIGHT_SIZE + 2), key=estimate_cost)


def _required_overlap(a: Column, b: Column) -> Column:
    """Return the number of posting lists in which the two entries' sets must co-occur.

    Any value up to the default keeps the join exact. Near-duplicates with dense prefixes would pass
    any count filter, so they use an overlap of one, which gives a tighter positional filter.
    """
    default_overlap = _SUBSET_SIZE + F.floor(
        F.least(a["size"], b["size"]) / _SHINGLES_PER_VOTE
    )
    return F.when(a["is_subset"] | (a["crowded"] & b["crowded"]), 1).otherwise(
        default_overlap
    )


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose `width`-word shingle sets have Jaccard similarity >= `threshold`.

    Sets come from `shingles.shingle_sets`, so null texts and texts without words never match.
    Only `doc_id` and the full `text` are read. Every row is treated as a document, including
    duplicate rows and rows with null or duplicate ids. `boundary` overrides the cost-based size
    boundary. `counter_bits` sizes the shingle frequency table; more bits help distinguish rare
    shingles in a larger corpus.
    """

    width: int = 5
    threshold: float = 0.8
    boundary: int | None = None
    counter_bits: int = 22

    def __post_init__(self):
        # At a threshold of 0.5 or less, distinct sets could match on a single shingle.
        if not 0.5 < self.threshold <= 1 or self.width < 1:
            raise ValueError(
                "threshold must be above 0.5 and at most 1, and width at least 1"
            )

    @property
    def _share(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def components(self, documents: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_shingles`, `component_id` and `class_id` for each input row.

        `component_id` is the smallest id in the connected component, and `class_id` is the smallest
        among documents with an identical shingle set. Both ignore null ids. Empty input yields an
        empty result.
        """
        return self._members(documents).select(
            "key.doc_id",
            F.col("size").alias("n_shingles"),
            F.coalesce("first.doc_id", "key.doc_id").alias("component_id"),
            F.coalesce("class_id", "key.doc_id").alias("class_id"),
        )

    def links(self, documents: DataFrame) -> DataFrame:
        """Return all links between distinct sets as `class_id` and the higher `other_class_id`.

        The link count is quadratic in a near-duplicate group's size. `components` avoids
        enumerating all of these links.
        """
        sets = self._distinct_sets(self._profiles(documents))
        pairs = self._open_pairs(self._entries(sets), _singleton_components(sets))
        links = self._verified(pairs, sets, documents)
        return links.select(
            F.least("a_id", "b_id").alias("class_id"),
            F.greatest("a_id", "b_id").alias("other_class_id"),
        )

    def keep_first(self, documents: DataFrame) -> DataFrame:
        """Deduplicate each component to the row with the smallest id. Keep all rows with no words."""
        duplicates = (
            self._members(documents)
            .filter(F.col("size") > 0)
            .groupBy("key", (F.col("key") == F.col("first")).alias("is_first"))
            .count()
            .filter(~F.col("is_first") | (F.col("count") > 1))
        )
        joined, match = lookup_join_documents(documents, duplicates, row_bytes=128)
        (match_name,) = set(joined.columns) - set(documents.columns)
        representatives = joined.filter(match["is_first"]).dropDuplicates([match_name])
        return joined.filter(match.isNull()).union(representatives).drop(match_name)

    def _members(self, documents: DataFrame) -> DataFrame:
        """Return each row's `key`, `size`, `class_id` and its component's minimum key (`first`).

        Each set is first compared with one central neighbour, which connects most of a group of
        near-duplicates in linear time. The full join then skips pairs that are already connected.
        """
        profiles = self._profiles(documents)
        sets = self._distinct_sets(profiles)
        entries = self._entries(sets)
        links = self._verified(self._pairs_with_leaders(entries), sets, documents)
        labels = materialize(
            relabel_components(_singleton_components(sets), connected_components(links))
        )
        links = self._verified(self._open_pairs(entries, labels), sets, documents)
        component_edges = links.select("a_component", "b_component").toDF("a", "b")
        labels = relabel_components(labels, connected_components(component_edges))
        groups = labels.groupBy("component").agg(
            _min_key("first"), F.count("*").alias("n_sets")
        )
        representatives = broadcast_if_small(
            groups.filter(F.col("n_sets") > 1), row_bytes=80
        )
        assignments = labels.join(representatives, "component", "left").select(
            "digest",
            F.col("key.doc_id").alias("class_id"),
            F.coalesce("first", "key").alias("first"),
        )
        return profiles.select("key", "digest", "size").join(
            assignments, "digest", "left"
        )

    def _profiles(self, documents: DataFrame) -> DataFrame:
        """Compute the digest, size, prefix and estimated join costs of each row's shingle set."""
        width, threshold = self.width, self._share
        counts = count_shingles(documents, width, self.counter_bits)
        counts -= np.median(counts)
        counts_bc = documents.sparkSession.sparkContext.broadcast(counts)

        def profile_set(shingles: np.ndarray, counters: np.ndarray) -> tuple:
            size = len(shingles)
            max_unmatched = (
                size
                * (threshold.denominator - threshold.numerator)
                // threshold.denominator
            )
            frequencies = counters[shingles & (len(counters) - 1)]
            order = frequencies.argsort(kind="stable")
            prefix_idx = order[
                : max_unmatched + _SUBSET_SIZE + size // _SHINGLES_PER_VOTE
            ]
            list_lengths = frequencies[prefix_idx].clip(1)
            heavy_cost = len(prefix_idx) + _SCAN_COST * list_lengths.sum()
            # A subset's posting list is as long as its rarer shingle's if the two always co-occur,
            # and has about one entry if they are independent. Estimate it with the geometric mean.
            light_cost = np.arange(len(prefix_idx))[::-1] @ (
                1 + _SCAN_COST * np.sqrt(list_lengths)
            )
            is_dense = bool(size and list_lengths[-1] >= _DENSE_THRESHOLD)
            return (
                xxhash.xxh3_128_digest(shingles),
                size,
                shingles[prefix_idx],
                is_dense,
                light_cost,
                heavy_cost,
            )

        def profile_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
            names = ("digest", "size", "prefix", "crowded", "light_cost", "heavy_cost")
            for batch in split_text_batches(batches):
                sets = shingle_sets(batch["text"], width)
                columns = zip(
                    *(profile_set(shingles, counts_bc.value) for shingles in sets)
                )
                yield {"key": batch["key"], **dict(zip(names, columns))}

        texts = documents.select(document_key().alias("key"), "text")
        return materialize(map_partitions(texts, profile_partition, _PROFILE_SCHEMA))

    @staticmethod
    def _distinct_sets(profiles: DataFrame) -> DataFrame:
        """Return one row per distinct non-empty set, with a `set_id` and its minimum `key`."""
        set_aggs = (
            F.first(name).alias(name) for name in profiles.drop("key", "digest").columns
        )
        sets = (
            profiles.filter(F.col("size") > 0)
            .groupBy("digest")
            .agg(_min_key("key"), *set_aggs)
        )
        return materialize(sets.withColumn("set_id", F.monotonically_increasing_id()))

    def _boundary(self, sets: DataFrame) -> int:
        if self.boundary is not None:
            return self.boundary
        size = F.least("size", F.lit(_MAX_LIGHT_SIZE + 1))
        costs = (
            sets.groupBy(size).agg(F.sum("light_cost"), F.sum("heavy_cost")).collect()
        )
        boundary = choose_size_boundary(
            {size: tuple(totals) for size, *totals in costs}, self._share
        )
        _log.info("sets of %d shingles or more are heavy", boundary)
        return boundary

    def _entries(self, sets: DataFrame) -> DataFrame:
        """Build the inverted index of shingles and subsets, dropping single-entry posting lists."""
        boundary = self._boundary(sets)
        prefix = F.col("prefix")

        def make_entry(list_id: Column, position: Column, is_subset: bool) -> Column:
            flag = F.lit(is_subset).alias("is_subset")
            return F.struct(list_id.alias("list_id"), position.alias("position"), flag)

        def make_subset_entries(last: Column, position: Column) -> Column:
            preceding = between(prefix, F.lit(0), position)
            return F.transform(
                preceding, lambda x: make_entry(F.xxhash64(x, last), position, True)
            )

        is_light = F.col("size") < boundary
        set_cols = ("set_id", "size", "crowded", is_light.alias("is_light"))
        subsets = F.flatten(F.transform(prefix, make_subset_entries))
        shingles = F.posexplode(prefix).alias("position", "list_id")
        entries = (
            sets.filter(F.col("size") >= math.ceil(self._share * boundary))
            .select(*set_cols, shingles, F.lit(False).alias("is_subset"))
            .unionByName(sets.filter(is_light).select(*set_cols, F.inline(subsets)))
        )
        shared_lists = entries.groupBy("list_id").count().filter(F.col("count") > 1)
        entry = F.struct(*entries.drop("list_id").columns).alias("entry")
        shared_entries = _join_list_stats(entries, shared_lists)
        return materialize(
            shared_entries.select("list_id", F.col("count").alias("list_length"), entry)
        )

    def _could_link(self, a: Column, b: Column) -> Column:
        """Check that two entries of a posting list pass the length, position and list type filters."""
        p, q = self._share.as_integer_ratio()
        n_preceding = (
            F.when(a["is_subset"], _SUBSET_SIZE).otherwise(_required_overlap(a, b)) - 1
        )
        max_overlap = n_preceding + F.least(
            a["size"] - a["position"], b["size"] - b["position"]
        )
        return (
            (q * F.least(a["size"], b["size"]) >= p * F.greatest(a["size"], b["size"]))
            & ((p + q) * max_overlap >= p * (a["size"] + b["size"]))
            & (a["is_subset"] == (a["is_light"] & b["is_light"]))
        )

    def _candidates(self, entry_pairs: DataFrame, *extra_cols: str) -> DataFrame:
        """Count co-occurrences of entries `a` and `b`, and keep set pairs with enough overlap."""
        a, b = F.col("a"), F.col("b")
        ids = (a["set_id"].alias("a"), b["set_id"].alias("b"))
        return (
            entry_pairs.filter(self._could_link(a, b))
            .groupBy(*ids, _required_overlap(a, b).alias("needed"), *extra_cols)
            .agg(F.count("*").alias("votes"))
            .filter(F.col("votes") >= F.col("needed"))
        )

    def _pairs_with_leaders(self, entries: DataFrame) -> DataFrame:
        """Return at most one candidate per set: the most frequent leader of its posting lists.

        A list's leader is the entry with the lowest prefix position. It has the fewest rarer
        shingles, so it is the closest to the other sets.
        """
        leader = F.min(F.struct("entry.position", "entry"))["entry"].alias("b")
        entries = entries.filter(F.col("list_length") > 2)
        entry_pairs = _join_list_stats(entries, entries.groupBy("list_id").agg(leader))
        non_self_pairs = entry_pairs.withColumnRenamed("entry", "a").filter(
            "a.set_id != b.set_id"
        )
        return (
            self._candidates(non_self_pairs)
            .groupBy("a")
            .agg(F.max_by("b", "votes").alias("b"))
        )

    def _open_pairs(self, entries: DataFrame, labels: DataFrame) -> DataFrame:
        """Return all candidate pairs whose sets belong to different components.

        Only entries outside a posting list's largest component probe it, so the cost is close to
        linear for a list dominated by one component.
        """
        components = labels.select(F.col("set_id").alias("key"), "component")
        entries, match = lookup_join(
            entries, broadcast_if_small(components, 48), F.col("entry.set_id")
        )
        entries = entries.withColumn("component", match["component"]).drop(match)
        multi_component_lists = (
            entries.groupBy("list_id", "component")
            .count()
            .groupBy("list_id")
            .agg(
                F.max_by("component", "count").alias("largest"), F.count("*").alias("n")
            )
            .filter(F.col("n") > 1)
            .drop("n")
        )
        entries = materialize(_join_list_stats(entries, multi_component_lists))
        n_tiles = F.ceil(F.col("list_length") / _TILE)
        is_probe = F.col("component") != F.col("largest")
        payload = F.struct("component", "entry", is_probe.alias("scans"))
        tile = F.pmod(F.xxhash64("entry.set_id"), n_tiles).alias("tile")
        all_tiles = F.explode(F.sequence(F.lit(0), n_tiles - 1)).alias("tile")
        probes = entries.filter(is_probe).select(
            "list_id", all_tiles, payload.alias("scanner")
        )
        entry_pairs = probes.join(
            entries.select("list_id", tile, payload.alias("met")), ["list_id", "tile"]
        ).filter("NOT met.scans OR scanner.component < met.component")
        # The probe side can vary between lists, so order each pair to aggregate its counts together.
        lower = F.least("scanner", "met")
        higher = F.greatest("scanner", "met")
        ordered_pairs = entry_pairs.select(
            lower["entry"].alias("a"),
            higher["entry"].alias("b"),
            lower["component"].alias("a_component"),
            higher["component"].alias("b_component"),
        )
        return self._candidates(ordered_pairs, "a_component", "b_component")

    def _verified(
        self, pairs: DataFrame, sets: DataFrame, documents: DataFrame
    ) -> DataFrame:
        """Return set pairs (`a`, `b`) that meet the threshold, with each set's minimum `doc_id`."""
        pairs = materialize(pairs)
        candidate_ids = pairs.select(
            F.explode(F.array("a", "b")).alias("set_id")
        ).distinct()
        keys = sets.select("set_id", "key").join(candidate_ids, "set_id")
        texts = documents.select(document_key().alias("key"), "text")
        texts = join_sparse(texts, keys, "key", row_bytes=128)
        texts = materialize(texts.select("set_id", "key.doc_id", "text").distinct())
        for side in ("a", "b"):
            pairs = pairs.join(texts.toDF(side, f"{side}_id", f"{side}_text"), side)
        is_match = meets_jaccard_threshold(
            F.col("a_text"), F.col("b_text"), self.width, self._share
        )
        return pairs.filter(is_match).drop("a_text", "b_text")


def _join_list_stats(entries: DataFrame, list_stats: DataFrame) -> DataFrame:
    """Join entries with the aggregates of their posting lists.

    The aggregates are materialized first. Computing them in the join's stage would prevent adaptive
    query execution (AQE) from splitting the skewed partition of a long list.
    """
    return entries.join(materialize(list_stats), "list_id")


def _min_key(name: str) -> Column:
    """Return an aggregate expression for the minimum `key`, ordering null ids last."""
    return F.min(F.struct(F.isnull("key.doc_id"), "key"))["key"].alias(name)


def _singleton_components(sets: DataFrame) -> DataFrame:
    """Assign each set to its own `component`."""
    return sets.select("set_id", "digest", "key", F.col("set_id").alias("component"))
