"""Bin packing of pieces into fixed-capacity sequences, without splitting the pieces further.

At most two pieces longer than a third of the capacity fit in a sequence, so packing them is a
matching problem: the longest is paired with the longest that still fits. The smaller pieces are
then packed using best-fit decreasing.

Pieces of equal length are interchangeable. The packing is therefore planned globally from the
length histogram, whose size is bounded by the capacity, and each piece is assigned a slot by its
rank among pieces of the same length. Partitioning does not increase the number of sequences.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.sources.literals import create_small_df
from shelfcast.sources.schemas import LONG, schema_of
from shelfcast.sources.workspace import materialize

_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "copies",
    "first_sequence",
    "first_offset",
)


class Layout(NamedTuple):
    """A packing pattern of (length, copies) `runs`, shared by `n_sequences` sequences."""

    runs: tuple[tuple[int, int], ...]
    n_sequences: int

    @property
    def fill(self) -> int:
        return sum(length * copies for length, copies in self.runs)


def _pair_large_pieces(counts: Mapping[int, int], capacity: int) -> Iterator[Layout]:
    remaining = {length: counts[length] for length in sorted(counts, reverse=True)}
    for length in remaining:
        for other in remaining:
            if other <= min(length, capacity - length):
                n_pairs = min(remaining[length], remaining[other]) // (
                    2 if other == length else 1
                )
                remaining[length] -= n_pairs
                remaining[other] -= n_pairs
                yield Layout(((length, 1), (other, 1)), n_pairs)
        yield Layout(((length, 1),), remaining[length])


def plan_layouts(counts: Mapping[int, int], capacity: int) -> list[Layout]:
    """Plan layouts for `counts[length]` pieces of each length. Cost does not grow with counts."""
    if not all(length and 0 < length <= capacity for length in counts):
        raise ValueError(f"every length must lie between 1 and {capacity}")
    by_gap: dict[int, list[Layout]] = defaultdict(list)

    def add_layout(layout: Layout) -> None:
        if layout.runs and layout.n_sequences:
            by_gap[capacity - layout.fill].append(layout)

    large_counts = {length: n for length, n in counts.items() if 3 * length > capacity}
    for layout in _pair_large_pieces(large_counts, capacity):
        add_layout(layout)
    for length in sorted(counts.keys() - large_counts.keys(), reverse=True):
        remaining = counts[length]
        while remaining:
            gap = next(
                (gap for gap in range(length, capacity) if by_gap.get(gap)), capacity
            )
            runs, n_open = by_gap[gap].pop() if gap < capacity else ((), remaining)
            # The chosen sequence remains the best fit for this length until it runs out of space.
            copies = min(gap // length, remaining)
            n_used = min(n_open, remaining // copies)
            add_layout(Layout((*runs, (length, copies)), n_used))
            add_layout(Layout(runs, n_open - n_used))
            remaining -= n_used * copies
    return [layout for gap in sorted(by_gap) for layout in by_gap[gap]]


def _generate_slots(layouts: list[Layout]) -> Iterator[dict]:
    """Yield a slot for each run of each layout, with the range of piece ranks assigned to it."""
    next_rank, first_sequence = Counter(), 0
    for runs, n_sequences in layouts:
        offset = 0
        for length, copies in runs:
            end_rank = next_rank[length] + n_sequences * copies
            values = (
                length,
                next_rank[length],
                end_rank,
                copies,
                first_sequence,
                offset,
            )
            yield dict(zip(_SLOT_COLUMNS, values))
            next_rank[length], offset = end_rank, offset + length * copies
        first_sequence += n_sequences


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each row a zero-based `sequence_id` and an `offset` according to its `length`.

    Every row is assigned exactly once, including duplicates, and sequences are filled contiguously
    from offset 0. Pieces of equal length are assigned in input order. Existing columns with the
    same names are overwritten. Empty input produces no sequences. Raises `ValueError` if a length
    is null, below 1 or above `capacity`.
    """
    # Materialize the partition and row ids so that ranks are stable across task retries.
    indexed = materialize(
        pieces.select(
            F.struct("*").alias("row"),
            F.col("length").cast("long"),
            F.spark_partition_id().alias("part"),
            F.monotonically_increasing_id().alias("place"),
        )
    )
    counts = materialize(indexed.groupBy("length", "part").agg(F.count("*").alias("n")))
    # Group all invalid lengths under null to bound the size of the histogram.
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    layouts = plan_layouts(
        dict(counts.groupBy(valid_length).agg(F.sum("n")).collect()), capacity
    )
    schema = schema_of(**dict.fromkeys(_SLOT_COLUMNS, LONG))
    slots = create_small_df(pieces.sparkSession, _generate_slots(layouts), schema)

    # Lengths may be heavily skewed, so rank within each input partition and then add an offset.
    rank_offset = F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col(
        "n"
    )
    local_rank = (
        F.row_number().over(Window.partitionBy("length", "part").orderBy("place")) - 1
    )
    assigned = (
        indexed.withColumn("within", local_rank)
        .join(
            counts.select("length", "part", rank_offset.alias("before")),
            ["length", "part"],
        )
        .withColumn("rank", F.col("before") + F.col("within"))
        .join(F.broadcast(slots), "length")
        .filter(
            (F.col("first_rank") <= F.col("rank")) & (F.col("rank") < F.col("end_rank"))
        )
    )
    sequence_id = F.expr("first_sequence + (rank - first_rank) div copies")
    offset = F.expr("first_offset + (rank - first_rank) % copies * length")
    row = F.col("row").withField("sequence_id", sequence_id).withField("offset", offset)
    return assigned.select(row.alias("row")).select("row.*")


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its pieces' concatenated `ids`, `doc_ids` and `offsets`."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return packed_pieces.groupBy("sequence_id").agg(
        F.aggregate(
            pieces["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        pieces["doc_id"].alias("doc_ids"),
        pieces["offset"].alias("offsets"),
    )
