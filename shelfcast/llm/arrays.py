"""Array and string column expressions that scale near-linearly with input length."""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK_SIZE = 256


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once instead of at every reference in a lambda."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def indices(start: Column, end: Column, step: int = 1) -> Column:
    """Return indices like Python's `range`: end-exclusive, and empty unless `start < end`."""
    return F.when(start < end, F.sequence(start, end - 1, F.lit(step))).otherwise(
        F.array()
    )


def between(values: Column, start: Column, end: Column) -> Column:
    """Return `values[start:end]`, avoiding the full array copy that `slice` makes in a lambda."""
    return F.transform(
        indices(start, F.least(end, F.size(values))), lambda index: values[index]
    )


def prefix_scan(values: Column, combine: Callable = operator.add) -> Column:
    """Return 0 followed by the prefix sums of `values`, or a scan with any associative `combine`.

    Appending to an array copies it, so the scan runs per block and across the block totals.
    """
    zero = F.lit(0).cast("long")

    def scan(items: Column, initial: Column) -> Column:
        def accumulate(acc: Column, x: Column) -> Column:
            return F.concat(acc, F.array(combine(F.element_at(acc, -1), x)))

        return F.aggregate(items, F.array(initial), accumulate)

    def split_into_blocks(items: Column) -> Column:
        starts = indices(F.lit(0), F.size(items) + 1, _BLOCK_SIZE)
        return F.transform(
            starts, lambda start: between(items, start, start + _BLOCK_SIZE)
        )

    def reduce_block(block: Column) -> Column:
        return F.aggregate(block, zero, lambda acc, x: combine(acc, x))

    def scan_blocks(blocks: Column) -> Column:
        return bind(
            scan(F.transform(blocks, reduce_block), zero),
            lambda offsets: F.transform(
                blocks,
                lambda block, index: F.slice(
                    scan(block, offsets[index]), 1, _BLOCK_SIZE
                ),
            ),
        )

    return F.flatten(bind(bind(values, split_into_blocks), scan_blocks))


def find_all(text: Column, pattern: Column) -> Column:
    """Return leftmost non-overlapping matches as `value` with code point offsets `start`, `end`."""

    def add_offsets(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        strides = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        spans = F.zip_with(
            matches,
            F.slice(prefix_scan(strides), 2, F.size(matches)),
            lambda match, end: F.struct(
                match.alias("value"),
                (end - F.length(match)).alias("start"),
                end.alias("end"),
            ),
        )
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return bind(F.regexp_extract_all(text, pattern, 0), add_offsets)
