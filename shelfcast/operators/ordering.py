"""Running totals, ranks and exact quantiles over groups of any size.

A window function sorts each group in a single task, which fails when the data is skewed towards
one model, experiment or column. Here the rows are range-partitioned into slices instead, so a large
group is spread over many tasks. Each slice evaluates the window on its own rows and then combines
the result with the partial aggregates of the group's preceding slices.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelfcast.sources.workspace import materialize

_SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by `keys` and sorted by `order`, which must be unique within each group."""

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[Column | str]

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
    ) -> Self:
        """Range-partition `df` into slices and eagerly materialize the result."""
        # Range bounds are sampled. Materialize to keep them stable across later reads and retries.
        sliced_df = df.repartitionByRange(*keys, *order).withColumn(
            _SLICE_COLUMN, F.spark_partition_id()
        )
        return cls(materialize(sliced_df), keys, order)

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop(_SLICE_COLUMN)

    def running_sum(self, name: str, value: Column, total: str | None = None) -> Self:
        """Add the sum of `value` up to and including each row, and optionally the group's total."""
        columns = {name: F.sum(value).over(self._so_far()) + F.zeroifnull("_earlier")}
        if total:
            slice_window = self._so_far().rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
            columns[total] = F.coalesce("_whole", F.sum(value).over(slice_window))
        return self._with_carry(F.sum, value, columns)

    def running_min(self, name: str, value: Column) -> Self:
        """Add the minimum of `value` up to and including each row."""
        cumulative_min = F.least(F.min(value).over(self._so_far()), "_earlier")
        return self._with_carry(F.min, value, {name: cumulative_min})

    def row_number(self, name: str) -> Self:
        """Add a 1-based row number within each group."""
        return self.running_sum(name, F.lit(1))

    def _so_far(self) -> WindowSpec:
        slice_window = Window.partitionBy(*self.keys, _SLICE_COLUMN).orderBy(
            *self.order
        )
        return slice_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def _with_carry(
        self,
        agg_func: Callable[[Column], Column],
        value: Column,
        columns: dict[str, Column],
    ) -> Self:
        """Add `columns`, which may reference cross-slice aggregates of `value`.

        `_earlier` covers the group's preceding slices, and `_whole` covers the entire group.
        """
        group_window = Window.partitionBy(*self.keys)
        preceding_window = group_window.orderBy(_SLICE_COLUMN).rowsBetween(
            Window.unboundedPreceding, -1
        )
        join_key = F.struct(*self.keys, _SLICE_COLUMN)
        carry_df = (
            self.sliced.groupBy(*self.keys, _SLICE_COLUMN)
            .agg(agg_func(value).alias("part"))
            .select(
                join_key.alias("_piece"),
                agg_func(F.col("part")).over(preceding_window).alias("_earlier"),
                agg_func(F.col("part")).over(group_window).alias("_whole"),
                F.count("*").over(group_window).alias("n_slices"),
            )
            .filter(F.col("n_slices") > 1)
            .drop("n_slices")
        )
        # Only a slice's first and last groups can span multiple slices, so the broadcast has at
        # most two rows per slice.
        joined_df = self.sliced.join(
            F.broadcast(carry_df), join_key == F.col("_piece"), "left"
        )
        return replace(
            self, sliced=joined_df.withColumns(columns).drop(*carry_df.columns)
        )


def cumulative_counts(histogram_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add `n_up_to` and `n_total` to a histogram of `keys`, `value` and its count `n`."""
    groups = OrderedGroups.of(histogram_df, keys, ["value"])
    return groups.running_sum("n_up_to", F.col("n"), total="n_total").rows


def exact_quantile(probability: float) -> Column:
    """Aggregate one group of `cumulative_counts` to a quantile, using linear interpolation."""
    position = (F.col("n_total") - 1) * probability
    lower = F.min(F.when(F.col("n_up_to") > F.floor(position), F.col("value"))).cast(
        "double"
    )
    upper = F.min(F.when(F.col("n_up_to") > F.ceil(position), F.col("value"))).cast(
        "double"
    )
    return lower + (upper - lower) * F.min(position - F.floor(position))


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank: str = "rank",
) -> DataFrame:
    """Return the first `n` rows of each group, with a 1-based row number in the `rank` column.

    Spark limits each input partition to `n` rows per group before the shuffle, so the final task
    stays cheap even for a large group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank, row_number).filter(F.col(rank) <= n)


def _select_row_per_group(
    agg_func: Callable,
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    extra_aggs: Mapping,
) -> DataFrame:
    value_cols = [
        name for name in df.columns if name not in keys and name not in extra_aggs
    ]
    selected_row = agg_func(F.struct(*value_cols), F.struct(*order)).alias("_row")
    agg_exprs = [aggregate.alias(name) for name, aggregate in extra_aggs.items()]
    return (
        df.groupBy(*keys)
        .agg(selected_row, *agg_exprs)
        .select(*keys, "_row.*", *extra_aggs)
    )


def first_row_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **extra_aggs
) -> DataFrame:
    """Return the first row of each group by `order`, plus `extra_aggs`. Nulls sort first."""
    return _select_row_per_group(F.min_by, df, keys, order, extra_aggs)


def last_row_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **extra_aggs
) -> DataFrame:
    """Return the last row of each group by `order`, plus `extra_aggs`. Nulls sort first."""
    return _select_row_per_group(F.max_by, df, keys, order, extra_aggs)
