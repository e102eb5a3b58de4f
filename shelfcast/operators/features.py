"""Lag, rolling, price, date and revenue features for a panel with one row per `id` and `date`.

Demand is integer-valued, and offsets count rows, not days. A rolling statistic is null unless its
window is complete and has no nulls. All demand-derived features are lagged by one horizon, so a
whole horizon can be predicted without recursive forecasting.

Spark recomputes a sliding frame from scratch for every row, which for the long windows here would
take about 700 steps per row. They are computed from running totals and short frames instead. Any
combination of blocks costs one shuffle, one sort and two window passes.
"""

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce
from operator import add, and_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelfcast.defaults import HORIZON
from shelfcast.functions.dates import calendar_parts
from shelfcast.functions.numeric import revenue, snap_to_zero
from shelfcast.operators.panel import fill_null_events
from shelfcast.operators.series import series_window, expanding_series_window

# The number of demand lags, and the window lengths in rows.
N_LAGS = 3
DEMAND_WINDOWS = (7, 30, 90, 180)
PRICE_WINDOWS = (7, 30)
PRICE_HISTORY = 365
REVENUE_WINDOW = 28

_ORDER_COLUMN = "_order"

# The largest frame size for which the standard deviation is computed directly.
_SHORT_FRAME_SIZE = 7


def lookback(horizon: int = HORIZON) -> int:
    """Return the number of preceding rows needed to compute a row's features."""
    return max(PRICE_HISTORY, horizon + max(DEMAND_WINDOWS) - 1)


@dataclass(frozen=True)
class FeatureBlock:
    """Named feature expressions and their helper columns, computed in two window passes."""

    features: dict[str, Column]
    first_pass: dict[str, Column] = field(default_factory=dict)
    second_pass: dict[str, Column] = field(default_factory=dict)

    def __or__(self, other: "FeatureBlock") -> "FeatureBlock":
        return FeatureBlock(
            self.features | other.features,
            self.first_pass | other.first_pass,
            self.second_pass | other.second_pass,
        )

    def add_to(self, panel_df: DataFrame, order_by: str = "date") -> DataFrame:
        """Add the feature columns, ordering each series by the `order_by` column."""
        steps = (
            {_ORDER_COLUMN: F.col(order_by)},
            self.first_pass,
            self.second_pass,
            self.features,
        )
        for columns in filter(None, steps):
            panel_df = panel_df.withColumns(columns)
        return panel_df.drop(_ORDER_COLUMN, *self.first_pass, *self.second_pass)


def _lag(value: Column | str, offset: int, default: int | None = None) -> Column:
    return F.lag(value, offset, default).over(series_window(_ORDER_COLUMN))


def _frame(size: int, offset: int) -> WindowSpec:
    """Return a window frame of `size` rows ending `offset` rows before the current row."""
    return series_window(_ORDER_COLUMN).rowsBetween(-(offset + size - 1), -offset)


def _over_full_frame(
    agg_func: Callable, value: Column, size: int, offset: int
) -> Column:
    """Aggregate over a short frame, returning null unless it has `size` non-null values."""
    frame = _frame(size, offset)
    return F.when(F.count(value).over(frame) == size, agg_func(value).over(frame))


def _frame_stddev(
    prefix: str, value: Column, size: int, offset: int
) -> tuple[dict[str, Column], Column]:
    """Return first-pass columns and the standard deviation over a full `_frame(size, offset)`.

    The frame is split into short, equal chunks. Combining the within-chunk and between-chunk
    variances avoids catastrophic cancellation and gives exactly 0 for constant values.
    """
    chunk_size = max(n for n in range(1, _SHORT_FRAME_SIZE + 1) if size % n == 0)
    chunk_stats = {
        f"{prefix}_part_mean": _over_full_frame(F.avg, value, chunk_size, 0),
        f"{prefix}_part_variance": F.var_pop(value).over(_frame(chunk_size, 0)),
    }
    means, variances = (
        [_lag(name, n) for n in range(offset, offset + size, chunk_size)]
        for name in chunk_stats
    )
    deltas = [mean - means[0] for mean in means[1:]]
    between_ss = reduce(add, (delta**2 for delta in deltas)) - reduce(
        add, deltas
    ) ** 2 / len(means)
    stddev = F.sqrt(reduce(add, variances, between_ss) * (chunk_size / (size - 1)))
    return chunk_stats, stddev


def _running_total(value: Column) -> Column:
    """Return the running sum, non-nullable to keep the generated code small enough to compile."""
    return F.coalesce(
        F.sum(value).over(expanding_series_window(_ORDER_COLUMN)), F.lit(0)
    )


def _frame_total(cumsum_col: str, size: int, offset: int) -> Column:
    """Compute the sum over `_frame(size, offset)` as the difference of two running totals."""
    return _lag(cumsum_col, offset, default=0) - _lag(
        cumsum_col, offset + size, default=0
    )


def _split_bits(value: Column, n_bits: int) -> tuple[Column, Column]:
    """Split an integer into its high bits and its lowest `n_bits` bits."""
    return F.shiftright(value, n_bits), value.bitwiseAND((1 << n_bits) - 1)


def _exact_stddev(
    size: int, total: Column, squares_high: Column, squares_low: Column
) -> Column:
    """Compute the sample standard deviation of `size` integers from their sum and sum of squares.

    n * sum(x^2) - sum(x)^2 can need 80 bits and would suffer catastrophic cancellation in doubles.
    Subtracting the high and low bits separately is exact for any integers and 0 for equal ones.
    """
    sum_high, sum_low = _split_bits(total, 16)
    high = squares_high * size - sum_high * sum_high
    low = squares_low * size - sum_low * sum_low
    numerator = (high * 2.0**15 - sum_high * sum_low) * 2.0**17 + low
    return F.sqrt(numerator / (size * (size - 1)))


def demand_lags(horizon: int = HORIZON) -> FeatureBlock:
    """Build `lag_t<N>`: demand lagged by `horizon`, `horizon + 1` and `horizon + 2` rows."""
    offsets = range(horizon, horizon + N_LAGS)
    return FeatureBlock(
        second_pass={f"_lag_t{n}": _lag("demand", n) for n in offsets},
        features={f"lag_t{n}": F.col(f"_lag_t{n}") for n in offsets},
    )


def rolling_demand(horizon: int = HORIZON) -> FeatureBlock:
    """Build `rolling_mean_t<N>` and `rolling_std_t<N>` over N demand rows, lagged by `horizon`."""
    units = F.col("demand").cast("long")
    squares_high, squares_low = _split_bits(units * units, 32)
    running_totals = {
        "_n_demands": F.count(units).over(expanding_series_window(_ORDER_COLUMN)),
        "_units": _running_total(units),
        "_squares_high": _running_total(squares_high),
        "_squares_low": _running_total(squares_low),
    }
    totals, features = {}, {}
    for size in DEMAND_WINDOWS:
        totals |= {
            f"{name}_t{size}": _frame_total(name, size, horizon)
            for name in running_totals
        }
        n_demands, total, *squares = (
            F.col(f"{name}_t{size}") for name in running_totals
        )
        is_complete = n_demands == size
        features[f"rolling_mean_t{size}"] = F.when(is_complete, total / size)
        features[f"rolling_std_t{size}"] = F.when(
            is_complete, _exact_stddev(size, total, *squares)
        )
    return FeatureBlock(features, running_totals, totals)


def price_movements() -> FeatureBlock:
    """Build price volatility and relative drops from the previous price and the past year's high.

    Prices are planned in advance, so these windows can include the current row.
    """
    price = F.col("sell_price")
    # Compute the yearly maximum from the maxima of a few short frames that cover the year.
    span = max(PRICE_WINDOWS)
    last_offset = PRICE_HISTORY - span + 1
    offsets = [*range(1, last_offset, span), last_offset]
    yearly_max = F.greatest(*(_lag("_span_max", offset) for offset in offsets))
    has_full_year = _frame_total("_n_prices", PRICE_HISTORY, 1) == PRICE_HISTORY
    short_std_col, long_std_col = (f"_price_std_t{size}" for size in PRICE_WINDOWS)
    chunk_stats, long_stddev = _frame_stddev("_price", price, span, 0)

    def relative_drop_from(baseline_col: str) -> Column:
        return F.try_divide(F.col(baseline_col) - price, F.col(baseline_col))

    return FeatureBlock(
        first_pass={
            "_n_prices": F.count(price).over(expanding_series_window(_ORDER_COLUMN)),
            "_span_max": F.max(price).over(_frame(span, 0)),
            short_std_col: _over_full_frame(
                F.stddev_samp, price, min(PRICE_WINDOWS), 0
            ),
            **chunk_stats,
        },
        second_pass={
            "_previous_price": _lag(price, 1),
            "_highest_price": F.when(has_full_year, yearly_max),
            long_std_col: long_stddev,
        },
        features={
            "price_change_t1": relative_drop_from("_previous_price"),
            f"price_change_t{PRICE_HISTORY}": relative_drop_from("_highest_price"),
            **{f"rolling{name}": F.col(name) for name in (short_std_col, long_std_col)},
        },
    )


def date_parts() -> FeatureBlock:
    """Build calendar features from the `date` column."""
    return FeatureBlock(calendar_parts(F.col("date")))


def lagged_revenue(horizon: int = HORIZON) -> FeatureBlock:
    """Build revenue lagged by one horizon, and its 28-row rolling standard deviation and mean.

    The 1 in `lag_revenue_t1` means one horizon, not one row.
    """
    row_revenue = F.col("_revenue")
    chunk_stats, stddev = _frame_stddev("_revenue", revenue(), REVENUE_WINDOW, horizon)
    return FeatureBlock(
        first_pass={"_revenue": revenue(), **chunk_stats},
        second_pass={
            "_lagged_revenue": _lag(row_revenue, horizon),
            "_revenue_std": stddev,
            "_revenue_mean": _over_full_frame(
                F.avg, row_revenue, REVENUE_WINDOW, horizon
            ),
        },
        features={
            "lag_revenue_t1": F.col("_lagged_revenue"),
            f"rolling_revenue_std_t{REVENUE_WINDOW}": F.col("_revenue_std"),
            f"rolling_revenue_mean_t{REVENUE_WINDOW}": snap_to_zero(
                F.col("_revenue_mean")
            ),
        },
    )


def history_features(horizon: int = HORIZON) -> FeatureBlock:
    """Build all features that depend on a series' preceding rows."""
    demand_features = demand_lags(horizon) | rolling_demand(horizon)
    return demand_features | price_movements() | lagged_revenue(horizon)


def all_features(horizon: int = HORIZON) -> FeatureBlock:
    """Build all features, in the column order of the feature table."""
    demand_features = demand_lags(horizon) | rolling_demand(horizon)
    return demand_features | price_movements() | date_parts() | lagged_revenue(horizon)


def _has_price_history() -> Column:
    return F.isnotnull("price_change_t1") & F.isnotnull(
        f"price_change_t{PRICE_HISTORY}"
    )


def _has_demand_history() -> Column:
    return F.isnotnull("demand") & F.isnotnull(f"rolling_mean_t{max(DEMAND_WINDOWS)}")


def _is_complete(panel_df: DataFrame) -> Column:
    """Return a predicate that is true for rows with no null panel or feature columns.

    The longest windows contain the others, so only they are checked. `dropna` would make Spark
    compute every feature twice and infer so many constraints that the planner can run out of memory.
    """
    required_cols = (*panel_df.columns, f"rolling_revenue_mean_t{REVENUE_WINDOW}")
    return reduce(
        and_,
        map(F.isnotnull, required_cols),
        _has_price_history() & _has_demand_history(),
    )


def feature_table(panel_df: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Build the training table by adding all features and dropping rows with nulls."""
    return (
        all_features(horizon)
        .add_to(fill_null_events(panel_df))
        .filter(_is_complete(panel_df))
    )


def build_features_with_imputation(
    panel_df: DataFrame, is_required: Column, horizon: int = HORIZON
) -> DataFrame:
    """Return a daily panel's complete feature rows, plus the `is_required` rows with nulls imputed.

    Incomplete rows can be dropped from training, but not from a forecast. Missing demand lags and
    means use the nearest known level, falling back to the series mean. Demand and revenue standard
    deviations assume Poisson counts, a missing price uses the series mean, and other features
    default to 0. The original price is preserved in `listed_price`.
    """
    window = Window.partitionBy("id")
    level_cols = [
        *(f"rolling_mean_t{n}" for n in DEMAND_WINDOWS),
        *demand_lags(horizon).features,
    ]
    level, price = F.col("_level"), F.col("_price")
    poisson_stddev = F.sqrt(F.greatest(level, F.lit(0)))
    fill_values = {
        **dict.fromkeys(level_cols, level),
        **{f"rolling_std_t{size}": poisson_stddev for size in DEMAND_WINDOWS},
        "sell_price": price,
        "lag_revenue_t1": level * price,
        f"rolling_revenue_mean_t{REVENUE_WINDOW}": level * price,
        f"rolling_revenue_std_t{REVENUE_WINDOW}": poisson_stddev * price,
    }
    features_df = all_features(horizon).add_to(
        fill_null_events(panel_df), order_by="day_no"
    )
    return (
        features_df.withColumns(
            {
                "_level": F.coalesce(*level_cols, F.avg("demand").over(window)),
                "_price": F.coalesce("sell_price", F.avg("sell_price").over(window)),
                "listed_price": F.col("sell_price"),
            }
        )
        .filter(_is_complete(panel_df) | is_required)
        .withColumns(
            {name: F.coalesce(name, value) for name, value in fill_values.items()}
        )
        .fillna(0, [name for name in features_df.columns if name != "demand"])
        .drop("_level", "_price")
    )


def summarize_dropped_rows(panel_df: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Count the rows that `feature_table` keeps and drops for each series, by drop reason."""
    row_number_block = FeatureBlock(
        first_pass={"_row_no": F.row_number().over(series_window(_ORDER_COLUMN))},
        features={"row_no": F.col("_row_no")},
    )
    features_df = (
        row_number_block | price_movements() | rolling_demand(horizon)
    ).add_to(panel_df)
    row_status = (
        F.when(F.col("row_no") <= lookback(horizon), "warm_up")
        .when(~_has_price_history(), "price")
        .when(~_has_demand_history(), "demand")
        .otherwise("kept")
    )
    status_counts = [
        F.count_if(F.col("fate") == status).alias(f"n_{status}")
        for status in ("warm_up", "price", "demand", "kept")
    ]
    first_kept_date = F.min(F.when(F.col("fate") == "kept", F.col("date")))
    return (
        features_df.withColumn("fate", row_status)
        .groupBy("id")
        .agg(
            F.count("*").alias("n_rows"),
            *status_counts,
            first_kept_date.alias("first_kept_date"),
        )
    )
