"""Small numeric helpers. Missing values are always null, never NaN."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Absolute tolerance for floating-point rounding error.
TOLERANCE = 1e-9


def snap_to_zero(value: Column) -> Column:
    """Replace values within `TOLERANCE` of zero with exactly 0."""
    return F.when(F.abs(value) <= TOLERANCE, 0.0).otherwise(value)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < math.inf, value)


def flag(condition: Column) -> Column:
    """Cast a boolean condition to a 0/1 indicator."""
    return condition.cast("int")


def sum_or_zero(value: Column | str) -> Column:
    """Sum the non-null values in a group, returning 0 if there are none."""
    return F.coalesce(F.sum(value), F.lit(0))


def revenue() -> Column:
    """Return `demand` times `sell_price`, or null if either is null."""
    return F.col("demand") * F.col("sell_price")


def total_revenue() -> Column:
    """Sum a group's revenue, rounding away floating-point differences due to summation order."""
    return F.round(sum_or_zero(revenue()), 4)
