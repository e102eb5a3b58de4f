"""Numeric downcasting: find the narrowest type that fits each column's value range."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, IntegralType

_SPARK_INTEGERS = {
    "int8": "tinyint",
    "int16": "smallint",
    "int32": "int",
    "int64": "bigint",
}

# The (min, max) limits of the integer and float types, ordered from narrowest to widest.
_INTEGER_LIMITS = {
    name: (np.iinfo(name).min, np.iinfo(name).max) for name in _SPARK_INTEGERS
}
_FLOAT_LIMITS = {
    name: (float(np.finfo(name).min), float(np.finfo(name).max))
    for name in ("float16", "float32", "float64")
}


@dataclass(frozen=True)
class ColumnRange:
    """A column's min and max (None if it has no values), and the narrowest type that fits them."""

    column_name: str
    min_value: float | None
    max_value: float | None
    narrow_type: str


def _find_narrowest_type(
    limits: Mapping[str, tuple], low: float | None, high: float | None
) -> str:
    """Return the first type whose limits strictly contain the range, or the widest if none does."""
    candidates = (
        name
        for name, (type_min, type_max) in limits.items()
        if low is not None and type_min < low and high < type_max
    )
    return next(candidates, list(limits)[-1])


def compute_column_ranges(df: DataFrame) -> list[ColumnRange]:
    """Compute the min, max and narrowest type of every numeric column in a single pass."""
    numeric_fields = [
        field
        for field in df.schema
        if isinstance(field.dataType, IntegralType | FractionalType)
    ]
    values = F.expr(
        f"array({', '.join(f'`{field.name}`' for field in numeric_fields)})"
    )
    value = F.col("col").cast("double")
    bounds_df = (
        df.select(F.posexplode(values)).groupBy("pos").agg(F.min(value), F.max(value))
    )
    bounds_by_position = {
        position: (low, high) for position, low, high in bounds_df.collect()
    }
    ranges = []
    for position, field in enumerate(numeric_fields):
        low, high = bounds_by_position.get(position, (None, None))
        limits = (
            _INTEGER_LIMITS
            if isinstance(field.dataType, IntegralType)
            else _FLOAT_LIMITS
        )
        ranges.append(
            ColumnRange(field.name, low, high, _find_narrowest_type(limits, low, high))
        )
    return ranges


def downcast_integers(df: DataFrame, ranges: Iterable[ColumnRange]) -> DataFrame:
    """Cast integer columns to their narrowest type. Floats are skipped to avoid precision loss."""
    target_types = {
        column.column_name: _SPARK_INTEGERS[column.narrow_type]
        for column in ranges
        if column.narrow_type in _SPARK_INTEGERS
    }
    return df.selectExpr(
        *(
            (
                f"CAST(`{name}` AS {target_types[name]}) AS `{name}`"
                if name in target_types
                else f"`{name}`"
            )
            for name in df.columns
        )
    )
