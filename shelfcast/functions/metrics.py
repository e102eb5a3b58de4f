"""Aggregate forecast error metrics over the `predicted` and `demand` columns.

Mean errors ignore rows where either column is null. Division by zero returns null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def error() -> Column:
    return F.col("predicted") - F.col("demand")


def squared_error() -> Column:
    return error() * error()


def mae() -> Column:
    return F.avg(F.abs(error()))


def rmse() -> Column:
    return F.sqrt(F.avg(squared_error()))


def demand_range() -> Column:
    return F.max("demand").cast("long") - F.min("demand")


def nrmse() -> Column:
    """Return RMSE normalized by the range of actual demand. Used to compare models."""
    return F.try_divide(rmse(), demand_range())


def error_summary() -> list[Column]:
    """Return the aggregate columns `n_pairs`, `mae`, `rmse` and `nrmse`."""
    return [
        F.count(error()).alias("n_pairs"),
        mae().alias("mae"),
        rmse().alias("rmse"),
        nrmse().alias("nrmse"),
    ]
