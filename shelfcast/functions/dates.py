"""Date arithmetic that is independent of the session time zone and locale."""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.functions.numeric import flag

EPOCH = dt.date(1970, 1, 1)
_MILLIS_PER_DAY = 86_400_000

# Day-of-week numbers as returned by `F.weekday` (Monday = 0).
WEEKDAYS = range(7)
_SATURDAY = 5


def date_literal(day: dt.date) -> Column:
    """Return `day` as a literal, built from epoch days to avoid calendar or time zone shifts."""
    return F.date_from_unix_date(F.lit((day - EPOCH).days))


def days_since(start_date: dt.date) -> Column:
    """Return the number of days from `start_date` to `date`; negative for earlier dates."""
    return F.datediff("date", date_literal(start_date))


def is_weekend(date: Column) -> Column:
    return F.weekday(date) >= _SATURDAY


def month_key(date: Column) -> Column:
    """Return the year and month as a yyyyMM integer, such as 202206."""
    return F.year(date) * 100 + F.month(date)


def calendar_parts(date: Column) -> dict[str, Column]:
    """Return the date features used by the models. Monday is day 0, and `week` is the ISO week."""
    return {
        "day_of_month": F.dayofmonth(date),
        "day_of_week": F.weekday(date),
        "week": F.weekofyear(date),
        "month": F.month(date),
        "year": F.year(date),
        "is_month_start": flag(F.dayofmonth(date) == 1),
        "is_month_end": flag(date == F.last_day(date)),
        "is_weekend": flag(is_weekend(date)),
    }


def year_positions(date: Column) -> dict[str, Column]:
    """Return the half-year, quarter, day of quarter and day of year, all 1-based."""
    return {
        "half": flag(F.month(date) > 6) + 1,
        "quarter": F.quarter(date),
        "day_of_quarter": F.datediff(date, F.trunc(date, "quarter")) + 1,
        "day_of_year": F.dayofyear(date),
    }


def to_epoch_millis(date: Column) -> Column:
    """Convert a date to epoch milliseconds at midnight UTC."""
    return F.unix_date(date).cast("long") * _MILLIS_PER_DAY


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a UTC date, or null outside the years 1 to 9999."""
    epoch_days = F.floor(millis / _MILLIS_PER_DAY)
    in_range = epoch_days.between(
        (dt.date.min - EPOCH).days, (dt.date.max - EPOCH).days
    )
    return F.when(in_range, F.date_from_unix_date(epoch_days.cast("int")))
