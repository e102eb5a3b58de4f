"""Time-based splits: train/test sets, forecasting rounds and rolling-origin folds.

All boundaries are relative to the latest date in the table. That date is collected first, so the
splits are filters on literals, which can be pushed down to the scans for data skipping.
"""

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.defaults import HORIZON, N_FOLDS
from shelfcast.functions.dates import EPOCH, date_literal


def get_latest_date(df: DataFrame) -> dt.date:
    """Return the latest `date`, or the epoch for an empty table, where any cutoff works."""
    return df.agg(F.max("date")).first()[0] or EPOCH


def days_before(day: dt.date, n_days: int) -> dt.date:
    return day - dt.timedelta(days=n_days)


def get_training_cutoff(df: DataFrame, horizon: int = HORIZON) -> dt.date:
    """Return the last training date when the final `horizon` days are held out."""
    return days_before(get_latest_date(df), horizon)


def is_on_or_before(cutoff: dt.date) -> Column:
    return F.col("date") <= date_literal(cutoff)


def is_after(cutoff: dt.date, n_days: int | None = None) -> Column:
    """Return a predicate for dates after `cutoff`, optionally limited to the next `n_days`."""
    after_cutoff = F.col("date") > date_literal(cutoff)
    return (
        after_cutoff
        if n_days is None
        else after_cutoff & is_on_or_before(cutoff + dt.timedelta(days=n_days))
    )


def holdout_split(df: DataFrame, horizon: int = HORIZON) -> tuple[DataFrame, DataFrame]:
    """Split into train and test DataFrames, holding out the last `horizon` days."""
    cutoff = get_training_cutoff(df, horizon)
    return df.filter(is_on_or_before(cutoff)), df.filter(is_after(cutoff))


def set_name(cutoff: dt.date) -> Column:
    """Label rows on or before `cutoff` as `train` and the rest as `test`."""
    return F.when(is_on_or_before(cutoff), "train").otherwise("test")


def gap_split(dates: DataFrame, horizon: int, gap: int) -> dict[str, Column]:
    """Return the label columns for a split with a planning gap before the test period.

    `set_name` includes the gap in the test set, matching the trainer; `strict_set_name` labels it
    separately. `inner_set_name` also holds out the end of the training period for validation.
    """
    if horizon < 1 or gap < 0:
        raise ValueError(
            "the horizon must be positive and the gap must not be negative"
        )
    cutoff = get_training_cutoff(dates, horizon + gap)
    fit_cutoff = get_training_cutoff(dates.filter(is_on_or_before(cutoff)), horizon)
    return {
        "last_train_date": date_literal(cutoff),
        "set_name": set_name(cutoff),
        "strict_set_name": F.when(is_after(cutoff, gap), "gap").otherwise(
            set_name(cutoff)
        ),
        "inner_set_name": F.when(is_on_or_before(fit_cutoff), "fit").when(
            is_on_or_before(cutoff), "validation"
        ),
    }


def date_span() -> list[Column]:
    """Return the `first_date` and `last_date` aggregate expressions."""
    return [F.min("date").alias("first_date"), F.max("date").alias("last_date")]


def get_split_bounds(df: DataFrame, label_cols: Sequence[str]) -> DataFrame:
    """Return the first and last date of each set in each of `label_cols`."""
    labels_df = df.unpivot("date", list(label_cols), "split", "label").filter(
        F.col("label").isNotNull()
    )
    return labels_df.groupBy("split", F.col("label").alias("set_name")).agg(
        *date_span()
    )


def rolling_cutoffs(
    end_date: dt.date, n_steps: int = N_FOLDS, horizon: int = HORIZON
) -> dict[int, dt.date]:
    """Return cutoffs, numbered from 1, for consecutive horizons ending on `end_date`."""
    return {
        n: days_before(end_date, (n_steps + 1 - n) * horizon)
        for n in range(1, n_steps + 1)
    }


def expand_by_cutoff(
    df: DataFrame, cutoffs: Mapping[int, dt.date], index_col: str
) -> DataFrame:
    """Replicate each row per cutoff, adding the `cutoff` date and its number in `index_col`."""
    cutoff_structs = [
        F.struct(F.lit(n).alias(index_col), date_literal(cutoff).alias("cutoff"))
        for n, cutoff in cutoffs.items()
    ]
    return df.select(F.inline(F.array(*cutoff_structs)), "*")


def split_by_round(
    df: DataFrame, cutoffs: Mapping[int, dt.date], horizon: int = HORIZON
) -> DataFrame:
    """Return each round's train and test rows, labelled with `round_no` and `set_name`."""
    return (
        expand_by_cutoff(df, cutoffs, "round_no")
        .filter(F.datediff("date", "cutoff") <= horizon)
        .withColumn(
            "set_name",
            F.when(F.col("date") <= F.col("cutoff"), "train").otherwise("test"),
        )
        .drop("cutoff")
    )


def get_training_rows(df: DataFrame, cutoffs: Mapping[int, dt.date]) -> DataFrame:
    """Return the training rows with non-null demand for each `fold`."""
    observed_df = df.filter(
        F.col("demand").isNotNull() & is_on_or_before(max(cutoffs.values()))
    )
    return expand_by_cutoff(observed_df, cutoffs, "fold").filter(
        F.col("date") <= F.col("cutoff")
    )


def get_validation_rows(
    df: DataFrame, cutoffs: Mapping[int, dt.date], horizon: int = HORIZON
) -> DataFrame:
    """Return the validation rows with non-null demand for each `fold`, adding `horizon_step`."""
    first_cutoff = min(cutoffs.values())
    last_cutoff = max(cutoffs.values())
    observed_df = df.filter(
        F.col("demand").isNotNull()
        & is_after(first_cutoff, (last_cutoff - first_cutoff).days + horizon)
    )
    return (
        expand_by_cutoff(observed_df, cutoffs, "fold")
        .withColumn("horizon_step", F.datediff("date", "cutoff"))
        .filter(F.col("horizon_step").between(1, horizon))
    )
