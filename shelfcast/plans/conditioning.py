"""Jobs that validate, clean and encode series before model selection."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.defaults import HORIZON, MIN_HISTORY
from shelfcast.functions.dates import year_positions
from shelfcast.functions.numeric import flag
from shelfcast.operators import conditioning
from shelfcast.operators.categories import Vocabulary, combination_counts
from shelfcast.operators.conditioning import Imputation
from shelfcast.operators.panel import fill_null_events
from shelfcast.operators.requests import validate_requests, explode_request_records
from shelfcast.operators.series import group_by_series, series_id
from shelfcast.operators.splits import is_on_or_before
from shelfcast.plans.inputs import panel_cutoff, read_panel, read_series
from shelfcast.plans.reporting import log_summary, quarantine_rows
from shelfcast.sources.schemas import ID_COLUMNS
from shelfcast.sources.stored import StoredTable, store
from shelfcast.sources.tables import read_requests, read_table
from shelfcast.sources.workspace import resolve_output_dir, materialize

_ONE_HOT_COLUMNS = ("dept_id", "store_id", "event_name_1", "event_type_1")


def validate_training_series(
    spark: SparkSession,
    data_dir: str,
    *,
    horizon: int = HORIZON,
    min_history: int = MIN_HISTORY,
) -> DataFrame:
    """Check each series for duplicate dates, gaps, missing values and insufficient history."""
    panel = read_table(spark, data_dir, "demand_panel")
    cutoff = panel_cutoff(spark, data_dir, horizon)
    checks = materialize(conditioning.series_checks(panel, cutoff, min_history))
    n_failed = F.count_if(F.col("verdict") != "ok")
    summary = checks.agg(
        F.count("*").alias("n_series"),
        n_failed.alias("n_failed"),
        (n_failed == 0).alias("free_of_errors"),
    )
    log_summary("training data", summary)
    return checks


def fill_series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill date gaps so that each series has one row per day and row offsets equal day offsets."""
    panel = read_series(spark, data_dir, "item_id", "store_id", "demand", "sell_price")
    return conditioning.fill_gaps(panel, carried=["item_id", "store_id"])


def impute_series_values(
    spark: SparkSession, data_dir: str, *, imputation: Imputation = Imputation()
) -> DataFrame:
    """Flag missing demand and prices, then impute them without lookahead."""
    return conditioning.impute(
        read_series(spark, data_dir, "demand", "sell_price"), imputation
    )


def drop_short_series(
    spark: SparkSession,
    data_dir: str,
    *,
    horizon: int = HORIZON,
    min_history: int = MIN_HISTORY,
    output_dir: str | None = None,
) -> DataFrame:
    """Drop series with insufficient history for cross-validation and quarantine their IDs."""
    panel = read_series(spark, data_dir, "demand")
    cutoff = panel_cutoff(spark, data_dir, horizon)
    history_df = materialize(conditioning.with_history_length(panel, cutoff))
    is_short = F.col("n_history") < min_history
    quarantine_dir = f"{resolve_output_dir(spark, output_dir)}/short_series"
    short_series = history_df.filter(is_short).select("id", "n_history").distinct()
    quarantine_rows(short_series, quarantine_dir, "series are too short")
    return history_df.filter(~is_short)


def series_time_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode series keys and dates as numeric features."""
    index_cols = {
        "id": "series_index",
        "item_id": "item_index",
        "store_id": "store_index",
    }
    vocabulary = Vocabulary.learn(
        read_table(spark, data_dir, "demand_panel"), list(index_cols)
    )
    time_features = {
        "time_index": conditioning.time_index(),
        **year_positions(F.col("date")),
    }
    panel = read_series(spark, data_dir, *index_cols).withColumns(time_features)
    return vocabulary.encode(panel, index_cols).select(
        "id", "date", *index_cols.values(), *time_features
    )


def category_codes(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Label-encode string columns with stable codes, and save the vocabulary and encoded panel."""
    base_dir = resolve_output_dir(spark, output_dir)
    panel = fill_null_events(read_table(spark, data_dir, "demand_panel"))
    string_cols = [name for name, data_type in panel.dtypes if data_type == "string"]
    column_groups = [
        list(ID_COLUMNS),
        [name for name in string_cols if name not in ID_COLUMNS],
    ]
    vocabulary = Vocabulary.learn(combination_counts(panel, column_groups), string_cols)
    vocabulary = vocabulary.save(f"{base_dir}/category_codes")
    codes = vocabulary.codes
    # Duplicates affect the counts but not the codes, so the panel is shuffled only once.
    series_cols, day_cols = ({name: name for name in group} for group in column_groups)
    daily_df = vocabulary.encode(group_by_series(panel), series_cols).select(
        *ID_COLUMNS, F.inline("days")
    )
    encoded_df = vocabulary.encode(daily_df, day_cols).select(*panel.columns)
    combinations = combination_counts(
        store(encoded_df, f"{base_dir}/coded_panel"), column_groups
    )
    long_df = combinations.unpivot("n_rows", string_cols, "column_name", "code")
    counts = long_df.groupBy("column_name", "code").agg(F.sum("n_rows").alias("n_rows"))
    return codes.join(counts, ["column_name", "code"]).select(*codes.columns, "n_rows")


def one_hot_categories(
    spark: SparkSession,
    data_dir: str,
    *,
    horizon: int = HORIZON,
    output_dir: str | None = None,
) -> DataFrame:
    """Fit and save a vocabulary on the training period, then one-hot encode the panel with it."""
    vocabulary_dir = f"{resolve_output_dir(spark, output_dir)}/one_hot_vocabulary"
    cutoff = panel_cutoff(spark, data_dir, horizon)
    train_df = fill_null_events(
        read_table(spark, data_dir, "demand_panel").filter(is_on_or_before(cutoff))
    )
    vocabulary = Vocabulary.learn(train_df, _ONE_HOT_COLUMNS).save(vocabulary_dir)
    panel = fill_null_events(read_panel(spark, data_dir, *_ONE_HOT_COLUMNS))
    return vocabulary.one_hot(panel, _ONE_HOT_COLUMNS)


def condition_series(
    spark: SparkSession,
    data_dir: str,
    *,
    horizon: int = HORIZON,
    min_history: int = MIN_HISTORY,
    imputation: Imputation = Imputation(),
    output_dir: str | None = None,
) -> DataFrame:
    """Run all preprocessing: drop short series, fill gaps, flag, impute, index and encode."""
    cutoff = panel_cutoff(spark, data_dir, horizon)
    panel = read_series(spark, data_dir, "demand", "sell_price", "event_type_1")
    cleaned_df = conditioning.repair(
        conditioning.drop_short(panel, cutoff, min_history), imputation
    )
    time_features = {
        "time_index": conditioning.time_index(),
        "day_of_week": F.weekday("date"),
    }
    cleaned_df = materialize(cleaned_df.withColumns(time_features))
    vocabulary_dir = f"{resolve_output_dir(spark, output_dir)}/conditioning_codes"
    vocabulary = conditioning.learn_codes(cleaned_df, cutoff).save(vocabulary_dir)
    return conditioning.apply_codes(cleaned_df, vocabulary).select(
        *(
            "id",
            "date",
            "demand",
            "sell_price",
            "demand_missing",
            "price_missing",
            "series_index",
        ),
        *("time_index", "day_of_week", "event_code", "event_one_hot"),
    )


def condition_score_requests(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Encode the records of valid requests using the vocabularies saved for training.

    Any vocabulary missing from `output_dir` is first fitted on the panel, never on the requests.
    An unseen series, item or store is encoded as null and an unseen event type as -1. `n_unseen`
    counts values outside the one-hot vocabulary. Missing prices are flagged.
    """
    base_dir = resolve_output_dir(spark, output_dir)

    def load_or_fit_vocabulary(
        name: str, fit_job: Callable[..., DataFrame]
    ) -> Vocabulary:
        if not StoredTable(spark, f"{base_dir}/{name}").exists():
            fit_job(spark, data_dir, output_dir=base_dir)
        return Vocabulary.load(spark, f"{base_dir}/{name}")

    records = fill_null_events(
        explode_request_records(validate_requests(read_requests(spark, data_dir)))
    )
    records = records.withColumns(
        {"id": series_id(), "price_missing": flag(F.isnull("sell_price"))}
    )
    records = conditioning.apply_codes(
        records, load_or_fit_vocabulary("conditioning_codes", condition_series)
    )
    code_cols = {"item_id": "item_code", "store_id": "store_code"}
    records = load_or_fit_vocabulary("category_codes", category_codes).encode(
        records, code_cols
    )
    records = load_or_fit_vocabulary("one_hot_vocabulary", one_hot_categories).one_hot(
        records, _ONE_HOT_COLUMNS
    )
    return records.select(
        *(
            "request_id",
            "record_no",
            "id",
            "date",
            "sell_price",
            "price_missing",
            "series_index",
        ),
        *code_cols.values(),
        F.weekday("date").alias("day_of_week"),
        *("event_code", "event_one_hot", "hot_slots", "n_slots", "n_unseen"),
    )
