"""Declared schemas of the source tables. Timestamps are timezone-naive and represent UTC."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()

ID_COLUMNS = ("id", "item_id", "dept_id", "cat_id", "store_id", "state_id")
EVENT_COLUMNS = ("event_name_1", "event_type_1", "event_name_2", "event_type_2")
SNAP_COLUMNS = ("snap_ca", "snap_tx", "snap_wi")
DAY_PREFIX = "d_"


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_IDS = dict.fromkeys(ID_COLUMNS, TEXT)
_EVENTS = dict.fromkeys(EVENT_COLUMNS, TEXT)


def sales_wide(n_days: int) -> StructType:
    """Build the schema of the wide sales table, which has one row per series.

    The ID columns are followed by the units sold on days `d_1` to `d_<n_days>`.
    """
    return schema_of(
        **_IDS, **{f"{DAY_PREFIX}{day}": INT for day in range(1, n_days + 1)}
    )


RETAIL_CALENDAR = schema_of(
    date=DATE,
    wm_yr_wk=LONG,
    weekday=TEXT,
    wday=INT,
    month=INT,
    year=INT,
    d=TEXT,
    **_EVENTS,
    **dict.fromkeys(SNAP_COLUMNS, INT),
)

SELL_PRICES = schema_of(store_id=TEXT, item_id=TEXT, wm_yr_wk=LONG, sell_price=DOUBLE)

DEMAND_PANEL = schema_of(
    **_IDS,
    day=TEXT,
    demand=INT,
    date=DATE,
    wm_yr_wk=LONG,
    **_EVENTS,
    snap_tx=INT,
    sell_price=DOUBLE,
)

DEMAND_FEED = schema_of(
    feed_id=LONG,
    received_at=TIMESTAMP,
    id=TEXT,
    item_id=TEXT,
    store_id=TEXT,
    date=DATE,
    demand=INT,
    sell_price=DOUBLE,
)

PANEL_CSV_LINES = schema_of(
    line_id=LONG, folder=TEXT, file_name=TEXT, line_no=INT, line=TEXT
)

SCORE_REQUESTS = schema_of(request_id=LONG, received_at=TIMESTAMP, body=TEXT)

# One record in a scoring request: a panel row without the `day` and `demand` columns.
SCORE_RECORD = schema_of(
    **_IDS, date=DATE, wm_yr_wk=LONG, **_EVENTS, snap_tx=LONG, sell_price=DOUBLE
)

SCORE_REPLIES = schema_of(
    reply_id=LONG, replied_at=TIMESTAMP, service_name=TEXT, body=TEXT
)

CANDIDATE_FORECASTS = schema_of(
    model_name=TEXT, id=TEXT, origin_date=DATE, date=DATE, predicted=DOUBLE
)

TRAINING_RUNS = schema_of(
    run_id=LONG,
    search_id=LONG,
    experiment=TEXT,
    search_kind=TEXT,
    algorithm=TEXT,
    status=TEXT,
    arguments=ArrayType(TEXT),
    started_at=TIMESTAMP,
    ended_at=TIMESTAMP,
    model_path=TEXT,
)

RUN_METRICS = schema_of(
    log_id=LONG,
    run_id=LONG,
    metric_name=TEXT,
    step=INT,
    metric_value=DOUBLE,
    logged_at=TIMESTAMP,
)

MODEL_REGISTRY = schema_of(
    model_name=TEXT,
    model_version=INT,
    run_id=LONG,
    model_path=TEXT,
    description=TEXT,
    registered_at=TIMESTAMP,
)

TABLES = {
    "retail_calendar": RETAIL_CALENDAR,
    "sell_prices": SELL_PRICES,
    "demand_panel": DEMAND_PANEL,
    "demand_feed": DEMAND_FEED,
    "panel_csv_lines": PANEL_CSV_LINES,
    "score_requests": SCORE_REQUESTS,
    "score_replies": SCORE_REPLIES,
    "candidate_forecasts": CANDIDATE_FORECASTS,
    "training_runs": TRAINING_RUNS,
    "run_metrics": RUN_METRICS,
    "model_registry": MODEL_REGISTRY,
}
