"""Explicit schemas for the datasets that jobs read and write. Schemas are never inferred from files."""

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
STRING = StringType()
TIMESTAMP = TimestampType()

SERIES_KEY = ("series_id",)
HOUR_KEY = ("series_id", "ts")
RANGE_KEY = ("series_id", "range_start", "range_end")


@dataclass(frozen=True)
class TableSpec:
    """A dataset's name, schema and primary key (empty if duplicate rows are allowed)."""

    name: str
    schema: StructType
    key: tuple[str, ...]

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


def layout(name: str, key: tuple[str, ...], /, **columns: DataType) -> TableSpec:
    """Build a :class:`TableSpec` with the columns in the given order."""
    return TableSpec(
        name,
        StructType([StructField(column, dtype) for column, dtype in columns.items()]),
        key,
    )


BACKFILL_SPANS = layout(
    "backfill_spans",
    ("span_no",),
    span_no=BIGINT,
    series_id=STRING,
    start_ts=TIMESTAMP,
    end_ts=TIMESTAMP,
)

BACKFILL_REPLIES = layout(
    "backfill_payloads",
    ("request_no",),
    request_no=BIGINT,
    series_id=STRING,
    range_start=TIMESTAMP,
    range_end=TIMESTAMP,
    fetched_at=TIMESTAMP,
    status=INT,
    body=STRING,
)

LANDED_REPLIES = TableSpec("landed_replies", BACKFILL_REPLIES.schema, RANGE_KEY)

POLL_REPLIES = layout(
    "poll_payloads",
    (),
    request_no=BIGINT,
    series_id=STRING,
    fetched_at=TIMESTAMP,
    status=INT,
    body=STRING,
)

READINGS = layout(
    "readings",
    (),
    series_id=STRING,
    ts=TIMESTAMP,
    value=DOUBLE,
    request_no=BIGINT,
    pos=INT,
    fetched_at=TIMESTAMP,
)

CSV_LINES = layout(
    "hourly_csv_lines",
    ("file_no", "line_no"),
    file_no=BIGINT,
    line_no=INT,
    series_id=STRING,
    line_text=STRING,
)

HISTORY = layout(
    "load_history",
    HOUR_KEY,
    series_id=STRING,
    ts=TIMESTAMP,
    value=DOUBLE,
    source=STRING,
)

_FORECAST_COLUMNS = {
    "series_id": STRING,
    "ts": TIMESTAMP,
    "predicted_value": DOUBLE,
    "q10": DOUBLE,
    "q90": DOUBLE,
    "model_name": STRING,
    "horizon": STRING,
    "prediction_date": TIMESTAMP,
}

PREDICTIONS = layout("predictions", HOUR_KEY, **_FORECAST_COLUMNS)

FORECAST_RUNS = layout("forecast_runs", (), run_no=BIGINT, **_FORECAST_COLUMNS)

PERIODS = layout(
    "backtest_periods", ("label",), label=STRING, start_ts=TIMESTAMP, end_ts=TIMESTAMP
)

# The 19 input features, in the order they are passed to every model.
CYCLE_FEATURES = (
    "hour_sin",
    "hour_cos",
    "month_sin",
    "month_cos",
    "dow_sin",
    "dow_cos",
)
DAY_FEATURES = ("day_of_year", "is_weekend", "is_holiday")
LAG_FEATURES = ("lag_24", "lag_48", "lag_72", "lag_168", "lag_336")
ROLLING_FEATURES = ("rolling_24h", "rolling_7d", "rolling_24h_std")
DIFFERENCE_FEATURES = ("diff_24_48", "diff_24_168")
CALENDAR_FEATURES = CYCLE_FEATURES + DAY_FEATURES
LOAD_FEATURES = LAG_FEATURES + ROLLING_FEATURES + DIFFERENCE_FEATURES
FEATURE_NAMES = CALENDAR_FEATURES + LOAD_FEATURES

FEATURES = layout(
    "features",
    HOUR_KEY,
    series_id=STRING,
    ts=TIMESTAMP,
    value=DOUBLE,
    **{name: INT if name in DAY_FEATURES else DOUBLE for name in FEATURE_NAMES},
)
