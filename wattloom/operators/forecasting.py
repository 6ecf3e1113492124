"""Forecasters and rolling-origin backtesting.

A forecaster is a function from contexts ``(series_id, context_end, context)`` to forecasts
``(series_id, context_end, ts, predicted_value, q10, q50, q90)``, with 48 rows per context. The default uses native
Spark expressions. :func:`make_batch_forecaster` and :func:`make_per_series_forecaster` wrap Python models.
"""

from collections.abc import Callable, Iterator, Sequence
from datetime import datetime

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, max_by, struct

from wattloom.defaults import (
    CONTEXT_HOURS,
    HOURS_PER_DAY,
    HORIZON_HOURS,
    HORIZON_LABEL,
    QUANTILE_LEVELS,
)
from wattloom.functions.clock import SECONDS_PER_HOUR, add_hours, epoch_hour
from wattloom.operators.contexts import contexts_before
from wattloom.schemas import HOUR_KEY, PREDICTIONS, SERIES_KEY

FORECAST_VALUE_COLUMNS = ["predicted_value", "q10", "q50", "q90"]

SEASONAL_NAIVE = "seasonal-naive"
BAND_PERCENTILE = 0.8
_LAMBDA_NAME = "<lambda>"

Forecaster = Callable[[DataFrame], DataFrame]
# Takes contexts of shape (series, 168) and each series' first forecast hour, in hours since the epoch.
# Returns the four forecast value columns as an array of shape (series, 48, 4).
BatchModel = Callable[[np.ndarray, np.ndarray], np.ndarray]
# Takes one context with columns ts (UTC) and value. Returns 48 rows with ts and the four forecast value columns.
SeriesModel = Callable[[pd.DataFrame], pd.DataFrame]


def seasonal_naive(contexts: DataFrame) -> DataFrame:
    """Predict last week's values. The interval is +/- the 80th percentile of the context's absolute daily changes."""
    num_diffs = CONTEXT_HOURS - HOURS_PER_DAY
    rank, fraction = divmod(BAND_PERCENTILE * (num_diffs - 1), 1)
    lower = f"changes[{int(rank)}]"
    upper = f"changes[{int(rank) + 1}]"
    abs_diffs = f"transform(slice(context, {HOURS_PER_DAY + 1}, {num_diffs}), (load, i) -> abs(load - context[i]))"
    return (
        contexts.withColumn("changes", expr(f"sort_array({abs_diffs})"))
        .withColumn("spread", expr(f"{lower} + {fraction}D * ({upper} - {lower})"))
        .selectExpr(
            "*",
            f"posexplode(slice(context, 1, {HORIZON_HOURS})) AS (step, predicted_value)",
        )
        .withColumn("ts", add_hours("context_end", col("step") + 1))
        .selectExpr(
            *SERIES_KEY,
            "context_end",
            "ts",
            "predicted_value",
            "predicted_value - spread AS q10",
            "predicted_value AS q50",
            "predicted_value + spread AS q90",
        )
    )


def forecaster_name(forecaster: Forecaster) -> str:
    """Return a forecaster's default model name: its function name with underscores replaced by hyphens."""
    name = _get_function_name(forecaster)
    if name == _LAMBDA_NAME:
        raise ValueError("this forecaster has no name of its own; give a model_name")
    return name.replace("_", "-")


def _get_function_name(function: Callable) -> str:
    return getattr(function, "__name__", _LAMBDA_NAME)


def to_matrix(arrays: pa.ListArray) -> np.ndarray:
    """Convert an Arrow column of equal-length arrays to a matrix with one row per array."""
    return arrays.flatten().to_numpy().reshape(len(arrays), -1)


def _validate_forecasts(forecasts: np.ndarray, series_ids: pa.Array) -> None:
    expected_shape = (len(series_ids), HORIZON_HOURS, len(FORECAST_VALUE_COLUMNS))
    if forecasts.shape != expected_shape:
        raise ValueError(
            f"the model answered with shape {forecasts.shape}, not {expected_shape}"
        )
    is_finite = np.isfinite(forecasts).all(axis=(1, 2))
    is_monotonic = (np.diff(forecasts[:, :, 1:], axis=2) >= 0).all(axis=(1, 2))
    invalid_indices = np.flatnonzero(~(is_finite & is_monotonic))
    if invalid_indices.size:
        series_id = series_ids[invalid_indices[0]].as_py()
        raise ValueError(
            f"the forecast of {series_id!r} is not finite, or its quantiles are out of order"
        )


def make_batch_forecaster(
    load_model: Callable[[], BatchModel], name: str = _LAMBDA_NAME
) -> Forecaster:
    """Wrap a vectorised model as a named forecaster. Each task loads the model once and validates its output."""

    def forecast_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        model = None
        for batch in batches:
            model = load_model() if model is None else model
            origins = batch["origin"].to_numpy()
            forecasts = np.asarray(
                model(to_matrix(batch["context"]), origins), dtype=np.float64
            )
            _validate_forecasts(forecasts, batch["series_id"])
            row_indices = pa.array(np.repeat(np.arange(len(batch)), HORIZON_HOURS))
            yield pa.record_batch(
                {
                    "series_id": batch["series_id"].take(row_indices),
                    "origin": batch["origin"].take(row_indices),
                    "hour": (origins[:, None] + np.arange(HORIZON_HOURS)).ravel(),
                    **{
                        name: forecasts[:, :, i].ravel()
                        for i, name in enumerate(FORECAST_VALUE_COLUMNS)
                    },
                }
            )

    def forecaster(contexts: DataFrame) -> DataFrame:
        value_schema = ", ".join(f"{name} DOUBLE" for name in FORECAST_VALUE_COLUMNS)
        return (
            contexts.select(
                *SERIES_KEY, (epoch_hour("context_end") + 1).alias("origin"), "context"
            )
            .mapInArrow(
                forecast_partition,
                f"series_id STRING, origin BIGINT, hour BIGINT, {value_schema}",
            )
            .selectExpr(
                *SERIES_KEY,
                f"timestamp_seconds((origin - 1) * {SECONDS_PER_HOUR}) AS context_end",
                f"timestamp_seconds(hour * {SECONDS_PER_HOUR}) AS ts",
                *FORECAST_VALUE_COLUMNS,
            )
        )

    forecaster.__name__ = name
    return forecaster


def make_per_series_forecaster(model: SeriesModel) -> Forecaster:
    """Create a forecaster from a pandas function that forecasts one series at a time."""

    def forecast_series(values: np.ndarray, origin: int) -> np.ndarray:
        epoch_seconds = (
            np.arange(origin - len(values), origin + HORIZON_HOURS) * SECONDS_PER_HOUR
        )
        timestamps = pd.DatetimeIndex(epoch_seconds.astype("datetime64[s]"), tz="UTC")
        forecast = model(
            pd.DataFrame({"ts": timestamps[: len(values)], "value": values})
        )
        if (
            len(forecast) != HORIZON_HOURS
            or not (pd.DatetimeIndex(forecast["ts"]) == timestamps[len(values) :]).all()
        ):
            raise ValueError(
                f"the model must answer with the {HORIZON_HOURS} hours after the context, in order"
            )
        return np.column_stack([forecast[name] for name in FORECAST_VALUE_COLUMNS])

    return make_batch_forecaster(
        lambda: lambda values, origins: np.stack(
            list(map(forecast_series, values, origins))
        ),
        _get_function_name(model),
    )


def hour_of_day_profile(context: pd.DataFrame) -> pd.DataFrame:
    """Forecast each hour of the day from the mean and quantiles of its seven context values (a :data:`SeriesModel`)."""
    values_by_day = context["value"].to_numpy().reshape(-1, HOURS_PER_DAY)
    profile = np.vstack(
        [
            values_by_day.mean(axis=0),
            np.quantile(values_by_day, QUANTILE_LEVELS, axis=0),
        ]
    )
    forecast = dict(
        zip(FORECAST_VALUE_COLUMNS, np.tile(profile, HORIZON_HOURS // HOURS_PER_DAY))
    )
    ts = context["ts"].array[-HORIZON_HOURS:] + np.timedelta64(HORIZON_HOURS, "h")
    return pd.DataFrame({"ts": ts, **forecast})


def to_prediction_rows(
    forecasts: DataFrame,
    model_name: str,
    issued_at: datetime | Column,
    horizon: str = HORIZON_LABEL,
) -> DataFrame:
    """Add the model name, horizon and issue time to forecasts, and select the predictions table's columns."""
    metadata = {
        "model_name": lit(model_name),
        "horizon": lit(horizon),
        "prediction_date": lit(issued_at),
    }
    return forecasts.withColumns(metadata).select(PREDICTIONS.columns)


def rolling_origin_forecasts(
    history: DataFrame,
    origins: Sequence[datetime],
    forecaster: Forecaster = seasonal_naive,
) -> DataFrame:
    """Backtest a forecaster at every origin, returning each hour's latest forecast and actual load."""
    prediction = struct(
        add_hours("context_end", 1).alias("prediction_date"),
        "predicted_value",
        "q10",
        "q90",
    )
    latest = (
        forecaster(contexts_before(history, origins))
        .groupBy(*HOUR_KEY)
        .agg(max_by(prediction, "context_end").alias("issued"))
    )
    actuals = history.selectExpr(*HOUR_KEY, "value AS actual").where(
        col("ts") >= min(origins)
    )
    return latest.join(actuals.hint("merge"), list(HOUR_KEY), "left").select(
        *HOUR_KEY, "issued.*", "actual"
    )
