"""Recursive 48-hour forecasting with the tree model: each prediction feeds the features of the next hour."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from wattloom.defaults import HOURS_PER_DAY, HORIZON_HOURS, HOURS_PER_WEEK
from wattloom.functions.clock import add_hours
from wattloom.models.encoding import rescale
from wattloom.models.forest import Forest
from wattloom.operators.features import LAGS, with_calendar, with_cyclical_features
from wattloom.operators.forecasting import to_matrix
from wattloom.schemas import CALENDAR_FEATURES, SERIES_KEY

OUTPUT_FEATURES = ("lag_24", "lag_168", "rolling_24h")


def _compute_load_features(history: np.ndarray) -> dict[str, np.ndarray]:
    """Compute lag and rolling features for the hour that follows each row of ``history``."""
    lags = {f"lag_{hours}": history[:, -hours] for hours in LAGS}
    return {
        **lags,
        "rolling_24h": history[:, -HOURS_PER_DAY:].mean(axis=1),
        "rolling_7d": history[:, -HOURS_PER_WEEK:].mean(axis=1),
        "rolling_24h_std": history[:, -HOURS_PER_DAY:].std(axis=1, ddof=1),
        "diff_24_48": lags["lag_24"] - lags["lag_48"],
        "diff_24_168": lags["lag_24"] - lags["lag_168"],
    }


def _forecast_batch(
    forest: Forest, contexts: np.ndarray, calendars: np.ndarray
) -> dict[str, np.ndarray]:
    """Forecast a batch of series one step at a time, returning columns with 48 rows per series."""
    loads = np.hstack([contexts, np.empty((len(contexts), HORIZON_HOURS))])
    step_outputs = []
    for step, hour_index in enumerate(range(contexts.shape[1], loads.shape[1])):
        features = dict(
            zip(CALENDAR_FEATURES, calendars[:, step].T)
        ) | _compute_load_features(loads[:, :hour_index])
        level, scale, inputs = rescale(features, np.abs)
        loads[:, hour_index] = level + scale * forest.predict(np.column_stack(inputs))
        step_outputs.append(
            {
                "predicted_value": loads[:, hour_index],
                **{name: features[name] for name in OUTPUT_FEATURES},
            }
        )
    return {
        name: np.column_stack([output[name] for output in step_outputs]).ravel()
        for name in step_outputs[0]
    }


def _with_future_calendar(contexts: DataFrame) -> DataFrame:
    """Add ``calendar``: the calendar features of the 48 hours after each context, flattened in time order."""
    future_hours = contexts.selectExpr(
        *SERIES_KEY, "context_end", f"explode(sequence(1, {HORIZON_HOURS})) AS step"
    )
    features_sql = f"struct(step, array({', '.join(CALENDAR_FEATURES)}) AS features)"
    calendars = (
        with_cyclical_features(
            with_calendar(
                future_hours.withColumn("ts", add_hours("context_end", col("step")))
            )
        )
        .groupBy(*SERIES_KEY)
        .agg(
            expr(f"flatten(sort_array(collect_list({features_sql})).features)").alias(
                "calendar"
            )
        )
    )
    return contexts.join(calendars.hint("merge"), list(SERIES_KEY))


def recursive_forecast(contexts: DataFrame, forest: Forest) -> DataFrame:
    """Forecast from 336-hour contexts. Each output row also includes three of its input features.

    Steps are sequential but series are independent, so all 48 steps run in one pass over the series.
    """

    def forecast_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            calendars = to_matrix(batch["calendar"]).reshape(
                len(batch), HORIZON_HOURS, -1
            )
            series_indices, step_indices = np.divmod(
                np.arange(len(batch) * HORIZON_HOURS, dtype=np.int32), HORIZON_HOURS
            )
            keys = {
                name: batch[name].take(series_indices)
                for name in ("series_id", "context_end")
            }
            forecast = _forecast_batch(forest, to_matrix(batch["context"]), calendars)
            yield pa.record_batch({**keys, "step_no": step_indices + 1, **forecast})

    value_columns = ("predicted_value", *OUTPUT_FEATURES)
    schema = "series_id STRING, context_end TIMESTAMP, step_no INT, " + ", ".join(
        f"{name} DOUBLE" for name in value_columns
    )
    return (
        _with_future_calendar(contexts)
        .mapInArrow(forecast_partition, schema)
        .select(
            *SERIES_KEY,
            "step_no",
            add_hours("context_end", col("step_no")).alias("ts"),
            *value_columns,
        )
    )
