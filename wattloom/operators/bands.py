"""Repair the q10 to q90 prediction intervals (bands) of stored forecasts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, expr

from wattloom.defaults import HOURS_PER_WEEK
from wattloom.functions.clock import SECONDS_PER_HOUR, add_hours, time_bucket_index
from wattloom.operators.accuracy import scored_pairs
from wattloom.schemas import SERIES_KEY

BAND_SOURCES = ("stored", "estimated", "none")
# Minimum sample size for a useful estimate of the 10th and 90th error percentiles.
MIN_ERRORS = 24

_FORECAST_RUN_KEY = [*SERIES_KEY, "prediction_date"]
_IS_VALID_BAND = "coalesce(q10 <= q90, false)"


def repair_bands(predictions: DataFrame, history: DataFrame) -> DataFrame:
    """Return every forecast with a valid or null prediction interval, and add ``band_source``.

    A missing, one-sided or crossed interval is estimated by adding residual percentiles to the point forecast.
    Only residuals known at issue time are used: those of the same series for hours that ended in the preceding week.
    """
    week_seconds = HOURS_PER_WEEK * SECONDS_PER_HOUR
    residuals = scored_pairs(predictions, history).select(
        *SERIES_KEY,
        add_hours("ts", 1).alias("known_at"),
        expr("value - predicted_value AS error"),
    )
    # The one-week lookback spans two weekly buckets, so each forecast run joins to at most 336 residuals.
    issue_week = time_bucket_index("prediction_date", week_seconds)
    offsets = (
        predictions.where(f"NOT {_IS_VALID_BAND} AND predicted_value IS NOT NULL")
        .select(_FORECAST_RUN_KEY)
        .distinct()
        .withColumn("week", explode(array(issue_week - 1, issue_week)))
        .join(
            residuals.withColumn(
                "week", time_bucket_index("known_at", week_seconds)
            ).hint("merge"),
            [*SERIES_KEY, "week"],
        )
        .where(
            (col("known_at") > add_hours("prediction_date", -HOURS_PER_WEEK))
            & expr("known_at <= prediction_date")
        )
        .groupBy(_FORECAST_RUN_KEY)
        .agg(
            expr(
                f"if(count(*) >= {MIN_ERRORS}, percentile(error, array(0.1D, 0.9D)), NULL) AS offsets"
            )
        )
    )
    source_sql = f"if({_IS_VALID_BAND}, 'stored', if(predicted_value + offsets[0] IS NULL, 'none', 'estimated'))"
    bounds_sql = {
        bound: f"if({_IS_VALID_BAND}, {bound}, predicted_value + offsets[{index}])"
        for index, bound in enumerate(["q10", "q90"])
    }
    return (
        predictions.join(offsets.hint("merge"), _FORECAST_RUN_KEY, "left")
        .withColumns(
            {
                name: expr(sql)
                for name, sql in (bounds_sql | {"band_source": source_sql}).items()
            }
        )
        .select(*predictions.columns, "band_source")
    )
