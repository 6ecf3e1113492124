"""Aggregate quarter-hour readings to hourly values.

An hour is *anchored* if it has a reading in minute 0; :func:`hourly_means` keeps only anchored hours. An
anchored hour is *observed* if it also has four or more rows and at least one non-null value.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count, expr, isnotnull, max_by, struct, when

from wattloom.defaults import READINGS_PER_HOUR
from wattloom.functions.clock import (
    floor_hour,
    epoch_hour,
    is_first_minute,
    is_on_quarter_hour,
    quarter_hour_index,
    utc_date,
    utc_hour,
    utc_minute,
)
from wattloom.operators.grid import densify_hourly
from wattloom.schemas import HOUR_KEY, SERIES_KEY


def hourly_aggregates(min_rows: int = READINGS_PER_HOUR) -> list[Column]:
    """Return the aggregate expressions for one hour's readings: ``reading_rows``, ``value`` and ``anchored``.

    Null values and duplicate rows count towards ``min_rows``, and every duplicate contributes to the mean.
    """
    return [
        count("*").alias("reading_rows"),
        expr(f"if(count(*) >= {min_rows}, avg(value), NULL)").alias("value"),
        bool_or(is_first_minute("ts")).alias("anchored"),
    ]


def _summarise_hours(
    readings: DataFrame, keys: Sequence[str], min_rows: int
) -> DataFrame:
    timestamped = readings.where("ts IS NOT NULL")
    return timestamped.groupBy(*keys, floor_hour("ts").alias("ts")).agg(
        *hourly_aggregates(min_rows)
    )


def hourly_means(
    readings: DataFrame,
    keys: Sequence[str] = SERIES_KEY,
    min_rows: int = READINGS_PER_HOUR,
) -> DataFrame:
    """Return one row per anchored hour, with ``reading_rows`` and the mean ``value`` (null unless observed)."""
    return _summarise_hours(readings, keys, min_rows).where("anchored").drop("anchored")


def resample_hourly(readings: DataFrame) -> DataFrame:
    """Resample each series to every hour from its first to its last reading, averaging the available values."""
    hours = _summarise_hours(readings, SERIES_KEY, min_rows=1).drop("anchored")
    return densify_hourly(hours).fillna(0, ["reading_rows"])


def with_hourly_mean(readings: DataFrame) -> DataFrame:
    """Return every timestamped reading with its UTC date, hour and minute and its hourly mean.

    The mean is joined back on a separate join key rather than computed over a window: Spark can only split a
    skewed hour with many duplicates when both sides of the join are plain shuffles.
    """
    hour = epoch_hour("ts").alias("hour")
    means = _summarise_hours(readings, SERIES_KEY, READINGS_PER_HOUR).select(
        *SERIES_KEY, hour, expr("value AS hourly_mean")
    )
    keyed_readings = readings.select("*", hour).withColumns(
        {
            "utc_date": utc_date("ts"),
            "utc_hour": utc_hour("ts"),
            "utc_minute": utc_minute("ts"),
        }
    )
    return keyed_readings.join(means.hint("merge"), [*SERIES_KEY, "hour"]).drop("hour")


def deduplicate_readings(readings: DataFrame) -> DataFrame:
    """Keep the first delivered reading per series and timestamp, even if its value is null, and count deliveries."""
    return (
        readings.where("ts IS NOT NULL")
        .groupBy(*HOUR_KEY)
        .agg(
            F.min(struct("request_no", "pos", "value")).alias("first"),
            count("*").alias("deliveries"),
        )
        .select(*HOUR_KEY, "first.value", "first.request_no", "first.pos", "deliveries")
    )


def finalized_hourly_means(readings: DataFrame) -> DataFrame:
    """Return the mean of each hour with values for all four quarters, using their latest non-null revisions."""
    revision = struct("request_no", "pos")
    quarters = [
        max_by("value", when(quarter_hour_index("ts") == i, revision))
        for i in range(READINGS_PER_HOUR)
    ]
    return (
        readings.where(is_on_quarter_hour("ts") & isnotnull("value"))
        .groupBy(*SERIES_KEY, floor_hour("ts").alias("ts"))
        .agg((sum(quarters) / READINGS_PER_HOUR).alias("value"))
        .where("value IS NOT NULL")
    )
