"""Spike detection, to keep outliers out of hourly means, the following week's seasonal fill and forecasts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, expr, pmod, unix_date

from wattloom.functions.clock import utc_date
from wattloom.operators import spreading
from wattloom.schemas import SERIES_KEY

SPIKE_FACTOR = 5

_DAY_KEY = [*SERIES_KEY, "day_no"]


def _with_day(readings: DataFrame) -> DataFrame:
    """Add ``day_no``. Null timestamps get salted values outside the valid day range to avoid skew."""
    null_salt = pmod(F.hash("request_no", "pos"), 1 << 20) + (1 << 30)
    return readings.withColumn("day_no", coalesce(unix_date(utc_date("ts")), null_salt))


def _with_day_median_by_window(readings: DataFrame, row_count: int) -> DataFrame:
    """Deduplicate readings and add the daily median with a window, using a single shuffle by series and day."""
    median = F.median(
        expr("if(ts IS NULL OR series_id IS NULL, NULL, abs(value))")
    ).over(Window.partitionBy(*_DAY_KEY))
    return (
        spreading.spread(_with_day(readings), row_count, *_DAY_KEY)
        .distinct()
        .withColumn("day_level", median)
    )


def _with_day_median_by_join(readings: DataFrame) -> DataFrame:
    """Deduplicate readings and join daily medians aggregated from value counts, so Spark can split a skewed day."""
    deduplicated_df = readings.distinct()
    medians_df = (
        deduplicated_df.where("ts IS NOT NULL")
        .groupBy(*SERIES_KEY, utc_date("ts").alias("day"))
        .agg(F.median(F.abs("value")).alias("day_level"))
        .select(*SERIES_KEY, unix_date("day").alias("day_no"), "day_level")
    )
    return _with_day(deduplicated_df).join(medians_df.hint("merge"), _DAY_KEY, "left")


def _deduplicate_with_day_median(readings: DataFrame) -> DataFrame:
    """Deduplicate readings and add ``day_level``. Only skewed days too large for one task use the join path."""
    keyed_df = _with_day(readings)
    row_count = readings.count()
    hot_keys_df = (
        keyed_df.groupBy(*_DAY_KEY)
        .count()
        .where(f"count > {spreading.ROWS_PER_TASK}")
        .drop("count")
    )
    if row_count <= spreading.ROWS_PER_TASK or hot_keys_df.isEmpty():
        return _with_day_median_by_window(readings, row_count)
    regular_df, skewed_df = (
        keyed_df.join(broadcast(hot_keys_df), _DAY_KEY, how).drop("day_no")
        for how in ("left_anti", "left_semi")
    )
    return _with_day_median_by_window(regular_df, row_count).unionByName(
        _with_day_median_by_join(skewed_df)
    )


def filter_spikes(readings: DataFrame, factor: float = SPIKE_FACTOR) -> DataFrame:
    """Drop exact duplicates and null out ``value`` for spikes, adding ``raw_value``, ``day_level`` and ``is_spike``.

    ``day_level`` is the median absolute value per series and UTC date. A reading is a spike if its absolute value
    exceeds ``factor`` times that median. No spikes are flagged on days whose median is 0.
    """
    return (
        _deduplicate_with_day_median(readings)
        .withColumn(
            "is_spike",
            expr(
                f"coalesce(day_level > 0 AND abs(value) > {factor} * day_level, false)"
            ),
        )
        .withColumns(
            {"raw_value": col("value"), "value": expr("if(is_spike, NULL, value)")}
        )
        .select(*readings.columns, "raw_value", "day_level", "is_spike")
    )
