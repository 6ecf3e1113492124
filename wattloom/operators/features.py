"""Calendar, lag and rolling features of an hourly series.

Lags and rolling statistics count rows, not hours, and always exclude the current row.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    count,
    dayofyear,
    desc,
    explode,
    expr,
    lag,
    lit,
    month,
    stddev_samp,
    weekday,
)

from wattloom.defaults import HOURS_PER_DAY, LOCAL_ZONE, TEST_START, HOURS_PER_WEEK
from wattloom.functions.clock import (
    SECONDS_PER_HOUR,
    local_midnight,
    time_bucket_index,
    utc_date,
    utc_hour,
    utc_month,
    shift_to_local_time,
)
from wattloom.functions.holidays import holidays_of_year, is_holiday
from wattloom.operators.blocks import with_overlap_hours, with_overlap_rows
from wattloom.schemas import FEATURE_NAMES, FEATURES, HOUR_KEY, SERIES_KEY

# Row offsets of the lag features: one, two and three days, then one and two weeks.
LAGS = (24, 48, 72, 168, 336)
WARM_UP_ROWS = max(LAGS)

# Cyclical calendar fields, mapping feature prefix to (column, period).
CYCLES = {
    "hour": ("local_hour", 24),
    "month": ("month_no", 12),
    "dow": ("day_of_week", 7),
}

# The weekly mean needs all of the last 168 values, so if it is non-null, only the longest lag can still be missing.
HAS_COMPLETE_FEATURES = (
    f"value IS NOT NULL AND rolling_7d IS NOT NULL AND lag_{WARM_UP_ROWS} IS NOT NULL"
)


def with_calendar(rows: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Add the calendar fields of ``ts`` in local time. Monday is day 0, and flags are 1 or 0."""
    local_ts = shift_to_local_time("ts", zone)
    return rows.withColumns(
        {"local_date": utc_date(local_ts), "local_hour": utc_hour(local_ts)}
    ).withColumns(
        {
            "day_of_week": weekday("local_date"),
            "month_no": month("local_date"),
            "day_of_year": dayofyear("local_date"),
            "is_weekend": expr("int(weekday(local_date) >= 5)"),
            "is_holiday": is_holiday("local_date").cast("int"),
        }
    )


def with_cyclical_features(calendar: DataFrame) -> DataFrame:
    """Add sine and cosine encodings of the cyclical fields, so that 23:00 is adjacent to 00:00."""
    return calendar.selectExpr(
        "*",
        *[
            f"{trig_func}(2 * pi() * {column} / {period}) AS {prefix}_{trig_func}"
            for prefix, (column, period) in CYCLES.items()
            for trig_func in ("sin", "cos")
        ],
    )


def _ordered_block_window() -> WindowSpec:
    """Return a window per block and series. Sorting by block first enables data skipping by time in feature files."""
    return Window.partitionBy("block", *SERIES_KEY).orderBy("ts")


def _compute_block_load_features(block_rows: DataFrame) -> DataFrame:
    window = _ordered_block_window()
    day_window = window.rowsBetween(-HOURS_PER_DAY, -1)
    # Aggregates skip nulls but propagate NaN, which detects incomplete window frames without a separate count.
    value_or_nan = expr("coalesce(value, double('NaN'))")
    has_full_day = f"lag_{HOURS_PER_DAY} IS NOT NULL AND NOT isnan(day_sum)"
    daily = (
        block_rows.withColumns(
            {
                **{
                    f"lag_{offset}": lag("value", offset).over(window)
                    for offset in LAGS
                },
                "day_sum": F.sum(value_or_nan).over(day_window),
                "day_std": stddev_samp(value_or_nan).over(day_window),
            }
        )
        .selectExpr(
            "*",
            f"if({has_full_day}, day_sum / {HOURS_PER_DAY}, NULL) AS rolling_24h",
            f"if({has_full_day}, day_std, NULL) AS rolling_24h_std",
        )
        .drop("day_sum", "day_std")
    )
    # Spark recomputes a sliding frame for every row, so derive the weekly mean from seven daily means.
    prior_means = [
        lag("rolling_24h", offset).over(window)
        for offset in range(HOURS_PER_DAY, HOURS_PER_WEEK, HOURS_PER_DAY)
    ]
    weekly = daily.withColumns(
        {
            "rolling_7d": sum(prior_means, col("rolling_24h")) / 7,
            "diff_24_48": expr("lag_24 - lag_48"),
            "diff_24_168": expr("lag_24 - lag_168"),
        }
    )
    return weekly.where("NOT borrowed").drop("block", "borrowed")


def with_load_features(
    hours: DataFrame,
    gapless: bool = False,
    tasks: int | None = None,
    by_time: bool = True,
) -> DataFrame:
    """Add lags, rolling statistics and lag differences; each is null if any of its inputs is missing.

    Set ``gapless`` only if each series has a row for every hour; it makes the warm-up rows cheaper to find.
    ``tasks`` sets the partition count, applied before the features widen the rows. Rows are range-partitioned if
    ``by_time`` is set, and otherwise hash-partitioned by series and block, which needs no extra shuffle.
    """
    block_rows = (
        with_overlap_hours(hours, WARM_UP_ROWS)
        if gapless
        else with_overlap_rows(hours, WARM_UP_ROWS, tasks)
    )
    if tasks and by_time:
        block_rows = block_rows.repartitionByRange(tasks, "block", *SERIES_KEY)
    elif tasks and gapless:
        block_rows = block_rows.repartition(tasks, *SERIES_KEY, "block")
    return _compute_block_load_features(block_rows)


def build_features(
    hours: DataFrame,
    zone: str = LOCAL_ZONE,
    gapless: bool = False,
    tasks: int | None = None,
) -> DataFrame:
    """Build the training table from hours with a value and all 19 features. ``tasks`` sets the sort parallelism."""
    complete = with_load_features(
        hours.select(*HOUR_KEY, "value"), gapless, tasks, by_time=False
    ).where(HAS_COMPLETE_FEATURES)
    return with_cyclical_features(with_calendar(complete, zone)).select(
        FEATURES.columns
    )


def _week_index() -> Column:
    return time_bucket_index("ts", HOURS_PER_WEEK * SECONDS_PER_HOUR).alias("week")


def find_affected_weeks(hours: DataFrame, changed_keys: DataFrame) -> DataFrame:
    """Return each series' weeks within the warm-up distance before or after a changed key, and the months they span.

    The weeks are identified from weekly row counts, so the rest of the history only needs to be counted.
    """
    weeks = (
        hours.selectExpr(*HOUR_KEY, "false AS changed")
        .union(changed_keys.selectExpr(*HOUR_KEY, "true AS changed"))
        .groupBy(*SERIES_KEY, _week_index())
        .agg(
            expr("count_if(NOT changed) AS week_rows"),
            expr("bool_or(changed) AS touched"),
            utc_month(F.min("ts")).alias("first_month"),
            utc_month(F.max("ts")).alias("last_month"),
        )
    )
    asc_window, desc_window = (
        Window.partitionBy(*SERIES_KEY).orderBy(order("week")) for order in (asc, desc)
    )
    return (
        weeks.withColumn("end_row", F.sum("week_rows").over(asc_window))
        .withColumn(
            "touched_before", expr("max(if(touched, end_row, NULL))").over(asc_window)
        )
        .withColumn(
            "touched_after",
            expr("min(if(touched, end_row - week_rows, NULL))").over(desc_window),
        )
        .where(
            f"least(end_row - week_rows - touched_before, touched_after - end_row) < {WARM_UP_ROWS}"
        )
        .select(*SERIES_KEY, "week", "first_month", "last_month")
    )


def _filter_to_affected_weeks(
    hours: DataFrame, changed_keys: DataFrame, weeks: DataFrame
) -> DataFrame:
    """Filter ``hours`` to ``weeks`` and flag the rows that match ``changed_keys``."""
    filtered = (
        hours.select(*HOUR_KEY, "value", _week_index())
        .join(weeks, [*SERIES_KEY, "week"], "left_semi")
        .drop("week")
    )
    return filtered.join(
        changed_keys.distinct().withColumn("changed", lit(True)).hint("merge"),
        list(HOUR_KEY),
        "left",
    )


def recompute_affected_features(
    hours: DataFrame,
    changed_keys: DataFrame,
    zone: str = LOCAL_ZONE,
    weeks: DataFrame | None = None,
) -> DataFrame:
    """Recompute the features of each changed row in ``hours`` and of the next 336 rows in its series.

    Rows that are now incomplete have ``deleted`` set. If ``weeks`` provides the result of :func:`find_affected_weeks`,
    ``hours`` only needs to cover those weeks. Broadcasting it lets Spark filter ``hours`` without a shuffle.
    """
    window = _ordered_block_window()
    weeks = find_affected_weeks(hours, changed_keys) if weeks is None else weeks
    block_rows = (
        with_overlap_rows(
            _filter_to_affected_weeks(hours, changed_keys, weeks), WARM_UP_ROWS
        )
        .withColumn("changes", count("changed").over(window))
        .withColumn(
            "affected",
            col("changes") > lag("changes", WARM_UP_ROWS + 1, 0).over(window),
        )
    )
    features = with_cyclical_features(
        with_calendar(_compute_block_load_features(block_rows).where("affected"), zone)
    )
    return features.selectExpr(
        *FEATURES.columns, f"NOT ({HAS_COMPLETE_FEATURES}) AS deleted"
    )


def feature_array() -> Column:
    """Return the 19 features as one array of doubles, in model input order."""
    return array(*FEATURE_NAMES)


def is_training_row(test_start: date = TEST_START, zone: str = LOCAL_ZONE) -> Column:
    """Return whether ``ts`` is before local midnight of ``test_start``."""
    return col("ts") < local_midnight(test_start, zone)


def split_by_time(
    rows: DataFrame, test_start: date = TEST_START, zone: str = LOCAL_ZONE
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into training and test sets at ``test_start``."""
    is_training = is_training_row(test_start, zone)
    return rows.where(is_training), rows.where(~is_training)


def holiday_calendar(hours: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Return every holiday in the local years that ``hours`` spans, with its row count."""
    daily_counts = hours.groupBy(
        utc_date(shift_to_local_time("ts", zone)).alias("holiday_date")
    ).count()
    years = daily_counts.selectExpr(
        "sequence(year(min(holiday_date)), year(max(holiday_date))) AS years"
    )
    holidays = years.selectExpr("explode(years) AS year").select(
        explode(holidays_of_year("year")).alias("holiday_date")
    )
    return holidays.join(daily_counts, "holiday_date", "left").selectExpr(
        "holiday_date", "coalesce(count, 0) AS history_rows"
    )
