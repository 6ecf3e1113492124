"""Accuracy metrics for stored forecasts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    desc,
    expr,
    lead,
    row_number,
    struct,
    timestamp_seconds,
    when,
)

from wattloom.defaults import HOURS_PER_DAY, HORIZON_HOURS, HOURS_PER_WEEK
from wattloom.functions import errors
from wattloom.functions.clock import (
    SECONDS_PER_DAY,
    add_hours,
    time_bucket_index,
    utc_date,
)
from wattloom.functions.labels import gain_label
from wattloom.operators.blocks import block_window, latest_rows, with_overlap_hours
from wattloom.operators.features import with_calendar
from wattloom.operators.periods import Periods
from wattloom.schemas import HOUR_KEY, SERIES_KEY

SERIES_MODEL_KEY = (*SERIES_KEY, "model_name")


def with_actuals(
    forecasts: DataFrame, history: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each forecast hour to its actual ``value``.

    Both sides grow with the data and compress too well for file size to be a reliable estimate, so neither is
    broadcast. The join key is series *and* hour, which avoids skew from long series.
    """
    return forecasts.join(
        history.select(*HOUR_KEY, "value").hint("merge"), list(HOUR_KEY), how
    )


def scored_pairs(forecasts: DataFrame, history: DataFrame) -> DataFrame:
    """Return the forecasts that have both a predicted and an actual value."""
    return with_actuals(forecasts, history).where(
        "predicted_value IS NOT NULL AND value IS NOT NULL"
    )


def align_forecasts(predictions: DataFrame, history: DataFrame) -> DataFrame:
    """Inner-join forecasts to history, adding errors and whether the actual is within the prediction interval."""
    return with_actuals(predictions, history).select(
        *HOUR_KEY,
        "model_name",
        "predicted_value",
        col("value").alias("actual"),
        expr("predicted_value - value").alias("signed_error"),
        (errors.relative_error() * 100).alias("pct_error"),
        expr("if(q10 IS NULL OR q90 IS NULL, NULL, value BETWEEN q10 AND q90)").alias(
            "in_band"
        ),
    )


def worst_hours(
    predictions: DataFrame, history: DataFrame, count: int = 10
) -> DataFrame:
    """Return the ``count`` largest absolute errors per series, breaking ties by earliest timestamp."""
    by_error = Window.partitionBy(*SERIES_KEY).orderBy(desc("abs_error"), "ts")
    return (
        scored_pairs(predictions, history)
        .withColumn("abs_error", errors.absolute_error())
        .withColumn("error_rank", row_number().over(by_error))
        .where(f"error_rank <= {count}")
        .selectExpr(
            *SERIES_KEY,
            "error_rank",
            "ts",
            "model_name",
            "predicted_value",
            "value AS actual",
            "abs_error",
        )
    )


def error_by_day_type_and_hour(predictions: DataFrame, history: DataFrame) -> DataFrame:
    """Compute MAE and MAPE across all series by model, day type (workday, weekend or holiday) and local hour."""
    day_type = expr(
        "CASE WHEN is_holiday = 1 THEN 'holiday' WHEN is_weekend = 1 THEN 'weekend' ELSE 'workday' END"
    )
    return (
        with_calendar(scored_pairs(predictions, history))
        .groupBy("model_name", day_type.alias("day_type"), "local_hour")
        .agg(
            F.count("*").alias("pairs"),
            errors.mae().alias("mae"),
            errors.mape().alias("mape"),
        )
    )


def band_calibration(predictions: DataFrame, history: DataFrame) -> DataFrame:
    """Compute prediction interval coverage, width and pinball loss. Crossed intervals only count towards ``crossed``."""
    is_valid_band = expr("q10 <= q90")
    return (
        with_actuals(predictions, history)
        .where("q10 IS NOT NULL AND q90 IS NOT NULL AND value IS NOT NULL")
        .groupBy(*SERIES_MODEL_KEY)
        .agg(
            expr("count_if(q10 > q90)").alias("crossed"),
            expr("count_if(q10 <= q90 AND value < q10)").alias("below"),
            expr("count_if(q10 <= value AND value <= q90)").alias("inside"),
            expr("count_if(q10 <= q90 AND value > q90)").alias("above"),
            avg(when(is_valid_band, expr("int(q10 <= value AND value <= q90)"))).alias(
                "coverage"
            ),
            avg(when(is_valid_band, expr("q90 - q10"))).alias("mean_width"),
            avg(when(is_valid_band, errors.pinball_loss("q10", 0.1))).alias(
                "pinball_10"
            ),
            avg(when(is_valid_band, errors.pinball_loss("q90", 0.9))).alias(
                "pinball_90"
            ),
        )
    )


def daily_mape(predictions: DataFrame, history: DataFrame) -> DataFrame:
    """Compute each series' MAPE per UTC date and over a rolling window of seven calendar days ending on that date."""
    daily_errors = (
        scored_pairs(predictions, history)
        .where("value != 0")
        .groupBy(*SERIES_KEY, time_bucket_index("ts", SECONDS_PER_DAY).alias("day"))
        .agg(
            F.count("*").alias("pairs"),
            (F.sum(errors.relative_error()) * 100).alias("error_sum"),
        )
        .withColumn("ts", timestamp_seconds(col("day") * SECONDS_PER_DAY))
    )
    window_7d = block_window(order="day").rangeBetween(-6, 0)
    return (
        with_overlap_hours(daily_errors, before=6 * HOURS_PER_DAY)
        .withColumns(
            {
                "pairs_7d": F.sum("pairs").over(window_7d),
                "error_sum_7d": F.sum("error_sum").over(window_7d),
            }
        )
        .where("NOT borrowed")
        .withColumn("utc_date", utc_date("ts"))
        .selectExpr(
            *SERIES_KEY,
            "utc_date",
            "pairs",
            "error_sum / pairs AS mape",
            "pairs_7d",
            "error_sum_7d / pairs_7d AS mape_7d",
        )
    )


def skill_vs_seasonal_naive(
    predictions: DataFrame, history: DataFrame, periods: Periods
) -> DataFrame:
    """Compare the stored forecasts' MAE with a weekly seasonal naive baseline, per series and period."""
    baseline = history.where("value IS NOT NULL").select(
        *SERIES_KEY,
        add_hours("ts", HOURS_PER_WEEK).alias("ts"),
        col("value").alias("week_ago"),
    )
    return (
        periods.tag(
            scored_pairs(predictions, history).join(
                baseline.hint("merge"), list(HOUR_KEY)
            )
        )
        .groupBy(*SERIES_KEY, "label")
        .agg(
            F.count("*").alias("scored_hours"),
            errors.mae().alias("mae"),
            errors.mae("week_ago").alias("week_ago_mae"),
        )
        .withColumns(errors.gain_over_baseline("week_ago_mae"))
    )


def week_ago_mae(features: DataFrame) -> DataFrame:
    """Compute each series' MAE over the given feature rows, using ``lag_168`` as the forecast."""
    return features.groupBy(*SERIES_KEY).agg(
        F.count("*").alias("test_rows"), errors.mae("lag_168").alias("mae")
    )


def compare_models(scored: DataFrame, baseline: str) -> DataFrame:
    """Compute the MAE of each ``model_name`` and its gain over the model named ``baseline``."""
    per_model = scored.groupBy("model_name").agg(
        F.count("*").alias("test_rows"), errors.mae().alias("mae")
    )
    baseline_mae = F.max(when(col("model_name") == baseline, col("mae")))
    return (
        per_model.agg(
            collect_list(struct("*")).alias("models"),
            baseline_mae.alias("baseline_mae"),
        )
        .selectExpr("inline(models)", "baseline_mae")
        .withColumns(errors.gain_over_baseline("baseline_mae"))
        .withColumn("gain_label", gain_label())
        .drop("baseline_mae")
    )


def score_final_hours(grid: DataFrame, hours: int = HORIZON_HOURS) -> DataFrame:
    """Evaluate a weekly seasonal naive forecast over the final ``hours`` of each series on a complete hourly grid."""
    newest_first = Window.partitionBy(*SERIES_KEY).orderBy(desc("ts"))
    return (
        latest_rows(grid.select(*HOUR_KEY, "value"), hours + HOURS_PER_WEEK)
        .withColumn("predicted_value", lead("value", HOURS_PER_WEEK).over(newest_first))
        .where("predicted_value IS NOT NULL AND value IS NOT NULL")
        .groupBy(*SERIES_KEY)
        .agg(
            F.count("*").alias("scored_hours"),
            errors.mae().alias("mae"),
            errors.rounded_mape().alias("mape"),
        )
    )
