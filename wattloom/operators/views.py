"""Dashboard tables: summary metrics, recent history and backtest views."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, date_add, explode, expr, lit

from wattloom.defaults import CONTEXT_HOURS, HOURS_PER_DAY, LOCAL_ZONE
from wattloom.functions import errors, labels
from wattloom.functions.clock import (
    day_start,
    hours_between,
    utc_date,
    shift_to_local_time,
)
from wattloom.operators.accuracy import with_actuals
from wattloom.operators.blocks import with_position
from wattloom.operators.periods import Periods
from wattloom.schemas import HOUR_KEY, SERIES_KEY

# Lookback windows for the history chart, in days.
VIEW_DAYS = (7, 30, 90)


def _mape_aggregates() -> list[Column]:
    """Return the MAPE aggregates. Zero actuals have no defined percentage error and are counted separately."""
    return [
        count(errors.relative_error()).alias("scored_hours"),
        expr("count_if(value = 0 AND predicted_value IS NOT NULL)").alias(
            "zero_actuals"
        ),
        errors.rounded_mape().alias("mape"),
    ]


def headline_metrics(
    history: DataFrame, predictions: DataFrame, pruned_history: DataFrame | None = None
) -> DataFrame:
    """Compute the row count, latest timestamp and overall MAPE per series, with display labels.

    ``pruned_history`` is an optional subset of the history that must include every hour with a forecast. If given,
    only that subset is joined to the predictions, and the full history is just counted before any shuffle.
    """
    grouped = with_actuals(
        predictions, history if pruned_history is None else pruned_history
    ).groupBy(*SERIES_KEY)
    return (
        history.groupBy(*SERIES_KEY)
        .agg(count("*").alias("records"), F.max("ts").alias("last_ts"))
        .join(grouped.agg(*_mape_aggregates()), list(SERIES_KEY), "left")
        .fillna(0, ["scored_hours", "zero_actuals"])
        .withColumns(
            {
                "records_label": labels.hours_label("records"),
                "last_update_label": labels.instant_label("last_ts"),
                "mape_label": labels.percent_label("mape"),
            }
        )
    )


def recent_history(
    history: DataFrame, view_days: Sequence[int] = VIEW_DAYS
) -> DataFrame:
    """Return the latest 24 * N rows per series for each N in ``view_days``, numbered oldest first."""
    latest_df = with_position(
        history.select(*HOUR_KEY, "value"), last=HOURS_PER_DAY * max(view_days)
    )
    return (
        latest_df.withColumn("view_days", explode(lit(list(view_days))))
        .withColumn(
            "row_no",
            expr(
                f"int(position - greatest(group_rows - {HOURS_PER_DAY} * view_days, 0))"
            ),
        )
        .where("row_no >= 0")
        .select("view_days", *HOUR_KEY, "row_no", "value")
    )


def daily_summary(history: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Compute energy, minimum and peak load per series and local day. ``day_hours`` is 23 or 25 on DST transitions."""
    day_hours = hours_between(
        day_start("local_date", zone), day_start(date_add("local_date", 1), zone)
    )
    return (
        history.where("value IS NOT NULL")
        .groupBy(
            *SERIES_KEY, utc_date(shift_to_local_time("ts", zone)).alias("local_date")
        )
        .agg(
            count("*").alias("known_hours"),
            F.sum("value").alias("energy_mwh"),
            F.min("value").alias("min_mw"),
            F.max("value").alias("peak_mw"),
            expr("min_by(ts, struct(-value, ts))").alias("peak_ts"),
        )
        .withColumn("day_hours", day_hours.cast("int"))
        .select(
            *SERIES_KEY,
            "local_date",
            "known_hours",
            "day_hours",
            "energy_mwh",
            "min_mw",
            "peak_mw",
            "peak_ts",
        )
    )


def period_mape(
    history: DataFrame, predictions: DataFrame, periods: Periods
) -> DataFrame:
    """Compute row counts and MAPE per stored series and period, including combinations with no rows to score."""
    actuals_df = history.selectExpr(*HOUR_KEY, "value", "true AS stored")
    forecasts_df = predictions.selectExpr(
        *HOUR_KEY, "predicted_value", "true AS forecast"
    )
    scores_df = (
        periods.tag(
            periods.restrict(actuals_df).join(
                periods.restrict(forecasts_df), list(HOUR_KEY), "full"
            )
        )
        .groupBy(*SERIES_KEY, "label")
        .agg(
            count("stored").alias("actual_rows"),
            count("forecast").alias("forecast_rows"),
            *_mape_aggregates(),
        )
    )
    series_periods_df = periods.with_every_label(history.select(*SERIES_KEY).distinct())
    count_cols = ["actual_rows", "forecast_rows", "scored_hours", "zero_actuals"]
    return series_periods_df.join(scores_df, [*SERIES_KEY, "label"], "left").fillna(
        0, count_cols
    )


def period_traces(
    history: DataFrame, predictions: DataFrame, periods: Periods
) -> DataFrame:
    """Build three chart traces per period: the preceding week's load, the actual load and the forecast."""
    actuals_df = periods.tag(history, lead_hours=CONTEXT_HOURS).selectExpr(
        "label",
        *SERIES_KEY,
        "if(ts < start_ts, 'context', 'actual') AS trace",
        "ts",
        "value",
    )
    forecasts_df = periods.tag(predictions).selectExpr(
        "label", *SERIES_KEY, "'forecast' AS trace", "ts", "predicted_value AS value"
    )
    return actuals_df.unionByName(forecasts_df)


def interval_band(predictions: DataFrame, periods: Periods) -> DataFrame:
    """Build each period's prediction interval as a polygon for shading: q90 in time order, then q10 in reverse."""
    bounds_df = periods.tag(predictions).select("label", *HOUR_KEY, "q10", "q90")
    unpivot_expr = (
        "stack(2, position, 'q90', q90, 2 * group_rows - 1 - position, 'q10', q10)"
    )
    return (
        with_position(bounds_df, ("label", *SERIES_KEY))
        .selectExpr("label", *HOUR_KEY, f"{unpivot_expr} AS (point_no, edge, value)")
        .select("label", *SERIES_KEY, "point_no", "edge", "ts", "value")
    )
