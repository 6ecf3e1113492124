"""Streaming jobs that track the latest forecasts and their accuracy."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, row_number, timestamp_seconds

from wattloom.functions import errors
from wattloom.functions.clock import SECONDS_PER_DAY, time_bucket_index
from wattloom.functions.months import MONTH_COLUMN, month_column
from wattloom.operators.accuracy import SERIES_MODEL_KEY, scored_pairs
from wattloom.operators.merging import deduplicate_by_key
from wattloom.operators.runs import MODEL_HOUR_KEY, newest_per_model
from wattloom.operators.spreading import choose_num_partitions
from wattloom.schemas import (
    BIGINT,
    BOOLEAN,
    DOUBLE,
    FORECAST_RUNS,
    HISTORY,
    HOUR_KEY,
    PREDICTIONS,
    SERIES_KEY,
    STRING,
    TIMESTAMP,
    layout,
)
from wattloom.sources.parquet import WriteResult, collect_months_sql, staged
from wattloom.sources.tables import CommitMarker, VersionedTable
from wattloom.streaming.running import read_inbox_stream, run_foreach_batch

MODEL_FORECASTS = layout(
    "model_forecasts",
    MODEL_HOUR_KEY,
    series_id=STRING,
    model_name=STRING,
    ts=TIMESTAMP,
    predicted_value=DOUBLE,
    q10=DOUBLE,
    q90=DOUBLE,
    horizon=STRING,
    prediction_date=TIMESTAMP,
    run_no=BIGINT,
)

# Buffered inputs of the forecast-to-actual join. Actuals have no model; for forecasts, ``value`` is the prediction.
ARRIVALS = layout(
    "arrivals",
    (*HOUR_KEY, "is_forecast"),
    series_id=STRING,
    ts=TIMESTAMP,
    is_forecast=BOOLEAN,
    model_name=STRING,
    value=DOUBLE,
)

# Stores sums rather than means, so that any range of days can be aggregated. ``ts`` is the start of the UTC day.
DAILY_ERRORS = layout(
    "daily_errors",
    (*SERIES_MODEL_KEY, "ts"),
    series_id=STRING,
    model_name=STRING,
    ts=TIMESTAMP,
    last_ts=TIMESTAMP,
    pairs=BIGINT,
    error_sum=DOUBLE,
    nonzero_pairs=BIGINT,
    relative_error_sum=DOUBLE,
)


def stream_model_forecasts(
    spark: SparkSession,
    inbox: str,
    output_path: str,
    checkpoint: str,
    every: str | None = None,
) -> None:
    """Upsert each model's latest forecast for every hour. A late-arriving run never overwrites a newer one."""
    forecasts_table = VersionedTable(spark, output_path, MODEL_FORECASTS)
    is_newer = "(incoming.prediction_date, incoming.run_no) > (stored.prediction_date, stored.run_no)"

    def upsert_batch(runs_df: DataFrame, _: CommitMarker) -> None:
        forecasts_table.upsert(
            newest_per_model(runs_df), MODEL_FORECASTS.columns, only_if=is_newer
        )

    run_foreach_batch(
        read_inbox_stream(spark, inbox, FORECAST_RUNS), upsert_batch, checkpoint, every
    )


def _with_day(rows: DataFrame) -> DataFrame:
    return rows.withColumn(
        "day",
        timestamp_seconds(time_bucket_index("ts", SECONDS_PER_DAY) * SECONDS_PER_DAY),
    )


def _deduplicate_arrivals(batch_df: DataFrame, count: int) -> DataFrame:
    """Deduplicate a batch, range-partitioned by month and series for good compression and few months per task."""
    # A task may sort its rows twice: once to deduplicate and once to write them by month.
    num_partitions = choose_num_partitions(batch_df.sparkSession, 2 * count)
    partition_columns = ("is_forecast", MONTH_COLUMN, *SERIES_KEY)
    partitioned_df = batch_df.select("*", month_column()).repartitionByRange(
        num_partitions, *partition_columns
    )
    return deduplicate_by_key(
        partitioned_df, ["model_name", "value"], (*partition_columns, "ts")
    ).select(ARRIVALS.columns)


def _get_ranges_to_score(days: DataFrame, arrivals_df: DataFrame) -> DataFrame:
    """Collapse the ``days`` that have a forecast into one row per contiguous range within a series and month."""
    forecast_days_df = (
        arrivals_df.where("is_forecast").select(*SERIES_KEY, "day").distinct()
    )
    day_window = Window.partitionBy(*SERIES_KEY, MONTH_COLUMN).orderBy("day")
    return (
        days.select(*SERIES_KEY, "day", month_column())
        .join(forecast_days_df.hint("merge"), [*SERIES_KEY, "day"], "left_semi")
        .withColumn(
            "stretch",
            time_bucket_index("day", SECONDS_PER_DAY) - row_number().over(day_window),
        )
        .groupBy(*SERIES_KEY, MONTH_COLUMN, "stretch")
        .agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))
        .drop("stretch")
    )


def _filter_to_ranges(arrivals_df: DataFrame, ranges: WriteResult) -> DataFrame:
    """Filter arrivals to the given day ranges.

    A hash join holds only the ranges in memory, whereas a sort-merge join would sort the hourly rows.
    """
    hourly_df = arrivals_df.select("*", month_column())
    ranges_df = ranges.rows.hint("broadcast" if ranges.is_small else "shuffle_hash")
    key_conditions = [
        hourly_df[name] == ranges_df[name] for name in (*SERIES_KEY, MONTH_COLUMN)
    ]
    return hourly_df.join(
        ranges_df,
        [*key_conditions, expr("day BETWEEN first_day AND last_day")],
        "left_semi",
    ).drop(MONTH_COLUMN)


def _aggregate_daily_errors(arrivals_df: DataFrame) -> DataFrame:
    forecasts_df = arrivals_df.where("is_forecast").withColumnRenamed(
        "value", "predicted_value"
    )
    pairs_df = scored_pairs(forecasts_df, arrivals_df.where("NOT is_forecast"))
    return (
        pairs_df.groupBy(*SERIES_MODEL_KEY, "day")
        .agg(
            F.max("ts").alias("last_ts"),
            F.count("*").alias("pairs"),
            F.sum(errors.absolute_error()).alias("error_sum"),
            F.count(errors.relative_error()).alias("nonzero_pairs"),
            F.sum(errors.relative_error()).alias("relative_error_sum"),
        )
        .withColumnRenamed("day", "ts")
    )


def stream_accuracy(
    spark: SparkSession,
    forecasts_inbox: str,
    history_inbox: str,
    output_path: str,
    checkpoint: str,
    every: str | None = None,
) -> None:
    """Join incoming forecasts with actual load, and maintain a table of errors per series, model and day.

    Forecasts and actuals may arrive in either order with any delay: both are buffered in a table under the checkpoint
    directory, from which a batch reads only the months it affects. Duplicate rows count once. A day's errors are
    recomputed whenever more of its data arrives, so replays are idempotent. Use :func:`read_accuracy` for the
    cumulative metrics.
    """
    arrivals_table = VersionedTable(spark, f"{checkpoint}/arrivals", ARRIVALS)
    errors_table = VersionedTable(spark, output_path, DAILY_ERRORS)
    forecasts_df = read_inbox_stream(spark, forecasts_inbox, PREDICTIONS)
    history_df = read_inbox_stream(spark, history_inbox, HISTORY)
    predictions_df = forecasts_df.selectExpr(
        *HOUR_KEY, "true AS is_forecast", "model_name", "predicted_value AS value"
    )
    actuals_df = history_df.selectExpr(
        *HOUR_KEY, "false AS is_forecast", "string(NULL) AS model_name", "value"
    )

    def update_daily_errors(batch_df: DataFrame, _: CommitMarker) -> None:
        affected_days_df = (
            _with_day(batch_df)
            .groupBy(*SERIES_KEY, "day")
            .agg(F.min("ts").alias("ts"), F.count("*").alias("day_rows"))
        )
        with staged(
            affected_days_df,
            months=collect_months_sql(),
            batch_rows="zeroifnull(sum(day_rows))",
        ) as days:
            arrivals_table.insert_new(
                _deduplicate_arrivals(batch_df, days.figures["batch_rows"]),
                in_place=True,
            )
            ranges_df = _get_ranges_to_score(
                days.rows, _with_day(arrivals_table.read(months=days.months))
            )
            with staged(
                ranges_df, months=collect_months_sql(month=MONTH_COLUMN)
            ) as ranges:
                errors_table.patch(
                    _aggregate_daily_errors(
                        _filter_to_ranges(
                            _with_day(arrivals_table.read(months=ranges.months)), ranges
                        )
                    )
                )

    run_foreach_batch(
        predictions_df.union(actuals_df), update_daily_errors, checkpoint, every
    )


def read_accuracy(spark: SparkSession, path: str) -> DataFrame:
    """Return the cumulative MAE and MAPE per series and model from the table written by :func:`stream_accuracy`."""
    return (
        VersionedTable(spark, path, DAILY_ERRORS)
        .read()
        .groupBy(*SERIES_MODEL_KEY)
        .agg(
            F.sum("pairs").alias("pairs"),
            F.max("last_ts").alias("last_ts"),
            expr("sum(error_sum) / sum(pairs)").alias("mae"),
            expr("100 * try_divide(sum(relative_error_sum), sum(nonzero_pairs))").alias(
                "mape"
            ),
        )
    )
