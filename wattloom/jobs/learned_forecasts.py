"""Jobs that train, evaluate and run machine learning models for 48-hour forecasts."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wattloom.defaults import HORIZON_HOURS
from wattloom.jobs.forecasting import forecast, usable_contexts
from wattloom.models.forest import Forest
from wattloom.models.network import ERROR_LIMIT, NETWORK_NAME, WINDOW_HOURS, fit_network
from wattloom.models.pretrained import load_network
from wattloom.models.recursive import recursive_forecast
from wattloom.models.trees import TreeSettings, fit_trees, to_forest
from wattloom.operators.accuracy import compare_models
from wattloom.operators.contexts import (
    held_out_contexts,
    held_out_hours,
    without_latest,
)
from wattloom.operators.features import WARM_UP_ROWS, build_features
from wattloom.operators.forecasting import (
    SEASONAL_NAIVE,
    hour_of_day_profile,
    make_per_series_forecaster,
    seasonal_naive,
)
from wattloom.operators.merging import union_all
from wattloom.operators.spreading import choose_num_partitions
from wattloom.schemas import HISTORY, HOUR_KEY
from wattloom.session import run_concurrently
from wattloom.sources.parquet import WriteResult, staged
from wattloom.sources.tables import read_dataset, write_dataset

log = logging.getLogger(__name__)


def _join_holdout_actuals(forecasts: DataFrame, windows: DataFrame) -> DataFrame:
    return forecasts.join(held_out_hours(windows).hint("merge"), list(HOUR_KEY))


def train_network(
    spark: SparkSession,
    history_path: str,
    model_path: str,
    error_limit: float = ERROR_LIMIT,
) -> None:
    """Train a quantile network on the full history and save it for later inference on any series."""
    fit_network(read_dataset(spark, history_path, HISTORY), error_limit).save(
        spark, model_path
    )


def evaluate_network(
    spark: SparkSession,
    history_path: str,
    model_path: str,
    output_path: str,
    report_path: str,
    error_limit: float = ERROR_LIMIT,
) -> DataFrame:
    """Train and save a quantile network with each series' latest 48 rows held out, then forecast those rows."""
    history = read_dataset(spark, history_path, HISTORY)
    fit_network(without_latest(history, HORIZON_HOURS), error_limit).save(
        spark, model_path
    )
    with usable_contexts(history, report_path, WINDOW_HOURS) as windows:
        forecasts = load_network(spark, model_path)(held_out_contexts(windows))
        with_actuals = _join_holdout_actuals(forecasts, windows)
        return write_dataset(
            with_actuals.withColumnRenamed("value", "actual"), output_path, HOUR_KEY
        ).rows


def forecast_with_network(
    spark: SparkSession,
    history_path: str,
    model_path: str,
    predictions_path: str,
    report_path: str,
    now: datetime,
    model_name: str | None = None,
) -> WriteResult:
    """Forecast every series with a pretrained network (an ONNX file or a saved model) and upsert the predictions."""
    network = load_network(spark, model_path)
    return forecast(
        spark, history_path, predictions_path, report_path, now, network, model_name
    )


def _fit_and_forecast_trees(
    history: DataFrame, max_rows: int, contexts: DataFrame, settings: TreeSettings
) -> DataFrame:
    """Fit the tree model and forecast from ``contexts``. ``max_rows`` is an upper bound on the size of ``history``."""
    with staged(
        build_features(
            history, tasks=choose_num_partitions(history.sparkSession, max_rows)
        )
    ) as features:
        if features.count:
            return recursive_forecast(
                contexts,
                to_forest(history.sparkSession, fit_trees(features.rows, settings)),
            )
    log.warning(
        "no hour has all its features, so there is no tree model to forecast with"
    )
    return recursive_forecast(contexts.limit(0), Forest.blank(trees=0, depth=0))


def forecast_recursively(
    spark: SparkSession,
    history_path: str,
    output_path: str,
    report_path: str,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Fit the tree model on the full history and forecast 48 hours for each series whose last 14 days are complete."""
    history = read_dataset(spark, history_path, HISTORY)
    with usable_contexts(history, report_path, WARM_UP_ROWS) as contexts:
        forecasts = _fit_and_forecast_trees(
            history, history.count(), contexts, settings
        )
        return write_dataset(forecasts, output_path, HOUR_KEY).rows


def compare_forecasters(
    spark: SparkSession,
    history_path: str,
    output_path: str,
    report_path: str,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Evaluate all built-in forecasters on the same 48-hour holdout, against a weekly seasonal naive baseline.

    Each series' latest 48 rows are excluded from training. Unlike its one-step-ahead test error, the tree model's error
    here is comparable with the other models'. Writes ``predictions`` and ``comparison``, and returns the latter.
    """
    history = read_dataset(spark, history_path, HISTORY)
    train_df = without_latest(history, HORIZON_HOURS)
    with usable_contexts(history, report_path, WARM_UP_ROWS + HORIZON_HOURS) as windows:
        one_week_contexts = held_out_contexts(windows)
        two_week_contexts = held_out_contexts(windows, WARM_UP_ROWS)
        network, tree_forecasts = run_concurrently(
            spark,
            [
                lambda: fit_network(train_df),
                lambda: _fit_and_forecast_trees(
                    train_df, history.count(), two_week_contexts, settings
                ),
            ],
        )
        forecasts_by_model = {
            SEASONAL_NAIVE: seasonal_naive(one_week_contexts),
            "hour-of-day": make_per_series_forecaster(hour_of_day_profile)(
                one_week_contexts
            ),
            NETWORK_NAME: network.forecaster()(one_week_contexts),
            "recursive-trees": tree_forecasts,
        }
        all_forecasts = union_all(
            df.select(lit(name).alias("model_name"), *HOUR_KEY, "predicted_value")
            for name, df in forecasts_by_model.items()
        )
        predictions = write_dataset(
            _join_holdout_actuals(all_forecasts, windows), f"{output_path}/predictions"
        )
    return write_dataset(
        compare_models(predictions.rows, SEASONAL_NAIVE), f"{output_path}/comparison"
    ).rows
