"""Queries for model training, tuning, evaluation and inference.

These queries use the full dataset but default to a few trees and trials so that they finish in seconds. The
underlying jobs default to full-size runs: 1,000 trees, and 50 trials on five folds.
"""

from collections.abc import Mapping
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wattloom.jobs import learned_forecasts, training
from wattloom.models.trees import TreeSettings
from wattloom.models.tuning import DEPTHWISE, LEAFWISE, Search
from wattloom.plans.folder import AS_OF, DataFolder
from wattloom.schemas import HISTORY, HOUR_KEY, PERIODS, PREDICTIONS

QUICK_TREES = TreeSettings(trees=5)
QUICK_SERIES_TREES = TreeSettings(trees=20)
QUICK_PATIENCE = 2
QUICK_DEPTHWISE = replace(DEPTHWISE, trees=(3, 5), trials=2, folds=2)
QUICK_LEAFWISE = replace(
    LEAFWISE, trees=(3, 5), trials=2, folds=2, patience=QUICK_PATIENCE
)
QUICK_SEARCHES = dict(zip(training.TUNED_MODELS, (QUICK_DEPTHWISE, QUICK_LEAFWISE)))

NETWORK_PATH_SETTING = "spark.wattloom.network.path"


def train_baseline_trees(
    spark: SparkSession, data_dir: str, settings: TreeSettings = QUICK_TREES
) -> DataFrame:
    """Train, save and reload the baseline model, then return its test set predictions."""
    data = DataFolder(spark, data_dir)
    paths = (data.path(HISTORY), data.output("model"), data.output("scored"))
    predictions = training.train_model(spark, *paths, settings=settings)
    return predictions.withColumn("trees", lit(settings.trees))


def tune_depthwise_trees(
    spark: SparkSession, data_dir: str, search: Search = QUICK_DEPTHWISE
) -> DataFrame:
    """Tune depth-limited trees, refit and save the best model, and return the trial results."""
    data = DataFolder(spark, data_dir)
    return training.tune_model(
        spark, data.path(HISTORY), data.output("model"), search=search
    )


def tune_leafwise_trees(
    spark: SparkSession, data_dir: str, search: Search = QUICK_LEAFWISE
) -> DataFrame:
    """Tune leaf-limited trees with early stopping, refit and save the best model, and return the trial results."""
    data = DataFolder(spark, data_dir)
    return training.tune_model(
        spark, data.path(HISTORY), data.output("model"), search=search
    )


def model_comparison_report(
    spark: SparkSession,
    data_dir: str,
    models_path: str | None = None,
    settings: TreeSettings = QUICK_TREES,
    searches: Mapping[str, Search] = QUICK_SEARCHES,
) -> DataFrame:
    """Report test error and improvement for the baseline, both tuned models and the weekly seasonal naive forecast."""
    data = DataFolder(spark, data_dir)
    paths = (
        data.path(HISTORY),
        models_path or data.output("models"),
        data.output("study"),
    )
    return training.compare_tree_models(
        spark, *paths, settings=settings, searches=searches
    )


def score_saved_models_recent(
    spark: SparkSession,
    data_dir: str,
    models_path: str | None = None,
    settings: TreeSettings = QUICK_TREES,
    searches: Mapping[str, Search] = QUICK_SEARCHES,
) -> DataFrame:
    """Return the three saved models' predictions and the actual load for the last 30 test days of each series."""
    data = DataFolder(spark, data_dir)
    paths = (
        data.path(HISTORY),
        models_path or data.output("models"),
        data.output("scored"),
    )
    return training.score_recent(spark, *paths, settings=settings, searches=searches)


def cross_validate_trees(
    spark: SparkSession, data_dir: str, settings: TreeSettings = QUICK_TREES
) -> DataFrame:
    """Return the baseline model's error on five time series cross-validation folds."""
    return training.cross_validate(
        spark, DataFolder(spark, data_dir).path(HISTORY), settings=settings
    )


def boosting_early_stop_curve(
    spark: SparkSession,
    data_dir: str,
    settings: TreeSettings = QUICK_TREES,
    patience: int = QUICK_PATIENCE,
) -> DataFrame:
    """Return the training and validation error after each boosting round."""
    history_path = DataFolder(spark, data_dir).path(HISTORY)
    return training.early_stop_curve(
        spark, history_path, settings=settings, patience=patience
    )


def walk_forward_retraining(
    spark: SparkSession, data_dir: str, settings: TreeSettings = QUICK_TREES
) -> DataFrame:
    """Retrain the model at the start of each backtest period and return its error for that period."""
    data = DataFolder(spark, data_dir)
    return training.walk_forward(
        spark, data.path(HISTORY), data.path(PERIODS), settings
    )


def feature_importance(
    spark: SparkSession, data_dir: str, settings: TreeSettings = QUICK_TREES
) -> DataFrame:
    """Rank the 19 features by the increase in test error without each one."""
    return training.feature_importance(
        spark, DataFolder(spark, data_dir).path(HISTORY), settings=settings
    )


def train_per_series_models(
    spark: SparkSession, data_dir: str, settings: TreeSettings = QUICK_SERIES_TREES
) -> DataFrame:
    """Train one model per series and return each model's test error."""
    data = DataFolder(spark, data_dir)
    paths = (data.path(HISTORY), data.output("models"), data.reports)
    return training.train_series_models(spark, *paths, settings=settings)


def recursive_tree_forecast(
    spark: SparkSession, data_dir: str, settings: TreeSettings = QUICK_TREES
) -> DataFrame:
    """Forecast 48 hours recursively with the tree model, using each prediction as input to the next step."""
    data = DataFolder(spark, data_dir)
    paths = (data.path(HISTORY), data.output("forecasts"), data.reports)
    forecasts = learned_forecasts.forecast_recursively(spark, *paths, settings)
    return forecasts.withColumn("trees", lit(settings.trees))


def learned_quantile_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict quantiles for the held-out last 48 hours of each series with one network trained on all other hours."""
    data = DataFolder(spark, data_dir)
    holdout_predictions = learned_forecasts.evaluate_network(
        spark,
        data.path(HISTORY),
        data.output("network"),
        data.output("held_out"),
        data.reports,
    )
    return holdout_predictions.select(
        *HOUR_KEY, "step_no", "actual", "q10", "q50", "q90"
    )


def compare_forecasters(
    spark: SparkSession, data_dir: str, settings: TreeSettings = QUICK_TREES
) -> DataFrame:
    """Compare the built-in forecasters' errors on the same 48-hour holdout of each series, for model selection."""
    data = DataFolder(spark, data_dir)
    paths = (data.path(HISTORY), data.output("study"), data.reports)
    return learned_forecasts.compare_forecasters(spark, *paths, settings)


def forecast_with_pretrained_model(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    now: datetime = AS_OF,
) -> DataFrame:
    """Forecast each ready series with a pretrained network and return the updated predictions table.

    The network is loaded from ``model_path``, falling back to the ``spark.wattloom.network.path`` setting.
    The library ships no weights, so if neither is set, a network is first trained on the history and saved.
    Predictions from an ONNX network use its file name as the model name.
    """
    data = DataFolder(spark, data_dir)
    model_path = model_path or spark.conf.get(NETWORK_PATH_SETTING, None)
    if not model_path:
        model_path = data.output("network")
        learned_forecasts.train_network(spark, data.path(HISTORY), model_path)
    predictions = data.copy(PREDICTIONS)
    learned_forecasts.forecast_with_network(
        spark, data.path(HISTORY), model_path, predictions.path, data.reports, now
    )
    return predictions.read()
