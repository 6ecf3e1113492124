"""Command-line interface. Each job is exposed as a subcommand, and its parameters as options."""

import argparse
import inspect
import logging
import os
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, date, datetime
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from wattloom.defaults import TEST_START
from wattloom.jobs import (
    cycles,
    databases,
    features,
    fetching,
    forecasting,
    history,
    learned_forecasts,
    maintenance,
    training,
)
from wattloom.models.trees import TreeSettings
from wattloom.models.tuning import DEPTHWISE, LEAFWISE, Search
from wattloom.operators.forecasting import (
    Forecaster,
    make_per_series_forecaster,
    seasonal_naive,
)
from wattloom.schemas import BACKFILL_REPLIES
from wattloom.session import build_session
from wattloom.sources.database import Database
from wattloom.sources.tables import read_dataset, write_dataset
from wattloom.sources.transport import (
    MeteringService,
    Transport,
    per_request_transport,
    replay_transport,
)
from wattloom.streaming import forecasts, hours, polls, readings

MAX_DISPLAY_ROWS = 50
MAX_DISPLAY_CHARS = 200


def run_query(
    spark: SparkSession, name: str, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Run a predefined query, such as dashboard.dashboard_headline, against a directory of datasets."""
    result_df = pkgutil.resolve_name(f"wattloom.plans.{name}")(spark, data_dir)
    return write_dataset(result_df, output_path).rows if output_path else result_df


COMMANDS: dict[str, Callable] = {
    "first-run": cycles.first_run,
    "refresh-cycle": cycles.refresh_cycle,
    "publish-dashboard": cycles.publish_dashboard,
    "fetch-backfill": fetching.fetch_backfill,
    "fetch-polls": fetching.fetch_polls,
    "update-history": fetching.update_history,
    "flatten-payloads": fetching.flatten_payloads,
    "backfill-to-csv": fetching.backfill_to_csv,
    "seed-from-export": history.seed_from_export,
    "seed-from-files": history.seed_from_files,
    "seed-from-lines": history.seed_from_lines,
    "ingest-polls": history.ingest_polls,
    "ingest-readings": history.ingest_readings,
    "repair-history": history.repair_history,
    "append-to-database": history.append_to_database,
    "refresh-database": databases.refresh_database,
    "export-history": history.export_history,
    "export-readings": history.export_readings,
    "screen-readings": history.screen_readings,
    "forecast": forecasting.forecast,
    "forecast-despite-gaps": forecasting.forecast_despite_gaps,
    "repair-bands": forecasting.repair_bands,
    "write-forecasts": forecasting.write_forecasts,
    "upsert-runs": forecasting.upsert_runs,
    "backtest": forecasting.backtest,
    "features-from-history": features.features_from_history,
    "features-from-export": features.features_from_export,
    "features-from-files": features.features_from_files,
    "features-from-readings": features.features_from_readings,
    "refresh-features": features.refresh_features,
    "split-features": features.split_features,
    "train-model": training.train_model,
    "train-from-csv": training.train_from_csv,
    "tune-model": training.tune_model,
    "compare-models": training.compare_tree_models,
    "score-recent": training.score_recent,
    "train-series-models": training.train_series_models,
    "cross-validate": training.cross_validate,
    "early-stop-curve": training.early_stop_curve,
    "walk-forward": training.walk_forward,
    "feature-importance": training.feature_importance,
    "forecast-recursively": learned_forecasts.forecast_recursively,
    "train-network": learned_forecasts.train_network,
    "evaluate-network": learned_forecasts.evaluate_network,
    "forecast-with-network": learned_forecasts.forecast_with_network,
    "compare-forecasters": learned_forecasts.compare_forecasters,
    "stream-polls": polls.stream_polls,
    "stream-polls-to-forecasts": polls.stream_polls_to_forecasts,
    "stream-poll-health": polls.stream_poll_health,
    "stream-hourly-means": readings.stream_hourly_means,
    "stream-outages": readings.stream_outages,
    "stream-features": hours.stream_features,
    "stream-forecasts": hours.stream_forecasts,
    "stream-model-forecasts": forecasts.stream_model_forecasts,
    "stream-accuracy": forecasts.stream_accuracy,
    "start-table": maintenance.start_table,
    "import-table": maintenance.import_table,
    "show-table": maintenance.read_table,
    "compact-table": maintenance.compact_table,
    "superseded-folders": maintenance.superseded_folders,
    "query": run_query,
}


def _resolve_now(now: datetime | None = None) -> datetime:
    return now or datetime.now(UTC)


def _build_origins(
    first_origin: date = TEST_START, last_origin: date | None = None
) -> list[datetime]:
    return forecasting.daily_origins(first_origin, last_origin or _resolve_now().date())


def _build_forecaster(series_model: str | None = None) -> Forecaster:
    return (
        make_per_series_forecaster(pkgutil.resolve_name(series_model))
        if series_model
        else seasonal_naive
    )


def _build_tree_settings(
    trees: int = TreeSettings.trees,
    learning_rate: float = TreeSettings.learning_rate,
    max_depth: int = TreeSettings.max_depth,
) -> TreeSettings:
    return TreeSettings(trees, learning_rate, max_depth)


def _build_search(
    leafwise: bool = False,
    trials: int = Search.trials,
    folds: int = Search.folds,
    max_trees: int = Search.trees[1],
) -> Search:
    tree_count_range = (min(Search.trees[0], max_trees), max_trees)
    return replace(
        LEAFWISE if leafwise else DEPTHWISE,
        trials=trials,
        folds=folds,
        trees=tree_count_range,
    )


def _build_searches(
    trials: int = Search.trials,
    folds: int = Search.folds,
    max_trees: int = Search.trees[1],
) -> dict[str, Search]:
    tuned_models = training.TUNED_MODELS.items()
    return {
        name: _build_search(search is LEAFWISE, trials, folds, max_trees)
        for name, search in tuned_models
    }


def _build_transport(
    spark: SparkSession,
    replay_path: str | None = None,
    data_url: str | None = None,
    token_url: str | None = None,
    connections: int = 8,
) -> Transport:
    if replay_path:
        return replay_transport(read_dataset(spark, replay_path, BACKFILL_REPLIES))
    service_args = [
        data_url,
        token_url,
        os.getenv("WATTLOOM_CLIENT_ID"),
        os.getenv("WATTLOOM_CLIENT_SECRET"),
    ]
    if not all(service_args):
        raise SystemExit(
            "give --replay-path, or --data-url and --token-url with WATTLOOM_CLIENT_ID and WATTLOOM_CLIENT_SECRET set"
        )
    return per_request_transport(MeteringService(*service_args).connect, connections)


def _build_database(
    spark: SparkSession, jdbc_url: str, connections: int = Database.connections
) -> Database:
    credentials = {
        "user": os.getenv("WATTLOOM_DB_USER"),
        "password": os.getenv("WATTLOOM_DB_PASSWORD"),
    }
    return Database(
        spark,
        jdbc_url,
        {name: value for name, value in credentials.items() if value},
        connections,
    )


def _parse_column_mapping(column_names: str = "ts=timestamp") -> dict[str, str]:
    return dict(pair.split("=") for pair in column_names.split(",") if pair)


# Builders for job parameters that are not parsed directly. Each builder's own parameters become CLI options.
_BUILDERS: dict[str, Callable] = {
    "now": _resolve_now,
    "origins": _build_origins,
    "forecaster": _build_forecaster,
    "settings": _build_tree_settings,
    "search": _build_search,
    "searches": _build_searches,
    "transport": _build_transport,
    "database": _build_database,
    "column_names": _parse_column_mapping,
}


def _parse_timestamp(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


_PARSERS = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: _parse_timestamp,
}


def _get_argparse_kwargs(option: inspect.Parameter) -> dict:
    """Return the ``add_argument`` kwargs for an option's type annotation. ``T | None`` is treated as ``T``."""
    option_type = (get_args(option.annotation) or [option.annotation])[0]
    return (
        {"action": argparse.BooleanOptionalAction}
        if option_type is bool
        else {"type": _PARSERS[option_type]}
    )


def _get_job_options(job: Callable) -> list[inspect.Parameter]:
    """Return the job's CLI options, expanding each parameter that has a builder into the builder's parameters."""
    options = []
    for name, parameter in inspect.signature(job).parameters.items():
        options += (
            inspect.signature(_BUILDERS[name]).parameters.values()
            if name in _BUILDERS
            else [parameter]
        )
    return [option for option in options if option.name != "spark"]


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wattloom", description="Clean, store, forecast and score metered load."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for option in _get_job_options(job):
            required = option.default is option.empty
            subparser.add_argument(
                "--" + option.name.replace("_", "-"),
                required=required,
                default=option.default,
                help=(
                    None
                    if required or option.default is None
                    else f"default: {option.default}"
                ),
                **_get_argparse_kwargs(option),
            )
    return parser


def _call_with_matching_args(func: Callable, args: dict):
    return func(**{name: args[name] for name in inspect.signature(func).parameters})


def main(argv: Sequence[str] | None = None) -> None:
    args = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wattloom").setLevel(logging.INFO)
    args["spark"] = build_session()
    job = COMMANDS[args["command"]]
    built_args = {
        name: _call_with_matching_args(_BUILDERS[name], args)
        for name in inspect.signature(job).parameters
        if name in _BUILDERS
    }
    result = _call_with_matching_args(job, args | built_args)
    if isinstance(result, DataFrame):
        result.show(MAX_DISPLAY_ROWS, truncate=MAX_DISPLAY_CHARS)
