"""Tests that every query with an exact result matches reference SQL run over entire series."""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from tests.comparing import assert_same_rows, run_sql
from wattloom.operators import blocks
from wattloom.plans import (
    accuracy,
    accuracy_sql,
    cleaning,
    cleaning_sql,
    dashboard,
    dashboard_sql,
    features,
    features_sql,
    fetching,
    fetching_sql,
    forecasts,
    forecasts_sql,
    history_sql,
    quality,
    quality_sql,
    streams,
    streams_sql,
)

REFERENCE_SQL = {
    fetching.plan_backfill_requests: fetching_sql.BACKFILL_RANGES,
    fetching.plan_poll_requests: fetching_sql.POLL_RANGES,
    fetching.failed_range_retry_plan: fetching_sql.RETRY_RANGES,
    fetching.fetch_and_land_ranges: fetching_sql.LANDED_RANGES,
    fetching.flatten_payloads: fetching_sql.FLATTENED_READINGS,
    fetching.reply_problems: fetching_sql.REPLY_PROBLEMS,
    fetching.backfill_to_csv: fetching_sql.BACKFILL_EXPORT,
    cleaning.dedup_readings: cleaning_sql.DEDUPLICATED_READINGS,
    cleaning.hourly_means: cleaning_sql.HOURLY_MEANS,
    cleaning.readings_with_hourly_mean: cleaning_sql.READINGS_WITH_HOURLY_MEAN,
    cleaning.resample_hourly: cleaning_sql.RESAMPLED_HOURS,
    cleaning.clean_readings: cleaning_sql.CLEANED_HOURS,
    cleaning.interpolate_history: cleaning_sql.INTERPOLATED_HISTORY,
    cleaning.repeated_week_ago_fill: cleaning_sql.REPEATED_SEASONAL_FILL,
    quality.reading_quality_report: quality_sql.READING_QUALITY,
    quality.fill_share_by_month: quality_sql.FILL_SHARE_BY_MONTH,
    quality.history_gap_report: quality_sql.HISTORY_GAPS,
    quality.gap_fill_accuracy: quality_sql.GAP_FILL_ACCURACY,
    quality.quarantine_reading_spikes: quality_sql.SPIKE_FILTERED_READINGS,
    features.holiday_calendar: features_sql.HOLIDAY_CALENDAR,
    features.calendar_features: features_sql.CALENDAR_FIELDS,
    features.build_feature_table: features_sql.HISTORY_FEATURES,
    features.readings_to_features: features_sql.READING_FEATURES,
    features.refresh_feature_table: features_sql.REFRESHED_FEATURES,
    features.split_feature_vectors: features_sql.FEATURE_VECTORS,
    features.expanding_folds: features_sql.FOLD_ROLES,
    forecasts.forecast_readiness: forecasts_sql.READINESS,
    forecasts.forecast_and_upsert: forecasts_sql.PREDICTIONS_AFTER_FORECAST,
    forecasts.forecast_despite_gaps: forecasts_sql.FORECASTS_FROM_FILLED_WEEKS,
    forecasts.forecast_with_supplied_model: forecasts_sql.HOUR_OF_DAY_FORECASTS,
    forecasts.upsert_forecast_runs: forecasts_sql.PREDICTIONS_AFTER_RUNS,
    forecasts.repair_forecast_bands: forecasts_sql.REPAIRED_BANDS,
    forecasts.rolling_origin_backtest: forecasts_sql.ROLLING_ORIGIN_BACKTEST,
    forecasts.first_run_to_forecast: forecasts_sql.FIRST_FORECASTS,
    forecasts.scheduled_refresh_cycle: forecasts_sql.CYCLE_SUMMARY,
    dashboard.dashboard_headline: dashboard_sql.HEADLINE_METRICS,
    dashboard.dashboard_recent_history: dashboard_sql.RECENT_HISTORY,
    dashboard.daily_load_summary: dashboard_sql.DAILY_SUMMARY,
    dashboard.backtest_period_mape: dashboard_sql.PERIOD_MAPE,
    dashboard.backtest_period_traces: dashboard_sql.PERIOD_TRACES,
    dashboard.backtest_interval_band: dashboard_sql.INTERVAL_BAND,
    accuracy.align_forecasts: accuracy_sql.ALIGNED_FORECASTS,
    accuracy.worst_forecast_hours: accuracy_sql.WORST_HOURS,
    accuracy.error_by_day_type_and_hour: accuracy_sql.ERROR_BY_DAY_TYPE_AND_HOUR,
    accuracy.band_calibration: accuracy_sql.BAND_CALIBRATION,
    accuracy.daily_mape_monitor: accuracy_sql.DAILY_MAPE,
    accuracy.forecast_skill_over_week_ago: accuracy_sql.SKILL_VS_SEASONAL_NAIVE,
    accuracy.week_ago_baseline_mae: accuracy_sql.SEASONAL_NAIVE_TEST_ERROR,
    accuracy.week_ago_final_hours_score: accuracy_sql.FINAL_HOURS_SCORE,
    accuracy.compare_run_models: accuracy_sql.GAIN_OVER_BASELINE,
    accuracy.best_model_per_series: accuracy_sql.BEST_MODELS,
    accuracy.error_by_lead_hour: accuracy_sql.ERROR_BY_LEAD_HOUR,
    streams.stream_ingest_polls: history_sql.HISTORY_AFTER_POLLS,
    streams.stream_polls_to_forecasts: streams_sql.FORECASTS_AFTER_POLLS,
    streams.stream_poll_health: streams_sql.POLL_HEALTH,
    streams.stream_hourly_means: streams_sql.CLOSED_HOURS,
    streams.stream_reading_outages: streams_sql.OUTAGES,
    streams.stream_lag_features: streams_sql.LIVE_FEATURES,
    streams.stream_forecast_refresh: streams_sql.CURRENT_FORECASTS,
    streams.stream_latest_forecast_per_model: streams_sql.LATEST_MODEL_FORECASTS,
    streams.stream_forecast_accuracy: streams_sql.RUNNING_ACCURACY,
}


def run_selected_queries(
    request: pytest.FixtureRequest, spark: SparkSession, data_dir: str
) -> dict[Callable, Future]:
    """Run the queries for the selected tests of the requesting class.

    The queries run concurrently because each spends most of its time waiting on small data.
    """
    selected_queries = [
        item.callspec.params["query"]
        for item in request.session.items
        if item.cls is request.cls
    ]
    with ThreadPoolExecutor(6) as pool:
        return {
            query: pool.submit(
                lambda query_fn=query: query_fn(spark, data_dir).toArrow()
            )
            for query in reversed(selected_queries)
        }


@pytest.fixture(scope="class")
def sample_results(request, spark, small_dir):
    return run_selected_queries(request, spark, small_dir)


@pytest.fixture(scope="class")
def awkward_results(request, spark, awkward_dir):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(blocks, "BLOCK_HOURS", 48)
        return run_selected_queries(request, spark, awkward_dir)


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
class TestOnSampleData:
    def test_matches_reference_sql(self, sample_results, small_dir, query):
        assert_same_rows(
            sample_results[query].result(), run_sql(REFERENCE_SQL[query], small_dir)
        )


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
class TestOnAwkwardDataInTinyBlocks:
    def test_matches_reference_sql(self, awkward_results, awkward_dir, query):
        expected = run_sql(REFERENCE_SQL[query], awkward_dir)
        assert expected.num_rows > 0
        assert_same_rows(awkward_results[query].result(), expected)
