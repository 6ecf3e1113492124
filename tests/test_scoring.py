"""Tests for error metrics, labels, periods and the error bounds of the approximate reports."""

import bisect

import pytest

from tests.building import ts_at, create_df, make_hourly_rows, collect_sorted_rows
from tests.comparing import assert_same_rows, run_sql
from wattloom.operators import quality, views
from wattloom.operators.accuracy import compare_models
from wattloom.operators.periods import Periods
from wattloom.plans.accuracy import approx_error_quantiles
from wattloom.plans.accuracy_sql import RUN_PAIRS
from wattloom.plans.cleaning_sql import ALL_READINGS, DATED_READINGS
from wattloom.plans.folder import DataFolder
from wattloom.plans.quality import approx_load_quantiles, approx_reading_coverage
from wattloom.schemas import FORECAST_RUNS, HISTORY, PERIODS, PREDICTIONS


def test_mape_skips_zero_and_missing_actuals(spark):
    history_df = create_df(
        spark,
        make_hourly_rows([100, 200, 400, 0]) + make_hourly_rows([5], "unscored"),
        HISTORY,
    )
    metrics_df = views.headline_metrics(
        history_df,
        create_df(spark, make_hourly_rows([110, 180, 400, 7, 999]), PREDICTIONS),
    )
    assert collect_sorted_rows(
        metrics_df,
        "series_id",
        "scored_hours",
        "zero_actuals",
        "mape_label",
        "last_update_label",
    ) == [
        ("a", 3, 1, "6.67%", "2024-01-01 03:00 UTC"),
        ("unscored", 0, 0, "N/A", "2024-01-01 00:00 UTC"),
    ]


def test_period_end_is_inclusive(spark):
    periods = Periods(create_df(spark, [("day", ts_at(24), ts_at(48))], PERIODS))
    assert collect_sorted_rows(
        periods.tag(create_df(spark, make_hourly_rows(range(72)), HISTORY)), "value"
    ) == [(v,) for v in range(24, 49)]


@pytest.mark.parametrize("view", [views.period_mape, views.period_traces])
def test_joined_periods_match_inlined_periods(spark, awkward_dir, view):
    data = DataFolder(spark, awkward_dir)
    tables = (data.read(HISTORY), data.read(PREDICTIONS))
    assert_same_rows(
        view(*tables, Periods(data.read(PERIODS), max_inlined=2)),
        view(*tables, data.periods()),
    )


def test_gain_is_measured_against_baseline(spark):
    scored_df = create_df(
        spark,
        [("base", 0, 1_000), ("tuned", 0, -800)],
        "model_name STRING, value INT, predicted_value INT",
    )
    assert collect_sorted_rows(
        compare_models(scored_df, "base"), "mae", "gain_label"
    ) == [(800, "+200 MW (+20.0%)"), (1_000, "—")]


def assert_near_rank(sorted_values: list[float], estimate: float, level: float) -> None:
    min_rank = bisect.bisect_left(sorted_values, estimate) + 1
    max_rank = bisect.bisect_right(sorted_values, estimate)
    tolerance = 0.001 * len(sorted_values) + 1
    assert min_rank <= max_rank
    assert min_rank - tolerance <= level * len(sorted_values) <= max_rank + tolerance


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_load_quantiles_are_within_rank_error(spark, data_dir):
    sql = f"SELECT series_id, list(value ORDER BY value) FROM ({ALL_READINGS}) WHERE value IS NOT NULL GROUP BY 1"
    values_by_series = dict(row.values() for row in run_sql(sql, data_dir).to_pylist())
    estimates = collect_sorted_rows(approx_load_quantiles(spark, data_dir))
    assert len(estimates) == 5 * len(values_by_series)
    for series_id, level_pct, count, estimate in estimates:
        assert count == len(values_by_series[series_id])
        assert_near_rank(values_by_series[series_id], estimate, level_pct / 100)


def test_error_quantiles_are_within_rank_error(spark, data_dir):
    sql = f"""
        SELECT model_name, lead_hour, list_sort(list((predicted_value - value) / abs(value))) AS errors
        FROM ({RUN_PAIRS}) WHERE value != 0 GROUP BY ALL ORDER BY ALL
    """
    groups = run_sql(sql, data_dir).to_pylist()
    for group, row in zip(
        groups,
        collect_sorted_rows(approx_error_quantiles(spark, data_dir)),
        strict=True,
    ):
        assert row[:3] == (
            group["model_name"],
            group["lead_hour"],
            len(group["errors"]),
        )
        for estimate, level in zip(row[3:], (0.1, 0.5, 0.9)):
            assert_near_rank(group["errors"], estimate, level)


def test_coverage_estimate_is_within_five_percent(spark, data_dir):
    sql = f"""
        SELECT CAST(date_trunc('month', ts) AS DATE), count(*), count(DISTINCT series_id),
               count(DISTINCT (series_id, ts))
        FROM ({DATED_READINGS}) GROUP BY 1 ORDER BY 1
    """
    monthly_counts = [tuple(row.values()) for row in run_sql(sql, data_dir).to_pylist()]
    for exact, estimated in zip(
        monthly_counts,
        collect_sorted_rows(approx_reading_coverage(spark, data_dir)),
        strict=True,
    ):
        assert estimated[:2] == exact[:2]
        assert estimated[2:4] == pytest.approx(exact[2:], rel=0.05)


def test_coverage_estimate_ignores_duplicates_and_row_order(spark):
    readings_df = spark.range(200_000).selectExpr(
        "string(id % 100) AS series_id", "timestamp_seconds(id) AS ts"
    )
    original_estimates, duplicated_estimates = (
        collect_sorted_rows(
            quality.reading_coverage(df), "series_estimate", "readings_estimate"
        )
        for df in (readings_df, readings_df.union(readings_df).repartition(3))
    )
    assert (
        original_estimates
        == duplicated_estimates
        == [(100, pytest.approx(200_000, rel=0.05))]
    )
