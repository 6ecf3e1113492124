"""Tests for forecasters, forecast jobs and end-to-end cycles."""

import pytest

from tests.building import (
    ts_at,
    make_seasonal_load,
    create_df,
    make_hourly_rows,
    make_poll_response,
    make_quarter_hour_readings,
    collect_sorted_rows,
    write_parquet_file,
)
from wattloom.jobs import cycles
from wattloom.operators.forecasting import (
    hour_of_day_profile,
    make_per_series_forecaster,
    rolling_origin_forecasts,
    seasonal_naive,
)
from wattloom.schemas import BACKFILL_REPLIES, HISTORY, POLL_REPLIES, PREDICTIONS
from wattloom.sources.tables import VersionedTable


@pytest.mark.parametrize(
    "forecaster",
    [seasonal_naive, make_per_series_forecaster(hour_of_day_profile)],
    ids=["default", "supplied"],
)
def test_backtest_does_not_leak_data_after_forecast_origin(spark, forecaster):
    def run_backtest(values):
        forecasts_df = rolling_origin_forecasts(
            create_df(spark, make_hourly_rows(values), HISTORY),
            [ts_at(170), ts_at(180)],
            forecaster,
        )
        return collect_sorted_rows(
            forecasts_df, "ts", "prediction_date", "predicted_value", "q10", "q90"
        )

    forecasts = run_backtest(make_seasonal_load(260))
    assert [row[1] for row in forecasts] == [ts_at(170)] * 10 + [ts_at(180)] * 48
    assert run_backtest(make_seasonal_load(180) + [0] * 80) == forecasts


def test_origins_must_be_whole_hours(spark):
    with pytest.raises(ValueError, match="whole hours"):
        rolling_origin_forecasts(create_df(spark, [], HISTORY), [ts_at(0, 30)])


def test_first_run_recovers_from_interruption_at_every_stage(
    spark, tmp_path, stop_at_publish
):
    body = make_poll_response(
        1,
        [
            reading
            for hour in range(170)
            for reading in make_quarter_hour_readings(hour, *[hour] * 4)
        ],
    )[-1]
    responses_path = write_parquet_file(
        tmp_path,
        [(1, "a", ts_at(0), ts_at(170), ts_at(170), 200, body)],
        BACKFILL_REPLIES,
    )

    def run_and_collect(work_dir):
        return [
            collect_sorted_rows(table.read())
            for table in cycles.first_run(
                spark, responses_path, f"{tmp_path}/{work_dir}", ts_at(171)
            )
        ]

    for stage in ("hourly_csv", "history", "predictions"):
        with stop_at_publish(stage):
            run_and_collect("stopped")
    expected = run_and_collect("straight")
    assert list(map(len, expected)) == [170, 48]
    assert run_and_collect("stopped") == expected


def test_refresh_cycle_recovers_from_interruption_at_every_stage(
    spark, tmp_path, stop_at_publish
):
    polls_path = write_parquet_file(
        tmp_path,
        [make_poll_response(1, make_quarter_hour_readings(167, 200, 200, 200, 200))],
        POLL_REPLIES,
    )
    source_path = write_parquet_file(tmp_path, make_hourly_rows(range(167)), HISTORY)
    history = VersionedTable(spark, f"{tmp_path}/history", HISTORY).start_from(
        source_path
    )
    predictions = VersionedTable(spark, f"{tmp_path}/predictions", PREDICTIONS)
    existing_predictions = [
        ("a", ts_at(hour), 210, 0, 0, "old", "H+1", ts_at(0)) for hour in (167, 168)
    ]
    predictions.append(create_df(spark, existing_predictions, PREDICTIONS))
    paths = (
        polls_path,
        history.path,
        predictions.path,
        f"{tmp_path}/headline",
        f"{tmp_path}/reports",
    )

    for stage in ("history", "predictions", "headline"):
        with stop_at_publish(stage):
            cycles.refresh_cycle(spark, *paths, ts_at(168))
    cycles.refresh_cycle(spark, *paths, ts_at(168))

    assert collect_sorted_rows(predictions.read().groupBy("model_name").count()) == [
        ("old", 2),
        ("seasonal-naive", 47),
    ]
    assert collect_sorted_rows(
        VersionedTable.open(spark, paths[3]).read(), "records_label", "mape_label"
    ) == [("168 hours", "5.0%")]
