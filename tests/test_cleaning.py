"""Tests for hourly aggregation and gap filling, using hand-computed cases and a pandas reference."""

import numpy as np
import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.building import (
    ts_at,
    make_fetch_rows,
    create_df,
    make_hourly_rows,
    collect_values_by_time,
    make_quarter_hour_readings,
    collect_sorted_rows,
)
from wattloom.operators.filling import (
    clean_fetches,
    clean_readings,
    fill_hours,
    interpolate_linear,
    repeat_seasonal_fill,
    seasonal_fill,
)
from wattloom.operators.hourly import (
    deduplicate_readings,
    hourly_means,
    resample_hourly,
    finalized_hourly_means,
)
from wattloom.schemas import HISTORY, READINGS

SIX_HOUR_READINGS = make_fetch_rows(
    1,
    make_quarter_hour_readings(0, 100, 110, 120, 130)
    + make_quarter_hour_readings(1, 200, 210, 220)
    + [
        (ts_at(2, minute), value)
        for minute, value in ((15, 300), (30, 310), (45, 320), (45, 320))
    ]
    + make_quarter_hour_readings(3, 400, 410, 420, 445)
    + make_quarter_hour_readings(3, 400)
    + make_quarter_hour_readings(4, 500, None, 520, 540)
    + make_quarter_hour_readings(5, 600),
)


def test_hourly_mean_requires_minute_zero_and_four_rows(spark):
    means_df = hourly_means(create_df(spark, SIX_HOUR_READINGS, READINGS))
    assert collect_sorted_rows(means_df, "ts", "reading_rows", "value") == [
        (ts_at(0), 4, 115),
        (ts_at(1), 3, None),
        (ts_at(3), 5, 415),
        (ts_at(4), 4, 520),
        (ts_at(5), 1, None),
    ]


def test_cleaning_interpolates_interior_gaps_and_forward_fills_trailing_gaps(spark):
    cleaned_rows = collect_sorted_rows(
        clean_readings(create_df(spark, SIX_HOUR_READINGS, READINGS)),
        "ts",
        "value",
        "fill_method",
    )
    assert [row[1:] for row in cleaned_rows] == [
        (115, "observed"),
        (215, "linear"),
        (315, "linear"),
        (415, "observed"),
        (520, "observed"),
        (520, "carried"),
    ]


def test_resampling_accepts_irregular_readings_and_emits_empty_hours(spark):
    readings_df = create_df(
        spark,
        make_fetch_rows(
            1, [(ts_at(0, 7), 10), (ts_at(0, 50), 20), (ts_at(2, 30), None), (None, 99)]
        ),
        READINGS,
    )
    assert collect_sorted_rows(
        resample_hourly(readings_df), "ts", "reading_rows", "value"
    ) == [
        (ts_at(0), 2, 15),
        (ts_at(1), 0, None),
        (ts_at(2), 1, None),
    ]


def test_deduplication_keeps_first_delivery_even_if_null(spark):
    readings_df = create_df(
        spark,
        make_fetch_rows(9, make_quarter_hour_readings(0, 5)) * 2
        + make_fetch_rows(3, make_quarter_hour_readings(0, None)),
        READINGS,
    )
    assert collect_sorted_rows(
        deduplicate_readings(readings_df), "value", "request_no", "deliveries"
    ) == [(None, 3, 3)]


def test_finalized_mean_uses_latest_non_null_value_per_quarter_hour(spark):
    readings = make_fetch_rows(
        1,
        make_quarter_hour_readings(0, 1, 2, 3, 4)
        + make_quarter_hour_readings(1, 1, 2, 3),
    ) + make_fetch_rows(2, make_quarter_hour_readings(0, 5, None))
    assert collect_sorted_rows(
        finalized_hourly_means(create_df(spark, readings, READINGS)), "ts", "value"
    ) == [(ts_at(0), 3.5)]


def test_interpolation_keeps_leading_nulls_and_is_idempotent(spark):
    filled_df = interpolate_linear(
        create_df(spark, make_hourly_rows([None, 10, None, None, 40, None]), HISTORY)
    )
    assert collect_values_by_time(filled_df, "value") == [None, 10, 20, 30, 40, 40]
    assert collect_values_by_time(interpolate_linear(filled_df), "value") == [
        None,
        10,
        20,
        30,
        40,
        40,
    ]


def test_seasonal_fill_propagates_imputed_values_only_when_repeated(spark):
    hourly_df = create_df(
        spark, make_hourly_rows([10, 20, 30, None, 50, 60, None, 80]), HISTORY
    )
    assert collect_values_by_time(seasonal_fill(hourly_df, period=3), "value") == [
        10,
        20,
        30,
        10,
        50,
        60,
        None,
        80,
    ]
    assert collect_values_by_time(fill_hours(hourly_df, period=3), "value") == [
        10,
        20,
        30,
        10,
        50,
        60,
        70,
        80,
    ]
    assert collect_values_by_time(
        repeat_seasonal_fill(hourly_df, period=3), "weeks_back"
    ) == [0, 0, 0, 1, 0, 0, 2, 0]


def test_interpolation_ignores_seasonal_values_past_series_end(spark, tiny_blocks):
    hourly_df = create_df(
        spark, make_hourly_rows([5, 9, None, None], first_hour=44), HISTORY
    )
    for period in (4, 60):
        assert collect_values_by_time(fill_hours(hourly_df, period), "value") == [
            5,
            9,
            9,
            9,
        ]


def test_hold_back_tail_drops_only_incomplete_trailing_hours(spark):
    readings_df = create_df(spark, SIX_HOUR_READINGS, READINGS)
    assert collect_values_by_time(clean_fetches(readings_df), "value") == [
        115,
        215,
        315,
        415,
        520,
        520,
    ]
    assert collect_values_by_time(
        clean_fetches(readings_df, hold_back_tail=True), "value"
    ) == [115, 215, 315, 415, 520]


ABSENT = "absent"
run_strategy = st.tuples(
    st.sampled_from([None, ABSENT]) | st.integers(-50, 50),
    st.sampled_from([1, 1, 2, 30, 110]),
)
series_with_gaps_strategy = st.lists(run_strategy, min_size=1, max_size=10).map(
    lambda runs: sum(([v] * n for v, n in runs), [])
)


@settings(
    max_examples=6,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    many=st.lists(series_with_gaps_strategy, min_size=10, max_size=20),
    period=st.sampled_from([5, 168]),
)
def test_gap_filling_matches_pandas_across_unix_epoch(spark, tiny_blocks, many, period):
    first_hour = -int(ts_at(0).timestamp()) // 3_600 - 100
    rows = [
        row
        for series_id, values in enumerate(many)
        for row in make_hourly_rows(values, str(series_id), first_hour)
    ]
    rows = [row for row in rows if row[2] != ABSENT]
    expected = []
    for _, series_pdf in pd.DataFrame(
        rows, columns=["series_id", "ts", "value"]
    ).groupby("series_id"):
        grid = series_pdf.set_index("ts")["value"].astype(float).asfreq("h")
        expected += grid.combine_first(grid.shift(period)).interpolate().tolist()
    filled_rows = collect_sorted_rows(
        fill_hours(create_df(spark, rows, HISTORY), period), "series_id", "ts", "value"
    )
    np.testing.assert_allclose(
        np.array([row[2] for row in filled_rows], dtype=float), expected, atol=1e-9
    )
