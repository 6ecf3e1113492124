"""Tests for calendar, lag and rolling features, train/test splits, and incremental feature table refresh."""

import re
from datetime import date, timedelta

import pytest
from dateutil.easter import easter
from pyspark.sql.functions import explode

from tests.building import (
    ts_at,
    make_seasonal_load,
    create_df,
    make_hourly_rows,
    collect_values_by_time,
    make_poll_response,
    make_quarter_hour_readings,
    collect_sorted_rows,
    utc,
    write_parquet_file,
)
from tests.comparing import assert_same_rows
from wattloom.functions.holidays import FIXED_HOLIDAYS, holidays_of_year, is_holiday
from wattloom.jobs import features as jobs
from wattloom.operators.blocks import latest_rows, trailing_hours, with_position
from wattloom.operators.features import (
    build_features,
    recompute_affected_features,
    is_training_row,
    with_calendar,
)
from wattloom.plans.features import refresh_feature_table
from wattloom.schemas import FEATURES, HISTORY, HOUR_KEY, LOAD_FEATURES, POLL_REPLIES
from wattloom.sources import parquet
from wattloom.sources.tables import VersionedTable


def test_calendar_fields_use_local_time_across_dst_transitions(spark):
    expected = [
        (utc("2024-03-31 00:00"), 1, 6, 91, 1, 0, True),
        (utc("2024-03-31 01:00"), 3, 6, 91, 1, 0, True),
        (utc("2024-03-31 22:00"), 0, 0, 92, 0, 1, True),
        (utc("2024-10-27 00:00"), 2, 6, 301, 1, 0, True),
        (utc("2024-10-27 01:00"), 2, 6, 301, 1, 0, True),
        (utc("2024-12-31 22:00"), 23, 1, 366, 0, 0, True),
        (utc("2024-12-31 23:00"), 0, 2, 1, 0, 1, False),
    ]
    calendar_df = with_calendar(create_df(spark, expected, "ts TIMESTAMP")).withColumn(
        "trains", is_training_row()
    )
    columns = (
        "ts",
        "local_hour",
        "day_of_week",
        "day_of_year",
        "is_weekend",
        "is_holiday",
        "trains",
    )
    assert collect_sorted_rows(calendar_df, *columns) == expected


def test_holidays_match_reference_from_1800_to_2299(spark):
    years = range(1800, 2300)
    expected = {date(year, *day) for year in years for day in FIXED_HOLIDAYS}
    expected |= {
        easter(year) + timedelta(offset) for year in years for offset in (1, 39, 50)
    }
    holidays_df = spark.range(years.start, years.stop).select(
        explode(holidays_of_year("id"))
    )
    days_df = spark.sql(
        "SELECT explode(sequence(DATE '1800-01-01', DATE '2299-12-31')) AS day"
    )
    assert (
        collect_sorted_rows(holidays_df)
        == collect_sorted_rows(days_df.where(is_holiday("day")))
        == [(day,) for day in sorted(expected)]
    )


def test_feature_values_for_linear_series(spark):
    rows = collect_sorted_rows(
        build_features(create_df(spark, make_hourly_rows(range(400)), HISTORY)),
        "value",
        *LOAD_FEATURES,
    )
    assert len(rows) == 64
    assert rows[0] == pytest.approx(
        (336, 312, 288, 264, 168, 0, 323.5, 251.5, 7.0710678, 24, 144)
    )


def test_lags_are_row_based_across_single_row_blocks(spark, tiny_blocks):
    sparse_df = create_df(
        spark, [("a", ts_at(100 * i), i) for i in range(340)], HISTORY
    )
    assert collect_values_by_time(build_features(sparse_df), "lag_336") == [0, 1, 2, 3]


def test_spike_outside_window_frame_does_not_affect_rolling_stats(spark):
    features_df = build_features(
        create_df(spark, make_hourly_rows([0.1] * 100 + [1e18] + [0.1] * 236), HISTORY)
    )
    assert collect_sorted_rows(
        features_df, "rolling_24h", "rolling_7d", "rolling_24h_std"
    ) == [pytest.approx((0.1, 0.1, 0))]


def test_selects_latest_rows_by_count_and_by_time_range(spark, tiny_blocks):
    hourly_df = create_df(spark, make_hourly_rows(range(800)), HISTORY)
    assert collect_values_by_time(latest_rows(hourly_df, 168), "value") == list(
        range(632, 800)
    )
    assert collect_values_by_time(
        with_position(hourly_df, last=720), "position"
    ) == list(range(80, 800))
    assert collect_values_by_time(trailing_hours(hourly_df, 720), "value") == list(
        range(79, 800)
    )


def test_incremental_refresh_matches_full_rebuild_and_writes_only_affected_rows(
    spark, tmp_path
):
    hourly_rows = make_hourly_rows(make_seasonal_load(4_000)) + make_hourly_rows(
        make_seasonal_load(400), "untouched"
    )
    late_rows = [
        hourly_rows[1_000],
        ("a", ts_at(2_500), None),
        *hourly_rows[3_990:4_000],
    ]
    history = VersionedTable(spark, f"{tmp_path}/history", HISTORY)
    features = VersionedTable(spark, f"{tmp_path}/features", FEATURES)
    history.append(
        create_df(
            spark,
            [
                row
                for row in hourly_rows
                if row[:2] not in [late_row[:2] for late_row in late_rows]
            ],
            HISTORY,
        )
    )
    initial_count = jobs.features_from_history(spark, history.path, features.path).count

    history.insert_new(create_df(spark, late_rows, HISTORY))
    history.patch(create_df(spark, [("a", ts_at(10), -1.0)], HISTORY))
    changed_count = jobs.refresh_features(spark, history.path, features.path)

    assert_same_rows(features.read(), build_features(history.read()))
    assert features.read().count() < initial_count
    assert changed_count == 3 * 337 + 10
    assert jobs.refresh_features(spark, history.path, features.path) == 0

    history.replace(create_df(spark, hourly_rows[:340], HISTORY))
    assert (
        jobs.refresh_features(spark, history.path, features.path)
        == features.read().count()
        == 4
    )


@pytest.mark.parametrize(
    "broadcast_limit, join",
    [(0, "Shuffled"), (parquet.MAX_BROADCAST_ROWS, "Broadcast")],
)
def test_refresh_reads_values_only_from_months_in_lookback_window(
    spark, tmp_path, monkeypatch, capsys, broadcast_limit, join
):
    # The lookback window for the new hours spans an outage and extends into a week that starts in February.
    hourly_rows = make_hourly_rows(make_seasonal_load(1_750)) + make_hourly_rows(
        make_seasonal_load(10), first_hour=6_000
    )
    edge_case_rows = [
        (None, ts_at(6_000), 1),
        ("a", None, 1),
        ("a", ts_at(5), None),
        hourly_rows[-1],
    ]
    source_path = write_parquet_file(tmp_path, hourly_rows + edge_case_rows, HISTORY)
    history = VersionedTable(spark, f"{tmp_path}/history", HISTORY).start_from(
        source_path
    )
    features = VersionedTable(spark, f"{tmp_path}/features", FEATURES)
    original_patch = VersionedTable.patch
    jobs.features_from_history(spark, history.path, features.path)
    appended = history.append(
        create_df(
            spark,
            make_hourly_rows([7, 8], first_hour=6_010) + [(None, ts_at(6_001), 1)],
            HISTORY,
        )
    )

    monkeypatch.setattr(parquet, "MAX_BROADCAST_ROWS", broadcast_limit)
    monkeypatch.setattr(
        VersionedTable,
        "patch",
        lambda table, rows, mark: rows.explain("formatted")
        or original_patch(table, rows, mark),
    )
    written_count = jobs.refresh_features(spark, history.path, features.path)

    assert (
        written_count
        == recompute_affected_features(
            history.read(), appended.rows.select(*HOUR_KEY)
        ).count()
        == 2
    )
    assert_same_rows(features.read(), build_features(history.read()))
    plan = capsys.readouterr().out
    scans = re.findall(r"load_history\.parquet\]\n(.*)", plan)
    assert scans and all("GreaterThanOrEqual(ts,2024-0" in scan for scan in scans)
    assert f"{join}HashJoin LeftSemi" in plan
    assert plan.count(history.path) == len(scans)


@pytest.mark.parametrize(
    "polled_hour, new_values", [(400, [5]), (399, [])], ids=["new hour", "nothing new"]
)
def test_refreshed_features_are_read_from_first_new_hour_with_filter_pushdown(
    spark, tmp_path, capsys, polled_hour, new_values
):
    write_parquet_file(tmp_path, make_hourly_rows(make_seasonal_load(400)), HISTORY)
    write_parquet_file(
        tmp_path,
        [make_poll_response(1, make_quarter_hour_readings(polled_hour, 5, 5, 5, 5))],
        POLL_REPLIES,
    )
    refreshed_df = refresh_feature_table(spark, str(tmp_path))
    refreshed_df.explain("formatted")
    pushed_filter = re.search(
        r"PushedFilters: .*[\[ ]GreaterThanOrEqual\(ts,2024-01-1",
        capsys.readouterr().out,
    )
    assert collect_values_by_time(refreshed_df, "value") == new_values
    assert pushed_filter or not new_values


def test_train_test_split_accepts_custom_date_and_time_zone(spark, tmp_path):
    VersionedTable(spark, f"{tmp_path}/history", HISTORY).append(
        create_df(spark, make_hourly_rows(make_seasonal_load(400)), HISTORY)
    )
    vectors_df = jobs.split_features(
        spark,
        f"{tmp_path}/history",
        f"{tmp_path}/sets",
        date(2024, 1, 16),
        "Asia/Tokyo",
    )
    assert (
        collect_values_by_time(vectors_df, "data_split")
        == ["train"] * 15 + ["test"] * 49
    )
