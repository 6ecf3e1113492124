"""Tests that task sizes stay bounded and unnecessary shuffles are avoided as the input grows."""

import re

import pytest
from pyspark.sql import DataFrame

from tests.building import (
    ts_at,
    make_seasonal_load,
    make_fetch_rows,
    create_df,
    make_hourly_rows,
    collect_values_by_time,
    make_quarter_hour_readings,
    collect_sorted_rows,
    write_parquet_file,
)
from tests.comparing import assert_same_rows
from wattloom.operators import merging, spreading
from wattloom.operators.blocks import block_index, trailing_hours
from wattloom.operators.features import build_features, with_load_features
from wattloom.operators.quality import gap_fill_accuracy
from wattloom.operators.spikes import filter_spikes
from wattloom.schemas import HISTORY, READINGS
from wattloom.sources import parquet, tables
from wattloom.sources.tables import VersionedTable
from wattloom.streaming.hours import LIVE_FEATURES, stream_features


@pytest.fixture
def shuffles_of(capsys):
    """Return a function that lists the partition count of each hash shuffle in a query plan."""

    def get_shuffle_partition_counts(df: DataFrame) -> list[int]:
        df.explain()
        return list(
            map(
                int,
                re.findall(
                    r"Exchange hashpartitioning\(.*, (\d+)\)", capsys.readouterr().out
                ),
            )
        )

    return get_shuffle_partition_counts


def test_filter_spikes_shuffles_once_and_gives_same_result_for_oversized_day(
    spark, shuffles_of, monkeypatch
):
    spike_rows = make_fetch_rows(
        1,
        [
            *make_quarter_hour_readings(0, 10, -10, -51, 50),
            (ts_at(5), 10),
            (None, 999),
            (ts_at(24), 999),
        ],
    )
    readings_df = create_df(
        spark,
        spike_rows
        + spike_rows[2:3]
        + make_fetch_rows(2, make_quarter_hour_readings(0, 0, 0, None, 8), "idle"),
        READINGS,
    )
    monkeypatch.setattr(spreading, "ROWS_PER_TASK", 6)
    flagged_df = filter_spikes(readings_df)
    assert shuffles_of(flagged_df) == [2]
    assert collect_sorted_rows(
        flagged_df.where("is_spike"), "raw_value", "day_level"
    ) == [(-51, 10)]
    monkeypatch.setattr(spreading, "ROWS_PER_TASK", 4)
    assert_same_rows(filter_spikes(readings_df), flagged_df)


def test_gap_fill_accuracy_partition_count_scales_with_row_count(
    spark, shuffles_of, monkeypatch
):
    monkeypatch.setattr(spreading, "ROWS_PER_TASK", 60)
    accuracy_df = gap_fill_accuracy(
        create_df(spark, make_hourly_rows(range(220)), HISTORY)
    )
    assert shuffles_of(accuracy_df)[-1] == 11
    assert collect_sorted_rows(
        accuracy_df, "gap_hours", "tested_hours", "week_ago_mae"
    ) == [(1, 51, 168), (6, 48, 168), (24, 48, 168)]


def test_large_feature_batch_is_written_without_repartitioning(
    spark, tmp_path, monkeypatch
):
    rows = make_hourly_rows(make_seasonal_load(5_000)) + make_hourly_rows(
        make_seasonal_load(400), "b"
    )
    repartition_calls = []
    monkeypatch.setattr(parquet, "MAX_BROADCAST_ROWS", 10)
    monkeypatch.setattr(spreading, "ROWS_PER_TASK", 2_000)
    monkeypatch.setattr(
        tables, "gathered_by_month", lambda df: repartition_calls.append(df) or df
    )
    for name, batch in (
        ("first", rows[:4_900] + rows[4_800:4_900]),
        ("second", rows[4_900:]),
    ):
        write_parquet_file(tmp_path / "inbox", batch, HISTORY, name)
        stream_features(
            spark, f"{tmp_path}/inbox", f"{tmp_path}/features", f"{tmp_path}/checkpoint"
        )
    assert not repartition_calls
    expected_df = with_load_features(create_df(spark, rows, HISTORY)).select(
        LIVE_FEATURES.columns
    )
    assert_same_rows(
        VersionedTable(spark, f"{tmp_path}/features", LIVE_FEATURES).read(), expected_df
    )


def test_changed_rows_finds_appends_without_scanning_existing_files(spark, tmp_path):
    history = VersionedTable(spark, f"{tmp_path}/history", HISTORY).start_from(
        write_parquet_file(tmp_path, make_hourly_rows([1, 2]), HISTORY)
    )
    history.append(create_df(spark, make_hourly_rows([3], first_hour=2), HISTORY))
    existing_files = set(history.read().inputFiles())
    history.append(create_df(spark, make_hourly_rows([4], first_hour=3), HISTORY))
    changed_df = history.changed_rows(since=2, until=3)
    assert collect_values_by_time(changed_df, "value") == [4]
    assert existing_files.isdisjoint(changed_df.inputFiles())


def test_trailing_hours_respects_broadcast_hint_on_end_times(spark, capsys):
    no_auto_broadcast_session = spark.newSession()
    no_auto_broadcast_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    end_times_df = create_df(
        no_auto_broadcast_session, [("a", ts_at(9))], HISTORY
    ).hint("broadcast")
    recent_df = trailing_hours(
        create_df(no_auto_broadcast_session, make_hourly_rows(range(10)), HISTORY),
        2,
        end_times_df,
    )
    recent_df.explain()
    assert "BroadcastHashJoin" in capsys.readouterr().out
    assert collect_values_by_time(recent_df, "value") == [7, 8, 9]


def test_features_are_sorted_by_block_within_partition_for_data_skipping(
    spark, tiny_blocks
):
    history_df = create_df(
        spark,
        make_hourly_rows(make_seasonal_load(500))
        + make_hourly_rows(make_seasonal_load(500), "b"),
        HISTORY,
    )
    blocks = [
        block
        for (block,) in build_features(history_df, tasks=1)
        .select(block_index())
        .collect()
    ]
    assert len(blocks) == 2 * (500 - 336)
    assert blocks == sorted(blocks)


def test_large_insert_compares_only_existing_rows_in_its_time_range(
    spark, tmp_path, monkeypatch
):
    base_path = write_parquet_file(
        tmp_path,
        [row for series_id in "abc" for row in make_hourly_rows(range(100), series_id)],
        HISTORY,
    )
    history = VersionedTable(spark, f"{tmp_path}/history", HISTORY).start_from(
        base_path
    )
    compared_row_counts = []
    original_new_rows = merging.new_rows
    monkeypatch.setattr(parquet, "MAX_BROADCAST_ROWS", 3)
    monkeypatch.setattr(
        merging,
        "new_rows",
        lambda *args: compared_row_counts.append(args[0].count())
        or original_new_rows(*args),
    )
    incoming_rows = (
        make_hourly_rows([-1, -2, -3], "a", first_hour=98)
        + make_hourly_rows([-4, -5], "b", first_hour=-1)
        + make_hourly_rows([-6], "d")
    )
    inserted = history.insert_new(create_df(spark, incoming_rows, HISTORY)).added
    assert collect_sorted_rows(inserted.rows, "series_id", "value") == [
        ("a", -3),
        ("b", -4),
        ("d", -6),
    ]
    assert compared_row_counts == [3]


def test_parquet_scans_disable_vectored_io_to_avoid_off_heap_copies(spark, tmp_path):
    history_df = create_df(spark, make_hourly_rows([1, 2]), HISTORY)
    for df in (
        parquet.write_parquet(history_df, f"{tmp_path}/plain").rows,
        parquet.write_by_month(history_df, f"{tmp_path}/months").rows,
        parquet.read_parquet(spark, [f"{tmp_path}/plain"], HISTORY.schema),
    ):
        options = (
            df._jdf.queryExecution()
            .analyzed()
            .collectLeaves()
            .head()
            .relation()
            .options()
        )
        assert options.get("parquet.hadoop.vectored.io.enabled").contains("false")
        assert_same_rows(df, history_df)
