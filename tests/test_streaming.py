"""Tests for streaming jobs with late data, out-of-order arrival and failures partway through a micro-batch."""

import math
import time
import uuid
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests.building import (
    ts_at,
    make_seasonal_load,
    make_fetch_rows,
    create_df,
    make_hourly_rows,
    collect_values_by_time,
    make_poll_response,
    make_quarter_hour_readings,
    collect_sorted_rows,
    write_parquet_file,
)
from tests.comparing import assert_same_rows
from wattloom.operators.features import with_load_features
from wattloom.schemas import FORECAST_RUNS, HISTORY, POLL_REPLIES, PREDICTIONS, READINGS
from wattloom.sources import parquet, tables
from wattloom.sources.tables import VersionedTable, read_dataset
from wattloom.streaming import forecasts, hours, polls, readings, running


class StreamHarness:
    """Manage the input, output and checkpoint directories of one streaming job under test."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder
        self.inbox, self.output, self.checkpoint = (
            f"{folder}/{name}" for name in ("inbox", "output", "checkpoint")
        )

    def arrive(self, rows, schema, inbox="inbox"):
        write_parquet_file(self.folder / inbox, rows, schema, uuid.uuid4().hex)

    def run(self, job):
        job(self.spark, self.inbox, self.output, self.checkpoint)

    def result(self):
        return VersionedTable.open(self.spark, self.output).read()


@pytest.fixture
def feed(spark, tmp_path) -> StreamHarness:
    return StreamHarness(spark, tmp_path)


def test_polls_are_processed_exactly_once_after_restart(spark, feed, stop_at_publish):
    def run_stream():
        polls.stream_polls(
            spark, feed.inbox, feed.output, str(feed.folder), feed.checkpoint
        )

    feed.arrive(
        [
            make_poll_response(1, make_quarter_hour_readings(0, 1, 1, 1, 1)),
            (2, "a", ts_at(2), 500),
        ],
        POLL_REPLIES,
    )
    with stop_at_publish("output"):
        run_stream()
    feed.arrive(
        [
            make_poll_response(
                3,
                make_quarter_hour_readings(0, 9, 9, 9, 9)
                + make_quarter_hour_readings(1, 2, 2, 2, 2),
            )
        ],
        POLL_REPLIES,
    )
    run_stream()
    assert collect_values_by_time(feed.result(), "value") == [1, 2]
    assert collect_sorted_rows(
        VersionedTable.open(spark, f"{feed.folder}/rejected_polls").read(), "request_no"
    ) == [(2,)]


def test_late_successful_poll_reduces_consecutive_failures(feed, stop_at_publish):
    failed_polls = [
        (request_no, "a", ts_at(request_no), 503) for request_no in (1, 2, 4)
    ]
    feed.arrive(failed_polls, POLL_REPLIES)
    with stop_at_publish("output"):
        feed.run(polls.stream_poll_health)
    feed.run(polls.stream_poll_health)
    assert collect_sorted_rows(feed.result()) == [("a", 3, 3, None, 3, None)]

    feed.arrive(
        [
            make_poll_response(3, make_quarter_hour_readings(0, 1, 2, None)),
            failed_polls[2],
        ],
        POLL_REPLIES,
    )
    feed.run(polls.stream_poll_health)
    assert collect_sorted_rows(feed.result()) == [("a", 4, 3, 3, 1, ts_at(0, 15))]
    assert collect_sorted_rows(
        VersionedTable.open(feed.spark, f"{feed.checkpoint}/failed_polls").read(),
        "request_no",
    ) == [(4,)]


def test_hour_is_finalized_after_48_hours_and_deduplicated_by_lowest_request_no(
    spark, feed, caplog
):
    def ingest_and_collect(*fetches):
        feed.arrive([row for fetch_rows in fetches for row in fetch_rows], READINGS)
        feed.run(readings.stream_hourly_means)
        return collect_sorted_rows(
            read_dataset(spark, feed.output, readings.FINALIZED_HOURS)
        )

    assert (
        ingest_and_collect(
            make_fetch_rows(5, make_quarter_hour_readings(0, 10, 10, 10, 10)),
            make_fetch_rows(6, [(ts_at(48, 59), 1)], "b"),
        )
        == []
    )
    assert ingest_and_collect(
        make_fetch_rows(4, make_quarter_hour_readings(0, 40, math.nan)),
        make_fetch_rows(7, [(ts_at(49), 1)], "b"),
    ) == [("a", ts_at(0), 4, 20)]
    assert ingest_and_collect(
        make_fetch_rows(1, make_quarter_hour_readings(0, 99))
    ) == [("a", ts_at(0), 4, 20)]
    assert "left out 1 rows" in caplog.text


def test_outage_can_span_batches_and_is_appended_once(feed, stop_at_publish):
    feed.arrive(
        make_fetch_rows(1, [(ts_at(0), 1), (ts_at(1), 1), (ts_at(2, 1), 1)]), READINGS
    )
    with stop_at_publish("tails"):
        feed.run(readings.stream_outages)
    for batch in (
        make_fetch_rows(2, [(ts_at(3), None), (None, 1)]),
        make_fetch_rows(3, [(ts_at(9), 1)]),
    ):
        feed.arrive(batch, READINGS)
        feed.run(readings.stream_outages)
    assert collect_sorted_rows(feed.result(), "last_seen", "silent_seconds") == [
        (ts_at(1), 3_660),
        (ts_at(2, 1), 25_140),
    ]


def test_streaming_features_match_batch_features_after_restart(
    spark, feed, stop_at_publish
):
    rows = make_hourly_rows(make_seasonal_load(800))
    feed.arrive(rows[:500], HISTORY)
    feed.run(hours.stream_features)
    feed.arrive(rows[500:510], HISTORY)
    with stop_at_publish("tails"):
        feed.run(hours.stream_features)
    feed.arrive(rows[510:], HISTORY)
    feed.run(hours.stream_features)
    expected_df = with_load_features(create_df(spark, rows, HISTORY))
    assert_same_rows(feed.result(), expected_df.select(hours.LIVE_FEATURES.columns))


@pytest.mark.parametrize("small_batch", [0, parquet.MAX_BROADCAST_ROWS])
def test_micro_batch_is_read_exactly_twice_despite_nulls_and_duplicates(
    spark, feed, monkeypatch, small_batch
):
    input_rows_by_batch = {}

    def record_input_rows(query, after_batch):
        input_rows_by_batch.update(
            {
                progress.batchId: progress.numInputRows
                for progress in query.recentProgress
                if progress.numInputRows
            }
        )
        return after_batch

    monkeypatch.setattr(running, "_report_late_rows", record_input_rows)
    monkeypatch.setattr(parquet, "MAX_BROADCAST_ROWS", small_batch)
    rows = make_hourly_rows([*make_seasonal_load(30), None, *make_seasonal_load(400)])
    null_key_rows = [(None, ts_at(0), 1), ("undated", None, 2)]
    first_batch = rows[:380] + rows[370:380] + null_key_rows
    second_batch = [*rows[380:], ("a", ts_at(390), 1e9)]
    for batch in (first_batch, [], second_batch):
        feed.arrive(batch, HISTORY)
        feed.run(hours.stream_features)
    expected_df = with_load_features(create_df(spark, rows + null_key_rows, HISTORY))
    assert_same_rows(feed.result(), expected_df.select(hours.LIVE_FEATURES.columns))
    assert list(input_rows_by_batch.values()) == [
        2 * len(first_batch),
        2 * len(second_batch),
    ]


@pytest.mark.parametrize("repeats", [0, 1])
def test_warm_up_window_includes_previous_month_despite_duplicate_hours(
    spark, feed, repeats
):
    # The first batch ends in March, with one row fewer in that month than a full warm-up window needs.
    rows = make_hourly_rows(make_seasonal_load(1_780))
    split_index = 1_440 + 335
    for batch in (
        rows[:split_index] + rows[split_index - repeats : split_index],
        rows[split_index:],
    ):
        feed.arrive(batch, HISTORY)
        feed.run(hours.stream_features)
    expected_df = with_load_features(create_df(spark, rows, HISTORY))
    assert_same_rows(feed.result(), expected_df.select(hours.LIVE_FEATURES.columns))


def test_forecast_is_removed_on_gap_and_restored_by_late_hour(feed, stop_at_publish):
    def ingest_and_count_forecasts(rows):
        feed.arrive(rows, HISTORY)
        feed.run(hours.stream_forecasts)
        return collect_sorted_rows(
            feed.result().groupBy("series_id", "context_end").count()
        )

    rows = make_hourly_rows(range(170))
    idle_series_count = ("quiet", ts_at(167), 48)
    assert ingest_and_count_forecasts(
        rows[:168] + make_hourly_rows(range(168), "quiet")
    ) == [("a", ts_at(167), 48), idle_series_count]
    feed.arrive([rows[169]], HISTORY)
    with stop_at_publish("output"):
        feed.run(hours.stream_forecasts)
    assert ingest_and_count_forecasts([]) == [idle_series_count]
    assert ingest_and_count_forecasts([rows[168]]) == [
        ("a", ts_at(169), 48),
        idle_series_count,
    ]


def test_late_run_does_not_overwrite_newer_forecast(feed):
    for run_no, issued_hour, value in ((1, -5, 1.0), (3, -9, 3.0), (2, -5, None)):
        feed.arrive(
            [(run_no, "a", ts_at(0), value, 0, 9, "net", "H+48", ts_at(issued_hour))],
            FORECAST_RUNS,
        )
        feed.run(forecasts.stream_model_forecasts)
    assert collect_sorted_rows(feed.result(), "run_no", "predicted_value") == [
        (2, None)
    ]


def test_job_with_trigger_interval_runs_until_stopped(spark, feed):
    def write_forecast_run(run_no):
        # Write outside the inbox and then move the file, so the running stream never reads a partial file.
        rows = [(run_no, "a", ts_at(run_no), 1, 0, 9, "net", "H+48", ts_at(0))]
        Path(write_parquet_file(feed.folder, rows, FORECAST_RUNS)).rename(
            f"{feed.inbox}/{run_no}.parquet"
        )

    Path(feed.inbox).mkdir()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            forecasts.stream_model_forecasts,
            spark,
            feed.inbox,
            feed.output,
            feed.checkpoint,
            "1 second",
        )
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            for run_no in (1, 2):
                write_forecast_run(run_no)
                # Wait twice: the first call may return after an inbox listing that started before the file arrived.
                query.processAllAvailable()
                query.processAllAvailable()
        finally:
            query.stop()
        future.result()
    assert collect_sorted_rows(feed.result(), "run_no") == [(1,), (2,)]


def test_forecast_actual_pair_is_counted_once_regardless_of_arrival_order(
    spark, feed, monkeypatch
):
    def run_batch(predictions, actuals):
        feed.arrive(
            [
                ("a", ts_at(hour), value, 0, 0, "net", "H+48", ts_at(-1))
                for hour, value in predictions
            ],
            PREDICTIONS,
        )
        feed.arrive(
            [("a", ts_at(hour), value) for hour, value in actuals], HISTORY, "load"
        )
        forecasts.stream_accuracy(
            spark, feed.inbox, f"{feed.folder}/load", feed.output, feed.checkpoint
        )

    def patch_then_fail(*args, patch=VersionedTable.patch):
        patch(*args)
        raise RuntimeError("stopped by the test")

    run_batch([(0, 110), (500, 4)], [(0, 100)])
    with monkeypatch.context() as patcher, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patcher.setattr(VersionedTable, "patch", patch_then_fail)
        run_batch([], [(500, 0), (900, 50), (2_000, 1)])
    run_batch([(500, 4), (900, 40)], [])
    assert collect_sorted_rows(forecasts.read_accuracy(spark, feed.output)) == [
        ("a", "net", 3, ts_at(900), 8, pytest.approx(15))
    ]


def test_lagging_series_is_still_paired_once(spark, feed):
    for series_id, hour in (
        ("prompt", 5_000),
        ("prompt", 5_100),
        ("late", 0),
        ("late", 0),
    ):
        feed.arrive(
            [(series_id, ts_at(hour), 110, 0, 0, "net", "H+48", ts_at(-1))], PREDICTIONS
        )
        feed.arrive([(series_id, ts_at(hour), 100)], HISTORY, "load")
        forecasts.stream_accuracy(
            spark, feed.inbox, f"{feed.folder}/load", feed.output, feed.checkpoint
        )
    totals_df = forecasts.read_accuracy(spark, feed.output)
    assert collect_sorted_rows(totals_df, "series_id", "pairs", "mae") == [
        ("late", 1, 10),
        ("prompt", 2, 10),
    ]


@pytest.mark.parametrize("broadcast_limit", [0, 50, parquet.MAX_BROADCAST_ROWS])
def test_only_actuals_for_affected_days_with_forecasts_are_reshuffled(
    spark, feed, monkeypatch, broadcast_limit
):
    joined_actual_counts = []
    shuffled_columns = []
    original_scored_pairs = forecasts.scored_pairs
    original_gathered_by_month = tables.gathered_by_month
    monkeypatch.setattr(parquet, "MAX_BROADCAST_ROWS", broadcast_limit)
    monkeypatch.setattr(
        forecasts,
        "scored_pairs",
        lambda *dfs: joined_actual_counts.append(dfs[1].count())
        or original_scored_pairs(*dfs),
    )
    monkeypatch.setattr(
        tables,
        "gathered_by_month",
        lambda df: shuffled_columns.extend(df.columns)
        or original_gathered_by_month(df),
    )
    valid_key_rows = [
        ("a", ts_at(hour), value, "net")
        for hour, value in ((0, 110), (0, 130), (1, None), (48, 120), (250, 70))
    ]
    null_key_rows = [
        ("a", ts_at(24), 150, None),
        (None, ts_at(0), 1, "net"),
        ("a", None, 1, "net"),
    ]
    predictions = [
        (*row[:3], 0, 0, row[3], "H+48", ts_at(-1))
        for row in valid_key_rows + null_key_rows
    ]
    initial_actuals = [
        *make_hourly_rows([100] * 200),
        (None, ts_at(0), 1),
        ("a", None, 1),
    ]
    for prediction_rows, actual_rows in (
        (predictions, initial_actuals),
        ([predictions[0], predictions[3]], make_hourly_rows([50] * 90, first_hour=190)),
    ):
        feed.arrive(prediction_rows, PREDICTIONS)
        feed.arrive(actual_rows, HISTORY, "load")
        forecasts.stream_accuracy(
            spark, feed.inbox, f"{feed.folder}/load", feed.output, feed.checkpoint
        )
    totals = collect_sorted_rows(
        forecasts.read_accuracy(spark, feed.output), "model_name", "pairs", "mae"
    )
    assert totals == [("net", 3, pytest.approx(50 / 3)), (None, 1, 50)]
    assert joined_actual_counts == [3 * 24, 3 * 24]
    assert ("is_forecast" in shuffled_columns) == (broadcast_limit == 0)


def test_late_and_duplicate_hours_are_reported_instead_of_stored(spark, feed):
    rows = make_hourly_rows(range(6))
    for batch in (rows[:2] + rows[3:4], [*rows[2:], rows[5]]):
        feed.arrive(batch, HISTORY)
        feed.run(hours.stream_features)
    assert collect_values_by_time(feed.result(), "value") == [0, 1, 3, 4, 5]
    assert collect_sorted_rows(
        VersionedTable.open(spark, f"{feed.checkpoint}/late_rows").read()
    ) == [(*row, ts_at(3)) for row in rows[2:4]]


def test_late_reading_is_reported_and_does_not_create_outage(spark, feed):
    for batch in (
        make_fetch_rows(1, [(ts_at(10), 1)]),
        make_fetch_rows(2, [(ts_at(0), 1), (ts_at(11), 1)]),
    ):
        feed.arrive(batch, READINGS)
        feed.run(readings.stream_outages)
    assert feed.result().isEmpty()
    assert collect_sorted_rows(
        VersionedTable.open(spark, f"{feed.checkpoint}/late_rows").read(), "ts"
    ) == [(ts_at(0),)]


def test_backlog_is_processed_in_size_limited_batches(spark, feed):
    limited_session = spark.newSession()
    batch_sizes = []
    limited_session.conf.set(running.BATCH_BYTES_SETTING, "1")
    for hour in range(3):
        feed.arrive(make_hourly_rows([1], first_hour=hour), HISTORY)
    stream_df = running.read_inbox_stream(limited_session, feed.inbox, HISTORY)
    running.run_foreach_batch(
        stream_df,
        lambda batch_df, _: batch_sizes.append(batch_df.count()),
        feed.checkpoint,
        None,
    )
    assert batch_sizes == [1, 1, 1]
