"""Tests for request planning, transports, and landing and parsing API responses."""

import json
from datetime import timedelta
from urllib.parse import parse_qs, urlsplit

import pytest
import requests

from tests.building import (
    ts_at,
    create_df,
    make_hourly_rows,
    make_quarter_hour_readings,
    make_response_body,
    collect_sorted_rows,
    utc,
    write_parquet_file,
)
from wattloom.jobs.fetching import (
    FetchFailedError,
    backfill_to_csv,
    fetch_backfill,
    fetch_polls,
    fetch_ranges_to_landing,
    update_history,
)
from wattloom.jobs.history import ingest_polls
from wattloom.operators.ranges import backfill_ranges, poll_ranges, retry_ranges
from wattloom.schemas import BACKFILL_REPLIES, BACKFILL_SPANS, HISTORY, POLL_REPLIES
from wattloom.sources.tables import VersionedTable
from wattloom.sources.transport import (
    MeteringService,
    per_request_transport,
    replay_transport,
)

RANGES_SCHEMA = (
    "series_id STRING, range_start TIMESTAMP, range_end TIMESTAMP, good BOOLEAN"
)


def test_backfill_splits_year_into_three_ranges_and_skips_empty_span(spark):
    spans_df = create_df(
        spark,
        [(1, "a", utc("2020-01-01"), utc("2021-01-01")), (2, "a", ts_at(0), ts_at(0))],
        BACKFILL_SPANS,
    )
    boundaries = [
        utc(day) for day in ("2020-01-01", "2020-06-29", "2020-12-26", "2021-01-01")
    ]
    assert collect_sorted_rows(
        backfill_ranges(spans_df, ts_at(0)), "range_start", "range_end"
    ) == list(zip(boundaries, boundaries[1:]))


def test_poll_range_starts_day_before_latest_hour(spark):
    history_df = create_df(spark, [("a", utc("2024-03-10 14:00"))], HISTORY)
    ranges_df = poll_ranges(
        history_df, create_df(spark, [(1, "new")], BACKFILL_SPANS), utc("2024-03-11")
    )
    assert collect_sorted_rows(
        ranges_df, "series_id", "start_param", "range_start"
    ) == [
        ("a", "2024-03-09T00:00:00+02:00", utc("2024-03-08 22:00")),
        ("new", "2020-01-01T00:00:00+02:00", utc("2019-12-31 22:00")),
    ]


def test_retry_merges_adjacent_failures_and_excludes_successful_ranges(spark):
    attempts = [
        (0, 10, False),
        (10, 20, False),
        (15, 17, True),
        (30, 40, False),
        (25, 45, True),
    ]
    ranges_df = retry_ranges(
        create_df(
            spark,
            [
                ("a", ts_at(start), ts_at(end), succeeded)
                for start, end, succeeded in attempts
            ],
            RANGES_SCHEMA,
        )
    )
    assert collect_sorted_rows(ranges_df) == [
        ("a", ts_at(0), ts_at(15)),
        ("a", ts_at(17), ts_at(20)),
    ]


def test_restart_requests_only_ranges_missing_from_landing(spark, tmp_path):
    recorded_rows = [
        (i, "a", ts_at(i), ts_at(i + 1), ts_at(9), status, "{}")
        for i, status in enumerate([200, 503, 200, 200])
    ]
    replay = replay_transport(create_df(spark, recorded_rows, BACKFILL_REPLIES))
    requested_starts = []

    def spy_transport(ranges_df):
        requested_starts.extend(
            start for (start,) in collect_sorted_rows(ranges_df, "range_start")
        )
        return replay(ranges_df)

    def run_fetch(count, **options):
        requested_starts.clear()
        ranges_df = create_df(spark, recorded_rows[:count], BACKFILL_REPLIES)
        return fetch_ranges_to_landing(
            ranges_df,
            spy_transport,
            f"{tmp_path}/landing",
            f"{tmp_path}/reports",
            **options,
        )

    run_fetch(2)
    assert run_fetch(4, ranges_per_wave=1).count() == 4
    assert sorted(requested_starts) == [ts_at(2), ts_at(3)]
    assert collect_sorted_rows(
        VersionedTable.open(spark, f"{tmp_path}/reports/failed_ranges").read(), "status"
    ) == [(503,)]
    assert run_fetch(4, retry_failed=True).count() == 4
    assert requested_starts == [ts_at(1)]
    with pytest.raises(FetchFailedError):
        run_fetch(4, stop_on_failure=True)


def test_fetches_backfills_and_polls_then_ingests_landed_polls(spark, tmp_path):
    history = VersionedTable(spark, f"{tmp_path}/history", HISTORY)
    history.append(create_df(spark, make_hourly_rows([1]), HISTORY))
    spans_path = write_parquet_file(
        tmp_path,
        [(1, "b", ts_at(0), None), (2, "c", ts_at(0), ts_at(1))],
        BACKFILL_SPANS,
    )
    recorded_rows = [
        (
            7,
            "a",
            ts_at(-26),
            ts_at(2),
            ts_at(2),
            200,
            make_response_body(make_quarter_hour_readings(1, 2, 2, 2, 2)),
        )
    ]
    common_args = (
        str(tmp_path),
        replay_transport(create_df(spark, recorded_rows, BACKFILL_REPLIES)),
        ts_at(2),
    )

    backfill_df = fetch_backfill(
        spark, spans_path, f"{tmp_path}/backfill", *common_args
    )
    assert collect_sorted_rows(backfill_df, "series_id", "range_end", "status") == [
        ("b", ts_at(2), None),
        ("c", ts_at(1), None),
    ]

    fetch_polls(spark, history.path, spans_path, f"{tmp_path}/polls", *common_args)
    ingest_polls(spark, f"{tmp_path}/polls", history.path, str(tmp_path))
    assert collect_sorted_rows(
        history.read(), "series_id", "ts", "value"
    ) == make_hourly_rows([1, 2])
    rejected_df = VersionedTable.open(spark, f"{tmp_path}/rejected_polls").read()
    assert (
        collect_sorted_rows(rejected_df, "series_id", "problem")
        == [("b", "timed_out")] * 9 + [("c", "timed_out")] * 9
    )


def test_per_request_transport_runs_custom_fetch_function_on_executors(spark):
    def connect():
        return lambda series_id, start, end: (
            (None, None) if series_id == "slow" else (200, f"{end - start} é")
        )

    ranges_df = create_df(
        spark,
        [
            ("a", ts_at(0), ts_at(1)),
            ("a", ts_at(1), ts_at(3)),
            ("slow", ts_at(0), ts_at(1)),
        ],
        RANGES_SCHEMA,
    )
    responses = collect_sorted_rows(
        per_request_transport(connect, connections=2)(ranges_df),
        "status",
        "body",
        "request_no",
    )
    assert [response[:2] for response in responses] == [
        (200, "1:00:00 é"),
        (200, "2:00:00 é"),
        (None, None),
    ]
    assert len({response[2] for response in responses}) == 3


def test_http_client_reauthenticates_and_returns_nulls_on_timeout(monkeypatch):
    # The URLs, credentials and tokens are fake, and no network requests are made.
    mock_responses = [
        (200, '{"access_token": "one"}'),
        (401, ""),
        (200, '{"access_token": "two"}'),
        (200, "{}"),
    ]
    sent_requests = []

    def mock_send(_session, request, **_options):
        sent_requests.append(request)
        if not mock_responses:
            raise requests.Timeout
        response = requests.Response()
        response.status_code, text = mock_responses.pop(0)
        response._content = text.encode()
        return response

    monkeypatch.setattr(requests.Session, "send", mock_send)
    service = MeteringService(
        "https://meters.invalid/{series_id}",
        "https://meters.invalid/token",
        "id",
        "made-up",
    )
    fetch = service.connect()
    assert fetch("a/b", ts_at(0), ts_at(1)) == (200, "{}")
    url = urlsplit(sent_requests[-1].url)
    assert (url.path, sent_requests[-1].headers["Authorization"]) == (
        "/a%2Fb",
        "Bearer two",
    )
    assert parse_qs(url.query)["start_date"] == ["2024-01-01T02:00:00+02:00"]
    assert fetch("a", ts_at(0), ts_at(1)) == (None, None)
    mock_responses += [(401, ""), (403, "no longer welcome")]
    assert fetch("a", ts_at(0), ts_at(1)) == (403, "no longer welcome")
    assert "made-up" not in repr(service)


def strict_service():
    """Return a fake transport that serves hours 1 and 9,001 of every series and rejects ranges over 180 days.

    Range bounds are inclusive, so a reading on a boundary is returned for both adjacent ranges.
    """
    readings = make_quarter_hour_readings(
        1, 10, 10, 10, 10
    ) + make_quarter_hour_readings(9_001, 9_010, 9_010, 9_010, 9_010)

    def fetch(series_id, start, end):
        if (
            end - start > timedelta(days=180)
            or series_id == "flaky"
            and end > readings[-1][0]
        ):
            return 400, None
        entries = [
            {"start_date": ts.isoformat(), "value": value}
            for ts, value in readings
            if start <= ts <= end
        ]
        return 200, json.dumps({"short_term": [{"values": entries}]})

    return per_request_transport(lambda: fetch, connections=2)


@pytest.mark.parametrize("range_days", [180, 7])
def test_scheduled_update_catches_up_stale_series_idempotently(
    spark, tmp_path, stop_at_publish, range_days
):
    history = VersionedTable(spark, f"{tmp_path}/history", HISTORY)
    history.append(
        create_df(
            spark, make_hourly_rows([7]) + make_hourly_rows([7], "flaky"), HISTORY
        )
    )

    def run_update():
        return update_history(
            spark,
            history.path,
            f"{tmp_path}/work",
            strict_service(),
            ts_at(9_002),
            None,
            range_days,
        )

    with stop_at_publish("history"):
        run_update()
    assert [run_update().added.count, run_update().added.count] == [9_001, 0]
    history_rows = collect_sorted_rows(history.read(), "series_id", "ts", "value")
    assert history_rows == make_hourly_rows([7, *range(10, 9_011)]) + make_hourly_rows(
        [7], "flaky"
    )
    assert collect_sorted_rows(
        VersionedTable.open(spark, f"{tmp_path}/work/reports/failed_series").read()
    ) == [("flaky", 1)]


def test_replay_scans_recorded_responses_once_regardless_of_batch_size(spark, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    recorded_df = create_df(
        spark,
        [(i, "a", ts_at(i), ts_at(i + 1), ts_at(9), 200, "{}") for i in range(6)],
        BACKFILL_REPLIES,
    )
    transport = replay_transport(recorded_df.mapInArrow(count_rows, recorded_df.schema))
    for _ in range(2):
        assert (
            fetch_ranges_to_landing(
                recorded_df,
                transport,
                f"{tmp_path}/landing",
                str(tmp_path),
                ranges_per_wave=2,
            ).count()
            == 6
        )
    assert rows_read.value == 6
