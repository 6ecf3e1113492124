"""Tests for seeding, appending to and repairing the history table, in file and database storage."""

import math

import pytest

from tests.building import (
    ts_at,
    make_fetch_rows,
    create_df,
    make_hourly_rows,
    collect_values_by_time,
    make_poll_response,
    make_quarter_hour_readings,
    collect_sorted_rows,
    write_parquet_file,
)
from wattloom.jobs import history as jobs
from wattloom.jobs.maintenance import import_table
from wattloom.schemas import HISTORY, POLL_REPLIES, READINGS
from wattloom.sources.database import Database, DatabaseHistory
from wattloom.sources.tables import VersionedTable


@pytest.fixture
def history(spark, tmp_path) -> VersionedTable:
    return VersionedTable(spark, f"{tmp_path}/history", HISTORY)


def test_seed_loads_csv_files_in_order_and_rejects_malformed_lines(
    spark, tmp_path, history
):
    # The malformed line is synthetic.
    (tmp_path / "csv").mkdir()
    header = "start_date,avg_value_hourly\n"
    (tmp_path / "csv/1.csv").write_text(
        f"{header}2024-01-01 01:00:00+01:00,1\n2024-01-01 01:00:00+00:00,\n2024-01\n"
    )
    (tmp_path / "csv/2.csv").write_text(
        f"{header}2024-01-01 00:00:00+00:00,2\n2024-01-01 02:00:00+00:00,-3.5\n"
    )

    def seed():
        return jobs.seed_from_files(
            spark, f"{tmp_path}/csv", history.path, str(tmp_path), "a"
        ).added.count

    assert (seed(), seed()) == (3, 0)
    assert collect_values_by_time(history.read(), "value") == [1, None, -3.5]
    rejected_df = VersionedTable.open(spark, f"{tmp_path}/rejected_lines").read()
    assert collect_sorted_rows(rejected_df) == [
        (f"file:{tmp_path}/csv/1.csv", 4, "a", "2024-01")
    ]


@pytest.mark.parametrize(("hold_back_tail", "second_hour"), [(False, 520), (True, 615)])
def test_incomplete_hour_keeps_partial_mean_unless_held_back(
    spark, tmp_path, history, hold_back_tail, second_hour
):
    def ingest(name, *responses):
        path = write_parquet_file(tmp_path, responses, POLL_REPLIES, name)
        return jobs.ingest_polls(
            spark, path, history.path, str(tmp_path), hold_back_tail
        )

    ingest(
        "first",
        make_poll_response(
            1,
            make_quarter_hour_readings(0, 520, 520, 520, 520)
            + make_quarter_hour_readings(1, 600),
        ),
    )
    second_poll = make_poll_response(
        2,
        make_quarter_hour_readings(1, 600, 610, 620, 630)
        + make_quarter_hour_readings(2, 700, 700, 700, 700),
    )
    result = ingest("second", second_poll, second_poll, (3, "a", ts_at(3), 503))
    assert (result.readings_received, result.hours_offered) == (8, 2)
    assert collect_sorted_rows(
        VersionedTable.open(spark, f"{tmp_path}/rejected_polls").read(), "request_no"
    ) == [(3,)]
    assert ingest("replay", second_poll).added.count == 0
    assert collect_values_by_time(history.read(), "value") == [520, second_hour, 700]


def test_interrupted_repair_leaves_history_unchanged_and_is_audited_once(
    spark, tmp_path, history, stop_at_publish
):
    history.append(
        create_df(
            spark,
            [(*row, "meter") for row in make_hourly_rows([520, None, 10.0005])],
            HISTORY,
        )
    )
    complete_readings = [
        reading
        for hour in range(4)
        for reading in make_quarter_hour_readings(hour, 10, 10, 10, 10)
    ]
    paths = (
        write_parquet_file(tmp_path, make_fetch_rows(1, complete_readings), READINGS),
        history.path,
        f"{tmp_path}/audit",
    )

    with stop_at_publish("history"):
        jobs.repair_history(spark, *paths)
    assert collect_values_by_time(history.read(), "value") == [520, None, 10.0005]

    assert collect_values_by_time(jobs.repair_history(spark, *paths), "old_value") == [
        520,
        None,
    ]
    assert collect_sorted_rows(history.read(), "value", "source") == [
        (10, "meter"),
        (10, "meter"),
        (10.0005, "meter"),
    ]
    assert jobs.repair_history(spark, *paths).isEmpty()
    assert VersionedTable.open(spark, f"{tmp_path}/audit").read().count() == 2


@pytest.fixture
def database(spark, tmp_path) -> Database:
    return Database.in_process(spark, f"{tmp_path}/database")


def test_database_insert_compares_ids_exactly_and_keeps_existing_rows(spark, database):
    rows = [
        ("A", ts_at(0), 1, "x"),
        ("a", ts_at(0), None, None),
        ("a ", ts_at(0), 3, "x"),
        ("b", ts_at(9), 4, "x"),
    ]
    assert (
        DatabaseHistory(database).insert_new(
            create_df(spark, [("a", ts_at(0), math.nan)], HISTORY)
        )
        == 1
    )
    reopened = DatabaseHistory(database)
    incoming_df = create_df(
        spark, [rows[0], ("a", ts_at(0), 2, "x"), *rows[2:]], HISTORY
    )
    assert (reopened.insert_new(incoming_df), reopened.insert_new(incoming_df)) == (
        3,
        0,
    )
    assert collect_sorted_rows(reopened.read()) == rows
    assert reopened.read().rdd.getNumPartitions() == database.connections


def test_database_insert_rejects_duplicate_writes_and_completes(
    spark, database, monkeypatch, caplog
):
    def append_twice(*args, append=Database.append):
        append(*args)
        append(*args)

    monkeypatch.setattr(Database, "append", append_twice)
    history = DatabaseHistory(database)
    assert (
        history.insert_new(
            create_df(
                spark, [("a", ts_at(0), 1, "x"), ("a", ts_at(1), 2, None)], HISTORY
            )
        )
        == 2
    )
    assert "tried again" in caplog.text
    assert collect_values_by_time(history.read(), "value") == [1, 2]


def test_import_single_series_table_treats_timestamps_as_utc(spark, database, history):
    rows = [(ts_at(hour).replace(tzinfo=None), hour / 2) for hour in range(9)]
    create_df(spark, rows, "MEASURED_AT TIMESTAMP_NTZ, VALUE DOUBLE").write.jdbc(
        database.url, "earlier"
    )
    args = (spark, database, "earlier", history.path, "history", "measured_at")
    with pytest.raises(ValueError, match="key columns"):
        import_table(*args)
    import_table(*args, series_id="a")
    assert collect_sorted_rows(history.read()) == [
        ("a", ts_at(hour), hour / 2, None) for hour in range(9)
    ]
