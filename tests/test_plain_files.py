"""Tests for two-column CSV files as output and training input, and for filtering spikes from readings."""

import math
import re
from datetime import date

from tests.building import (
    ts_at,
    make_fetch_rows,
    collect_values_by_time,
    make_quarter_hour_readings,
    collect_sorted_rows,
    write_parquet_file,
)
from wattloom.jobs import history as jobs
from wattloom.jobs.features import features_from_files
from wattloom.schemas import HISTORY, READINGS
from wattloom.sources.tables import VersionedTable


def test_spikes_are_quarantined_and_excluded_from_hourly_mean(spark, tmp_path):
    spiky_rows = make_fetch_rows(
        1,
        [
            *make_quarter_hour_readings(0, 10, -10, -51, 50),
            (ts_at(5), 10),
            (None, 999),
            (ts_at(24), 999),
        ],
    )
    idle_rows = make_fetch_rows(2, make_quarter_hour_readings(0, 0, 0, 0, 8), "idle")
    readings_path = write_parquet_file(
        tmp_path, spiky_rows + spiky_rows[2:3] + idle_rows, READINGS
    )
    screen_result = jobs.screen_readings(
        spark, readings_path, f"{tmp_path}/screened", str(tmp_path)
    )
    assert screen_result.count == 11
    quarantined_df = VersionedTable.open(spark, f"{tmp_path}/quarantined_spikes").read()
    assert collect_sorted_rows(quarantined_df, "ts", "raw_value", "day_level") == [
        (ts_at(0, 30), -51, 10)
    ]

    jobs.export_readings(spark, f"{tmp_path}/screened", f"{tmp_path}/csv")
    seed_result = jobs.seed_from_files(
        spark, f"{tmp_path}/csv", f"{tmp_path}/history", str(tmp_path)
    )
    assert collect_values_by_time(seed_result.added.rows, "value")[:2] == [2, 50 / 3]
