"""Tests for boosted trees: holdout accuracy, no look-ahead leakage, exact round trips and brute-force checks."""

import math
from dataclasses import replace
from datetime import date

import numpy as np
import pytest

from tests.building import (
    ts_at,
    make_seasonal_load,
    create_df,
    make_hourly_rows,
    write_parquet_file,
)
from wattloom import session
from wattloom.operators.features import build_features, split_by_time
from wattloom.schemas import HISTORY, PERIODS
from wattloom.sources.parquet import staged
from wattloom.sources.tables import VersionedTable

TEST_START = date(2024, 2, 3)
FIRST_TEST_HOUR = 791
HISTORY_ROWS = (
    make_hourly_rows(make_seasonal_load(1_000, 50), "small")
    + make_hourly_rows(make_seasonal_load(1_000, 4_000), "large")
    + make_hourly_rows(make_seasonal_load(1_000, -300), "exporter")
    + make_hourly_rows([0.0] * 900 + [None] + [20.0] * 99, "shut down")
    + make_hourly_rows(make_seasonal_load(400), "late starter", first_hour=700)
    + make_hourly_rows([1.0], "one hour")
)


@pytest.fixture(scope="module")
def features(spark):
    with staged(
        build_features(create_df(spark, HISTORY_ROWS, HISTORY))
    ) as write_result:
        yield write_result.rows


@pytest.fixture(scope="module")
def train(features):
    return split_by_time(features, TEST_START)[0]


@pytest.fixture(scope="module")
def test(features):
    return split_by_time(features, TEST_START)[1]


@pytest.fixture
def history_path(tmp_path) -> str:
    return write_parquet_file(tmp_path, HISTORY_ROWS, HISTORY)
