"""Helpers for building small test inputs and collecting results as plain Python values."""

import json
import math
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wattloom.schemas import TableSpec

START = datetime(2024, 1, 1, tzinfo=UTC)


def ts_at(hours: float, minutes: float = 0) -> datetime:
    """Return the timestamp at the given offset from 2024-01-01 00:00 UTC."""
    return START + timedelta(hours=hours, minutes=minutes)


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def _to_arrow(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )


def create_df(
    spark: SparkSession, rows: Iterable[Sequence], spec_or_ddl: TableSpec | str
) -> DataFrame:
    """Create a DataFrame from tuples, filling missing trailing columns with null."""
    schema = (
        spec_or_ddl.schema
        if isinstance(spec_or_ddl, TableSpec)
        else StructType.fromDDL(spec_or_ddl)
    )
    return spark.createDataFrame(_to_arrow(rows, schema), schema)


def write_parquet_file(
    output_dir: Path,
    rows: Iterable[Sequence],
    table_spec: TableSpec,
    name: str | None = None,
) -> str:
    """Write tuples to a single Parquet file, named after the table by default, and return its path."""
    output_dir.mkdir(parents=True, exist_ok=True)
    path = output_dir / f"{name or table_spec.name}.parquet"
    pq.write_table(_to_arrow(rows, table_spec.schema), path)
    return str(path)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with timestamps in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    table = table.sort_by([(name, "ascending") for name in table.column_names])
    return [tuple(row.values()) for row in table.to_pylist()]


def collect_values_by_time(df: DataFrame, column: str) -> list:
    return [value for _, value in collect_sorted_rows(df, "ts", column)]


def make_hourly_rows(
    values: Iterable[float | None], series_id: str = "a", first_hour: int = 0
) -> list[tuple]:
    """Build history rows with the given values at consecutive hours."""
    return [
        (series_id, ts_at(hour), value) for hour, value in enumerate(values, first_hour)
    ]


def make_seasonal_load(hours: int, level: float = 1_000) -> list[float]:
    """Build a load series with daily and weekly seasonality and a little deterministic noise."""
    return [
        level
        * (
            1
            + 0.3 * math.sin(math.tau * hour / 24)
            - 0.2 * (hour // 24 % 7 >= 5)
            + 0.02 * math.sin(hour**2)
        )
        for hour in range(hours)
    ]


def make_quarter_hour_readings(
    hour: int, *values: float | None
) -> list[tuple[datetime, float | None]]:
    """Build one reading per value at 15-minute intervals, starting at the given hour."""
    return [(ts_at(hour, 15 * i), value) for i, value in enumerate(values)]


def make_response_body(readings: Iterable[tuple[datetime, float | None]]) -> str:
    entries = [{"start_date": ts.isoformat(), "value": value} for ts, value in readings]
    return json.dumps({"short_term": [{"values": entries}]})


def make_poll_response(
    request_no: int,
    readings: Iterable[tuple[datetime, float | None]],
    series_id: str = "a",
) -> tuple:
    """Build a successful (HTTP 200) poll response row."""
    return request_no, series_id, ts_at(request_no), 200, make_response_body(readings)


def make_fetch_rows(
    request_no: int, readings: Iterable[tuple], series_id: str = "a"
) -> list[tuple]:
    """Build the ingested reading rows for a single fetch."""
    return [
        (series_id, ts, value, request_no, pos, ts_at(0))
        for pos, (ts, value) in enumerate(readings)
    ]
