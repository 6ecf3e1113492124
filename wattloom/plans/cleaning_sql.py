"""DuckDB reference SQL for :mod:`wattloom.plans.cleaning`, plus fragments shared with the other SQL modules.

The queries favor simplicity, operate on whole series and expect the datasets to be registered as views.
"""


def nan_to_null(column: str) -> str:
    """Return a SQL expression that replaces NaN with null."""
    return f"CASE WHEN NOT isnan({column}) THEN {column} END"


def to_utc(column: str) -> str:
    """Return a SQL expression that converts a column to a naive UTC timestamp, regardless of DuckDB's time zone."""
    return f"make_timestamp(epoch_us({column}))"


NOW = "TIMESTAMP '2026-04-19 12:00:00'"

STORED_HOURS = f"SELECT series_id, {to_utc('ts')} AS ts, {nan_to_null('value')} AS value, source FROM load_history"

ALL_READINGS = f"""
    SELECT series_id, {to_utc("ts")} AS ts, {nan_to_null("value")} AS value, request_no, pos,
           {to_utc("fetched_at")} AS fetched_at
    FROM readings
"""

DATED_READINGS = f"SELECT * FROM ({ALL_READINGS}) WHERE ts IS NOT NULL"


def anchored_hours(readings_sql: str, keys: str = "series_id") -> str:
    return f"""
        SELECT {keys}, hour_ts AS ts, count(*) AS reading_rows,
               CASE WHEN count(*) >= 4 THEN avg(value) END AS value
        FROM (SELECT *, date_trunc('hour', ts) AS hour_ts, minute(ts) AS minute_no FROM ({readings_sql}))
        GROUP BY {keys}, hour_ts
        HAVING min(minute_no) = 0
    """


def full_grid(hourly_sql: str, keys: str = "series_id") -> str:
    return f"""
        WITH given AS ({hourly_sql}),
        slots AS (
            SELECT {keys}, unnest(generate_series(min(ts), max(ts), INTERVAL 1 HOUR)) AS ts
            FROM given GROUP BY {keys}
        )
        SELECT * FROM slots LEFT JOIN given USING ({keys}, ts)
    """


def interpolate_sql(
    grid_sql: str, known_method_expr: str, keys: str = "series_id"
) -> str:
    return f"""
        SELECT {keys}, ts,
               coalesce(value, v0 + (v1 - v0) * epoch(ts - t0) / epoch(t1 - t0), v0) AS value,
               CASE WHEN t0 = ts THEN {known_method_expr} WHEN t0 IS NULL THEN 'missing'
                    WHEN t1 IS NULL THEN 'carried' ELSE 'linear' END AS fill_method
        FROM (
            SELECT *,
                   last_value(value IGNORE NULLS) OVER back AS v0,
                   last_value(value IGNORE NULLS) OVER ahead AS v1,
                   max(ts) FILTER (value IS NOT NULL) OVER back AS t0,
                   min(ts) FILTER (value IS NOT NULL) OVER ahead AS t1
            FROM ({grid_sql})
            WINDOW back AS (PARTITION BY {keys} ORDER BY ts), ahead AS (PARTITION BY {keys} ORDER BY ts DESC)
        )
    """


def clean_readings_sql(readings_sql: str) -> str:
    return fill_gaps_sql(anchored_hours(readings_sql))


def fill_gaps_sql(hourly_sql: str) -> str:
    seasonal_fill_sql = f"""
        SELECT series_id, ts, grid.value IS NOT NULL AS observed,
               coalesce(grid.value, lag(grid.value, 168) OVER (PARTITION BY series_id ORDER BY ts)) AS value
        FROM ({full_grid(hourly_sql)}) AS grid
    """
    return interpolate_sql(
        seasonal_fill_sql, "CASE WHEN observed THEN 'observed' ELSE 'seasonal' END"
    )


DEDUPLICATED_READINGS = f"""
    SELECT series_id, ts, value, request_no, pos, count(*) OVER (PARTITION BY series_id, ts) AS deliveries
    FROM ({DATED_READINGS})
    QUALIFY row_number() OVER (PARTITION BY series_id, ts ORDER BY request_no, pos) = 1
"""

HOURLY_MEANS = anchored_hours(DATED_READINGS)

READINGS_WITH_HOURLY_MEAN = f"""
    SELECT series_id, ts, value, request_no, pos, CAST(ts AS DATE) AS utc_date,
           CAST(hour(ts) AS INT) AS utc_hour, CAST(minute(ts) AS INT) AS utc_minute,
           CASE WHEN count(*) OVER same_hour >= 4 THEN avg(value) OVER same_hour END AS hourly_mean
    FROM ({DATED_READINGS})
    WINDOW same_hour AS (PARTITION BY series_id, date_trunc('hour', ts))
"""

_HOURS_WITH_READINGS = f"""
    SELECT series_id, date_trunc('hour', ts) AS ts, count(*) AS reading_rows, avg(value) AS value
    FROM ({DATED_READINGS}) GROUP BY 1, 2
"""

RESAMPLED_HOURS = f"""
    SELECT series_id, ts, coalesce(reading_rows, 0) AS reading_rows, value
    FROM ({full_grid(_HOURS_WITH_READINGS)})
"""

CLEANED_HOURS = clean_readings_sql(DATED_READINGS)

INTERPOLATED_HISTORY = interpolate_sql(full_grid(STORED_HOURS), "'stored'")

REPEATED_SEASONAL_FILL = f"""
    WITH RECURSIVE grid AS ({full_grid(STORED_HOURS)}),
    filled AS (
        SELECT series_id, ts, value, 0 AS weeks_back FROM grid WHERE value IS NOT NULL
        UNION ALL
        SELECT grid.series_id, grid.ts, filled.value, filled.weeks_back + 1
        FROM filled JOIN grid ON grid.series_id = filled.series_id AND grid.ts = filled.ts + INTERVAL 168 HOUR
        WHERE grid.value IS NULL
    )
    SELECT series_id, ts, filled.value, weeks_back FROM grid LEFT JOIN filled USING (series_id, ts)
"""
