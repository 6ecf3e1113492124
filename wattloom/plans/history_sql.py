"""DuckDB SQL for the queries in :mod:`wattloom.plans.history`."""

from wattloom.plans.cleaning_sql import (
    DATED_READINGS,
    HOURLY_MEANS,
    STORED_HOURS,
    anchored_hours,
    full_grid,
    interpolate_sql,
    to_utc,
)
from wattloom.plans.fetching_sql import parse_replies_sql

_FETCH_KEY = "series_id, request_no"


def new_hours_from_fetches_sql(hourly_load: str) -> str:
    return f"""
        SELECT series_id, ts, value, 'RTE' AS source, request_no, fill_method
        FROM ({interpolate_sql(full_grid(hourly_load, _FETCH_KEY), "'observed'", _FETCH_KEY)})
        ANTI JOIN ({STORED_HOURS}) USING (series_id, ts)
        WHERE value IS NOT NULL
        QUALIFY request_no = min(request_no) OVER (PARTITION BY series_id, ts)
    """


def _append_to_history_sql(incoming_rows: str) -> str:
    return f"""
        {STORED_HOURS}
        UNION ALL
        SELECT series_id, ts, value, 'RTE' FROM ({incoming_rows}) ANTI JOIN ({STORED_HOURS}) USING (series_id, ts)
    """


FIRST_VALID_LINES = rf"""
    SELECT series_id, {to_utc("try_cast(split_part(line_text, ',', 1) AS TIMESTAMPTZ)")} AS ts,
           try_cast(split_part(line_text, ',', 2) AS DOUBLE) AS value
    FROM hourly_csv_lines
    WHERE ts IS NOT NULL AND regexp_full_match(
        line_text, '\d{{4}}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d[+-]\d\d:\d\d,(-?\d+(\.\d+)?)?'
    )
    QUALIFY row_number() OVER (PARTITION BY series_id, ts ORDER BY file_no, line_no) = 1
"""

SEEDED_HISTORY = _append_to_history_sql(FIRST_VALID_LINES)

HOURS_ADDED_BY_POLLS = f"""
    SELECT series_id, ts, value, source
    FROM ({new_hours_from_fetches_sql(anchored_hours(parse_replies_sql("poll_payloads"), _FETCH_KEY))})
"""

HISTORY_AFTER_POLLS = f"{STORED_HOURS} UNION ALL {HOURS_ADDED_BY_POLLS}"

HOURS_ADDED_BY_READINGS = new_hours_from_fetches_sql(
    f"SELECT * FROM ({anchored_hours(DATED_READINGS, _FETCH_KEY)}) WHERE value IS NOT NULL"
)

HISTORY_WITH_OBSERVED_HOURS = _append_to_history_sql(
    f"SELECT * FROM ({HOURLY_MEANS}) WHERE value IS NOT NULL"
)

HISTORY_REPAIRS = f"""
    WITH latest AS (
        SELECT * FROM ({DATED_READINGS}) WHERE value IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY series_id, ts ORDER BY request_no DESC, pos DESC) = 1
    ),
    complete AS (
        SELECT series_id, date_trunc('hour', ts) AS ts, avg(value) AS new_value
        FROM latest WHERE epoch_us(ts) % 900000000 = 0
        GROUP BY 1, 2 HAVING count(*) = 4
    )
    SELECT series_id, ts, value AS old_value, new_value
    FROM ({STORED_HOURS}) JOIN complete USING (series_id, ts)
    WHERE value IS NULL OR abs(value - new_value) > 0.001
"""

EXPORTED_LINES = f"""
    SELECT series_id, 1 + row_number() OVER (PARTITION BY series_id ORDER BY ts) AS line_no,
           strftime(ts, '%Y-%m-%d %H:%M:%S+00:00') AS start_date, value AS avg_value_hourly
    FROM ({STORED_HOURS})
"""
