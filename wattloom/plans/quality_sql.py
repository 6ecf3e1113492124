"""DuckDB reference SQL for the exact queries in :mod:`wattloom.plans.quality`."""

from wattloom.plans.cleaning_sql import (
    ALL_READINGS,
    CLEANED_HOURS,
    STORED_HOURS,
    full_grid,
)

READING_QUALITY = f"""
    WITH marked AS (SELECT *, epoch_us(ts) % 900000000 = 0 AS on_grid FROM ({ALL_READINGS})),
    by_row AS (
        SELECT series_id, count(*) AS total_rows, count(*) - count(ts) AS undated_rows,
               count(*) - count(value) AS null_rows, count(*) FILTER (NOT on_grid) AS off_grid_rows,
               count(DISTINCT ts) AS distinct_times,
               date_diff('minute', min(ts) FILTER (on_grid), max(ts) FILTER (on_grid)) // 15 + 1
                   - count(DISTINCT ts) FILTER (on_grid) AS unfilled
        FROM marked GROUP BY series_id
    ),
    by_time AS (
        SELECT series_id, count(ts) FILTER (versions > 1) AS revised_times,
               count(ts) FILTER (first_fetched > ts + INTERVAL 48 HOUR) AS late_times
        FROM (
            SELECT series_id, ts, count(DISTINCT value) AS versions, min(fetched_at) AS first_fetched
            FROM marked GROUP BY series_id, ts
        )
        GROUP BY series_id
    )
    SELECT * EXCLUDE (unfilled), coalesce(unfilled, 0) AS missing_slots FROM by_row JOIN by_time USING (series_id)
"""

FILL_SHARE_BY_MONTH = f"""
    WITH hours AS (SELECT *, CAST(date_trunc('month', ts) AS DATE) AS month_start FROM ({CLEANED_HOURS})),
    runs AS (
        SELECT series_id, month_start, count(*) AS run_hours
        FROM (
            SELECT *, ts - to_hours(row_number() OVER (PARTITION BY series_id ORDER BY ts)) AS run
            FROM hours WHERE fill_method != 'observed'
        )
        GROUP BY series_id, month_start, run
    )
    SELECT series_id, month_start,
           count(*) FILTER (fill_method = 'observed') AS observed_hours,
           count(*) FILTER (fill_method = 'seasonal') AS seasonal_hours,
           count(*) FILTER (fill_method = 'linear') AS linear_hours,
           count(*) FILTER (fill_method = 'carried') AS carried_hours,
           count(*) FILTER (fill_method = 'missing') AS missing_hours,
           observed_hours / count(*) AS observed_share,
           coalesce(max(longest), 0) AS longest_unobserved
    FROM hours
    LEFT JOIN (SELECT series_id, month_start, max(run_hours) AS longest FROM runs GROUP BY ALL)
        USING (series_id, month_start)
    GROUP BY series_id, month_start
"""

HISTORY_GAPS = f"""
    WITH grid AS (
        SELECT *, min(ts) OVER series AS first_ts, max(ts) OVER series AS last_ts
        FROM ({full_grid(f"SELECT *, true AS has_row FROM ({STORED_HOURS})")})
        WINDOW series AS (PARTITION BY series_id)
    )
    SELECT series_id, min(ts) AS gap_start, max(ts) AS gap_end,
           count(*) - count(has_row) AS absent_hours, count(has_row) AS null_hours,
           CASE WHEN min(ts) = first_ts THEN 'leading' WHEN max(ts) = last_ts THEN 'trailing'
                ELSE 'inner' END AS gap_kind
    FROM (
        SELECT *, ts - to_hours(row_number() OVER (PARTITION BY series_id ORDER BY ts)) AS run
        FROM grid WHERE value IS NULL
    )
    GROUP BY series_id, run, first_ts, last_ts
"""

GAP_FILL_ACCURACY = f"""
    WITH known AS (SELECT series_id, ts, value FROM ({STORED_HOURS}) WHERE value IS NOT NULL),
    placed AS (
        SELECT *, ts - to_hours(hour(ts) % gap_hours + 1) AS left_ts
        FROM (SELECT *, unnest([1, 6, 24]) AS gap_hours FROM known)
    ),
    tested AS (
        SELECT own.series_id, gap_hours, own.value, week.value AS week_ago,
               l.value + (r.value - l.value) * epoch(own.ts - l.ts) / epoch(r.ts - l.ts) AS line
        FROM placed AS own
        JOIN known AS week ON week.series_id = own.series_id AND week.ts = own.ts - INTERVAL 168 HOUR
        JOIN known AS l ON l.series_id = own.series_id AND l.ts = left_ts
        JOIN known AS r ON r.series_id = own.series_id AND r.ts = left_ts + to_hours(gap_hours + 1)
        QUALIFY count(*) OVER (PARTITION BY own.series_id, gap_hours, left_ts) = gap_hours
    )
    SELECT series_id, gap_hours, count(*) AS tested_hours, avg(abs(week_ago - value)) AS week_ago_mae,
           avg(abs(line - value)) AS linear_mae
    FROM tested GROUP BY series_id, gap_hours
"""

SPIKE_FILTERED_READINGS = f"""
    SELECT *, coalesce(day_level > 0 AND abs(raw_value) > 5 * day_level, false) AS is_spike,
           CASE WHEN NOT is_spike THEN raw_value END AS value
    FROM (
        SELECT request_no, pos, series_id, ts, value AS raw_value,
               median(abs(value)) FILTER (ts IS NOT NULL) OVER (PARTITION BY series_id, CAST(ts AS DATE)) AS day_level
        FROM (SELECT DISTINCT * FROM ({ALL_READINGS}))
    )
"""
