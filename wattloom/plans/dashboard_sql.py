"""DuckDB SQL for the queries in :mod:`wattloom.plans.dashboard`."""

from wattloom.plans.cleaning_sql import STORED_HOURS, nan_to_null, to_utc
from wattloom.plans.features_sql import LOCAL_TIME

FORECAST_COLUMNS = f"""
    series_id, {to_utc("ts")} AS ts, {nan_to_null("predicted_value")} AS predicted_value, {nan_to_null("q10")} AS q10,
    {nan_to_null("q90")} AS q90, model_name, horizon, {to_utc("prediction_date")} AS prediction_date
"""
STORED_FORECASTS = f"SELECT {FORECAST_COLUMNS} FROM predictions"
PERIODS = f"SELECT label, {to_utc('start_ts')} AS start_ts, {to_utc('end_ts')} AS end_ts FROM backtest_periods"

MAE = "avg(abs(predicted_value - value))"
MAPE = "100 * avg(abs(predicted_value - value) / nullif(value, 0))"

_MAPE_AGGREGATES = f"""
    count(predicted_value) FILTER (value != 0) AS scored_hours,
    count(predicted_value) FILTER (value = 0) AS zero_actuals,
    round_even({MAPE}, 2) AS mape
"""


def headline_metrics_sql(history: str, forecasts: str) -> str:
    return f"""
        SELECT series_id, count(*) AS records, max(ts) AS last_ts, {_MAPE_AGGREGATES}
        FROM ({history}) LEFT JOIN ({forecasts}) USING (series_id, ts)
        GROUP BY series_id
    """


HEADLINE_METRICS = f"""
    SELECT *, format('{{:,}} hours', records) AS records_label,
           strftime(last_ts, '%Y-%m-%d %H:%M UTC') AS last_update_label,
           coalesce(CAST(mape + 0 AS VARCHAR) || '%', 'N/A') AS mape_label
    FROM ({headline_metrics_sql(STORED_HOURS, STORED_FORECASTS)})
"""

RECENT_HISTORY = f"""
    SELECT view_days, series_id, ts,
           CAST(row_number() OVER (PARTITION BY view_days, series_id ORDER BY ts) - 1 AS INT) AS row_no, value
    FROM (
        SELECT * FROM (SELECT *, unnest([7, 30, 90]) AS view_days FROM ({STORED_HOURS}))
        QUALIFY row_number() OVER (PARTITION BY view_days, series_id ORDER BY ts DESC) <= 24 * view_days
    )
"""

DAILY_SUMMARY = f"""
    SELECT series_id, local_date, count(*) AS known_hours,
           CAST((epoch(timezone('Europe/Paris', CAST(local_date + 1 AS TIMESTAMP)))
               - epoch(timezone('Europe/Paris', CAST(local_date AS TIMESTAMP)))) / 3600 AS INT) AS day_hours,
           sum(value) AS energy_mwh, min(value) AS min_mw, max(value) AS peak_mw,
           first(ts ORDER BY value DESC, ts) AS peak_ts
    FROM (SELECT *, CAST({LOCAL_TIME} AS DATE) AS local_date FROM ({STORED_HOURS}) WHERE value IS NOT NULL)
    GROUP BY series_id, local_date
"""

PERIOD_MAPE = f"""
    WITH hours AS (
        SELECT series_id, ts, value, predicted_value, history.ts AS stored_ts, forecasts.ts AS forecast_ts
        FROM ({STORED_HOURS}) AS history FULL JOIN ({STORED_FORECASTS}) AS forecasts USING (series_id, ts)
    ),
    cells AS (
        SELECT series_id, unnest((SELECT list(periods) FROM ({PERIODS}) AS periods), recursive := true)
        FROM (SELECT DISTINCT series_id FROM load_history)
    )
    SELECT cells.series_id, label, count(stored_ts) AS actual_rows, count(forecast_ts) AS forecast_rows, {_MAPE_AGGREGATES}
    FROM cells LEFT JOIN hours ON hours.series_id = cells.series_id AND ts BETWEEN start_ts AND end_ts
    GROUP BY cells.series_id, label
"""

PERIOD_TRACES = f"""
    WITH periods AS ({PERIODS}), history AS ({STORED_HOURS})
    SELECT label, series_id, 'context' AS trace, ts, value
    FROM history JOIN periods ON ts >= start_ts - INTERVAL 168 HOUR AND ts < start_ts
    UNION ALL
    SELECT label, series_id, 'actual', ts, value FROM history JOIN periods ON ts BETWEEN start_ts AND end_ts
    UNION ALL
    SELECT label, series_id, 'forecast', ts, predicted_value
    FROM ({STORED_FORECASTS}) JOIN periods ON ts BETWEEN start_ts AND end_ts
"""

INTERVAL_BAND = f"""
    WITH bounds AS (SELECT * FROM ({STORED_FORECASTS}) JOIN ({PERIODS}) ON ts BETWEEN start_ts AND end_ts),
    points AS (
        SELECT label, series_id, 'q90' AS edge, ts, q90 AS value, epoch(ts) AS along FROM bounds
        UNION ALL
        SELECT label, series_id, 'q10', ts, q10, -epoch(ts) FROM bounds
    )
    SELECT label, series_id,
           row_number() OVER (PARTITION BY label, series_id ORDER BY edge DESC, along) - 1 AS point_no,
           edge, ts, value
    FROM points
"""
