"""DuckDB SQL for the queries in :mod:`wattloom.plans.forecasts`."""

from wattloom.plans.cleaning_sql import NOW, STORED_HOURS, fill_gaps_sql
from wattloom.plans.dashboard_sql import (
    FORECAST_COLUMNS,
    STORED_FORECASTS,
    headline_metrics_sql,
)
from wattloom.plans.fetching_sql import BACKFILLED_HOURS
from wattloom.plans.history_sql import HOURS_ADDED_BY_POLLS

DISTINCT_RUNS = f"SELECT DISTINCT run_no, {FORECAST_COLUMNS} FROM forecast_runs"


def _latest_context_sql(history: str) -> str:
    return f"""
        SELECT series_id, ts, value, max(ts) OVER (PARTITION BY series_id) AS context_end FROM ({history})
        QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY ts DESC) <= 168
    """


def _complete_contexts_sql(contexts: str) -> str:
    return f"""
        SELECT * FROM ({contexts}) WHERE ts > context_end - INTERVAL 168 HOUR
        QUALIFY count(value) OVER (PARTITION BY series_id, context_end) = 168
    """


def _seasonal_naive_sql(contexts: str) -> str:
    return f"""
        SELECT series_id, ts + INTERVAL 168 HOUR AS ts, context_end, value AS predicted_value,
               value - spread AS q10, value + spread AS q90
        FROM (
            SELECT *, quantile_cont(change, 0.8) OVER (PARTITION BY series_id, context_end) AS spread
            FROM (
                SELECT *, abs(value - lag(value, 24) OVER (PARTITION BY series_id, context_end ORDER BY ts))
                           AS change
                FROM ({_complete_contexts_sql(contexts)})
            )
        ) AS week
        WHERE week.ts <= context_end - INTERVAL 120 HOUR
    """


def latest_forecasts(history: str) -> str:
    return _seasonal_naive_sql(_latest_context_sql(history))


def _prediction_rows_sql(history: str) -> str:
    return f"""
        SELECT series_id, ts, predicted_value, q10, q90, 'seasonal-naive' AS model_name, 'H+48' AS horizon,
               {NOW} AS prediction_date
        FROM ({latest_forecasts(history)})
    """


def _upsert_predictions_sql(new_predictions: str) -> str:
    return f"""
        WITH fresh AS ({new_predictions}), old AS ({STORED_FORECASTS})
        SELECT * FROM old ANTI JOIN fresh USING (series_id, ts)
        UNION ALL
        SELECT series_id, ts, fresh.predicted_value, fresh.q10, fresh.q90,
               coalesce(old.model_name, fresh.model_name), coalesce(old.horizon, fresh.horizon),
               fresh.prediction_date
        FROM fresh LEFT JOIN old USING (series_id, ts)
    """


def predictions_after_forecast(history: str) -> str:
    return _upsert_predictions_sql(_prediction_rows_sql(history))


READINESS = f"""
    SELECT series_id, count(*) AS context_rows, min(ts) AS first_ts, max(ts) AS last_ts,
           date_diff('hour', first_ts, last_ts) + 1 - count(*) AS absent_hours,
           count(*) - count(value) AS null_values, count(value) = 168 AND absent_hours = 0 AS ready,
           date_diff('hour', last_ts, {NOW}) AS hours_behind
    FROM ({_latest_context_sql(STORED_HOURS)}) GROUP BY series_id
"""

PREDICTIONS_AFTER_FORECAST = predictions_after_forecast(STORED_HOURS)

HOUR_OF_DAY_FORECASTS = f"""
    SELECT series_id, max(ts) + to_days(unnest([1, 2])) AS ts, avg(value) AS predicted_value,
           quantile_cont(value, 0.1) AS q10, quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.9) AS q90
    FROM (SELECT *, hour(ts) AS hour_of_day FROM ({_complete_contexts_sql(_latest_context_sql(STORED_HOURS))}))
    GROUP BY series_id, hour_of_day
"""

PREDICTIONS_AFTER_RUNS = f"""
    WITH writes AS ({DISTINCT_RUNS} UNION ALL SELECT NULL, * FROM ({STORED_FORECASTS}))
    SELECT DISTINCT series_id, ts, last(predicted_value) OVER in_turn AS predicted_value,
           first(q10) OVER in_turn AS q10, first(q90) OVER in_turn AS q90,
           first(model_name) OVER in_turn AS model_name, first(horizon) OVER in_turn AS horizon,
           last(prediction_date) OVER in_turn AS prediction_date
    FROM writes
    WINDOW in_turn AS (
        PARTITION BY series_id, ts ORDER BY run_no NULLS FIRST
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
    )
"""

_ROLLING_ORIGIN_CONTEXTS = f"""
    SELECT series_id, ts, value, origin - INTERVAL 1 HOUR AS context_end
    FROM (SELECT *, CAST(ts AS DATE) + to_days(unnest([1, 2, 3, 4, 5, 6, 7])) AS origin FROM ({STORED_HOURS}))
    WHERE origin BETWEEN TIMESTAMP '2025-01-01' AND {NOW}
"""

ROLLING_ORIGIN_BACKTEST = f"""
    SELECT series_id, ts, context_end + INTERVAL 1 HOUR AS prediction_date, predicted_value, q10, q90,
           value AS actual
    FROM ({_seasonal_naive_sql(_ROLLING_ORIGIN_CONTEXTS)}) LEFT JOIN ({STORED_HOURS}) USING (series_id, ts)
    QUALIFY context_end = max(context_end) OVER (PARTITION BY series_id, ts)
"""

FIRST_FORECASTS = f"""
    WITH history AS ({BACKFILLED_HOURS})
    SELECT * FROM ({_prediction_rows_sql("SELECT * FROM history")})
    JOIN (SELECT series_id, count(*) AS history_rows FROM history GROUP BY series_id) USING (series_id)
"""

CYCLE_SUMMARY = f"""
    WITH added AS ({HOURS_ADDED_BY_POLLS}),
    history AS ({STORED_HOURS} UNION ALL SELECT * FROM added),
    issued AS ({_prediction_rows_sql("SELECT * FROM history")}),
    inserted AS (SELECT * FROM issued ANTI JOIN ({STORED_FORECASTS}) USING (series_id, ts))
    SELECT series_id, (SELECT count(*) FROM added WHERE series_id = figures.series_id) AS hours_added,
           records, last_ts,
           (SELECT count(*) FROM inserted WHERE series_id = figures.series_id) AS forecasts_inserted,
           (SELECT count(*) FROM issued ANTI JOIN inserted USING (series_id, ts)
            WHERE series_id = figures.series_id) AS forecasts_updated,
           scored_hours, mape
    FROM ({headline_metrics_sql("SELECT * FROM history", _upsert_predictions_sql("SELECT * FROM issued"))}) AS figures
"""

FORECASTS_FROM_FILLED_WEEKS = f"""
    SELECT * FROM ({_prediction_rows_sql(fill_gaps_sql(STORED_HOURS))})
    JOIN (
        SELECT series_id, CAST(168 - count(value) AS INT) AS filled_hours
        FROM (SELECT * FROM ({STORED_HOURS}) QUALIFY ts > max(ts) OVER (PARTITION BY series_id) - INTERVAL 168 HOUR)
        GROUP BY series_id
    ) USING (series_id)
"""

REPAIRED_BANDS = f"""
    WITH forecasts AS ({STORED_FORECASTS}),
    errors AS (
        SELECT series_id, ts + INTERVAL 1 HOUR AS known_at, value - predicted_value AS error
        FROM forecasts JOIN ({STORED_HOURS}) USING (series_id, ts)
    ),
    offsets AS (
        SELECT series_id, prediction_date, quantile_cont(error, 0.1) AS low, quantile_cont(error, 0.9) AS high
        FROM (SELECT DISTINCT series_id, prediction_date FROM forecasts) JOIN errors USING (series_id)
        WHERE known_at <= prediction_date AND known_at > prediction_date - INTERVAL 168 HOUR
        GROUP BY ALL HAVING count(error) >= 24
    )
    SELECT series_id, ts, predicted_value,
           CASE WHEN f.q10 <= f.q90 THEN f.q10 ELSE predicted_value + low END AS q10,
           CASE WHEN f.q10 <= f.q90 THEN f.q90 ELSE predicted_value + high END AS q90,
           CASE WHEN f.q10 <= f.q90 THEN 'stored' WHEN predicted_value + low IS NULL THEN 'none' ELSE 'estimated' END
               AS band_source
    FROM forecasts AS f LEFT JOIN offsets USING (series_id, prediction_date)
"""
