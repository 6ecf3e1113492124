"""DuckDB reference SQL for the expected final results of :mod:`wattloom.plans.streams`."""

from wattloom.plans.accuracy_sql import SCORED_PAIRS
from wattloom.plans.cleaning_sql import (
    DATED_READINGS,
    DEDUPLICATED_READINGS,
    STORED_HOURS,
    anchored_hours,
)
from wattloom.plans.dashboard_sql import MAE, MAPE
from wattloom.plans.features_sql import with_load_features
from wattloom.plans.fetching_sql import IS_VALID_REPLY, parse_replies_sql
from wattloom.plans.forecasts_sql import DISTINCT_RUNS, latest_forecasts
from wattloom.plans.history_sql import HISTORY_AFTER_POLLS, HOURS_ADDED_BY_POLLS

POLL_HEALTH = f"""
    WITH polls AS (
        SELECT *, max(request_no) FILTER (good) OVER (PARTITION BY series_id) AS last_good_request
        FROM (SELECT DISTINCT series_id, request_no, {IS_VALID_REPLY} AS good FROM poll_payloads)
    ),
    newest AS (
        SELECT series_id, max(ts) AS newest_reading FROM ({parse_replies_sql("poll_payloads")})
        WHERE value IS NOT NULL GROUP BY series_id
    )
    SELECT series_id, count(*) AS polls, count(*) FILTER (NOT good) AS failed_polls, last_good_request,
           count(*) FILTER (coalesce(request_no > last_good_request, true)) AS failures_since, newest_reading
    FROM polls LEFT JOIN newest USING (series_id)
    GROUP BY series_id, last_good_request, newest_reading
"""

CLOSED_HOURS = f"""
    SELECT series_id, ts, reading_rows AS reading_count, value FROM ({anchored_hours(DEDUPLICATED_READINGS)})
    WHERE ts + INTERVAL 49 HOUR <= (SELECT max(ts) FROM ({DATED_READINGS}))
"""

OUTAGES = f"""
    SELECT series_id, lag(ts) OVER (PARTITION BY series_id ORDER BY ts) AS last_seen, ts AS resumed_at,
           (epoch_us(ts) - epoch_us(last_seen)) // 1000000 AS silent_seconds
    FROM (SELECT DISTINCT series_id, ts FROM ({DATED_READINGS}) WHERE value IS NOT NULL)
    QUALIFY ts > last_seen + INTERVAL 1 HOUR
"""

LIVE_FEATURES = with_load_features(STORED_HOURS)

CURRENT_FORECASTS = latest_forecasts(STORED_HOURS)

FORECASTS_AFTER_POLLS = f"""
    SELECT forecasts.*, coalesce(hours, 0) AS hours_added
    FROM ({latest_forecasts(HISTORY_AFTER_POLLS)}) AS forecasts
    LEFT JOIN (SELECT series_id, count(*) AS hours FROM ({HOURS_ADDED_BY_POLLS}) GROUP BY ALL) USING (series_id)
"""

LATEST_MODEL_FORECASTS = f"""
    SELECT series_id, model_name, ts, predicted_value, q10, q90, horizon, prediction_date, run_no
    FROM ({DISTINCT_RUNS})
    QUALIFY row_number() OVER (PARTITION BY series_id, model_name, ts ORDER BY prediction_date DESC, run_no DESC) = 1
"""

RUNNING_ACCURACY = f"""
    SELECT series_id, model_name, count(*) AS pairs, max(ts) AS last_ts, {MAE} AS mae, {MAPE} AS mape
    FROM ({SCORED_PAIRS}) GROUP BY series_id, model_name
"""
