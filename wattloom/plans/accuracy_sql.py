"""DuckDB reference SQL for the exact (non-approximate) queries in :mod:`wattloom.plans.accuracy`."""

from wattloom.plans.cleaning_sql import CLEANED_HOURS, STORED_HOURS
from wattloom.plans.dashboard_sql import MAE, MAPE, PERIODS, STORED_FORECASTS
from wattloom.plans.features_sql import HISTORY_FEATURES, TEST_START, with_calendar
from wattloom.plans.forecasts_sql import DISTINCT_RUNS

_FORECASTS_WITH_ACTUALS = (
    f"SELECT * FROM ({STORED_FORECASTS}) JOIN ({STORED_HOURS}) USING (series_id, ts)"
)

SCORED_PAIRS = (
    f"{_FORECASTS_WITH_ACTUALS} WHERE predicted_value IS NOT NULL AND value IS NOT NULL"
)

RUN_PAIRS = f"""
    SELECT *, CAST(ceil((epoch_us(ts) - epoch_us(prediction_date)) / 3600e6) AS INT) AS lead_hour
    FROM ({DISTINCT_RUNS}) JOIN ({STORED_HOURS}) USING (series_id, ts)
    WHERE predicted_value IS NOT NULL AND value IS NOT NULL
"""

_LATEST_POINT_FORECASTS = f"""
    SELECT model_name, series_id, ts, predicted_value FROM ({DISTINCT_RUNS}) WHERE predicted_value IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY model_name, series_id, ts ORDER BY prediction_date DESC, run_no DESC) = 1
"""

ALIGNED_FORECASTS = f"""
    SELECT series_id, ts, model_name, predicted_value, value AS actual, predicted_value - value AS signed_error,
           100 * abs(predicted_value - value) / nullif(value, 0) AS pct_error,
           CASE WHEN q10 + q90 + value IS NOT NULL THEN q10 <= value AND value <= q90 END AS in_band
    FROM ({_FORECASTS_WITH_ACTUALS})
"""

WORST_HOURS = f"""
    SELECT series_id,
           CAST(row_number() OVER (PARTITION BY series_id ORDER BY abs(predicted_value - value) DESC, ts) AS INT)
               AS error_rank,
           ts, model_name, predicted_value, value AS actual, abs(predicted_value - value) AS abs_error
    FROM ({SCORED_PAIRS}) QUALIFY error_rank <= 10
"""

ERROR_BY_DAY_TYPE_AND_HOUR = f"""
    SELECT model_name,
           CASE WHEN is_holiday = 1 THEN 'holiday' WHEN is_weekend = 1 THEN 'weekend' ELSE 'workday' END
               AS day_type,
           local_hour, count(*) AS pairs, {MAE} AS mae, {MAPE} AS mape
    FROM ({with_calendar(SCORED_PAIRS)}) GROUP BY 1, 2, 3
"""

BAND_CALIBRATION = f"""
    SELECT series_id, model_name, count(*) FILTER (NOT proper) AS crossed,
           count(*) FILTER (proper AND value < q10) AS below,
           count(*) FILTER (proper AND value BETWEEN q10 AND q90) AS inside,
           count(*) FILTER (proper AND value > q90) AS above,
           inside / nullif(below + inside + above, 0) AS coverage,
           avg(q90 - q10) FILTER (proper) AS mean_width,
           avg(greatest(0.1 * (value - q10), -0.9 * (value - q10))) FILTER (proper) AS pinball_10,
           avg(greatest(0.9 * (value - q90), -0.1 * (value - q90))) FILTER (proper) AS pinball_90
    FROM (SELECT *, q10 <= q90 AS proper FROM ({_FORECASTS_WITH_ACTUALS}) WHERE q10 + q90 + value IS NOT NULL)
    GROUP BY series_id, model_name
"""

DAILY_MAPE = f"""
    SELECT series_id, utc_date, count(*) OVER same_day AS pairs, avg(pct) OVER same_day AS mape,
           count(*) OVER last_week AS pairs_7d, avg(pct) OVER last_week AS mape_7d
    FROM (
        SELECT series_id, ts, CAST(ts AS DATE) AS utc_date, 100 * abs(predicted_value - value) / value AS pct
        FROM ({SCORED_PAIRS}) WHERE value != 0
    )
    WINDOW same_day AS (PARTITION BY series_id, utc_date),
           last_week AS (PARTITION BY series_id ORDER BY utc_date RANGE INTERVAL 6 DAY PRECEDING)
    QUALIFY ts = min(ts) OVER same_day
"""

SKILL_VS_SEASONAL_NAIVE = f"""
    SELECT series_id, label, count(*) AS scored_hours, {MAE} AS mae, avg(abs(week_ago - value)) AS week_ago_mae,
           week_ago_mae - mae AS gain, 100 * gain / nullif(week_ago_mae, 0) AS gain_pct
    FROM ({SCORED_PAIRS})
    JOIN (SELECT series_id, ts + INTERVAL 168 HOUR AS ts, value AS week_ago FROM ({STORED_HOURS}))
        USING (series_id, ts)
    JOIN ({PERIODS}) ON ts BETWEEN start_ts AND end_ts
    WHERE week_ago IS NOT NULL
    GROUP BY series_id, label
"""

SEASONAL_NAIVE_TEST_ERROR = f"""
    SELECT series_id, count(*) AS test_rows, avg(abs(value - lag_168)) AS mae
    FROM ({HISTORY_FEATURES}) WHERE ts >= {TEST_START} GROUP BY series_id
"""

FINAL_HOURS_SCORE = f"""
    SELECT series_id, count(*) AS scored_hours, {MAE} AS mae, round_even({MAPE}, 2) AS mape
    FROM (
        SELECT *, lag(value, 168) OVER (PARTITION BY series_id ORDER BY ts) AS predicted_value
        FROM ({CLEANED_HOURS})
        QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY ts DESC) <= 48
    )
    WHERE value IS NOT NULL AND predicted_value IS NOT NULL
    GROUP BY series_id
"""

GAIN_OVER_BASELINE = f"""
    WITH kept AS ({_LATEST_POINT_FORECASTS})
    SELECT model_name, count(*) AS scored_hours, {MAE} AS mae, avg(abs(baseline - value)) AS baseline_mae,
           baseline_mae - mae AS gain, 100 * gain / nullif(baseline_mae, 0) AS gain_pct,
           CASE WHEN gain = 0 THEN '—' ELSE printf('%+.0f MW (%+.1f%%)', gain, gain_pct) END AS gain_label
    FROM kept
    JOIN (SELECT series_id, ts, predicted_value AS baseline FROM kept WHERE model_name = 'baseline')
        USING (series_id, ts)
    JOIN ({STORED_HOURS}) USING (series_id, ts)
    WHERE value IS NOT NULL
    GROUP BY model_name
"""

BEST_MODELS = f"""
    WITH kept AS (
        SELECT *, count(DISTINCT model_name) OVER (PARTITION BY series_id) AS candidates
        FROM ({_LATEST_POINT_FORECASTS})
        QUALIFY count(*) OVER (PARTITION BY series_id, ts) = candidates
    ),
    leaders AS (
        SELECT series_id, model_name, {MAE} AS mae, candidates, count(*) AS shared_hours
        FROM kept JOIN ({STORED_HOURS}) USING (series_id, ts) WHERE value IS NOT NULL
        GROUP BY series_id, model_name, candidates
        QUALIFY mae <= min(mae) OVER (PARTITION BY series_id) + 1e-6
    )
    SELECT * FROM leaders QUALIFY model_name = min(model_name) OVER (PARTITION BY series_id)
"""

ERROR_BY_LEAD_HOUR = f"""
    SELECT model_name, lead_hour, count(*) AS pairs, {MAE} AS mae, avg(predicted_value - value) AS bias,
           {MAPE} AS mape
    FROM ({RUN_PAIRS}) GROUP BY model_name, lead_hour
"""
