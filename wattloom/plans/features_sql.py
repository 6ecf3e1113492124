"""DuckDB SQL for the queries in :mod:`wattloom.plans.features`."""

from wattloom.plans.cleaning_sql import CLEANED_HOURS, STORED_HOURS
from wattloom.plans.history_sql import HISTORY_AFTER_POLLS, HOURS_ADDED_BY_POLLS
from wattloom.schemas import FEATURE_NAMES, LOAD_FEATURES

TEST_START = "TIMESTAMP '2024-12-31 23:00:00'"
LOCAL_TIME = "timezone('Europe/Paris', timezone('UTC', ts))"

# Easter is computed with the Meeus/Jones/Butcher algorithm; the library itself uses a different one.
HOLIDAYS = """
    WITH years AS (SELECT y, y % 19 AS a, y // 100 AS b, y % 100 AS c FROM range(1600, 3000) AS years(y)),
    moons AS (SELECT *, (19 * a + b - b // 4 - (b - (b + 8) // 25 + 1) // 3 + 15) % 30 AS h FROM years),
    sundays AS (SELECT *, (32 + 2 * (b % 4) + 2 * (c // 4) - h - c % 4) % 7 AS l FROM moons),
    easters AS (
        SELECT y, make_date(y, 3, 22) + CAST(h + l - 7 * ((a + 11 * h + 22 * l) // 451) AS INT) AS easter
        FROM sundays
    )
    SELECT DISTINCT unnest([
        make_date(y, 1, 1), make_date(y, 5, 1), make_date(y, 5, 8), make_date(y, 7, 14), make_date(y, 8, 15),
        make_date(y, 11, 1), make_date(y, 11, 11), make_date(y, 12, 25), easter + 1, easter + 39, easter + 50
    ]) AS holiday_date
    FROM easters
"""


def with_calendar(rows: str) -> str:
    return f"""
        SELECT *, CAST(hour(local_ts) AS INT) AS local_hour, CAST(isodow(local_ts) - 1 AS INT) AS day_of_week,
               CAST(month(local_ts) AS INT) AS month_no, CAST(dayofyear(local_ts) AS INT) AS day_of_year,
               CAST(isodow(local_ts) > 5 AS INT) AS is_weekend,
               CAST(CAST(local_ts AS DATE) IN ({HOLIDAYS}) AS INT) AS is_holiday
        FROM (SELECT *, {LOCAL_TIME} AS local_ts FROM ({rows}))
    """


def with_load_features(hourly_load: str) -> str:
    return f"""
        SELECT series_id, ts, value,
               lag(value, 24) OVER series AS lag_24, lag(value, 48) OVER series AS lag_48,
               lag(value, 72) OVER series AS lag_72, lag(value, 168) OVER series AS lag_168,
               lag(value, 336) OVER series AS lag_336,
               CASE WHEN count(value) OVER last_day = 24 THEN avg(value) OVER last_day END AS rolling_24h,
               CASE WHEN count(value) OVER last_week = 168 THEN avg(value) OVER last_week END AS rolling_7d,
               CASE WHEN count(value) OVER last_day = 24 THEN stddev_samp(value) OVER last_day END
                   AS rolling_24h_std,
               lag_24 - lag_48 AS diff_24_48, lag_24 - lag_168 AS diff_24_168
        FROM ({hourly_load})
        WINDOW series AS (PARTITION BY series_id ORDER BY ts),
               last_day AS (PARTITION BY series_id ORDER BY ts ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING),
               last_week AS (PARTITION BY series_id ORDER BY ts ROWS BETWEEN 168 PRECEDING AND 1 PRECEDING)
    """


def feature_rows(hourly_load: str) -> str:
    return f"""
        SELECT series_id, ts, value,
               sin(2 * pi() * local_hour / 24) AS hour_sin, cos(2 * pi() * local_hour / 24) AS hour_cos,
               sin(2 * pi() * month_no / 12) AS month_sin, cos(2 * pi() * month_no / 12) AS month_cos,
               sin(2 * pi() * day_of_week / 7) AS dow_sin, cos(2 * pi() * day_of_week / 7) AS dow_cos,
               day_of_year, is_weekend, is_holiday, {", ".join(LOAD_FEATURES)}
        FROM ({with_calendar(with_load_features(hourly_load))})
        WHERE value + {" + ".join(LOAD_FEATURES)} IS NOT NULL
    """


def feature_vectors(hourly_load: str) -> str:
    return f"""
        SELECT series_id, ts, CASE WHEN ts < {TEST_START} THEN 'train' ELSE 'test' END AS data_split,
               value AS target, [{", ".join(FEATURE_NAMES)}] AS features
        FROM ({feature_rows(hourly_load)})
    """


HOLIDAY_CALENDAR = f"""
    WITH days AS (SELECT CAST({LOCAL_TIME} AS DATE) AS local_date FROM ({STORED_HOURS}))
    SELECT holiday_date, count(local_date) AS history_rows
    FROM ({HOLIDAYS}) LEFT JOIN days ON local_date = holiday_date
    WHERE year(holiday_date) BETWEEN (SELECT year(min(local_date)) FROM days)
                                 AND (SELECT year(max(local_date)) FROM days)
    GROUP BY holiday_date
"""

CALENDAR_FIELDS = with_calendar(f"SELECT series_id, ts FROM ({STORED_HOURS})")

HISTORY_FEATURES = feature_rows(STORED_HOURS)

READING_FEATURES = feature_rows(CLEANED_HOURS)

REFRESHED_FEATURES = f"""
    SELECT features.*
    FROM ({feature_rows(HISTORY_AFTER_POLLS)}) AS features
    JOIN (SELECT series_id, min(ts) AS first_added FROM ({HOURS_ADDED_BY_POLLS}) GROUP BY 1) USING (series_id)
    WHERE ts >= first_added
"""

FEATURE_VECTORS = feature_vectors(STORED_HOURS)

FOLD_ROLES = f"""
    WITH numbered AS (
        SELECT series_id, ts, dense_rank() OVER (ORDER BY ts) - 1 AS place, count(DISTINCT ts) OVER () AS n
        FROM ({HISTORY_FEATURES}) WHERE ts < {TEST_START}
    )
    SELECT fold_no, series_id, ts,
           CASE WHEN place < n - (5 - fold_no) * (n // 6) THEN 'train' ELSE 'validate' END AS fold_role
    FROM (SELECT *, unnest([0, 1, 2, 3, 4]) AS fold_no FROM numbered)
    WHERE n >= 6 AND place < n - (4 - fold_no) * (n // 6)
"""
