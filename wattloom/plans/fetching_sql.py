"""DuckDB SQL for the queries in :mod:`wattloom.plans.fetching`."""

from wattloom.plans.cleaning_sql import NOW, STORED_HOURS, clean_readings_sql, to_utc

IS_VALID_REPLY = "coalesce(status = 200 AND json_valid(body), false)"


def parse_replies_sql(view_name: str) -> str:
    """Build SQL that extracts entries with a parseable timestamp from the valid responses in a view."""
    return rf"""
        SELECT request_no, CAST(place - 1 AS INT) AS pos, series_id,
               {to_utc("try_cast(entry ->> 'start_date' AS TIMESTAMPTZ)")} AS ts,
               CAST(entry ->> 'value' AS DOUBLE) AS value
        FROM (
            SELECT request_no, series_id, unnest(list) AS entry, generate_subscripts(list, 1) AS place
            FROM (
                SELECT request_no, series_id,
                       json_extract(CASE WHEN {IS_VALID_REPLY} THEN body END, '$.short_term[0].values[*]') AS list
                FROM (SELECT DISTINCT * FROM {view_name})
            )
        )
        WHERE regexp_full_match(entry ->> 'start_date', '\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\d(Z|[+-]\d\d:\d\d)')
          AND ts IS NOT NULL
    """


def _reply_problems_sql(view_name: str) -> str:
    return f"""
        WITH dated AS (SELECT request_no, count(*) AS dated FROM ({parse_replies_sql(view_name)}) GROUP BY request_no)
        SELECT series_id, problem, count(*) AS replies, CAST(sum(rejected) AS BIGINT) AS rejected_rows,
               max(request_no) AS last_request
        FROM (
            SELECT series_id, request_no, {IS_VALID_REPLY} AS good,
                   CASE WHEN good THEN 'undated_entry' WHEN status = 200 THEN 'broken_body'
                        WHEN status IS NULL THEN 'timed_out' ELSE 'http_error' END AS problem,
                   CASE WHEN good THEN json_array_length(body, '$.short_term[0].values') - coalesce(dated, 0)
                        ELSE 1 END AS rejected
            FROM (SELECT DISTINCT * FROM {view_name}) LEFT JOIN dated USING (request_no)
        )
        WHERE rejected > 0 GROUP BY series_id, problem
    """


def _split_into_ranges_sql(spans: str) -> str:
    return f"""
        SELECT *, least(range_start + INTERVAL 180 DAY, end_ts) AS range_end
        FROM (
            SELECT *, unnest(range(start_ts, end_ts, INTERVAL 180 DAY)) AS range_start
            FROM ({spans}) WHERE start_ts < end_ts
        )
    """


_BOUNDED_SPANS = f"""
    SELECT span_no, series_id, coalesce({to_utc("start_ts")}, TIMESTAMP '2019-12-31 22:00:00') AS start_ts,
           coalesce({to_utc("end_ts")}, {NOW}) AS end_ts
    FROM backfill_spans
"""

BACKFILL_RANGES = f"""
    SELECT span_no, CAST(row_number() OVER (PARTITION BY span_no ORDER BY range_start) - 1 AS INT) AS range_no,
           series_id, range_start, range_end
    FROM ({_split_into_ranges_sql(_BOUNDED_SPANS)})
"""

POLL_RANGES = f"""
    WITH newest AS (
        SELECT series_id, max(ts) AS last_ts, coalesce(CAST(max(ts) AS DATE) - 1, DATE '2020-01-01') AS start_day
        FROM ({STORED_HOURS}) FULL JOIN (SELECT DISTINCT series_id FROM backfill_spans) USING (series_id)
        GROUP BY series_id
    )
    SELECT series_id, last_ts, strftime(start_day, '%Y-%m-%dT00:00:00+02:00') AS start_param,
           start_day - INTERVAL 2 HOUR AS range_start, {NOW} AS range_end
    FROM newest
"""

_UNFETCHED_INTERVALS = f"""
    WITH attempts AS (
        SELECT series_id, {to_utc("range_start")} AS lo, {to_utc("range_end")} AS hi, {IS_VALID_REPLY} AS good
        FROM backfill_payloads
    ),
    pieces AS (
        SELECT series_id, t AS t0, lead(t) OVER (PARTITION BY series_id ORDER BY t) AS t1
        FROM (SELECT series_id, lo AS t FROM attempts UNION SELECT series_id, hi FROM attempts)
    ),
    lost AS (
        SELECT pieces.series_id, t0, t1
        FROM pieces JOIN attempts ON attempts.series_id = pieces.series_id AND lo <= t0 AND t1 <= hi
        GROUP BY ALL HAVING NOT bool_or(good)
    ),
    opened AS (
        SELECT *, t0 IS DISTINCT FROM lag(t1) OVER (PARTITION BY series_id ORDER BY t0) AS opens FROM lost
    )
    SELECT series_id, min(t0) AS start_ts, max(t1) AS end_ts
    FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY series_id ORDER BY t0) AS stretch FROM opened)
    GROUP BY series_id, stretch
"""

RETRY_RANGES = f"""
    SELECT series_id, range_start AS retry_start, range_end AS retry_end FROM ({_split_into_ranges_sql(_UNFETCHED_INTERVALS)})
"""

LANDED_RANGES = f"""
    SELECT series_id, {to_utc("range_start")} AS range_start, {to_utc("range_end")} AS range_end, request_no, status,
           strlen(body) AS body_bytes, coalesce(status = 200, false) AS ok
    FROM backfill_payloads
    QUALIFY request_no = max(request_no) OVER (PARTITION BY series_id, range_start, range_end)
"""

FLATTENED_READINGS = f"""
    SELECT 'backfill' AS feed, * FROM ({parse_replies_sql("backfill_payloads")})
    UNION ALL
    SELECT 'poll' AS feed, * FROM ({parse_replies_sql("poll_payloads")})
"""

REPLY_PROBLEMS = f"""
    SELECT 'backfill' AS feed, * FROM ({_reply_problems_sql("backfill_payloads")})
    UNION ALL
    SELECT 'poll' AS feed, * FROM ({_reply_problems_sql("poll_payloads")})
"""

BACKFILLED_HOURS = clean_readings_sql(parse_replies_sql("backfill_payloads"))

BACKFILL_EXPORT = f"SELECT series_id, ts AS start_date, value AS avg_value_hourly FROM ({BACKFILLED_HOURS})"
