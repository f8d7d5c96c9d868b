"""DuckDB SQL equivalents of the queries in ``plans.requests`` that produce exact results."""

from txnflow.plans.sql_parts import (
    floor_time,
    iso_timestamp,
    json_object,
    leading_number,
    records,
    risk_level,
    utc_day,
)

_LAST_15_MINUTES = (
    "(SELECT * FROM request_events QUALIFY ts >= max(ts) OVER () - INTERVAL 15 MINUTE)"
)


def _events_per_minute_sql(events: str) -> str:
    return f"""
WITH counts AS (SELECT {floor_time("ts", 60)} AS minute_start, count(*) AS events FROM {events} GROUP BY ALL)
SELECT minute_start, coalesce(events, 0) AS events
FROM (SELECT unnest(generate_series(min(minute_start), max(minute_start), INTERVAL 1 MINUTE)) FROM counts
) minutes(minute_start) LEFT JOIN counts USING (minute_start)
"""


def _busiest_endpoints_sql(events: str) -> str:
    return f"""
SELECT endpoint, count(*) AS events, avg(latency_ms) AS mean_latency_ms, avg(amount) AS mean_amount
FROM {events} WHERE endpoint IS NOT NULL GROUP BY endpoint ORDER BY events DESC, endpoint LIMIT 10
"""


def _pair_value_sql(key: str) -> str:
    return f"list_filter(pairs, lambda pair: trim(pair[1], ' @') = '{key}')[-1][2]"


REQUEST_EVENT_INDEXING_STREAM = rf"""
WITH documents AS (SELECT *, {json_object("record_value")} AS doc FROM {records("backend.events")}),
parsed AS (
    SELECT *, coalesce(
        list_transform(json_extract(doc, '$.*'), lambda v, i: [json_keys(doc)[i], v ->> '$']),
        [[split_part(piece, ':', 1), trim(piece[strpos(piece, ':') + 1:])]
         FOR piece IN string_split(regexp_replace(record_value, '(?s)^\s*\{{(.*)\}}\s*$', '\1'), ',')
         IF contains(piece, ':')]
    ) AS pairs
    FROM documents
)
SELECT kafka_partition, kafka_offset,
       coalesce({iso_timestamp(_pair_value_sql("timestamp"))}, record_ts) AS ts, {utc_day("ts")} AS day,
       {_pair_value_sql("endpoint")} AS endpoint, {_pair_value_sql("user_id")} AS user_id,
       try_cast(trunc({leading_number(_pair_value_sql("status_code"))}) AS INT) AS status_code,
       try_cast(trunc({leading_number(_pair_value_sql("latency_ms"))}) AS INT) AS latency_ms,
       {leading_number(_pair_value_sql("amount"))} AS amount, {risk_level("amount")} AS risk_level,
       'backend_events' AS job_tag
FROM parsed
"""

LIVE_DASHBOARD_STREAM = f"""
WITH covered AS {_LAST_15_MINUTES}, busiest AS ({_busiest_endpoints_sql("covered")})
SELECT 'events_per_minute' AS panel, strftime(timezone('UTC', minute_start), '%Y-%m-%d %H:%M') AS bucket, events,
       NULL::DOUBLE AS mean_value
FROM ({_events_per_minute_sql("covered")})
UNION ALL SELECT 'latency', endpoint, events, mean_latency_ms FROM busiest
UNION ALL SELECT 'amount', endpoint, events, mean_amount FROM busiest
"""

DAILY_INDEX_RETENTION = f"""
SELECT day, 'backend.events-' || strftime(day, '%Y.%m.%d') AS index_name, count(*) AS documents,
       min(ts) AS first_ts, max(ts) AS last_ts, day > max(day) OVER () - 7 AS kept
FROM (SELECT ts, {utc_day("ts")} AS day FROM request_events) GROUP BY day
"""

REQUEST_TIME_RANGE_SCAN = f"""
SELECT doc_id, ts, {utc_day("ts")} AS day, * EXCLUDE (doc_id, ts) FROM {_LAST_15_MINUTES}
"""

LATEST_TAGGED_REQUESTS = """
SELECT doc_id, row_number() OVER (ORDER BY ts DESC, doc_id)::INT AS position,
       ts, endpoint, latency_ms, status_code, user_id, amount, job_tag
FROM request_events WHERE job_tag = 'backend_events' QUALIFY position <= 10
"""

REQUESTS_PER_MINUTE = _events_per_minute_sql("request_events")

TOP_ENDPOINTS_WITH_OVERALL_AVERAGES = f"""
SELECT endpoint, row_number() OVER (ORDER BY events DESC, endpoint)::INT AS position, events,
       (SELECT avg(latency_ms) FROM request_events) AS overall_latency_ms,
       (SELECT avg(amount) FROM request_events) AS overall_amount
FROM ({_busiest_endpoints_sql("request_events")})
"""

BUSIEST_ENDPOINT_AVERAGES = _busiest_endpoints_sql("request_events")


def hourly_health_sql(events: str) -> str:
    """Build SQL that computes hourly health metrics per endpoint from any table of request events."""
    return f"""
SELECT endpoint, {floor_time("ts", 3600)} AS hour_start, count(*) AS requests, count(*) / 3600 AS per_second,
       count(*) FILTER (status_code >= 500) AS errors, errors / requests AS error_rate,
       quantile_cont(latency_ms, 0.95) AS p95_latency_ms
FROM {events} WHERE endpoint IS NOT NULL GROUP BY endpoint, hour_start
"""


SERVICE_HEALTH = hourly_health_sql("request_events")

ERROR_BUDGET_BURNS = f"""
WITH summaries AS (
    SELECT endpoint, {floor_time("ts", 60)} AS start, count(*) AS requests,
           count(*) FILTER (status_code >= 500) AS errors
    FROM request_events WHERE endpoint IS NOT NULL GROUP BY ALL
), burning AS (
    SELECT *, round(100 * sum(errors) OVER long / sum(requests) OVER long, 6) AS burn_rate FROM summaries
    WINDOW long AS (PARTITION BY endpoint ORDER BY epoch(start) RANGE 3599 PRECEDING),
           short AS (PARTITION BY endpoint ORDER BY epoch(start) RANGE 299 PRECEDING)
    QUALIFY least(burn_rate, round(100 * sum(errors) OVER short / sum(requests) OVER short, 6)) >= 14.4
        AND sum(errors) OVER long >= 5
), spaced AS (
    SELECT *, epoch(start) - lag(epoch(start)) OVER (PARTITION BY endpoint ORDER BY start) AS pause FROM burning
), numbered AS (
    SELECT *, count(*) FILTER (pause > 300) OVER (PARTITION BY endpoint ORDER BY start) AS episode FROM spaced
)
SELECT endpoint, min(start) AS started_at, max(start) + INTERVAL 1 MINUTE AS ended_at, count(*) AS minutes,
       sum(requests)::BIGINT AS requests, sum(errors)::BIGINT AS errors, max(burn_rate) AS peak_burn_rate
FROM numbered GROUP BY endpoint, episode
"""
