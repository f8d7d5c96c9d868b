"""DuckDB SQL equivalents of the queries in ``plans.logs``."""

from txnflow.plans.requests_sql import hourly_health_sql
from txnflow.plans.sql_parts import (
    iso_timestamp,
    json_object,
    records,
    typed_field,
    utc_day,
)

_PROXY_REQUESTS = r"""(
    SELECT *, try_strptime(time, '%d/%b/%Y:%H:%M:%S %z') AS ts,
           list_filter(string_split(server_list, ', '), lambda server: server <> '-') AS servers
    FROM (
        SELECT file_path, line_no, unnest(regexp_extract(
            line,
            '^(\S+) - (\S+) \[([^\]]{26})\] "([^"]*)" (\d+) (\d+) "([^"]*)" "([^"]*)" "([^"]*)"'
            || ' upstream: ([^\s,]+(?:, [^\s,]+)*) response_time: ([^\s,]+(?:, [^\s,]+)*)$',
            ['address', 'login', 'time', 'request', 'code', 'bytes', 'page', 'agent', 'forwarded', 'server_list',
             'seconds']
        ))
        FROM (SELECT DISTINCT * FROM log_lines WHERE starts_with(file_path, 'proxy/'))
    )
    WHERE ts IS NOT NULL
)"""

ACCESS_LOG_LOAD = rf"""
SELECT file_path, line_no, address AS client_ip, nullif(login, '-') AS remote_user, ts,
       if(len(words) = 3, words[1], NULL) AS method, if(len(words) = 3, words[2], NULL) AS path,
       try_cast(code AS INT) AS status, try_cast(bytes AS BIGINT) AS bytes_sent, nullif(page, '-') AS referer,
       nullif(agent, '-') AS user_agent, nullif(forwarded, '-') AS forwarded_for,
       nullif(split_part(server_list, ', ', -1), '-') AS upstream,
       try_cast(split_part(seconds, ', ', -1) AS DOUBLE) AS response_seconds, len(servers)::INT AS tries
FROM (SELECT *, regexp_extract_all(request, '\S+') AS words FROM {_PROXY_REQUESTS})
"""

UPSTREAM_DISTRIBUTION = f"""
WITH servers AS (
    SELECT coalesce(upstream, 'none') AS upstream, count(*) FILTER (status < 400) AS successes,
           count(*) - successes AS failures, avg(response_seconds) AS mean_response_seconds
    FROM ({ACCESS_LOG_LOAD}) GROUP BY 1
), divided AS (
    SELECT *, nullif(sum(successes) OVER (), 0) AS total, 10000 * successes // total AS hundredths,
           2 * (10000 * successes - hundredths * total) AS twice_rest
    FROM servers
)
SELECT upstream, successes, failures,
       ((hundredths + (twice_rest + (hundredths & 1) > total)::INT)::INT * 0.01)::DECIMAL(5, 2) AS success_share,
       mean_response_seconds
FROM divided
"""

UPSTREAM_OUTAGE_EPISODES = f"""
WITH tries AS (
    SELECT ts, try_cast(code AS INT) AS status, unnest(servers) AS upstream,
           generate_subscripts(servers, 1) < len(servers) AS passed_on
    FROM {_PROXY_REQUESTS}
), failed AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY upstream ORDER BY ts) + INTERVAL 30 SECOND AS after_gap
    FROM tries WHERE passed_on OR status IN (500, 502, 503, 504)
), numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY upstream ORDER BY ts) AS episode FROM failed
)
SELECT upstream, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS failed_tries,
       count(*) FILTER (passed_on) AS failed_over
FROM numbered GROUP BY upstream, episode HAVING count(*) >= 3
"""

PROXY_SERVICE_HEALTH = hourly_health_sql(f"""(
    SELECT ts, split_part(path, '?', 1) AS endpoint, status AS status_code,
           try_cast(response_seconds * 1000 AS INT) AS latency_ms
    FROM ({ACCESS_LOG_LOAD}) WHERE path IS NOT NULL
)""")


def container_entries_sql(log_lines: str) -> str:
    return rf"""
WITH documents AS (
    SELECT DISTINCT *, {json_object("line")} AS doc FROM {log_lines} WHERE starts_with(file_path, 'containers/')
), entries AS (
    SELECT *, {typed_field("doc", "log", "VARCHAR")} AS log, {typed_field("doc", "stream", "VARCHAR")} AS stream,
           {typed_field("doc", "time", "VARCHAR")} AS time_text
    FROM documents
)
SELECT file_path, line_no, split_part(file_path, '/', 2) AS container_id, log IS NOT NULL AS parsed,
       if(parsed, regexp_replace(log, '\n$', ''), line) AS message, if(parsed, stream, NULL) AS log_stream,
       if(parsed, {iso_timestamp("time_text")}, NULL) AS ts, 'backend' AS service_name, 'dev' AS service_env
FROM entries
"""


CONTAINER_LOG_SHIPPING_STREAM = container_entries_sql("log_lines")

ERROR_PHRASE_SEARCH = rf"""
SELECT phrase, row_number() OVER (PARTITION BY phrase ORDER BY ts DESC, file_path, line_no)::INT AS position,
       file_path, line_no, ts, message
FROM (
    SELECT *, unnest(['SerializationException', 'connection refused']) AS phrase
    FROM ({CONTAINER_LOG_SHIPPING_STREAM}) WHERE ts IS NOT NULL
)
WHERE contains(' ' || regexp_replace(lower(message), '[^\pL\pN]+', ' ', 'g') || ' ', ' ' || lower(phrase) || ' ')
QUALIFY position <= 20
"""

CONTAINER_ERROR_GROUPS = rf"""
WITH lines AS (
    SELECT *, regexp_replace(file_path, '\.\d+$', '') AS log_path,
           (-coalesce(try_cast(regexp_extract(file_path, '\.(\d+)$', 1) AS INT), 0), line_no) AS place,
           regexp_matches(message, '^([ \t]|$|Caused by:|[\w.$]*(Exception|Error)(:|$))')
               AND NOT regexp_matches(message, '^ +(INFO|WARN) ') AS in_trace
    FROM ({container_entries_sql("(FROM log_lines UNION ALL FROM service_log_lines)")}) WHERE parsed
), numbered AS (
    SELECT *, count(*) FILTER (NOT in_trace) OVER (PARTITION BY log_path ORDER BY place) AS entry FROM lines
), entries AS (
    SELECT container_id, first(ts ORDER BY place) AS logged_at, count(*) - 1 AS trace,
           regexp_extract(first(message ORDER BY place),
                          '(?s)^(?:\[?\d\S* +)?\[?(ERROR|FATAL)\b[\]:]? *(?:\d+ --- \[[^\]]*\] *)?(.*)',
                          ['level', 'text']) AS head
    FROM numbered GROUP BY container_id, log_path, entry
)
SELECT regexp_replace(head.level || ' ' || head.text, '\d+', '#', 'g') AS signature, count(*) AS errors,
       sum(trace)::BIGINT AS trace_lines, count(DISTINCT container_id) AS containers, min(logged_at) AS first_seen,
       max(logged_at) AS last_seen
FROM entries WHERE head.level <> '' GROUP BY signature
"""

ALERT_AND_LOG_RETENTION = f"""
WITH dated AS (
    SELECT 'alerts.enriched' AS family, {utc_day("record_ts")} AS day, record_value AS content
    FROM {records("alerts.suspect")}
    UNION ALL
    SELECT 'logs', {utc_day("ts")}, line
    FROM ({CONTAINER_LOG_SHIPPING_STREAM}) JOIN (SELECT DISTINCT * FROM log_lines) USING (file_path, line_no)
)
SELECT family || '-' || coalesce(strftime(day, '%Y.%m.%d'), 'undated') AS index_name, family, day,
       count(*) AS documents, coalesce(sum(strlen(content)), 0)::BIGINT AS size_bytes,
       day IS NULL OR max(day) OVER (PARTITION BY family) - day < 7 AS kept
FROM dated GROUP BY family, day
"""
