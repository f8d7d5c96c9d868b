"""DuckDB reference SQL for ``plans.auth``. Rate limits are evaluated one attempt at a time with recursive CTEs."""

from txnflow.plans.sql_parts import utc_day


def _numbered_attempts_sql(key: str) -> str:
    return f"""(
    SELECT *, epoch_us(ts) AS instant, row_number() OVER (PARTITION BY {key} ORDER BY ts, event_id) AS place
    FROM auth_events WHERE kind = 'login' AND {key} IS NOT NULL
)"""


def _sliding_limit_sql(key: str) -> str:
    return f"""
WITH RECURSIVE attempts AS {_numbered_attempts_sql(key)},
replay({key}, place, allowed, passed) AS (
    SELECT {key}, place, true, [instant] FROM attempts WHERE place = 1
    UNION ALL
    SELECT a.{key}, a.place, len(list_filter(passed, lambda t: instant - t <= 60000000)) < 5 AS fits,
           if(fits, list_prepend(instant, passed)[1:5], passed)
    FROM replay JOIN attempts a ON a.{key} = replay.{key} AND a.place = replay.place + 1
)
SELECT event_id, {key}, ts, allowed FROM attempts JOIN replay USING ({key}, place)
"""


def _anchored_limit_sql(key: str) -> str:
    return f"""
WITH RECURSIVE attempts AS {_numbered_attempts_sql(key)},
replay(event_id, {key}, place, window_start, attempt_no) AS (
    SELECT event_id, {key}, place, ts, 1::BIGINT FROM attempts WHERE place = 1
    UNION ALL
    SELECT a.event_id, a.{key}, a.place,
           if(ts > window_start + INTERVAL 60 SECOND, ts, window_start),
           if(ts > window_start + INTERVAL 60 SECOND, 1, attempt_no + 1)
    FROM replay JOIN attempts a ON a.{key} = replay.{key} AND a.place = replay.place + 1
)
SELECT event_id, {key}, window_start, attempt_no, attempt_no <= 5 AS allowed FROM replay
"""


_TOKEN_CTES = r"""
issued AS (
    SELECT token, ts AS issued_at, challenge_value AS asked FROM auth_events
    WHERE kind = 'challenge' AND token IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY token ORDER BY ts, event_id) = 1
), replies AS (
    SELECT event_id, token, ts, issued_at, ts BETWEEN issued_at AND issued_at + INTERVAL 120 SECOND AS live,
           live AND asked = try_cast(regexp_extract(reply, '^[\x00-\x20]*([+-]?\d+)[\x00-\x20]*$', 1) AS BIGINT)
               AS correct
    FROM auth_events LEFT JOIN issued USING (token) WHERE kind = 'reply'
), outcomes AS (
    SELECT event_id, token, ts,
           CASE WHEN issued_at IS NULL OR ts < issued_at THEN 'unknown'
                WHEN bool_or(correct) OVER earlier THEN 'used'
                WHEN NOT live THEN 'expired' WHEN correct THEN 'passed' ELSE 'wrong' END AS outcome
    FROM replies
    WINDOW earlier AS (PARTITION BY token ORDER BY ts, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)"""

LOGIN_OUTCOMES = """
SELECT event_id,
       CASE WHEN email IS NULL OR password_ok IS NULL THEN 400
            WHEN id IS NULL OR NOT password_ok THEN 401 ELSE 200 END AS status,
       if(status = 200, id, NULL) AS user_id
FROM auth_events LEFT JOIN app_users USING (email) WHERE kind = 'login'
"""

LOGIN_FAILURE_STREAKS = """
WITH attempts AS (
    SELECT *, count(*) FILTER (password_ok) OVER in_order AS run, lead(password_ok) OVER in_order AS next_ok
    FROM auth_events WHERE kind = 'login' AND email IS NOT NULL AND password_ok IS NOT NULL
    WINDOW in_order AS (PARTITION BY email ORDER BY ts, event_id)
)
SELECT first(event_id ORDER BY ts, event_id) AS first_event_id, email, count(*) AS failures, min(ts) AS started_at,
       list(ts ORDER BY ts)[3] AS flagged_at, max(ts) AS ended_at, bool_or(next_ok) AS then_succeeded
FROM attempts WHERE NOT password_ok GROUP BY email, run HAVING count(*) >= 3
"""

SLIDING_LOGIN_LIMIT = _sliding_limit_sql("email")

ANCHORED_LOGIN_LIMIT = _anchored_limit_sql("email")

GUARDED_LOGIN_SUMMARY = f"""
SELECT email, {utc_day("ts")} AS day, count(*) AS attempts,
       count(*) FILTER (NOT allowed) AS throttled,
       count(*) FILTER (allowed AND password_ok IS NULL) AS incomplete,
       count(*) FILTER (allowed AND valid) AS succeeded,
       count(*) FILTER (allowed AND password_ok IS NOT NULL AND NOT valid) AS denied,
       count(*) FILTER (NOT allowed AND valid) AS throttled_valid
FROM ({SLIDING_LOGIN_LIMIT}) JOIN (
    SELECT event_id, password_ok, password_ok AND email IN (SELECT email FROM app_users) AS valid FROM auth_events
) USING (event_id)
GROUP BY ALL
"""

SLIDING_CLIENT_LIMIT_STREAM = _sliding_limit_sql("client_ip")

ANCHORED_CLIENT_LIMIT_STREAM = f"""
SELECT client_ip, window_start, count(*) AS attempts, count(*) - 5 AS refused,
       min(event_id) FILTER (attempt_no = 6) AS first_refused_id
FROM ({_anchored_limit_sql("client_ip")}) GROUP BY ALL HAVING count(*) > 5
"""

TOKEN_REDEMPTION = f"""
WITH {_TOKEN_CTES} SELECT event_id, token, outcome FROM outcomes
"""

TOKEN_LIFECYCLE_STREAM = f"""
WITH {_TOKEN_CTES}
SELECT token, issued_at, min(event_id) FILTER (outcome = 'passed') AS redeemed_by,
       min(ts) FILTER (outcome = 'passed') AS redeemed_at, count(*) FILTER (outcome = 'wrong') AS wrong_replies
FROM issued LEFT JOIN outcomes USING (token) GROUP BY token, issued_at
"""
