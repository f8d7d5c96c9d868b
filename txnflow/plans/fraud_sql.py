"""DuckDB SQL equivalents of the queries in ``plans.fraud``."""

from txnflow.plans.sql_parts import (
    MONEY_EVENTS,
    cents,
    documents,
    floor_time,
    risk_level,
    typed_field,
    utc_day,
)

_SPEND_EVENTS = f"(SELECT * FROM {MONEY_EVENTS} WHERE account IS NOT NULL AND created_at IS NOT NULL AND isfinite(amount))"


def _velocity_sql(spend_events: str) -> str:
    return f"""
SELECT kind, id, account, created_at,
       (sum({cents("amount")}) OVER five_minutes)::DECIMAL(18, 2) AS window_total,
       count(*) OVER five_minutes AS window_events, 'velocity' AS rule_id, {risk_level("amount")} AS risk_level
FROM {spend_events}
WINDOW five_minutes AS (PARTITION BY account ORDER BY epoch_us(created_at) RANGE 300000000 PRECEDING)
QUALIFY window_total > 10000
"""


RULE_SET_MATCHES = f"""
WITH events AS {MONEY_EVENTS}
SELECT kind, id, 'high_amount' AS rule_id, amount, 'High amount transaction detected: ' || id AS message
FROM events WHERE amount > 1000 AND NOT isnan(amount)
UNION ALL
SELECT kind, id, 'threshold_exceeded', amount, 'Threshold exceeded: ' || id
FROM events WHERE amount >= 10000 AND NOT isnan(amount)
UNION ALL
SELECT kind, id, 'no_account', amount, 'No account: ' || id FROM events WHERE coalesce(account, '') = ''
"""

CHANGING_RULES_STREAM = f"""
WITH events AS (
    SELECT *, {utc_day("created_at")} AS day, if(isnan(amount), NULL, amount) AS number
    FROM {MONEY_EVENTS} WHERE created_at IS NOT NULL
)
SELECT kind, id, 'high_amount' AS rule_id, if(day < '2025-03-10', 1, 2) AS version, amount, created_at
FROM events WHERE number > 1000 AND (day < '2025-03-10' OR day < '2025-03-14' AND kind = 'transfer')
UNION ALL
SELECT kind, id, 'threshold_exceeded', 2 + sign(day - DATE '2025-03-08'), amount, created_at
FROM events WHERE number >= if(day = '2025-03-08', 100, 10000)
UNION ALL
SELECT kind, id, 'no_account', 1, amount, created_at
FROM events WHERE coalesce(account, '') = '' AND day >= '2025-03-12'
"""

RULE_CHANGE_IMPACT = f"""
WITH events AS (SELECT kind, id, account, if(isnan(amount), NULL, amount) AS number FROM {MONEY_EVENTS}),
tested AS (
    SELECT kind, id, 'high_amount' AS rule_id, [number > 1000, number > 1000 AND kind = 'transfer', false] AS met
    FROM events
    UNION ALL SELECT kind, id, 'threshold_exceeded', [number >= 10000, number >= 100, number >= 10000] FROM events
    UNION ALL SELECT kind, id, 'no_account', [coalesce(account, '') = ''] FROM events
), verdicts AS (
    SELECT kind, event_id AS id, last(fraud ORDER BY labelled_at, label_id) AS fraud
    FROM fraud_labels WHERE fraud IS NOT NULL GROUP BY ALL
), judged AS (
    SELECT rule_id, version, fraud, met[version] IS true AS matched, met[version - 1] IS true AS matched_before
    FROM (SELECT *, generate_subscripts(met, 1)::INT AS version FROM tested) LEFT JOIN verdicts USING (kind, id)
)
SELECT rule_id, version, count(*) FILTER (matched) AS matches,
       count(*) FILTER (matched > matched_before) AS gained, count(*) FILTER (matched < matched_before) AS lost,
       count(*) FILTER (matched AND fraud) AS frauds_caught,
       count(*) FILTER (matched < matched_before AND fraud) AS frauds_lost,
       count(*) FILTER (matched AND NOT fraud) AS false_alarms, avg(fraud::INT) FILTER (matched) AS "precision"
FROM judged GROUP BY rule_id, version
"""

THRESHOLD_BACKTEST = f"""
WITH tested AS (
    SELECT kind, account, unnest(['at_least_100', 'above_1000', 'at_least_10000']) AS cut_off,
           unnest([amount >= 100, amount > 1000, amount >= 10000]) AND NOT isnan(amount) AS met
    FROM {MONEY_EVENTS}
)
SELECT cut_off, kind, count(*) AS events, count(*) FILTER (met) AS alerts, alerts / events AS alert_rate,
       count(DISTINCT account) FILTER (met) AS accounts
FROM tested GROUP BY cut_off, kind
"""

ACCOUNT_VELOCITY = _velocity_sql(_SPEND_EVENTS)

DYNAMIC_THRESHOLD_ALERTS = f"""
WITH paid AS (
    SELECT id, account_id, {cents("amount")} AS amount, {utc_day("created_at")} - DATE '1970-01-01' AS day
    FROM payments
    WHERE account_id IS NOT NULL AND created_at IS NOT NULL AND isfinite(payments.amount) AND payments.amount > 0
)
SELECT id, account_id, amount::DECIMAL(18, 2) AS amount, count(*) OVER week AS baseline_payments,
       (sum(amount) OVER week)::DOUBLE / count(*) OVER week AS baseline_mean
FROM paid
WINDOW week AS (PARTITION BY account_id ORDER BY day RANGE BETWEEN 7 PRECEDING AND 1 PRECEDING)
QUALIFY baseline_payments >= 5 AND paid.amount * baseline_payments > 5 * sum(paid.amount) OVER week
"""

FRAUD_ALERT_STREAM = f"""
SELECT rule_id, id AS source_id, account AS subject, created_at AS ts, risk_level
FROM ({_velocity_sql(f"(SELECT * FROM {_SPEND_EVENTS} WHERE kind = 'payment')")})
UNION ALL
SELECT 'failed_logins', event_id::VARCHAR, email, ts, NULL
FROM auth_events WHERE kind = 'login' AND email IS NOT NULL AND password_ok IS NOT NULL
WINDOW earlier AS (PARTITION BY email ORDER BY ts, event_id)
QUALIFY NOT password_ok AND NOT lag(password_ok, 1) OVER earlier AND NOT lag(password_ok, 2) OVER earlier
    AND lag(password_ok, 3, true) OVER earlier
"""

WINDOWED_SPEND_STREAM = f"""
WITH placed AS (
    SELECT account, amount, {floor_time("created_at", 60)} - to_minutes(unnest(range(5))) AS window_start
    FROM {_SPEND_EVENTS}
)
SELECT account, window_start, window_start + INTERVAL 5 MINUTE AS window_end,
       sum({cents("amount")})::DECIMAL(18, 2) AS total, count(*) AS events
FROM placed GROUP BY account, window_start HAVING total > 10000
"""

DAILY_MONEY_TOTALS_STREAM = f"""
SELECT {utc_day("created_at")} AS day, kind, coalesce(currency, 'unknown') AS currency, count(*) AS events,
       sum({cents("amount")})::DECIMAL(18, 2) AS total, count(*) FILTER (amount >= 10000) AS over_threshold
FROM {MONEY_EVENTS} WHERE created_at IS NOT NULL AND isfinite(amount) GROUP BY ALL
"""

FRAUD_RULE_METRICS = f"""
WITH tagged AS (
    SELECT *, if(starts_with(record_value, 'High amount transaction detected: '), 'high_amount', coalesce(
        {typed_field("doc", "rule_id", "VARCHAR")}, {typed_field("doc", "alert", "VARCHAR")}, 'unknown')) AS rule_id
    FROM {documents("alerts.suspect")}
), matches AS (
    SELECT rule_id, record_key, min(record_ts) AS raised_at FROM tagged
    GROUP BY rule_id, record_key, if(record_key IS NULL, (kafka_partition, kafka_offset), NULL)
), timed AS (
    SELECT *, (epoch_us(raised_at) - epoch_us(
        (SELECT max(created_at) FROM {MONEY_EVENTS} WHERE id = record_key AND created_at <= raised_at)
    )) // 1000 AS latency
    FROM matches
)
SELECT rule_id, {utc_day("raised_at")} AS day, count(*) AS matches, count(latency) AS timed_matches,
       avg(latency) AS mean_latency_ms, max(latency) AS max_latency_ms
FROM timed GROUP BY ALL
"""
