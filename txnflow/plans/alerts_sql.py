"""DuckDB reference SQL for ``plans.alerts``."""

from txnflow.plans.sql_parts import (
    OUTBOX_CHANGE_EVENTS,
    MONEY_EVENTS,
    decimal_number,
    documents,
    json_field,
    floor_time,
    json_object,
    leading_number,
    records,
    risk_level,
    text_field,
    typed_field,
    utc_day,
)


def _decoded_events_sql(*topics: str) -> str:
    return f"""(
    SELECT *, doc IS NOT NULL AS valid,
           CASE WHEN valid THEN coalesce(
               {decimal_number(text_field("doc", "amount"))}, ({json_field("doc", "amount")}::VARCHAR = 'true')::DOUBLE, 0
           ) END AS amount,
           CASE WHEN valid THEN coalesce({text_field("doc", "type")}, 'unknown') END AS type
    FROM {documents(*topics)}
)"""


_EVENTS = _decoded_events_sql("payments.events", "transfers.events")

_RATED_ALERTS = f"""(
    WITH nested AS (SELECT *, {typed_field("doc", "payload", "OBJECT")} AS payload FROM {documents("alerts.suspect")}),
    chosen AS (
        SELECT *, if({text_field("payload", "amount")} IS NULL, doc, payload) AS holder,
               {typed_field("holder", "amount", "VARCHAR", "DOUBLE", "BIGINT", "UBIGINT")} AS amount_text
        FROM nested
    )
    SELECT *, {leading_number("amount_text")} AS amount, {risk_level("amount")} AS risk_level FROM chosen
)"""

DECODE_MONEY_EVENTS = f"""
SELECT topic, kafka_partition, kafka_offset, record_key, valid, amount, type FROM {_EVENTS}
"""

THRESHOLD_ALERT_STREAM = f"""
SELECT topic, kafka_partition, kafka_offset, record_key, 'threshold_exceeded' AS alert, type, amount,
       json_object('alert', alert, 'type', type, 'amount', amount)::VARCHAR AS record_value
FROM {_EVENTS} WHERE amount >= 10000
"""

HIGH_AMOUNT_RULE_STREAM = f"""
WITH payloads AS (SELECT *, {typed_field("new_row", "payload", "VARCHAR")} AS payload FROM {OUTBOX_CHANGE_EVENTS}),
events AS (SELECT *, {json_object("payload")} AS event FROM payloads)
SELECT kafka_partition, kafka_offset, {text_field("event", "id")} AS record_key,
       'High amount transaction detected: ' || coalesce(record_key, 'null') AS record_value,
       {decimal_number(text_field("event", "amount"))} AS amount
FROM events WHERE amount > 1000
"""

ALERT_STORE_STREAM = f"""
SELECT kafka_partition, kafka_offset,
       (SELECT greatest(max(id), 0) FROM alerts) + 1 + kafka_offset * 1048576 + kafka_partition AS id,
       record_key AS event_id, 'threshold_exceeded' AS alert_type, type AS source_type, amount,
       record_value AS payload, record_ts AS created_at
FROM {_decoded_events_sql("alerts.suspect")} ANTI JOIN alerts USING (kafka_partition, kafka_offset)
WHERE valid
"""

ALERT_ENRICHMENT_STREAM = f"""
SELECT kafka_partition, kafka_offset, record_key, record_value, amount, risk_level,
       'alerts_enriched' AS job_tag, {utc_day("record_ts")} AS day
FROM {_RATED_ALERTS}
"""

ALERT_DEDUPE_STREAM = f"""
SELECT kafka_partition, kafka_offset, record_key, record_value, record_ts FROM {records("alerts.suspect")}
QUALIFY record_key IS NULL
     OR row_number() OVER (PARTITION BY record_key, record_value ORDER BY kafka_partition, kafka_offset) = 1
"""

ALERT_BURST_STREAM = f"""
SELECT {floor_time("record_ts", 300)} AS window_start, coalesce(risk_level, 'unrated') AS risk_level,
       count(*) AS alerts
FROM {_RATED_ALERTS} GROUP BY ALL HAVING count(*) >= 3
"""

DEAD_LETTER_STREAM = rf"""
SELECT topic, kafka_partition, kafka_offset,
       CASE WHEN record_value IS NULL THEN 'null_value'
            WHEN regexp_matches(record_value, '[^\x00-\x20]') THEN 'not_json_object' ELSE 'blank' END AS reason,
       record_key, record_value, record_ts
FROM {documents("payments.events", "transfers.events", "alerts.suspect")} WHERE doc IS NULL
"""

EVENT_TO_ALERT_LATENCY_STREAM = f"""
WITH large AS (
    SELECT record_key, min(record_ts) AS event_ts FROM {_EVENTS}
    WHERE amount >= 10000 AND record_key IS NOT NULL GROUP BY record_key
)
SELECT large.record_key, event_ts, min(a.record_ts) AS alert_ts,
       (epoch_us(alert_ts) - epoch_us(event_ts)) // 1000 AS delay_ms
FROM large LEFT JOIN {records("alerts.suspect")} a
  ON a.record_key = large.record_key AND a.record_ts BETWEEN event_ts AND event_ts + INTERVAL 10 MINUTE
GROUP BY large.record_key, event_ts
"""

LATEST_ALERTS = """
SELECT id, row_number() OVER (ORDER BY created_at DESC NULLS FIRST, id)::INT AS position,
       event_id, alert_type, source_type, amount, payload, created_at
FROM alerts QUALIFY position <= 100
"""

ALERT_RECONCILIATION = f"""
SELECT event_id, count(*) FILTER (stage = 'due') AS due, count(*) FILTER (stage = 'published') AS published,
       count(*) FILTER (stage = 'stored') AS stored,
       CASE WHEN due = 0 THEN 'unexpected' WHEN published < due OR stored < due THEN 'missing'
            WHEN published > due OR stored > due THEN 'duplicated' ELSE 'ok' END AS status
FROM (
    SELECT id AS event_id, 'due' AS stage FROM {MONEY_EVENTS} WHERE amount >= 10000 AND NOT isnan(amount)
    UNION ALL SELECT record_key, 'published' FROM {records("alerts.suspect")}
    UNION ALL SELECT event_id, 'stored' FROM alerts
)
WHERE event_id IS NOT NULL GROUP BY event_id
"""
