"""DuckDB SQL equivalents of the queries in ``plans.topics``."""

from txnflow.plans.sql_parts import (
    decimal_number,
    documents,
    json_field,
    floor_time,
    leading_json,
    records,
    text_field,
)

ALERT_TOPIC_REPLAY = f"""
SELECT kafka_partition, kafka_offset, record_key, record_value,
       floor(epoch_us(record_ts) / 1000)::BIGINT AS timestamp_ms
FROM {records("alerts.suspect")}
"""

TOPIC_CONTRACT_VIOLATIONS = f"""
WITH fields AS (
    SELECT *, {json_field("doc", "amount")} AS amount, {json_field("doc", "type")} AS type, {json_field("doc", "alert")} AS alert
    FROM {documents("payments.events", "transfers.events", "alerts.suspect")}
)
SELECT topic, kafka_partition, kafka_offset, violation
FROM fields, unnest([
    CASE WHEN doc IS NULL THEN 'not_object' END,
    CASE WHEN json_type(amount) NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'amount' END,
    CASE WHEN json_type(type) <> 'VARCHAR'
           OR topic = 'payments.events' AND (type ->> '$') <> 'payment'
           OR topic = 'transfers.events' AND (type ->> '$') <> 'transfer' THEN 'type' END,
    CASE WHEN topic = 'alerts.suspect' AND json_type(alert) <> 'VARCHAR' THEN 'alert' END
]) AS found(violation)
WHERE violation IS NOT NULL
"""

TOPIC_FIELD_PROFILE = f"""
WITH entries AS (
    SELECT topic, kafka_partition, kafka_offset, record_ts, unnest(json_keys(doc)) AS field_name,
           unnest(json_extract(doc, '$.*')) AS value, generate_subscripts(json_keys(doc), 1) AS place
    FROM {documents()}
), last_entries AS (
    SELECT * FROM entries
    QUALIFY place = max(place) OVER (PARTITION BY topic, kafka_partition, kafka_offset, field_name)
)
SELECT topic, field_name,
       CASE WHEN json_type(value) IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'number'
            WHEN json_type(value) = 'VARCHAR' THEN 'string' ELSE lower(json_type(value)) END AS json_type,
       count(*) AS records, min(record_ts) AS first_seen, max(record_ts) AS last_seen
FROM last_entries GROUP BY ALL
"""

TOPIC_ORDER_AUDIT = """
WITH offsets AS (
    SELECT topic, kafka_partition, kafka_offset, epoch_us(record_ts) AS instant, count(*) AS deliveries
    FROM topic_records GROUP BY ALL
), delays AS (
    SELECT *, max(instant) OVER (PARTITION BY topic, kafka_partition ORDER BY kafka_offset) - instant AS lateness
    FROM offsets
)
SELECT topic, kafka_partition, count(*) AS records, sum(deliveries - 1)::BIGINT AS redelivered,
       max(kafka_offset) - min(kafka_offset) + 1 - count(*) AS skipped_offsets,
       count(*) FILTER (lateness > 0) AS late_records, max(lateness) // 1000 AS max_lateness_ms
FROM delays GROUP BY topic, kafka_partition
"""

CONSUMER_LAG = f"""
WITH produced AS (
    SELECT kafka_partition, max(kafka_offset) AS newest_offset FROM {records("alerts.suspect")} GROUP BY ALL
), consumed AS (SELECT kafka_partition, max(kafka_offset) AS stored_offset FROM alerts GROUP BY ALL)
SELECT *, newest_offset - coalesce(stored_offset, -1) AS lag, lag > 100 AS over_limit
FROM produced LEFT JOIN consumed USING (kafka_partition)
"""

CONSUMER_LAG_TIMELINE = f"""
WITH produced AS {records("alerts.suspect")},
extents AS (
    SELECT kafka_partition, {floor_time("min(record_ts)", 3600)} AS first_hour, max(max(record_ts)) OVER () AS last_ts
    FROM produced GROUP BY kafka_partition
), hours AS (
    SELECT kafka_partition, unnest(generate_series(first_hour, last_ts, INTERVAL 1 HOUR)) AS hour_start FROM extents
), offsets AS (
    SELECT *,
           (SELECT max(kafka_offset) FROM produced p
            WHERE p.kafka_partition = hours.kafka_partition AND record_ts < hour_start + INTERVAL 1 HOUR
           ) AS newest_offset,
           (SELECT max(kafka_offset) FROM alerts a
            WHERE a.kafka_partition = hours.kafka_partition AND created_at < hour_start + INTERVAL 1 HOUR
           ) AS stored_offset
    FROM hours
)
SELECT *, newest_offset - coalesce(stored_offset, -1) AS lag, lag > 100 AS over_limit FROM offsets
"""

DETECTOR_PROGRESS_STREAM = f"""
WITH portioned AS (
    SELECT *, {leading_json("record_value")} AS doc, max(kafka_offset) OVER own AS newest_offset,
           (4 * (row_number() OVER (own ORDER BY kafka_offset) - 1) // count(*) OVER own)::INT AS batch_no
    FROM (SELECT DISTINCT * FROM arriving_records WHERE topic IN ('payments.events', 'transfers.events'))
    WINDOW own AS (PARTITION BY topic, kafka_partition)
)
SELECT batch_no, topic, kafka_partition, count(*) AS records_read, count(*) - count(doc) AS invalid_records,
       count(*) FILTER ({decimal_number(text_field("doc", "amount"))} >= 10000) AS alerts,
       max(kafka_offset) AS last_offset, max(newest_offset) - last_offset AS lag, lag > 100 AS over_limit
FROM portioned GROUP BY batch_no, topic, kafka_partition
"""

EXPIRING_EVENT_DEDUPE_STREAM = """
WITH clocked AS (
    SELECT *, max(record_ts) OVER (PARTITION BY topic, kafka_partition ORDER BY kafka_offset) AS clock,
           max(record_ts) OVER earlier_copies AS newest_copy, clock - INTERVAL 10 MINUTE AS cut_off
    FROM (SELECT DISTINCT * FROM arriving_records)
    WINDOW earlier_copies AS (
        PARTITION BY topic, kafka_partition, record_key, record_value
        ORDER BY kafka_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT topic, kafka_partition, kafka_offset, record_key, record_ts,
       CASE WHEN record_ts < cut_off THEN 'late'
            WHEN record_key IS NOT NULL AND newest_copy >= cut_off THEN 'duplicate' ELSE 'passed' END AS outcome
FROM clocked
"""
