"""DuckDB SQL equivalents of the queries in ``plans.outbox``."""

from txnflow.plans.sql_parts import (
    OUTBOX_CHANGE_EVENTS,
    MONEY_EVENTS,
    floor_time,
    integer_field,
    iso_timestamp,
    records,
    text_field,
    typed_field,
)

_IS_DELIVERED = """EXISTS (
    SELECT 1 FROM topic_records r
    WHERE r.topic = outbox.type AND r.record_key = outbox.aggregate_id AND r.record_value = outbox.payload
)"""

OUTBOX_RELAY_STREAM = """
SELECT id, type AS topic, aggregate_id AS record_key, payload AS record_value, coalesce(type, '') <> '' AS sent
FROM outbox WHERE NOT outbox.sent
"""

OUTBOX_CHANGE_ROUTER_STREAM = f"""
SELECT kafka_partition, kafka_offset,
       {integer_field("new_row", "id")} AS outbox_id,
       {text_field("new_row", "type")} AS topic,
       {text_field("new_row", "aggregate_id")} AS record_key,
       {typed_field("new_row", "payload", "VARCHAR")} AS record_value
FROM {OUTBOX_CHANGE_EVENTS} WHERE op IN ('c', 'r') AND topic <> ''
"""

OUTBOX_CHANGE_MERGE_STREAM = f"""
WITH changes AS (
    SELECT *, CASE WHEN op IN ('c', 'r', 'u') THEN {integer_field("new_row", "id")}
                   WHEN op = 'd' THEN {integer_field("old_row", "id")} END AS id
    FROM {OUTBOX_CHANGE_EVENTS}
), latest AS (
    SELECT * FROM changes WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY kafka_offset DESC, kafka_partition DESC) = 1
)
SELECT * FROM outbox ANTI JOIN latest USING (id)
UNION ALL
SELECT id,
       {text_field("new_row", "aggregate_type")},
       {text_field("new_row", "aggregate_id")},
       {text_field("new_row", "type")},
       {typed_field("new_row", "payload", "VARCHAR")},
       ({typed_field("new_row", "sent", "BOOLEAN")})::BOOLEAN,
       {iso_timestamp(text_field("new_row", "created_at"))},
       event_type
FROM latest LEFT JOIN outbox USING (id) WHERE op <> 'd'
"""

OUTBOX_SENT_BACKFILL = """
SELECT * REPLACE (coalesce(sent, false) AS sent), outbox.sent IS NULL AS repaired FROM outbox
"""

OUTBOX_MARK_SENT = f"""
SELECT id, if(delivered, true, was_sent) AS sent, delivered AND was_sent IS NOT true AS changed
FROM (SELECT id, sent AS was_sent, {_IS_DELIVERED} AS delivered FROM outbox)
"""

OUTBOX_CLEANUP = f"""
SELECT *, CASE WHEN sent THEN 'unconfirmed' WHEN NOT sent THEN 'pending' ELSE 'unknown_state' END AS kept_because
FROM outbox WHERE sent IS NOT true OR NOT {_IS_DELIVERED}
"""

PENDING_OUTBOX_PAGE = """
SELECT id, row_number() OVER (ORDER BY created_at NULLS LAST, id)::INT AS position,
       aggregate_type, aggregate_id, type, payload, created_at
FROM outbox WHERE NOT sent QUALIFY position <= 100
"""

DUAL_WRITE_AUDIT = f"""
WITH events AS {MONEY_EVENTS}
SELECT kind, e.id AS event_id, 'no_outbox_row' AS finding, 0::BIGINT AS outbox_rows
FROM events e ANTI JOIN outbox o ON o.aggregate_type = e.kind AND o.aggregate_id = e.id
WHERE e.created_at >= (SELECT min(created_at) FROM outbox WHERE sent)
UNION ALL
SELECT aggregate_type, aggregate_id, 'no_event', count(*)
FROM outbox o ANTI JOIN events e ON o.aggregate_type = e.kind AND o.aggregate_id = e.id
WHERE aggregate_type IN ('payment', 'transfer') AND aggregate_id IS NOT NULL
GROUP BY aggregate_type, aggregate_id
"""

OUTBOX_DELIVERY_AUDIT = f"""
WITH in_outbox AS (
    SELECT type AS topic, aggregate_id AS event_id, count(*) AS all_rows, count(*) FILTER (sent) AS sent_rows
    FROM outbox WHERE type IN ('payments.events', 'transfers.events') GROUP BY ALL
), on_topics AS (
    SELECT topic, record_key AS event_id, count(*) AS records
    FROM {records("payments.events", "transfers.events")} GROUP BY ALL
)
SELECT topic, event_id,
       coalesce(all_rows, 0) AS queued, coalesce(sent_rows, 0) AS marked_sent, coalesce(records, 0) AS delivered,
       CASE WHEN queued = 0 THEN 'foreign' WHEN delivered < marked_sent THEN 'lost'
            WHEN delivered > queued THEN 'duplicated' WHEN delivered > marked_sent THEN 'unmarked'
            WHEN marked_sent < queued THEN 'pending' ELSE 'ok' END AS status
FROM in_outbox FULL JOIN on_topics USING (topic, event_id) WHERE event_id IS NOT NULL
"""

OUTBOX_PUBLISH_DELAYS = f"""
WITH events AS (
    SELECT type, min(created_at) AS queued_at, epoch_us(min(record_ts)) - epoch_us(queued_at) AS waited
    FROM outbox LEFT JOIN topic_records ON topic = type AND record_key = aggregate_id
    WHERE type IS NOT NULL AND aggregate_id IS NOT NULL AND created_at IS NOT NULL GROUP BY type, aggregate_id
)
SELECT type AS topic, {floor_time("queued_at", 3600)} AS hour_start, count(*) AS queued,
       count(*) FILTER (waited >= 0) AS published, avg(waited // 1000) FILTER (waited >= 0) AS mean_delay_ms,
       max(waited // 1000) FILTER (waited >= 0) AS max_delay_ms
FROM events GROUP BY ALL
"""
