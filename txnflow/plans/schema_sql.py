"""DuckDB SQL equivalents of the queries in ``plans.schema``."""

FOREIGN_KEY_ORPHANS = """
SELECT 'message_conversation' AS relation, id AS row_id, conversation_id::VARCHAR AS missing_key
FROM chat_messages WHERE conversation_id NOT IN (SELECT id FROM chat_conversations)
UNION ALL
SELECT 'message_sender', id, sender FROM chat_messages WHERE sender NOT IN (SELECT id FROM app_users)
UNION ALL
SELECT 'alert_event', id, event_id FROM alerts
WHERE event_id IS NOT NULL AND event_id NOT IN (SELECT id FROM payments UNION SELECT id FROM transfers)
"""

DUPLICATE_KEYS = """
SELECT key_name, value_1, value_2, count(*) AS row_count, min(id) AS first_id
FROM (
    SELECT 'alert_event' AS key_name, event_id AS value_1, '' AS value_2, id FROM alerts
    UNION ALL SELECT 'alert_position', kafka_partition::VARCHAR, kafka_offset::VARCHAR, id FROM alerts
    UNION ALL SELECT 'outbox_aggregate', aggregate_type, aggregate_id, id FROM outbox
)
WHERE value_1 IS NOT NULL AND value_2 IS NOT NULL GROUP BY ALL HAVING count(*) > 1
"""

ROW_CONSTRAINT_VIOLATIONS = """
WITH cells(table_name, row_id, column_name, value, required, longest) AS (
    SELECT 'payments', id, unnest(['id', 'type', 'currency', 'account_id']),
           unnest([id, type, currency, account_id]), false, unnest([100, 100, 10, 100])
    FROM payments
    UNION ALL
    SELECT 'transfers', id, unnest(['id', 'type', 'from_account', 'to_account']),
           unnest([id, type, from_account, to_account]), false, 100
    FROM transfers
    UNION ALL
    SELECT 'outbox', id::VARCHAR, unnest(['aggregate_type', 'aggregate_id', 'type', 'sent']),
           unnest([aggregate_type, aggregate_id, type, sent::VARCHAR]), unnest([false, false, false, true]),
           unnest([100, 100, 200, NULL])
    FROM outbox
    UNION ALL
    SELECT 'app_users', id, unnest(['role', 'first_name', 'last_name']), unnest([role, first_name, last_name]),
           true, unnest([50, 100, 100])
    FROM app_users
    UNION ALL
    SELECT 'chat_conversations', id::VARCHAR, 'type', type, true, NULL FROM chat_conversations
)
SELECT table_name, row_id, column_name,
       CASE WHEN required AND value IS NULL THEN 'not_null' WHEN length(value) > longest THEN 'max_length'
            WHEN table_name = 'chat_conversations' AND value NOT IN ('chat', 'support', 'appointment', 'followup')
            THEN 'enum' END AS rule
FROM cells WHERE rule IS NOT NULL
"""

ALERTS_SCHEMA_MIGRATION = """
SELECT id, event_id, alert_type, source_type, fitted AS amount, payload, 'alerts.suspect' AS kafka_topic,
       kafka_partition::BIGINT AS kafka_partition, kafka_offset, created_at, NULL::VARCHAR AS test,
       CASE WHEN old.amount IS NOT NULL AND fitted IS NULL THEN 'amount' END AS failed_column
FROM (SELECT *, try_cast(try_cast(amount::VARCHAR AS DECIMAL(28, 2)) AS DECIMAL(10, 2)) AS fitted FROM alerts) old
"""
