"""DuckDB reference SQL for ``plans.chat``."""

from txnflow.plans.sql_parts import (
    request_bodies,
    integer_field,
    iso_timestamp,
    json_object,
    records,
    text_field,
)

_MESSAGE_FIELDS = f"""
    {text_field("doc", "content")} AS content, {text_field("doc", "sender")} AS sender,
    {text_field("doc", "type")} AS type, {integer_field("doc", "conversationId")} AS conversation_id"""

CHAT_MESSAGE_INGEST_STREAM = f"""
WITH inbound AS (
    SELECT request_id, received_at, if(request_id >= 0, 2 * request_id + 1, -2 * request_id) AS step, {_MESSAGE_FIELDS}
    FROM {request_bodies("SEND /chat")}
)
SELECT request_id, (SELECT greatest(max(id), 0) FROM chat_messages) + step AS message_id,
       coalesce(known.id, (SELECT greatest(max(id), 0) FROM chat_conversations) + step) AS conversation_id,
       known.id AS known_conversation_id, content, sender,
       if(inbound.type IN ('JOIN', 'LEAVE'), inbound.type, 'CHAT') AS type, received_at AS sent_at
FROM inbound LEFT JOIN chat_conversations known ON known.id = inbound.conversation_id
WHERE content IS NOT NULL AND sender IS NOT NULL
"""

CHAT_PUBLIC_FEED_STREAM = f"""
SELECT kafka_partition, kafka_offset, {_MESSAGE_FIELDS}, {iso_timestamp(text_field("doc", "sentAt"))} AS sent_at
FROM (SELECT *, {json_object("record_value")} AS doc FROM {records("chat.messages")})
WHERE doc IS NOT NULL AND coalesce(type, 'CHAT') IN ('CHAT', 'JOIN', 'LEAVE')
"""

CONVERSATION_HISTORY = """
SELECT m.id AS message_id, conversation_id,
       row_number() OVER (PARTITION BY conversation_id ORDER BY sent_at, m.id) AS position,
       content, sender, sent_at, c.created_at AS conversation_created_at
FROM chat_messages m JOIN chat_conversations c ON c.id = conversation_id
"""

CONVERSATION_LIST = """
SELECT c.id, created_at, count(m.id) AS messages, count(DISTINCT sender) AS senders, max(sent_at) AS last_sent_at,
       last(sender ORDER BY sent_at, m.id) AS last_sender, last(content ORDER BY sent_at, m.id) AS last_content
FROM chat_conversations c LEFT JOIN chat_messages m ON c.id = conversation_id GROUP BY c.id, created_at
"""

STORED_CONVERSATION_MESSAGES = """
SELECT m.id AS message_id, content, sender, sent_at, conversation_id, c.created_at AS conversation_created_at
FROM chat_messages m JOIN chat_conversations c ON c.id = conversation_id WHERE c.type = 'support'
"""
