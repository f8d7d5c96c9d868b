"""Transformations for inbound chat messages, published chat events and conversation history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnflow.functions.ids import id_for_request
from txnflow.functions.json_text import JsonSchema, as_integer, as_scalar_text, as_text
from txnflow.functions.times import parse_iso_local_timestamp, utc_text
from txnflow.operators.ordering import with_running_aggregates, with_sequence
from txnflow.operators.skew import top_n_per_key, join_lookup
from txnflow.sources.catalog import CHAT_TOPIC, POSITION

CHAT_ROUTE = "SEND /chat"
# Valid chat event types.
EVENT_TYPES = ("CHAT", "JOIN", "LEAVE")
DEFAULT_EVENT_TYPE = "CHAT"
NEW_CONVERSATION_TYPE = "chat"

CHAT_EVENT_SCHEMA = JsonSchema(
    "content string, sender string, type string, conversationId string, sentAt string",
    typed=("content", "sender", "conversationId"),
)


def parse_chat_requests(requests: DataFrame) -> DataFrame:
    """Parse chat request bodies into columns and set a rejection ``reason`` on invalid requests."""
    message = F.col("message")
    fields = {
        "content": as_text(message["content"]),
        "sender": as_text(message["sender"]),
        "type": F.when(message["type"].isin(*EVENT_TYPES), message["type"]).otherwise(
            DEFAULT_EVENT_TYPE
        ),
        "named_conversation_id": as_integer(message["conversationId"]),
    }
    reason = F.when(message.isNull(), "malformed").when(
        F.isnull("content") | F.isnull("sender"), "missing_field"
    )
    return (
        requests.filter(F.col("route") == CHAT_ROUTE)
        .withColumn("message", CHAT_EVENT_SCHEMA.parse("body"))
        .withColumns(fields)
        .select(
            "request_id",
            "body",
            F.col("received_at").alias("sent_at"),
            *fields,
            reason.alias("reason"),
        )
    )


def resolve_conversations(
    inbound: DataFrame,
    conversations: DataFrame,
    conversation_id_base: int,
    message_id_base: int,
) -> DataFrame:
    """Assign a ``message_id`` and ``conversation_id`` to each accepted message.

    A message that matches no existing conversation creates its own, even if other messages reference the same unknown
    id. Its ``known_conversation_id`` is null. Generated ids are greater than the corresponding id base.
    """
    existing_ids = conversations.selectExpr(
        "id AS named_conversation_id", "id AS known_conversation_id"
    )
    request_id = F.col("request_id")
    return join_lookup(
        inbound.filter(F.isnull("reason")),
        existing_ids,
        ["named_conversation_id"],
        "left",
    ).select(
        request_id,
        id_for_request(request_id, message_id_base).alias("message_id"),
        F.coalesce(
            "known_conversation_id", id_for_request(request_id, conversation_id_base)
        ).alias("conversation_id"),
        "known_conversation_id",
        "content",
        "sender",
        "type",
        "sent_at",
    )


def to_new_conversation_rows(resolved: DataFrame) -> DataFrame:
    """Build table rows for the conversations created by ``resolve_conversations``."""
    return resolved.filter(F.isnull("known_conversation_id")).select(
        F.col("conversation_id").alias("id"),
        F.lit(NEW_CONVERSATION_TYPE).alias("type"),
        F.col("sent_at").alias("created_at"),
    )


def to_chat_events(resolved: DataFrame) -> DataFrame:
    """Build a record to publish for each message. The payload includes the event type, which the table omits."""
    event = F.struct(
        "content",
        "sender",
        "type",
        F.col("conversation_id").alias("conversationId"),
        F.translate(utc_text("sent_at"), " ", "T").alias("sentAt"),
    )
    return resolved.select(
        F.lit(CHAT_TOPIC).alias("topic"),
        F.lit(None).cast("string").alias("record_key"),
        F.to_json(event).alias("record_value"),
        F.col("sent_at").alias("record_ts"),
        F.col("message_id").cast("string").alias("origin"),
    )


def to_chat_feed(records: DataFrame) -> DataFrame:
    """Build the public feed of all conversations from chat events whose type is valid or null."""
    event = F.col("event")
    return (
        records.withColumn("event", CHAT_EVENT_SCHEMA.parse("record_value"))
        .filter(
            event.isNotNull()
            & (event["type"].isNull() | event["type"].isin(*EVENT_TYPES))
        )
        .select(
            *POSITION,
            as_scalar_text(event["content"]).alias("content"),
            as_scalar_text(event["sender"]).alias("sender"),
            "event.type",
            as_integer(event["conversationId"]).alias("conversation_id"),
            parse_iso_local_timestamp(event["sentAt"]).alias("sent_at"),
        )
    )


def get_conversation_history(
    messages: DataFrame, conversations: DataFrame
) -> DataFrame:
    """Return the messages in ``conversations``, numbered by send time within each conversation."""
    ordered = with_sequence(messages, ["conversation_id", "sent_at", "id"])
    numbered = with_running_aggregates(
        ordered, ["conversation_id"], sums={"earlier": F.lit(1)}
    )
    creation_times = conversations.selectExpr(
        "id AS conversation_id", "created_at AS conversation_created_at"
    )
    return join_lookup(numbered, creation_times, ["conversation_id"]).selectExpr(
        "id AS message_id",
        "conversation_id",
        "earlier + 1 AS position",
        "content",
        "sender",
        "sent_at",
        "conversation_created_at",
    )


def list_conversations(conversations: DataFrame, messages: DataFrame) -> DataFrame:
    """Return every conversation with its message count, distinct sender count and latest message."""
    counts = messages.groupBy(F.col("conversation_id").alias("id")).agg(
        F.count("*").alias("messages"), F.count_distinct("sender").alias("senders")
    )
    latest = top_n_per_key(
        messages, ["conversation_id"], [F.desc("sent_at"), F.desc("id")]
    ).selectExpr(
        "conversation_id AS id",
        "sent_at AS last_sent_at",
        "sender AS last_sender",
        "content AS last_content",
    )
    summaries = (
        conversations.select("id", "created_at")
        .join(counts, "id", "left")
        .join(latest, "id", "left")
    )
    return summaries.fillna({"messages": 0, "senders": 0})
