"""Queries on chat messages and conversations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnflow.jobs.lookups import messages_by_conversation, store_messages
from txnflow.operators import chat
from txnflow.sources.catalog import CONVERSATIONS, MESSAGES
from txnflow.sources.store import Store
from txnflow.streaming import chat as streams


def chat_message_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each accepted chat request with its stored message and conversation."""
    output = Store.scratch(spark)
    streams.ingest_chat(Store(spark, data_dir), output)
    return output.read_if_any(streams.RECEIPTS)


def chat_public_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the public feed of all chat events."""
    output = Store.scratch(spark)
    streams.feed_chat(Store(spark, data_dir), output)
    return output.read_if_any(streams.FEED)


def conversation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation's messages, numbered in the order they were sent."""
    store = Store(spark, data_dir)
    return chat.get_conversation_history(
        store.read(MESSAGES), store.read(CONVERSATIONS)
    )


def stored_conversation_messages(
    spark: SparkSession, data_dir: str, *, kind: str = "support"
) -> DataFrame:
    """Return the messages in conversations of type ``kind``, using a lookup table keyed by conversation."""
    source = Store(spark, data_dir)
    output = Store.scratch(spark)
    store_messages(source, output)
    filtered = source.read(CONVERSATIONS).filter(F.col("type") == kind)
    conversations = filtered.selectExpr(
        "id AS conversation_id", "created_at AS conversation_created_at"
    )
    return (
        messages_by_conversation(output)
        .join(conversations)
        .withColumnRenamed("id", "message_id")
    )


def conversation_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all conversations with their message count and latest message."""
    store = Store(spark, data_dir)
    return chat.list_conversations(store.read(CONVERSATIONS), store.read(MESSAGES))
