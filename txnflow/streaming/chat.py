"""Store inbound chat messages and project chat events into the public feed."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txnflow.operators import chat
from txnflow.sources.caching import cached
from txnflow.sources.catalog import (
    API_REQUESTS,
    CHAT_TOPIC,
    CONVERSATIONS,
    MESSAGES,
    POSITION,
)
from txnflow.sources.concurrency import concurrently
from txnflow.sources.sequences import bootstrap_table
from txnflow.sources.store import Store
from txnflow.sources.table import Table
from txnflow.sources.topics import Producer, publish, stream_topics
from txnflow.streaming.runner import run_stream

REJECTED_MESSAGES = Table(
    "chat_rejected",
    "request_id bigint, reason string, body string",
    key=("request_id",),
)
RECEIPTS = Table(
    "chat_receipts",
    "request_id bigint, message_id bigint, conversation_id bigint, known_conversation_id bigint,"
    " content string, sender string, type string, sent_at timestamp",
    key=("request_id",),
)
FEED = Table(
    "chat_feed",
    "kafka_partition int, kafka_offset bigint, content string, sender string, type string,"
    " conversation_id bigint, sent_at timestamp",
    key=POSITION,
)


def ingest_chat(
    source: Store, output: Store, *, every: timedelta | None = None
) -> StreamingQuery:
    """Store and publish each inbound message, creating a conversation unless it references an existing one.

    A request's receipt is written last, so it confirms that all of these steps completed.
    """
    conversation_id_floor = bootstrap_table(CONVERSATIONS, source, output)
    message_id_floor = bootstrap_table(MESSAGES, source, output)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Exclude conversations created by this job, otherwise results would depend on batch boundaries.
        existing_conversations = source.read(CONVERSATIONS).filter(
            F.col("id") <= conversation_id_floor
        )
        resolved = chat.resolve_conversations(
            batch_df, existing_conversations, conversation_id_floor, message_id_floor
        )
        with cached(batch_df), cached(resolved):
            with concurrently(output.spark) as submit:
                submit(
                    output.append,
                    REJECTED_MESSAGES,
                    batch_df.filter(F.isnotnull("reason")),
                )
                submit(
                    output.append,
                    CONVERSATIONS,
                    chat.to_new_conversation_rows(resolved),
                )
                submit(
                    output.append,
                    MESSAGES,
                    resolved.withColumnRenamed("message_id", "id"),
                )
                submit(
                    publish,
                    output,
                    Producer.CHAT_INGEST,
                    chat.to_chat_events(resolved),
                    batch_id,
                )
            output.append(RECEIPTS, resolved)

    return run_stream(
        "ingest_chat",
        chat.parse_chat_requests(source.stream(API_REQUESTS)),
        process_batch,
        output,
        every,
    )


def feed_chat(
    source: Store, output: Store, *, every: timedelta | None = None
) -> StreamingQuery:
    """Append every parseable chat event to the shared public feed."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        output.append(FEED, batch_df.distinct())

    return run_stream(
        "feed_chat",
        chat.to_chat_feed(stream_topics(source, [CHAT_TOPIC])),
        process_batch,
        output,
        every,
    )
