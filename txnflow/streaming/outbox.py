"""Streaming jobs that publish the outbox, by polling or change data capture (CDC), and maintain a replica of it."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txnflow.operators import change_feed
from txnflow.operators.outbox import (
    QUEUE_ORDER,
    mark_relayed,
    has_topic,
    is_pending,
    route_outbox,
)
from txnflow.sources.caching import cached
from txnflow.sources.catalog import CHANGES_TOPIC, OUTBOX, POSITION, TOPIC_RECORDS
from txnflow.sources.parquet import few_keys, prefilter_by_keys
from txnflow.sources.snapshots import read_latest_rows, record_changes
from txnflow.sources.store import Store
from txnflow.sources.table import Table
from txnflow.sources.topics import Producer, publish, record_origin, stream_topics
from txnflow.streaming.runner import run_stream

RELAY_INTERVAL = timedelta(seconds=10)
_CHANGE_POSITION = "struct<kafka_offset: bigint, kafka_partition: int>"

RELAYED_OUTBOX = replace(
    OUTBOX, name="relayed_outbox", schema=f"{OUTBOX.schema}, handled boolean"
)
REPLICA = Table(
    "outbox_replica",
    f"{OUTBOX.schema}, last_change {_CHANGE_POSITION}, deleted boolean",
    OUTBOX.key,
    sought_by="id",
)
MALFORMED_ENVELOPES = Table("broken_envelopes", TOPIC_RECORDS.schema, key=POSITION)


def relay_outbox(
    source: Store, output: Store, *, every: timedelta | None = RELAY_INTERVAL
) -> StreamingQuery:
    """Publish pending outbox rows to their topics, and write the outbox with those rows marked as sent.

    A row without a topic stays pending and does not block other rows. It is published once a corrected version arrives.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            publish(
                output,
                Producer.OUTBOX_RELAY,
                route_outbox(batch_df.filter(is_pending())),
                batch_id,
                QUEUE_ORDER,
            )
            relayed = mark_relayed(batch_df)
            if output.has(RELAYED_OUTBOX):
                updates = relayed.join(
                    output.read_near(RELAYED_OUTBOX, batch_df), "id", "left_semi"
                )
                record_changes(output, RELAYED_OUTBOX, updates, batch_id)
            output.append(RELAYED_OUTBOX, relayed)

    metrics = F.count("*").alias("read"), F.count_if(is_pending() & has_topic()).alias(
        "published"
    )
    outbox_stream = source.stream(OUTBOX).observe("outbox", *metrics)
    return run_stream(
        "relay_outbox",
        outbox_stream,
        process_batch,
        output,
        every,
        snapshots=[RELAYED_OUTBOX],
    )


def route_outbox_changes(
    source: Store, output: Store, *, every: timedelta | None = None
) -> StreamingQuery:
    """Publish each insert in the change feed to the row's target topic, with the row's IDs as headers."""
    routed = change_feed.route_inserts(
        change_feed.parse_changes(stream_topics(source, [CHANGES_TOPIC]))
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        records = batch_df.dropDuplicates(list(POSITION)).withColumn(
            "origin", record_origin(F.lit(CHANGES_TOPIC))
        )
        publish(
            output, Producer.CHANGE_ROUTER, records, batch_id, order=["kafka_offset"]
        )

    return run_stream("route_outbox_changes", routed, process_batch, output, every)


def replicate_outbox(
    source: Store, output: Store, *, every: timedelta | None = None
) -> StreamingQuery:
    """Bootstrap a replica from the outbox export and merge in the change feed, quarantining malformed envelopes."""
    if not output.has(REPLICA):
        cdc_defaults = {
            "last_change": F.lit(None).cast(_CHANGE_POSITION),
            "deleted": F.lit(False),
        }
        output.replace(REPLICA, source.read(OUTBOX).withColumns(cdc_defaults))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(change_feed.parse_changes(batch_df.distinct())) as changes:
            # A null value is the tombstone that follows a delete, not a malformed envelope.
            is_malformed = change_feed.changed_id().isNull() & F.isnotnull(
                "record_value"
            )
            output.append(MALFORMED_ENVELOPES, changes.filter(is_malformed))
            current = prefilter_by_keys(
                read_latest_rows(output, REPLICA),
                "id",
                few_keys(changes.select(change_feed.changed_id())),
            )
            record_changes(
                output, REPLICA, change_feed.merge_changes(current, changes), batch_id
            )

    change_stream = stream_topics(source, [CHANGES_TOPIC])
    return run_stream(
        "replicate_outbox",
        change_stream,
        process_batch,
        output,
        every,
        snapshots=[REPLICA],
    )


def read_replica(store: Store) -> DataFrame:
    """Return the current, non-deleted rows of the replica that ``replicate_outbox`` maintains in ``store``."""
    return (
        read_latest_rows(store, REPLICA)
        .filter(~F.col("deleted"))
        .select(OUTBOX.columns)
    )
