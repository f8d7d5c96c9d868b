"""Queries for publishing, repairing and auditing the outbox."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnflow.jobs import outbox as jobs
from txnflow.operators.audits import (
    audit_delivery,
    audit_dual_writes,
    compute_publish_delays,
)
from txnflow.operators.ordering import with_running_aggregates
from txnflow.operators.outbox import PAGE_SIZE, get_pending_page
from txnflow.operators.skew import union_all
from txnflow.plans.inputs import read_money_events
from txnflow.sources.catalog import MONEY_TOPICS, OUTBOX, POSITION
from txnflow.sources.store import Store
from txnflow.sources.topics import (
    NUM_PARTITIONS,
    PUBLISHED_RECORDS,
    read_topics,
    with_origin_position,
)
from txnflow.streaming import outbox as streams

_RECORD_COLUMNS = ("bigint(origin) AS id", "topic", "record_key", "record_value")


def outbox_relay_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relay pending outbox rows and return each as a topic record with its publish status."""
    output = Store.scratch(spark)
    streams.relay_outbox(Store(spark, data_dir), output, every=None)
    handled = output.read_if_any(streams.RELAYED_OUTBOX).filter("handled")
    published = output.read_if_any(PUBLISHED_RECORDS).selectExpr(
        *_RECORD_COLUMNS, "true AS sent"
    )
    return published.union(
        handled.filter("NOT sent").select(
            "id", "type", "aggregate_id", "payload", "sent"
        )
    )


def outbox_ordered_replay(
    spark: SparkSession, data_dir: str, *, partitions: int = NUM_PARTITIONS
) -> DataFrame:
    """Rebuild the topics from the full outbox and return the records with a sequence number per topic and key."""
    output = Store.scratch(spark)
    jobs.replay_outbox(Store(spark, data_dir), output, partitions=partitions)
    records = output.read(PUBLISHED_RECORDS).selectExpr(*_RECORD_COLUMNS, *POSITION)
    keyed = records.filter(F.isnotnull("record_key"))
    with_counts = with_running_aggregates(
        keyed, ["topic", "record_key"], "kafka_offset", sums={"before": F.lit(1)}
    )
    with_positions = with_counts.select(
        *records.columns, (F.col("before") + 1).alias("key_position")
    )
    return union_all([with_positions, records.filter(F.isnull("record_key"))])


def outbox_change_router_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records published for CDC inserts, with the partition and offset of each source change event."""
    output = Store.scratch(spark)
    streams.route_outbox_changes(Store(spark, data_dir), output)
    return with_origin_position(output.read_if_any(PUBLISHED_RECORDS)).selectExpr(
        *POSITION,
        "bigint(headers.outboxId) AS outbox_id",
        "topic",
        "record_key",
        "record_value"
    )


def outbox_change_merge_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outbox replica after applying all CDC inserts, updates and deletes."""
    output = Store.scratch(spark)
    streams.replicate_outbox(Store(spark, data_dir), output)
    return streams.read_replica(output)


def outbox_sent_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill null ``sent`` values and return the outbox with repaired rows flagged."""
    output = Store.scratch(spark)
    jobs.backfill_sent(Store(spark, data_dir), output)
    return output.read(jobs.REPAIRED_OUTBOX)


def outbox_mark_sent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark confirmed deliveries as sent, then return each outbox row's ``sent`` flag and whether it changed."""
    output = Store.scratch(spark)
    jobs.mark_delivered(Store(spark, data_dir), output)
    marked = output.read(jobs.MARKED_SENT).withColumn("changed", F.lit(True))
    return (
        output.read(OUTBOX)
        .join(marked, "id", "left")
        .select("id", "sent", F.isnotnull("changed").alias("changed"))
    )


def outbox_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outbox rows retained after cleanup, with the reason each cannot be deleted yet."""
    output = Store.scratch(spark)
    jobs.clean_outbox(Store(spark, data_dir), output)
    return output.read(jobs.CLEANED_OUTBOX)


def pending_outbox_page(
    spark: SparkSession, data_dir: str, *, size: int = PAGE_SIZE, page: int = 0
) -> DataFrame:
    """Return one page of unsent outbox rows, paginated from oldest to newest."""
    pending = get_pending_page(Store(spark, data_dir).read(OUTBOX), size, page)
    return pending.select(
        "id",
        "position",
        "aggregate_type",
        "aggregate_id",
        "type",
        "payload",
        "created_at",
    )


def dual_write_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments and transfers with no outbox row, and outbox rows with no matching event."""
    store = Store(spark, data_dir)
    return audit_dual_writes(read_money_events(store), store.read(OUTBOX))


def outbox_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per event, whether outbox rows marked as sent were delivered to their topic exactly once."""
    store = Store(spark, data_dir)
    return audit_delivery(store.read(OUTBOX), read_topics(store, MONEY_TOPICS))


def outbox_publish_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return queued and published event counts and publish latency per topic and hour."""
    store = Store(spark, data_dir)
    return compute_publish_delays(store.read(OUTBOX), read_topics(store))
