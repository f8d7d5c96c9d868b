"""Threshold detector that records per-batch progress metrics and consumer lag."""

from datetime import timedelta
from time import monotonic

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txnflow.functions.money import ALERT_THRESHOLD, is_at_least
from txnflow.operators import alerts
from txnflow.operators.skew import join_lookup
from txnflow.operators.topic_health import LAG_LIMIT
from txnflow.sources.caching import cached
from txnflow.sources.catalog import ALERTS_TOPIC, MONEY_TOPICS, TOPIC_RECORDS
from txnflow.sources.concurrency import concurrently
from txnflow.sources.scratch import materialized
from txnflow.sources.store import Store
from txnflow.sources.table import Table
from txnflow.sources.topics import (
    Producer,
    publish,
    read_topics,
    record_origin,
    stream_topics,
)
from txnflow.streaming.monitoring import STALL_TIMEOUT, with_monitoring
from txnflow.streaming.runner import run_stream

_PARTITION_KEYS = ["topic", "kafka_partition"]

# ``lag`` is measured in offsets. Offsets can have gaps, so ``waiting_records`` holds the actual pending record count.
DETECTOR_PROGRESS = Table(
    "detector_progress",
    "batch bigint, topic string, kafka_partition int, records_read bigint, invalid_records bigint, alerts bigint,"
    " last_offset bigint, lag bigint, over_limit boolean, waiting_records bigint, duration_ms bigint",
    key=("batch", *_PARTITION_KEYS),
)
RECEIPTS = Table(
    "detector_receipts",
    "topic string, kafka_partition int, kafka_offset bigint, record_ts timestamp, batch bigint",
    key=TOPIC_RECORDS.key,
    dated_by="record_ts",
)


def monitor_detector(
    source: Store,
    output: Store,
    *,
    threshold: float = ALERT_THRESHOLD,
    lag_limit: int = LAG_LIMIT,
    stall_after: timedelta = STALL_TIMEOUT,
    upstream: Store | None = None,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Publish threshold alerts and record the lag and the read, invalid and alert counts per batch and partition.

    Unlike the plain detector, this parses every record and deduplicates redeliveries. The job is flagged as stalled
    if records are pending and no batch completes within the timeout. If the source is loaded incrementally, lag is
    measured against the ``upstream`` store, which holds all the records.
    """
    output, upstream = with_monitoring(output, stall_after), upstream or source

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        start_time = monotonic()
        with cached(batch_df):
            events = materialized(_deduplicate_deliveries(output, batch_df, batch_id))
        alerts_df = alerts.to_alert_records(events.filter("alerted"))
        records = alerts_df.withColumns(
            {"origin": record_origin(F.col("topic")), "topic": F.lit(ALERTS_TOPIC)}
        )
        with concurrently(output.spark) as submit:
            submit(
                publish,
                output,
                Producer.MONITORED_DETECTOR,
                records,
                batch_id,
                ["kafka_offset"],
            )
            submit(output.append, RECEIPTS, events.withColumn("batch", F.lit(batch_id)))
            progress = materialized(
                _with_lag(materialized(_count_by_partition(events)), upstream)
            )
        status_columns = {
            "over_limit": F.col("lag") > lag_limit,
            "duration_ms": F.lit(round(1000 * (monotonic() - start_time))),
        }
        output.append_batch(
            DETECTOR_PROGRESS, progress.withColumns(status_columns), batch_id
        )

    is_alert = F.coalesce(is_at_least(F.col("amount"), threshold), F.lit(False)).alias(
        "alerted"
    )
    decoded_df = alerts.decode_events(stream_topics(source, MONEY_TOPICS))
    events = decoded_df.select(
        *TOPIC_RECORDS.key,
        "record_key",
        "record_ts",
        "valid",
        "type",
        "amount",
        is_alert,
    )
    metrics = map(
        F.expr,
        (
            "count(*) AS read",
            "count_if(NOT valid) AS rejected",
            "count_if(alerted) AS alerted",
        ),
    )
    observed_df = events.observe("records", *metrics)
    return run_stream(
        "monitor_detector",
        observed_df,
        process_batch,
        output,
        every,
        backlog=lambda: backlog(upstream, output),
    )


def backlog(upstream: Store, output: Store) -> int:
    """Count the records past the detector's last processed offset in their partition."""
    processed_offsets = (
        output.read_if_any(DETECTOR_PROGRESS)
        .groupBy(_PARTITION_KEYS)
        .agg(F.max("last_offset").alias("last_offset"))
    )
    upstream_offsets = read_topics(upstream, MONEY_TOPICS).select(*TOPIC_RECORDS.key)
    pending_df = join_lookup(
        upstream_offsets, processed_offsets, _PARTITION_KEYS, "left"
    ).filter("(kafka_offset <= last_offset) IS NOT true")
    return pending_df.distinct().count()


def _deduplicate_deliveries(
    output: Store, batch_df: DataFrame, batch_id: int
) -> DataFrame:
    if not output.has(RECEIPTS):
        return batch_df.distinct()
    prior_receipts = output.read_near(RECEIPTS, batch_df).filter(
        F.col("batch") < batch_id
    )
    return batch_df.distinct().join(prior_receipts, list(RECEIPTS.key), "left_anti")


def _count_by_partition(events: DataFrame) -> DataFrame:
    return events.groupBy(_PARTITION_KEYS).agg(
        F.count("*").alias("records_read"),
        F.count_if(~F.col("valid")).alias("invalid_records"),
        F.count_if("alerted").alias("alerts"),
        F.max("kafka_offset").alias("last_offset"),
    )


def _with_lag(partition_counts: DataFrame, upstream: Store) -> DataFrame:
    """Add per-partition lag. The minimum offset is pushed down as a literal to skip already processed files."""
    min_offset = partition_counts.agg(F.min("last_offset")).first()[0]
    upstream_offsets = (
        read_topics(upstream, MONEY_TOPICS)
        .filter(F.col("kafka_offset") > min_offset)
        .select(*TOPIC_RECORDS.key)
    )
    lag_df = (
        join_lookup(upstream_offsets, partition_counts, _PARTITION_KEYS)
        .filter("kafka_offset > last_offset")
        .groupBy(_PARTITION_KEYS)
        .agg(
            F.expr("max(kafka_offset - last_offset)"), F.count_distinct("kafka_offset")
        )
        .toDF(*_PARTITION_KEYS, "lag", "waiting_records")
    )
    return partition_counts.join(lag_df, _PARTITION_KEYS, "left").fillna(
        {"lag": 0, "waiting_records": 0}
    )
