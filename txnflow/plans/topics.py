"""Queries on topic content, record ordering and consumer progress."""

from collections.abc import Callable
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnflow.functions.money import ALERT_THRESHOLD
from txnflow.operators import topic_health
from txnflow.operators.copies import DEDUPE_HORIZON
from txnflow.operators.topic_health import LAG_LIMIT
from txnflow.plans.inputs import REPLAY_POLL_INTERVAL, with_incoming_records
from txnflow.sources.catalog import ALERTS, ALERTS_TOPIC, MONEY_TOPICS, TOPIC_RECORDS
from txnflow.sources.deliveries import DELIVERY_COLUMN, MicroBatchFeeder
from txnflow.sources.store import Store
from txnflow.sources.topics import read_topics
from txnflow.streaming.dedupe import drop_recent_copies, read_outcomes
from txnflow.streaming.detector import DETECTOR_PROGRESS, monitor_detector


def alert_topic_replay(
    spark: SparkSession, data_dir: str, *, topic: str = ALERTS_TOPIC
) -> DataFrame:
    """Replay all records of a topic from its earliest offset."""
    return topic_health.replay_topic(read_topics(Store(spark, data_dir), [topic]))


def topic_contract_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records that violate their topic's message contract."""
    return topic_health.find_contract_violations(
        read_topics(Store(spark, data_dir), list(topic_health.MESSAGE_CONTRACTS))
    )


def topic_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON fields and types in each topic."""
    return topic_health.profile_fields(read_topics(Store(spark, data_dir)))


def topic_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report redeliveries, offset gaps and out-of-order timestamps per topic partition."""
    return topic_health.audit_record_order(read_topics(Store(spark, data_dir)))


def consumer_lag(
    spark: SparkSession, data_dir: str, *, limit: int = LAG_LIMIT
) -> DataFrame:
    """Return the offset lag between the alert topic and the stored alerts for each partition."""
    store = Store(spark, data_dir)
    return topic_health.compute_consumer_lag(
        read_topics(store, [ALERTS_TOPIC]), store.read(ALERTS), limit
    )


def consumer_lag_timeline(
    spark: SparkSession, data_dir: str, *, limit: int = LAG_LIMIT
) -> DataFrame:
    """Return the offset lag between the alert topic and the stored alerts at the end of each hour."""
    store = Store(spark, data_dir)
    return topic_health.compute_hourly_lag(
        read_topics(store, [ALERTS_TOPIC]), store.read(ALERTS), limit
    )


def detector_progress_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = 4,
    threshold: float = ALERT_THRESHOLD,
    limit: int = LAG_LIMIT
) -> DataFrame:
    """Return the detector's progress metrics per micro-batch and partition as it consumes the incoming records."""
    backlog = with_incoming_records(Store(spark, data_dir))
    output = Store.scratch(spark)
    job = partial(
        monitor_detector,
        output=output,
        threshold=threshold,
        lag_limit=limit,
        upstream=backlog,
    )
    batch_ids = F.lit(
        _replay_in_batches(read_topics(backlog, MONEY_TOPICS), batches, job)
    ).cast("array<int>")
    progress = output.read_if_any(DETECTOR_PROGRESS).withColumn(
        "batch", F.get(batch_ids, F.col("batch").cast("int"))
    )
    return progress.withColumnRenamed("batch", "batch_no").drop(
        "waiting_records", "duration_ms"
    )


def expiring_event_dedupe_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = 3,
    horizon: timedelta = DEDUPE_HORIZON
) -> DataFrame:
    """Classify each incoming record as passed, duplicate (within ``horizon``) or late (older than ``horizon``)."""
    output = Store.scratch(spark)
    job = partial(drop_recent_copies, output=output, topics=(), horizon=horizon)
    _replay_in_batches(
        read_topics(with_incoming_records(Store(spark, data_dir))), batches, job
    )
    return read_outcomes(output).drop("record_value")


def _replay_in_batches(
    records: DataFrame, num_batches: int, job: Callable
) -> list[int]:
    """Split each topic partition evenly into batches, stream them to ``job`` and return the non-empty batches' ids."""
    batched_df = topic_health.with_chunk_index(records, num_batches).withColumnRenamed(
        "portion", DELIVERY_COLUMN
    )
    feeder = MicroBatchFeeder(records.sparkSession, {TOPIC_RECORDS: batched_df})
    query = job(feeder.inbox, every=REPLAY_POLL_INTERVAL)
    try:
        for batch_id in feeder.numbers:
            feeder.hand_over(batch_id, query)
    finally:
        query.stop()
    return feeder.numbers
