"""Duplicate detection for republished records within a time horizon, using a watermark per Kafka partition."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnflow.functions.times import shift_timestamp
from txnflow.operators.ordering import with_running_aggregates
from txnflow.sources.scratch import materialized

DEDUPE_HORIZON = timedelta(minutes=10)
PASSED = "passed"
DUPLICATE = "duplicate"
LATE = "late"
TOPIC_PARTITION_KEY = ("topic", "kafka_partition")


def judge_copies(records: DataFrame, horizon: timedelta = DEDUPE_HORIZON) -> DataFrame:
    """Add a deduplication ``outcome`` to the distinct ``records``, as if each partition were read in offset order.

    A record's watermark is the maximum timestamp seen so far minus ``horizon``. The record is ``late`` if it is older
    than the watermark, a ``duplicate`` if an earlier record with the same non-null key and the same value is at or
    after the watermark, and otherwise ``passed``. A republished record therefore passes again once all earlier
    occurrences have expired. Skewed partitions and hot keys are scanned in parallel blocks.
    """
    ts = F.col("record_ts")
    with_max_ts = materialized(
        with_running_aggregates(
            records, TOPIC_PARTITION_KEY, "kafka_offset", maxima={"clock": ts}
        )
    )
    keyed = with_max_ts.withColumn("content", F.struct("record_key", "record_value"))
    watermark = shift_timestamp(F.greatest("clock", ts), -horizon)
    is_duplicate = F.isnotnull("record_key") & (F.col("newest_copy") >= watermark)
    outcome = (
        F.when(ts < watermark, LATE).when(is_duplicate, DUPLICATE).otherwise(PASSED)
    )
    with_last_seen = with_running_aggregates(
        keyed,
        [*TOPIC_PARTITION_KEY, "content"],
        "kafka_offset",
        maxima={"newest_copy": ts},
    )
    return with_last_seen.select(*records.columns, outcome.alias("outcome"))
