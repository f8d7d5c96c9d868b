"""Deduplicate republished events within a bounded lookback horizon.

The job's state is one high-water mark per partition: its last offset and latest timestamp. Each micro-batch is compared
only with output keys at or after the partition's cutoff, so neither the state nor the lookup grows with the history.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txnflow.functions.times import shift_timestamp
from txnflow.operators.copies import (
    DEDUPE_HORIZON,
    DUPLICATE,
    LATE,
    TOPIC_PARTITION_KEY,
    PASSED,
    judge_copies,
)
from txnflow.operators.skew import join_lookup, union_all
from txnflow.sources.catalog import MONEY_TOPICS, TOPIC_RECORDS
from txnflow.sources.concurrency import concurrently
from txnflow.sources.period import Period
from txnflow.sources.scratch import materialized
from txnflow.sources.snapshots import read_latest_rows, record_changes
from txnflow.sources.store import Store
from txnflow.sources.table import Table
from txnflow.sources.topics import stream_topics
from txnflow.streaming.runner import run_stream

BY_OUTCOME = {
    PASSED: replace(TOPIC_RECORDS, name="passed_records", folders=()),
    DUPLICATE: replace(TOPIC_RECORDS, name="duplicate_records", folders=()),
    LATE: replace(TOPIC_RECORDS, name="late_records", folders=()),
}
MARKS = Table(
    "dedupe_marks",
    "topic string, kafka_partition int, last_offset bigint, newest_ts timestamp, batch bigint",
    key=(*TOPIC_PARTITION_KEY, "batch"),
)
REVISIONS = Table(
    "dedupe_revisions",
    f"{TOPIC_RECORDS.schema}, outcome string, batch bigint",
    key=(*TOPIC_RECORDS.key, "batch"),
)


def drop_recent_copies(
    source: Store,
    output: Store,
    *,
    topics: Sequence[str] = MONEY_TOPICS,
    horizon: timedelta = DEDUPE_HORIZON,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Deduplicate records within the horizon, routing duplicates and records older than the horizon to side tables.

    Each partition is processed in offset order. If a new record arrives below an already processed offset (possible
    with files, but not with Kafka), that partition is reprocessed from the output tables.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        high_water_marks = output.read_if_any(MARKS.of_batch(batch_id - 1))
        records = materialized(
            join_lookup(
                batch_df.distinct(), high_water_marks, TOPIC_PARTITION_KEY, "left"
            )
        )
        _reprocess_out_of_order_partitions(
            output, records.filter("kafka_offset <= last_offset"), horizon, batch_id
        )
        combined = union_all(
            [records, _read_unexpired_records(output, high_water_marks, horizon)]
        ).select(TOPIC_RECORDS.columns)
        classified = materialized(judge_copies(combined.distinct(), horizon))
        new_records = join_lookup(
            classified, high_water_marks, TOPIC_PARTITION_KEY, "left"
        ).filter("(kafka_offset <= last_offset) IS NOT true")
        positions = high_water_marks.union(
            classified.select(*TOPIC_PARTITION_KEY, "kafka_offset", "record_ts")
        )
        max_aggs = (F.max(name).alias(name) for name in ("last_offset", "newest_ts"))
        with concurrently(output.spark) as submit:
            submit(
                output.append_batch,
                MARKS,
                positions.groupBy(*TOPIC_PARTITION_KEY).agg(*max_aggs),
                batch_id,
            )
            for outcome, table in BY_OUTCOME.items():
                submit(
                    output.append,
                    table,
                    new_records.filter(F.col("outcome") == outcome),
                )

    tables = list(BY_OUTCOME.values())
    return run_stream(
        "drop_recent_copies",
        stream_topics(source, topics),
        process_batch,
        output,
        every,
        snapshots=tables,
    )


def read_outcomes(output: Store, period: Period | None = None) -> DataFrame:
    """Read the records processed by ``drop_recent_copies`` with their ``outcome``, optionally limited to ``period``."""
    tables = BY_OUTCOME.items()
    return union_all(
        read_latest_rows(output, table, period).withColumn("outcome", F.lit(name))
        for name, table in tables
    )


def _read_unexpired_records(
    output: Store, high_water_marks: DataFrame, horizon: timedelta
) -> DataFrame:
    """Read the processed records at or after their partition's cutoff (its latest timestamp minus ``horizon``)."""
    recent = read_outcomes(
        output, Period.of(high_water_marks, "newest_ts").widened(before=horizon)
    )
    return join_lookup(recent, high_water_marks, TOPIC_PARTITION_KEY).filter(
        F.col("record_ts") >= shift_timestamp("newest_ts", -horizon)
    )


def _reprocess_out_of_order_partitions(
    output: Store, out_of_order: DataFrame, horizon: timedelta, batch_id: int
) -> None:
    """Reclassify partitions that received a record at or below their last offset, unless it is just a redelivery.

    The revised outcomes are persisted first, so a crash cannot lose a record that is moving between two tables.
    """
    if out_of_order.isEmpty():
        return
    join_keys = list(TOPIC_RECORDS.key)
    if not output.has(REVISIONS.of_batch(batch_id)):
        unseen = materialized(
            out_of_order.join(
                read_outcomes(output, Period.of(out_of_order, "record_ts")),
                join_keys,
                "left_anti",
            )
        )
        if unseen.isEmpty():
            return
        processed = join_lookup(
            read_outcomes(output),
            unseen.select(*TOPIC_PARTITION_KEY).distinct(),
            TOPIC_PARTITION_KEY,
        )
        classified = judge_copies(
            union_all([processed, unseen]).select(TOPIC_RECORDS.columns), horizon
        )
        output.append_batch(
            REVISIONS,
            classified.join(processed, [*join_keys, "outcome"], "left_anti"),
            batch_id,
        )
    for outcome, table in BY_OUTCOME.items():
        record_changes(
            output,
            table,
            output.read(REVISIONS.of_batch(batch_id)),
            batch_id,
            F.col("outcome") != outcome,
        )
