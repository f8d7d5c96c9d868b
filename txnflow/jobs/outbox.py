"""Jobs that maintain the outbox table and rebuild topics from it."""

from dataclasses import replace

from pyspark.sql import Observation
from pyspark.sql import functions as F

from txnflow.jobs.checks import OutputCheckError, reconcile_row_counts
from txnflow.operators.constraints import backfill_nulls
from txnflow.operators.outbox import (
    QUEUE_ORDER,
    has_topic,
    mark_sent,
    route_outbox,
    with_retention_reason,
)
from txnflow.sources.caching import cached
from txnflow.sources.catalog import OUTBOX
from txnflow.sources.scratch import scratch_scope
from txnflow.sources.store import Store
from txnflow.sources.table import Table
from txnflow.sources.topics import (
    NUM_PARTITIONS,
    Producer,
    get_next_batch_id,
    publish,
    read_topics,
)

SENT_DEFAULT = {"sent": False}

MARKED_SENT = Table("outbox_marked_sent", "id bigint", key=("id",))
REPAIRED_OUTBOX = replace(OUTBOX, schema=f"{OUTBOX.schema}, repaired boolean")
UNROUTABLE = Table("outbox_without_topic", OUTBOX.schema, OUTBOX.key)
CLEANED_OUTBOX = replace(OUTBOX, schema=f"{OUTBOX.schema}, kept_because string")


def backfill_sent(source: Store, output: Store) -> None:
    """Backfill null ``sent`` flags with false, so the relay picks up those rows and the column can be NOT NULL."""
    output.replace(REPAIRED_OUTBOX, backfill_nulls(source.read(OUTBOX), SENT_DEFAULT))
    if not output.read(OUTBOX).filter(F.isnull("sent")).isEmpty():
        raise OutputCheckError(
            "the repaired outbox still has rows with a null sent flag"
        )


def mark_delivered(source: Store, output: Store) -> None:
    """Mark rows as sent if the topics confirm delivery, e.g. after a crash between publishing and marking."""
    with cached(mark_sent(source.read(OUTBOX), read_topics(source))) as marked_df:
        output.replace(MARKED_SENT, marked_df.filter("changed"))
        output.replace(OUTBOX, marked_df)


def clean_outbox(source: Store, output: Store) -> dict[str, int]:
    """Remove sent rows that a topic record confirms, and add a retention reason to each remaining row."""
    outbox = source.read(OUTBOX)
    metrics = Observation()
    is_empty = outbox.isEmpty()
    df = with_retention_reason(outbox, read_topics(source))
    df = df.observe(
        metrics,
        F.count("*").alias("read"),
        F.count_if(F.isnull("kept_because")).alias("removed"),
    )
    output.replace(CLEANED_OUTBOX, df.filter(F.isnotnull("kept_because")))
    # Spark optimizes away the plan for an empty table, including the observation.
    read_count, removed_count = (
        (0, 0) if is_empty else (metrics.get["read"], metrics.get["removed"])
    )
    return reconcile_row_counts(
        read_count, removed=removed_count, remaining=output.read(CLEANED_OUTBOX).count()
    )


@scratch_scope()
def replay_outbox(
    source: Store, output: Store, *, partitions: int = NUM_PARTITIONS
) -> None:
    """Publish all outbox rows, sent or not, partitioned by key and ordered oldest first within each key.

    Rows without a topic go to ``UNROUTABLE``. A rerun appends only new rows, after all previously published ones.
    """
    outbox = source.read(OUTBOX)
    producer = Producer.OUTBOX_REPLAY
    output.append(UNROUTABLE, outbox.filter(~has_topic()))
    publish(
        output,
        producer,
        route_outbox(outbox),
        get_next_batch_id(output, producer),
        QUEUE_ORDER,
        partitions,
    )
