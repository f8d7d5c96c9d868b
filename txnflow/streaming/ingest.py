"""Streaming ingestion of payment and transfer requests, and end-to-end pipelines for alerts and totals."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txnflow.functions.money import ALERT_THRESHOLD
from txnflow.jobs.ingest import (
    QUEUED_OUTBOX,
    open_ledger,
    queue_or_quarantine,
    recorded_changes,
)
from txnflow.operators import ingest
from txnflow.operators.ingest import EVENT_KINDS, EventKind
from txnflow.sources.caching import cached
from txnflow.sources.catalog import API_REQUESTS
from txnflow.sources.concurrency import concurrently
from txnflow.sources.parquet import few_keys, prefilter_by_keys
from txnflow.sources.period import FOREVER, Period
from txnflow.sources.scratch import materialized
from txnflow.sources.sequences import bootstrap_table
from txnflow.sources.snapshots import read_latest_rows, record_changes
from txnflow.sources.store import Store
from txnflow.sources.topics import create_topics
from txnflow.streaming.alerts import detect_threshold_alerts, store_distinct_alerts
from txnflow.streaming.lookups import index_movements
from txnflow.streaming.outbox import relay_outbox
from txnflow.streaming.runner import run_stream
from txnflow.streaming.spending import total_spend_by_account


def ingest_requests(
    source: Store, output: Store, *, every: timedelta | None = None
) -> StreamingQuery:
    """Upsert valid requests into the output's payments and transfers and enqueue each. Quarantine invalid requests."""
    id_floor = bootstrap_table(QUEUED_OUTBOX, None, output)
    for kind in EVENT_KINDS:
        open_ledger(output, kind, None)

    def upsert_events(
        kind: EventKind, latest_requests: DataFrame, batch_id: int
    ) -> None:
        existing_df = prefilter_by_keys(
            read_latest_rows(output, kind.table),
            "id",
            few_keys(latest_requests.select("id")),
        )
        with recorded_changes(output, kind, latest_requests, existing_df) as changes:
            if not (output.has(kind.table) and changes.isEmpty()):
                record_changes(output, kind.table, changes, batch_id)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            recent_outbox_df = output.read(
                QUEUED_OUTBOX, Period.of(batch_df, "received_at").widened(after=FOREVER)
            )
            # Materialize instead of caching: appending to the outbox would invalidate a cache derived from it.
            latest_requests = ingest.get_latest_requests(ingest.accepted(batch_df))
            latest_requests = materialized(
                ingest.drop_superseded(latest_requests, recent_outbox_df)
            )
            with concurrently(output.spark) as submit:
                submit(queue_or_quarantine, output, batch_df, id_floor)
                for kind in EVENT_KINDS:
                    submit(upsert_events, kind, latest_requests, batch_id)

    requests = ingest.validate_requests(source.stream(API_REQUESTS))
    tables = [kind.table for kind in EVENT_KINDS]
    observed_df = requests.observe(
        "requests", F.count("*").alias("read"), ingest.count_rejected()
    )
    return run_stream(
        "ingest_requests", observed_df, process_batch, output, every, snapshots=tables
    )


def requests_to_account_spend(
    source: Store, output: Store, *, every: timedelta | None = None
) -> list[StreamingQuery]:
    """Ingest requests into a copy of the stored payments and transfers, and maintain per-account spend totals."""
    _bootstrap_event_tables(source, output)
    return [
        ingest_requests(source, output, every=every),
        total_spend_by_account(output, output, every=every),
    ]


def requests_to_movement_index(
    source: Store,
    output: Store,
    *,
    buckets: int | None = None,
    every: timedelta | None = None
) -> list[StreamingQuery]:
    """Ingest requests into a copy of the stored payments and transfers, and maintain their index by account."""
    _bootstrap_event_tables(source, output)
    return [
        ingest_requests(source, output, every=every),
        index_movements(output, output, buckets=buckets, every=every),
    ]


def requests_to_alerts(
    source: Store,
    output: Store,
    *,
    threshold: float = ALERT_THRESHOLD,
    every: timedelta | None = None
) -> list[StreamingQuery]:
    """Run ingestion, outbox relay, threshold detection and alert storage, each reading the previous stage's output."""
    create_topics(output)
    return [
        ingest_requests(source, output, every=every),
        relay_outbox(output, output, every=every),
        detect_threshold_alerts(output, output, threshold=threshold, every=every),
        store_distinct_alerts(output, output, every=every),
    ]


def _bootstrap_event_tables(source: Store, output: Store) -> None:
    def seed_from_source(kind: EventKind) -> None:
        if not output.has(kind.table):
            open_ledger(output, kind, source.read(kind.table))
            output.replace(kind.table, source.read(kind.table))

    with concurrently(output.spark) as submit:
        for kind in EVENT_KINDS:
            submit(seed_from_source, kind)
