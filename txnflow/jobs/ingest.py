"""Batch ingestion of payment and transfer requests.

The stored event and its outbox row are both derived from the accepted request, and each write is idempotent.
If a run fails between the two writes, the next run completes it, so no shared transaction is needed.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from txnflow.jobs.checks import reconcile_row_counts
from txnflow.operators import ingest
from txnflow.operators.ingest import PAYMENT, TRANSFER, EventKind
from txnflow.sources.caching import cached
from txnflow.sources.catalog import API_REQUESTS, OUTBOX
from txnflow.sources.concurrency import concurrently
from txnflow.sources.files import Folder
from txnflow.sources.scratch import materialized, scratch_scope
from txnflow.sources.sequences import bootstrap_table
from txnflow.sources.snapshots import apply_upserts
from txnflow.sources.store import Store
from txnflow.sources.table import Table

REJECTED_REQUESTS = Table(
    "rejected_requests",
    "request_id bigint, reason string, route string, body string",
    key=("reason", "request_id"),
)
# The outbox plus the ID of the request that enqueued each row. The ID is null for pre-existing rows.
QUEUED_OUTBOX = replace(
    OUTBOX, schema=f"{OUTBOX.schema}, request_id bigint", key=("request_id",)
)


def ingest_payments(source: Store, output: Store) -> None:
    """Quarantine invalid payment requests; upsert valid ones into the payments table and enqueue them."""
    _ingest(source, output, PAYMENT)


def ingest_transfers(source: Store, output: Store) -> None:
    """Quarantine invalid transfer requests; upsert valid ones into the transfers table and enqueue them."""
    _ingest(source, output, TRANSFER)


def queue_requests(source: Store, output: Store) -> None:
    """Append an unsent outbox row for every accepted payment or transfer request."""
    id_floor = bootstrap_table(QUEUED_OUTBOX, source, output)
    accepted_df = ingest.accepted(ingest.validate_requests(source.read(API_REQUESTS)))
    output.append(QUEUED_OUTBOX, ingest.to_outbox(accepted_df, id_floor))


@scratch_scope()
def quarantine_requests(source: Store, output: Store) -> dict[str, int]:
    """Write the payment and transfer requests that fail validation, with one row per rejection reason."""
    observation = Observation()
    validated = ingest.validate_requests(source.read(API_REQUESTS))
    validated = validated.observe(
        observation, F.count("*").alias("read"), ingest.count_rejected()
    )
    rejections_df = materialized(ingest.explode_rejections(validated))
    output.append(REJECTED_REQUESTS, rejections_df)
    quarantined_df = rejections_df.join(
        output.read(REJECTED_REQUESTS), "request_id", "left_semi"
    ).select("request_id")
    num_read = observation.get["read"]
    num_rejected = observation.get["rejected"]
    return reconcile_row_counts(
        num_read,
        accepted=num_read - num_rejected,
        rejected=quarantined_df.distinct().count(),
    )


def open_ledger(output: Store, kind: EventKind, earlier: DataFrame | None) -> None:
    """Initialize the target table's ledger if it is missing, seeding it with the existing rows in ``earlier``."""
    if output.has(kind.ledger):
        return
    if output.has(kind.table):
        raise ValueError(
            f"{output.location(kind.table)} was not written by ingest; choose another output"
        )
    if earlier is None:
        Folder(output.spark, output.location(kind.ledger)).create()
    else:
        output.replace(
            kind.ledger,
            earlier.selectExpr(
                "*", "1 AS weight", "NULL AS request_id", "NULL AS changed_at"
            ),
        )


def queue_or_quarantine(output: Store, validated: DataFrame, id_floor: int) -> None:
    """Append accepted requests to the outbox and rejected requests to the quarantine table."""
    with concurrently(output.spark) as submit:
        submit(output.append, REJECTED_REQUESTS, ingest.explode_rejections(validated))
        submit(
            output.append,
            QUEUED_OUTBOX,
            ingest.to_outbox(ingest.accepted(validated), id_floor),
        )


@contextmanager
def recorded_changes(
    output: Store, kind: EventKind, latest: DataFrame, current: DataFrame
) -> Iterator[DataFrame]:
    """Append the changes that the ``latest`` requests make to the ``current`` table to its ledger, then yield them.

    The ledger must be written first: once the table is updated, a retry can no longer read the previous row versions.
    """
    with cached(
        ingest.with_previous_version(ingest.to_table_rows(latest, kind), current)
    ) as changes_df:
        output.append(kind.ledger, ingest.to_ledger(changes_df))
        yield changes_df


def _ingest(source: Store, output: Store, kind: EventKind) -> None:
    is_first_run = not output.has(kind.table)
    current = (source if is_first_run else output).read(kind.table)
    with concurrently(output.spark) as submit:
        submit(open_ledger, output, kind, current)
        id_floor = bootstrap_table(QUEUED_OUTBOX, source, output)
    requests_df = ingest.normalize_requests(source.read(API_REQUESTS), kind)
    with cached(requests_df), concurrently(output.spark) as submit:
        submit(queue_or_quarantine, output, requests_df, id_floor)
        with recorded_changes(
            output,
            kind,
            ingest.get_latest_requests(ingest.accepted(requests_df)),
            current,
        ) as changes_df:
            if is_first_run or not changes_df.isEmpty():
                output.replace(
                    kind.table, apply_upserts(current, changes_df, kind.table.key)
                )
