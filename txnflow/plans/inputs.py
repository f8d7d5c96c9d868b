"""Shared query inputs."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame

from txnflow.operators.money_events import union_events
from txnflow.sources.catalog import ARRIVING_RECORDS, PAYMENTS, TOPIC_RECORDS, TRANSFERS
from txnflow.sources.store import Store

# How often a stream polls for the next batch when replaying stored rows.
REPLAY_POLL_INTERVAL = timedelta(milliseconds=50)


def read_money_events(store: Store) -> DataFrame:
    """Read payments and transfers and union them into a single events DataFrame."""
    return union_events(store.read(PAYMENTS), store.read(TRANSFERS))


def with_incoming_records(store: Store) -> Store:
    """Return a copy of ``store`` that reads incoming topic records instead of historical ones."""
    return replace(
        store, locations={TOPIC_RECORDS.name: store.location(ARRIVING_RECORDS)}
    )
