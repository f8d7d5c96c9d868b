"""Tests for publishing table snapshots while a streaming query is running."""

from contextlib import suppress
from dataclasses import replace
from datetime import timedelta

import pyarrow.parquet as pq

from tests.building import append_input_file, wait_until
from tests.crashing import Crash
from txnflow.sources.catalog import PAYMENTS
from txnflow.sources.snapshots import (
    get_next_change_batch_id,
    publish_snapshot,
    record_changes,
)
from txnflow.streaming import runner


def test_failed_publish_is_retried_while_stream_is_idle(source, output, monkeypatch):
    failures = [Crash(), Crash()]

    def flaky_publish(store, table) -> None:
        if failures and get_next_change_batch_id(store, table):
            raise failures.pop()
        publish_snapshot(store, table)

    def process_batch(batch_df, batch_id: int) -> None:
        record_changes(output, PAYMENTS, batch_df, batch_id)

    def read_published_amounts() -> list:
        with suppress(FileNotFoundError):
            return pq.read_table(output.location(PAYMENTS))["amount"].to_pylist()

    monkeypatch.setattr(runner, "publish_snapshot", flaky_publish)
    append_input_file(output, PAYMENTS, [{"id": "p", "amount": 1.0}])
    append_input_file(source, PAYMENTS, [{"id": "p", "amount": 700.0}])
    fast_publish_store = replace(output, publish_after=timedelta(milliseconds=200))
    trigger_interval = timedelta(seconds=1)
    query = runner.run_stream(
        "copy",
        source.stream(PAYMENTS),
        process_batch,
        fast_publish_store,
        trigger_interval,
        snapshots=[PAYMENTS],
    )
    try:
        wait_until(lambda: read_published_amounts() == [700], seconds=60)
    finally:
        query.stop()
    assert not failures
