"""Helpers for running streaming queries that write to a store."""

import logging
from collections import defaultdict
from collections.abc import Callable, Sequence
from datetime import timedelta
from functools import partial
from threading import Event, Lock, Timer

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from txnflow.functions.times import to_interval_string
from txnflow.sources.caching import cached
from txnflow.sources.scratch import scratch_scope
from txnflow.sources.snapshots import publish_snapshot
from txnflow.sources.store import Store
from txnflow.sources.table import Table
from txnflow.streaming.monitoring import JobMonitor

Handler = Callable[[DataFrame, int], None]

_log = logging.getLogger(__name__)
_ADAPTIVE = "spark.sql.adaptive.enabled"
# Keyed by query name, so a snapshot publish still pending when its stream restarts cannot race the new run's writes.
_write_locks: dict[str, Lock] = defaultdict(Lock)


def run_stream(
    name: str,
    stream: DataFrame,
    handler: Handler,
    output: Store,
    every: timedelta | None,
    mode: str = "append",
    snapshots: Sequence[Table] = (),
    backlog: Callable[[], int] | None = None,
) -> StreamingQuery:
    """Start a streaming query that passes each micro-batch and its batch ID to ``handler``.

    Spark replays the same batch after a failure. Store writes are idempotent, so every input row takes effect exactly
    once. ``snapshots`` lists the tables whose changes the handler records. They are published when the stream drains or
    is stopped, and otherwise ``output.publish_after`` after a batch, whether or not more batches follow. A failed
    scheduled publish is retried after the same delay. If ``output.patience`` is set, the job is monitored, including
    its backlog when a ``backlog`` callback is provided.
    """
    query_name = f"{name} into {output.root}"
    publish_pending = Event()

    def publish_snapshots() -> None:
        with _write_locks[query_name]:
            publish_pending.clear()
            for table in snapshots:
                publish_snapshot(output, table)

    def schedule_publish() -> None:
        publish_pending.set()
        timer = Timer(output.publish_after.total_seconds(), publish_or_retry)
        timer.daemon = True
        timer.start()

    def publish_or_retry() -> None:
        try:
            publish_snapshots()
        except Exception:
            _log.exception("could not publish the tables of %s", query_name)
            if query.isActive:
                schedule_publish()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with _write_locks[query_name], scratch_scope():
            handler(batch_df, batch_id)
            if snapshots and every is not None and not publish_pending.is_set():
                schedule_publish()

    publish_snapshots()
    writer = (
        stream.writeStream.queryName(query_name)
        .outputMode(mode)
        .foreachBatch(process_batch)
    )
    writer = writer.option("checkpointLocation", f"{output.root}/checkpoints/{name}")
    writer = (
        writer.trigger(availableNow=True)
        if every is None
        else writer.trigger(processingTime=to_interval_string(every))
    )
    monitor = JobMonitor(output, name, query_name, backlog) if output.patience else None
    query = monitor.start(writer) if monitor else writer.start()

    def finalize_query(stop_or_await: Callable[[], object]) -> None:
        try:
            stop_or_await()
        finally:
            if monitor and not query.isActive:
                monitor.wait()
        if not query.exception():
            publish_snapshots()

    if every is None:
        finalize_query(query.awaitTermination)
    else:
        query.stop = partial(finalize_query, query.stop)
    return query


def with_cached_batch(handler: Handler) -> Handler:
    """Wrap a handler that joins or reuses the output of a stateful operator.

    The batch is cached so that the state is updated only once. Spark disables adaptive query execution (AQE) for
    stateful streams. It is enabled here because the handler's joins are batch queries that need it to mitigate skew.
    """

    def process_cached_batch(batch_df: DataFrame, batch_id: int) -> None:
        conf = batch_df.sparkSession.conf
        previous_aqe = conf.get(_ADAPTIVE)
        with cached(batch_df):
            batch_df.count()
            conf.set(_ADAPTIVE, "true")
            try:
                handler(batch_df, batch_id)
            finally:
                conf.set(_ADAPTIVE, previous_aqe)

    return process_cached_batch
