"""Driver-side monitoring for streaming jobs. Records one row per micro-batch and one per stall or failure."""

from collections.abc import Callable
from dataclasses import replace
from datetime import UTC, datetime, timedelta
from threading import Event, Thread
from time import monotonic

from pyspark.sql.streaming import (
    DataStreamWriter,
    StreamingQuery,
    StreamingQueryListener,
)
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
)

from txnflow.sources.literals import create_literal_df
from txnflow.sources.store import Store
from txnflow.sources.table import Table

STALL_TIMEOUT = timedelta(minutes=5)
# Number of stall checks per timeout period.
CHECKS = 4
# Spark drops events if listeners fall far behind, so waiting for the termination event needs a timeout.
_LAST_EVENT_SECONDS = 120

# ``observed`` holds the stream's observed metrics, and ``backlog`` is the pending record count when the batch ended.
JOB_BATCHES = Table(
    "job_batches",
    "job string, batch bigint, started_at timestamp, duration_ms bigint, input_rows bigint, state_rows bigint,"
    " backlog bigint, observed map<string, bigint>",
    key=("job", "batch"),
)
# ``incident`` is ``stalled`` or ``failed``, and ``batch`` is the batch that was expected to complete next.
JOB_INCIDENTS = Table(
    "job_incidents",
    "job string, incident string, batch bigint, noticed_at timestamp, detail string",
    key=("job", "incident", "batch"),
)


class JobMonitor(StreamingQueryListener):
    """Listener that writes metrics and incidents to ``output`` for one run of ``job``, identified by ``query_name``.

    The job is stalled if records are pending and no batch completes within the store's stall timeout (``patience``).
    Spark only reports data availability as of its last poll. A job that can count pending records on demand passes
    that function as ``backlog``.
    """

    def __init__(
        self,
        output: Store,
        job: str,
        query_name: str,
        backlog: Callable[[], int] | None = None,
    ):
        self._output = output
        self._job = job
        self._query_name = query_name
        self._backlog = backlog
        self._run_id = None
        self._ended = Event()
        self._calm_at = monotonic()
        self._due = 1 + output.last_batch(JOB_BATCHES.within("job", job))

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start the job's query and monitor it until it terminates."""
        self._output.spark.streams.addListener(self)
        try:
            query = writer.start()
        except Exception:
            self._close()
            raise
        Thread(target=self._watch, args=[query], daemon=True).start()
        return query

    def wait(self) -> None:
        """Block until all monitoring rows for a terminated query are written, or the wait times out."""
        self._ended.wait(_LAST_EVENT_SECONDS)

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        if event.name == self._query_name and self._run_id is None:
            self._run_id = event.runId

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        progress = event.progress
        if progress.runId != self._run_id or "addBatch" not in progress.durationMs:
            return
        self._calm_at, self._due = monotonic(), progress.batchId + 1
        observed_metrics = dict(
            metric
            for metrics in progress.observedMetrics.values()
            for metric in metrics.asDict().items()
        )
        row_counts = progress.numInputRows, sum(
            operator.numRowsTotal for operator in progress.stateOperators
        )
        row = (
            progress.timestamp,
            progress.batchDuration,
            *row_counts,
            self._backlog and self._backlog(),
            observed_metrics,
        )
        self._write(JOB_BATCHES.within("job", self._job), progress.batchId, row)

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        if event.runId == self._run_id:
            try:
                if event.exception:
                    self._report("failed", event.exception.partition("\n\tat ")[0])
            finally:
                self._close()

    def _close(self) -> None:
        self._output.spark.streams.removeListener(self)
        self._ended.set()

    def _watch(self, query: StreamingQuery) -> None:
        stall_timeout = self._output.patience
        reported_batch_id = None
        while (
            not self._ended.wait(stall_timeout.total_seconds() / CHECKS)
            and query.isActive
        ):
            is_busy = (
                query.status["isDataAvailable"] and query.status["isTriggerActive"]
            )
            if not (is_busy or self._backlog and self._backlog()):
                self._calm_at = monotonic()
            elif (
                monotonic() - self._calm_at > stall_timeout.total_seconds()
                and reported_batch_id != self._due
            ):
                reported_batch_id = self._due
                self._report(
                    "stalled",
                    f"records wait, and no batch has ended within {stall_timeout}",
                )

    def _report(self, incident: str, detail: str) -> None:
        table = JOB_INCIDENTS.within("job", self._job).within("incident", incident)
        self._write(table, self._due, (datetime.now(UTC).isoformat(), detail))

    def _write(self, table: Table, batch_id: int, row: tuple) -> None:
        self._output.append_batch(
            table,
            create_literal_df(
                self._output.spark, [row], table.of_batch(batch_id).schema
            ),
            batch_id,
        )


def with_monitoring(output: Store, stall_timeout: timedelta = STALL_TIMEOUT) -> Store:
    """Return a copy of ``output`` with streaming job monitoring enabled, keeping any existing stall timeout."""
    return replace(output, patience=output.patience or stall_timeout)
