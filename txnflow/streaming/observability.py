"""Streaming jobs that index request events and container logs and refresh the live dashboard."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txnflow.functions.times import MINUTE, to_micros
from txnflow.operators.container_logs import parse_container_logs
from txnflow.operators.request_events import enrich_request_events, parse_request_events
from txnflow.operators.request_metrics import (
    DASHBOARD_RANGE,
    dashboard_panels,
    minute_totals,
)
from txnflow.operators.skew import union_all
from txnflow.sources.catalog import LOG_LINES, POSITION, REQUEST_EVENTS, REQUESTS_TOPIC
from txnflow.sources.period import Period
from txnflow.sources.store import Store
from txnflow.sources.table import Table
from txnflow.sources.topics import stream_topics
from txnflow.streaming.runner import run_stream

REFRESH_INTERVAL = timedelta(seconds=60)

INDEXED_REQUESTS = Table(
    "indexed_requests",
    "kafka_partition int, kafka_offset bigint, ts timestamp, day date, endpoint string, user_id string,"
    " status_code int, latency_ms int, amount double, risk_level string, job_tag string,"
    " other_fields map<string, string>",
    key=POSITION,
    dated_by="ts",
)
CONTAINER_LOGS = Table(
    "container_logs",
    "file_path string, line_no bigint, container_id string, parsed boolean, message string, log_stream string,"
    " ts timestamp, service_name string, service_env string",
    key=LOG_LINES.key,
    dated_by="ts",
)
RECENT_REQUESTS = replace(
    REQUEST_EVENTS,
    name="dashboard_history",
    schema="doc_id bigint, ts timestamp, endpoint string, latency_ms int, amount double, batch bigint",
)
RECENT_MINUTES = Table(
    "dashboard_minutes",
    "minute timestamp, endpoint string, events bigint, latency_sum bigint, latency_count bigint, amount_sum double,"
    " amount_count bigint, newest timestamp, batch bigint",
    key=("minute", "endpoint", "batch"),
)
# Each refresh appends its panels, tagged with the batch ID.
PANELS = Table(
    "dashboard_panels",
    "panel string, bucket string, events bigint, mean_value double, batch bigint",
    key=("panel", "bucket", "batch"),
)


def index_request_events(
    source: Store, output: Store, *, every: timedelta | None = None
) -> StreamingQuery:
    """Parse and cast request events, add a risk level, and write them partitioned by UTC event date."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        output.append(
            INDEXED_REQUESTS,
            enrich_request_events(parse_request_events(batch_df.distinct())),
        )

    return run_stream(
        "index_request_events",
        stream_topics(source, [REQUESTS_TOPIC]),
        process_batch,
        output,
        every,
    )


def ship_container_logs(
    source: Store,
    output: Store,
    *,
    service_name: str = "backend",
    service_env: str = "dev",
    every: timedelta | None = None,
) -> StreamingQuery:
    """Write every container log line to a date-partitioned table, tagged with the service name and environment."""
    tags = {"service_name": F.lit(service_name), "service_env": F.lit(service_env)}

    def process_batch(batch_df: DataFrame, _: int) -> None:
        output.append(
            CONTAINER_LOGS, batch_df.drop("line").distinct().withColumns(tags)
        )

    return run_stream(
        "ship_container_logs",
        parse_container_logs(source.stream(LOG_LINES)),
        process_batch,
        output,
        every,
    )


def refresh_dashboard(
    source: Store,
    output: Store,
    *,
    span: timedelta = DASHBOARD_RANGE,
    every: timedelta | None = REFRESH_INTERVAL,
) -> StreamingQuery:
    """Refresh the dashboard panels over a rolling window of length ``span`` ending at the latest request event.

    Each refresh merges new events into the previous per-minute totals and drops minutes outside the window. Only the
    first minute, which the window partially covers, is recomputed from raw events. Events that are already older than
    the window are not stored, and date partitions that fall out of it are expired.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        previous = output.read_if_any(RECENT_MINUTES.of_batch(batch_id - 1))
        period = Period.newest(
            batch_df.select("ts").union(previous.select("newest")), "ts", span
        )
        if not period.ranges:
            return
        output.append(
            RECENT_REQUESTS,
            batch_df.filter(period.holds("ts")).withColumn("batch", F.lit(batch_id)),
        )
        new_events = output.read(RECENT_REQUESTS, period).filter(
            F.col("batch") == batch_id
        )
        ((start, end),) = period.ranges
        first_minute = Period(
            ((start, start - start % to_micros(MINUTE) + to_micros(MINUTE) - 1),)
        )
        full_minutes = union_all(
            [previous.drop("newest"), minute_totals(new_events)]
        ).filter(F.unix_micros("minute") > start)
        totals = full_minutes.unionByName(
            minute_totals(output.read(RECENT_REQUESTS, first_minute))
        )
        merged = totals.groupBy("minute", "endpoint").sum().toDF(*totals.columns)
        output.append_batch(
            RECENT_MINUTES,
            merged.withColumn("newest", F.timestamp_micros(F.lit(end))),
            batch_id,
        )
        output.append_batch(
            PANELS,
            dashboard_panels(output.read(RECENT_MINUTES.of_batch(batch_id))),
            batch_id,
        )
        output.expire(RECENT_REQUESTS, period)

    events = source.stream(REQUEST_EVENTS).select(
        "doc_id", "ts", "endpoint", "latency_ms", "amount"
    )
    return run_stream("refresh_dashboard", events, process_batch, output, every)


def read_current_panels(store: Store) -> DataFrame:
    """Return the dashboard panels from the latest refresh."""
    return store.read_if_any(PANELS.of_batch(store.last_batch(PANELS)))
