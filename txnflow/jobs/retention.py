"""Retention jobs for daily indices. Expired partitions move to the table's archive; sources are read-only."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnflow.functions.times import DAY, utc_day
from txnflow.operators.alerts import enrich_alerts
from txnflow.operators.container_logs import parse_container_logs
from txnflow.operators.skew import top_n_per_key, union_all
from txnflow.sources.caching import cached
from txnflow.sources.catalog import ALERTS_TOPIC, LOG_LINES, POSITION, REQUEST_EVENTS
from txnflow.sources.concurrency import concurrently
from txnflow.sources.period import Period
from txnflow.sources.scratch import materialized, scratch_scope
from txnflow.sources.store import Store
from txnflow.sources.table import Table
from txnflow.sources.topics import read_topics

RETENTION_DAYS = 7

# Index families. An index name consists of the family prefix and the date.
REQUEST_FAMILY = "backend.events"
ALERT_FAMILY = "alerts.enriched"
LOG_FAMILY = "logs"

REQUEST_INDICES = Table(
    "request_indices",
    "day date, index_name string, documents bigint, first_ts timestamp, last_ts timestamp, kept boolean",
    key=("day",),
)
ALERT_AND_LOG_INDICES = Table(
    "alert_and_log_indices",
    "index_name string, family string, day date, documents bigint, size_bytes bigint, kept boolean",
    key=("index_name",),
)
RETAINED_ALERTS = Table(
    "retained_alerts",
    "kafka_partition int, kafka_offset bigint, record_key string, record_value string, record_ts timestamp,"
    " amount double, risk_level string, size_bytes bigint",
    key=POSITION,
    dated_by="record_ts",
)
RETAINED_LOGS = Table(
    "retained_logs",
    "file_path string, line_no bigint, container_id string, parsed boolean, message string, log_stream string,"
    " ts timestamp, size_bytes bigint",
    key=LOG_LINES.key,
    dated_by="ts",
)


@scratch_scope()
def apply_retention(
    source: Store, output: Store, *, keep_days: int = RETENTION_DAYS
) -> None:
    """Retain the latest ``keep_days`` calendar days of request events, and report every daily index."""
    events = source.read(REQUEST_EVENTS)
    indices, retention_period = _append_retained_documents(
        output, REQUEST_EVENTS, events, REQUEST_INDICES, REQUEST_FAMILY, keep_days
    )
    _report(output, REQUEST_INDICES, indices)
    output.expire(REQUEST_EVENTS, retention_period)


@scratch_scope()
def retain_alerts_and_logs(
    source: Store,
    output: Store,
    *,
    alert_days: int = RETENTION_DAYS,
    log_days: int = RETENTION_DAYS,
) -> None:
    """Retain the latest calendar days of alerts and container logs, and report every index with its size."""
    alerts = _with_size_bytes(
        enrich_alerts(read_topics(source, [ALERTS_TOPIC]).distinct()), "record_value"
    )
    logs = _with_size_bytes(
        parse_container_logs(source.read(LOG_LINES).distinct()), "line"
    )
    with cached(logs), concurrently(output.spark) as submit:
        alerts_future = submit(
            _append_retained_documents,
            output,
            RETAINED_ALERTS,
            alerts,
            ALERT_AND_LOG_INDICES,
            ALERT_FAMILY,
            alert_days,
        )
        logs_future = submit(
            _append_retained_documents,
            output,
            RETAINED_LOGS,
            logs,
            ALERT_AND_LOG_INDICES,
            LOG_FAMILY,
            log_days,
        )
    (alert_indices, alert_retention), (log_indices, log_retention) = (
        alerts_future.result(),
        logs_future.result(),
    )
    _report(output, ALERT_AND_LOG_INDICES, alert_indices.unionByName(log_indices))
    output.expire(RETAINED_ALERTS, alert_retention)
    output.expire(RETAINED_LOGS, log_retention)


def _with_size_bytes(documents: DataFrame, content_col: str) -> DataFrame:
    return documents.withColumn("size_bytes", F.zeroifnull(F.octet_length(content_col)))


def _append_retained_documents(
    output: Store,
    table: Table,
    documents: DataFrame,
    report: Table,
    family: str,
    keep_days: int,
) -> tuple[DataFrame, Period]:
    """Append new, unexpired ``documents`` to ``table``. Return one row per index and the retention period.

    The latest day is computed over both existing and incoming data. Index statistics come from the table; for an
    expired index they come from its last ``report``, or from the incoming data if that has more documents.
    """
    if keep_days < 1:
        raise ValueError("at least the newest day is kept")
    incoming_stats = materialized(_aggregate_by_day(documents, table.dated_by))
    reported_stats = output.read_if_any(report).filter(
        F.col("index_name").startswith(f"{family}-")
    )
    midnight = F.timestamp_seconds(
        F.unix_date("day") * F.lit(int(DAY.total_seconds())).cast("long")
    )
    days = union_all(
        [incoming_stats, _aggregate_by_day(output.read_if_any(table), table.dated_by)]
    ).select(midnight.alias("midnight"))
    latest_days = Period.newest(days, "midnight", (keep_days - 1) * DAY)
    retention_period = Period(
        latest_days.widened(after=DAY - timedelta.resolution).ranges, undated=True
    )
    output.append(table, documents.filter(retention_period.holds(table.dated_by)))

    stats_sources = [
        _aggregate_by_day(output.read(table), table.dated_by),
        reported_stats,
        incoming_stats,
    ]
    candidates = union_all(
        df.withColumn("view", F.lit(priority))
        for priority, df in enumerate(stats_sources)
    )
    index_stats = top_n_per_key(
        candidates, ["day"], [F.desc("documents"), "view"]
    ).withColumn("midnight", midnight)
    index_name = F.concat_ws(
        "-",
        F.lit(family),
        F.coalesce(F.date_format("day", "yyyy.MM.dd"), F.lit("undated")),
    )
    label_cols = {
        "family": F.lit(family),
        "index_name": index_name,
        "kept": retention_period.holds("midnight"),
    }
    return materialized(index_stats.withColumns(label_cols)), retention_period


def _aggregate_by_day(documents: DataFrame, ts_col: str) -> DataFrame:
    size_aggs = (
        [F.sum("size_bytes").alias("size_bytes")]
        if "size_bytes" in documents.columns
        else []
    )
    ts_aggs = F.min(ts_col).alias("first_ts"), F.max(ts_col).alias("last_ts")
    return documents.groupBy(utc_day(ts_col).alias("day")).agg(
        F.count("*").alias("documents"), *ts_aggs, *size_aggs
    )


def _report(output: Store, table: Table, indices: DataFrame) -> None:
    """Write the index report if it is missing or has changed. With one row per day, it is small enough to collect."""
    if not output.has(table) or set(table.shape(indices).collect()) != set(
        output.read(table).collect()
    ):
        output.replace(table, indices)
