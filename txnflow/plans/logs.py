"""Queries for proxy and container logs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from txnflow.jobs.logs import ACCESS_LOG, load_access_logs
from txnflow.jobs.retention import ALERT_AND_LOG_INDICES, retain_alerts_and_logs
from txnflow.operators import access_logs, container_logs
from txnflow.operators.request_metrics import service_health
from txnflow.sources.catalog import LOG_LINES, SERVICE_LOG_LINES
from txnflow.sources.store import Store
from txnflow.streaming.observability import CONTAINER_LOGS, ship_container_logs

ERROR_PHRASES = ("SerializationException", "connection refused")


def access_log_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the proxy access logs into a typed table and return it."""
    output = Store.scratch(spark)
    load_access_logs(Store(spark, data_dir), output)
    return output.read(ACCESS_LOG)


def upstream_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of proxy requests across upstream servers."""
    return access_logs.upstream_distribution(_read_proxy_requests(spark, data_dir))


def upstream_outage_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outage episodes for each upstream server, with failover counts."""
    return access_logs.find_outage_episodes(
        access_logs.failed_tries(_read_proxy_requests(spark, data_dir))
    )


def proxy_service_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute throughput, error rate and exact p95 response time per path and hour from the proxy access logs."""
    events = access_logs.to_request_events(_read_proxy_requests(spark, data_dir))
    return service_health(events).withColumnRenamed("start", "hour_start")


def container_log_shipping_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all container log lines, tagged with service name and environment."""
    output = Store.scratch(spark)
    ship_container_logs(Store(spark, data_dir), output)
    return output.read_if_any(CONTAINER_LOGS)


def error_phrase_search(
    spark: SparkSession,
    data_dir: str,
    *,
    phrases: Sequence[str] = ERROR_PHRASES,
    count: int = 20
) -> DataFrame:
    """Return the latest ``count`` container log messages matching each phrase."""
    return container_logs.search_phrases(
        Store(spark, data_dir).read(LOG_LINES), phrases, count
    )


def container_error_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group container log errors by signature, with error and container counts and first/last seen timestamps."""
    store = Store(spark, data_dir)
    lines = store.read(LOG_LINES).union(store.read_if_any(SERVICE_LOG_LINES))
    return container_logs.group_errors_by_signature(
        container_logs.parse_container_logs(lines)
    )


def alert_and_log_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and retention status of each daily alert and container log index."""
    output = Store.scratch(spark)
    retain_alerts_and_logs(Store(spark, data_dir), output)
    return output.read(ALERT_AND_LOG_INDICES)


def _read_proxy_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return access_logs.parse_access_logs(Store(spark, data_dir).read(LOG_LINES))
