"""Queries for request events: indexing, dashboard metrics and models."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from txnflow.functions.times import utc_day
from txnflow.jobs import request_index, retention, training
from txnflow.operators import request_metrics
from txnflow.operators.error_budget import SLO_TARGET
from txnflow.operators.health_rollup import SPAN_MINUTES, build_day_end_ranges
from txnflow.operators.request_events import INDEXING_TAG
from txnflow.operators.request_metrics import DASHBOARD_RANGE
from txnflow.operators.sketches import estimate_latency_percentiles
from txnflow.sources.catalog import REQUEST_EVENTS
from txnflow.sources.period import Period
from txnflow.sources.scratch import materialized
from txnflow.sources.store import Store
from txnflow.streaming import health, observability


def request_event_indexing_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic's request events, parsed into typed columns and assigned a risk level."""
    output = Store.scratch(spark)
    observability.index_request_events(Store(spark, data_dir), output)
    return output.read_if_any(observability.INDEXED_REQUESTS).drop("other_fields")


def live_dashboard_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three dashboard panels for the last 15 minutes."""
    output = Store.scratch(spark)
    observability.refresh_dashboard(Store(spark, data_dir), output, every=None)
    return observability.read_current_panels(output)


def daily_index_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the document count and retention status of each daily index."""
    output = Store.scratch(spark)
    retention.apply_retention(Store(spark, data_dir), output)
    return output.read(retention.REQUEST_INDICES)


def request_time_range_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    span: timedelta = DASHBOARD_RANGE,
    end: datetime | None = None
) -> DataFrame:
    """Scan the daily index for request events in the ``span`` ending at ``end`` (default: the latest event time)."""
    source = Store(spark, data_dir)
    output = Store.scratch(spark)
    request_index.index_request_history(source, output)
    period = (
        Period.between(end - span, end)
        if end
        else Period.newest(source.read(REQUEST_EVENTS), "ts", span)
    )
    events = output.read(REQUEST_EVENTS, period)
    return events.select(
        "doc_id", "ts", utc_day("ts").alias("day"), *events.drop("doc_id", "ts").columns
    )


def latest_tagged_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    field: str | None = "job_tag",
    value: str = INDEXING_TAG,
    count: int = 10
) -> DataFrame:
    """Return the latest request events where ``field`` equals ``value``. Skip the filter if ``field`` is None."""
    events = _read_request_events(spark, data_dir)
    matching_events = (
        request_metrics.filter_term(events, field, value) if field else events
    )
    return request_metrics.get_latest_events(matching_events, count).select(
        "doc_id",
        "position",
        "ts",
        "endpoint",
        "latency_ms",
        "status_code",
        "user_id",
        "amount",
        "job_tag",
    )


def requests_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count request events per minute, including minutes with no events."""
    return request_metrics.count_events_per_interval(
        _read_request_events(spark, data_dir)
    ).withColumnRenamed("start", "minute_start")


def top_endpoints_with_overall_averages(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Return the top ten endpoints by request count, with the mean latency and amount across all requests."""
    return request_metrics.top_terms_with_overall_averages(
        _read_request_events(spark, data_dir)
    )


def busiest_endpoint_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean latency and amount for each of the top ten endpoints by request count."""
    return request_metrics.top_terms(_read_request_events(spark, data_dir)).drop(
        "position"
    )


def service_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute throughput, error rate and exact p95 latency per endpoint and hour."""
    return request_metrics.service_health(
        _read_request_events(spark, data_dir)
    ).withColumnRenamed("start", "hour_start")


def service_health_rollup(
    spark: SparkSession, data_dir: str, *, span_minutes: Sequence[int] = SPAN_MINUTES
) -> DataFrame:
    """Return request count, error rate and approximate p95 latency per endpoint for windows ending at each midnight.

    Metrics are rolled up from per-minute summaries only.
    """
    output = Store.scratch(spark)
    health.summarize_requests(Store(spark, data_dir), output)
    ranges = materialized(
        build_day_end_ranges(output.read_if_any(health.MINUTE_SUMMARIES), span_minutes)
    )
    return health.read_health(output, ranges).drop("range_start")


def error_budget_burns(
    spark: SparkSession, data_dir: str, *, objective: float = SLO_TARGET
) -> DataFrame:
    """Find episodes with a high error budget burn rate for each endpoint, using per-minute summaries."""
    output = Store.scratch(spark)
    health.summarize_requests(Store(spark, data_dir), output)
    health.flag_budget_burns(output, output, objective=objective)
    return output.read(health.BUDGET_BURNS)


def latency_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate median, p95 and p99 latency per endpoint and day."""
    return estimate_latency_percentiles(_read_request_events(spark, data_dir))


def request_failure_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict server error probability for requests in the last three days, using a model trained on earlier days."""
    output = Store.scratch(spark)
    training.train_failure_model(Store(spark, data_dir), output)
    return output.read(training.FAILURE_SCORES)


def request_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and forecast hourly request counts for the last complete day."""
    output = Store.scratch(spark)
    training.forecast_volume(Store(spark, data_dir), output)
    return output.read(training.FORECAST).drop("constant")


def _read_request_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return Store(spark, data_dir).read(REQUEST_EVENTS)
