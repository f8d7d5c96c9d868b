"""Dashboard metrics and queries over request events."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnflow.functions.times import HOUR, MINUTE, floor_time, to_micros, utc_text
from txnflow.operators.ordering import get_top_rows

SERVER_ERROR = 500
TOP_ENDPOINTS = 10
DASHBOARD_RANGE = timedelta(minutes=15)
_INTERVALS_PER_CHUNK = 10_000
_PANELS = {"latency": "latency_ms", "amount": "amount"}
_OVERALL_MEANS = {"overall_latency_ms": "latency_ms", "overall_amount": "amount"}


def filter_term(events: DataFrame, field: str, value: str) -> DataFrame:
    """Return the events where ``field`` equals ``value``."""
    return events.filter(F.col(field) == value)


def get_latest_events(events: DataFrame, count: int = 10) -> DataFrame:
    """Return the latest ``count`` events, with their rank in ``position``."""
    return get_top_rows(events, [F.desc("ts"), "doc_id"], count)


def count_events_per_interval(
    events: DataFrame, interval: timedelta = MINUTE, fill: bool = True
) -> DataFrame:
    """Count events by interval ``start``. If ``fill`` is true, fill gaps between intervals with zero counts."""
    counts = events.groupBy(floor_time("ts", interval).alias("start")).agg(
        F.count("*").alias("events")
    )
    if not fill:
        return counts
    time_range = events.agg(
        floor_time(F.min("ts"), interval).alias("first"), F.max("ts").alias("last")
    )
    return (
        generate_intervals(time_range, interval)
        .join(counts, "start", "left")
        .fillna({"events": 0})
    )


def generate_intervals(time_range: DataFrame, interval: timedelta) -> DataFrame:
    """Generate each interval ``start`` from ``first`` to ``last``, in chunks to limit array size on long ranges."""
    step_micros = to_micros(interval)
    chunk_micros = step_micros * _INTERVALS_PER_CHUNK
    last_micros = F.unix_micros("last")
    chunks = time_range.withColumn(
        "run",
        F.explode(F.sequence(F.unix_micros("first"), last_micros, F.lit(chunk_micros))),
    )
    interval_starts = F.sequence(
        "run",
        F.least(F.col("run") + (chunk_micros - step_micros), last_micros),
        F.lit(step_micros),
    )
    return chunks.select(F.explode(interval_starts).alias("instant")).select(
        F.timestamp_micros("instant").alias("start")
    )


def top_terms(
    events: DataFrame, field: str = "endpoint", size: int = TOP_ENDPOINTS
) -> DataFrame:
    """Return the most frequent non-null values of ``field``, with their count, mean latency and mean amount."""
    term_metrics = (
        events.filter(F.isnotnull(field))
        .groupBy(field)
        .agg(
            F.count("*").alias("events"),
            F.avg("latency_ms").alias("mean_latency_ms"),
            F.avg("amount").alias("mean_amount"),
        )
    )
    return get_top_rows(term_metrics, [F.desc("events"), field], size)


def overall_averages(events: DataFrame) -> DataFrame:
    """Return a single row with the mean latency and mean amount across all events."""
    return events.agg(*_overall_mean_columns())


def top_terms_with_overall_averages(
    events: DataFrame, field: str = "endpoint", size: int = TOP_ENDPOINTS
) -> DataFrame:
    """Return the most frequent non-null values of ``field``, with their counts and the overall averages.

    The averages cover all events, including those whose ``field`` is null or outside the top ``size``.
    A single rollup computes both the counts and the averages. The grand total row is ranked first so that
    a window function can copy its averages to the remaining rows.
    """
    totals = events.rollup(field).agg(
        F.grouping(field).alias("grand"),
        F.count("*").alias("events"),
        *_overall_mean_columns(),
    )
    candidates = totals.filter((F.col("grand") == 1) | F.isnotnull(field))
    ranked = get_top_rows(
        candidates, [F.desc("grand"), F.desc("events"), field], size + 1
    )
    mean_columns = {
        name: F.first(name).over(Window.orderBy("position")) for name in _OVERALL_MEANS
    }
    terms_with_means = (
        ranked.withColumns(mean_columns)
        .withColumn("position", F.col("position") - 1)
        .filter("position > 0")
    )
    return terms_with_means.select(field, "position", "events", *mean_columns)


def minute_totals(events: DataFrame) -> DataFrame:
    """Count events per ``minute`` and endpoint, with each measure's sum and count for computing means downstream."""
    aggregations = [F.count("*").alias("events")]
    for panel, measure in _PANELS.items():
        aggregations += [
            F.sum(measure).alias(f"{panel}_sum"),
            F.count(measure).alias(f"{panel}_count"),
        ]
    return events.groupBy(floor_time("ts", MINUTE).alias("minute"), "endpoint").agg(
        *aggregations
    )


def dashboard_panels(totals: DataFrame, size: int = TOP_ENDPOINTS) -> DataFrame:
    """Build the ``events_per_minute``, ``latency`` and ``amount`` panels from ``minute_totals``, one row per bucket."""
    event_count = F.sum("events").alias("events")
    all_minutes = generate_intervals(
        totals.agg(F.min("minute").alias("first"), F.max("minute").alias("last")),
        MINUTE,
    )
    events_per_minute = all_minutes.join(
        totals.groupBy(F.col("minute").alias("start")).agg(event_count), "start", "left"
    ).select(
        F.lit("events_per_minute").alias("panel"),
        F.substring(utc_text("start"), 1, len("yyyy-MM-dd HH:mm")).alias("bucket"),
        F.zeroifnull("events").alias("events"),
        F.lit(None).cast("double").alias("mean_value"),
    )
    mean_columns = (
        F.try_divide(F.sum(f"{panel}_sum"), F.sum(f"{panel}_count")).alias(panel)
        for panel in _PANELS
    )
    endpoint_metrics = (
        totals.filter(F.isnotnull("endpoint"))
        .groupBy(F.col("endpoint").alias("bucket"))
        .agg(event_count, *mean_columns)
    )
    top_endpoints = get_top_rows(endpoint_metrics, [F.desc("events"), "bucket"], size)
    return events_per_minute.unionByName(
        top_endpoints.unpivot(
            ["bucket", "events"], list(_PANELS), "panel", "mean_value"
        )
    )


def service_health(events: DataFrame, interval: timedelta = HOUR) -> DataFrame:
    """Compute throughput, error rate and exact p95 latency per endpoint and interval.

    Requests are pre-aggregated per millisecond of latency, so the percentile is computed over a histogram
    whose size does not depend on the endpoint's request volume.
    """
    histogram = (
        events.filter(F.isnotnull("endpoint"))
        .groupBy("endpoint", floor_time("ts", interval).alias("start"), "latency_ms")
        .agg(
            F.count("*").alias("count"),
            F.count_if(F.col("status_code") >= SERVER_ERROR).alias("failed"),
        )
    )
    request_count = F.sum("count")
    error_count = F.sum("failed")
    return histogram.groupBy("endpoint", "start").agg(
        request_count.alias("requests"),
        (request_count / interval.total_seconds()).alias("per_second"),
        error_count.alias("errors"),
        (error_count / request_count).alias("error_rate"),
        F.percentile("latency_ms", 0.95, F.col("count")).alias("p95_latency_ms"),
    )


def _overall_mean_columns() -> list[Column]:
    return [F.avg(measure).alias(name) for name, measure in _OVERALL_MEANS.items()]
