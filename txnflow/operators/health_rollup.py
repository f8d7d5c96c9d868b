"""Service health for any range of whole minutes, from one mergeable summary per endpoint and minute.

A summary holds exact counts and a KLL sketch of the latencies (Karnin, Lang and Liberty, 2016). Merged sketches are as
accurate as one built from all their values, so a percentile is never an average of percentiles.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnflow.functions.times import DAY, HOUR, MINUTE, floor_time, shift_timestamp
from txnflow.operators.request_metrics import SERVER_ERROR
from txnflow.operators.skew import join_lookup

# A sketch retains about three times this many values (25 KB), with a rank error below 0.3% at 99% confidence.
SKETCH_SIZE = 1024
SPAN_MINUTES = (15, 360, 10_080)

_COUNT_COLUMNS = ("requests", "errors", "samples")
_ROLLUP_LEVELS = (DAY, HOUR, MINUTE)


def summarize_by_minute(events: DataFrame) -> DataFrame:
    """Aggregate ``requests``, ``errors``, latency ``samples`` and a ``latencies`` sketch per endpoint and minute."""
    return (
        events.filter(F.isnotnull("endpoint"))
        .groupBy("endpoint", floor_time("ts", MINUTE).alias("minute"))
        .agg(
            F.count("*").alias("requests"),
            F.count_if(F.col("status_code") >= SERVER_ERROR).alias("errors"),
            F.count("latency_ms").alias("samples"),
            F.kll_sketch_agg_bigint("latency_ms", SKETCH_SIZE).alias("latencies"),
        )
    )


def rollup_aggregates() -> list[Column]:
    """Return the aggregate expressions that merge multiple summaries into one."""
    sketch = F.kll_merge_agg_bigint("latencies", SKETCH_SIZE).alias("latencies")
    return [*(F.sum(name).alias(name) for name in _COUNT_COLUMNS), sketch]


def compute_health_by_range(summaries: DataFrame, ranges: DataFrame) -> DataFrame:
    """Compute request count, error rate and p95 latency per endpoint and [range_start, range_end) with requests.

    Each range is decomposed into day buckets, with hour and minute buckets at its edges. Each bucket is aggregated once
    and reused by every range that includes it, so many long ranges cost little more than one.
    """
    range_buckets = _decompose_ranges(ranges.distinct())
    starts = {
        level: F.unix_seconds(floor_time("minute", level)).alias("start")
        for level in _ROLLUP_LEVELS
    }
    buckets = [
        F.struct(_seconds(level).alias("length"), start)
        for level, start in starts.items()
    ]
    bucketed = summaries.select("*", F.inline(F.array(*buckets)))
    in_range = join_lookup(
        bucketed,
        range_buckets.select("length", "start").distinct(),
        ["length", "start"],
        "left_semi",
    )
    bucket_summaries = in_range.groupBy("endpoint", "length", "start").agg(
        *rollup_aggregates()
    )
    p95 = F.when(
        F.col("samples") > 0, F.kll_sketch_get_quantile_bigint("latencies", F.lit(0.95))
    )
    return (
        join_lookup(bucket_summaries, range_buckets, ["length", "start"])
        .groupBy("endpoint", *ranges.columns)
        .agg(*rollup_aggregates())
        .select(
            "endpoint",
            *ranges.columns,
            "requests",
            "errors",
            F.expr("errors / requests AS error_rate"),
            "samples",
            p95.cast("double").alias("p95_latency_ms"),
        )
    )


def build_day_end_ranges(
    summaries: DataFrame, span_minutes: Sequence[int] = SPAN_MINUTES
) -> DataFrame:
    """For each UTC day with requests, build one range per duration in ``span_minutes`` that ends with that day."""
    day_ends = summaries.select(
        shift_timestamp(floor_time("minute", DAY), DAY).alias("range_end")
    ).distinct()
    spans = day_ends.withColumn(
        "span_minutes", F.explode(F.lit(list(span_minutes)).cast("array<int>"))
    )
    return spans.withColumn(
        "range_start",
        F.expr("timestamp_seconds(unix_seconds(range_end) - 60L * span_minutes)"),
    )


def _decompose_ranges(ranges: DataFrame) -> DataFrame:
    """Explode each range into the coarsest time buckets that fit, with their ``start`` and ``length`` in seconds."""

    def to_epoch_seconds(name: str) -> Column:
        is_aligned = F.col(name) == floor_time(name, MINUTE)
        return F.when(is_aligned, F.unix_seconds(name)).otherwise(
            F.raise_error("a range is made of whole minutes")
        )

    start = F.col("from")
    end = F.col("to")
    segments = []
    covered = end, end
    for length in map(_seconds, _ROLLUP_LEVELS):
        aligned_start, aligned_end = start + F.pmod(-start, length), end - F.pmod(
            end, length
        )
        for low, high in (
            (aligned_start, F.least(covered[0], aligned_end)),
            (covered[1], aligned_end),
        ):
            segments.append(
                F.struct(length.alias("length"), low.alias("low"), high.alias("high"))
            )
        covered = [
            F.when(aligned_start < aligned_end, bound).otherwise(end)
            for bound in (aligned_start, aligned_end)
        ]
    return (
        ranges.withColumns(
            {
                "from": to_epoch_seconds("range_start"),
                "to": to_epoch_seconds("range_end"),
            }
        )
        .select(*ranges.columns, F.inline(F.array(*segments)))
        .filter("low < high")
        .select(
            *ranges.columns,
            "length",
            F.expr("explode(sequence(low, high - length, length)) AS start"),
        )
    )


def _seconds(span: timedelta) -> Column:
    return F.lit(int(span.total_seconds())).cast("long")
