"""Test service health rollups from per-minute summaries: counts are exact and p95 rank error is within 1%."""

import random
from collections import defaultdict
from datetime import timedelta
from itertools import product

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException, StreamingQueryException

from tests.building import at, append_input_file, create_df, collect_sorted_rows
from tests.crashing import crash_after_writes
from txnflow.plans.requests import service_health_rollup
from txnflow.sources.catalog import REQUEST_EVENTS
from txnflow.streaming import health

METRIC_COLUMNS = ("requests", "errors", "error_rate", "samples", "p95_latency_ms")


def assert_metrics_match_events(metrics: tuple, events: list[dict]) -> None:
    latencies = sorted(
        event["latency_ms"] for event in events if event["latency_ms"] is not None
    )
    error_count = sum((event["status_code"] or 0) >= 500 for event in events)
    n = len(latencies)
    assert tuple(metrics[:4]) == (
        len(events),
        error_count,
        error_count / len(events),
        n,
    )
    if latencies:
        assert (
            latencies[max(94 * n // 100, 1) - 1]
            <= metrics[4]
            <= latencies[-(-96 * n // 100) - 1]
        )
    else:
        assert metrics[4] is None


def test_rollup_over_ranges_ending_at_each_midnight(spark, odd_data):
    stored_events = pq.read_table(odd_data / "request_events.parquet").to_pylist()
    events = [event for event in stored_events if event["endpoint"] is not None]
    range_ends = {
        event["ts"].replace(hour=0, minute=0, second=0, microsecond=0)
        + timedelta(days=1)
        for event in events
    }
    expected = defaultdict(list)
    for event, end, range_minutes in product(events, range_ends, (15, 360, 10_080)):
        if end - timedelta(minutes=range_minutes) <= event["ts"] < end:
            expected[event["endpoint"], end, range_minutes].append(event)
    actual = collect_sorted_rows(service_health_rollup(spark, str(odd_data)))
    assert [row[:3] for row in actual] == sorted(expected)
    for row in actual:
        assert_metrics_match_events(row[3:], expected[row[:3]])


def test_rollup_handles_late_data_and_arbitrary_minute_aligned_ranges(
    spark, source, output, tmp_path
):
    rng = random.Random(1)

    def make_event(doc_id: int, second: int) -> dict:
        latency = rng.choice([None, -1, 0, *[round(rng.lognormvariate(8, 2))] * 9])
        status = rng.choice([200, 500, None])
        return {
            "doc_id": doc_id,
            "ts": at(second),
            "endpoint": "/a",
            "status_code": status,
            "latency_ms": latency,
        }

    events = [
        make_event(n, rng.randrange(120) if n % 8 else rng.randrange(-150_000, 150_000))
        for n in range(60_000)
    ]
    append_input_file(source, REQUEST_EVENTS, events[:30_000])
    health.summarize_requests(source, output)
    append_input_file(source, REQUEST_EVENTS, events[30_000:])
    with crash_after_writes(2), pytest.raises(StreamingQueryException, match="Crash"):
        health.summarize_requests(source, output)
    for _ in range(2):
        health.summarize_requests(source, output)
    summaries_df = spark.read.parquet(output.location(health.MINUTE_SUMMARIES))
    assert (
        summaries_df.count()
        == summaries_df.filter("length(latencies) < 26000")
        .select("minute")
        .distinct()
        .count()
    )

    minute_ranges = [
        (0, 1),
        (0, 1440),
        (-60, 60),
        (5, 55),
        (-1441, 1501),
        (7, 7),
        (9, 3),
    ]
    minute_ranges += [
        sorted(rng.sample(range(-2600, 2600, step), 2)) for step in [1, 20] * 20
    ]
    ranges = {(at(60 * start), at(60 * end)) for start, end in minute_ranges}
    create_df(
        spark, "range_start timestamp, range_end timestamp", ranges
    ).write.parquet(str(tmp_path / "ranges"))
    health.report_health(output, output, ranges=str(tmp_path / "ranges"))
    report = collect_sorted_rows(
        output.read(health.HEALTH_REPORT), "range_start", "range_end", *METRIC_COLUMNS
    )
    metrics_by_range = {row[:2]: row[2:] for row in report}
    for start, end in ranges:
        if events_in_range := [event for event in events if start <= event["ts"] < end]:
            assert_metrics_match_events(
                metrics_by_range.pop((start, end)), events_in_range
            )
    assert not metrics_by_range
    with pytest.raises(PySparkException, match="whole minutes"):
        health.report_health(output, output, start=at(1), end=at(60))
