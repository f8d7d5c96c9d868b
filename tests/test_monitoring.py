"""Tests for streaming job metrics and incident reporting. The malformed records are synthetic."""

from datetime import timedelta
from threading import Event

import pytest
from pyspark.errors import StreamingQueryException

from tests.building import at, append_input_file, collect_sorted_rows, wait_until
from tests.crashing import crash_after_writes
from txnflow import Store
from txnflow.sources.catalog import PAYMENTS, PAYMENTS_TOPIC, TOPIC_RECORDS
from txnflow.sources.topics import read_topics
from txnflow.streaming.detector import DETECTOR_PROGRESS, monitor_detector
from txnflow.streaming.monitoring import JOB_BATCHES, JOB_INCIDENTS, with_monitoring
from txnflow.streaming.runner import run_stream

SECOND = timedelta(seconds=1)
VALUES = {
    0: '{"amount":10000}',
    1: "junk",
    2: '{"amount":5}',
    3: None,
    1 << 36: '{"amount":" 2e4"}',
}
RECORDS = [
    (PAYMENTS_TOPIC, 0, offset, f"k{offset}", value, at())
    for offset, value in VALUES.items()
]


@pytest.fixture
def upstream(spark, tmp_path):
    store = Store(spark, str(tmp_path / "upstream"))
    append_input_file(store, TOPIC_RECORDS, RECORDS * 2)
    return store


def test_progress_counts_each_record_once_after_crash_recovery(
    source, output, upstream
):
    append_input_file(source, TOPIC_RECORDS, [*RECORDS[:3], RECORDS[0]])
    monitor_detector(source, output, upstream=upstream)
    append_input_file(source, TOPIC_RECORDS, [RECORDS[0], *RECORDS[3:]])
    with crash_after_writes(2), pytest.raises(StreamingQueryException, match="Crash"):
        monitor_detector(source, output, upstream=upstream)
    monitor_detector(source, output, upstream=upstream)

    progress_df = (
        output.read(DETECTOR_PROGRESS)
        .filter("duration_ms > 0")
        .drop("topic", "kafka_partition", "duration_ms")
    )
    assert collect_sorted_rows(progress_df) == [
        (0, 3, 1, 1, 2, (1 << 36) - 2, True, 2),
        (1, 2, 1, 1, 1 << 36, 0, False, 0),
    ]
    assert collect_sorted_rows(read_topics(output), "record_key") == [
        ("k0",),
        (f"k{1 << 36}",),
    ]
    batches_df = output.read(JOB_BATCHES).filter(
        "duration_ms > 0 AND started_at IS NOT NULL"
    )
    metric_cols = (f"observed.{name}" for name in ("read", "rejected", "alerted"))
    assert collect_sorted_rows(
        batches_df, "job", "batch", "input_rows", "backlog", *metric_cols
    ) == [
        ("monitor_detector", 0, 4, 2, 4, 1, 2),
        ("monitor_detector", 1, 3, 0, 3, 1, 2),
    ]


def test_detector_with_backlog_and_no_input_is_flagged_as_stalled(
    source, output, upstream
):
    append_input_file(source, TOPIC_RECORDS, [])
    query = monitor_detector(
        source, output, upstream=upstream, stall_after=2 * SECOND, every=SECOND
    )
    try:
        wait_until(
            lambda: ("stalled", 1)
            in collect_sorted_rows(
                output.read_if_any(JOB_INCIDENTS), "incident", "batch"
            )
        )
    finally:
        query.stop()


def test_job_is_flagged_when_stalled_or_failed_but_not_when_idle(source, output):
    unblock_event, output = Event(), with_monitoring(output, SECOND)

    def hang_and_fail(*_: object) -> None:
        unblock_event.wait()
        raise OSError("the sink is gone")

    input_store = Store(source.spark, source.root, {PAYMENTS.name: f"{source.root}/*"})
    query = run_stream(
        "hanging", input_store.stream(PAYMENTS), hang_and_fail, output, SECOND / 10
    )
    try:
        assert not query.awaitTermination(3) and not output.has(JOB_INCIDENTS)
        append_input_file(source, PAYMENTS, [{"id": "p"}])
        wait_until(
            lambda: collect_sorted_rows(
                output.read_if_any(JOB_INCIDENTS), "job", "incident"
            )
            == [("hanging", "stalled")]
        )
        unblock_event.set()
        wait_until(
            lambda: not output.read(JOB_INCIDENTS)
            .filter("incident = 'failed' AND batch = 0")
            .isEmpty()
        )
    finally:
        unblock_event.set()
        query.stop()
