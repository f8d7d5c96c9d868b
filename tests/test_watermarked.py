"""Tests for watermarked streams with bounded state across restarts."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from tests.building import at, append_input_file, collect_sorted_rows
from tests.crashing import crash_after_writes
from txnflow import Store
from txnflow.operators.ingest import PAYMENT
from txnflow.operators.money_events import payment_events
from txnflow.sources.catalog import ALERTS_TOPIC, PAYMENTS, TOPIC_RECORDS, TRANSFERS
from txnflow.sources.topics import stream_topics
from txnflow.streaming.watermarked import (
    CLOSED_WINDOWS,
    UNCOUNTED_SPENDS,
    close_spend_windows,
    closed_spend_windows,
    deduplicate_within_watermark,
)


def run_stream_to_completion(stream_df: DataFrame, output: Store) -> DataFrame:
    writer = stream_df.writeStream.option(
        "checkpointLocation", f"{output.root}/checkpoint"
    ).trigger(availableNow=True)
    writer.start(f"{output.root}/rows").awaitTermination()
    return output.spark.read.parquet(f"{output.root}/rows")


def test_duplicate_within_watermark_is_dropped(source, output):
    append_input_file(source, TOPIC_RECORDS, [(ALERTS_TOPIC, 0, 0, "k", "a", at())])
    run_stream_to_completion(
        deduplicate_within_watermark(stream_topics(source, [ALERTS_TOPIC])), output
    )
    append_input_file(
        source,
        TOPIC_RECORDS,
        [
            (ALERTS_TOPIC, 0, 1, "k", "a", at(10)),
            (ALERTS_TOPIC, 0, 2, "k", "b", at(10)),
        ],
    )
    deduplicated_df = run_stream_to_completion(
        deduplicate_within_watermark(stream_topics(source, [ALERTS_TOPIC])), output
    )
    assert collect_sorted_rows(deduplicated_df, "kafka_offset") == [(0,), (2,)]


def test_window_is_emitted_after_watermark_passes(source, output):
    def ingest_and_collect_windows(*seconds: int) -> list[tuple]:
        append_input_file(
            source,
            PAYMENTS,
            [
                (str(second), None, 6000.0, None, "a", None, at(second))
                for second in seconds
            ],
        )
        return collect_sorted_rows(
            run_stream_to_completion(
                closed_spend_windows(payment_events(source.stream(PAYMENTS))), output
            )
        )

    assert ingest_and_collect_windows(299, 0) == []
    assert ingest_and_collect_windows(1000) == [("a", at(), at(300), 12_000, 2)]


def test_closed_windows_are_immutable_and_late_events_go_to_side_output(source, output):
    def append_payments(*seconds: int) -> None:
        append_input_file(
            source,
            PAYMENTS,
            [
                (str(second), None, 6000.0, None, "a", None, at(second))
                for second in seconds
            ],
        )

    def run_and_count_state_rows() -> int:
        return sum(
            operator.numRowsTotal
            for operator in close_spend_windows(
                source, output
            ).lastProgress.stateOperators
        )

    append_input_file(source, TRANSFERS, [])
    append_payments(0, 299, 299, 3599)
    initial_state_row_count = run_and_count_state_rows()
    append_payments(100, 3300, 3599, 7199)
    with crash_after_writes(2), pytest.raises(StreamingQueryException, match="Crash"):
        close_spend_windows(source, output)
    assert run_and_count_state_rows() == initial_state_row_count
    assert collect_sorted_rows(output.read(CLOSED_WINDOWS)) == [
        ("a", at(start), at(start + 300), 12_000, 2) for start in (0, 3300)
    ]
    assert collect_sorted_rows(output.read(UNCOUNTED_SPENDS), "id") == [
        ("100",),
        ("3599",),
    ]


def test_retry_with_same_timestamp_is_counted_once(source, output):
    base_entry = {
        "id": "p",
        "account_id": "a",
        "amount": 20_000.0,
        "created_at": at(),
        "changed_at": at(),
    }
    entries = [
        base_entry | {"request_id": request_id, "weight": weight}
        for request_id, weight in ((1, 1), (2, -1), (2, 1))
    ]
    later_entry = base_entry | {
        "id": "q",
        "amount": 1.0,
        "created_at": at(3600),
        "request_id": 3,
        "weight": 1,
    }
    append_input_file(source, PAYMENT.ledger, [*entries, later_entry])
    append_input_file(source, TRANSFERS, [])
    close_spend_windows(source, output)
    assert (
        collect_sorted_rows(output.read(CLOSED_WINDOWS), "total", "events")
        == [(20_000, 1)] * 5
    )
