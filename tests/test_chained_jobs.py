"""Tests for jobs downstream of ingest and for micro-batch cost as history grows. All requests are synthetic."""

import json
from contextlib import suppress
from dataclasses import replace
from datetime import UTC, date, datetime, timedelta
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.building import at, append_input_file, collect_sorted_rows, wait_until
from tests.crashing import crash_after_writes
from txnflow.jobs.alerts import RULE_METRICS, compute_rule_metrics
from txnflow.sources import parquet
from txnflow.sources.catalog import (
    API_REQUESTS,
    AUTH_EVENTS,
    OUTBOX,
    PAYMENTS,
    PAYMENTS_TOPIC,
    TRANSFERS,
)
from txnflow.sources.topics import read_topics
from txnflow.streaming import fraud, spending
from txnflow.streaming.ingest import ingest_requests, requests_to_account_spend
from txnflow.streaming.outbox import relay_outbox

FIVE_MINUTES = timedelta(minutes=5)


def payment(
    request_id: int, second: int, event_id: str, account_id: str, amount: float
) -> tuple:
    body = json.dumps({"id": event_id, "accountId": account_id, "amount": amount})
    return request_id, at(second), "POST /events/payments", None, body


def test_totals_windows_and_alerts_reflect_upserts_across_restart(
    spark, source, output
):
    def run_pipeline() -> None:
        ingest_requests(source, output)
        spending.total_money_by_day(output, output)
        spending.flag_spend_windows(output, output, slide=FIVE_MINUTES)
        fraud.raise_fraud_alerts(output, output)

    start_time = datetime.now(UTC)
    append_input_file(output, AUTH_EVENTS, [])
    append_input_file(
        source,
        API_REQUESTS,
        [payment(1, -5, "p", "a", 6000), payment(2, -4, "q", "a", 6000)],
    )
    run_pipeline()
    assert collect_sorted_rows(
        output.read(fraud.FRAUD_ALERTS), "source_id", "subject"
    ) == [("q", "a")]
    append_input_file(
        source,
        API_REQUESTS,
        [payment(3, 10, "p", "b", 7000), payment(4, 20, "r", "b", 1)],
    )
    with crash_after_writes(4), pytest.raises(StreamingQueryException):
        run_pipeline()
    run_pipeline()
    assert collect_sorted_rows(output.read(fraud.FRAUD_ALERTS)) == []
    append_input_file(
        source,
        API_REQUESTS,
        [payment(5, 30, "q", "b", 4000), payment(6, 5, "p", "too late", 1)],
    )
    run_pipeline()

    read_parquet = spark.read.parquet
    assert collect_sorted_rows(
        read_parquet(output.location(PAYMENTS)), "id", "amount"
    ) == [("p", 7000), ("q", 4000), ("r", 1)]
    totals_df = read_parquet(output.location(spending.DAILY_TOTALS))
    assert collect_sorted_rows(totals_df, "day", "events", "total") == [
        (date(2025, 3, 10), 3, 11_001)
    ]
    assert collect_sorted_rows(
        read_parquet(output.location(spending.SPEND_WINDOWS)),
        "account",
        "events",
        "total",
    ) == [("b", 3, 11_001)]
    assert collect_sorted_rows(
        read_parquet(output.location(fraud.FRAUD_ALERTS)), "source_id", "subject", "ts"
    ) == [("q", "b", at(30))]
    compute_rule_metrics(output, output)
    [(rule_id, matches, latency_ms)] = collect_sorted_rows(
        output.read(RULE_METRICS), "rule_id", "matches", "max_latency_ms"
    )
    assert (rule_id, matches) == ("velocity", 1)
    assert start_time < at(30) + timedelta(milliseconds=latency_ms) < datetime.now(UTC)


def test_upserts_are_visible_to_parquet_readers_while_streams_are_idle(
    spark, source, output
):
    def read_parquet_column(table, column: str) -> list:
        with suppress(FileNotFoundError):
            return pq.read_table(output.location(table))[column].to_pylist()

    append_input_file(source, PAYMENTS, [{"id": "p", "account_id": "a", "amount": 1.0}])
    append_input_file(source, TRANSFERS, [])
    append_input_file(source, API_REQUESTS, [])
    low_latency_output = replace(output, publish_after=timedelta(seconds=1))
    queries = requests_to_account_spend(
        source, low_latency_output, every=timedelta(milliseconds=200)
    )
    try:
        for index, amount in enumerate([5, 700]):
            append_input_file(
                source, API_REQUESTS, [payment(index, index, "p", "a", amount)]
            )
            wait_until(
                lambda expected=[amount]: read_parquet_column(PAYMENTS, "amount")
                == read_parquet_column(spending.ACCOUNT_SPEND, "total")
                == expected
            )
    finally:
        for query in queries:
            query.stop()


def test_relay_preserves_per_key_order_and_scans_constant_file_count(source, output):
    original_scan, file_counts = parquet.scan, []

    def counting_scan(*args):
        df = original_scan(*args)
        file_counts[-1] += len(df.inputFiles())
        return df

    for day in range(5):
        versions = [
            (10 * day + n, "payment", "p", PAYMENTS_TOPIC, f"{day}{2 - n}", False)
            for n in range(3)
        ]
        append_input_file(
            source,
            OUTBOX,
            [(*row, at(9 - row[0] % 10, days=day), None) for row in versions],
        )
        file_counts.append(0)
        with patch.object(parquet, "scan", counting_scan):
            relay_outbox(source, output, every=None)
    assert file_counts[-1] == file_counts[1]
    published = collect_sorted_rows(
        read_topics(output), "kafka_partition", "kafka_offset", "record_value"
    )
    assert [value for *_, value in published] == [
        f"{day}{n}" for day in range(5) for n in range(3)
    ]
    assert len({partition for partition, *_ in published}) == 1
