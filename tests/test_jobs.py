"""Tests for job side outputs and rerun behavior. Requests, chat messages and hashes are synthetic."""

import json
import time
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.building import (
    at,
    list_day_partitions,
    append_input_file,
    records,
    collect_sorted_rows,
)
from tests.comparing import assert_same_rows
from tests.crashing import Crash, crash_after_writes
from tests.odd_rows import PROXY_LINES, envelope, outbox_row, user_body
from txnflow import Store
from txnflow.jobs import alerts, ingest, logs, outbox, retention, users
from txnflow.jobs.checks import OutputCheckError, reconcile_row_counts
from txnflow.plans.outbox import outbox_ordered_replay
from txnflow.sources import catalog
from txnflow.sources.snapshots import read_latest_rows
from txnflow.sources.topics import PUBLISHED_RECORDS, read_topics
from txnflow.streaming import chat, fraud, observability, spending
from txnflow.streaming.alerts import (
    DEAD_LETTERS,
    DISTINCT_ALERTS,
    READABLE_RECORDS,
    split_dead_letters,
)
from txnflow.streaming.ingest import ingest_requests, requests_to_alerts
from txnflow.streaming.outbox import RELAYED_OUTBOX, relay_outbox, route_outbox_changes


def payment_request(
    request_id: int, second: int, event_id: str, amount: float
) -> tuple:
    return (
        request_id,
        at(second),
        "POST /events/payments",
        None,
        json.dumps({"id": event_id, "amount": amount}),
    )


def payment(event_id: str, second: int, amount: float | None) -> dict:
    return {
        "id": event_id,
        "account_id": "a",
        "amount": amount,
        "created_at": at(second),
    }


def login(event_id: int, second: int, password_ok: bool | None) -> dict:
    return {
        "event_id": event_id,
        "ts": at(second),
        "kind": "login",
        "email": "a@test",
        "password_ok": password_ok,
    }


def test_ingest_recovers_from_crash_on_rerun(source, output):
    append_input_file(
        source, catalog.PAYMENTS, [payment("old", 0, 1.0), payment("p", 0, 1.0)]
    )
    append_input_file(source, catalog.OUTBOX, [{"id": 40, "aggregate_id": "old"}])
    requests = [
        payment_request(1, 1, "p", 2),
        payment_request(2, 2, "q", 3),
        payment_request(3, 3, "r", -1),
    ]
    append_input_file(source, catalog.API_REQUESTS, requests)
    with crash_after_writes(4), pytest.raises(Crash):
        ingest.ingest_payments(source, output)
    for _ in range(2):
        ingest.ingest_payments(source, output)
    assert collect_sorted_rows(output.read(catalog.PAYMENTS), "id", "amount") == [
        ("old", 1.0),
        ("p", 2.0),
        ("q", 3.0),
    ]
    assert collect_sorted_rows(output.read(catalog.OUTBOX), "id", "aggregate_id") == [
        (40, "old"),
        (43, "p"),
        (45, "q"),
    ]
    assert collect_sorted_rows(
        output.read(ingest.REJECTED_REQUESTS), "request_id", "reason"
    ) == [(3, "not_positive")]


def test_late_request_reaches_outbox_without_overwriting_newer_payment(source, output):
    append_input_file(
        source,
        catalog.API_REQUESTS,
        [payment_request(1, 50, "p", 2), payment_request(2, 50, "q", 2)],
    )
    ingest_requests(source, output)
    append_input_file(
        source,
        catalog.API_REQUESTS,
        [payment_request(3, 49, "p", 1), payment_request(4, 50, "q", 3)],
    )
    ingest_requests(source, output)
    assert collect_sorted_rows(output.read(catalog.PAYMENTS), "id", "amount") == [
        ("p", 2.0),
        ("q", 3.0),
    ]
    assert output.read(catalog.OUTBOX).count() == 4


def test_requests_to_alerts_streams_end_to_end(source, output):
    append_input_file(source, catalog.API_REQUESTS, [])
    output = replace(output, publish_after=timedelta(days=1))
    queries = requests_to_alerts(
        source, output, threshold=100, every=timedelta(milliseconds=300)
    )
    try:
        append_input_file(
            source,
            catalog.API_REQUESTS,
            [payment_request(1, 0, "small", 99), payment_request(2, 0, "large", 100)],
        )
        deadline = time.monotonic() + 180
        while (
            read_latest_rows(output, DISTINCT_ALERTS).isEmpty()
            and time.monotonic() < deadline
        ):
            assert [query.exception() for query in queries] == [None] * 4
            time.sleep(0.5)
    finally:
        for query in queries:
            query.stop()
    assert collect_sorted_rows(output.read(DISTINCT_ALERTS)) == [
        ("large", "unknown", 100.0, "threshold_exceeded")
    ]


def test_outbox_row_without_topic_is_published_after_correction(source, output):
    rows = [
        {"id": 1, "type": "t", "payload": "a", "sent": False},
        {"id": 2, "payload": "b", "sent": False},
    ]
    append_input_file(source, catalog.OUTBOX, rows)
    relay_outbox(source, output, every=None)
    assert collect_sorted_rows(output.read(RELAYED_OUTBOX), "id", "sent") == [
        (1, True),
        (2, False),
    ]
    append_input_file(source, catalog.OUTBOX, [rows[1] | {"type": "u"}])
    relay_outbox(source, output, every=None)
    assert collect_sorted_rows(output.read(RELAYED_OUTBOX), "id", "sent") == [
        (1, True),
        (2, True),
    ]
    assert collect_sorted_rows(read_topics(output), "topic", "record_value") == [
        ("t", "a"),
        ("u", "b"),
    ]


def test_routed_changes_include_event_type_and_aggregate_id_headers(source, output):
    append_input_file(
        source,
        catalog.TOPIC_RECORDS,
        records(catalog.CHANGES_TOPIC, [envelope("c", outbox_row(7, "{}"))]),
    )
    route_outbox_changes(source, output)
    [(headers,)] = collect_sorted_rows(output.read(PUBLISHED_RECORDS), "headers")
    assert dict(headers) == {
        "outboxId": "7",
        "eventType": "payments.events",
        "aggregateId": "odd",
    }


def test_records_are_split_into_valid_records_and_dead_letters(source, output):
    append_input_file(
        source,
        catalog.TOPIC_RECORDS,
        records(catalog.ALERTS_TOPIC, ["{} x", None, " ", "[]"]) * 2,
    )
    split_dead_letters(source, output)
    assert collect_sorted_rows(output.read(READABLE_RECORDS), "kafka_offset") == [(0,)]
    dead_letters = collect_sorted_rows(
        output.read(DEAD_LETTERS), "kafka_offset", "reason"
    )
    assert dead_letters == [(1, "null_value"), (2, "blank"), (3, "not_json_object")]


def test_late_rows_withdraw_fraud_alerts(source, output):
    append_input_file(
        source,
        catalog.PAYMENTS,
        [payment("p1", 0, 6000.0), payment("p2", 300, 6000.0), payment("x", 0, None)],
    )
    append_input_file(
        source,
        catalog.AUTH_EVENTS,
        [login(n, 86_400 * n, False) for n in (1, 3, 4, 5)] + [login(9, 0, None)],
    )
    fraud.raise_fraud_alerts(source, output)
    append_input_file(source, catalog.PAYMENTS, [payment("refund", 100, -2000.0)])
    append_input_file(source, catalog.AUTH_EVENTS, [login(2, 86_400 * 2, True)])
    fraud.raise_fraud_alerts(source, output)

    assert collect_sorted_rows(
        output.read(fraud.FRAUD_ALERTS), "rule_id", "source_id"
    ) == [("failed_logins", "5")]
    assert collect_sorted_rows(fraud.count_alerts_per_rule(output)) == [
        ("failed_logins", 1),
        ("velocity", 0),
    ]
    assert collect_sorted_rows(
        read_topics(output, [catalog.ALERTS_TOPIC]), "record_key"
    ) == [("4",), ("5",), ("p2",)]
    assert collect_sorted_rows(
        read_topics(output, [fraud.WITHDRAWALS_TOPIC]), "record_key"
    ) == [("4",), ("p2",)]
    invalid_rows = collect_sorted_rows(
        output.read(fraud.UNUSABLE_ROWS), "source_id", "reason"
    )
    assert invalid_rows == [("9", "no_password"), ("x", "no_finite_amount")]


def test_spend_windows_use_configured_length_slide_and_threshold(source, output):
    append_input_file(
        source,
        catalog.PAYMENTS,
        [payment("p1", 59, 60.0), payment("p2", 89, 60.0), payment("p3", 90, 1.0)],
    )
    append_input_file(source, catalog.TRANSFERS, [])
    length = timedelta(seconds=90)
    slide = timedelta(seconds=60)
    spending.flag_spend_windows(
        source, output, length=length, slide=slide, threshold=60.5
    )
    flagged_windows = collect_sorted_rows(
        output.read(spending.SPEND_WINDOWS), "window_start", "window_end", "total"
    )
    assert flagged_windows == [(at(), at(90), 120), (at(60), at(150), 61)]


def test_chat_messages_are_stored_and_published_to_feed(source, output):
    append_input_file(source, catalog.CONVERSATIONS, [(1, "support", at())])
    append_input_file(source, catalog.MESSAGES, [(10, "old", "a", at(), 1)])
    bodies = [
        json.dumps(
            {"content": "hi", "sender": "a", "conversationId": n, "type": "JOIN"}
        )
        for n in (1, 9, 9)
    ]
    requests = [
        (request_id, at(request_id / 4), "SEND /chat", None, body)
        for request_id, body in enumerate([*bodies, "{}"])
    ]
    append_input_file(source, catalog.API_REQUESTS, requests)
    chat.ingest_chat(source, output)
    chat.feed_chat(output, output)

    stored_messages = collect_sorted_rows(
        output.read(catalog.MESSAGES), "id", "conversation_id", "sent_at"
    )
    assert stored_messages == [
        (10, 1, at()),
        (11, 1, at()),
        (13, 4, at(0.25)),
        (15, 6, at(0.5)),
    ]
    assert collect_sorted_rows(output.read(catalog.CONVERSATIONS), "id") == [
        (1,),
        (4,),
        (6,),
    ]
    assert collect_sorted_rows(
        output.read(chat.REJECTED_MESSAGES), "request_id", "reason"
    ) == [(3, "missing_field")]
    feed = collect_sorted_rows(
        output.read(chat.FEED), "type", "conversation_id", "sent_at"
    )
    assert feed == [("JOIN", *message[1:]) for message in stored_messages[1:]]


def test_new_users_are_inserted_without_leaking_password_hashes(source, output):
    append_input_file(
        source,
        catalog.USERS,
        [{"id": "u", "email": "a@test", "hashed_password": "hash-0"}],
    )
    bodies = [
        user_body("a@test", passwordHash="hash-1"),
        user_body("b@test", passwordHash="hash-2"),
        "hash-3",
    ]
    append_input_file(
        source,
        catalog.API_REQUESTS,
        [(n, at(), "POST /users", None, body) for n, body in enumerate(bodies)],
    )
    users.create_users(source, output)
    users.export_public_users(output, output)

    user_rows = collect_sorted_rows(
        output.read(catalog.USERS), "email", "hashed_password"
    )
    assert user_rows == [("a@test", "hash-0"), ("b@test", "hash-2")]
    assert collect_sorted_rows(output.read(users.REFUSED_COMMANDS), "outcome") == [
        ("email_taken",),
        ("malformed",),
    ]
    for path in Path(output.root).rglob("part-*.parquet"):
        assert catalog.USERS.name in str(path) or "hash-" not in str(
            pq.ParquetFile(path).read().to_pylist()
        )


def test_access_logs_are_loaded_once_and_malformed_lines_quarantined(source, output):
    log_path = Path(source.root, "proxy", "edge", "access.log")
    log_path.parent.mkdir(parents=True)
    for lines in (PROXY_LINES[:5], PROXY_LINES):
        log_path.write_text("\n".join(lines) + "\n")
        logs.import_log_files(source, output)
        logs.load_access_logs(output, output)
    assert collect_sorted_rows(
        output.read(logs.ACCESS_LOG), "line_no", "ts", "upstream", "tries"
    ) == [
        (1, at(), "a:1", 2),
        (2, at(30), "b:1", 2),
        (3, at(61), "a:1", 1),
        (4, at(61), None, 0),
    ]
    assert collect_sorted_rows(output.read(logs.MALFORMED_LINES), "line_no") == [
        (5,),
        (6,),
    ]
    assert list_day_partitions(output, logs.ACCESS_LOG) == ["2025-03-10"]


def test_retention_keeps_calendar_days(source, output):
    append_input_file(
        source,
        catalog.REQUEST_EVENTS,
        [{"doc_id": day, "ts": at(days=day)} for day in (-3, -2, 0)],
    )
    files_per_run = []
    for _ in range(2):
        retention.apply_retention(source, output, keep_days=3)
        assert collect_sorted_rows(output.read(catalog.REQUEST_EVENTS), "doc_id") == [
            (-2,),
            (0,),
        ]
        files_per_run.append(sorted(Path(output.root).rglob("*")))
    assert files_per_run[0] == files_per_run[1]
    assert list_day_partitions(output, catalog.REQUEST_EVENTS) == [
        "2025-03-08",
        "2025-03-10",
    ]

    append_input_file(source, catalog.REQUEST_EVENTS, [{"doc_id": 1, "ts": at(days=1)}])
    retention.apply_retention(source, output, keep_days=3)
    assert collect_sorted_rows(output.read(catalog.REQUEST_EVENTS), "doc_id") == [
        (0,),
        (1,),
    ]
    assert list_day_partitions(output, catalog.REQUEST_EVENTS) == [
        "2025-03-10",
        "2025-03-11",
    ]
    assert source.read(catalog.REQUEST_EVENTS).count() == 4


def test_alerts_and_logs_have_separate_retention_periods(source, output):
    for day in (0, 1, 2):
        append_input_file(
            source,
            catalog.TOPIC_RECORDS,
            [(catalog.ALERTS_TOPIC, 0, day, None, "é", at(days=day))] * 2,
        )
        lines = [json.dumps({"log": "x", "time": at(days=day).isoformat()}), "undated"]
        append_input_file(
            source,
            catalog.LOG_LINES,
            [(f"containers/c/{day}.log", *line) for line in enumerate(lines, 1)],
        )
        retention.retain_alerts_and_logs(source, output, alert_days=1, log_days=2)
    assert list_day_partitions(output, retention.RETAINED_ALERTS) == ["2025-03-12"]
    assert list_day_partitions(output, retention.RETAINED_LOGS) == [
        "2025-03-11",
        "2025-03-12",
        "__HIVE_DEFAULT_PARTITION__",
    ]
    assert output.read(retention.RETAINED_LOGS).count() == 5
    indices_df = output.read(retention.ALERT_AND_LOG_INDICES).filter(
        "day IS NULL OR day = '2025-03-11'"
    )
    assert collect_sorted_rows(
        indices_df, "index_name", "documents", "size_bytes", "kept"
    ) == [
        ("alerts.enriched-2025.03.11", 1, 2, False),
        ("logs-2025.03.11", 1, 49, True),
        ("logs-undated", 3, 21, True),
    ]


def test_dashboard_refresh_retains_only_current_window_without_archiving(
    source, output
):
    for seconds in ([10, 50, 70], [70, 930], [5, 40, 20]):
        events = [
            {"doc_id": second, "ts": at(second), "endpoint": "/a", "latency_ms": second}
            for second in seconds
        ]
        append_input_file(source, catalog.REQUEST_EVENTS, events)
        observability.refresh_dashboard(source, output, every=None)
    latency = collect_sorted_rows(
        observability.read_current_panels(output).filter("panel = 'latency'"),
        "events",
        "mean_value",
    )
    assert latency == [(4, (40 + 50 + 70 + 930) / 4)]
    events_per_minute = collect_sorted_rows(
        output.read(observability.RECENT_MINUTES.of_batch(2)), "minute", "events"
    )
    assert events_per_minute == [(at(), 2), (at(60), 1), (at(900), 1)]
    assert not list(Path(output.root).glob("*.archive"))


def test_late_data_from_another_source_does_not_expire_newer_partitions(
    spark, source, output
):
    late_source = Store(spark, f"{source.root}/late")
    for store, day_by_id in (
        (source, dict(enumerate(range(-1, 7)))),
        (late_source, {99: 2}),
    ):
        append_input_file(
            store,
            catalog.REQUEST_EVENTS,
            [{"doc_id": n, "ts": at(days=day)} for n, day in day_by_id.items()],
        )
        alert_records = [
            (catalog.ALERTS_TOPIC, 0, n, None, "abc", at(days=day))
            for n, day in day_by_id.items()
        ]
        append_input_file(store, catalog.TOPIC_RECORDS, alert_records)
        append_input_file(store, catalog.LOG_LINES, [])
        retention.apply_retention(store, output)
        retention.retain_alerts_and_logs(store, output)
    for table in (catalog.REQUEST_EVENTS, retention.RETAINED_ALERTS):
        assert list_day_partitions(output, table) == [
            f"2025-03-{day}" for day in range(10, 17)
        ]
    expected = [(at(days=day).date(), 1 + (day == 2), day >= 0) for day in range(-1, 7)]
    for report in (retention.REQUEST_INDICES, retention.ALERT_AND_LOG_INDICES):
        assert (
            collect_sorted_rows(output.read(report), "day", "documents", "kept")
            == expected
        )


def test_outbox_replay_preserves_order_per_key(spark, source, output, monkeypatch):
    monkeypatch.setattr(Store, "scratch", lambda _: output)
    keys = [None, *["hot"] * 60, *map(str, range(120))]
    rows = [
        {
            "id": n,
            "type": "t",
            "aggregate_id": keys[n % len(keys)],
            "created_at": at(-n % 7) if n % 5 else None,
        }
        for n in range(400)
    ]
    append_input_file(source, catalog.OUTBOX, [*rows, {"id": -1, "type": ""}])
    first_run, second_run = (
        outbox_ordered_replay(spark, source.root).sort("kafka_offset").collect()
        for _ in range(2)
    )
    sorted_rows = sorted(
        rows, key=lambda row: (row["created_at"] or at(days=1), row["id"])
    )
    assert first_run == second_run and [record.id for record in first_run] == [
        row["id"] for row in sorted_rows
    ]
    assert {record.kafka_partition for record in first_run} == {0, 1, 2}
    assert (
        len(
            {
                (record.record_key, record.kafka_partition)
                for record in first_run
                if record.record_key
            }
        )
        == 121
    )
    positions = [
        record.key_position for record in first_run if record.record_key == "hot"
    ]
    assert positions == list(range(1, len(positions) + 1))
    assert collect_sorted_rows(output.read(outbox.UNROUTABLE), "id") == [(-1,)]


@pytest.mark.parametrize("job", [outbox.backfill_sent, outbox.mark_delivered])
def test_outbox_repairs_are_idempotent(spark, odd_data, output, job):
    source = Store(spark, str(odd_data))
    job(source, output)
    first_run = output.read(catalog.OUTBOX).toArrow()
    assert_same_rows(
        source.read(catalog.OUTBOX).drop("sent"), first_run.drop_columns("sent")
    )
    job(Store(spark, source.root, {"outbox": output.location(catalog.OUTBOX)}), output)
    assert_same_rows(output.read(catalog.OUTBOX), first_run)


def test_migration_applies_target_schema_and_quarantines_original_values(
    source, output
):
    append_input_file(
        source,
        catalog.ALERTS,
        [
            {"id": 1, "amount": 9.94},
            {"id": 2, "amount": 9.95, "created_at": at(0.000001)},
        ],
    )
    schema = "id int, amount decimal(2,1), note string"
    alerts.migrate_alerts(source, output, schema=schema, defaults={"note": "new"})
    migrated_df, quarantine_df = map(output.read, alerts.migration_tables(schema))
    assert collect_sorted_rows(
        migrated_df.selectExpr("id", "string(amount)", "note")
    ) == [(1, "9.9", "new")]
    [(failed_column, original)] = collect_sorted_rows(
        quarantine_df, "failed_column", "original"
    )
    assert failed_column == "amount"
    assert json.loads(original) == {
        "id": 2,
        "amount": 9.95,
        "created_at": "2025-03-10T00:00:00.000001Z",
    }


@pytest.mark.parametrize("rows", [0, 3])
def test_batch_jobs_return_row_counts(source, output, rows):
    sent_fields = {"type": "t", "payload": "{}", "sent": True}
    append_input_file(
        source,
        catalog.API_REQUESTS,
        [payment_request(n, n, "p" * n, n) for n in range(rows)],
    )
    append_input_file(
        source,
        catalog.OUTBOX,
        [{"id": n, "aggregate_id": f"k{n}", **sent_fields} for n in range(rows)],
    )
    append_input_file(source, catalog.TOPIC_RECORDS, records("t", ["{}"]))
    assert ingest.quarantine_requests(source, output) == {
        "accepted": rows * 2 // 3,
        "rejected": rows // 3,
    }
    assert outbox.clean_outbox(source, output) == {
        "removed": rows // 3,
        "remaining": rows * 2 // 3,
    }


def test_reconcile_row_counts_raises_on_mismatch():
    with pytest.raises(OutputCheckError):
        reconcile_row_counts(3, accepted=1, rejected=1)
