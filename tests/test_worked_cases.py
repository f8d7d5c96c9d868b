"""Query tests on small inputs with hand-computed results. Requests, users, hashes and logs are synthetic."""

import json
from decimal import Decimal

import pytest

from tests.building import at, append_input_file, records, collect_sorted_rows
from tests.odd_rows import access_log_line, user_body
from txnflow.plans import (
    alerts,
    auth,
    fraud,
    ingest,
    logs,
    outbox,
    requests,
    topics,
    users,
)
from txnflow.sources import catalog
from txnflow.sources.catalog import ALERTS_TOPIC, PAYMENTS_TOPIC
from txnflow.sources.table import Table

TABLES = {
    table.name: table for table in vars(catalog).values() if isinstance(table, Table)
}


@pytest.fixture
def given(spark, source):
    """Provide a helper that writes the given tables, leaves the others empty, and returns a query runner."""

    def write_tables(**tables: list):
        for name, table in TABLES.items():
            append_input_file(source, table, tables.get(name, []))
        return lambda query, *columns: collect_sorted_rows(
            query(spark, source.root), *columns
        )

    return write_tables


def paid(event_id: str, amount: float, second: float = 0, account: str = "a") -> dict:
    return {
        "id": event_id,
        "amount": amount,
        "account_id": account,
        "created_at": at(second),
    }


def build_keyed_records(topic: str, keys: str) -> list[tuple]:
    return [
        (topic, 0, offset, key, None, at(offset)) for offset, key in enumerate(keys)
    ]


def build_api_requests(route: str, *bodies: str) -> list[tuple]:
    return [
        (request_id, at(request_id), route, None, body)
        for request_id, body in enumerate(bodies)
    ]


def build_log_lines(path: str, *messages: str) -> list[tuple]:
    entries = (
        json.dumps({"log": f"{message}\n", "time": at().isoformat()})
        for message in messages
    )
    return [
        (f"containers/{path}", line_no, entry)
        for line_no, entry in enumerate(entries, 1)
    ]


def test_huge_amounts_raise_alerts_and_are_included_in_totals(given):
    baseline = [paid(f"c{i}", 1, -3600, "c") for i in range(5)]
    offsetting = [
        paid("up", 1e300, -90_000, "b"),
        paid("down", -1e300, -90_000, "b"),
        paid("rest", 5, -90_000, "b"),
    ]
    run_query = given(
        payments=[
            paid("huge", 1e26, 0, "c"),
            paid("small", 5, 1, "c"),
            *baseline,
            *offsetting,
        ]
    )
    assert run_query(fraud.account_velocity, "id", "window_total") == [
        ("huge", None),
        ("small", None),
    ]
    assert run_query(fraud.fraud_alert_stream, "source_id") == [("huge",), ("small",)]
    assert run_query(fraud.daily_money_totals_stream, "events", "total") == [
        (2, None),
        (3, 5),
        (5, 5),
    ]
    assert run_query(fraud.dynamic_threshold_alerts, "id", "baseline_mean") == [
        ("huge", 1)
    ]


def test_request_body_parsing_is_strict_and_preserves_literals(given):
    bodies = ['{"id":"x","amount":20000},{"_end":""}]} junk']
    bodies += ['{"id":"s","amount":"1e999"}', '{"id":"n","amount":1e999}']
    bodies += [
        '{"id":1.50,"amount":1,"\\u0061ccount_id":"a"}',
        '{"id":1.5,"amount":1,"type":{"account_id":2.50}}',
    ]
    run_query = given(api_requests=build_api_requests("POST /events/payments", *bodies))
    assert run_query(ingest.ingest_rejected_requests, "request_id", "reason") == [
        (0, "malformed")
    ]
    assert run_query(ingest.requests_to_stored_alerts, "event_id", "amount") == [
        ("n", float("inf")),
        ("s", float("inf")),
    ]
    stored = run_query(ingest.ingest_payments, "id", "type", "account_id", "payload")
    assert [row[:3] for row in stored[:2]] == [
        ("1.5", '{"account_id":2.50}', None),
        ("1.50", "payment", "a"),
    ]
    assert [json.loads(row[3])["amount"] for row in stored[2:]] == [float("inf")] * 2


def test_escaped_field_names_and_nested_json_in_records_and_logs(given):
    values = [
        '{"\\u0061mount":"12"}',
        '{"typ\\u0065":"payment"}',
        '{"type":{"amount":"5"}}',
    ]
    run_query = given(
        topic_records=records(PAYMENTS_TOPIC, values),
        log_lines=[("containers/c", 1, '{"l\\u006fg":"x"}')],
    )
    assert run_query(topics.topic_contract_violations, "kafka_offset") == [(0,), (2,)]
    decoded = run_query(alerts.decode_money_events, "amount", "type")
    assert decoded == [(0, "payment"), (0, '{"amount":"5"}'), (12, "unknown")]
    assert run_query(logs.container_log_shipping_stream, "parsed", "message") == [
        (True, "x")
    ]


def test_java_stack_trace_is_grouped_with_its_error_across_log_rotation(given):
    older = build_log_lines(
        "c/c.log.1",
        "[2025-03-10T00:00:00.000] [ERROR] row 1 lost",
        "",
        "app.StoreException: ERROR: taken",
    )
    newer = [
        "\tat app.Store.save(Store.java:1)",
        " INFO 3 entries of level ERROR",
        "app.HeapError",
        "\tat app.Main",
    ]
    newer += [
        "2025-03-10 00:00:00.000 ERROR 1 --- [worker-1] row 22 lost",
        "Caused by: app.HeapError",
        "ERRORS: none",
    ]
    without_trace = build_log_lines("d/d.log", "ERROR row 3 lost")
    run_query = given(
        service_log_lines=[*older, *build_log_lines("c/c.log", *newer)],
        log_lines=without_trace,
    )
    assert run_query(logs.container_error_groups) == [
        ("ERROR row # lost", 3, 4, 2, at(), at())
    ]


def test_alert_reconciliation(given):
    run_query = given(
        payments=[
            paid("o", 10_000),
            paid("m", 1e5),
            paid("d", 1e5),
            paid("u", 9999.99),
            paid("quiet", 1),
        ],
        topic_records=build_keyed_records(ALERTS_TOPIC, "omddu") * 2,
        alerts=[
            {"id": alert_id, "event_id": key}
            for alert_id, key in enumerate(["o", "d", None])
        ],
    )
    assert run_query(alerts.alert_reconciliation) == [
        ("d", 1, 2, 1, "duplicated"),
        ("m", 1, 1, 0, "missing"),
        ("o", 1, 1, 1, "ok"),
        ("u", 0, 1, 0, "unexpected"),
    ]


def test_outbox_audits_and_delays(given):
    sent = {"o": True, "l": True, "d": True, "u": False, "p": None}
    run_query = given(
        outbox=[
            (n, "payment", key, PAYMENTS_TOPIC, None, sent[key], at(), None)
            for n, key in enumerate(sent)
        ],
        payments=[
            *(paid(key, 1) for key in "oldu"),
            paid("new", 1),
            paid("cleaned", 1, -1),
        ],
        topic_records=build_keyed_records(PAYMENTS_TOPIC, "odfdfu") * 2,
    )
    statuses = dict(run_query(outbox.outbox_delivery_audit, "event_id", "status"))
    assert statuses == {
        "o": "ok",
        "l": "lost",
        "d": "duplicated",
        "u": "unmarked",
        "p": "pending",
        "f": "foreign",
    }
    assert run_query(outbox.dual_write_audit) == [
        ("payment", "new", "no_outbox_row", 0),
        ("payment", "p", "no_event", 1),
    ]
    assert run_query(outbox.outbox_publish_delays) == [
        (PAYMENTS_TOPIC, at(), 5, 3, 2000, 5000)
    ]


def test_consumer_lag_and_partition_ordering(given):
    seconds_by_offset = {0: 10, 5: 7.5, 105: 7200}
    published = [
        (ALERTS_TOPIC, 0, offset, None, None, at(second))
        for offset, second in seconds_by_offset.items()
    ]
    stored = [
        {"id": 1, "kafka_partition": 0, "kafka_offset": 5, "created_at": at(3600)}
    ]
    run_query = given(topic_records=[*published, published[0]], alerts=stored)
    assert run_query(topics.consumer_lag) == [(0, 105, 5, 100, False)]
    assert run_query(topics.consumer_lag_timeline, "hour_start", "lag") == [
        (at(), 6),
        (at(3600), 0),
        (at(7200), 100),
    ]
    assert run_query(topics.topic_order_audit) == [
        (ALERTS_TOPIC, 0, 3, 1, 103, 1, 2500)
    ]


def test_token_redemption_and_lifecycle(given):
    replies = [
        (-1, "t", "7"),
        (5, "t", "8"),
        (120, "t", " 7 "),
        (120, "t", "7"),
        (121, "late", "7"),
    ]
    events = [
        (-n, at(), "challenge", None, None, None, token, 7, None)
        for n, token in enumerate(["t", "late"], 1)
    ]
    events += [
        (n, at(s), "reply", None, None, None, token, None, text)
        for n, (s, token, text) in enumerate(replies)
    ]
    run_query = given(auth_events=events)
    outcomes = ["unknown", "wrong", "passed", "used", "expired"]
    assert run_query(auth.token_redemption, "event_id", "outcome") == list(
        enumerate(outcomes)
    )
    assert run_query(auth.token_lifecycle_stream) == [
        ("late", at(), None, None, 0),
        ("t", at(), 2, at(120), 1),
    ]


def test_service_health_and_dashboard(given):
    calls = [(-1, 200, 999), (0, 500, 10), (30, None, 30), (900, 404, None)]
    events = [
        (n, at(second), "/a", status, ms, None, None, None)
        for n, (second, status, ms) in enumerate(calls)
    ]
    run_query = given(request_events=events)
    health = run_query(
        requests.service_health, "hour_start", "requests", "errors", "p95_latency_ms"
    )
    assert health == [(at(-3600), 1, 0, 999), (at(), 3, 1, 29)]
    panels = run_query(requests.live_dashboard_stream)
    assert [row for row in panels if row[2]] == [
        ("amount", "/a", 3, None),
        ("events_per_minute", "2025-03-10 00:00", 2, None),
        ("events_per_minute", "2025-03-10 00:15", 1, None),
        ("latency", "/a", 3, 20),
    ]
    assert len(panels) == 16 + 2


def test_proxy_reports(given):
    calls = [
        ("00:00", 200, "a:1, b:1", "9, 1"),
        ("00:30", 502, "a:1", "2"),
        ("01:00", 503, "a:1", "-"),
    ]
    calls += [
        ("01:31", 500, "a:1", "4"),
        ("02:00", 399, "a:1", "3"),
        ("02:00", 204, "b:1", "2"),
    ]
    lines = [
        access_log_line(f"10/Mar/2025:00:{time} +0000", *rest) for time, *rest in calls
    ]
    run_query = given(
        log_lines=[
            ("proxy/p/a.log", line_no, line) for line_no, line in enumerate(lines, 1)
        ]
        * 2
    )
    distribution = run_query(logs.upstream_distribution)
    assert distribution == [
        ("a:1", 1, 3, Decimal("33.33"), 3),
        ("b:1", 2, 0, Decimal("66.67"), 1.5),
    ]
    assert run_query(logs.upstream_outage_episodes) == [("a:1", at(), at(60), 3, 1)]
    assert run_query(logs.proxy_service_health, "endpoint", "requests", "errors") == [
        ("/a", 6, 3)
    ]


def test_user_updates_and_deletes(given):
    changes = [
        ("a", "free", "new"),
        ("b", "free", "x"),
        ("b", "a@test", "x"),
        ("a", "last", ""),
    ]
    commands = [
        ("PUT /users", user, user_body(email, passwordHash=pw_hash))
        for user, email, pw_hash in changes
    ]
    commands += [("DELETE /users", user, None) for user in "abbz"]
    run_query = given(
        app_users=[
            {"id": user, "email": f"{user}@test", "hashed_password": "old"}
            for user in "ab"
        ],
        api_requests=[
            (request_id, at(), *command) for request_id, command in enumerate(commands)
        ],
        chat_messages=[(1, "hello", "a", at(), 1)],
    )
    updated = run_query(users.user_update_batch, "id", "email", "hashed_password")
    assert updated == [("a", "last", "new"), ("b", "b@test", "old")]
    assert run_query(users.user_delete_batch) == [
        ("a", 1, 1, "blocked"),
        ("b", 2, 0, "deleted"),
        ("z", 1, 0, "not_found"),
    ]
