"""Test requests, events and alerts against hand-computed expected values. All messages are synthetic."""

import json

import pytest

from tests.building import at, create_df, records, collect_sorted_rows
from tests.odd_rows import envelope, outbox_row
from txnflow.operators import alerts, ingest, outbox, rules
from txnflow.operators.change_feed import parse_changes
from txnflow.operators.request_events import enrich_request_events, parse_request_events
from txnflow.sources.catalog import API_REQUESTS, OUTBOX, TOPIC_RECORDS


def collect_by_offset(df, *columns: str) -> list[tuple]:
    return [row[1:] for row in collect_sorted_rows(df, "kafka_offset", *columns)]


def validate_payment_requests(spark, bodies):
    requests = [
        (i, at(i), ingest.PAYMENT.route, None, body) for i, body in enumerate(bodies)
    ]
    return ingest.validate_requests(create_df(spark, API_REQUESTS, requests))


def test_amount_and_type_are_parsed_leniently(spark):
    cases = {
        '{"type":"payment","amount":10000}': (True, 10_000.0, "payment"),
        '{"type":null,"amount":" 15000 "}': (True, 15_000.0, "unknown"),
        '{"type":5,"amount":1e7}': (True, 1e7, "5"),
        '{"amount":1,"amount":20000} x': (True, 20_000.0, "unknown"),
        '{"amount":9999.99}': (True, 9_999.99, "unknown"),
        '{"amount":true}': (True, 1.0, "unknown"),
        **dict.fromkeys(
            [
                '{"amount":"12abc"}',
                '{"amount":"NaN"}',
                '{"amount":[15000]}',
                '{"Amount":15000}',
                "{}",
            ],
            (True, 0.0, "unknown"),
        ),
        **dict.fromkeys(
            ["{'amount':15000}", '[{"amount":15000}]', "bad", "", None],
            (False, None, None),
        ),
    }
    events_df = alerts.decode_events(
        create_df(spark, TOPIC_RECORDS, records("t", cases))
    )
    assert collect_by_offset(events_df, "valid", "amount", "type") == list(
        cases.values()
    )
    assert collect_sorted_rows(alerts.over_threshold(events_df), "kafka_offset") == [
        (0,),
        (1,),
        (2,),
        (3,),
    ]


@pytest.mark.parametrize("threshold", [0.5, 100, 9_999.5, 10_000])
def test_amount_prefilter_matches_full_parse(spark, threshold):
    amounts = [
        "99.99",
        "100",
        "9999.99",
        "9999.99999999999999",
        "10000",
        "1e4",
        "9.9E+3",
        '"10000"',
        " 10000",
        "true",
    ]
    values = [f'{{"amount":{amount}}}' for amount in amounts]
    values += [
        '{"amount":1,"amount":1e9}',
        '{"amount" :1e9}',
        '{"amount":1,"\\u0061mount":1e9}',
    ]
    input_df = create_df(spark, TOPIC_RECORDS, records("t", values))
    expected_df = alerts.over_threshold(alerts.decode_events(input_df), threshold)
    assert collect_sorted_rows(
        alerts.filter_large_events(input_df, threshold), "kafka_offset"
    ) == collect_sorted_rows(expected_df, "kafka_offset")


def test_alert_records_have_event_key_and_valid_json_value(spark):
    values = ['{"type":"payment","amount":15000}', '{"type":"a\\"b","amount":1e7}']
    alerts_df = alerts.to_alert_records(
        alerts.decode_events(create_df(spark, TOPIC_RECORDS, records("t", values)))
    )
    assert collect_by_offset(alerts_df, "record_key", "record_value") == [
        ("k0", '{"alert":"threshold_exceeded","type":"payment","amount":15000.0}'),
        ("k1", '{"alert":"threshold_exceeded","type":"a\\"b","amount":1.0E7}'),
    ]


def test_nested_amount_determines_risk_level(spark):
    values = [
        '{"payload":{"amount":5},"amount":20000}',
        '{"amount":"12000x"}',
        '{"amount":"x"}',
        "{}",
        "text",
    ]
    enriched_df = alerts.enrich_alerts(
        create_df(spark, TOPIC_RECORDS, records("t", values))
    )
    expected = [
        (5.0, "normal"),
        (12_000.0, "high"),
        (0.0, "normal"),
        (None, None),
        (None, None),
    ]
    assert collect_by_offset(enriched_df, "amount", "risk_level") == expected


def test_default_type_is_stored_but_not_published(spark):
    accepted_df = ingest.accepted(
        validate_payment_requests(
            spark, ['{"id":"p","amount":"15000","account_id":"a","x":1}']
        )
    )
    [(stored_type, payload)] = collect_sorted_rows(
        ingest.to_table_rows(accepted_df, ingest.PAYMENT), "type", "payload"
    )
    assert stored_type == "payment"
    assert json.loads(payload) == {
        "id": "p",
        "type": None,
        "amount": 15000,
        "currency": None,
        "accountId": "a",
    }


def test_rejected_requests_report_all_validation_errors(spark):
    bodies = [
        '{"id":"a","amount":0.01}',
        '{"id":"\\t","amount":0}',
        "{}",
        '{"id":1,"amount":true}',
        "[]",
    ]
    assert collect_sorted_rows(
        ingest.explode_rejections(validate_payment_requests(spark, bodies)),
        "request_id",
        "reason",
    ) == [
        (1, "blank_id"),
        (1, "not_positive"),
        (2, "blank_id"),
        (2, "missing_amount"),
        (3, "bad_amount"),
        (4, "malformed"),
    ]


def test_resubmitted_id_is_stored_once_and_queued_twice(spark):
    accepted_df = ingest.accepted(
        validate_payment_requests(
            spark, ['{"id":"p","amount":1}', '{"id":"p","amount":2}']
        )
    )
    assert collect_sorted_rows(
        ingest.get_latest_requests(accepted_df), "id", "amount"
    ) == [("p", 2.0)]
    assert collect_sorted_rows(
        ingest.to_outbox(accepted_df, 100), "id", "type", "sent"
    ) == [
        (101, "payments.events", False),
        (103, "payments.events", False),
    ]


def test_outbox_positions_continue_across_pages(spark):
    sent_flags = [False, None, False, True, False, False]
    rows = [
        {"id": i, "sent": sent, "created_at": at(-i)}
        for i, sent in enumerate(sent_flags)
    ]
    page_df = outbox.get_pending_page(
        create_df(spark, OUTBOX, [*rows, {"id": -1, "sent": False}]), size=3, page=1
    )
    assert collect_sorted_rows(page_df, "position", "id") == [(4, 0), (5, -1)]


@pytest.mark.parametrize(("strict", "flagged"), [(False, ["b", "c"]), (True, ["b"])])
def test_high_amount_rule(spark, strict, flagged):
    events = [
        '{"id":"a","amount":1000}',
        '{"id":"b","amount":2000}',
        '{"id":"c","amount":2000,"currency":"EUR"}',
    ]
    changes_df = create_df(
        spark,
        TOPIC_RECORDS,
        records("t", [envelope("u", outbox_row(1, event)) for event in events]),
    )
    matches_df = rules.apply_rules(
        rules.extract_outbox_events(parse_changes(changes_df), strict),
        [rules.HIGH_AMOUNT],
    )
    assert collect_sorted_rows(matches_df, "message") == [
        (f"High amount transaction detected: {event_id}",) for event_id in flagged
    ]


def test_key_value_parsing_preserves_colons_in_values_and_unknown_fields(spark):
    values = [
        "{@timestamp:2025-03-09T00:00:00Z,status_code:200.9,endpoint:/api/x,trace:a:b}",
        None,
    ]
    parsed_df = enrich_request_events(
        parse_request_events(create_df(spark, TOPIC_RECORDS, records("t", values)))
    )
    assert collect_by_offset(
        parsed_df, "ts", "status_code", "endpoint", "other_fields"
    ) == [
        (at(days=-1), 200, "/api/x", [("trace", "a:b")]),
        (at(1), None, None, None),
    ]
