"""Edge cases and malformed input for every table.

All data is synthetic, including the password hashes, chat messages and corrupted text.
"""

import json

from tests.building import at, records
from txnflow.sources import catalog

NAN, INF = float("nan"), float("inf")
FIRST_ID = 1_000_000
PARTITION = 77


def with_sequential_ids(rows: list[tuple]) -> list[tuple]:
    return [(FIRST_ID + index, *row) for index, row in enumerate(rows)]


def envelope(op: str, after: object = None, before: object = None) -> str:
    return json.dumps({"payload": {"before": before, "after": after, "op": op}})


def outbox_row(row_id: object, payload: object, **fields: object) -> dict:
    return {
        "id": row_id,
        "aggregate_id": "odd",
        "type": "payments.events",
        "payload": payload,
        **fields,
    }


def user_body(email: str | None, **fields: str | None) -> str:
    return json.dumps(
        {"email": email, "firstName": "Ann", "lastName": "", "role": "user", **fields}
    )


def access_log_line(
    timestamp: str,
    status: int,
    upstreams: str,
    response_times: str,
    request: str = "GET /a?b=1 HTTP/1.1",
) -> str:
    return f'10.0.0.1 - - [{timestamp}] "{request}" {status} 5 "" "-" "-" upstream: {upstreams} response_time: {response_times}'


MONEY_VALUES = [
    '{"type":"payment","amount":10000}',
    '{"type":"payment","amount":9999.99}',
    '{"type":"","amount":" 15000 "} and more }',
    '{"type":5,"amount":1e7}',
    '{"amount":1,"amount":20000,"type":"a\\"b","type":"q\\"}"}',
    '{"amount":20000,"amount":null}',
    '{"amount":"true"}',
    '{"amount":true,"type":null}',
    '{"amount":{"a":1,"a":2},"note":"x, \\"amount\\":\\"7"}',
    '{"amount":NaN}',
    '{"amount":15000,}',
    '{"amount":15000,"note":"cut',
    '{"amount":15000,"list":[1,',
    '{"amount":15000',
    '{"note":"raw\ttab","amount":15000}',
    ' \n{"":1," a ":[],"é":false}',
    "{}",
    "null",
    '"text"',
    "\t\n",
]
ALERT_VALUES = [
    '{"payload":{"amount":5},"amount":20000}',
    '{"payload":{"amount":1,"amount":"12000x"}}',
    '{"payload":"{\\"amount\\":50000}","amount":7}',
    '{"payload":{"amount":true},"amount":20000}',
    '{"amount":"[1]","alert":null}',
    '{"amount":[1],"type":7}',
    '{"amount":"-.5e1 EUR"} tail',
]
CHANGE_VALUES = [
    envelope(
        "c",
        outbox_row(
            FIRST_ID + 50, '{"id":7,"amount":"1000.01"}', sent="true", created_at="soon"
        ),
    ),
    envelope(
        "r",
        outbox_row(
            FIRST_ID + 51,
            '{"amount":1000}',
            created_at="2025-03-10T01:00:00.1234567+01:00",
        ),
    ),
    envelope("u", outbox_row(FIRST_ID + 51, '{"amount":5,"amount":2000}', sent=True)),
    envelope("d", before={"id": FIRST_ID}),
    None,
    envelope(
        "c",
        outbox_row(
            FIRST_ID, {"id": "not text", "amount": 5000}, type="tópico/../nuevo"
        ),
    ),
    envelope("d", before={"id": FIRST_ID + 1}),
    envelope("d", before={"id": FIRST_ID + 99}),
    envelope("c", outbox_row("12", '{"id":"x","amount":5000} tail')),
    envelope("c", outbox_row(1.5, None, type="")),
    envelope("x", outbox_row(FIRST_ID + 2, '{"id":" x ","amount":5000}')),
    envelope("c", json.dumps(outbox_row(FIRST_ID + 52, "{}"))),
    envelope("c", outbox_row(FIRST_ID + 53, "{}")) + " tail",
    '{"payload":[]}',
]
REQUEST_VALUES = [
    '{"@timestamp":"2025-03-09T23:59:59.9999999-03:30","timestamp":null," amount":"1e4x"}',
    '{"@timestamp":"2025-03-09T02:30:00","status_code":3000000000,"latency_ms":-12.9,"amount":true}',
    "{ @timestamp : 2025-03-01T10:00:00Z , endpoint : /a:b , endpoint:/c, lonely, user_id: }",
    "amount:,status_code:x,:y",
    '{"endpoint":"/a"} tail',
    "{}",
]
CHAT_VALUES = [
    "{}",
    '{"content":" 😀\\n","sender":7,"type":null,"conversationId":"3","sentAt":"2025-03-09T02:30:00.123456789"}',
    '{"type":"chat"}',
    '{"type":"JOIN","conversationId":1.5,"sentAt":"2025-02-30T00:00:00"}',
    '{"type":"JOIN"} tail',
]
TOPIC_RECORDS = [
    *records(catalog.PAYMENTS_TOPIC, MONEY_VALUES, PARTITION),
    *records(catalog.TRANSFERS_TOPIC, MONEY_VALUES[:3], PARTITION) * 3,
    *records(catalog.ALERTS_TOPIC, ALERT_VALUES + MONEY_VALUES, PARTITION) * 2,
    *records(catalog.CHANGES_TOPIC, CHANGE_VALUES, PARTITION) * 2,
    *records(catalog.REQUESTS_TOPIC, REQUEST_VALUES, PARTITION) * 2,
    *records(catalog.CHAT_TOPIC, CHAT_VALUES, PARTITION) * 2,
    (
        catalog.PAYMENTS_TOPIC,
        PARTITION,
        1 << 30,
        "on-time",
        '{"amount":10000}',
        at(-600),
    ),
    (
        catalog.PAYMENTS_TOPIC,
        PARTITION,
        1 << 31,
        "too-late",
        '{"amount":10000}',
        at(-600.000001),
    ),
    (catalog.ALERTS_TOPIC, PARTITION, 100, "on-time", None, at()),
    (catalog.ALERTS_TOPIC, PARTITION + 1, 5, "on-time", None, at(days=-5)),
    (catalog.ALERTS_TOPIC, PARTITION, 101, "too-late", "", at()),
    (catalog.ALERTS_TOPIC, PARTITION, 102, None, "{}", at(299.999999)),
    (catalog.ALERTS_TOPIC, PARTITION, 103, None, "{}", at(300)),
]

PAYMENT_AMOUNTS = [
    (6000.005, 0),
    (4000, 300),
    (-0.004, 300),
    (9000, 300.000001),
    (-20000, 301),
    (NAN, 1),
    (INF, 2),
]
PAYMENT_AMOUNTS += [(2, -86_400)] * 5 + [
    (10, 5000),
    (10.005, 5000),
    (None, 3),
    (1000, 40_000),
    (100, 50_000),
]
PAYMENTS = [
    (f"odd-{index}", None, amount, None, "", None, at(second))
    for index, (amount, second) in enumerate(PAYMENT_AMOUNTS)
] + [
    ("😀" * 100, "x" * 101, 20000.0, "unknown", "odd-a", "{}", None),
    ("odd-both", None, 1e4, "", None, None, at()),
]

TRANSFER_LEGS = [
    ("a", "b", 10),
    ("b", "c", 10),
    ("c", "a", 5),
    ("b", "a", 20),
    ("a", "c", 1),
    ("c", "b", 30),
]
TRANSFER_LEGS += [("a", "b", 50), ("c", "d", 9), ("e", "e", 0)]
TRANSFERS = [
    (
        f"odd-t{index}",
        None,
        1000.005 + index,
        f"odd-{sender}",
        f"odd-{receiver}",
        None,
        at(second),
    )
    for index, (sender, receiver, second) in enumerate(TRANSFER_LEGS)
] + [
    ("odd-both", None, 1e4, "", "odd-f", None, at()),
    ("odd-nan", None, NAN, "odd-f", "", None, at(9000)),
]

PAYMENT_ROUTE = "POST /events/payments"
TRANSFER_ROUTE = "POST /events/transfers"
API_REQUESTS = [
    (
        -3,
        at(9),
        PAYMENT_ROUTE,
        None,
        '{"id":"odd-0","amount":10000,"accountId":"a","account_id":null}',
    ),
    (
        -4,
        at(),
        "SEND /chat",
        None,
        '{"content":"","sender":"","conversationId":-1,"type":"join"}',
    ),
    *with_sequential_ids(
        [
            (
                at(8),
                PAYMENT_ROUTE,
                None,
                '{"id":"odd-0","amount":"1e4","account_id":"a", "accountId" : 7}',
            ),
            (
                at(8),
                PAYMENT_ROUTE,
                None,
                '{"id":" odd-0","amount":0.01,"type":"","x":{"account_id":"n"}}',
            ),
            (
                at(8),
                PAYMENT_ROUTE,
                None,
                '{"id":" odd-0","amount":2e7,"currency":"a, \\"account_id\\":1"}',
            ),
            (at(), PAYMENT_ROUTE, None, '{"id":"\\t","amount":0}'),
            (at(), PAYMENT_ROUTE, None, '{"id":"tail","amount":5} x'),
            (at(), PAYMENT_ROUTE, None, '{"id":"two","amount":5},{"id":"more"}'),
            (at(), PAYMENT_ROUTE, None, '{"id":"closed","amount":5}]}'),
            (
                at(),
                TRANSFER_ROUTE,
                None,
                '{"id":"odd-0","amount":10000,"fromAccount":"a","from":"b","to_account":1}',
            ),
            (at(), TRANSFER_ROUTE, None, '{"id":true,"amount":"Infinity"}'),
            (at(), TRANSFER_ROUTE, None, "{}"),
            (
                at(),
                "SEND /chat",
                None,
                '{"content":"hi","sender":"odd-1","conversationId":-1,"type":"LEAVE"}',
            ),
            (
                at(),
                "SEND /chat",
                None,
                '{"content":"hi","content":null,"sender":"odd-1"}',
            ),
            (
                at(2),
                "POST /users",
                "odd-1",
                user_body("free@odd.test", passwordHash=""),
            ),
            (at(1), "POST /users", None, user_body("free@odd.test")),
            (
                at(2),
                "POST /users",
                None,
                user_body("free@odd.test", passwordHash="made-up"),
            ),
            (at(3), "PUT /users", "odd-1", user_body("two@odd.test")),
            (
                at(4),
                "PUT /users",
                "odd-2",
                user_body("next@odd.test", passwordHash="made-up"),
            ),
            (at(5), "PUT /users", "odd-2", user_body("two@odd.test", passwordHash="")),
            (at(6), "PUT /users", "odd-1", user_body("next@odd.test")),
            (at(7), "DELETE /users", "odd-1", None),
            (at(7), "DELETE /users", "odd-2", "ignored"),
        ]
    ),
]

LOGIN_SECONDS = [-30, -20, -10, 0, 10, 20, 30, 30.000001, 32, 41, 41, 41]
AUTH_EVENTS = with_sequential_ids(
    [
        (at(second), "login", "", "one@odd.test", second in (20, 32), None, None, None)
        for second in LOGIN_SECONDS
    ]
    + [
        (at(days=day), "login", None, "slow@odd.test", False, None, None, None)
        for day in (-6, -3, 0, 3)
    ]
    + [
        (at(), "reply", None, None, None, "odd", None, "41"),
        (at(), "challenge", None, None, None, "odd", 42, None),
        (at(), "challenge", None, None, None, "odd", 41, None),
        (at(-1), "reply", None, None, None, "odd", None, "42"),
        (at(5), "reply", None, None, None, "odd", None, "42.0"),
        (at(120), "reply", None, None, None, "odd", None, "\x01+042\n"),
        (at(120), "reply", None, None, None, "odd", None, "42"),
        (at(121), "reply", None, None, None, "odd", None, "42"),
        (at(), "challenge", None, None, None, "", None, None),
        (at(days=3), "challenge", None, None, None, "", 1, None),
        (at(1, days=3), "reply", None, None, None, "", None, "1"),
        (at(1), "reply", None, None, None, "", None, None),
    ]
)

PROXY_LINES = [
    access_log_line("10/Mar/2025:00:00:00 +0000", 502, "a:1, a:1", "0.1, -"),
    access_log_line(
        "09/Mar/2025:20:30:30 -0330", 200, "a:1, b:1", "0.1, 0.25", "GET /only-two"
    ),
    access_log_line(
        "10/Mar/2025:00:01:01 +0000", 503, "a:1", "3", "one two three four"
    ),
    access_log_line("10/Mar/2025:00:01:01 +0000", 501, "-", "-", ""),
    access_log_line("31/Feb/2025:00:00:00 +0000", 200, "a:1", "1"),
    access_log_line("10/Mar/2025:00:00:00 +0000", 200, "a:1", "1") + " extra",
]
CONTAINER_LINES = [
    '{"log":"Connection_refused\\n\\n","stream":7,"time":"2025-04-01T00:00:00.9999999+02:00"}',
    '{"log":"éconnection refused, connection refused9","time":"2025-04-01T00:00:00Z"}',
    '{"log":7,"stream":"stdout","time":"2025-04-01T00:00:00Z"}',
    '{"log":"","time":"2025-04-01 00:00:00"}',
    '{"log":"SerializationException"} tail',
]

EDGE_CASE_ROWS = {
    catalog.PAYMENTS: PAYMENTS,
    catalog.TRANSFERS: TRANSFERS,
    catalog.API_REQUESTS: API_REQUESTS,
    catalog.TOPIC_RECORDS: TOPIC_RECORDS,
    catalog.AUTH_EVENTS: AUTH_EVENTS,
    catalog.OUTBOX: with_sequential_ids(
        [
            (
                "payment",
                "k0",
                catalog.PAYMENTS_TOPIC,
                MONEY_VALUES[0],
                None,
                None,
                "kept",
            ),
            (
                "payment",
                "k0",
                catalog.PAYMENTS_TOPIC,
                MONEY_VALUES[0],
                True,
                at(),
                None,
            ),
            (None, None, "tópico/../" + "x" * 300, None, False, None, None),
            ("transfer", "odd-0", "", "{}", False, at(), None),
        ]
    ),
    catalog.ALERTS: with_sequential_ids(
        [
            ("odd-t0", None, None, 99_999_999.995, None, PARTITION, 0, at(days=-30)),
            ("odd-both", None, None, 2.675, None, PARTITION, 500, at(days=30)),
            ("odd-both", None, None, NAN, None, PARTITION + 5, 1, at(8999)),
            (None, None, None, -INF, None, None, 1, None),
        ]
    ),
    catalog.USERS: [
        ("odd-1", "one@odd.test", "made-up", "r" * 50, None, "", None, None),
        ("odd-2", "two@odd.test", "made-up", "r" * 51, "Bo", "Li", False, at()),
    ],
    catalog.CONVERSATIONS: with_sequential_ids([("Chat", at()), (None, at())]),
    catalog.MESSAGES: with_sequential_ids(
        [("hi", "odd-1", at(), FIRST_ID)] * 3 + [("", "ODD-1", at(-1), FIRST_ID)]
    ),
    catalog.REQUEST_EVENTS: with_sequential_ids(
        [
            (at(400, days=7), "", None, None, None, None, "backend_events"),
            (at(-500, days=7), "é", 500, -1, 0.0, None, None),
            (at(-500.000001, days=7), None, 599, 7, -3.5, None, "backend_events "),
        ]
    ),
    catalog.LOG_LINES: [
        (path, line_number, line)
        for path, lines in (
            ("proxy/odd/a.log", PROXY_LINES),
            ("containers/odd/odd-json.log", CONTAINER_LINES),
        )
        for line_number, line in enumerate(lines, 1)
    ]
    * 2,
    catalog.SERVICE_LOG_LINES: [],
    catalog.FRAUD_LABELS: with_sequential_ids(
        [("payment", "odd-0", is_fraud, at()) for is_fraud in (False, True, None)]
    ),
    catalog.ARRIVING_RECORDS: [
        row for row in TOPIC_RECORDS if row[0] in catalog.MONEY_TOPICS
    ],
}
