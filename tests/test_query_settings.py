"""Tests for queries with non-default parameters. User data is synthetic."""

from datetime import date, datetime, timedelta

from tests.building import at, append_input_file, records, collect_sorted_rows
from txnflow.operators.constraints import RowConstraints
from txnflow.plans import fraud, requests, schema, topics, users
from txnflow.sources.catalog import (
    API_REQUESTS,
    PAYMENTS,
    REQUEST_EVENTS,
    TOPIC_RECORDS,
    TRANSFERS,
    USERS,
)


def test_time_range_bounds_are_inclusive_across_midnight(spark, source):
    append_input_file(
        source,
        REQUEST_EVENTS,
        [{"doc_id": second, "ts": at(second)} for second in (-31, -30, 30, 31)],
    )
    end = datetime(2025, 3, 10, 0, 0, 30)
    result_df = requests.request_time_range_scan(
        spark, source.root, span=timedelta(minutes=1), end=end
    )
    assert collect_sorted_rows(result_df, "doc_id", "day") == [
        (-30, date(2025, 3, 9)),
        (30, date(2025, 3, 10)),
    ]


def test_latest_requests_with_custom_filter_or_no_filter(spark, source):
    append_input_file(
        source,
        REQUEST_EVENTS,
        [
            {"doc_id": n, "ts": at(n), "user_id": user_id}
            for n, user_id in enumerate("aab")
        ],
    )
    user_requests_df = requests.latest_tagged_requests(
        spark, source.root, field="user_id", value="a", count=1
    )
    assert collect_sorted_rows(user_requests_df, "doc_id") == [(1,)]
    assert collect_sorted_rows(
        requests.latest_tagged_requests(spark, source.root, field=None, count=1),
        "doc_id",
    ) == [(2,)]


def test_account_velocity_with_short_window(spark, source):
    seconds = [*range(40), 45]
    append_input_file(
        source,
        PAYMENTS,
        [(str(second), None, 1.0, None, "a", None, at(second)) for second in seconds],
    )
    append_input_file(source, TRANSFERS, [])
    flagged_df = fraud.account_velocity(
        spark, source.root, span=timedelta(seconds=2), threshold=2.99
    )
    assert collect_sorted_rows(flagged_df, "created_at", "window_events") == [
        (at(second), 3) for second in range(2, 40)
    ]


def test_replay_with_custom_topic(spark, source):
    append_input_file(
        source, TOPIC_RECORDS, records("a", ["x"]) + records("b", ["y"]) * 2
    )
    assert collect_sorted_rows(
        topics.alert_topic_replay(spark, source.root, topic="b"), "record_value"
    ) == [("y",)]


def test_lookup_by_id(spark, source):
    append_input_file(
        source, USERS, [{"id": user_id, "email": f"{user_id}@test"} for user_id in "ab"]
    )
    append_input_file(
        source,
        API_REQUESTS,
        [{"target_id": target_id} for target_id in ("a", "a", "B", None)],
    )
    assert collect_sorted_rows(
        users.user_lookup_by_email(spark, source.root, column="id"), "email"
    ) == [("a@test",)]


def test_custom_constraints(spark, source):
    append_input_file(
        source,
        PAYMENTS,
        [{"id": row_id, "currency": "EUR", "account_id": row_id} for row_id in "ab"]
        + [{"id": "c"}],
    )
    append_input_file(source, USERS, [{"id": "a"}])
    foreign_keys = {"owner": schema.ForeignKey(PAYMENTS, "account_id", (USERS,))}
    unique_keys = {"currency": schema.UniqueKey(PAYMENTS, ("currency",))}
    row_constraints = {PAYMENTS: RowConstraints(enum={"account_id": ["b"]})}
    assert collect_sorted_rows(
        schema.foreign_key_orphans(spark, source.root, relations=foreign_keys)
    ) == [("owner", "b", "b")]
    assert collect_sorted_rows(
        schema.duplicate_keys(spark, source.root, keys=unique_keys)
    ) == [("currency", "EUR", 2, "a")]
    violations_df = schema.row_constraint_violations(
        spark, source.root, rules=row_constraints
    )
    assert collect_sorted_rows(violations_df) == [
        ("payments", "a", "account_id", "enum")
    ]
