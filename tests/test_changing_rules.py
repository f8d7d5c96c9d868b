"""Tests for adding rule versions while the stream is running."""

import json
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tests.building import at, append_input_file, collect_sorted_rows
from tests.crashing import crash_after_writes
from txnflow.cli import main
from txnflow.operators.rules import RuleVersion
from txnflow.sources.catalog import ALERTS_TOPIC, PAYMENTS, TRANSFERS
from txnflow.sources.topics import read_topics
from txnflow.streaming.rules import (
    RULE_MATCHES,
    RULE_VERSIONS,
    RULES_USED,
    add_rule_versions,
    apply_changing_rules,
)


def append_payments(source, *payments: tuple[str, float, float | None]) -> None:
    rows = [
        {
            "id": payment_id,
            "amount": amount,
            "created_at": None if second is None else at(second),
        }
        for payment_id, amount, second in payments
    ]
    append_input_file(source, PAYMENTS, rows)


def test_rule_versions_apply_from_effective_time_without_restart(source, output):
    append_input_file(source, TRANSFERS, [])
    append_payments(source, ("before any rule", 500, 0))
    query = apply_changing_rules(source, output, every=timedelta(milliseconds=100))

    def drain_stream() -> None:
        query.processAllAvailable()
        query.processAllAvailable()

    try:
        drain_stream()
        add_rule_versions(source, [RuleVersion("big", 1, None, "amount > 100")])
        append_payments(source, ("a", 101, 0), ("b", 50, 0), ("undated", 500, None))
        drain_stream()
        add_rule_versions(
            source,
            [
                RuleVersion("big", 2, at(10), "amount > 10"),
                RuleVersion("big", 4, at(30), None),
            ],
        )
        append_input_file(
            source, RULE_VERSIONS, [("big", 3, at(20), "no_such_column > 1")]
        )
        append_payments(
            source,
            ("late", 50, 9.999999),
            ("c", 50, 10),
            ("d", 50, 29),
            ("off", 500, 30),
        )
        drain_stream()
    finally:
        query.stop()
    assert collect_sorted_rows(output.read(RULE_MATCHES), "id", "version") == [
        ("a", 1),
        ("c", 2),
        ("d", 2),
    ]
    published = collect_sorted_rows(
        read_topics(output, [ALERTS_TOPIC]), "record_key", "record_value"
    )
    assert [
        (key, json.loads(value)["rule_id"], json.loads(value)["version"])
        for key, value in published
    ] == [
        ("a", "big", 1),
        ("c", "big", 2),
        ("d", "big", 2),
    ]
    assert collect_sorted_rows(
        output.read(RULES_USED).filter("fault LIKE '%no_such_column%'"), "version"
    ) == [(3,)]


def test_retried_batch_ignores_versions_added_after_first_attempt(source, output):
    add_rule_versions(source, [RuleVersion("big", 1, None, "amount > 100")])
    append_input_file(source, TRANSFERS, [])
    append_payments(source, ("a", 101, 0), ("b", 50, 0))
    with crash_after_writes(2), pytest.raises(StreamingQueryException, match="Crash"):
        apply_changing_rules(source, output)
    add_rule_versions(source, [RuleVersion("big", 2, None, "amount < 100")])
    append_payments(source, ("c", 50, 0))
    apply_changing_rules(source, output)
    assert collect_sorted_rows(output.read(RULE_MATCHES), "id", "version") == [
        ("a", 1),
        ("c", 2),
    ]
    assert collect_sorted_rows(read_topics(output), "record_key") == [("a",), ("c",)]


def test_cli_adds_rule_versions(spark, source):
    base_args = [
        "run",
        "change_rule",
        "--source",
        source.root,
        "--output",
        source.root,
        "--rule-id",
        "big",
    ]
    main([*base_args, "--condition", "amount > 5"], spark)
    main([*base_args, "--starts-at", "2025-03-10T00:00"], spark)
    assert collect_sorted_rows(source.read(RULE_VERSIONS)) == [
        ("big", 1, None, "amount > 5"),
        ("big", 2, at(), None),
    ]


@pytest.mark.parametrize(
    "condition", ["amount >", "amount", "sum(amount) > 1", "rand() < 0.5"]
)
def test_rejects_invalid_rule_condition(source, condition):
    with pytest.raises(ValueError, match="cannot be applied"):
        add_rule_versions(source, [RuleVersion("broken", 1, None, condition)])
