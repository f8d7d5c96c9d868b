"""Tests for backtesting rule versions on historical events. Payments and fraud labels are synthetic."""

import pytest

from tests.building import at, append_input_file, collect_sorted_rows
from txnflow.cli import main
from txnflow.sources.catalog import FRAUD_LABELS, PAYMENTS, TRANSFERS
from txnflow.streaming.rules import RULE_TRIALS, RULE_VERSIONS, try_rules

AMOUNTS = {
    "small": 20,
    "cleared": 200,
    "stolen": 300,
    "large": 2000,
    "open": 3000,
    "empty": None,
}
VERDICTS = [
    ("payment", "cleared", True, at(1)),
    ("payment", "cleared", False, at(2)),
    ("payment", "stolen", False, at(1)),
    ("payment", "stolen", True, at(1)),
    ("payment", "large", True, at(1)),
    ("payment", "large", None, at(2)),
    ("transfer", "open", True, at(1)),
    ("payment", "unknown", True, at(1)),
]


@pytest.fixture
def history(source):
    append_input_file(
        source,
        PAYMENTS,
        [
            {"id": payment_id, "amount": amount}
            for payment_id, amount in AMOUNTS.items()
        ],
    )
    append_input_file(source, TRANSFERS, [])
    append_input_file(
        source,
        FRAUD_LABELS,
        [(label_id, *label) for label_id, label in enumerate(VERDICTS)],
    )
    return source


def test_draft_is_compared_with_latest_valid_version_and_not_persisted(
    spark, history, output
):
    stored_versions = [
        ("big", 1, at(), "amount > 100"),
        ("big", 2, None, "no_such_column"),
        ("off", 1, None, None),
    ]
    append_input_file(history, RULE_VERSIONS, stored_versions)
    draft_args = ["--rule-id", "big", "--condition", "amount > 1000 OR amount < 50"]
    main(
        [
            "run",
            "try_rules",
            "--source",
            history.root,
            "--output",
            output.root,
            *draft_args,
        ],
        spark,
    )
    assert collect_sorted_rows(output.read(RULE_TRIALS)) == [
        ("big", 1, 4, 4, 0, 2, 0, 1, 2 / 3),
        ("big", 3, 3, 1, 2, 1, 1, 0, 1.0),
        ("off", 1, 0, 0, 0, 0, 0, 0, None),
    ]
    assert collect_sorted_rows(history.read(RULE_VERSIONS)) == stored_versions


def test_report_is_empty_without_rule_versions(history, output):
    try_rules(history, output)
    assert collect_sorted_rows(output.read(RULE_TRIALS)) == []


@pytest.mark.parametrize(
    ("rule_id", "complaint"), [("big", "cannot be applied"), ("", "name the rule")]
)
def test_invalid_draft_is_rejected(history, output, rule_id, complaint):
    with pytest.raises(ValueError, match=complaint):
        try_rules(history, output, rule_id=rule_id, condition="amount >")
