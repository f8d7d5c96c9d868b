"""Tests for daily account statements. Account data is synthetic."""

from datetime import date
from decimal import Decimal

from tests.building import at, append_input_file, create_df, collect_sorted_rows
from txnflow.cli import main
from txnflow.jobs.lookups import MOVEMENTS, STATEMENTS, store_movements
from txnflow.operators.accounts import build_daily_statements
from txnflow.sources.catalog import PAYMENTS, TRANSFERS


def test_writes_statements_for_one_or_all_accounts(spark, source, output):
    payments = [
        (0.105, at(-1)),
        (-3, at(days=2)),
        (9, None),
        (float("nan"), at()),
        (None, at()),
    ]
    append_input_file(
        source,
        PAYMENTS,
        [
            (str(n), None, amount, None, "a", None, created_at)
            for n, (amount, created_at) in enumerate(payments)
        ],
    )
    append_input_file(
        source,
        TRANSFERS,
        [
            ("in", None, 10, "b", "a", None, at()),
            ("own", None, 1, "a", "a", None, at()),
        ],
    )
    store_movements(source, output, buckets=4)
    cli_args = [
        "run",
        "write_statements",
        "--source",
        output.root,
        "--output",
        output.root,
    ]
    expected_account_a = [
        ("a", date(2025, 3, 9), 1, 0, 0, Decimal("0.11"), Decimal("-0.11")),
        ("a", date(2025, 3, 10), 3, Decimal("-0.11"), 11, 1, Decimal("9.89")),
        ("a", date(2025, 3, 12), 1, Decimal("9.89"), 0, -3, Decimal("12.89")),
    ]
    main([*cli_args, "--account", "a"], spark)
    assert collect_sorted_rows(output.read(STATEMENTS)) == expected_account_a
    main(cli_args, spark)
    assert collect_sorted_rows(output.read(STATEMENTS)) == [
        *expected_account_a,
        ("b", date(2025, 3, 10), 1, 0, 0, 10, -10),
    ]


def test_balance_is_exact_after_temporary_decimal_overflow(spark):
    movements = [
        ("received", 0.07, 0),
        ("received", 3e200, 1),
        ("sent", 1e200, 2),
        ("paid", 2e200, 2),
        ("paid", 0.02, 3),
    ]
    rows = [
        (role, str(n), "a", None, amount, at(days=day))
        for n, (role, amount, day) in enumerate(movements)
    ]
    balances = collect_sorted_rows(
        build_daily_statements(create_df(spark, MOVEMENTS, rows)),
        "day",
        "opening_balance",
        "closing_balance",
    )
    initial_balance = Decimal("0.07")
    final_balance = Decimal("0.05")
    assert [row[1:] for row in balances] == [
        (0, initial_balance),
        (initial_balance, None),
        (None, initial_balance),
        (initial_balance, final_balance),
    ]
