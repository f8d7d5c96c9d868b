"""Tests that the per-account index tracks payment and transfer changes. Accounts and requests are synthetic."""

import json
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from tests.building import at, append_input_file, collect_sorted_rows
from tests.crashing import Crash
from txnflow.cli import main
from txnflow.jobs import lookups
from txnflow.jobs.lookups import (
    ACCOUNT_HISTORY,
    MOVEMENT_INDEX,
    RESTATED_STATEMENTS,
    STATEMENTS,
)
from txnflow.sources.buckets import BucketedTable
from txnflow.sources.catalog import API_REQUESTS, PAYMENTS, TRANSFERS
from txnflow.streaming.lookups import index_movements


def request(request_id: int, event_type: str, **body: object) -> tuple:
    return (
        request_id,
        at(request_id, days=1),
        f"POST /events/{event_type}",
        None,
        json.dumps(body),
    )


def list_index_files(output) -> set[str]:
    return {path.name for path in Path(output.location(MOVEMENT_INDEX)).glob("part-*")}


def test_upsert_removes_event_from_old_account_without_rewriting_index(
    spark, source, output
):
    append_input_file(
        source,
        PAYMENTS,
        [
            ("p", None, 1e30, None, "a", None, at()),
            ("q", None, 0.1, None, "a", None, at()),
        ],
    )
    append_input_file(
        source,
        TRANSFERS,
        [
            ("t", None, 7.0, "b", "a", None, at()),
            ("u", None, 1.0, "quiet", None, None, at()),
        ],
    )
    cli_args = [
        "run",
        "requests_to_movement_index",
        "--source",
        source.root,
        "--output",
        output.root,
        "--buckets",
        "2",
    ]
    append_input_file(
        source, API_REQUESTS, [request(1, "payments", id="p", amount=5, accountId="c")]
    )
    main(cli_args, spark)
    initial_files = list_index_files(output)
    transfer_update = request(3, "transfers", id="t", amount=9, fromAccount="a", to="b")
    append_input_file(
        source,
        API_REQUESTS,
        [request(2, "payments", id="p", amount=6, accountId="d"), transfer_update],
    )
    main(cli_args, spark)
    assert initial_files < list_index_files(output)

    lookups.look_up_accounts(output, output, account="a")
    history = collect_sorted_rows(
        output.read(ACCOUNT_HISTORY), "position", "role", "id", "counterparty", "amount"
    )
    assert history == [(1, "paid", "q", None, 0.1), (2, "sent", "t", "b", 9.0)]
    restated_balances = [("a", Decimal("-9.10")), ("a", Decimal("-0.10")), ("b", 9)]
    lookups.write_statements(output, output)
    assert collect_sorted_rows(
        output.read(STATEMENTS), "account", "closing_balance"
    ) == [*restated_balances, ("d", -6), ("quiet", -1)]
    lookups.restate_statements(output, output)
    assert (
        collect_sorted_rows(
            output.read(RESTATED_STATEMENTS), "account", "closing_balance"
        )
        == restated_balances
    )


def test_retries_redeliveries_and_rebuild_do_not_double_count(source, output):
    payments = [(str(n), None, 1.0, None, "a", None, at()) for n in range(3)]
    original_insert = BucketedTable._insert

    def insert_and_crash(*args: object) -> None:
        original_insert(*args)
        raise Crash

    append_input_file(source, TRANSFERS, [])
    append_input_file(
        source, PAYMENTS, [payments[0], payments[0], {"id": "no account"}]
    )
    index_movements(source, output, buckets=2)
    append_input_file(source, PAYMENTS, payments)
    with patch.object(BucketedTable, "_insert", insert_and_crash), pytest.raises(
        StreamingQueryException
    ):
        index_movements(source, output)
    lookups.rebuild_movement_index(output, output, buckets=1)
    index_movements(source, output)
    assert len(list_index_files(output)) == 1
    assert collect_sorted_rows(output.read(MOVEMENT_INDEX), "batch", "id") == [
        (0, "0"),
        (1, "0"),
        (1, "1"),
        (1, "2"),
    ]
    lookups.write_statements(output, output, account="a")
    assert collect_sorted_rows(
        output.read(STATEMENTS), "movements", "closing_balance"
    ) == [(3, -3)]
