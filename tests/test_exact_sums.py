"""Test that batch and streaming sums match Python's exact ``Fraction`` arithmetic for amounts of any magnitude."""

import json
import random
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tests.building import at, append_input_file, create_df, collect_sorted_rows
from txnflow.functions import money
from txnflow.plans import accounts, fraud, ingest
from txnflow.sources.catalog import (
    ALERTS,
    API_REQUESTS,
    AUTH_EVENTS,
    PAYMENTS,
    TRANSFERS,
)
from txnflow.streaming import spending
from txnflow.streaming.fraud import FRAUD_ALERTS, raise_fraud_alerts

MAX_DOUBLE = 1.7976931348623157e308
# Each account's payments share one timestamp, on a separate day per account. Only the first two totals exceed 10,000.
AMOUNTS = {
    "wide": [1e30, -1e26, -1e26],
    "narrow": [2e26, -1e26, -1e26, 20_000],
    "refunded": [1e26, 1e26, -1e30],
}
PAYMENT_ROWS = [
    {
        "id": f"{account}{i}",
        "account_id": account,
        "amount": amount,
        "created_at": at(days=day),
    }
    for day, (account, amounts) in enumerate(AMOUNTS.items())
    for i, amount in enumerate(amounts)
]


@pytest.mark.parametrize("limit", [10_000, -0.015, 3e200])
def test_merged_partial_sums_match_fractions(spark, limit):
    rng = random.Random(1)
    groups = [
        [MAX_DOUBLE, MAX_DOUBLE, -MAX_DOUBLE, -MAX_DOUBLE, 0.01],
        [3e200, 0.01],
        [3e200, -0.01],
        [-0.01],
    ]
    for _ in range(400):
        first, second, exponent = (
            rng.randrange(10**14),
            rng.randrange(10**14),
            rng.randrange(-2, 293),
        )
        refund = rng.choice([0, 0, 1, -1]) - first - second
        offsetting_amounts = [
            float(f"{mantissa}e{exponent}") for mantissa in (first, second, refund)
        ]
        groups.append([*offsetting_amounts, rng.randrange(-(10**7), 10**7) / 100])
    rows = [
        (group_id, rng.randrange(2), amount)
        for group_id, amounts in enumerate(groups)
        for amount in amounts
    ]
    amounts_df = create_df(spark, "number int, half int, amount double", rows)
    sum_expr = money.sum_cents("cents", money.get_limb_count(amounts_df)).alias("cents")
    partial_sums_df = (
        amounts_df.withColumn("cents", money.cents(F.col("amount")))
        .groupBy("number", "half")
        .agg(sum_expr)
    )
    totals_df = partial_sums_df.groupBy("number").agg(sum_expr)
    expected_totals = [
        sum(Fraction(repr(amount)) for amount in amounts) for amounts in groups
    ]
    assert collect_sorted_rows(
        totals_df.select(
            "number",
            money.total_to_decimal("cents"),
            money.exceeds(F.col("cents"), limit),
        )
    ) == [
        (
            group_id,
            total if abs(total) < 10**16 else None,
            total > Fraction(repr(limit)),
        )
        for group_id, total in enumerate(expected_totals)
    ]


def test_amounts_below_1e22_use_one_limb(spark):
    assert (
        money.get_limb_count(
            create_df(spark, "amount double", [(9e21,), (float("inf"),), (None,)])
        )
        == 1
    )
    assert money.get_limb_count(create_df(spark, "amount double", [(-1e22,)])) == 2


def test_large_offsetting_amounts_sum_exactly_in_batch(spark, source):
    append_input_file(source, PAYMENTS, PAYMENT_ROWS)
    append_input_file(source, TRANSFERS, [])
    append_input_file(source, ALERTS, [])
    flagged = collect_sorted_rows(
        fraud.account_velocity(spark, source.root), "account", "window_total"
    )
    assert flagged == [("narrow", 20_000)] * 4 + [("wide", None)] * 3
    profiles = collect_sorted_rows(
        accounts.account_risk_profile(spark, source.root),
        "account",
        "paid_total",
        "sent_total",
    )
    assert profiles == [("narrow", 20_000, 0), ("refunded", None, 0), ("wide", None, 0)]


def test_large_offsetting_amounts_sum_exactly_across_micro_batches(source, output):
    append_input_file(source, TRANSFERS, [])
    append_input_file(source, AUTH_EVENTS, [])
    for batch_index in (0, 1):
        append_input_file(source, PAYMENTS, PAYMENT_ROWS[batch_index::2])
        for job in (
            spending.total_money_by_day,
            spending.flag_spend_windows,
            raise_fraud_alerts,
        ):
            job(source, output)
    assert [
        total
        for _, total in collect_sorted_rows(
            output.read(spending.DAILY_TOTALS), "day", "total"
        )
    ] == [None, 20_000, None]
    windows = collect_sorted_rows(
        output.read(spending.SPEND_WINDOWS), "account", "total"
    )
    assert windows == [("narrow", 20_000)] * 5 + [("wide", None)] * 5
    assert (
        collect_sorted_rows(output.read(FRAUD_ALERTS), "subject")
        == [("narrow",)] * 4 + [("wide",)] * 3
    )


def test_upsert_retracts_previous_amount_exactly(spark, source):
    stored_amounts = {"0": 1e300, "1": -3e40, "2": 0.07}
    append_input_file(
        source,
        PAYMENTS,
        [
            {"id": event_id, "account_id": "a", "amount": x}
            for event_id, x in stored_amounts.items()
        ],
    )
    append_input_file(source, TRANSFERS, [])
    bodies = [
        json.dumps({"id": event_id, "accountId": "a", "amount": x})
        for event_id, x in (("0", 1e40), ("new", 2e40))
    ]
    append_input_file(
        source,
        API_REQUESTS,
        [
            (n, at(), "POST /events/payments", None, body)
            for n, body in enumerate(bodies)
        ],
    )
    totals_df = ingest.requests_to_account_spend_stream(spark, source.root)
    assert collect_sorted_rows(totals_df) == [("payment", "a", 4, Decimal("0.07"))]
