"""Normalize payments and transfers to a common spending event schema and aggregate them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnflow.functions.money import (
    ALERT_THRESHOLD,
    cents,
    is_finite,
    get_limb_count,
    total_to_decimal,
    is_at_least,
    sum_cents,
)
from txnflow.functions.times import utc_day


def payment_events(payments: DataFrame, *more: str) -> DataFrame:
    """Convert payments to events with the payer as ``account``, plus any extra columns in ``more``."""
    return payments.selectExpr(
        "'payment' AS kind",
        "id",
        "account_id AS account",
        "amount",
        "currency",
        "string(NULL) AS receiver",
        "created_at",
        *more,
    )


def transfer_events(transfers: DataFrame, *more: str) -> DataFrame:
    """Convert transfers to events with the sender as ``account``, plus any extra columns in ``more``."""
    return transfers.selectExpr(
        "'transfer' AS kind",
        "id",
        "from_account AS account",
        "amount",
        "string(NULL) AS currency",
        "to_account AS receiver",
        "created_at",
        *more,
    )


def union_events(payments: DataFrame, transfers: DataFrame) -> DataFrame:
    """Union payments and transfers, batch or streaming. Each event is identified by ``kind`` and ``id``."""
    return payment_events(payments).unionByName(transfer_events(transfers))


def weight(events: DataFrame) -> Column:
    """Return the ledger ``weight`` column (-1 for retractions), or 1 if ``events`` has no such column."""
    return F.col("weight") if "weight" in events.columns else F.lit(1)


def with_cents(events: DataFrame) -> DataFrame:
    """Add ``cents``, each event's weighted amount in cents."""
    return events.withColumn("cents", cents(F.col("amount") * weight(events)))


def account_totals(events: DataFrame) -> DataFrame:
    """Compute the event count and exact total per kind and account, excluding non-finite amounts."""
    return (
        with_cents(events.filter(F.isnotnull("account") & is_finite("amount")))
        .groupBy("kind", "account")
        .agg(
            F.sum(weight(events)).alias("events"),
            total_to_decimal(sum_cents("cents", get_limb_count(events))).alias("total"),
        )
    )


def daily_totals(events: DataFrame, threshold: float = ALERT_THRESHOLD) -> DataFrame:
    """Compute the event count, exact total and count at or above ``threshold`` per UTC day, kind and currency."""
    amount = F.col("amount")
    currency = F.coalesce("currency", F.lit("unknown")).alias("currency")
    return (
        with_cents(events.filter(F.isnotnull("created_at") & is_finite(amount)))
        .groupBy(utc_day("created_at").alias("day"), "kind", currency)
        .agg(
            F.sum(weight(events)).alias("events"),
            total_to_decimal(sum_cents("cents", get_limb_count(events))).alias("total"),
            F.sum(is_at_least(amount, threshold).cast("int") * weight(events)).alias(
                "over_threshold"
            ),
        )
    )
