"""Account risk profiles, watch lists, histories and statements built from payments, transfers and alerts."""

from operator import sub

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnflow.functions.money import (
    is_finite,
    get_limb_count,
    combine_totals,
    total_to_decimal,
    sum_cents,
)
from txnflow.functions.times import utc_day
from txnflow.operators.money_events import union_events, with_cents
from txnflow.operators.ordering import with_running_aggregates, with_sequence
from txnflow.operators.skew import join_lookup


def with_alert_flag(events: DataFrame, alerts: DataFrame) -> DataFrame:
    """Add an ``alerted`` flag that is true if any stored alert references the event's ``id``."""
    alerted_ids = (
        alerts.select(F.col("event_id").alias("id"))
        .distinct()
        .withColumn("alerted", F.lit(True))
    )
    return events.join(alerted_ids, "id", "left").withColumn(
        "alerted", F.isnotnull("alerted")
    )


def build_risk_profiles(
    payments: DataFrame, transfers: DataFrame, alerts: DataFrame
) -> DataFrame:
    """Return one row per account with paid, sent and received totals, and counterparty and alerted event counts."""
    spent = with_alert_flag(union_events(payments, transfers), alerts).selectExpr(
        "account",
        "kind AS role",
        "receiver AS other",
        "amount",
        "created_at",
        "alerted",
    )
    received = transfers.selectExpr(
        "to_account AS account",
        "'receipt' AS role",
        "from_account AS other",
        "amount",
        "created_at",
        "false AS alerted",
    )
    counts = {
        "payment_count": "payment",
        "sent_count": "transfer",
        "received_count": "receipt",
    }
    totals = {
        "paid_total": "payment",
        "sent_total": "transfer",
        "received_total": "receipt",
    }
    role_col = F.col("role")
    limbs = get_limb_count(union_events(payments, transfers))
    pair_stats = (
        with_cents(spent.unionByName(received))
        .filter(F.isnotnull("account"))
        .groupBy("account", "other")
        .agg(
            *(
                F.count_if(role_col == role).alias(name)
                for name, role in counts.items()
            ),
            *(
                sum_cents(F.when(role_col == role, F.col("cents")), limbs).alias(name)
                for name, role in totals.items()
            ),
            F.count_if("alerted").alias("alerted_events"),
            F.max("created_at").alias("last_seen"),
        )
    )
    return pair_stats.groupBy("account").agg(
        *(F.sum(name).alias(name) for name in counts),
        *(total_to_decimal(sum_cents(name, limbs)).alias(name) for name in totals),
        F.count_if(F.col("other") != F.col("account")).alias("counterparties"),
        F.sum("alerted_events").alias("alerted_events"),
        F.max("last_seen").alias("last_seen"),
    )


def watch_list(events: DataFrame, alerts: DataFrame) -> DataFrame:
    """Return each account whose payment or transfer triggered an alert, with the time of its first alert."""
    first_alerts = (
        alerts.filter(F.isnotnull("created_at"))
        .groupBy(F.col("event_id").alias("id"))
        .agg(F.min("created_at").alias("listed_at"))
    )
    alerted_events = events.filter(F.isnotnull("account")).join(first_alerts, "id")
    return alerted_events.groupBy("account").agg(F.min("listed_at").alias("listed_at"))


def find_watchlist_transfers(
    transfers: DataFrame, watched_accounts: DataFrame
) -> DataFrame:
    """Return the transfers that an account received after it was added to the watch list."""
    return (
        join_lookup(
            transfers,
            watched_accounts.withColumnRenamed("account", "to_account"),
            ["to_account"],
        )
        .filter("created_at > listed_at")
        .select("id", "from_account", "to_account", "amount", "created_at", "listed_at")
    )


def movements(payments: DataFrame, transfers: DataFrame) -> DataFrame:
    """Return a ``paid`` row per payment and ``sent`` and ``received`` rows per transfer, dropping null accounts."""
    paid = payments.selectExpr(
        "id", "amount", "created_at", "'paid' AS role", "account_id AS account"
    )
    stack_expr = "stack(2, 'sent', from_account, to_account, 'received', to_account, from_account)"
    transfer_legs = transfers.selectExpr(
        "id", "amount", "created_at", f"{stack_expr} AS (role, account, counterparty)"
    )
    return transfer_legs.unionByName(paid, allowMissingColumns=True).filter(
        F.isnotnull("account")
    )


def to_movement_entries(ledger: DataFrame) -> DataFrame:
    """Convert an event ledger to ``movements``, keeping each entry's ``weight`` and ``request_id``."""
    stack_expr = "stack(2, if(kind = 'payment', 'paid', 'sent'), account, receiver, 'received', receiver, account)"
    columns = ("id", "amount", "created_at", "weight", "request_id")
    return ledger.selectExpr(
        *columns, f"{stack_expr} AS (role, account, counterparty)"
    ).filter(F.isnotnull("account"))


def net_movements(entries: DataFrame) -> DataFrame:
    """Net ``entries`` into one row per movement version, with ``stands`` (still active) and ``is_original`` flags.

    An original version was stored before any request. Duplicate entries count once. A version's reversal is recorded
    under the same account, so each account's entries can be netted independently.
    """
    version_key = ["role", "id", "account", "counterparty", "amount", "created_at"]
    deduplicated = (
        entries.select(*version_key, "weight", "request_id")
        .repartition("role", "id")
        .distinct()
    )
    flags = F.expr("sum(weight) > 0 AS stands"), F.expr(
        "bool_or(request_id IS NULL) AS is_original"
    )
    return deduplicated.groupBy(version_key).agg(*flags)


def with_spend_alert_flag(movements: DataFrame, alerts: DataFrame) -> DataFrame:
    """Apply ``with_alert_flag``, flagging only outgoing movements: alerts apply to the spender, not the recipient."""
    return with_alert_flag(movements, alerts).withColumn(
        "alerted", F.expr("alerted AND role != 'received'")
    )


def build_account_histories(movements: DataFrame, alerts: DataFrame) -> DataFrame:
    """Add ``alerted`` and a 1-based ``position`` within each account, ordered by time (nulls last), role and id."""
    ordered = with_sequence(
        movements, ["account", F.asc_nulls_last("created_at"), "role", "id"]
    )
    numbered = with_spend_alert_flag(
        with_running_aggregates(ordered, ["account"], sums={"earlier": F.lit(1)}),
        alerts,
    )
    return numbered.selectExpr(
        "role",
        "id",
        "account",
        "earlier + 1 AS position",
        "counterparty",
        "amount",
        "created_at",
        "alerted",
    )


def build_daily_statements(movements: DataFrame) -> DataFrame:
    """Compute the movement count, inflow, outflow, and opening and closing balances per account and active UTC day.

    Balances start at zero. Movements without a timestamp or a finite amount are excluded. Sums are exact for any
    amounts: a value that overflows its column is null, without affecting later balances. Movements are pre-aggregated
    by day, so the window processes one row per day even for the busiest account.
    """
    limbs = get_limb_count(movements)
    is_incoming = F.col("role") == "received"
    cents = F.col("cents")
    running_window = (
        Window.partitionBy("account")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    money_columns = ("opening_balance", "money_in", "money_out", "closing_balance")
    return (
        with_cents(movements.filter(F.isnotnull("created_at") & is_finite("amount")))
        .groupBy("account", utc_day("created_at").alias("day"))
        .agg(
            F.count("*").alias("movements"),
            sum_cents(F.when(is_incoming, cents), limbs).alias("money_in"),
            sum_cents(F.when(~is_incoming, cents), limbs).alias("money_out"),
        )
        .withColumn("change", combine_totals(sub, "money_in", "money_out"))
        .withColumn("closing_balance", sum_cents("change", limbs, running_window))
        .withColumn("opening_balance", combine_totals(sub, "closing_balance", "change"))
        .select(
            "account",
            "day",
            "movements",
            *(total_to_decimal(name).alias(name) for name in money_columns),
        )
    )
