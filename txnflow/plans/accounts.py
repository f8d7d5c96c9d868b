"""Queries on accounts and the transfers between them."""

from pyspark.sql import DataFrame, SparkSession

from txnflow.jobs.alerts import WATCH_LIST, build_watch_list
from txnflow.jobs.lookups import (
    MOVEMENT_INDEX,
    RESTATED_STATEMENTS,
    movements_by_account,
    restate_statements,
    store_movements,
)
from txnflow.jobs.training import ACCOUNT_SEGMENTS, segment_accounts
from txnflow.operators import accounts, sketches, transfer_graph
from txnflow.plans.inputs import read_money_events
from txnflow.sources.catalog import ALERTS, PAYMENTS, TRANSFERS
from txnflow.sources.store import Store
from txnflow.streaming.ingest import requests_to_movement_index


def account_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a risk profile for each account from its payments, transfers and stored alerts."""
    store = Store(spark, data_dir)
    return accounts.build_risk_profiles(
        store.read(PAYMENTS), store.read(TRANSFERS), store.read(ALERTS)
    )


def account_history_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full history of every account with a stored alert, using a lookup table keyed by account."""
    source = Store(spark, data_dir)
    output = Store.scratch(spark)
    store_movements(source, output)
    lookup_table = movements_by_account(output)
    alerts = source.read(ALERTS)
    alerted_accounts = (
        accounts.with_spend_alert_flag(lookup_table.read(), alerts)
        .filter("alerted")
        .select("account")
    )
    return accounts.build_account_histories(
        lookup_table.matching(alerted_accounts), alerts
    )


def account_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return credits, debits and exact opening and closing balances per account and day."""
    store = Store(spark, data_dir)
    return accounts.build_daily_statements(
        accounts.movements(store.read(PAYMENTS), store.read(TRANSFERS))
    )


def restated_statements_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return restated statements for accounts where a pending request replaces a stored payment or transfer."""
    output = Store.scratch(spark)
    requests_to_movement_index(Store(spark, data_dir), output)
    if output.has(MOVEMENT_INDEX):
        restate_statements(output, output)
    return output.read_if_any(RESTATED_STATEMENTS)


def watchlist_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transfers to accounts that an earlier alert put on the watch list."""
    source = Store(spark, data_dir)
    output = Store.scratch(spark)
    build_watch_list(source, output)
    return accounts.find_watchlist_transfers(
        source.read(TRANSFERS), output.read(WATCH_LIST)
    )


def transfer_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find three-account cycles of high-value transfers."""
    return transfer_graph.transfer_rings(Store(spark, data_dir).read(TRANSFERS))


def transfer_account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each account with its connected component in the transfer graph."""
    return transfer_graph.find_connected_components(
        Store(spark, data_dir).read(TRANSFERS)
    )


def alerted_money_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every account that funds from an alerted transfer could have reached, with the earliest arrival time."""
    store = Store(spark, data_dir)
    return transfer_graph.trace_alerted_money(store.read(TRANSFERS), store.read(ALERTS))


def transfer_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each account by amount-weighted PageRank, which indicates where transferred funds tend to accumulate."""
    return transfer_graph.compute_weighted_pagerank(
        Store(spark, data_dir).read(TRANSFERS)
    )


def amount_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the amount thresholds per currency that would alert on the top 5% and 1% of payments."""
    return sketches.estimate_amount_quantiles(Store(spark, data_dir).read(PAYMENTS))


def active_accounts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of spending accounts for each day and its trailing week."""
    return sketches.estimate_active_accounts(read_money_events(Store(spark, data_dir)))


def hot_accounts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot accounts, whose event volume would cause partition skew."""
    return sketches.find_hot_accounts(read_money_events(Store(spark, data_dir)))


def account_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each paying account to one of four segments by payment frequency and amount."""
    output = Store.scratch(spark)
    segment_accounts(Store(spark, data_dir), output)
    return output.read(ACCOUNT_SEGMENTS)
