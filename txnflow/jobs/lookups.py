"""Jobs that write movements, users and messages to bucketed tables and look them up by key."""

from dataclasses import replace

from pyspark.sql import DataFrame

from txnflow.jobs.users import PUBLIC_USERS
from txnflow.operators.accounts import (
    build_account_histories,
    build_daily_statements,
    movements,
    net_movements,
)
from txnflow.operators.skew import join_lookup
from txnflow.operators.users import public_users
from txnflow.sources.buckets import BucketedTable
from txnflow.sources.catalog import ALERTS, MESSAGES, PAYMENTS, TRANSFERS, USERS
from txnflow.sources.scratch import materialized, scratch_scope
from txnflow.sources.store import Store
from txnflow.sources.table import Table

MOVEMENTS = Table(
    "movements_by_account",
    "role string, id string, account string, counterparty string, amount double, created_at timestamp",
    key=("role", "id"),
)
# Changelog of movement versions: weight 1 records an insert, and -1 retracts a version that a request replaced.
MOVEMENT_INDEX = Table(
    "movement_index",
    f"{MOVEMENTS.schema}, weight int, request_id bigint, batch bigint",
    key=(*MOVEMENTS.key, "weight", "request_id", "batch"),
)
ACCOUNT_HISTORY = Table(
    "account_history",
    "role string, id string, account string, position bigint, counterparty string, amount double,"
    " created_at timestamp, alerted boolean",
    key=MOVEMENTS.key,
)
STATEMENTS = Table(
    "account_statements",
    "account string, day date, movements bigint, opening_balance decimal(18,2), money_in decimal(18,2),"
    " money_out decimal(18,2), closing_balance decimal(18,2)",
    key=("account", "day"),
)
RESTATED_STATEMENTS = replace(STATEMENTS, name="restated_statements")
FOUND_USERS = replace(PUBLIC_USERS, name="found_users")
FOUND_MESSAGES = replace(MESSAGES, name="found_messages")


def movements_by_account(store: Store) -> BucketedTable:
    """Return the bucketed table written by ``store_movements``."""
    return BucketedTable(store, MOVEMENTS, "account")


def movement_index(store: Store) -> BucketedTable:
    """Return the bucketed table written by the ``index_movements`` stream."""
    return BucketedTable(store, MOVEMENT_INDEX, "account")


def get_bucketed_users_table(store: Store, column: str) -> BucketedTable:
    """Return the users table bucketed by ``column``, as written by ``store_users``."""
    if column not in ("email", "id"):
        raise ValueError(f"users are looked up by email or id, not by {column}")
    return BucketedTable(
        store, replace(PUBLIC_USERS, name=f"users_by_{column}"), column
    )


def messages_by_conversation(store: Store) -> BucketedTable:
    """Return the bucketed table written by ``store_messages``."""
    return BucketedTable(
        store, replace(MESSAGES, name="messages_by_conversation"), "conversation_id"
    )


def store_movements(
    source: Store, output: Store, *, buckets: int | None = None
) -> None:
    """Write every payment and both sides of every transfer, bucketed by account.

    A later request can replace an event and change its account, so each run overwrites the table. The
    ``index_movements`` stream writes changes incrementally instead.
    """
    movements_by_account(output).replace(
        movements(source.read(PAYMENTS), source.read(TRANSFERS)), buckets
    )


def rebuild_movement_index(
    source: Store, output: Store, *, buckets: int | None = None
) -> None:
    """Compact the movement index to one file per bucket, with a bucket count that fits its current size.

    Each micro-batch adds files and only spreads an account across buckets if it is a hot key within that batch. This
    job also spreads accounts that became hot over time. Stop the stream first; it resumes where it left off.
    """
    movement_index(output).replace(source.read(MOVEMENT_INDEX), buckets)


def store_users(
    source: Store, output: Store, *, column: str = "email", buckets: int | None = None
) -> None:
    """Write the users without their password hashes, bucketed by email or id."""
    get_bucketed_users_table(output, column).replace(
        public_users(source.read(USERS)), buckets
    )


def store_messages(source: Store, output: Store, *, buckets: int | None = None) -> None:
    """Append new chat messages to the table bucketed by conversation."""
    messages_by_conversation(output).append(source.read(MESSAGES), buckets)


@scratch_scope()
def look_up_accounts(
    source: Store,
    output: Store,
    *,
    account: str | None = None,
    accounts: str | None = None,
) -> None:
    """Write the history of one account, or of those in the ``account`` column of a Parquet table.

    The source must contain the movement index or the stored movements. Alerts, if present, are used to flag movements.
    """
    movements_df = _filter_active_movements(
        _found(_get_movements_table(source), account, accounts)
    )
    output.replace(
        ACCOUNT_HISTORY,
        build_account_histories(movements_df, source.read_if_any(ALERTS)),
    )


def write_statements(
    source: Store,
    output: Store,
    *,
    account: str | None = None,
    accounts: str | None = None,
) -> None:
    """Write daily statements with exact balances for one account, those in a Parquet table, or all by default.

    The source must contain the movement index or the stored movements.
    """
    table = _get_movements_table(source)
    movements_df = (
        table.read()
        if account is None and accounts is None
        else _found(table, account, accounts)
    )
    output.replace(
        STATEMENTS, build_daily_statements(_filter_active_movements(movements_df))
    )


@scratch_scope()
def restate_statements(source: Store, output: Store) -> None:
    """Recompute the daily statements of each account in which a request replaced a historical movement.

    The source must contain the movement index. An account with no remaining movements gets no statement.
    """
    index = movement_index(source)
    versions = materialized(
        net_movements(
            index.matching(index.read().filter("weight < 0").select("account"))
        )
    )
    restated_accounts = (
        versions.filter("is_original AND NOT stands").select("account").distinct()
    )
    active_movements = join_lookup(
        versions.filter("stands"), restated_accounts, ["account"], "left_semi"
    )
    output.replace(RESTATED_STATEMENTS, build_daily_statements(active_movements))


def look_up_users(
    source: Store,
    output: Store,
    *,
    column: str = "email",
    user: str | None = None,
    users: str | None = None,
) -> None:
    """Write the stored users matching one email or id, or any value in that column of a Parquet table."""
    output.replace(
        FOUND_USERS, _found(get_bucketed_users_table(source, column), user, users)
    )


def look_up_conversations(
    source: Store,
    output: Store,
    *,
    conversation: int | None = None,
    conversations: str | None = None,
) -> None:
    """Write the stored messages of one conversation, or of each ``conversation_id`` in a Parquet table."""
    output.replace(
        FOUND_MESSAGES,
        _found(messages_by_conversation(source), conversation, conversations),
    )


def _get_movements_table(store: Store) -> BucketedTable:
    return (
        movement_index(store)
        if store.has(MOVEMENT_INDEX)
        else movements_by_account(store)
    )


def _filter_active_movements(df: DataFrame) -> DataFrame:
    return (
        net_movements(df).filter("stands").select(MOVEMENTS.columns)
        if "weight" in df.columns
        else df
    )


def _found(
    table: BucketedTable, key: str | int | None, keys_path: str | None
) -> DataFrame:
    if (key is None) == (keys_path is None):
        raise ValueError(f"name either one {table.column} or a table with that column")
    if keys_path is None:
        return table.select([key])
    return table.matching(
        table.store.spark.read.parquet(keys_path).select(table.column)
    )
