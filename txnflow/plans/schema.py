"""Queries that validate tables against the production schema and migrate them to it."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnflow.jobs.alerts import migrate_alerts, migration_tables
from txnflow.operators import constraints
from txnflow.operators.constraints import RowConstraints
from txnflow.operators.skew import union_all
from txnflow.sources.catalog import (
    ALERTS,
    CONVERSATIONS,
    MESSAGES,
    OUTBOX,
    PAYMENTS,
    POSITION,
    TRANSFERS,
    USERS,
)
from txnflow.sources.store import Store
from txnflow.sources.table import Table


class ForeignKey(NamedTuple):
    """A foreign key constraint: ``column`` of ``child`` must reference a row id in one of the ``parents``."""

    child: Table
    column: str
    parents: tuple[Table, ...]


class UniqueKey(NamedTuple):
    """A unique constraint on the combination of ``columns`` in ``table``."""

    table: Table
    columns: tuple[str, ...]


# The constraints of the production schema.
FOREIGN_KEYS = {
    "message_conversation": ForeignKey(MESSAGES, "conversation_id", (CONVERSATIONS,)),
    "message_sender": ForeignKey(MESSAGES, "sender", (USERS,)),
    "alert_event": ForeignKey(ALERTS, "event_id", (PAYMENTS, TRANSFERS)),
}
UNIQUE_KEYS = {
    "alert_event": UniqueKey(ALERTS, ("event_id",)),
    "alert_position": UniqueKey(ALERTS, POSITION),
    "outbox_aggregate": UniqueKey(OUTBOX, ("aggregate_type", "aggregate_id")),
}
ROW_CONSTRAINTS = {
    PAYMENTS: RowConstraints(
        max_length={"id": 100, "type": 100, "currency": 10, "account_id": 100}
    ),
    TRANSFERS: RowConstraints(
        max_length={"id": 100, "type": 100, "from_account": 100, "to_account": 100}
    ),
    OUTBOX: RowConstraints(
        not_null=["sent"],
        max_length={"aggregate_type": 100, "aggregate_id": 100, "type": 200},
    ),
    USERS: RowConstraints(
        not_null=["role", "first_name", "last_name"],
        max_length={"role": 50, "first_name": 100, "last_name": 100},
    ),
    CONVERSATIONS: RowConstraints(
        not_null=["type"], enum={"type": ["chat", "support", "appointment", "followup"]}
    ),
}


def foreign_key_orphans(
    spark: SparkSession,
    data_dir: str,
    *,
    relations: Mapping[str, ForeignKey] = FOREIGN_KEYS,
) -> DataFrame:
    """Return rows whose foreign key has no matching parent row."""
    store = Store(spark, data_dir)
    return union_all(
        constraints.find_orphans(
            store.read(child), column, [store.read(parent) for parent in parents]
        ).select(
            F.lit(name).alias("relation"),
            F.col("id").alias("row_id"),
            F.col(column).cast("string").alias("missing_key"),
        )
        for name, (child, column, parents) in relations.items()
    )


def duplicate_keys(
    spark: SparkSession, data_dir: str, *, keys: Mapping[str, UniqueKey] = UNIQUE_KEYS
) -> DataFrame:
    """Return keys that violate a unique constraint, cast to strings. Shorter keys are padded with empty strings."""
    store = Store(spark, data_dir)
    width = max(len(key.columns) for key in keys.values())

    def report_duplicates(name: str, key: UniqueKey) -> DataFrame:
        values = [F.col(column).cast("string") for column in key.columns] + [
            F.lit("")
        ] * (width - len(key.columns))
        return constraints.find_duplicate_keys(
            store.read(key.table), key.columns
        ).select(
            F.lit(name).alias("key_name"),
            *(value.alias(f"value_{index}") for index, value in enumerate(values, 1)),
            "row_count",
            "first_id",
        )

    return union_all(report_duplicates(name, key) for name, key in keys.items())


def row_constraint_violations(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: Mapping[Table, RowConstraints] = ROW_CONSTRAINTS,
) -> DataFrame:
    """Return violations of the not-null, maximum length and enum constraints."""
    store = Store(spark, data_dir)
    return union_all(
        constraints.find_row_violations(store.read(table), table_rules).select(
            F.lit(table.name).alias("table_name"), "*"
        )
        for table, table_rules in rules.items()
    )


def alerts_schema_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all alerts in the new schema, with ``failed_column`` set on quarantined rows."""
    output = Store.scratch(spark)
    migrate_alerts(Store(spark, data_dir), output)
    return union_all(output.read(table) for table in migration_tables()).drop(
        "original"
    )
