"""Batch jobs over the stored alerts."""

from collections.abc import Mapping

from pyspark.sql import functions as F

from txnflow.operators.accounts import watch_list
from txnflow.operators.constraints import conform_to_schema
from txnflow.operators.money_events import union_events
from txnflow.operators.rule_metrics import compute_daily_rule_metrics, rule_matches
from txnflow.sources.catalog import ALERTS, ALERTS_TOPIC, PAYMENTS, TRANSFERS
from txnflow.sources.store import Store
from txnflow.sources.table import Table
from txnflow.sources.topics import read_topics

NEW_ALERTS_SCHEMA = (
    "id bigint, event_id string, alert_type string, source_type string, amount decimal(10,2), payload string,"
    " kafka_topic string, kafka_partition bigint, kafka_offset bigint, created_at timestamp, test string"
)
NEW_ALERTS_DEFAULTS = {"kafka_topic": ALERTS_TOPIC}

WATCH_LIST = Table(
    "watch_list", "account string, listed_at timestamp", key=("account",)
)
RULE_METRICS = Table(
    "fraud_rule_metrics",
    "rule_id string, day date, matches bigint, timed_matches bigint, mean_latency_ms double, max_latency_ms bigint",
    key=("rule_id", "day"),
)


def migration_tables(schema: str = NEW_ALERTS_SCHEMA) -> tuple[Table, Table]:
    """Return the alerts table with the new ``schema`` and the quarantine table for nonconforming rows."""
    quarantine_table = Table(
        "alerts_unmigrated",
        f"{schema}, failed_column string, original string",
        ALERTS.key,
    )
    return Table(ALERTS.name, schema, ALERTS.key), quarantine_table


def migrate_alerts(
    source: Store,
    output: Store,
    *,
    schema: str = NEW_ALERTS_SCHEMA,
    defaults: Mapping[str, object] = NEW_ALERTS_DEFAULTS,
) -> None:
    """Migrate alerts to a new schema and quarantine nonconforming rows with their original values."""
    target_table, quarantine_table = migration_tables(schema)
    conformed_df = conform_to_schema(source.read(ALERTS), target_table.struct, defaults)
    output.replace(quarantine_table, conformed_df.filter(F.isnotnull("failed_column")))
    output.replace(target_table, conformed_df.filter(F.isnull("failed_column")))


def build_watch_list(source: Store, output: Store) -> None:
    """Write every account that has triggered an alert, with the timestamp of its first alert."""
    events_df = union_events(source.read(PAYMENTS), source.read(TRANSFERS))
    output.replace(WATCH_LIST, watch_list(events_df, source.read(ALERTS)))


def compute_rule_metrics(source: Store, output: Store) -> None:
    """Write daily match counts and latency per rule from the alerts topic, regardless of the producing job."""
    events_df = union_events(source.read(PAYMENTS), source.read(TRANSFERS))
    output.replace(
        RULE_METRICS,
        compute_daily_rule_metrics(
            rule_matches(read_topics(source, [ALERTS_TOPIC])), events_df
        ),
    )
