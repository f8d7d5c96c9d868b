"""Versioned fraud rules that can be added, updated and disabled while the stream is running."""

from collections.abc import Sequence
from dataclasses import astuple
from datetime import datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import StreamingQuery

from txnflow.functions.ids import digest
from txnflow.functions.json_text import to_json_object
from txnflow.operators.ingest import EVENT_KINDS
from txnflow.operators.money_events import union_events
from txnflow.operators.rule_trials import compare_versions
from txnflow.operators.rules import (
    RuleVersion,
    apply_rule_versions,
    get_condition_error,
)
from txnflow.operators.skew import top_n_per_key, union_all
from txnflow.sources.catalog import ALERTS_TOPIC, FRAUD_LABELS, PAYMENTS, TRANSFERS
from txnflow.sources.scratch import materialized
from txnflow.sources.store import Store
from txnflow.sources.table import Table
from txnflow.sources.topics import Producer, publish
from txnflow.streaming.runner import run_stream
from txnflow.streaming.spending import stream_events

# Rule versions are compiled into a single expression on the driver, so their number is capped.
MAX_VERSIONS = 10_000

RULE_VERSIONS = Table(
    "rule_versions",
    "rule_id string, version int, starts_at timestamp, condition string",
    key=("rule_id", "version"),
)
# The rule versions loaded by each micro-batch. ``fault`` holds the error for any version that was skipped.
RULES_USED = Table(
    "rule_versions_used",
    f"{RULE_VERSIONS.schema}, fault string, batch bigint",
    key=(*RULE_VERSIONS.key, "batch"),
)
RULE_MATCHES = Table(
    "rule_matches",
    "kind string, id string, rule_id string, version int, amount double, created_at timestamp",
    key=("kind", "id", "rule_id", "created_at"),
    dated_by="created_at",
)
RULE_TRIALS = Table(
    "rule_trials",
    "rule_id string, version int, matches bigint, gained bigint, lost bigint, frauds_caught bigint,"
    " frauds_lost bigint, false_alarms bigint, precision double",
    key=RULE_VERSIONS.key,
)


def add_rule_versions(store: Store, versions: Sequence[RuleVersion]) -> None:
    """Validate and append ``versions`` to the rule table read by running streams. Existing versions are immutable."""
    events = union_events(store.empty(PAYMENTS), store.empty(TRANSFERS))
    if errors := {
        (rule.rule_id, rule.version): error
        for rule in versions
        if (error := get_condition_error(rule, events))
    }:
        raise ValueError(f"these versions cannot be applied: {errors}")
    store.append(
        RULE_VERSIONS,
        _create_dataframe(store.spark, RULE_VERSIONS, list(map(astuple, versions))),
    )


def change_rule(
    source: Store,
    output: Store,
    *,
    rule_id: str = "",
    condition: str | None = None,
    starts_at: datetime | None = None,
) -> dict[str, int]:
    """Add the next version of a rule to the output rule table. Omitting ``condition`` disables the rule."""
    if not rule_id:
        raise ValueError("name the rule to change")
    existing_versions = source.read_if_any(RULE_VERSIONS).union(
        output.read_if_any(RULE_VERSIONS)
    )
    next_version = 1 + (
        existing_versions.where(F.col("rule_id") == rule_id)
        .agg(F.max("version"))
        .first()[0]
        or 0
    )
    add_rule_versions(
        output, [RuleVersion(rule_id, next_version, starts_at, condition)]
    )
    return {"version": next_version}


def try_rules(
    source: Store, output: Store, *, rule_id: str = "", condition: str | None = None
) -> None:
    """Backtest each source rule version against stored events and fraud labels, and write the matches gained and lost.

    If ``rule_id`` is given, ``condition`` is evaluated as that rule's next version without being added to the table.
    Stored versions that fail query planning are skipped, as in the streaming job.
    """
    events = union_events(source.read(PAYMENTS), source.read(TRANSFERS))
    existing_versions = _collect_rule_versions(source.read_if_any(RULE_VERSIONS))
    versions = [
        version
        for version in existing_versions
        if not get_condition_error(version, events)
    ]
    if rule_id:
        latest_version = max(
            (rule.version for rule in existing_versions if rule.rule_id == rule_id),
            default=0,
        )
        versions.append(RuleVersion(rule_id, latest_version + 1, None, condition))
        if error := get_condition_error(versions[-1], events):
            raise ValueError(f"this version cannot be applied: {error}")
    elif condition:
        raise ValueError("name the rule that the condition is for")
    output.replace(
        RULE_TRIALS,
        compare_versions(events, versions, source.read_if_any(FRAUD_LABELS)),
    )


def apply_changing_rules(
    source: Store, output: Store, *, every: timedelta | None = None
) -> StreamingQuery:
    """Evaluate each payment and transfer against the rule versions in effect at its event time, and publish matches.

    The source rule table is reloaded and replanned for each micro-batch. A batch records the versions it used before
    publishing anything, so a retry produces the same matches even if more versions have been added since. A version
    that fails query planning is recorded with its error, and the previous version stays in effect.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        audit_table = RULES_USED.of_batch(batch_id)
        versions = _collect_rule_versions(
            output.read(audit_table)
            if output.has(audit_table)
            else source.read_if_any(RULE_VERSIONS)
        )
        errors = {
            version: get_condition_error(version, batch_df) for version in versions
        }
        matches = apply_rule_versions(
            batch_df, [version for version in versions if not errors[version]]
        )
        new_matches = materialized(
            output.unseen(
                RULE_MATCHES,
                materialized(matches.dropDuplicates(list(RULE_MATCHES.key))),
            )
        )
        audit_rows = _create_dataframe(
            output.spark,
            audit_table,
            [(*astuple(version), error) for version, error in errors.items()],
        )
        output.append_batch(RULES_USED, audit_rows, batch_id)
        publish(
            output,
            Producer.CHANGING_RULES,
            _to_records(new_matches),
            batch_id,
            order=["created_at"],
        )
        output.append(RULE_MATCHES, new_matches)

    events = union_all(stream_events(source, kind) for kind in EVENT_KINDS)
    eligible_events = events.where("weight > 0 AND created_at IS NOT NULL").withColumn(
        "judged_at", F.current_timestamp()
    )
    return run_stream(
        "apply_changing_rules", eligible_events, process_batch, output, every
    )


def _collect_rule_versions(rules_df: DataFrame) -> list[RuleVersion]:
    deduplicated = top_n_per_key(
        rules_df.dropna(subset=RULE_VERSIONS.key),
        RULE_VERSIONS.key,
        ["starts_at", "condition"],
    )
    rows = (
        deduplicated.select(RULE_VERSIONS.columns)
        .limit(MAX_VERSIONS + 1)
        .toArrow()
        .to_pylist()
    )
    if len(rows) > MAX_VERSIONS:
        raise ValueError(f"a rule table holds at most {MAX_VERSIONS} versions")
    return [RuleVersion(**row) for row in rows]


def _create_dataframe(
    spark: SparkSession, table: Table, rows: Sequence[tuple]
) -> DataFrame:
    records = [dict(zip(table.columns, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(table.struct))
    ).coalesce(1)


def _to_records(matches: DataFrame) -> DataFrame:
    alert = F.struct(
        F.col("rule_id").alias("alert"),
        "rule_id",
        "version",
        F.col("kind").alias("type"),
        "amount",
    )
    return matches.select(
        F.lit(ALERTS_TOPIC).alias("topic"),
        F.col("id").alias("record_key"),
        to_json_object(alert).alias("record_value"),
        F.col("judged_at").alias("record_ts"),
        digest(
            "kind", "id", "rule_id", F.unix_micros("created_at").alias("created_at")
        ).alias("origin"),
        "created_at",
    )
