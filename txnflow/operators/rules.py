"""Per-event fraud rules. Rules are defined as data, so a rule set can change without modifying a job."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from itertools import groupby
from operator import attrgetter
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnflow.functions.json_text import JsonSchema
from txnflow.functions.numbers import decimal_number
from txnflow.functions.times import epoch_micros
from txnflow.sources.catalog import POSITION


@dataclass(frozen=True)
class Rule:
    """A fraud rule whose ``condition`` and ``message`` are Spark SQL expressions over event columns."""

    rule_id: str
    condition: str
    message: str


@dataclass(frozen=True)
class RuleVersion:
    """A rule version effective from ``starts_at`` (unbounded if None). A missing ``condition`` disables the rule."""

    rule_id: str
    version: int
    starts_at: datetime | None
    condition: str | None


HIGH_AMOUNT_LIMIT = 1000
HIGH_AMOUNT_TEXT = "High amount transaction detected: "
HIGH_AMOUNT = Rule(
    "high_amount",
    condition=f"amount > {HIGH_AMOUNT_LIMIT} AND NOT isnan(amount)",
    message=f"'{HIGH_AMOUNT_TEXT}' || coalesce(id, 'null')",
)
DEFAULT_RULES = (
    HIGH_AMOUNT,
    Rule(
        "threshold_exceeded",
        "amount >= 10000 AND NOT isnan(amount)",
        "'Threshold exceeded: ' || id",
    ),
    Rule("no_account", "account IS NULL OR account = ''", "'No account: ' || id"),
)

# Thresholds in use: the development threshold, the high-amount rule and the production threshold.
BACKTEST_THRESHOLDS = {
    "at_least_100": "amount >= 100",
    "above_1000": "amount > 1000",
    "at_least_10000": "amount >= 10000",
}

# Sentinel for open-ended time ranges: further from the epoch than any event, in microseconds.
_UNBOUNDED_MICROS = 1 << 62

RULE_EVENT_SCHEMA = JsonSchema("id string, amount string", numeric="amount")


def load_rules(path: str) -> tuple[Rule, ...]:
    """Load rules from a JSON list of objects with ``rule_id``, ``condition`` and ``message``."""
    return tuple(
        Rule(**fields) for fields in json.loads(Path(path).read_text(encoding="utf-8"))
    )


def apply_rules(events: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES) -> DataFrame:
    """Return one row per event and matching rule, with ``rule_id`` and ``message``, in a single scan."""
    if not rules:
        raise ValueError("the rule set is empty")
    matches = [
        F.when(
            F.expr(rule.condition),
            F.struct(
                F.lit(rule.rule_id).alias("rule_id"),
                F.expr(rule.message).cast("string").alias("message"),
            ),
        )
        for rule in rules
    ]
    matched = events.withColumn("match", F.explode(F.array(*matches))).filter(
        F.isnotnull("match")
    )
    return matched.select(*events.columns, "match.*")


def apply_rule_versions(
    events: DataFrame, versions: Sequence[RuleVersion]
) -> DataFrame:
    """Return one row per event and matching rule, using the ``version`` in effect at ``created_at``, in one scan.

    A version is effective from its start (inclusive) until a higher version starts. Naive start times are read as UTC.
    """
    event_micros = F.unix_micros("created_at")
    matches = []
    for _, rule_versions in groupby(
        sorted(versions, key=attrgetter("rule_id", "version")), attrgetter("rule_id")
    ):
        valid_to = _UNBOUNDED_MICROS
        for rule_version in reversed(list(rule_versions)):
            valid_from = (
                epoch_micros(rule_version.starts_at)
                if rule_version.starts_at
                else -_UNBOUNDED_MICROS
            )
            if rule_version.condition and valid_from < valid_to:
                is_match = event_micros.between(valid_from, valid_to - 1) & F.expr(
                    rule_version.condition
                )
                matches.append(
                    F.when(
                        is_match,
                        F.struct(
                            F.lit(rule_version.rule_id), F.lit(rule_version.version)
                        ),
                    )
                )
            valid_to = min(valid_to, valid_from)
    match_array = F.array(*matches).cast("array<struct<rule_id: string, version: int>>")
    return (
        events.withColumn("match", F.explode(match_array))
        .filter(F.isnotnull("match"))
        .select(*events.columns, "match.*")
    )


def get_condition_error(version: RuleVersion, events: DataFrame) -> str | None:
    """Return the analysis error for the condition of ``version`` on ``events``, or None if it is valid.

    The condition is also checked inside an aggregate, where Spark rejects non-deterministic expressions, whose
    results could change on retry.
    """
    try:
        condition = F.expr(version.condition or "false")
        events.filter(condition).agg(F.max(condition))
    except AnalysisException as error:
        return str(error).strip().splitlines()[0]
    return None


def extract_outbox_events(changes: DataFrame, strict: bool = False) -> DataFrame:
    """Extract the event ``id`` and ``amount`` from each outbox change, regardless of operation type.

    With ``strict``, events that have any other field are dropped.
    """
    events = changes.withColumn("event", RULE_EVENT_SCHEMA.parse("payload")).filter(
        F.isnotnull("event")
    )
    if strict:
        events = events.filter(
            F.size(
                F.array_except(F.json_object_keys("payload"), F.lit(["id", "amount"]))
            )
            == 0
        )
    amount = decimal_number(F.col("event.amount")).alias("amount")
    return events.select("topic", *POSITION, "record_ts", "event.id", amount)


def backtest(
    events: DataFrame, thresholds: Mapping[str, str] = BACKTEST_THRESHOLDS
) -> DataFrame:
    """Count the events and distinct accounts that meet each threshold (a named SQL condition), per event kind."""
    conditions_by_column = {
        f"met_{index}": condition for index, condition in enumerate(thresholds.values())
    }
    per_account = (
        events.withColumn("amount", F.nanvl("amount", F.lit(None)))
        .groupBy("kind", "account")
        .agg(
            F.count("*").alias("events"),
            *(
                F.count_if(F.expr(condition)).alias(column)
                for column, condition in conditions_by_column.items()
            ),
        )
    )
    outcomes = [
        F.struct(
            F.lit(threshold_name).alias("cut_off"),
            F.sum(column).alias("alerts"),
            F.count(F.when(F.col(column) > 0, F.col("account"))).alias("accounts"),
        )
        for threshold_name, column in zip(thresholds, conditions_by_column, strict=True)
    ]
    return (
        per_account.groupBy("kind")
        .agg(F.sum("events").alias("events"), F.array(*outcomes).alias("outcomes"))
        .select("kind", "events", F.inline("outcomes"))
        .selectExpr(
            "cut_off",
            "kind",
            "events",
            "alerts",
            "alerts / events AS alert_rate",
            "accounts",
        )
    )
