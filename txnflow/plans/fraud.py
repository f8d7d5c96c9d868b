"""Queries on suspicious spending."""

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnflow.functions.money import ALERT_THRESHOLD
from txnflow.jobs.alerts import RULE_METRICS, compute_rule_metrics
from txnflow.models.anomalies import evaluate_scores
from txnflow.operators import rules, spending
from txnflow.operators.rules import DEFAULT_RULES, HIGH_AMOUNT, Rule, RuleVersion
from txnflow.plans.inputs import (
    REPLAY_POLL_INTERVAL,
    with_incoming_records,
    read_money_events,
)
from txnflow.sources.catalog import FRAUD_LABELS, PAYMENTS, TRANSFERS
from txnflow.sources.deliveries import DELIVERY_COLUMN, MicroBatchFeeder
from txnflow.sources.store import Store
from txnflow.streaming import spending as streams
from txnflow.streaming.fraud import FRAUD_ALERTS, raise_fraud_alerts
from txnflow.streaming.rules import (
    RULE_MATCHES,
    RULE_TRIALS,
    RULE_VERSIONS,
    add_rule_versions,
    apply_changing_rules,
    try_rules,
)

# Version history of the default rules.
RULE_HISTORY = (
    RuleVersion("high_amount", 1, None, HIGH_AMOUNT.condition),
    RuleVersion(
        "high_amount",
        2,
        datetime(2025, 3, 10, tzinfo=UTC),
        f"kind = 'transfer' AND {HIGH_AMOUNT.condition}",
    ),
    RuleVersion("high_amount", 3, datetime(2025, 3, 14, tzinfo=UTC), None),
    RuleVersion("threshold_exceeded", 1, None, "amount >= 10000 AND NOT isnan(amount)"),
    RuleVersion(
        "threshold_exceeded",
        2,
        datetime(2025, 3, 8, tzinfo=UTC),
        "amount >= 100 AND NOT isnan(amount)",
    ),
    RuleVersion(
        "threshold_exceeded",
        3,
        datetime(2025, 3, 9, tzinfo=UTC),
        "amount >= 10000 AND NOT isnan(amount)",
    ),
    RuleVersion(
        "no_account",
        1,
        datetime(2025, 3, 12, tzinfo=UTC),
        "account IS NULL OR account = ''",
    ),
)


def rule_set_matches(
    spark: SparkSession, data_dir: str, *, rule_set: Sequence[Rule] = DEFAULT_RULES
) -> DataFrame:
    """Apply ``rule_set`` to payments and transfers, returning one row per event and matching rule."""
    matches = rules.apply_rules(read_money_events(Store(spark, data_dir)), rule_set)
    return matches.select("kind", "id", "rule_id", "amount", "message")


def changing_rules_stream(
    spark: SparkSession, data_dir: str, *, history: Sequence[RuleVersion] = RULE_HISTORY
) -> DataFrame:
    """Match each payment and transfer against the rule versions in effect at its event time.

    Stored events are replayed through a single streaming query, split into micro-batches at every second rule change.
    Each version is added just before the first micro-batch it applies to.
    """
    source = Store(spark, data_dir)
    cutoffs = sorted({version.starts_at for version in history if version.starts_at})[
        1::2
    ]
    batch_col = sum(
        (F.when(F.col("created_at") >= cutoff, 1).otherwise(0) for cutoff in cutoffs),
        F.lit(0),
    )
    batched = {
        table: source.read(table).withColumn(DELIVERY_COLUMN, batch_col)
        for table in (PAYMENTS, TRANSFERS)
    }
    feeder = MicroBatchFeeder(spark, batched)
    output = Store.scratch(spark)
    query = apply_changing_rules(feeder.inbox, output, every=REPLAY_POLL_INTERVAL)
    try:
        for batch in feeder.numbers:
            versions = [
                v
                for v in history
                if not (
                    v.starts_at and cutoffs[batch:] and v.starts_at >= cutoffs[batch]
                )
            ]
            add_rule_versions(feeder.inbox, versions)
            feeder.hand_over(batch, query)
    finally:
        query.stop()
    return output.read_if_any(RULE_MATCHES)


def rule_change_impact(
    spark: SparkSession, data_dir: str, *, history: Sequence[RuleVersion] = RULE_HISTORY
) -> DataFrame:
    """Backtest each rule version on all stored events, reporting the matches and confirmed frauds gained and lost."""
    output = Store.scratch(spark)
    add_rule_versions(output, history)
    try_rules(
        Store(spark, data_dir, {RULE_VERSIONS.name: output.location(RULE_VERSIONS)}),
        output,
    )
    return output.read(RULE_TRIALS)


def threshold_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts each configured threshold would have raised over the stored history."""
    return rules.backtest(read_money_events(Store(spark, data_dir)))


def account_velocity(
    spark: SparkSession,
    data_dir: str,
    *,
    span: timedelta = spending.WINDOW_DURATION,
    threshold: float = ALERT_THRESHOLD,
) -> DataFrame:
    """Return payments and transfers where the account's spend over the trailing ``span`` exceeds ``threshold``."""
    return spending.account_velocity(
        read_money_events(Store(spark, data_dir)), span, threshold
    )


def dynamic_threshold_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments that exceed five times the account's mean over the preceding week."""
    return spending.find_payments_above_baseline(Store(spark, data_dir).read(PAYMENTS))


def fraud_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active alerts for five-minute spend and for three consecutive failed logins."""
    output = Store.scratch(spark)
    raise_fraud_alerts(Store(spark, data_dir), output)
    return output.read_if_any(FRAUD_ALERTS)


def windowed_spend_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five-minute sliding windows in which an account's spend exceeds the threshold."""
    output = Store.scratch(spark)
    streams.flag_spend_windows(Store(spark, data_dir), output)
    return output.read_if_any(streams.SPEND_WINDOWS)


def daily_money_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payment and transfer counts and totals per day and currency."""
    output = Store.scratch(spark)
    streams.total_money_by_day(Store(spark, data_dir), output)
    return output.read_if_any(streams.DAILY_TOTALS)


def payment_anomaly_scores_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each event on the payment and transfer topics against its account's stored history."""
    output = Store.scratch(spark)
    streams.score_anomalies(Store(spark, data_dir), output)
    return output.read_if_any(streams.ANOMALY_SCORES)


def anomaly_score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate anomaly scores against the fraud labels for records that arrive after the stored history."""
    store = Store(spark, data_dir)
    output = Store.scratch(spark)
    streams.score_anomalies(with_incoming_records(store), output)
    return evaluate_scores(
        output.read_if_any(streams.ANOMALY_SCORES), store.read(FRAUD_LABELS)
    )


def fraud_rule_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return match counts and event-to-alert latency per fraud rule and day."""
    output = Store.scratch(spark)
    compute_rule_metrics(Store(spark, data_dir), output)
    return output.read(RULE_METRICS)
