"""Streaming fraud alerts from payments and logins, tagged by rule."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txnflow.functions.money import ALERT_THRESHOLD
from txnflow.operators import logins, spending
from txnflow.operators.ingest import PAYMENT
from txnflow.operators.skew import top_n_per_key, union_all
from txnflow.sources.caching import cached
from txnflow.sources.catalog import ALERTS_TOPIC, AUTH_EVENTS
from txnflow.sources.concurrency import concurrently
from txnflow.sources.period import FOREVER
from txnflow.sources.snapshots import record_changes
from txnflow.sources.store import Store
from txnflow.sources.table import Table
from txnflow.sources.topics import Producer, publish
from txnflow.streaming.arrivals import MicroBatchBounds
from txnflow.streaming.login_runs import (
    LOGIN_HISTORY,
    OPEN_RUNS,
    count_consecutive_failures,
)
from txnflow.streaming.runner import run_stream
from txnflow.streaming.spending import stream_events

VELOCITY = "velocity"
FAILED_LOGINS = "failed_logins"
WITHDRAWALS_TOPIC = "alerts.withdrawn"
_PAYMENT_COLUMNS = ["kind", "id", "account", "amount", "created_at"]
_LOGIN_ATTEMPT_COLUMNS = ["event_id", "ts", "email", "password_ok"]

FRAUD_ALERTS = Table(
    "fraud_alerts",
    "rule_id string, source_id string, subject string, ts timestamp, risk_level string",
    key=("rule_id", "source_id", "subject", "ts"),
    dated_by="ts",
)
RULE_COUNTS = Table(
    "fraud_rule_counts",
    "rule_id string, batch bigint, raised bigint, withdrawn bigint",
    key=("rule_id", "batch"),
)
UNUSABLE_ROWS = Table(
    "fraud_dead_letters",
    "rule_id string, source_id string, reason string, batch bigint",
    key=("rule_id", "source_id", "batch"),
)
PAYMENT_HISTORY = Table(
    "fraud_payment_history",
    "kind string, id string, account string, amount double, created_at timestamp, weight bigint, batch bigint",
    key=(*_PAYMENT_COLUMNS, "batch"),
    dated_by="created_at",
)


def raise_fraud_alerts(
    source: Store,
    output: Store,
    *,
    span: timedelta = spending.WINDOW_DURATION,
    threshold: float = ALERT_THRESHOLD,
    failures: int = logins.MIN_STREAK_LENGTH,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Publish and store alerts for spend over the threshold within ``span`` and for consecutive failed logins.

    A late refund, an updated payment or a late successful login can invalidate an alert. The alert is then deleted
    from the table and a retraction is published to the withdrawals topic. Records use the micro-batch timestamp,
    which is stable across retries.
    """

    def process_batch(batch: DataFrame, number: int) -> None:
        invalid_df = batch.filter(F.isnotnull("reason"))
        valid_df = batch.filter(F.isnull("reason"))
        with cached(batch):
            with concurrently(output.spark) as submit:
                velocity_future = submit(
                    _update_velocity_alerts,
                    output,
                    _filter_by_rule(valid_df, VELOCITY),
                    number,
                    span,
                    threshold,
                )
                failed_logins_future = submit(
                    _update_failed_login_alerts,
                    output,
                    _filter_by_rule(valid_df, FAILED_LOGINS),
                    number,
                    failures,
                )
                submit(
                    output.append,
                    UNUSABLE_ROWS,
                    invalid_df.withColumn("batch", F.lit(number)),
                )
            with cached(
                velocity_future.result().unionByName(failed_logins_future.result())
            ) as changes:
                raised_at = F.timestamp_micros(
                    F.lit(batch.agg(F.max("batch_time")).first()[0]).cast("long")
                )
                _write_changes(
                    output, changes.withColumn("raised_at", raised_at), number
                )

    tables = [FRAUD_ALERTS, LOGIN_HISTORY, OPEN_RUNS]
    inputs = _read_rule_inputs(source).withColumn(
        "batch_time", F.unix_micros(F.current_timestamp())
    )
    return run_stream(
        "raise_fraud_alerts", inputs, process_batch, output, every, snapshots=tables
    )


def count_alerts_per_rule(store: Store) -> DataFrame:
    """Return the number of active alerts per rule, aggregated from the per-batch counts."""
    return (
        store.read(RULE_COUNTS)
        .groupBy("rule_id")
        .agg(F.expr("sum(raised - withdrawn) AS matches"))
    )


def _read_rule_inputs(source: Store) -> DataFrame:
    """Union the payment and login streams, tagging each row with its rule and, if invalid, a rejection ``reason``."""
    payments = stream_events(source, PAYMENT).select(
        *_PAYMENT_COLUMNS,
        "weight",
        F.lit(VELOCITY).alias("rule_id"),
        F.col("id").alias("source_id"),
        F.when(F.isnull("account"), "no_account")
        .when(F.isnull("created_at"), "no_time")
        .when(~spending.is_valid_spend(), "no_finite_amount")
        .alias("reason"),
    )
    attempts = logins.filter_login_attempts(source.stream(AUTH_EVENTS)).select(
        *_LOGIN_ATTEMPT_COLUMNS,
        F.lit(FAILED_LOGINS).alias("rule_id"),
        F.col("event_id").cast("string").alias("source_id"),
        F.when(F.isnull("email"), "no_email")
        .when(F.isnull("password_ok"), "no_password")
        .alias("reason"),
    )
    return union_all([payments.filter("weight > 0 OR reason IS NULL"), attempts])


def _update_velocity_alerts(
    output: Store, batch: DataFrame, number: int, span: timedelta, threshold: float
) -> DataFrame:
    """Return velocity alert changes. Unless retracted, a payment counts toward its account's spend for one ``span``."""
    batch_bounds = MicroBatchBounds(
        output,
        PAYMENT_HISTORY,
        _sum_payment_weights(batch).withColumn("batch", F.lit(number)),
        "account",
    )
    active_payments = _sum_payment_weights(
        batch_bounds.add_to_history(span, span)
    ).filter("weight > 0")
    flagged_payments = spending.account_velocity(active_payments, span, threshold)
    expected_alerts = batch_bounds.near(
        flagged_payments, "created_at", after=span
    ).selectExpr(
        "rule_id",
        "id AS source_id",
        "account AS subject",
        "created_at AS ts",
        "risk_level",
    )
    return _diff_alerts(
        _filter_by_rule(
            batch_bounds.stored(FRAUD_ALERTS, after=span, key="subject"), VELOCITY
        ),
        expected_alerts,
    )


def _sum_payment_weights(payments: DataFrame) -> DataFrame:
    return payments.groupBy(_PAYMENT_COLUMNS).agg(F.sum("weight").alias("weight"))


def _update_failed_login_alerts(
    output: Store, batch: DataFrame, number: int, failures: int
) -> DataFrame:
    """Return login alert changes. An attempt can start, extend or break a streak among its email's later attempts."""
    with cached(batch.select(_LOGIN_ATTEMPT_COLUMNS)) as attempts:
        batch_bounds = MicroBatchBounds(output, LOGIN_HISTORY, attempts, "email")
        triggering_attempts = count_consecutive_failures(
            output, batch_bounds, failures, number
        ).filter(logins.completes_streak(failures))
    expected_alerts = triggering_attempts.selectExpr(
        f"'{FAILED_LOGINS}' AS rule_id",
        "string(event_id) AS source_id",
        "email AS subject",
        "ts",
        "string(NULL) AS risk_level",
    )
    return _diff_alerts(
        _filter_by_rule(
            batch_bounds.stored(FRAUD_ALERTS, after=FOREVER, key="subject"),
            FAILED_LOGINS,
        ),
        expected_alerts,
    )


def _filter_by_rule(df: DataFrame, rule_id: str) -> DataFrame:
    return df.filter(F.col("rule_id") == rule_id)


def _diff_alerts(stored_alerts: DataFrame, expected_alerts: DataFrame) -> DataFrame:
    """Return new alerts (``raised`` is true) and stored alerts that no longer apply (``raised`` is false)."""
    combined_df = stored_alerts.withColumn("vote", F.lit(-1)).unionByName(
        expected_alerts.withColumn("vote", F.lit(1))
    )
    net_changes = combined_df.groupBy(FRAUD_ALERTS.columns).agg(
        F.sum("vote").alias("vote")
    )
    return net_changes.filter("vote != 0").selectExpr(
        *FRAUD_ALERTS.columns, "vote > 0 AS raised"
    )


def _write_changes(output: Store, changes: DataFrame, batch: int) -> None:
    """Publish and store alert changes, writing the alerts table last so a retry before then computes the same diff.

    An updated payment's alert can be withdrawn and raised again in the same batch, moving it to its new timestamp.
    """
    with concurrently(output.spark) as submit:
        submit(
            publish, output, Producer.FRAUD_RULES, _to_records(changes, batch), batch
        )
        submit(
            output.append,
            RULE_COUNTS,
            _count_changes_by_rule(changes).withColumn("batch", F.lit(batch)),
        )
    latest_changes = top_n_per_key(changes, FRAUD_ALERTS.key, [F.desc("raised")])
    record_changes(
        output, FRAUD_ALERTS, latest_changes, batch, removed=~F.col("raised")
    )


def _to_records(changes: DataFrame, batch: int) -> DataFrame:
    payload = F.struct(F.col("rule_id").alias("alert"), *FRAUD_ALERTS.columns)
    return changes.select(
        F.when(F.col("raised"), ALERTS_TOPIC)
        .otherwise(WITHDRAWALS_TOPIC)
        .alias("topic"),
        F.col("source_id").alias("record_key"),
        F.to_json(payload, {"timeZone": "UTC"}).alias("record_value"),
        F.col("raised_at").alias("record_ts"),
        F.concat_ws("/", F.lit(batch), "rule_id", "source_id").alias("origin"),
    )


def _count_changes_by_rule(changes: DataFrame) -> DataFrame:
    is_raised = F.col("raised")
    return changes.groupBy("rule_id").agg(
        F.count_if(is_raised).alias("raised"), F.count_if(~is_raised).alias("withdrawn")
    )
