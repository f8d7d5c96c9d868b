"""Anomaly scoring of payments and transfers against each account's history.

An event's ``score`` is the sum of three components (the ``*_surprise`` columns), each a negative log-likelihood ratio:

* amount: the amount is high for the account, assuming normally distributed log amounts;
* counterpart: the payment currency or transfer receiver is new to an account that
  rarely uses new counterparts;
* time: the event falls in a quarter of the day in which the account is rarely active.

Accounts with little history are smoothed towards the population baseline, and unseen accounts use it alone.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnflow.functions.json_text import JsonSchema
from txnflow.functions.money import is_finite
from txnflow.models.ranking import area_under_roc, count_labels_by_score
from txnflow.operators.alerts import decode_events
from txnflow.operators.rule_trials import get_latest_fraud_labels
from txnflow.operators.skew import join_lookup
from txnflow.sources.catalog import PAYMENTS_TOPIC, POSITION
from txnflow.sources.table import Table

# Weight of the population prior in each account's baseline, as a pseudo-count of events.
PRIOR_EVENTS = 3
# Variance floor: amounts are assumed to vary by at least about 10%.
MIN_LOG_VARIANCE = 0.01
# An event is suspicious when it is a thousand times less likely than a typical one.
SUSPICIOUS_SCORE = math.log(1000)
_QUARTERS = 4
_QUARTER_SECONDS = 6 * 3600

SCORED_EVENT_SCHEMA = JsonSchema(
    "amount string, type string, currency string, accountId string, `from` string, `to` string",
    typed=("amount",),
    numeric="amount",
)
_SUM_COLUMNS = ("events", "log_sum", "log_square_sum")
_MOMENTS_DDL = (
    "events bigint, log_sum double, log_square_sum double, last_seen timestamp"
)
POPULATION_BASELINES = Table(
    "habits_overall", f"kind string, overall struct<{_MOMENTS_DDL}>", key=("kind",)
)
ACCOUNT_BASELINES = Table(
    "habits_by_account",
    f"kind string, account string, {_MOMENTS_DDL}, counterparts bigint, by_quarter array<bigint>",
    key=("kind", "account"),
    sought_by="account",
)
COUNTERPART_BASELINES = Table(
    "habits_by_counterpart",
    f"kind string, account string, counterpart string, {_MOMENTS_DDL}, by_quarter array<bigint>",
    key=("kind", "account", "counterpart"),
    sought_by="account",
)


@dataclass(frozen=True)
class BaselineModel:
    """Baseline statistics at three levels, each a rollup of the previous one."""

    counterparts: DataFrame
    accounts: DataFrame
    population: DataFrame


def compute_counterpart_baselines(events: DataFrame) -> DataFrame:
    """Aggregate stored events by kind, account and counterpart. This is the only scan of the history."""
    log_amount = F.ln("amount")
    return (
        _prepare_training_events(events)
        .groupBy("kind", "account", "counterpart")
        .agg(
            F.max("created_at").alias("last_seen"),
            F.count("*").alias("events"),
            F.sum(log_amount).alias("log_sum"),
            F.sum(log_amount * log_amount).alias("log_square_sum"),
            F.array(
                *(
                    F.count_if(_quarter_of_day("created_at") == quarter)
                    for quarter in range(_QUARTERS)
                )
            ).alias("by_quarter"),
        )
    )


def compute_account_baselines(counterpart_baselines: DataFrame) -> DataFrame:
    """Roll up counterpart baselines by kind and account, and count each account's counterparts."""
    return counterpart_baselines.groupBy("kind", "account").agg(
        *(F.sum(name).alias(name) for name in _SUM_COLUMNS),
        F.max("last_seen").alias("last_seen"),
        F.count("counterpart").alias("counterparts"),
        F.array(
            *(F.sum(F.col("by_quarter")[quarter]) for quarter in range(_QUARTERS))
        ).alias("by_quarter"),
    )


def compute_population_baselines(account_baselines: DataFrame) -> DataFrame:
    """Roll up account baselines by event kind."""
    sums = F.struct(
        *(F.sum(name).alias(name) for name in _SUM_COLUMNS),
        F.max("last_seen").alias("last_seen"),
    )
    return account_baselines.groupBy("kind").agg(sums.alias("overall"))


def parse_incoming_events(records: DataFrame) -> DataFrame:
    """Extract the account, counterpart and amount from every record of the payment and transfer topics."""
    is_payment = F.col("topic") == PAYMENTS_TOPIC
    event = F.col("event")
    return decode_events(records, SCORED_EVENT_SCHEMA).select(
        "topic",
        *POSITION,
        "record_key",
        "record_ts",
        F.when(is_payment, "payment").otherwise("transfer").alias("kind"),
        F.when(is_payment, event["accountId"])
        .otherwise(event["from"])
        .alias("account"),
        F.when(is_payment, event["currency"])
        .otherwise(event["to"])
        .alias("counterpart"),
        "amount",
    )


def score_events(
    events: DataFrame, baselines: BaselineModel, stored_events: DataFrame
) -> DataFrame:
    """Add the three score components, their sum as ``score``, and a ``suspicious`` flag.

    If ``stored_events`` shows that an event was in the training data, its contribution is first subtracted from the
    baselines (leave-one-out) so that it cannot mask its own anomaly. The score is null if the event has no positive
    amount, or if the training data has no other event of its kind.
    """
    counterpart_counts = baselines.counterparts.select(
        *COUNTERPART_BASELINES.key, F.col("events").alias("dealings")
    )
    training_events = _prepare_training_events(stored_events).selectExpr(
        "kind", "id AS record_key", "struct(*) AS self"
    )
    joined = join_lookup(events, baselines.accounts, ACCOUNT_BASELINES.key, "left")
    joined = join_lookup(joined, counterpart_counts, COUNTERPART_BASELINES.key, "left")
    joined = join_lookup(joined, training_events, ["kind", "record_key"], "left")
    # Safe to broadcast: one row per event kind, so at most two rows.
    joined = joined.join(F.broadcast(baselines.population), "kind", "left")
    in_training_set = F.expr("self.account = account AND self.created_at <= last_seen")
    joined = joined.withColumn("self", F.when(in_training_set, F.col("self")))

    def leave_one_out(total: Column | str, contribution: Column) -> Column:
        return F.zeroifnull(total) - F.zeroifnull(contribution.cast("double"))

    contributions = dict(
        zip(
            _SUM_COLUMNS,
            (F.ln("self.amount") ** power for power in range(3)),
            strict=True,
        )
    )
    history_count, log_sum, square_sum = (
        leave_one_out(name, value) for name, value in contributions.items()
    )
    overall_count, *overall_sums = (
        leave_one_out(f"overall.{name}", value) for name, value in contributions.items()
    )
    overall_mean, overall_mean_sq = (
        F.try_divide(total, overall_count) for total in overall_sums
    )
    sum_sq_dev = square_sum - F.zeroifnull(F.try_divide(log_sum**2, history_count))
    mean = (log_sum + PRIOR_EVENTS * overall_mean) / (history_count + PRIOR_EVENTS)
    variance = (sum_sq_dev + PRIOR_EVENTS * (overall_mean_sq - overall_mean**2)) / (
        history_count + PRIOR_EVENTS
    )
    excess = F.when(F.ln("amount") < mean, 0.0).otherwise(F.ln("amount") - mean)

    pair_count = leave_one_out(
        "dealings", F.col("self.counterpart") == F.col("counterpart")
    )
    novelty = F.ln(
        (history_count + 1)
        / (leave_one_out("counterparts", F.isnotnull("dealings")) + 1)
    )
    quarter = _quarter_of_day("record_ts")
    quarter_count = leave_one_out(
        F.get("by_quarter", quarter), _quarter_of_day("self.created_at") == quarter
    )
    components = {
        "amount_surprise": excess**2
        / (2 * F.greatest(variance, F.lit(MIN_LOG_VARIANCE))),
        "counterpart_surprise": F.when(
            F.isnotnull("counterpart") & (pair_count <= 0), novelty
        ).otherwise(0.0),
        "time_surprise": F.greatest(
            F.ln(F.try_divide(history_count / _QUARTERS + 1, quarter_count + 1)),
            F.lit(0.0),
        ),
    }
    return (
        joined.withColumns({"history_events": history_count.cast("long"), **components})
        .select(*events.columns, "history_events", *components)
        .withColumn("score", F.expr(" + ".join(components)))
        .withColumn("suspicious", F.col("score") >= SUSPICIOUS_SCORE)
    )


def evaluate_scores(scored: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one row with ROC AUC, precision and recall, using each labelled event's latest fraud label."""
    latest_labels = get_latest_fraud_labels(labels).withColumnRenamed(
        "id", "record_key"
    )
    events = (
        scored.filter(F.isnotnull("score"))
        .groupBy("kind", "record_key")
        .agg(F.max("score").alias("score"))
    )
    flagged = F.col("score") >= SUSPICIOUS_SCORE
    true_positives = F.sum(F.when(flagged, F.col("positives")).otherwise(0))
    event_count = F.expr("positives + negatives")
    return count_labels_by_score(
        events.join(latest_labels, ["kind", "record_key"]), "score", "fraud"
    ).agg(
        F.zeroifnull(F.sum(event_count)).alias("labelled_events"),
        F.zeroifnull(F.sum("positives")).alias("frauds"),
        area_under_roc().alias("area_under_roc"),
        F.try_divide(true_positives, F.sum(F.when(flagged, event_count))).alias(
            "precision"
        ),
        F.try_divide(true_positives, F.sum("positives")).alias("recall"),
    )


def _prepare_training_events(events: DataFrame) -> DataFrame:
    valid_events = events.filter(
        F.isnotnull("account") & is_finite("amount") & (F.col("amount") > 0)
    )
    return valid_events.withColumn(
        "counterpart", F.coalesce("receiver", "currency")
    ).drop("receiver", "currency")


def _quarter_of_day(ts_col: str) -> Column:
    return F.pmod(F.floor(F.unix_seconds(ts_col) / _QUARTER_SECONDS), _QUARTERS).cast(
        "int"
    )
