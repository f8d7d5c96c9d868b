"""Backtest fraud rule changes against historical events and reviewer labels."""

from collections.abc import Sequence
from itertools import pairwise
from operator import attrgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnflow.operators.rules import RuleVersion
from txnflow.operators.skew import union_all
from txnflow.sources.literals import create_literal_df

_OUTCOMES_TYPE = "array<struct<rule_id: string, version: int, matched: boolean, matched_before: boolean>>"
_COUNT_CONDITIONS = {
    "matches": "matched",
    "gained": "matched AND NOT matched_before",
    "lost": "matched_before AND NOT matched",
    "frauds_caught": "matched AND fraud",
    "frauds_lost": "matched_before AND NOT matched AND fraud",
    "false_alarms": "matched AND NOT fraud",
}


def get_latest_fraud_labels(labels: DataFrame) -> DataFrame:
    """Return the latest non-null ``fraud`` label for each event (kind, id), breaking ties by label id."""
    labels_by_event = labels.filter(F.isnotnull("fraud")).groupBy(
        "kind", F.col("event_id").alias("id")
    )
    return labels_by_event.agg(
        F.max_by("fraud", F.struct("labelled_at", "label_id")).alias("fraud")
    )


def compare_versions(
    events: DataFrame, versions: Sequence[RuleVersion], labels: DataFrame
) -> DataFrame:
    """Compare each rule version with its predecessor on all ``events``, regardless of event time.

    Returns one row per version. ``gained`` counts the ``matches`` that are new, and ``lost`` counts events that only
    the predecessor matched. A disabled version matches nothing, and a first version is compared with an empty baseline.
    ``frauds_caught``, ``frauds_lost`` and ``false_alarms`` use each event's latest label in ``labels``. ``precision``
    is the fraction of labelled matches that are fraud, or null if no match is labelled.

    All versions are evaluated in one scan, and only events that match at least one are joined to the labels.
    """
    sorted_versions = sorted(versions, key=attrgetter("rule_id", "version"))
    outcomes = []
    for previous, current in pairwise([None, *sorted_versions]):
        previous_condition = (
            previous.condition
            if previous and previous.rule_id == current.rule_id
            else None
        )
        outcomes.append(
            F.struct(
                F.lit(current.rule_id),
                F.lit(current.version),
                _matches_condition(current.condition),
                _matches_condition(previous_condition),
            )
        )
    evaluated = events.select(
        "kind", "id", F.inline(F.array(*outcomes).cast(_OUTCOMES_TYPE))
    )
    labelled_matches = evaluated.filter("matched OR matched_before").join(
        get_latest_fraud_labels(labels), ["kind", "id"], "left"
    )
    version_keys = [
        (rule_version.rule_id, rule_version.version) for rule_version in sorted_versions
    ]
    return (
        union_all(
            [
                labelled_matches,
                create_literal_df(
                    events.sparkSession, version_keys, "rule_id string, version int"
                ),
            ]
        )
        .groupBy("rule_id", "version")
        .agg(
            *(
                F.count_if(F.expr(condition)).alias(name)
                for name, condition in _COUNT_CONDITIONS.items()
            )
        )
        .withColumn(
            "precision",
            F.expr("try_divide(frauds_caught, frauds_caught + false_alarms)"),
        )
    )


def _matches_condition(condition: str | None) -> Column:
    return F.expr(condition or "false").eqNullSafe(True)
