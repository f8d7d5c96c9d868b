"""Match counts and event-to-alert latency for each fraud rule."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnflow.functions.json_text import JsonSchema, as_string
from txnflow.functions.times import millis_between, utc_day
from txnflow.operators.rules import HIGH_AMOUNT, HIGH_AMOUNT_TEXT
from txnflow.operators.skew import join_lookup
from txnflow.sources.catalog import POSITION

UNKNOWN_RULE = "unknown"
TAGGED_ALERT_SCHEMA = JsonSchema(
    "rule_id string, alert string", typed=("rule_id", "alert")
)


def rule_matches(alert_records: DataFrame) -> DataFrame:
    """Deduplicate alerts by rule and event, using the earliest record timestamp as ``raised_at``.

    Each record with a null key counts as a separate match.
    """
    rule_id = F.coalesce(
        F.when(F.col("record_value").startswith(HIGH_AMOUNT_TEXT), HIGH_AMOUNT.rule_id),
        as_string(F.col("tags.rule_id")),
        as_string(F.col("tags.alert")),
        F.lit(UNKNOWN_RULE),
    )
    fallback_key = F.when(F.isnull("record_key"), F.struct(*POSITION)).alias(
        "own_position"
    )
    return (
        alert_records.withColumn(
            "tags", TAGGED_ALERT_SCHEMA.parse_leading("record_value")
        )
        .groupBy(rule_id.alias("rule_id"), "record_key", fallback_key)
        .agg(F.min("record_ts").alias("raised_at"))
        .drop("own_position")
    )


def compute_daily_rule_metrics(matches: DataFrame, events: DataFrame) -> DataFrame:
    """Compute match counts and alert latency per rule and UTC day.

    Latency is measured from the latest event with the same key at or before the alert. An id identifies at most
    one payment and one transfer, so its minimum and maximum timestamps cover all of its events.
    """
    event_times = events.groupBy(F.col("id").alias("record_key")).agg(
        F.min("created_at").alias("earliest"), F.max("created_at").alias("latest")
    )
    source_event_ts = F.expr(
        "CASE WHEN latest <= raised_at THEN latest WHEN earliest <= raised_at THEN earliest END"
    )
    return (
        join_lookup(matches, event_times, ["record_key"], "left")
        .withColumn("latency", millis_between(source_event_ts, "raised_at"))
        .groupBy("rule_id", utc_day("raised_at").alias("day"))
        .agg(
            F.count("*").alias("matches"),
            F.count("latency").alias("timed_matches"),
            F.avg("latency").alias("mean_latency_ms"),
            F.max("latency").alias("max_latency_ms"),
        )
    )
