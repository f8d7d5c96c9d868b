"""Alert processing for money events: decoding, detection, conversion for storage, risk rating and deduplication.

All functions except ``latest_alerts`` support both batch and streaming input.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnflow.functions.ids import digest, id_for_record
from txnflow.functions.json_text import JsonSchema, as_text, json_type, to_json_object
from txnflow.functions.money import ALERT_THRESHOLD, is_at_least, risk_level
from txnflow.functions.numbers import decimal_number, leading_number
from txnflow.functions.text import is_blank
from txnflow.functions.times import floor_time
from txnflow.operators.ordering import get_top_rows
from txnflow.sources.catalog import POSITION

THRESHOLD_EXCEEDED = "threshold_exceeded"
ENRICHMENT_TAG = "alerts_enriched"
BURST_WINDOW = timedelta(minutes=5)
BURST_LIMIT = 3

MONEY_EVENT_SCHEMA = JsonSchema(
    "amount string, type string", typed=("amount",), numeric="amount"
)
RATED_ALERT_SCHEMA = JsonSchema(
    "amount string, payload string", typed=("amount", "payload"), numeric="amount"
)


def decode_events(
    records: DataFrame, schema: JsonSchema = MONEY_EVENT_SCHEMA
) -> DataFrame:
    """Parse each value into an ``event`` struct using ``schema``, and add ``valid``, ``amount`` and ``type``.

    A value is valid if it starts with a JSON object. ``amount`` is parsed from a number or numeric string, with 1 for
    ``true`` and 0 otherwise. ``type`` defaults to ``unknown``. Both are null for invalid values.
    """
    is_valid = F.isnotnull("event")
    raw_amount = F.col("event.amount")
    amount = F.coalesce(
        decimal_number(as_text(raw_amount)),
        F.when(raw_amount == "true", 1.0).otherwise(0.0),
    )
    return records.withColumn(
        "event", schema.parse_leading("record_value")
    ).withColumns(
        {
            "valid": is_valid,
            "amount": F.when(is_valid, amount),
            "type": F.when(is_valid, F.coalesce("event.type", F.lit("unknown"))),
        }
    )


def over_threshold(events: DataFrame, threshold: float = ALERT_THRESHOLD) -> DataFrame:
    """Return the decoded events whose amount is at least ``threshold``, regardless of currency."""
    return events.filter(is_at_least(F.col("amount"), threshold))


def may_reach_threshold(value: Column, threshold: float) -> Column:
    """Build a cheap pre-filter on raw text, false only if no amount at any nesting level can reach ``threshold``.

    A record is safe to skip if every amount is a plain number with fewer integer digits than the threshold and no
    Unicode escape could hide another amount. This avoids parsing most records.
    """
    if not 10 <= threshold < 1e13:
        return F.lit(True)
    small_number_pattern = (
        rf"\d{{1,{len(str(int(threshold))) - 1}}}(?:\.\d{{1,2}})?[,}}]"
    )
    return value.rlike(rf'amount\\?+"(?!:{small_number_pattern})') | value.contains(
        r"\u"
    )


def filter_large_events(
    records: DataFrame, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Apply ``decode_events`` and then ``over_threshold``, parsing only the records that pass the pre-filter."""
    return over_threshold(
        decode_events(
            records.filter(may_reach_threshold(F.col("record_value"), threshold))
        ),
        threshold,
    )


def to_alert_records(events: DataFrame) -> DataFrame:
    """Replace each decoded event's value with an alert payload, preserving its key, partition, offset and timestamp."""
    alert = to_json_object(
        F.struct(F.lit(THRESHOLD_EXCEEDED).alias("alert"), "type", "amount")
    )
    return events.select(
        "topic", *POSITION, "record_key", alert.alias("record_value"), "record_ts"
    )


def to_alert_rows(records: DataFrame, id_floor: int = 0) -> DataFrame:
    """Convert each record that starts with a JSON object to a row of the alerts table."""
    return (
        decode_events(records)
        .filter("valid")
        .select(
            id_for_record(
                F.col("kafka_partition"), F.col("kafka_offset"), id_floor
            ).alias("id"),
            F.col("record_key").alias("event_id"),
            F.lit(THRESHOLD_EXCEEDED).alias("alert_type"),
            F.col("type").alias("source_type"),
            "amount",
            F.col("record_value").alias("payload"),
            *POSITION,
            F.col("record_ts").alias("created_at"),
        )
    )


def enrich_alerts(records: DataFrame) -> DataFrame:
    """Add ``amount``, ``risk_level`` and ``job_tag`` to every record, including malformed ones.

    The amount comes from ``payload.amount``, falling back to ``amount``. For strings, the numeric prefix is used.
    """
    raw_amount = F.col("raw_amount")
    return (
        records.withColumn("outer", RATED_ALERT_SCHEMA.parse_leading("record_value"))
        .withColumn("inner", RATED_ALERT_SCHEMA.parse_leading("outer.payload"))
        .withColumn("raw_amount", F.coalesce("inner.amount", "outer.amount"))
        .withColumn(
            "amount",
            F.when(
                json_type(raw_amount).isin("number", "string"),
                leading_number(as_text(raw_amount)),
            ),
        )
        .withColumns(
            {
                "risk_level": risk_level(F.col("amount")),
                "job_tag": F.lit(ENRICHMENT_TAG),
            }
        )
        .drop("outer", "inner", "raw_amount")
    )


def with_dead_letter_reason(records: DataFrame) -> DataFrame:
    """Add the ``reason`` a value cannot be parsed, which is null for valid records."""
    value = F.col("record_value")
    reason = (
        F.when(value.isNull(), "null_value")
        .when(is_blank(value), "blank")
        .when(~F.col("valid"), "not_json_object")
    )
    return decode_events(records).select(*records.columns, reason.alias("reason"))


def deduplicate_alerts(records: DataFrame) -> DataFrame:
    """Keep the record with the lowest (partition, offset) for each ``alert_key``.

    Records with the same key and value are duplicates. Records with a null key are only deduplicated within a position.
    """
    null_key_position = F.when(F.isnull("record_key"), F.struct(*POSITION)).alias(
        "own_position"
    )
    return (
        records.groupBy("record_key", "record_value", null_key_position)
        .agg(F.min(F.struct(*POSITION, "record_ts")).alias("first"))
        .select(
            digest("record_key", "record_value", "own_position").alias("alert_key"),
            "first.kafka_partition",
            "first.kafka_offset",
            "record_key",
            "record_value",
            "first.record_ts",
        )
    )


def alert_bursts(
    enriched: DataFrame, window: timedelta = BURST_WINDOW, limit: int = BURST_LIMIT
) -> DataFrame:
    """Return the tumbling windows with at least ``limit`` alerts of the same risk level, including ``unrated``."""
    start = floor_time("record_ts", window).alias("window_start")
    level = F.coalesce("risk_level", F.lit("unrated")).alias("risk_level")
    return (
        enriched.groupBy(start, level)
        .agg(F.count("*").alias("alerts"))
        .filter(F.col("alerts") >= limit)
    )


def latest_alerts(alerts: DataFrame, count: int = 100) -> DataFrame:
    """Return the most recent stored alerts. Null timestamps sort first, matching the backend database."""
    return get_top_rows(alerts, [F.desc_nulls_first("created_at"), "id"], count)
