"""Queries on alert generation, storage and reconciliation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnflow.operators import alerts
from txnflow.operators.audits import reconcile_alerts
from txnflow.plans.inputs import read_money_events
from txnflow.sources.catalog import ALERTS, ALERTS_TOPIC, MONEY_TOPICS, POSITION
from txnflow.sources.store import Store
from txnflow.sources.topics import PUBLISHED_RECORDS, read_topics, with_origin_position
from txnflow.streaming import alerts as streams
from txnflow.streaming.alert_latency import ALERT_DELAYS, measure_alert_delays


def decode_money_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the payment and transfer topics into one typed DataFrame, flagging invalid values."""
    events = alerts.decode_events(read_topics(Store(spark, data_dir), MONEY_TOPICS))
    return events.select(
        "topic", *POSITION, "record_key", "valid", "amount", "type"
    ).distinct()


def threshold_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts published for events at or above the threshold, with each event's partition and offset."""
    output = Store.scratch(spark)
    streams.detect_threshold_alerts(Store(spark, data_dir), output)
    return (
        with_origin_position(output.read_if_any(PUBLISHED_RECORDS))
        .withColumn(
            "fields",
            F.from_json("record_value", "alert string, type string, amount double"),
        )
        .select(
            F.col("cause_topic").alias("topic"),
            *POSITION,
            "record_key",
            "fields.*",
            "record_value"
        )
    )


def high_amount_rule_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the high-amount rule's plain-text alerts, with the partition and offset of the source CDC event."""
    output = Store.scratch(spark)
    streams.apply_high_amount_rule(Store(spark, data_dir), output)
    published = with_origin_position(output.read_if_any(PUBLISHED_RECORDS))
    return published.selectExpr(
        *POSITION, "record_key", "record_value", "double(headers.amount) AS amount"
    )


def alert_store_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the alert topic and return the rows inserted into the alerts table."""
    source = Store(spark, data_dir)
    output = Store.scratch(spark)
    streams.store_alerts(source, output)
    return (
        output.read(ALERTS)
        .join(source.read(ALERTS), "id", "left_anti")
        .select(
            *POSITION,
            "id",
            "event_id",
            "alert_type",
            "source_type",
            "amount",
            "payload",
            "created_at"
        )
    )


def alert_enrichment_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every published alert with its risk level and partition date."""
    output = Store.scratch(spark)
    streams.enrich_alerts(Store(spark, data_dir), output)
    return output.read_if_any(streams.ENRICHED_ALERTS).drop("record_ts")


def alert_dedupe_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate published alerts, keeping the first occurrence."""
    output = Store.scratch(spark)
    streams.dedupe_alerts(Store(spark, data_dir), output)
    return output.read_if_any(streams.DEDUPLICATED_ALERTS).drop("alert_key")


def alert_burst_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five-minute windows with at least three alerts of the same risk level."""
    output = Store.scratch(spark)
    streams.flag_alert_bursts(Store(spark, data_dir), output)
    return output.read_if_any(streams.BURSTS)


def dead_letter_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unparseable payment, transfer and alert records with the failure reason."""
    output = Store.scratch(spark)
    streams.split_dead_letters(Store(spark, data_dir), output)
    return output.read_if_any(streams.DEAD_LETTERS)


def event_to_alert_latency_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each high-value event with its alert latency, or nulls if no alert arrived within ten minutes."""
    output = Store.scratch(spark)
    measure_alert_delays(Store(spark, data_dir), output)
    return output.read_if_any(ALERT_DELAYS)


def latest_alerts(spark: SparkSession, data_dir: str, *, count: int = 100) -> DataFrame:
    """Return the latest ``count`` stored alerts."""
    latest = alerts.latest_alerts(Store(spark, data_dir).read(ALERTS), count)
    return latest.select(
        "id",
        "position",
        "event_id",
        "alert_type",
        "source_type",
        "amount",
        "payload",
        "created_at",
    )


def alert_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the expected, published and stored alert counts for each event."""
    store = Store(spark, data_dir)
    return reconcile_alerts(
        read_money_events(store), read_topics(store, [ALERTS_TOPIC]), store.read(ALERTS)
    )
