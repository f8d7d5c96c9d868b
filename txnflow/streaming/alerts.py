"""Streaming jobs that publish, store and monitor alerts."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txnflow.functions.money import ALERT_THRESHOLD
from txnflow.functions.times import floor_time
from txnflow.operators import alerts, rules
from txnflow.operators.change_feed import parse_changes
from txnflow.sources.caching import cached
from txnflow.sources.catalog import (
    ALERTS,
    ALERTS_TOPIC,
    CHANGES_TOPIC,
    MONEY_TOPICS,
    POSITION,
    TOPIC_RECORDS,
)
from txnflow.sources.concurrency import concurrently
from txnflow.sources.period import Period
from txnflow.sources.sequences import bootstrap_table
from txnflow.sources.snapshots import record_changes
from txnflow.sources.store import Store
from txnflow.sources.table import Table
from txnflow.sources.topics import Producer, publish, record_origin, stream_topics
from txnflow.streaming.runner import run_stream

_RECORD_SCHEMA = (
    "kafka_partition int, kafka_offset bigint, record_key string, record_value string"
)

CONSUMED_ALERTS = replace(ALERTS, key=POSITION)
DISTINCT_ALERTS = Table(
    "distinct_alerts",
    "event_id string, source_type string, amount double, alert_type string",
    key=("event_id", "source_type", "amount"),
)
DEDUPLICATED_ALERTS = Table(
    "alert_first_copies",
    f"alert_key string, {_RECORD_SCHEMA}, record_ts timestamp",
    key=("alert_key",),
    least_wins=POSITION,
)
ENRICHED_ALERTS = Table(
    "enriched_alerts",
    f"{_RECORD_SCHEMA}, record_ts timestamp, amount double, risk_level string, job_tag string, day date",
    key=POSITION,
    dated_by="record_ts",
)
RATED_ALERTS = Table(
    "alert_burst_history",
    "kafka_partition int, kafka_offset bigint, record_ts timestamp, risk_level string",
    key=POSITION,
    dated_by="record_ts",
)
BURSTS = Table(
    "alert_bursts",
    "window_start timestamp, risk_level string, alerts bigint",
    key=("window_start", "risk_level"),
)
READABLE_RECORDS = replace(TOPIC_RECORDS, name="readable_records", folders=())
DEAD_LETTERS = Table(
    "dead_letters",
    "topic string, kafka_partition int, kafka_offset bigint, reason string, record_key string,"
    " record_value string, record_ts timestamp",
    key=TOPIC_RECORDS.key,
)


def detect_threshold_alerts(
    source: Store,
    output: Store,
    *,
    threshold: float = ALERT_THRESHOLD,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Publish an alert, under the event's key, for each payment or transfer at or above the threshold."""
    records = stream_topics(source, MONEY_TOPICS).observe(
        "records", F.count("*").alias("read")
    )
    alert_records = alerts.to_alert_records(
        alerts.filter_large_events(records, threshold)
    )
    return _publish_alerts(alert_records, output, Producer.THRESHOLD_DETECTOR, every)


def apply_high_amount_rule(
    source: Store,
    output: Store,
    *,
    strict: bool = False,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Publish a plain-text alert for each event in the outbox change feed that matches the high-amount rule."""
    prefilter = alerts.may_reach_threshold(
        F.col("record_value"), rules.HIGH_AMOUNT_LIMIT
    )
    events = rules.extract_outbox_events(
        parse_changes(stream_topics(source, [CHANGES_TOPIC]).filter(prefilter)), strict
    )
    alert_records = rules.apply_rules(events, [rules.HIGH_AMOUNT]).selectExpr(
        "topic",
        *POSITION,
        "id AS record_key",
        "message AS record_value",
        "record_ts",
        "map('rule_id', rule_id, 'amount', string(amount)) AS headers",
    )
    return _publish_alerts(alert_records, output, Producer.HIGH_AMOUNT_RULE, every)


def _publish_alerts(
    alert_records: DataFrame, output: Store, producer: Producer, every: timedelta | None
) -> StreamingQuery:
    records = alert_records.withColumns(
        {"origin": record_origin(F.col("topic")), "topic": F.lit(ALERTS_TOPIC)}
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        publish(
            output,
            producer,
            batch_df.dropDuplicates(["origin"]),
            batch_id,
            order=["kafka_offset"],
        )

    observed = records.observe("alerts", F.count("*").alias("alerted"))
    return run_stream(producer.name.lower(), observed, process_batch, output, every)


def store_alerts(
    source: Store, output: Store, *, every: timedelta | None = None
) -> StreamingQuery:
    """Append each parseable alert record to the alerts table, skipping records that are already stored."""
    id_floor = bootstrap_table(CONSUMED_ALERTS, source, output)
    alert_rows = alerts.to_alert_rows(stream_topics(source, [ALERTS_TOPIC]), id_floor)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        output.append(CONSUMED_ALERTS, batch_df.distinct())

    return run_stream("store_alerts", alert_rows, process_batch, output, every)


def store_distinct_alerts(
    source: Store, output: Store, *, every: timedelta | None = None
) -> StreamingQuery:
    """Store alerts deduplicated by event ID, source type and amount. Alerts without a key are skipped."""
    alert_rows = alerts.to_alert_rows(stream_topics(source, [ALERTS_TOPIC])).filter(
        F.isnotnull("event_id")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        record_changes(
            output,
            DISTINCT_ALERTS,
            batch_df.select(DISTINCT_ALERTS.columns).distinct(),
            batch_id,
        )

    return run_stream(
        "store_distinct_alerts",
        alert_rows,
        process_batch,
        output,
        every,
        snapshots=[DISTINCT_ALERTS],
    )


def dedupe_alerts(
    source: Store, output: Store, *, every: timedelta | None = None
) -> StreamingQuery:
    """Keep the first occurrence of each published alert, no matter how far apart its duplicates arrive.

    Tracking every alert would require unbounded state. Instead, each micro-batch is deduplicated on its own, and the
    snapshot keeps the row with the lowest (partition, offset).
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        record_changes(
            output, DEDUPLICATED_ALERTS, alerts.deduplicate_alerts(batch_df), batch_id
        )

    records = stream_topics(source, [ALERTS_TOPIC])
    return run_stream(
        "dedupe_alerts",
        records,
        process_batch,
        output,
        every,
        snapshots=[DEDUPLICATED_ALERTS],
    )


def enrich_alerts(
    source: Store, output: Store, *, every: timedelta | None = None
) -> StreamingQuery:
    """Assign a risk level to each published alert and write it to its UTC date partition."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        output.append(ENRICHED_ALERTS, alerts.enrich_alerts(batch_df.distinct()))

    return run_stream(
        "enrich_alerts",
        stream_topics(source, [ALERTS_TOPIC]),
        process_batch,
        output,
        every,
    )


def flag_alert_bursts(
    source: Store,
    output: Store,
    *,
    window: timedelta = alerts.BURST_WINDOW,
    limit: int = alerts.BURST_LIMIT,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Maintain a table of alert bursts by window and risk level, recounting windows that receive new alerts."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df.distinct()) as incoming:
            output.append(RATED_ALERTS, incoming)
            window_starts = Period.of(
                incoming.select(floor_time("record_ts", window).alias("start")), "start"
            )
        affected = output.read(
            RATED_ALERTS, window_starts.widened(after=window - timedelta.resolution)
        )
        record_changes(
            output, BURSTS, alerts.alert_bursts(affected, window, limit), batch_id
        )

    rated_alerts = alerts.enrich_alerts(stream_topics(source, [ALERTS_TOPIC])).select(
        RATED_ALERTS.columns
    )
    return run_stream(
        "flag_alert_bursts",
        rated_alerts,
        process_batch,
        output,
        every,
        snapshots=[BURSTS],
    )


def split_dead_letters(
    source: Store, output: Store, *, every: timedelta | None = None
) -> StreamingQuery:
    """Route each payment, transfer and alert record to the readable records table or the dead-letter table."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with cached(
            alerts.with_dead_letter_reason(batch_df.distinct())
        ) as records, concurrently(output.spark) as submit:
            submit(output.append, DEAD_LETTERS, records.filter(F.isnotnull("reason")))
            submit(output.append, READABLE_RECORDS, records.filter(F.isnull("reason")))

    return run_stream(
        "split_dead_letters",
        stream_topics(source, [*MONEY_TOPICS, ALERTS_TOPIC]),
        process_batch,
        output,
        every,
    )
