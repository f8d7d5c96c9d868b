"""Measure the latency between large events and their alerts."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txnflow.functions.money import ALERT_THRESHOLD
from txnflow.functions.times import shift_timestamp
from txnflow.operators.alerts import filter_large_events
from txnflow.operators.audits import ALERT_DEADLINE, alert_delays
from txnflow.operators.skew import join_lookup
from txnflow.sources.catalog import ALERTS_TOPIC, MONEY_TOPICS
from txnflow.sources.scratch import materialized
from txnflow.sources.snapshots import record_changes
from txnflow.sources.store import Store
from txnflow.sources.table import Table
from txnflow.sources.topics import stream_topics
from txnflow.streaming.arrivals import read_nearby_history
from txnflow.streaming.runner import run_stream

LATENCY_OBSERVATIONS = Table(
    "alert_sightings",
    "record_key string, record_ts timestamp, is_alert boolean",
    key=("record_key", "record_ts", "is_alert"),
    dated_by="record_ts",
)
ALERT_DELAYS = Table(
    "alert_delays",
    "record_key string, event_ts timestamp, alert_ts timestamp, delay_ms bigint",
    key=("record_key",),
    least_wins=("event_ts",),
)


def measure_alert_delays(
    source: Store,
    output: Store,
    *,
    threshold: float = ALERT_THRESHOLD,
    deadline: timedelta = ALERT_DEADLINE,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Record each large event with the first alert that followed it within the deadline, if any.

    A stream-stream join would have to drop late rows to emit unmatched events. This job is stateless instead: each
    micro-batch reads the stored events and alerts for its keys within one deadline of its own timestamps. An event
    republished much later never overwrites its earliest timestamp.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming = materialized(batch_df.distinct())
        combined = incoming.union(
            read_nearby_history(
                output, LATENCY_OBSERVATIONS, incoming, "record_key", deadline
            )
        )
        first_events = (
            combined.filter("NOT is_alert")
            .groupBy("record_key")
            .agg(F.min("record_ts").alias("event_ts"))
        )
        within_deadline = F.col("record_ts").between(
            F.col("event_ts"), shift_timestamp("event_ts", deadline)
        )
        affected = (
            join_lookup(incoming, first_events, ["record_key"])
            .filter(within_deadline)
            .select(first_events.columns)
            .distinct()
        )
        alert_times = combined.filter("is_alert").selectExpr(
            "record_key", "record_ts AS alert_ts"
        )
        record_changes(
            output,
            ALERT_DELAYS,
            alert_delays(affected, alert_times, deadline),
            batch_id,
        )
        output.append(LATENCY_OBSERVATIONS, incoming)

    events = filter_large_events(
        stream_topics(source, MONEY_TOPICS), threshold
    ).selectExpr("record_key", "record_ts", "false")
    alerts = stream_topics(source, [ALERTS_TOPIC]).selectExpr(
        "record_key", "record_ts", "true"
    )
    observations = events.union(alerts).toDF(*LATENCY_OBSERVATIONS.columns).dropna()
    return run_stream(
        "measure_alert_delays",
        observations,
        process_batch,
        output,
        every,
        snapshots=[ALERT_DELAYS],
    )
