"""Reconciliation checks across the tables, the outbox and the topics.

Each audit unions its sources and counts them in a single aggregation, so duplicate keys are partially
aggregated before the shuffle and cannot cause join fan-out.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnflow.functions.money import ALERT_THRESHOLD, is_at_least
from txnflow.functions.times import HOUR, floor_time, millis_between, shift_timestamp
from txnflow.operators.skew import join_lookup, union_all
from txnflow.sources.catalog import MONEY_TOPICS, POSITION

ALERT_DEADLINE = timedelta(minutes=10)


def reconcile_alerts(
    events: DataFrame,
    alert_records: DataFrame,
    alerts: DataFrame,
    threshold: float = ALERT_THRESHOLD,
) -> DataFrame:
    """Count the ``due``, ``published`` and ``stored`` alerts per event id and derive a reconciliation status."""
    sources = [
        events.filter(is_at_least(F.col("amount"), threshold)).selectExpr(
            "id AS event_id", "1 AS due"
        ),
        _extract_record_keys(alert_records).selectExpr("event_id", "1 AS published"),
        alerts.selectExpr("event_id", "1 AS stored"),
    ]
    due = F.col("due")
    status = (
        F.when(due == 0, "unexpected")
        .when(F.least("published", "stored") < due, "missing")
        .when(F.greatest("published", "stored") > due, "duplicated")
        .otherwise("ok")
    )
    return _sum_by_keys(sources, ["event_id"]).withColumn("status", status)


def audit_delivery(
    outbox: DataFrame, records: DataFrame, topics: Sequence[str] = MONEY_TOPICS
) -> DataFrame:
    """Return ``queued``, ``marked_sent`` and ``delivered`` counts and a delivery status per topic and event."""
    sources = [
        outbox.selectExpr(
            "type AS topic",
            "aggregate_id AS event_id",
            "1 AS queued",
            "int(sent) AS marked_sent",
        ),
        _extract_record_keys(records).withColumn("delivered", F.lit(1)),
    ]
    queued = F.col("queued")
    marked_sent = F.col("marked_sent")
    delivered = F.col("delivered")
    status = (
        F.when(queued == 0, "foreign")
        .when(delivered < marked_sent, "lost")
        .when(delivered > queued, "duplicated")
        .when(delivered > marked_sent, "unmarked")
        .when(marked_sent < queued, "pending")
        .otherwise("ok")
    )
    return (
        _sum_by_keys(sources, ["topic", "event_id"])
        .filter(F.col("topic").isin(*topics))
        .withColumn("status", status)
    )


def compute_publish_delays(outbox: DataFrame, records: DataFrame) -> DataFrame:
    """Aggregate the delay from each event's first outbox row to its first record, by topic and hour queued.

    An event does not count as ``published`` if its first record is missing or predates its outbox row.
    """
    sources = [
        outbox.selectExpr(
            "type AS topic", "aggregate_id AS event_id", "created_at AS queued_at"
        ),
        records.selectExpr(
            "topic", "record_key AS event_id", "record_ts AS published_at"
        ),
    ]
    delay = F.when(
        F.col("published_at") >= F.col("queued_at"),
        millis_between("queued_at", "published_at"),
    )
    return (
        union_all(source.dropna() for source in sources)
        .groupBy("topic", "event_id")
        .agg(
            F.min("queued_at").alias("queued_at"),
            F.min("published_at").alias("published_at"),
        )
        .filter(F.isnotnull("queued_at"))
        .groupBy("topic", floor_time("queued_at", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("queued"),
            F.count(delay).alias("published"),
            F.avg(delay).alias("mean_delay_ms"),
            F.max(delay).alias("max_delay_ms"),
        )
    )


def audit_dual_writes(events: DataFrame, outbox: DataFrame) -> DataFrame:
    """Find events with no outbox row and outbox rows with no matching event.

    Old sent rows are purged, so events that predate the oldest sent row are not expected to have an outbox row.
    """
    retention_cutoff = outbox.filter("sent").agg(F.min("created_at")).scalar()
    sources = [
        events.select(
            "kind",
            F.col("id").alias("event_id"),
            F.lit(1).alias("stored"),
            (F.col("created_at") >= retention_cutoff).cast("int").alias("expected"),
        ),
        outbox.filter(F.col("aggregate_type").isin("payment", "transfer")).selectExpr(
            "aggregate_type AS kind", "aggregate_id AS event_id", "1 AS outbox_rows"
        ),
    ]
    is_missing_outbox_row = (F.col("expected") > 0) & (F.col("outbox_rows") == 0)
    finding = F.when(F.col("stored") == 0, "no_event").when(
        is_missing_outbox_row, "no_outbox_row"
    )
    return (
        _sum_by_keys(sources, ["kind", "event_id"])
        .select("kind", "event_id", finding.alias("finding"), "outbox_rows")
        .filter(F.isnotnull("finding"))
    )


def alert_delays(
    large_events: DataFrame,
    alert_times: DataFrame,
    deadline: timedelta = ALERT_DEADLINE,
) -> DataFrame:
    """Add the earliest ``alert_ts`` within ``deadline`` of ``event_ts``, if any, and its delay per ``record_key``."""
    first_alerts = (
        join_lookup(alert_times, large_events, ["record_key"])
        .filter(
            F.col("alert_ts").between(
                F.col("event_ts"), shift_timestamp("event_ts", deadline)
            )
        )
        .groupBy("record_key")
        .agg(F.min("alert_ts").alias("alert_ts"))
    )
    joined = large_events.join(first_alerts, "record_key", "left")
    return joined.withColumn("delay_ms", millis_between("event_ts", "alert_ts"))


def _extract_record_keys(records: DataFrame) -> DataFrame:
    return (
        records.select("topic", *POSITION, F.col("record_key").alias("event_id"))
        .distinct()
        .drop(*POSITION)
    )


def _sum_by_keys(sources: Sequence[DataFrame], keys: list[str]) -> DataFrame:
    """Union ``sources`` and sum every non-key column by ``keys``, dropping rows with a null key."""
    combined = union_all(source.dropna(subset=keys) for source in sources)
    counts = [
        F.zeroifnull(F.sum(name)).alias(name)
        for name in combined.columns
        if name not in keys
    ]
    return combined.groupBy(*keys).agg(*counts)
