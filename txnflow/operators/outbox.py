"""Operations on the outbox table, which queues events for publishing. A row's ``type`` is its destination topic."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnflow.operators.ordering import get_top_rows
from txnflow.operators.skew import join_lookup

PAGE_SIZE = 100
QUEUE_ORDER = ("created_at IS NULL", "created_at", "id")


def is_pending() -> Column:
    """Return whether a row is waiting to be published. Rows with a null ``sent`` are not pending until repaired."""
    return F.col("sent").eqNullSafe(False)


def has_topic() -> Column:
    """Return whether a row has a non-empty destination topic."""
    return F.coalesce(F.col("type") != "", F.lit(False))


def get_pending_page(
    outbox: DataFrame, size: int = PAGE_SIZE, page: int = 0
) -> DataFrame:
    """Return one page of pending rows, oldest first. ``page`` is zero-based."""
    return get_top_rows(
        outbox.filter(is_pending()),
        [F.asc_nulls_last("created_at"), "id"],
        size,
        skip=page * size,
    )


def route_outbox(outbox: DataFrame) -> DataFrame:
    """Build the record to publish for each row that has a topic, keeping the ``QUEUE_ORDER`` columns."""
    return outbox.filter(has_topic()).select(
        "id",
        "created_at",
        F.col("type").alias("topic"),
        F.col("aggregate_id").alias("record_key"),
        F.col("payload").alias("record_value"),
        # Fall back to the epoch rather than the current time so that retries produce identical records.
        F.coalesce("created_at", F.timestamp_seconds(F.lit(0))).alias("record_ts"),
        F.col("id").cast("string").alias("origin"),
    )


def mark_relayed(outbox: DataFrame) -> DataFrame:
    """Set ``sent`` on pending rows that have a topic. ``handled`` flags all rows that were pending."""
    sent = F.when(is_pending(), has_topic()).otherwise(F.col("sent"))
    return outbox.withColumns({"handled": is_pending(), "sent": sent})


def with_delivery_flag(outbox: DataFrame, records: DataFrame) -> DataFrame:
    """Add ``delivered``: whether any record matches the row's topic, key and payload."""
    column_map = {
        "topic": "type",
        "record_key": "aggregate_id",
        "record_value": "payload",
    }
    published = (
        records.select(*column_map)
        .withColumnsRenamed(column_map)
        .distinct()
        .withColumn("delivered", F.lit(True))
    )
    joined = join_lookup(outbox, published, list(column_map.values()), "left")
    return joined.select(*outbox.columns, F.isnotnull("delivered").alias("delivered"))


def mark_sent(outbox: DataFrame, records: DataFrame) -> DataFrame:
    """Set ``sent`` on delivered rows. ``changed`` flags those that were not already marked sent."""
    changed = F.col("delivered") & ~F.col("sent").eqNullSafe(True)
    sent = F.when(F.col("delivered"), True).otherwise(F.col("sent"))
    return (
        with_delivery_flag(outbox, records)
        .withColumns({"changed": changed, "sent": sent})
        .drop("delivered")
    )


def with_retention_reason(outbox: DataFrame, records: DataFrame) -> DataFrame:
    """Add the retention reason ``kept_because``, which is null for rows that are marked sent and were delivered."""
    reason = (
        F.when(F.isnull("sent"), "unknown_state")
        .when(~F.col("sent"), "pending")
        .when(~F.col("delivered"), "unconfirmed")
    )
    return (
        with_delivery_flag(outbox, records)
        .withColumn("kept_because", reason)
        .drop("delivered")
    )
