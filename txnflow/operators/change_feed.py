"""Change data capture (CDC) for the outbox table, with ``{"payload": {"before", "after", "op"}}`` envelopes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnflow.functions.json_text import JsonSchema, as_boolean, as_integer, as_string
from txnflow.functions.times import iso_instant
from txnflow.operators.outbox import has_topic
from txnflow.operators.skew import top_n_per_key

# CDC operation codes: create, snapshot read, update and delete.
INSERT_OPS = ("c", "r")
UPDATE_OP = "u"
DELETE = "d"

ENVELOPE_SCHEMA = JsonSchema(
    "payload struct<op string, before string, after string>", typed=("before", "after")
)
OUTBOX_ROW_SCHEMA = JsonSchema(
    "id string, aggregate_type string, aggregate_id string, type string, payload string, sent string,"
    " created_at string",
    typed=("id", "payload", "sent"),
)


def parse_changes(records: DataFrame) -> DataFrame:
    """Parse CDC envelopes, adding ``op``, the outbox columns of the after image, and ``deleted_id`` for deletes.

    No records are dropped. Fields missing from a malformed envelope are null.
    """
    change = F.col("envelope.payload")
    after = F.col("after")
    return (
        records.withColumn("envelope", ENVELOPE_SCHEMA.parse("record_value"))
        .withColumn("after", OUTBOX_ROW_SCHEMA.parse_leading(change["after"]))
        .withColumn(
            "before",
            OUTBOX_ROW_SCHEMA.parse_leading(
                F.when(change["op"] == DELETE, change["before"])
            ),
        )
        .withColumns(
            {
                "op": change["op"],
                "deleted_id": as_integer(F.col("before.id")),
                "id": as_integer(after["id"]),
                "aggregate_type": after["aggregate_type"],
                "aggregate_id": after["aggregate_id"],
                "type": after["type"],
                "payload": as_string(after["payload"]),
                "sent": as_boolean(after["sent"]),
                "created_at": iso_instant(after["created_at"]),
            }
        )
        .drop("envelope", "before", "after")
    )


def route_inserts(changes: DataFrame) -> DataFrame:
    """Build a record to publish for each inserted row that has a topic, keeping the source partition and offset."""
    headers = {
        "outboxId": F.col("id").cast("string"),
        "eventType": "type",
        "aggregateId": "aggregate_id",
    }
    return changes.filter(F.col("op").isin(*INSERT_OPS) & has_topic()).select(
        "kafka_partition",
        "kafka_offset",
        F.col("type").alias("topic"),
        F.col("aggregate_id").alias("record_key"),
        F.col("payload").alias("record_value"),
        "record_ts",
        F.map_from_arrays(F.lit(list(headers)), F.array(*headers.values())).alias(
            "headers"
        ),
    )


def changed_id() -> Column:
    """Return the id of the inserted, updated or deleted row, or null if the record is not a valid change."""
    return F.when(F.col("op").isin(*INSERT_OPS, UPDATE_OP), F.col("id")).otherwise(
        F.col("deleted_id")
    )


def merge_changes(replica: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the rows to upsert into ``replica`` for ``changes``.

    Each replica row stores the offset and partition of its last change, and deletes leave a tombstone with ``deleted``
    set. An out-of-order change therefore cannot overwrite a newer one or restore a deleted row.
    """
    valid_changes = (
        changes.withColumn("id", changed_id())
        .filter(F.isnotnull("id"))
        .drop("record_key", "record_value")
    )
    latest = top_n_per_key(
        valid_changes, ["id"], [F.desc("kafka_offset"), F.desc("kafka_partition")]
    )
    position = F.struct("kafka_offset", "kafka_partition")
    return (
        latest.join(replica.select("id", "event_type", "last_change"), "id", "left")
        .filter(F.isnull("last_change") | (position > F.col("last_change")))
        .withColumns({"last_change": position, "deleted": F.col("op") == DELETE})
        .select(replica.columns)
    )
