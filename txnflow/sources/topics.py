"""Read and write message topics backed by Kafka or by Parquet files with the same schema.

Delivery is at least once. Redelivered records are identical rows, so a job can deduplicate them with
``distinct()`` at whichever stage has the least data.
"""

from collections.abc import Sequence
from dataclasses import replace
from enum import IntEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnflow.operators.ordering import compute_global_rank, with_sequence
from txnflow.sources import parquet
from txnflow.sources.caching import cached
from txnflow.sources.catalog import POSITION, TOPIC_RECORDS
from txnflow.sources.files import Folder
from txnflow.sources.store import Store

KAFKA_SCHEME = "kafka://"
TYPICAL_RECORD_BYTES = 256
NUM_PARTITIONS = 3
# Sorting by length before value puts numeric origins in numeric order.
OLDEST_FIRST = ("record_ts", "length(origin)")

PUBLISHED_RECORDS = replace(
    TOPIC_RECORDS,
    schema=f"{TOPIC_RECORDS.schema}, origin string, headers map<string, string>",
)
_PRODUCER_TABLE = replace(
    PUBLISHED_RECORDS, key=("topic", "origin"), folders=("channel",)
)
_PARTITIONS_PER_PRODUCER = 1 << 16
_OFFSETS_PER_BATCH = 1 << 36


class Producer(IntEnum):
    """Publishing jobs. On the file backend each has its own directory and partitions, so they can run concurrently."""

    OUTBOX_REPLAY = 0
    OUTBOX_RELAY = 1
    CHANGE_ROUTER = 2
    THRESHOLD_DETECTOR = 3
    HIGH_AMOUNT_RULE = 4
    FRAUD_RULES = 5
    CHAT_INGEST = 6
    CHANGING_RULES = 7
    MONITORED_DETECTOR = 8


def read_topics(store: Store, topics: Sequence[str] | None = None) -> DataFrame:
    """Batch-read ``topics`` (all topics by default) from the earliest offset."""
    location = store.location(TOPIC_RECORDS)
    if location.startswith(KAFKA_SCHEME):
        return from_kafka(
            store.spark.read.load(format="kafka", **get_kafka_options(location, topics))
        )
    return _filter_by_topics(parquet.scan(store.spark, TOPIC_RECORDS, location), topics)


def stream_topics(store: Store, topics: Sequence[str]) -> DataFrame:
    """Read ``topics`` as a single stream, starting at the earliest offset."""
    location = store.location(TOPIC_RECORDS)
    if location.startswith(KAFKA_SCHEME):
        max_offsets = max(1, store.batch_bytes // TYPICAL_RECORD_BYTES)
        reader = store.spark.readStream.option("maxOffsetsPerTrigger", max_offsets)
        return from_kafka(
            reader.load(format="kafka", **get_kafka_options(location, topics))
        )
    return _filter_by_topics(
        parquet.follow(store.spark, TOPIC_RECORDS, location, store.batch_bytes), topics
    )


def create_topics(store: Store) -> None:
    """Create the topics directory so consumers can start before anything is published. No-op on Kafka."""
    location = store.location(TOPIC_RECORDS)
    if not location.startswith(KAFKA_SCHEME):
        Folder(store.spark, location).create()


def publish(
    store: Store,
    producer: Producer,
    records: DataFrame,
    batch: int,
    order: Sequence[str] = OLDEST_FIRST,
    partitions: int = NUM_PARTITIONS,
) -> None:
    """Write each record to its topic. Records with the same key share a partition and are sorted by ``order``.

    ``records`` has ``topic``, ``record_key``, ``record_value``, ``record_ts``, optional ``headers``, and
    an ``origin`` that identifies the source event. The file backend writes each origin once. Kafka writes are
    at least once and carry the origin as a header, which consumers can use to deduplicate.

    On the file backend, offsets are derived from the ``batch`` ID and the record's rank in the batch. This keeps
    them stable across retries, requires no state between batches, and lets multiple tasks rank a hot key.
    """
    if not 0 < partitions <= _PARTITIONS_PER_PRODUCER:
        raise ValueError(f"a topic has 1 to {_PARTITIONS_PER_PRODUCER} partitions")
    if "headers" not in records.columns:
        records = records.withColumn(
            "headers", F.create_map().cast("map<string, string>")
        )
    sort_cols = [*map(F.expr, order), "origin", "topic"]
    partition_key = F.coalesce("record_key", "origin")
    location = store.location(TOPIC_RECORDS)
    if location.startswith(KAFKA_SCHEME):
        writer = to_kafka(
            records.repartition("topic", partition_key).sortWithinPartitions(*sort_cols)
        ).write.format("kafka")
        writer.option(
            "kafka.bootstrap.servers", location.removeprefix(KAFKA_SCHEME)
        ).save()
        return
    with cached(records):
        sequenced = with_sequence(records, sort_cols)
    position_cols = {
        "kafka_partition": F.pmod(F.hash(partition_key), partitions)
        + producer.value * _PARTITIONS_PER_PRODUCER,
        "kafka_offset": compute_global_rank(sequenced)[0] + batch * _OFFSETS_PER_BATCH,
        "channel": _topic_folder_name(F.col("topic")),
    }
    _get_producer_store(store, producer).append(
        _PRODUCER_TABLE, sequenced.withColumns(position_cols)
    )


def get_next_batch_id(store: Store, producer: Producer) -> int:
    """Return a batch ID above any that a non-streaming producer has published. Always 0 on Kafka."""
    if store.location(TOPIC_RECORDS).startswith(KAFKA_SCHEME):
        return 0
    max_offset = (
        _get_producer_store(store, producer)
        .read_if_any(_PRODUCER_TABLE)
        .agg(F.max("kafka_offset"))
        .first()[0]
    )
    return 0 if max_offset is None else max_offset // _OFFSETS_PER_BATCH + 1


def record_origin(topic: Column) -> Column:
    """Build a derived record's origin from the source row's partition, offset and ``topic``."""
    return F.concat_ws("/", *POSITION, topic)


def with_origin_position(published: DataFrame) -> DataFrame:
    """Replace each record's partition and offset with its source record's, parsed from its ``record_origin``."""
    parts = F.split("origin", "/", 3)
    return published.withColumns(
        {
            "kafka_partition": parts[0].cast("int"),
            "kafka_offset": parts[1].cast("bigint"),
            "cause_topic": parts[2],
        }
    )


def get_kafka_options(location: str, topics: Sequence[str] | None) -> dict[str, str]:
    """Return the Spark Kafka source options for reading ``topics``, or all topics, from ``location``."""
    subscription = (
        {"subscribe": ",".join(topics)} if topics else {"subscribePattern": ".*"}
    )
    servers = location.removeprefix(KAFKA_SCHEME)
    return {
        "kafka.bootstrap.servers": servers,
        "startingOffsets": "earliest",
        **subscription,
    }


def from_kafka(df: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to the topic record schema."""
    return df.selectExpr(
        "topic",
        "partition AS kafka_partition",
        "offset AS kafka_offset",
        "string(key) AS record_key",
        "string(value) AS record_value",
        "timestamp AS record_ts",
    )


def to_kafka(records: DataFrame) -> DataFrame:
    """Convert topic records to the schema of Spark's Kafka sink."""
    headers = F.map_entries(
        F.map_concat("headers", F.create_map(F.lit("origin"), "origin"))
    )
    return records.select(
        "topic",
        F.col("record_key").alias("key"),
        F.col("record_value").alias("value"),
        headers.cast("array<struct<key: string, value: binary>>").alias("headers"),
    )


def _get_producer_store(store: Store, producer: Producer) -> Store:
    producer_path = f"{store.location(TOPIC_RECORDS)}/producer={producer.name.lower()}"
    return replace(store, locations={_PRODUCER_TABLE.name: producer_path})


def _topic_folder_name(topic: Column) -> Column:
    """Return a topic's directory name: the topic name, or its hash if the name may not be filesystem-safe."""
    return F.when(topic.rlike(r"\A[A-Za-z0-9][\w.-]{0,199}\z"), topic).otherwise(
        F.md5(topic)
    )


def _filter_by_topics(records: DataFrame, topics: Sequence[str] | None) -> DataFrame:
    if topics:
        partition_filter = F.col("channel").isin(
            [_topic_folder_name(F.lit(topic)) for topic in topics]
        ) | F.isnull("channel")
        records = records.filter(partition_filter & F.col("topic").isin(*topics))
    return records.select(TOPIC_RECORDS.columns)
