"""Kafka topic health checks: message content, record ordering and consumer lag."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnflow.functions.json_text import (
    JsonSchema,
    as_text,
    json_type,
    last_per_key,
    parse_leading_fields,
)
from txnflow.functions.times import HOUR, floor_time, millis_between, shift_timestamp
from txnflow.operators.ordering import with_running_aggregates
from txnflow.operators.skew import join_lookup, union_all
from txnflow.sources.catalog import (
    ALERTS_TOPIC,
    PAYMENTS_TOPIC,
    POSITION,
    TRANSFERS_TOPIC,
)

# The lag above which the alert consumer is scaled out.
LAG_LIMIT = 100


@dataclass(frozen=True)
class FieldSpec:
    """Constraints on a message field when it is present: a JSON type and, optionally, the allowed values."""

    json_type: str
    one_of: tuple[str, ...] = ()


# The published message contracts. No field is required, and unknown fields are allowed.
MESSAGE_CONTRACTS = {
    PAYMENTS_TOPIC: {
        "type": FieldSpec("string", ("payment",)),
        "amount": FieldSpec("number"),
    },
    TRANSFERS_TOPIC: {
        "type": FieldSpec("string", ("transfer",)),
        "amount": FieldSpec("number"),
    },
    ALERTS_TOPIC: {
        "alert": FieldSpec("string"),
        "type": FieldSpec("string"),
        "amount": FieldSpec("number"),
    },
}


def replay_topic(records: DataFrame) -> DataFrame:
    """Return the deduplicated records of one topic, with timestamps in epoch milliseconds."""
    timestamp_ms = F.unix_millis("record_ts").alias("timestamp_ms")
    return records.select(
        *POSITION, "record_key", "record_value", timestamp_ms
    ).distinct()


def find_contract_violations(
    records: DataFrame,
    contracts: Mapping[str, Mapping[str, FieldSpec]] = MESSAGE_CONTRACTS,
) -> DataFrame:
    """Return one row per record and ``violation``: either ``not_object`` or the name of an invalid field."""
    field_names = sorted(
        {field for contract in contracts.values() for field in contract}
    )
    schema_ddl = ", ".join(f"`{name}` string" for name in field_names)
    message_schema = JsonSchema(
        schema_ddl, typed=tuple(field_names), keeps_nulls=True, numeric="amount"
    )
    topic, fields = F.col("topic"), F.col("fields")
    checks = [F.when(fields.isNull(), "not_object")] + [
        F.when((topic == topic_name) & _violates_spec(fields[field], spec), field)
        for topic_name, contract in contracts.items()
        for field, spec in contract.items()
    ]
    return (
        records.filter(topic.isin(*contracts))
        .withColumn("fields", message_schema.parse_leading("record_value"))
        .select("topic", *POSITION, F.explode(F.array(*checks)).alias("violation"))
        .filter(F.isnotnull("violation"))
        .distinct()
    )


def _violates_spec(value: Column, spec: FieldSpec) -> Column:
    is_valid = json_type(value) == spec.json_type
    if spec.one_of:
        is_valid &= as_text(value).isin(*spec.one_of)
    return value.isNotNull() & ~is_valid


def profile_fields(records: DataFrame) -> DataFrame:
    """Return record counts and first and last seen times per topic, top-level field and JSON type.

    Records are first aggregated by schema (their field names and types), so only distinct schemas are exploded.
    """
    schema_counts = (
        records.withColumn("fields", parse_leading_fields("record_value"))
        .select(
            "topic",
            *POSITION,
            "record_ts",
            F.map_keys("fields").alias("key"),
            F.transform(F.map_values("fields"), json_type).alias("value"),
        )
        .distinct()
        .groupBy("topic", "key", "value")
        .agg(
            F.count("*").alias("records"),
            F.min("record_ts").alias("first"),
            F.max("record_ts").alias("last"),
        )
    )
    return (
        schema_counts.select(
            "topic",
            "records",
            "first",
            "last",
            F.inline(last_per_key(F.arrays_zip("key", "value"))),
        )
        .groupBy(
            "topic",
            as_text(F.col("key")).alias("field_name"),
            F.col("value").alias("json_type"),
        )
        .agg(
            F.sum("records").alias("records"),
            F.min("first").alias("first_seen"),
            F.max("last").alias("last_seen"),
        )
    )


def audit_record_order(records: DataFrame) -> DataFrame:
    """Count redeliveries, offset gaps and late records per partition.

    Lateness is how far a record's timestamp falls behind the maximum timestamp at any lower offset.
    """
    partition_keys = ["topic", "kafka_partition"]
    delivery_counts = records.groupBy(*partition_keys, "kafka_offset", "record_ts").agg(
        F.count("*").alias("deliveries")
    )
    with_running_max = with_running_aggregates(
        delivery_counts,
        partition_keys,
        "kafka_offset",
        maxima={"newest_before": F.col("record_ts")},
    )
    is_late = F.col("record_ts") < F.col("newest_before")
    record_count = F.count("*")
    return with_running_max.groupBy(*partition_keys).agg(
        record_count.alias("records"),
        (F.sum("deliveries") - record_count).alias("redelivered"),
        (F.max("kafka_offset") - F.min("kafka_offset") + 1 - record_count).alias(
            "skipped_offsets"
        ),
        F.count_if(is_late).alias("late_records"),
        F.max(
            F.when(is_late, millis_between("record_ts", "newest_before")).otherwise(0)
        ).alias("max_lateness_ms"),
    )


def with_chunk_index(records: DataFrame, num_chunks: int) -> DataFrame:
    """Deduplicate records and add ``portion``, a 0-based chunk index splitting each partition evenly in offset order."""
    partition_keys = ["topic", "kafka_partition"]
    deduplicated = records.distinct()
    indexed = with_running_aggregates(
        deduplicated, partition_keys, "kafka_offset", sums={"place": F.lit(1)}
    )
    with_counts = join_lookup(
        indexed, deduplicated.groupBy(partition_keys).count(), partition_keys
    )
    return with_counts.selectExpr(
        *records.columns, f"int({num_chunks} * place div count) AS portion"
    )


def compute_consumer_lag(
    records: DataFrame, stored_records: DataFrame, limit: int = LAG_LIMIT
) -> DataFrame:
    """Compute how far ``stored_records`` lag behind the latest offset in each partition of one topic."""
    offsets = _get_max_offsets(
        _union_offsets(records, stored_records), "kafka_partition"
    )
    return _with_lag(offsets.filter(F.isnotnull("newest_offset")), limit)


def compute_hourly_lag(
    records: DataFrame, stored_records: DataFrame, limit: int = LAG_LIMIT
) -> DataFrame:
    """Like ``compute_consumer_lag``, but as of the end of each hour, from a partition's first hour to the topic's last."""
    hourly_offsets = _get_max_offsets(
        _union_offsets(records, stored_records).filter(F.isnotnull("at")),
        "kafka_partition",
        floor_time("at", HOUR).alias("hour"),
    )
    partition_window = Window.partitionBy("kafka_partition").orderBy("hour")
    last_hour = records.agg(floor_time(F.max("record_ts"), HOUR)).scalar()
    intervals = hourly_offsets.select(
        "kafka_partition",
        "hour",
        F.max("newest_offset").over(partition_window).alias("newest_offset"),
        F.max("stored_offset").over(partition_window).alias("stored_offset"),
        F.least(
            shift_timestamp(F.lead("hour").over(partition_window), -HOUR), last_hour
        ).alias("holds_until"),
    ).filter(F.isnotnull("newest_offset") & (F.col("hour") <= F.col("holds_until")))
    hours = F.sequence(
        F.unix_seconds("hour"), F.unix_seconds("holds_until"), F.lit(HOUR.seconds)
    )
    forward_filled = intervals.withColumn("second", F.explode(hours)).select(
        "kafka_partition",
        F.timestamp_seconds("second").alias("hour_start"),
        "newest_offset",
        "stored_offset",
    )
    return _with_lag(forward_filled, limit)


def _union_offsets(records: DataFrame, stored_records: DataFrame) -> DataFrame:
    produced = records.selectExpr(
        "kafka_partition", "record_ts AS at", "kafka_offset AS newest_offset"
    )
    consumed = stored_records.selectExpr(
        "kafka_partition", "created_at AS at", "kafka_offset AS stored_offset"
    )
    return union_all([produced, consumed])


def _get_max_offsets(offsets: DataFrame, *keys: Column | str) -> DataFrame:
    return offsets.groupBy(*keys).agg(
        *(F.max(name).alias(name) for name in ("newest_offset", "stored_offset"))
    )


def _with_lag(offsets: DataFrame, limit: int) -> DataFrame:
    """Add ``lag`` and ``over_limit``. Offsets can have gaps, so lag is an offset difference, not a record count."""
    lag = F.col("newest_offset") - F.coalesce("stored_offset", F.lit(-1))
    return offsets.withColumns({"lag": lag, "over_limit": lag > limit})
