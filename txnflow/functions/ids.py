"""Deterministic IDs derived from the source record, so that retries and reruns assign the same values.

IDs start above ``id_floor``, the highest ID already in use. If an input is out of range for a 64-bit ID, it
falls back to a negative ID built from a 63-bit hash.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_PARTITIONS = 1 << 20


def id_for_request(request_id: Column, id_floor: int) -> Column:
    """Return a unique ID for a request. Zigzag encoding maps negative request IDs to odd increments."""
    doubled = F.try_multiply(request_id, F.lit(2))
    return _generate_id(
        id_floor,
        F.when(request_id >= 0, doubled).otherwise(F.bitwise_not(doubled)),
        request_id,
    )


def id_for_record(partition: Column, offset: Column, id_floor: int) -> Column:
    """Return a record ID that is unique within its topic."""
    increment = F.try_add(F.try_multiply(offset, F.lit(MAX_PARTITIONS)), partition)
    return _generate_id(
        id_floor,
        F.when((offset >= 0) & partition.between(0, MAX_PARTITIONS - 1), increment),
        partition,
        offset,
    )


def digest(*columns: Column | str) -> Column:
    """Return the SHA-256 hex digest of ``columns``. Null and the empty string hash differently."""
    return F.sha2(F.to_json(F.struct(*columns)), 256)


def uuid_for(*columns: Column | str) -> Column:
    """Return a deterministic version 8 UUID derived from ``columns``."""
    return F.regexp_replace(
        digest(*columns), "^(.{8})(.{4})(.{3})(.{3})(.{12}).*", "$1-$2-8$3-8$4-$5"
    )


def _generate_id(id_floor: int, increment: Column, *hash_cols: Column) -> Column:
    return F.coalesce(
        F.try_add(F.try_add(increment, F.lit(id_floor)), F.lit(1)),
        F.xxhash64(*hash_cols).bitwiseOR(-(1 << 63)),
    )
