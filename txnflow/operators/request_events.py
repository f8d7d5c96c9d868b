"""Parse and enrich request events from a topic for the daily index."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnflow.functions.json_text import evaluate_once, last_per_key, parse_fields
from txnflow.functions.money import risk_level
from txnflow.functions.numbers import leading_number
from txnflow.functions.times import iso_instant

INDEXING_TAG = "backend_events"
KNOWN_FIELDS = (
    "timestamp",
    "endpoint",
    "user_id",
    "status_code",
    "latency_ms",
    "amount",
)


def parse_request_events(records: DataFrame) -> DataFrame:
    """Add a ``fields`` map, parsed from a JSON object or from key-value text such as ``{k:v, k:v}``.

    Leading and trailing spaces and ``@`` are trimmed from keys. Duplicate keys keep their last value.
    """
    entries = F.transform(
        F.coalesce(
            F.map_entries("json_fields"),
            _parse_key_value_entries(F.col("record_value")),
        ),
        lambda entry: _map_entry(F.btrim(entry["key"], F.lit(" @")), entry["value"]),
    )
    return (
        records.withColumn("json_fields", parse_fields(F.col("record_value")))
        .withColumn(
            "fields",
            evaluate_once(
                entries, lambda pairs: F.map_from_entries(last_per_key(pairs))
            ),
        )
        .drop("json_fields")
    )


def enrich_request_events(parsed: DataFrame) -> DataFrame:
    """Extract the known ``fields`` into typed columns, keep the rest in ``other_fields``, and add ``risk_level``.

    Events without a valid timestamp fall back to the record timestamp.
    """
    fields = F.col("fields")
    typed_columns = {
        "ts": F.coalesce(iso_instant(fields["timestamp"]), "record_ts"),
        "endpoint": fields["endpoint"],
        "user_id": fields["user_id"],
        "status_code": leading_number(fields["status_code"]).try_cast("int"),
        "latency_ms": leading_number(fields["latency_ms"]).try_cast("int"),
        "amount": leading_number(fields["amount"]),
        "job_tag": F.lit(INDEXING_TAG),
        "other_fields": F.map_filter(fields, lambda name, _: ~name.isin(*KNOWN_FIELDS)),
    }
    return (
        parsed.withColumns(typed_columns)
        .withColumn("risk_level", risk_level(F.col("amount")))
        .drop("fields")
    )


def _parse_key_value_entries(text: Column) -> Column:
    """Parse comma-separated ``key:value`` pairs into map entries, splitting each on its first colon."""
    tokens = F.split(F.regexp_replace(text, r"(?s)\A\s*+\{(.*)\}\s*\z", "$1"), ",")
    pairs = F.filter(
        F.transform(tokens, lambda token: F.split(token, ":", 2)),
        lambda pair: F.size(pair) == 2,
    )
    return F.transform(pairs, lambda pair: _map_entry(pair[0], F.trim(pair[1])))


def _map_entry(key: Column, value: Column) -> Column:
    return F.struct(key.alias("key"), value.alias("value"))
