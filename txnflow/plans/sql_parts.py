"""DuckDB SQL fragments shared by the ``*_sql`` modules. Each function takes and returns SQL strings."""

_DECIMAL_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"


def json_object(expr: str) -> str:
    """Select ``expr`` if it is a strict JSON object, else NULL. DuckDB alone would accept trailing commas and NaN."""
    masked_json = rf"""regexp_replace({expr}, '"([^"\\]|\\.)*"', '0', 'g')"""
    return (
        rf"CASE WHEN regexp_matches({expr}, '^\s*\{{') AND json_valid({expr})"
        rf" AND NOT regexp_matches({masked_json}, '(?i),\s*[\]}}]|nan|inf') THEN {expr} END"
    )


def leading_json(expr: str) -> str:
    """Extract the shortest prefix of ``expr`` that is a strict JSON object."""
    segments = f"string_split({expr}, '}}')"
    prefixes = f"list_transform(range(1, len({segments})), lambda n: array_to_string({segments}[1:n], '}}') || '}}')"
    return (
        f"list_filter({prefixes}, lambda part: ({json_object('part')}) IS NOT NULL)[1]"
    )


def json_field(document: str, *names: str) -> str:
    """Extract the JSON value of the last field in ``document`` whose key is in ``names``."""
    in_list = ", ".join(f"'{name}'" for name in names)
    return f"list_filter(json_extract({document}, '$.*'), lambda v, i: json_keys({document})[i] IN ({in_list}))[-1]"


def text_field(document: str, *names: str) -> str:
    return f"({json_field(document, *names)} ->> '$')"


def typed_field(document: str, name: str, *types: str) -> str:
    """Extract a field as a string if its DuckDB JSON type is one of ``types``."""
    in_list = ", ".join(f"'{json_type}'" for json_type in types)
    return f"CASE WHEN json_type({json_field(document, name)}) IN ({in_list}) THEN {text_field(document, name)} END"


def integer_field(document: str, name: str) -> str:
    return f"try_cast({typed_field(document, name, 'BIGINT', 'UBIGINT')} AS BIGINT)"


def decimal_number(expr: str) -> str:
    return rf"CASE WHEN regexp_full_match({expr}, '\s*{_DECIMAL_PATTERN}\s*') THEN try_cast({expr} AS DOUBLE) END"


def leading_number(expr: str) -> str:
    number = rf"try_cast(regexp_extract({expr}, '^\s*{_DECIMAL_PATTERN}') AS DOUBLE)"
    return f"CASE WHEN {expr} IS NOT NULL THEN coalesce({number}, 0) END"


def iso_timestamp(expr: str) -> str:
    return rf"""try_cast(CASE
        WHEN regexp_full_match({expr}, '[\d-]{{10}}T[\d:.]+') THEN {expr} || 'Z'
        WHEN regexp_full_match({expr}, '[\d-]{{10}}T[\d:.]+(Z|[+-][\d:]+)') THEN {expr} END AS TIMESTAMPTZ)"""


def cents(amount: str) -> str:
    return f"try_cast({amount}::VARCHAR AS DECIMAL(28, 2))"


def risk_level(amount: str) -> str:
    return f"CASE WHEN {amount} >= 10000 THEN 'high' WHEN {amount} IS NOT NULL THEN 'normal' END"


def utc_day(ts: str) -> str:
    return f"timezone('UTC', {ts})::DATE"


def floor_time(ts: str, seconds: int) -> str:
    return f"to_timestamp(floor(epoch({ts}) / {seconds}) * {seconds})"


def records(*topics: str) -> str:
    """Select the deduplicated records of ``topics``, or of all topics if none are given."""
    in_list = ", ".join(f"'{topic}'" for topic in topics)
    return f"(SELECT DISTINCT * FROM topic_records{f' WHERE topic IN ({in_list})' if topics else ''})"


def documents(*topics: str) -> str:
    """Select ``records`` with a ``doc`` column holding the leading JSON object of each value."""
    return f"(SELECT *, {leading_json('record_value')} AS doc FROM {records(*topics)})"


def request_bodies(*routes: str) -> str:
    """Select requests to ``routes`` with a ``doc`` column holding the body if it is a JSON object."""
    in_list = ", ".join(f"'{route}'" for route in routes)
    return f"(SELECT *, {json_object('body')} AS doc FROM api_requests WHERE route IN ({in_list}))"


MONEY_EVENTS = """(
    SELECT 'payment' AS kind, id, account_id AS account, amount, currency, created_at FROM payments
    UNION ALL
    SELECT 'transfer', id, from_account, amount, NULL, created_at FROM transfers
)"""

OUTBOX_CHANGE_EVENTS = f"""(
    WITH envelopes AS (SELECT *, {json_object("record_value")} AS doc FROM {records("dbz-outbox.pos.outbox")}),
    payloads AS (SELECT *, {typed_field("doc", "payload", "OBJECT")} AS change FROM envelopes)
    SELECT kafka_partition, kafka_offset, {text_field("change", "op")} AS op,
           {typed_field("change", "before", "OBJECT")} AS old_row,
           {typed_field("change", "after", "OBJECT")} AS new_row
    FROM payloads
)"""
