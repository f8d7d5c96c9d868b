"""DuckDB SQL equivalents of the queries in ``plans.ingest``. Payloads match as parsed JSON, not as raw strings."""

from txnflow.plans.sql_parts import request_bodies, cents, decimal_number, text_field

_REQUEST_CTES = rf"""
requests AS (
    SELECT request_id, received_at, route, body, doc,
           {text_field("doc", "id")} AS id,
           {text_field("doc", "type")} AS type,
           {text_field("doc", "amount")} AS amount_text,
           {decimal_number("amount_text")} AS amount,
           {text_field("doc", "currency")} AS currency,
           {text_field("doc", "accountId", "account_id")} AS account_id,
           {text_field("doc", "from", "from_account", "fromAccount")} AS from_account,
           {text_field("doc", "to", "to_account", "toAccount")} AS to_account
    FROM {request_bodies("POST /events/payments", "POST /events/transfers")}
), accepted AS (
    SELECT *, if(route = 'POST /events/payments', 'payment', 'transfer') AS kind,
           if(kind = 'payment',
              json_object('id', id, 'type', type, 'amount', amount, 'currency', currency, 'accountId', account_id),
              json_object('id', id, 'type', type, 'amount', amount, 'from', from_account, 'to', to_account)
           )::VARCHAR AS payload
    FROM requests WHERE regexp_matches(id, '[^\x00-\x20]') AND amount > 0
)"""


def _upsert_sql(table: str, kind: str, extra_columns: str) -> str:
    return f"""
WITH {_REQUEST_CTES}, latest AS (
    SELECT id, coalesce(type, kind) AS type, amount, {extra_columns}, payload, received_at AS created_at
    FROM accepted WHERE kind = '{kind}'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC, request_id DESC) = 1
)
SELECT * FROM latest UNION ALL SELECT * FROM {table} ANTI JOIN latest USING (id)
"""


INGEST_PAYMENTS = _upsert_sql("payments", "payment", "currency, account_id")

INGEST_TRANSFERS = _upsert_sql("transfers", "transfer", "from_account, to_account")

INGEST_OUTBOX_ENTRIES = f"""
WITH {_REQUEST_CTES}
SELECT request_id,
       (SELECT greatest(max(id), 0) FROM outbox) + if(request_id >= 0, 2 * request_id + 1, -2 * request_id) AS id,
       kind AS aggregate_type, accepted.id AS aggregate_id, kind || 's.events' AS type, payload,
       accepted.type AS payload_type, amount AS payload_amount, false AS sent, received_at AS created_at
FROM accepted
"""

INGEST_REJECTED_REQUESTS = rf"""
WITH {_REQUEST_CTES}
SELECT request_id, reason, route, body
FROM requests, unnest(CASE WHEN doc IS NULL THEN ['malformed'] ELSE [
    CASE WHEN NOT regexp_matches(coalesce(id, ''), '[^\x00-\x20]') THEN 'blank_id' END,
    CASE WHEN amount_text IS NULL THEN 'missing_amount' END,
    CASE WHEN amount_text IS NOT NULL AND amount IS NULL THEN 'bad_amount' END,
    CASE WHEN amount <= 0 THEN 'not_positive' END
] END) AS reasons(reason)
WHERE reason IS NOT NULL
"""

REQUESTS_TO_STORED_ALERTS = f"""
WITH {_REQUEST_CTES}
SELECT DISTINCT id AS event_id, coalesce(type, 'unknown') AS source_type, amount, 'threshold_exceeded' AS alert_type
FROM accepted WHERE amount >= 10000
"""

REQUESTS_TO_ACCOUNT_SPEND_STREAM = f"""
SELECT kind, account, count(*) AS events, try_cast(sum({cents("amount")}) AS DECIMAL(18, 2)) AS total
FROM (
    SELECT 'payment' AS kind, account_id AS account, amount FROM ({INGEST_PAYMENTS})
    UNION ALL
    SELECT 'transfer', from_account, amount FROM ({INGEST_TRANSFERS})
)
WHERE account IS NOT NULL AND isfinite(amount) GROUP BY kind, account
"""

OBSERVED_JOB_COUNTS = f"""
WITH {_REQUEST_CTES}, counts(job, measure, rows) AS (
    SELECT 'ingest_requests', 'read', count(*) FROM requests
    UNION ALL SELECT 'ingest_requests', 'rejected', count(*) FROM requests ANTI JOIN accepted USING (request_id)
    UNION ALL SELECT 'relay_outbox', unnest(['read', 'published']), count(*) FROM accepted
    UNION ALL SELECT 'threshold_detector', 'read', count(*) FROM accepted
    UNION ALL SELECT 'threshold_detector', 'alerted', count(*) FROM accepted WHERE amount >= 10000
)
FROM counts WHERE rows > 0
"""
