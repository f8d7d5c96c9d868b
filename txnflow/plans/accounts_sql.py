"""DuckDB reference SQL for the exact (non-approximate) queries in ``plans.accounts``."""

from txnflow.plans.ingest_sql import INGEST_PAYMENTS, INGEST_TRANSFERS
from txnflow.plans.sql_parts import MONEY_EVENTS, cents, utc_day

ACCOUNT_RISK_PROFILE = f"""
WITH roles AS (
    SELECT account_id AS account, 'paid' AS role, NULL AS other, id, amount, created_at FROM payments
    UNION ALL SELECT from_account, 'sent', to_account, id, amount, created_at FROM transfers
    UNION ALL SELECT to_account, 'received', from_account, NULL, amount, created_at FROM transfers
), valued AS (SELECT *, {cents("amount")} AS exact, id IN (SELECT event_id FROM alerts) AS alerted FROM roles)
SELECT account,
       count(*) FILTER (role = 'paid') AS payment_count,
       count(*) FILTER (role = 'sent') AS sent_count,
       count(*) FILTER (role = 'received') AS received_count,
       coalesce(sum(exact) FILTER (role = 'paid'), 0)::DECIMAL(18, 2) AS paid_total,
       coalesce(sum(exact) FILTER (role = 'sent'), 0)::DECIMAL(18, 2) AS sent_total,
       coalesce(sum(exact) FILTER (role = 'received'), 0)::DECIMAL(18, 2) AS received_total,
       count(DISTINCT other) FILTER (other <> account) AS counterparties,
       count(*) FILTER (alerted) AS alerted_events,
       max(created_at) AS last_seen
FROM valued WHERE account IS NOT NULL GROUP BY account
"""

_STATEMENTS_SQL = f"""days AS (
    SELECT account, {utc_day("created_at")} AS day, count(*) AS movements,
           sum(if(incoming, {cents("amount")}, 0)) AS credit, sum(if(incoming, 0, {cents("amount")})) AS debit
    FROM sides WHERE account IS NOT NULL AND created_at IS NOT NULL AND isfinite(amount) GROUP BY ALL
), balanced AS (SELECT *, sum(credit - debit) OVER (PARTITION BY account ORDER BY day) AS balance FROM days)
SELECT account, day, movements, try_cast(balance - credit + debit AS DECIMAL(18, 2)) AS opening_balance,
       try_cast(credit AS DECIMAL(18, 2)) AS money_in, try_cast(debit AS DECIMAL(18, 2)) AS money_out,
       try_cast(balance AS DECIMAL(18, 2)) AS closing_balance
FROM balanced
"""

ACCOUNT_STATEMENTS = f"""
WITH sides AS (
    SELECT account, false AS incoming, amount, created_at FROM {MONEY_EVENTS}
    UNION ALL SELECT to_account, true, amount, created_at FROM transfers
), {_STATEMENTS_SQL}"""

_MOVEMENTS = """
    SELECT 'paid' AS role, id, account_id AS account, NULL AS counterparty, amount, created_at FROM {0}
    UNION ALL SELECT 'sent', id, from_account, to_account, amount, created_at FROM {1}
    UNION ALL SELECT 'received', id, to_account, from_account, amount, created_at FROM {1}
"""

RESTATED_STATEMENTS_STREAM = f"""
WITH next_payments AS ({INGEST_PAYMENTS}), next_transfers AS ({INGEST_TRANSFERS}),
original AS ({_MOVEMENTS.format("payments", "transfers")}),
standing AS ({_MOVEMENTS.format("next_payments", "next_transfers")}),
sides AS (
    SELECT account, role = 'received' AS incoming, amount, created_at
    FROM standing SEMI JOIN (FROM original EXCEPT FROM standing) AS replaced USING (account)
), {_STATEMENTS_SQL}"""

WATCHLIST_TRANSFERS = f"""
WITH listed AS (
    SELECT account, min(alerts.created_at) AS listed_at
    FROM alerts JOIN {MONEY_EVENTS} events ON events.id = alerts.event_id GROUP BY account
)
SELECT id, from_account, to_account, amount, created_at, listed_at
FROM transfers JOIN listed ON to_account = account WHERE created_at > listed_at
"""

TRANSFER_RINGS = f"""
WITH legs AS (
    SELECT from_account AS sender, to_account AS receiver, count(*) AS transfers, sum({cents("amount")}) AS total
    FROM transfers WHERE from_account <> to_account AND isfinite(amount) AND amount > 1000 GROUP BY ALL
)
SELECT a.sender AS account_a, b.sender AS account_b, c.sender AS account_c,
       a.transfers + b.transfers + c.transfers AS transfer_count,
       least(a.total, b.total, c.total)::DECIMAL(18, 2) AS circulated
FROM legs a JOIN legs b ON b.sender = a.receiver JOIN legs c ON c.sender = b.receiver AND c.receiver = a.sender
WHERE a.sender < b.sender AND a.sender < c.sender
"""

TRANSFER_ACCOUNT_GROUPS = """
WITH RECURSIVE links AS (
    SELECT unnest([from_account, to_account]) AS account, unnest([to_account, from_account]) AS other
    FROM transfers WHERE from_account IS NOT NULL AND to_account IS NOT NULL
), labels(account, group_id) USING KEY (account) AS (
    SELECT DISTINCT account, account FROM links
    UNION ALL
    SELECT other, min(changed.group_id)
    FROM labels changed JOIN links USING (account) JOIN recurring.labels known ON known.account = other
    WHERE changed.group_id < known.group_id GROUP BY other
)
SELECT account, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM labels
"""

ALERTED_MONEY_TRACE = """
WITH RECURSIVE dated AS (
    SELECT * FROM transfers WHERE from_account IS NOT NULL AND to_account IS NOT NULL AND created_at IS NOT NULL
), arrivals(account, arrived_at, direct) AS (
    SELECT to_account, created_at, true FROM dated WHERE id IN (SELECT event_id FROM alerts)
    UNION
    SELECT to_account, created_at, false FROM arrivals JOIN dated ON from_account = account AND created_at >= arrived_at
)
SELECT account, min(arrived_at) AS reached_at, bool_or(direct) AS direct FROM arrivals GROUP BY account
"""

TRANSFER_FLOW_RANK = """
WITH RECURSIVE shares AS (
    SELECT from_account, to_account, amount / sum(amount) OVER (PARTITION BY from_account) AS share
    FROM transfers WHERE from_account <> to_account AND isfinite(amount) AND amount > 0
), accounts AS (
    SELECT account, bool_or(sends) AS sends, count(*) OVER () AS n
    FROM (SELECT from_account AS account, true AS sends FROM shares UNION SELECT to_account, false FROM shares)
    GROUP BY account
), scores(iteration, account, score) AS (
    SELECT 0, account, 1 / n FROM accounts
    UNION ALL
    SELECT iteration + 1, account, 0.15 / n + 0.85 * (coalesce(received, 0) + sum(if(sends, 0, score)) OVER () / n)
    FROM scores JOIN accounts USING (account) LEFT JOIN (
        SELECT to_account AS account, sum(score * share) AS received
        FROM scores JOIN shares ON from_account = scores.account GROUP BY to_account
    ) USING (account)
    WHERE iteration < 20
)
SELECT account, score FROM scores WHERE iteration = 20
"""

ACCOUNT_HISTORY_LOOKUP = """
WITH movements(role, id, account, counterparty, amount, created_at) AS (
    SELECT 'paid', id, account_id, NULL, amount, created_at FROM payments
    UNION ALL SELECT 'sent', id, from_account, to_account, amount, created_at FROM transfers
    UNION ALL SELECT 'received', id, to_account, from_account, amount, created_at FROM transfers
), flagged AS (
    SELECT *, role != 'received' AND id IN (SELECT event_id FROM alerts WHERE event_id IS NOT NULL) AS alerted
    FROM movements WHERE account IS NOT NULL
)
SELECT role, id, account, row_number() OVER (PARTITION BY account ORDER BY created_at NULLS LAST, role, id) AS position,
       counterparty, amount, created_at, alerted
FROM flagged QUALIFY bool_or(alerted) OVER (PARTITION BY account)
"""
