"""Check that streaming results are independent of arrival order, micro-batch boundaries and crashes."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.building import append_input_file
from tests.comparing import assert_matches_sql, load_reference_sql
from tests.crashing import crash_after_writes
from tests.odd_rows import EDGE_CASE_ROWS
from txnflow import Store
from txnflow.registry import get_all_queries
from txnflow.sources.catalog import (
    ALERTS,
    CONVERSATIONS,
    MESSAGES,
    OUTBOX,
    PAYMENTS,
    TRANSFERS,
)

STREAMING_QUERIES = {
    name: query
    for name, query in get_all_queries().items()
    if load_reference_sql(query)
    and (name.endswith("_stream") or name == "requests_to_stored_alerts")
}
# This query reports on the micro-batches themselves. The monitoring tests cover its crash recovery.
del STREAMING_QUERIES["detector_progress_stream"]
# Tables that a job loads as initial state instead of reading as a stream.
SEED_TABLES = {
    "alert_store_stream": [ALERTS],
    "chat_message_ingest_stream": [CONVERSATIONS, MESSAGES],
    "outbox_change_merge_stream": [OUTBOX],
    "requests_to_account_spend_stream": [PAYMENTS, TRANSFERS],
    "restated_statements_stream": [PAYMENTS, TRANSFERS],
}
# Crash jobs with many outputs partway through their writes, and all other jobs after the first write.
WRITES_BEFORE_CRASH = {
    "requests_to_stored_alerts": 3,
    "requests_to_account_spend_stream": 5,
    "chat_message_ingest_stream": 4,
    "fraud_alert_stream": 4,
    "changing_rules_stream": 3,
}


@pytest.mark.parametrize("name", STREAMING_QUERIES)
def test_out_of_order_input_matches_reference_sql_after_crash_and_restart(
    spark, odd_data, source, output, monkeypatch, name
):
    query = STREAMING_QUERIES[name]
    monkeypatch.setattr(Store, "scratch", lambda _: output)

    def append_input_half(half_index: int) -> None:
        for table in EDGE_CASE_ROWS:
            rows = pq.read_table(odd_data / f"{table.name}.parquet")
            if table not in SEED_TABLES.get(name, ()):
                append_input_file(
                    source,
                    table,
                    rows.take(
                        np.random.default_rng(7).permutation(len(rows))[half_index::2]
                    ),
                )
            elif half_index == 0:
                append_input_file(source, table, rows)

    append_input_half(0)
    query(spark, source.root)
    append_input_half(1)
    with crash_after_writes(WRITES_BEFORE_CRASH.get(name, 1)), pytest.raises(
        StreamingQueryException, match="Crash"
    ):
        query(spark, source.root)
    assert_matches_sql(query(spark, source.root), query, odd_data)
