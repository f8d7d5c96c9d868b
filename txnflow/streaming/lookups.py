"""Incremental indexing of movements by account as payments and transfers are inserted and updated."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txnflow.jobs.lookups import movement_index
from txnflow.operators.accounts import to_movement_entries
from txnflow.operators.ingest import EVENT_KINDS
from txnflow.operators.skew import union_all
from txnflow.sources.caching import cached
from txnflow.sources.store import Store
from txnflow.streaming.runner import run_stream
from txnflow.streaming.spending import stream_entries


def index_movements(
    source: Store,
    output: Store,
    *,
    buckets: int | None = None,
    every: timedelta | None = None
) -> StreamingQuery:
    """Index each payment and transfer by account as it is stored, and retract superseded versions.

    The index is append-only. An update adds an entry of weight -1 to the old account and one of weight 1 to the new
    one, and weights are summed on read. Lookups and statements therefore see a micro-batch as soon as it completes.
    If ``buckets`` is not given, the first micro-batch determines the bucket count.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            movement_index(output).append_batch(batch_df, batch_id, buckets)

    entries = to_movement_entries(
        union_all(stream_entries(source, kind) for kind in EVENT_KINDS)
    )
    metrics = F.expr("count_if(weight > 0) AS added"), F.expr(
        "count_if(weight < 0) AS taken_back"
    )
    return run_stream(
        "index_movements",
        entries.observe("movements", *metrics),
        process_batch,
        output,
        every,
    )
