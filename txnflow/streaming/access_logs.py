"""Ingest the proxy's access logs by tailing the files as they are written and rotated."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txnflow.jobs.logs import ACCESS_FIELDS_SCHEMA
from txnflow.operators.access_logs import PROXY_FOLDER, parse_access_lines
from txnflow.sources.caching import cached
from txnflow.sources.concurrency import concurrently
from txnflow.sources.store import Store
from txnflow.sources.table import Table
from txnflow.streaming.log_following import TAILED_LINES, run_tail

ACTIVE_LOG_PATTERN = f"{PROXY_FOLDER}*/access*.log"

_POSITION_SCHEMA = "log_path string, batch bigint, file_no int, byte_offset bigint"
TAILED_REQUESTS = Table(
    "tailed_access_log",
    f"{_POSITION_SCHEMA}, {ACCESS_FIELDS_SCHEMA}",
    key=TAILED_LINES.key,
    dated_by="ts",
)
TAILED_MALFORMED_LINES = Table(
    "tailed_access_log_unfit_lines",
    f"{_POSITION_SCHEMA}, line string",
    key=TAILED_LINES.key,
)


def tail_access_logs(
    source: Store,
    output: Store,
    *,
    pattern: str = ACTIVE_LOG_PATTERN,
    skip_lost: bool = False,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Incrementally load a mounted directory's access logs into a typed table partitioned by UTC date, exactly once.

    Malformed lines are quarantined with their log position. A partially written line is deferred until it is complete,
    so it is never treated as malformed. Identical lines count as separate requests.
    """

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        with cached(parse_access_lines(lines)) as parsed, concurrently(
            output.spark
        ) as submit:
            submit(
                output.append,
                TAILED_REQUESTS,
                parsed.filter(F.isnotnull("ts")).withColumn("batch", F.lit(batch_id)),
            )
            if not (malformed := parsed.filter(F.isnull("ts"))).isEmpty():
                output.append_batch(TAILED_MALFORMED_LINES, malformed, batch_id)

    return run_tail(
        "tail_access_logs", source, pattern, skip_lost, process_batch, output, every
    )
