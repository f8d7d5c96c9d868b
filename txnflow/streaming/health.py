"""Per-minute summaries of request events, and service health for any time range computed from those summaries alone."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txnflow.functions.times import epoch_micros
from txnflow.operators import error_budget, health_rollup
from txnflow.sources.catalog import REQUEST_EVENTS
from txnflow.sources.period import Period
from txnflow.sources.scratch import materialized
from txnflow.sources.snapshots import read_latest_rows, record_changes
from txnflow.sources.store import Store
from txnflow.sources.table import Table
from txnflow.streaming.runner import run_stream

# ``last_batch`` is the ID of the last micro-batch merged into a summary.
MINUTE_SUMMARIES = Table(
    "request_minutes",
    "endpoint string, minute timestamp, requests bigint, errors bigint, samples bigint, latencies binary,"
    " last_batch bigint",
    key=("endpoint", "minute"),
    dated_by="minute",
)
HEALTH_REPORT = Table(
    "health_report",
    "endpoint string, range_start timestamp, range_end timestamp, requests bigint, errors bigint, error_rate double,"
    " samples bigint, p95_latency_ms double",
    key=("endpoint", "range_start", "range_end"),
)
BUDGET_BURNS = Table(
    "error_budget_burns",
    "endpoint string, started_at timestamp, ended_at timestamp, minutes bigint, requests bigint, errors bigint,"
    " peak_burn_rate double",
    key=("endpoint", "started_at"),
)


def summarize_requests(
    source: Store, output: Store, *, every: timedelta | None = None
) -> StreamingQuery:
    """Maintain one bounded-size summary per endpoint and minute. Late events merge into their event-time minute."""
    key_columns = list(MINUTE_SUMMARIES.key)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_metadata = {"last_batch": F.lit(batch_id)}
        new_df = health_rollup.summarize_by_minute(batch_df).withColumns(batch_metadata)
        if output.has(MINUTE_SUMMARIES):
            new_df = materialized(new_df)
            existing_df = read_latest_rows(
                output, MINUTE_SUMMARIES, Period.of(new_df, "minute")
            ).filter(F.col("last_batch") < batch_id)
            matched_df = existing_df.join(new_df, key_columns, "left_semi").unionByName(
                new_df.join(existing_df, key_columns, "left_semi")
            )
            merged_df = matched_df.groupBy(key_columns).agg(
                *health_rollup.rollup_aggregates()
            )
            record_changes(
                output,
                MINUTE_SUMMARIES,
                merged_df.withColumns(batch_metadata),
                batch_id,
            )
        output.append(MINUTE_SUMMARIES, new_df)

    events = source.stream(REQUEST_EVENTS)
    return run_stream(
        "summarize_requests",
        events,
        process_batch,
        output,
        every,
        snapshots=[MINUTE_SUMMARIES],
    )


def report_health(
    source: Store,
    output: Store,
    *,
    start: datetime | None = None,
    end: datetime | None = None,
    ranges: str | None = None,
) -> None:
    """Write each endpoint's health from start to end, or for a Parquet table of ``range_start`` and ``range_end``.

    Summaries are read from ``source``. Naive datetimes are treated as UTC.
    """
    if ranges:
        ranges_df = source.spark.read.parquet(ranges).select("range_start", "range_end")
    elif start and end:
        bounds = (
            F.timestamp_micros(F.lit(epoch_micros(timestamp)))
            for timestamp in (start, end)
        )
        ranges_df = (
            source.spark.range(1).select(*bounds).toDF("range_start", "range_end")
        )
    else:
        raise ValueError("name a start and an end, or a table of ranges")
    output.replace(HEALTH_REPORT, read_health(source, ranges_df))


def flag_budget_burns(
    source: Store,
    output: Store,
    *,
    objective: float = error_budget.SLO_TARGET,
    limit: float = error_budget.BURN_RATE_THRESHOLD,
    long: timedelta = error_budget.LONG_WINDOW,
    short: timedelta = error_budget.SHORT_WINDOW,
    min_errors: int = error_budget.MIN_ERRORS,
) -> None:
    """Write the episodes in which an endpoint's error budget burn rate was at least ``limit``.

    Summaries are read from ``source``. ``objective`` is the SLO: the target fraction of requests with no server error.
    """
    summaries = read_latest_rows(source, MINUTE_SUMMARIES)
    output.replace(
        BUDGET_BURNS,
        error_budget.find_burn_episodes(
            summaries, objective, limit, long, short, min_errors
        ),
    )


def read_health(store: Store, ranges: DataFrame) -> DataFrame:
    """Run ``compute_health_by_range`` on the stored summaries, scanning only the days from first range to last."""
    start_micros, end_micros = ranges.agg(
        F.unix_micros(F.min("range_start")), F.unix_micros(F.max("range_end")) - 1
    ).first()
    period = Period(
        () if None in (start_micros, end_micros) else ((start_micros, end_micros),)
    )
    return health_rollup.compute_health_by_range(
        read_latest_rows(store, MINUTE_SUMMARIES, period), ranges
    )
