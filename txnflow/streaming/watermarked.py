"""Watermarked streams for sources with bounded lateness.

The transformations keep only the state that ``delay`` requires and work with any sink, but may drop rows that arrive
later than that. The job built on them routes such rows to a side table. Use ``topic_order_audit`` to choose the delay.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txnflow.functions.money import (
    ALERT_THRESHOLD,
    exceeds,
    get_limb_count,
    total_to_decimal,
    sum_cents,
)
from txnflow.functions.times import to_interval_string
from txnflow.operators.ingest import EVENT_KINDS
from txnflow.operators.money_events import weight, with_cents
from txnflow.operators.skew import union_all
from txnflow.operators.spending import SLIDE_DURATION, WINDOW_DURATION, is_valid_spend
from txnflow.sources.store import Store
from txnflow.sources.table import Table
from txnflow.streaming.runner import with_cached_batch, run_stream
from txnflow.streaming.spending import SPEND_WINDOWS, stream_entries

WATERMARK_DELAY = timedelta(minutes=10)

_SPEND_COLUMNS = (
    "kind",
    "id",
    "account",
    "amount",
    "created_at",
    "weight",
    "request_id",
)

CLOSED_WINDOWS = replace(SPEND_WINDOWS, name="closed_spend_windows")
UNCOUNTED_SPENDS = Table(
    "uncounted_spends",
    "kind string, id string, account string, amount double, created_at timestamp, weight int, request_id bigint,"
    " batch bigint",
    key=(*_SPEND_COLUMNS, "batch"),
)


def deduplicate_within_watermark(
    records: DataFrame,
    keys: Sequence[str] = ("record_key", "record_value"),
    delay: timedelta = WATERMARK_DELAY,
    event_time_col: str = "record_ts",
) -> DataFrame:
    """Deduplicate records that share the same ``keys`` and whose event times are within ``delay`` of each other."""
    return records.withWatermark(
        event_time_col, to_interval_string(delay)
    ).dropDuplicatesWithinWatermark(list(keys))


def closed_spend_windows(
    events: DataFrame,
    length: timedelta = WINDOW_DURATION,
    slide: timedelta = SLIDE_DURATION,
    threshold: float = ALERT_THRESHOLD,
    delay: timedelta | None = WATERMARK_DELAY,
) -> DataFrame:
    """Return the windows in which an account's spend exceeds ``threshold``, each emitted once after ``delay`` passes.

    If ``delay`` is None, the existing watermark on ``events`` closes the windows.
    """
    spends = events.filter(is_valid_spend())
    return (
        with_cents(
            spends
            if delay is None
            else spends.withWatermark("created_at", to_interval_string(delay))
        )
        .groupBy(
            "account",
            F.window(
                "created_at", to_interval_string(length), to_interval_string(slide)
            ),
        )
        .agg(
            sum_cents("cents", get_limb_count(events)).alias("total"),
            F.sum(weight(events)).alias("events"),
        )
        .filter(exceeds(F.col("total"), threshold))
        .withColumn("total", total_to_decimal(F.col("total")))
        .selectExpr(
            "account",
            "window.start AS window_start",
            "window.end AS window_end",
            "total",
            "events",
        )
    )


def close_spend_windows(
    source: Store,
    output: Store,
    *,
    length: timedelta = WINDOW_DURATION,
    slide: timedelta = SLIDE_DURATION,
    threshold: float = ALERT_THRESHOLD,
    delay: timedelta = WATERMARK_DELAY,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Append finalized windows in which an account's spend exceeds ``threshold``, once the watermark delay has passed.

    Unlike ``flag_spend_windows``, this job never updates a row or rereads past events: its state holds only the open
    windows and the events within the delay. Events behind the watermark, or already counted by an earlier batch, are
    excluded from all windows and written to a side table. That table is the input minus the rows Spark accepted, so
    every event is either counted or in the side table.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming, accepted = (
            batch_df.filter(F.col("part") == branch).select(*_SPEND_COLUMNS)
            for branch in ("arrived", "counted")
        )
        output.append_batch(UNCOUNTED_SPENDS, incoming.subtract(accepted), batch_id)
        output.append(CLOSED_WINDOWS, batch_df.filter("part = 'window'"))

    spends = (
        union_all(stream_entries(source, kind) for kind in EVENT_KINDS)
        .filter(is_valid_spend())
        .select(*_SPEND_COLUMNS)
    )
    # Plan each branch separately, because a watermark does not propagate through a reused exchange.
    accepted, window_input = (
        deduplicate_within_watermark(spends, _SPEND_COLUMNS, delay, "created_at")
        for _ in range(2)
    )
    windows = closed_spend_windows(window_input, length, slide, threshold, delay=None)
    branches = {"arrived": spends, "counted": accepted, "window": windows}
    stream = union_all(
        df.withColumn("part", F.lit(branch)) for branch, df in branches.items()
    )
    return run_stream(
        "close_spend_windows", stream, with_cached_batch(process_batch), output, every
    )
