"""Streaming jobs over authentication events: login rate limits per client IP and one-time token tracking.

Each event is evaluated with the recent events for its client or token, which are held in expiring keyed state. Only
events older than the horizon, or with a hot key, fall back to reading that history from the nearby date partitions.
"""

from collections.abc import Callable
from datetime import timedelta
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txnflow.functions.times import to_micros, time_bucket_index
from txnflow.operators import limits, tokens
from txnflow.operators.logins import filter_login_attempts
from txnflow.operators.skew import join_lookup, union_all
from txnflow.sources.catalog import AUTH_EVENTS
from txnflow.sources.period import Period
from txnflow.sources.scratch import materialized
from txnflow.sources.snapshots import read_latest_rows, record_changes
from txnflow.sources.store import Store
from txnflow.sources.table import Table
from txnflow.streaming.arrivals import read_nearby_history
from txnflow.streaming.recent import HORIZON, BatchWithHistory, run_stream_with_history

# Number of windows per block when reloading stored attempts for replay.
BLOCK_WINDOWS = 16

_CLIENT = "client_ip"
_ATTEMPT = "event_id bigint, client_ip string, ts timestamp"

SLIDING_DECISIONS = Table(
    "sliding_limit_decisions",
    f"{_ATTEMPT}, allowed boolean",
    key=("event_id",),
    dated_by="ts",
)
ANCHORED_DECISIONS = Table(
    "anchored_limit_decisions",
    f"{_ATTEMPT}, window_start timestamp, attempt_no bigint, allowed boolean",
    key=("event_id",),
    dated_by="ts",
)
THROTTLED_WINDOWS = Table(
    "throttled_windows",
    "client_ip string, window_start timestamp, attempts bigint, refused bigint, first_refused_id bigint",
    key=(_CLIENT, "window_start"),
    dated_by="window_start",
)
TOKEN_EVENTS = Table(
    "token_events",
    "event_id bigint, ts timestamp, kind string, token string, challenge_value int, reply string",
    key=("event_id",),
    dated_by="ts",
)
TOKEN_STATES = Table(
    "token_states",
    "token string, issued_at timestamp, redeemed_by bigint, redeemed_at timestamp, wrong_replies bigint",
    key=("token",),
    least_wins=("issued_at",),
)


def limit_clients_sliding(
    source: Store,
    output: Store,
    *,
    limit: int = limits.MAX_ATTEMPTS,
    window: timedelta = limits.WINDOW,
    horizon: timedelta = HORIZON,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Allow or reject each login attempt using a sliding-window rate limit per client IP."""

    def lookback_filter(block_start: Column) -> Column:
        """Keep the allowed attempts before a block: only they count, and they stay allowed when replayed alone."""
        return F.col("allowed")

    def process_batch(batch: BatchWithHistory) -> None:
        attempts = _with_attempt_history(
            output, SLIDING_DECISIONS, batch, window, lookback_filter
        )
        decisions = materialized(
            limits.apply_sliding_window_limit(attempts, _CLIENT, limit, window)
        )
        _write_decisions(output, SLIDING_DECISIONS, decisions, batch.number)

    options = {
        "key": _CLIENT,
        "gap": window,
        "horizon": horizon,
        "snapshots": [SLIDING_DECISIONS],
    }
    return run_stream_with_history(
        "limit_clients_sliding",
        _stream_client_attempts(source),
        process_batch,
        output,
        every,
        **options,
    )


def limit_clients_anchored(
    source: Store,
    output: Store,
    *,
    limit: int = limits.MAX_ATTEMPTS,
    window: timedelta = limits.WINDOW,
    horizon: timedelta = HORIZON,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Rate-limit each client's logins in windows anchored at their first attempt, and record the throttled windows."""

    def lookback_filter(block_start: Column) -> Column:
        return F.unix_micros("window_start") >= block_start - to_micros(window)

    def process_batch(batch: BatchWithHistory) -> None:
        attempts = _with_attempt_history(
            output, ANCHORED_DECISIONS, batch, window, lookback_filter
        )
        decisions = materialized(
            limits.apply_anchored_window_limit(attempts, _CLIENT, limit, window)
        )
        # Write the decisions last: until they are stored, a retry detects the same revisions.
        _write_windows(output, decisions, batch.number)
        _write_decisions(output, ANCHORED_DECISIONS, decisions, batch.number)

    options = {
        "key": _CLIENT,
        "gap": window,
        "horizon": horizon,
        "snapshots": [ANCHORED_DECISIONS, THROTTLED_WINDOWS],
    }
    return run_stream_with_history(
        "limit_clients_anchored",
        _stream_client_attempts(source),
        process_batch,
        output,
        every,
        **options,
    )


def track_tokens(
    source: Store,
    output: Store,
    *,
    lifetime: timedelta = tokens.TOKEN_LIFETIME,
    horizon: timedelta = HORIZON,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Track each one-time token's final state: who redeemed it, and after how many wrong replies.

    A challenge that reuses a token evicted from state is evaluated as new, but never overwrites the earlier issuance.
    """

    def process_batch(batch: BatchWithHistory) -> None:
        stored = read_nearby_history(
            output, TOKEN_EVENTS, batch.unplaced, "token", lifetime
        )
        events = materialized(
            union_all([batch.arrived, batch.earlier.drop("settled"), stored]).distinct()
        )
        issued = tokens.filter_active_tokens(
            tokens.get_issued_tokens(events), batch.arrived, lifetime
        )
        states = tokens.get_final_token_states(
            issued, tokens.parse_token_replies(events), lifetime
        )
        record_changes(output, TOKEN_STATES, states, batch.number)
        output.append(TOKEN_EVENTS, batch.arrived)

    options = {
        "key": "token",
        "gap": lifetime,
        "horizon": horizon,
        "snapshots": [TOKEN_STATES],
    }
    token_stream = tokens.token_events(source.stream(AUTH_EVENTS))
    return run_stream_with_history(
        "track_tokens", token_stream, process_batch, output, every, **options
    )


def _stream_client_attempts(source: Store) -> DataFrame:
    return (
        filter_login_attempts(source.stream(AUTH_EVENTS))
        .filter(F.isnotnull(_CLIENT))
        .select("event_id", _CLIENT, "ts")
    )


def _with_attempt_history(
    output: Store,
    table: Table,
    batch: BatchWithHistory,
    window: timedelta,
    lookback_filter: Callable[[Column], Column],
) -> DataFrame:
    """Return the attempts to replay, with their ``is_new`` and ``settled`` flags and ``stored`` decision, if known.

    Attempts in the window before a reloaded block are included only if they pass ``lookback_filter`` for its start.
    """
    reloaded = output.empty(table)
    if output.has(table) and (period := Period.of(batch.unplaced, "ts")).ranges:
        reloaded = _reopened(
            output, table, batch.unplaced, period, window, lookback_filter
        )
    stored = reloaded.select(
        *batch.arrived.columns, _decision_struct(table).alias("stored")
    )
    attempts = union_all(
        [batch.arrived.withColumn("is_new", F.lit(True)), batch.earlier, stored]
    )
    metadata_aggs = (
        F.max(name).alias(name) for name in ("is_new", "settled", "stored")
    )
    return attempts.groupBy(batch.arrived.columns).agg(*metadata_aggs)


def _reopened(
    output: Store,
    table: Table,
    incoming: DataFrame,
    period: Period,
    window: timedelta,
    lookback_filter: Callable,
) -> DataFrame:
    """Read stored attempts from the blocks of ``incoming`` to each client's next inactivity gap, padded by one window.

    A gap is a window-sized time bucket with no attempts. If a block has no gap, the search expands exponentially.
    """
    bucket = time_bucket_index("ts", window)
    join_keys = [_CLIENT, "block"]

    def to_block_index(bucket_index: Column) -> Column:
        return F.call_function(
            "div",
            bucket_index - F.pmod(bucket_index, BLOCK_WINDOWS),
            F.lit(BLOCK_WINDOWS),
        )

    blocks = incoming.groupBy(_CLIENT, to_block_index(bucket).alias("block")).agg(
        F.max(bucket).alias("reached")
    )
    for iteration in count():
        padding = (BLOCK_WINDOWS + 1) * window, (
            BLOCK_WINDOWS * 2**iteration + 1
        ) * window
        blocks = materialized(blocks)
        stored = read_latest_rows(output, table, period.widened(*padding))
        buckets = (
            union_all([stored, incoming])
            .select(
                _CLIENT, to_block_index(bucket).alias("block"), bucket.alias("cell")
            )
            .distinct()
        )
        next_blocks = materialized(
            buckets.join(blocks, join_keys)
            .filter("cell >= reached")
            .groupBy(_CLIENT, (F.col("block") + 1).alias("block"), "reached")
            .count()
            .filter(f"reached + count = block * {BLOCK_WINDOWS}")
            .join(blocks, join_keys, "left_anti")
        )
        if next_blocks.isEmpty():
            break
        extra_blocks = next_blocks.withColumn(
            "block", F.explode(F.sequence("block", F.col("block") + (2**iteration - 1)))
        )
        extra_blocks = extra_blocks.withColumn(
            "reached", F.col("block") * BLOCK_WINDOWS
        ).select(blocks.columns)
        blocks = (
            blocks.union(extra_blocks)
            .groupBy(join_keys)
            .agg(F.max("reached").alias("reached"))
        )

    candidates = stored.withColumn(
        "block",
        F.explode(F.sequence(to_block_index(bucket - 1), to_block_index(bucket + 1))),
    )
    block_start = F.col("block") * (BLOCK_WINDOWS * to_micros(window))
    return join_lookup(candidates, blocks, join_keys, "left_semi").filter(
        (F.unix_micros("ts") >= block_start) | lookback_filter(block_start)
    )


def _write_decisions(
    output: Store, table: Table, decisions: DataFrame, batch_id: int
) -> None:
    revised = decisions.filter(_is_revised(table))
    if not revised.isEmpty():
        record_changes(output, table, revised, batch_id)
    output.append(table, decisions.filter("is_new"))


def _write_windows(output: Store, decisions: DataFrame, batch_id: int) -> None:
    """Recompute windows with a new or revised attempt. A window can only be deleted if its first attempt is revised."""
    join_keys = list(THROTTLED_WINDOWS.key)
    is_revised = _is_revised(ANCHORED_DECISIONS)
    affected = (
        decisions.filter(F.col("is_new") | is_revised).select(join_keys).distinct()
    )
    throttled = limits.throttled_windows(decisions, _CLIENT).join(
        affected, join_keys, "left_semi"
    )
    changes = throttled.join(
        decisions.filter(is_revised).select(_CLIENT, "ts").toDF(*join_keys).distinct(),
        join_keys,
        "full",
    )
    record_changes(
        output, THROTTLED_WINDOWS, changes, batch_id, removed=F.isnull("refused")
    )


def _decision_struct(table: Table) -> Column:
    return F.struct(
        *(name for name in table.columns if name not in AUTH_EVENTS.columns)
    )


def _is_revised(table: Table) -> Column:
    return F.expr("is_new IS NULL AND settled IS NOT true") & ~_decision_struct(
        table
    ).eqNullSafe(F.col("stored"))
