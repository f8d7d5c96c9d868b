"""Exact replay of rate limits over an attempt log with ``event_id``, ``ts`` and a key column.

Whether an attempt is allowed depends on earlier decisions, so a window function cannot compute it. However, a gap
longer than one window resets the limit, so each key's attempts can be sessionized into independent *bursts*. Most
are too sparse or too short for earlier decisions to matter and are evaluated in the JVM; only the rest are scanned
in Arrow batches. A hot key is partitioned into segments of whole bursts (the ``stretch`` column). A segment with
more than ``task_rows`` attempts is split into time blocks instead, which are evaluated in parallel with state
carried between them (see ``_find_allowed_instants``).
"""

from datetime import timedelta
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from txnflow.functions.times import to_micros
from txnflow.operators import limit_scans
from txnflow.operators.ordering import with_running_aggregates, with_sequence
from txnflow.operators.skew import top_n_per_key, join_lookup, union_all
from txnflow.sources.scratch import materialized

# Login rate limit: five attempts per 60 seconds.
MAX_ATTEMPTS = 5
WINDOW = timedelta(seconds=60)

# A key with more attempts than this is split into segments at inactivity gaps.
HOT_KEY_ROWS = 1_000
# Maximum segment size for a single task. Scanning this many rows takes a few seconds.
MAX_TASK_ROWS = 3_000_000
# Windows per time block, and blocks per parent block at the next level.
BLOCK_FAN_OUT = 16

# Pickle the scan functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(limit_scans)


def apply_sliding_window_limit(
    attempts: DataFrame,
    key: str,
    limit: int = MAX_ATTEMPTS,
    window: timedelta = WINDOW,
    task_rows: int = MAX_TASK_ROWS,
) -> DataFrame:
    """Add ``allowed``: true if the key has fewer than ``limit`` allowed attempts in the preceding ``window``.

    The window is inclusive. Throttled attempts do not count toward the limit. Attempts with a null key are dropped.
    """
    _validate_limit_args(limit, window)
    regular, skewed = _split_skewed_attempts(
        attempts, key, to_micros(window), task_rows
    )
    bursts = _sessionize_bursts(regular, key, limit, to_micros(window))
    bursts_to_scan = bursts.filter("NOT (is_sparse OR is_short)").select(
        *attempts.columns, "at", "place"
    )
    scan = partial(limit_scans.slide, limit=limit, window=to_micros(window))
    parts = [
        bursts.filter("is_sparse OR is_short").withColumn(
            "allowed", F.col("is_sparse") | (F.col("place") <= limit)
        ),
        bursts_to_scan.mapInArrow(
            scan, _extend_schema(bursts_to_scan, "allowed boolean")
        ),
    ]
    if skewed is not None:
        parts.append(_apply_sliding_limit_skewed(skewed, key, limit, to_micros(window)))
    return union_all(part.select(*attempts.columns, "allowed") for part in parts)


def apply_anchored_window_limit(
    attempts: DataFrame,
    key: str,
    limit: int = MAX_ATTEMPTS,
    window: timedelta = WINDOW,
    task_rows: int = MAX_TASK_ROWS,
) -> DataFrame:
    """Add ``window_start``, ``attempt_no`` and ``allowed`` for fixed windows anchored at their first attempt.

    A window includes attempts up to ``window`` after its start and allows the first ``limit``. Throttled
    attempts are counted but do not extend it. Attempts with a null key are dropped.
    """
    _validate_limit_args(limit, window)
    regular, skewed = _split_skewed_attempts(
        attempts, key, to_micros(window), task_rows
    )
    bursts = _sessionize_bursts(regular, key, limit, to_micros(window))
    bursts_to_scan = bursts.filter("NOT is_short").select(
        *attempts.columns, "at", "place"
    )
    scan = partial(limit_scans.anchor, window=to_micros(window))
    parts = [
        bursts.filter("is_short").withColumnsRenamed(
            {"first_at": "opened", "place": "attempt_no"}
        ),
        bursts_to_scan.mapInArrow(
            scan, _extend_schema(bursts_to_scan, "opened bigint, attempt_no bigint")
        ),
    ]
    if skewed is not None:
        parts.append(_assign_anchored_windows_skewed(skewed, key, to_micros(window)))
    return union_all(parts).select(
        *attempts.columns,
        F.timestamp_micros("opened").alias("window_start"),
        "attempt_no",
        (F.col("attempt_no") <= limit).alias("allowed"),
    )


def throttled_windows(decisions: DataFrame, key: str) -> DataFrame:
    """Return one row per window from ``apply_anchored_window_limit`` that has a throttled attempt."""
    return (
        decisions.filter(~F.col("allowed"))
        .groupBy(key, "window_start")
        .agg(
            F.max("attempt_no").alias("attempts"),
            F.count("*").alias("refused"),
            F.min_by("event_id", "attempt_no").alias("first_refused_id"),
        )
    )


def _validate_limit_args(limit: int, window: timedelta) -> None:
    if limit < 1 or window <= timedelta():
        raise ValueError("the limit and the window must be positive")


def _split_skewed_attempts(
    attempts: DataFrame, key: str, window: int, task_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split attempts into segments that fit in one task, numbered by ``stretch``, and oversized ones (or None).

    Gaps are detected between time blocks, so the per-key window function processes only one row per block.
    """
    keyed_attempts = attempts.filter(F.isnotnull(key)).withColumn(
        "at", F.unix_micros("ts")
    )
    with_block = keyed_attempts.withColumn(
        "block", _block("at", 0, window * BLOCK_FAN_OUT)
    )
    by_key = Window.partitionBy(key)
    segments = materialized(
        with_block.groupBy(key, "block")
        .agg(
            F.count("*").alias("rows"),
            F.min("at").alias("first"),
            F.max("at").alias("last"),
        )
        .withColumn("key_rows", F.sum("rows").over(by_key))
        .filter(F.col("key_rows") > min(HOT_KEY_ROWS, task_rows))
        .withColumn(
            "after_pause",
            F.col("first") - F.lag("last").over(by_key.orderBy("block")) > window,
        )
        .withColumn("stretch", F.count_if("after_pause").over(by_key.orderBy("block")))
        .withColumn(
            "heavy", F.sum("rows").over(Window.partitionBy(key, "stretch")) > task_rows
        )
        .select(key, "block", "stretch", "heavy")
    )
    joined = join_lookup(with_block, segments, [key, "block"], "left")
    regular = joined.filter("heavy IS NOT true").select(
        *keyed_attempts.columns, "stretch"
    )
    skewed = (
        None
        if segments.filter("heavy").isEmpty()
        else materialized(joined.filter("heavy").select(keyed_attempts.columns))
    )
    return regular, skewed


def _sessionize_bursts(
    attempts: DataFrame, key: str, limit: int, window: int
) -> DataFrame:
    """Sessionize attempts into sorted bursts, adding the row number in the burst (``place``) and burst attributes.

    A burst ``is_short`` if it fits in one window, and ``is_sparse`` if no window has more than ``limit`` attempts.
    """
    at = F.col("at")
    by_segment = Window.partitionBy(key, "stretch").orderBy("at", "event_id")
    by_burst = Window.partitionBy(key, "stretch", "burst").orderBy("at", "event_id")
    entire_burst = by_burst.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    gaps = {
        "pause": at - F.lag(at).over(by_segment),
        "reach": at - F.lag(at, limit).over(by_segment),
    }
    burst_columns = {
        "place": F.row_number().over(by_burst),
        "first_at": F.min(at).over(entire_burst),
        "is_short": F.max(at).over(entire_burst) - F.min(at).over(entire_burst)
        <= window,
        "is_sparse": F.count_if(F.col("reach") <= window).over(entire_burst) == 0,
    }
    return (
        attempts.withColumns(gaps)
        .withColumn("burst", F.count_if(F.col("pause") > window).over(by_segment))
        .withColumns(burst_columns)
        .sortWithinPartitions(key, "stretch", "burst", "at", "event_id")
    )


def _extend_schema(df: DataFrame, fields_ddl: str) -> StructType:
    return StructType([*df.schema, *StructType.fromDDL(fields_ddl)])


def _apply_sliding_limit_skewed(
    attempts: DataFrame, key: str, limit: int, window: int
) -> DataFrame:
    """Apply the sliding window limit to oversized segments by modeling it as ``limit`` slots.

    Each allowed attempt holds a slot for one window. Slots are interchangeable, so they are assigned one at
    a time, each pass considering only the attempts that have not yet been admitted.
    """
    instants = attempts.groupBy(key, "at").agg(
        F.count("*").alias("attempts"), F.lit(0).alias("admitted")
    )
    instants = materialized(instants)
    time_range = instants.agg(F.min("at"), F.max("at")).first()
    for _ in range(limit):
        pending = instants.filter("admitted < attempts")
        granted = _find_allowed_instants(pending, key, window, *time_range).withColumn(
            "granted", F.lit(1)
        )
        admitted = F.col("admitted") + F.zeroifnull("granted")
        updated = instants.join(granted, [key, "at"], "left").withColumn(
            "admitted", admitted
        )
        instants = materialized(updated.drop("granted"))
    allowed_attempts = (
        top_n_per_key(attempts, [key, "at"], ["event_id"], limit)
        .join(instants.filter("admitted > 0"), [key, "at"])
        .filter("position <= admitted")
        .select("event_id", F.lit(True).alias("allowed"))
    )
    return attempts.join(allowed_attempts, "event_id", "left").fillna(
        {"allowed": False}
    )


def _assign_anchored_windows_skewed(
    attempts: DataFrame, key: str, window: int
) -> DataFrame:
    """Assign attempts in oversized segments to anchored windows with a bucketed range join.

    Windows start at the instants that a single-slot limit allows. Each overlaps two window-sized buckets.
    """
    min_time, max_time = attempts.agg(F.min("at"), F.max("at")).first()
    bucket = _block("at", min_time, window)
    window_starts = _find_allowed_instants(
        attempts.select(key, "at").distinct(), key, window, min_time, max_time
    ).select(
        key,
        F.explode(F.array(bucket, bucket + 1)).alias("cell"),
        F.col("at").alias("opened"),
    )
    assigned = (
        join_lookup(attempts.withColumn("cell", bucket), window_starts, [key, "cell"])
        .filter(F.col("at").between(F.col("opened"), F.col("opened") + window))
        .drop("cell")
    )
    numbered = with_running_aggregates(
        with_sequence(assigned, [key, "at", "event_id"]),
        [key, "opened"],
        sums={"before": F.lit(1)},
    )
    return numbered.select(*assigned.columns, (F.col("before") + 1).alias("attempt_no"))


def _find_allowed_instants(
    instants: DataFrame, key: str, window: int, min_time: int, max_time: int
) -> DataFrame:
    """Return the instants allowed when each key has one slot, held for ``window`` after each grant.

    Each time block is summarized independently of its initial state. The summaries form the same problem
    with far fewer claims, which is solved recursively on blocks 16 times as long. The result gives the slot's
    release time at the start of each block, so the blocks can then be evaluated in parallel.
    At every level, a task holds the distinct instants of about 16 windows.
    """

    def resolve_claims(claims: DataFrame, block_size: int) -> DataFrame:
        start_block = _block("at", min_time, block_size)
        blocks = claims.select(key, start_block.alias("block"), "at", "until")
        if min_time + block_size <= max_time:
            summaries = blocks.groupBy(key, "block").applyInArrow(
                lambda block: limit_scans.summarize_claims(block, window), blocks.schema
            )
            carryover_claims = (
                resolve_claims(summaries, block_size * BLOCK_FAN_OUT)
                .withColumn("block", _block("until", min_time, block_size))
                .filter(F.col("block") > start_block)
            )
            blocks = blocks.unionByName(carryover_claims)
        granted = blocks.groupBy(key, "block").applyInArrow(
            limit_scans.grant, blocks.schema
        )
        return granted.filter(F.col("block") == start_block)

    claims = instants.select(key, "at", (F.col("at") + window).alias("until"))
    return resolve_claims(claims, window * BLOCK_FAN_OUT).select(key, "at")


def _block(time_column: str, origin: int, block_size: int) -> Column:
    return F.call_function("div", F.col(time_column) - origin, F.lit(block_size))
