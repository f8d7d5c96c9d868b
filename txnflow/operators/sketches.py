"""Approximate aggregations using mergeable sketches, whose size is independent of the row count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnflow.functions.money import is_finite
from txnflow.functions.times import utc_day

# The relative rank error of a quantile estimate is at most 1 / accuracy.
LATENCY_ACCURACY = 1_000
AMOUNT_ACCURACY = 2_500
# 2 ** 15 HyperLogLog registers give a standard error of about 0.6%.
DISTINCT_PRECISION = 15
HOT_ACCOUNT_MIN_SHARE = 0.005


def estimate_latency_percentiles(
    events: DataFrame, accuracy: int = LATENCY_ACCURACY
) -> DataFrame:
    """Estimate median, p95 and p99 latency per endpoint and UTC day. Each estimate is an observed value."""
    return (
        events.filter(F.isnotnull("endpoint") & F.isnotnull("latency_ms"))
        .groupBy("endpoint", utc_day("ts").alias("day"))
        .agg(
            F.count("*").alias("samples"),
            F.percentile_approx("latency_ms", [0.5, 0.95, 0.99], accuracy).alias("p"),
        )
        .selectExpr(
            "endpoint",
            "day",
            "samples",
            "p[0] AS p50_ms",
            "p[1] AS p95_ms",
            "p[2] AS p99_ms",
        )
    )


def estimate_amount_quantiles(
    payments: DataFrame, accuracy: int = AMOUNT_ACCURACY
) -> DataFrame:
    """Estimate the p95 and p99 of positive payment amounts per currency."""
    return (
        payments.filter(is_finite("amount") & (F.col("amount") > 0))
        .groupBy(F.coalesce("currency", F.lit("unknown")).alias("currency"))
        .agg(
            F.count("*").alias("samples"),
            F.percentile_approx("amount", [0.95, 0.99], accuracy).alias("p"),
        )
        .selectExpr("currency", "samples", "p[0] AS p95_amount", "p[1] AS p99_amount")
    )


def estimate_active_accounts(
    events: DataFrame, window_days: int = 7, precision: int = DISTINCT_PRECISION
) -> DataFrame:
    """Estimate distinct accounts per UTC day and over the ``window_days`` ending on it, by merging daily sketches."""
    daily_sketches = (
        events.filter(F.isnotnull("account") & F.isnotnull("created_at")).groupBy(
            utc_day("created_at").alias("seen")
        )
        # Hash first: the sketch ignores the empty string, which must still count as an account.
        .agg(
            F.count("*").alias("events"),
            F.hll_sketch_agg(F.xxhash64("account"), precision).alias("sketch"),
        )
    )
    is_same_day = F.col("days_later") == 0
    return (
        daily_sketches.withColumn(
            "days_later", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1)))
        )
        .groupBy(F.date_add("seen", "days_later").alias("day"))
        .agg(
            F.sum(F.when(is_same_day, F.col("events"))).alias("events"),
            F.max(F.when(is_same_day, F.hll_sketch_estimate("sketch"))).alias(
                "day_accounts"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("week_accounts"),
        )
        .filter(F.isnotnull("events"))
    )


def find_hot_accounts(
    events: DataFrame, min_share: float = HOT_ACCOUNT_MIN_SHARE
) -> DataFrame:
    """Return every account with at least ``min_share`` of all events, and none below 80% of that threshold.

    Each task builds a frequent-items sketch, which avoids shuffling by account, so the job is unaffected by the
    skew it detects. The estimation error is at most ``min_share / 10`` of the total event count.
    """
    top_k = int(2 / min_share)
    max_items_tracked = int(40 / min_share)
    merged_sketch = f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"
    total_events = F.sum("total_events").alias("total_events")
    return (
        events.filter(F.isnotnull("account"))
        .select("account", F.shiftright(F.spark_partition_id(), 8).alias("task_group"))
        .groupBy("task_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(account, {max_items_tracked}) AS sketch"),
            F.count("*").alias("total_events"),
        )
        # Group by a constant: a global aggregate would run the merge in tasks with no sketch, which fails.
        .groupBy(F.lit("all"))
        .agg(F.expr(merged_sketch), total_events)
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {top_k})) AS (account, estimated_events)",
            "total_events",
        )
        .filter(F.col("estimated_events") >= F.col("total_events") * (0.9 * min_share))
    )
