"""Fraud signals based on account spending over time."""

from datetime import timedelta
from math import gcd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnflow.functions.money import (
    ALERT_THRESHOLD,
    cents,
    exceeds,
    is_finite,
    get_limb_count,
    combine_totals,
    mean_from_total,
    total_to_decimal,
    risk_level,
    sum_cents,
)
from txnflow.functions.times import floor_time, to_micros, shift_timestamp, utc_day
from txnflow.operators.money_events import weight, with_cents
from txnflow.operators.ordering import with_running_aggregates
from txnflow.operators.skew import join_lookup

WINDOW_DURATION = timedelta(minutes=5)
SLIDE_DURATION = timedelta(minutes=1)
# An account's events are scanned in blocks of 2 ** 22 microseconds (about four seconds) to bound the work per task.
INSTANT_BITS = 22


def is_valid_spend() -> Column:
    """Check that an event has the account, timestamp and finite amount required for spending totals."""
    return (
        F.isnotnull("account")
        & F.isnotnull("created_at")
        & F.coalesce(is_finite("amount"), F.lit(False))
    )


def account_velocity(
    events: DataFrame,
    span: timedelta = WINDOW_DURATION,
    threshold: float = ALERT_THRESHOLD,
) -> DataFrame:
    """Return events at which the account's rolling total over the trailing ``span`` exceeds ``threshold``.

    Both window bounds are inclusive, so events with the same timestamp count towards each other's totals.
    """
    valid_events = events.filter(is_valid_spend()).withColumn(
        "instant", F.unix_micros("created_at")
    )
    num_limbs = get_limb_count(events)
    timestamp_totals = (
        with_cents(valid_events)
        .groupBy("account", "instant")
        .agg(sum_cents("cents", num_limbs).alias("total"), F.count("*").alias("events"))
    )
    above_threshold = _compute_rolling_totals(
        timestamp_totals, to_micros(span), num_limbs
    ).filter(exceeds(F.col("window_total"), threshold))
    return join_lookup(valid_events, above_threshold, ["account", "instant"]).select(
        "kind",
        "id",
        "account",
        "created_at",
        total_to_decimal(F.col("window_total")).alias("window_total"),
        "window_events",
        F.lit("velocity").alias("rule_id"),
        risk_level(F.col("amount")).alias("risk_level"),
    )


def _compute_rolling_totals(
    timestamp_totals: DataFrame, span_micros: int, num_limbs: int
) -> DataFrame:
    """Compute rolling account totals by adding each value to a running sum and subtracting it ``span_micros + 1`` later.

    A sliding window frame would re-aggregate the whole span for every row, which is quadratic for a hot account. The
    running sum is computed in short time blocks, so even a single burst is distributed across many tasks.
    """
    delta_expr = (
        f"stack(2, instant, 1, instant + {span_micros + 1}, -1) AS (instant, sign)"
    )
    deltas = timestamp_totals.selectExpr(
        "account", "total", "events", delta_expr
    ).withColumn("tick", F.expr("3 * instant + sign"))
    row_values = {
        f"limb{index}": F.zeroifnull(F.get("total", index))
        for index in range(num_limbs)
    }
    row_values["count"] = F.col("events")
    signed_values = {name: value * F.col("sign") for name, value in row_values.items()}
    *total_limbs, event_count = (
        F.col(name) + value for name, value in row_values.items()
    )
    return (
        with_running_aggregates(
            deltas,
            ["account"],
            "tick",
            block=F.shiftright("instant", INSTANT_BITS),
            sums=signed_values,
        )
        .filter("sign = 1")
        .select(
            "account",
            "instant",
            F.array(*total_limbs).alias("window_total"),
            event_count.alias("window_events"),
        )
    )


def spend_panes(
    events: DataFrame,
    length: timedelta = WINDOW_DURATION,
    slide: timedelta = SLIDE_DURATION,
) -> DataFrame:
    """Aggregate spending per account and pane, the longest interval that never crosses a window boundary."""
    pane_duration = timedelta(microseconds=gcd(to_micros(length), to_micros(slide)))
    return (
        with_cents(events.filter(is_valid_spend()))
        .groupBy("account", floor_time("created_at", pane_duration).alias("pane_start"))
        .agg(
            sum_cents("cents", get_limb_count(events)).alias("total"),
            F.sum(weight(events)).alias("events"),
        )
    )


def find_windows_above_threshold(
    panes: DataFrame,
    length: timedelta = WINDOW_DURATION,
    slide: timedelta = SLIDE_DURATION,
    threshold: float = ALERT_THRESHOLD,
) -> DataFrame:
    """Return the sliding or tumbling windows in which the sum of an account's panes exceeds ``threshold``."""
    pane_start_micros = F.unix_micros("pane_start")
    slide_micros = to_micros(slide)
    latest_start = pane_start_micros - F.pmod(pane_start_micros, slide_micros)
    num_limbs = panes.agg(F.max(F.size("total"))).first()[0] or 1
    return (
        panes.withColumn(
            "start",
            F.explode(
                F.sequence(
                    latest_start,
                    latest_start - (to_micros(length) - 1),
                    F.lit(-slide_micros),
                )
            ),
        )
        .filter(pane_start_micros < F.col("start") + to_micros(length))
        .groupBy("account", F.timestamp_micros("start").alias("window_start"))
        .agg(
            sum_cents("total", num_limbs).alias("total"),
            F.sum("events").alias("events"),
        )
        .filter(exceeds(F.col("total"), threshold) & (F.col("events") > 0))
        .select(
            "account",
            "window_start",
            shift_timestamp("window_start", length).alias("window_end"),
            total_to_decimal(F.col("total")).alias("total"),
            "events",
        )
    )


def find_payments_above_baseline(
    payments: DataFrame, lookback_days: int = 7, min_payments: int = 5, factor: int = 5
) -> DataFrame:
    """Return payments above ``factor`` times their account's mean over the preceding ``lookback_days``.

    A baseline requires at least ``min_payments``. It excludes the payment's own day, so later payments cannot
    change the result.
    """
    valid_payments = payments.filter(
        F.isnotnull("account_id")
        & F.isnotnull("created_at")
        & is_finite("amount")
        & (F.col("amount") > 0)
    ).select(
        "id",
        "account_id",
        "amount",
        cents(F.col("amount")).alias("cents"),
        utc_day("created_at").alias("day"),
    )
    lookback_window = (
        Window.partitionBy("account_id")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-lookback_days, -1)
    )
    payment_count = F.col("baseline_payments")
    num_limbs = get_limb_count(payments)
    baseline_columns = {
        "baseline_payments": F.sum(payment_count).over(lookback_window),
        "total": sum_cents("total", num_limbs, lookback_window),
    }
    baselines = (
        valid_payments.groupBy("account_id", "day")
        .agg(
            F.count("*").alias("baseline_payments"),
            sum_cents("cents", num_limbs).alias("total"),
        )
        .withColumns(baseline_columns)
        .filter(payment_count >= min_payments)
    )
    return (
        join_lookup(valid_payments, baselines, ["account_id", "day"])
        .filter(
            exceeds(
                combine_totals(
                    lambda amount, total: amount * payment_count - total * factor,
                    "cents",
                    "total",
                ),
                0,
            )
        )
        .withColumns(
            {
                "amount": total_to_decimal("cents"),
                "baseline_mean": mean_from_total("total", payment_count),
            }
        )
        .select("id", "account_id", "amount", payment_count, "baseline_mean")
    )
