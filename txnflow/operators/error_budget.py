"""Multi-window SLO burn rate detection per endpoint, computed from per-minute summaries only.

An SLO of 0.99 allows an error budget of one error per hundred requests. The *burn rate* is the error rate divided by
that budget. The long window confirms that a burn is significant, and the short window that it is still ongoing.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnflow.functions.times import HOUR, MINUTE, to_micros, shift_timestamp

SLO_TARGET = 0.99
# At this rate, one hour consumes 2% of a 30-day error budget.
BURN_RATE_THRESHOLD = 14.4
LONG_WINDOW = HOUR
SHORT_WINDOW = timedelta(minutes=5)
# Fewer errors than this in the long window are treated as noise, even on low-traffic endpoints.
MIN_ERRORS = 5


def find_burn_episodes(
    summaries: DataFrame,
    objective: float = SLO_TARGET,
    limit: float = BURN_RATE_THRESHOLD,
    long: timedelta = LONG_WINDOW,
    short: timedelta = SHORT_WINDOW,
    min_errors: int = MIN_ERRORS,
) -> DataFrame:
    """Return one row per endpoint and episode, grouping breaching minutes that are at most ``short`` apart.

    A minute with requests is breaching if the burn rates over both trailing windows are at least ``limit`` and the long
    window has at least ``min_errors`` errors. Each episode has ``started_at``, ``ended_at``, the number of breaching
    ``minutes`` with their ``requests`` and ``errors``, and the long window's ``peak_burn_rate``. There is one summary
    per endpoint and minute, so high-traffic endpoints do not cause skew.
    """
    if (
        not 0 <= objective < 1
        or not MINUTE <= short <= long
        or short % MINUTE
        or long % MINUTE
    ):
        raise ValueError(
            "an objective is a share below 1, and the windows are whole minutes, the short one no longer"
        )
    epoch_micros = F.unix_micros("minute")
    endpoint_window = Window.partitionBy("endpoint").orderBy("instant")

    def rolling_sum(column: str, span: timedelta) -> Column:
        return F.sum(column).over(endpoint_window.rangeBetween(1 - to_micros(span), 0))

    def burn_rate(span: timedelta) -> Column:
        return F.round(
            rolling_sum("errors", span)
            / rolling_sum("requests", span)
            / (1 - objective),
            6,
        )

    metrics = {
        "long_rate": burn_rate(long),
        "short_rate": burn_rate(short),
        "long_errors": rolling_sum("errors", long),
    }
    is_new_episode = F.col("instant") - F.lag("instant").over(
        endpoint_window
    ) > to_micros(short)
    return (
        summaries.select(
            "endpoint", "minute", "requests", "errors", epoch_micros.alias("instant")
        )
        .withColumns(metrics)
        .filter(
            (F.least("long_rate", "short_rate") >= limit)
            & (F.col("long_errors") >= min_errors)
        )
        .withColumn("after_pause", is_new_episode)
        .withColumn("episode", F.count_if("after_pause").over(endpoint_window))
        .groupBy("endpoint", "episode")
        .agg(
            F.min("minute").alias("started_at"),
            shift_timestamp(F.max("minute"), MINUTE).alias("ended_at"),
            F.count("*").alias("minutes"),
            F.sum("requests").alias("requests"),
            F.sum("errors").alias("errors"),
            F.max("long_rate").alias("peak_burn_rate"),
        )
        .drop("episode")
    )
