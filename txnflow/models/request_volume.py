"""Forecast hourly request counts as the expected daily total times each hour's typical share of it."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnflow.functions.times import DAY, HOUR, floor_time, shift_timestamp, utc_day
from txnflow.operators.request_metrics import (
    generate_intervals,
    count_events_per_interval,
)
from txnflow.sources.scratch import materialized

# When estimating the daily total, a past day's weight halves every two weeks, and is multiplied by 0.1
# if its day type (weekday or weekend) differs from the forecast day's.
HALF_LIFE_DAYS = 14
OTHER_DAY_TYPE_WEIGHT = 0.1
_SATURDAY = 5


def hourly_counts(events: DataFrame) -> DataFrame:
    """Count events for every UTC hour of the complete days (all but the last). ``age`` is 0 on the latest of them."""
    counts = materialized(count_events_per_interval(events, HOUR, fill=False))
    last_day = shift_timestamp(floor_time(F.max("start"), DAY), -DAY)
    bounds = counts.agg(
        F.least(floor_time(F.min("start"), DAY), last_day).alias("first"),
        shift_timestamp(last_day, DAY - HOUR).alias("last"),
    )
    day = utc_day("start")
    return (
        generate_intervals(bounds, HOUR)
        .join(counts, "start", "left")
        .select(
            F.col("start").alias("hour_start"),
            F.zeroifnull("events").alias("actual"),
            F.pmod(F.unix_seconds("start"), int(DAY.total_seconds())).alias(
                "time_of_day"
            ),
            (F.weekday(day) >= _SATURDAY).alias("weekend"),
            F.datediff(bounds.select(utc_day("last")).scalar(), day).alias("age"),
        )
    )


def forecast_last_day(counts: DataFrame) -> DataFrame:
    """Return the latest day's hours with a ``forecast`` and a ``constant`` mean baseline, both from earlier days only.

    Each hour's share is the median over those days, which makes it robust to outages and traffic spikes.
    """
    history = counts.filter("age > 0")
    target = counts.filter("age = 0")
    same_day_type = F.col("weekend") == target.agg(F.max("weekend")).scalar()
    weight = F.pow(0.5, F.col("age") / HALF_LIFE_DAYS) * F.when(
        same_day_type, 1.0
    ).otherwise(OTHER_DAY_TYPE_WEIGHT)
    day_total = F.sum("actual").over(Window.partitionBy("age"))
    share = F.median(F.try_divide("actual", "day_total"))
    expected_total = F.sum(F.col("weight") * F.col("day_total")) / F.sum("weight")
    hourly_profile = (
        history.withColumns({"day_total": day_total, "weight": weight})
        .groupBy("time_of_day")
        .agg(
            (share * expected_total).alias("forecast"),
            (F.avg("day_total") / (DAY // HOUR)).alias("constant"),
        )
    )
    forecast = target.join(hourly_profile, "time_of_day", "left").fillna(
        {"forecast": 0.0, "constant": 0.0}
    )
    return forecast.select("hour_start", "actual", "forecast", "constant")


def evaluate_forecast(forecast: DataFrame) -> DataFrame:
    """Return one row with the mean absolute errors of the forecast and the constant mean baseline."""
    return forecast.selectExpr(
        "avg(abs(forecast - actual)) AS mean_absolute_error",
        "avg(abs(constant - actual)) AS constant_mean_absolute_error",
    )
