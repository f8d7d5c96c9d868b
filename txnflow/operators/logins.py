"""Login attempt analysis. Attempts record whether the password was correct, never the password itself."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnflow.functions.times import utc_day
from txnflow.operators.ordering import with_running_aggregates, with_sequence
from txnflow.operators.skew import join_lookup

MIN_STREAK_LENGTH = 3


def filter_login_attempts(auth_events: DataFrame) -> DataFrame:
    """Filter authentication events to login attempts."""
    return auth_events.filter(F.col("kind") == "login").select(
        "event_id", "ts", "email", "client_ip", "password_ok"
    )


def resolve_login_outcomes(attempts: DataFrame, users: DataFrame) -> DataFrame:
    """Return each attempt's HTTP status: 400 if incomplete, 401 for invalid credentials, else 200 with ``user_id``."""
    succeeded = F.col("password_ok") & F.isnotnull("id")
    status = (
        F.when(F.isnull("email") | F.isnull("password_ok"), 400)
        .when(succeeded, 200)
        .otherwise(401)
    )
    return join_lookup(attempts, _registered(users), ["email"], "left").select(
        "event_id",
        status.alias("status"),
        F.when(succeeded, F.col("id")).alias("user_id"),
    )


def with_prior_failures(attempts: DataFrame) -> DataFrame:
    """Drop incomplete attempts and add ``failures_before``, the email's consecutive failures just before each one.

    A failure streak shares its zero-based ``run`` number with the successful login that ends it.
    """
    succeeded = F.col("password_ok")
    ordered = with_sequence(
        attempts.select("event_id", "ts", "email", succeeded).dropna(),
        ["email", "ts", "event_id"],
    )
    running_counts = with_running_aggregates(
        ordered,
        ["email"],
        sums={"run": succeeded.cast("int"), "failed": (~succeeded).cast("int")},
    )
    with_baseline = with_running_aggregates(
        running_counts,
        ["email"],
        maxima={"failed_earlier": F.when(succeeded, F.col("failed"))},
    )
    streak_failures = F.col("failed") - F.zeroifnull("failed_earlier")
    return with_baseline.select(
        "event_id",
        "ts",
        "email",
        succeeded,
        "run",
        streak_failures.alias("failures_before"),
    )


def completes_streak(length: int = MIN_STREAK_LENGTH) -> Column:
    """Return whether a row from ``with_prior_failures`` is the failure that brings its streak to ``length``."""
    return ~F.col("password_ok") & (F.col("failures_before") == length - 1)


def find_failure_streaks(
    attempts: DataFrame, length: int = MIN_STREAK_LENGTH
) -> DataFrame:
    """Return one row per streak of at least ``length`` consecutive failed logins for an email."""
    failed, ts = ~F.col("password_ok"), F.col("ts")
    return (
        with_prior_failures(attempts)
        .groupBy("email", "run")
        .agg(
            F.min_by("event_id", "failures_before").alias("first_event_id"),
            F.count_if(failed).alias("failures"),
            F.min(ts).alias("started_at"),
            F.min(F.when(completes_streak(length), ts)).alias("flagged_at"),
            F.max(F.when(failed, ts)).alias("ended_at"),
            F.bool_or("password_ok").alias("then_succeeded"),
        )
        .filter(F.col("failures") >= length)
        .select(
            "first_event_id",
            "email",
            "failures",
            "started_at",
            "flagged_at",
            "ended_at",
            "then_succeeded",
        )
    )


def summarize_rate_limited_logins(decisions: DataFrame, users: DataFrame) -> DataFrame:
    """Count login outcomes per email and UTC day, where only ``allowed`` attempts reach the password check."""
    allowed = F.col("allowed")
    password_ok = F.col("password_ok")
    daily_counts = decisions.groupBy("email", utc_day("ts").alias("day")).agg(
        F.count("*").alias("attempts"),
        F.count_if(~allowed).alias("throttled"),
        F.count_if(allowed & password_ok.isNull()).alias("incomplete"),
        F.count_if(allowed & password_ok).alias("succeeded"),
        F.count_if(~allowed & password_ok).alias("throttled_valid"),
    )
    registered_only_counts = {
        name: F.when(F.isnotnull("id"), F.col(name)).otherwise(0)
        for name in ("succeeded", "throttled_valid")
    }
    return (
        daily_counts.join(_registered(users), "email", "left")
        .withColumns(registered_only_counts)
        .withColumn("denied", F.expr("attempts - throttled - incomplete - succeeded"))
        .select(
            "email",
            "day",
            "attempts",
            "throttled",
            "incomplete",
            "succeeded",
            "denied",
            "throttled_valid",
        )
    )


def _registered(users: DataFrame) -> DataFrame:
    """Deduplicate users by email to prevent join fan-out if the table violates its unique key."""
    return users.groupBy("email").agg(F.min("id").alias("id"))
