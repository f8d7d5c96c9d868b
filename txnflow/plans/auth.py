"""Queries on logins, rate limits and one-time tokens."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from txnflow.operators import logins, tokens
from txnflow.operators.limits import (
    MAX_ATTEMPTS,
    WINDOW,
    apply_anchored_window_limit,
    apply_sliding_window_limit,
)
from txnflow.sources.catalog import AUTH_EVENTS, USERS
from txnflow.sources.store import Store
from txnflow.streaming import auth as streams


def login_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the HTTP status code for each login attempt."""
    return logins.resolve_login_outcomes(
        _read_login_attempts(spark, data_dir), Store(spark, data_dir).read(USERS)
    )


def login_failure_streaks(
    spark: SparkSession, data_dir: str, *, length: int = logins.MIN_STREAK_LENGTH
) -> DataFrame:
    """Find streaks of at least ``length`` (default three) consecutive failed logins per email."""
    return logins.find_failure_streaks(_read_login_attempts(spark, data_dir), length)


def sliding_login_limit(
    spark: SparkSession,
    data_dir: str,
    *,
    key: str = "email",
    limit: int = MAX_ATTEMPTS,
    window: timedelta = WINDOW
) -> DataFrame:
    """Return the sliding-window rate limit decision for each login attempt."""
    return apply_sliding_window_limit(
        _read_login_attempts(spark, data_dir).select("event_id", key, "ts"),
        key,
        limit,
        window,
    )


def anchored_login_limit(
    spark: SparkSession,
    data_dir: str,
    *,
    key: str = "email",
    limit: int = MAX_ATTEMPTS,
    window: timedelta = WINDOW
) -> DataFrame:
    """Return each login's attempt number and rate limit decision, with each window anchored at its first attempt."""
    return apply_anchored_window_limit(
        _read_login_attempts(spark, data_dir).select("event_id", key, "ts"),
        key,
        limit,
        window,
    ).drop("ts")


def guarded_login_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize login outcomes per email and day, applying the sliding-window rate limit before the password check."""
    decisions = apply_sliding_window_limit(
        _read_login_attempts(spark, data_dir).drop("client_ip"), "email"
    )
    return logins.summarize_rate_limited_logins(
        decisions, Store(spark, data_dir).read(USERS)
    )


def sliding_client_limit_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the sliding-window rate limit per client IP and return the decision for each login attempt."""
    output = Store.scratch(spark)
    streams.limit_clients_sliding(Store(spark, data_dir), output)
    return output.read_if_any(streams.SLIDING_DECISIONS)


def anchored_client_limit_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the anchored windows in which a client IP was throttled."""
    output = Store.scratch(spark)
    streams.limit_clients_anchored(Store(spark, data_dir), output)
    return output.read_if_any(streams.THROTTLED_WINDOWS)


def token_redemption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of every reply to a one-time challenge."""
    events = Store(spark, data_dir).read(AUTH_EVENTS)
    return tokens.classify_replies(
        tokens.get_issued_tokens(events), tokens.parse_token_replies(events)
    ).drop("ts")


def token_lifecycle_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final state of every issued token."""
    output = Store.scratch(spark)
    streams.track_tokens(Store(spark, data_dir), output)
    return output.read_if_any(streams.TOKEN_STATES)


def _read_login_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    return logins.filter_login_attempts(Store(spark, data_dir).read(AUTH_EVENTS))
