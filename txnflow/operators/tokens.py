"""One-time challenge tokens: only the first correct reply within a token's lifetime passes."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnflow.functions.numbers import whole_number
from txnflow.functions.times import shift_timestamp
from txnflow.operators.skew import join_lookup

TOKEN_LIFETIME = timedelta(seconds=120)


def token_events(auth_events: DataFrame) -> DataFrame:
    """Return challenges and replies with a non-null token, normalizing reply text of any length to its integer value."""
    normalized_reply = whole_number(F.col("reply")).cast("string").alias("reply")
    events_with_token = auth_events.filter(
        F.col("kind").isin("challenge", "reply") & F.isnotnull("token")
    )
    return events_with_token.select(
        "event_id", "ts", "kind", "token", "challenge_value", normalized_reply
    )


def get_issued_tokens(auth_events: DataFrame) -> DataFrame:
    """Return each token with the timestamp and value of its first challenge."""
    return (
        auth_events.filter((F.col("kind") == "challenge") & F.isnotnull("token"))
        .groupBy("token")
        .agg(F.min(F.struct("ts", "event_id", "challenge_value")).alias("first"))
        .select("token", F.col("first.ts").alias("issued_at"), "first.challenge_value")
    )


def filter_active_tokens(
    issued_tokens: DataFrame, events: DataFrame, lifetime: timedelta = TOKEN_LIFETIME
) -> DataFrame:
    """Return the ``issued_tokens`` referenced by at least one of ``events`` within their lifetime."""
    matched_events = join_lookup(events.select("token", "ts"), issued_tokens, ["token"])
    return (
        matched_events.filter(_is_within_lifetime(lifetime))
        .select(issued_tokens.columns)
        .distinct()
    )


def parse_token_replies(auth_events: DataFrame) -> DataFrame:
    """Return reply events with their text parsed into ``answer``, which is null if the text is not an integer."""
    answer = whole_number(F.col("reply")).alias("answer")
    return auth_events.filter(F.col("kind") == "reply").select(
        "event_id", "ts", "token", answer
    )


def classify_replies(
    issued_tokens: DataFrame, replies: DataFrame, lifetime: timedelta = TOKEN_LIFETIME
) -> DataFrame:
    """Assign each reply an ``outcome``: ``unknown``, ``used``, ``expired``, ``passed`` or ``wrong``.

    A wrong reply does not consume the token, and a reply exactly at the expiry time is still on time.
    """
    ts = F.col("ts")
    sort_key = F.struct("ts", "event_id")
    initial_outcome = (
        F.when(F.isnull("issued_at") | (ts < F.col("issued_at")), "unknown")
        .when(~_is_within_lifetime(lifetime), "expired")
        .when(
            _is_within_lifetime(lifetime)
            & (F.col("answer") == F.col("challenge_value")),
            "passed",
        )
        .otherwise("wrong")
    )
    # A non-nullable join key stops Spark pushing a null filter into one branch, so both branches share their scans.
    classified = join_lookup(replies, issued_tokens, ["token"], "left").select(
        "event_id", ts, F.struct("token").alias("key"), initial_outcome.alias("outcome")
    )
    first_success = F.min(F.when(F.col("outcome") == "passed", sort_key)).alias(
        "passed"
    )
    redemptions = (
        classified.groupBy("key").agg(first_success).filter(F.isnotnull("passed"))
    )
    outcome = F.when(sort_key > F.col("passed"), "used").otherwise(F.col("outcome"))
    return join_lookup(classified, redemptions, ["key"], "left").select(
        "event_id", ts, "key.token", outcome.alias("outcome")
    )


def get_final_token_states(
    issued_tokens: DataFrame, replies: DataFrame, lifetime: timedelta = TOKEN_LIFETIME
) -> DataFrame:
    """Return each token with the reply that redeemed it, if any, and the number of preceding wrong replies."""
    has_passed = F.col("outcome") == "passed"
    outcomes = (
        classify_replies(issued_tokens, replies, lifetime)
        .filter(F.col("outcome").isin("passed", "wrong"))
        .groupBy("token")
        .agg(
            F.min(F.when(has_passed, F.col("event_id"))).alias("redeemed_by"),
            F.min(F.when(has_passed, F.col("ts"))).alias("redeemed_at"),
            F.count_if(F.col("outcome") == "wrong").alias("wrong_replies"),
        )
    )
    return (
        issued_tokens.select("token", "issued_at")
        .join(outcomes, "token", "left")
        .fillna({"wrong_replies": 0})
    )


def _is_within_lifetime(lifetime: timedelta) -> Column:
    return F.col("ts").between(
        F.col("issued_at"), shift_timestamp("issued_at", lifetime)
    )
