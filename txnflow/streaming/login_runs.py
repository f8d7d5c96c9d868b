"""Incremental tracking of failed login streaks that handles late events without scanning earlier history.

A streak can span any length of time, so its earlier attempts may be anywhere in the history. To avoid
scanning for them, each stored attempt records how many consecutive failures preceded it, and each email whose
latest attempt failed records its current streak length. A new attempt takes its initial count from the next
stored attempt or, if there is none, from its email's open streak.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnflow.operators.logins import with_prior_failures
from txnflow.operators.skew import top_n_per_key, join_lookup
from txnflow.sources.parquet import prefilter_by_keys
from txnflow.sources.period import FOREVER
from txnflow.sources.scratch import materialized
from txnflow.sources.snapshots import read_latest_rows, record_changes
from txnflow.sources.store import Store
from txnflow.sources.table import Table
from txnflow.streaming.arrivals import MicroBatchBounds, record_diff

LOGIN_HISTORY = Table(
    "login_history",
    "event_id bigint, ts timestamp, email string, password_ok boolean, failures_before bigint",
    key=("event_id",),
    dated_by="ts",
)
OPEN_RUNS = Table(
    "open_login_runs",
    "email string, failures bigint",
    key=("email",),
    sought_by="email",
)


def count_consecutive_failures(
    output: Store, batch_bounds: MicroBatchBounds, length: int, batch_id: int
) -> DataFrame:
    """Store the new attempts and return them, plus later attempts for the same emails, with ``failures_before``.

    Counts are capped at ``length``, so a late attempt updates only the few rows that follow it.
    """
    stored_attempts = batch_bounds.stored(LOGIN_HISTORY, after=FOREVER)
    next_attempts = top_n_per_key(
        stored_attempts, ["email"], ["ts", "event_id"]
    ).select("email", "failures_before")
    open_streaks = batch_bounds.with_extent(
        prefilter_by_keys(
            read_latest_rows(output, OPEN_RUNS), "email", batch_bounds.few_keys()
        )
    )
    initial_counts = open_streaks.join(next_attempts, "email", "full").selectExpr(
        "email", "coalesce(failures_before, failures) AS carried"
    )
    partial_counts = with_prior_failures(batch_bounds.together_with(stored_attempts))
    failure_count = F.col("failures_before") + F.when(
        F.col("run") == 0, F.zeroifnull("carried")
    ).otherwise(0)
    updated_attempts = materialized(
        join_lookup(partial_counts, initial_counts, ["email"], "left")
        .withColumn("failures_before", F.least(failure_count, F.lit(length)))
        .select(LOGIN_HISTORY.columns)
    )
    # Write the history first: once it is written, a retry reads its counts from there.
    record_diff(output, LOGIN_HISTORY, stored_attempts, updated_attempts, batch_id)
    latest_attempts = top_n_per_key(
        updated_attempts, ["email"], [F.desc("ts"), F.desc("event_id")]
    )
    streak_updates = latest_attempts.withColumn(
        "failures", F.col("failures_before") + 1
    )
    record_changes(
        output, OPEN_RUNS, streak_updates, batch_id, removed=F.col("password_ok")
    )
    return updated_attempts
