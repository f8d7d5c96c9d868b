"""Jobs that apply commands to the users table. Each writes the updated table and the outcome of every command."""

from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnflow.operators import user_replay, users
from txnflow.sources.caching import cached
from txnflow.sources.catalog import API_REQUESTS, MESSAGES, USERS
from txnflow.sources.concurrency import concurrently
from txnflow.sources.scratch import scratch_scope
from txnflow.sources.store import Store
from txnflow.sources.table import Table

# These tables omit request bodies and password hashes, so they are safe to show to whoever sent the commands.
APPLIED_COMMANDS = Table(
    "user_commands_applied",
    "request_id bigint, route string, user_id string, email string, outcome string",
    key=("request_id",),
)
REFUSED_COMMANDS = replace(APPLIED_COMMANDS, name="user_commands_refused")
DELETIONS = Table(
    "user_deletions",
    "target_id string, requests bigint, messages bigint, outcome string",
    key=("target_id",),
)
REFUSED_DELETIONS = replace(DELETIONS, name="user_deletions_refused")
PUBLIC_USERS = Table(
    "public_users",
    "id string, email string, first_name string, last_name string, role string",
    key=("id",),
)


def create_users(source: Store, output: Store) -> None:
    """Insert a batch of new users, rejecting incomplete commands and duplicate emails."""
    users_df = source.read(USERS)
    commands = users.parse_commands(source.read(API_REQUESTS), [users.CREATE])
    with cached(users.classify_creates(users_df, commands)) as outcomes:
        _write(output, outcomes, "created", partial(users.insert_users, users_df))


def update_users(source: Store, output: Store) -> None:
    """Merge a batch of updates into the users table, keeping each password hash unless a new one is provided."""
    users_df = source.read(USERS)
    commands = users.parse_commands(source.read(API_REQUESTS), [users.UPDATE_ROUTE])
    with cached(
        users.classify_updates(users_df, commands).withColumn(
            "user_id", F.col("target_id")
        )
    ) as outcomes:
        _write(output, outcomes, "applied", partial(users.update_users, users_df))


def delete_users(source: Store, output: Store) -> None:
    """Delete a batch of users, rejecting deletes of users still referenced as the sender of a chat message."""
    users_df = source.read(USERS)
    commands = source.read(API_REQUESTS).filter(F.col("route") == users.DELETE)
    targets = users.classify_deletes(
        users_df, commands, source.read(MESSAGES).select("sender")
    )
    with cached(targets.withColumnRenamed("referrers", "messages")) as outcomes:
        _write(
            output,
            outcomes,
            "deleted",
            partial(users.delete_rows, users_df),
            DELETIONS,
            REFUSED_DELETIONS,
        )


@scratch_scope()
def replay_user_commands(source: Store, output: Store) -> None:
    """Apply a mixed batch of creates, updates and deletes with the same outcomes as sequential execution."""
    users_df = source.read(USERS)
    commands = users.parse_commands(
        source.read(API_REQUESTS), [users.CREATE, users.UPDATE_ROUTE, users.DELETE]
    )
    classified_commands = user_replay.classify_commands(
        users_df, commands, source.read(MESSAGES).select("sender")
    )
    user_id = F.when(F.col("route") != users.CREATE, F.col("target_id")).when(
        F.col("outcome") == "applied", users.new_user_id()
    )
    with cached(classified_commands.withColumn("user_id", user_id)) as outcomes:
        _write(
            output, outcomes, "applied", partial(user_replay.apply_commands, users_df)
        )


def export_public_users(source: Store, output: Store) -> None:
    """Write all users without their password hashes."""
    output.replace(PUBLIC_USERS, users.public_users(source.read(USERS)))


def _write(
    output: Store,
    outcomes: DataFrame,
    success_outcome: str,
    apply_commands: Callable[[DataFrame], DataFrame],
    applied_table: Table = APPLIED_COMMANDS,
    rejected_table: Table = REFUSED_COMMANDS,
) -> None:
    """Split commands into applied and rejected tables by ``success_outcome``, then write the updated users table."""
    succeeded = F.col("outcome") == success_outcome
    with concurrently(output.spark) as submit:
        submit(output.replace, rejected_table, outcomes.filter(~succeeded))
        submit(output.replace, applied_table, outcomes.filter(succeeded))
    # Write users last: if the job overwrites its own input, outcomes recomputed afterwards would differ.
    output.replace(USERS, apply_commands(outcomes.filter(succeeded)))
