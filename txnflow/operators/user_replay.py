"""Validate and apply batches of mixed user commands as if they ran sequentially.

Only ``email_taken`` depends on the outcomes of earlier commands. The other rejections are resolved with joins, and
the remaining commands are passed to ``disputes`` as a sequence of email claims.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnflow.operators.disputes import find_rejected_claims
from txnflow.operators.ordering import SEQUENCE, with_sequence
from txnflow.operators.skew import join_lookup
from txnflow.operators.users import (
    ARRIVAL_ORDER,
    CREATE,
    DELETE,
    UPDATE_ROUTE,
    delete_rows,
    insert_users,
    filter_by_keys,
    new_user_id,
    update_users,
)
from txnflow.sources.scratch import materialized

_INITIAL_STATE_ORDER = -1


def classify_commands(
    users: DataFrame, commands: DataFrame, referenced_ids: DataFrame
) -> DataFrame:
    """Add ``outcome``: ``not_found``, ``blocked``, ``invalid``, ``email_taken`` or ``applied``.

    ``referenced_ids`` has one column, the ids of users who cannot be deleted.
    """
    validated = materialized(
        _with_rejections(users, with_sequence(commands, ARRIVAL_ORDER), referenced_ids)
    )
    rejected_claims = find_rejected_claims(
        _build_email_claims(users, validated.filter(F.isnull("refusal")))
    )
    email_conflicts = rejected_claims.withColumn("conflict", F.lit("email_taken"))
    outcome = F.coalesce("refusal", "conflict", F.lit("applied"))
    return validated.join(email_conflicts, SEQUENCE, "left").select(
        *commands.columns, outcome.alias("outcome")
    )


def apply_commands(users: DataFrame, applied: DataFrame) -> DataFrame:
    """Return ``users`` after the ``applied`` commands. Assumes no command targets a user created in the same batch."""
    route = F.col("route")
    remaining_users = delete_rows(
        update_users(users, applied.filter(route == UPDATE_ROUTE)),
        applied.filter(route == DELETE),
    )
    return insert_users(remaining_users, applied.filter(route == CREATE))


def _with_rejections(
    users: DataFrame, commands: DataFrame, referenced_ids: DataFrame
) -> DataFrame:
    """Add ``refusal`` for rejections that need no replay. An unreferenced user is not found after their first delete."""
    route = F.col("route")
    first_deletes = (
        commands.filter(route == DELETE)
        .groupBy("target_id")
        .agg(F.min(SEQUENCE).alias("first_delete"))
    )
    targets = (
        users.select(F.col("id").alias("target_id"), F.lit(True).alias("found"))
        .join(
            referenced_ids.toDF("target_id")
            .distinct()
            .withColumn("referred", F.lit(True)),
            "target_id",
            "left",
        )
        .join(first_deletes, "target_id", "left")
    )
    is_missing = F.isnull("found") | (
        F.isnull("referred") & (F.col(SEQUENCE) > F.col("first_delete"))
    )
    rejection_reason = (
        F.when((route != CREATE) & is_missing, "not_found")
        .when((route == DELETE) & F.col("referred"), "blocked")
        .when(F.isnotnull("fault"), "invalid")
    )
    return join_lookup(commands, targets, ["target_id"], "left").select(
        *commands.columns, rejection_reason.alias("refusal")
    )


def _build_email_claims(users: DataFrame, commands: DataFrame) -> DataFrame:
    """Convert commands to email claims, with a null email for deletes. Existing owners' claims precede all commands."""
    user_id = F.when(F.col("route") == CREATE, new_user_id()).otherwise(
        F.col("target_id")
    )
    email = F.when(F.col("route") != DELETE, F.col("email"))
    claims = commands.select(SEQUENCE, user_id.alias("user"), email.alias("email"))
    existing_claims = filter_by_keys(users, "email", claims.select("email")).select(
        F.lit(_INITIAL_STATE_ORDER), "id", "email"
    )
    return claims.union(existing_claims)
