"""Operators that apply batches of create, update and delete commands to the users table.

Each ``classify_*`` function assigns an ``outcome`` to the commands. The matching insert, update or delete function
takes the accepted commands and returns the updated table. Password hashes are precomputed and only ever copied.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnflow.functions.ids import uuid_for
from txnflow.functions.json_text import JsonSchema
from txnflow.operators.skew import top_n_per_key, join_lookup

CREATE = "POST /users"
UPDATE_ROUTE = "PUT /users"
DELETE = "DELETE /users"

USER_BODY_SCHEMA = JsonSchema(
    "email string, firstName string, lastName string, role string, passwordHash string"
)
PROFILE_FIELDS = {
    "email": "email",
    "first_name": "firstName",
    "last_name": "lastName",
    "role": "role",
}
ARRIVAL_ORDER = ("received_at", "request_id")


def public_users(users: DataFrame) -> DataFrame:
    """Select the public user columns, excluding the password hash."""
    return users.select("id", *PROFILE_FIELDS)


def filter_by_keys(rows: DataFrame, key_column: str, keys: DataFrame) -> DataFrame:
    """Semi-join ``rows`` on ``key_column`` to the single-column DataFrame ``keys``, which may contain duplicates."""
    return rows.join(keys.toDF(key_column).distinct(), key_column, "left_semi").select(
        rows.columns
    )


def parse_commands(requests: DataFrame, routes: Sequence[str]) -> DataFrame:
    """Parse the requests on ``routes`` into commands, with any body validation error in ``fault``."""
    route, body = F.col("route"), F.col("fields")
    fields = {
        column: body[name]
        for column, name in {
            **PROFILE_FIELDS,
            "hashed_password": "passwordHash",
        }.items()
    }
    missing_field = F.concat(*PROFILE_FIELDS).isNull() | (
        (route == CREATE) & F.isnull("hashed_password")
    )
    error = (
        F.when(route == DELETE, None)
        .when(body.isNull(), "malformed")
        .when(missing_field, "missing_field")
    )
    return (
        requests.filter(route.isin(*routes))
        .withColumn("fields", USER_BODY_SCHEMA.parse("body"))
        .withColumns(fields)
        .select(*ARRIVAL_ORDER, "route", "target_id", *fields, error.alias("fault"))
    )


def new_user_id() -> Column:
    """Return a deterministic user ID for a create command."""
    return uuid_for(
        F.unix_micros("received_at").alias("received_at"), "request_id", "email"
    )


def classify_creates(users: DataFrame, commands: DataFrame) -> DataFrame:
    """Add ``outcome`` and ``user_id``. Only the first valid command for each unused email creates a user."""
    first_per_email = top_n_per_key(
        commands.filter(F.isnull("fault")), ["email"], ARRIVAL_ORDER
    )
    created = first_per_email.join(users, "email", "left_anti").select(
        "request_id", new_user_id().alias("user_id")
    )
    outcome = F.coalesce(
        "fault", F.when(F.isnull("user_id"), "email_taken").otherwise("created")
    )
    return commands.join(created, "request_id", "left").withColumn("outcome", outcome)


def insert_users(users: DataFrame, created: DataFrame) -> DataFrame:
    """Return ``users`` with one new active user per command in ``created``."""
    new_rows = created.withColumns(
        {
            "id": new_user_id(),
            "is_active": F.lit(True),
            "created_at": F.col("received_at"),
        }
    )
    return users.unionByName(new_rows.select(users.columns))


def classify_updates(users: DataFrame, commands: DataFrame) -> DataFrame:
    """Add ``outcome``, checking email uniqueness against the pre-batch snapshot of the table.

    An unused email is assigned to the target user of the first valid command that requests it. An email released
    within the batch still counts as taken; ``user_replay`` processes commands strictly sequentially.
    """
    target = F.col("target_id")
    existing = users.select(F.col("id").alias("target_id"), F.lit(True).alias("found"))
    email_owners = users.groupBy("email").agg(
        F.min("id").alias("first_holder"), F.max("id").alias("last_holder")
    )
    rejection_reason = F.coalesce(
        F.when(F.isnull("found"), "not_found"),
        "fault",
        F.when(
            (F.col("first_holder") != target) | (F.col("last_holder") != target),
            "email_taken",
        ),
    )
    checked = join_lookup(
        join_lookup(commands, existing, ["target_id"], "left"),
        email_owners,
        ["email"],
        "left",
    )
    checked = checked.withColumn("refusal", rejection_reason)
    first_per_email = top_n_per_key(
        checked.filter(F.isnull("refusal")), ["email"], ARRIVAL_ORDER
    )
    outcome = F.coalesce(
        "refusal", F.when(F.col("winner") == target, "applied").otherwise("email_taken")
    )
    joined = join_lookup(
        checked,
        first_per_email.select("email", target.alias("winner")),
        ["email"],
        "left",
    )
    return joined.select(*commands.columns, outcome.alias("outcome"))


def update_users(users: DataFrame, applied: DataFrame) -> DataFrame:
    """Return ``users`` updated with each user's latest profile and latest non-empty password hash in ``applied``."""
    arrival_order = F.struct(*ARRIVAL_ORDER)
    latest = applied.groupBy(F.col("target_id").alias("id")).agg(
        F.max_by(F.struct(*PROFILE_FIELDS), arrival_order).alias("profile"),
        F.max_by(
            "hashed_password", F.when(F.col("hashed_password") != "", arrival_order)
        ).alias("new_hash"),
    )
    updates = {
        column: F.coalesce(f"profile.{column}", column) for column in PROFILE_FIELDS
    }
    updates["hashed_password"] = F.coalesce("new_hash", "hashed_password")
    return users.join(latest, "id", "left").withColumns(updates).select(users.columns)


def classify_deletes(
    rows: DataFrame, commands: DataFrame, foreign_keys: DataFrame
) -> DataFrame:
    """Return one row per ``target_id`` with its ``requests`` and ``referrers`` counts and its ``outcome``.

    ``foreign_keys`` must have a single column. Deletes do not cascade, so a referenced row is ``blocked``.
    """
    targets = (
        commands.filter(F.isnotnull("target_id"))
        .groupBy("target_id")
        .agg(F.count("*").alias("requests"))
    )
    reference_counts = (
        foreign_keys.toDF("target_id")
        .groupBy("target_id")
        .agg(F.count("*").alias("referrers"))
    )
    existing = rows.select(F.col("id").alias("target_id"), F.lit(True).alias("found"))
    outcome = (
        F.when(F.isnull("found"), "not_found")
        .when(F.isnotnull("referrers"), "blocked")
        .otherwise("deleted")
    )
    return (
        targets.join(reference_counts, "target_id", "left")
        .join(existing, "target_id", "left")
        .select(
            "target_id",
            "requests",
            F.zeroifnull("referrers").alias("referrers"),
            outcome.alias("outcome"),
        )
    )


def delete_rows(rows: DataFrame, deleted: DataFrame) -> DataFrame:
    """Return the rows whose ``id`` does not match a ``target_id`` in ``deleted``."""
    return rows.join(deleted.select(F.col("target_id").alias("id")), "id", "left_anti")
