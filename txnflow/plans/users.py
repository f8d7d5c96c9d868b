"""Queries on the users table and the commands that change it."""

from pyspark.sql import DataFrame, SparkSession

from txnflow.jobs import users as jobs
from txnflow.jobs.lookups import store_users, get_bucketed_users_table
from txnflow.operators.logins import filter_login_attempts
from txnflow.operators.users import filter_by_keys, public_users
from txnflow.sources.catalog import API_REQUESTS, AUTH_EVENTS, USERS
from txnflow.sources.store import Store


def user_create_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of each user creation request."""
    output = Store.scratch(spark)
    jobs.create_users(Store(spark, data_dir), output)
    return _read_command_outcomes(output).select(
        "request_id", "email", "outcome", "user_id"
    )


def user_update_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users table after applying a batch of updates."""
    output = Store.scratch(spark)
    jobs.update_users(Store(spark, data_dir), output)
    return output.read(USERS)


def user_delete_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome for each user targeted by a delete request."""
    output = Store.scratch(spark)
    jobs.delete_users(Store(spark, data_dir), output)
    return output.read(jobs.DELETIONS).union(output.read(jobs.REFUSED_DELETIONS))


def user_command_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all create, update and delete commands in order and return the outcome of each."""
    output = Store.scratch(spark)
    jobs.replay_user_commands(Store(spark, data_dir), output)
    return _read_command_outcomes(output).select("request_id", "route", "outcome")


def public_user_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all users without their password hashes."""
    output = Store.scratch(spark)
    jobs.export_public_users(Store(spark, data_dir), output)
    return output.read(jobs.PUBLIC_USERS)


def user_lookup_by_email(
    spark: SparkSession, data_dir: str, *, column: str = "email"
) -> DataFrame:
    """Look up users by the emails in login attempts, or by API request target ids if ``column`` is ``id``."""
    store = Store(spark, data_dir)
    if column == "email":
        keys = filter_login_attempts(store.read(AUTH_EVENTS)).select("email")
    elif column == "id":
        keys = store.read(API_REQUESTS).select("target_id")
    else:
        raise ValueError(f"users are looked up by email or id, not by {column}")
    return filter_by_keys(public_users(store.read(USERS)), column, keys)


def stored_user_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up users by the emails in login attempts, using a table bucketed by email."""
    source = Store(spark, data_dir)
    output = Store.scratch(spark)
    store_users(source, output)
    return get_bucketed_users_table(output, "email").matching(
        filter_login_attempts(source.read(AUTH_EVENTS)).select("email")
    )


def _read_command_outcomes(output: Store) -> DataFrame:
    return output.read(jobs.APPLIED_COMMANDS).union(output.read(jobs.REFUSED_COMMANDS))
