"""Changelogs and snapshots for tables updated by a stream.

Parquet has no ``MERGE``, so a stream appends each micro-batch's changed rows to a changelog table,
``<table>.changes``, under Spark's batch ID. A batch job takes the latest row per key and publishes the snapshot.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnflow.operators.skew import top_n_per_key
from txnflow.sources import parquet, swapping
from txnflow.sources.period import Period
from txnflow.sources.store import Store
from txnflow.sources.table import CHANGELOG_SUFFIX, Table


def apply_upserts(
    target_df: DataFrame,
    changes_df: DataFrame,
    key_cols: Sequence[str],
    removed: Column | bool = False,
) -> DataFrame:
    """Upsert ``changes_df`` (one row per key) into ``target_df``, deleting the keys where ``removed`` is true."""
    unchanged_df = target_df.join(changes_df, list(key_cols), "left_anti").select(
        target_df.columns
    )
    return unchanged_df.union(
        changes_df.filter(~F.lit(removed)).select(target_df.columns)
    )


def record_changes(
    output: Store,
    table: Table,
    changes_df: DataFrame,
    batch_id: int,
    removed: Column | bool = False,
) -> None:
    """Append a batch's upserts and deletes (one per key) to the changelog, or create ``table`` from them if missing."""
    if output.has(table):
        output.append_batch(
            _get_changelog_table(table),
            changes_df.withColumn("row_removed", F.lit(removed)),
            batch_id,
        )
    else:
        output.replace(table, changes_df.filter(~F.lit(removed)))


def get_next_change_batch_id(output: Store, table: Table) -> int:
    """Return a batch ID greater than those of all pending changes, for use by non-streaming writers."""
    return output.last_batch(_get_changelog_table(table)) + 1


def read_latest_rows(
    store: Store, table: Table, period: Period | None = None
) -> DataFrame:
    """Read ``table`` with its pending changes applied, optionally restricted to ``period``."""
    snapshot_df = store.read_if_any(table, period)
    if not store.has(_get_changelog_table(table)):
        return snapshot_df
    changes_df = store.read(_get_changelog_table(table), period)
    if table.least_wins:
        matched_df = snapshot_df.join(
            changes_df, list(table.key), "left_semi"
        ).withColumn("row_removed", F.lit(False))
        changes_df = changes_df.unionByName(matched_df, allowMissingColumns=True)
    latest_df = top_n_per_key(
        changes_df, table.key, [*table.least_wins, F.desc("batch")]
    )
    return apply_upserts(
        snapshot_df, latest_df, table.key, removed=F.col("row_removed")
    )


def publish_snapshot(output: Store, table: Table) -> None:
    """Overwrite the table with the result of ``read_latest_rows`` and archive its changelog.

    For a day-partitioned table, only the partitions with changes are rewritten.
    """
    location = output.location(table)
    changelog = _get_changelog_table(table)
    swapping.swap_in_staged(output.spark, location)
    if not output.has(changelog):
        return
    if not output.read(changelog).isEmpty():
        changed_days = parquet.list_day_partition_names(
            output.spark, location
        ) and parquet.list_day_partition_names(output.spark, output.location(changelog))
        output.replace(
            table,
            read_latest_rows(
                output, table, Period.of_folders(changed_days) if changed_days else None
            ),
            changed_days,
        )
    swapping.archive(output.spark, location, CHANGELOG_SUFFIX)


def _get_changelog_table(table: Table) -> Table:
    return replace(
        table,
        schema=f"{table.schema}, row_removed boolean, batch bigint",
        suffix=table.suffix + CHANGELOG_SUFFIX,
    )
