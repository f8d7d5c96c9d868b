"""A job's input or output store: a directory of named, plain Parquet tables with one row per key."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from contextlib import nullcontext
from dataclasses import dataclass, field
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnflow.sources import jdbc, parquet, swapping
from txnflow.sources.caching import cached
from txnflow.sources.files import Folder
from txnflow.sources.literals import create_literal_df
from txnflow.sources.period import Period
from txnflow.sources.scratch import create_scratch_folder
from txnflow.sources.table import CHANGELOG_SUFFIX, LEDGER_SUFFIX, Table

BATCH_BYTES = 256 << 30
PUBLISH_AFTER = timedelta(minutes=1)


@dataclass(frozen=True)
class Store:
    """Tables stored at ``<root>/<name>.parquet``. All writes are idempotent.

    Attributes:
        root: Root directory on any Hadoop-compatible file system.
        locations: Location overrides by table name. An input may be a ``jdbc:`` URL, and
            topics may be at ``kafka://<bootstrap servers>``.
        batch_bytes: Maximum bytes of backlog that a stream reads per micro-batch.
        publish_after: Delay after a micro-batch before a running stream starts publishing the tables it changed.
        patience: Stall timeout. If set, streams writing to this store are monitored for stalls.
    """

    spark: SparkSession
    root: str
    locations: Mapping[str, str] = field(default_factory=dict)
    batch_bytes: int = BATCH_BYTES
    publish_after: timedelta = PUBLISH_AFTER
    patience: timedelta | None = None

    @classmethod
    def scratch(cls, spark: SparkSession) -> Store:
        """Create an empty store on shared storage that lasts until its scratch scope or the application ends."""
        return cls(spark, create_scratch_folder(spark))

    def location(self, table: Table) -> str:
        """Return the location of ``table``, whether or not it exists yet."""
        return (
            self.locations.get(table.name, f"{self.root}/{table.name}.parquet").rstrip(
                "/"
            )
            + table.suffix
        )

    def has(self, table: Table) -> bool:
        """Return whether ``table`` exists in this store, even if it is empty."""
        return (
            self.location(table).startswith(jdbc.JDBC_SCHEME)
            or self._files(table).exists()
        )

    def read(self, table: Table, period: Period | None = None) -> DataFrame:
        """Read ``table``. If ``period`` is given, filter to it and scan only the matching day partitions."""
        location = self.location(table)
        if location.startswith(jdbc.JDBC_SCHEME):
            df = jdbc.read(self.spark, table, location)
            return df.filter(period.holds(table.dated_by)) if period else df
        return parquet.scan(
            self.spark, table, self._files(table).location, period
        ).select(table.columns)

    def read_if_any(self, table: Table, period: Period | None = None) -> DataFrame:
        """Like ``read``, but return an empty DataFrame if the table does not exist yet."""
        return self.read(table, period) if self.has(table) else self.empty(table)

    def read_near(self, table: Table, df: DataFrame) -> DataFrame:
        """Read the part of ``table`` that may share keys with ``df``, pruning by time range or key range."""
        if table.dated_by:
            return self.read(table, Period.of(df, table.dated_by))
        key_col = table.key[-1]
        min_key, max_key = df.agg(F.min(key_col), F.max(key_col)).first()
        return self.read(table).filter(F.col(key_col).between(min_key, max_key))

    def unseen(self, table: Table, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose key is not already in ``table``."""
        if not self.has(table):
            return df
        existing_keys_df = self.read_near(table, df).select(*table.key).distinct()
        return df.join(existing_keys_df, list(table.key), "left_anti").select(
            df.columns
        )

    def empty(self, table: Table) -> DataFrame:
        """Return an empty DataFrame with the table's schema, built so the optimizer can eliminate joins with it."""
        return create_literal_df(self.spark, [], table.schema)

    def stream(self, table: Table) -> DataFrame:
        """Read an append-only table as a stream that picks up new files."""
        if any(
            Folder(self.spark, self.location(table) + suffix).exists()
            for suffix in (LEDGER_SUFFIX, CHANGELOG_SUFFIX)
        ):
            raise ValueError(
                f"the rows of {table.name} change, so only a ledger of them can be followed"
            )
        return parquet.follow(
            self.spark, table, self.location(table), self.batch_bytes
        ).select(table.columns)

    def append(self, table: Table, df: DataFrame) -> None:
        """Append the rows of ``df`` whose key is not already in the table. ``df`` must have one row per key.

        A retry therefore completes an interrupted write, and redelivered input creates no duplicates.
        """
        swapping.swap_in_staged(self.spark, self.location(table))
        df = table.shape(df)
        with cached(df) if self.has(table) else nullcontext():
            parquet.add_files(self.unseen(table, df), table, self.location(table))

    def append_batch(self, table: Table, df: DataFrame, batch_id: int) -> None:
        """Atomically append a micro-batch under ``batch_id``. A replayed batch is evaluated but not written again."""
        batch_table = table.of_batch(batch_id)
        if self.has(batch_table):
            df.write.format("noop").mode("append").save()
        else:
            swapping.write_atomically(
                batch_table.shape(df), batch_table, self.location(batch_table)
            )

    def last_batch(self, table: Table) -> int:
        """Return the highest batch ID written by ``append_batch``, or -1 if there is none."""
        name_parts = (
            name.partition("batch=")
            for name in Folder(self.spark, self.location(table)).names()
        )
        return max(
            (int(batch_id) for _, _, batch_id in name_parts if batch_id), default=-1
        )

    def replace(
        self, table: Table, df: DataFrame, day_partitions: Sequence[str] = ()
    ) -> None:
        """Overwrite the table, or only its ``day_partitions``, with ``df`` and archive the old data.

        ``df`` may be derived from the table being overwritten.
        """
        location = self.location(table)
        swapping.swap_in_staged(self.spark, location)
        staged_location = location + (
            swapping.STAGED_DAYS_SUFFIX
            if day_partitions
            else swapping.STAGED_TABLE_SUFFIX
        )
        swapping.write_atomically(
            table.shape(df), table, staged_location, day_partitions
        )
        swapping.swap_in_staged(self.spark, location)

    def expire(self, table: Table, retention_period: Period) -> None:
        """Archive the day partitions outside ``retention_period``. Rows with a null timestamp are retained."""
        for partition in parquet.list_day_partition_names(
            self.spark, self.location(table)
        ):
            if not retention_period.touches_folder(partition):
                swapping.archive(self.spark, self.location(table), f"/{partition}")

    def _files(self, table: Table) -> Folder:
        """Return the table's directory, or its staged replacement if a swap was interrupted."""
        staged_dir = Folder(
            self.spark, self.location(table) + swapping.STAGED_TABLE_SUFFIX
        )
        return (
            staged_dir
            if staged_dir.exists()
            else Folder(self.spark, self.location(table))
        )
