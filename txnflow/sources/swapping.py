"""Replace Parquet directories by staging new data and swapping it in.

Spark's overwrite mode deletes before it writes, so a job cannot read the table it overwrites, and a failure
loses the data. This module writes the new directory first and keeps the old one in ``<table>.archive``.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from txnflow.sources import parquet
from txnflow.sources.files import Folder, TemporaryFolder
from txnflow.sources.table import Table

STAGED_TABLE_SUFFIX = ".next"
STAGED_DAYS_SUFFIX = ".next_days"
ARCHIVE_SUFFIX = ".archive"


@contextmanager
def drafted(spark: SparkSession, location: str) -> Iterator[Folder]:
    """Yield a hidden temporary directory, then move it atomically to ``location`` on success or delete it on error."""
    temp_dir = TemporaryFolder(spark, location.rpartition("/")[0] or ".", hidden=True)
    try:
        yield temp_dir
        temp_dir.move_to(location)
    finally:
        temp_dir.remove()


def write_atomically(
    df: DataFrame, table: Table, location: str, day_partitions: Sequence[str] = ()
) -> None:
    """Write ``df`` to ``location`` atomically. Directories for ``day_partitions`` are created even if empty."""
    with drafted(df.sparkSession, location) as temp_dir:
        for partition in day_partitions:
            temp_dir.child(partition).create()
        parquet.add_files(df, table, temp_dir.location)


def swap_in_staged(spark: SparkSession, location: str) -> None:
    """Swap in the staged table or day partitions, if any. Calling this again completes an interrupted swap."""
    if (staged_table := Folder(spark, location + STAGED_TABLE_SUFFIX)).exists():
        archive(spark, location)
        staged_table.move_to(location)
    if (staged_days := Folder(spark, location + STAGED_DAYS_SUFFIX)).exists():
        for partition in parquet.list_day_partition_names(spark, staged_days.location):
            archive(spark, location, f"/{partition}")
            if staged_days.child(partition).names():
                staged_days.child(partition).move_to(f"{location}/{partition}")
        archive(spark, location, STAGED_DAYS_SUFFIX)


def archive(spark: SparkSession, location: str, suffix: str = "") -> None:
    """Move the directory ``location + suffix``, if it exists, to the table's archive, where it is kept indefinitely."""
    if (folder := Folder(spark, location + suffix)).exists():
        folder.move_to(
            f"{location}{ARCHIVE_SUFFIX}/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}{suffix}"
        )
