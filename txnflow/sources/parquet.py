"""Read and write a table's Parquet files."""

import re
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnflow.functions.times import utc_day
from txnflow.sources.files import Folder
from txnflow.sources.period import Period
from txnflow.sources.table import DAY_PARTITION_COLUMN, Table

# Maximum number of keys to push down as a scan filter. More would cause false positives in most Bloom filters.
FILTER_KEYS = 256
_FALSE_POSITIVES = 1e-4


def scan(
    spark: SparkSession, table: Table, location: str, period: Period | None = None
) -> DataFrame:
    """Read the table at ``location``, including its partition columns.

    Day partitions outside ``period`` are pruned before file listing, so the cost does not grow with table history.
    """
    paths = [location]
    if period:
        day_paths = _list_day_partition_paths(spark, location)
        paths = [
            day_path
            for day_path in day_paths
            if period.touches_folder(day_path.rpartition("/")[2])
        ] or day_paths[:1]
    options = {} if paths == [location] else {"basePath": location}
    df = spark.read.schema(table.stored_struct()).options(**options).parquet(*paths)
    return df.filter(period.holds(table.dated_by)) if period else df


def list_day_partition_names(spark: SparkSession, location: str) -> list[str]:
    """Return the sorted, distinct names of the day partition directories under ``location``."""
    names = {
        path.rpartition("/")[2] for path in _list_day_partition_paths(spark, location)
    }
    return sorted(name for name in names if name.startswith(f"{DAY_PARTITION_COLUMN}="))


def _list_day_partition_paths(spark: SparkSession, path: str) -> list[str]:
    """Recursively list the day partitions under ``path``, falling back to ``path`` itself if it is unpartitioned."""
    if path.rpartition("/")[2].startswith(f"{DAY_PARTITION_COLUMN}="):
        return [path]
    subdirs = [
        f"{path}/{name}"
        for name in Folder(spark, path).names()
        if re.match(r"[a-z]\w*=", name)
    ]
    return [
        day_path
        for subdir in subdirs
        for day_path in _list_day_partition_paths(spark, subdir)
    ] or [path]


def follow(
    spark: SparkSession, table: Table, location: str, batch_bytes: int
) -> DataFrame:
    """Stream existing and new files at ``location``, including their partition columns."""
    if Folder(spark, location).is_file():
        # The file stream source requires a directory or a glob, so express a single file as a glob.
        parent, slash, name = location.rpartition("/")
        location = parent + slash + "{" + re.sub(r"([^\w.-])", r"\\\1", name) + "}"
    reader = spark.readStream.schema(table.stored_struct())
    return reader.option("maxBytesPerTrigger", batch_bytes).parquet(location)


def add_files(rows: DataFrame, table: Table, location: str) -> None:
    """Append ``rows`` as new Parquet files at ``location``.

    Day-partitioned tables are rebalanced to avoid one small file per task and partition, and to spread skewed
    days over several tasks. Rows are sorted by timestamp so that min/max statistics can skip row groups.
    """
    partition_cols = [field.name for field in table.partition_fields]
    if table.dated_by:
        rows = rows.withColumn(DAY_PARTITION_COLUMN, utc_day(table.dated_by))
        rows = rows.hint("rebalance", *partition_cols).sortWithinPartitions(
            *partition_cols, table.dated_by
        )
    # A killed write leaves completed task output under its attempt ID. Use a random ID so that a later
    # write does not commit that stale output along with its own.
    writer = rows.write.option(
        "mapreduce.job.application.attempt.id", 1 + secrets.randbelow(2**30)
    )
    if table.sought_by:
        writer = writer.options(**get_bloom_filter_options(table.sought_by))
    writer.partitionBy(*partition_cols).parquet(location, mode="append")


def get_bloom_filter_options(column: str) -> dict[str, str]:
    """Return the writer options for an adaptively sized Bloom filter on ``column`` in each row group."""
    options = {
        f"enabled#{column}": True,
        f"fpp#{column}": _FALSE_POSITIVES,
        "adaptive.enabled": True,
    }
    return {
        f"parquet.bloom.filter.{name}": str(value).lower()
        for name, value in options.items()
    }


def few_keys(keys: DataFrame) -> list | None:
    """Collect the distinct non-null values of single-column ``keys``, or return None if over ``FILTER_KEYS``."""
    key_rows = keys.dropna().distinct().limit(FILTER_KEYS + 1).collect()
    return [key for (key,) in key_rows] if len(key_rows) <= FILTER_KEYS else None


def prefilter_by_keys(rows: DataFrame, column: str, keys: list | None) -> DataFrame:
    """Filter ``rows`` by the result of ``few_keys`` to skip row groups before a join. No-op if ``keys`` is None."""
    return rows if keys is None else rows.filter(F.col(column).isin(keys))
