"""Read raw log files into a DataFrame of numbered lines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnflow.operators.ordering import SEQUENCE, with_running_aggregates
from txnflow.sources.files import Folder
from txnflow.sources.literals import create_literal_df
from txnflow.sources.scratch import materialized


def read_log_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read all files under ``base_dir`` recursively, returning each line with its relative path and 1-based number."""
    return with_line_numbers(
        spark.read.text(base_dir, recursiveFileLookup=True), base_dir
    ).drop("bytes_before")


def with_line_numbers(text_df: DataFrame, base_dir: str) -> DataFrame:
    """Return each line from a text reader with its path relative to ``base_dir``, line number and byte offset.

    Large files are read in parallel splits. Line order is preserved within a split, and each split's
    line numbers are offset by the line count of the preceding splits.
    """
    lines_df = text_df.select(
        relative_path(
            text_df.sparkSession, F.col("_metadata.file_path"), base_dir
        ).alias("file_path"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias(SEQUENCE),
        F.col("value").alias("line"),
    )
    sums = {"before": F.lit(1), "bytes_before": F.octet_length("line") + 1}
    offsets_df = with_running_aggregates(
        materialized(lines_df), ["file_path"], block=F.col("split"), sums=sums
    )
    return offsets_df.select(
        "file_path", (F.col("before") + 1).alias("line_no"), "line", "bytes_before"
    )


def list_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Return the URI, size and modification time of each file matching ``pattern``, without opening it."""
    if not Folder(spark, pattern).matches_any():
        return create_literal_df(
            spark, [], "file_path string, bytes bigint, modified timestamp"
        )
    files_df = spark.read.load(pattern, "binaryFile")
    return files_df.selectExpr(
        "_metadata.file_path", "length AS bytes", "modificationTime AS modified"
    )


def relative_path(spark: SparkSession, uri: Column, base_dir: str) -> Column:
    """Convert a file ``uri`` to a URL-decoded path relative to ``base_dir``."""
    prefix = Folder(spark, base_dir).uri_path().rstrip("/") + "/"
    path = F.substr(
        F.regexp_replace(uri, "^[^/]*(//[^/]*)?", ""), F.lit(len(prefix) + 1)
    )
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
