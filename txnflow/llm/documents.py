"""Helpers for deduplicating document texts and joining results back to the documents."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnflow.llm.steps import stored


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``, ignoring case."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def assign_doc_numbers(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and valid UTF-8 ``text``, with a ``doc_no`` that is consecutive within each partition.

    Input with fewer partitions than cores is repartitioned first. The numbering is non-deterministic, so
    materialise any result that depends on it.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    partitioned_df = (
        texts.repartition(parallelism)
        if texts.rdd.getNumPartitions() < parallelism
        else texts
    )
    return partitioned_df.withColumn("doc_no", F.monotonically_increasing_id())


def text_digest() -> Column:
    """Return a 128-bit digest of ``text``. Rows with a null ``text`` or ``doc_id`` get null, so they never match."""
    return F.when(
        F.col("doc_id").isNotNull(), F.unhex(F.substring(F.sha2("text", 256), 1, 32))
    )


def deduplicate_texts(docs: DataFrame) -> DataFrame:
    """Materialise each distinct ``text`` with a unique ``text_no``, its ``digest``, ``n_bytes`` and ``first_id``.

    ``first_id`` is the text's lowest ``doc_id``. Duplicates are pre-aggregated within each partition, so a heavily
    duplicated text does not cause skew.
    """
    texts = (
        docs.select("doc_id", "text")
        .dropna()
        .groupBy("text")
        .agg(F.min("doc_id").cast("long").alias("doc_id"))
    )
    return stored(
        texts.sortWithinPartitions("doc_id", "text").select(
            F.monotonically_increasing_id().alias("text_no"),
            F.col("doc_id").alias("first_id"),
            text_digest().alias("digest"),
            F.octet_length("text").alias("n_bytes"),
            "text",
        )
    )


def attach(
    df: DataFrame, lookup_df: DataFrame, join_keys: Mapping[str, Column]
) -> tuple[DataFrame, str]:
    """Left join ``lookup_df`` on ``join_keys``, adding the matching row as a struct, or null if there is no match.

    ``lookup_df`` must have at most one row per key. Returns the joined DataFrame and the name of the new column.
    Adaptive query execution can split skewed keys in this join.
    """
    match_col = unique_column_name(df, "found")
    struct_df = lookup_df.select(F.struct("*").alias(match_col))
    return (
        df.join(
            struct_df,
            [F.col(match_col)[name] == key for name, key in join_keys.items()],
            "left",
        ),
        match_col,
    )
