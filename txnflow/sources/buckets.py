"""Bucketed Parquet tables optimised for key lookups.

Rows are bucketed and sorted by a salted key, the ``slot`` column, which has a Bloom filter. Point lookups therefore
scan only the matching buckets and row groups. A join with many keys shuffles only those keys, never the table.

Most keys have a single salt. A hot key, one with more rows than half a bucket, is spread over several salts so that
it does not skew a single bucket or task. Hot keys are recorded in the table's layout metadata.
"""

import hashlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnflow.operators.skew import join_lookup
from txnflow.sources import parquet, swapping
from txnflow.sources.caching import cached
from txnflow.sources.files import Folder
from txnflow.sources.store import Store
from txnflow.sources.table import Table

BUCKET_ROWS = 4_000_000
# Spark's own limit is 100,000 buckets.
MIN_BUCKETS, MAX_BUCKETS = 32, 1 << 16

_SLOT = "slot"
_HOT_KEYS = Table("hot_keys", "hot_key string, slots bigint", key=("hot_key",))


@dataclass(frozen=True)
class BucketedTable:
    """A ``table`` in ``store``, bucketed by a string or integer lookup ``column``. Rows with a null key are dropped."""

    store: Store
    table: Table
    column: str

    def replace(self, df: DataFrame, buckets: int | None = None) -> None:
        """Overwrite the table with ``df``, archiving the old version. ``buckets`` is sized by row count if omitted."""
        conformed_df = self._shaped(df)
        count = conformed_df.count()
        buckets = buckets or min(
            max(MIN_BUCKETS, 1 << (count // BUCKET_ROWS).bit_length()), MAX_BUCKETS
        )
        swapping.swap_in_staged(self.store.spark, self._location)
        with swapping.drafted(
            self.store.spark, self._location + swapping.STAGED_TABLE_SUFFIX
        ) as staging_dir:
            staging_dir.child("_layout/buckets").mark(str(buckets))
            self._insert(conformed_df, count, staging_dir.location)
        swapping.swap_in_staged(self.store.spark, self._location)

    def append(self, df: DataFrame, buckets: int | None = None) -> None:
        """Append rows whose primary key is not yet in the table. ``buckets`` applies only when creating the table."""

        def filter_new_rows(conformed_df: DataFrame) -> DataFrame:
            existing_df = self.matching(conformed_df.select(self.column))
            return conformed_df.join(
                existing_df, list(self.table.key), "left_anti"
            ).select(conformed_df.columns)

        self._add(df, buckets, filter_new_rows)

    def append_batch(
        self, df: DataFrame, batch_id: int, buckets: int | None = None
    ) -> None:
        """Idempotently append the distinct rows of a micro-batch, with ``batch_id`` in the ``batch`` column.

        A retry writes only the missing rows. It reads only data from earlier attempts at this batch, since Parquet
        statistics prune all other row groups.
        """
        batch_df = self._shaped(df.withColumn("batch", F.lit(batch_id))).distinct()
        self._add(
            batch_df,
            buckets,
            lambda input_df: input_df.subtract(
                self.read().filter(F.col("batch") == batch_id)
            ),
        )

    def read(self) -> DataFrame:
        """Read all rows of the table."""
        return self.store.read(self.table)

    def select(self, keys: Sequence[str | int]) -> DataFrame:
        """Return the rows matching ``keys``, using bucket pruning."""
        lookup_keys = sorted({str(key) for key in keys if key is not None})
        salt_counts = dict(
            self._hot_keys(self._location)
            .filter(F.col("hot_key").isin(lookup_keys))
            .collect()
        )
        salted_keys = [
            f"{salt}:{key_str}"
            for key_str in lookup_keys
            for salt in range(salt_counts.get(key_str, 1))
        ]
        return self._bucketed().filter(F.col(_SLOT).isin(salted_keys)).drop(_SLOT)

    def matching(self, keys: DataFrame) -> DataFrame:
        """Return the rows whose lookup key is in the single-column ``keys``. Duplicates in ``keys`` are ignored."""
        collected_keys = parquet.few_keys(keys)
        return (
            self.join(keys.toDF(self.column).distinct())
            if collected_keys is None
            else self.select(collected_keys)
        )

    def join(self, probe_df: DataFrame) -> DataFrame:
        """Inner join with ``probe_df`` on the lookup key. Only ``probe_df`` is shuffled, replicated once per salt."""
        salts = F.explode(F.sequence(F.lit(0), F.col("slots") - 1))
        exploded_df = self._with_slot_count(probe_df, self._location).withColumn(
            _SLOT, salts
        )
        salted_df = exploded_df.withColumn(_SLOT, self._slot(F.col(_SLOT))).drop(
            self.column, "slots"
        )
        return self._bucketed().join(salted_df, _SLOT).drop(_SLOT)

    @property
    def _location(self) -> str:
        return self.store.location(self.table)

    def _shaped(self, df: DataFrame) -> DataFrame:
        return self.table.shape(df).filter(F.isnotnull(self.column))

    def _add(
        self,
        df: DataFrame,
        buckets: int | None,
        filter_new_rows: Callable[[DataFrame], DataFrame],
    ) -> None:
        swapping.swap_in_staged(self.store.spark, self._location)
        if not self.store.has(self.table):
            self.replace(df, buckets)
            return
        with cached(filter_new_rows(self._shaped(df))) as new_df:
            if count := new_df.count():
                self._insert(new_df, count, self._location)

    def _slot(self, salt: Column) -> Column:
        return F.concat(
            salt.cast("string"), F.lit(":"), F.col(self.column).cast("string")
        )

    def _hot_keys(self, location: str) -> DataFrame:
        """Return the salt count of each hot key. Counts only increase, so the maximum covers all earlier writes."""
        hot_keys_df = parquet.scan(
            self.store.spark, _HOT_KEYS, f"{location}/_layout/hot_keys"
        )
        return hot_keys_df.groupBy("hot_key").agg(F.max("slots").alias("slots"))

    def _with_slot_count(self, df: DataFrame, location: str) -> DataFrame:
        keyed_df = df.withColumn("hot_key", F.col(self.column).cast("string"))
        return (
            join_lookup(keyed_df, self._hot_keys(location), ["hot_key"], "left")
            .drop("hot_key")
            .fillna({"slots": 1})
        )

    def _insert(self, df: DataFrame, count: int, location: str) -> None:
        buckets = self._buckets(location)
        name = self._registered(location)
        salt_count = F.ceil(
            F.count("*") * 2 / max(BUCKET_ROWS, count // buckets)
        ).alias("slots")
        hot_keys_df = (
            df.groupBy(F.col(self.column).cast("string").alias("hot_key"))
            .agg(salt_count)
            .filter("slots > 1")
        )
        parquet.add_files(hot_keys_df, _HOT_KEYS, f"{location}/_layout/hot_keys")
        salted_key = self._slot(
            F.pmod(F.xxhash64(*self.table.key), F.col("slots"))
        ).alias(_SLOT)
        salted_df = self._with_slot_count(df, location).select(
            *self.table.columns, salted_key
        )
        salted_df.repartition(buckets, _SLOT).write.insertInto(name)
        self.store.spark.sql(f"DROP TABLE {name}")

    def _bucketed(self) -> DataFrame:
        return self.store.spark.table(self._registered(self._location))

    def _buckets(self, location: str) -> int:
        markers = Folder(self.store.spark, f"{location}/_layout/buckets").names()
        if not markers:
            raise ValueError(f"{location} is not a bucketed table")
        return int(markers[0])

    def _registered(self, location: str) -> str:
        """Register ``location`` as an external table and return its name.

        Spark reads bucketing metadata only from its catalog. Dropping the external table leaves the files intact.
        """
        spark = self.store.spark
        buckets = self._buckets(location)
        uri = Folder(self.store.spark, location).qualified()
        name = f"txnflow_{hashlib.sha256(repr((uri, buckets, self.table.schema)).encode()).hexdigest()[:32]}"
        escaped_uri = uri.replace("\\", "\\\\").replace("'", "\\'")
        options = ", ".join(
            f"'{option}' = '{value}'"
            for option, value in parquet.get_bloom_filter_options(_SLOT).items()
        )
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({self.table.schema}, {_SLOT} string) USING parquet OPTIONS ({options})"
            f" CLUSTERED BY ({_SLOT}) SORTED BY ({_SLOT}) INTO {buckets} BUCKETS LOCATION '{escaped_uri}'"
        )
        spark.catalog.refreshTable(name)
        return name
