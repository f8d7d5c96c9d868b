"""Helpers for updating stored results when rows arrive late or out of order."""

from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnflow.functions.times import shift_timestamp, time_bucket_index
from txnflow.operators.skew import join_lookup, union_all
from txnflow.sources import parquet
from txnflow.sources.caching import cached
from txnflow.sources.period import Period
from txnflow.sources.snapshots import read_latest_rows, record_changes
from txnflow.sources.store import Store
from txnflow.sources.table import Table

_ZERO_DURATION = timedelta()


class MicroBatchBounds:
    """The keys and time ranges of a micro-batch, which limit the results it can affect.

    ``history`` is the date-partitioned table of all earlier rows from the same stream as ``batch_df``. Create this
    object before appending the batch to that table.
    """

    def __init__(self, output: Store, history: Table, batch_df: DataFrame, key: str):
        self._output = output
        self._history = history
        self._batch = batch_df
        self._key = key
        self._are_first = not output.has(history)

    def near(
        self,
        df: DataFrame,
        time_col: str,
        before: timedelta = _ZERO_DURATION,
        after: timedelta = _ZERO_DURATION,
        key: str | None = None,
    ) -> DataFrame:
        """Filter ``df`` to the batch's keys and their time ranges, extended by ``before`` and ``after``.

        May return a superset. If there is no history yet, all rows come from the batch and are returned unfiltered.
        """
        if self._are_first:
            return df
        in_range = F.col(time_col).between(
            shift_timestamp("first_arrival", -before),
            shift_timestamp("last_arrival", after),
        )
        period_rows = df.filter(self._period.widened(before, after).holds(time_col))
        return self.with_extent(period_rows, key).filter(in_range).select(df.columns)

    def with_extent(self, df: DataFrame, key: str | None = None) -> DataFrame:
        """Filter ``df`` to the batch's keys and add each key's ``first_arrival`` and ``last_arrival``."""
        key = key or self._key
        time_col = self._history.dated_by
        time_bounds = self._batch.groupBy(F.col(self._key).alias(key)).agg(
            F.min(time_col).alias("first_arrival"),
            F.max(time_col).alias("last_arrival"),
        )
        return join_lookup(df, time_bounds, [key])

    def stored(
        self,
        table: Table,
        before: timedelta = _ZERO_DURATION,
        after: timedelta = _ZERO_DURATION,
        key: str | None = None,
    ) -> DataFrame:
        """Apply ``near`` to a stored date-partitioned table, reading only the relevant partitions."""
        if not self._output.has(table):
            return self._output.empty(table)
        df = read_latest_rows(self._output, table, self._period.widened(before, after))
        return self.near(df, table.dated_by, before, after, key)

    def few_keys(self) -> list | None:
        """Return the batch's keys if there are few enough to use as a scan filter, otherwise ``None``."""
        return parquet.few_keys(self._batch.select(self._key))

    def together_with(self, stored: DataFrame) -> DataFrame:
        """Union the batch with the ``stored`` history rows not in it, since a retried batch may already be stored."""
        stored_only = stored.join(self._batch, list(self._history.key), "left_anti")
        return self._batch.unionByName(stored_only.select(self._batch.columns))

    def add_to_history(self, before: timedelta, after: timedelta) -> DataFrame:
        """Append the batch to the history table and return it with the earlier rows selected by ``near``."""
        self._output.append(self._history, self._batch)
        return (
            self._batch
            if self._are_first
            else self.stored(self._history, before, after)
        )

    @cached_property
    def _period(self) -> Period:
        return Period.of(self._batch, self._history.dated_by)


def read_nearby_history(
    output: Store, history: Table, df: DataFrame, key: str, tolerance: timedelta
) -> DataFrame:
    """Read a superset of the date-partitioned ``history`` rows within ``tolerance`` of a ``df`` row with the same ``key``."""
    if (
        not output.has(history)
        or not (period := Period.of(df, history.dated_by)).ranges
    ):
        return output.empty(history)
    bucket = time_bucket_index(history.dated_by, tolerance)
    nearby_buckets = df.select(
        key, F.explode(F.sequence(bucket - 1, bucket + 1)).alias("cell")
    ).distinct()
    stored = output.read(history, period.widened(tolerance, tolerance)).withColumn(
        "cell", bucket
    )
    return join_lookup(stored, nearby_buckets, [key, "cell"], "left_semi").select(
        history.columns
    )


def record_diff(
    output: Store, table: Table, before: DataFrame, after: DataFrame, batch_id: int
) -> None:
    """Record the upserts and deletes that replace the ``before`` rows of ``table`` with the ``after`` rows."""
    if not output.has(table):
        record_changes(output, table, after, batch_id)
        return
    with cached(before), cached(after.select(table.columns)) as desired:
        deletes = before.join(desired, list(table.key), "left_anti").withColumn(
            "gone", F.lit(True)
        )
        record_changes(
            output,
            table,
            union_all([desired.subtract(before), deletes]),
            batch_id,
            removed=F.isnotnull("gone"),
        )
