"""Join and selection helpers that tolerate skewed keys."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_ROUTE_COLUMN = "_route"


def join_lookup(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup`` with few rows per key. The join key types must match.

    Adaptive query execution splits a skewed partition only if both sides are shuffled solely for the join. It
    skips the split when ``lookup`` was just aggregated by the same keys, or when a downstream step reuses
    the join's partitioning. Adding a hash of the keys to the join condition prevents both cases.
    """
    key_hash = F.xxhash64(*on)
    return (
        df.withColumn(_ROUTE_COLUMN, key_hash)
        .join(lookup.withColumn(_ROUTE_COLUMN, key_hash), [_ROUTE_COLUMN, *on], how)
        .drop(_ROUTE_COLUMN)
    )


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int = 1
) -> DataFrame:
    """Return the first ``n`` rows per key, with a 1-based row number in ``position``.

    For ``n`` up to 1000, Spark limits each key to ``n`` rows per task before the shuffle.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= n)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
