"""Caching for DataFrames that are reused across several writes."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block, unless already cached.

    Lineage is preserved, so lost partitions are recomputed.
    """
    storage_level = rows.storageLevel
    if storage_level.useMemory or storage_level.useDisk:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
