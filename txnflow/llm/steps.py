"""Materialize the intermediate results of corpus-wide operators, limiting disk usage to one step at a time."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from txnflow.sources.scratch import materialized, create_scratch_folder, scratch_scope

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Texts and hashes do not benefit from dictionary encoding. Small row groups keep the files splittable.
PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.enable.dictionary": "false",
    "parquet.block.size": 8 << 20,
}


def stored(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialize ``df`` in the shared scratch folder and immediately clean up its upstream shuffle files."""
    with sql_settings(df.sparkSession, {SHUFFLE_CLEANUP: "true"}):
        return materialized(df, folder, **PARQUET_OPTIONS)


def keeps_only_result(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate ``operator`` to materialize its result and delete its intermediate tables.

    The operator's first argument must be a DataFrame.
    """

    @wraps(operator)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        folder = create_scratch_folder(df.sparkSession)
        with scratch_scope():
            return stored(operator(df, *args, **kwargs), folder)

    return wrapper


@contextmanager
def sql_settings(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily apply ``settings`` to the session config, restoring the previous values on exit."""
    previous = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
