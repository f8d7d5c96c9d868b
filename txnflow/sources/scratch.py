"""Scratch space on the cluster's shared storage, for intermediate results that must survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from txnflow.sources.files import TemporaryFolder

SHARED_FOLDER_CONF_KEY = "spark.checkpoint.dir"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty directory shared by all executors. It is deleted when its scope or the application ends."""
    folder = TemporaryFolder(spark, _get_shared_folder(spark))
    if scope := _scope.get():
        scope.callback(folder.remove)
    return folder.location


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch directories created in this block on exit. Long-running jobs need this to free storage."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def materialized(
    rows: DataFrame, folder: str | None = None, **options: str | int
) -> DataFrame:
    """Write ``rows`` to a scratch ``folder`` (a new one by default) and read them back.

    This truncates the lineage like ``checkpoint()``. It also gives the planner accurate size statistics,
    whereas a checkpoint would keep estimates that grow with every join in an iterative job.
    """
    location = f"{folder or create_scratch_folder(rows.sparkSession)}/rows"
    rows.write.options(**options).parquet(location)
    return rows.sparkSession.read.schema(rows.schema).parquet(location)


def _get_shared_folder(spark: SparkSession) -> str:
    configured_dir = (
        spark.conf.get(SHARED_FOLDER_CONF_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if spark.sparkContext.master.partition("[")[0] == "local":
        return tempfile.gettempdir()
    raise RuntimeError(
        f"set {SHARED_FOLDER_CONF_KEY} to a folder that all executors share"
    )
