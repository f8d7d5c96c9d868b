"""Replay stored rows to a running stream in numbered micro-batches, e.g. for a backfill or a backlog."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from txnflow.sources.concurrency import concurrently
from txnflow.sources.files import Folder
from txnflow.sources.scratch import create_scratch_folder
from txnflow.sources.store import Store
from txnflow.sources.table import Table

DELIVERY_COLUMN = "delivery"


class MicroBatchFeeder:
    """Stage tables partitioned by the batch id in their ``delivery`` column, and feed them to a stream batch by batch.

    Attributes:
        inbox: The store that the stream reads from. It is initially empty.
        numbers: The sorted ids of the non-empty batches.
    """

    def __init__(self, spark: SparkSession, tables: Mapping[Table, DataFrame]):
        root = create_scratch_folder(spark)
        self._held = {
            table.name: Folder(spark, f"{root}/held/{table.name}") for table in tables
        }
        with concurrently(spark) as submit:
            for table, df in tables.items():
                writer = df.select(*table.columns, DELIVERY_COLUMN).write.partitionBy(
                    DELIVERY_COLUMN
                )
                submit(writer.parquet, self._held[table.name].location)
        self.inbox = Store(
            spark, root, {name: f"{root}/{name}/*" for name in self._held}
        )
        parts = (
            name.partition(f"{DELIVERY_COLUMN}=")
            for staging in self._held.values()
            for name in staging.names()
        )
        self.numbers = sorted({int(batch_id) for _, _, batch_id in parts if batch_id})

    def hand_over(self, batch_id: int, query: StreamingQuery) -> None:
        """Move a staged batch into ``inbox`` with one rename per table, and wait for ``query`` to process it."""
        for name, staging in self._held.items():
            if (
                partition_dir := staging.child(f"{DELIVERY_COLUMN}={batch_id}")
            ).exists():
                partition_dir.move_to(f"{self.inbox.root}/{name}/{batch_id}")
        # Wait twice: the first call can return after a poll that started before the files arrived.
        for _ in range(2):
            query.processAllAvailable()
