"""Helpers for building small test inputs and collecting results."""

import time
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from txnflow import Store
from txnflow.sources.table import Table

START = datetime(2025, 3, 10, tzinfo=UTC)
Row = Sequence | Mapping


def at(seconds: float = 0, days: int = 0) -> datetime:
    """Return the timestamp at the given offset from ``START`` (midnight UTC)."""
    return START + timedelta(days=days, seconds=seconds)


def build_arrow_table(schema: str, rows: Iterable[Row]) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    row_dicts = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def create_df(
    spark: SparkSession, schema: str | Table, rows: Iterable[Row]
) -> DataFrame:
    return spark.createDataFrame(
        build_arrow_table(getattr(schema, "schema", schema), rows)
    )


def append_input_file(
    store: Store, table: Table, rows: Iterable[Row] | pa.Table
) -> None:
    """Add a file to an input table, as an upstream system would."""
    table_dir = Path(store.location(table))
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = (
        rows if isinstance(rows, pa.Table) else build_arrow_table(table.schema, rows)
    )
    temp_path = table_dir / f".{uuid.uuid4().hex}.parquet"
    pq.write_table(arrow_table, temp_path)
    temp_path.rename(table_dir / temp_path.name.lstrip("."))


def records(
    topic: str, values: Iterable[str | None], partition: int = 0
) -> list[tuple]:
    """Build topic records with the given values, one second apart and keyed ``k0``, ``k1`` and so on."""
    return [
        (topic, partition, offset, f"k{offset}", value, at(offset))
        for offset, value in enumerate(values)
    ]


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with timestamps in UTC and nulls first."""
    table = df.select(*columns or ["*"]).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def list_day_partitions(store: Store, table: Table) -> list[str]:
    return sorted(
        {
            path.name.removeprefix("day=")
            for path in Path(store.location(table)).rglob("day=*")
        }
    )


def wait_until(condition: Callable[[], bool], seconds: float = 180) -> None:
    """Poll until a running stream makes ``condition`` true, timing out after ``seconds``."""
    deadline = time.monotonic() + seconds
    while not condition():
        assert time.monotonic() < deadline, "waited in vain"
        time.sleep(0.2)
