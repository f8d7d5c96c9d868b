"""Table definitions: schema, primary key and Parquet partition layout."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.types import DateType, StringType, StructField, StructType

DAY_PARTITION_COLUMN = "day"
LEDGER_SUFFIX = ".ledger"
CHANGELOG_SUFFIX = ".changes"


@dataclass(frozen=True)
class Table:
    """A table definition, independent of its storage location.

    Attributes:
        name: Table name. The table is located at ``<name>.parquet`` in a store.
        schema: Schema as a DDL string.
        key: Primary key columns. They are never null in rows written by key.
        dated_by: Timestamp column that is immutable for a given key. The table is partitioned by its
            UTC date, with null timestamps in a separate partition.
        folders: String partition columns above the day partition. They are not part of ``schema``.
        suffix: For a companion table, the suffix appended to the location of the base table ``name``.
        least_wins: Columns that rank a key's versions, lowest first. A change ranked after the stored row is ignored.
        sought_by: Lookup column used by micro-batches. It is written with Bloom filters.
    """

    name: str
    schema: str
    key: tuple[str, ...]
    dated_by: str | None = None
    folders: tuple[str, ...] = ()
    suffix: str = ""
    least_wins: tuple[str, ...] = ()
    sought_by: str | None = None

    @cached_property
    def struct(self) -> StructType:
        return StructType.fromDDL(self.schema)

    @property
    def columns(self) -> list[str]:
        return self.struct.fieldNames()

    @property
    def partition_fields(self) -> list[StructField]:
        day_fields = (
            [StructField(DAY_PARTITION_COLUMN, DateType())] if self.dated_by else []
        )
        return [StructField(name, StringType()) for name in self.folders] + day_fields

    def within(self, column: str, value: str | int) -> Table:
        """Return the partition ``column=value`` as a table whose schema excludes ``column``."""
        remaining_ddl = ", ".join(
            f"`{f.name}` {f.dataType.simpleString()}"
            for f in self.struct
            if f.name != column
        )
        return replace(
            self, schema=remaining_ddl, suffix=f"{self.suffix}/{column}={value}"
        )

    def of_batch(self, batch_id: int) -> Table:
        """Return the partition for one micro-batch of a table that has a ``batch`` column."""
        return self.within("batch", batch_id)

    def shape(self, df: DataFrame) -> DataFrame:
        """Select the stored columns and cast them to the table's types. The day partition column is derived later."""
        input_fields = [
            field
            for field in self.stored_struct()
            if not (self.dated_by and field.name == DAY_PARTITION_COLUMN)
        ]
        return df.selectExpr(
            *(
                f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
                for f in input_fields
            )
        )

    def stored_struct(self) -> StructType:
        """Return the data columns followed by the partition columns, which read as null in an unpartitioned export."""
        partition_cols = {field.name for field in self.partition_fields}
        data_fields = [
            field for field in self.struct if field.name not in partition_cols
        ]
        return StructType([*data_fields, *self.partition_fields])
