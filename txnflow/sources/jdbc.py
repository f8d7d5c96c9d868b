"""Read tables directly from the backend database over JDBC."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, TimestampType

from txnflow.sources.table import Table

JDBC_SCHEME = "jdbc:"
NUM_CONNECTIONS = 32


def get_partition_column(table: Table) -> str:
    """Return the first integer or timestamp column, which is used to partition the JDBC read."""
    return next(
        field.name
        for field in table.struct
        if isinstance(field.dataType, IntegralType | TimestampType)
    )


def get_partition_options(
    column: str, lower_bound: str | None, upper_bound: str | None
) -> dict[str, str]:
    """Return the options for a parallel read. The bounds only set the partition stride and do not filter rows."""
    if lower_bound is None or upper_bound is None:
        return {}
    return {
        "partitionColumn": column,
        "lowerBound": lower_bound,
        "upperBound": upper_bound,
        "numPartitions": str(NUM_CONNECTIONS),
    }


def read(spark: SparkSession, table: Table, url: str) -> DataFrame:
    """Read ``table`` from the database at ``url``. Spark pushes filters and projections down to the database."""
    column = get_partition_column(table)
    bounds_query = f"(SELECT MIN({column}) AS lowest, MAX({column}) AS highest FROM {table.name}) extent"
    bounds = (
        spark.read.jdbc(url, bounds_query)
        .selectExpr("string(lowest)", "string(highest)")
        .first()
    )
    df = spark.read.options(
        fetchsize="10000", **get_partition_options(column, *bounds)
    ).jdbc(url, table.name)
    return df.select([F.col(field.name).cast(field.dataType) for field in table.struct])
