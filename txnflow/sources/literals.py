"""Create small DataFrames from Python literals."""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence[object]], schema: str
) -> DataFrame:
    """Embed JSON-serializable ``rows`` as a plan literal. Unlike ``createDataFrame``, this needs no Python worker."""
    column_names = StructType.fromDDL(schema).fieldNames()
    rows_json = json.dumps([dict(zip(column_names, row, strict=True)) for row in rows])
    rows_array = F.from_json(F.lit(rows_json), f"array<struct<{schema}>>")
    return (
        spark.range(0, 1, numPartitions=1).select(F.inline(rows_array)).limit(len(rows))
    )
