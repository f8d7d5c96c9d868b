"""Shard rows along a Hilbert curve over several metadata dimensions. Runs entirely in the JVM.

Rows that are close on the curve are close in every dimension. Each shard is a contiguous segment of the curve, so it
covers a narrow range of each dimension, and a filter on any of them can skip most shards.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from txnflow.llm.documents import unique_column_name
from txnflow.llm.steps import sql_settings, stored
from txnflow.operators.ordering import (
    compute_global_rank,
    with_running_aggregates,
    with_sequence,
)

CURVE_BITS = 8
MANIFEST = "_manifest"
# Spark balances range partitions by row count, but the curve clusters long documents, which skews their byte sizes.
# Over-partition, up to what a shuffle can track, and let AQE coalesce the partitions into tasks of equal byte size.
RANGES_PER_TASK = 16
MAX_RANGES = 1 << 16
SAMPLES_PER_RANGE = 10


def assign_hilbert_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    shards: int,
    ties: Sequence[str] = ("doc_id",),
    bits: int = CURVE_BITS,
) -> DataFrame:
    """Add ``curve_index``, ``shard`` and ``slot`` (position in the shard). Shards and slots are contiguous from 0.

    Each of the ``dimensions``, of any sortable type, is bucketed by exact quantiles into 2 ** ``bits`` cells. Nulls
    sort first. Rows within a cell are ordered by ``ties``, and duplicate rows get adjacent slots. Shards are
    assigned by rank, so their row counts differ by at most one regardless of skew. With fewer rows than shards,
    some shards are empty. Select only the required columns first, since every column goes through the sort.
    """
    if shards < 1 or not 0 < bits * len(dimensions) < 64:
        raise ValueError(
            "there is at least one shard, and the curve index has 1 to 63 bits"
        )
    point_col = unique_column_name(df, "point")
    row_num_col = unique_column_name(df, "number")
    points_df = df.withColumn(
        point_col, F.array(*_quantize_dimensions(df, dimensions, bits))
    )
    sorted_df = (
        with_curve_index(points_df, point_col, len(dimensions), bits)
        .drop(point_col)
        .orderBy("curve_index", *ties)
    )
    with sql_settings(df.sparkSession, _range_partition_conf(df.sparkSession)):
        numbered_df = stored(
            sorted_df.withColumn(row_num_col, F.monotonically_increasing_id())
        )
    rank, row_count = compute_global_rank(numbered_df, row_num_col)
    return (
        numbered_df.withColumn(row_num_col, rank)
        .withColumn("shard", F.expr(f"int({row_num_col} * {shards} div {row_count})"))
        .withColumn(
            "slot",
            F.expr(
                f"{row_num_col} - (shard * {row_count}L + {shards - 1}) div {shards}"
            ),
        )
        .drop(row_num_col)
    )


def with_curve_index(
    df: DataFrame, point_col: str, num_dimensions: int, bits: int
) -> DataFrame:
    """Add the ``curve_index`` of ``point_col``, an array of cell indices, using Skilling's transform (2004)."""
    axes = [unique_column_name(df, f"axis{i}") for i in range(num_dimensions)]
    df = df.withColumns(
        {axis: F.col(point_col)[i].cast("long") for i, axis in enumerate(axes)}
    )
    first_axis = axes[0]
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = f"getbit({axis}, {level}) = 1"
            swap_mask = f"({first_axis} ^ {axis}) & {low_mask}"
            masks = {
                axis: f"if({is_bit_set}, 0, {swap_mask})",
                first_axis: f"if({is_bit_set}, {low_mask}, {swap_mask})",
            }
            df = df.withColumns(
                {name: F.expr(f"{name} ^ {mask}") for name, mask in masks.items()}
            )
    bit_exprs = [
        f"bigint(getbit({axis}, {level}))"
        for level in range(bits)
        for axis in reversed(axes)
    ]
    gray_code = " | ".join(
        f"shiftleft({bit_expr}, {position})"
        for position, bit_expr in enumerate(bit_exprs)
    )
    df = df.withColumn("curve_index", F.expr(gray_code)).drop(*axes)
    for shift in (1, 2, 4, 8, 16, 32):
        df = df.withColumn(
            "curve_index", F.expr(f"curve_index ^ shiftright(curve_index, {shift})")
        )
    return df


def write_shards(sharded_df: DataFrame, dimensions: Sequence[str], path: str) -> None:
    """Write Parquet partitioned by shard to a new ``path``, with a manifest of per-file min/max for each dimension.

    The output of ``assign_hilbert_shards`` is already in curve order, so no shuffle is needed: each task writes its
    own segment of the curve, and a large shard spans many files. All rows and columns are written, including
    duplicate rows. Min/max statistics ignore nulls. Empty input produces one empty file to preserve the schema.
    """
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    sharded_df.limit(0).drop("shard").write.parquet(f"{path}/shard=0", mode="ignore")
    file = F.substring_index(F.input_file_name(), "/", -2).alias("file")
    written_df = sharded_df.sparkSession.read.parquet(path).select(
        file, F.struct(*dimensions).alias("point")
    )
    columns = {name: F.col("point")[name] for name in dimensions}
    ranges = (
        F.struct(F.min(col).alias("low"), F.max(col).alias("high")).alias(name)
        for name, col in columns.items()
    )
    manifest_df = written_df.groupBy("file").agg(
        F.count("*").alias("rows"), F.struct(*ranges).alias("ranges")
    )
    manifest_df.write.parquet(f"{path}/{MANIFEST}/files")


def read_shards(
    spark: SparkSession, path: str, bounds: Mapping[str, tuple]
) -> DataFrame:
    """Read rows whose dimensions are within the inclusive ``bounds``, pruning files by manifest before listing them.

    Nulls never match a range, and empty ``bounds`` return all rows. Duplicate rows are preserved.
    """
    if not bounds:
        return spark.read.parquet(path)
    manifest_df = spark.read.parquet(f"{path}/{MANIFEST}/files")
    for name, (low, high) in bounds.items():
        manifest_df = manifest_df.filter(
            (F.col("ranges")[name]["low"] <= high)
            & (F.col("ranges")[name]["high"] >= low)
        )
    files = [row.file for row in manifest_df.select("file").collect()]
    df = spark.read.option("basePath", path).parquet(
        *(f"{path}/{file}" for file in files or ["shard=0"])
    )
    for name, (low, high) in bounds.items():
        df = df.filter(F.col(name).between(low, high))
    return df if files else df.limit(0)


def _range_partition_conf(spark: SparkSession) -> dict[str, int]:
    conf_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    num_tasks = int(
        spark.conf.get(conf_key, None) or spark.conf.get("spark.sql.shuffle.partitions")
    )
    num_partitions = max(num_tasks, min(num_tasks * RANGES_PER_TASK, MAX_RANGES))
    return {
        conf_key: num_partitions,
        "spark.sql.execution.rangeExchange.sampleSizePerPartition": SAMPLES_PER_RANGE,
    }


def _quantize_dimensions(
    df: DataFrame, dimensions: Sequence[str], bits: int
) -> list[Column]:
    """Return a cell index column per dimension, based on each value's midrank. Collects only each cell's minimum."""
    names = [f"value{axis}" for axis in range(len(dimensions))]
    values_df = df.select(*dimensions).toDF(*names)
    axis = F.array_position(F.array(*map(F.grouping, names)), 0) - 1
    counts_df = values_df.groupingSets([[name] for name in names], *names).agg(
        axis.alias("axis"), F.count("*").alias("n")
    )
    counts_df = with_sequence(counts_df, ["axis", *names])
    row_count = counts_df.filter("axis = 0").agg(F.sum("n")).first()[0] or 1
    edges = (
        with_running_aggregates(counts_df, ["axis"], sums={"below": F.col("n")})
        .groupBy(
            "axis",
            F.expr(f"int((below + n div 2) / {row_count} * {1 << bits}) AS cell"),
        )
        .agg(F.min_by(F.struct(*names), "seq").alias("least"))
        .collect()
    )
    splits = [
        sorted((row.cell, row.least[i]) for row in edges if row.axis == i)
        for i in range(len(dimensions))
    ]
    return [
        _search_cell(F.col(name), values_df.schema[i].dataType, splits[i])
        for i, name in enumerate(dimensions)
    ]


def _search_cell(value: Column, data_type: DataType, splits: list[tuple]) -> Column:
    """Return the last cell in ``splits`` (cell, minimum) whose minimum is <= ``value``, defaulting to the first."""
    edges = F.array(*(F.lit(min_value) for _, min_value in splits[1:])).cast(
        ArrayType(data_type)
    )
    cells = F.expr(f"array({', '.join(str(cell) for cell, _ in splits) or 0})")
    return cells[F.size(F.filter(edges, lambda edge: edge <= value))]
