"""Ranking and running aggregates that avoid sorting an entire table or key in a single task."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnflow.sources.scratch import materialized

SEQUENCE = "seq"
BLOCK_BITS = 16
_BLOCK = "_block"
# Number of low bits in ``monotonically_increasing_id`` that hold the row number within a partition.
_ROW_BITS = 33


def get_top_rows(
    df: DataFrame, order: Sequence[Column | str], count: int, skip: int = 0
) -> DataFrame:
    """Return ``count`` rows sorted by ``order``, starting at offset ``skip``, with a one-based ``position``.

    Each partition keeps only its local top rows, so only those are merged and numbered.
    """
    top_rows = df.orderBy(*order).limit(skip + count)
    position = F.row_number().over(Window.orderBy(*order))
    return top_rows.withColumn("position", position).filter(F.col("position") > skip)


def with_sequence(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Add ``seq``, which increases with the unique sort key ``order`` and is consecutive within each partition.

    Range partitioning balances any distribution, even tied timestamps within one key. Partition boundaries
    are sampled, so the result is materialized before anything depends on the numbers.
    """
    return materialized(
        df.orderBy(*order).withColumn(SEQUENCE, F.monotonically_increasing_id())
    )


def compute_global_rank(df: DataFrame, sequence: str = SEQUENCE) -> tuple[Column, int]:
    """Return a gapless zero-based rank and the row count for a materialized DataFrame with a ``sequence`` column.

    Collects one count per partition to the driver.
    """
    partition_id = F.shiftright(sequence, _ROW_BITS)
    counts = dict(df.groupBy(partition_id).count().collect())
    offsets = [
        0,
        *accumulate(
            counts.get(index, 0) for index in range(max(counts, default=0) + 1)
        ),
    ]
    partition_offset = F.expr(f"array({', '.join(f'{count}L' for count in offsets)})")[
        partition_id
    ]
    return partition_offset + F.col(sequence) % (1 << _ROW_BITS), offsets[-1]


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    position: str = SEQUENCE,
    *,
    block: Column | None = None,
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running ``sums`` (default 0) and ``maxima`` (default null) per key, excluding the current row.

    A plain window would sort a hot key in one task. Instead, each key is split into blocks that are scanned in
    parallel, and the window over the entire key processes only one summary row per block.

    Args:
        keys: Partition key columns, which must be non-null.
        position: An integer column that is unique within a key, such as an offset or ``seq``.
        block: The block id. Rows are ordered by block, then ``position``. Defaults to 65,536 positions per block.
    """
    sums, maxima = sums or {}, maxima or {}
    measures = [(name, F.sum, value) for name, value in sums.items()]
    measures += [(name, F.max, value) for name, value in maxima.items()]
    preceding_frame = (Window.unboundedPreceding, -1)
    prior_blocks = (
        Window.partitionBy(*keys).orderBy(_BLOCK).rowsBetween(*preceding_frame)
    )
    prior_rows = (
        Window.partitionBy(*keys, _BLOCK)
        .orderBy(position)
        .rowsBetween(*preceding_frame)
    )

    with_block = df.withColumn(
        _BLOCK, F.shiftright(position, BLOCK_BITS) if block is None else block
    )
    prefix_names = {name: f"_carried_{name}" for name, _, _ in measures}
    prefix_aggs = (
        with_block.groupBy(*keys, _BLOCK)
        .agg(*(agg_fn(value).alias(name) for name, agg_fn, value in measures))
        .select(
            *keys,
            _BLOCK,
            *(
                agg_fn(name).over(prior_blocks).alias(prefix_names[name])
                for name, agg_fn, _ in measures
            ),
        )
        .dropna("all", subset=list(prefix_names.values()))
    )
    local_aggs = with_block.withColumns(
        {name: agg_fn(value).over(prior_rows) for name, agg_fn, value in measures}
    )
    combined = {
        name: F.zeroifnull(name) + F.zeroifnull(prefix_names[name]) for name in sums
    }
    combined |= {name: F.greatest(name, prefix_names[name]) for name in maxima}
    return (
        local_aggs.join(prefix_aggs, [*keys, _BLOCK], "left")
        .withColumns(combined)
        .select(*df.columns, *combined)
    )
