"""Build an LSH vector index with bounded shard sizes and route query probes to its shards.

Shards are contiguous ranges of the vectors sorted by their slots in the first hash table. This co-locates similar
vectors in a few shards, while a skewed bucket is split across as many shards as it needs.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnflow.llm.arrays import find_runs
from txnflow.llm.stable_hashing import StableHashing
from txnflow.llm.steps import stored
from txnflow.operators.ordering import compute_global_rank
from txnflow.operators.skew import join_lookup

# Per-vector overhead of the id and buckets when sizing shards, measured in numeric values.
KEY_NUMBERS = 32

_HASH_BATCH_SIZE = 1024


def build_hash_index(
    vectors: DataFrame, hashing: StableHashing, values_per_shard: int
) -> DataFrame:
    """Materialize ``vectors`` (vec_id, embedding), adding ``buckets``, ``length`` and a per-length ``shard`` id."""
    # Materialize the hashes first because a global sort reads its input twice.
    hashed = stored(
        vectors.withColumn(
            "keys", _map_embeddings(lambda matrix: np.hstack(hashing.located(matrix)))
        )
    )
    slots = F.slice("keys", hashing.tables + 1, hashing.projections)
    ordered = hashed.withColumn("length", F.size("embedding")).orderBy(
        "length", slots, "vec_id"
    )
    index_cols = {
        "place": F.monotonically_increasing_id(),
        "buckets": F.slice("keys", 1, hashing.tables),
    }
    index = stored(ordered.withColumns(index_cols).drop("keys"))
    shard = F.expr(f"place div (1 + {values_per_shard} div (length + {KEY_NUMBERS}))")
    return (
        index.withColumn("place", compute_global_rank(index, "place")[0])
        .withColumn("shard", shard)
        .drop("place")
    )


def route_queries_to_shards(
    index: DataFrame, queries: DataFrame, hashing: StableHashing
) -> DataFrame:
    """Return one row (vec_id, length, shard) for each query and each shard containing any of its probed buckets.

    The shard directory stores each bucket's shards as bitmaps, so a probe joins to one row per 64 consecutive shards.
    """
    probed_buckets = _map_embeddings(
        lambda matrix: hashing.probed_buckets(matrix).reshape(len(matrix), -1)
    )
    probes = queries.select(
        "vec_id",
        F.size("embedding").alias("length"),
        F.explode_outer(probed_buckets).alias("bucket"),
    )
    shard_directory = (
        index.selectExpr(
            "length",
            "shard - shard % 64 AS first_shard",
            "shard",
            "explode(buckets) AS bucket",
        )
        .groupBy("length", "bucket", "first_shard")
        .agg(F.expr("bit_or(shiftleft(1L, int(shard % 64))) AS shards"))
    )
    set_bits = "filter(sequence(0, 63), bit -> getbit(shards, bit) = 1)"
    # Force a sort-merge join: Spark estimates one probe row per query and would otherwise broadcast the probes.
    return (
        join_lookup(probes, shard_directory.hint("merge"), ["length", "bucket"])
        .groupBy("vec_id", "length", "first_shard")
        .agg(F.bit_or("shards").alias("shards"))
        .selectExpr(
            "vec_id",
            "length",
            f"explode(transform({set_bits}, bit -> first_shard + bit)) AS shard",
        )
    )


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a matrix with one row per list."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def _map_embeddings(func: Callable[[np.ndarray], np.ndarray]) -> Column:
    """Apply ``func``, which maps a matrix of vectors to one row of integers each, to the ``embedding`` column."""

    @F.arrow_udf("array<long>")
    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        chunks = (
            batch.slice(offset, _HASH_BATCH_SIZE)
            for batch in batches
            for offset in range(0, len(batch), _HASH_BATCH_SIZE)
        )
        for chunk in chunks:
            for start, count in zip(
                *find_runs(chunk.value_lengths().to_numpy()), strict=True
            ):
                result = func(to_matrix(chunk.slice(start, count)))
                yield pa.ListArray.from_arrays(
                    np.arange(count + 1) * result.shape[1], result.ravel()
                )

    return map_batches("embedding")
