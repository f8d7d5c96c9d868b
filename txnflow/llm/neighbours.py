"""Approximate nearest neighbour search using multiprobe LSH, with exact ranking by Euclidean distance.

Each vector is hashed once into a ``vector_index``, and a query is routed only to the shards that contain its probed
buckets. Queries for a hot shard are spread across several tasks. Duplicate vectors are indexed only under their
smallest ids, as many as a search can return, so even heavy duplication does not skew the index. Only the tuning
sample and one number per shard are broadcast. All other joins are hinted to shuffle, because materialised
intermediate results are far larger in memory than on disk.

Vectors and queries have the schema (vec_id, embedding). Rows with a null id are ignored, as are vectors that are null,
empty, all zero, or contain a null or non-finite component. Rows are deduplicated by id, keeping the smallest vector.
Only vectors of the same dimension are compared.
"""

from collections.abc import Iterator
from dataclasses import replace
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from txnflow.llm.arrays import ranges
from txnflow.llm.stable_hashing import StableHashing
from txnflow.llm.steps import keeps_only_result, stored
from txnflow.llm.vector_index import (
    KEY_NUMBERS,
    build_hash_index,
    to_matrix,
    route_queries_to_shards,
)
from txnflow.operators.skew import top_n_per_key, join_lookup

NEIGHBOURS = 10
SAMPLE_VECTORS = 128
TARGET_RECALL = 0.98
# Approximate number of values, including keys, in a shard of vectors or a block of queries.
SHARD_NUMBERS = 1 << 20

_PROBED_AT_ONCE = 256
_HITS = pa.schema(
    [
        ("query_id", pa.int64()),
        ("vec_id", pa.int64()),
        ("score", pa.float64()),
        ("compared", pa.int64()),
    ]
)


@keeps_only_result
def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = NEIGHBOURS,
    hashing: StableHashing | None = None,
) -> DataFrame:
    """Return (query_id, rank, vec_id, score) for each query's approximate ``k`` nearest ``vectors``, excluding itself.

    The score is the exact distance in double precision, and the smaller id breaks ties. Queries with fewer than ``k``
    candidates fall back to brute-force search. By default, ``hashing`` is tuned as in ``fit_hashing``.
    """
    vectors = stored(_limit_duplicate_vectors(vectors, k))
    queries = stored(_clean_vectors(queries))
    hashing = hashing or _tune_hashing(vectors, k, SAMPLE_VECTORS, TARGET_RECALL)
    hits = stored(_select_top_k(_search_probed_shards(vectors, queries, k, hashing), k))
    complete_ids = hits.where(F.col("rank") == k).select("query_id").hint("merge")
    fallback_queries = queries.join(complete_ids.toDF("vec_id"), "vec_id", "left_anti")
    return hits.join(complete_ids, "query_id", "left_semi").unionByName(
        _search_exact(vectors, fallback_queries, k)
    )


def find_exact_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS
) -> DataFrame:
    """Find the exact ``k`` nearest neighbours by comparing each block of queries with every shard."""
    return _search_exact(_clean_vectors(vectors), _clean_vectors(queries), k)


def compute_candidate_fraction(
    vectors: DataFrame, queries: DataFrame, hashing: StableHashing, k: int = NEIGHBOURS
) -> float:
    """Return the mean fraction of indexed vectors compared per query, or 0 if there are no vectors or no queries."""
    vectors = stored(_limit_duplicate_vectors(vectors, k))
    queries = stored(_clean_vectors(queries))
    num_comparisons = (
        _search_probed_shards(vectors, queries, k, hashing)
        .agg(F.sum("compared"))
        .first()[0]
    )
    return (
        num_comparisons / vectors.count() / queries.count() if num_comparisons else 0.0
    )


def recall(retrieved: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of the ``exact`` neighbours present in ``retrieved``, or 1 if ``exact`` is empty."""
    matched = exact.join(
        retrieved.select("query_id", "vec_id", F.lit(1).alias("hit")),
        ["query_id", "vec_id"],
        "left",
    )
    return matched.agg(F.coalesce(F.avg(F.zeroifnull("hit")), F.lit(1.0))).first()[0]


def fit_hashing(
    vectors: DataFrame,
    k: int = NEIGHBOURS,
    sample_size: int = SAMPLE_VECTORS,
    target: float = TARGET_RECALL,
) -> StableHashing:
    """Fit the hashing with the smallest bucket width that achieves ``target`` recall on a sample of the vectors."""
    return _tune_hashing(
        stored(_limit_duplicate_vectors(vectors, k)), k, sample_size, target
    )


def _clean_vectors(df: DataFrame) -> DataFrame:
    vectors = df.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    is_finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    valid_vectors = vectors.where(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda x: x != 0)
    )
    return valid_vectors.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _limit_duplicate_vectors(df: DataFrame, k: int) -> DataFrame:
    """Keep ``k`` + 1 ids per distinct vector: smaller ids win ties, so only the first ``k`` besides the query matter."""
    return top_n_per_key(_clean_vectors(df), ["embedding"], ["vec_id"], k + 1).drop(
        "position"
    )


def _tune_hashing(
    vectors: DataFrame, k: int, sample_size: int, target: float
) -> StableHashing:
    sample = stored(vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_size))
    ground_truth = _search_exact(vectors, sample, k).join(
        sample.toDF("query_id", "query"), "query_id"
    )
    pairs = (
        vectors.join(F.broadcast(ground_truth), "vec_id")
        .select("query", "embedding", "score")
        .collect()
    )
    distances = [pair.score for pair in pairs if 0 < pair.score < np.inf]
    hashing = StableHashing(float(np.median(distances)) if distances else 1.0)
    dims = {len(pair.query) for pair in pairs}
    pairs_by_dim = [
        np.array([pair[:2] for pair in pairs if len(pair.query) == dim]) for dim in dims
    ]

    def count_hits(batch: np.ndarray) -> int:
        return (
            (
                hashing.probed_buckets(batch[:, 0])
                == hashing.buckets(batch[:, 1])[:, :, None]
            )
            .any(axis=(1, 2))
            .sum()
        )

    while np.isfinite(hashing.width) and sum(
        map(count_hits, pairs_by_dim)
    ) < target * len(pairs):
        hashing = replace(hashing, width=hashing.width * 1.1)
    return hashing


def _search_probed_shards(
    vectors: DataFrame, queries: DataFrame, k: int, hashing: StableHashing
) -> DataFrame:
    """Return each query's top ``k`` hits per probed shard. A shard is replicated to one task per block of queries."""
    index = build_hash_index(vectors, hashing, SHARD_NUMBERS)
    routes = stored(route_queries_to_shards(index, queries, hashing))
    shard_key = ["length", "shard"]
    num_blocks = F.expr(
        f"ceil(sum(length + {KEY_NUMBERS}) / {SHARD_NUMBERS}) AS blocks"
    )
    block_counts = F.broadcast(routes.groupBy(*shard_key).agg(num_blocks))
    vector_shards = join_lookup(index, block_counts, shard_key).withColumn(
        "block", _explode_range(F.col("blocks"))
    )
    query_blocks = join_lookup(routes, block_counts, shard_key).withColumn(
        "block", F.pmod(F.xxhash64("vec_id"), "blocks")
    )
    return _search_shards(
        vector_shards,
        join_lookup(query_blocks, queries.hint("merge"), ["vec_id"]),
        k,
        hashing,
    )


def _search_exact(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    num_values = F.zeroifnull(F.sum(F.size("embedding") + KEY_NUMBERS))
    num_shards, num_blocks = (
        -(-df.agg(num_values).first()[0] // SHARD_NUMBERS) for df in (vectors, queries)
    )
    if not num_shards or not num_blocks:
        vectors, queries, num_shards, num_blocks = (
            vectors.limit(0),
            queries.limit(0),
            1,
            1,
        )

    def assign_tiles(
        df: DataFrame,
        partition_col: str,
        num_partitions: int,
        replica_col: str,
        num_replicas: int,
    ) -> DataFrame:
        partitioned = df.withColumns(
            {
                "length": F.size("embedding"),
                partition_col: F.pmod(F.xxhash64("vec_id"), num_partitions),
            }
        )
        return partitioned.withColumn(replica_col, _explode_range(F.lit(num_replicas)))

    vector_shards = assign_tiles(vectors, "shard", num_shards, "block", num_blocks)
    query_blocks = assign_tiles(queries, "block", num_blocks, "shard", num_shards)
    return _select_top_k(_search_shards(vector_shards, query_blocks, k), k)


def _explode_range(count: Column) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), count - 1))


def _search_shards(
    vector_shards: DataFrame,
    query_blocks: DataFrame,
    k: int,
    hashing: StableHashing | None = None,
) -> DataFrame:
    """Search each (length, shard, block) cogroup, restricted to the probed buckets if ``hashing`` is given."""
    if k < 1:
        raise ValueError("a search returns at least one neighbour")

    def group_by_tile(df: DataFrame, prefix: str) -> GroupedData:
        key_cols = [f"{prefix}_{name}" for name in ("length", "shard", "block")]
        value_cols = [
            f"{prefix}_{name}"
            for name in ("vec_id", "embedding", "buckets")
            if name in df.columns
        ]
        return (
            df.toDF(*(f"{prefix}_{name}" for name in df.columns))
            .select(*key_cols, *value_cols)
            .groupBy(*key_cols)
        )

    def search_tile(shard: pa.Table, block: pa.Table) -> pa.Table:
        return (
            _find_nearest_in_shard(shard, block, k, hashing)
            if len(shard) and len(block)
            else _HITS.empty_table()
        )

    return (
        group_by_tile(vector_shards, "held")
        .cogroup(group_by_tile(query_blocks, "query"))
        .applyInArrow(search_tile, from_arrow_schema(_HITS))
    )


def _select_top_k(hits: DataFrame, k: int) -> DataFrame:
    top_k = top_n_per_key(hits, ["query_id"], ["score", "vec_id"], k)
    return top_k.select("query_id", F.col("position").alias("rank"), "vec_id", "score")


def _find_nearest_in_shard(
    shard: pa.Table, block: pa.Table, k: int, hashing: StableHashing | None
) -> pa.Table:
    """Return each query's top ``k`` hits in ``shard``. Its first hit records the candidate count in ``compared``."""
    shard = shard.sort_by("held_vec_id")
    ids = shard["held_vec_id"].to_numpy()
    vectors = to_matrix(shard["held_embedding"])
    query_ids = block["query_vec_id"].to_numpy()
    queries = to_matrix(block["query_embedding"])
    candidates = (
        _iter_candidate_rows(shard, queries, hashing)
        if hashing
        else repeat(np.arange(len(ids)))
    )
    hits = []
    for query_id, query, rows in zip(query_ids, queries, candidates, strict=False):
        rows = rows[ids[rows] != query_id]
        diffs = vectors[rows]
        diffs -= query
        scores = np.sqrt(np.einsum("ij,ij->i", diffs, diffs))
        shortlist = (
            np.flatnonzero(scores <= np.partition(scores, k)[k])
            if len(rows) > k
            else np.arange(len(rows))
        )
        top_k = shortlist[np.argsort(scores[shortlist], kind="stable")[:k]]
        num_comparisons = (np.arange(len(top_k)) == 0) * len(rows)
        hits.append(
            (
                np.full(len(top_k), query_id),
                ids[rows[top_k]],
                scores[top_k],
                num_comparisons,
            )
        )
    return pa.table(
        [np.concatenate(column) for column in zip(*hits, strict=True)], schema=_HITS
    )


def _iter_candidate_rows(
    shard: pa.Table, queries: np.ndarray, hashing: StableHashing
) -> Iterator[np.ndarray]:
    """Yield, for each query, the sorted indices of the ``shard`` rows in its probed buckets across all hash tables.

    A query's probe keys are larger than its vector, so they are recomputed here rather than shuffled to every shard.
    """
    bucket_keys = to_matrix(shard["held_buckets"])
    order = np.argsort(bucket_keys, axis=None)
    sorted_keys = bucket_keys.ravel()[order]
    row_indices = order // bucket_keys.shape[1]
    batches = (
        queries[offset : offset + _PROBED_AT_ONCE]
        for offset in range(0, len(queries), _PROBED_AT_ONCE)
    )
    for probes in (
        np.sort(buckets, axis=None)
        for batch in batches
        for buckets in hashing.probed_buckets(batch)
    ):
        starts = np.searchsorted(sorted_keys, probes)
        is_candidate = np.zeros(len(shard), bool)
        is_candidate[
            row_indices[
                ranges(starts, np.searchsorted(sorted_keys, probes, "right") - starts)
            ]
        ] = True
        yield np.flatnonzero(is_candidate)
