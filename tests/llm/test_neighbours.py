"""Test that LSH search meets its target recall against brute force and ranks by exact distance."""

import numpy as np
import pytest

from tests.building import create_df, collect_sorted_rows
from tests.llm import corpora
from txnflow.llm import neighbours, steps
from txnflow.llm.queries import embedding_neighbours, read_table
from txnflow.llm.stable_hashing import StableHashing

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def test_recall_and_scores_on_sample_data(spark, samples, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_NUMBERS", 10_000)
    data_dir = str(samples / "sf0.1")
    vectors_df = read_table(spark, data_dir, "embeddings")
    ids, vectors = map(
        np.array,
        zip(*collect_sorted_rows(vectors_df, "vec_id", "embedding"), strict=True),
    )
    ground_truth = {}
    for query_index in np.flatnonzero(ids % 100 == 0):
        distances = np.linalg.norm(vectors - vectors[query_index], axis=1)
        nearest_indices = [
            index
            for index in np.argsort(distances, kind="stable")
            if index != query_index
        ][:10]
        ground_truth |= {
            (ids[query_index], ids[index]): distances[index]
            for index in nearest_indices
        }

    result_df = embedding_neighbours(spark, data_dir)
    scores = {
        (query_id, vec_id): score
        for query_id, _, vec_id, score in collect_sorted_rows(result_df)
    }
    matched_pairs = ground_truth.keys() & scores.keys()
    assert len(scores) == len(ground_truth) and len(matched_pairs) >= 0.9 * len(
        ground_truth
    )
    assert [scores[pair] for pair in matched_pairs] == pytest.approx(
        [ground_truth[pair] for pair in matched_pairs], rel=1e-12
    )
    exact_df = neighbours.find_exact_neighbours(
        vectors_df, vectors_df.filter("vec_id % 100 = 0")
    )
    assert neighbours.recall(result_df, exact_df) == pytest.approx(
        len(matched_pairs) / len(ground_truth)
    )


def test_clustered_vectors_reach_target_recall_with_few_candidates(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_NUMBERS", 3000)
    rng = np.random.default_rng(3)
    vectors = (
        rng.normal(size=(100, 24))[rng.integers(100, size=4000)]
        + rng.normal(size=(4000, 24)) / 10
    )
    vectors_df = create_df(spark, VECTORS_SCHEMA, enumerate(vectors.tolist()))
    queries_df = vectors_df.filter("vec_id % 100 = 0")
    hashing = neighbours.fit_hashing(vectors_df)
    result_df = neighbours.nearest_neighbours(vectors_df, queries_df, hashing=hashing)
    assert (
        neighbours.recall(
            result_df, neighbours.find_exact_neighbours(vectors_df, queries_df)
        )
        >= 0.9
    )
    assert (
        0
        < neighbours.compute_candidate_fraction(vectors_df, queries_df, hashing)
        < 0.02
    )


def test_per_query_and_per_probe_tables_are_not_broadcast(spark, monkeypatch):
    original_materialized = steps.materialized
    plan_lines = []

    def capture_plan_and_materialize(df, *args, **kwargs):
        plan_lines.extend(
            df._jdf.queryExecution().executedPlan().toString().splitlines()
        )
        return original_materialized(df, *args, **kwargs)

    monkeypatch.setattr(steps, "materialized", capture_plan_and_materialize)
    vectors_df = create_df(
        spark,
        VECTORS_SCHEMA,
        enumerate(np.random.default_rng(5).normal(size=(600, 8)).tolist()),
    )
    result_df = neighbours.nearest_neighbours(
        vectors_df, vectors_df, hashing=StableHashing(1000.0)
    )
    broadcast_joins = [line for line in plan_lines if "BroadcastHashJoin" in line]
    assert broadcast_joins and all("shard#" in line for line in broadcast_joins)
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        neighbours.find_exact_neighbours(vectors_df, vectors_df)
    )


def test_earlier_probes_hit_more_often_and_distant_vectors_rarely_collide():
    rng = np.random.default_rng(7)
    queries = rng.normal(size=(2000, 16))
    hashing = StableHashing(width=4.0)
    probes = hashing.probed_buckets(queries)
    hits_per_probe = (
        probes
        == hashing.buckets(queries + rng.normal(size=queries.shape) / 6)[:, :, None]
    ).sum(axis=(0, 1))
    hits_per_quartile = hits_per_probe.reshape(4, -1).sum(axis=1).tolist()
    assert (
        hits_per_quartile == sorted(hits_per_quartile, reverse=True)
        and hits_per_probe[0] > hits_per_probe[1] > 0
    )
    assert (probes == hashing.buckets(queries[::-1])[:, :, None]).any(
        axis=(1, 2)
    ).mean() < 0.05


def test_handles_edge_cases(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, float("nan")],
        [1, float("-inf")],
        [1.0] * 5000,
    ]
    rows = [
        (0, [1, 0]),
        (3, [1, 1]),
        (2, [1, -1]),
        (2, [1, -1]),
        (4, [3e38, 0]),
        (5, [1, 0]),
        (None, [1, 0]),
    ]
    vectors_df = corpora.with_conflicting_columns(
        create_df(spark, VECTORS_SCHEMA, [*rows, *enumerate(invalid_vectors, 10)]),
        "rank",
        "score",
    )
    result_df = neighbours.nearest_neighbours(
        vectors_df,
        vectors_df.filter("vec_id = 0 OR vec_id >= 10"),
        hashing=StableHashing(0.01),
    )
    assert collect_sorted_rows(result_df) == [
        (0, 1, 5, 0.0),
        (0, 2, 2, 1.0),
        (0, 3, 3, 1.0),
        (0, 4, 4, pytest.approx(3e38)),
    ]


def test_ties_among_duplicate_vectors_resolve_to_smallest_ids(spark):
    vectors_df = create_df(
        spark, VECTORS_SCHEMA, [(vec_id, [1, 2]) for vec_id in range(500)]
    )
    result_df = neighbours.nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 1"), k=3
    )
    assert collect_sorted_rows(result_df) == [
        (1, 1, 0, 0.0),
        (1, 2, 2, 0.0),
        (1, 3, 3, 0.0),
    ]


def test_empty_table(spark):
    assert (
        collect_sorted_rows(
            neighbours.nearest_neighbours(
                create_df(spark, VECTORS_SCHEMA, []),
                create_df(spark, VECTORS_SCHEMA, []),
            )
        )
        == []
    )
