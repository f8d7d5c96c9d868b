"""Test that large buckets are connected with few comparisons and shared fingerprints do not skew hash ranges."""

import numpy as np
from pyspark.sql import functions as F

from tests.building import collect_sorted_rows
from txnflow.llm import fingerprints, linking
from txnflow.llm.arrays import mixed


def build_single_bucket_join(spark, bucket_size, verify):
    members_df = spark.range(bucket_size).selectExpr("id AS group", "id AS node")
    postings_df = members_df.selectExpr(
        "0L AS bucket", "group", "struct(node AS rank) AS traits"
    )
    return linking.SimilarityJoin(
        postings_df, members_df, lambda left, right: F.lit(True), verify
    )


def test_large_bucket_with_unmatched_pivot_avoids_all_pairs_comparison(spark):
    comparison_counts = []

    def verify(pairs_df):
        comparison_counts.append(pairs_df.count())
        return pairs_df.filter("a != 0 AND b != 0")

    components_df = linking.find_similarity_components(
        build_single_bucket_join(spark, 3000, verify)
    )
    assert collect_sorted_rows(components_df.groupBy("component").count()) == [
        (0, 1),
        (1, 2999),
    ]
    assert sum(comparison_counts) < 4 * 3000


def test_finds_non_pivot_edges_across_tiles(spark, monkeypatch):
    monkeypatch.setattr(linking, "TILE_ROWS", 7)
    components_df = linking.find_similarity_components(
        build_single_bucket_join(
            spark, 60, lambda pairs_df: pairs_df.filter("abs(a - b) = 30")
        )
    )
    assert collect_sorted_rows(components_df) == [
        (node, node % 30) for node in range(60)
    ]


def test_hot_fingerprint_is_spread_across_hash_ranges():
    range_counts = np.zeros(16)
    for batch_start in range(0, 200_000, 1000):
        packed = fingerprints._pack_by_hash_range(
            mixed(np.ones(1000, np.uint64)),
            np.arange(batch_start, batch_start + 1000),
            len(range_counts),
        )
        for row in packed.to_pylist():
            range_counts[row["hash_range"]] += len(row["holders"]) // 8
    assert range_counts.sum() == 200_000
    assert range_counts.max() < 2 * range_counts.mean()
