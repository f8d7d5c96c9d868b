"""Tests for graph jobs on topologies not covered by the sample data."""

from unittest.mock import patch

import pytest

from tests.building import at, create_df, collect_sorted_rows
from txnflow.operators import components, transfer_graph
from txnflow.sources.catalog import ALERTS, TRANSFERS

CHAIN_LENGTH = 1000


def transfers(spark, edges):
    rows = [
        (f"t{index}", None, 2000.0, *accounts, None, at(second))
        for index, (*accounts, second) in enumerate(edges)
    ]
    return create_df(spark, TRANSFERS, rows)


def build_transfer_chain(prefix: str, length: int) -> list[tuple]:
    return [
        (f"{prefix}{hop:04d}", f"{prefix}{hop + 1:04d}", hop // 2)
        for hop in range(length)
    ]


@pytest.fixture
def stored_steps():
    with patch.object(
        transfer_graph, "materialized", wraps=transfer_graph.materialized
    ) as spy:
        with patch.object(components, "materialized", spy):
            yield spy


def test_connected_components_converge_in_few_iterations_on_long_chains(
    spark, stored_steps
):
    components_df = transfer_graph.find_connected_components(
        transfers(
            spark,
            [
                *build_transfer_chain("a", CHAIN_LENGTH),
                *build_transfer_chain("b", 3),
                ("", "", 0),
            ],
        )
    )
    counts_df = components_df.groupBy("group_id", "group_size").count()
    assert collect_sorted_rows(counts_df) == [
        ("", 1, 1),
        ("a0000", CHAIN_LENGTH + 1, CHAIN_LENGTH + 1),
        ("b0000", 4, 4),
    ]
    assert stored_steps.call_count < 30


def test_trace_fully_traverses_long_branching_chains_in_few_iterations(
    spark, stored_steps
):
    leaf_edges = [
        (f"a{hop:04d}", f"leaf{hop:04d}", 9000) for hop in range(1, CHAIN_LENGTH + 1)
    ]
    edges = [
        *build_transfer_chain("a", CHAIN_LENGTH),
        *leaf_edges,
        ("a0500", "too-early", 248),
        ("a0500", "just-in-time", 249),
    ]
    trace_df = transfer_graph.trace_alerted_money(
        transfers(spark, edges), create_df(spark, ALERTS, [{"event_id": "t0"}])
    )
    expected_chain = [
        (f"a{hop + 1:04d}", at(hop // 2), hop == 0) for hop in range(CHAIN_LENGTH)
    ]
    expected_leaves = [(leaf, at(second), False) for _, leaf, second in leaf_edges]
    assert collect_sorted_rows(trace_df) == [
        *expected_chain,
        ("just-in-time", at(249), False),
        *expected_leaves,
    ]
    assert stored_steps.call_count < 30


def test_detects_rings_through_hub_account(spark):
    hub_edges = [
        edge for n in range(200) for edge in ((f"s{n}", "hub", 0), ("hub", f"s{n}", 0))
    ]
    peer_edges = [("s1", "s2", 0), ("s1", "s2", 1), ("s4", "s3", 0)]
    rings_df = transfer_graph.transfer_rings(transfers(spark, hub_edges + peer_edges))
    assert collect_sorted_rows(rings_df) == [
        ("hub", "s1", "s2", 4, 2000),
        ("hub", "s4", "s3", 3, 2000),
    ]


def test_pagerank_redistributes_dangling_node_score_evenly(spark):
    scores = dict(
        collect_sorted_rows(
            transfer_graph.compute_weighted_pagerank(
                transfers(spark, [("", "b", 0)]), iterations=1
            )
        )
    )
    assert scores == pytest.approx({"": 0.075 + 0.85 * 0.25, "b": 0.075 + 0.85 * 0.75})
