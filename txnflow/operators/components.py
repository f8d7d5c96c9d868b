"""Connected components of an edge list, using only joins and partial aggregations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnflow.operators.skew import join_lookup
from txnflow.sources.scratch import materialized

LINKS_PER_TASK = 50_000


def connected_components(links: DataFrame) -> DataFrame:
    """Label each ``node`` in ``links`` (a, b) with its ``component`` (the smallest node id) and ``component_size``.

    Uses randomised contraction: nodes merge into randomly ranked neighbours until no edges remain. Each iteration
    removes a constant fraction of the nodes, so even a long chain takes O(log n) iterations (Bögeholz, Brand and Todor,
    2020). No adjacency list is built, so a high-degree node is split across tasks like any hot key.
    Nodes must not be null.
    """
    links, edge_count = _materialize_edges(links)
    if not edge_count:
        return links.selectExpr("a AS node", "b AS component", "0L AS component_size")
    iterations = []
    while edge_count:
        num_partitions = 1 + edge_count // LINKS_PER_TASK
        representatives = materialized(
            _find_local_representatives(links).coalesce(num_partitions)
        )
        iterations.append((representatives, num_partitions))
        for endpoint in ("a", "b"):
            relabelled = join_lookup(
                links, representatives.toDF(endpoint, "leader"), [endpoint]
            )
            links = relabelled.drop(endpoint).withColumnRenamed("leader", endpoint)
        links, edge_count = _materialize_edges(links.filter("a != b"), num_partitions)
    assignments, num_partitions = iterations.pop()
    for representatives, num_partitions in reversed(iterations):
        assignments = _update_representatives(representatives, assignments).coalesce(
            num_partitions
        )
    assignments = materialized(assignments) if iterations else assignments
    components = assignments.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("component_size")
    )
    return join_lookup(assignments, components, ["leader"]).drop("leader")


def _materialize_edges(
    links: DataFrame, num_partitions: int | None = None
) -> tuple[DataFrame, int]:
    distinct_edges = links.selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    ).distinct()
    edges = materialized(
        distinct_edges.coalesce(num_partitions) if num_partitions else distinct_edges
    )
    return edges, edges.count()


def _find_local_representatives(links: DataFrame) -> DataFrame:
    """Find each node's representative (``leader``) by taking two hops to the lowest-ranked neighbour or itself."""

    def hash_rank(node_column: str) -> Column:
        return F.struct(
            F.xxhash64(node_column).alias("draw"), F.col(node_column).alias("node")
        )

    parents = (
        links.select(
            F.explode(F.array("a", "b")).alias("node"),
            F.least(hash_rank("a"), hash_rank("b")).alias("lowest"),
        )
        .groupBy("node")
        .agg(F.min("lowest")["node"].alias("leader"))
    )
    return _update_representatives(parents, parents)


def _update_representatives(
    assignments: DataFrame, representatives: DataFrame
) -> DataFrame:
    joined = join_lookup(
        assignments, representatives.toDF("leader", "next_leader"), ["leader"], "left"
    )
    return joined.selectExpr("node", "coalesce(next_leader, leader) AS leader")
