"""Connected components of a similarity join, computed without comparing all pairs in a bucket.

A pair whose nodes are already connected cannot change the components. Each bucket is therefore first compared with
a single pivot, which connects a cluster of near-duplicates in a linear number of comparisons. Only pairs that are
still unconnected are then compared exhaustively, so the result is the same as if every link had been computed.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnflow.llm.steps import stored
from txnflow.operators.components import connected_components
from txnflow.operators.skew import join_lookup

PairFilter = Callable[[Column, Column], Column]
Verifier = Callable[[DataFrame], DataFrame]

# The self-join for a bucket's remaining pairs is split into tiles of about this many rows per side.
TILE_ROWS = 1024
# Resample pivots while more than this many pairs remain per unresolved row and each round at least halves them.
PAIRS_PER_ROW = 256
ROWS_PER_TASK = 100_000

_GROUP_PAIR = ("a_group", "a_component", "b_group", "b_component")


@dataclass(frozen=True)
class SimilarityJoin:
    """Inputs and predicates of a similarity join.

    Two nodes are linked if their groups pass ``may_link`` in a shared bucket and the nodes pass ``verify``.

    Attributes:
        postings: Materialised rows (bucket, group, traits). The smallest ``traits`` selects a bucket's first pivot.
        members: Materialised rows (group, node), one per node. A group's id is the id of one of its nodes.
        may_link: A symmetric, reflexive predicate on the traits of two postings.
        verify: Filters candidate node pairs (a, b) to those that are similar.
        may_match: A cheap prefilter on an extra ``sketch`` column of ``members``, which all similar nodes must pass.
            It is applied while groups are expanded, so failing pairs are never materialised.
        likely: Additional postings whose buckets cover many links, but not all. Searched before ``postings``.
    """

    postings: DataFrame
    members: DataFrame
    may_link: PairFilter
    verify: Verifier
    may_match: PairFilter | None = None
    likely: DataFrame | None = None


def find_similarity_components(join: SimilarityJoin) -> DataFrame:
    """Label each ``node`` with its ``component``, the smallest node id in its connected component."""
    tasks = 1 + join.postings.count() // ROWS_PER_TASK
    intra_group_pairs = join.members.filter("node != group").selectExpr(
        "group AS a", "node AS b"
    )
    seed_postings = join.postings if join.likely is None else join.likely
    seed_postings = seed_postings.withColumns(
        dict.fromkeys(("node", "component"), F.col("group"))
    )
    pairs = _generate_pivot_pairs(
        seed_postings, seed_postings, F.col("traits"), join.may_link
    ).union(intra_group_pairs)
    labelled = _merged(
        join.members.withColumn("component", F.col("node")), join.verify(pairs), tasks
    )
    prev_pair_count = math.inf
    for iteration in count():
        unresolved = stored(
            _find_unresolved_postings(join.postings, labelled).coalesce(tasks)
        )
        row_count, pair_count = unresolved.agg(
            F.count("*"), F.sum(F.col("outsiders").cast("double"))
        ).first()
        if not row_count:
            break
        if iteration == 0 and join.likely is not None:
            pairs = _generate_pivot_pairs(
                unresolved, unresolved, F.col("traits"), join.may_link
            )
        elif PAIRS_PER_ROW * row_count < pair_count <= prev_pair_count / 2:
            pivot_candidates = unresolved.filter("component != largest")
            pairs = _generate_pivot_pairs(
                unresolved,
                pivot_candidates,
                F.xxhash64("node", F.lit(iteration)),
                join.may_link,
            )
        else:
            pairs = _expand_to_member_pairs(
                _generate_group_pairs(unresolved, join.may_link),
                labelled,
                join.may_match,
            )
            labelled = _merged(labelled, join.verify(pairs), tasks)
            break
        labelled = _merged(labelled, join.verify(pairs), tasks)
        prev_pair_count = pair_count
    return labelled.select("node", "component")


def find_similar_pairs(join: SimilarityJoin) -> DataFrame:
    """Return the ``verify`` output for every link (a, b) with a < b; n near-duplicates yield about n * n / 2 rows."""
    labelled = join.members.withColumn("component", F.col("group"))
    self_pairs = (
        join.members.filter("node != group")
        .select(*["group"] * 4)
        .toDF(*_GROUP_PAIR)
        .distinct()
    )
    group_pairs = _generate_group_pairs(
        stored(_find_unresolved_postings(join.postings, labelled)), join.may_link
    ).union(self_pairs)
    return join.verify(
        _expand_to_member_pairs(group_pairs, labelled, join.may_match).filter("a != b")
    )


def with_pair_values(pairs: DataFrame, values: DataFrame) -> DataFrame:
    """Join ``values`` (node, value) to both sides of ``pairs`` (a, b), as ``of_a`` and ``of_b``."""
    for side in ("a", "b"):
        pairs = join_lookup(pairs, values.toDF(side, f"of_{side}"), [side])
    return pairs


def _generate_pivot_pairs(
    postings: DataFrame, pivot_candidates: DataFrame, rank: Column, may_link: PairFilter
) -> DataFrame:
    pivot = F.min(F.struct(rank.alias("rank"), "node", "component", "traits")).alias(
        "pivot"
    )
    return (
        join_lookup(postings, pivot_candidates.groupBy("bucket").agg(pivot), ["bucket"])
        .filter(
            (F.col("component") != F.col("pivot.component"))
            & may_link(F.col("traits"), F.col("pivot.traits"))
        )
        .selectExpr("pivot.node AS a", "node AS b")
        .distinct()
    )


def _merged(labelled: DataFrame, links: DataFrame, tasks: int) -> DataFrame:
    """Merge the components in ``labelled`` that are connected by the node-level ``links``."""
    edges = with_pair_values(
        links.select("a", "b"), labelled.select("node", "component")
    )
    components = connected_components(
        edges.filter("of_a != of_b").selectExpr("of_a AS a", "of_b AS b")
    )
    label_mapping = components.selectExpr("node AS component", "component AS joined")
    relabelled = join_lookup(labelled, label_mapping, ["component"], "left")
    return stored(
        relabelled.withColumn("component", F.coalesce("joined", "component"))
        .drop("joined")
        .coalesce(tasks)
    )


def _find_unresolved_postings(postings: DataFrame, labelled: DataFrame) -> DataFrame:
    """Return postings in buckets that still span multiple components, with one node per component of their group."""
    labelled_postings = join_lookup(
        postings,
        labelled.groupBy("group", "component").agg(F.min("node").alias("node")),
        ["group"],
    )
    bucket_stats = (
        labelled_postings.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            F.expr("max(struct(count, component)).component AS largest"),
            F.expr("sum(count) AS total"),
            F.expr("sum(count) - max(count) AS outsiders"),
        )
        .filter("outsiders > 0")
    )
    return join_lookup(labelled_postings, bucket_stats, ["bucket"])


def _generate_group_pairs(unresolved: DataFrame, may_link: PairFilter) -> DataFrame:
    """Return pairs of (group, component) keys from different components that pass ``may_link`` in a shared bucket.

    Near-duplicates share many buckets, so a pair that already passed in the previous bucket is skipped.
    """
    window = Window.partitionBy("group", "component").orderBy("traits", "bucket")
    unresolved = unresolved.withColumn(
        "before", F.lag(F.struct("bucket", "traits")).over(window)
    )
    already_paired = F.expr("x.before.bucket = y.before.bucket") & may_link(
        F.col("x.before.traits"), F.col("y.before.traits")
    )

    def assign_tiles(df: DataFrame, count_col: str, other_count_col: str) -> DataFrame:
        other_tiles = F.explode(
            F.sequence(F.lit(0), F.ceil(F.col(other_count_col) / TILE_ROWS) - 1)
        )
        tile = F.pmod(
            F.xxhash64("group", "component"), F.ceil(F.col(count_col) / TILE_ROWS)
        )
        return df.select(
            "*",
            tile.alias(f"{count_col}_tile"),
            other_tiles.alias(f"{other_count_col}_tile"),
        )

    minority_postings = assign_tiles(
        unresolved.filter("component != largest"), "outsiders", "total"
    ).alias("x")
    all_postings = assign_tiles(unresolved, "total", "outsiders").alias("y")
    return (
        minority_postings.join(all_postings, ["bucket", "outsiders_tile", "total_tile"])
        .filter("y.component = y.largest OR x.component < y.component")
        .filter(
            may_link(F.col("x.traits"), F.col("y.traits"))
            & ~already_paired.eqNullSafe(True)
        )
        .select("x.group", "x.component", "y.group", "y.component")
        .toDF(*_GROUP_PAIR)
        .distinct()
    )


def _expand_to_member_pairs(
    pairs: DataFrame, labelled: DataFrame, may_match: PairFilter | None
) -> DataFrame:
    for side in ("a", "b"):
        members = labelled.toDF(*(f"{side}_{column}" for column in labelled.columns))
        pairs = join_lookup(pairs, members, [f"{side}_group", f"{side}_component"])
    if may_match:
        pairs = pairs.filter(may_match(F.col("a_sketch"), F.col("b_sketch")))
    return pairs.selectExpr(
        "least(a_node, b_node) AS a", "greatest(a_node, b_node) AS b"
    ).distinct()
