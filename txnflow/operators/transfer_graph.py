"""The graph of accounts that transfers link.

Every step is a join or a partial aggregation, so a hub account is split over tasks like any hot key. No
adjacency list is ever built. Iterations store their results in the shared folder and survive the loss
of any executor.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnflow.functions.money import (
    is_finite,
    get_limb_count,
    total_to_decimal,
    sum_cents,
)
from txnflow.operators.accounts import with_alert_flag
from txnflow.operators.components import connected_components
from txnflow.operators.money_events import with_cents
from txnflow.operators.skew import top_n_per_key, join_lookup, union_all
from txnflow.sources.scratch import materialized

RING_AMOUNT = 1000.0
RANK_ITERATIONS = 20
DAMPING = 0.85
# Hops that share one job, and with it one shuffle of the edges.
HOPS_PER_JOB = 5
JOBS_BEFORE_SHORTCUTS = 2
# The legs of each length that one account offers for doubling.
SHORTCUTS = 3


def transfer_rings(transfers: DataFrame, above: float = RING_AMOUNT) -> DataFrame:
    """Three accounts that pass amounts ``above`` a limit on in a circle, starting at the least account.

    A ring is looked for only at its least connected account. That keeps hubs from pairing their senders
    with their receivers, and bounds the work for m legs by m ** 1.5 (Suri and Vassilvitskii, 2011).
    """
    total = total_to_decimal(sum_cents("cents", get_limb_count(transfers)))
    legs = materialized(
        with_cents(_build_transfer_edges(transfers, above))
        .groupBy("sender", "receiver")
        .agg(
            F.struct(F.count("*").alias("transfers"), total.alias("total")).alias("leg")
        )
    )
    degrees = (
        legs.select(F.explode(F.array("sender", "receiver")).alias("account"))
        .groupBy("account")
        .count()
    )
    ranked = legs
    for end in ("sender", "receiver"):
        ranked = join_lookup(ranked, degrees.toDF(end, f"{end}_degree"), [end])
    rises = F.expr(
        "struct(sender_degree AS d, sender AS a) < struct(receiver_degree AS d, receiver AS a)"
    )
    outgoing = ranked.filter(rises).selectExpr(
        "sender AS x", "receiver AS y", "leg AS xy"
    )
    incoming = ranked.filter(~rises).selectExpr(
        "sender AS z", "receiver AS x", "leg AS zx"
    )
    rings = join_lookup(
        outgoing.join(incoming, "x"), legs.toDF("y", "z", "yz"), ["y", "z"]
    )
    rotations = (
        F.struct(
            *(
                F.col(corner).alias(f"account_{name}")
                for corner, name in zip(corners, "abc", strict=True)
            )
        )
        for corners in ("xyz", "yzx", "zxy")
    )
    return rings.withColumn("ring", F.least(*rotations)).select(
        "ring.*",
        F.expr("xy.transfers + yz.transfers + zx.transfers AS transfer_count"),
        F.least("xy.total", "yz.total", "zx.total").alias("circulated"),
    )


def find_connected_components(transfers: DataFrame) -> DataFrame:
    """Each account with the least account and the size of the group that chains of transfers link it to."""
    groups = connected_components(
        transfers.selectExpr("from_account AS a", "to_account AS b").dropna()
    )
    return groups.selectExpr(
        "node AS account", "component AS group_id", "component_size AS group_size"
    )


def trace_alerted_money(transfers: DataFrame, alerts: DataFrame) -> DataFrame:
    """Every account that money from an alerted transfer can have reached, and the earliest time it did.

    Money moves on only by transfers that leave an account at or after the time it arrived there.
    ``direct`` marks the receivers of the alerted transfers themselves. Each hop starts only from the accounts
    whose time just improved, and uses only the legs that can still improve their receiver. Trails have no length
    limit; once they turn out long, shortcuts of doubling length carry the search along them.
    """
    dated = transfers.dropna(subset=["from_account", "to_account", "created_at"])
    legs = dated.selectExpr(
        "from_account AS account",
        "created_at AS leaves",
        "to_account AS receiver",
        "created_at AS arrives",
    ).withColumn("level", F.lit(0))
    reached = materialized(
        with_alert_flag(dated, alerts)
        .filter("alerted")
        .groupBy(F.col("to_account").alias("account"))
        .agg(
            F.min("created_at").alias("reached_at"),
            F.lit(True).alias("direct"),
            F.lit(True).alias("improved"),
        )
    )
    for job in count():
        if reached.filter("improved").isEmpty():
            return reached.drop("improved")
        if job >= JOBS_BEFORE_SHORTCUTS:
            legs = legs.unionByName(
                _build_shortcut_edges(legs, job - JOBS_BEFORE_SHORTCUTS)
            )
        known = reached.selectExpr("account AS receiver", "reached_at")
        useful = join_lookup(legs, known, ["receiver"], "left").filter(
            "(arrives >= reached_at) IS NOT true"
        )
        legs = materialized(useful.select(legs.columns))
        reached = materialized(_propagate_reachability(legs, reached))


def _propagate_reachability(legs: DataFrame, reached: DataFrame) -> DataFrame:
    """``reached`` after some hops. An account is ``improved`` if only the last hop found its best time."""
    arrivals = [reached.withColumn("improved", F.lit(False))]
    frontier = reached.filter("improved")
    for hop in range(1, HOPS_PER_JOB + 1):
        moved = join_lookup(legs, frontier, ["account"]).filter("leaves >= reached_at")
        frontier = moved.groupBy(F.col("receiver").alias("account")).agg(
            F.min("arrives").alias("reached_at")
        )
        # The filter that the next hop implies. With it both uses of the frontier have one plan, and share its work.
        frontier = frontier.filter("account IS NOT NULL AND reached_at IS NOT NULL")
        arrivals.append(
            frontier.withColumns(
                {"direct": F.lit(False), "improved": F.lit(hop == HOPS_PER_JOB)}
            )
        )
    improved = F.expr("NOT min(reached_at) <=> min(if(improved, NULL, reached_at))")
    return (
        union_all(arrivals)
        .groupBy("account")
        .agg(
            F.min("reached_at").alias("reached_at"),
            F.max("direct").alias("direct"),
            improved.alias("improved"),
        )
    )


def _build_shortcut_edges(legs: DataFrame, level: int) -> DataFrame:
    """Shortcuts of two legs of ``level``. Dead ends are left out, and each account offers only its earliest few."""
    departures = legs.groupBy(F.col("account").alias("receiver")).agg(
        F.max("leaves").alias("last_departure")
    )
    leading_on = join_lookup(
        legs.filter(F.col("level") == level), departures, ["receiver"]
    )
    leading_on = leading_on.filter("arrives <= last_departure").select(
        "account", "leaves", "receiver", "arrives"
    )
    chosen = top_n_per_key(
        leading_on.distinct(),
        ["account"],
        ["arrives", F.desc("leaves"), "receiver"],
        SHORTCUTS,
    )
    onward = chosen.drop("position").toDF(
        "receiver", "next_leaves", "next_receiver", "next_arrives"
    )
    return (
        join_lookup(chosen, onward, ["receiver"])
        .filter("arrives <= next_leaves AND next_receiver != account")
        .selectExpr(
            "account", "leaves", "next_receiver AS receiver", "next_arrives AS arrives"
        )
        .withColumn("level", F.lit(level + 1))
    )


def compute_weighted_pagerank(
    transfers: DataFrame, iterations: int = RANK_ITERATIONS, damping: float = DAMPING
) -> DataFrame:
    """PageRank weighted by amount: a ``score`` for how much money tends to collect in each account.

    In every iteration, accounts pass ``damping`` of their score on to their receivers, and whatever is not
    passed on is dealt out evenly. That rest is kept in a pool, one more node that stands for an even share
    at every account. An iteration is then a single join and sum, with no total to wait for.
    """
    if iterations < 1:
        raise ValueError("ranking takes at least one iteration")
    flows = (
        _build_transfer_edges(transfers, 0)
        .groupBy("sender", "receiver")
        .agg(F.sum("amount").alias("amount"))
    )
    ends = flows.selectExpr(
        "stack(2, sender, amount, receiver, 0D) AS (sender, amount)"
    )
    accounts = materialized(ends.groupBy("sender").agg(F.sum("amount").alias("sent")))
    size = max(accounts.count(), 1)

    def node(account: str) -> Column:
        """The prefix leaves the empty name free for the pool."""
        return F.concat(F.lit("@"), account)

    pool = F.lit("")
    passed_on = join_lookup(flows, accounts, ["sender"]).select(
        node("sender"), node("receiver"), F.expr("amount / sent") * damping
    )
    pooled = accounts.select(
        node("sender"), pool, F.when(F.col("sent") > 0, 1 - damping).otherwise(1.0)
    )
    edges = passed_on.union(pooled).toDF("node", "target", "share")
    from_pool = (
        edges.groupBy("target")
        .agg((F.sum("share") / size).alias("share"))
        .withColumn("node", pool)
    )
    edges = materialized(edges.unionByName(from_pool))

    # All of the score starts in the pool, so after one iteration it lies where the pool's edges lead.
    scores = edges.filter(F.col("node") == pool).selectExpr(
        "target AS node", "share AS score"
    )
    for iteration in range(2, iterations + 1):
        moved = join_lookup(edges, scores, ["node"]).groupBy(
            F.col("target").alias("node")
        )
        scores = moved.agg(F.expr("sum(score * share) AS score"))
        if iteration % HOPS_PER_JOB == 0 or iteration == iterations:
            scores = materialized(scores)
    even_share = (
        scores.filter(F.col("node") == pool).agg(F.sum("score") / size).scalar()
    )
    own = accounts.select(
        F.col("sender").alias("account"), node("sender").alias("node")
    ).join(scores, "node", "left")
    return own.select("account", (F.zeroifnull("score") + even_share).alias("score"))


def _build_transfer_edges(transfers: DataFrame, above: float) -> DataFrame:
    moved = transfers.filter(
        F.expr("from_account != to_account")
        & is_finite("amount")
        & (F.col("amount") > above)
    )
    return moved.selectExpr(
        "from_account AS sender", "to_account AS receiver", "amount"
    )
