"""Email uniqueness conflict resolution for users who claim and release emails in a known order.

The input is *steps* (seq, user, email): a user claims an email, or releases their current one if ``email`` is null.
A claim is rejected if another user owns the email; otherwise it releases the user's previous email. Steps with a
negative ``seq`` represent the initial owners.

Users who claim the same email form a conflict *group*, which is replayed in a single sorted scan. A group too large
for one task is first split at points in the sequence where the outcome is known. A user gets a new key at a claim that
is guaranteed to succeed, and an email gets a new key once all possible owners have released it. Re-keying preserves
every outcome while breaking the group into smaller connected components.
"""

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnflow.operators import user_scans
from txnflow.operators.components import connected_components
from txnflow.operators.ordering import SEQUENCE, with_running_aggregates
from txnflow.operators.skew import top_n_per_key, join_lookup, union_all
from txnflow.sources.scratch import materialized

# Target maximum steps per replay task, and maximum split rounds before an oversized group is replayed as is.
TASK_STEPS = 250_000
MAX_CUTS = 12

_STEP = (SEQUENCE, "user", "email")
_NEVER = 1 << 62

# Pickle the scan module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(user_scans)


def find_rejected_claims(steps: DataFrame) -> DataFrame:
    """Return the ``seq`` of each rejected claim.

    Internally, steps are mapped to odd sequence numbers so that a synthetic release can be inserted before each one.
    """
    renumbered = steps.selectExpr(
        "2 * seq + 1 AS seq", "user", "email", "2 * seq + 1 AS stays_until"
    )
    steps = materialized(_with_claim_eligibility(materialized(renumbered)))
    rejected, pending_steps, prev_claim_count = (
        [steps.filter("NOT has_chance")],
        steps.filter("has_chance"),
        None,
    )
    for split_round in range(MAX_CUTS + 1):
        grouped = materialized(_group_conflicting_steps(pending_steps))
        is_large = F.col("group_steps") > TASK_STEPS
        claim_count = grouped.filter(is_large & F.isnotnull("email")).count()
        if claim_count in (0, prev_claim_count) or split_round == MAX_CUTS:
            rejected.append(_replayed(grouped))
            break
        steps = materialized(
            _with_claim_eligibility(
                materialized(
                    _split_user_histories(grouped.filter(is_large).select(*_STEP))
                )
            )
        )
        rejected += [
            _replayed(grouped.filter(~is_large)),
            steps.filter("is_blocked OR NOT has_chance"),
        ]
        pending_steps = materialized(
            _split_email_histories(steps.filter("has_chance AND NOT is_blocked"))
        )
        prev_claim_count = claim_count
    return union_all(df.selectExpr("seq div 2 AS seq") for df in rejected)


def _with_claim_eligibility(steps: DataFrame) -> DataFrame:
    """Add ``has_chance``, which is false for claims that are rejected regardless of other outcomes.

    An email always has an owner after a claim. The next claim can only succeed if an earlier claimant may have released
    it in between, or if the claiming user may already own it. A claimant may release an email between their first and
    last commands, unless all of them claim that same email, but not before their claim's ``stays_until``.
    """
    claims = steps.filter(F.isnotnull("email"))
    activity = (
        steps.filter("seq >= 0")
        .groupBy("user")
        .agg(
            F.min(SEQUENCE).alias("first"),
            F.max(SEQUENCE).alias("last"),
            F.expr(
                "if(count(email) = count(*) AND min(email) = max(email), min(email), NULL) AS sole_email"
            ),
        )
    )
    first_claims = claims.groupBy("user", "email").agg(
        F.min(SEQUENCE).alias("since"), F.min("stays_until").alias("stays")
    )
    release_bounds = (
        join_lookup(first_claims, activity, ["user"])
        .filter("last > since AND NOT email <=> sole_email")
        .selectExpr(
            "email", "stack(2, greatest(stays, first), 1, last, -1) AS (seq, movers)"
        )
        .groupBy("email", SEQUENCE)
        .agg(F.sum("movers").alias("movers"))
    )
    is_claim = F.isnull("movers")
    sort_key = F.col("tick")
    timeline = union_all([claims.select(*_STEP), release_bounds])
    timeline = timeline.withColumn(
        "tick", F.col(SEQUENCE) * 2 + (~is_claim).cast("int")
    )
    latest = {
        "claimed": F.when(is_claim, sort_key),
        "moved": F.when(~is_claim, sort_key),
    }
    first_eligible_claims = (
        with_running_aggregates(
            timeline, ["email"], "tick", sums={"moving": F.col("movers")}, maxima=latest
        )
        .filter(
            is_claim
            & F.expr("seq < 0 OR claimed IS NULL OR moving > 0 OR moved > claimed")
        )
        .groupBy("user", "email")
        .agg(F.min(SEQUENCE).alias("first_chance"))
    )
    joined = join_lookup(steps, first_eligible_claims, ["user", "email"], "left")
    return joined.selectExpr(
        *steps.columns, "email IS NULL OR (seq >= first_chance) IS true AS has_chance"
    )


def _group_conflicting_steps(steps: DataFrame) -> DataFrame:
    """Return the steps of users with conflicting claims, adding their ``group`` and its size in ``group_steps``."""
    claims = steps.filter(F.isnotnull("email"))
    user_pairs = join_lookup(
        claims, claims.groupBy("email").agg(F.min("user").alias("rival")), ["email"]
    )
    groups = connected_components(
        user_pairs.filter("user != rival").selectExpr("user AS a", "rival AS b")
    )
    members = groups.selectExpr("node AS user", "component AS group").join(
        steps.groupBy("user").count(), "user"
    )
    with_sizes = join_lookup(
        members,
        members.groupBy("group").agg(F.sum("count").alias("group_steps")),
        ["group"],
    )
    return join_lookup(steps.select(*_STEP), with_sizes.drop("count"), ["user"])


def _split_user_histories(steps: DataFrame) -> DataFrame:
    """Re-key each user at every uncontested claim, inserting a release for the previous key just before it.

    An email's first claimant is guaranteed to succeed until another user claims it, and owns it at least until their
    own next step. Competing claims up to that point are flagged ``is_blocked``.
    """
    reversed_steps = steps.withColumn("back", -F.col(SEQUENCE))
    with_next_step = with_running_aggregates(
        reversed_steps, ["user"], "back", maxima={"next": F.col("back")}
    )
    steps = materialized(
        with_next_step.selectExpr(
            *_STEP, f"coalesce(-next - 1, {_NEVER}) AS stays_until"
        )
    )

    claimants = (
        steps.filter(F.isnotnull("email"))
        .groupBy("email", "user")
        .agg(F.min(SEQUENCE).alias("rival_at"))
    )
    conflicts = (
        top_n_per_key(claimants, ["email"], ["rival_at"], 2)
        .filter("position = 2")
        .select("email", "rival_at")
    )
    steps = join_lookup(steps, conflicts, ["email"], "left")
    is_uncontested = F.expr("email IS NOT NULL AND (seq >= rival_at) IS NOT true")
    ownership = (
        steps.filter(is_uncontested)
        .groupBy("email")
        .agg(F.max("stays_until").alias("held_until"))
    )
    marker_columns = {
        "cut": F.when(is_uncontested & (F.col(SEQUENCE) >= 0), F.col(SEQUENCE)),
        "is_blocked": F.expr("(seq BETWEEN rival_at AND held_until) IS true"),
    }
    steps = materialized(
        join_lookup(steps, ownership, ["email"], "left").withColumns(marker_columns)
    )

    steps = with_running_aggregates(
        steps, ["user"], maxima={"last_cut": F.col("cut"), "last_step": F.col(SEQUENCE)}
    )
    releases = steps.filter("cut IS NOT NULL AND last_step IS NOT NULL").selectExpr(
        "seq - 1 AS seq",
        "coalesce(last_cut, -1) || ':' || user AS user",
        "false AS is_blocked",
    )
    rekeyed = steps.withColumn(
        "user", F.expr("coalesce(cut, last_cut, -1) || ':' || user")
    )
    return union_all([rekeyed.select(*_STEP, "stays_until", "is_blocked"), releases])


def _split_email_histories(steps: DataFrame) -> DataFrame:
    """Re-key each email at every claim that follows the final release of all its earlier claimants."""
    releases = steps.filter(F.isnull("email")).select(*_STEP)
    last_releases = releases.groupBy("user").agg(F.max(SEQUENCE).alias("leaves_at"))
    claims = join_lookup(
        steps.filter(F.isnotnull("email")).select(*_STEP),
        last_releases,
        ["user"],
        "left",
    )
    claims = with_running_aggregates(
        claims,
        ["email"],
        maxima={"wanted_until": F.coalesce("leaves_at", F.lit(_NEVER))},
    )
    split_seq = F.expr("if(wanted_until < seq, seq, NULL)")
    claims = with_running_aggregates(
        materialized(claims.withColumn("cut", split_seq)),
        ["email"],
        maxima={"last_cut": F.col("cut")},
    )
    return claims.selectExpr(
        SEQUENCE, "user", "coalesce(cut, last_cut, -1) || ':' || email AS email"
    ).union(releases)


def _replayed(grouped: DataFrame) -> DataFrame:
    sorted_steps = grouped.repartition("group").sortWithinPartitions("group", SEQUENCE)
    return sorted_steps.select("group", *_STEP).mapInArrow(
        user_scans.refused_claims, "seq bigint"
    )
