"""Assemble WARC records into captures, with one nested row per fetch.

The records of a fetch may be spread across files. They are linked by ``WARC-Concurrent-To``, but crawlers differ
in which record carries that header, so links are followed in both directions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnflow.llm.steps import stored
from txnflow.operators.ordering import with_running_aggregates, with_sequence
from txnflow.operators.skew import join_lookup, union_all

ANSWER_TYPES = ("response", "revisit", "resource")
COMPANION_TYPES = ("request", "metadata")
COMPANIONS_PER_ROW = 1000

_HEAD = (
    "date",
    "record_id",
    "record_type",
    "target_uri",
    "start_line",
    "fields",
    "warc_fields",
    "problem",
)
_CONTENT = ("payload", "payload_bytes", "payload_digest")


def assemble_captures(records: DataFrame) -> DataFrame:
    """Nest ``records`` from ``read_warc`` into one row per capture, splitting oversized captures across rows.

    Each row contains ``capture_id``, the id of its response, revisit or resource record; that record as
    ``response``; its ``requests`` and ``metadata`` records sorted by date and id; and the ``payload`` with its
    size and digest. A revisit takes the payload columns of the record it ``refers_to``, or nulls if that is missing.

    A request or metadata record is assigned to the response it is linked to, directly or else through one
    intermediate record. Ties go to the lowest id. Unmatched records form captures with a null ``response``. Records
    are deduplicated by id, a missing id is replaced with a content hash, and other record types and columns are
    dropped.

    ``n_companions`` counts a capture's request and metadata records, all of which are nested. The row with ``part`` 0
    holds the response, the payload and the first ``COMPANIONS_PER_ROW`` records. The rest follow in order in parts
    1, 2 and so on, which repeat only ``capture_id`` and ``n_companions``.
    """
    records = _with_record_ids(records)
    responses = records.filter(F.col("record_type").isin(*ANSWER_TYPES)).dropDuplicates(
        ["record_id"]
    )

    originals = responses.filter("record_type != 'revisit'").select(
        F.col("record_id").alias("refers_to"), *_CONTENT
    )
    revisits = join_lookup(
        responses.filter("record_type = 'revisit'").drop(*_CONTENT),
        originals,
        ["refers_to"],
        "left",
    )
    responses = responses.filter("record_type != 'revisit'").unionByName(revisits)
    responses = responses.withColumn("capture_id", F.col("record_id"))

    def get_sorted_records(record_type: str) -> Column:
        matching_records = F.filter(
            "companions", lambda record: record["record_type"] == record_type
        )
        return F.coalesce(
            F.array_sort(matching_records, _compare_by_date_and_id), F.array()
        )

    related_records = _aggregate_related_records(records)
    first_parts = responses.join(
        related_records.filter("part = 0"), "capture_id", "full"
    )
    return union_all([first_parts, related_records.filter("part > 0")]).select(
        "capture_id",
        F.zeroifnull("n_companions").alias("n_companions"),
        F.when(F.col("record_id").isNotNull(), F.struct(*_HEAD)).alias("response"),
        get_sorted_records("request").alias("requests"),
        get_sorted_records("metadata").alias("metadata"),
        "refers_to",
        *_CONTENT,
        F.zeroifnull("part").alias("part"),
    )


def capture_members(records: DataFrame) -> DataFrame:
    """Return deduplicated request and metadata records with the ``capture_id`` that ``assemble_captures`` assigns."""
    records = _with_record_ids(records)
    return _join_capture_ids(records, _resolve_capture_ids(records))


def _with_record_ids(records: DataFrame) -> DataFrame:
    content_hash = F.sha2(
        F.to_json(F.struct(*_HEAD, "concurrent_to", "payload_digest")), 256
    )
    projected_df = records.select(*_HEAD, *_CONTENT, "concurrent_to", "refers_to")
    return stored(
        projected_df.withColumn("record_id", F.coalesce("record_id", content_hash))
    )


def _join_capture_ids(records: DataFrame, capture_ids: DataFrame) -> DataFrame:
    related_records = records.filter(
        F.col("record_type").isin(*COMPANION_TYPES)
    ).dropDuplicates(["record_id"])
    return related_records.join(capture_ids, "record_id")


def _aggregate_related_records(records: DataFrame) -> DataFrame:
    """Collect request and metadata records by capture and ``part``, with the total count for each capture."""
    capture_ids = stored(_resolve_capture_ids(records))
    hot_keys = stored(
        capture_ids.groupBy("capture_id")
        .count()
        .filter(F.col("count") > COMPANIONS_PER_ROW)
    )
    members = _join_capture_ids(records, capture_ids).withColumn(
        "part", F.lit(0).cast("long")
    )
    if not hot_keys.isEmpty():
        regular_df, hot_df = (
            join_lookup(members, hot_keys, ["capture_id"], how)
            for how in ("left_anti", "left_semi")
        )
        members = regular_df.unionByName(_assign_parts(hot_df))
    related_records = F.collect_list(F.struct(*_HEAD, "payload")).alias("companions")
    parts = (
        members.groupBy("capture_id", "part")
        .agg(related_records)
        .join(hot_keys, "capture_id", "left")
    )
    return parts.selectExpr(
        "capture_id",
        "part",
        "companions",
        "coalesce(count, size(companions)) AS n_companions",
    )


def _assign_parts(members: DataFrame) -> DataFrame:
    """Assign each record a ``part`` within its capture by date and id, without sorting a whole capture in one task."""
    ordered_df = with_sequence(members, ["capture_id", "date", "record_id"])
    numbered_df = with_running_aggregates(
        ordered_df, ["capture_id"], sums={"before": F.lit(1)}
    )
    return numbered_df.withColumn(
        "part", F.expr(f"before div {COMPANIONS_PER_ROW}")
    ).select(members.columns)


def _resolve_capture_ids(records: DataFrame) -> DataFrame:
    """Resolve the ``capture_id`` of each request and metadata record."""
    links = records.select(
        "record_id", "record_type", F.explode_outer("concurrent_to").alias("other")
    )
    is_response, is_related = (
        F.col("record_type").isin(*types) for types in (ANSWER_TYPES, COMPANION_TYPES)
    )
    outgoing = links.filter(is_related).drop("record_type")
    response_ids = (
        records.filter(is_response)
        .selectExpr("record_id AS other", "record_id AS answer")
        .distinct()
    )
    resolved_outgoing = join_lookup(
        outgoing, response_ids, ["other"], "left"
    ).withColumn("present", F.lit(True))
    incoming = links.filter(is_response & F.isnotnull("other")).selectExpr(
        "other AS record_id", "record_id AS answer"
    )
    direct = stored(
        resolved_outgoing.unionByName(incoming, allowMissingColumns=True)
        .groupBy("record_id")
        .agg(
            F.min("answer").alias("answer"),
            F.min("other").alias("named"),
            F.max("present").alias("present"),
        )
        .filter("present")
        .selectExpr(
            "record_id",
            "answer IS NULL AS loose",
            "coalesce(answer, named, record_id) AS capture_id",
        )
    )
    orphans = direct.filter("loose")
    if orphans.isEmpty():
        return direct.drop("loose")
    neighbours = outgoing.union(outgoing.select("other", "record_id")).dropna()
    neighbours = join_lookup(
        neighbours, orphans.select("record_id"), ["record_id"], "left_semi"
    )
    candidates = join_lookup(
        neighbours, direct.withColumnRenamed("record_id", "other"), ["other"]
    ).drop("other")
    best = F.min(F.struct("loose", "capture_id"))["capture_id"].alias("capture_id")
    return (
        direct.filter("NOT loose")
        .drop("loose")
        .union(candidates.unionByName(orphans).groupBy("record_id").agg(best))
    )


def _compare_by_date_and_id(one: Column, other: Column) -> Column:
    left_key, right_key = (
        F.struct(record["date"], record["record_id"]) for record in (one, other)
    )
    return F.when(left_key < right_key, -1).when(left_key > right_key, 1).otherwise(0)
