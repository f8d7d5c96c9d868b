"""Audit what each document filter removes under every possible filter order.

A document's *mask* has one bit set for each filter it fails. Every audit metric can be derived from the document
counts per part and mask, so the streaming query over the corpus files maintains only those counters.

The last filter, deduplication, is stateful: only the lowest ``doc_id`` of a text passes, and a lower one may arrive
in any later file. Spark's state store therefore holds each text's canonical (lowest-id) documents. When they are
superseded, their masks are retracted from the counters and added back with the duplicate bit set.
"""

import hashlib
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import replace
from datetime import timedelta
from functools import partial
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from txnflow.functions.json_text import evaluate_once
from txnflow.sources import parquet
from txnflow.sources.files import Folder
from txnflow.sources.store import Store
from txnflow.sources.table import Table
from txnflow.streaming.runner import run_stream

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Failure conditions by filter letter: too short, repetitive, too much uppercase, or contains markup.
FILTERS = {
    "A": "size(words) < 50",
    "B": "100L * size(array_distinct(words)) < 65L * size(words)",
    "C": "100L * regexp_count(text, '[A-Z]') > 5L * length(text)",
    "D": "text RLIKE '[#$%&*|]'",
}
DUPLICATE_FILTER = "E"
MAX_FILTERS = 7
# Texts are sharded into state store rows by digest, so each Python call covers about this many texts.
TEXTS_PER_SHARD = 1024

DOCUMENTS = Table(
    "documents", "doc_id bigint, text string, source string", key=("doc_id",)
)
COUNTER_CHANGES = Table(
    "filter_counter_changes",
    "part string, mask int, documents bigint, good bigint, toxic bigint, retracted bigint, batch bigint",
    key=("part", "mask", "batch"),
)

_DIGEST_COLUMNS = ["digest_high", "digest_low"]
_COUNT_COLUMNS = ["documents", "good", "toxic"]
_CHANGE_SCHEMA = "part string, mask int, documents long, good long, toxic long"
_FIRST_DOC_COLUMNS = [*_DIGEST_COLUMNS, "doc_id", "part", "mask"]


def count_failures(
    source: Store,
    output: Store,
    labels: DataFrame | None = None,
    *,
    filters: Mapping[str, str] = FILTERS,
    part: str = "source",
    expected_texts: int | None = None,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Stream new ``documents`` files from ``source`` and update the failure counters in ``output``.

    ``filters`` are SQL failure conditions on ``text``, its ``words`` and any other column; a null result passes. The
    duplicate filter is always added: it fails a document if a lower ``doc_id`` has the same text, compared by 128
    bits of SHA-256. A document is good or toxic if any of its ``labels`` rows (doc_id, quality, toxic) has that flag
    set to 1. The first run sizes the state for ``expected_texts``, which defaults to the current row count. It also
    pins ``filters`` and ``part``: restarting with different values is rejected, because the new masks would be
    incompatible with the stored ones.

    A null text or ``part`` is treated as empty. Long texts are not truncated. Every row is counted: rows that tie on
    a text's lowest id all pass the duplicate filter, and rows with a null id are excluded from deduplication. Other
    columns are ignored, and an empty table leaves the counters unchanged.
    """
    location = source.location(DOCUMENTS)
    static_df = source.spark.read.parquet(location)
    docs = parquet.follow(
        source.spark,
        replace(DOCUMENTS, schema=static_df.schema.toDDL()),
        location,
        source.batch_bytes,
    )
    shards = _get_or_init_shard_count(output, static_df, expected_texts)
    copy_bit = 1 << len(filters)
    preaggregated_df = _evaluate_filters(docs, labels, filters, part).mapInPandas(
        partial(_preaggregate_batches, shards=shards, copy_bit=copy_bit),
        f"shard long, is_first boolean, digest_high long, digest_low long, doc_id long, {_CHANGE_SCHEMA}",
    )

    def update_state(
        _: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        return _update_dedup_state(batches, state, copy_bit)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        retracted = F.sum(F.greatest(-F.col("documents"), F.lit(0))).alias("retracted")
        output.append_batch(
            COUNTER_CHANGES,
            batch.groupBy("part", "mask").agg(*_sum_count_columns(), retracted),
            batch_id,
        )

    by_shard = preaggregated_df.groupBy("shard")
    changes = by_shard.applyInPandasWithState(
        update_state,
        _CHANGE_SCHEMA,
        "firsts binary",
        "update",
        GroupStateTimeout.NoTimeout,
    )
    _validate_filter_config(output, filters, part)
    return run_stream("count_failures", changes, write_batch, output, every, "update")


def read_failure_counters(output: Store) -> DataFrame:
    """Return the current ``documents``, ``good`` and ``toxic`` counts per ``part`` and ``mask``."""
    return (
        output.read_if_any(COUNTER_CHANGES)
        .groupBy("part", "mask")
        .agg(*_sum_count_columns())
        .where("documents > 0")
    )


def audit_filter_orders(
    counters: DataFrame, letters: Sequence[str] = (*FILTERS, DUPLICATE_FILTER)
) -> DataFrame:
    """Return metrics per part, ``filter_order`` and 1-based ``step``. ``letters`` lists the filters in bit order.

    Counts the documents ``kept`` after the step and ``removed`` by it; ``redundant`` documents, which fail its filter
    but were already removed; ``unique_fails``, which fail only this filter; and ``good_lost`` and ``toxic_lost`` among
    those removed. ``shapley`` is the filter's total removals across all orders. Each filter that a document fails
    comes first equally often, so this is computed without summing over the orders.
    """
    bits = _build_filter_bit_map(letters)
    orders = F.split(F.lit(" ".join(map("".join, permutations(letters)))), " ")
    fails = "cell.mask & bit != 0"
    reached = "cell.mask & earlier = 0"

    def sum_if(name: str, condition: str, count_expr: str = "cell.documents") -> str:
        return f"aggregate(cells, 0L, (total, cell) -> total + if({condition}, {count_expr}, 0)) AS {name}"

    return (
        counters.groupBy("part")
        .agg(F.collect_list(F.struct("mask", *_COUNT_COLUMNS)).alias("cells"))
        .withColumn("filter_order", F.explode(orders))
        .withColumn(
            "bits",
            F.transform(F.split("filter_order", ""), lambda letter: bits[letter]),
        )
        .select("*", F.posexplode("bits").alias("before", "bit"))
        .withColumn(
            "earlier",
            F.expr("aggregate(slice(bits, 1, before), 0, (mask, one) -> mask | one)"),
        )
        .selectExpr(
            "part",
            "filter_order",
            "before + 1 AS step",
            sum_if("kept", f"{reached} AND NOT {fails}"),
            sum_if("removed", f"{reached} AND {fails}"),
            sum_if("redundant", f"{fails} AND NOT {reached}"),
            sum_if("unique_fails", "cell.mask = bit"),
            sum_if("good_lost", f"{reached} AND {fails}", "cell.good"),
            sum_if("toxic_lost", f"{reached} AND {fails}", "cell.toxic"),
            sum_if(
                "shapley",
                fails,
                f"cell.documents * ({factorial(len(letters))} div bit_count(cell.mask))",
            ),
        )
    )


def compute_filter_overlaps(
    counters: DataFrame, letters: Sequence[str] = (*FILTERS, DUPLICATE_FILTER)
) -> DataFrame:
    """Count, per part, ``filter`` and ``other`` filter, the documents failing the first (``fails``) and ``both``.

    ``covered`` is the fraction of the filter's failures that the other also removes; at 1 the filter is redundant.
    ``lift`` is the ratio of their joint failure rate to the rate expected of independent filters. Both ratios are
    null on division by zero, and empty ``counters`` produce no rows.
    """
    pairs = counters.select(
        "*", F.explode(_build_filter_bit_map(letters)).alias("filter", "bit")
    )
    pairs = pairs.select(
        "*", F.explode(_build_filter_bit_map(letters)).alias("other", "other_bit")
    ).where("bit != other_bit")
    masks = {
        "total": "0",
        "fails": "bit",
        "other_fails": "other_bit",
        "both": "bit | other_bit",
    }
    sums = (
        F.expr(f"sum(if(~mask & ({bits}) = 0, documents, 0))").alias(name)
        for name, bits in masks.items()
    )
    covered = F.try_divide("both", "fails")
    ratios = covered.alias("covered"), F.try_divide(
        covered * F.col("total"), "other_fails"
    ).alias("lift")
    return (
        pairs.groupBy("part", "filter", "other")
        .agg(*sums)
        .select("*", *ratios)
        .drop("total", "other_fails")
    )


def find_cheapest_orders(audit: DataFrame, costs: Mapping[str, int]) -> DataFrame:
    """Return the cheapest ``filter_order`` per part, with its ``cost`` and the ``worst_cost`` across all orders.

    ``audit`` is the output of ``audit_filter_orders``. Every order keeps the same documents, but a filter only incurs
    a cost for those that reach it. ``costs`` maps each filter letter to an integer cost per document, in any unit;
    missing letters cost zero. Ties are broken alphabetically.
    """
    unit_cost = F.zeroifnull(
        _build_literal_map(costs)[F.expr("substring(filter_order, step, 1)")]
    )
    order_costs = audit.groupBy("part", "filter_order").agg(
        F.sum(F.expr("kept + removed") * unit_cost).alias("cost")
    )
    best = F.min(F.struct("cost", "filter_order")).alias("best")
    cost_summary = order_costs.groupBy("part").agg(
        best, F.max("cost").alias("worst_cost")
    )
    return cost_summary.select("part", "best.filter_order", "best.cost", "worst_cost")


def _build_filter_bit_map(letters: Sequence[str]) -> Column:
    if len(letters) > MAX_FILTERS or len(set(letters)) != len("".join(letters)):
        raise ValueError(
            f"there are at most {MAX_FILTERS} filters, each named by a letter of its own"
        )
    return _build_literal_map(
        {letter: 1 << index for index, letter in enumerate(letters)}
    )


def _build_literal_map(mapping: Mapping[str, int]) -> Column:
    return F.create_map(*(F.lit(item) for entry in mapping.items() for item in entry))


def _validate_filter_config(
    output: Store, filters: Mapping[str, str], part: str
) -> None:
    marker_dir = Folder(output.spark, f"{output.root}/mask_settings")
    digest = hashlib.sha256(repr((list(filters.items()), part)).encode()).hexdigest()
    if not marker_dir.names():
        marker_dir.mark(digest)
    elif digest not in marker_dir.names():
        raise ValueError(
            f"the counters in {output.root} are of other filters or parts; choose another output"
        )


def _get_or_init_shard_count(
    output: Store, docs: DataFrame, expected_texts: int | None
) -> int:
    """Return the shard count, persisting it on the first run. State keys depend on it, so it must not change."""
    marker_dir = Folder(output.spark, f"{output.root}/state_shards")
    if not marker_dir.names():
        marker_dir.mark(str(1 + (expected_texts or docs.count()) // TEXTS_PER_SHARD))
    return int(marker_dir.names()[0])


def _evaluate_filters(
    docs: DataFrame, labels: DataFrame | None, filters: Mapping[str, str], part: str
) -> DataFrame:
    """Replace each document's text with its digest and its failure mask for the stateless filters."""
    words = evaluate_once(F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0))
    mask = sum(
        (
            F.when(F.expr(cond), 1 << index).otherwise(0)
            for index, cond in enumerate(filters.values())
        ),
        F.lit(0),
    )
    digest_cols = (
        F.conv(F.substring(F.sha2("text", 256), start, 16), 16, -10).cast("long")
        for start in (1, 17)
    )
    evaluated_df = (
        docs.withColumn("text", F.coalesce("text", F.lit("")))
        .withColumn("words", words)
        .select(
            F.col("doc_id").cast("long"),
            F.coalesce(F.col(part).cast("string"), F.lit("")),
            mask,
            *digest_cols,
        )
        .toDF("doc_id", "part", "mask", *_DIGEST_COLUMNS)
    )
    if labels is None:
        evaluated_df = evaluated_df.withColumns({"good": F.lit(0), "toxic": F.lit(0)})
    else:
        flags = F.expr("max(int(quality = 1)) AS good"), F.expr(
            "max(int(toxic = 1)) AS toxic"
        )
        evaluated_df = evaluated_df.join(
            labels.groupBy("doc_id").agg(*flags), "doc_id", "left"
        )
    counts_df = evaluated_df.withColumns(
        {"has_id": F.isnotnull("doc_id"), "documents": F.lit(1)}
    )
    return counts_df.withColumns(
        {name: F.zeroifnull(name).cast("long") for name in ("doc_id", *_COUNT_COLUMNS)}
    )


def _preaggregate_batches(
    batches: Iterator[pd.DataFrame], shards: int, copy_bit: int
) -> Iterator[pd.DataFrame]:
    """Pre-aggregate rows that need no state, so a text emits one row per batch however many duplicates it has.

    Each aggregate row carries the digest of one of its texts, which distributes the aggregates across shards.
    """
    for batch in batches:
        canonical, duplicates = _split_duplicates(batch[batch.has_id])
        stateless_rows = pd.concat(
            [batch[~batch.has_id], _mark_as_duplicates(duplicates, copy_bit)]
        )
        aggregations = dict.fromkeys(_COUNT_COLUMNS, "sum") | dict.fromkeys(
            [*_DIGEST_COLUMNS, "doc_id"], "first"
        )
        sums = stateless_rows.groupby(["part", "mask"], as_index=False).agg(
            aggregations
        )
        yield canonical.drop(columns="has_id").assign(
            is_first=True, shard=canonical.digest_high % shards
        )
        yield sums.assign(
            is_first=False, shard=(sums.digest_high ^ sums.doc_id) % shards
        )


def _update_dedup_state(
    batches: Iterator[pd.DataFrame], state: GroupState, copy_bit: int
) -> Iterator[pd.DataFrame]:
    """Yield counter deltas. A canonical document is counted on arrival and retracted when a lower id supersedes it."""
    state_df = (
        pa.ipc.open_stream(bytes(state.get[0])).read_pandas() if state.exists else None
    )
    for batch in batches:
        canonical, superseded = _split_duplicates(
            pd.concat(
                [
                    state_df,
                    batch.loc[batch.is_first, [*_FIRST_DOC_COLUMNS, *_COUNT_COLUMNS]],
                ]
            )
        )
        retracted = superseded.assign(
            **{name: -superseded[name] for name in _COUNT_COLUMNS}
        )
        yield pd.concat(
            [batch, retracted, _mark_as_duplicates(superseded, copy_bit)], join="inner"
        )[["part", "mask", *_COUNT_COLUMNS]]
        state_df = (
            canonical.groupby(_FIRST_DOC_COLUMNS, as_index=False).sum()
            if canonical.digest_low.duplicated().any()
            else canonical
        )
    table = pa.Table.from_pandas(state_df, preserve_index=False)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    state.update((sink.getvalue().to_pybytes(),))


def _split_duplicates(df: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Split ``df`` into canonical rows, which have the lowest ``doc_id`` for their text, and duplicates."""
    is_canonical = np.asarray(df.doc_id) == np.asarray(
        df.groupby(_DIGEST_COLUMNS, sort=False).doc_id.transform("min")
    )
    return df[is_canonical], df[~is_canonical]


def _mark_as_duplicates(df: pd.DataFrame, copy_bit: int) -> pd.DataFrame:
    return df.assign(mask=df["mask"] | copy_bit)


def _sum_count_columns() -> list[Column]:
    return [F.sum(name).alias(name) for name in _COUNT_COLUMNS]
