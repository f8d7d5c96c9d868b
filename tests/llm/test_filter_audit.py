"""Test the filter audit against a reference that tries every filter order. All documents and labels are synthetic."""

import random
import re
from collections import Counter, defaultdict
from dataclasses import replace
from itertools import permutations

import pytest
from pyspark.errors import StreamingQueryException

from tests.building import append_input_file, create_df, collect_sorted_rows
from tests.crashing import crash_after_writes
from tests.llm.corpora import generate_random_words
from txnflow.llm import filter_audit, queries
from txnflow.llm.filter_audit import (
    COUNTER_CHANGES,
    DOCUMENTS,
    audit_filter_orders,
    count_failures,
    read_failure_counters,
)
from txnflow.sources.table import Table

LABELS = Table("labels", "doc_id long, quality int, toxic int", key=())


def failed(doc_id, text, min_id_by_text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    failure_flags = {
        "A": len(words) < 50,
        "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        "D": re.search(r"[#$%&*|]", text),
        "E": doc_id is not None and min_id_by_text[text] < doc_id,
    }
    return {filter_id for filter_id, has_failed in failure_flags.items() if has_failed}


def reference_audit(docs, labels):
    min_id_by_text = defaultdict(lambda: float("inf"))
    docs_by_part = defaultdict(list)
    rows = []
    for doc_id, text, _ in docs:
        min_id_by_text[text or ""] = min(
            min_id_by_text[text or ""], float("inf") if doc_id is None else doc_id
        )
    good_ids, toxic_ids = (
        {row[0] for row in labels if row[column] == 1} - {None} for column in (1, 2)
    )
    for doc_id, text, source in docs:
        docs_by_part[source or ""].append(
            (
                failed(doc_id, text or "", min_id_by_text),
                doc_id in good_ids,
                doc_id in toxic_ids,
            )
        )
    shapley = Counter()
    for part, part_docs in docs_by_part.items():
        for order in map("".join, permutations("ABCDE")):
            remaining = part_docs
            for step, filter_id in enumerate(order, 1):
                dropped = [doc for doc in remaining if filter_id in doc[0]]
                remaining = [doc for doc in remaining if filter_id not in doc[0]]
                failing = [
                    failures for failures, _, _ in part_docs if filter_id in failures
                ]
                dropped_by_label = (
                    sum(doc[column] for doc in dropped) for column in (1, 2)
                )
                counts = (
                    len(remaining),
                    len(dropped),
                    len(failing) - len(dropped),
                    failing.count({filter_id}),
                    *dropped_by_label,
                )
                rows.append((part, order, step, *counts))
                shapley[part, filter_id] += len(dropped)
    return sorted((*row, shapley[row[0], row[1][row[2] - 1]]) for row in rows)


def test_handles_late_arriving_smaller_ids_and_crash_recovery(spark, source, output):
    rng = random.Random(4)
    unique_words = [f"w{index}" for index in range(100)]
    texts = [" ".join(unique_words[:size]) for size in (49, 50)] + [
        " ".join((unique_words[:n] * 2)[:100]) for n in (64, 65)
    ]
    texts += [
        "A" + "🙂" * 19,
        "A" + "é" * 18,
        "a\vb c",
        None,
        "",
        " ".join(generate_random_words(rng, 200_000)),
    ]
    texts += [
        f"{text} {suffix}"
        for text in texts[:4]
        for suffix in ("#", "LOUD " * 9, "WOW| " * 9)
    ]
    docs = [
        (
            n,
            rng.choice(texts[:9] + texts[10:]),
            rng.choice(["web", "web", "", None, "news"]),
        )
        for n in range(300)
    ]
    docs += [(2**62 + n, texts[9], "long") for n in (1, 0)] + [
        (None, "alone", "web"),
        (7, "alone", "web"),
    ]
    docs = [
        (-1, texts[1], "news"),
        *docs,
        docs[0],
        (-1, texts[1], "web"),
        (None, texts[0], "web"),
    ]
    labels = [
        (rng.randrange(320), rng.choice([0, 1, None]), rng.choice([0, 1, None]))
        for _ in range(300)
    ]
    labels_df = create_df(spark, LABELS, [*labels, (None, 1, 1)])

    append_input_file(source, DOCUMENTS, docs[200:])
    count_failures(source, output, labels_df, expected_texts=5000)
    append_input_file(source, DOCUMENTS, docs[100:200])
    append_input_file(source, DOCUMENTS, docs[:100])
    with crash_after_writes(1), pytest.raises(StreamingQueryException, match="Crash"):
        count_failures(replace(source, batch_bytes=1), output, labels_df)
    count_failures(source, output, labels_df)
    assert collect_sorted_rows(
        audit_filter_orders(read_failure_counters(output))
    ) == reference_audit(docs, labels)
    assert (
        not output.read(COUNTER_CHANGES).filter("batch > 0 AND documents < 0").isEmpty()
    )


def test_heavily_duplicated_text_is_preaggregated_before_state_update(
    spark, source, output
):
    conflicting_columns = ("words", "mask", "part", "good", "`a.b`")
    docs = spark.range(30_000).selectExpr(
        "int(id) AS doc_id",
        "'same' AS text",
        *(f"7 AS {name}" for name in conflicting_columns),
    )
    docs.write.parquet(source.location(DOCUMENTS))
    query = count_failures(
        source, output, filters={"X": "`a.b` = 7", "Y": "NULL > 1"}, part="mask"
    )
    assert collect_sorted_rows(
        read_failure_counters(output), "part", "mask", "documents"
    ) == [("7", 1, 1), ("7", 5, 29_999)]
    assert (
        query.lastProgress["stateOperators"][0]["numRowsTotal"]
        <= 1 + 30_000 // filter_audit.TEXTS_PER_SHARD
    )
    assert (
        collect_sorted_rows(output.read(COUNTER_CHANGES).filter("retracted > 100"))
        == []
    )


def test_rejects_restart_with_changed_filters_or_parts(source, output):
    append_input_file(source, DOCUMENTS, [(1, "short", "web")])
    count_failures(source, output)
    append_input_file(source, DOCUMENTS, [(2, "brief", "web")])
    for overrides in {"filters": dict(reversed(filter_audit.FILTERS.items()))}, {
        "part": "doc_id"
    }:
        with pytest.raises(ValueError, match="other filters or parts"):
            count_failures(source, output, **overrides)
    assert collect_sorted_rows(
        read_failure_counters(output), "part", "mask", "documents"
    ) == [("web", 1, 1)]


def test_overlaps_and_cheapest_order_match_worked_example(spark):
    counter_rows = [
        ("web", 0, 50, 0, 0),
        ("web", 2, 40, 0, 0),
        ("web", 3, 10, 0, 0),
        ("", 0, 5, 0, 0),
    ]
    counters = create_df(
        spark,
        "part string, mask int, documents long, good long, toxic long",
        counter_rows,
    )
    assert collect_sorted_rows(
        filter_audit.compute_filter_overlaps(counters, "AB")
    ) == [
        *[("", "A", "B", 0, 0, None, None), ("", "B", "A", 0, 0, None, None)],
        *[("web", "A", "B", 10, 10, 1.0, 2.0), ("web", "B", "A", 50, 10, 0.2, 2.0)],
    ]
    audit = audit_filter_orders(counters, "AB")
    cheapest = filter_audit.find_cheapest_orders(audit, {"A": 3, "B": 4})
    assert collect_sorted_rows(cheapest) == [
        ("", "AB", 35, 35),
        ("web", "BA", 4 * 100 + 3 * 50, 3 * 100 + 4 * 90),
    ]
    assert collect_sorted_rows(filter_audit.find_cheapest_orders(audit, {"B": 4}))[
        1
    ] == ("web", "AB", 360, 400)
    assert (
        collect_sorted_rows(filter_audit.find_cheapest_orders(audit.limit(0), {"A": 1}))
        == []
    )
    assert (
        collect_sorted_rows(filter_audit.compute_filter_overlaps(counters.limit(0)))
        == []
    )


def test_empty_tables(spark, source):
    append_input_file(source, DOCUMENTS, [])
    append_input_file(source, LABELS, [])
    assert collect_sorted_rows(queries.filter_interactions(spark, source.root)) == []


def test_query_on_sample_documents(spark, samples):
    data_dir = str(samples / "sf0.001")
    docs, labels = (
        collect_sorted_rows(queries.read_table(spark, data_dir, t.name), *t.columns)
        for t in (DOCUMENTS, LABELS)
    )
    assert collect_sorted_rows(
        queries.filter_interactions(spark, data_dir)
    ) == reference_audit(docs, labels)
