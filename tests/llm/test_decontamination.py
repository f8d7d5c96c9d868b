"""Test that the automaton flags the same words as a brute-force n-gram search."""

import random
import re
from unittest.mock import patch

import pytest

from tests.building import create_df, collect_sorted_rows
from tests.llm import corpora
from tests.llm.corpora import documents, apply_random_edits, generate_random_words
from txnflow.llm import decontamination
from txnflow.llm.decontamination import drop_contaminated, find_contamination

BENCHMARK_SCHEMA = "item_id long, text string"


def extract_words(text):
    return re.findall(decontamination.WORD, (text or "").encode().lower().decode())


def reference_contamination(doc_id, text, items, window=10):
    words = extract_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, extract_words(text)) for item_id, text in items
    ):
        size = min(len(item_words), window)
        ngrams = [
            item_words[start : start + size]
            for start in range(len(item_words) - size + 1)
            if size
        ]
        for start in (
            start
            for start in range(len(words))
            if words[start : start + size] in ngrams
        ):
            hit_positions.update(range(start, start + size))
            matched_ids.add(str(item_id))
    return doc_id, len(words), len(hit_positions), sorted(matched_ids)


@pytest.mark.parametrize("automaton_bytes", [decontamination.AUTOMATON_BYTES, 250])
def test_hits_match_brute_force_search(spark, monkeypatch, automaton_bytes):
    monkeypatch.setattr(decontamination, "AUTOMATON_BYTES", automaton_bytes)
    rng = random.Random(2)
    questions = [
        generate_random_words(rng, size) for size in (1, 2, 9, 10, 11, 25, 40)
    ] + [["ha"] * 12]
    questions += [questions[5][3:20], questions[6][5:8], questions[3]]
    items = [(item_id, " ".join(words)) for item_id, words in enumerate(questions)]
    texts = [
        apply_random_edits(
            rng, sum(rng.sample(questions, 3), generate_random_words(rng, 9)), 5
        )
        for _ in range(60)
    ]
    rows = [
        (n, "".join(word.title() + rng.choice([" ", ", ", "_\n"]) for word in t))
        for n, t in enumerate(texts)
    ]
    result = find_contamination(
        documents(spark, rows), create_df(spark, BENCHMARK_SCHEMA, items)
    )
    assert collect_sorted_rows(result, "doc_id", "n_words", "n_hit", "item_ids") == [
        reference_contamination(*row, items) for row in rows
    ]


@pytest.mark.parametrize("window", [1, 2, 5, 10])
def test_matches_every_ngram_and_ignores_shorter_overlaps(spark, window):
    words = [f"w{index}" for index in range(31)]
    items = [(1, " ".join(words))]
    rows = list(
        enumerate(
            " ".join(words[start : start + size])
            for size in (window - 1, window)
            for start in range(31)
        )
    )
    result = find_contamination(
        documents(spark, rows), create_df(spark, BENCHMARK_SCHEMA, items), window=window
    )
    expected = [reference_contamination(*row, items, window) for row in rows]
    assert (
        collect_sorted_rows(result, "doc_id", "n_words", "n_hit", "item_ids")
        == expected
    )


def test_four_megabyte_benchmark_needs_single_scan(spark):
    text_expr = "array_join(transform(sequence(1, 58), n -> hex(pmod(xxhash64(id, n), 16777216))), ' ')"
    benchmark = spark.range(11_000).selectExpr("id AS item_id", f"{text_expr} AS text")
    assert benchmark.selectExpr("sum(length(text))").first()[0] > 4 << 20
    docs = benchmark.filter("item_id = 7777").selectExpr(
        "1L AS doc_id", "substring_index(text, ' ', -12) AS text"
    )
    with patch.object(
        decontamination, "_findings", wraps=decontamination._findings
    ) as scan_spy:
        result = find_contamination(docs.coalesce(1), benchmark)
    assert collect_sorted_rows(result, "n_hit", "item_ids") == [(12, ["7777"])]
    assert scan_spy.call_count == 1


def test_spans_index_original_text_for_questions_and_answers(spark):
    text = "€€ Größe?  WHAT is -- the é? No idea… 😀 Forty-two!"
    benchmark = create_df(
        spark,
        "item_id string, question string, answer string",
        [("q", "what is the é", "forty two")],
    )
    (row,) = find_contamination(
        documents(spark, [(1, text)]), benchmark, ["question", "answer"]
    ).collect()
    assert [text[span.start : span.end] for span in row.hit_spans] == [
        "WHAT is -- the é",
        "Forty-two",
    ]


def test_handles_edge_case_rows(spark):
    items = [
        (10, "red fox"),
        (10, "red fox"),
        (9, "fox"),
        (None, "owl"),
        (4, None),
        (5, "?!"),
    ]
    rows = [
        (1, None),
        (2, ""),
        (3, "filler " * 400_000 + "red fox"),
        (4, "owl"),
        (4, "owl"),
        (None, "redfox foxes"),
    ]
    docs = corpora.with_conflicting_columns(documents(spark, rows), "n_hit")
    benchmark = create_df(spark, BENCHMARK_SCHEMA, items)
    result = find_contamination(docs, benchmark)
    assert collect_sorted_rows(result, "doc_id", "n_words", "n_hit", "item_ids") == [
        *[(None, 2, 0, []), (1, 0, 0, []), (2, 0, 0, [])],
        *[(3, 400_002, 2, ["10", "9"]), (4, 1, 1, []), (4, 1, 1, [])],
    ]
    corpora.assert_conflicting_columns_preserved(result)
    assert collect_sorted_rows(
        drop_contaminated(docs, benchmark), "doc_id", "n_hit"
    ) == [(None, "mine"), (1, "mine"), (2, "mine")]


def test_empty_tables(spark):
    assert (
        collect_sorted_rows(
            find_contamination(
                documents(spark, []), create_df(spark, BENCHMARK_SCHEMA, [(1, "a")])
            ),
            "n_hit",
        )
        == []
    )
    assert collect_sorted_rows(
        find_contamination(
            documents(spark, [(1, "a")]), create_df(spark, BENCHMARK_SCHEMA, [])
        ),
        "n_hit",
    ) == [(0,)]
