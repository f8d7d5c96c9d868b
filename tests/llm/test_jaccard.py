"""Test near-duplicate grouping against a brute-force all-pairs reference."""

import random
from itertools import combinations

import pytest

from tests.building import collect_sorted_rows
from tests.llm import corpora
from tests.llm.corpora import documents, apply_random_edits, generate_random_words
from txnflow.llm.jaccard import (
    drop_near_duplicates,
    near_duplicate_groups,
    similar_pairs,
)


def reference_shingles_and_edges(rows, size, percent):
    tokenized_docs = [(text or "").encode().lower().split() for _, text in rows]
    shingle_sets = [
        {
            tuple(words[n : n + size])
            for n in range(max(len(words) - size + 1, 1))
            if words
        }
        for words in tokenized_docs
    ]
    pairs = combinations(
        [index for index, shingles in enumerate(shingle_sets) if shingles], 2
    )
    return shingle_sets, [
        (a, b)
        for a, b in pairs
        if 100 * len(shingle_sets[a] & shingle_sets[b])
        >= percent * len(shingle_sets[a] | shingle_sets[b])
    ]


def reference_duplicate_groups(rows, size=5, percent=80):
    shingle_sets, edges = reference_shingles_and_edges(rows, size, percent)
    labels = corpora.reference_components(len(rows), edges)
    return [
        (row[0], len(shingles), rows[label][0])
        for row, shingles, label in zip(rows, shingle_sets, labels, strict=True)
    ]


def generate_near_duplicate_docs(seed):
    rng = random.Random(seed)
    boilerplate, texts = generate_random_words(rng, 30), []
    for length in (6, 20, 60, 150, 150):
        base = mutated = generate_random_words(rng, length)
        for _ in range(40):
            mutated = apply_random_edits(rng, [*mutated, "x"], 1)
            texts += [
                apply_random_edits(rng, base, rng.randint(0, length // 6)),
                mutated,
                boilerplate + generate_random_words(rng, 3),
            ]
    rng.shuffle(texts)
    return [(index - 7, " ".join(words)) for index, words in enumerate(texts)]


def test_finds_all_similar_pairs_of_distinct_texts(spark):
    rows = generate_near_duplicate_docs(4)
    unique_docs = sorted(
        {text: (doc_id, text) for doc_id, text in reversed(rows)}.values()
    )
    shingle_sets, edges = reference_shingles_and_edges(unique_docs, 5, 80)
    expected = [
        (
            unique_docs[a][0],
            unique_docs[b][0],
            len(shingle_sets[a] & shingle_sets[b])
            / len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in edges
    ]
    assert collect_sorted_rows(similar_pairs(documents(spark, rows))) == expected


@pytest.mark.parametrize(("size", "percent"), [(5, 80), (2, 55)])
def test_groups_match_brute_force(spark, size, percent):
    rows = generate_near_duplicate_docs(size)
    groups_df = near_duplicate_groups(documents(spark, rows), size, percent)
    assert collect_sorted_rows(
        groups_df, "doc_id", "n_shingles", "component_id"
    ) == reference_duplicate_groups(rows, size, percent)


def test_near_duplicate_groups_handles_edge_cases(spark):
    long_text = " ".join(generate_random_words(random.Random(1), 200_000))
    nine_words = "a b c d e f g h i"
    texts = [
        None,
        None,
        "",
        " \t\n",
        "Two  WORDS",
        "two\x0bwords\n",
        "É",
        "é",
        nine_words,
        nine_words[:-2],
        nine_words[:-6],
    ]
    rows = [
        *enumerate([*texts, long_text, long_text + " more"]),
        (5, texts[5]),
        (12, "two words"),
        (None, nine_words),
    ]
    docs_df = corpora.with_conflicting_columns(documents(spark, rows), "component_id")
    groups_df = near_duplicate_groups(docs_df)
    assert collect_sorted_rows(groups_df, "doc_id", "n_shingles", "component_id") == [
        (None, None, None),
        *((doc_id, 0, doc_id) for doc_id in range(4)),
        *[
            (4, 1, 4),
            (5, 1, 4),
            (5, 1, 4),
            (6, 1, 6),
            (7, 1, 7),
            (8, 5, 8),
            (9, 4, 8),
            (10, 2, 10),
        ],
        *[(11, 199_996, 11), (12, 1, 4), (12, 199_997, 11)],
    ]
    corpora.assert_conflicting_columns_preserved(groups_df)


def test_keeps_one_document_per_group(spark):
    rows = [
        (3, "same old text"),
        (1, "Same old text"),
        (2, None),
        (4, None),
        (None, "same old text"),
    ]
    assert collect_sorted_rows(
        drop_near_duplicates(documents(spark, rows)), "doc_id"
    ) == [(None,), (1,), (2,), (4,)]


def test_similar_pairs_handles_edge_cases(spark):
    nine_words = "a b c d e f g h i"
    rows = [
        (1, None),
        (2, ""),
        (3, nine_words),
        (3, nine_words),
        (4, nine_words),
        (5, nine_words[:-2]),
        (None, nine_words.upper()),
    ]
    assert collect_sorted_rows(
        similar_pairs(
            corpora.with_conflicting_columns(documents(spark, rows), "other_id")
        )
    ) == [(3, 5, 0.8)]


def test_empty_table(spark):
    assert collect_sorted_rows(similar_pairs(documents(spark, []))) == []
    assert (
        collect_sorted_rows(
            near_duplicate_groups(documents(spark, [])), "n_shingles", "component_id"
        )
        == []
    )
