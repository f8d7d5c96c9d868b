"""Test license scanning against brute-force matching of blocks to templates. All documents are synthetic."""

import random
import re
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from tests.building import collect_sorted_rows
from tests.llm import corpora
from tests.llm.corpora import documents, apply_random_edits, generate_random_words
from txnflow.llm import licenses, queries
from txnflow.llm.license_texts import PHRASES, TEMPLATES

WORD_PATTERN = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD_PATTERN.findall((text or "").encode().lower())


def get_word_span(text, first_word, end_word):
    matches = list(re.finditer(r"[0-9A-Za-z\x80-\U0010FFFF]+", text))
    return matches[first_word].start(), matches[end_word - 1].end()


def split_paragraphs(text):
    paragraphs = [[]]
    for words in map(words_of, (text or "").split("\n")):
        paragraphs[-1] += words
        if not words:
            paragraphs.append([])
    return paragraphs


def reference_license_matches(text, templates=TEMPLATES, percent=80):
    first_word = 0
    for words in split_paragraphs(text):
        block_bigrams = set(pairwise(words))
        for template_index, (label, template) in enumerate(templates):
            template_bigrams = set(pairwise(words_of(template)))
            if 100 * len(template_bigrams & block_bigrams) >= percent * len(
                template_bigrams
            ):
                end_word = first_word + len(words)
                yield first_word, end_word, template_index, label, len(
                    template_bigrams & block_bigrams
                ) / len(template_bigrams), *get_word_span(text, first_word, end_word)
        first_word += len(words)


@pytest.mark.parametrize("percent", [100, 80, 35])
def test_notices_match_brute_force(spark, monkeypatch, percent):
    monkeypatch.setattr(licenses, "SLICE_BYTES", 3000)
    rng = random.Random(percent)
    vocabulary = generate_random_words(rng, 12)
    template_words = [
        rng.choices(vocabulary, k=size) for size in (2, 3, 6, 11, 11, 21, 40, 80)
    ]
    templates = [
        (f"label{index % 5}", " ".join(words))
        for index, words in enumerate([*template_words, template_words[3]])
    ]

    def generate_block():
        words = apply_random_edits(
            rng,
            [*rng.choices(vocabulary, k=4), *rng.choice(template_words)],
            rng.randint(0, 4),
        )
        return "".join(
            word.capitalize() + rng.choice([" ", " ", ", ", "\n# "]) for word in words
        )

    texts = [
        rng.choice(["\n\n", "\r\n *\r\n"]).join(generate_block() for _ in range(3))
        for _ in range(150)
    ]
    expected = [
        (doc_id, *notice)
        for doc_id, text in enumerate(texts)
        for notice in reference_license_matches(text, templates, percent)
    ]
    result_df = licenses.scan_licenses(
        documents(spark, enumerate(texts)), templates, [], percent
    )
    assert (
        collect_sorted_rows(result_df.select("doc_id", F.inline("notices"))) == expected
    )
    assert 100 < len(expected) < 450 * len(templates)


def test_handles_edge_cases(spark):
    wrapped_notice = "/*\n * LICENSED under the Apache\n * License, Version 2\n */"
    long_text = (
        " ".join(generate_random_words(random.Random(1), 900_000)) + " CC BY-NC, cc by"
    )
    rows = [
        (1, wrapped_notice),
        (1, wrapped_notice),
        (2, None),
        (3, ""),
        (4, "cc"),
        (5, "by all rights\n\nreserved"),
        (6, long_text),
    ]
    docs_df = corpora.with_conflicting_columns(
        documents(spark, [*rows, (None, "CC BY")]), "doc_no", "scan", "labels"
    )
    result_df = licenses.scan_licenses(docs_df.coalesce(1))
    assert collect_sorted_rows(
        result_df, "doc_id", "n_words", "mentions.word", "labels", "score"
    ) == [
        (None, 2, [0], ["cc-by"], 0.0),
        *[(1, 7, [], ["apache-2.0"], 6 / 7)] * 2,
        *[
            (2, 0, [], [], 0.0),
            (3, 0, [], [], 0.0),
            (4, 1, [], [], 0.0),
            (5, 4, [1], ["reserved"], 0.0),
        ],
        (6, 900_005, [900_000, 900_003], ["cc-by", "cc-by-nc"], 1.0),
    ]


def test_span_offsets_index_into_original_text(spark):
    texts = [
        "日本 🙂 é",
        None,
        "🙂 naïve: CC-BY!\n\n** © Zoë. All  Rights\nReserved **\n\né",
        "",
        "cc by",
    ]
    result_df = licenses.scan_licenses(documents(spark, enumerate(texts * 40)))
    matched_texts = [
        [
            texts[doc_id % len(texts)][span["start"] : span["end"]]
            for span in [*mentions, *notices]
        ]
        for doc_id, mentions, notices in collect_sorted_rows(
            result_df, "doc_id", "mentions", "notices"
        )
    ]
    assert (
        matched_texts
        == [
            [],
            [],
            ["CC-BY", "All  Rights\nReserved", "© Zoë. All  Rights\nReserved"],
            [],
            ["cc by"],
        ]
        * 40
    )


def test_matches_do_not_cross_document_boundaries(spark):
    docs_df = spark.range(200).selectExpr(
        "id AS doc_id", "'by rights reserved all rights cc' AS text"
    )
    assert (
        licenses.scan_licenses(docs_df, [("x", "cc by")])
        .filter("size(labels) > 0")
        .isEmpty()
    )


def test_lines_as_blocks(spark):
    result_df = licenses.scan_licenses(
        documents(spark, [(1, "all rights\nreserved\nall rights reserved")]), breaks=1
    )
    assert collect_sorted_rows(result_df, "notices.first_word", "notices.end_word") == [
        ([3], [6])
    ]


def test_empty_table_and_empty_catalogue(spark):
    assert collect_sorted_rows(licenses.scan_licenses(documents(spark, []))) == []
    assert collect_sorted_rows(
        licenses.scan_licenses(documents(spark, [(1, "cc by")]), [], [])
    ) == [(1, 2, [], [], [], 0.0)]


def test_query_on_sample_documents(spark, samples):
    data_dir, expected = str(samples / "sf0.01"), []
    for doc_id, text in collect_sorted_rows(
        queries.read_table(spark, data_dir, "documents"), "doc_id", "text"
    ):
        words, notices = words_of(text), list(reference_license_matches(text))
        tokenized_phrases = [(label, words_of(phrase)) for label, phrase in PHRASES]
        mentions = {
            (pos, label)
            for label, phrase_words in tokenized_phrases
            for pos in range(len(words))
            if words[pos : pos + len(phrase_words)] == phrase_words
        }
        positions, labels = [pos for pos, _ in mentions], {
            label for _, label in mentions
        }
        label_strings = (
            ",".join(sorted(label_set))
            for label_set in (labels, labels | {notice[3] for notice in notices})
        )
        score = max((notice[4] for notice in notices), default=0.0)
        position_bounds = min(positions, default=None), max(positions, default=None)
        expected.append(
            (
                doc_id,
                len(words),
                len(mentions),
                *position_bounds,
                *label_strings,
                score,
                len(notices),
            )
        )
    assert collect_sorted_rows(queries.license_labels(spark, data_dir)) == expected
    assert {"mit", "apache-2.0", "cc-by,cc-by-nc", "gpl", "reserved"} <= {
        row[6] for row in expected
    }
