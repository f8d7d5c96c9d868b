"""Test passage deduplication against a brute-force lookup of every byte window in all earlier documents."""

import os
import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.building import collect_sorted_rows
from tests.llm import corpora
from tests.llm.corpora import documents, apply_random_edits, generate_random_words
from txnflow.llm import repeats
from txnflow.llm.suffix_arrays import longest_previous_factors, previous_smaller


def reference_repeats(rows, length):
    first_doc_by_window = {}
    for doc_id, text in sorted(rows):
        data = text.encode()
        duplicate_mask = bytearray(len(data))
        for offset in range(len(data) - length + 1):
            if (
                first_doc_by_window.setdefault(data[offset : offset + length], doc_id)
                < doc_id
            ):
                duplicate_mask[offset : offset + length] = b"x" * length
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"x+", duplicate_mask)
        ]
        yield doc_id, bytes(
            byte
            for byte, is_duplicate in zip(data, duplicate_mask, strict=True)
            if not is_duplicate
        ), spans


@given(st.lists(st.integers(-3, 9), min_size=1, max_size=40))
def test_previous_smaller_values(values):
    expected = [
        max((j for j in range(i) if values[j] < value), default=-1)
        for i, value in enumerate(values)
    ]
    assert previous_smaller(np.array(values)).tolist() == expected


@given(st.text("ab\0", min_size=5, max_size=40).map(str.encode))
def test_longest_previous_factors(data):
    starts = np.arange(len(data) - 4)
    windows = [data[start : start + 5] for start in starts]
    common_prefix_lengths = [
        [len(os.path.commonprefix([window, previous])) for previous in windows[:n]]
        for n, window in enumerate(windows)
    ]
    factors = longest_previous_factors(np.frombuffer(data, np.uint8), starts, starts, 5)
    assert factors.tolist() == [
        max(lengths, default=0) for lengths in common_prefix_lengths
    ]


@pytest.mark.parametrize(
    ("length", "segments_per_anchor"), [(50, 4096), (50, 2), (7, 20)]
)
def test_removed_spans_match_brute_force(
    spark, monkeypatch, length, segments_per_anchor
):
    monkeypatch.setattr(repeats, "SEGMENTS_PER_ANCHOR", segments_per_anchor)
    rng = random.Random(length)
    passages = [generate_random_words(rng, size) for size in (8, 9, 10, 30, 200)] + [
        ["ha"] * 90,
        ["€"] * 40,
    ]
    fragments = [
        apply_random_edits(rng, rng.choice(passages), rng.randint(0, 3))
        + generate_random_words(rng, 20)
        for _ in range(400)
    ]
    rows = [
        (n - 5, " ".join(sum(rng.sample(fragments, rng.randint(0, 4)), [])))
        for n in rng.sample(range(500), 400)
    ]
    cleaned_df = repeats.remove_repeated_passages(documents(spark, rows), length)
    assert collect_sorted_rows(
        cleaned_df, "doc_id", "kept_bytes", "removed_spans"
    ) == list(reference_repeats(rows, length))


def test_handles_edge_cases(spark):
    long_text = " ".join(generate_random_words(random.Random(1), 300_000))
    passage = "0123456789" * 4 + "ABCDEFGHIJ"
    short_passage = "Z" * 49
    rows = [
        (1, f"é{passage}é"),
        (1, f"é{passage}é"),
        (1, passage),
        (2, f"<©{passage}è>"),
        (3, None),
        (4, ""),
    ]
    rows += [
        (5, short_passage),
        (6, short_passage),
        (7, "y" * 200),
        (8, long_text),
        (9, f"[{long_text}]"),
        (None, passage),
    ]
    docs_df = corpora.with_conflicting_columns(
        documents(spark, rows), "removed_spans", "kept_text"
    )
    cleaned_df = repeats.remove_repeated_passages(docs_df)
    changed_df = cleaned_df.filter("NOT kept_text <=> text")
    assert collect_sorted_rows(changed_df, "doc_id", "kept_bytes", "kept_text") == [
        (2, b"<\xc2\xa8>", "<>"),
        (9, b"[]", "[]"),
    ]
    assert cleaned_df.count() == len(rows)
    corpora.assert_conflicting_columns_preserved(cleaned_df)


def test_empty_table(spark):
    assert (
        collect_sorted_rows(
            repeats.remove_repeated_passages(documents(spark, [])),
            "kept_bytes",
            "removed_spans",
        )
        == []
    )
