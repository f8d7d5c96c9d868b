"""Test tokenizer alignment against a reference that encodes whole texts and lists every link. Texts are synthetic."""

import hashlib
import os
import random
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.building import create_df, collect_sorted_rows
from tests.llm import corpora
from tests.llm.corpora import documents, generate_random_words
from txnflow.llm import alignment, bitmaps, queries

PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
CHAR_TO_BYTE = {chr(byte): byte for byte in PRINTABLE}
CHAR_TO_BYTE |= {
    chr(256 + index): byte
    for index, byte in enumerate(sorted(set(range(256)) - set(PRINTABLE)))
}


@pytest.fixture(scope="module")
def tokenizers(spark):
    return alignment.load_tokenizers(spark)


def reference_token_groups(texts):
    tokenizer_dir = os.environ["TOKENIZER_DIR"]
    byte_level = Tokenizer.from_file(
        os.path.join(tokenizer_dir, alignment.BYTE_LEVEL_FILE)
    )
    byte_level.encode_special_tokens = True
    sp_model = SentencePieceProcessor(
        model_file=os.path.join(tokenizer_dir, alignment.PIECES_FILE)
    )

    def piece_to_bytes(token_id):
        piece = sp_model.id_to_piece(token_id)
        return (
            bytes([int(piece[1:-1], 16)])
            if sp_model.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )

    for text in texts:
        ids = byte_level.encode(
            f" {text}", add_special_tokens=False
        ).ids, sp_model.encode(text or "")
        token_bytes = [
            bytes(map(CHAR_TO_BYTE.get, byte_level.id_to_token(n))) for n in ids[0]
        ], list(map(piece_to_bytes, ids[1]))
        if not text or any(
            b"".join(side) != f" {text}".encode() for side in token_bytes
        ):
            yield []
            continue
        end_offsets = [list(accumulate(map(len, side))) for side in token_bytes]
        boundaries = sorted(set(end_offsets[0]) & set(end_offsets[1]))
        groups = [([], []) for _ in boundaries]
        for side in (0, 1):
            for token_id, group_index in zip(
                ids[side], np.searchsorted(boundaries, end_offsets[side]), strict=True
            ):
                groups[group_index][side].append(token_id)
        yield groups


def reference_alignment(rows):
    groups_per_doc = list(reference_token_groups(text for _, text in rows))
    links_per_doc = [
        Counter((a, b) for a_ids, b_ids in groups for a in a_ids for b in b_ids)
        for groups in groups_per_doc
    ]
    doc_freq = Counter(pair for links in links_per_doc for pair in links)
    link_totals = Counter()
    max_doc_freq = defaultdict(int)
    for links in links_per_doc:
        link_totals.update(links)
    for (a, _), count in doc_freq.items():
        max_doc_freq[a] = max(max_doc_freq[a], count)
    doc_stats = Counter(
        (
            doc_id,
            *(sum(len(group[side]) for group in groups) for side in (0, 1)),
            len(groups),
            links.total(),
            sum(
                link_count
                for pair, link_count in links.items()
                if doc_freq[pair] == max_doc_freq[pair[0]]
            ),
            sum(link_count * doc_freq[pair] for pair, link_count in links.items()),
            ";".join(
                "|".join(",".join(map(str, side)) for side in group) for group in groups
            ),
        )
        for (doc_id, _), groups, links in zip(
            rows, groups_per_doc, links_per_doc, strict=True
        )
    )
    return doc_stats, sorted(
        (*pair, count, link_totals[pair], count == max_doc_freq[pair[0]])
        for pair, count in doc_freq.items()
    )


@pytest.mark.parametrize("broadcast_pairs", [alignment.BROADCAST_PAIRS, 10])
def test_edge_case_texts_match_reference_across_slices_and_segments(
    spark, tokenizers, monkeypatch, broadcast_pairs
):
    monkeypatch.setattr(alignment, "BROADCAST_PAIRS", broadcast_pairs)
    monkeypatch.setattr(alignment, "SLICE_BYTES", 500)
    monkeypatch.setattr(alignment, "SEGMENT_BYTES", 2000)
    rng = random.Random(3)
    fragments = [
        " ",
        " ",
        "  ",
        "\n",
        "\t",
        "\r\n",
        " ",
        " ",
        "'s",
        "'",
        "the",
        "Übung",
        "12",
        "日本",
        "🙂",
        "\0",
        ".",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 30))) for _ in range(400)]
    texts += [
        None,
        "",
        " ",
        " a",
        "a ",
        "a▁b c",
        "<|endoftext|> <s></s> <unk> <0x41>",
        "=" * 999,
        "0" * 500,
    ]
    texts += ["x" + "ab" * 400, " ".join(generate_random_words(rng, 60_000))]
    rows = [
        *enumerate(texts),
        (0, texts[0]),
        (None, "no id"),
        (-(2**62), "the the the"),
    ]
    aligned = alignment.align_corpus(
        corpora.with_conflicting_columns(documents(spark, rows), "doc_no", "n_a"),
        tokenizers,
    )
    assert (
        Counter(collect_sorted_rows(aligned.documents)),
        collect_sorted_rows(aligned.pairs),
    ) == reference_alignment(rows)


def test_postings_return_all_links_and_vocabulary_map_picks_most_frequent_pair(
    spark, tokenizers
):
    rng = random.Random(5)
    words = [
        "the",
        "Übung",
        "12345",
        "日本",
        "unbelievably",
        "🙂",
        *generate_random_words(rng, 6),
    ]
    rows = [(n, " ".join(rng.choices(words, k=rng.randint(1, 90)))) for n in range(60)]
    rows += [
        rows[0],
        (None, "the the"),
        (70, None),
        (71, ""),
        (72, " ".join(["the"] * 5000)),
    ]
    links_per_doc = [
        Counter((a, b) for a_ids, b_ids in groups for a in a_ids for b in b_ids)
        for groups in reference_token_groups(t for _, t in rows)
    ]
    _, pairs = reference_alignment(rows)
    lookup_pairs = {pair[:2] for pair in pairs[::2]} | set(links_per_doc[-1])
    lookup_df = create_df(
        spark,
        "a_id long, b_id long",
        [*lookup_pairs, *lookup_pairs, (None, 1), (2**40, 2)],
    )
    aligned = alignment.align_corpus(documents(spark, rows), tokenizers)
    matches = alignment.find_documents_with_pairs(
        aligned, corpora.with_conflicting_columns(lookup_df, "links", "segment")
    )
    expected = [
        (*pair, row[0], links[pair])
        for row, links in zip(rows, links_per_doc, strict=True)
        for pair in lookup_pairs & set(links)
    ]
    assert Counter(collect_sorted_rows(matches)) == Counter(expected)
    assert (
        collect_sorted_rows(
            alignment.find_documents_with_pairs(aligned, lookup_df.limit(0))
        )
        == []
    )

    expected_map = []
    for a_id in sorted({pair[0] for pair in pairs}):
        candidates = sorted(
            (pair[:4] for pair in pairs if pair[0] == a_id),
            key=lambda pair: (-pair[2], -pair[3], pair[1]),
        )
        expected_map.append(
            (
                *candidates[0],
                candidates[0][3] / sum(pair[3] for pair in candidates),
                len(candidates),
            )
        )
    assert (
        collect_sorted_rows(alignment.build_vocabulary_map(aligned.pairs))
        == expected_map
    )
    assert (
        collect_sorted_rows(alignment.build_vocabulary_map(aligned.pairs.limit(0)))
        == []
    )


def test_pair_in_every_document_across_full_segments(spark, tokenizers):
    num_docs = 2 * bitmaps.BITMAP_CAPACITY + 5
    skewed_df = spark.range(0, 64 * num_docs, numPartitions=64).filter(
        f"id < {num_docs}"
    )
    aligned = alignment.align_corpus(
        skewed_df.selectExpr("id AS doc_id", "'the the the' AS text"), tokenizers
    )
    assert collect_sorted_rows(aligned.pairs, "documents", "links") == [
        (num_docs, 3 * num_docs)
    ]
    assert collect_sorted_rows(
        aligned.documents.groupBy("n_best", "count_sum").count()
    ) == [(3, 3 * num_docs, num_docs)]
    assert collect_sorted_rows(
        alignment.find_documents_with_pairs(aligned, aligned.pairs), "doc_id", "links"
    ) == [(n, 3) for n in range(num_docs)]


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "▁")]])
def test_tables_without_tokens(spark, tokenizers, rows):
    aligned = alignment.align_corpus(documents(spark, rows), tokenizers)
    assert (
        collect_sorted_rows(aligned.documents),
        collect_sorted_rows(aligned.pairs),
    ) == ([(1, 0, 0, 0, 0, 0, 0, "")] * len(rows), [])


def test_query_on_sample_documents(spark, samples):
    data_dir = str(samples / "sf0.001")
    doc_stats, _ = reference_alignment(
        collect_sorted_rows(
            queries.read_table(spark, data_dir, "documents"), "doc_id", "text"
        )
    )
    expected = [
        (*stats, groups and hashlib.sha256(groups.encode()).hexdigest())
        for *stats, groups in doc_stats
    ]
    assert collect_sorted_rows(queries.tokenizer_alignment(spark, data_dir)) == expected


@settings(deadline=None, max_examples=40)
@given(
    st.lists(
        st.tuples(
            st.integers(0, 3),
            st.sampled_from([1, 7, 1023, 1024, 1025, bitmaps.BITMAP_CAPACITY]),
        ),
        min_size=1,
    )
)
def test_bitmap_union_matches_set_union(bitmap_specs):
    rng = random.Random(1)
    unions = defaultdict(set)
    compressed = []
    for key, size in bitmap_specs:
        positions = sorted(rng.sample(range(bitmaps.BITMAP_CAPACITY), size))
        unions[key].update(positions)
        compressed.append(
            bitmaps.compress(key << bitmaps.POSITION_BITS | np.array(positions))[1]
        )
    keys, merged = bitmaps.union_by_key(
        np.array([key for key, _ in bitmap_specs]), pa.concat_arrays(compressed)
    )
    bitmap_indices, positions = bitmaps.members(merged)
    assert {
        key: set(positions[bitmap_indices == index].tolist())
        for index, key in enumerate(keys)
    } == unions
    assert bitmaps.popcounts(merged).tolist() == [len(unions[key]) for key in keys]
