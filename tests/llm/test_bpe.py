"""Test that token ids match ``tiktoken``, offsets match ``tokenizers``, and decoding restores the original text."""

import base64
import os
import random
from pathlib import Path

import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.building import create_df, collect_sorted_rows
from tests.llm import corpora
from tests.llm.corpora import documents
from txnflow.llm import bpe

PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
TEXT_FRAGMENTS = [
    *" \n\t\r\x0b\x00\x1c\x85\xa0 ᠎ ​　﻿",
    *"aeé日本—😀7٣'!",
    "  ",
    "'s",
    " the",
]


@pytest.fixture(scope="module")
def folder():
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="module")
def vocabulary(spark):
    return bpe.load_vocabulary(spark)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(9)
    random_texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 30))) for _ in range(3000)
    ]
    unicode_texts = [
        " ".join(f"a{chr(code)}'s" for code in range(start, start + 512))
        for start in range(0, 0xD800, 512)
    ]
    return [
        *random_texts,
        *unicode_texts,
        "<|endoftext|>",
        "a" * 5001,
        "=" * 333,
        " " * 99,
    ]


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_token_ids_match_tiktoken_and_round_trip(spark, folder, texts, name):
    entries = map(bytes.split, (folder / name).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    encoder = tiktoken.Encoding(
        "test", pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    vocabulary = bpe.load_vocabulary(spark, str(folder / name))
    result = bpe.decode(
        bpe.encode(documents(spark, enumerate(texts)), vocabulary), vocabulary
    )
    expected = [
        (doc_id, encoder.encode_ordinary(text), text)
        for doc_id, text in enumerate(texts)
    ]
    assert (
        collect_sorted_rows(result, "doc_id", "token_ids", "decoded_text") == expected
    )


def test_offsets_match_whole_text_encoding(spark, folder, texts):
    path = str(folder / "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens, tokenizer.post_processor = True, None
    encoded = bpe.encode(
        documents(spark, enumerate(texts)), bpe.load_vocabulary(spark, path)
    )
    for doc_id, starts, ends in collect_sorted_rows(
        encoded, "doc_id", "token_starts", "token_ends"
    ):
        assert (
            list(zip(starts, ends, strict=True))
            == tokenizer.encode(texts[doc_id]).offsets
        )


def test_partial_characters_and_unknown_ids_decode_to_replacement_character(
    spark, vocabulary
):
    ((emoji_ids,),) = collect_sorted_rows(
        bpe.encode(documents(spark, [(1, "😀")]), vocabulary), "token_ids"
    )
    id_lists = [emoji_ids, emoji_ids[:1], [64, -1, 10**6, None], None]
    decoded = bpe.decode(
        create_df(spark, "number int, token_ids array<int>", enumerate(id_lists)),
        vocabulary,
    )
    assert collect_sorted_rows(decoded, "number", "decoded_text") == list(
        enumerate(["😀", "�", "a" + "�" * 3, ""])
    )


def test_handles_edge_case_rows(spark, vocabulary):
    rows = [
        (1, None),
        (2, ""),
        (3, "very long " * 600_000),
        (None, "twice"),
        (None, "twice"),
    ]
    docs = corpora.with_conflicting_columns(
        documents(spark, rows), "token_ids", "decoded_text"
    )
    result = bpe.decode(bpe.encode(docs, vocabulary), vocabulary)
    summary = result.select(
        "doc_id", F.size("token_ids"), F.expr("decoded_text = coalesce(text, '')")
    )
    assert collect_sorted_rows(summary) == [
        (None, 2, True),
        (None, 2, True),
        (1, 0, True),
        (2, 0, True),
        (3, 1_200_001, True),
    ]
    corpora.assert_conflicting_columns_preserved(result)
    # Synthetic text with deliberately invalid UTF-8.
    malformed_df = spark.sql("SELECT string(X'61FF62') AS text")
    assert collect_sorted_rows(
        bpe.decode(bpe.encode(malformed_df, vocabulary), vocabulary), "decoded_text"
    ) == [("a�b",)]


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_tables_without_text(spark, vocabulary, rows):
    result = bpe.decode(bpe.encode(documents(spark, rows), vocabulary), vocabulary)
    assert collect_sorted_rows(result, "token_ids", "decoded_bytes") == [
        ([], b"")
    ] * len(rows)
