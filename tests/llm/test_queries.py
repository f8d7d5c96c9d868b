"""Test the queries' summary columns against reference computations on the sample tables."""

import base64
import hashlib
import zlib
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from tests.building import collect_sorted_rows
from tests.llm import test_decontamination, test_jaccard, test_repeats
from tests.llm.corpora import documents
from tests.llm.test_hilbert import assert_shards_balanced_and_contiguous
from txnflow.llm import hilbert, queries


@pytest.fixture(scope="module")
def folder(samples):
    return str(samples / "sf0.001")


@pytest.fixture(scope="module")
def docs(spark, folder):
    return collect_sorted_rows(
        queries.read_table(spark, folder, "documents"), "doc_id", "text"
    )


def sha256(data):
    return hashlib.sha256(data).hexdigest()


def test_archived_pages(spark, folder, tmp_path):
    pages_df = queries.read_table(spark, folder, "pages")
    pages_df = pages_df.union(
        pages_df.selectExpr("page_id + 1000", "url", "if(page_id < 3, NULL, html)")
    )
    pages_df.write.parquet(str(tmp_path / "pages.parquet"))
    payloads = [
        (page_id, (html or "").encode())
        for page_id, html in collect_sorted_rows(pages_df, "page_id", "html")
    ]
    last_id_by_payload = {payload: page_id for page_id, payload in payloads}
    assert collect_sorted_rows(queries.archived_pages(spark, str(tmp_path))) == [
        (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        + (
            ("response", None)
            if last_id_by_payload[payload] == page_id
            else ("revisit", last_id_by_payload[payload])
        )
        for page_id, payload in payloads
    ]


def test_benchmark_contamination(spark, folder, docs):
    benchmark_rows = collect_sorted_rows(queries.read_table(spark, folder, "benchmark"))
    assert collect_sorted_rows(queries.benchmark_contamination(spark, folder)) == [
        (
            doc_id,
            word_count,
            hit_count,
            len(matches),
            sha256(",".join(matches).encode()),
            hit_count > 0,
        )
        for doc_id, word_count, hit_count, matches in (
            test_decontamination.reference_contamination(*doc, benchmark_rows)
            for doc in docs
        )
    ]


def test_near_duplicate_components(spark, folder, docs):
    assert collect_sorted_rows(
        queries.near_duplicate_components(spark, folder)
    ) == test_jaccard.reference_duplicate_groups(docs)


def test_document_shards(spark, folder, docs):
    shards_df = queries.document_shards(spark, folder)
    assert_shards_balanced_and_contiguous(shards_df, 40)
    assert collect_sorted_rows(
        shards_df, "doc_id", "size", "text_crc32", "law", "grown_shard"
    ) == [
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()), "rows", None)
        for doc_id, text in docs
    ]


def test_document_shards_reflects_written_shard_contents(spark, folder, docs):
    def write_corrupted_shards(sharded_df, dimensions, location):
        # Simulate data corruption by altering the texts before they are written.
        hilbert.write_shards(
            sharded_df.withColumn("text", F.concat("text", F.lit("!"))),
            dimensions,
            location,
        )

    with patch.object(queries, "write_shards", write_corrupted_shards, create=True):
        shards_df = queries.document_shards(spark, folder)
    assert collect_sorted_rows(shards_df, "doc_id", "size", "text_crc32") == [
        (doc_id, len(text.encode()) + 17, zlib.crc32(f"{text}!".encode()))
        for doc_id, text in docs
    ]


def test_token_round_trip(spark, tmp_path):
    documents(spark, [(1, "Hello world"), (2, None)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    token_id_bytes = b"".join(
        token_id.to_bytes(4, "little") for token_id in (15496, 995)
    )
    assert collect_sorted_rows(queries.token_round_trip(spark, str(tmp_path))) == [
        (1, 2, sha256(token_id_bytes), sha256(b"Hello world"), 11),
        (2, 0, sha256(b""), sha256(b""), 0),
    ]


def test_deduplicated_passages(spark, folder, docs):
    byte_sizes = {doc_id: len(text.encode()) for doc_id, text in docs}
    assert collect_sorted_rows(queries.deduplicated_passages(spark, folder)) == [
        (
            doc_id,
            byte_sizes[doc_id],
            byte_sizes[doc_id] - len(retained_bytes),
            len(spans),
            sha256(retained_bytes),
        )
        for doc_id, retained_bytes, spans in test_repeats.reference_repeats(docs, 50)
    ]
