"""Align a byte-level BPE tokenizer (A) with a SentencePiece tokenizer (B) over a corpus to map their vocabularies.

A text is split into *groups* at the byte offsets where both tokenizers end a token, and every A token in a group is
*linked* to every B token in it. The links are stored as postings in an inverted index: for each id pair and document
segment, a compressed bitmap of the documents containing the pair, plus *bit planes* encoding how often each document
repeats it. Corpus counts are then popcounts, and the postings propagate them back to the documents, so each text is
tokenized once and never shuffled. Even a pair that occurs in every document takes only a few rows per segment.
"""

import os
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from sentencepiece import SentencePieceProcessor

from txnflow.llm.arrays import flatten_bytes, find_runs, slice_texts_by_size
from txnflow.llm.bitmaps import (
    POSITION_BITS,
    BITMAP_CAPACITY,
    MAX_UNPACKED_BYTES,
    compress,
    members,
    popcounts,
    union_by_key,
)
from txnflow.llm.bpe import read_tokenizer
from txnflow.llm.documents import assign_doc_numbers
from txnflow.llm.steps import stored
from txnflow.llm.token_groups import (
    ID_BITS,
    ID_MASK,
    LinkCounts,
    Tokenizers,
    align_texts,
)

BYTE_LEVEL_FILE = "byte_bpe_50k.json"
PIECES_FILE = "piece_bpe_32k.model"
# Bytes of text aligned per slice, and bytes of text whose bitmaps are merged into one segment.
SLICE_BYTES = 4 << 20
SEGMENT_BYTES = 48 << 20
# Pair counts are broadcast to the postings up to BROADCAST_PAIRS rows. Above that a shuffle join is used, and each
# segment is salted so that up to LANES tasks share its scoring.
BROADCAST_PAIRS = 1 << 21
LANES = 8

_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
_SIZES = ("n_a", "n_b", "n_groups", "n_links")
_SCORES = ("n_best", "count_sum")
_DOCUMENT = dict.fromkeys(("doc_no", "doc_id", *_SIZES), pa.int64()) | {
    "groups": pa.string()
}
_POSTING = dict.fromkeys(("a_id", "b_id", "plane", "popcount"), pa.int32())
_POSTING |= {"segment": pa.int64(), "bitmap": pa.binary()}
_DOCUMENT_OR_POSTING = pa.schema(_DOCUMENT | _POSTING)
_HOLDING = pa.schema(
    {"a_id": pa.int32(), "b_id": pa.int32(), "links": pa.int64(), "doc_no": pa.int64()}
)
_LINKS_PER_MEMBER = "shiftleft(1L, greatest(plane - 1, 0))"


@dataclass(frozen=True)
class Alignment:
    """Result of ``align_corpus``.

    Attributes:
        documents: One row per input row, with ``doc_id``; token counts ``n_a`` and ``n_b``; ``n_groups``; ``n_links``;
            ``n_best``, the number of links whose pair ``is_best``; ``count_sum``, the pairs' ``documents`` summed over
            its links; and ``groups``, formatted as ``a1,a2|b1;a3|b2,b3``.
        pairs: One row per linked ``a_id`` and ``b_id``, with its document frequency ``documents``, its total ``links``,
            and ``is_best``: whether it has the highest document frequency for that A id. Tied pairs are all best.
        postings: The bitmaps of each pair by segment and bit plane, read by ``find_documents_with_pairs``.
        numbers: The mapping from each ``doc_no`` in the postings to its ``doc_id``.
    """

    documents: DataFrame
    pairs: DataFrame
    postings: DataFrame
    numbers: DataFrame


def load_tokenizers(
    spark: SparkSession, byte_level: str | None = None, pieces: str | None = None
) -> Broadcast:
    """Load and broadcast both tokenizers. The paths default to files in the ``TOKENIZER_DIR`` directory."""
    tokenizer, a_bytes = read_tokenizer(
        byte_level or os.path.join(os.environ["TOKENIZER_DIR"], BYTE_LEVEL_FILE)
    )
    model = SentencePieceProcessor(
        model_file=pieces or os.path.join(os.environ["TOKENIZER_DIR"], PIECES_FILE)
    )
    b_bytes = [
        (
            bytes.fromhex(piece[3:-1])
            if model.is_byte(token_id)
            else piece.replace(_SPACE_MARK, " ").encode()
        )
        for token_id, piece in enumerate(map(model.id_to_piece, range(len(model))))
    ]
    if max(len(a_bytes), len(b_bytes)) > ID_MASK or any(
        b" " in piece.lstrip(b" ") for piece in b_bytes
    ):
        raise ValueError(
            f"a vocabulary has at most {ID_MASK} tokens, and no piece may reach into the next word"
        )
    return spark.sparkContext.broadcast((tokenizer, a_bytes, model, pa.array(b_bytes)))


def align_corpus(
    docs: DataFrame,
    tokenizers: Broadcast,
    summarize: Callable[[Column], Column] = lambda groups: groups,
) -> Alignment:
    """Align every text and count the linked token pairs across the corpus.

    A encodes the text with a leading space; B adds that space itself. Special token names are treated as plain text.
    ``groups`` is three times the size of its text, so ``summarize`` can reduce it before it is checkpointed.

    A text that is null or empty, or that does not round-trip through a tokenizer, gets zero counts and empty
    ``groups``. Long texts are not truncated. Every row counts as a document, including duplicates and rows with a null
    ``doc_id``. Other columns are ignored, and empty input produces empty results.
    """

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment, chunks in groupby(_segment_batches(batches), key=itemgetter(0)):
            yield from _index_segment(
                segment, map(itemgetter(1), chunks), tokenizers.value
            )
            pa.default_memory_pool().release_unused()

    indexed_df = assign_doc_numbers(docs).mapInArrow(
        index_partition, from_arrow_schema(_DOCUMENT_OR_POSTING)
    )
    indexed_df = stored(
        indexed_df.withColumn(
            "groups", F.when(F.isnull("segment"), summarize(F.col("groups")))
        )
    )
    postings = indexed_df.where("segment IS NOT NULL").select(*_POSTING)
    pairs = stored(_count_pairs(postings))
    scored_df = indexed_df.where("segment IS NULL").join(
        _score_documents(postings, pairs), "doc_no", "left"
    )
    score_cols = (F.zeroifnull(name).alias(name) for name in _SCORES)
    doc_numbers = indexed_df.where("segment IS NULL").select("doc_no", "doc_id")
    return Alignment(
        scored_df.select("doc_id", *_SIZES, *score_cols, "groups"),
        pairs,
        postings,
        doc_numbers,
    )


def find_documents_with_pairs(
    alignment: Alignment, query_pairs: DataFrame
) -> DataFrame:
    """For each (a_id, b_id) in ``query_pairs``, return the ``doc_id`` and ``links`` of every document containing it.

    Only the postings of those pairs are decompressed, and no text is reread. Query pairs are deduplicated, and a pair
    that has a null id or is never linked produces no rows. Duplicate documents each get their own rows. Other columns
    are ignored, and empty input produces an empty result.
    """
    join_keys = ["a_id", "b_id"]
    postings = alignment.postings.join(
        query_pairs.select(join_keys).distinct(), join_keys, "left_semi"
    )
    weighted_postings = postings.selectExpr(
        *join_keys, f"{_LINKS_PER_MEMBER} AS links", "segment", "bitmap"
    )
    exploded_df = weighted_postings.mapInArrow(
        _explode_postings, from_arrow_schema(_HOLDING)
    )
    link_counts = exploded_df.groupBy("doc_no", *join_keys).agg(
        F.sum("links").alias("links")
    )
    return link_counts.join(alignment.numbers, "doc_no").select(
        *join_keys, "doc_id", "links"
    )


def build_vocabulary_map(pairs: DataFrame) -> DataFrame:
    """Map each linked ``a_id`` to the ``b_id`` it is linked to in the most ``documents``.

    Ties are broken by most ``links``, then smallest id. ``share`` is the pair's fraction of all links of the A id, and
    ``partners`` is the number of B ids linked to it. Empty input produces an empty result.
    """
    best_pair = F.max(
        F.struct("documents", "links", (-F.col("b_id")).alias("order"), "b_id")
    ).alias("best")
    return (
        pairs.groupBy("a_id")
        .agg(best_pair, F.sum("links").alias("total"), F.count("*").alias("partners"))
        .selectExpr(
            "a_id",
            "best.b_id",
            "best.documents",
            "best.links",
            "best.links / total AS share",
            "partners",
        )
    )


def _segment_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield slices of a task's documents, each with its segment id (the segment's first ``doc_no``)."""
    segment, segment_bytes = -BITMAP_CAPACITY, 0
    for rows in (
        batch[start : start + BITMAP_CAPACITY]
        for batch in batches
        for start in range(0, len(batch), BITMAP_CAPACITY)
    ):
        for chunk in (
            rows[row_slice]
            for row_slice in slice_texts_by_size(rows["text"], SLICE_BYTES)
        ):
            first_doc_no = chunk["doc_no"][0].as_py()
            chunk_bytes = len(flatten_bytes(chunk["text"])[0])
            if (
                first_doc_no + len(chunk) > segment + BITMAP_CAPACITY
                or segment_bytes + chunk_bytes > SEGMENT_BYTES
            ):
                segment, segment_bytes = first_doc_no, 0
            segment_bytes += chunk_bytes
            yield segment, chunk


def _index_segment(
    segment: int, chunks: Iterable[pa.RecordBatch], tokenizers: Tokenizers
) -> Iterator[pa.RecordBatch]:
    """Yield a segment's document rows slice by slice, followed by its postings (the union of the slices' bitmaps)."""
    partial_postings = []
    for chunk in chunks:
        columns, links = align_texts(chunk["text"], tokenizers)
        partial_postings += _build_bit_planes(
            links, chunk["doc_no"][0].as_py() - segment
        )
        yield _batch(doc_no=chunk["doc_no"], doc_id=chunk["doc_id"], **columns)
    keys, bitmaps = zip(*partial_postings, strict=True)
    keys, bitmaps = union_by_key(np.concatenate(keys), pa.concat_arrays(bitmaps))
    yield _batch(
        plane=keys >> 2 * ID_BITS,
        a_id=keys >> ID_BITS & ID_MASK,
        b_id=keys & ID_MASK,
        popcount=popcounts(bitmaps),
        segment=np.full(len(keys), segment),
        bitmap=bitmaps,
    )


def _build_bit_planes(
    links: LinkCounts, start_position: int
) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Yield bit planes: plane 0 marks documents with a pair, plane k those with bit k - 1 set in (link count - 1)."""
    entries = links.pair << POSITION_BITS | links.owner + start_position
    repeat_counts = links.times - 1
    yield compress(entries)
    for plane in range(1, int(repeat_counts.max(initial=0)).bit_length() + 1):
        yield compress(
            entries[repeat_counts & 1 == 1] | plane << 2 * ID_BITS + POSITION_BITS
        )
        entries = entries[repeat_counts > 1]
        repeat_counts = repeat_counts[repeat_counts > 1] >> 1


def _batch(**columns: pa.Array | np.ndarray) -> pa.RecordBatch:
    num_rows = len(next(iter(columns.values())))
    arrays = [
        columns.get(field.name, pa.nulls(num_rows, field.type))
        for field in _DOCUMENT_OR_POSTING
    ]
    return pa.record_batch(arrays, schema=_DOCUMENT_OR_POSTING)


def _count_pairs(postings: DataFrame) -> DataFrame:
    """Count documents and links per pair and flag the best pairs. A window partition has at most one row per B id."""
    pair_counts = postings.groupBy("a_id", "b_id").agg(
        F.expr("sum(if(plane = 0, popcount, 0)) AS documents"),
        F.expr(f"sum(popcount * {_LINKS_PER_MEMBER}) AS links"),
    )
    return pair_counts.withColumn(
        "is_best",
        F.col("documents") == F.max("documents").over(Window.partitionBy("a_id")),
    )


def _score_documents(postings: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add each posting's pair counts to the scores of its documents. A segment's postings are stored contiguously."""
    if pairs.count() <= BROADCAST_PAIRS:
        joined_df = postings.join(F.broadcast(pairs), ["a_id", "b_id"])
    else:
        salt = F.pmod(F.hash("a_id", "b_id"), LANES)
        joined_df = (
            postings.join(pairs, ["a_id", "b_id"])
            .repartition("segment", salt)
            .sortWithinPartitions("segment")
        )
    posting_scores = joined_df.selectExpr(
        "segment",
        "bitmap",
        f"{_LINKS_PER_MEMBER} * int(is_best) AS n_best",
        f"{_LINKS_PER_MEMBER} * documents AS count_sum",
    )
    partial_scores = posting_scores.mapInArrow(
        _sum_document_scores, "doc_no long, n_best long, count_sum long"
    )
    return partial_scores.groupBy("doc_no").agg(
        *(F.sum(name).alias(name) for name in _SCORES)
    )


def _explode_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Explode postings to one row per document, in small slices because a bitmap byte can expand to eight rows."""
    for postings in (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_texts_by_size(batch["bitmap"], MAX_UNPACKED_BYTES // 8)
    ):
        bitmap_indices, positions = members(postings["bitmap"])
        exploded = postings.select(["a_id", "b_id", "links"]).take(bitmap_indices)
        yield pa.record_batch(
            [
                *exploded.columns,
                postings["segment"].to_numpy()[bitmap_indices] + positions,
            ],
            schema=_HOLDING,
        )


def _sum_document_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial score sums per document for each run of consecutive postings from the same segment."""
    chunks = (
        batch.slice(*run)
        for batch in batches
        for run in zip(*find_runs(batch["segment"].to_numpy()), strict=True)
    )
    for segment, segment_chunks in groupby(
        chunks, key=lambda chunk: chunk["segment"][0].as_py()
    ):
        totals = {name: np.zeros(BITMAP_CAPACITY, np.int64) for name in _SCORES}
        for posting_scores in (
            chunk[row_slice]
            for chunk in segment_chunks
            for row_slice in slice_texts_by_size(chunk["bitmap"], MAX_UNPACKED_BYTES)
        ):
            bitmap_indices, positions = members(posting_scores["bitmap"])
            for name, total in totals.items():
                np.add.at(
                    total, positions, posting_scores[name].to_numpy()[bitmap_indices]
                )
        scored_positions = np.flatnonzero(totals["count_sum"])
        yield pa.record_batch(
            {"doc_no": scored_positions + segment}
            | {name: total[scored_positions] for name, total in totals.items()}
        )
