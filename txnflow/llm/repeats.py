"""Exact substring deduplication: remove passages that also occur in an earlier document.

A *window* is a substring of the minimum match length. Equal windows must end up in the same suffix array, but the
corpus is too large for a single array. Windows are therefore partitioned by their *anchor*, the minimum hash of
their half-length substrings (a minimizer; Roberts et al., 2004). Adjacent windows usually share an anchor and are
shuffled together as a *segment*; segments whose anchor occurs in only one text are dropped before the shuffle.
Longest-previous-factor arrays, built per batch of anchors, then identify the windows seen in an earlier document.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnflow.llm.arrays import (
    HASH_MULTIPLIERS,
    binary_array,
    flatten_bytes,
    mixed,
    lengths_to_offsets,
    is_run_start,
    ranges,
    find_runs,
    slice_by_size,
    sort_and_deduplicate_segments,
    slice_texts_by_size,
)
from txnflow.llm.documents import attach, deduplicate_texts, text_digest
from txnflow.llm.fingerprints import SLICE_BYTES, find_shared_fingerprints
from txnflow.llm.steps import keeps_only_result, stored
from txnflow.llm.suffix_arrays import longest_previous_factors
from txnflow.operators.skew import join_lookup

MIN_BYTES = 50
# Anchors with more distinct segments than this are skewed: their windows are partitioned by their own hash instead.
SEGMENTS_PER_ANCHOR = 4096
SUFFIXES_PER_ARRAY = 1 << 13

_SCAN_BYTES = 1 << 15
_SPANS = "array<struct<start: int, end: int>>"


def remove_repeated_passages(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Remove every substring of ``min_bytes`` bytes that also occurs in a document with a smaller id.

    Adds ``removed_spans``, the maximal removed ranges [start, end) as UTF-8 byte offsets; ``kept_bytes``, the
    remaining bytes; and ``kept_text``, those bytes decoded with partial characters dropped. Matches are computed on
    the original input, whatever its length, and repeats within a single document are kept.

    Null, empty and short texts are unchanged. Rows with a null ``doc_id`` are excluded from matching. Rows with the
    same id are not deduplicated against each other.
    """
    joined, match_col = attach(
        docs, _find_repeated_spans(docs, min_bytes), {"digest": text_digest()}
    )
    full_span = F.array(
        F.struct(F.lit(0).alias("start"), F.octet_length("text").alias("end"))
    )
    spans = F.when(F.col("doc_id") > F.col(match_col)["first_id"], full_span).otherwise(
        F.col(match_col)["spans"]
    )
    udf_args = F.col("text").cast("binary"), "removed_spans"
    return (
        joined.withColumn("removed_spans", F.coalesce(spans, F.array().cast(_SPANS)))
        .drop(match_col)
        .withColumn(
            "kept_bytes", F.arrow_udf(_remove_spans_as_bytes, "binary")(*udf_args)
        )
        .withColumn(
            "kept_text", F.arrow_udf(_remove_spans_as_text, "string")(*udf_args)
        )
    )


@keeps_only_result
def _find_repeated_spans(docs: DataFrame, length: int) -> DataFrame:
    """Return one row (digest, first_id, spans) per distinct text of at least ``length`` bytes.

    ``spans`` holds the byte ranges to remove from the earliest document with that text.
    """
    if length < 1:
        raise ValueError("a passage has at least one byte")
    texts = deduplicate_texts(docs.filter(F.octet_length("text") >= length))
    segments = _split_skewed_anchors(
        stored(_find_shared_segments(texts, length)), length
    )
    earliest = stored(
        segments.groupBy("anchor", "content").agg(F.min("first_id").alias("earliest"))
    )
    removal_ranges = stored(
        earliest.withColumn("content_key", F.xxhash64("content"))
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(
            partial(_find_removal_ranges, length=length),
            "anchor long, content_key long, earliest long, lo int, hi int",
        )
    )
    occurrences = segments.selectExpr(
        "*", "xxhash64(content) AS content_key", "length(content) AS size"
    ).drop("content")
    spans = (
        join_lookup(occurrences, removal_ranges, ["anchor", "content_key"])
        .filter("first_id > earliest OR lo < hi")
        .selectExpr(
            "text_no",
            "start + if(first_id > earliest, 0, lo)",
            "start + if(first_id > earliest, size, hi)",
        )
        .toDF("text_no", "start", "end")
        .groupBy("text_no")
        .agg(
            F.sort_array(
                F.collect_list(F.expr("shiftleft(bigint(start), 32) | end"))
            ).alias("spans")
        )
        .withColumn("spans", F.arrow_udf(_merge_spans, _SPANS)("spans"))
    )
    return texts.join(spans, "text_no", "left").select("digest", "first_id", "spans")


def _find_shared_segments(texts: DataFrame, length: int) -> DataFrame:
    """Return the segments whose anchor occurs in more than one distinct text."""

    def compute_anchor_sets(batch: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        rows, _, _, anchors = _split_into_segments(*flatten_bytes(batch), length)
        return sort_and_deduplicate_segments(
            anchors, np.bincount(rows, minlength=len(batch))
        )

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for input_batch in batches:
            for batch in (
                input_batch[part]
                for part in slice_texts_by_size(input_batch["text"], SLICE_BYTES // 4)
            ):
                data, offsets = flatten_bytes(batch["text"])
                segments = _split_into_segments(data, offsets, length)
                is_shared = pc.is_in(
                    pa.array(segments[-1].astype(np.int32)), batch["shared"].flatten()
                )
                rows, starts, sizes, anchors = (
                    column[is_shared.to_numpy(zero_copy_only=False)]
                    for column in segments
                )
                content = binary_array(
                    data[ranges(starts, sizes)], lengths_to_offsets(sizes)
                )
                location = {
                    name: batch[name].take(rows) for name in ("text_no", "first_id")
                }
                location["start"] = (starts - offsets[rows]).astype(np.int32)
                yield pa.record_batch(
                    {**location, "anchor": anchors.view(np.int64), "content": content}
                )

    shared = find_shared_fingerprints(
        texts, compute_anchor_sets, per_byte=min(1, 4 / length)
    )
    shared_by_text = shared.groupBy("text_no").agg(
        F.collect_list("fingerprint").alias("shared")
    )
    candidates = texts.select("text_no", "first_id", "text").join(
        shared_by_text, "text_no"
    )
    return candidates.mapInArrow(
        extract_segments,
        "text_no long, first_id long, start int, anchor long, content binary",
    )


def _split_into_segments(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> tuple[np.ndarray, ...]:
    """Split texts into segments and return each segment's row index, offset in ``data``, size and anchor.

    Every window belongs to exactly one segment, and a segment contains at most ``length`` windows.
    """
    boundaries = []
    anchors = [np.empty(0, np.uint64)]
    previous = None
    for chunk_start in range(0, len(data) - length + 1, _SCAN_BYTES):
        minimizers = _compute_window_minimizers(
            data[chunk_start : chunk_start + _SCAN_BYTES + length - 1], length
        )
        is_boundary = is_run_start(minimizers)
        is_boundary[0] = minimizers[0] != previous
        boundaries.append(chunk_start + np.flatnonzero(is_boundary))
        anchors.append(minimizers[boundaries[-1] - chunk_start])
        previous = minimizers[-1]
    boundaries = np.concatenate([*boundaries, [len(data)]])
    anchors = np.concatenate(anchors)

    rows = np.flatnonzero(np.diff(offsets) >= length)
    first_run = np.searchsorted(boundaries, offsets[rows], "right") - 1
    run_counts = (
        np.searchsorted(boundaries, offsets[rows + 1] - length, "right") - first_run
    )
    rows = np.repeat(rows, run_counts)
    run = ranges(first_run, run_counts)
    starts = np.maximum(boundaries[run], offsets[rows])
    stops = np.minimum(boundaries[run + 1], offsets[rows + 1] - length + 1)

    segment_counts = (stops - starts + length - 1) // length
    parent_idx = np.repeat(np.arange(len(segment_counts)), segment_counts)
    starts = starts[parent_idx] + length * ranges(0, segment_counts)
    sizes = np.minimum(stops[parent_idx] - starts, length) + length - 1
    return rows[parent_idx], starts, sizes, mixed(anchors[run[parent_idx]])


def _compute_window_minimizers(data: np.ndarray, length: int) -> np.ndarray:
    ngram_size = max(1, (length - 1) // 2)
    word_size = 8 if ngram_size >= 8 else 1
    words = np.ndarray(
        len(data) - word_size + 1, f"<u{word_size}", data, strides=1
    ).astype(np.uint64)
    words *= HASH_MULTIPLIERS[0]
    words ^= words >> np.uint64(29)
    hashes = _reduce_sliding_windows(
        words,
        word_size,
        ngram_size,
        lambda left, right: left * HASH_MULTIPLIERS[1] + right,
    )
    return _reduce_sliding_windows(hashes, 1, length - ngram_size + 1, np.minimum)


def _reduce_sliding_windows(
    values: np.ndarray, span: int, width: int, combine: Callable
) -> np.ndarray:
    """Combine sliding-window values of size ``span`` into values of size ``width`` by repeated doubling."""
    while span < width:
        step = min(span, width - span)
        values = combine(values[:-step], values[step:])
        span = span + step
    return values


def _split_skewed_anchors(segments: DataFrame, length: int) -> DataFrame:
    distinct_counts = segments.groupBy("anchor").agg(
        F.count_distinct(F.xxhash64("content")).alias("variety")
    )
    skewed_anchors = stored(
        distinct_counts.filter(F.col("variety") > SEGMENTS_PER_ANCHOR).select("anchor")
    )
    if skewed_anchors.isEmpty():
        return segments
    windows = (
        join_lookup(segments, skewed_anchors, ["anchor"], "left_semi")
        .withColumn(
            "shift", F.explode(F.sequence(F.lit(0), F.length("content") - length))
        )
        .withColumns(
            {
                "start": F.expr("start + shift"),
                "content": F.expr(f"substring(content, shift + 1, {length})"),
            }
        )
        .withColumn("anchor", F.xxhash64("content"))
    )
    return join_lookup(segments, skewed_anchors, ["anchor"], "left_anti").unionByName(
        windows.drop("shift")
    )


def _find_removal_ranges(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """For each distinct segment, compute the byte range [lo, hi) to remove from its earliest document.

    A segment's windows start less than ``length`` apart, so the repeated ones always form one contiguous range.
    """
    for batch in _rebatch_by_anchor(batches, length):
        data, offsets = flatten_bytes(batch["content"])
        counts = np.diff(offsets) - length + 1
        shifts = ranges(0, counts)
        segment_starts = lengths_to_offsets(counts)[:-1]
        doc_ids = np.repeat(batch["earliest"].to_numpy(), counts)
        is_repeated = (
            longest_previous_factors(
                data, ranges(offsets[:-1], counts), doc_ids, length
            )
            == length
        )
        lo = np.minimum.reduceat(
            np.where(is_repeated, shifts, length), segment_starts
        ).astype(np.int32)
        hi = np.maximum.reduceat(
            np.where(is_repeated, shifts + length, 0), segment_starts
        ).astype(np.int32)
        passthrough = {
            name: batch[name] for name in ("anchor", "content_key", "earliest")
        }
        yield pa.record_batch({**passthrough, "lo": lo, "hi": hi})


def _rebatch_by_anchor(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Regroup anchor-sorted segments into one batch per suffix array, never splitting an anchor across batches."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        bounds = np.append(find_runs(batch["anchor"].to_numpy())[0], len(batch))
        suffix_offsets = flatten_bytes(batch["content"])[1][bounds] - bounds * (
            length - 1
        )
        blocks = [
            batch[bounds[part.start] : bounds[part.stop]]
            for part in slice_by_size(suffix_offsets, SUFFIXES_PER_ARRAY)
        ]
        yield from blocks[:-1]
        pending = blocks[-1:]
    yield from pending


def _merge_spans(packed: pa.Array) -> pa.Array:
    """Merge each row's overlapping and adjacent spans, which must be sorted and packed as ``start << 32 | end``."""
    rows = pc.list_parent_indices(packed).to_numpy()
    spans = packed.flatten().to_numpy()
    starts = rows << 32 | spans >> 32
    max_ends = np.maximum.accumulate(rows << 32 | spans & 0xFFFF_FFFF)
    is_new_span = np.ones(len(spans), bool)
    is_new_span[1:] = starts[1:] > max_ends[:-1]
    merged = [
        starts[is_new_span].astype(np.int32),
        max_ends[np.roll(is_new_span, -1)].astype(np.int32),
    ]
    offsets = lengths_to_offsets(np.bincount(rows[is_new_span], minlength=len(packed)))
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(merged, ["start", "end"])
    )


def _iter_retained_chunks(
    texts: pa.Array, spans: pa.Array
) -> Iterator[list[bytes] | None]:
    for text, removed in zip(texts, spans.to_pylist(), strict=True):
        data, bounds = text.as_py(), [
            0,
            *(offset for span in removed for offset in span.values()),
            None,
        ]
        yield (
            None
            if data is None
            else [
                data[start:end]
                for start, end in zip(bounds[::2], bounds[1::2], strict=True)
            ]
        )


def _remove_spans_as_bytes(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.array(
        (chunks and b"".join(chunks) for chunks in _iter_retained_chunks(texts, spans)),
        pa.binary(),
    )


def _remove_spans_as_text(texts: pa.Array, spans: pa.Array) -> pa.Array:
    decode = partial(bytes.decode, errors="ignore")
    return pa.array(
        (
            chunks and "".join(map(decode, chunks))
            for chunks in _iter_retained_chunks(texts, spans)
        ),
        pa.string(),
    )
