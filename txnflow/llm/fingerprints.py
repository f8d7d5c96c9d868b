"""Find fingerprints shared by multiple texts, shuffling only a few bytes per fingerprint.

Most of a corpus is unique. The deduplication operators use this module to find candidate duplicates, then run
exact matching on those candidates only.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnflow.llm.arrays import (
    binary_array,
    flatten_bytes,
    mixed,
    ranges,
    find_runs,
    slice_texts_by_size,
)

Fingerprinter = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

SLICE_BYTES = 4 << 20
FINGERPRINTS_PER_RANGE = 1 << 20


def find_shared_fingerprints(
    texts: DataFrame, fingerprinter: Fingerprinter, per_byte: float
) -> DataFrame:
    """Return a (text_no, fingerprint) row for each fingerprint of a text that also occurs in another text.

    Fingerprints are truncated to their low 32 bits and packed by hash range for the shuffle. Collisions can cause
    false positives, but never false negatives. To avoid skew, a fingerprint that repeats within a slice of texts
    sends only two or three occurrences to its own range, and the rest are routed using a per-slice salt.

    Args:
        texts: The output of ``deduplicate_texts``. It is materialised, so a retried task gets the same slices.
        fingerprinter: Maps texts to their distinct, uniformly distributed 64-bit fingerprints and the count per text.
        per_byte: The expected number of fingerprints per byte of text, used to choose the number of hash ranges.
    """
    total_bytes = texts.agg(F.sum("n_bytes")).first()[0] or 0
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    range_count = max(parallelism, int(total_bytes * per_byte / FINGERPRINTS_PER_RANGE))

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text_slice in slice_texts_by_size(batch["text"], SLICE_BYTES):
                fingerprints, counts = fingerprinter(batch["text"][text_slice])
                if len(fingerprints):
                    yield _pack_by_hash_range(
                        fingerprints,
                        np.repeat(batch["text_no"][text_slice].to_numpy(), counts),
                        range_count,
                    )

    packed = texts.select("text_no", "text").mapInArrow(
        pack_batches, "hash_range long, fingerprints binary, holders binary"
    )
    return packed.groupBy("hash_range").applyInArrow(
        _find_duplicate_fingerprints, "text_no long, fingerprint int"
    )


def _pack_by_hash_range(
    fingerprints: np.ndarray, text_ids: np.ndarray, range_count: int
) -> pa.RecordBatch:
    order = np.argsort(fingerprints)
    starts, lengths = find_runs(fingerprints[order])
    is_frequent = lengths >= 4
    range_ids = fingerprints >> np.uint64(32)
    range_ids[
        order[ranges(starts[is_frequent] + 2, lengths[is_frequent] - 2)]
    ] += mixed(text_ids[:1].view(np.uint64))
    range_ids = (range_ids % np.uint64(range_count)).astype(
        np.min_scalar_type(range_count)
    )

    order = np.argsort(range_ids, kind="stable")
    starts, _ = find_runs(range_ids[order])
    bounds = np.append(starts, len(order))
    return pa.record_batch(
        {
            "hash_range": range_ids[order[starts]].astype(np.int64),
            "fingerprints": binary_array(
                fingerprints[order].astype(np.int32), bounds * 4
            ),
            "holders": binary_array(text_ids[order], bounds * 8),
        }
    )


def _find_duplicate_fingerprints(packed: pa.Table) -> pa.Table:
    fingerprints = flatten_bytes(packed["fingerprints"].combine_chunks())[0].view(
        np.int32
    )
    text_ids = flatten_bytes(packed["holders"].combine_chunks())[0].view(np.int64)
    sorted_keys = np.sort(
        fingerprints.astype(np.int64) << 32 | np.arange(len(text_ids))
    )
    _, lengths = find_runs(sorted_keys >> 32)
    duplicate_indices = np.sort(
        sorted_keys[np.repeat(lengths > 1, lengths)].astype(np.uint32)
    )
    return pa.table(
        {
            "text_no": text_ids[duplicate_indices],
            "fingerprint": fingerprints[duplicate_indices],
        }
    )
