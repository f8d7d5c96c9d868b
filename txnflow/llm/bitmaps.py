"""Vectorised operations on compressed bitmaps over the documents of one segment.

As in Roaring containers (Chambi et al., 2016), a sparse bitmap is stored as a sorted array of 16-bit positions,
and a dense bitmap as one bit per position. The encoded length identifies the representation.
"""

import numpy as np
import pyarrow as pa

from txnflow.llm.arrays import (
    binary_array,
    flatten_bytes,
    lengths_to_offsets,
    is_run_start,
    find_runs,
    slice_by_size,
)

POSITION_BITS = 14
BITMAP_CAPACITY = 1 << POSITION_BITS
# Approximate number of bitmap bytes to decompress at once.
MAX_UNPACKED_BYTES = 1 << 19

_DENSE_WORDS = BITMAP_CAPACITY // 16


def compress(entries: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Return the keys of sorted, distinct ``entries`` (key << POSITION_BITS | position) and one bitmap per key."""
    starts, counts = find_runs(entries >> POSITION_BITS)
    word_offsets = lengths_to_offsets(np.minimum(counts, _DENSE_WORDS))
    positions = (entries & (BITMAP_CAPACITY - 1)).astype(np.uint16)
    is_dense = counts >= _DENSE_WORDS
    is_dense_entry = np.repeat(is_dense, counts)
    is_dense_word = np.repeat(is_dense, np.diff(word_offsets))
    bits = np.zeros((is_dense.sum(), BITMAP_CAPACITY), bool)
    bits[
        np.repeat(np.arange(len(bits)), counts[is_dense]), positions[is_dense_entry]
    ] = True
    words = np.empty(word_offsets[-1], np.uint16)
    words[is_dense_word], words[~is_dense_word] = (
        np.packbits(bits).view(np.uint16),
        positions[~is_dense_entry],
    )
    return entries[starts] >> POSITION_BITS, binary_array(words, 2 * word_offsets)


def members(bitmaps: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bitmap index and position of every member of ``bitmaps``, in no particular order."""
    lengths, is_dense, sparse_positions, dense_words = _split_by_density(bitmaps)
    set_bits = np.flatnonzero(np.unpackbits(dense_words.view(np.uint8)).view(bool))
    bitmap_indices = (
        np.repeat(np.flatnonzero(~is_dense), lengths[~is_dense]),
        np.flatnonzero(is_dense)[set_bits >> POSITION_BITS],
    )
    return np.concatenate(bitmap_indices), np.concatenate(
        [sparse_positions, set_bits & (BITMAP_CAPACITY - 1)]
    )


def popcounts(bitmaps: pa.Array) -> np.ndarray:
    """Return the cardinality of each bitmap."""
    counts, is_dense, _, dense_words = _split_by_density(bitmaps)
    counts[is_dense] = np.bitwise_count(dense_words).sum(axis=1)
    return counts


def union_by_key(keys: np.ndarray, bitmaps: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return the sorted distinct ``keys`` and the union (bitwise OR) of each key's ``bitmaps``."""
    order = np.argsort(keys, kind="stable")
    keys, bitmaps = keys[order], bitmaps.take(order)
    bounds = np.append(find_runs(keys)[0], len(keys))
    merged = [bitmaps[:0]]
    for key_slice in slice_by_size(
        flatten_bytes(bitmaps)[1][bounds], MAX_UNPACKED_BYTES
    ):
        row_slice = slice(bounds[key_slice.start], bounds[key_slice.stop])
        bitmap_indices, positions = members(bitmaps[row_slice])
        entries = np.sort(
            keys[row_slice][bitmap_indices] << POSITION_BITS | positions, kind="stable"
        )
        merged.append(compress(entries[is_run_start(entries)])[1])
    return keys[bounds[:-1]], pa.concat_arrays(merged)


def _split_by_density(
    bitmaps: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return each bitmap's length in words, a mask of the dense bitmaps, the sparse words and the dense words."""
    data, offsets = flatten_bytes(bitmaps)
    words = data.view(np.uint16)
    lengths = np.diff(offsets) // 2
    is_dense = lengths == _DENSE_WORDS
    is_dense_word = np.repeat(is_dense, lengths)
    return (
        lengths,
        is_dense,
        words[~is_dense_word],
        words[is_dense_word].reshape(-1, _DENSE_WORDS),
    )
