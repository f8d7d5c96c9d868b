"""NumPy and Arrow array helpers for code that runs on executors."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Multipliers of the SplitMix64 finaliser.
HASH_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and their boundary offsets. Nulls are treated as empty."""
    binary_texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = binary_texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        binary_texts.offset : binary_texts.offset + len(binary_texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array without copying ``data``. This is the inverse of ``flatten_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def slice_by_size(offsets: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices of consecutive rows with a total size of at most ``limit``. An oversized row gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, int(offsets[start]) + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def slice_texts_by_size(texts: pa.Array, limit: int) -> Iterator[slice]:
    """Split ``texts`` into consecutive slices of at most ``limit`` bytes to bound memory use in vectorised code."""
    return slice_by_size(flatten_bytes(texts)[1], limit)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the prefix sums of ``lengths``: each segment's start offset, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + length) into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices and lengths of the runs of equal ``values``."""
    starts = np.flatnonzero(is_run_start(values))
    return starts, np.diff(starts, append=len(values))


def sort_and_deduplicate_segments(
    values: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort each segment of ``values`` in place, and return the deduplicated segments and their new lengths."""
    offsets = lengths_to_offsets(lengths)
    for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        values[start:stop].sort()
    is_first = is_run_start(values)
    is_first[offsets[:-1][lengths > 0]] = True
    unique_indices = np.flatnonzero(is_first)
    return values[unique_indices], np.diff(np.searchsorted(unique_indices, offsets))


def mixed(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of 64-bit values that mixes all bits evenly."""
    for shift, multiplier in zip((30, 27), HASH_MULTIPLIERS, strict=True):
        values = (values ^ (values >> np.uint64(shift))) * multiplier
    return values ^ (values >> np.uint64(31))
