"""Sequential scans for the rate limiters. They run inside tasks, on rows that Spark has partitioned and sorted.

Times are epoch microseconds. A *claim* requests a rate limit slot at time ``at``. It is granted if no earlier
granted claim still holds the slot, and then holds it through ``until``, inclusive.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def slide(
    batches: Iterator[pa.RecordBatch], limit: int, window: int
) -> Iterator[pa.RecordBatch]:
    """Add the sliding window ``allowed`` flag to sorted bursts. The scan visits only the allowed attempts."""
    for bursts, next_indices in _rebatch_by_burst(batches, window):
        allowed_indices = list(range(limit))
        window_ends = next_indices.tolist()
        while allowed_indices[-1] < len(bursts):
            allowed_indices.append(
                max(allowed_indices[-1] + 1, window_ends[allowed_indices[-limit]])
            )
        yield bursts.append_column(
            "allowed", pa.array(np.isin(np.arange(len(bursts)), allowed_indices))
        )


def anchor(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Add each attempt's window start (``opened``) and ``attempt_no``. Window starts are found by pointer doubling."""
    for bursts, next_indices in _rebatch_by_burst(batches, window):
        window_starts = np.zeros(1, np.int64)
        jump_table = np.append(next_indices, len(bursts))
        while window_starts[-1] < len(bursts):
            window_starts = np.append(window_starts, jump_table[window_starts])
            jump_table = jump_table[jump_table]
        start_per_row = np.repeat(window_starts[:-1], np.diff(window_starts))
        bursts = bursts.append_column("opened", bursts["at"].take(start_per_row))
        yield bursts.append_column(
            "attempt_no", pa.array(np.arange(len(bursts)) - start_per_row + 1)
        )


def _rebatch_by_burst(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield batches aligned to burst boundaries, with the index of the first row after each row's window."""

    def concat_and_index(
        parts: list[pa.RecordBatch],
    ) -> tuple[pa.RecordBatch, np.ndarray]:
        bursts = pa.concat_batches(parts)
        gaps = np.diff(bursts["at"].to_numpy(), prepend=0)
        monotonic_times = np.where(
            bursts["place"].to_numpy() == 1, window + 1, gaps
        ).cumsum()
        return bursts, np.searchsorted(
            monotonic_times, monotonic_times + window, "right"
        )

    buffer = []
    for batch in batches:
        burst_starts = np.flatnonzero(batch["place"].to_numpy() == 1)
        if len(burst_starts):
            yield concat_and_index([*buffer, batch[: burst_starts[-1]]])
            buffer, batch = [], batch[burst_starts[-1] :]
        buffer.append(batch)
    if buffer:
        yield concat_and_index(buffer)


def grant(claims: pa.Table) -> pa.Table:
    """Return the granted claims of one block, assuming the slot is free at the start of the block."""
    claims, next_indices = _sort_and_index_claims(claims)
    granted_indices = [0]
    while next_indices[granted_indices[-1]] < len(claims):
        granted_indices.append(next_indices[granted_indices[-1]])
    return claims.take(granted_indices)


def summarize_claims(claims: pa.Table, window: int) -> pa.Table:
    """Reduce a block to fewer claims that give the same final slot state for any initial state.

    The slot is released within one window of the block's first claim, so only the claims up to then, plus the
    next one, can be granted first. Each candidate is extended to the end of the chain of grants that it starts.
    """
    claims, next_indices = _sort_and_index_claims(claims)
    chain_ends = np.where(
        next_indices < len(claims), next_indices, np.arange(len(claims))
    )
    while not np.array_equal(chain_ends[chain_ends], chain_ends):
        chain_ends = chain_ends[chain_ends]
    at = claims["at"].to_numpy()
    until = claims["until"].to_numpy()[
        chain_ends[: np.searchsorted(at, at[0] + window, "right") + 1]
    ]
    distinct = np.flatnonzero(np.append(until[1:] != until[:-1], True))
    return (
        claims.take(distinct)
        .drop_columns("until")
        .append_column("until", pa.array(until[distinct]))
    )


def _sort_and_index_claims(claims: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """Sort claims by time and find, for each, the index of the first claim after it releases the slot."""
    claims = claims.sort_by("at")
    return claims, np.searchsorted(
        claims["at"].to_numpy(), claims["until"].to_numpy(), "right"
    )
