"""Track recent rows per key in expiring streaming state.

Each key's rows are split into *sessions* by an inactivity gap, and jobs that use this state evaluate each session
independently. The state holds only sessions that a row within the watermark delay (``horizon``) could still extend. Its
size therefore depends on the traffic within that delay, not on the total history or the size of a backlog.

Invoking a state function costs far more than processing the few rows most keys have, so keys are hashed into *key
groups* that share state. A group evicts its closed sessions whenever it receives rows, and an event-time timeout
removes the group once all its sessions are closed.

Late rows are never dropped. The state only reports that the row's session may be incomplete, and the job completes it
from its own stored history. Hot keys use the same fallback: their rows are collapsed into a single *placeholder* before
the shuffle. A placeholder represents rows up to its timestamp that are not held in state.
"""

import sys
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import partial
from operator import itemgetter

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from txnflow.functions.times import to_interval_string, to_micros
from txnflow.operators.skew import join_lookup, union_all
from txnflow.sources.store import Store
from txnflow.sources.table import Table
from txnflow.streaming.runner import with_cached_batch, run_stream

HORIZON = timedelta(minutes=10)
# A key is hot if it has more rows than this in one Arrow batch, or in its state and a micro-batch combined.
HELD_ROWS = 100
# A query can only resume from a checkpoint that was created with the same number of key groups.
KEY_GROUPS = 4096

_STATE = "keys array<string>, times array<long>, rows array<string>"
_ANSWER = "key string, unknown_until long, times array<long>, rows array<string>, settled array<boolean>"

# Pickle the state functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# (event time, remaining columns as JSON or None for a placeholder, whether the row is new in this micro-batch)
Entry = tuple[int, str | None, bool]


@dataclass(frozen=True)
class BatchWithHistory:
    """A micro-batch together with its session history from state.

    Attributes:
        number: The Spark batch ID.
        arrived: All rows in the micro-batch.
        earlier: Previously seen rows from the same sessions. Those preceding their session's new rows are ``settled``.
        unplaced: Rows of ``arrived`` whose session may have additional rows in the job's stored history.
    """

    number: int
    arrived: DataFrame
    earlier: DataFrame
    unplaced: DataFrame


def run_stream_with_history(
    name: str,
    stream: DataFrame,
    handler: Callable[[BatchWithHistory], None],
    output: Store,
    every: timedelta | None,
    *,
    key: str,
    gap: timedelta,
    horizon: timedelta,
    snapshots: Sequence[Table],
) -> StreamingQuery:
    """Run ``stream`` with ``run_stream``, passing each micro-batch and its session history to ``handler``.

    The stream needs a string ``key`` column and a ``ts`` column, both non-null. ``horizon`` does not affect results.
    """
    payload_schema = stream.drop(key, "ts").schema

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_df.isEmpty():
            return
        new_rows = batch_df.where("row IS NOT NULL").select("row.*")
        state_output = batch_df.where("row IS NULL")
        state_rows = state_output.select(
            F.col("key").alias(key), F.inline(F.arrays_zip("times", "rows", "settled"))
        )
        prior_rows = state_rows.withColumns(
            {
                "ts": F.timestamp_micros("times"),
                "others": F.from_json("rows", payload_schema),
            }
        )
        incomplete_keys = state_output.where("unknown_until IS NOT NULL").select(
            F.col("key").alias(key), "unknown_until"
        )
        fallback_rows = (
            join_lookup(new_rows, incomplete_keys, [key])
            .where("unix_micros(ts) <= unknown_until")
            .select(stream.columns)
        )
        handler(
            BatchWithHistory(
                batch_id,
                new_rows,
                prior_rows.select(key, "ts", "settled", "others.*"),
                fallback_rows,
            )
        )

    combined = union_all(
        [
            stream.select(F.struct("*").alias("row")),
            _lookup_history(stream, key, to_micros(gap), horizon),
        ]
    )
    return run_stream(
        name,
        combined,
        with_cached_batch(process_batch),
        output,
        every,
        "update",
        snapshots,
    )


def _lookup_history(
    stream: DataFrame, key: str, gap: int, horizon: timedelta
) -> DataFrame:
    """Update the session state and return the history of keys that received new rows.

    Spark drops rows whose event time is behind the watermark, so the event-time column is set only on heartbeat rows,
    which exist solely to advance the watermark.
    """
    entries = stream.select(
        key, F.unix_micros("ts"), F.to_json(F.struct(*stream.drop(key, "ts").columns))
    )
    update_state = partial(
        _update_session_state, gap=gap, horizon=to_micros(horizon), most=HELD_ROWS
    )
    return (
        entries.toDF("key", "time", "row")
        .mapInPandas(
            partial(_compact_batches, most=HELD_ROWS),
            "key string, time long, row string",
        )
        .withColumn("clock", F.when(F.isnull("key"), F.timestamp_micros("time")))
        .withWatermark("clock", to_interval_string(horizon))
        .where("clock IS NULL")
        .withColumn("key_group", F.pmod(F.xxhash64("key"), KEY_GROUPS))
        .groupBy("key_group")
        .applyInPandasWithState(
            update_state, _ANSWER, _STATE, "update", GroupStateTimeout.EventTimeTimeout
        )
    )


def _compact_batches(
    batches: Iterator[pd.DataFrame], most: int
) -> Iterator[pd.DataFrame]:
    """Per batch, collapse each hot key's rows into a placeholder and emit a null-key heartbeat with the latest time."""
    for pdf in batches:
        is_hot = pdf.groupby("key")["time"].transform("size") > most
        yield pdf[~is_hot]
        yield pdf[is_hot].groupby("key", as_index=False)["time"].max().assign(row=None)
        yield pdf.nlargest(1, "time").assign(key=None)


def _update_session_state(
    _group: tuple,
    arrivals: Iterator[pd.DataFrame],
    state: GroupState,
    gap: int,
    horizon: int,
    most: int,
) -> Iterator[pd.DataFrame]:
    """Add a key group's new rows to their sessions, and emit history for keys that have or may have prior rows.

    The watermark lags by one micro-batch, so the cutoff also advances to the group's latest time minus ``horizon``.
    """
    if state.hasTimedOut:
        state.remove()
        return
    cutoff = 1000 * state.getCurrentWatermarkMs()
    entries_by_key = defaultdict(list)
    for key, time, row in zip(*state.get, strict=True) if state.exists else ():
        entries_by_key[key].append((time, row, False))
        cutoff = max(cutoff, time - horizon)
    next_cutoff, updated_keys = cutoff, set()
    for pdf in arrivals:
        keys, times, rows = (pdf[column].tolist() for column in ("key", "time", "row"))
        next_cutoff = max(next_cutoff, max(times, default=cutoff) - horizon)
        updated_keys.update(keys)
        for key, time, row in zip(keys, times, rows, strict=True):
            entries = entries_by_key[key]
            entries.append((time, row if time >= cutoff else None, True))
            if len(entries) > most:
                entries_by_key[key] = [(max(map(itemgetter(0), entries)), None, True)]

    results, open_entries = [], []
    for key, entries in entries_by_key.items():
        placeholder, sessions = _sessionize(entries, gap)
        if key in updated_keys and (
            (prior_rows := _get_prior_session_rows(sessions)) or placeholder
        ):
            results.append(
                (
                    key,
                    placeholder[0][0] if placeholder else None,
                    *_rows_to_columns(prior_rows, 3),
                )
            )
        for session in (placeholder, *sessions):
            if session and session[-1][0] + gap >= next_cutoff:
                open_entries += [(key, time, row) for time, row, _ in session]
    if results:
        columns = ["key", "unknown_until", "times", "rows", "settled"]
        yield pd.DataFrame(results, columns=columns, dtype=object).astype(
            {"unknown_until": "Int64"}
        )

    if open_entries:
        keys, times, rows = _rows_to_columns(open_entries, 3)
        state.update((keys, times, rows))
        state.setTimeoutTimestamp((max(times) + gap) // 1000 + 1)
    elif state.exists:
        state.remove()


def _get_prior_session_rows(sessions: list[list[Entry]]) -> list[tuple[int, str, bool]]:
    """Return the existing rows of sessions with new rows, flagging those that precede their session's first new row."""
    prior_rows = []
    for session in sessions:
        if new_times := [time for time, _, is_new in session if is_new]:
            prior_rows += [
                (time, row, time < new_times[0])
                for time, row, is_new in session
                if not is_new
            ]
    return prior_rows


def _sessionize(
    entries: list[Entry], gap: int
) -> tuple[list[Entry], list[list[Entry]]]:
    """Split ``entries`` into sessions separated by more than ``gap``.

    All sessions up to and including the last one with a placeholder are collapsed into a single placeholder. Return a
    list containing that placeholder (empty if there is none) and the sessions that follow it.
    """
    sessions, num_collapsed = [], 0
    for entry in sorted(entries, key=itemgetter(0)):
        if not sessions or entry[0] - sessions[-1][-1][0] > gap:
            sessions.append([])
        sessions[-1].append(entry)
        num_collapsed = len(sessions) if entry[1] is None else num_collapsed
    return (
        [(sessions[num_collapsed - 1][-1][0], None, False)] if num_collapsed else []
    ), sessions[num_collapsed:]


def _rows_to_columns(rows: list[tuple], count: int) -> list[list]:
    return [[row[index] for row in rows] for index in range(count)]
