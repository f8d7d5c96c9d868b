"""Compare the rate limiters with sequential reference implementations."""

import random
from collections import defaultdict
from datetime import timedelta

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.building import at, create_df, collect_sorted_rows
from txnflow.operators import limit_scans
from txnflow.operators.limits import (
    apply_anchored_window_limit,
    apply_sliding_window_limit,
)

ATTEMPTS_SCHEMA = "event_id bigint, who string, ts timestamp"


def in_order(attempts):
    return sorted(
        (row for row in attempts if row[1] is not None),
        key=lambda row: (row[2], row[0]),
    )


def reference_sliding_limit(attempts, limit, window):
    allowed_times = defaultdict(list)
    for event_id, key, ts in in_order(attempts):
        allowed = (
            sum(ts - prior_ts <= window for prior_ts in allowed_times[key]) < limit
        )
        allowed_times[key] += [ts] * allowed
        yield event_id, allowed


def reference_anchored_limit(attempts, limit, window):
    windows = {}
    for event_id, key, ts in in_order(attempts):
        start, count = windows.get(key, (ts, 0))
        windows[key] = (start, count + 1) if ts - start <= window else (ts, 1)
        yield event_id, *windows[key], windows[key][1] <= limit


@pytest.fixture
def attacks():
    """Return attempts for two hot keys mixed with low-volume keys.

    The hot keys have long bursts with no full-window pause, tied timestamps and exact-boundary gaps.
    """
    rng = random.Random(3)
    attempts = [("steady", at(rng.randrange(6000) / 2)) for _ in range(2500)]
    attempts += [
        ("", at(rng.uniform(0, 700), days=day))
        for day in (-9, 0, 40)
        for _ in range(200)
    ]
    attempts += [("", at(350))] * 300
    attempts += [
        (rng.choice([None, *"abcdefgh"]), at(rng.randrange(60))) for _ in range(300)
    ]
    rng.shuffle(attempts)
    return [(event_id, *attempt) for event_id, attempt in enumerate(attempts)]


def test_sliding_and_anchored_limits_differ_after_first_window(spark):
    seconds = [0, 10, 20, 30, 40, 50, 60, 61, 62, 71]
    attempts_df = create_df(
        spark, ATTEMPTS_SCHEMA, [(second, "a", at(second)) for second in seconds]
    )
    assert collect_sorted_rows(
        apply_sliding_window_limit(attempts_df, "who").filter("NOT allowed"), "event_id"
    ) == [(50,), (60,), (62,)]
    assert collect_sorted_rows(
        apply_anchored_window_limit(attempts_df, "who").filter("NOT allowed"),
        "event_id",
    ) == [(50,), (60,)]


@pytest.mark.parametrize("task_rows", [100, 100_000], ids=["split", "whole"])
def test_sliding_limit(spark, attacks, task_rows):
    window = timedelta(seconds=10)
    result_df = apply_sliding_window_limit(
        create_df(spark, ATTEMPTS_SCHEMA, attacks), "who", 3, window, task_rows
    )
    assert collect_sorted_rows(result_df, "event_id", "allowed") == sorted(
        reference_sliding_limit(attacks, 3, window)
    )


@pytest.mark.parametrize("task_rows", [100, 100_000], ids=["split", "whole"])
def test_anchored_limit(spark, attacks, task_rows):
    window = timedelta(seconds=10)
    result_df = apply_anchored_window_limit(
        create_df(spark, ATTEMPTS_SCHEMA, attacks), "who", 3, window, task_rows
    )
    expected = sorted(reference_anchored_limit(attacks, 3, window))
    assert (
        collect_sorted_rows(
            result_df, "event_id", "window_start", "attempt_no", "allowed"
        )
        == expected
    )


@settings(database=None, deadline=None)
@given(
    st.sets(st.integers(0, 200), min_size=1), st.integers(1, 30), st.integers(-40, -1)
)
def test_block_summary_yields_same_limiter_state_as_full_block(times, window, prior_ts):
    def build_claims(timestamps):
        return pa.table({"at": timestamps, "until": [ts + window for ts in timestamps]})

    def get_blocked_until(block):
        return limit_scans.grant(pa.concat_tables([build_claims([prior_ts]), block]))[
            "until"
        ][-1]

    block = build_claims(list(times))
    assert get_blocked_until(
        limit_scans.summarize_claims(block, window)
    ) == get_blocked_until(block)


def test_scans_preserve_state_across_batches():
    batches = pa.table({"place": [1, 2, 3, 1], "at": [0, 1, 2, 2]}).to_batches(
        max_chunksize=1
    )
    sliding_result = pa.Table.from_batches(limit_scans.slide(iter(batches), 2, 10))
    anchored_result = pa.Table.from_batches(limit_scans.anchor(iter(batches), 10))
    assert sliding_result["allowed"].to_pylist() == [True, True, False, True]
    assert anchored_result["attempt_no"].to_pylist() == [1, 2, 3, 1]


def test_sparse_and_short_bursts_skip_sequential_scan(spark, monkeypatch):
    def mark_scanned_as_null(batches, limit, window):
        return (
            batch.append_column("allowed", pa.nulls(len(batch), pa.bool_()))
            for batch in batches
        )

    monkeypatch.setattr(limit_scans, "slide", mark_scanned_as_null)
    gaps = {"sparse": 13, "short": 1, "contested": 12}
    attempts = [
        (n * 100 + gap, key, at(n * gap))
        for key, gap in gaps.items()
        for n in range(20)
    ]
    counts_df = (
        apply_sliding_window_limit(create_df(spark, ATTEMPTS_SCHEMA, attempts), "who")
        .groupBy("who", "allowed")
        .count()
    )
    assert collect_sorted_rows(counts_df) == [
        ("contested", None, 20),
        ("short", False, 15),
        ("short", True, 5),
        ("sparse", True, 20),
    ]


def test_limit_must_be_positive(spark):
    with pytest.raises(ValueError, match="positive"):
        apply_sliding_window_limit(
            create_df(spark, ATTEMPTS_SCHEMA, []), "who", limit=0
        )
