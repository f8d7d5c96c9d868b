"""Test that expiry keeps keyed rate-limit and token state bounded without affecting results. Logins are synthetic."""

import random
from datetime import timedelta
from unittest.mock import patch

import pandas as pd
import pytest

from tests.building import at, append_input_file, collect_sorted_rows
from tests.comparing import assert_matches_sql
from txnflow.plans import auth as queries
from txnflow.sources import parquet
from txnflow.sources.catalog import AUTH_EVENTS
from txnflow.streaming import auth, recent

JOBS = {
    "sliding": (
        auth.limit_clients_sliding,
        auth.SLIDING_DECISIONS,
        queries.sliding_client_limit_stream,
    ),
    "anchored": (
        auth.limit_clients_anchored,
        auth.THROTTLED_WINDOWS,
        queries.anchored_client_limit_stream,
    ),
    "tokens": (auth.track_tokens, auth.TOKEN_STATES, queries.token_lifecycle_stream),
}


def event(
    event_id: int, second: float, key: str, kind: str = "login", value: int = 7
) -> dict:
    fields = {
        "client_ip": key,
        "token": key,
        "challenge_value": value,
        "reply": str(value),
    }
    return {"event_id": event_id, "ts": at(second), "kind": kind, **fields}


@pytest.mark.parametrize("name", JOBS)
def test_state_is_bounded_and_results_match_with_late_events_and_hot_keys(
    source, output, name
):
    job, table, query = JOBS[name]
    rng = random.Random(3)
    event_ids = iter(random.Random(1).sample(range(10**6), 10**4))
    state_row_counts = []
    kinds = ["challenge", "reply", "reply", "reply"] if name == "tokens" else ["login"]

    def make_events(count: int, keys: list[str], start: int, end: int) -> list[dict]:
        times = (rng.randrange(start, end, 10) for _ in range(count))
        return [
            event(
                next(event_ids),
                time,
                rng.choice(keys),
                rng.choice(kinds),
                rng.randrange(3),
            )
            for time in times
        ]

    for batch_index in range(4):
        now = 1800 * batch_index
        recurring_keys = [f"regular{i}" for i in range(12)]
        on_time = make_events(
            300, [f"passing{batch_index}-{i}" for i in range(150)], now, now + 1800
        )
        overlapping = make_events(
            150, recurring_keys, now - 300, now + 200
        ) + make_events(150, recurring_keys, now + 1500, now + 1800)
        late = make_events(40, [*recurring_keys[:4], "hot"], -100, now + 10)
        append_input_file(
            source,
            AUTH_EVENTS,
            on_time + overlapping + late + make_events(400, ["hot"], now, now + 1800),
        )
        state_row_counts.append(
            job(source, output).lastProgress.stateOperators[0].numRowsTotal
        )
    assert_matches_sql(output.read(table), query, source.root)
    assert 12 < max(state_row_counts) < 125


def count_state_updates(query) -> int:
    return sum(
        progress.stateOperators[0].numRowsUpdated for progress in query.recentProgress
    )


def test_token_backlog_avoids_per_token_state_updates(source, output):
    kinds = list(enumerate(["challenge", "reply"]))
    backlog = [
        event(2 * n + step, n + step, f"token{n}", kind)
        for n in range(10_000)
        for step, kind in kinds
    ]
    append_input_file(source, AUTH_EVENTS, backlog)
    assert count_state_updates(auth.track_tokens(source, output)) < 5_000
    assert_matches_sql(
        output.read(auth.TOKEN_STATES), queries.token_lifecycle_stream, source.root
    )


def test_tokens_in_same_key_group_are_isolated_and_evicted_tokens_are_reloaded(
    source, output, monkeypatch
):
    monkeypatch.setattr(recent, "KEY_GROUPS", 1)
    # The latest challenge moves the state retention cutoff to 4400, the last instant at which token "edge" is valid.
    issued_at = {
        "closed": 0,
        "just closed": 4279,
        "edge": 4280,
        "idle": 4900,
        "newest": 5000,
    }
    append_input_file(
        source,
        AUTH_EVENTS,
        [
            event(second, second, token, "challenge")
            for token, second in issued_at.items()
        ],
    )
    auth.track_tokens(source, output)
    for tokens in (["closed", "just closed", "edge", "newest"], ["idle"]):
        replies = [
            event(issued_at[token] + 120, issued_at[token] + 120, token, "reply")
            for token in tokens
        ]
        append_input_file(source, AUTH_EVENTS, replies)
        auth.track_tokens(source, output)
    redeemed_by = dict(
        collect_sorted_rows(output.read(auth.TOKEN_STATES), "token", "redeemed_by")
    )
    assert redeemed_by == {token: second + 120 for token, second in issued_at.items()}


@pytest.mark.parametrize("name", ["anchored", "sliding"])
def test_login_backlog_avoids_per_client_state_updates(source, output, name):
    job, table, query = JOBS[name]
    backlog = [
        event(6 * n + step, n + step, f"client{n}")
        for n in range(10_000)
        for step in range(1 + n % 5)
    ]
    append_input_file(source, AUTH_EVENTS, backlog)
    assert count_state_updates(job(source, output)) < 5_000
    append_input_file(
        source,
        AUTH_EVENTS,
        [event(6 * n + 5, n + 60, f"client{n}") for n in range(9_000, 10_000)],
    )
    job(source, output)
    assert_matches_sql(output.read(table), query, source.root)


def test_attempts_within_retention_horizon_are_evaluated_from_state_only(
    source, output
):
    append_input_file(source, AUTH_EVENTS, [event(i, 10 + i, "a") for i in range(5)])
    auth.limit_clients_sliding(source, output)
    append_input_file(
        source, AUTH_EVENTS, [event(5, 0, "a"), event(6, 60, "a"), event(7, 61, "a")]
    )
    with patch.object(auth, "_reopened") as mock_reopened:
        auth.limit_clients_sliding(source, output)
    assert collect_sorted_rows(
        output.read(auth.SLIDING_DECISIONS).where("NOT allowed"), "event_id"
    ) == [(4,), (6,)]
    assert not mock_reopened.called


def test_very_late_attempt_scans_only_its_day_partition(source, output):
    daily_events = [
        event(10 * day + n, 86_400 * day + 40_001 + n, "a")
        for day in range(6)
        for n in range(5)
    ]
    append_input_file(source, AUTH_EVENTS, daily_events)
    auth.limit_clients_sliding(source, output)
    append_input_file(source, AUTH_EVENTS, [event(99, 86_400 + 40_000, "a")])
    original_scan = parquet.scan
    scanned_partitions = set()

    def scan_and_record_partitions(*args):
        df = original_scan(*args)
        scanned_partitions.update(path.split("/")[-2] for path in df.inputFiles())
        return df

    with patch.object(parquet, "scan", scan_and_record_partitions):
        auth.limit_clients_sliding(source, output)
    assert collect_sorted_rows(
        output.read(auth.SLIDING_DECISIONS).where("NOT allowed"), "event_id"
    ) == [(14,)]
    assert scanned_partitions == {"day=2025-03-11"}


def test_evicted_token_is_not_reissued(spark, source, output):
    batches = [
        [(0, "t", "challenge"), (9000, "other", "reply")],
        [(9500, "t", "challenge"), (9501, "t", "reply")],
    ]
    for rows in [*batches, [(120, "t", "reply")]]:
        append_input_file(
            source,
            AUTH_EVENTS,
            [event(second, second, token, kind) for second, token, kind in rows],
        )
        auth.track_tokens(source, output, horizon=timedelta(seconds=1))
    assert collect_sorted_rows(
        spark.read.parquet(output.location(auth.TOKEN_STATES))
    ) == [("t", at(), 120, at(120), 0)]


def test_hot_key_is_compacted_to_one_row_before_shuffle():
    batch_pdf = pd.DataFrame(
        {"key": ["hot"] * 999 + ["calm"], "time": range(1000), "row": "{}"}
    )
    compacted = pd.concat(
        recent._compact_batches(iter([batch_pdf]), recent.HELD_ROWS)
    ).values.tolist()
    assert compacted == [["calm", 999, "{}"], ["hot", 998, None], [None, 999, "{}"]]
