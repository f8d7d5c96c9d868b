"""Test point-in-time matching of captures to the URL list entries valid at fetch time. All hosts are synthetic."""

import random

from pyspark.sql import functions as F

from tests.building import at, create_df, collect_sorted_rows
from tests.llm import corpora
from txnflow.llm.url_lists import flag_blocked_captures, build_validity_intervals
from txnflow.operators import ordering

CHANGES_SCHEMA = "list_name string, entry string, changed_at timestamp, listed boolean"
CAPTURES_SCHEMA = "number int, url string, fetched_at timestamp"


def test_builds_validity_intervals_from_changes(spark):
    history = [
        (0, False),
        (1, True),
        (1, True),
        (2, True),
        (3, False),
        (4, False),
        (5, False),
        (5, True),
    ]
    changes = [
        ("spam", "HTTPS://Bad.example./", at(changed_at), listed)
        for changed_at, listed in history
    ]
    changes += [
        (None, "a", at(), True),
        ("b", None, at(), True),
        ("b", "/c", at(), True),
        ("b", "d", None, True),
    ]
    assert collect_sorted_rows(
        build_validity_intervals(create_df(spark, CHANGES_SCHEMA, changes))
    ) == [
        ("bad.example", "spam", at(1), at(3)),
        ("bad.example", "spam", at(5), None),
    ]


def test_listings_match_change_log_replay(spark, monkeypatch):
    monkeypatch.setattr(ordering, "BLOCK_BITS", 3)
    rng = random.Random(3)
    hosts = ["a.example", "x.a.example", "xa.example", "b.example"]
    paths = ["", "/p", "/p/q", "/pq"]
    changes = [
        (*map(rng.choice, ("mn", hosts, paths, range(40))), rng.random() < 0.5)
        for _ in range(300)
    ]
    captures = [
        (capture_id, *map(rng.choice, (hosts, paths, range(-2, 44))))
        for capture_id in range(300)
    ]

    def get_listings_as_of(host, path, fetched_at):
        state = {}
        for list_name, entry_host, entry_path, changed_at, listed in sorted(
            changes, key=lambda change: change[3:]
        ):
            if (
                changed_at <= fetched_at
                and f".{host}".endswith(f".{entry_host}")
                and f"{path}/".startswith(f"{entry_path}/")
            ):
                state[entry_host + entry_path, list_name] = listed
        return [list(key) for key in sorted(state) if state[key]]

    flagged_df = flag_blocked_captures(
        create_df(
            spark,
            CAPTURES_SCHEMA,
            [
                (capture_id, f"http://u@{host.upper()}:80{path}?x=/p", at(fetched_at))
                for capture_id, host, path, fetched_at in captures
            ],
        ),
        create_df(
            spark,
            CHANGES_SCHEMA,
            [
                (list_name, host + path, at(changed_at), listed)
                for list_name, host, path, changed_at, listed in changes
            ],
        ),
    )
    listings_df = flagged_df.selectExpr(
        "number", "transform(listings, one -> array(one.entry, one.list_name))"
    )
    assert collect_sorted_rows(listings_df) == [
        (capture_id, get_listings_as_of(*capture)) for capture_id, *capture in captures
    ]


def test_applies_longest_match_and_handles_edge_cases(spark):
    entries = [
        ("spam", "a.example"),
        ("fine", "a.example/ok"),
        ("fine", "b.example"),
        ("spam", "b.example"),
    ]
    changes_df = create_df(
        spark, CHANGES_SCHEMA, [(*entry, at(), True) for entry in entries]
    )
    deeply_nested_url = f"//{'x.' * 50_000}a.example{'/y' * 50_000}"
    urls = [
        "a.example/okay",
        deeply_nested_url,
        "ftp://b.example",
        "http://a.example/ok/1",
        "http://c.example/a.example",
        "",
        None,
    ]
    rows = [(capture_id, url, at()) for capture_id, url in enumerate(urls)]
    captures_df = create_df(
        spark, CAPTURES_SCHEMA, [*rows, rows[0], (7, urls[0], None)]
    )
    flagged_df = flag_blocked_captures(
        corpora.with_conflicting_columns(captures_df, "blocked", "entry"),
        changes_df,
        ["fine"],
    )
    assert collect_sorted_rows(flagged_df, "number", "blocked") == [
        (0, True),
        *((capture_id, capture_id < 3) for capture_id in range(8)),
    ]
    corpora.assert_conflicting_columns_preserved(flagged_df)


def test_empty_tables(spark):
    flagged_df = flag_blocked_captures(
        create_df(spark, CAPTURES_SCHEMA, [(1, "a.example", at())]),
        create_df(spark, CHANGES_SCHEMA, []),
    )
    assert collect_sorted_rows(flagged_df.select(F.size("listings"), "blocked")) == [
        (0, False)
    ]
    assert (
        flag_blocked_captures(
            create_df(spark, CAPTURES_SCHEMA, []),
            create_df(spark, CHANGES_SCHEMA, [("m", "a", at(), True)]),
        ).count()
        == 0
    )
