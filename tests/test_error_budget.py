"""Tests for detecting error budget burn episodes per endpoint."""

from datetime import timedelta

import pytest

from tests.building import at, create_df, collect_sorted_rows
from tests.comparing import assert_matches_sql
from txnflow.operators.error_budget import find_burn_episodes
from txnflow.plans.requests import error_budget_burns

SUMMARIES_SCHEMA = "endpoint string, minute timestamp, requests bigint, errors bigint"
# With these settings, a minute meets the burn rate threshold at an error rate of 20% or higher.
SETTINGS = {
    "objective": 0.9,
    "limit": 2,
    "long": timedelta(minutes=10),
    "short": timedelta(minutes=2),
    "min_errors": 3,
}


def collect_burn_episodes(
    spark, **counts_by_endpoint: dict[int, tuple[int, int]]
) -> list[tuple]:
    rows = [
        (endpoint, at(60 * minute), *counts)
        for endpoint, counts_by_minute in counts_by_endpoint.items()
        for minute, counts in counts_by_minute.items()
    ]
    return collect_sorted_rows(
        find_burn_episodes(create_df(spark, SUMMARIES_SCHEMA, rows), **SETTINGS)
    )


def test_episode_requires_burn_in_both_windows_and_min_errors(spark):
    episodes = collect_burn_episodes(
        spark,
        blip={0: (100, 0), 9: (5, 5)},
        forgotten={0: (100, 0), 10: (5, 5)},
        on_the_limit={0: (15, 3)},
        quiet={0: (2, 2)},
        recovers={0: (10, 10), 1: (10, 0), 2: (10, 0)},
    )
    assert episodes == [
        ("forgotten", at(600), at(660), 1, 5, 5, 10),
        ("on_the_limit", at(), at(60), 1, 15, 3, 2),
        ("recovers", at(), at(120), 2, 20, 10, 10),
    ]


def test_gap_longer_than_short_window_ends_episode(spark):
    assert collect_burn_episodes(spark, a={-1: (4, 4), 1: (4, 2), 4: (2, 1)}) == [
        ("a", at(-60), at(120), 2, 8, 6, 10),
        ("a", at(240), at(300), 1, 2, 1, 7),
    ]


def test_episodes_match_reference_sql_on_larger_sample(spark, samples):
    episodes_df = error_budget_burns(spark, str(samples / "sf0.01"))
    assert not episodes_df.isEmpty()
    assert_matches_sql(episodes_df, error_budget_burns, samples / "sf0.01")


@pytest.mark.parametrize(
    "wrong",
    [{"objective": 1}, {"short": timedelta(seconds=90)}, {"short": timedelta(hours=2)}],
)
def test_rejects_invalid_settings(spark, wrong):
    with pytest.raises(ValueError, match="whole minutes"):
        find_burn_episodes(create_df(spark, SUMMARIES_SCHEMA, []), **wrong)
