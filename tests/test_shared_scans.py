"""Check that operators that reuse their input avoid redundant scans."""

import pytest

from tests.building import at, create_df, collect_sorted_rows
from tests.settings import sql_settings
from txnflow.operators import request_metrics, tokens
from txnflow.registry import get_all_queries

REQUESTS_SCHEMA = "endpoint string, latency_ms int, amount double"


@pytest.mark.parametrize(
    ("name", "scans"),
    [("token_redemption", 2), ("top_endpoints_with_overall_averages", 1)],
)
def test_executed_plan_has_expected_scan_count(spark, odd_data, name, scans):
    with sql_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = get_all_queries()[name](spark, str(odd_data))
        result_df.collect()
    final_plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    assert final_plan.count("FileScan") == scans
    assert "Subquery" not in final_plan


def test_overall_averages_include_non_top_and_null_endpoints(spark):
    rows = [
        ("/b", 10, None),
        ("/a", 20, 1.0),
        ("/c", None, 2.0),
        (None, 30, 6.0),
        (None, 40, None),
    ]
    events_df = create_df(spark, REQUESTS_SCHEMA, rows)
    top_endpoints_df = request_metrics.top_terms_with_overall_averages(
        events_df, size=2
    )
    assert collect_sorted_rows(top_endpoints_df) == [
        ("/a", 1, 1, 25.0, 3.0),
        ("/b", 2, 1, 25.0, 3.0),
    ]
    assert collect_sorted_rows(request_metrics.overall_averages(events_df)) == [
        (25.0, 3.0)
    ]


@pytest.mark.parametrize("rows", [[], [(None, 1, 1.0)]])
def test_top_terms_are_empty_without_endpoints(spark, rows):
    assert (
        collect_sorted_rows(
            request_metrics.top_terms_with_overall_averages(
                create_df(spark, REQUESTS_SCHEMA, rows)
            )
        )
        == []
    )


def test_only_first_correct_reply_within_ttl_passes(spark):
    # Tokens and answers are synthetic test data.
    challenges = [("t", at(10), 7), ("u", at(0), 1)]
    expected = [
        (1, at(9), "t", 7, "unknown"),
        (2, at(10), "t", None, "wrong"),
        (3, at(130), "t", 7, "passed"),
        (4, at(130), "t", 7, "used"),
        (5, at(131), "t", 0, "used"),
        (6, at(121), "u", 1, "expired"),
        (7, at(20), None, 7, "unknown"),
        (8, at(20), "never issued", 7, "unknown"),
    ]
    challenges_df = create_df(
        spark, "token string, issued_at timestamp, challenge_value int", challenges
    )
    replies_df = create_df(
        spark,
        "event_id long, ts timestamp, token string, answer int",
        [row[:4] for row in expected],
    )
    actual = collect_sorted_rows(
        tokens.classify_replies(challenges_df, replies_df),
        "event_id",
        "token",
        "outcome",
    )
    assert actual == [
        (event_id, token, outcome) for event_id, _, token, _, outcome in expected
    ]
