"""Tests for query plan properties that determine scalability on large, skewed data."""

import random
import re

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tests.building import create_df
from tests.comparing import assert_same_rows
from tests.settings import sql_settings
from txnflow import Store
from txnflow.operators import alerts, ingest, ordering
from txnflow.operators.skew import top_n_per_key, join_lookup
from txnflow.registry import get_all_queries
from txnflow.sources.catalog import API_REQUESTS, MONEY_TOPICS
from txnflow.sources.topics import read_topics

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
SKEW_JOIN_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df: DataFrame) -> str:
        with sql_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
            df.explain()
        return capsys.readouterr().out

    return explain


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(spark, plan_of):
    skewed_df = spark.range(0, 60_000, numPartitions=8).select(
        F.greatest(F.col("id") - 55_000, F.lit(0)).alias("key"), "id"
    )
    with sql_settings(spark, NO_BROADCAST | SKEW_JOIN_CONF):
        joined_df = join_lookup(
            skewed_df, skewed_df.groupBy("key").agg(F.min("id").alias("first")), ["key"]
        )
        result_df = joined_df.groupBy("key").agg(F.expr("max(id - first)"))
        assert len(result_df.collect()) == 5_000
    assert "skew=true" in plan_of(result_df)


def test_top_n_per_key_applies_partial_limit_before_shuffle(spark, plan_of):
    plan = plan_of(
        top_n_per_key(
            spark.range(9).withColumn("key", F.col("id") > 4), ["key"], ["id"], 3
        )
    )
    assert re.search(r"Exchange.*WindowGroupLimit[^\n]*Partial", plan, re.DOTALL)


def test_blockwise_running_aggregates_match_window_functions(spark, monkeypatch):
    monkeypatch.setattr(ordering, "BLOCK_BITS", 4)
    rng = random.Random(1)
    rows = [
        (rng.choice("aaab"), position, rng.choice([None, *range(-5, 5)]))
        for position in range(-99, 900, 3)
    ]
    df = create_df(spark, "key string, place bigint, value bigint", rows)
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = df.withColumns(
        {
            "total": F.zeroifnull(F.sum("value").over(preceding_window)),
            "top": F.max("value").over(preceding_window),
        }
    )
    value_col = F.col("value")
    assert_same_rows(
        ordering.with_running_aggregates(
            df, ["key"], "place", sums={"total": value_col}, maxima={"top": value_col}
        ),
        expected_df,
    )


def test_detection_parses_json_once_without_shuffle_or_python_udfs(
    spark, odd_data, plan_of
):
    events_df = alerts.decode_events(
        read_topics(Store(spark, str(odd_data)), MONEY_TOPICS)
    )
    plan = plan_of(alerts.to_alert_records(alerts.over_threshold(events_df)))
    assert plan.count("from_json") == 1
    assert not re.search("Exchange|Python|Arrow", plan)
    assert re.search(r"PushedFilters: [^\n]*In\(topic", plan)


def test_validation_parses_each_body_once(spark, odd_data, plan_of):
    requests_df = ingest.normalize_requests(
        Store(spark, str(odd_data)).read(API_REQUESTS), ingest.PAYMENT
    )
    assert plan_of(ingest.accepted(requests_df)).count("from_json") == 1


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("latest_alerts", "TakeOrderedAndProject"),
        ("pending_outbox_page", r"PushedFilters: [^\n]*sent"),
        ("request_time_range_scan", r"PushedFilters: [^\n]*GreaterThanOrEqual\(ts"),
        ("requests_per_minute", "ReadSchema: struct<ts:timestamp>"),
        ("hot_accounts_approx", "ReadSchema: struct<account_id:string>"),
    ],
)
def test_queries_use_top_n_predicate_pushdown_or_column_pruning(
    spark, odd_data, plan_of, name, expected
):
    assert re.search(expected, plan_of(get_all_queries()[name](spark, str(odd_data))))


def test_range_scan_across_midnight_lists_only_two_day_partitions(spark, odd_data):
    files = get_all_queries()["request_time_range_scan"](
        spark, str(odd_data)
    ).inputFiles()
    assert {path.split("/")[-2] for path in files} == {
        "day=2025-03-16",
        "day=2025-03-17",
    }


@pytest.mark.parametrize(
    "name",
    [
        "account_velocity",
        "consumer_lag_timeline",
        "dual_write_audit",
        "dynamic_threshold_alerts",
        "foreign_key_orphans",
        "token_redemption",
        "top_endpoints_with_overall_averages",
        "transfer_rings",
    ],
)
def test_joins_require_no_broadcast_or_cartesian_product(
    spark, odd_data, plan_of, name
):
    with sql_settings(spark, NO_BROADCAST):
        assert not re.search(
            "Broadcast|Cartesian",
            plan_of(get_all_queries()[name](spark, str(odd_data))),
        )
