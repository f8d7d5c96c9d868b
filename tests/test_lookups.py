"""Tests for data skipping and join shuffles in key lookups. Accounts, users and chat messages are synthetic."""

import re
from collections import Counter
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.building import at, append_input_file, create_df, collect_sorted_rows
from tests.settings import sql_settings
from txnflow.cli import main
from txnflow.jobs import lookups
from txnflow.sources import buckets
from txnflow.sources.buckets import BucketedTable
from txnflow.sources.catalog import ALERTS, MESSAGES, PAYMENTS, TRANSFERS, USERS
from txnflow.sources.parquet import few_keys, prefilter_by_keys
from txnflow.sources.table import Table

ITEMS = Table("it's items", "id bigint, owner string", key=("id",))


@pytest.fixture
def items(spark, output, monkeypatch):
    """Return a skewed 30,000-row bucketed table: a third share the owner ``hot`` and the rest have unique owners."""
    monkeypatch.setattr(buckets, "BUCKET_ROWS", 1000)
    table = BucketedTable(output, ITEMS, "owner")
    table.replace(
        spark.range(30_000).selectExpr(
            "id", "if(id % 3 = 0, 'hot', string(id)) AS owner"
        )
    )
    return table


def rows_scanned(df) -> int:
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def test_lookup_prunes_buckets_and_scans_no_rows_for_unknown_key(items, output):
    assert collect_sorted_rows(items.select(["7", "7", None, "HOT"])) == [(7, "7")]
    assert 0 < rows_scanned(items.select(["7"])) < 3000
    assert (
        sum(rows_scanned(items.select([f"{number}x"])) for number in range(20, 25)) == 0
    )
    with duckdb.connect() as connection:
        bloom_filter_sql = "SELECT count(bloom_filter_offset) FROM parquet_metadata(?) WHERE path_in_schema = 'slot'"
        assert (
            connection.execute(
                bloom_filter_sql, [f"{output.location(ITEMS)}/*.parquet"]
            ).fetchone()[0]
            > 0
        )


def test_small_batch_skips_files_without_matching_keys(spark, output):
    payments_df = spark.range(0, 80_000, numPartitions=8).selectExpr(
        "md5(string(id)) AS id"
    )
    output.replace(
        PAYMENTS,
        payments_df.unionByName(output.empty(PAYMENTS), allowMissingColumns=True),
    )
    keys = few_keys(spark.range(-100, 100).selectExpr("md5(string(id))"))
    matched_df = prefilter_by_keys(output.read(PAYMENTS), "id", keys)
    assert (matched_df.count(), rows_scanned(matched_df)) == (100, 10_000)
    assert few_keys(payments_df) is None


def test_join_shuffles_only_lookup_keys_and_hot_key_spans_buckets(spark, items, output):
    keys_df = spark.range(1000).selectExpr("if(id = 0, 'hot', string(id))")
    with sql_settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "50",
        },
    ):
        matched_df = items.matching(keys_df.union(keys_df))
        plan = matched_df._jdf.queryExecution().executedPlan().toString()
        assert collect_sorted_rows(matched_df, "id") == [
            (item_id,)
            for item_id in range(30_000)
            if item_id % 3 == 0 or item_id < 1000
        ]
    assert "Exchange" not in plan[: plan.index("FileScan")] and "Bucketed: true" in plan
    rows_per_file_df = (
        spark.read.parquet(output.location(ITEMS))
        .filter("owner = 'hot'")
        .groupBy(F.input_file_name())
        .count()
    )
    assert rows_per_file_df.agg(F.max("count")).first()[0] < 2500


def test_existing_rows_are_preserved_when_key_becomes_hot(spark, items):
    batch_df = (
        spark.range(29_990, 33_000)
        .selectExpr("id", "'29990' AS owner")
        .filter("id = 29990 OR id >= 30000")
    )
    for _ in range(2):
        items.append(batch_df.union(create_df(spark, ITEMS, [(-1, None)])))
    assert items.select(["29990"]).count() == 3001
    assert items.read().count() == 33_000


def test_cli_looks_up_account_history(spark, source, output, tmp_path):
    append_input_file(
        source,
        PAYMENTS,
        [
            ("x", None, 5.0, None, "a", None, None),
            ("n", None, 1.0, None, None, None, at()),
        ],
    )
    append_input_file(
        source,
        TRANSFERS,
        [
            ("x", None, 7.0, "a", "a", None, at()),
            ("y", None, None, "", "a", None, at(-1)),
        ],
    )
    append_input_file(
        output, ALERTS, [{"id": alert_id, "event_id": "x"} for alert_id in (1, 2)]
    )
    for _ in range(2):
        main(
            [
                "run",
                "store_movements",
                "--source",
                source.root,
                "--output",
                output.root,
            ],
            spark,
        )
    lookup_args = [
        "run",
        "look_up_accounts",
        "--source",
        output.root,
        "--output",
        output.root,
    ]
    main([*lookup_args, "--account", "a"], spark)
    assert collect_sorted_rows(
        output.read(lookups.ACCOUNT_HISTORY),
        "position",
        "role",
        "id",
        "counterparty",
        "alerted",
    ) == [
        (1, "received", "y", "", False),
        (2, "received", "x", "a", False),
        (3, "sent", "x", "a", True),
        (4, "paid", "x", None, True),
    ]
    create_df(spark, "account string", [("",), (None,), ("A",)]).write.parquet(
        str(tmp_path / "wanted")
    )
    main([*lookup_args, "--accounts", str(tmp_path / "wanted")], spark)
    assert collect_sorted_rows(output.read(lookups.ACCOUNT_HISTORY)) == [
        ("sent", "y", "", 1, "a", None, at(-1), False)
    ]


def test_new_messages_are_appended_without_rewriting_existing_files(source, output):
    files_per_run = []
    for message_id in range(2):
        append_input_file(source, MESSAGES, [(message_id, "hello", "a", at(), 12)])
        lookups.store_messages(source, output, buckets=4)
        files_per_run.append(
            {path.name for path in Path(output.root).glob("*.parquet/part-*")}
        )
    assert collect_sorted_rows(
        lookups.messages_by_conversation(output).select([12]), "id"
    ) == [(0,), (1,)]
    assert files_per_run[0] < files_per_run[1]
    assert list(
        Counter(re.search(r"_(\d{5})\.", name)[1] for name in files_per_run[1]).values()
    ) == [2]


def test_cli_looks_up_users_and_conversations(spark, source, output, tmp_path):
    append_input_file(
        source,
        USERS,
        [
            {"id": name, "email": f"{name}@test", "hashed_password": "made-up"}
            for name in "aA"
        ],
    )
    append_input_file(
        source,
        MESSAGES,
        [(message_id, "hello", "a", at(), message_id // 2) for message_id in range(6)],
    )
    lookups.store_users(source, output, buckets=2)
    lookups.store_messages(source, output, buckets=2)
    store_args = ["--source", output.root, "--output", output.root]
    keys_path = str(tmp_path / "wanted")
    main(["run", "look_up_users", *store_args, "--user", "a@test"], spark)
    assert collect_sorted_rows(output.read(lookups.FOUND_USERS)) == [
        ("a", "a@test", None, None, None)
    ]
    main(["run", "look_up_conversations", *store_args, "--conversation", "0"], spark)
    assert collect_sorted_rows(output.read(lookups.FOUND_MESSAGES), "id") == [
        (0,),
        (1,),
    ]
    create_df(spark, "conversation_id int", [(2,), (2,), (9,), (None,)]).write.parquet(
        keys_path
    )
    main(
        ["run", "look_up_conversations", *store_args, "--conversations", keys_path],
        spark,
    )
    assert collect_sorted_rows(output.read(lookups.FOUND_MESSAGES), "id") == [
        (4,),
        (5,),
    ]
    with pytest.raises(ValueError, match="either one email"):
        lookups.look_up_users(output, output)
