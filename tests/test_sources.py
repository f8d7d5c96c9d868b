"""Tests for stores, topics, scratch directories and raw log files."""

import shutil
from datetime import timedelta
from itertools import count
from pathlib import Path
from unittest.mock import Mock, patch

import pytest
from pyspark.sql import functions as F

from tests.building import (
    at,
    list_day_partitions,
    append_input_file,
    create_df,
    collect_sorted_rows,
)
from tests.crashing import Crash, crash_after_writes
from tests.settings import sql_settings
from txnflow.sources import jdbc, period, topics
from txnflow.sources.catalog import OUTBOX, PAYMENTS
from txnflow.sources.files import Folder
from txnflow.sources.log_files import read_log_files
from txnflow.sources.period import Period
from txnflow.sources.scratch import materialized, create_scratch_folder, scratch_scope
from txnflow.sources.sequences import bootstrap_table
from txnflow.sources.snapshots import read_latest_rows, publish_snapshot, record_changes
from txnflow.sources.table import Table
from txnflow.sources.topics import Producer

ITEMS = Table("items", "id bigint, value string", key=("id",))
DATE_PARTITIONED_TABLE = Table(
    "dated", "id bigint, ts timestamp", key=("id",), dated_by="ts"
)
PUBLISH_SCHEMA = "topic string, record_key string, record_value string, record_ts timestamp, origin string"


def test_append_skips_existing_keys(spark, output):
    first_batch = [(1, at()), (2, None)]
    second_batch = [(1, at()), (2, None), (3, at(-1)), (4, None)]
    for rows in (first_batch, second_batch, []):
        output.append(
            DATE_PARTITIONED_TABLE, create_df(spark, DATE_PARTITIONED_TABLE, rows)
        )
    assert collect_sorted_rows(output.read(DATE_PARTITIONED_TABLE)) == second_batch
    assert list_day_partitions(output, DATE_PARTITIONED_TABLE) == [
        "2025-03-09",
        "2025-03-10",
        "__HIVE_DEFAULT_PARTITION__",
    ]


def test_append_ignores_uncommitted_files_from_aborted_write(spark, source, output):
    append_input_file(source, ITEMS, [(1, "a")])
    shutil.copytree(
        source.location(ITEMS),
        f"{output.location(ITEMS)}/_temporary/0/task_202503100000_0001_m_000000",
    )
    output.append(ITEMS, source.read(ITEMS))
    assert collect_sorted_rows(output.read(ITEMS)) == [(1, "a")]


def test_recorded_changes_are_published_as_plain_parquet(spark, output):
    expected = {key: "first" for key in range(8)}
    record_changes(output, ITEMS, create_df(spark, ITEMS, expected.items()), 8)
    for step in range(3):
        upserts = {0: f"step {step}", step: "back", 10 + step: "new"}
        changes_df = create_df(spark, ITEMS, [*upserts.items(), (step + 2, None)])
        record_changes(output, ITEMS, changes_df, 9 + step, removed=F.isnull("value"))
        expected |= upserts
        del expected[step + 2]
    assert collect_sorted_rows(read_latest_rows(output, ITEMS)) == sorted(
        expected.items()
    )
    publish_snapshot(output, ITEMS)
    assert collect_sorted_rows(spark.read.parquet(output.location(ITEMS))) == sorted(
        expected.items()
    )


@pytest.mark.parametrize("moves_before_crash", [1, 2, 4, 5])
def test_snapshot_rewrites_only_changed_partitions_and_recovers_from_crash(
    spark, output, moves_before_crash
):
    record_changes(
        output,
        DATE_PARTITIONED_TABLE,
        create_df(
            spark, DATE_PARTITIONED_TABLE, [(1, at()), (2, at(days=1)), (3, at(days=2))]
        ),
        0,
    )
    unchanged_files = [
        path
        for path in output.read(DATE_PARTITIONED_TABLE).inputFiles()
        if "2025-03-12" in path
    ]
    record_changes(
        output, DATE_PARTITIONED_TABLE, create_df(spark, DATE_PARTITIONED_TABLE, []), 1
    )
    record_changes(
        output,
        DATE_PARTITIONED_TABLE,
        create_df(
            spark, DATE_PARTITIONED_TABLE, [(4, at(1)), (2, at(days=1)), (5, None)]
        ),
        2,
        F.col("id") == 2,
    )
    original_move_to = Folder.move_to
    move_counter = count()

    def move_or_crash(folder, location):
        if next(move_counter) >= moves_before_crash:
            raise Crash
        original_move_to(folder, location)

    with patch.object(Folder, "move_to", move_or_crash), pytest.raises(Crash):
        publish_snapshot(output, DATE_PARTITIONED_TABLE)
    publish_snapshot(output, DATE_PARTITIONED_TABLE)
    snapshot_df = spark.read.parquet(output.location(DATE_PARTITIONED_TABLE))
    assert collect_sorted_rows(snapshot_df, "id") == [(1,), (3,), (4,), (5,)]
    assert set(unchanged_files) < set(snapshot_df.inputFiles())
    assert list_day_partitions(output, DATE_PARTITIONED_TABLE) == [
        "2025-03-10",
        "2025-03-12",
        "__HIVE_DEFAULT_PARTITION__",
    ]


def test_replace_archives_previous_table_and_ignores_incomplete_write(spark, output):
    output.replace(ITEMS, create_df(spark, ITEMS, [(1, "a")]))
    with crash_after_writes(1), pytest.raises(Crash):
        output.replace(ITEMS, create_df(spark, ITEMS, [(2, "lost")]))
    output.replace(ITEMS, output.read(ITEMS).withColumn("value", F.upper("value")))
    assert collect_sorted_rows(spark.read.parquet(output.location(ITEMS))) == [(1, "A")]
    assert collect_sorted_rows(
        spark.read.parquet(f"{output.location(ITEMS)}.archive/*")
    ) == [(1, "a")]


def test_bootstrap_copies_table_once_and_preserves_initial_max_id(
    spark, source, output
):
    append_input_file(source, ITEMS, [(5, "a"), (9, "b")])
    with crash_after_writes(1), pytest.raises(Crash):
        bootstrap_table(ITEMS, source, output)
    assert bootstrap_table(ITEMS, source, output) == 9
    output.append(ITEMS, create_df(spark, ITEMS, [(20, "c")]))
    assert bootstrap_table(ITEMS, source, output) == 9
    assert collect_sorted_rows(output.read(ITEMS), "id") == [(5,), (9,), (20,)]


def test_period_excludes_gaps_between_date_ranges(spark, monkeypatch):
    monkeypatch.setattr(period, "MAX_RANGES", 2)
    timestamps_df = create_df(
        spark, DATE_PARTITIONED_TABLE, [(day, at(days=day)) for day in range(10)]
    )
    affected_period = Period.of(timestamps_df.filter("id IN (0, 2, 5, 8)"), "ts")
    assert [
        day
        for (day,) in collect_sorted_rows(
            timestamps_df.filter(affected_period.holds("ts")), "id"
        )
    ] == [0, 1, 2, 5, 8]
    widened_period = affected_period.widened(after=timedelta(days=1))
    assert [
        day
        for (day,) in collect_sorted_rows(
            timestamps_df.filter(widened_period.holds("ts")), "id"
        )
    ] == [0, 1, 2, 3, 5, 6, 8, 9]


def test_published_records_get_unique_offsets_per_partition(spark, output):
    def publish(producer: Producer, origin_ids: range) -> None:
        rows = [
            (topic, None, f"{producer.name} {n}", at(), str(n))
            for n in origin_ids
            for topic in ("a.b", "../é")
        ]
        topics.publish(
            output,
            producer,
            create_df(spark, PUBLISH_SCHEMA, rows),
            topics.get_next_batch_id(output, producer),
        )

    publish(Producer.OUTBOX_RELAY, range(20))
    publish(Producer.OUTBOX_RELAY, range(10, 30))
    publish(Producer.CHANGE_ROUTER, range(5))
    for topic in ("a.b", "../é"):
        published_rows = collect_sorted_rows(
            topics.read_topics(output, [topic]),
            "kafka_partition",
            "kafka_offset",
            "record_value",
        )
        assert (
            len(published_rows)
            == len({row[:2] for row in published_rows})
            == len({row[2] for row in published_rows})
            == 35
        )


def test_records_convert_to_and_from_kafka_schema(spark):
    outgoing_df = create_df(
        spark, PUBLISH_SCHEMA, [("t", "k", "é", at(), "7")]
    ).selectExpr("*", "map('a', 'b') AS headers")
    produced_df = topics.to_kafka(outgoing_df)
    assert collect_sorted_rows(produced_df) == [
        ("t", "k", "é", [{"key": "a", "value": b"b"}, {"key": "origin", "value": b"7"}])
    ]
    consumed_df = produced_df.selectExpr(
        "binary(key) AS key",
        "binary(value) AS value",
        "topic",
        "1 AS partition",
        "2L AS offset",
    ).withColumn("timestamp", outgoing_df.select("record_ts").scalar())
    assert collect_sorted_rows(topics.from_kafka(consumed_df)) == [
        ("t", 1, 2, "k", "é", at())
    ]
    assert topics.get_kafka_options("kafka://a:1,b:2", ["x", "y"]) == {
        "kafka.bootstrap.servers": "a:1,b:2",
        "startingOffsets": "earliest",
        "subscribe": "x,y",
    }


def test_jdbc_reads_are_partitioned_by_integer_or_timestamp_column(spark):
    assert (jdbc.get_partition_column(OUTBOX), jdbc.get_partition_column(PAYMENTS)) == (
        "id",
        "created_at",
    )
    assert jdbc.get_partition_options("id", "1", "9")["upperBound"] == "9"
    assert jdbc.get_partition_options("id", None, None) == {}


def test_scratch_folder_uses_checkpoint_dir_and_is_deleted_on_scope_exit(spark):
    outer_dir = Path(create_scratch_folder(spark))
    with scratch_scope():
        scoped_dir = Path(create_scratch_folder(spark))
        assert materialized(spark.range(3)).count() == 3
    assert str(outer_dir.parent) == spark.conf.get("spark.checkpoint.dir")
    assert (outer_dir.exists(), scoped_dir.exists()) == (True, False)


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(cluster_session)


def test_log_lines_are_numbered_in_order_across_file_splits(spark, tmp_path):
    lines_by_file = {
        "proxy/edge 1/a+b.log": [f"line {n}" for n in range(300)],
        "containers/c/c-json.log.1": ["x", "", "x"],
    }
    for name, lines in lines_by_file.items():
        path = tmp_path / "raw logs" / name
        path.parent.mkdir(parents=True)
        path.write_text("\n".join(lines) + "\n")
    with sql_settings(spark, {"spark.sql.files.maxPartitionBytes": "256"}):
        actual = collect_sorted_rows(read_log_files(spark, str(tmp_path / "raw logs")))
    assert actual == sorted(
        (name, line_number, line)
        for name, lines in lines_by_file.items()
        for line_number, line in enumerate(lines, 1)
    )
