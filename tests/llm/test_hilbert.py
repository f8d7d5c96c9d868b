"""Test Hilbert curve ordering, shard balance and file skipping on read."""

import random
from bisect import bisect_left, bisect_right
from itertools import pairwise, product

import pytest
from pyspark.sql import functions as F

from tests.building import at, create_df, collect_sorted_rows
from tests.llm import corpora
from tests.settings import sql_settings
from txnflow.llm.hilbert import (
    assign_hilbert_shards,
    read_shards,
    with_curve_index,
    write_shards,
)


def assert_shards_balanced_and_contiguous(sharded, shards):
    assignments = collect_sorted_rows(sharded, "shard", "slot", "curve_index")
    sizes = [sum(row[0] == shard for row in assignments) for shard in range(shards)]
    assert max(sizes) - min(sizes) <= 1
    assert [row[:2] for row in assignments] == [
        (shard, slot) for shard in range(shards) for slot in range(sizes[shard])
    ]
    assert [row[2] for row in assignments] == sorted(row[2] for row in assignments)


def hilbert_curve_2d(bits):
    """Return the cells of a square grid in Hilbert order, joining four subcurves with the first and last mirrored."""
    if not bits:
        return [(0, 0)]
    subcurve = hilbert_curve_2d(bits - 1)
    half = 1 << bits - 1
    middle = [(x + shift, y + half) for shift in (0, half) for x, y in subcurve]
    return (
        [(y, x) for x, y in subcurve]
        + middle
        + [(2 * half - 1 - y, half - 1 - x) for x, y in subcurve]
    )


def test_shards_match_reference_implementation(spark):
    rng = random.Random(5)
    rows = [
        (n, int(rng.expovariate(0.05)), rng.choice(["hot", f"s{rng.randrange(30)}"]))
        for n in range(503)
    ]
    columns = [sorted(row[axis] for row in rows) for axis in (1, 2)]

    def quantize(value, column):
        return (
            (bisect_left(column, value) + bisect_right(column, value))
            // 2
            * 16
            // len(rows)
        )

    curve = hilbert_curve_2d(4)
    ordered = sorted(
        (curve.index(tuple(map(quantize, row[1:], columns))), row[0]) for row in rows
    )
    shards = [rank * 7 // len(rows) for rank in range(len(rows))]
    expected = [
        (shard, rank - shards.index(shard), *ordered[rank])
        for rank, shard in enumerate(shards)
    ]
    sharded = assign_hilbert_shards(
        create_df(spark, "doc_id long, size long, source string", rows),
        ["size", "source"],
        7,
        bits=4,
    )
    assert (
        collect_sorted_rows(sharded, "shard", "slot", "curve_index", "doc_id")
        == expected
    )


def test_sort_distributes_long_documents_across_tasks(spark):
    text_expr = "array_join(transform(sequence(1, if(id % 10 = 0, 100, 1)), n -> sha2(id || ' ' || n, 256)), '') AS text"
    docs = (
        spark.range(8000)
        .selectExpr("id AS doc_id", text_expr)
        .withColumn("size", F.length("text"))
    )
    with sql_settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1m"}):
        original_conf = spark.conf.getAll
        sharded = assign_hilbert_shards(docs, ["size"], 4)
        assert spark.conf.getAll == original_conf
    task_sizes = [
        size
        for _, size in collect_sorted_rows(
            sharded.groupBy(F.input_file_name()).sum("size")
        )
    ]
    assert max(task_sizes) < 0.4 * sum(task_sizes)


def test_file_skipping_within_shard_written_by_multiple_tasks(spark, tmp_path):
    sharded = spark.range(0, 800, numPartitions=8).selectExpr(
        "id AS size", "0 AS shard", "id AS slot"
    )
    write_shards(sharded, ["size"], str(tmp_path / "shards"))
    assert len(read_shards(spark, str(tmp_path / "shards"), {}).inputFiles()) == 8
    filtered = read_shards(spark, str(tmp_path / "shards"), {"size": (150, 200)})
    assert (filtered.count(), len(filtered.inputFiles())) == (51, 2)


@pytest.mark.parametrize(
    "rows",
    [[], [(1, None, None), (2, "", "a"), (2, "", "a"), (None, "x" * 3_000_000, "b")]],
)
def test_edge_case_rows_and_empty_tables_round_trip(spark, tmp_path, rows):
    docs = corpora.with_conflicting_columns(
        create_df(spark, "doc_id long, text string, file string", rows),
        "shard",
        "point",
    )
    write_shards(
        assign_hilbert_shards(docs, ["file"], 3), ["file"], str(tmp_path / "shards")
    )
    unfiltered, filtered = (
        read_shards(spark, str(tmp_path / "shards"), bounds)
        for bounds in ({}, {"file": ("", "a")})
    )
    columns = ("doc_id", "text", "file", "point", "`a.b`")
    assert collect_sorted_rows(unfiltered, *columns) == collect_sorted_rows(
        docs, *columns
    )
    assert collect_sorted_rows(filtered, *columns) == collect_sorted_rows(
        docs.filter("file = 'a'"), *columns
    )


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 4), (2, 1), (2, 4), (3, 3), (4, 2)]
)
def test_curve_visits_every_cell_once_in_unit_steps(spark, dimensions, bits):
    cells = create_df(
        spark,
        "point array<int>",
        [(point,) for point in product(range(1 << bits), repeat=dimensions)],
    )
    path = collect_sorted_rows(
        with_curve_index(cells, "point", dimensions, bits), "curve_index", "point"
    )
    assert [index for index, _ in path] == list(range(1 << bits * dimensions))
    steps = (zip(start, end, strict=True) for (_, start), (_, end) in pairwise(path))
    assert {sum(abs(a - b) for a, b in step) for step in steps} == {1}


def test_filter_on_either_dimension_skips_most_shards(spark, tmp_path):
    docs = spark.range(4096).selectExpr(
        "id AS doc_id", "exp(id % 64) AS size", "lpad(id div 64, 2, '0') AS source"
    )
    sharded = assign_hilbert_shards(docs, ["size", "source"], 16)
    location = str(tmp_path / "shards")
    assert not corpora.runs_python(sharded)
    write_shards(sharded, ["size", "source"], location)
    for bounds, expected_count in [
        ({"size": (1, 3)}, 128),
        ({"source": ("40", "42")}, 192),
        ({"source": ("x", "y")}, 0),
    ]:
        filtered = read_shards(spark, location, bounds)
        assert filtered.count() == expected_count
        assert len(filtered.inputFiles()) <= 4


def test_shards_stay_balanced_with_skew_nulls_and_duplicates(spark):
    rows = [
        (n, "hot" if n % 2 else f"s{n % 9}", n % 5 or None, at(n % 11))
        for n in range(700)
    ]
    rows += [
        (None, None, None, None),
        (1, "x" * 100_000, float("nan"), at()),
        (2, "", 0, at()),
        *[rows[1]] * 300,
    ]
    docs = create_df(spark, "doc_id long, source string, n double, ts timestamp", rows)
    sharded = assign_hilbert_shards(
        corpora.with_conflicting_columns(docs, "slot"), ["source", "n", "ts"], 40
    )
    assert sharded.count() == len(rows)
    assert_shards_balanced_and_contiguous(sharded, 40)
    corpora.assert_conflicting_columns_preserved(sharded)


@pytest.mark.parametrize("count", [0, 3])
def test_fewer_rows_than_shards(spark, count):
    sharded = assign_hilbert_shards(spark.range(count).toDF("doc_id"), ["doc_id"], 40)
    assert sharded.count() == count
    assert_shards_balanced_and_contiguous(sharded, 40)
