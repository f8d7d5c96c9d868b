"""Tests for WARC round trips and capture assembly from other crawlers' records. All data is synthetic."""

import gzip
import zlib

from pyspark.sql import functions as F

from tests.building import at, create_df, collect_sorted_rows
from tests.llm import corpora
from tests.settings import sql_settings
from txnflow.llm import captures
from txnflow.llm.captures import assemble_captures
from txnflow.llm.warc import read_warc, write_warc

PAGES = "page_id long, url string, html string"


def record(record_type, record_id, *concurrent_ids, block="", fields=""):
    header = f"WARC/1.0\r\nwarc-type: {record_type}\r\nWARC-Date: 2025-03-10T00:00:00Z\r\n{fields}"
    header += f"WARC-Record-ID:\r\n <{record_id}>\r\n" if record_id else ""
    header += "".join(
        f"WARC-Concurrent-To: <{concurrent_id}>\r\n" for concurrent_id in concurrent_ids
    )
    return f"{header}Content-Length: {len(block)}\r\n\r\n{block}\r\n\r\n".encode()


def test_round_trip_preserves_edge_case_pages(spark, tmp_path):
    embedded_warc = f"é\0\r\n\r\n{record('response', 'inner').decode()}WARC/1."
    long_html = "<p>long</p>" * 600_000
    rows = [
        (1, "http://a.example/x?y#z", "same"),
        (3, "http://b.example/é\r\nWARC-Type: x", "same"),
        (2, None, "same"),
    ]
    rows += [
        (4, "u", None),
        (5, "u", ""),
        (6, "", embedded_warc),
        (7, "u", long_html),
        (None, "u", "same"),
        rows[1],
    ]
    pages_df = corpora.with_conflicting_columns(
        create_df(spark, PAGES, rows), "payload"
    ).withColumn("fetched", F.lit(at(5)))
    write_warc(pages_df, str(tmp_path / "archive"), fetched_at="fetched")
    captures_df = assemble_captures(read_warc(spark, str(tmp_path / "archive")))
    captures_df = captures_df.withColumn(
        "page_id", F.expr("int(metadata[0].fields['page-id'])")
    )
    assert collect_sorted_rows(
        captures_df, "page_id", "response.record_type", "payload"
    ) == [
        *[
            (None, "revisit", b"same"),
            (1, "revisit", b"same"),
            (2, "revisit", b"same"),
            (3, "response", b"same"),
        ],
        *[
            (4, "revisit", b""),
            (5, "response", b""),
            (6, "response", embedded_warc.encode()),
        ],
        (7, "response", long_html.encode()),
    ]
    assert set(
        collect_sorted_rows(
            captures_df.select("response.date", "response.problem", F.size("requests"))
        )
    ) == {(at(5), None, 1)}
    (request,) = captures_df.filter("page_id = 1").first().requests
    assert (request.start_line, request.fields) == (
        "GET /x?y HTTP/1.1",
        {"host": "a.example"},
    )


def test_writes_one_gzip_member_per_record_and_skips_revisits_below_min_size(
    spark, tmp_path
):
    pages_df = create_df(spark, PAGES, [(1, "u", "tiny"), (2, "u", "tiny")]).coalesce(1)
    write_warc(pages_df, str(tmp_path / "archive"), min_revisit_bytes=5)
    (archive_path,) = (tmp_path / "archive").glob("*.warc.gz")
    data, record_types = archive_path.read_bytes(), []
    while data:
        decompressor = zlib.decompressobj(31)
        record_types.append(decompressor.decompress(data).split()[2])
        assert decompressor.eof
        data = decompressor.unused_data
    assert record_types == [b"request", b"response", b"metadata"] * 2


def test_resolves_links_in_both_directions_and_across_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(captures, "COMPANIONS_PER_ROW", 10)
    responses = [
        record("response", "a", "a-request"),
        record("resource", "b"),
        record("warcinfo", "info"),
    ]
    responses += [
        record("revisit", "c", fields="WARC-Refers-To: <elsewhere>\r\n"),
        record("response", "crowded"),
    ]
    companions = [
        record("request", "a-request"),
        record("metadata", "a-note", "a-request"),
    ]
    companions += [
        record("metadata", "b-note", "missing", "b"),
        record("request", "c-request", "c"),
    ] * 2
    companions += [
        record("request", "d-request", "d"),
        record("metadata", "d-note", "d"),
    ]
    companions += [
        record("metadata", f"note-{index}", "crowded") for index in range(50)
    ]
    (tmp_path / "one.warc").write_bytes(b"".join(responses))
    (tmp_path / "two.warc.gz").write_bytes(gzip.compress(b"".join(companions)))
    records_df = read_warc(spark, str(tmp_path))
    captures_df = assemble_captures(records_df)
    summary_df = captures_df.selectExpr(
        "capture_id",
        "response.record_type",
        "payload_bytes",
        "concat(requests.record_id, metadata.record_id) AS ids",
    )
    assert collect_sorted_rows(summary_df.filter("capture_id != '<crowded>'")) == [
        ("<a>", "response", 0, ["<a-request>", "<a-note>"]),
        ("<b>", "resource", 0, ["<b-note>"]),
        ("<c>", "revisit", None, ["<c-request>"]),
        ("<d>", None, None, ["<d-request>", "<d-note>"]),
    ]
    large_capture_df = captures_df.filter("capture_id = '<crowded>'")
    assert (
        collect_sorted_rows(
            large_capture_df.selectExpr("n_companions", "size(metadata)")
        )
        == [(50, 10)] * 5
    )
    assert (
        captures.capture_members(records_df).filter("capture_id = '<crowded>'").count()
        == 50
    )


def test_large_capture_keeps_all_records_in_order(spark, tmp_path):
    metadata_ids = [f"note-{index:04}" for index in range(2001)]
    content = [
        record("metadata", metadata_id, "a", block=metadata_id)
        for metadata_id in reversed(metadata_ids)
    ]
    content += [
        record("request", "request", "a"),
        record("resource", "a", block="page"),
        record("resource", "b"),
    ]
    content += [record("metadata", f"stray-{index}", "lost") for index in range(1001)]
    (tmp_path / "crowded.warc").write_bytes(b"".join(content))
    captures_df = assemble_captures(read_warc(spark, str(tmp_path)))
    id_rows = collect_sorted_rows(
        captures_df.filter("capture_id = '<a>'"), "metadata.record_id"
    )
    assert [record_id for (ids,) in id_rows for record_id in ids] == [
        f"<{metadata_id}>" for metadata_id in metadata_ids
    ]
    size_exprs = ["n_companions", "size(requests)", "size(metadata)"]
    assert collect_sorted_rows(
        captures_df.selectExpr(
            "capture_id", "part", "response.record_id", "payload", *size_exprs
        )
    ) == [
        ("<a>", 0, "<a>", b"page", 2002, 0, 1000),
        ("<a>", 1, None, None, 2002, 0, 1000),
        ("<a>", 2, None, None, 2002, 1, 1),
        ("<b>", 0, "<b>", b"", 0, 0, 0),
        ("<lost>", 0, None, None, 1001, 0, 1000),
        ("<lost>", 1, None, None, 1001, 0, 1),
    ]


def test_reports_corrupt_records_and_continues_reading(spark, tmp_path):
    # Synthetic records, deliberately corrupted for this test.
    bad_digest = record(
        "response",
        "forged",
        block="x",
        fields=f"WARC-Payload-Digest: sha1:{'A' * 32}\r\n",
    )
    bad_length = record("response", "unmeasured").replace(b"Length: 0", b"Length: lots")
    content = (
        b"junk"
        + bad_digest
        + bad_length
        + record("response", None)
        + record("response", "cut", block="abc")[:-6]
    )
    (tmp_path / "plain.warc").write_bytes(content)
    (tmp_path / "packed.warc.gz").write_bytes(gzip.compress(content))
    records_df = read_warc(spark, str(tmp_path))
    expected = [
        (None, None),
        ("<cut>", "cut off"),
        ("<forged>", "wrong digest"),
        ("<unmeasured>", "no length"),
    ]
    assert collect_sorted_rows(records_df.groupBy("record_id", "problem").count()) == [
        (*row, 2) for row in expected
    ]
    assert assemble_captures(records_df).count() == 4


def test_truncated_file_yields_complete_records_and_reports_truncation(spark, tmp_path):
    # Deliberately truncate one file at each byte offset within the last gzip member.
    members = [
        gzip.compress(record("response", str(n), block=f"block {n}\r\n\r\nof a record"))
        for n in range(3)
    ]
    for truncated_bytes in range(1, len(members[-1])):
        (tmp_path / f"{truncated_bytes}.warc.gz").write_bytes(
            b"".join(members)[:-truncated_bytes]
        )
    valid_count = F.count_if(
        F.col("record_id").isin("<0>", "<1>") & F.isnull("problem")
    )
    per_file_df = (
        read_warc(spark, str(tmp_path))
        .groupBy("file")
        .agg(valid_count, F.collect_list("problem"))
        .drop("file")
    )
    assert collect_sorted_rows(per_file_df) == [(2, ["cut off"])] * (
        len(members[-1]) - 1
    )


def test_wrong_length_does_not_affect_other_records_in_split_uncompressed_file(
    spark, tmp_path
):
    # Three records get deliberately incorrect Content-Length values.
    embedded_warc = record("response", "quoted").decode()
    content = [
        record("response", str(n), block=embedded_warc if n == 20 else "x" * 77)
        for n in range(50)
    ]
    for index, length in ((2, 999_999), (30, 300), (40, 3)):
        content[index] = content[index].replace(b"Length: 77", b"Length: %d" % length)
    (tmp_path / "plain.warc").write_bytes(b"".join(content))
    with sql_settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        problems_by_id = dict(
            collect_sorted_rows(read_warc(spark, str(tmp_path)), "record_id", "problem")
        )
    assert problems_by_id == {
        f"<{n}>": "wrong length" if n in (2, 30, 40) else None for n in range(50)
    }


def test_empty_table(spark, tmp_path):
    write_warc(create_df(spark, PAGES, []), str(tmp_path / "archive"))
    assert assemble_captures(read_warc(spark, str(tmp_path / "archive"))).count() == 0
