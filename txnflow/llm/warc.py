"""Write pages to WARC files (ISO 28500) and read WARC files into a DataFrame of records.

All I/O uses Spark's built-in readers and writers, so any Hadoop file system is supported and retried tasks leave
no partial archives behind.
"""

import base64
import hashlib
import re
import time
import uuid
import zlib
from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from txnflow.llm.arrays import flatten_bytes
from txnflow.llm.steps import stored
from txnflow.operators.skew import join_lookup
from txnflow.sources.files import Folder
from txnflow.sources.scratch import scratch_scope

RECORD_SCHEMA = (
    "file string, record_id string, record_type string, date string, target_uri string, concurrent_to array<string>, "
    "refers_to string, warc_fields map<string, string>, start_line string, fields map<string, string>, "
    "payload binary, payload_bytes long, payload_digest string, problem string"
)
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
GZIP_LEVEL = 1
BATCH_BYTES = 4 << 20

# The chunk delimiter is the record terminator minus its last byte. That byte forms its own final chunk in an intact
# file and is missing from a truncated one, so truncation is detectable while every complete record is still read.
_CHUNK_END = b"\r\n\r"
_VERSION_LINE = re.compile(rb"WARC/1\.\d\r\n")
_RECORD_END = re.compile(rb"[\r\n]*+WARC/1\.|\r\n\r[\r\n]*+\Z")
_LOOKAHEAD = 64
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_PROMOTED_HEADERS = (
    "warc-record-id",
    "warc-type",
    "warc-date",
    "warc-target-uri",
    "warc-concurrent-to",
    "warc-refers-to",
)
_URI_PUNCTUATION = "%/:?#[]@!$&'()*+,;="


def write_warc(
    pages: DataFrame,
    location: str,
    min_revisit_bytes: int = 0,
    fetched_at: str | None = None,
) -> None:
    """Write ``pages`` (page_id, url, html) as ``.warc.gz`` files in a new folder, one gzip member per record.

    Each page produces a request record, a response record with its UTF-8 html as the payload, and a metadata record
    with its ``page-id``. Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the
    highest id keeps the payload (ties are broken by URL and date), and the others get a revisit record pointing to it.

    A null html becomes an empty payload, a null URL becomes ``about:blank``, and a null id is omitted and sorts first.
    Record dates come from the ``fetched_at`` column and default to the current time. Duplicate rows produce duplicate
    records with the same record ids.
    """
    spark = pages.sparkSession
    now = F.lit(spark.range(1).select(F.unix_seconds(F.current_timestamp())).first()[0])
    epoch_seconds = F.coalesce(F.unix_seconds(fetched_at), now) if fetched_at else now
    capture = F.struct(
        F.col("page_id").cast("long").alias("page_id"),
        "url",
        epoch_seconds.cast("long").alias("second"),
    )
    payload = F.coalesce("html", F.lit("")).cast("binary")
    captures = pages.select(
        capture.alias("capture"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("content"),
    )
    originals = (
        captures.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("capture").alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    with scratch_scope():
        joined = join_lookup(captures, stored(originals), ["content"], "left")
        members = F.arrow_udf(_compress_pages, "binary")(
            "capture", "payload", "original"
        )
        joined.select(members.cast("string")).write.text(location, lineSep="\0")
    Folder(spark, location).change_suffixes(".txt", ".warc.gz")


def read_warc(spark: SparkSession, location: str) -> DataFrame:
    """Read the ``.warc.gz`` and ``.warc`` files at ``location`` into a DataFrame with one row per record.

    HTTP content blocks are parsed into ``start_line``, header ``fields`` and ``payload``, and metadata blocks into
    ``fields``. Header names are lowercased, and the values of repeated headers are joined with commas.
    ``payload_digest`` is the base32 SHA-1 of the bytes read. A record that is truncated, has an invalid or incorrect
    length, or fails digest validation is returned with ``problem`` set, and parsing resumes at the next record. A file
    truncated after its first header ends with such a row.

    Files of any size are streamed. Spark splits uncompressed files mid-record, so their chunks are sorted first.
    """

    def read_chunks(pattern: str) -> DataFrame:
        reader = spark.read.options(
            pathGlobFilter=pattern, recursiveFileLookup=True, ignoreCorruptFiles=True
        )
        return reader.text(location, lineSep=_CHUNK_END.decode()).select(
            F.col("_metadata.file_path").alias("file"),
            F.concat(F.col("value").cast("binary"), F.lit(_CHUNK_END)).alias("chunk"),
            F.struct(
                "_metadata.file_block_start", F.monotonically_increasing_id()
            ).alias("place"),
        )

    uncompressed = (
        read_chunks("*.warc").repartition("file").sortWithinPartitions("file", "place")
    )
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for file, file_buffers in groupby(_stretches(batches), itemgetter(0)):
            for fields, block, error in _split_records(
                map(itemgetter(1), file_buffers)
            ):
                rows.append((file, *_parse_record(fields, block, error)))
                size += len(block) + 1024
                if size > BATCH_BYTES:
                    yield pa.RecordBatch.from_struct_array(
                        pa.array(rows, pa.struct(schema))
                    )
                    rows, size = [], 0
        yield pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))

    records = (
        read_chunks("*.warc.gz")
        .drop("place")
        .union(uncompressed.drop("place"))
        .mapInArrow(parse_batches, RECORD_SCHEMA)
    )
    return records.withColumn("date", F.try_to_timestamp("date"))


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _compress_pages(
    captures: pa.Array, payloads: pa.Array, originals: pa.Array
) -> pa.Array:
    """Return each page's gzip members without the final zero byte, which the text writer adds as its line separator.

    That is the high byte of the last record's size, and is always zero because a metadata record is far below 16 MB.
    """
    pages = zip(captures.to_pylist(), payloads, originals.to_pylist(), strict=True)
    records = (
        _build_page_records(capture, payload.as_py(), original or capture)
        for capture, payload, original in pages
    )
    members = (
        b"".join(zlib.compress(record, GZIP_LEVEL, wbits=31) for record in page)[:-1]
        for page in records
    )
    return pa.array(members, pa.binary())


def _build_page_records(
    capture: dict, payload: bytes, original: dict
) -> Iterator[bytes]:
    digest = _digest(payload)
    page_id, uri, date = _capture_identity(capture)

    def build_record_id(record_type: str, source_capture: dict = capture) -> str:
        return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, repr((record_type, digest, *source_capture.values())))}>"

    def build_record(
        record_type: str, record_id: str, fields: dict[str, str], block: bytes
    ) -> bytes:
        fields = {
            "WARC-Type": record_type,
            "WARC-Record-ID": record_id,
            "WARC-Date": date,
            **fields,
        }
        header = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
        return b"WARC/1.1\r\n%bContent-Length: %d\r\n\r\n%b\r\n\r\n" % (
            header.encode(),
            len(block),
            block,
        )

    response_id = build_record_id("response")
    host, target = re.match(r"(?:[^/]*//(?:[^/?#]*@)?([^/?#]*))?/?([^#]*)", uri).groups(
        ""
    )
    fields = {
        "WARC-Target-URI": uri,
        "WARC-Concurrent-To": response_id,
        "Content-Type": "application/http;msgtype=request",
    }
    yield build_record(
        "request",
        build_record_id("request"),
        fields,
        f"GET /{target} HTTP/1.1\r\nHost: {host}\r\n\r\n".encode(),
    )

    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    fields = {"WARC-Target-URI": uri, "WARC-Payload-Digest": f"sha1:{digest}"}
    fields["Content-Type"] = "application/http;msgtype=response"
    if original == capture:
        yield build_record("response", response_id, fields, http_header + payload)
    else:
        _, fields["WARC-Refers-To-Target-URI"], fields["WARC-Refers-To-Date"] = (
            _capture_identity(original)
        )
        fields |= {
            "WARC-Refers-To": build_record_id("response", original),
            "WARC-Profile": REVISIT_PROFILE,
        }
        yield build_record("revisit", response_id, fields, http_header)

    fields = {
        "WARC-Concurrent-To": response_id,
        "Content-Type": "application/warc-fields",
    }
    yield build_record(
        "metadata",
        build_record_id("metadata"),
        fields,
        b"" if page_id is None else b"page-id: %d\r\n" % page_id,
    )


def _capture_identity(capture: dict) -> tuple[int | None, str, str]:
    uri = quote(capture["url"] or "about:blank", safe=_URI_PUNCTUATION)
    return (
        capture["page_id"],
        uri,
        time.strftime("%Y-%m-%dT%H:%M:%SZ", time.gmtime(capture["second"])),
    )


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, memoryview]]:
    """Yield (file, buffer) pairs, concatenating each batch's consecutive chunks from the same file."""
    for batch in batches:
        (data, offsets), files = flatten_bytes(batch["chunk"]), pc.run_end_encode(
            batch["file"]
        )
        bounds = pairwise(offsets[[0, *files.run_ends.to_pylist()]])
        yield from zip(
            files.values.to_pylist(),
            (data[start:end].data for start, end in bounds),
            strict=True,
        )


def _split_records(
    buffers: Iterator[memoryview],
) -> Iterator[tuple[dict[str, str], bytes, str | None]]:
    """Yield (header fields, content block, error) for each record in a single file.

    Blocks are read by Content-Length, so a block with an embedded archive is not split. If there is no record
    boundary at the declared length, the search for the next record resumes from the start of the block.
    """
    data, ended_cleanly = bytearray(), False

    def read_more() -> bool:
        buffer = next(buffers, b"")
        data.extend(buffer)
        return len(buffer) > 0

    while True:
        while not (version_match := _VERSION_LINE.search(data)):
            del data[:-_LOOKAHEAD]
            if not read_more():
                if ended_cleanly and len(data) <= len(_CHUNK_END):
                    yield {}, b"", "cut off"
                return
        del data[: version_match.end() - 2]
        while (header_end := data.find(b"\r\n\r\n")) < 0 and read_more():
            pass
        fields = _parse_header_fields(data[:header_end] if header_end >= 0 else data)
        ended_cleanly = False
        length = fields.get("content-length", "")
        if (
            header_end < 0
            or not re.fullmatch(r"[0-9]{1,10}", length)
            or int(length) >> 31
        ):
            yield fields, b"", "cut off" if header_end < 0 else "no length"
            continue
        start = header_end + 4
        end = header_end + 4 + int(length)
        while len(data) < end + _LOOKAHEAD and read_more():
            pass
        if _RECORD_END.match(data, end):
            error, ended_cleanly = None, True
        elif next_record := _VERSION_LINE.search(data, start):
            error = "wrong length"
            end = min(end, next_record.start())
        else:
            available = len(data) - len(_CHUNK_END)
            error = "cut off" if available < end + _LOOKAHEAD else "wrong length"
            end = min(end, available)
        yield fields, bytes(data[start:end]), error
        del data[:end]


def _parse_header_fields(text: bytes) -> dict[str, str]:
    fields, name = {}, None
    for line in text.decode(errors="replace").split("\n"):
        if name and line[:1] in (" ", "\t"):
            fields[name] = f"{fields[name]} {line.strip()}".strip()
        elif ":" in line:
            name, _, value = line.partition(":")
            name, value = name.strip().lower(), value.strip()
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields


def _parse_record(
    warc_fields: dict[str, str], block: bytes, error: str | None
) -> tuple:
    record_id, record_type, date, uri, concurrent_to, refers_to = (
        warc_fields.pop(name, None) for name in _PROMOTED_HEADERS
    )
    record_type = record_type and record_type.lower()
    content_type = warc_fields.get("content-type", "").lower()
    start_line, fields, payload = None, {}, block
    if content_type.startswith("application/http"):
        http_header, payload, *_ = *_BLANK_LINE.split(block, maxsplit=1), b""
        first_line, _, header_lines = http_header.partition(b"\n")
        start_line = first_line.decode(errors="replace").strip()
        fields = _parse_header_fields(header_lines)
    elif content_type.startswith("application/warc-fields"):
        fields, payload = _parse_header_fields(block), b""
    digest = _digest(payload)
    declared_digest = re.fullmatch(
        r"SHA1:([A-Z2-7]{32})", warc_fields.get("warc-payload-digest", "").upper()
    )
    if declared_digest and declared_digest[1] != digest and record_type != "revisit":
        error = error or "wrong digest"
    concurrent_ids = concurrent_to.replace(",", " ").split() if concurrent_to else []
    promoted_values = (
        record_id,
        record_type,
        date,
        uri and uri.strip("<>"),
        concurrent_ids,
        refers_to,
    )
    return (
        *promoted_values,
        warc_fields,
        start_line,
        fields,
        payload,
        len(payload),
        digest,
        error,
    )
