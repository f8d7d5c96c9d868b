"""Incremental ingestion of raw container log files as they grow and rotate.

Mounted folders are *tailed*: a streaming source resumes each file from its last byte offset. Spark's built-in readers
cannot do that, so on other file systems the files are *followed*: polled and reread when they change. In that mode, a
log's files, oldest first, are its *generations*. Rotation appends a generation and may drop the oldest, so generation
and line number form a stable identifier for each line.
"""

from datetime import timedelta
from time import time_ns

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txnflow.operators.container_logs import parse_entries, with_rotation
from txnflow.operators.skew import join_lookup
from txnflow.sources.caching import cached
from txnflow.sources.files import Folder
from txnflow.sources.log_files import list_files, with_line_numbers, relative_path
from txnflow.sources.log_tail import tail
from txnflow.sources.scratch import materialized, scratch_scope
from txnflow.sources.snapshots import (
    read_latest_rows,
    get_next_change_batch_id,
    publish_snapshot,
    record_changes,
)
from txnflow.sources.store import Store
from txnflow.sources.table import Table
from txnflow.streaming.runner import Handler, run_stream

PATTERN = "containers/*/*.{log,log.*[0-9]}"
LIVE_PATTERN = "containers/*/*.log"
SERVICE_NAME, SERVICE_ENV = "backend", "dev"

_DOCUMENT = (
    "container_id string, parsed boolean, message string, log_stream string, ts timestamp, service_name string,"
    " service_env string"
)
# The key defines the line order within a log.
TAILED_LINES = Table(
    "tailed_logs",
    f"log_path string, batch bigint, file_no int, byte_offset bigint, {_DOCUMENT}",
    key=("log_path", "batch", "file_no", "byte_offset"),
    dated_by="ts",
)
FOLLOWED_LINES = Table(
    "followed_logs",
    f"log_path string, generation bigint, line_no bigint, {_DOCUMENT}",
    key=("log_path", "generation", "line_no"),
    dated_by="ts",
)
# Last known state of each log's files, oldest first. ``head`` and ``foot`` are hashes of a file's first and last line.
LOG_POSITIONS = Table(
    "followed_log_positions",
    "log_path string, first_generation bigint, files array<struct<"
    "rotated: boolean, bytes: bigint, modified: timestamp, head: bigint, foot: bigint, lines: bigint>>",
    key=("log_path",),
)

# Minimum number of oldest files that must have been deleted for the rest to show only appends, meaning each still
# contains its previously recorded first and last line.
_DROPPED = """
get(filter(sequence(0, size(known)), gone -> size(known) - gone <= size(found) AND forall(
    zip_with(slice(known, gone + 1, size(known)), found, (old, new) -> old IS NULL OR new.file.bytes >= old.bytes
             AND (old.head IS NULL OR old.head <=> new.file.head AND array_contains(new.marks, old.foot) IS true)),
    continues -> continues)), 0)
"""


def tail_log_files(
    source: Store,
    output: Store,
    *,
    pattern: str = LIVE_PATTERN,
    service_name: str = SERVICE_NAME,
    service_env: str = SERVICE_ENV,
    skip_lost: bool = False,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Ship each log line in a mounted folder exactly once to a table partitioned by UTC day, reading only new bytes.

    ``pattern`` is a glob for the active files, in which ``**`` matches any number of directories. Their rotated files,
    plain or gzip-compressed, are discovered automatically.
    """

    def write_batch(lines: DataFrame, batch_id: int) -> None:
        documents = _build_log_documents(
            lines, _build_service_tags(service_name, service_env)
        )
        output.append(TAILED_LINES, documents.withColumn("batch", F.lit(batch_id)))

    return run_tail(
        "tail_log_files", source, pattern, skip_lost, write_batch, output, every
    )


def run_tail(
    name: str,
    source: Store,
    pattern: str,
    skip_lost: bool,
    handler: Handler,
    output: Store,
    every: timedelta | None,
) -> StreamingQuery:
    """Pass new log lines from a mounted ``source`` to ``handler``, one cached micro-batch at a time."""
    mount_path = Folder(source.spark, source.root).mounted_path()
    if mount_path is None:
        raise ValueError(
            f"{source.root} is not a mounted folder; follow its files instead"
        )
    lines = tail(source.spark, mount_path, pattern, skip_lost)
    batch_timestamps = []

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            batch_timestamps.append(batch_df.agg(F.max("planned_at")).first()[0])
            handler(batch_df, batch_id)

    observed_df = lines.observe(
        "lines",
        F.count("*").alias("read"),
        F.sum(F.octet_length("line") + 1).alias("bytes"),
    )
    stream = observed_df.withColumn("planned_at", F.unix_millis(F.current_timestamp()))
    start_time_ms = time_ns() // 1_000_000
    query = run_stream(name, stream, process_batch, output, every)
    # This source drains in a single batch. If an earlier run planned that batch, newer lines are still pending.
    if (
        every is None
        and batch_timestamps
        and (batch_timestamps[0] or 0) < start_time_ms
    ):
        query = run_stream(name, stream, process_batch, output, every)
    return query


def follow_log_files(
    source: Store,
    output: Store,
    *,
    pattern: str = PATTERN,
    service_name: str = SERVICE_NAME,
    service_env: str = SERVICE_ENV,
    every: timedelta | None = None,
) -> StreamingQuery | None:
    """Ship each line of the files matching ``pattern`` exactly once to a table partitioned by UTC day.

    Works on any file system and reads only new and changed files. An unterminated last line is deferred until it ends
    in a newline or its file is rotated. A log that rotates mid-read is deferred to the next poll.
    """

    def poll(*_: object) -> None:
        _ship_new_lines(
            source, output, pattern, _build_service_tags(service_name, service_env)
        )

    if every is not None:
        ticks = (
            source.spark.readStream.format("rate-micro-batch")
            .option("rowsPerBatch", 1)
            .load()
        )
        return run_stream(
            "follow_log_files", ticks, poll, output, every, snapshots=[LOG_POSITIONS]
        )
    with scratch_scope():
        poll()
    publish_snapshot(output, LOG_POSITIONS)
    return None


def _build_service_tags(service_name: str, service_env: str) -> dict[str, Column]:
    return {"service_name": F.lit(service_name), "service_env": F.lit(service_env)}


def _build_log_documents(lines: DataFrame, tags: dict[str, Column]) -> DataFrame:
    container_id = F.regexp_extract(
        "log_path", r"^(?:containers/|(?:.*/)?(?=[^/]*/))([^/]*)", 1
    )
    return parse_entries(lines).withColumns({"container_id": container_id, **tags})


def _ship_new_lines(
    source: Store, output: Store, pattern: str, tags: dict[str, Column]
) -> None:
    """Append new log lines. Positions are committed last, so an interrupted poll is retried and skips stored lines."""
    positions = read_latest_rows(output, LOG_POSITIONS)
    files = materialized(
        _with_cached_file_metadata(_list_log_files(source, pattern), positions)
    )
    since = (
        files.filter("lines IS NULL").agg(F.unix_micros(F.min("modified"))).first()[0]
    )
    if since is None:
        return
    lines = _complete_lines(source, pattern, files.filter("lines IS NULL"), since)
    next_positions = materialized(
        _advance_positions(
            _filter_stable_files(files, _list_log_files(source, pattern)),
            lines,
            positions,
        )
    )
    generations = next_positions.select(
        "*", F.posexplode("paths").alias("place", "file_path")
    ).selectExpr(
        "file_path",
        "first_generation + place AS generation",
        "get(known, dropped + place).lines AS shipped",
    )
    new_lines = join_lookup(lines, generations, ["file_path"]).filter(
        "line_no > coalesce(shipped, 0)"
    )
    output.append(FOLLOWED_LINES, _build_log_documents(new_lines, tags))
    record_changes(
        output,
        LOG_POSITIONS,
        next_positions,
        get_next_change_batch_id(output, LOG_POSITIONS),
    )


def _list_log_files(source: Store, pattern: str) -> DataFrame:
    files = list_files(source.spark, f"{source.root}/{pattern}")
    relative_paths_df = files.withColumn(
        "file_path", relative_path(source.spark, F.col("file_path"), source.root)
    )
    return with_rotation(relative_paths_df).withColumn(
        "rotated", F.col("rotations") > 0
    )


def _with_cached_file_metadata(files: DataFrame, positions: DataFrame) -> DataFrame:
    """Add ``head``, ``foot`` and ``lines`` to files that are unchanged since the last read, even if renamed."""
    join_keys = ["log_path", "rotated", "bytes", "modified"]
    known_files = positions.select("log_path", F.inline("files")).groupBy(join_keys)
    known_files = known_files.agg(
        F.collect_set(F.struct("head", "foot", "lines")).alias("contents")
    ).filter("size(contents) = 1")
    return files.join(
        known_files.select(*join_keys, F.inline("contents")), join_keys, "left"
    )


def _complete_lines(
    source: Store, pattern: str, unread: DataFrame, since: int
) -> DataFrame:
    raw_lines = source.spark.read.option("ignoreMissingFiles", True).text(
        f"{source.root}/{pattern}", lineSep="\n"
    )
    recent_lines = raw_lines.filter(
        F.col("_metadata.file_modification_time") >= F.timestamp_micros(F.lit(since))
    )
    lines = join_lookup(
        with_line_numbers(recent_lines, source.root),
        unread.drop("head", "foot", "lines"),
        ["file_path"],
    )
    return lines.filter("rotated OR bytes_before + octet_length(line) < bytes")


def _filter_stable_files(files: DataFrame, files_after_reading: DataFrame) -> DataFrame:
    """Return the ``files`` of logs that have unread lines and no changes other than appends since they were listed."""
    relisted_files = files_after_reading.selectExpr(
        "log_path", "file_path", "bytes AS later_bytes", "modified AS later_time"
    )
    is_stable = "if(rotated, later_bytes = bytes AND later_time = modified, later_bytes >= bytes) IS true"
    log_window = Window.partitionBy("log_path")
    should_process = F.bool_and(F.expr(is_stable)).over(log_window) & F.bool_or(
        F.isnull("lines")
    ).over(log_window)
    return (
        files.join(relisted_files, ["log_path", "file_path"], "full")
        .withColumn("wanted", should_process)
        .filter("wanted")
    )


def _advance_positions(
    files: DataFrame, lines: DataFrame, positions: DataFrame
) -> DataFrame:
    """Return each log's next position, with its ``paths``, previously ``known`` files and ``dropped`` file count."""
    previous_line_counts = positions.selectExpr("log_path", "files.lines AS old_ends")
    file_stats = (
        join_lookup(
            lines.withColumn("mark", F.xxhash64("line_no", "line")),
            previous_line_counts,
            ["log_path"],
            "left",
        )
        .groupBy("file_path")
        .agg(
            F.min_by("mark", "line_no").alias("read_head"),
            F.max_by("mark", "line_no").alias("read_foot"),
            F.count("*").alias("read_lines"),
            F.expr(
                "collect_list(if(array_contains(old_ends, line_no), mark, NULL)) AS marks"
            ),
        )
    )
    fingerprint_columns = {
        name: F.coalesce(name, f"read_{name}") for name in ("head", "foot", "lines")
    }
    file_metadata = F.struct(
        "rotated",
        "bytes",
        "modified",
        "head",
        "foot",
        F.zeroifnull("lines").alias("lines"),
    ).alias("file")
    file_entry = F.struct(
        "rotations",
        "file_path",
        file_metadata,
        F.coalesce("marks", F.array("foot")).alias("marks"),
    )
    return (
        files.join(file_stats, "file_path", "left")
        .withColumns(fingerprint_columns)
        .groupBy("log_path")
        .agg(F.sort_array(F.collect_list(file_entry), asc=False).alias("found"))
        .join(positions.toDF("log_path", "known_first", "known"), "log_path", "left")
        .withColumns({"paths": F.col("found.file_path"), "files": F.col("found.file")})
        .withColumn("dropped", F.when(F.isnotnull("known"), F.expr(_DROPPED)))
        .withColumn(
            "first_generation", F.zeroifnull(F.col("known_first") + F.col("dropped"))
        )
        .drop("found")
    )
