"""A streaming source that tails rotating log files in a directory mounted on the driver and all executors.

Spark's file source processes each file once, by name, but log files grow and are renamed to ``.1``, ``.2`` and so on.
This source's offset, which Spark stores in the streaming checkpoint, therefore identifies files by content. For each
log it lists one *file checkpoint* per file, oldest first: the number of complete bytes and a fingerprint of their head
and tail. A file matches a checkpoint if it has those bytes, and a micro-batch reads only the bytes after them, in
parallel splits.

A rotated file may be compressed to ``.1.gz`` before its last lines are read. The driver decompresses only a prefix to
find its checkpoint, unless several share that prefix. A task then verifies the checkpoint and streams the rest.
"""

import glob
import gzip
import hashlib
import os
import re
import sys
import zlib
from collections import defaultdict
from collections.abc import Iterator
from contextlib import suppress
from dataclasses import dataclass
from itertools import accumulate
from typing import BinaryIO

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

SPLIT_BYTES = 32 << 20
FINGERPRINT_BYTES = 4096
# Maximum attempts to list or open a log's files, since a rotation can happen concurrently.
_TRIES = 3
_PACKED = ".gz"
_DAMAGE = (EOFError, gzip.BadGzipFile, zlib.error)
_ROTATED_NAME = re.compile(r"(.*?)(?:\.(\d{1,9})(\.gz)?)?", re.DOTALL)
_LINES = pa.schema(
    {
        "log_path": pa.string(),
        "file_no": pa.int32(),
        "byte_offset": pa.int64(),
        "line": pa.binary(),
    }
)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# (size, fingerprint of the first `size` bytes, prefix fingerprint). Compressed files use ``.gz`` as the last element.
FileCheckpoint = tuple[int, str, str]


def tail(
    spark: SparkSession, folder: str, pattern: str, skip_lost: bool = False
) -> DataFrame:
    """Stream each ``line`` of the logs matching ``pattern`` under ``folder``, including their rotated files.

    Within a micro-batch, ``file_no`` and ``byte_offset`` order the lines of each ``log_path``. A trailing partial line
    is held back until it is terminated or its file is rotated. The stream fails if a file is deleted between planning
    and reading, or if a compressed file is corrupt, unless ``skip_lost`` is set. Byte offsets in a compressed file
    refer to its decompressed content.
    """
    spark.dataSource.register(LogTailSource)
    options = {
        "folder": folder,
        "pattern": pattern,
        "skip_lost": skip_lost,
        "split_bytes": SPLIT_BYTES,
    }
    return spark.readStream.load(format=LogTailSource.name(), **options).withColumn(
        "line", F.col("line").cast("string")
    )


class LogTailSource(DataSource):
    """The Python data source used by ``tail``."""

    def schema(self) -> str:
        return "log_path string, file_no int, byte_offset bigint, line binary"

    def streamReader(self, schema: StructType) -> "LogReader":
        options = self.options
        return LogReader(
            options["folder"],
            options["pattern"],
            options["skip_lost"] == "true",
            int(options["split_bytes"]),
        )


@dataclass
class FileSplit(InputPartition):
    """The byte range ``start`` to ``end`` of the file matching checkpoint ``mark``, regardless of its current name."""

    log_path: str
    file_no: int
    mark: FileCheckpoint
    start: int
    end: int


@dataclass
class CompressedFile(InputPartition):
    """The gzip file matching checkpoint ``mark``. Reading resumes at checkpoint ``shipped`` if the content matches."""

    log_path: str
    file_no: int
    mark: FileCheckpoint
    shipped: FileCheckpoint | None


class LogReader(DataSourceStreamReader):
    """A stream reader for rotating logs. Offsets are self-contained, so a restart needs no other state."""

    def __init__(
        self,
        folder: str,
        pattern: str,
        skip_lost: bool = False,
        split_bytes: int = SPLIT_BYTES,
    ):
        self._folder = folder
        self._pattern = pattern
        self._skip_lost = skip_lost
        self._split_bytes = split_bytes
        self._seen: dict[str, tuple[list, list[FileCheckpoint]]] = {}

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict[str, list[FileCheckpoint]]:
        if not os.path.isdir(self._folder):
            raise FileNotFoundError(f"the log folder {self._folder} is not mounted")
        self._seen = {
            log: self._look_at(log)
            for log in sorted(self._logs(self._pattern).keys() | self._seen.keys())
        }
        self._seen = {log: state for log, state in self._seen.items() if state[1]}
        return {log: checkpoints for log, (_, checkpoints) in self._seen.items()}

    def partitions(self, start: dict, end: dict) -> list[FileSplit | CompressedFile]:
        return [
            split
            for log, checkpoints in end.items()
            for split in self._growth(log, start.get(log, []), checkpoints)
        ]

    def read(self, split: FileSplit | CompressedFile) -> Iterator[pa.RecordBatch]:
        for file in self._opened(split.log_path, split.mark):
            for start, chunk in self._stretches(file, split):
                lines = chunk.removesuffix(b"\n").split(b"\n")
                offsets = list(
                    accumulate((len(line) + 1 for line in lines[:-1]), initial=start)
                )
                file_columns = pa.repeat(split.log_path, len(lines)), pa.repeat(
                    split.file_no, len(lines)
                )
                yield pa.record_batch([*file_columns, offsets, lines], schema=_LINES)

    def _stretches(
        self, file: BinaryIO, split: FileSplit | CompressedFile
    ) -> Iterator[tuple[int, bytes]]:
        """Yield ``(byte offset, chunk)`` pairs. Each chunk is line-aligned and roughly the size of one split."""
        if isinstance(split, FileSplit):
            yield split.start, _bytes_at(file, split.start, split.end)
            return
        gzip_file = _open_decompressed(file)
        try:
            start = gzip_file.seek(
                split.shipped[0]
                if split.shipped and _matches_checkpoint(gzip_file, split.shipped)
                else 0
            )
            while chunk := gzip_file.read(self._split_bytes - 1) + gzip_file.readline():
                yield start, chunk
                start += len(chunk)
        except _DAMAGE as exc:
            if not self._skip_lost:
                raise OSError(f"a packed file of {split.log_path} is damaged") from exc

    def _logs(self, pattern: str) -> dict[str, list[str]]:
        """List each log's file names, oldest first. A gzip file is skipped as incomplete while its original exists."""
        live, rotated = (
            set(glob.glob(pattern + suffix, root_dir=self._folder, recursive=True))
            for suffix in ("", ".*")
        )
        files_by_log = defaultdict(list)
        for match in sorted(
            map(_ROTATED_NAME.fullmatch, live | rotated),
            key=lambda match: -int(match[2] or -1),
        ):
            if match[3] and match[0].removesuffix(_PACKED) in rotated:
                continue
            if (match[2] or match[0] in live) and not os.path.isdir(
                os.path.join(self._folder, match[0])
            ):
                files_by_log[match[1]].append(match[0])
        return files_by_log

    def _files(self, log: str) -> list[str]:
        return [
            os.path.join(self._folder, name)
            for name in self._logs(glob.escape(log)).get(log, [])
        ]

    def _look_at(self, log: str) -> tuple[list, list[FileCheckpoint]]:
        """Return the stats and checkpoints of a log's files. An unchanged log is served from cache, not reopened."""
        for _ in range(_TRIES):
            with suppress(FileNotFoundError):
                paths = self._files(log)
                file_stats = [
                    (
                        path,
                        (stat := os.stat(path)).st_ino,
                        stat.st_size,
                        stat.st_mtime_ns,
                    )
                    for path in paths
                ]
                if log in self._seen and file_stats == self._seen[log][0]:
                    return self._seen[log]
                checkpoints = [
                    _compute_checkpoint(
                        path, is_live=path == os.path.join(self._folder, log)
                    )
                    for path in paths
                ]
                if [(path, os.stat(path).st_ino) for path in self._files(log)] == [
                    entry[:2] for entry in file_stats
                ]:
                    return file_stats, checkpoints
        raise OSError(f"{log} rotates faster than it can be listed")

    def _growth(
        self, log: str, before: list[FileCheckpoint], after: list[FileCheckpoint]
    ) -> Iterator[FileSplit | CompressedFile]:
        """Plan input partitions for the data appended between ``before`` and ``after``.

        Rotation preserves file order, so each file resumes from the longest matching checkpoint that no
        older file has claimed.
        """
        for file_no, checkpoint in enumerate(after):
            if checkpoint in before:
                before = before[before.index(checkpoint) + 1 :]
                continue
            for file in self._opened(log, checkpoint):
                start = 0
                longest_match = max(
                    _find_matching_checkpoints(file, checkpoint, before),
                    key=lambda prev: prev[0],
                    default=None,
                )
                if longest_match:
                    start = longest_match[0]
                    before = before[before.index(longest_match) + 1 :]
                if checkpoint[-1] == _PACKED:
                    yield CompressedFile(log, file_no, checkpoint, longest_match)
                    continue
                while start < checkpoint[0]:
                    file.seek(start + self._split_bytes - 1)
                    end = min(file.tell() + len(file.readline()), checkpoint[0])
                    yield FileSplit(log, file_no, checkpoint, start, end)
                    start = end

    def _opened(self, log: str, checkpoint: FileCheckpoint) -> Iterator[BinaryIO]:
        """Open and yield the file matching ``checkpoint``, or yield nothing if it is missing and can be skipped.

        The open handle stays valid if the file is renamed.
        """
        for path in (
            path for _ in range(_TRIES) for path in reversed(self._files(log))
        ):
            with suppress(FileNotFoundError), open(path, "rb") as file:
                newly_compressed = path.endswith(_PACKED) and checkpoint[-1] != _PACKED
                content = _open_decompressed(file) if newly_compressed else file
                if (
                    not newly_compressed or _matches_prefix(content, checkpoint)
                ) and _matches_checkpoint(content, checkpoint):
                    yield content
                    return
        if checkpoint[0] and not self._skip_lost:
            raise FileNotFoundError(
                f"a file of {log} was removed before its new lines were read"
            )


def _compute_checkpoint(path: str, is_live: bool) -> FileCheckpoint:
    """Compute a checkpoint that covers a live file up to its last newline, or a rotated file in full."""
    with open(path, "rb") as file:
        size = file.seek(0, os.SEEK_END)
        if path.endswith(_PACKED):
            return size, _compute_fingerprint(file, size), _PACKED
        while is_live and size:
            start = max(0, size - FINGERPRINT_BYTES)
            size = start + _bytes_at(file, start, size).rfind(b"\n") + 1
            if size > start:
                break
        return (
            size,
            _compute_fingerprint(file, size),
            _compute_fingerprint(file, min(size, FINGERPRINT_BYTES)),
        )


def _find_matching_checkpoints(
    file: BinaryIO, checkpoint: FileCheckpoint, candidates: list[FileCheckpoint]
) -> list[FileCheckpoint]:
    """Return the ``candidates`` that match ``file``. For a compressed file, a unique prefix match is sufficient."""
    if checkpoint[-1] != _PACKED:
        return [
            prev
            for prev in candidates
            if 0 < prev[0] <= checkpoint[0] and _matches_checkpoint(file, prev)
        ]
    gzip_file = _open_decompressed(file)
    prefix_matches = [
        prev for prev in candidates if prev[0] and _matches_prefix(gzip_file, prev)
    ]
    return (
        prefix_matches
        if len(prefix_matches) == 1
        else [prev for prev in prefix_matches if _matches_checkpoint(gzip_file, prev)]
    )


def _matches_checkpoint(file: BinaryIO, checkpoint: FileCheckpoint) -> bool:
    with suppress(*_DAMAGE):
        return _compute_fingerprint(file, checkpoint[0]) == checkpoint[1]
    return False


def _matches_prefix(file: BinaryIO, checkpoint: FileCheckpoint) -> bool:
    return _matches_checkpoint(
        file, (min(checkpoint[0], FINGERPRINT_BYTES), checkpoint[-1], checkpoint[-1])
    )


def _open_decompressed(file: BinaryIO) -> BinaryIO:
    file.seek(0)
    return gzip.open(file)


def _compute_fingerprint(file: BinaryIO, size: int) -> str:
    head_and_tail = _bytes_at(file, 0, min(size, FINGERPRINT_BYTES)) + _bytes_at(
        file, max(0, size - FINGERPRINT_BYTES), size
    )
    return hashlib.blake2b(head_and_tail, digest_size=12).hexdigest()


def _bytes_at(file: BinaryIO, start: int, end: int) -> bytes:
    file.seek(start)
    return file.read(end - start)
