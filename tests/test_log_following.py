"""Tests for line-by-line shipping of raw log files as they grow and rotate. All log lines are synthetic."""

import gzip
import json
import random
import time
from datetime import timedelta
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from tests.building import at, list_day_partitions, collect_sorted_rows
from tests.crashing import Crash, crash_after_writes
from txnflow.sources import log_tail
from txnflow.streaming import log_following
from txnflow.streaming.log_following import (
    FOLLOWED_LINES,
    LIVE_PATTERN,
    TAILED_LINES,
    follow_log_files,
    tail_log_files,
)

parametrize_log_jobs = pytest.mark.parametrize(
    ("ship", "table"),
    [(tail_log_files, TAILED_LINES), (follow_log_files, FOLLOWED_LINES)],
    ids=["tail", "follow"],
)


@pytest.fixture
def live(source) -> Path:
    path = Path(source.root, "containers", "c 1", "c-json.log")
    path.parent.mkdir(parents=True)
    return path


def append(path: Path, text: str) -> None:
    with path.open("a") as file:
        file.write(text)


def rotate(active_log: Path) -> None:
    """Rotate the active log, keeping two rotated files as a container runtime would."""
    if Path(f"{active_log}.1").exists():
        Path(f"{active_log}.1").replace(f"{active_log}.2")
    active_log.rename(f"{active_log}.1")


def compress_log(path: Path) -> None:
    Path(f"{path}.gz").write_bytes(gzip.compress(path.read_bytes()))
    path.unlink()


def rotate_and_compress(active_log: Path) -> None:
    for index in range(len(list(active_log.parent.glob("*.gz"))), 0, -1):
        Path(f"{active_log}.{index}.gz").rename(f"{active_log}.{index + 1}.gz")
    compress_log(active_log.rename(f"{active_log}.1"))


def shipped(output, table=FOLLOWED_LINES) -> list[str]:
    return [
        message
        for *_, message in collect_sorted_rows(
            output.read_if_any(table), *table.key, "message"
        )
    ]


def read_split_lines(reader, splits) -> list[str]:
    return [
        line.decode()
        for split in splits
        for batch in reader.read(split)
        for line in batch["line"].to_pylist()
    ]


def round_trip_offset(offset: dict) -> dict:
    return json.loads(json.dumps(offset))


@parametrize_log_jobs
def test_rotation_does_not_drop_or_duplicate_lines(source, output, live, ship, table):
    ship(source, output)
    append(live, "same\n\nhal")
    ship(source, output)
    assert shipped(output, table) == ["same", ""]

    append(live, "f\n")
    rotate(live)
    append(live, "same\n\nhalf\n")
    with crash_after_writes(1), pytest.raises((Crash, StreamingQueryException)):
        ship(source, output)
    append(live, "after the crash\n")
    ship(source, output)
    assert shipped(output, table)[-1] == "after the crash"

    append(live, "unfinished")
    rotate(live)
    append(live, "unseen while live\n")
    rotate(live)
    append(live, json.dumps({"log": "dated\n", "time": at().isoformat()}) + "\n")
    for _ in range(2):
        ship(source, output, service_env="prod")
    post_crash_lines = ["after the crash", "unfinished", "unseen while live", "dated"]
    assert shipped(output, table) == [*["same", "", "half"] * 2, *post_crash_lines]
    tags = collect_sorted_rows(
        output.read(table).filter("parsed"),
        "container_id",
        "ts",
        "service_name",
        "service_env",
    )
    assert tags == [("c 1", at(), "backend", "prod")]
    assert list_day_partitions(output, table) == [
        "2025-03-10",
        "__HIVE_DEFAULT_PARTITION__",
    ]


@parametrize_log_jobs
def test_files_with_same_prefix_are_distinguished_after_oldest_is_deleted(
    source, output, live, ship, table
):
    append(Path(f"{live}.1"), "banner\na1\n")
    append(live, "banner\nb1\n")
    ship(source, output)
    append(live, "b2\n")
    live.replace(f"{live}.1")
    append(live, "banner\nc1\nc2\n")
    ship(source, output)
    Path(f"{live}.1").unlink()
    ship(source, output)
    assert shipped(output, table) == [
        "banner",
        "a1",
        "banner",
        "b1",
        "b2",
        "banner",
        "c1",
        "c2",
    ]


def test_poll_reads_only_new_bytes(source, live):
    append(live, "old line\n" * 500_000)
    reader = log_tail.LogReader(source.root, LIVE_PATTERN)
    start_offset = round_trip_offset(reader.latestOffset())
    with patch.object(log_tail, "_bytes_at", wraps=log_tail._bytes_at) as read_spy:
        assert (
            round_trip_offset(reader.latestOffset()) == start_offset
            and not read_spy.called
        )
        append(live, "new line\n")
        assert read_split_lines(
            reader,
            reader.partitions(start_offset, round_trip_offset(reader.latestOffset())),
        ) == ["new line"]
    assert (
        sum(call.args[2] - call.args[1] for call in read_spy.call_args_list)
        < 12 * log_tail.FINGERPRINT_BYTES
    )


@pytest.mark.parametrize("seed", range(20))
def test_reader_handles_appends_and_rotation_between_planning_and_reading(
    source, live, monkeypatch, seed
):
    monkeypatch.setattr(log_tail, "FINGERPRINT_BYTES", 16)
    rng = random.Random(seed)
    written_lines = []
    read_lines = []
    start_offset = {}

    def create_reader():
        return log_tail.LogReader(
            source.root, LIVE_PATTERN, split_bytes=rng.choice([1, 30, 1000])
        )

    def simulate_log_activity() -> None:
        if live.exists() and rng.random() < 0.3:
            rotate(live)
        lines = [] if live.exists() else ["a banner that is longer than a fingerprint"]
        lines += [
            f"{'é' * rng.randrange(20)} {len(written_lines)} {n}"
            for n in range(rng.randrange(not live.exists(), 4))
        ]
        append(live, "".join(f"{line}\n" for line in lines))
        written_lines.extend(lines)

    for _ in range(30):
        simulate_log_activity()
        end_offset = round_trip_offset(create_reader().latestOffset())
        splits = create_reader().partitions(start_offset, end_offset)
        if not any(split.file_no == 0 for split in splits):
            simulate_log_activity()
        read_lines = read_lines + read_split_lines(create_reader(), splits)
        start_offset = end_offset
    reader = create_reader()
    assert (
        read_lines
        + read_split_lines(
            reader,
            reader.partitions(start_offset, round_trip_offset(reader.latestOffset())),
        )
        == written_lines
    )


@pytest.mark.parametrize(
    "banner", ["short", "a banner that is longer than a fingerprint"]
)
@pytest.mark.parametrize("seed", range(15))
def test_reader_handles_log_compression_at_any_step(
    source, live, monkeypatch, seed, banner
):
    monkeypatch.setattr(log_tail, "FINGERPRINT_BYTES", 16)
    rng = random.Random(seed)
    written_lines = []
    read_lines = []
    start_offset = {}

    def create_reader():
        return log_tail.LogReader(
            source.root, LIVE_PATTERN, split_bytes=rng.choice([1, 30, 1000])
        )

    def simulate_log_activity() -> None:
        if live.exists() and rng.random() < 0.3:
            rotate_and_compress(live)
        lines = [] if live.exists() else [banner]
        lines += [
            f"{'é' * rng.randrange(20)} {len(written_lines)} {n}"
            for n in range(rng.randrange(3))
        ]
        append(live, "".join(f"{line}\n" for line in lines))
        written_lines.extend(lines)

    for _ in range(15):
        simulate_log_activity()
        end_offset = round_trip_offset(create_reader().latestOffset())
        simulate_log_activity()
        splits = create_reader().partitions(start_offset, end_offset)
        simulate_log_activity()
        read_lines = read_lines + read_split_lines(create_reader(), splits)
        start_offset = end_offset
    reader = create_reader()
    assert (
        read_lines
        + read_split_lines(
            reader,
            reader.partitions(start_offset, round_trip_offset(reader.latestOffset())),
        )
        == written_lines
    )


def test_planning_decompresses_only_fingerprint_bytes(source, live):
    append(live, "".join(f"old line {number}\n" for number in range(200_000)))
    reader = log_tail.LogReader(source.root, LIVE_PATTERN)
    initial_size = live.stat().st_size
    start_offset = round_trip_offset(reader.latestOffset())
    append(live, "last line")
    rotate_and_compress(live)
    with patch.object(log_tail, "_bytes_at", wraps=log_tail._bytes_at) as read_spy:
        (split,) = reader.partitions(
            start_offset, round_trip_offset(reader.latestOffset())
        )
    gzip_end_offsets = [
        call.args[2]
        for call in read_spy.call_args_list
        if isinstance(call.args[0], gzip.GzipFile)
    ]
    assert max(gzip_end_offsets) == log_tail.FINGERPRINT_BYTES
    (batch,) = reader.read(split)
    assert batch.select(["byte_offset", "line"]).to_pylist() == [
        {"byte_offset": initial_size, "line": b"last line"}
    ]


def test_in_progress_gzip_is_deferred_and_corrupt_gzip_is_reported(source, live):
    # The gzip file is intentionally truncated.
    append(Path(f"{live}.1"), "old\n")
    append(live, "new\n")
    Path(f"{live}.1.gz").write_bytes(gzip.compress(b"old\n")[:-12])
    strict_reader, lenient_reader = (
        log_tail.LogReader(source.root, LIVE_PATTERN, skip_lost)
        for skip_lost in (False, True)
    )
    assert read_split_lines(
        strict_reader,
        strict_reader.partitions({}, round_trip_offset(strict_reader.latestOffset())),
    ) == ["old", "new"]
    Path(f"{live}.1").unlink()
    splits = strict_reader.partitions(
        {}, round_trip_offset(strict_reader.latestOffset())
    )
    assert read_split_lines(lenient_reader, splits) == ["new"]
    with pytest.raises(OSError, match="damaged"):
        read_split_lines(strict_reader, splits)


def test_file_deleted_before_read_is_reported(source, live):
    append(live, "lost\n")
    strict_reader, lenient_reader = (
        log_tail.LogReader(source.root, LIVE_PATTERN, skip_lost)
        for skip_lost in (False, True)
    )
    splits = strict_reader.partitions(
        {}, round_trip_offset(strict_reader.latestOffset())
    )
    live.unlink()
    assert read_split_lines(lenient_reader, splits) == []
    with pytest.raises(FileNotFoundError, match="removed"):
        read_split_lines(strict_reader, splits)


def test_log_rotated_during_poll_is_deferred_to_next_poll(source, output, live):
    original_read = log_following._complete_lines

    def rotate_and_read(*args):
        rotate(live)
        append(live, "new\nnewer\n")
        return original_read(*args)

    append(live, "old\n")
    with patch.object(log_following, "_complete_lines", rotate_and_read):
        follow_log_files(source, output)
    assert shipped(output) == []
    query = follow_log_files(source, output, every=timedelta(seconds=1))
    deadline = time.monotonic() + 120
    while query.isActive and not query.lastProgress and time.monotonic() < deadline:
        time.sleep(0.2)
    query.stop()
    assert shipped(output) == ["old", "new", "newer"]
