"""Tests for tailing access logs while the proxy writes, rotates and compresses them. All log lines are synthetic."""

import gzip
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.building import list_day_partitions, collect_sorted_rows
from tests.crashing import crash_after_writes
from txnflow.cli import main
from txnflow.streaming.access_logs import (
    TAILED_REQUESTS,
    TAILED_MALFORMED_LINES,
    tail_access_logs,
)


def request(path: str, day: int = 10) -> str:
    return (
        f'192.0.2.1 - - [{day}/Mar/2025:00:30:00 +0100] "GET {path} HTTP/1.1" 200 5 "-" "-" "-"'
        " upstream: a:80, b:80 response_time: 1.0, 0.25\n"
    )


def test_loads_requests_exactly_once_across_log_compression_and_crash(
    spark, source, output
):
    active_log = Path(source.root, "proxy", "edge", "access.log")
    active_log.parent.mkdir(parents=True)
    initial_content = request("/same") * 2 + request("/half")
    active_log.write_text(initial_content[:-30])
    tail_access_logs(source, output)
    assert collect_sorted_rows(output.read(TAILED_REQUESTS), "path") == [("/same",)] * 2
    assert not output.has(TAILED_MALFORMED_LINES)

    active_log.write_text(f"{initial_content}junk\n")
    with crash_after_writes(1), pytest.raises(StreamingQueryException, match="Crash"):
        tail_access_logs(source, output)
    Path(f"{active_log}.1.gz").write_bytes(
        gzip.compress(f"{initial_content}junk\n{request('/packed')}".encode())
    )
    active_log.write_text(request("/next", day=11))
    for _ in range(2):
        main(
            [
                "run",
                "tail_access_logs",
                "--source",
                source.root,
                "--output",
                output.root,
            ],
            spark,
        )

    requests_df = output.read(TAILED_REQUESTS)
    paths = [
        path
        for *_, path in collect_sorted_rows(requests_df, *TAILED_REQUESTS.key, "path")
    ]
    assert paths == ["/same", "/same", "/half", "/packed", "/next"]
    assert set(
        collect_sorted_rows(requests_df, "upstream", "response_seconds", "tries")
    ) == {("b:80", 0.25, 2)}
    assert collect_sorted_rows(output.read(TAILED_MALFORMED_LINES)) == [
        ("proxy/edge/access.log", 1, 0, len(initial_content), "junk")
    ]
    assert list_day_partitions(output, TAILED_REQUESTS) == ["2025-03-09", "2025-03-10"]
