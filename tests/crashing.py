"""Fault injection for simulating a job crash between writes."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

from txnflow.sources import parquet


class Crash(Exception):
    pass


@contextmanager
def crash_after_writes(writes: int) -> Iterator[None]:
    """Raise ``Crash`` right after ``writes`` table writes commit their files. Later writes fail without committing."""
    add_files = parquet.add_files
    write_counter = count(1)

    def add_files_or_crash(*args: object) -> None:
        write_number = next(write_counter)
        if write_number <= writes:
            add_files(*args)
        if write_number >= writes:
            raise Crash

    with patch.object(parquet, "add_files", add_files_or_crash):
        yield
