"""Time range filters for partition pruning and row group skipping."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnflow.functions.times import DAY, EPOCH, epoch_micros, to_micros, utc_day
from txnflow.sources.table import DAY_PARTITION_COLUMN

MAX_RANGES = 16
# Exceeds any table's history; used for open-ended periods.
FOREVER = timedelta(days=10_000 * 366)


@dataclass(frozen=True)
class Period:
    """Inclusive time ranges in epoch microseconds. If ``undated`` is set, null timestamps are included too."""

    ranges: tuple[tuple[int, int], ...]
    undated: bool = False

    @classmethod
    def between(cls, start: datetime, end: datetime) -> Period:
        """Return the period from ``start`` to ``end``. Naive datetimes are treated as UTC."""
        return cls(((epoch_micros(start), epoch_micros(end)),))

    @classmethod
    def of(cls, df: DataFrame, time: str) -> Period:
        """Return a period covering ``df``, with one range for each of its latest days and one for all older days.

        A very late-arriving row thus adds its own range instead of forcing a scan of everything since.
        """
        time_micros = F.unix_micros(time)
        daily_bounds = (
            df.groupBy(utc_day(time))
            .agg(F.min(time_micros), F.max(time_micros))
            .collect()
        )
        ranges = sorted(
            (start, end) for _, start, end in daily_bounds if start is not None
        )
        older = ranges[:-MAX_RANGES]
        recent = ranges[-MAX_RANGES:]
        merged_older = [(older[0][0], older[-1][1])] if older else []
        return cls(
            tuple(merged_older + recent), undated=len(ranges) < len(daily_bounds)
        )

    @classmethod
    def of_folders(cls, partition_names: Iterable[str]) -> Period:
        """Return a period covering the given day partitions in full."""
        days = set(map(_parse_epoch_day, partition_names))
        starts = (day * to_micros(DAY) for day in sorted(days - {None}))
        return cls(
            tuple((start, start + to_micros(DAY) - 1) for start in starts),
            undated=None in days,
        )

    @classmethod
    def newest(cls, df: DataFrame, time: str, span: timedelta) -> Period:
        """Return the period of length ``span`` ending at the latest timestamp in ``df``."""
        max_micros = df.agg(F.unix_micros(F.max(time))).first()[0]
        return cls(
            () if max_micros is None else ((max_micros - to_micros(span), max_micros),)
        )

    def widened(
        self, before: timedelta = timedelta(), after: timedelta = timedelta()
    ) -> Period:
        ranges = tuple(
            (start - to_micros(before), end + to_micros(after))
            for start, end in self.ranges
        )
        return Period(ranges, self.undated)

    def holds(self, time: str) -> Column:
        """Return a predicate that is true where the column ``time`` falls within the period."""
        predicates = [
            F.col(time).between(*(F.timestamp_micros(F.lit(bound)) for bound in bounds))
            for bounds in self.ranges
        ]
        return _any_of([F.isnull(time) if self.undated else F.lit(False), *predicates])

    def touches_folder(self, name: str) -> bool:
        """Return whether a partition may overlap the period. Always true if ``name`` has no parsable day."""
        day = _parse_epoch_day(name)
        return day is None or any(
            start // to_micros(DAY) <= day <= end // to_micros(DAY)
            for start, end in self.ranges
        )


def _parse_epoch_day(folder: str) -> int | None:
    try:
        return (
            date.fromisoformat(folder.partition(f"{DAY_PARTITION_COLUMN}=")[2])
            - EPOCH.date()
        ).days
    except ValueError:
        return None


def _any_of(conditions: list[Column]) -> Column:
    """Combine ``conditions`` in a balanced OR tree, which keeps the expression shallow for any number of days."""
    mid = len(conditions) // 2
    return (
        _any_of(conditions[:mid]) | _any_of(conditions[mid:]) if mid else conditions[0]
    )
