"""UTC arithmetic and ISO 8601 parsing."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"T\d\d:\d\d(?::\d\d(?:\.\d+)?)?"
_UTC_OFFSET_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def epoch_micros(dt: datetime) -> int:
    """Convert ``dt`` to microseconds since the epoch. Naive datetimes are treated as UTC."""
    return to_micros(dt.replace(tzinfo=dt.tzinfo or UTC) - EPOCH)


def to_interval_string(duration: timedelta) -> str:
    """Format ``duration`` as an interval string for triggers, watermarks and time windows."""
    return f"{to_micros(duration)} microseconds"


def shift_timestamp(ts: Column | str, duration: timedelta) -> Column:
    """Return the timestamp exactly ``duration`` after ``ts``."""
    return F.timestamp_micros(F.unix_micros(ts) + to_micros(duration))


def floor_time(ts: Column | str, length: timedelta) -> Column:
    """Truncate ``ts`` to the start of its epoch-aligned time bucket of the given ``length``."""
    ts_micros = F.unix_micros(ts)
    return F.timestamp_micros(ts_micros - F.pmod(ts_micros, to_micros(length)))


def time_bucket_index(ts: Column | str, length: timedelta) -> Column:
    """Return the index of the epoch-aligned time bucket of the given ``length`` that contains ``ts``."""
    return F.call_function(
        "div", F.unix_micros(floor_time(ts, length)), F.lit(to_micros(length))
    )


def utc_day(ts: Column | str) -> Column:
    """Return the UTC date of ``ts``."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(ts) / DAY.total_seconds()).cast("int")
    )


def utc_text(ts: Column | str) -> Column:
    """Format ``ts`` in UTC as ``yyyy-MM-dd HH:mm:ss``, with fractional seconds if present."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), epoch).cast("string")


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of whole milliseconds from ``start`` to a later ``end``."""
    return F.call_function(
        "div", F.unix_micros(end) - F.unix_micros(start), F.lit(1000)
    )


def parse_iso_local_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 date or timestamp with no offset as UTC, truncated to microseconds; null if invalid."""
    local_ts = F.when(
        text.rlike(rf"\A{_DATE_PATTERN}(?:{_TIME_PATTERN})?\z"), text
    ).try_cast("timestamp_ntz")
    return F.concat(local_ts.cast("string"), F.lit("Z")).try_cast("timestamp")


def iso_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp using its offset, or as UTC if it has none; null if invalid."""
    with_seconds = F.regexp_replace(text, r"(T\d\d:\d\d)(?=[Z+-])", "$1:00")
    has_offset = text.rlike(rf"\A{_DATE_PATTERN}{_TIME_PATTERN}{_UTC_OFFSET_PATTERN}\z")
    return F.when(has_offset, with_seconds.try_cast("timestamp")).otherwise(
        parse_iso_local_timestamp(text)
    )
