"""Numeric parsing for string columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_PATTERN = r"[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?"
_PADDING_PATTERN = r"[\x00-\x20]*+"


def decimal_number(text: Column) -> Column:
    """Parse a decimal string as a double, ignoring surrounding whitespace. ``NaN`` and ``12abc`` return null."""
    return F.when(
        text.rlike(rf"\A{_PADDING_PATTERN}{_DECIMAL_PATTERN}{_PADDING_PATTERN}\z"),
        text.try_cast("double"),
    )


def leading_number(text: Column) -> Column:
    """Parse the decimal number at the start of ``text``, defaulting to 0. Null input returns null."""
    number = F.regexp_substr(
        text, F.lit(rf"\A{_PADDING_PATTERN}{_DECIMAL_PATTERN}")
    ).try_cast("double")
    return F.when(text.isNotNull(), F.coalesce(number, F.lit(0.0)))


def whole_number(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a long, ignoring surrounding whitespace. Overflow returns null."""
    return F.when(
        text.rlike(rf"\A{_PADDING_PATTERN}[+-]?\d++{_PADDING_PATTERN}\z"),
        text.try_cast("bigint"),
    )
