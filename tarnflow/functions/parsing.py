"""Strict parsers for hand-entered or externally generated strings. Malformed input returns null.

Spark's casts are too permissive (``12d`` parses as a number, ``36526`` as a year), so each parser
first validates the format of the entire string.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarnflow.functions.measures import finite

_INTEGER_PATTERN = r"[+-]?\d+"
_DECIMAL_PATTERN = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?"
_ISO_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:\d\d"
_MONTH_DAY_YEAR_PATTERN = r"(\d\d?)/(\d\d?)/((?!0000)\d{4})"


def _full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def _parse_utc_timestamp(text: Column) -> Column:
    return F.concat(text, F.lit("Z")).try_cast("timestamp")


def text_or_null(text: Column) -> Column:
    """Return the text unchanged, or null if it is empty."""
    return F.when(text != "", text)


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer."""
    return F.when(_full_match(text, _INTEGER_PATTERN), text.try_cast("bigint"))


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal number, with optional sign and exponent, as a double."""
    return F.when(_full_match(text, _DECIMAL_PATTERN), finite(text.try_cast("double")))


def parse_flag(text: Column) -> Column:
    """Parse ``TRUE`` or ``FALSE`` as a boolean."""
    return F.when(text.isin("TRUE", "FALSE"), text == "TRUE")


def parse_iso_date(text: Column) -> Column:
    """Parse ``yyyy-MM-dd`` with optional ``HH:mm:ss`` as a UTC timestamp."""
    midnight = F.concat(text, F.lit(" 00:00:00"))
    timestamp_str = F.when(_full_match(text, _ISO_DATE_PATTERN), midnight).when(
        _full_match(text, f"{_ISO_DATE_PATTERN} {_TIME_PATTERN}"), text
    )
    return _parse_utc_timestamp(timestamp_str)


def parse_sheet_date(text: Column) -> Column:
    """Parse ``M/d/yyyy`` or any format accepted by ``parse_iso_date`` as a UTC timestamp."""
    timestamp_str = F.regexp_replace(text, _MONTH_DAY_YEAR_PATTERN, "$3-$1-$2 00:00:00")
    return F.coalesce(
        parse_iso_date(text),
        F.when(
            _full_match(text, _MONTH_DAY_YEAR_PATTERN),
            _parse_utc_timestamp(timestamp_str),
        ),
    )


def parse_message_time(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` as UTC, allowing a ``T`` separator and fractional seconds."""
    return F.when(
        _full_match(text, rf"{_ISO_DATE_PATTERN}[ T]{_TIME_PATTERN}(?:\.\d+)?"),
        _parse_utc_timestamp(text),
    )
