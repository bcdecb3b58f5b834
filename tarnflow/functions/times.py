"""UTC date and time helpers that are independent of the session time zone."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_MICROS = 60 * 1_000_000
HOUR_MICROS = 60 * MINUTE_MICROS
DAY_MICROS = 24 * HOUR_MICROS
_DAY_SECONDS = 24 * 60 * 60
_FIRST_MONDAY_MICROS = 4 * DAY_MICROS


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    if dt.tzinfo is None:
        return dt.replace(tzinfo=timezone.utc)
    return dt.astimezone(timezone.utc)


def utc_now() -> datetime:
    """Return the current time in UTC."""
    return datetime.now(timezone.utc)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for watermarks and triggers."""
    return f"{duration // timedelta(milliseconds=1)} milliseconds"


def timestamp_lit(dt: datetime) -> Column:
    """Convert a datetime to a timestamp literal."""
    return F.lit(as_utc(dt))


def add_micros(time: Column | str, micros: Column | int) -> Column:
    """Add microseconds to a timestamp."""
    return F.timestamp_micros(F.unix_micros(time) + micros)


def _period_start(
    time: Column | str, period_micros: int, origin_micros: int = 0
) -> Column:
    return add_micros(
        time, -F.pmod(F.unix_micros(time) - origin_micros, F.lit(period_micros))
    )


def hour_start(time: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return _period_start(time, HOUR_MICROS)


def day_start(time: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC day."""
    return _period_start(time, DAY_MICROS)


def week_start(time: Column | str) -> Column:
    """Truncate a timestamp to the start of its week (Monday 00:00 UTC)."""
    return _period_start(time, 7 * DAY_MICROS, _FIRST_MONDAY_MICROS)


def utc_date(time: Column | str) -> Column:
    """Extract the UTC date from a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(time) / _DAY_SECONDS).cast("int")
    )


def utc_year(time: Column | str) -> Column:
    """Extract the UTC calendar year from a timestamp."""
    return F.year(utc_date(time))


def format_utc(time: Column | str, separator: str = " ") -> Column:
    """Format a timestamp in UTC as ``yyyy-MM-dd<separator>HH:mm:ss``."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    utc_ntz = epoch + F.unix_seconds(time) * F.expr("INTERVAL 1 SECOND")
    return F.replace(utc_ntz.cast("string"), F.lit(" "), F.lit(separator))
