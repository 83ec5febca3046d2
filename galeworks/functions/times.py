"""Strict timestamp parsing and UTC arithmetic, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    date_from_unix_date,
    expr,
    floor,
    length,
    lit,
    lpad,
    pmod,
    substring,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    translate,
    unix_micros,
    unix_seconds,
    when,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_MICROS_PER_SECOND = 1_000_000
_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:\d\d"
_OFFSET_PATTERN = r"(?:Z|[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00))"
_SECONDS_END = len("yyyy-MM-ddTHH:mm:ss")
_FRACTION_END = len("yyyy-MM-ddTHH:mm:ss.SSSSSS")
_EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def _null_unless_matches(text: Column | str, pattern: str) -> Column:
    """Return ``text`` if it fully matches ``pattern``, otherwise null.

    A cast alone is too lenient: it also accepts formats such as date-only strings.
    """
    text = col(text) if isinstance(text, str) else text
    return when(text.rlike(rf"\A{pattern}\z"), text)


def instant(text: Column | str) -> Column:
    """Parse yyyy-MM-ddTHH:mm:ss followed by Z, +hh:mm or -hh:mm; return null for anything else."""
    return _null_unless_matches(
        text, f"{_DATE_PATTERN}T{_TIME_PATTERN}{_OFFSET_PATTERN}"
    ).try_cast("timestamp")


def timestamp_literal(text: str) -> Column:
    """A constant instant, such as ``2024-01-15T12:00:00Z``."""
    return lit(text).cast("timestamp")


def wall_clock_as_utc(text: Column | str) -> Column:
    """Parse like :func:`instant`, but discard the offset and treat the local time as UTC."""
    local_time = substring(
        _null_unless_matches(text, f"{_DATE_PATTERN}T{_TIME_PATTERN}{_OFFSET_PATTERN}"),
        1,
        _SECONDS_END,
    )
    return concat(local_time, lit("Z")).try_cast("timestamp")


def fetch_instant(text: Column | str) -> Column:
    """Parse a ``fetched_at`` string with optional microseconds and offset (UTC by default)."""
    valid_text = _null_unless_matches(
        text, rf"{_DATE_PATTERN}T{_TIME_PATTERN}(?:\.\d{{6}})?{_OFFSET_PATTERN}?"
    )
    zone_suffix = when(length(text).isin(_SECONDS_END, _FRACTION_END), "Z").otherwise(
        ""
    )
    return concat(valid_text, zone_suffix).try_cast("timestamp")


def fetch_text(time: Column | str) -> Column:
    """Format ``time`` as yyyy-MM-ddTHH:mm:ss.SSSSSS in UTC, without a zone suffix."""
    datetime_text = substring(utc_clock(time).cast("string"), 1, _SECONDS_END)
    fraction = lpad(pmod(unix_micros(time), _MICROS_PER_SECOND).cast("string"), 6, "0")
    return concat(translate(datetime_text, " ", "T"), lit("."), fraction)


def parse_database_timestamp(text: Column | str) -> Column:
    """Parse yyyy-MM-dd HH:mm:ss as UTC; return null for anything else."""
    return concat(
        _null_unless_matches(text, f"{_DATE_PATTERN} {_TIME_PATTERN}"), lit("Z")
    ).try_cast("timestamp")


def utc_clock(time: Column | str) -> Column:
    """Convert ``time`` to a TIMESTAMP_NTZ in UTC."""
    return timestamp_add("MICROSECOND", unix_micros(time), expr(_EPOCH_NTZ))


def from_utc_clock(time_ntz: Column | str) -> Column:
    """Convert a TIMESTAMP_NTZ in UTC to a timestamp; the inverse of :func:`utc_clock`."""
    time_ntz = col(time_ntz) if isinstance(time_ntz, str) else time_ntz
    return concat(time_ntz.cast("string"), lit("Z")).cast("timestamp")


def time_bucket(time: Column | str, seconds: int) -> Column:
    """Return the index of the epoch-aligned bucket of length ``seconds`` that contains ``time``."""
    return floor(unix_seconds(time) / seconds)


def time_bucket_start(time: Column | str, seconds: int) -> Column:
    """Truncate ``time`` to the start of its bucket."""
    return timestamp_seconds(time_bucket(time, seconds) * seconds)


def utc_day(time: Column | str) -> Column:
    """Return the UTC date of ``time``."""
    return date_from_unix_date(time_bucket(time, DAY).cast("int"))


def add_seconds(time: Column | str, seconds: int) -> Column:
    """Add ``seconds``, which may be negative, to ``time``."""
    return timestamp_micros(unix_micros(time) + seconds * _MICROS_PER_SECOND)


def elapsed_time(
    start: Column | str, end: Column | str, unit_seconds: int = 1
) -> Column:
    """Return ``end - start`` in units of ``unit_seconds``; may be fractional or negative."""
    return (unix_micros(end) - unix_micros(start)) / (unit_seconds * _MICROS_PER_SECOND)
