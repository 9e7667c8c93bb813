"""Timestamp parsing and conversion. All expressions are independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    lit,
    timestamp_add,
    timestamp_millis,
    trunc,
    unix_micros,
    unix_millis,
    when,
)

# ISO 8601 with seconds, at most six fractional digits and an explicit offset.
_ISO_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)\z"
)
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, returning null for other formats and invalid dates.

    A plain cast would also accept a bare date, a timestamp without an offset or just a year.
    """
    return when(text.rlike(_ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def truncate_to_millis(instant: Column) -> Column:
    """Truncate a timestamp to millisecond precision, never rounding up."""
    return timestamp_millis(unix_millis(instant))


def to_utc_time(instant: Column) -> Column:
    """Convert a timestamp to a ``TIMESTAMP_NTZ`` in UTC."""
    return timestamp_add("MICROSECOND", unix_micros(instant), expr(_EPOCH))


def from_utc_time(utc_time: Column) -> Column:
    """Convert a ``TIMESTAMP_NTZ`` in UTC to a timestamp."""
    return (utc_time - expr(_EPOCH)).cast("decimal(20,6)").cast("timestamp")


def utc_date(instant: Column) -> Column:
    """Return the UTC date of ``instant``."""
    return to_utc_time(instant).cast("date")


def quarter_start(date: Column) -> Column:
    """Return the first day of the calendar quarter containing ``date``."""
    return trunc(date, "quarter")


def format_utc_timestamp(timestamp: datetime) -> str:
    """Format a datetime as an ISO 8601 string in UTC. Naive datetimes are rejected to avoid guessing a zone."""
    if timestamp.utcoffset() is None:
        raise ValueError(f"the clock must carry a time zone: {timestamp.isoformat()}")
    return timestamp.astimezone(UTC).isoformat()


def to_timestamp_literal(timestamp: datetime) -> Column:
    """Convert a timezone-aware datetime to a timestamp literal."""
    return lit(format_utc_timestamp(timestamp)).cast("timestamp")
