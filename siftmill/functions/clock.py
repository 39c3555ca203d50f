"""UTC day, week and epoch-aligned window expressions, independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 60 * SECONDS_PER_MINUTE
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
MICROS_PER_SECOND = 1_000_000


def period_index(timestamp: Column, period_seconds: int) -> Column:
    """Return the number of complete periods between the Unix epoch and ``timestamp``."""
    return F.floor(F.unix_seconds(timestamp) / period_seconds)


def period_start(timestamp: Column, period_seconds: int) -> Column:
    """Truncate ``timestamp`` to the start of its epoch-aligned period."""
    return F.timestamp_seconds(period_index(timestamp, period_seconds) * period_seconds)


def utc_day(timestamp: Column) -> Column:
    return F.date_from_unix_date(period_index(timestamp, SECONDS_PER_DAY).cast("int"))


def utc_week_start(timestamp: Column) -> Column:
    """Return the Monday of the UTC week containing ``timestamp``."""
    return F.trunc(utc_day(timestamp), "week")


def timestamp_literal(iso_string: str) -> Column:
    """Convert an ISO date or datetime string to a timestamp literal, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(iso_string)
    return F.lit(parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC))
