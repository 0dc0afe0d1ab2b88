"""Column expressions for event times and hourly and daily buckets.

All calculations use epoch arithmetic, so results are in UTC regardless of the session time zone.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_MS = 3_600_000
DAY_MS = 24 * HOUR_MS

# Placeholder UTC timestamp stored when the posting time is unknown.
UNKNOWN_TIME = "1970-01-01 00:00:01"


def epoch_ms(timestamp_ms: Column | str) -> Column:
    """Parse a string of 1 to 13 ASCII digits as epoch milliseconds. Return null for any other input."""
    text = F.col(timestamp_ms) if isinstance(timestamp_ms, str) else timestamp_ms
    return F.when(text.rlike(r"\A\d{1,13}\z"), text.cast("long"))


def floor_to(value: Column, step: int) -> Column:
    """Round the integer ``value`` down to a multiple of ``step``."""
    return value - F.pmod(value, F.lit(step))


def event_time(timestamp_ms: Column) -> Column:
    """Convert epoch milliseconds to a timestamp truncated to the second."""
    return F.timestamp_millis(floor_to(timestamp_ms, 1000))


def hour_key(timestamp: Column | str) -> Column:
    """Return the start of the timestamp's hour in epoch milliseconds."""
    return floor_to(F.unix_millis(timestamp), HOUR_MS)


def epoch_ms_to_date(timestamp_ms: Column) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return F.date_from_unix_date(F.floor(timestamp_ms / DAY_MS).cast("int"))


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return epoch_ms_to_date(F.unix_millis(timestamp))


def start_of_day(day: date) -> Column:
    """Return the timestamp for midnight UTC at the start of the given date."""
    return F.expr(f"TIMESTAMP_LTZ '{day.isoformat()} 00:00:00Z'")


def slot_end(timestamp: Column | str, window_seconds: int) -> Column:
    """Return the end of the epoch-aligned tumbling window that contains the timestamp."""
    return F.timestamp_seconds(
        floor_to(F.unix_seconds(timestamp), window_seconds) + window_seconds
    )


def unknown_time() -> Column:
    """Return the placeholder timestamp for a missing posting time."""
    return F.expr(f"TIMESTAMP_LTZ '{UNKNOWN_TIME}Z'")


def has_known_time() -> Column:
    """Check whether ``status_time`` is a real posting time rather than the placeholder."""
    return F.col("status_time") != unknown_time()
