"""Time arithmetic on integer epoch seconds, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 3600
DAY = 86400

# The first second of year 1 and the last second of year 9999.
MIN_EPOCH_SECOND = -62135596800
MAX_EPOCH_SECOND = 253402300799

# Sorts before any valid time, in seconds or microseconds, with headroom to avoid overflow.
MIN_TIME_SENTINEL = -(2**62)


def floor_to(seconds: Column | str, length: Column | int) -> Column:
    """Round down (toward negative infinity) to a multiple of ``length``."""
    seconds = F.col(seconds) if isinstance(seconds, str) else seconds
    return seconds - F.pmod(seconds, length)


def slot_start(timestamp: Column | str, length: int) -> Column:
    """Return the start of a timestamp's ``length``-second tumbling window, in epoch seconds."""
    return floor_to(F.unix_seconds(timestamp), length)


def slot_end(timestamp: Column | str, length: int) -> Column:
    """Return the exclusive end of a timestamp's tumbling window, in epoch seconds."""
    return slot_start(timestamp, length) + length


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(slot_start(timestamp, HOUR))


def utc_date(timestamp: Column | str) -> Column:
    """Return a timestamp's UTC date."""
    return F.date_from_unix_date((slot_start(timestamp, DAY) / DAY).cast("int"))


def checked_timestamp(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp, or null if outside the years 1 to 9999."""
    return F.when(
        seconds.between(MIN_EPOCH_SECOND, MAX_EPOCH_SECOND),
        F.timestamp_seconds(seconds),
    )
