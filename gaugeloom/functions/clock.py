"""UTC timestamp arithmetic with microsecond precision, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Patterns for an ISO 8601 local timestamp and its optional time zone suffix.
_LOCAL_TIME_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?"
_TIMEZONE_PATTERN = r"(Z|[+-]\d\d(:?\d\d)?)"


def floor_div(dividend: Column, divisor: int) -> Column:
    """Return the integer quotient, rounded towards negative infinity."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def period_index(ts: Column | str, seconds: int) -> Column:
    """Return the index, counted from the epoch, of the ``seconds``-long time bucket containing ``ts``."""
    return floor_div(F.unix_micros(ts), seconds * MICROS_PER_SECOND)


def period_start(ts: Column | str, seconds: int) -> Column:
    """Return the start of the ``seconds``-long time bucket containing ``ts``."""
    return F.timestamp_seconds(period_index(ts, seconds) * seconds)


def utc_day(ts: Column | str) -> Column:
    """Return the UTC date of ``ts``."""
    return F.date_from_unix_date(period_index(ts, DAY).cast("int"))


def add_seconds(ts: Column | str, seconds: int) -> Column:
    """Shift ``ts`` by a number of elapsed seconds, which may be negative."""
    return F.timestamp_micros(F.unix_micros(ts) + seconds * MICROS_PER_SECOND)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in whole microseconds."""
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in fractional seconds."""
    return micros_between(start, end) / MICROS_PER_SECOND


def format_time(ts: Column | str) -> Column:
    """Format ``ts`` as a sensor timestamp, e.g. ``2025-01-31T23:59:58Z``, truncating fractional seconds."""
    ts_ntz = F.timestamp_add(
        "SECOND", period_index(ts, 1), F.lit("1970-01-01").cast("timestamp_ntz")
    )
    return F.concat(
        F.replace(ts_ntz.cast("string"), F.lit(" "), F.lit("T")), F.lit("Z")
    )


def parse_time(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, defaulting to UTC if it has no time zone. Invalid input yields null."""
    zoned = F.when(text.rlike(rf"{_LOCAL_TIME_PATTERN}{_TIMEZONE_PATTERN}\z"), text)
    return zoned.when(
        text.rlike(rf"{_LOCAL_TIME_PATTERN}\z"), F.concat(text, F.lit("Z"))
    ).try_cast("timestamp")
