"""Arithmetic on local timestamps (TIMESTAMP_NTZ).

Record timestamps have no time zone. Spark's formatting and truncation functions convert them via
the session time zone, which shifts values in a DST gap, so these helpers avoid those functions.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3_600

_EPOCH = datetime(1970, 1, 1)


def at(timestamp: datetime) -> Column:
    """Convert a local datetime to a TIMESTAMP_NTZ literal."""
    return F.lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds from `start` to `end`."""
    return (end - start).cast("bigint")


def plus_seconds(time: Column, seconds: Column | int) -> Column:
    """Add seconds to a local timestamp."""
    return time + F.lit(seconds).cast("interval second")


def to_seconds(time: Column) -> Column:
    """Convert a local timestamp to epoch seconds without time zone conversion."""
    return seconds_between(at(_EPOCH), time)


def from_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a local timestamp; the inverse of `to_seconds`."""
    return plus_seconds(at(_EPOCH), seconds)


def floor_to(seconds: Column, step: int) -> Column:
    """Round `seconds` down to a multiple of `step`."""
    return seconds - F.pmod(seconds, F.lit(step))


def ceil_to(seconds: Column, step: int) -> Column:
    """Round `seconds` up to a multiple of `step`."""
    return seconds + F.pmod(-seconds, F.lit(step))


def hour_start(time: Column) -> Column:
    """Truncate a local timestamp to the hour."""
    return from_seconds(floor_to(to_seconds(time), SECONDS_PER_HOUR))


def to_event_time(time: Column) -> Column:
    """Interpret a local timestamp as UTC, as watermarks and streaming windows need an instant."""
    return F.timestamp_seconds(to_seconds(time))


def from_event_time(event_time: Column) -> Column:
    """Convert an event time to a local timestamp; the inverse of `to_event_time`."""
    return from_seconds(F.unix_seconds(event_time))


def to_digits(time: Column) -> Column:
    """Format a local timestamp as yyyyMMddHHmmss."""
    date_part = F.year(time).cast("bigint") * 10_000 + F.month(time) * 100 + F.day(time)
    time_part = F.hour(time) * 10_000 + F.minute(time) * 100 + F.second(time)
    return F.lpad((date_part * 1_000_000 + time_part).cast("string"), 14, "0")


def from_digits(text: Column) -> Column:
    """Parse yyyyMMddHHmmss into a local timestamp; null if invalid or before 1900."""
    spans = ((1, 4), (5, 2), (7, 2), (9, 2), (11, 2), (13, 2))
    parts = [
        F.substring(text, start, length).try_cast("int") for start, length in spans
    ]
    is_well_formed = text.rlike(r"\A[0-9]{12}[0-5][0-9]\z") & (text >= "1900")
    return F.when(is_well_formed, F.try_make_timestamp_ntz(*parts))
