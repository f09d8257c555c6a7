"""Predicates and expressions for call records, using the record tables' column names."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tollbook import codes
from tollbook.functions.times import SECONDS_PER_HOUR, at, seconds_between


def is_not_blank(col_name: str) -> Column:
    """Check whether a string column is neither null nor empty."""
    return F.col(col_name) != ""


def blank_to_null(text: Column) -> Column:
    """Convert empty strings to null, since the source database treats them as equivalent."""
    return F.nullif(text, F.lit(""))


def clamp_non_negative(value: Column) -> Column:
    """Replace null and negative values with 0."""
    return F.greatest(value, F.lit(0))


def sum_where(condition: Column, value: Column) -> Column:
    """Sum `value` over rows matching `condition`, counting all other rows as 0."""
    return F.sum(F.when(condition, value).otherwise(0))


def is_call() -> Column:
    """Check whether the record is a voice call."""
    return F.col("type") == codes.VOICE


def is_sms() -> Column:
    """Check whether the record is an SMS."""
    return F.col("type") == codes.SMS


def is_outgoing() -> Column:
    """Check whether the subscriber is the caller or sender."""
    return F.col("dir") == codes.OUTGOING


def is_incoming() -> Column:
    """Check whether the subscriber is the recipient."""
    return F.col("dir") == codes.INCOMING


def is_completed() -> Column:
    """Check whether the call was answered or the message was delivered."""
    return F.col("result") == codes.COMPLETED


def is_billable() -> Column:
    """Check whether the record is completed or comes from the always-billed handler."""
    return (F.col("handlerid") == codes.ALWAYS_BILLED_HANDLER) | is_completed()


def is_pending() -> Column:
    """Check whether a pool row is pending export."""
    return F.col("exp") == codes.PENDING


def is_exported() -> Column:
    """Check whether a pool row has been exported to a billing file."""
    return F.col("exp") == codes.EXPORTED


def is_empty_sms() -> Column:
    """Check whether a raw SMS is known to have no segments, and so produces no billing lines."""
    return F.coalesce(is_sms() & (F.col("duration") <= F.col("waitdur")), F.lit(False))


def started_within(start: datetime, end: datetime) -> Column:
    """Check whether the record's start time is in the half-open interval (start, end]."""
    return (F.col("starttime") > at(start)) & (F.col("starttime") <= at(end))


def arrival_delay() -> Column:
    """Return seconds from a raw record's start to its load; negative if its clock runs ahead."""
    return seconds_between(F.col("starttime"), F.col("loaded_at"))


def is_timely(lookback_hours: int) -> Column:
    """Check whether a raw record is within the lookback window at load time."""
    return (F.col("starttime") <= F.col("loaded_at")) & (
        arrival_delay() < lookback_hours * SECONDS_PER_HOUR
    )


def net_duration() -> Column:
    """Return a raw record's duration minus wait time in seconds, or an SMS's segment count."""
    return F.col("duration") - F.col("waitdur")


def service_tag() -> Column:
    """Return the quota group of a raw SMS or the name of a service; null for other records."""
    return F.when(F.col("type").isin(codes.SERVICE, codes.SMS), F.col("tag2"))


def contract_region(contract: Column) -> Column:
    """Extract the region code from the second and third characters of a contract number."""
    return blank_to_null(F.substring(contract, 2, 2))


def extract_endpoints(log: Column) -> dict[str, Column]:
    """Extract the address and port of a log's first source and destination; null if absent."""
    patterns = {
        "src": codes.SOURCE_ENDPOINT_PATTERN,
        "dst": codes.DESTINATION_ENDPOINT_PATTERN,
    }
    return {
        f"{side}_{field}": blank_to_null(F.regexp_extract(log, pattern, group_index))
        for side, pattern in patterns.items()
        for group_index, field in enumerate(("ip", "port"), start=1)
    }


def line_count() -> Column:
    """Return a pool row's billing line count: one per segment for an SMS, otherwise one."""
    return F.when(is_sms(), clamp_non_negative(F.col("duration"))).otherwise(1)
