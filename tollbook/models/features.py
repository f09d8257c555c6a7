"""Per-phone traffic features shared by several models."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tollbook.functions.records import is_outgoing, is_sms

_NIGHT_END_HOUR = 6


def share_of(condition: Column) -> Column:
    """Return the fraction of a group's records that match a condition, treating null as false."""
    return F.count_if(condition) / F.count("*")


def usage_aggregates() -> list[Column]:
    """Return aggregates for a phone's record count and its SMS, outgoing and night-time shares."""
    return [
        F.count("*").alias("records"),
        share_of(is_sms()).alias("sms_share"),
        share_of(is_outgoing()).alias("out_share"),
        share_of(F.hour("starttime") < _NIGHT_END_HOUR).alias("night_share"),
    ]
