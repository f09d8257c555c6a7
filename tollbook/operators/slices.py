"""Split the lookback window into end-inclusive hourly slices. Slice 0 is the most recent."""

from collections.abc import Iterable
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollbook.functions.records import started_within
from tollbook.functions.times import SECONDS_PER_HOUR, at, plus_seconds, seconds_between
from tollbook.sources.tables import Period, Source


def in_lookback(as_of: datetime, hours: int) -> Column:
    """Return whether a record starts within the lookback window."""
    return started_within(as_of - timedelta(hours=hours), as_of)


def slice_periods(as_of: datetime, slices: Iterable[int]) -> list[Period]:
    """Return the start and end time of each given slice."""
    return [
        (as_of - timedelta(hours=n + 1), as_of - timedelta(hours=n)) for n in slices
    ]


def read_lookback(source: Source, as_of: datetime, hours: int) -> DataFrame:
    """Read the raw records in the lookback window, letting the source skip all others."""
    return source.read_records(slice_periods(as_of, range(hours)))


def slice_number(as_of: datetime) -> Column:
    """Return the slice number of a record that starts within the lookback window."""
    return F.floor(
        seconds_between(F.col("starttime"), at(as_of)) / SECONDS_PER_HOUR
    ).cast("int")


def count_by_slice(
    records: DataFrame, as_of: datetime, hours: int, **conditions: Column
) -> DataFrame:
    """Return each slice's bounds and record count per condition, including empty slices."""
    flags = records.filter(in_lookback(as_of, hours)).select(
        slice_number(as_of).alias("slice_no"),
        *(condition.alias(name) for name, condition in conditions.items()),
    )
    all_slices = records.sparkSession.range(hours, numPartitions=1).select(
        F.col("id").cast("int").alias("slice_no")
    )
    slice_end = plus_seconds(at(as_of), -SECONDS_PER_HOUR * F.col("slice_no"))
    return (
        flags.unionByName(all_slices, allowMissingColumns=True)
        .groupBy("slice_no")
        .agg(*(F.count_if(name).alias(name) for name in conditions))
        .select(
            "slice_no",
            plus_seconds(slice_end, -SECONDS_PER_HOUR).alias("slice_start"),
            slice_end.alias("slice_end"),
            *conditions,
        )
    )
