"""Operations on the pool, which serves as both the export queue and the deduplication state."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollbook import codes
from tollbook.functions.records import is_exported, is_pending
from tollbook.functions.times import at


def pending(pool: DataFrame) -> DataFrame:
    """Return the rows that are pending export."""
    return pool.filter(is_pending())


def mark_exported(pool: DataFrame, condition: Column) -> DataFrame:
    """Flag the pending rows that match `condition` as exported."""
    export_flag = F.when(is_pending() & condition, codes.EXPORTED).otherwise(
        F.col("exp")
    )
    return pool.withColumn("exp", export_flag)


def retention_cut(as_of: datetime, retention_hours: int) -> datetime:
    """Return the retention cutoff: the earliest start time for which exported rows are kept."""
    return as_of - timedelta(hours=retention_hours)


def is_expired(cutoff: datetime) -> Column:
    """Check whether a row is exported and started before `cutoff`. Other rows never expire."""
    return is_exported() & (F.col("starttime") < at(cutoff))
