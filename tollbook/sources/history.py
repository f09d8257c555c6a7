"""A job source backed by stored call record history, partitioned by start date."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollbook.sources.store import Store
from tollbook.sources.tables import Period, Source, days_in_periods, started_in

HISTORY = "cdr_history"


class HistorySource(Source):
    """Source that reads call records from a store's history and other tables from a fallback."""

    def __init__(self, store: Store, fallback_source: Source) -> None:
        self.spark = store.spark
        self._store = store
        self._others = fallback_source

    def read(self, table: str) -> DataFrame:
        return self._store.read(HISTORY) if table == "cdr" else self._others.read(table)

    def read_records(self, periods: Sequence[Period]) -> DataFrame:
        """Read records that start in `periods`, listing and scanning only matching partitions."""
        days = {day.isoformat() for day in days_in_periods(periods)}
        return self._store.read(HISTORY, days.__contains__).filter(started_in(periods))


def history_partition() -> Column:
    """Return a record's partition key: its start date, or "unknown" if `starttime` is null."""
    return F.coalesce(F.to_date("starttime").cast("string"), F.lit("unknown"))
