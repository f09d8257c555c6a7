"""Read the input tables with their declared schemas from Parquet files or a JDBC database."""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tollbook.functions.records import started_within
from tollbook.functions.times import at
from tollbook.schemas import TABLES, to_ddl
from tollbook.sources.location import Location
from tollbook.sources.scratch import materialize

Period = tuple[datetime, datetime]

# Billing does not require the arrival time, so `read_records` returns null if the column is missing.
_ARRIVAL_COLUMN = "loaded_at"
# Optional partition column for call records: the date of `starttime`.
_DAY_COLUMN = "start_day"


class MissingColumnError(ValueError):
    """A table is missing a declared column, which would otherwise be read as all nulls."""


class Source(ABC):
    """A data source that provides the input tables named in `schemas.TABLES`."""

    spark: SparkSession

    @abstractmethod
    def read(self, table: str) -> DataFrame:
        """Read all rows of a table."""

    def read_all(self, *tables: str) -> list[DataFrame]:
        """Read multiple tables in the given order."""
        return [self.read(table) for table in tables]

    def read_records(self, periods: Sequence[Period]) -> DataFrame:
        """Read the call records that start within the contiguous `(start, end]` periods."""
        return self.read("cdr").filter(started_in(periods))


class ParquetSource(Source):
    """A source backed by a folder with one `NAME.parquet` file or directory per table.

    If the call records are partitioned as `start_day=DATE`, a job lists and reads only the
    partitions it needs, regardless of how much history is stored.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self._columns: dict[str, list[str]] = {}

    def read(self, table: str) -> DataFrame:
        return self._load(table)

    def read_records(self, periods: Sequence[Period]) -> DataFrame:
        folder = Location(self.spark, self._path("cdr"))
        if not next(folder.children(), folder).name.startswith(f"{_DAY_COLUMN}="):
            return self._load("cdr", _ARRIVAL_COLUMN).filter(started_in(periods))
        days = days_in_periods(periods)
        partitions = [folder / f"{_DAY_COLUMN}={day}" for day in days]
        # If none of these partitions exists, use any other for the schema; the filter prunes it.
        paths = [partition.path for partition in partitions if partition.exists()] or [
            next(folder.children()).path
        ]
        reader = self.spark.read.option("basePath", folder.path)
        _require_columns("cdr", [*reader.parquet(paths[0]).columns, _ARRIVAL_COLUMN])
        records_df = reader.schema(
            to_ddl(TABLES["cdr"] | {_DAY_COLUMN: "date"})
        ).parquet(*paths)
        partition_filter = F.col(_DAY_COLUMN).between(days[0], days[-1])
        return records_df.filter(partition_filter & started_in(periods)).drop(
            _DAY_COLUMN
        )

    def _load(self, table: str, *optional_columns: str) -> DataFrame:
        if table not in self._columns:
            self._columns[table] = self.spark.read.parquet(self._path(table)).columns
        _require_columns(table, [*self._columns[table], *optional_columns])
        return (
            self.spark.read.schema(to_ddl(TABLES[table]))
            .parquet(self._path(table))
            .drop(_DAY_COLUMN)
        )

    def _path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"


class JdbcSource(Source):
    """A source backed by a relational database.

    Query results are materialized in the scratch folder, so the database is queried only once
    however often a job reuses the rows, and Spark has accurate size statistics.

    Args:
        url: The JDBC URL.
        properties: Connection properties and Spark JDBC reader options.
        relations: The table name or parenthesised subquery that yields the declared columns,
            for each table whose name or schema differs in the database.
        partitions: Disjoint predicates that together cover a large table, keyed by table name.
            Each predicate is read by a separate task.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        relations: Mapping[str, str] | None = None,
        partitions: Mapping[str, Sequence[str]] | None = None,
    ) -> None:
        self.spark = spark
        self.url = url
        self.properties = {
            "preferTimestampNTZ": "true",
            "fetchsize": "10000",
            **(properties or {}),
        }
        self.relations = relations or {}
        self.partitions = partitions or {}

    def read(self, table: str) -> DataFrame:
        return self._fetch(table, self.partitions.get(table))

    def read_records(self, periods: Sequence[Period]) -> DataFrame:
        """Read each period over a separate connection, pushing the filter down to the database."""
        predicates = [
            f"starttime > TIMESTAMP '{start}' AND starttime <= TIMESTAMP '{end}'"
            for start, end in periods
        ]
        if partitions := self.partitions.get("cdr"):
            predicates = [
                f"{period} AND ({partition})"
                for period in predicates
                for partition in partitions
            ]
        return self._fetch("cdr", predicates, _ARRIVAL_COLUMN)

    def _fetch(
        self, table: str, predicates: Sequence[str] | None, *optional_columns: str
    ) -> DataFrame:
        df = self.spark.read.jdbc(
            self.url,
            self.relations.get(table, table),
            predicates=list(predicates) if predicates else None,
            properties=self.properties,
        )
        missing_columns = set(optional_columns) - {name.lower() for name in df.columns}
        df = df.withColumns(dict.fromkeys(missing_columns, F.lit(None)))
        _require_columns(table, df.columns)
        typed_columns = (
            F.col(name).cast(data_type).alias(name)
            for name, data_type in TABLES[table].items()
        )
        return materialize(df.select(*typed_columns), table)


class AsOfSource(Source):
    """A point-in-time view of another source, excluding call records that arrived later."""

    def __init__(self, source: Source, as_of: datetime) -> None:
        self.spark = source.spark
        self._source = source
        self._arrived = F.isnull(_ARRIVAL_COLUMN) | (
            F.col(_ARRIVAL_COLUMN) <= at(as_of)
        )

    def read(self, table: str) -> DataFrame:
        df = self._source.read(table)
        return df.filter(self._arrived) if table == "cdr" else df

    def read_records(self, periods: Sequence[Period]) -> DataFrame:
        return self._source.read_records(periods).filter(self._arrived)


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read one Parquet table from a folder."""
    return ParquetSource(spark, folder).read(table)


def read_tables(spark: SparkSession, folder: str, *tables: str) -> list[DataFrame]:
    """Read multiple Parquet tables from a folder in the given order."""
    return ParquetSource(spark, folder).read_all(*tables)


def days_in_periods(periods: Sequence[Period]) -> list[date]:
    """Return the possible start dates of records in the contiguous periods."""
    first_day = (min(periods)[0] + timedelta.resolution).date()
    last_day = max(periods)[1].date()
    return [
        first_day + timedelta(offset)
        for offset in range((last_day - first_day).days + 1)
    ]


def started_in(periods: Sequence[Period]) -> Column:
    """Return a predicate matching records that start within the contiguous periods."""
    return started_within(min(periods)[0], max(periods)[1])


def _require_columns(table: str, columns: Iterable[str]) -> None:
    actual_columns = {name.lower() for name in columns}
    if missing_columns := [
        name for name in TABLES[table] if name not in actual_columns
    ]:
        raise MissingColumnError(
            f"table {table} has no column {', '.join(missing_columns)}"
        )
