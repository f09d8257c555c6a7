"""Land external data in a store: operational tables, the lookback window and published files."""

from collections.abc import Iterable
from datetime import datetime
from functools import partial, reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollbook.operators.archive import LINE_KEY, get_valid_lines, parse_lines
from tollbook.operators.cleaning import blanks_to_nulls
from tollbook.operators.slices import slice_number, slice_periods
from tollbook.plans.state import HAS_BILLED, store_table
from tollbook.session import run_concurrently
from tollbook.settings import DEFAULTS, Settings
from tollbook.sources.store import Store
from tollbook.sources.tables import Source

OPERATIONAL_TABLES = ("cdr", "resourcehandlers", "un_data", "quotas", "cdr_pool")
EXTRACT = "cdr_extract"
ARCHIVE_LINES = "archive_lines"
ARCHIVE_QUARANTINE = "archive_quarantine"

_EXTRACT_WINDOW = "extract_window"
_JOB_ERRORS = (PySparkException, Py4JJavaError)


class BilledStoreError(ValueError):
    """A snapshot would overwrite the export flags and balances saved in a store."""


class SliceError(RuntimeError):
    """Some slices of an extract could not be read. The others have been stored."""

    def __init__(self, slices: list[int]) -> None:
        super().__init__(
            f"slices {slices} failed and can be extracted again on their own"
        )
        self.slices = slices


def take_snapshot(source: Source, store: Store) -> DataFrame:
    """Atomically replace the store's copy of the operational tables and profile the result.

    Empty strings become null and duplicate rows are dropped. The store is itself a source, so any
    job can then run on the snapshot. Returns one row per table and column. Raises
    `BilledStoreError` if the store has already billed any records.
    """

    def snapshot_table(table: str) -> DataFrame:
        rows = source.read(table)
        return _profile_table(
            table, rows, store_table(txn, table, blanks_to_nulls(rows).distinct())
        )

    with store.transaction() as txn:
        if txn.notes.get(HAS_BILLED):
            raise BilledStoreError(
                f"{store.root.path} has billed records, which a snapshot would make pending again; "
                "take it into a folder of its own"
            )
        profiles = run_concurrently(
            store.spark, *(partial(snapshot_table, name) for name in OPERATIONAL_TABLES)
        )
    return reduce(DataFrame.union, profiles)


def extract_slices(
    source: Source,
    store: Store,
    as_of: datetime,
    settings: Settings = DEFAULTS,
    slices: Iterable[int] | None = None,
) -> DataFrame:
    """Store the deduplicated lookback records by hourly slice and return the full extract.

    All slices are read in one job. If that fails, each is retried individually so that the readable
    slices are stored and the failed ones are reported.

    Args:
        slices: The slices to replace in an extract of the same window. Defaults to all.
    """
    all_slices = range(settings.lookback_hours)
    requested_slices = sorted(set(all_slices if slices is None else slices))
    if not requested_slices or not set(requested_slices) <= set(all_slices):
        raise ValueError(f"slices must be chosen from 0 to {all_slices[-1]}")
    try:
        _store_slices(source, store, as_of, settings, requested_slices)
    except _JOB_ERRORS as error:
        failed_slices = []
        for slice_no in requested_slices:
            try:
                _store_slices(source, store, as_of, settings, [slice_no])
            except _JOB_ERRORS:
                failed_slices.append(slice_no)
        if failed_slices:
            raise SliceError(failed_slices) from error
    return store.read(EXTRACT)


def load_archive(archive: DataFrame, store: Store) -> DataFrame:
    """Incrementally load new archive lines into a typed table, quarantining malformed ones.

    Args:
        archive: The `billing_archive` table, or a folder read by `read_billing_files`.

    Returns:
        All lines loaded so far, both valid and quarantined.
    """

    def append_new_lines(table: str, lines: DataFrame) -> None:
        lines = lines.distinct()
        if txn.has(table):
            lines = lines.join(txn.read(table), LINE_KEY, "anti")
        txn.append(table, lines)

    malformed = parse_lines(archive).filter(F.isnotnull("problem"))
    with store.transaction() as txn:
        run_concurrently(
            store.spark,
            partial(
                append_new_lines, ARCHIVE_LINES, get_valid_lines(archive).drop("line")
            ),
            partial(
                append_new_lines,
                ARCHIVE_QUARANTINE,
                malformed.select(*archive.columns, "problem"),
            ),
        )
    valid_lines, quarantined_lines = store.read_all(ARCHIVE_LINES, ARCHIVE_QUARANTINE)
    return valid_lines.unionByName(quarantined_lines, allowMissingColumns=True)


def _store_slices(
    source: Source, store: Store, as_of: datetime, settings: Settings, slices: list[int]
) -> None:
    records = blanks_to_nulls(source.read_records(slice_periods(as_of, slices)))
    sliced = records.select(slice_number(as_of).alias("slice_no"), "*")
    window = [as_of.isoformat(), settings.lookback_hours]
    partition_names = set(map(str, slices))
    with store.transaction() as txn:
        same_window = txn.notes.get(_EXTRACT_WINDOW) == window
        txn.replace(
            EXTRACT,
            sliced.filter(F.col("slice_no").isin(slices)).distinct(),
            F.col("slice_no"),
            only=lambda partition: partition in partition_names or not same_window,
        )
        txn.notes[_EXTRACT_WINDOW] = window


def _profile_table(table: str, source_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    null_counts = (F.count_if(F.isnull(name)).alias(name) for name in stored_df.columns)
    return (
        stored_df.agg(F.count("*").alias("rows_stored"), *null_counts)
        .unpivot("rows_stored", stored_df.columns, "column_name", "null_count")
        .select(
            F.lit(table).alias("table_name"),
            "column_name",
            F.lit(source_df.count()).cast("bigint").alias("rows_read"),
            "rows_stored",
            "null_count",
        )
    )
