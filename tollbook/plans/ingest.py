"""Append billable call records to the stored pool. Existing rows are never modified."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollbook.functions.records import is_empty_sms
from tollbook.functions.times import at
from tollbook.operators.archive import get_valid_lines
from tollbook.operators.id_sets import IdSet
from tollbook.operators.ingest import (
    filter_billable,
    prefilter_unseen,
    prefilter_subscribers,
    to_pool_rows,
)
from tollbook.operators.slices import read_lookback, slice_number
from tollbook.plans.state import (
    POOL,
    PURGED_BEFORE,
    add_to_pool,
    ever_known_ids,
    pool_partition,
    seen_ids,
)
from tollbook.session import run_concurrently
from tollbook.settings import DEFAULTS, Settings
from tollbook.sources.store import Store, Transaction
from tollbook.sources.tables import Source

_LAST_INGEST = "last_ingest"

logger = logging.getLogger(__name__)


class PurgedPeriodError(ValueError):
    """The lookback window overlaps a period whose exported records were purged from the pool."""


@dataclass(frozen=True)
class IngestReport:
    """The rows added by an ingest and their count per hourly slice, newest first."""

    rows: DataFrame
    per_slice: list[int]

    @property
    def added(self) -> int:
        """The total number of rows added."""
        return sum(self.per_slice)


def ingest(
    source: Source, store: Store, as_of: datetime, settings: Settings = DEFAULTS
) -> IngestReport:
    """Atomically stage the unseen billable records in the lookback window."""
    with store.transaction() as txn:
        report = ingest_in_transaction(txn, source, as_of, settings)
    logger.info(
        "added %d records; per slice, newest first: %s", report.added, report.per_slice
    )
    return report


def ingest_in_transaction(
    txn: Transaction, source: Source, as_of: datetime, settings: Settings
) -> IngestReport:
    """Run `ingest` within an existing transaction."""
    lookback = timedelta(hours=settings.lookback_hours)
    if as_of - lookback < txn.moment(PURGED_BEFORE):
        raise PurgedPeriodError(
            f"records from before {txn.moment(PURGED_BEFORE)} have been purged, and only a "
            "backfill checks them against the billing archive as well"
        )
    records = read_lookback(source, as_of, settings.lookback_hours)
    handlers, subscribers = source.read_all("resourcehandlers", "un_data")
    index = seen_ids(txn)
    billable = filter_billable(records, handlers)
    seen = index.near(records)
    if as_of - txn.moment(_LAST_INGEST) < lookback / 2:
        billable = prefilter_unseen(billable, seen)
        subscribers = prefilter_subscribers(billable, subscribers)
    rows = txn.append(POOL, to_pool_rows(billable, subscribers, seen), pool_partition())
    txn.advance(_LAST_INGEST, as_of)
    per_slice = rows.groupBy(slice_number(as_of)).count()
    counts, _ = run_concurrently(
        txn.spark, lambda: dict(per_slice.collect()), lambda: index.add(rows)
    )
    return IngestReport(
        rows, [counts.get(n, 0) for n in range(settings.lookback_hours)]
    )


def backfill(
    source: Source,
    store: Store,
    start: datetime,
    end: datetime,
    stage: Callable[[Transaction, DataFrame], DataFrame] = add_to_pool,
) -> DataFrame:
    """Stage and return the billable records from `start` to `end` that were never billed.

    Records are deduplicated against every id the pool has ever held and, for periods that predate
    the store, against the archive of published lines. Messages without segments never appear in
    the archive and are not backfilled.

    Args:
        stage: Function that appends the rows to the pool.
    """
    if start > end:
        raise ValueError("the period to recover ends before it begins")
    hours = (end - start) // timedelta(hours=1) + 1
    records = read_lookback(source, end, hours).filter(
        (F.col("starttime") >= at(start)) & ~is_empty_sms()
    )
    handlers, subscribers, archive = source.read_all(
        "resourcehandlers", "un_data", "billing_archive"
    )
    with store.transaction() as txn:
        # Materialize the set, or Spark estimates it to be about as large as the archive.
        seen = (
            ever_known_ids(txn, records) | IdSet.of(get_valid_lines(archive))
        ).stored()
        billable = prefilter_unseen(filter_billable(records, handlers), seen)
        return stage(txn, to_pool_rows(billable, subscribers, seen))
