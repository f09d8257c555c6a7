"""The billing cycle and the service that runs it on a schedule."""

import logging
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime
from threading import Event

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollbook.operators.skew import skew_join
from tollbook.plans.export import Export, ExportReport, publish_saved
from tollbook.plans.ingest import ingest_in_transaction
from tollbook.plans.purge import purge_in_transaction
from tollbook.plans.quota_book import QuotaLedger
from tollbook.plans.quotas import refresh_quotas_in_transaction
from tollbook.plans.state import FILES, QUOTAS
from tollbook.session import run_concurrently
from tollbook.settings import DEFAULTS, Settings
from tollbook.sources.billing_files import read_billing_files
from tollbook.sources.scratch import scratch_scope
from tollbook.sources.store import Store
from tollbook.sources.tables import AsOfSource, Source

_LAST_CYCLE = "last_cycle"

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class CycleReport:
    """Counts of the records that a cycle added to the pool, exported and purged."""

    as_of: datetime
    added: int
    exported: ExportReport
    purged: int

    def __str__(self) -> str:
        return f"cycle at {self.as_of}: added {self.added}, {self.exported}, purged {self.purged}"


def run_cycle(
    source: Source,
    store: Store,
    output: str,
    as_of: datetime,
    settings: Settings = DEFAULTS,
    shared: Store | None = None,
) -> CycleReport:
    """Ingest records, export the whole backlog if any were added, and purge.

    The three steps are committed atomically. If the ingest were committed separately, the retry
    after a failed export would add no records and therefore skip the export.

    Args:
        shared: A store with the quota table, which other writers may top up at any time. If set,
            the cycle reads quotas only from there, and `store` needs no quota table.
    """
    with scratch_scope():
        export = Export(store.begin(), output, settings, as_of, shared)
        if settings.follow_quotas and not shared:
            refresh_quotas_in_transaction(export.work, source.read(QUOTAS))
        tasks = [
            lambda: ingest_in_transaction(export.work, source, as_of, settings).added
        ]
        if not shared:
            tasks.append(QuotaLedger(export.work).faults)
        added_count, *_ = run_concurrently(store.spark, *tasks)
        if added_count:
            export.stage()
        purged_count = purge_in_transaction(export.work, as_of, settings)
        export.work.advance(_LAST_CYCLE, as_of)
        export.save()
        export.publish()
    report = CycleReport(as_of, added_count, export.report, purged_count)
    logger.info("%s", report)
    return report


def run_service(
    source: Source,
    store: Store,
    output: str,
    settings: Settings = DEFAULTS,
    schedule: Iterable[datetime] | None = None,
    stop: Event | None = None,
    max_attempts: int | None = None,
    shared: Store | None = None,
) -> None:
    """Run a cycle at each scheduled time, until the schedule ends or `stop` is set.

    A cycle reads the records that had arrived by its scheduled time. Times up to and including the
    last committed cycle are skipped, so a restarted service can resume from the store alone.

    Args:
        schedule: Defaults to the local clock, waiting one cycle interval after each cycle.
        max_attempts: Maximum attempts per cycle before its error is re-raised, stopping the
            service. By default, a cycle is retried indefinitely.
        shared: See `run_cycle`.
    """
    stop = stop or Event()
    txn = store.begin()
    publish_saved(txn, shared)
    last_cycle_time = txn.moment(_LAST_CYCLE)
    for as_of in _cycle_ticks(stop, settings) if schedule is None else schedule:
        failures = 0
        while as_of > last_cycle_time and not stop.is_set():
            try:
                run_cycle(
                    AsOfSource(source, as_of), store, output, as_of, settings, shared
                )
            except Exception:
                failures += 1
                if failures == max_attempts:
                    raise
                logger.exception("the cycle at %s failed and will be retried", as_of)
                stop.wait(settings.retry_seconds)
            else:
                last_cycle_time = as_of
        if stop.is_set():
            return


def read_published_lines(store: Store, output: str) -> DataFrame:
    """Read the lines of the files in the output folder, each with the `as_of` of its cycle."""
    lines = read_billing_files(store.spark, output)
    if store.begin().has(FILES):
        lines = skew_join(
            lines, store.read(FILES).select("file_name", "as_of"), ["file_name"]
        )
    else:
        lines = lines.withColumn("as_of", F.lit(None).cast("timestamp_ntz"))
    return lines.select("as_of", "file_name", "line_no", "line")


def _cycle_ticks(stop: Event, settings: Settings) -> Iterator[datetime]:
    while not stop.is_set():
        yield datetime.now().replace(microsecond=0)
        stop.wait(settings.cycle_seconds)
