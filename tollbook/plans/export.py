"""Export the pending rows of the stored pool as billing files."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tollbook import codes
from tollbook.functions.records import is_exported, line_count
from tollbook.functions.times import at
from tollbook.operators.batching import (
    batch_key,
    compute_batch_spans,
    build_ledger_entries,
    summarise_batches,
    with_batch_number,
    assign_batches_from_spans,
    with_row_number,
)
from tollbook.operators.pool import pending
from tollbook.operators.quotas import compute_quota_movements
from tollbook.operators.rating import (
    select_messages,
    select_payers,
    rate_segments,
    to_billing_lines,
    with_balances,
)
from tollbook.operators.skew import fits_broadcast, skew_join
from tollbook.operators.validation import (
    get_accepted_records,
    is_rejected,
    raise_if_rejected,
    with_rejection_reason,
)
from tollbook.plans.queue import PendingQueue
from tollbook.plans.quota_book import QuotaLedger
from tollbook.plans.shared_quotas import SharedQuotaTable, deliver_draws
from tollbook.plans.state import FILES, HAS_BILLED, LEDGER, POOL, QUARANTINE, QUOTAS
from tollbook.session import run_concurrently
from tollbook.settings import DEFAULTS, Settings
from tollbook.sources.billing_files import (
    new_staging_folder,
    publish_files,
    stage_empty_files,
    stage_files,
)
from tollbook.sources.location import Location
from tollbook.sources.scratch import materialize, materialize_with_metric
from tollbook.sources.store import Store, Transaction
from tollbook.sources.tables import Source

_UNPUBLISHED = "unpublished"
_EXPORTS = "exports"

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ExportReport:
    """Counts of the files, records and lines written by an export."""

    files: int = 0
    records: int = 0
    lines: int = 0

    def __str__(self) -> str:
        return f"exported {self.records} records as {self.lines} lines in {self.files} files"


class Export:
    """An export that runs in three steps: `stage`, `save` and `publish`.

    An interruption before `save` changes nothing. After `save` the records count as billed, and
    the next export first publishes any remaining files, so files are published and quotas charged
    exactly once. Only the payers' quotas are shuffled, and only their debits are saved.

    Attributes:
        work: The transaction that `save` commits. Callers may add other changes to it.
        staging: The folder of the staged files, if there are any.
        report: Counts of the staged files, records and lines.
    """

    def __init__(
        self,
        txn: Transaction,
        output: str,
        settings: Settings = DEFAULTS,
        as_of: datetime | None = None,
        shared: Store | None = None,
    ) -> None:
        """Begin an export.

        Args:
            as_of: The cycle timestamp recorded for the exported files, if any.
            shared: A store with quotas shared with other writers, used instead of those in `txn`.
        """
        self.work = txn
        self.staging: Location | None = None
        self.report = ExportReport()
        self._output = Location(txn.spark, output)
        self._settings = settings
        self._shared = shared
        (self._output / codes.COPY_FOLDER).make_folder()
        publish_saved(txn, shared)
        txn.notes[_EXPORTS] = txn.notes.get(_EXPORTS, 0) + 1
        self._labels = {
            "as_of": at(as_of) if as_of else F.lit(None).cast("timestamp_ntz"),
            "export_no": F.lit(txn.notes[_EXPORTS]),
        }

    def stage(
        self,
        by: Sequence[str] = (),
        one_batch: bool = False,
        lines_table: str | None = None,
    ) -> DataFrame:
        """Stage the billing files along with the updated flags, balances and quarantine.

        Records are numbered once and keep their batch assignment through rating and writing.

        Args:
            by: Pool columns to sort by before id. Each file holds one combination of their values.
            one_batch: Export only the lowest ids, up to the capacity of one file.
            lines_table: A stored table to append the typed billing lines to.

        Returns:
            The file manifest.
        """
        txn, quota_ledger = self.work, QuotaLedger(self.work)
        if self._shared:
            quota_ledger = SharedQuotaTable(
                self._shared, txn, txn.notes[_EXPORTS], self._labels
            )
        queue = PendingQueue(txn, quota_ledger, self._settings)
        rewritten, num_flagged = (
            queue.flag_next_batch() if one_batch else queue.flag_all()
        )
        records = rewritten.filter(is_exported())
        if num_flagged:
            txn.housekeeping.staging.append(new_staging_folder(self._output))
            self.staging = txn.housekeeping.staging[-1].location

        def charge_quotas() -> None:
            if num_flagged:
                quota_ledger.charge(
                    compute_quota_movements(quotas, select_messages(records))
                )

        try:
            batched, quotas, _ = run_concurrently(
                txn.spark,
                lambda: _assign_batches_by_span(
                    records, self._settings.records_per_file, by
                ),
                lambda: quota_ledger.rows_of(select_payers(records)),
                lambda: queue.quarantine(rewritten),
            )
            manifest, _ = run_concurrently(
                txn.spark,
                lambda: self._write(batched, num_flagged, quotas, by, lines_table),
                charge_quotas,
            )
        except Exception:
            txn.housekeeping.clear_staging()
            raise
        if self.staging:
            paths = {"staging": self.staging.path, "output": self._output.path}
            txn.notes |= {
                HAS_BILLED: True,
                _UNPUBLISHED: paths | {"files": self.report.files},
            }
        return manifest

    def save(self) -> None:
        """Atomically commit the flags, the balances and the location of the staged files."""
        self.work.commit()

    def publish(self) -> None:
        """Rename the committed files to their final paths."""
        publish_saved(self.work, self._shared)

    def _write(
        self,
        batched: DataFrame,
        record_count: int,
        quotas: DataFrame,
        by: Sequence[str],
        lines_table: str | None,
    ) -> DataFrame:
        txn = self.work
        batch_size = self._settings.records_per_file

        def write_lines() -> DataFrame:
            lines = _build_billing_lines(batched, quotas, by)
            if lines_table:
                lines = txn.append(lines_table, lines)
            elif self._settings.ledger:
                lines = materialize(lines, "lines")
            if self.staging:
                stage_files(lines, record_count // batch_size, self.staging)
            return lines

        def write_manifest() -> tuple[DataFrame, dict[str, int]]:
            batches, totals = _observed_manifest(batched, by)
            return txn.append(FILES, batches.withColumns(self._labels)), totals.get

        lines, (manifest, totals) = run_concurrently(
            txn.spark, write_lines, write_manifest
        )
        self.report = ExportReport(totals["files"], totals["records"], totals["lines"])
        if totals["empty"]:
            stage_empty_files(manifest, totals["empty"], self.staging)
        if self._settings.ledger:
            file_names = manifest.select("batch", "export_no", "file_name")
            entries = skew_join(
                build_ledger_entries(batched, lines),
                file_names,
                ["batch"],
                like=batched,
            )
            txn.append(LEDGER, entries.drop("batch"))
        return manifest


def publish_saved(txn: Transaction, shared: Store | None = None) -> None:
    """Complete the last committed export: apply its shared quota debits, then publish its files."""
    deliver_draws(txn, shared)
    if unpublished := txn.notes.pop(_UNPUBLISHED, None):
        staging, output = (
            Location(txn.spark, unpublished[key]) for key in ("staging", "output")
        )
        if staging.exists():
            manifest = txn.read(FILES).filter(F.col("export_no") == txn.notes[_EXPORTS])
            publish_files(manifest, unpublished["files"], staging, output)
    txn.housekeeping.clear_staging()


def export_backlog(
    store: Store, output: str, settings: Settings = DEFAULTS, one_batch: bool = False
) -> ExportReport:
    """Rate and publish all accepted pending records, or only the next file if `one_batch`."""
    export = Export(store.begin(), output, settings)
    export.stage(one_batch=one_batch)
    export.save()
    export.publish()
    logger.info("%s", export.report)
    return export.report


def preview_export(source: Source, output: str, settings: Settings = DEFAULTS) -> None:
    """Write the files that an export would publish, without flagging records or charging quotas."""
    pool, quotas = source.read_all(POOL, QUOTAS)
    batch_size = settings.records_per_file
    output_dir = Location(source.spark, output)
    batched = _materialise_batches(
        get_accepted_records(pool, quotas), batch_size, like=pending(pool)
    )
    batches, totals = _observed_manifest(batched)
    manifest = materialize(batches, "manifest")
    staging = new_staging_folder(output_dir)
    try:
        stage_files(
            _build_billing_lines(batched, quotas), totals.get["files"], staging.location
        )
        if totals.get["empty"]:
            stage_empty_files(manifest, totals.get["empty"], staging.location)
        publish_files(manifest, totals.get["files"], staging.location, output_dir)
    finally:
        staging.remove()


def validate_backlog(
    source: Source, store: Store, settings: Settings = DEFAULTS
) -> DataFrame:
    """Quarantine unbillable records and return all pending records with their `reason`.

    Rejected records stay pending and are revalidated by each export, so the quarantine always
    reflects the currently blocked records. `source` may be the store itself.
    """
    pool, quotas = source.read_all(POOL, QUOTAS)
    validated = with_rejection_reason(pending(pool), quotas)
    if settings.strict:
        raise_if_rejected(validated)
    with store.transaction() as txn:
        txn.replace(QUARANTINE, validated.filter(is_rejected()))
    return validated


def _assign_batches_by_span(
    records: DataFrame, batch_size: int, by: Sequence[str]
) -> DataFrame:
    """Batch stored records like `_materialise_batches`, sorting only the ids of large inputs."""
    if not fits_broadcast(records):
        spans, ambiguous_count = materialize_with_metric(
            compute_batch_spans(records, batch_size, by),
            "spans",
            F.count_if("ambiguous"),
        )
        if not ambiguous_count and fits_broadcast(spans):
            return assign_batches_from_spans(records, spans, batch_size, by)
    return _materialise_batches(records, batch_size, by)


def _materialise_batches(
    records: DataFrame,
    batch_size: int,
    by: Sequence[str] = (),
    like: DataFrame | None = None,
) -> DataFrame:
    """Add `batch_no` and `batch`, and materialize the result so that it is sorted only once."""
    numbered = with_batch_number(with_row_number(records, by, like), batch_size)
    return materialize(numbered.select("*", batch_key(by)).drop("place"), "batches")


def _build_billing_lines(
    batched: DataFrame, quotas: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    records = batched.drop("batch_no")
    messages = select_messages(records)
    messages_with_balances = with_balances(messages, quotas, [*by, "id"])
    return to_billing_lines(
        records, rate_segments(messages_with_balances, like=messages)
    )


def _observed_manifest(
    batched: DataFrame, by: Sequence[str] = ()
) -> tuple[DataFrame, Observation]:
    """Return the manifest and an observation counting `files`, `empty`, `records` and `lines`.

    `empty` counts the files with no lines. The metrics are available once the manifest is written.
    """
    totals = Observation()
    manifest = summarise_batches(batched.withColumn("lines", line_count()), by).observe(
        totals,
        F.count("*").alias("files"),
        F.count_if(F.col("lines") == 0).alias("empty"),
        *(F.zeroifnull(F.sum(name)).alias(name) for name in ("records", "lines")),
    )
    return manifest.select("*", batch_key(by)), totals
