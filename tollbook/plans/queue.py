"""Flag records in the stored queue as exported, either all at once or one batch at a time."""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tollbook.functions.records import is_exported, is_pending
from tollbook.operators.batching import with_batch_number, with_row_number
from tollbook.operators.pool import mark_exported
from tollbook.operators.validation import (
    is_rejected,
    with_rejection_reason_from_faults,
    raise_if_rejected,
)
from tollbook.plans.quota_book import QuotaLedger
from tollbook.plans.state import POOL, QUARANTINE, QUEUE, is_queue, pool_partition
from tollbook.settings import Settings
from tollbook.sources.store import PartitionFilter, Transaction

# Prefix of the queue's range partitions of accepted records. The suffix is the lower id bound.
_RANGE_PREFIX = f"{QUEUE} from "
# The queue partition for rejected records, and the metadata key for their validation inputs.
_REJECTED = f"{QUEUE} rejected"
_VALIDATED_AGAINST = "judged_by"


class PendingQueue:
    """The unexported rows of the stored pool, validated against a quota ledger.

    Rejected rows accumulate indefinitely, and only a corrected quota can make them valid. They are
    therefore kept in a separate partition and revalidated only if the unusable keys or the
    quarantine have changed. Both flag methods return the rewritten rows and the number flagged.

    Attributes:
        judges_again: Whether previously rejected rows are revalidated.
    """

    def __init__(
        self, txn: Transaction, ledger: QuotaLedger, settings: Settings
    ) -> None:
        self._work = txn
        self._faults = ledger.faults()
        self._faults_stamp = ledger.faults_stamp()
        self._settings = settings
        self.judges_again = (
            settings.strict or txn.notes.get(_VALIDATED_AGAINST) != self._grounds()
        )

    def flag_all(self) -> tuple[DataFrame, int]:
        """Flag all accepted records."""
        return self._rewrite(self._is_open, ~is_rejected(), F.lit(QUEUE))

    def flag_next_batch(self) -> tuple[DataFrame, int]:
        """Flag the accepted records with the lowest ids, as many as fit into one file.

        The other accepted records that were read are written back to range partitions of 1, 2, 4,
        etc. batches. The next call reads only the lowest ranges, so draining a backlog batch by
        batch rewrites each record a logarithmic number of times.
        """
        partition_filter = self._partitions_of_next_batch()
        accepted_ids = (
            self._checked(partition_filter).filter(_is_accepted()).select("id")
        )
        numbered_ids = with_row_number(
            accepted_ids, like=self._work.read(POOL, partition_filter)
        )
        later_batches = with_batch_number(
            numbered_ids, self._settings.records_per_file
        ).filter("batch_no > 0")
        lower_bounds = (
            later_batches.groupBy(F.length(F.bin("batch_no")))
            .agg(F.min("id"))
            .collect()
        )
        should_export = _is_accepted()
        pending_partition = F.lit(QUEUE)
        for _, min_id in sorted(lower_bounds):
            should_export &= F.col("id") < min_id
            pending_partition = F.when(
                _is_accepted() & (F.col("id") >= min_id), f"{_RANGE_PREFIX}{min_id}"
            ).otherwise(pending_partition)
        return self._rewrite(partition_filter, should_export, pending_partition)

    def quarantine(self, rewritten: DataFrame) -> None:
        """Update the quarantine table from the rewritten rows returned by a flag method."""
        rejected = with_rejection_reason_from_faults(
            rewritten.filter(is_pending()), self._faults
        ).filter(is_rejected())
        save = self._work.replace if self.judges_again else self._work.append
        save(QUARANTINE, rejected)
        self._work.notes[_VALIDATED_AGAINST] = self._grounds()

    def _grounds(self) -> list[str | bool]:
        txn = self._work
        return [
            self._faults_stamp,
            txn.stamp(QUARANTINE),
            _REJECTED in txn.partitions(POOL),
        ]

    def _is_open(self, partition: str) -> bool:
        return is_queue(partition) and (self.judges_again or partition != _REJECTED)

    def _partitions_of_next_batch(self) -> PartitionFilter:
        """Select the unsorted queue partitions and each range that may overlap the next batch."""
        range_partitions = (
            name
            for name in self._work.partitions(POOL)
            if name.startswith(_RANGE_PREFIX)
        )
        selected = set(filter(self._is_open, (QUEUE, _REJECTED)))
        for min_id in sorted(
            int(name.removeprefix(_RANGE_PREFIX)) for name in range_partitions
        ):
            preceding_rows = self._checked(selected.__contains__).filter(
                _is_accepted() & (F.col("id") < min_id)
            )
            if preceding_rows.count() >= self._settings.records_per_file:
                break
            selected.add(f"{_RANGE_PREFIX}{min_id}")
        return selected.__contains__

    def _checked(self, partition_filter: PartitionFilter) -> DataFrame:
        return with_rejection_reason_from_faults(
            self._work.read(POOL, partition_filter), self._faults
        )

    def _rewrite(
        self,
        partition_filter: PartitionFilter,
        should_export: Column,
        pending_partition: Column,
    ) -> tuple[DataFrame, int]:
        validated = self._checked(partition_filter)
        observation = Observation()
        if self._settings.strict:
            raise_if_rejected(validated)
        rows = mark_exported(validated, should_export).observe(
            observation, F.count_if(is_exported()).alias("rows")
        )
        partition = F.when(is_exported(), pool_partition()).when(
            is_rejected(), _REJECTED
        )
        stored = self._work.replace(
            POOL,
            rows,
            partition.otherwise(pending_partition),
            partition_filter,
            without=["reason"],
        )
        return stored, observation.get["rows"]


def _is_accepted() -> Column:
    return is_pending() & ~is_rejected()
