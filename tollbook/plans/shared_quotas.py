"""Bill against a quota table that other systems update concurrently.

An export rates against a snapshot of the table taken when the export starts. Its draws are
journaled in the same commit as its export flags. They are then applied to the shared table as
deltas, never as absolute balances, so concurrent refills are preserved. The table tracks the
journal entries it has applied, which makes delivery idempotent. Delivery happens before the
export's files are published or another export starts.
"""

import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollbook.plans.quota_book import QuotaLedger
from tollbook.sources.store import Store, Transaction

# One row per export and key drawn on: the `opening` balance, draws `used` and `closing` balance.
QUOTA_JOURNAL = "quota_journal"

# Billing store metadata keys: its id in shared tables, and its latest undelivered journal entry.
_BILLER = "biller"
_UNDELIVERED = "undelivered_draws"
# Shared table metadata key for the last journal entry applied from each biller.
_DELIVERED = "delivered_draws"


class SharedQuotaTable(QuotaLedger):
    """One export's snapshot of a shared quota table."""

    def __init__(
        self,
        shared: Store,
        billing_txn: Transaction,
        export_no: int,
        labels: Mapping[str, Column],
    ) -> None:
        """Open the table for the export that `billing_txn` will commit and `labels` describe."""
        if not QuotaLedger(shared.begin()).is_examined():
            shared.update(lambda shared_txn: QuotaLedger(shared_txn).faults())
        super().__init__(shared.begin())
        self._billing = billing_txn
        self._labels = dict(labels)
        self._entry = {"table": shared.root.path, "export_no": export_no}

    def charge(self, movements: DataFrame) -> None:
        """Journal the movements for `deliver_draws` to apply once they are committed."""
        self._billing.append(QUOTA_JOURNAL, movements.withColumns(self._labels))
        self._billing.notes.setdefault(_BILLER, uuid.uuid4().hex)
        self._billing.notes[_UNDELIVERED] = self._entry


def deliver_draws(billing_txn: Transaction, shared: Store | None = None) -> None:
    """Apply the last committed journal entry to its shared table, unless already applied.

    Args:
        shared: The shared table's store, if this run already has it open.
    """
    if not (entry := billing_txn.notes.pop(_UNDELIVERED, None)):
        return
    if shared is None or shared.root.path != entry["table"]:
        shared = Store(billing_txn.spark, entry["table"])
    biller_id = billing_txn.notes[_BILLER]
    export_no = entry["export_no"]

    def is_undelivered(shared_txn: Transaction) -> bool:
        return shared_txn.notes.get(_DELIVERED, {}).get(biller_id, 0) < export_no

    def apply_entry(shared_txn: Transaction) -> None:
        if is_undelivered(shared_txn):
            movements = billing_txn.read(QUOTA_JOURNAL).filter(
                F.col("export_no") == export_no
            )
            QuotaLedger(shared_txn).charge_in_place(movements)
            shared_txn.notes.setdefault(_DELIVERED, {})[biller_id] = export_no

    if is_undelivered(shared.begin()):
        shared.update(apply_entry)
