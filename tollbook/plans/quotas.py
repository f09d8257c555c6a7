"""Update the stored quotas: charge usage, apply grants and sync changes from the source."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollbook.operators.digests import (
    find_changed_buckets,
    in_slots,
    compute_bucket_digests,
)
from tollbook.operators.grants import granted_quotas, with_grant_rejection_reason
from tollbook.operators.quotas import quota_changes, settle_quotas, upsert_quotas
from tollbook.operators.rating import select_messages
from tollbook.operators.validation import get_accepted_records, is_rejected
from tollbook.plans.quota_book import QUOTAS, QuotaLedger
from tollbook.plans.state import HAS_BILLED, set_base_quotas
from tollbook.session import run_concurrently
from tollbook.sources.scratch import materialize, materialize_with_metric
from tollbook.sources.store import Store, Transaction

LAST_SETTLEMENT = "last_settlement"
LAST_GRANT_RUN = "last_granting"
APPLIED_GRANTS = "applied_grants"
GRANT_QUARANTINE = "grant_quarantine"

_CHANGE_TYPES = ("added", "mended", "recoded")
# The table of source digests from the last sync, and the metadata key for the version stamp of the
# stored quotas after that sync.
_SOURCE_DIGESTS = "quota_source_digests"
_SYNCED_QUOTAS = "followed_quotas"


def write_back(pool: DataFrame, store: Store) -> DataFrame:
    """Atomically charge the accepted pending messages of a pool to the stored quotas.

    Returns every quota row with its `opening`, `used` and new `balance`. Use this for a pool whose
    export flags are tracked elsewhere; an export from the store charges its own messages.
    """
    with store.transaction() as txn:
        ledger = QuotaLedger(txn)
        quotas = ledger.rows()
        messages = select_messages(get_accepted_records(pool, quotas))
        settled = txn.replace(LAST_SETTLEMENT, settle_quotas(quotas, messages))
        ledger.replace(settled.select(*quotas.columns), same_faults=True)
        txn.notes[HAS_BILLED] = True
    return settled


def refresh_quotas(quotas: DataFrame, store: Store) -> dict[str, int]:
    """Sync source quotas into a store and return the `added`, `mended` and `recoded` key counts."""
    with store.transaction() as txn:
        return refresh_quotas_in_transaction(txn, quotas)


def refresh_quotas_in_transaction(
    txn: Transaction, quotas: DataFrame
) -> dict[str, int]:
    """Run `refresh_quotas` within an existing transaction.

    The source is scanned to compute bucket digests, and only phones in buckets that changed since
    the last sync are compared with the store. If none changed, the stored quotas are not read. If
    anything else has rewritten the stored quotas, the next call does a full comparison.
    """
    # Compute digests first, so the next sync detects source changes made during the comparison.
    ledger = QuotaLedger(txn)
    digests = materialize(compute_bucket_digests(quotas, "un"), "digests")
    if txn.notes.get(_SYNCED_QUOTAS) == txn.stamp(QUOTAS):
        changed_buckets, changed_count = materialize_with_metric(
            find_changed_buckets(txn.read(_SOURCE_DIGESTS), digests),
            "slots",
            F.count("*"),
        )
        if not changed_count:
            return dict.fromkeys(_CHANGE_TYPES, 0)
        key_filter = partial(in_slots, key="un", slots=changed_buckets)
        counts = _apply_source_changes(
            txn, quota_changes(ledger.rows(key_filter), key_filter(quotas))
        )
    else:
        counts = _apply_source_changes(txn, quota_changes(ledger.rows(), quotas))
    txn.replace(_SOURCE_DIGESTS, digests)
    txn.notes[_SYNCED_QUOTAS] = txn.stamp(QUOTAS)
    return counts


def apply_grants(grants: DataFrame, store: Store) -> DataFrame:
    """Upsert unapplied grants into the stored quotas and return the usable keys.

    Invalid grants are quarantined and revalidated on the next run. Stored balances are widened to
    64 bits because accumulated refills may overflow 32 bits. Safe to run while a billing service
    uses the same store as its shared quota table.
    """

    def apply_in_transaction(txn: Transaction) -> DataFrame:
        ledger, new_grants = QuotaLedger(txn), grants
        quotas = ledger.rows()
        if txn.has(APPLIED_GRANTS):
            new_grants = grants.distinct().join(
                txn.read(APPLIED_GRANTS), "grant_id", "anti"
            )
        checked_grants = with_grant_rejection_reason(new_grants, quotas)
        valid_grants, _ = run_concurrently(
            store.spark,
            lambda: txn.append(
                APPLIED_GRANTS, checked_grants.filter(F.isnull("reason")).drop("reason")
            ),
            lambda: txn.replace(GRANT_QUARANTINE, checked_grants.filter(is_rejected())),
        )
        updated_quotas = txn.replace(
            LAST_GRANT_RUN, granted_quotas(quotas, valid_grants)
        )
        ledger.replace(upsert_quotas(quotas, updated_quotas), same_faults=True)
        return updated_quotas

    return store.update(apply_in_transaction)


def _apply_source_changes(txn: Transaction, changes: DataFrame) -> dict[str, int]:
    counts_expr = F.array(
        *(F.count_if(F.col("change") == change_type) for change_type in _CHANGE_TYPES)
    )
    changes, counts = materialize_with_metric(changes, "quota-changes", counts_expr)
    counts_by_type = dict(zip(_CHANGE_TYPES, counts))
    if any(counts):
        run_concurrently(
            txn.spark,
            lambda: QuotaLedger(txn).upsert(
                changes, mends=counts_by_type["mended"] > 0
            ),
            lambda: set_base_quotas(txn, changes.filter(F.col("change") != "recoded")),
        )
    return counts_by_type
