"""Purge exported records that can no longer reappear in the lookback window."""

from datetime import datetime
from functools import partial

from pyspark.sql import functions as F

from tollbook.operators.pool import is_expired, retention_cut
from tollbook.plans.state import POOL, PURGED_BEFORE, is_queue, seen_ids
from tollbook.settings import DEFAULTS, Settings
from tollbook.sources.store import Store, Transaction


def purge(store: Store, as_of: datetime, settings: Settings = DEFAULTS) -> int:
    """Atomically delete exported pool rows past the retention period and return their count."""
    with store.transaction() as txn:
        return purge_in_transaction(txn, as_of, settings)


def purge_in_transaction(
    txn: Transaction, as_of: datetime, settings: Settings, forget: bool = False
) -> int:
    """Run `purge` within an existing transaction.

    Partitions after the cutoff are not read. The remaining rows of the cutoff day are partitioned
    by hour, so subsequent purges rewrite at most an hour of rows. Each purged row keeps only its
    bit in the seen-id index, which stops a later ingest or backfill from billing it again.

    Args:
        forget: Also remove the purged ids from the index. The caller then needs another way to
            deduplicate records that start before the `PURGED_BEFORE` watermark.
    """
    cutoff = retention_cut(as_of, settings.retention_hours)
    partition_filter = partial(holds_rows_before, cutoff)
    candidates = txn.read(POOL, partition_filter)
    expired_count = candidates.filter(is_expired(cutoff)).count()
    if expired_count:
        index = seen_ids(txn)
        hour_partition = F.substring_index(F.col("starttime").cast("string"), ":", 1)
        txn.replace(
            POOL,
            candidates.filter(~is_expired(cutoff)),
            hour_partition,
            only=partition_filter,
        )
        if forget:
            index.remove(candidates.filter(is_expired(cutoff)))
        txn.advance(PURGED_BEFORE, cutoff)
    return expired_count


def holds_rows_before(cut: datetime, partition: str) -> bool:
    """Return whether this is a day or hour partition of exported rows starting by the cutoff."""
    return not is_queue(partition) and partition <= cut.isoformat(sep=" ")
