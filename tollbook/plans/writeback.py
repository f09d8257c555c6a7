"""Write billing state from the store back to the operational tables.

Other writers may update operational balances at any time, so balances use a three-way merge. The
store keeps a merge base: each balance as of its last sync with the operational table. A side has
changed a balance if it differs from the base. If only one side has, both adopt that side's value.
"""

import uuid
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tollbook import codes
from tollbook.operators.id_sets import IdSet
from tollbook.operators.quotas import QUOTA_KEY, apply_balance_delta, three_way_diff
from tollbook.operators.skew import skew_join
from tollbook.plans.quota_book import QuotaLedger
from tollbook.plans.state import (
    BASE_QUOTAS,
    POOL,
    QUOTAS,
    add_to_pool,
    ever_known_ids,
    pool_partition,
    set_base_quotas,
)
from tollbook.schemas import POOL_RECORD
from tollbook.session import run_concurrently
from tollbook.sources.scratch import materialize, scratch_scope
from tollbook.sources.store import Store, Transaction

LAST_WRITEBACK = "last_writeback"

# Quota keys on which the base, store and target did not all match in the last write-back.
_LAST_MERGE = "last_merge"
# The id of the store's pending write-back, and the last id a target applied from each store.
_PENDING_WRITEBACK = "begun_writeback"
_APPLIED_WRITEBACKS = "taken_writebacks"


class BalanceConflictError(ValueError):
    """Raised when another writer has changed a target balance that billing would overwrite."""

    def __init__(self, key: Row, actual: int | None, expected: int | None) -> None:
        super().__init__(
            f"quota {key.group_id} of {key.un} has balance {actual} in the target, "
            f"where {'no such key' if expected is None else expected} was expected"
        )


def write_back_state(store: Store, target: Store, merge: bool = False) -> DataFrame:
    """Sync the target's pool and quotas with the store and return the changes.

    Each change has `table_name`, the row's key, `action`, `old_value` and `new_value`. Values are
    export flags or balances. Only purged rows are deleted, and export flags are never reverted.
    Quotas are update-only, so debits are deferred while their key is missing or unusable in the
    target. Balances changed only in the target are copied to the store. If interrupted at any
    point, the next call recovers without duplicating or losing a debit.

    Args:
        merge: If both sides changed a balance, apply the store's delta to the target's balance
            instead of failing. A key created on both sides keeps the target's balance.
    """
    work, tables = store.begin(), target.begin()
    applied_ids = tables.notes.setdefault(_APPLIED_WRITEBACKS, {})
    with scratch_scope():
        _resume_writeback(work, tables)
        pool_changes, balance_changes = run_concurrently(
            store.spark,
            partial(_pool_changes, work, tables.read(POOL)),
            partial(_balance_changes, work, QuotaLedger(tables).rows(), merge),
        )
        changes = pool_changes.unionByName(balance_changes, allowMissingColumns=True)
        changes = work.replace(LAST_WRITEBACK, changes)
        work.notes[_PENDING_WRITEBACK] = applied_ids[store.root.path] = uuid.uuid4().hex
        work.commit()

        _update_tables(changes, tables)
        tables.commit()

        del work.notes[_PENDING_WRITEBACK]
        _finalize_writeback(work)
        work.commit()
    return changes


def compare_balances(store: Store, target: Store) -> DataFrame:
    """Preview the write-back diff for each changed quota without committing anything.

    Returns the output of `three_way_diff`, with the store as `ours`. A write-back reports only the
    first conflict; this includes all of them, as the rows where `changed_by` is `both`.
    """
    work, tables = store.begin(), target.begin()
    _resume_writeback(work, tables)
    return _compare_with_base(work, QuotaLedger(tables).rows())


def apply_changes(changes: DataFrame, target: Store) -> None:
    """Apply a write-back's changes to both tables atomically and idempotently."""
    with scratch_scope():
        target.update(partial(_update_tables, changes))


def _pool_changes(work: Transaction, before: DataFrame) -> DataFrame:
    """Diff the pools by id and export flag, fetching full rows only for inserts.

    The diff can be as large as the pool, so its ids are distributed as bitmaps.
    """
    pool = work.read(POOL)
    old = F.col("old_value")
    new = F.col("new_value")
    flags = before.select("id", F.col("exp").alias("old_value")).join(
        pool.select("id", F.col("exp").alias("new_value")), "id", "full"
    )
    action = (
        F.when(old.isNull(), "insert")
        .when(new.isNull(), "delete")
        .when((old != new) & (new == codes.EXPORTED), "update")
    )
    compared = flags.select(
        F.lit(POOL).alias("table_name"), "id", action.alias("action"), old, new
    )
    diff = materialize(compared.dropna(subset="action"), "differences")
    store_only, target_only, updates = (
        diff.filter(F.col("action") == name) for name in ("insert", "delete", "update")
    )
    new_rows = IdSet.of(store_only).stored().members(pool)
    inserts = new_rows.select(
        F.lit(POOL).alias("table_name"),
        "id",
        F.lit("insert").alias("action"),
        F.col("exp").alias("new_value"),
        F.struct(*POOL_RECORD).alias("row"),
    )
    deletes = ever_known_ids(work, target_only).members(target_only)
    return updates.unionByName(deletes).unionByName(inserts, allowMissingColumns=True)


def _compare_with_base(work: Transaction, before: DataFrame) -> DataFrame:
    store_quotas = QuotaLedger(work).rows()
    base_quotas = (
        work.read(BASE_QUOTAS) if work.has(BASE_QUOTAS) else store_quotas.limit(0)
    )
    return three_way_diff(base_quotas, store_quotas, before)


def _balance_changes(work: Transaction, before: DataFrame, merge: bool) -> DataFrame:
    diff = work.replace(_LAST_MERGE, _compare_with_base(work, before))
    theirs = F.col("theirs")
    conflicts = diff.filter(F.col("changed_by") == "both")
    if not merge and (conflict := conflicts.orderBy(*QUOTA_KEY).first()):
        raise BalanceConflictError(conflict, conflict.theirs, conflict.base)
    return diff.filter(F.col("merged") != theirs).select(
        F.lit(QUOTAS).alias("table_name"),
        *QUOTA_KEY,
        F.lit("update").alias("action"),
        theirs.alias("old_value"),
        F.col("merged").alias("new_value"),
    )


def _resume_writeback(work: Transaction, tables: Transaction) -> None:
    """Finalize a write-back that was interrupted after the target committed it."""
    if (
        work.notes.pop(_PENDING_WRITEBACK, None)
        in tables.notes.get(_APPLIED_WRITEBACKS, {}).values()
    ):
        _finalize_writeback(work)


def _finalize_writeback(work: Transaction) -> None:
    """Save the merged balances as the new base and apply the target's changes to the store.

    The store may have debited more since an interruption, so its balances are adjusted by a delta
    rather than overwritten.
    """
    ledger = QuotaLedger(work)
    merged = work.read(_LAST_MERGE)
    quotas = materialize(
        skew_join(ledger.rows(), merged, QUOTA_KEY, "inner").distinct(), "merged"
    )
    set_base_quotas(work, quotas.withColumn("balance", F.col("merged")))
    new_balance = apply_balance_delta(
        F.col("ours"), F.col("balance"), onto=F.col("merged")
    )
    ledger.set_balances(
        quotas.filter("merged != ours").withColumn("balance", new_balance)
    )


def _update_tables(changes: DataFrame, tables: Transaction) -> None:
    pool, quotas = (
        changes.filter(F.col("table_name") == table) for table in (POOL, QUOTAS)
    )
    run_concurrently(
        tables.spark,
        partial(_update_pool, tables, pool),
        partial(_update_quotas, tables, quotas),
    )


def _update_pool(tables: Transaction, changes: DataFrame) -> None:
    """Rewrite the day and queue partitions that contain changed rows, then append new rows."""
    pool, exp = tables.read(POOL), F.col("exp")
    inserts, deletes, updates = (
        changes.filter(F.col("action") == name)
        for name in ("insert", "delete", "update")
    )
    existing_ids, delete_ids, update_ids = run_concurrently(
        tables.spark, *(IdSet.of(df).stored for df in (pool, deletes, updates))
    )
    unexported = pool.filter(~exp.eqNullSafe(codes.EXPORTED))
    changed_rows = delete_ids.members(pool).union(update_ids.members(unexported))
    affected_partitions = tuple(
        changed_rows.agg(F.collect_set(pool_partition())).first()[0]
    )

    def is_affected(partition: str) -> bool:
        return not partition or partition.startswith(affected_partitions)

    if affected_partitions:
        rows = update_ids.marked(
            delete_ids.others(tables.read(POOL, is_affected)), "flagged"
        )
        rows = rows.withColumn(
            "exp", F.when(F.col("flagged"), codes.EXPORTED).otherwise(exp)
        )
        tables.replace(POOL, rows.select(*pool.columns), pool_partition(), is_affected)
    add_to_pool(tables, existing_ids.others(inserts).select("row.*"))


def _update_quotas(tables: Transaction, changes: DataFrame) -> None:
    ledger = QuotaLedger(tables)
    balance = F.col("balance")
    changes = changes.select(*QUOTA_KEY, "old_value", "new_value")
    is_expected = balance.eqNullSafe(F.col("old_value")) | balance.eqNullSafe(
        F.col("new_value")
    )
    matched = skew_join(ledger.rows(), changes, QUOTA_KEY, "inner")
    if conflict := matched.filter(~is_expected).orderBy(*QUOTA_KEY).first():
        raise BalanceConflictError(conflict, conflict.balance, conflict.old_value)
    ledger.set_balances(changes.withColumn("balance", F.col("new_value")))
