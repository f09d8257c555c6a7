"""The state tables that the billing jobs keep in their store."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollbook.functions.records import is_exported
from tollbook.operators.id_sets import IdSet
from tollbook.plans.id_index import IdIndex
from tollbook.plans.quota_book import (
    QUOTAS,
    QuotaLedger,
    read_current_quotas,
    upsert_by_bucket,
)
from tollbook.session import run_concurrently
from tollbook.sources.scratch import materialize, materialize_with_metric
from tollbook.sources.store import Store, Transaction
from tollbook.sources.tables import Source

POOL = "cdr_pool"
QUARANTINE = "quarantine"
FILES = "billing_files"
LEDGER = "billing_ledger"
# The typed lines published by the billing stream.
BILLED_LINES = "billed_lines"
# Index of the ids in the pool, plus those purged without the `forget` option.
SEEN_IDS = "seen_ids"
# Baseline copy of the operational quota table, as of the last read from or write-back to it.
BASE_QUOTAS = "written_quotas"

# The pool partition for unexported rows, and the name prefix of its id range partitions.
QUEUE = "queue"

# Metadata key for the purge watermark: exported records that start before it have been purged.
PURGED_BEFORE = "purged_before"
# Metadata key set once export flags or balances have diverged from the source.
HAS_BILLED = "has_billed"

# Legacy table of purged ids, found in stores that predate the seen-id index.
_PURGED_IDS = "purged_ids"


class StoredTables(Source):
    """A source that reads a store's input tables, with quotas at their current balances."""

    def __init__(self, store: Store) -> None:
        self.spark = store.spark
        self._store = store

    def read(self, table: str) -> DataFrame:
        return (
            read_current_quotas(self._store)
            if table == QUOTAS
            else self._store.read(table)
        )


def pool_partition() -> Column:
    """Return the pool's partition column: the start date for exported rows, otherwise the queue.

    This lets an export rewrite only the queue, and a purge only the oldest days.
    """
    return F.when(is_exported(), F.to_date("starttime").cast("string")).otherwise(QUEUE)


def is_queue(partition: str) -> bool:
    """Return whether a pool partition belongs to the queue."""
    return partition.startswith(QUEUE)


def seen_ids(work: Transaction) -> IdIndex:
    """Return the seen-id index, building it if the pool was stored without one."""
    index = IdIndex(work, SEEN_IDS)
    if not work.has(SEEN_IDS):
        for table in filter(work.has, (POOL, _PURGED_IDS)):
            index.add(work.read(table))
        work.drop(_PURGED_IDS)
    return index


def known_ids(work: Transaction, records: DataFrame) -> IdSet:
    """Return the subset of the seen-id index that may match the ids of `records`."""
    return seen_ids(work).near(records)


def ever_known_ids(work: Transaction, records: DataFrame) -> IdSet:
    """Return `known_ids` plus any ids in `records` that are not indexed but have a billed line."""
    indexed_ids = known_ids(work, records)
    if not work.has(BILLED_LINES):
        return indexed_ids
    unindexed_ids, id_bounds = materialize_with_metric(
        indexed_ids.others(records.select("id").distinct()),
        "ids",
        F.array(F.min("id"), F.max("id")),
    )
    lines = (
        work.read(BILLED_LINES)
        .select("id")
        .filter(F.col("id").between(*map(F.lit, id_bounds)))
    )
    billed_ids = IdSet.of(unindexed_ids.join(lines.distinct(), "id", "semi"))
    return indexed_ids | IdSet(materialize(billed_ids.words, "billed"))


def add_to_pool(
    work: Transaction, rows: DataFrame, partition: Column | None = None
) -> DataFrame:
    """Append rows to the stored pool and return them as read back from storage."""
    added = work.append(
        POOL, rows, pool_partition() if partition is None else partition
    )
    if work.has(SEEN_IDS):
        seen_ids(work).add(added)
    return added


def set_base_quotas(work: Transaction, rows: DataFrame) -> None:
    """Upsert rows into the baseline copy of the operational quota table."""
    upsert_by_bucket(work, BASE_QUOTAS, rows)


def store_table(work: Transaction, table: str, rows: DataFrame) -> DataFrame:
    """Replace the stored copy of an input table, using the layout that the jobs expect."""
    if table == QUOTAS:
        stored = QuotaLedger(work).replace(rows)
        work.copy(QUOTAS, BASE_QUOTAS)
        return stored
    if table == POOL:
        work.drop(SEEN_IDS)
    return work.replace(table, rows, pool_partition() if table == POOL else None)


def seed_state(store: Store, source: Source, *tables: str) -> Store:
    """Copy the given tables from the source, skipping those already in the store."""
    txn = store.begin()

    def copy_table(table: str) -> None:
        rows = source.read(table)
        if table == POOL:
            write_pool = partial(txn.replace, POOL, rows, pool_partition())
            run_concurrently(
                source.spark, write_pool, partial(IdIndex(txn, SEEN_IDS).add, rows)
            )
        else:
            store_table(txn, table, rows)

    if missing_tables := [table for table in tables if not txn.has(table)]:
        run_concurrently(
            source.spark, *(partial(copy_table, table) for table in missing_tables)
        )
        txn.commit()
    return store
