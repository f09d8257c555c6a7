"""Merge-on-read quota storage, where the cost of a charge depends only on the keys drawn on.

The `quotas` table holds the balances as of its last rewrite. Later draws from rating are appended
to `quota_draws` and compacted into the table once they reach a fraction of its size. Bytes written,
including compaction, therefore scale with the number of payers rather than the table size. A draw
never makes a key unusable, so the unusable keys are also stored, and are recomputed only when the
table is replaced.
"""

import math
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollbook.operators.quotas import (
    QUOTA_KEY,
    QUOTA_TERMS,
    apply_draws,
    upsert_quotas,
    with_new_balances,
)
from tollbook.operators.skew import estimated_bytes, skew_join, measured
from tollbook.operators.validation import quota_faults
from tollbook.sources.scratch import materialize, materialize_with_metric
from tollbook.sources.store import PartitionFilter, Store, Transaction

QUOTAS = "quotas"
QUOTA_DRAWS = "quota_draws"
QUOTA_FAULTS = "quota_faults"

# Larger tables are bucketed by phone, so looking up a few payers reads only part of the table.
BUCKET_BYTES = 16 << 20
COMPACTION_RATIO = 0.25

_MAX_BUCKETS = 4_096
_BUCKET_NAME_SEPARATOR = " of "
# Metadata key for the version stamp of the quota table whose unusable keys are stored.
_VALIDATED_QUOTAS = "examined_quotas"

RowFilter = Callable[[DataFrame], DataFrame]


class QuotaLedger:
    """Reads and updates a store's quotas within one transaction."""

    def __init__(self, txn: Transaction) -> None:
        self._work = txn

    def rows(self, key_filter: RowFilter = lambda rows: rows) -> DataFrame:
        """Return the quota rows with their current balances, optionally filtered by key."""
        return self._current(self._work.read(QUOTAS), key_filter)

    def rows_of(self, phones: DataFrame) -> DataFrame:
        """Materialize and return the quota rows with current balances for each `un` in `phones`."""
        phones, buckets = materialize_with_metric(
            phones.select("un").dropna().distinct(),
            "payers",
            F.collect_set(self._bucket()),
        )
        bucket_rows = self._work.read(QUOTAS, _bucket_filter(buckets))
        return materialize(
            self._current(bucket_rows, lambda rows: _filter_by_phones(rows, phones)),
            "quotas",
        )

    def faults(self) -> DataFrame:
        """Return the keys that a message may draw on but that are unusable."""
        txn = self._work
        if not self.is_examined():
            txn.replace(QUOTA_FAULTS, quota_faults(txn.read(QUOTAS)))
            txn.notes[_VALIDATED_QUOTAS] = txn.stamp(QUOTAS)
        return txn.read(QUOTA_FAULTS)

    def faults_stamp(self) -> str:
        """Return a version stamp that changes whenever `faults` may have changed."""
        self.faults()
        return self._work.stamp(QUOTA_FAULTS)

    def is_examined(self) -> bool:
        """Return whether the stored `faults` are up to date with the quota table."""
        return self._work.notes.get(_VALIDATED_QUOTAS) == self._work.stamp(QUOTAS)

    def charge(self, movements: DataFrame) -> None:
        """Deduct from each key the difference between its `opening` and `closing` balances.

        The deduction applies to the current balance, which is floored at 0.
        """
        txn = self._work
        txn.append(QUOTA_DRAWS, _movements_to_draws(movements))
        draw_bytes, quota_bytes = (
            estimated_bytes(txn.read(table)) for table in (QUOTA_DRAWS, QUOTAS)
        )
        if draw_bytes >= COMPACTION_RATIO * quota_bytes:
            self.replace(self.rows(), same_faults=True)

    def charge_in_place(self, movements: DataFrame) -> None:
        """Charge the base table directly, for readers and writers unaware of `quota_draws`."""
        draws = _movements_to_draws(movements)
        self._change(draws, lambda rows: apply_draws(rows, draws))

    def replace(self, rows: DataFrame, same_faults: bool = False) -> DataFrame:
        """Overwrite the table with `rows`, clear outstanding draws and return the stored rows.

        Args:
            same_faults: Whether the rows have the same unusable keys as the table they replace.
        """
        if self._work.has(QUOTAS):
            size_reference = self._work.read(QUOTAS)
        else:
            rows = size_reference = measured(rows)
        num_buckets = min(
            math.ceil(estimated_bytes(size_reference) / BUCKET_BYTES), _MAX_BUCKETS
        )
        stored = self._write(rows, num_buckets, None, same_faults)
        self._work.drop(QUOTA_DRAWS)
        return stored

    def set_balances(self, balances: DataFrame) -> None:
        """Set `balance` for keys that must be unique and usable, widening to bigint if needed."""
        keys = balances.select(*QUOTA_KEY)
        balance = F.col("balance")
        stored_type = self._work.read(QUOTAS).schema["balance"].dataType
        if not balances.filter(
            ~balance.try_cast(stored_type).eqNullSafe(balance)
        ).isEmpty():
            widened = self.rows().withColumn("balance", balance.cast("bigint"))
            self.replace(widened, same_faults=True)
        if self._change(keys, lambda rows: with_new_balances(rows, balances)):
            self._strike(QUOTA_DRAWS, keys)

    def upsert(self, rows: DataFrame, mends: bool = True) -> None:
        """Upsert one usable row per key, replacing all existing rows for that key.

        Args:
            mends: Whether some of the keys may previously have been unusable.
        """
        txn = self._work
        keys = rows.select(*QUOTA_KEY)
        was_validated = self.is_examined()
        upsert_by_bucket(txn, QUOTAS, rows)
        self._strike(QUOTA_DRAWS, keys)
        if was_validated:
            if mends:
                self._strike(QUOTA_FAULTS, keys)
            txn.notes[_VALIDATED_QUOTAS] = txn.stamp(QUOTAS)

    def _strike(self, table: str, keys: DataFrame) -> None:
        if self._work.has(table):
            self._work.replace(
                table, skew_join(self._work.read(table), keys, QUOTA_KEY, "anti")
            )

    def _change(
        self, keys: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> bool:
        """Apply `transform` to the buckets for `keys` and return whether any were rewritten."""
        if buckets := keys.agg(F.collect_set(self._bucket())).first()[0]:
            partition_filter = _bucket_filter(buckets)
            self._write(
                transform(self._work.read(QUOTAS, partition_filter)),
                self._buckets(),
                partition_filter,
            )
        return bool(buckets)

    def _current(self, rows: DataFrame, key_filter: RowFilter) -> DataFrame:
        if not self._work.has(QUOTA_DRAWS):
            return key_filter(rows)
        return apply_draws(key_filter(rows), key_filter(self._work.read(QUOTA_DRAWS)))

    def _write(
        self,
        rows: DataFrame,
        num_buckets: int,
        only: PartitionFilter | None,
        same_faults: bool = True,
    ) -> DataFrame:
        stays_validated = same_faults and self.is_examined()
        stored = self._work.replace(QUOTAS, *_assign_buckets(rows, num_buckets), only)
        if stays_validated:
            self._work.notes[_VALIDATED_QUOTAS] = self._work.stamp(QUOTAS)
        return stored

    def _buckets(self) -> int:
        return _bucket_count(self._work, QUOTAS)

    def _bucket(self) -> Column:
        return _bucket_partition(self._buckets())


def read_current_quotas(store: Store) -> DataFrame:
    """Return the store's committed quotas with all draws deducted from their balances."""
    return QuotaLedger(store.begin()).rows()


def upsert_by_bucket(txn: Transaction, table: str, rows: DataFrame) -> None:
    """Upsert rows into a stored quota table, replacing all existing rows for their keys.

    Only the buckets for those keys are rewritten, unless the rows widen the balance column's type.
    """
    rows = rows.select(*QUOTA_KEY, *QUOTA_TERMS)
    num_buckets = _bucket_count(txn, table)
    if not txn.has(table):
        txn.replace(table, rows)
    elif buckets := rows.agg(F.collect_set(_bucket_partition(num_buckets))).first()[0]:
        stored = txn.read(table)
        partition_filter = (
            _bucket_filter(buckets)
            if rows.unionByName(stored).dtypes == stored.dtypes
            else None
        )
        txn.replace(
            table,
            *_assign_buckets(
                upsert_quotas(txn.read(table, partition_filter), rows), num_buckets
            ),
            partition_filter,
        )


def _movements_to_draws(movements: DataFrame) -> DataFrame:
    drawn = F.col("opening") - F.col("closing")
    return movements.filter(drawn > 0).select(*QUOTA_KEY, drawn.alias("drawn"))


def _bucket_filter(buckets: Iterable[str]) -> PartitionFilter:
    """Return a partition filter for the given buckets and any rows appended without a bucket."""
    return {"", *buckets}.__contains__


def _filter_by_phones(rows: DataFrame, phones: DataFrame) -> DataFrame:
    return skew_join(rows, phones, ["un"], "semi")


def _assign_buckets(
    rows: DataFrame, num_buckets: int
) -> tuple[DataFrame, Column | None]:
    """Return the rows laid out by bucket and their partition column (None if unbucketed)."""
    bucket = _bucket_partition(num_buckets)
    return (rows.repartition(bucket), bucket) if num_buckets > 1 else (rows, None)


def _bucket_count(txn: Transaction, table: str) -> int:
    return max(
        (
            int(name.partition(_BUCKET_NAME_SEPARATOR)[2] or 1)
            for name in txn.partitions(table)
        ),
        default=1,
    )


def _bucket_partition(num_buckets: int) -> Column:
    """Return the partition name for `un`, which is empty for an unbucketed table."""
    bucket_id = F.pmod(F.xxhash64("un"), F.lit(num_buckets))
    return (
        F.concat(bucket_id, F.lit(f"{_BUCKET_NAME_SEPARATOR}{num_buckets}"))
        if num_buckets > 1
        else F.lit("")
    )
