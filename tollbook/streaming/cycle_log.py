"""Per-cycle metrics for the billing stream, where a single pass can bill many cycles."""

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tollbook.functions.times import (
    SECONDS_PER_HOUR,
    at,
    ceil_to,
    from_seconds,
    to_seconds,
)
from tollbook.operators.pool import is_expired, retention_cut
from tollbook.plans.purge import holds_rows_before
from tollbook.plans.state import POOL, QUARANTINE
from tollbook.settings import Settings
from tollbook.sources.scratch import materialize_with_metric
from tollbook.sources.store import Transaction

CYCLE_LOG = "cycle_log"

_COUNTS = ("added", "rejected", "exported", "lines", "files", "purged")
# Metadata key for the next cycle to log (in epoch seconds) and the pool's row count before it.
_POSITION = "cycle_log_position"


def log_cycles(
    txn: Transaction,
    added_df: DataFrame,
    manifest_df: DataFrame,
    last_cycle: datetime,
    settings: Settings,
) -> None:
    """Append one row per cycle up to `last_cycle`. The log starts at the first cycle to add a record.

    Call this between the export and purge steps of a billing pass. A rejected record that is
    exported after being corrected counts towards the first cycle of that pass.

    Args:
        added_df: The pool rows added by the cycles in this pass.
        manifest_df: The files exported in this pass.
    """
    cycle_seconds = settings.cycle_seconds
    cycle_epoch = to_seconds(F.col("cycle_at"))
    next_epoch, pool_row_count = txn.notes.get(_POSITION, (None, 0))
    cutoff = retention_cut(last_cycle, settings.retention_hours)
    expiry_epoch = ceil_to(
        to_seconds(F.col("starttime"))
        + settings.retention_hours * SECONDS_PER_HOUR
        + 1,
        cycle_seconds,
    )

    def select_counts(
        df: DataFrame, event_epoch: Column, **counts: Column
    ) -> DataFrame:
        count_columns = (count.alias(name) for name, count in counts.items())
        return df.select(
            F.greatest(event_epoch, F.lit(next_epoch)).alias("second"), *count_columns
        )

    one = F.lit(1)
    expired_df = txn.read(POOL, partial(holds_rows_before, cutoff)).filter(
        is_expired(cutoff)
    )
    event_dfs = (
        select_counts(added_df, cycle_epoch, added=one),
        select_counts(
            txn.read(QUARANTINE).filter(cycle_epoch >= (next_epoch or cycle_epoch)),
            cycle_epoch,
            rejected=one,
        ),
        select_counts(
            manifest_df,
            cycle_epoch,
            exported=F.col("records"),
            lines=F.col("lines"),
            files=one,
        ),
        select_counts(expired_df, F.greatest(cycle_epoch, expiry_epoch), purged=one),
    )
    pool_delta = F.col("added") - F.col("purged")
    totals_df, (earliest_epoch, end_epoch, total_delta) = materialize_with_metric(
        reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), event_dfs)
        .groupBy("second")
        .agg(*(F.zeroifnull(F.sum(name)).alias(name) for name in _COUNTS)),
        "cycles",
        F.array(
            F.min("second"),
            to_seconds(at(last_cycle)) + cycle_seconds,
            F.sum(pool_delta),
        ),
    )
    start_epoch = next_epoch or earliest_epoch or end_epoch
    cycles_df = (
        txn.spark.range(start_epoch, end_epoch, cycle_seconds, 1)
        .toDF("second")
        .join(totals_df, "second", "left")
    )
    # The unpartitioned window is safe: it only covers one row per cycle in this pass.
    running_pool_count = pool_row_count + F.sum(pool_delta).over(
        Window.orderBy("second")
    )
    txn.append(
        CYCLE_LOG,
        cycles_df.fillna(0).select(
            from_seconds(F.col("second")).alias("cycle_at"),
            *_COUNTS,
            running_pool_count.alias("pool_rows")
        ),
    )
    if start_epoch < end_epoch:
        txn.notes[_POSITION] = end_epoch, pool_row_count + (total_delta or 0)
