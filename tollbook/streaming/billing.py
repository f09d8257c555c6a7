"""Streaming jobs that publish billing files."""

from collections.abc import Callable
from datetime import datetime, timedelta
from threading import Event

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tollbook.functions.records import is_empty_sms
from tollbook.functions.times import (
    SECONDS_PER_HOUR,
    at,
    ceil_to,
    from_seconds,
    plus_seconds,
    to_seconds,
)
from tollbook.operators.id_sets import IdSet, bitmap_word_index
from tollbook.operators.ingest import (
    filter_billable,
    prefilter_subscribers,
    to_pool_rows,
    filter_unseen,
)
from tollbook.plans.export import Export, publish_saved
from tollbook.plans.ingest import backfill
from tollbook.plans.purge import purge_in_transaction
from tollbook.plans.queue import PendingQueue
from tollbook.plans.quota_book import QuotaLedger
from tollbook.plans.quotas import refresh_quotas_in_transaction
from tollbook.plans.state import (
    BILLED_LINES,
    FILES,
    POOL,
    PURGED_BEFORE,
    QUEUE,
    QUOTAS,
    add_to_pool,
    ever_known_ids,
    known_ids,
)
from tollbook.settings import DEFAULTS, Settings
from tollbook.sources.scratch import materialize, scratch_scope
from tollbook.sources.store import Store, Transaction
from tollbook.sources.tables import Source
from tollbook.streaming.cycle_log import log_cycles
from tollbook.streaming.runner import start_micro_batches

GRACE_SECONDS = 60

# Pool partition for records whose billing cycle is not due yet.
_WAITING = "waiting"
# Metadata key for the last billed cycle, and its default before any cycle has been billed.
_LAST_CLOSED_CYCLE = "closed_cycle"
_EPOCH = datetime(1970, 1, 1)


def start_export(
    staged_df: DataFrame,
    store: Store,
    output: str,
    settings: Settings = DEFAULTS,
    trigger_interval: int | None = None,
    clock: Callable[[], datetime] = datetime.now,
) -> StreamingQuery:
    """Add each micro-batch of staged records to the pool, export pending records, and purge.

    Purged ids stay in the index, so a redelivered file is not billed twice.
    """

    def export_batch(batch_df: DataFrame, txn: Transaction) -> None:
        export = Export(txn, output, settings)
        add_to_pool(
            txn,
            filter_unseen(batch_df.dropDuplicates(["id"]), known_ids(txn, batch_df)),
        )
        export.stage()
        purge_in_transaction(txn, clock(), settings)
        export.save()
        export.publish()

    publish_saved(store.begin())
    return start_micro_batches(
        "export", staged_df, store, export_batch, trigger_interval
    )


class BillingStream:
    """End-to-end streaming pipeline from the raw record feed to billing files.

    A record is assigned to the first cycle at or after both its arrival and start times, or to the
    next open cycle if that one is already billed. A cycle is billed once the feed or the clock has
    advanced past it. All cycles completed by a micro-batch are billed in a single pass, so the
    files do not depend on micro-batch boundaries. The store must contain the initial quotas and
    must not contain a pool from another job.

    An exported id is evicted along with its pool row, so the retention period bounds the stream's
    state. Records that arrive after that are deduplicated against the billed lines.
    """

    def __init__(
        self, source: Source, store: Store, output: str, settings: Settings = DEFAULTS
    ) -> None:
        self._source = source
        self._store = store
        self._output = output
        self._settings = settings
        self._length = timedelta(seconds=settings.cycle_seconds)

    def run(
        self,
        feed_df: DataFrame,
        poll_interval: int | None = None,
        until: datetime = datetime.max,
        grace_seconds: int = GRACE_SECONDS,
        stop_event: Event | None = None,
        clock: Callable[[], datetime] = datetime.now,
    ) -> None:
        """Alternately process the feed and close elapsed cycles, up to `until` or a stop signal.

        Args:
            poll_interval: Seconds to wait between iterations. If None, run a single iteration.
            grace_seconds: How long a cycle stays open past its scheduled time for in-flight records.
        """
        stop_event = stop_event or Event()
        while True:
            cutoff = min(clock() - timedelta(seconds=grace_seconds), until)
            self.start(feed_df, until=until).awaitTermination()
            self.close_cycles(cutoff)
            if (
                poll_interval is None
                or cutoff == until
                or stop_event.wait(poll_interval)
            ):
                return

    def start(
        self, feed_df: DataFrame, until: datetime = datetime.max
    ) -> StreamingQuery:
        """Process the available records and bill the cycles the feed has passed, up to `until`."""

        def bill_batch(batch_df: DataFrame, txn: Transaction) -> None:
            # Keep the cycle of the latest arrival open, as more of its records may follow.
            open_cycle = self._cycle_of(F.max("loaded_at"))
            previous_cycle = plus_seconds(open_cycle, -self._settings.cycle_seconds)
            predates_purge = self._is_timely() & (
                F.col("starttime") < at(txn.moment(PURGED_BEFORE))
            )
            # An SMS with no segments produces no billed line to deduplicate against.
            is_eligible = self._is_timely() & ~(predates_purge & is_empty_sms())
            timely_df = batch_df.filter(is_eligible)
            summary_df = _summarize_micro_batch(batch_df, is_eligible, predates_purge)
            completed_cycle, pre_purge_count = summary_df.agg(
                previous_cycle, F.sum("forgotten")
            ).first()
            last_cycle = self._last_cycle_by(min(completed_cycle or _EPOCH, until))
            seen_ids = (
                ever_known_ids(txn, timely_df)
                if pre_purge_count
                else known_ids(txn, summary_df)
            )
            added_df = add_to_pool(
                txn, self._admit(timely_df, seen_ids, txn), _partition_by(last_cycle)
            )
            if last_cycle > _last_closed_cycle(txn):
                self._bill(txn, last_cycle, added_df)
            else:
                txn.commit()

        publish_saved(self._store.begin())
        return start_micro_batches(
            "billing", feed_df, self._store, bill_batch, every=None
        )

    def close_cycles(self, until: datetime) -> None:
        """Bill the open cycles up to `until`. All arrivals up to then must already be processed."""
        txn = self._store.begin()
        last_cycle = self._last_cycle_by(until)
        if txn.has(POOL) and last_cycle > _last_closed_cycle(txn):
            with scratch_scope():
                self._bill(txn, last_cycle)

    def _admit(
        self, timely_df: DataFrame, seen_ids: IdSet, txn: Transaction
    ) -> DataFrame:
        """Build pool rows for the unseen billable records, each with its `cycle_at`."""
        handlers_df, subscribers_df = self._source.read_all(
            "resourcehandlers", "un_data"
        )
        cycle = F.greatest(
            self._own_cycle(), at(_last_closed_cycle(txn) + self._length)
        )
        billable_df = filter_billable(
            timely_df.withColumn("cycle_at", cycle), handlers_df
        )
        return to_pool_rows(
            billable_df,
            prefilter_subscribers(billable_df, subscribers_df),
            seen_ids,
            ["cycle_at"],
        )

    def _bill(
        self, txn: Transaction, last_cycle: datetime, added_df: DataFrame | None = None
    ) -> None:
        """Bill the records due by `last_cycle`. Due rows in `added_df` are already queued."""
        export = Export(txn, self._output, self._settings, last_cycle)
        if self._settings.follow_quotas:
            refresh_quotas_in_transaction(txn, self._source.read(QUOTAS))
        waiting_df = txn.read(POOL, _is_waiting)
        reassigned_df = txn.replace(
            POOL, waiting_df, _partition_by(last_cycle), _is_waiting
        )
        due_df = (
            reassigned_df if added_df is None else reassigned_df.union(added_df)
        ).filter(_is_due(last_cycle))
        if (
            not PendingQueue(txn, QuotaLedger(txn), self._settings).judges_again
            and due_df.isEmpty()
        ):
            manifest_df = txn.read(FILES).limit(0)
        else:
            manifest_df = export.stage(by=["cycle_at"], lines_table=BILLED_LINES)
        log_cycles(txn, due_df, manifest_df, last_cycle, self._settings)
        purge_in_transaction(txn, last_cycle, self._settings, forget=True)
        txn.advance(_LAST_CLOSED_CYCLE, last_cycle)
        export.save()
        export.publish()

    def _own_cycle(self) -> Column:
        return self._cycle_of(F.greatest("loaded_at", "starttime"))

    def _is_timely(self) -> Column:
        lookback_seconds = self._settings.lookback_hours * SECONDS_PER_HOUR
        return F.col("starttime") > plus_seconds(self._own_cycle(), -lookback_seconds)

    def _cycle_of(self, timestamp: Column) -> Column:
        return from_seconds(
            ceil_to(to_seconds(timestamp), self._settings.cycle_seconds)
        )

    def _last_cycle_by(self, timestamp: datetime) -> datetime:
        return timestamp - (timestamp - _EPOCH) % self._length


def backfill_stream(
    source: Source,
    store: Store,
    start: datetime,
    end: datetime,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Backfill records into the next cycle of a `BillingStream` that has billed at least once."""

    def stage(txn: Transaction, df: DataFrame) -> DataFrame:
        next_cycle = plus_seconds(at(_last_closed_cycle(txn)), settings.cycle_seconds)
        return add_to_pool(txn, df.withColumn("cycle_at", next_cycle), F.lit(_WAITING))

    return backfill(source, store, start, end, stage)


def _summarize_micro_batch(
    batch_df: DataFrame, is_eligible: Column, predates_purge: Column
) -> DataFrame:
    """Return an eligible `id`, the latest arrival and the `predates_purge` count per bitmap word.

    Every scan of a micro-batch reads all columns, including logs, so one scan computes all three.
    """
    summary_df = batch_df.groupBy(bitmap_word_index().alias("word")).agg(
        F.min(F.when(is_eligible, F.col("id"))).alias("id"),
        F.max("loaded_at").alias("loaded_at"),
        F.count_if(predates_purge).alias("forgotten"),
    )
    return materialize(summary_df.drop("word"), "outline")


def _last_closed_cycle(txn: Transaction) -> datetime:
    return max(txn.moment(_LAST_CLOSED_CYCLE), _EPOCH)


def _is_due(last_cycle: datetime) -> Column:
    return F.col("cycle_at") <= at(last_cycle)


def _partition_by(last_cycle: datetime) -> Column:
    return F.when(_is_due(last_cycle), QUEUE).otherwise(_WAITING)


def _is_waiting(partition: str) -> bool:
    return partition == _WAITING
