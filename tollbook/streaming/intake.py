"""Ingest raw call records from a feed with at-least-once delivery."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tollbook.functions.records import arrival_delay, is_timely
from tollbook.functions.times import to_event_time
from tollbook.operators.ingest import (
    filter_billable,
    prefilter_subscribers,
    to_pool_rows,
    filter_unseen,
)
from tollbook.plans.id_index import IdIndex
from tollbook.plans.state import add_to_pool, known_ids
from tollbook.session import run_concurrently
from tollbook.settings import DEFAULTS, Settings
from tollbook.sources.store import Store, Transaction
from tollbook.sources.tables import Source
from tollbook.streaming.lateness import WatermarkedStream, start_watermarked
from tollbook.streaming.runner import start_micro_batches

RECORDS = "records"
UNTIMELY = "untimely_records"

_UNTIMELY_IDS = "untimely_ids"


def start_dedup(
    feed_df: DataFrame,
    store: Store,
    settings: Settings = DEFAULTS,
    trigger_interval: int | None = None,
) -> StreamingQuery:
    """Deduplicate the feed into a stored table, regardless of the order in which files arrive.

    Ids stay in state for the retention period, with the watermark on arrival time. Unlike start
    time, it is never missing or wrong, and it is identical across duplicates. Records behind the
    watermark are checked against the table, in the only daily partition that can hold a duplicate.
    """
    arrival_time = to_event_time(F.col("loaded_at"))
    arrival_date = F.to_date("loaded_at").cast("string")
    deduplicated_df = (
        feed_df.withColumn("arrival", arrival_time)
        .withWatermark("arrival", f"{settings.retention_hours} hours")
        .dropDuplicates(["id", "arrival"])
        .drop("arrival")
    )

    def append_records(records_df: DataFrame, txn: Transaction) -> None:
        txn.append(RECORDS, records_df, arrival_date)

    def append_missing(late_df: DataFrame, txn: Transaction) -> None:
        partition_dates = set(late_df.agg(F.collect_set(arrival_date)).first()[0])
        append_records(
            filter_unseen(
                late_df.dropDuplicates(["id"]),
                txn.read(RECORDS, partition_dates.__contains__),
            ),
            txn,
        )

    stream = WatermarkedStream("dedup", feed_df, arrival_time, deduplicated_df)
    return start_watermarked(
        stream, store, append_records, trigger_interval, save_late=append_missing
    )


def start_ingest(
    feed_df: DataFrame,
    source: Source,
    store: Store,
    settings: Settings = DEFAULTS,
    trigger_interval: int | None = None,
) -> StreamingQuery:
    """Add timely billable records to the pool and route untimely records to a separate table.

    Lateness is measured against each record's own arrival time rather than a watermark, which a
    single future-dated record would advance past all valid records. Handlers and subscribers are
    reloaded for every micro-batch, but only the subscribers in that batch are shuffled. From the
    pool, a batch reads only the blocks of the seen-id index that it needs.

    Each untimely record is stored with its `reason`, its `delay_seconds`, and a `missed` flag that
    is true if timing alone excluded it from the pool.
    """
    is_on_time = is_timely(settings.lookback_hours)
    reason = (
        F.when(F.isnull("starttime"), "no_time")
        .when(F.col("starttime") > F.col("loaded_at"), "future")
        .when(~is_on_time, "too_late")
    )

    def ingest_batch(batch_df: DataFrame, txn: Transaction) -> None:
        handlers_df, subscribers_df = source.read_all("resourcehandlers", "un_data")
        billable_df = filter_billable(batch_df.filter(is_on_time), handlers_df)
        seen_ids = known_ids(txn, batch_df)

        def write_billable() -> None:
            add_to_pool(
                txn,
                to_pool_rows(
                    billable_df,
                    prefilter_subscribers(billable_df, subscribers_df),
                    seen_ids,
                ),
            )

        def write_untimely() -> None:
            untimely_df = batch_df.withColumn("reason", reason).filter(
                F.isnotnull("reason")
            )
            missed_df = filter_unseen(
                filter_billable(untimely_df, handlers_df).select("id").distinct(),
                seen_ids,
            )
            index = IdIndex(txn, _UNTIMELY_IDS)
            new_df = filter_unseen(
                untimely_df.dropDuplicates(["id"]), index.near(untimely_df)
            )
            new_df = new_df.withColumn("delay_seconds", arrival_delay())
            new_df = new_df.join(
                missed_df.withColumn("missed", F.lit(True)), "id", "left"
            )
            index.add(txn.append(UNTIMELY, new_df.fillna({"missed": False})))

        run_concurrently(txn.spark, write_billable, write_untimely)
        txn.commit()

    return start_micro_batches("ingest", feed_df, store, ingest_batch, trigger_interval)
