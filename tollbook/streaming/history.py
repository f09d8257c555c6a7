"""Ingest late, out-of-order or duplicate record files into a history table partitioned by day.

File lateness is unbounded, so the stream is stateless and uses no watermark. Records are
deduplicated against an index of ingested ids, and each micro-batch reads only the blocks it needs.
"""

from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tollbook.functions.times import at
from tollbook.plans.id_index import IdIndex
from tollbook.session import run_concurrently
from tollbook.settings import DEFAULTS, Settings
from tollbook.sources.history import HISTORY, history_partition
from tollbook.sources.store import Store, Transaction
from tollbook.streaming.runner import get_micro_batch_id, start_micro_batches

DELIVERY_LOG = "delivery_log"

_STREAM_NAME = "history"
_LANDED_IDS = "landed_ids"
_LATEST_ARRIVAL = "newest_arrival"
_COUNTS = ("received", "added", "late", "stored")


def start_history(
    feed_df: DataFrame,
    store: Store,
    settings: Settings = DEFAULTS,
    trigger_interval: int | None = None,
) -> StreamingQuery:
    """Deduplicate records, append them unchanged to their daily partition, and log each delivery.

    A delivery is one micro-batch, numbered from 1. For each `start_day` in it, the log counts the
    rows `received`, the records `added`, and the total `stored` afterwards. `late` counts added
    records that arrived more than the retention period before the latest arrival in prior batches.
    """

    def ingest_batch(batch_df: DataFrame, txn: Transaction) -> None:
        index = IdIndex(txn, _LANDED_IDS)
        new_df = index.near(batch_df).others(batch_df.dropDuplicates(["id"]))
        # Clock skew spreads a few records over many days. Rebalance to avoid a file per task per day.
        rebalanced_df = (
            new_df.withColumn("day", history_partition())
            .hint("rebalance", "day")
            .drop("day")
        )
        added_df = txn.append(HISTORY, rebalanced_df, history_partition())
        run_concurrently(
            txn.spark,
            lambda: index.add(added_df),
            lambda: _log_delivery(txn, batch_df, added_df, settings),
        )
        txn.commit()

    return start_micro_batches(
        _STREAM_NAME, feed_df, store, ingest_batch, trigger_interval
    )


def _log_delivery(
    txn: Transaction, received_df: DataFrame, added_df: DataFrame, settings: Settings
) -> None:
    def select_counts(df: DataFrame, **counts: Column) -> DataFrame:
        count_columns = (
            count.cast("bigint").alias(name) for name, count in counts.items()
        )
        return df.select(
            F.to_date("starttime").alias("start_day"), "loaded_at", *count_columns
        )

    one, observation = F.lit(1), Observation()
    expires_at = F.col("loaded_at") + timedelta(hours=settings.retention_hours)
    event_dfs = [
        select_counts(received_df, received=one),
        select_counts(
            added_df,
            added=one,
            stored=one,
            late=expires_at < at(txn.moment(_LATEST_ARRIVAL)),
        ),
    ]
    if txn.has(DELIVERY_LOG):
        event_dfs.append(
            txn.read(DELIVERY_LOG).select("start_day", F.col("added").alias("stored"))
        )
    totals = (F.zeroifnull(F.sum(name)).alias(name) for name in _COUNTS)
    txn.append(
        DELIVERY_LOG,
        reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), event_dfs)
        .groupBy("start_day")
        .agg(*totals, F.max("loaded_at").alias("newest"))
        .filter(F.col("received") > 0)
        .observe(observation, F.max("newest").alias("newest"))
        .select(
            F.lit(get_micro_batch_id(txn, _STREAM_NAME) + 1).alias("delivery"),
            "start_day",
            *_COUNTS,
        ),
    )
    if latest_arrival := observation.get["newest"]:
        txn.advance(_LATEST_ARRIVAL, latest_arrival)
