"""Capture late records that arrive behind a stream's watermark.

Stateful operators drop late rows and only report their count. To retain them, the input is also
routed through a second branch that bypasses the watermark and is unioned with the results. The sink
extracts the late records and commits them atomically with the micro-batch results, so a failure or
restart cannot persist one without the other.
"""

import json
import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tollbook.plans.id_index import IdIndex
from tollbook.sources.scratch import materialize
from tollbook.sources.store import Store, Transaction
from tollbook.streaming.runner import (
    get_micro_batch_id,
    checkpoint_folder,
    start_micro_batches,
)

LATE_RECORDS = "late_records"

_LATE_IDS = "late_ids"

MicroBatchHandler = Callable[[DataFrame, Transaction], None]

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class WatermarkedStream:
    """A stateful stream and its input.

    Attributes:
        records: The raw input records.
        event_time: The event-time expression compared against the watermark.
        results: The output of the stateful transformation.
    """

    name: str
    records: DataFrame
    event_time: Column
    results: DataFrame
    output_mode: str = "append"


def set_aside(late: DataFrame, work: Transaction) -> None:
    """Store each late record once, with all its columns. It may duplicate an on-time record."""
    index = IdIndex(work, _LATE_IDS)
    index.add(
        work.append(LATE_RECORDS, index.near(late).others(late.dropDuplicates(["id"])))
    )


def start_watermarked(
    stream: WatermarkedStream,
    store: Store,
    save_results: MicroBatchHandler,
    trigger_interval: int | None,
    save_late: MicroBatchHandler = set_aside,
) -> StreamingQuery:
    """Start a query that saves each micro-batch's results and late records in one transaction.

    `save_results` must first write the results without a shuffle. That write only counts the late
    records; if there are any, a second scan fetches them for `save_late`.
    """
    record, result = F.col("record"), F.col("result")
    bypass_df = stream.records.select(
        F.struct("*").alias("record"), stream.event_time.alias("time")
    )
    combined_df = stream.results.select(F.struct("*").alias("result")).unionByName(
        bypass_df, True
    )

    def process_batch(batch_df: DataFrame, work: Transaction) -> None:
        is_late = F.col("time") <= watermark(work, stream.name)
        observation = Observation()
        observed_df = batch_df.observe(observation, F.count_if(is_late).alias("late"))
        save_results(observed_df.filter(result.isNotNull()).select("result.*"), work)
        if late_count := observation.get["late"]:
            logger.warning(
                "%d rows came behind the watermark of the %s stream",
                late_count,
                stream.name,
            )
            late_df = batch_df.filter(record.isNotNull() & is_late).select("record.*")
            save_late(materialize(late_df, "late"), work)
        work.commit()

    return start_micro_batches(
        stream.name,
        combined_df,
        store,
        process_batch,
        trigger_interval,
        stream.output_mode,
    )


def watermark(work: Transaction, stream_name: str) -> Column:
    """Return the watermark that stateful operators use to drop late rows in this micro-batch.

    This is the watermark in Spark's offset log entry for the previous micro-batch. Unlike a
    progress report, the offset log survives a restart.
    """
    watermark_ms = 0
    if batch_id := get_micro_batch_id(work, stream_name):
        offset_entry = (
            checkpoint_folder(work.root, stream_name) / "offsets" / str(batch_id - 1)
        ).read_text()
        watermark_ms = json.loads(offset_entry.splitlines()[1])["batchWatermarkMs"]
    return F.timestamp_millis(F.lit(watermark_ms))
