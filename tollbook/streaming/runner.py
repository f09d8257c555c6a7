"""Streaming query runner with exactly-once semantics for each micro-batch.

Every `start_...` function in this package takes `every`: the trigger interval in seconds for a
stream that runs until stopped, or None to process the available data and then stop. Checkpoints
are stored next to the output, so restarting a stream at the same location resumes it.
"""

from collections.abc import Callable
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tollbook.session import session_options
from tollbook.sources.location import Location
from tollbook.sources.scratch import scratch_scope
from tollbook.sources.store import Store, Transaction

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

_start_lock = Lock()


def start_micro_batches(
    name: str,
    stream_df: DataFrame,
    store: Store,
    batch_handler: Callable[[DataFrame, Transaction], None],
    every: int | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a stream that passes each micro-batch and a transaction to `batch_handler` to commit.

    The batch ID is committed with the batch's changes. If Spark replays a micro-batch that was
    committed just before a failure, the replay is detected and its changes are not applied again.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        txn = store.begin()
        if batch_id <= get_micro_batch_id(txn, name):
            # The batch must still be fully consumed so that Spark rebuilds the streaming state.
            batch_df.write.format("noop").mode("append").save()
            return
        txn.notes[_micro_batch_id_key(name)] = batch_id
        with scratch_scope():
            batch_handler(batch_df, txn)

    trigger = (
        {"availableNow": True}
        if every is None
        else {"processingTime": f"{every} seconds"}
    )
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    # A query copies the session config at startup, so the options only need to be set until then.
    with _start_lock, session_options(
        stream_df.sparkSession, _stream_options(stream_df.sparkSession)
    ):
        return writer.option(
            "checkpointLocation", checkpoint_folder(store.root, name).path
        ).start()


def get_micro_batch_id(txn: Transaction, name: str) -> int:
    """Return the stream's current or last committed batch ID (0-based) in `txn`, or -1 if none."""
    return txn.notes.get(_micro_batch_id_key(name), -1)


def checkpoint_folder(root: Location, name: str) -> Location:
    """Return the checkpoint location (progress and state) of a stream that writes to a store."""
    return root / "progress" / name


def _micro_batch_id_key(name: str) -> str:
    return f"{name}_portion"


def _stream_options(spark: SparkSession) -> dict[str, str]:
    # No output waits for a watermark, so a no-data micro-batch would only add a needless commit.
    options = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}
    if spark.conf.get(f"{_STATE_STORE_PREFIX}.providerClass", None) is None:
        # Use RocksDB because the IDs for a full lookback do not fit in executor heap memory.
        options[f"{_STATE_STORE_PREFIX}.providerClass"] = _ROCKSDB_PROVIDER
        options[f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled"] = (
            "true"
        )
        # Otherwise every partition of every stateful operator preallocates megabytes of disk.
        options[f"{_STATE_STORE_PREFIX}.rocksdb.allowFAllocate"] = "false"
    return options
