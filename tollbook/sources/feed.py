"""Stream tables from a folder of incoming files or by replaying stored history."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tollbook.schemas import TABLES, to_ddl
from tollbook.session import session_options
from tollbook.sources.location import Location
from tollbook.sources.scratch import scratch_folder
from tollbook.sources.tables import Source

# Sort columns that define the arrival order of each streamed table.
ARRIVAL_ORDER = {"cdr": ("loaded_at", "id"), "cdr_pool": ("id",)}

_WAVES_PER_MICRO_BATCH = 4
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def read_feed(
    spark: SparkSession,
    folder: str,
    table: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a folder and its subfolders, using the table's schema."""
    reader = spark.readStream.schema(to_ddl(TABLES[table])).option(
        "recursiveFileLookup", "true"
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def replay(
    source: Source,
    table: str,
    start_query: Callable[[DataFrame], StreamingQuery],
    min_batches: int = 3,
) -> None:
    """Replay all rows of a table through a streaming query, unchanged and in arrival order.

    Each micro-batch is added to the feed only after the previous one has been processed, so
    ordering does not depend on file system metadata. A micro-batch is limited to a few waves of
    tasks, so larger tables produce more micro-batches.

    Args:
        start_query: Starts or resumes a query on the feed that terminates once it has caught up.
    """
    spark, df = source.spark, source.read(table)
    input_partitions = max(1, df.rdd.getNumPartitions())
    files_per_batch = min(
        input_partitions, _WAVES_PER_MICRO_BATCH * spark.sparkContext.defaultParallelism
    )
    num_batches = max(min_batches, math.ceil(input_partitions / files_per_batch))
    folder = Location(spark, scratch_folder(spark, "replay"))
    staging = folder / "waiting"
    feed = folder / "feed"
    (
        df.withColumn("portion", F.spark_partition_id())
        .repartitionByRange(
            num_batches * files_per_batch, *ARRIVAL_ORDER[table], "portion"
        )
        .withColumn("portion", F.floor(F.spark_partition_id() / files_per_batch))
        .write.partitionBy("portion")
        .parquet(staging.path)
    )
    if not any(staging.children()):
        df.write.parquet((staging / "portion=0").path)
    feed.make_folder()
    # Streaming state partitions are never coalesced, so size them from the table unless configured.
    state_partitions = spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None) or str(
        num_batches * files_per_batch
    )
    for batch_index in sorted(
        int(batch_folder.name.partition("=")[2]) for batch_folder in staging.children()
    ):
        (staging / f"portion={batch_index}").move_to(feed / str(batch_index))
        with session_options(spark, {_SHUFFLE_PARTITIONS_KEY: state_partitions}):
            query = start_query(read_feed(spark, feed.path, table))
        query.awaitTermination()
