"""Set shuffle partition counts from data size, overriding the session setting."""

import math
from contextlib import AbstractContextManager

from pyspark.sql import SparkSession

from tollbook.session import session_options

TASK_BYTES_CONF = "spark.sql.adaptive.advisoryPartitionSizeInBytes"

_MIN_BYTES_PER_TASK_PAIR = 1_024


def estimate_task_count(spark: SparkSession, size_bytes: int) -> int:
    """Estimate the task count from the advisory partition size, with at least one task per core.

    A shuffle keeps an index entry for every map/reduce task pair. To keep that overhead below the
    data size, the count is capped so that each pair exchanges at least a kilobyte.
    """
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    target_tasks = math.ceil(size_bytes / parse_bytes(spark.conf.get(TASK_BYTES_CONF)))
    max_tasks = math.isqrt(size_bytes // _MIN_BYTES_PER_TASK_PAIR)
    return max(spark.sparkContext.defaultParallelism, min(target_tasks, max_tasks))


def override_shuffle_partitions(
    spark: SparkSession, n_partitions: int
) -> AbstractContextManager[None]:
    """Return a context manager that fixes the number of shuffle partitions.

    Unlike `repartition`, this still allows map-side aggregation and splitting of skewed
    partitions. It also enables cleanup of shuffle files as soon as each query finishes.
    """
    options = {
        "spark.sql.shuffle.partitions": str(n_partitions),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    }
    return session_options(spark, options)
