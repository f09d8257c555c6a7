"""Write, publish and read billing files.

Executors write each file and its copy (`twin=1`) to a staging folder, partitioned by batch key.
Publishing only renames the staged files, so a partial file never appears under its final name and
an interrupted publish can be retried.
"""

import logging
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tollbook import codes
from tollbook.functions.lines import decode_line, encode_line, render_line
from tollbook.sources.location import Location, NewFolder, TaskLocation
from tollbook.sources.shipping import ship_library

Folder = Location | TaskLocation

_FILES_PER_TASK = 16
_RENAMES_PER_TASK = 200

logger = logging.getLogger(__name__)


def new_staging_folder(output: Location) -> NewFolder:
    """Create a hidden staging folder inside `output`, so renames never cross file systems."""
    return NewFolder(output, "_staging")


def stage_files(lines: DataFrame, num_files: int, staging: Location) -> None:
    """Write billing lines to the staging folder as one file and one copy per `batch`.

    `num_files` is an estimate used to choose the task count. Each file is written by a single task,
    with its size bounded by the records-per-file limit. Spark's text writer does not validate
    string bytes, so lines can be written in the billing files' own encoding.
    """
    num_tasks = max(
        lines.sparkSession.sparkContext.defaultParallelism, num_files // _FILES_PER_TASK
    )
    (
        lines.select("batch", "id", "segment", render_line().alias("line"))
        .withColumn("line", encode_line(F.col("line")))
        .repartition(num_tasks, "batch")
        .withColumn("twin", F.explode(F.array(F.lit(0), F.lit(1))))
        .sortWithinPartitions("twin", "batch", "id", "segment")
        .select("twin", "batch", F.col("line").cast("string"))
        .write.partitionBy("twin", "batch")
        .option("maxRecordsPerFile", 0)
        .text((staging / "files").path, compression="none", lineSep=codes.LINE_ENDING)
    )


def stage_empty_files(manifest: DataFrame, num_files: int, staging: Location) -> None:
    """Stage an empty file and copy for each of the `num_files` batches with records but no lines."""
    _for_each_file(
        manifest.filter(F.col("lines") == 0), num_files, _stage_empty_file, staging
    )


def publish_files(
    manifest: DataFrame, num_files: int, staging: Location, output: Location
) -> None:
    """Rename a manifest's staged files to their final names, copy first, replacing existing files.

    Files no longer in the staging folder are skipped. `num_files` is the approximate file count.
    """
    (output / codes.COPY_FOLDER).make_folder()
    _for_each_file(manifest, num_files, _publish_file, staging, output)


def read_billing_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines of a folder's files, non-recursively, into the `billing_archive` schema.

    `written_at` is the file's modification time in the session time zone.
    """
    raw_lines = spark.read.text(folder, lineSep=codes.LINE_ENDING).select(
        F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))).alias(
            "file_name"
        ),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"),
        decode_line(F.col("value").cast("binary")).alias("line"),
        F.col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("written_at"),
    )
    line_number = F.row_number().over(
        Window.partitionBy("file_name").orderBy("block", "row")
    )
    return raw_lines.select(
        "file_name", line_number.cast("bigint").alias("line_no"), "line", "written_at"
    )


def fingerprint_files(manifest: DataFrame, folder: str) -> DataFrame:
    """Return each file's line count, size in bytes, SHA-256 and whether its copy is identical.

    `records` comes from the manifest and is null for files not listed in it.
    """
    spark = manifest.sparkSession
    output = Location(spark, folder)
    files = _compute_fingerprints(spark, output)
    copies = _compute_fingerprints(spark, output / codes.COPY_FOLDER)
    return (
        files.join(manifest.select("file_name", "records"), "file_name", "left")
        .join(
            copies.select("file_name", F.col("sha256").alias("twin")),
            "file_name",
            "left",
        )
        .select(
            "file_name",
            "records",
            "lines",
            "bytes",
            "sha256",
            F.col("sha256").eqNullSafe(F.col("twin")).alias("twin_equal"),
        )
    )


def _compute_fingerprints(spark: SparkSession, folder: Location) -> DataFrame:
    # Spark's readers skip empty files, so add them from the directory listing.
    empty_file_names = F.lit(
        [file.name for file in folder.children(only_empty=True)]
    ).cast("array<string>")
    contents = (
        spark.read.format("binaryFile")
        .load(folder.path)
        .select(F.substring_index("path", "/", -1).alias("file_name"), "content")
        .union(
            spark.range(1, numPartitions=1).select(
                F.explode(empty_file_names), F.lit(b"")
            )
        )
    )
    line_count = F.regexp_count(
        F.decode("content", "ISO-8859-1"), F.lit(codes.LINE_ENDING)
    )
    return contents.select(
        "file_name",
        line_count.cast("bigint").alias("lines"),
        F.octet_length("content").cast("bigint").alias("bytes"),
        F.sha2("content", 256).alias("sha256"),
    )


def _for_each_file(
    manifest: DataFrame,
    num_files: int,
    operation: Callable[..., None],
    *folders: Location,
) -> None:
    """Call an idempotent operation with each `batch`, its `file_name` and the given folders.

    Runs on executors, falling back to the driver for file systems accessible only through Hadoop.
    """
    paths = [folder.path for folder in folders]
    batch_files = manifest.select("batch", "file_name")

    def process_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        try:
            task_folders = [TaskLocation(path) for path in paths]
        except (OSError, ValueError):
            yield pa.record_batch({"unreached": [sum(map(len, record_batches))]})
            return
        for record_batch in record_batches:
            for row in record_batch.to_pylist():
                operation(*row.values(), *task_folders)

    ship_library(manifest.sparkSession)
    partitioned_files = batch_files.repartition(
        num_files // _RENAMES_PER_TASK + 1, "batch"
    )
    if partitioned_files.mapInArrow(process_partition, "unreached long").collect():
        logger.warning(
            "tasks cannot reach %s, so its files are handled one by one", paths[0]
        )
        for row in batch_files.toLocalIterator():
            operation(*row, *folders)


def _stage_empty_file(batch: str, file_name: str, staging: Folder) -> None:
    for copy_index in (0, 1):
        if not any(_staged_batch_folder(staging, copy_index, batch).children()):
            (_staged_batch_folder(staging, copy_index, batch) / file_name).write_bytes(
                b""
            )


def _publish_file(batch: str, file_name: str, staging: Folder, output: Folder) -> None:
    for copy_index, folder in ((1, output / codes.COPY_FOLDER), (0, output)):
        for file in _staged_batch_folder(staging, copy_index, batch).children():
            file.move_to(folder / file_name, replace=True)


def _staged_batch_folder(staging: Folder, copy_index: int, batch: str) -> Folder:
    return staging / "files" / f"twin={copy_index}" / f"batch={batch}"
