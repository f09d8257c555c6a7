"""Splitting records into batches in id order, one batch per billing file."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tollbook.functions.lines import file_name
from tollbook.functions.records import line_count
from tollbook.operators.running import RunningAggregate, with_running_aggregates

# Capacity of an id block in batches. Bounds the candidate spans per record in the range join.
_BATCHES_PER_BLOCK = 8


def with_row_number(
    df: DataFrame, by: Sequence[str] = (), like: DataFrame | None = None
) -> DataFrame:
    """Add `place`, the 1-based row number in id order.

    Args:
        by: Partition columns, such as the billing cycle. Numbering restarts in each partition.
        like: A cheaper DataFrame with a similar id distribution, used to choose range boundaries.
    """
    return with_running_aggregates(
        df, by, ["id"], {"place": RunningAggregate(F.sum, F.lit(1))}, like
    )


def number_records(
    records: DataFrame, by: Sequence[str] = (), like: DataFrame | None = None
) -> DataFrame:
    """Return each record's `id`, line count (`lines`) and `place` from `with_row_number`."""
    return with_row_number(
        records.select(*by, "id", line_count().alias("lines")), by, like
    )


def get_first_batch(
    records: DataFrame, records_per_file: int, like: DataFrame | None = None
) -> DataFrame:
    """Return the first `records_per_file` numbered records in id order.

    A plain top-k would shuffle that many rows from every input partition to a single task.
    """
    return number_records(records, like=like).filter(F.col("place") <= records_per_file)


def with_batch_number(
    numbered_df: DataFrame, records_per_file: Column | int
) -> DataFrame:
    """Add a 0-based `batch_no` to numbered records."""
    batch_no = F.call_function("div", F.col("place") - 1, F.lit(records_per_file))
    return numbered_df.withColumn("batch_no", batch_no)


def compute_batch_spans(
    records: DataFrame, records_per_file: int, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the `min_id` and `max_id` of each batch within each id `block`.

    A span is `ambiguous` if it has a null or duplicate key, so may not identify a record's batch.
    """
    id_col = F.col("id")
    aggregates = {
        "place": RunningAggregate(F.sum, F.lit(1)),
        "previous": RunningAggregate(F.max, id_col, before=True),
    }
    is_ambiguous = id_col.eqNullSafe(F.col("previous"))
    for name in by:
        is_ambiguous |= F.isnull(name)
    return (
        with_batch_number(
            with_running_aggregates(
                records.select(*by, id_col), by, ["id"], aggregates
            ),
            records_per_file,
        )
        .groupBy(*by, _id_block(records_per_file), "batch_no")
        .agg(
            F.min(id_col).alias("min_id"),
            F.max(id_col).alias("max_id"),
            F.bool_or(is_ambiguous).alias("ambiguous"),
        )
        .select("*", batch_key(by))
    )


def assign_batches_from_spans(
    records: DataFrame, spans: DataFrame, records_per_file: int, by: Sequence[str] = ()
) -> DataFrame:
    """Add `batch_no` and `batch` from `spans`, which must be broadcastable and unambiguous."""
    return (
        records.select("*", _id_block(records_per_file))
        .join(F.broadcast(spans), [*by, "block"])
        .filter(F.col("id").between(F.col("min_id"), F.col("max_id")))
        .select(*records.columns, "batch_no", "batch")
    )


def build_batch_manifest(
    numbered_df: DataFrame, records_per_file: Column | int, by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per batch with its id range, record and line counts, and file name."""
    return summarise_batches(with_batch_number(numbered_df, records_per_file), by)


def summarise_batches(batched_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Like `build_batch_manifest`, but for records that already have `batch_no` and `lines`."""
    return (
        batched_df.groupBy(*by, "batch_no")
        .agg(
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
            F.count("*").alias("records"),
            F.sum("lines").alias("lines"),
        )
        .withColumn("file_name", file_name(F.col("min_id"), F.col("records")))
    )


def batch_key(by: Sequence[str] = ()) -> Column:
    """Build a path-safe batch identifier from the `by` columns and `batch_no`."""
    digits = (F.regexp_replace(F.col(name).cast("string"), "[^0-9]", "") for name in by)
    return F.concat_ws("-", *digits, "batch_no").alias("batch")


def build_ledger_entries(batched_df: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each record's `batch`, `lines`, `first_line_no` within the batch, and `last_tag`."""
    batch_window = Window.partitionBy("batch").orderBy("id")
    first_line = F.sum("lines").over(batch_window) - F.col("lines") + 1
    last_tags = lines.groupBy("id").agg(F.max_by("tag", "segment").alias("last_tag"))
    return (
        batched_df.select("id", "batch", line_count().alias("lines"))
        .withColumn("first_line_no", F.when(F.col("lines") > 0, first_line))
        .join(last_tags, "id", "left")
    )


def _id_block(records_per_file: int) -> Column:
    bits = min((_BATCHES_PER_BLOCK * records_per_file).bit_length() - 1, 63)
    return F.shiftright("id", bits).alias("block")
