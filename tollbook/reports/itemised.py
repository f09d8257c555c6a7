"""Monthly account statements with a line item for every billed call and message."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollbook.functions.records import clamp_non_negative, is_sms
from tollbook.operators.archive import get_distinct_valid_lines
from tollbook.operators.running import RunningAggregate, with_running_aggregates
from tollbook.sources.scratch import materialize
from tollbook.sources.store import Store

STATEMENTS = "itemised_statements"

_DETAILS = ("starttime", "type", "dir", "an", "bn")


def itemise(archive: DataFrame) -> DataFrame:
    """Return one item per published record, with running totals per account and month.

    Items are numbered chronologically within each statement. Records published in multiple files
    are deduplicated, keeping the version from the earliest file.
    """
    fields = ["un", *_DETAILS, "duration"]
    line = F.struct("written_at", "file_name", "line_no", *fields)
    first_published = (
        get_distinct_valid_lines(archive, "id", "written_at", *fields)
        .groupBy("id", "file_name")
        .agg(F.min(line).alias("line"), F.count("*").alias("lines"))
        .groupBy("id")
        .agg(F.min(F.struct("line", "lines")).alias("first"))
        .select("id", "first.line.*", "first.lines")
    )
    items = first_published.select(
        "un",
        F.trunc(F.to_date("starttime"), "month").alias("statement_month"),
        "id",
        *_DETAILS,
        F.when(is_sms(), 0)
        .otherwise(clamp_non_negative(F.col("duration")))
        .alias("seconds"),
        F.when(is_sms(), F.col("lines")).otherwise(0).alias("segments"),
    )
    statement_key = items.columns[:2]
    sum_cols = ("seconds", "segments")
    running_totals = {
        f"{name}_so_far": RunningAggregate(F.sum, F.col(name)) for name in sum_cols
    }
    numbered = with_running_aggregates(
        materialize(items, "items"),
        statement_key,
        ["starttime", "id"],
        {"item_no": RunningAggregate(F.sum, F.lit(1)), **running_totals},
    )
    return numbered.select(
        *statement_key, "item_no", *items.columns[2:], *running_totals
    )


def store_statements(archive: DataFrame, store: Store) -> DataFrame:
    """Overwrite the stored statements, partitioned by month, and return them."""
    with store.transaction() as txn:
        return txn.replace(STATEMENTS, itemise(archive), F.col("statement_month"))
