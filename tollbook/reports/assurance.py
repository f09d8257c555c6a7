"""Revenue assurance checks that every record is billed exactly once and matches its source."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tollbook import codes
from tollbook.functions.records import (
    clamp_non_negative,
    is_not_blank,
    is_billable,
    is_empty_sms,
    is_exported,
    is_pending,
    line_count,
)
from tollbook.functions.times import SECONDS_PER_HOUR, at, floor_to, to_seconds
from tollbook.operators.archive import (
    LINE_KEY,
    get_distinct_valid_lines,
    get_valid_lines,
    parse_lines,
)
from tollbook.operators.cleaning import deduplicate_records
from tollbook.operators.ingest import to_pool_rows
from tollbook.operators.running import RunningAggregate, with_running_aggregates
from tollbook.operators.skew import skew_join, measured
from tollbook.sources.scratch import materialize
from tollbook.sources.store import Store

RECORD_OUTCOMES = "record_fates"

# Pool columns that are derived from the source record rather than copied.
_DERIVED_COLUMNS = ("un", "bn", "duration", "tag", "region")


def find_id_gaps(records: DataFrame, pool: DataFrame) -> DataFrame:
    """Find gaps in the record id sequence and count the missing ids still in the pool."""
    ids = records.select("id", "loaded_at").unionByName(
        pool.select("id"), allowMissingColumns=True
    )
    in_source = F.isnotnull("loaded_at")
    source_record = F.when(in_source, F.struct("id", "loaded_at"))
    with_previous = with_running_aggregates(
        ids.groupBy("id").agg(F.max("loaded_at").alias("loaded_at")),
        by=[],
        order=["id"],
        measures={"lower": RunningAggregate(F.max, source_record, before=True)},
        like=ids,
    )
    # Keep the pool-only ids and the first source record after each gap.
    return (
        with_previous.filter(F.col("id") - in_source.cast("int") > F.col("lower.id"))
        .groupBy("lower")
        .agg(
            F.max(source_record).alias("upper"), F.count_if(~in_source).alias("in_pool")
        )
        .filter(F.isnotnull("upper"))
        .select(
            (F.col("lower.id") + 1).alias("first_missing"),
            (F.col("upper.id") - 1).alias("last_missing"),
            (F.col("upper.id") - F.col("lower.id") - 1).alias("missing"),
            F.col("lower.loaded_at").alias("loaded_before"),
            F.col("upper.loaded_at").alias("loaded_after"),
            "in_pool",
        )
    )


def audit_files(archive: DataFrame) -> DataFrame:
    """Validate each published file's id order, and the minimum id and record count in its name.

    A file may have fewer ids than its name declares, since a message with no segments has no line.
    """
    lines = materialize(
        parse_lines(archive).select(*LINE_KEY, "id").distinct(), "line-ids"
    )
    valid_line = F.when(F.isnotnull("id"), F.struct("line_no", "id"))
    measures = {"previous": RunningAggregate(F.max, valid_line, before=True)}
    declared_min_id, declared_count = (
        F.regexp_extract("file_name", codes.FILE_NAME_PATTERN, group).try_cast("bigint")
        for group in (1, 2)
    )
    status = (
        F.when(declared_count.isNull(), "bad_name")
        .when(
            (F.col("ids") > declared_count) | (F.col("min_id") < declared_min_id),
            "mismatch",
        )
        .when(F.col("disorders") > 0, "unordered")
        .when(F.col("bad_lines") > 0, "bad_lines")
        .otherwise("ok")
    )
    return (
        with_running_aggregates(lines, ["file_name"], ["line_no"], measures)
        .groupBy("file_name")
        .agg(
            declared_min_id.alias("named_min_id"),
            declared_count.alias("named_records"),
            F.count("*").alias("lines"),
            F.count_if(F.isnull("id")).alias("bad_lines"),
            F.count_distinct("id").alias("ids"),
            F.min("id").alias("min_id"),
            F.count_if(F.col("id") < F.col("previous.id")).alias("disorders"),
        )
        .withColumn("status", status)
    )


def find_double_billing(archive: DataFrame) -> DataFrame:
    """Find records published in multiple files, with lines and seconds billed after the first."""
    per_file = (
        get_distinct_valid_lines(archive, "id", "un", "duration", "written_at")
        .groupBy("id", "file_name")
        .agg(
            F.min(F.struct("written_at", "file_name", "line_no", "un")).alias("line"),
            F.count("*").alias("lines"),
            F.sum(clamp_non_negative(F.col("duration"))).alias("seconds"),
        )
    )
    first_file = F.min(F.struct("line", "lines", "seconds"))
    return (
        per_file.groupBy("id")
        .agg(
            first_file["line"]["un"].alias("un"),
            first_file["line"]["file_name"].alias("first_file"),
            F.count("*").alias("files"),
            (F.sum("lines") - first_file["lines"]).alias("extra_lines"),
            (F.sum("seconds") - first_file["seconds"]).alias("extra_seconds"),
        )
        .filter(F.col("files") > 1)
    )


def reconcile_pool(pool: DataFrame, archive: DataFrame) -> DataFrame:
    """Return pool rows whose export flag is inconsistent with their published line count."""
    line_counts = get_distinct_valid_lines(archive, "id").groupBy("id").count()
    expected = F.when(is_exported(), line_count()).otherwise(0)
    actual = F.zeroifnull("count")
    status = (
        F.when(~is_exported(), "unmarked")
        .when(actual == 0, "missing")
        .when(actual < expected, "short")
        .otherwise("excess")
    )
    return (
        pool.join(line_counts, "id", "left")
        .filter(expected != actual)
        .select(
            "id",
            expected.alias("expected_lines"),
            actual.alias("found_lines"),
            status.alias("status"),
        )
    )


def record_fates(
    records: DataFrame,
    handlers: DataFrame,
    pool: DataFrame,
    archive: DataFrame,
    as_of: datetime,
    lookback_hours: int,
) -> DataFrame:
    """Classify each raw record's outcome (`fate`). Billable records unaccounted for are 'lost'."""
    handler_status = handlers.select(
        F.col("id").alias("handlerid"),
        F.col("export_flag").eqNullSafe(codes.HANDLER_ENABLED).alias("enabled"),
    )
    start = F.col("starttime")
    unstaged_outcome = (
        F.when(F.isnull("enabled"), "unknown_handler")
        .when(~F.col("enabled"), "handler_off")
        .when(~is_billable().eqNullSafe(True), "not_billable")
        .when(start.isNull(), "no_time")
        .when(start > at(as_of), "future")
        .when(start > at(as_of - timedelta(hours=lookback_hours)), "due")
        .when(is_empty_sms(), "empty_sms")
        .otherwise("lost")
    )
    classified = deduplicate_records(
        skew_join(records, handler_status, ["handlerid"]),
        F.to_date("loaded_at").alias("load_day"),
        "handlerid",
        unstaged_outcome.alias("fate"),
    )
    staged = (
        pool.select("id", is_pending().alias("waits"))
        .union(get_valid_lines(archive).select("id", F.lit(False)))
        .groupBy("id")
        .agg(F.bool_or("waits").alias("waits"))
    )
    pending = F.col("waits")
    outcome = (
        F.when(pending, "pending").when(~pending, "exported").otherwise(F.col("fate"))
    )
    return (
        classified.join(staged, "id", "left").withColumn("fate", outcome).drop("waits")
    )


def store_outcomes(outcomes: DataFrame, store: Store) -> DataFrame:
    """Store each record's outcome and return counts by load date, handler and outcome."""
    with store.transaction() as txn:
        stored = txn.replace(RECORD_OUTCOMES, outcomes)
    return stored.groupBy("load_day", "handlerid", "fate").agg(
        F.count("*").alias("records"), F.min("id").alias("min_id")
    )


def detect_source_drift(
    records: DataFrame, subscribers: DataFrame, pool: DataFrame
) -> DataFrame:
    """Return pool values that differ from those recomputed from the current source records."""
    recomputed = to_pool_rows(records, subscribers).select(
        "id", F.struct(*_DERIVED_COLUMNS).alias("source")
    )

    def pair_values(name: str, source_value: Column) -> Column:
        return F.struct(
            F.lit(name).alias("column_name"),
            F.col(name).cast("string").alias("pool_value"),
            source_value.cast("string").alias("source_value"),
        )

    comparisons = F.when(
        F.isnull("source"), F.array(pair_values("id", F.lit(None)))
    ).otherwise(
        F.array(
            *(pair_values(name, F.col("source")[name]) for name in _DERIVED_COLUMNS)
        )
    )
    return (
        pool.join(recomputed, "id", "left")
        .filter(~F.col("source").eqNullSafe(F.struct(*_DERIVED_COLUMNS)))
        .select("id", F.inline(comparisons))
        .filter(~F.col("pool_value").eqNullSafe(F.col("source_value")))
    )


def find_duplicate_records(records: DataFrame, max_offset: int = 2) -> DataFrame:
    """Find records that duplicate a lower-id record starting within `max_offset` seconds.

    To avoid pairwise comparison, identical calls are aggregated to their minimum id per second,
    then compared over a small range window. Bursts of identical calls therefore add no extra cost.
    """
    calls = records.filter(
        is_not_blank("un") & is_not_blank("bn") & F.isnotnull("starttime")
    ).select(
        "id",
        F.struct("un", "bn", "dir", "type", "duration").alias("call"),
        to_seconds(F.col("starttime")).alias("second"),
    )
    # Sort within hourly buckets, replicating rows near a boundary into the adjacent bucket.
    second = F.col("second")
    span = max(SECONDS_PER_HOUR, 2 * max_offset)
    buckets = F.array(
        floor_to(second - max_offset, span), floor_to(second + max_offset, span)
    )
    window = Window.partitionBy("call", "span").orderBy(second)
    originals = (
        calls.groupBy("call", "second")
        .agg(F.min("id").alias("id"), F.max("id").alias("highest_id"))
        .withColumn("span", F.explode(F.array_distinct(buckets)))
        .withColumn(
            "original",
            F.min(F.struct("id", "second")).over(
                window.rangeBetween(-max_offset, max_offset)
            ),
        )
        .filter(F.col("span") == floor_to(second, span))
        .filter(F.col("original.id") < F.col("highest_id"))
        .select("call", "second", "original")
    )
    return (
        skew_join(calls, measured(originals), ["call", "second"], "inner")
        .filter(F.col("original.id") < F.col("id"))
        .select(
            "id",
            "call.un",
            F.col("original.id").alias("original_id"),
            (second - F.col("original.second")).alias("offset_seconds"),
        )
        .distinct()
    )


def audit_sample(
    archive: DataFrame, per_stratum: int = 25, seed: str = "audit"
) -> DataFrame:
    """Sample billed ids deterministically by hash, stratified by handler and record type.

    Spark applies the limit in each task before the shuffle, so a large stratum is never sorted
    in a single task.
    """
    billed = get_valid_lines(archive).select(
        F.struct("handlerid", "type").alias("stratum"), "id"
    )
    billed = materialize(billed.distinct(), "strata")
    id_hash = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    rank = F.row_number().over(Window.partitionBy("stratum").orderBy(id_hash))
    sample = billed.withColumn("place", rank).filter(F.col("place") <= per_stratum)
    sizes = billed.groupBy("stratum").agg(F.count("*").alias("stratum_records"))
    return sample.join(sizes, "stratum").select(
        "stratum.*", "id", "place", "stratum_records"
    )
