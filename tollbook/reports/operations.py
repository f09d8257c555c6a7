"""Operational reports on ingestion volume, backlog and latency."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tollbook.functions.records import arrival_delay, is_billable, line_count, sum_where
from tollbook.functions.times import (
    SECONDS_PER_HOUR,
    at,
    floor_to,
    seconds_between,
    to_seconds,
)
from tollbook.operators.archive import get_valid_lines
from tollbook.operators.batching import build_batch_manifest, number_records
from tollbook.operators.cleaning import deduplicate_records
from tollbook.operators.ingest import (
    filter_billable,
    get_enabled_handlers,
    filter_by_enabled_handlers,
)
from tollbook.operators.pool import pending
from tollbook.operators.quantiles import percentile, build_cumulative_histogram
from tollbook.operators.skew import skew_join
from tollbook.operators.slices import count_by_slice, in_lookback
from tollbook.operators.validation import (
    get_accepted_records,
    is_rejected,
    with_rejection_reason,
)
from tollbook.sources.scratch import materialize


def count_records_by_slice(
    records: DataFrame,
    handlers: DataFrame,
    pool: DataFrame,
    as_of: datetime,
    hours: int,
) -> DataFrame:
    """Count scanned, billable and not-yet-staged records per hourly slice of the lookback."""
    enabled = get_enabled_handlers(handlers).withColumn("enabled", F.lit(True))
    scanned = deduplicate_records(
        skew_join(records.filter(in_lookback(as_of, hours)), enabled, ["handlerid"]),
        "starttime",
        (F.col("enabled") & is_billable()).alias("is_billable"),
    )
    counts = count_by_slice(
        scanned.join(pool.select("id", F.lit(True).alias("staged")), "id", "left"),
        as_of,
        hours,
        scanned=F.lit(True),
        billable=F.col("is_billable"),
        inserted=F.col("is_billable") & F.isnull("staged"),
    )
    # There is only one row per lookback hour, so it is safe to collect them to add the total.
    return counts.agg(
        F.collect_list(F.struct(*counts.columns)).alias("slices"),
        F.sum("inserted").alias("inserted_total"),
    ).select(F.inline("slices"), "inserted_total")


def plan_batches(
    pool: DataFrame, quotas: DataFrame, file_sizes: Sequence[int]
) -> DataFrame:
    """Return the files the backlog would produce for each records-per-file setting."""
    numbered = number_records(get_accepted_records(pool, quotas), like=pending(pool))
    per_file_size = numbered.withColumn("max_rec", F.explode(F.lit(list(file_sizes))))
    return build_batch_manifest(per_file_size, F.col("max_rec"), by=["max_rec"])


def backlog_by_age(pool: DataFrame, quotas: DataFrame, as_of: datetime) -> DataFrame:
    """Count pending records per handler and age band, including how many are blocked."""
    age = seconds_between(F.col("starttime"), at(as_of))
    age_band = (
        F.when(age < 24 * SECONDS_PER_HOUR, "under_24h")
        .when(age < 32 * SECONDS_PER_HOUR, "24h_to_32h")
        .when(age < 72 * SECONDS_PER_HOUR, "32h_to_72h")
        .otherwise("72h_or_more")
    )
    return (
        with_rejection_reason(pending(pool), quotas)
        .groupBy("handlerid", age_band.alias("age_band"))
        .agg(
            F.count("*").alias("records"),
            F.count_if(is_rejected()).alias("blocked"),
            sum_where(~is_rejected(), line_count()).alias("lines"),
            F.min("starttime").alias("oldest"),
            F.min("id").alias("min_id"),
        )
    )


def arrival_delays(
    records: DataFrame, handlers: DataFrame, lookbacks: Sequence[int]
) -> DataFrame:
    """Report billable records' arrival delay per handler, and how many each lookback would miss."""
    billable = filter_billable(records.filter(F.isnotnull("starttime")), handlers)
    delays = deduplicate_records(billable, "handlerid", arrival_delay().alias("delay"))
    delay, count = F.col("delay"), F.col("rows")
    return (
        build_cumulative_histogram(delays, ["handlerid"], "delay")
        .groupBy("handlerid")
        .agg(
            F.sum(count).alias("records"),
            sum_where(delay < 0, count).alias("early"),
            *(
                sum_where(delay >= n * SECONDS_PER_HOUR, count).alias(f"late_{n}h")
                for n in lookbacks
            ),
            percentile("delay", 50).alias("delay_p50"),
            percentile("delay", 99).alias("delay_p99"),
            F.max(delay).alias("delay_max"),
        )
    )


def billing_delays(archive: DataFrame) -> DataFrame:
    """Report the latency from record start to first published line, per handler and day."""
    line = F.struct("written_at", "file_name", "line_no", "handlerid", "starttime")
    delays = (
        get_valid_lines(archive)
        .groupBy("id")
        .agg(F.min(line).alias("first"))
        .select(
            "first.handlerid",
            F.to_date("first.written_at").alias("billed_day"),
            seconds_between(F.col("first.starttime"), F.col("first.written_at")).alias(
                "delay"
            ),
        )
    )
    group_cols = ["handlerid", "billed_day"]
    return (
        build_cumulative_histogram(delays, group_cols, "delay")
        .groupBy(*group_cols)
        .agg(
            F.sum("rows").alias("records"),
            sum_where(F.col("delay") <= SECONDS_PER_HOUR, F.col("rows")).alias(
                "within_hour"
            ),
            percentile("delay", 50).alias("delay_p50"),
            percentile("delay", 95).alias("delay_p95"),
            F.max("delay").alias("delay_max"),
        )
    )


def find_feed_gaps(
    records: DataFrame,
    handlers: DataFrame,
    since: datetime,
    until: datetime,
    threshold_seconds: int = SECONDS_PER_HOUR,
) -> DataFrame:
    """Find long gaps in each enabled handler's feed and count the records that started in them.

    Records that started during a gap indicate a stalled feed; with none, the handler was idle.
    Arrivals are grouped into buckets of `threshold_seconds`. A reportable gap cannot fit inside a
    bucket, so only each bucket's first and last arrival matter. This limits each handler to one
    row per bucket.
    """

    def to_bucket(time_col: str) -> Column:
        return floor_to(to_seconds(F.col(time_col)), threshold_seconds)

    period_bounds = get_enabled_handlers(handlers).withColumn(
        "loaded_at", F.explode(F.array(at(since), at(until)))
    )
    arrivals = filter_by_enabled_handlers(
        records.select("handlerid", "loaded_at"), handlers
    ).filter(F.col("loaded_at").between(at(since), at(until)))
    previous = F.lag("last").over(Window.partitionBy("handlerid").orderBy("slot"))
    gap_start = F.col("silent_from")
    gap_end = F.col("silent_until")
    gaps = (
        arrivals.unionByName(period_bounds)
        .groupBy("handlerid", to_bucket("loaded_at").alias("slot"))
        .agg(F.min("loaded_at").alias("first"), F.max("loaded_at").alias("last"))
        .select(
            "handlerid",
            previous.alias("silent_from"),
            F.col("first").alias("silent_until"),
        )
        .withColumn("silent_seconds", seconds_between(gap_start, gap_end))
        .filter(F.col("silent_seconds") > threshold_seconds)
    )
    gaps = materialize(gaps, "silences")
    buckets = F.sequence(
        to_bucket("silent_from"), to_bucket("silent_until"), F.lit(threshold_seconds)
    )
    delayed = skew_join(
        records.select(
            "id", "handlerid", "starttime", to_bucket("starttime").alias("slot")
        ),
        gaps.withColumn("slot", F.explode(buckets)),
        ["handlerid", "slot"],
        "inner",
    ).filter((gap_start < F.col("starttime")) & (F.col("starttime") < gap_end))
    return (
        gaps.unionByName(delayed, allowMissingColumns=True)
        .groupBy(*gaps.columns)
        .agg(F.count_distinct("id").alias("delayed_records"))
    )
