"""Fraud signals derived from a single phone's traffic."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tollbook.functions.records import (
    extract_endpoints,
    is_not_blank,
    is_call,
    is_completed,
    is_outgoing,
)
from tollbook.functions.times import plus_seconds
from tollbook.operators.cleaning import deduplicate_records
from tollbook.operators.running import RunningAggregate, with_running_aggregates
from tollbook.sources.scratch import materialize


def find_concurrent_calls(records_df: DataFrame) -> DataFrame:
    """Find calls placed while the same phone had active calls from other addresses.

    A sweep line over start and end events counts the overlaps without a self-join. The `rivals`
    column is the phone's active call count minus its active calls from the same address.
    """
    call_filter = (
        is_call()
        & is_outgoing()
        & is_completed()
        & is_not_blank("un")
        & (F.col("duration") > 0)
    )
    calls_df = deduplicate_records(
        records_df.filter(call_filter & F.isnotnull("starttime")),
        "un",
        extract_endpoints(F.col("log"))["src_ip"].alias("src_ip"),
        "starttime",
        "duration",
    )

    def make_event(timestamp: Column, delta: int) -> Column:
        return F.struct(timestamp.alias("moment"), F.lit(delta).alias("change"))

    start = F.col("starttime")
    events = F.array(
        make_event(start, 1),
        make_event(plus_seconds(start, F.col("duration")), -1),
        make_event(start, 0),
    )
    # Zero-delta probe events sort last, so they see all starts and ends with the same timestamp.
    events_df = (
        materialize(calls_df, "calls")
        .filter(F.isnotnull("src_ip"))
        .select("id", "un", "src_ip", F.inline(events))
        .withColumn("looks", F.col("change") == 0)
    )
    active_call_aggs = {
        "anywhere": RunningAggregate(F.sum, F.col("change")),
        "same_address": RunningAggregate(F.sum, F.col("change"), per=("src_ip",)),
    }
    overlap_count = F.col("anywhere") - F.col("same_address")
    return (
        with_running_aggregates(
            events_df, ["un"], ["moment", "looks", "id"], active_call_aggs
        )
        .filter(F.col("looks") & (overlap_count > 0))
        .select(
            "id",
            "un",
            "src_ip",
            F.col("moment").alias("starttime"),
            overlap_count.alias("rivals"),
        )
    )


def detect_daily_spikes(
    records_df: DataFrame,
    history_start: date,
    baseline_days: int = 3,
    factor: int = 3,
    min_records: int = 10,
) -> DataFrame:
    """Find days when a phone's outgoing record count exceeds `factor` times its trailing average.

    Days too close to `history_start` to have a full baseline window are excluded.
    """
    outgoing_df = records_df.filter(
        is_outgoing() & is_not_blank("un") & (F.col("starttime") <= F.col("loaded_at"))
    )
    baseline_window = (
        Window.partitionBy("un")
        .orderBy(F.unix_date("usage_day"))
        .rangeBetween(-baseline_days, -1)
    )
    count = F.col("records")
    baseline = F.col("earlier") / baseline_days
    return (
        deduplicate_records(
            outgoing_df, "un", F.to_date("starttime").alias("usage_day")
        )
        .groupBy("un", "usage_day")
        .agg(F.count("*").alias("records"))
        .withColumn("earlier", F.zeroifnull(F.sum(count).over(baseline_window)))
        .filter(F.col("usage_day") >= history_start + timedelta(days=baseline_days))
        .filter(
            (count >= min_records) & (count * baseline_days > factor * F.col("earlier"))
        )
        .select(
            "un",
            "usage_day",
            count,
            baseline.alias("baseline"),
            F.try_divide(count, baseline).alias("ratio"),
        )
    )
