"""Traffic aggregates by account, region, destination and network address."""

from collections.abc import Collection
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tollbook.functions.numbers import dialled_number
from tollbook.functions.records import (
    clamp_non_negative,
    blank_to_null,
    extract_endpoints,
    is_call,
    is_completed,
    is_outgoing,
    is_pending,
    is_sms,
    net_duration,
    sum_where,
)
from tollbook.operators.cleaning import deduplicate_records
from tollbook.operators.ingest import filter_billable, with_account
from tollbook.operators.number_plan import with_plan_entry
from tollbook.sources.store import Store
from tollbook.sources.tables import Source

DAILY_USAGE = "account_daily_usage"


def daily_usage(
    records: DataFrame, handlers: DataFrame, subscribers: DataFrame
) -> DataFrame:
    """Aggregate billable calls and messages per account and day."""
    billable = deduplicate_records(
        filter_billable(records.filter(F.isnotnull("starttime")), handlers),
        blank_to_null(F.col("un")).alias("un"),
        "type",
        F.to_date("starttime").alias("usage_day"),
        clamp_non_negative(net_duration()).alias("amount"),
    )
    return (
        with_account(billable, subscribers, raw=records)
        .groupBy(F.coalesce("account", "un").alias("account"), "usage_day")
        .agg(
            F.count("*").alias("records"),
            F.count_distinct("un").alias("phones"),
            F.count_if(is_call()).alias("calls"),
            sum_where(is_call(), F.col("amount")).alias("talk_seconds"),
            F.count_if(is_sms()).alias("messages"),
            sum_where(is_sms(), F.col("amount")).alias("segments"),
        )
    )


def store_daily_usage(
    source: Source, store: Store, days: Collection[date] = ()
) -> DataFrame:
    """Rebuild the stored usage table, or only its partitions for `days`; return the full table."""
    handlers, subscribers = source.read_all("resourcehandlers", "un_data")
    target_partitions = {day.isoformat() for day in days}
    if days:
        first_day, last_day = (
            datetime.combine(day, time()) for day in (min(days), max(days))
        )
        period = first_day - timedelta(seconds=1), last_day + timedelta(days=1)
        records = source.read_records([period]).filter(
            F.to_date("starttime").isin(list(days))
        )
    else:
        records = source.read("cdr")
    with store.transaction() as txn:
        txn.replace(
            DAILY_USAGE,
            daily_usage(records, handlers, subscribers).hint("rebalance", "usage_day"),
            F.col("usage_day"),
            only=lambda day: not target_partitions or day in target_partitions,
        )
    return store.read(DAILY_USAGE)


def regional_rollup(pool: DataFrame) -> DataFrame:
    """Roll up staged traffic from region, type and day (`level` 3) to a grand total (`level` 0)."""
    dimensions = ["region", "type", "start_day"]
    amount = clamp_non_negative(F.col("duration"))
    # Pre-aggregate by account so the rollup's 4x row expansion does not apply to the raw records.
    per_account = (
        pool.withColumn("start_day", F.to_date("starttime"))
        .groupBy(*dimensions, "un")
        .agg(
            F.count("*").alias("records"),
            F.count_if(is_pending()).alias("pending"),
            sum_where(is_sms(), amount).alias("segments"),
            F.sum(amount).alias("amount"),
        )
    )
    rolled_up = per_account.rollup(*dimensions).agg(
        (len(dimensions) - F.bit_count(F.grouping_id())).alias("level"),
        F.sum("records").alias("records"),
        F.sum("pending").alias("pending"),
        F.count_distinct("un").alias("accounts"),
        F.sum("segments").alias("segments"),
        F.sum(F.col("amount") - F.col("segments")).alias("talk_seconds"),
    )
    measures = ["records", "pending", "accounts", "segments", "talk_seconds"]
    if pool.isEmpty():
        # Spark's rollup returns no grand total row for empty input.
        zero_totals = pool.agg(
            F.lit(0).alias("level"), *(F.count("*").alias(name) for name in measures)
        )
        rolled_up = rolled_up.unionByName(zero_totals, allowMissingColumns=True)
    return rolled_up.select("level", *dimensions, *measures)


def top_accounts(pool: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each region's top accounts by staged talk time, with their share of its total."""
    account_totals = (
        pool.filter(is_call() & F.isnotnull("un") & (F.col("duration") > 0))
        .groupBy("region", "un")
        .agg(F.count("*").alias("calls"), F.sum("duration").alias("talk_seconds"))
    )
    rank = F.row_number().over(
        Window.partitionBy("region").orderBy(F.desc("talk_seconds"), "un")
    )
    top_ranked = account_totals.withColumn("place", rank).filter(
        F.col("place") <= top_n
    )
    region_totals = account_totals.groupBy(F.col("region").alias("of_region")).agg(
        F.sum("talk_seconds").alias("region_seconds")
    )
    return top_ranked.join(
        region_totals, F.col("region").eqNullSafe(F.col("of_region"))
    ).select(
        "region",
        "place",
        "un",
        "calls",
        "talk_seconds",
        (F.col("talk_seconds") / F.col("region_seconds")).alias("share"),
    )


def traffic_by_zone(records: DataFrame, number_plan: DataFrame) -> DataFrame:
    """Total completed outgoing calls by destination zone, handler and day for carrier settlement."""
    is_completed_outgoing_call = (
        is_call() & is_outgoing() & is_completed() & F.isnotnull("starttime")
    )
    calls = deduplicate_records(
        records.filter(is_completed_outgoing_call),
        dialled_number(F.col("bn")).alias("dialled"),
        "handlerid",
        F.to_date("starttime").alias("start_day"),
        clamp_non_negative(net_duration()).alias("talk"),
    )
    zone = F.coalesce("entry.zone_name", F.lit("unknown"))
    return (
        with_plan_entry(calls, number_plan)
        .groupBy(zone.alias("zone_name"), "handlerid", "start_day")
        .agg(
            F.count("*").alias("calls"),
            F.sum("talk").alias("talk_seconds"),
            F.sum(F.ceil(F.col("talk") / 60)).alias("started_minutes"),
        )
    )


def traffic_by_endpoints(records: DataFrame) -> DataFrame:
    """Count records, failures, phones and source ports for each IP address pair in the logs."""
    endpoint_records = deduplicate_records(
        records.withColumns(extract_endpoints(F.col("log"))),
        "src_ip",
        "dst_ip",
        "src_port",
        blank_to_null(F.col("un")).alias("phone"),
        (~is_completed()).alias("has_failed"),
    )
    return endpoint_records.groupBy("src_ip", "dst_ip").agg(
        F.count("*").alias("records"),
        F.count_if("has_failed").alias("failed"),
        F.count_distinct("phone").alias("phones"),
        F.count_distinct("src_port").alias("src_ports"),
    )
