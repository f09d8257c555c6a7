"""Approximate traffic metrics from bounded-size sketches, where exact results cost too much."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollbook.functions.numbers import dialled_number
from tollbook.functions.records import (
    is_not_blank,
    is_call,
    is_completed,
    is_outgoing,
    is_sms,
    net_duration,
)
from tollbook.operators.cleaning import deduplicate_records
from tollbook.sources.store import Store

PHONE_SKETCHES = "phone_sketches"

# 2**15 registers give a standard error of 0.6% in at most 32 KB. Small sets use far less.
_SKETCH_BITS = 15
# The inverse of the relative rank error of an approximate quantile.
_QUANTILE_ACCURACY = 10_000
# Counters to allocate in the frequent-items sketch per number that could reach the threshold.
_COUNTERS_PER_HEAVY_HITTER = 20


def store_phone_sketches(records: DataFrame, store: Store) -> DataFrame:
    """Store and return one HyperLogLog `sketch` of the active phones per handler and day."""
    sketches = (
        records.filter(
            is_not_blank("un") & F.isnotnull("handlerid") & F.isnotnull("starttime")
        )
        .groupBy("handlerid", F.to_date("starttime").alias("start_day"))
        .agg(F.hll_sketch_agg("un", _SKETCH_BITS).alias("sketch"))
    )
    with store.transaction() as txn:
        return txn.replace(PHONE_SKETCHES, sketches)


def estimate_active_phones(sketches: DataFrame) -> DataFrame:
    """Estimate active phones from sketches by handler and day, by handler, by day and overall."""
    grains = F.lit(["handler_day", "handler", "day", "all"])
    return (
        sketches.cube("handlerid", "start_day")
        .agg(
            F.get(grains, F.grouping_id().cast("int")).alias("grain"),
            _estimate_cardinality(F.hll_union_agg("sketch")).alias("phones"),
        )
        .select("grain", "handlerid", "start_day", "phones")
    )


def estimate_destination_fanout(records: DataFrame) -> DataFrame:
    """Estimate the number of distinct destinations per phone, overall and for SMS only."""
    dialled = F.col("dialled")
    destination_cols = {
        "destinations": dialled,
        "sms_destinations": F.when(is_sms(), dialled),
    }
    return (
        records.filter(is_outgoing() & is_not_blank("un") & is_not_blank("bn"))
        .select("un", "type", dialled_number(F.col("bn")).alias("dialled"))
        .groupBy("un")
        .agg(
            *(
                _estimate_cardinality(F.hll_sketch_agg(column, _SKETCH_BITS)).alias(
                    name
                )
                for name, column in destination_cols.items()
            )
        )
    )


def estimate_talk_time_quantiles(records: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 talk time of completed calls per handler and direction."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    completed = records.filter(is_call() & is_completed() & (net_duration() >= 0))
    estimates = F.percentile_approx(
        "talk", list(quantiles.values()), _QUANTILE_ACCURACY
    )
    return (
        deduplicate_records(completed, "handlerid", "dir", net_duration().alias("talk"))
        .groupBy("handlerid", "dir")
        .agg(
            F.count("*").alias("calls"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )


def find_frequent_destinations(records: DataFrame, one_in: int = 1_000) -> DataFrame:
    """Find and count the numbers dialled in roughly 1/`one_in` or more of outgoing records.

    Each task builds a frequent-items sketch, which avoids shuffling the long tail by number. The
    sketch can only overestimate a count, and by less than a fifth of the threshold.
    """
    outgoing = records.filter(is_outgoing() & is_not_blank("bn"))
    top_k = F.call_function(
        "approx_top_k",
        F.col("dialled"),
        F.lit(2 * one_in),
        F.lit(_COUNTERS_PER_HEAVY_HITTER * one_in),
    )
    return (
        deduplicate_records(outgoing, dialled_number(F.col("bn")).alias("dialled"))
        .agg(top_k.alias("top"), F.count("*").alias("total_records"))
        .select(F.inline("top").alias("dialled", "records"), "total_records")
        .filter(F.col("records") * one_in >= F.col("total_records"))
    )


def _estimate_cardinality(sketch: Column) -> Column:
    # Union the sketch with itself, since an unmerged sketch's estimate depends on insertion order.
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))
