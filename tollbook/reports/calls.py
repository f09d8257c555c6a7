"""Reports that correlate calls over time: hourly load, sessions and callbacks."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tollbook.functions.numbers import dialled_number
from tollbook.functions.records import (
    clamp_non_negative,
    blank_to_null,
    is_not_blank,
    is_call,
    is_completed,
    is_incoming,
    is_outgoing,
    is_sms,
    sum_where,
)
from tollbook.functions.times import (
    SECONDS_PER_HOUR,
    floor_to,
    from_seconds,
    plus_seconds,
    to_seconds,
)
from tollbook.operators.cleaning import deduplicate_records
from tollbook.operators.running import RunningAggregate, with_running_aggregates
from tollbook.operators.skew import HotKeySplits


def hourly_load(records: DataFrame) -> DataFrame:
    """Compute call count, busy seconds and peak concurrent calls per handler and clock hour.

    Each call becomes a start and an end event, however many hours it spans. A sweep line runs over
    each hour independently from zero, and calls carried over from earlier hours are added
    afterwards. No task sorts more than one hour's seconds or one handler's hours.
    """
    hour = F.col("hour")
    by_hour = Window.partitionBy("handlerid").orderBy(hour)
    hourly = _hourly_deltas(records).withColumns(
        {
            "carried_out": F.sum("net").over(by_hour),
            "next_hour": F.coalesce(
                F.lead(hour).over(by_hour), hour + SECONDS_PER_HOUR
            ),
        }
    )
    # Forward-fill hours that have ongoing calls but no start or end events.
    fill_until = F.when(
        F.col("carried_out") > 0, F.col("next_hour") - SECONDS_PER_HOUR
    ).otherwise(hour)
    filled = hourly.withColumn(
        "covered", F.explode(F.sequence(hour, fill_until, F.lit(SECONDS_PER_HOUR)))
    )
    deltas = {
        name: F.when(F.col("covered") == hour, F.col(name)).otherwise(0)
        for name in ("net", "calls", "busy_seconds", "peak")
    }
    carried_in = F.col("carried_out") - deltas["net"]
    busy_seconds = carried_in * SECONDS_PER_HOUR + deltas["busy_seconds"]
    by_load = Window.partitionBy("handlerid", F.to_date("hour_start")).orderBy(
        F.desc("busy_seconds"), "hour_start"
    )
    return (
        filled.select(
            "handlerid",
            from_seconds(F.col("covered")).alias("hour_start"),
            (carried_in + deltas["calls"]).alias("calls"),
            busy_seconds.alias("busy_seconds"),
            (busy_seconds / SECONDS_PER_HOUR).alias("erlangs"),
            (carried_in + deltas["peak"]).alias("peak_calls"),
        )
        .filter(F.col("calls") > 0)
        .withColumn("busy_hour", F.row_number().over(by_load) == 1)
    )


def sessions(records: DataFrame) -> DataFrame:
    """Return one row per multi-leg session, with its endpoints and route through the handlers.

    Regular sessions are aggregated in a single shuffle. Skewed sessions are split and aggregated
    in two stages, so only their route string is ever held in full.
    """
    seconds = F.when(is_sms(), 0).otherwise(clamp_non_negative(F.col("duration")))
    legs = records.filter(is_not_blank("sid") & F.isnotnull("starttime")).select(
        "sid",
        "id",
        blank_to_null(F.col("un")).alias("phone"),
        F.lit(1).alias("legs"),
        F.col("an").alias("caller"),
        F.col("bn").alias("final_number"),
        F.col("starttime").alias("started"),
        plus_seconds(F.col("starttime"), seconds).alias("ended"),
        F.coalesce(F.col("handlerid").cast("string"), F.lit("?")).alias("route"),
        is_completed().eqNullSafe(True).alias("completed"),
    )
    splits = HotKeySplits(legs, ["sid"], ["started", "id"])
    regular_legs = legs.filter(~splits.is_cut()).repartition("sid").distinct()
    merged = _merge_legs(
        regular_legs, ["sid"], F.size(F.collect_set("phone")).alias("phones")
    )
    if splits:
        skewed_legs = legs.filter(splits.is_cut())
        partial_aggs = _merge_legs(
            splits.number(skewed_legs.distinct(), "piece"), ["sid", "piece"]
        )
        phone_counts = skewed_legs.groupBy("sid").agg(
            F.count_distinct("phone").alias("phones")
        )
        merged = merged.unionByName(
            _merge_legs(partial_aggs, ["sid"]).join(phone_counts, "sid")
        )
    endpoint_cols = ["caller", "final_number", "started", "ended"]
    return merged.filter(F.col("legs") >= 2).select(
        "sid",
        "legs",
        F.col("phones").cast("bigint"),
        *endpoint_cols,
        "route",
        "completed",
    )


def match_callbacks(
    records: DataFrame, within_seconds: int = SECONDS_PER_HOUR
) -> DataFrame:
    """Match each missed incoming call to the subscriber's first callback, if any.

    Missed and outgoing calls are sorted together per pair of numbers, newest first. A running
    minimum then finds the next outgoing call for each missed call, avoiding pairwise comparison.
    """
    is_missed = is_incoming() & is_not_blank("an") & ~is_completed()
    candidates = records.filter(
        is_call()
        & is_not_blank("un")
        & F.isnotnull("starttime")
        & (is_missed | is_outgoing())
    ).select(
        "id",
        "un",
        F.when(is_outgoing(), dialled_number(F.col("bn")))
        .otherwise(F.col("an"))
        .alias("caller"),
        (-to_seconds(F.col("starttime"))).alias("age"),
        is_outgoing().alias("is_return"),
    )
    outgoing_call = F.when(
        F.col("is_return"), F.struct((-F.col("age")).alias("second"), "id")
    )
    matched = with_running_aggregates(
        candidates.distinct(),
        by=["un", "caller"],
        order=["age", "is_return", "id"],
        measures={"next": RunningAggregate(F.min, outgoing_call)},
        like=candidates,
    )
    delay = F.col("next.second") + F.col("age")
    return matched.filter(~F.col("is_return")).select(
        "id",
        "un",
        "caller",
        F.when(delay <= within_seconds, F.col("next.id")).alias("return_id"),
        F.when(delay <= within_seconds, delay).alias("return_seconds"),
    )


def _merge_legs(
    legs: DataFrame, group_cols: list[str], *extra_aggs: Column
) -> DataFrame:
    """Merge legs or partial aggregates in order into one row per group, with the same columns."""
    hop = F.struct("started", "id", "caller", "final_number", "route")
    first = F.element_at("hops", 1)
    last = F.element_at("hops", -1)
    return (
        legs.groupBy(*group_cols)
        .agg(
            F.sort_array(F.collect_list(hop)).alias("hops"),
            F.sum("legs").alias("legs"),
            F.max("ended").alias("ended"),
            F.bool_and("completed").alias("completed"),
            *extra_aggs,
        )
        .withColumns(
            {name: first[name] for name in ("started", "id", "caller")}
            | {
                "final_number": last["final_number"],
                "route": F.array_join("hops.route", ">"),
            }
        )
        .drop("hops")
    )


def _hourly_deltas(records: DataFrame) -> DataFrame:
    """Compute load deltas per handler and hour with events, starting each hour from zero calls."""
    is_valid_call = is_call() & F.isnotnull("handlerid") & F.isnotnull("starttime")
    calls = deduplicate_records(
        records.filter(is_valid_call & (F.col("duration") > 0)),
        "handlerid",
        to_seconds(F.col("starttime")).alias("start"),
        "duration",
    )
    event_times = F.array("start", F.col("start") + F.col("duration"))
    second, net = F.col("second"), F.col("net")
    per_second = (
        calls.select("handlerid", F.posexplode(event_times).alias("is_end", "second"))
        .groupBy("handlerid", second)
        .agg(
            F.count_if(F.col("is_end") == 0).alias("starts"),
            F.sum("is_end").alias("ends"),
        )
        .withColumns(
            {
                "hour": floor_to(second, SECONDS_PER_HOUR),
                "net": F.col("starts") - F.col("ends"),
            }
        )
    )
    offset = second - F.col("hour")
    running_net = F.sum(net).over(
        Window.partitionBy("handlerid", "hour").orderBy(second)
    )
    return (
        per_second.withColumn("level", running_net)
        .groupBy("handlerid", "hour")
        .agg(
            F.sum(net).alias("net"),
            (F.sum("starts") - sum_where(offset == 0, F.col("ends"))).alias("calls"),
            F.sum(net * (SECONDS_PER_HOUR - offset)).alias("busy_seconds"),
            F.greatest(F.max("level"), F.when(F.min(offset) > 0, 0)).alias("peak"),
        )
    )
