"""Traffic monitoring metrics. Each supports both streaming and batch input of raw call records."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tollbook.functions.numbers import dialled_number
from tollbook.functions.records import (
    clamp_non_negative,
    is_not_blank,
    is_call,
    is_completed,
    is_incoming,
    is_outgoing,
    is_sms,
    is_timely,
    net_duration,
    sum_where,
)
from tollbook.functions.times import (
    SECONDS_PER_HOUR,
    floor_to,
    from_event_time,
    from_seconds,
    plus_seconds,
    to_event_time,
    to_seconds,
)
from tollbook.settings import Settings

BURST_MESSAGES = 10
BURST_RECIPIENTS = 5
BURST_SLIDE_SECONDS = 300
SETUP_SECONDS = 5
REDIAL_GAP_SECONDS = 300
REDIAL_ATTEMPTS = 3

REDIAL_KEY = ["un", "dialled"]


def calls_with_handler(records_df: DataFrame, settings: Settings) -> DataFrame:
    """Return the timely calls that have a handler id."""
    return records_df.filter(
        is_call() & F.isnotnull("handlerid") & is_timely(settings.lookback_hours)
    )


def hourly_health(calls_df: DataFrame, settings: Settings) -> DataFrame:
    """Aggregate `calls_with_handler` to hourly attempts, completions, talk and wait time per handler."""
    return (
        _deduplicate_with_watermark(calls_df, settings)
        .groupBy("handlerid", F.window("started", "1 hour"))
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(is_completed()).alias("completed"),
            sum_where(is_completed(), clamp_non_negative(net_duration())).alias(
                "talk_seconds"
            ),
            F.avg("waitdur").alias("mean_wait"),
        )
        .select(
            "handlerid",
            from_event_time(F.col("window.start")).alias("hour_start"),
            "attempts",
            "completed",
            (F.col("completed") / F.col("attempts")).alias("completion_rate"),
            "talk_seconds",
            "mean_wait",
        )
    )


def sent_messages(records_df: DataFrame, settings: Settings) -> DataFrame:
    """Return the timely outgoing SMS records that have both a sender and a recipient."""
    is_sent_sms = is_sms() & is_outgoing() & is_not_blank("un") & is_not_blank("bn")
    return records_df.filter(is_sent_sms & is_timely(settings.lookback_hours))


def window_ends(slide_seconds: int) -> Column:
    """Return the end timestamps of the two sliding windows that contain a message."""
    slide_start = floor_to(to_seconds(F.col("starttime")), slide_seconds)
    return F.array(
        *(F.timestamp_seconds(slide_start + n * slide_seconds) for n in (1, 2))
    )


def bursts(
    messages_df: DataFrame,
    settings: Settings,
    min_messages: int,
    min_recipients: int,
    slide_seconds: int,
) -> DataFrame:
    """Find the windows, two slides long, in which a sender's `sent_messages` reach both thresholds.

    Streaming does not support distinct counts, and a set of recipients in state would be
    unbounded. Instead, each message is exploded into two rows per window, one for its id and one
    for its recipient. These rows are then deduplicated and counted.
    """
    id_and_recipient = F.array(F.col("id").cast("string"), dialled_number(F.col("bn")))
    watermark_delay_seconds = (
        settings.lookback_hours * SECONDS_PER_HOUR + 2 * slide_seconds
    )
    return (
        messages_df.withColumn("window_end", F.explode(window_ends(slide_seconds)))
        .select(
            "un",
            "window_end",
            F.posexplode(id_and_recipient).alias("is_recipient", "fact"),
        )
        .withWatermark("window_end", f"{watermark_delay_seconds} seconds")
        .dropDuplicates()
        .groupBy("un", "window_end")
        .agg(
            F.count_if(F.col("is_recipient") == 0).alias("messages"),
            F.sum("is_recipient").alias("recipients"),
        )
        .filter(
            (F.col("messages") >= min_messages)
            & (F.col("recipients") >= min_recipients)
        )
        .select(
            "un",
            from_seconds(F.unix_seconds("window_end") - 2 * slide_seconds).alias(
                "window_start"
            ),
            "messages",
            "recipients",
        )
    )


def call_legs(records_df: DataFrame, settings: Settings) -> DataFrame:
    """Return the timely incoming and outgoing calls that have a session id."""
    is_leg = is_call() & (is_outgoing() | is_incoming()) & is_not_blank("sid")
    return records_df.filter(is_leg & is_timely(settings.lookback_hours))


def leg_pairs(
    calls_df: DataFrame, settings: Settings, max_setup_seconds: int
) -> DataFrame:
    """Join outgoing and incoming `call_legs` of the same session within `max_setup_seconds`.

    The join key includes a short time bucket to mitigate skew: the legs of a hot session id are
    spread across tasks and only compared with legs close in time.
    """

    def select_legs(direction_filter: Column, prefix: str) -> DataFrame:
        return _deduplicate_with_watermark(
            calls_df.filter(direction_filter), settings
        ).select(
            *(
                F.col(name).alias(f"{prefix}_{name}")
                for name in ("id", "sid", "started", "duration")
            )
        )

    out_epoch = F.unix_seconds("out_started")
    in_epoch = F.unix_seconds("in_started")
    bucket_seconds = 4 * (max_setup_seconds + 1)
    candidate_buckets = (
        floor_to(out_epoch + offset, bucket_seconds)
        for offset in (0, max_setup_seconds)
    )
    outgoing_df = select_legs(is_outgoing(), "out").withColumn(
        "out_slot", F.explode(F.array_distinct(F.array(*candidate_buckets)))
    )
    incoming_df = select_legs(is_incoming(), "in").withColumn(
        "in_slot", floor_to(in_epoch, bucket_seconds)
    )
    latest_start = F.col("out_started") + F.expr(
        f"INTERVAL {max_setup_seconds:d} SECONDS"
    )
    return outgoing_df.join(
        incoming_df,
        (F.col("out_sid") == F.col("in_sid"))
        & (F.col("out_slot") == F.col("in_slot"))
        & (F.col("in_started") >= F.col("out_started"))
        & (F.col("in_started") <= latest_start),
    ).select(
        "out_id",
        "in_id",
        F.col("out_sid").alias("sid"),
        (in_epoch - out_epoch).alias("setup_seconds"),
        (F.col("in_duration") - F.col("out_duration")).alias("duration_gap"),
    )


def placed_calls(records_df: DataFrame, settings: Settings) -> DataFrame:
    """Return the timely outgoing calls that have both a caller and a dialled number."""
    is_placed_call = is_call() & is_outgoing() & is_not_blank("un") & is_not_blank("bn")
    return records_df.filter(is_placed_call & is_timely(settings.lookback_hours))


def attempts(calls_df: DataFrame, settings: Settings) -> DataFrame:
    """Deduplicate `placed_calls` and convert each call to a single-attempt run."""
    return _deduplicate_with_watermark(calls_df, settings).select(
        "un",
        dialled_number(F.col("bn")).alias("dialled"),
        F.col("starttime").alias("first_start"),
        F.col("starttime").alias("last_start"),
        F.lit(1).alias("attempts"),
        is_completed().eqNullSafe(True).cast("int").alias("completed"),
    )


def preaggregate_runs(runs_df: DataFrame, gap_seconds: int) -> DataFrame:
    """Pre-aggregate `attempts` in `gap_seconds` buckets, so an autodialler yields few rows to sort."""
    time_bucket = floor_to(to_seconds(F.col("first_start")), gap_seconds)
    return _aggregate_runs(runs_df.withColumn("run", time_bucket))


def sessionize_runs(runs_df: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge runs at most `gap_seconds` apart into sessions, summing their counts."""
    window_spec = Window.partitionBy(*REDIAL_KEY).orderBy("first_start")
    previous_last_start = F.max("last_start").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = runs_df.withColumn(
        "breaks", F.col("first_start") > plus_seconds(previous_last_start, gap_seconds)
    )
    sessionized_df = flagged_df.withColumn(
        "run", F.count_if("breaks").over(window_spec)
    )
    return _aggregate_runs(sessionized_df.drop("breaks"))


def started() -> Column:
    """Return a record's start time as the event time used for watermarking."""
    return to_event_time(F.col("starttime"))


def _deduplicate_with_watermark(records_df: DataFrame, settings: Settings) -> DataFrame:
    """Deduplicate records, adding their start time as the watermarked `started` column."""
    return (
        records_df.withColumn("started", started())
        .drop("log")
        .withWatermark("started", f"{settings.lookback_hours} hours")
        .dropDuplicates(["id", "started"])
    )


def _aggregate_runs(runs_df: DataFrame) -> DataFrame:
    count_columns = runs_df.drop(
        *REDIAL_KEY, "run", "first_start", "last_start"
    ).columns
    return (
        runs_df.groupBy(*REDIAL_KEY, "run")
        .agg(
            F.min("first_start").alias("first_start"),
            F.max("last_start").alias("last_start"),
            *(F.sum(name).alias(name) for name in count_columns),
        )
        .drop("run")
    )
