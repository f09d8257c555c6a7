"""Next-day forecasts from a short history, reported alongside the actuals.

A few days are a small sample for a single handler or phone. Both models therefore shrink individual
estimates towards the population average, with more shrinkage for noisier histories.
"""

from collections import Counter
from datetime import date, datetime, time, timedelta
from statistics import fmean, linear_regression

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollbook.functions.records import (
    clamp_non_negative,
    is_not_blank,
    is_call,
    is_sms,
    net_duration,
    sum_where,
)
from tollbook.functions.times import SECONDS_PER_HOUR, at, plus_seconds
from tollbook.operators.cleaning import deduplicate_records
from tollbook.sources.scratch import materialize

# Expected calls in an hour at which a handler's own count and the prior have equal weight.
_PRIOR_CALLS = 400
# Fraction of the linear trend in daily totals that is extrapolated.
_TREND_DAMPING = 0.8


def hourly_calls(
    records: DataFrame, first_day: date, target_day: date, hours: int
) -> DataFrame:
    """Forecast each handler's calls for the first `hours` of `target_day` from the preceding days.

    A handler's volume is distributed by the network-wide hourly profile, adjusted by its own
    counts where they are large, and scaled by the network-wide trend.
    """
    counts = materialize(
        deduplicate_records(
            records.filter(
                is_call()
                & F.isnotnull("handlerid")
                & _in_date_range(first_day, target_day)
            ),
            "handlerid",
            _days_before(target_day).alias("ago"),
            F.hour("starttime").alias("hour"),
        )
        .groupBy("handlerid", "ago", "hour")
        .agg(F.count("*").alias("calls")),
        "hourly-calls",
    )
    lag = F.col("ago")
    calls = F.col("calls")
    num_days = (target_day - first_day).days
    per_day, per_hour = Counter(), Counter()
    for day, hour, total in (
        counts.filter(lag > 0).groupBy(lag, "hour").sum("calls").collect()
    ):
        per_day[day] += total
        per_hour[hour] += total
    hourly_profile = F.lit(
        [per_hour[hour] / max(per_hour.total(), 1) for hour in range(hours)]
    )
    growth = _estimate_growth_factor([per_day[day] for day in range(num_days, 0, -1)])

    priors = (
        counts.filter(lag > 0)
        .groupBy("handlerid")
        .agg(F.sum(calls).alias("volume"))
        .select(
            "handlerid", "volume", F.posexplode(hourly_profile).alias("hour", "share")
        )
    )
    expected = F.col("volume") * F.col("share")
    correction = (sum_where(lag > 0, calls) + _PRIOR_CALLS) / (expected + _PRIOR_CALLS)
    return (
        priors.join(counts, ["handlerid", "hour"], "left")
        .groupBy(*priors.columns)
        .agg(
            plus_seconds(_midnight(target_day), F.col("hour") * SECONDS_PER_HOUR).alias(
                "hour_start"
            ),
            sum_where(lag == 0, calls).alias("actual"),
            sum_where(lag == 1, calls).alias("day_before"),
            (expected * correction * growth / num_days).alias("forecast"),
        )
        .drop("volume", "hour", "share")
    )


def daily_segments(records: DataFrame, first_day: date, target_day: date) -> DataFrame:
    """Forecast each phone's SMS segments on `target_day` from the preceding days.

    Each phone's log-scale daily mean is shrunk towards the global mean by the fraction of
    between-phone variance that is explained by day-to-day noise.
    """
    lag = F.col("ago")
    segments = F.col("segments")
    num_days = (target_day - first_day).days
    log_segments = F.log1p(segments)
    phone_stats = materialize(
        deduplicate_records(
            records.filter(
                is_sms() & is_not_blank("un") & _in_date_range(first_day, target_day)
            ),
            "un",
            _days_before(target_day).alias("ago"),
            clamp_non_negative(net_duration()).alias("segments"),
        )
        .groupBy("un", lag)
        .agg(F.sum(segments).alias("segments"))
        .groupBy("un")
        .agg(
            sum_where(lag == 0, segments).alias("actual"),
            sum_where(lag == 1, segments).alias("day_before"),
            (F.sum(F.when(lag > 0, log_segments)) / num_days).alias("mean"),
            (F.sum(F.when(lag > 0, log_segments * log_segments)) / num_days).alias(
                "mean_square"
            ),
        )
        .filter(F.isnotnull("mean")),
        "daily-segments",
    )
    mean = F.col("mean")
    sampling_var = F.avg(F.col("mean_square") - mean * mean) / max(num_days - 1, 1)
    global_mean, between_var, noise_var = phone_stats.agg(
        F.avg(mean), F.var_pop(mean), sampling_var
    ).first()
    phone_weight = (
        min(1.0, max(0.0, 1 - noise_var / between_var)) if between_var else 1.0
    )
    forecast = F.expm1(phone_weight * mean + (1 - phone_weight) * (global_mean or 0.0))
    return phone_stats.select("un", "actual", "day_before", forecast.alias("forecast"))


def _estimate_growth_factor(daily_totals: list[int]) -> float:
    """Estimate the ratio of the next day's total to the historical daily mean."""
    num_days = len(daily_totals)
    if num_days < 2 or not any(daily_totals):
        return 1.0
    trend_offset = (
        linear_regression(range(num_days), daily_totals).slope * (num_days + 1) / 2
    )
    return max(0.0, 1 + _TREND_DAMPING * trend_offset / fmean(daily_totals))


def _midnight(day: date) -> Column:
    return at(datetime.combine(day, time()))


def _in_date_range(first_day: date, last_day: date) -> Column:
    start = F.col("starttime")
    return (start >= _midnight(first_day)) & (
        start < _midnight(last_day + timedelta(days=1))
    )


def _days_before(day: date) -> Column:
    return F.date_diff(F.lit(day), F.to_date("starttime"))
