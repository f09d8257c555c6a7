"""Reports on message rating and quota usage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollbook import codes
from tollbook.functions.numbers import dialled_number
from tollbook.functions.records import (
    clamp_non_negative,
    blank_to_null,
    is_not_blank,
    is_outgoing,
    is_sms,
)
from tollbook.operators.cleaning import deduplicate_records
from tollbook.operators.number_plan import with_plan_entry
from tollbook.operators.rating import select_messages, rate_segments, with_balances
from tollbook.operators.validation import get_accepted_records
from tollbook.sources.scratch import materialize


def compute_order_corrections(pool: DataFrame, quotas: DataFrame) -> DataFrame:
    """Find segments whose code changes if quotas are consumed in event-time order, not id order."""
    required_columns = ["id", "un", "starttime", "payer", "tag", "segments"]
    messages = materialize(
        select_messages(get_accepted_records(pool, quotas)).select(*required_columns),
        "messages",
    )
    rated_by_id = rate_segments(with_balances(messages, quotas)).select(
        "id", "segment", "un", "payer", F.col("code").alias("billed_code")
    )
    rated_by_time = rate_segments(
        with_balances(messages, quotas, order=["starttime", "id"])
    ).select("id", "segment", F.col("code").alias("fair_code"))
    code_differs = ~F.col("billed_code").eqNullSafe(F.col("fair_code"))
    return rated_by_id.join(rated_by_time, ["id", "segment"]).filter(code_differs)


def classify_unrated_segments(rated_segments: DataFrame) -> DataFrame:
    """Count segments left without a tariff code after rating, per payer, group and cause."""
    uses_total_quota_code = ~F.col("within_total") & ~F.col("tag").eqNullSafe(
        codes.EXEMPT_GROUP
    )
    cause = (
        F.when(F.isnull("payer"), "no_payer")
        .when(uses_total_quota_code, "no_total_quota")
        .when(blank_to_null(F.col("tag")).isNull(), "no_group")
        .otherwise("no_group_quota")
    )
    return (
        rated_segments.filter(F.isnull("code"))
        .groupBy("payer", F.col("tag").alias("group_id"), cause.alias("cause"))
        .agg(
            F.count("*").alias("segments"),
            F.count_distinct("id").alias("records"),
            F.min("id").alias("first_id"),
        )
    )


def tariff_code_totals(rated_segments: DataFrame) -> DataFrame:
    """Compute control totals of rated segments per billed account and tariff code."""
    # Each record has one payer, so per-payer counts can be summed without double counting.
    return (
        rated_segments.groupBy("un", "code", "payer")
        .agg(
            F.count("*").alias("segments"),
            F.count_distinct("id").alias("records"),
            F.min("starttime").alias("first_start"),
            F.max("starttime").alias("last_start"),
        )
        .groupBy("un", "code")
        .agg(
            F.sum("segments").alias("segments"),
            F.sum("records").alias("records"),
            F.count("payer").alias("payers"),
            F.min("first_start").alias("first_start"),
            F.max("last_start").alias("last_start"),
        )
    )


def utilisation(settled_quotas: DataFrame) -> DataFrame:
    """Aggregate usage and overrun by tariff and band for quotas with a positive opening balance."""
    used, opening = F.col("used"), F.col("opening")
    band = (
        F.when(used == 0, "unused")
        .when(2 * used < opening, "under_half")
        .when(used < opening, "over_half")
        .otherwise("spent")
    )
    return (
        settled_quotas.filter(opening > 0)
        .groupBy("group_id", "on_limit", band.alias("band"))
        .agg(
            F.count("*").alias("quota_count"),
            F.sum(opening).alias("opening_sum"),
            F.sum(F.least(used, opening)).alias("drawn"),
            F.sum(clamp_non_negative(used - opening)).alias("overrun"),
        )
        .withColumn("utilisation", F.col("drawn") / F.col("opening_sum"))
    )


def find_group_mismatches(records: DataFrame, number_plan: DataFrame) -> DataFrame:
    """Find outgoing messages whose quota group does not match the numbering plan."""
    outgoing_messages = records.filter(
        is_sms() & is_outgoing() & is_not_blank("bn")
    ).select("id", "un", dialled_number(F.col("bn")).alias("dialled"), "tag2")
    plan_group = F.col("entry.group_id")
    is_mismatch = plan_group.isNotNull() & ~plan_group.eqNullSafe(F.col("tag2"))
    return deduplicate_records(
        with_plan_entry(outgoing_messages, number_plan).filter(is_mismatch),
        "un",
        "dialled",
        "entry.prefix",
        F.col("tag2").alias("recorded_group"),
        plan_group.alias("plan_group"),
    )
