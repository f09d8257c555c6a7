"""Identify pending records that cannot be rated or written."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollbook import codes
from tollbook.functions.numbers import paying_phone
from tollbook.functions.records import is_pending, is_sms
from tollbook.operators.pool import pending
from tollbook.operators.quotas import is_matchable_key, find_unusable_keys
from tollbook.operators.skew import fits_broadcast, skew_join, measured
from tollbook.schemas import BILLED_RECORD

# Segment numbers are signed 32-bit integers.
_MAX_SEGMENTS = 2**31 - 1


class RejectedRecordError(ValueError):
    """Raised in strict mode when a pending record cannot be billed."""

    def __init__(self, record_id: int, reason: str) -> None:
        super().__init__(f"record {record_id} cannot be billed: {reason}")
        self.record_id = record_id
        self.reason = reason


def quota_faults(quotas: DataFrame) -> DataFrame:
    """Return the unusable quota keys that a message could match."""
    return find_unusable_keys(quotas.filter(is_matchable_key()))


def with_rejection_reason(pool: DataFrame, quotas: DataFrame) -> DataFrame:
    """Add `reason`: the first validation check that a pending row fails, otherwise null.

    A message is rejected if its payer's total quota or its group quota is unusable. A missing
    quota does not cause a rejection.
    """
    return with_rejection_reason_from_faults(pool, measured(quota_faults(quotas)))


def with_rejection_reason_from_faults(pool: DataFrame, faults: DataFrame) -> DataFrame:
    """Add `reason` as in `with_rejection_reason`, using materialized `quota_faults`."""
    if fits_broadcast(faults):
        joined = _with_quota_faults(pool, faults)
    else:
        # Without a broadcast the lookups require a shuffle, so join only the SMS records.
        non_sms_records = pool.filter(~is_sms().eqNullSafe(True))
        joined = _with_quota_faults(pool.filter(is_sms()), faults)
        joined = joined.unionByName(non_sms_records, allowMissingColumns=True)
    reason = (
        F.when(F.isnull("type"), "null_type")
        .when(F.isnull("bn"), "null_bn")
        .when(is_sms() & F.isnull("duration"), "null_duration")
        .when(is_sms() & (F.col("duration") > _MAX_SEGMENTS), "too_many_segments")
        .when(_has_line_break(), "line_break")
        .when(F.col("bad_group") | F.col("bad_total"), "bad_quota")
    )
    return joined.select(*pool.columns, F.when(is_pending(), reason).alias("reason"))


def is_rejected() -> Column:
    """Return whether `with_rejection_reason` assigned a reason to a row."""
    return F.col("reason").isNotNull()


def get_accepted_records(pool: DataFrame, quotas: DataFrame) -> DataFrame:
    """Return the pending rows that can be billed."""
    return (
        with_rejection_reason(pending(pool), quotas)
        .filter(~is_rejected())
        .drop("reason")
    )


def raise_if_rejected(validated: DataFrame) -> None:
    """Raise `RejectedRecordError` for the rejected row with the lowest id, if any."""
    first_rejected = (
        validated.filter(is_rejected()).select("id", "reason").orderBy("id").first()
    )
    if first_rejected:
        raise RejectedRecordError(first_rejected["id"], first_rejected["reason"])


def _with_quota_faults(df: DataFrame, faults: DataFrame) -> DataFrame:
    """Flag messages whose group or total quota is unusable.

    Both lookups use the same join key schema, so they can reuse one broadcast.
    """
    faults = faults.withColumnRenamed("un", "payer")
    payer = F.when(is_sms(), paying_phone(F.col("bn"), F.col("un")))
    joined = df
    for flag, group in (
        ("bad_group", F.col("tag")),
        ("bad_total", F.lit(codes.TOTAL_GROUP)),
    ):
        keys = {"payer": payer, "group_id": F.when(is_sms(), group)}
        lookup = faults.withColumn(flag, F.lit(True))
        joined = skew_join(
            joined.withColumns(keys), lookup, list(keys), like=df.withColumns(keys)
        )
    return joined


def _has_line_break() -> Column:
    string_columns = [
        name for name, data_type in BILLED_RECORD.items() if data_type == "string"
    ]
    text = F.concat_ws("", *string_columns)
    return text.contains("\r") | text.contains("\n")
