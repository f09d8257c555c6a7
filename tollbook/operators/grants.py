"""Quota top-ups (`add`) and resets (`set`), applied in bulk or interleaved with messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollbook.operators.quotas import (
    QUOTA_KEY,
    is_matchable_key,
    summarise_quota_keys,
    find_unusable_keys,
)
from tollbook.operators.rating import draw_count, is_total_group
from tollbook.operators.running import RunningAggregate, with_running_aggregates
from tollbook.operators.skew import skew_join, measured
from tollbook.sources.scratch import materialize

ADD = "add"
SET = "set"

# Tie-break order for equal timestamps: opening balance, then grants, then messages.
_OPENING, _GRANT, _MESSAGE = range(3)
_TIMELINE_ORDER = ["time", "step", "id"]


def with_grant_rejection_reason(grants: DataFrame, quotas: DataFrame) -> DataFrame:
    """Deduplicate grants and add a rejection `reason`, which is null for valid grants."""
    has_null_field = F.lit(False)
    for name in grants.columns:
        has_null_field |= F.isnull(name)
    reason = (
        F.when(has_null_field, "null_field")
        .when(F.col("amount") < 0, "negative_amount")
        .when(~F.col("grant_kind").isin(ADD, SET), "unknown_kind")
        .when(F.col("unusable"), "bad_quota")
    )
    unusable_keys = measured(find_unusable_keys(quotas)).withColumn(
        "unusable", F.lit(True)
    )
    return skew_join(grants.distinct(), unusable_keys, QUOTA_KEY).select(
        *grants.columns, reason.alias("reason")
    )


def get_valid_grants(grants: DataFrame, quotas: DataFrame) -> DataFrame:
    """Return the deduplicated grants that pass validation."""
    return (
        with_grant_rejection_reason(grants, quotas)
        .filter(F.isnull("reason"))
        .drop("reason")
    )


def granted_quotas(quotas: DataFrame, grants: DataFrame) -> DataFrame:
    """Apply the given valid grants and return every usable or newly created quota.

    A key's codes come from its latest reset, or else its first entry, and its balance sums the
    amounts from that entry onward. `grants` counts the applied grants and `created` flags new keys.
    """
    entries = _build_credit_entries(quotas, grants).withColumn(
        "position", F.struct(*_TIMELINE_ORDER)
    )
    entry = F.struct("position", "on_limit", "off_limit")
    base_entries = entries.groupBy(*QUOTA_KEY).agg(
        F.coalesce(F.max(F.when(F.col("resets"), entry)), F.min(entry)).alias("base")
    )
    affects_balance = F.col("position") >= F.col("base.position")
    return (
        skew_join(entries, base_entries, QUOTA_KEY, "inner")
        .groupBy(*QUOTA_KEY, "base")
        .agg(
            F.sum(F.when(affects_balance, F.col("amount"))).alias("balance"),
            F.count_if(F.col("step") == _GRANT).alias("grants"),
            (F.min("step") != _OPENING).alias("created"),
        )
        .select(
            *QUOTA_KEY,
            "balance",
            "base.on_limit",
            "base.off_limit",
            "grants",
            "created",
        )
    )


def with_granted_balances(
    messages: DataFrame, quotas: DataFrame, grants: DataFrame
) -> DataFrame:
    """Like `rating.with_balances`, but with messages and valid grants applied in event-time order.

    Debiting an exhausted quota incurs no debt, so a balance is credits minus debits plus a
    write-off: the maximum shortfall at any credit since the last reset. This takes two running
    aggregation passes, one for the sums and one for that maximum.
    """
    credits = _build_credit_entries(quotas, grants).filter(is_matchable_key())
    events = credits.withColumnsRenamed({"un": "payer", "group_id": "tag"}).unionByName(
        messages.select(
            "payer",
            "tag",
            F.col("starttime").alias("time"),
            F.lit(_MESSAGE).alias("step"),
            "id",
            "segments",
        ),
        allowMissingColumns=True,
    )
    segments = F.col("segments")
    total = _RunningQuotaColumns("total", (), is_total_group(), draw_count(segments))
    group = _RunningQuotaColumns("group", ("tag",), F.lit(True), segments)

    events = materialize(events, "quota-events")
    running_sums = with_running_aggregates(
        events, ["payer"], _TIMELINE_ORDER, total.sums() | group.sums()
    )
    running_sums = materialize(running_sums, "quota-sums")
    ledger = with_running_aggregates(
        running_sums, ["payer"], _TIMELINE_ORDER, total.write_off() | group.write_off()
    )
    return ledger.filter(F.col("step") == _MESSAGE).select(
        "id",
        "payer",
        "tag",
        "segments",
        total.codes().alias("total_quota"),
        group.codes().alias("group_quota"),
        total.balance().alias("total_balance"),
        F.when(is_total_group(), total.balance())
        .otherwise(group.balance())
        .alias("group_balance"),
    )


def _build_credit_entries(quotas: DataFrame, grants: DataFrame) -> DataFrame:
    """Union usable opening balances and grants into one schema. Openings have a null `time`."""
    code_cols = ["on_limit", "off_limit"]
    opening_balances = (
        summarise_quota_keys(quotas)
        .filter("usable")
        .select(
            *QUOTA_KEY,
            F.lit(_OPENING).alias("step"),
            F.col("balance").cast("bigint").alias("amount"),
            *code_cols,
        )
    )
    return grants.select(
        *QUOTA_KEY,
        F.col("granted_at").alias("time"),
        F.lit(_GRANT).alias("step"),
        F.col("grant_id").alias("id"),
        (F.col("grant_kind") == SET).alias("resets"),
        F.col("amount").cast("bigint"),
        *code_cols,
    ).unionByName(opening_balances, allowMissingColumns=True)


class _RunningQuotaColumns:
    """Running aggregate columns that track the total or group quota over a payer's timeline."""

    def __init__(
        self, name: str, per: tuple[str, ...], applies_to_quota: Column, drawn: Column
    ) -> None:
        self._name = name
        self._per = per
        self._is_credit = applies_to_quota & (F.col("step") != _MESSAGE)
        self._drawn = drawn

    def sums(self) -> dict[str, RunningAggregate]:
        entry = F.when(
            self._is_credit, F.struct(*_TIMELINE_ORDER, "on_limit", "off_limit")
        )
        return self._measures(
            credited=(F.sum, F.when(self._is_credit, F.col("amount"))),
            drawn=(F.sum, F.zeroifnull(self._drawn)),
            first=(F.min, entry),
            reset=(F.max, F.when(F.col("resets"), entry)),
        )

    def write_off(self) -> dict[str, RunningAggregate]:
        reset = self._column("reset")
        prior_credit = self._column("credited") - F.col("amount")
        # A negative opening balance is a real debt until a reset, so it is not written off.
        covered = F.when(reset.isNull(), F.greatest(prior_credit, F.lit(0))).otherwise(
            prior_credit
        )
        shortfall = F.struct(reset, (self._column("drawn") - covered).alias("amount"))
        return self._measures(write_off=(F.max, F.when(self._is_credit, shortfall)))

    def balance(self) -> Column:
        prior_debits = self._column("drawn") - self._drawn
        net = self._column("credited") - prior_debits
        return F.zeroifnull(net + self._column("write_off")["amount"])

    def codes(self) -> Column:
        return F.coalesce(self._column("reset"), self._column("first"))

    def _column(self, measure: str) -> Column:
        return F.col(f"{self._name}_{measure}")

    def _measures(self, **measures: tuple) -> dict[str, RunningAggregate]:
        return {
            f"{self._name}_{measure}": RunningAggregate(agg_func, value, self._per)
            for measure, (agg_func, value) in measures.items()
        }
