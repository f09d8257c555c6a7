"""Streaming rating of staged records, with balances persisted in a table between micro-batches.

Storing balances in a table allows refills and lets each micro-batch reuse the batch rating logic,
which spreads a high-volume payer across many tasks; keyed state would confine it to one. Each
micro-batch only appends its quota draws, so write volume scales with the payers in the batch
rather than the total number of quotas.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tollbook import codes
from tollbook.functions.records import is_sms
from tollbook.operators.pool import pending
from tollbook.operators.quotas import (
    QUOTA_KEY,
    compute_quota_movements,
    get_usable_balances,
)
from tollbook.operators.rating import (
    draw_count,
    is_total_group,
    select_messages,
    select_payers,
    rate_segments,
    with_balances,
)
from tollbook.operators.skew import skew_join
from tollbook.operators.validation import (
    is_rejected,
    with_rejection_reason_from_faults,
    raise_if_rejected,
)
from tollbook.plans.quota_book import QuotaLedger
from tollbook.plans.state import HAS_BILLED, QUARANTINE
from tollbook.session import run_concurrently
from tollbook.settings import DEFAULTS, Settings
from tollbook.sources.scratch import materialize
from tollbook.sources.store import Store, Transaction
from tollbook.streaming.runner import start_micro_batches

RATED_SEGMENTS = "rated_segments"
QUOTA_ALERTS = "quota_alerts"
# Each quota's balance at the time the alert stream first processed its phone.
OPENING_BALANCES = "opening_balances"


def start_rating(
    staged: DataFrame,
    store: Store,
    settings: Settings = DEFAULTS,
    every: int | None = None,
) -> StreamingQuery:
    """Append each micro-batch's rated segments to a table and charge the stored quotas."""

    def process_batch(batch_df: DataFrame, txn: Transaction) -> None:
        def write_rated_segments(messages: DataFrame, quotas: DataFrame) -> None:
            rated = rate_segments(with_balances(messages, quotas), like=messages)
            columns = ["id", "segment", "payer", "code", "total_left", "group_left"]
            txn.append(RATED_SEGMENTS, rated.select(*columns))

        _charge_quotas(batch_df, txn, settings, write_rated_segments)

    return start_micro_batches("rating", staged, store, process_batch, every)


def start_quota_alerts(
    staged: DataFrame,
    store: Store,
    settings: Settings = DEFAULTS,
    every: int | None = None,
    levels: Sequence[int] = (80, 100),
) -> StreamingQuery:
    """Append an alert when a quota's usage first reaches a percentage of its opening balance."""

    def process_batch(batch_df: DataFrame, txn: Transaction) -> None:
        def write_alerts(messages: DataFrame, quotas: DataFrame) -> None:
            messages_with_balances = with_balances(
                messages, _with_opening_balance(quotas, txn)
            )
            txn.append(QUOTA_ALERTS, _build_alerts(messages_with_balances, levels))

        _charge_quotas(batch_df, txn, settings, write_alerts)

    return start_micro_batches("alerts", staged, store, process_batch, every)


def _charge_quotas(
    batch_df: DataFrame,
    txn: Transaction,
    settings: Settings,
    write_output: Callable[[DataFrame, DataFrame], None],
) -> None:
    """Commit quota draws, rejected records and whatever `write_output(messages, quotas)` writes."""
    records = pending(batch_df)
    ledger = QuotaLedger(txn)

    def validate() -> DataFrame:
        with_reasons = with_rejection_reason_from_faults(records, ledger.faults())
        return materialize(with_reasons.filter(is_sms() | is_rejected()), "checked")

    checked, quotas = run_concurrently(
        txn.spark, validate, lambda: ledger.rows_of(select_payers(records))
    )
    if settings.strict:
        raise_if_rejected(checked)
    messages = select_messages(checked.filter(~is_rejected()))
    run_concurrently(
        txn.spark,
        lambda: write_output(messages, quotas),
        lambda: ledger.charge(compute_quota_movements(quotas, messages)),
        lambda: txn.append(QUARANTINE, checked.filter(is_rejected())),
    )
    txn.notes[HAS_BILLED] = True
    txn.commit()


def _with_opening_balance(quotas: DataFrame, txn: Transaction) -> DataFrame:
    """Add each quota's opening balance as `initial`, persisting it when the quota is first seen."""

    def read_opening_balances() -> DataFrame:
        return skew_join(
            txn.read(OPENING_BALANCES), quotas.select(*QUOTA_KEY), QUOTA_KEY, "semi"
        )

    new_balances = get_usable_balances(
        quotas.withColumn("balance", F.col("balance").cast("bigint")), "initial"
    )
    if txn.has(OPENING_BALANCES):
        new_balances = new_balances.join(read_opening_balances(), QUOTA_KEY, "anti")
    txn.append(OPENING_BALANCES, new_balances)
    return skew_join(quotas, read_opening_balances(), QUOTA_KEY)


def _build_alerts(
    messages_with_balances: DataFrame, levels: Sequence[int]
) -> DataFrame:
    """Return an alert per level a message crosses. Usage only grows, so each fires exactly once."""

    def build_usage_struct(prefix: str, group: Column) -> Column:
        opening = F.col(f"{prefix}_quota.initial")
        before = opening - F.col(f"{prefix}_balance")
        return F.struct(
            group.alias("group_id"), opening.alias("opening"), before.alias("before")
        )

    quotas = F.array(
        build_usage_struct("total", F.lit(codes.TOTAL_GROUP)),
        F.when(~is_total_group(), build_usage_struct("group", F.col("tag"))),
    )
    used = F.col("before") + draw_count(F.col("segments"))
    threshold = F.col("level") * F.col("opening")
    return (
        messages_with_balances.select("*", F.inline(quotas))
        .withColumn("level", F.explode(F.lit(list(levels))))
        .filter((100 * F.col("before") < threshold) & (threshold <= 100 * used))
        .select(
            F.col("payer").alias("un"),
            "group_id",
            "level",
            "opening",
            "id",
            "starttime",
            used.alias("used"),
        )
    )
