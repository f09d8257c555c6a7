"""Assign a tariff code to each message segment.

Every segment is debited from its payer's total quota and then from its group quota, regardless of
either balance. The balance before a message is therefore the opening balance minus a running sum
of the earlier segments, so no row-by-row counter is needed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollbook import codes
from tollbook.functions.numbers import paying_phone, strip_trunk_prefix
from tollbook.functions.records import is_sms
from tollbook.functions.times import to_digits
from tollbook.operators.pool import pending
from tollbook.operators.quotas import QUOTA_KEY, is_matchable_key, remaining_balance
from tollbook.operators.running import RunningAggregate, with_running_aggregates
from tollbook.operators.validation import get_accepted_records
from tollbook.session import shuffle_partitions

# Maximum number of segments exploded from a single row.
_STRETCH = 1 << 16


def select_messages(records: DataFrame) -> DataFrame:
    """Return SMS records with at least one segment, adding `payer` and the `segments` count."""
    return records.filter(is_sms() & (F.col("duration") > 0)).withColumns(
        {"payer": paying_phone(F.col("bn"), F.col("un")), "segments": F.col("duration")}
    )


def select_payers(records: DataFrame) -> DataFrame:
    """Return the payer of each message with at least one segment, as `un`."""
    return select_messages(records).select(F.col("payer").alias("un"))


def is_total_group() -> Column:
    """Return whether `tag` refers to the total quota group."""
    return F.col("tag") == codes.TOTAL_GROUP


def draw_count(segments: Column) -> Column:
    """Return the quota units used by `segments`, doubled if both debits hit the total quota."""
    return F.when(is_total_group(), 2).otherwise(1) * segments.cast("bigint")


def with_balances(
    messages: DataFrame,
    quotas: DataFrame,
    order: Sequence[str] = ("id",),
    like: DataFrame | None = None,
) -> DataFrame:
    """Add the state of both quotas before each message, with debits applied in `order`.

    `total_quota` and `group_quota` hold the quota rows without their key, null if missing.
    `total_balance` and `group_balance` are the balances just before the message.

    Quota rows are unioned with the messages and sorted first for each payer instead of joined, so
    one shuffle covers both lookups and both running sums regardless of the quota table's size.
    """
    value_columns = [name for name in quotas.columns if name not in QUOTA_KEY]
    opening_quotas = (
        quotas.filter(is_matchable_key())
        .distinct()
        .select(
            F.col("un").alias("payer"),
            F.col("group_id").alias("tag"),
            F.struct(*value_columns).alias("quota"),
        )
    )
    quota = F.col("quota")
    segments = F.col("segments")
    running_usage = with_running_aggregates(
        messages.unionByName(opening_quotas, allowMissingColumns=True),
        by=["payer"],
        order=order,
        measures={
            "total_quota": RunningAggregate(F.max, F.when(is_total_group(), quota)),
            "total_used": RunningAggregate(F.sum, draw_count(segments), before=True),
            "group_quota": RunningAggregate(F.max, quota, per=("tag",)),
            "group_used": RunningAggregate(F.sum, segments, per=("tag",), before=True),
        },
        like=messages if like is None else like,
    )
    total, group = (
        remaining_balance(
            F.zeroifnull(f"{scope}_quota.balance"), F.zeroifnull(f"{scope}_used")
        )
        for scope in ("total", "group")
    )
    return running_usage.filter(quota.isNull()).select(
        *messages.columns,
        "total_quota",
        "group_quota",
        total.alias("total_balance"),
        F.when(is_total_group(), total).otherwise(group).alias("group_balance"),
    )


def explode_segments(messages: DataFrame, like: DataFrame | None = None) -> DataFrame:
    """Explode each message into one row per `segment`, numbered from 1.

    A faulty handler can report billions of segments. If any message is oversized, messages are
    first split into chunks, which are repartitioned across all tasks.

    Args:
        like: A cheaper DataFrame containing all the messages, used to detect oversized ones.
    """
    first, last = F.lit(1), F.col("segments")
    if (messages if like is None else like).filter(last > _STRETCH).count():
        chunk_starts = F.explode(F.sequence(first, last, F.lit(_STRETCH)))
        messages = messages.withColumn("segment", chunk_starts).repartition(
            shuffle_partitions(messages.sparkSession), "id", "segment"
        )
        first = F.col("segment")
        last = F.least(last, F.col("segment") + (_STRETCH - 1))
    segment_numbers = F.sequence(first.cast("int"), last.cast("int"))
    return messages.withColumn("segment", F.explode(segment_numbers))


def rate_segments(
    messages_with_balances: DataFrame, like: DataFrame | None = None
) -> DataFrame:
    """Explode messages with balances into segments and assign each a tariff `code`.

    `within_total` and `within_group` indicate whether each balance was positive when debited.
    `total_left` and `group_left` are the balances after both debits. Once the total quota is
    exhausted, its code overrides the group's, except in the exempt group. `like` is passed to
    `explode_segments`.
    """
    segment = F.col("segment")
    total = F.col("total_balance")
    group = F.col("group_balance")
    within_total = draw_count(segment - 1) < total
    within_group = draw_count(segment) <= group
    group_code = F.when(within_group, F.col("group_quota.on_limit")).otherwise(
        F.col("group_quota.off_limit")
    )
    use_group_code = within_total | (F.col("tag") == codes.EXEMPT_GROUP)
    return explode_segments(messages_with_balances, like).withColumns(
        {
            "within_total": within_total,
            "within_group": within_group,
            "code": F.when(use_group_code, group_code).otherwise(
                F.col("total_quota.off_limit")
            ),
            "total_left": remaining_balance(total, draw_count(segment)),
            "group_left": remaining_balance(group, draw_count(segment)),
        }
    )


def rate_backlog(pool: DataFrame, quotas: DataFrame) -> DataFrame:
    """Return the rated segments of all accepted pending messages in the pool."""
    messages = select_messages(get_accepted_records(pool, quotas))
    like = select_messages(pending(pool))
    return rate_segments(with_balances(messages, quotas, like=like), like)


def to_billing_lines(records: DataFrame, rated: DataFrame) -> DataFrame:
    """Build typed billing lines from accepted records and their rated message segments.

    Each segment produces a line with zero duration and the tariff code as its tag. Each non-SMS
    record produces one line, with the trunk prefix stripped from its called number.
    """
    columns = [*records.drop("exp").columns, "segment"]
    message_lines = rated.withColumns(
        {"duration": F.lit(0).cast("bigint"), "tag": F.col("code")}
    )
    non_sms_lines = records.filter(~is_sms()).withColumns(
        {"bn": strip_trunk_prefix(F.col("bn")), "segment": F.lit(1)}
    )
    lines = message_lines.select(*columns).unionByName(non_sms_lines.select(*columns))
    return lines.withColumn("starttime", to_digits(F.col("starttime")))


def build_backlog_lines(pool: DataFrame, quotas: DataFrame) -> DataFrame:
    """Build the billing lines that the pool's pending rows would produce."""
    return to_billing_lines(
        get_accepted_records(pool, quotas), rate_backlog(pool, quotas)
    )
