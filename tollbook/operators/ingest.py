"""Transform raw call records into pool rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollbook import codes
from tollbook.functions.numbers import format_called_number
from tollbook.functions.records import (
    blank_to_null,
    contract_region,
    extract_endpoints,
    is_billable,
    is_incoming,
    net_duration,
    service_tag,
)
from tollbook.operators.cleaning import blanks_to_nulls
from tollbook.operators.id_sets import IdSet
from tollbook.operators.skew import fits_broadcast, skew_join, measured
from tollbook.schemas import POOL_RECORD
from tollbook.sources.scratch import materialize

_ID_BLOCK_BITS = 12


def get_enabled_handlers(handlers: DataFrame) -> DataFrame:
    """Return the `handlerid` of each handler that is enabled for billing."""
    enabled = handlers.filter(F.col("export_flag") == codes.HANDLER_ENABLED)
    return measured(enabled.select(F.col("id").alias("handlerid")))


def filter_by_enabled_handlers(records: DataFrame, handlers: DataFrame) -> DataFrame:
    """Return the records written by handlers that are enabled for billing."""
    return skew_join(
        records, get_enabled_handlers(handlers), ["handlerid"], "semi"
    ).select(*records.columns)


def filter_billable(records: DataFrame, handlers: DataFrame) -> DataFrame:
    """Return the records that have a billable result and an enabled handler."""
    return filter_by_enabled_handlers(records.filter(is_billable()), handlers)


def filter_unseen(records: DataFrame, seen_ids: DataFrame | IdSet) -> DataFrame:
    """Return the records whose id is not in `seen_ids`."""
    if isinstance(seen_ids, IdSet):
        return seen_ids.others(records)
    return records.join(seen_ids.select("id"), "id", "anti")


def prefilter_unseen(records: DataFrame, seen_ids: IdSet) -> DataFrame:
    """Return a cheap superset of `filter_unseen`, for use when few records are new.

    Each cycle rescans the whole lookback window to find the last few minutes of data. Ids increase
    roughly with arrival time, so new ones fall into a few id blocks. Finding those blocks shuffles
    only ids, and records in all other blocks are then filtered out during the scan.
    """
    if fits_broadcast(seen_ids.words):
        return records
    block = F.shiftright("id", _ID_BLOCK_BITS).alias("block")
    candidate_blocks = measured(
        filter_unseen(records.select("id").distinct(), seen_ids)
        .select(block)
        .distinct()
    )
    if not fits_broadcast(candidate_blocks):
        return records
    return skew_join(
        records.select("*", block), candidate_blocks, ["block"], "semi"
    ).drop("block")


def prefilter_subscribers(records: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Prune the subscriber table, keeping at least all rows for the phones in `records`.

    A few minutes of traffic reference a small fraction of all phones. Other rows are filtered out
    during the scan, so the table is not shuffled and the result can usually be broadcast.
    """
    if fits_broadcast(subscribers):
        return subscribers
    phones = measured(records.select(F.col("un").alias("phone")).dropna().distinct())
    if not fits_broadcast(phones):
        return subscribers
    return materialize(skew_join(subscribers, phones, ["phone"], "semi"), "subscribers")


def deduplicate_subscribers(subscribers: DataFrame) -> DataFrame:
    """Return one `account` and `contract` per `phone`.

    The table has no unique constraint. Keeping the first row per phone, ordered by account and
    then contract with nulls last, prevents join fan-out and makes the result deterministic.
    """
    sort_key = F.struct(
        F.isnull("un").alias("no_account"),
        F.col("un").alias("account"),
        F.isnull("contract").alias("no_contract"),
        "contract",
    )
    return (
        blanks_to_nulls(subscribers)
        .filter(F.col("phone").isNotNull())
        .groupBy("phone")
        .agg(F.min(sort_key).alias("choice"))
        .select("phone", "choice.account", "choice.contract")
    )


def with_account(
    records: DataFrame, subscribers: DataFrame, raw: DataFrame | None = None
) -> DataFrame:
    """Add the `account` and `contract` of each record's phone; both are null for service records.

    Args:
        raw: The scan from which `records` was derived, used to detect hot keys more cheaply.
    """
    phone = F.when(F.col("type") != codes.SERVICE, F.col("un"))
    keyed = records.withColumn("phone", phone)
    hot_key_source = (
        keyed if raw is None else raw.withColumn("phone", blank_to_null(phone))
    )
    return skew_join(
        keyed, deduplicate_subscribers(subscribers), ["phone"], like=hot_key_source
    ).drop("phone")


def to_pool_rows(
    records: DataFrame,
    subscribers: DataFrame,
    seen_ids: DataFrame | IdSet | None = None,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Convert raw records into pending pool rows, deduplicated by id.

    The large `log` column is reduced to its endpoints before any shuffle, and accounts are looked
    up only for the records left after deduplication and filtering.

    Args:
        seen_ids: The ids to exclude.
        extra_cols: Additional columns of `records` to pass through.
    """
    derived_cols = {
        "duration": net_duration(),
        "tag": service_tag(),
        **extract_endpoints(F.col("log")),
    }
    new_records = (
        blanks_to_nulls(records)
        .withColumns(derived_cols)
        .drop("log")
        .dropDuplicates(["id"])
    )
    if seen_ids is not None:
        new_records = filter_unseen(new_records, seen_ids)
    phone, account = F.col("un"), F.col("account")
    return (
        with_account(new_records, subscribers, raw=records)
        .withColumns(
            {
                "un": F.coalesce(account, phone),
                "bn": format_called_number(F.col("bn"), phone, account, is_incoming()),
                "region": contract_region(F.col("contract")),
                "exp": F.lit(codes.PENDING),
            }
        )
        .select(*POOL_RECORD, *extra_cols)
    )
