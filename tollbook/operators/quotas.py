"""Message quotas: key validation and balance updates after rating.

Tables with one row per key use sort-merge joins. They compress so well that Spark would otherwise
broadcast millions of keys.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollbook import codes
from tollbook.functions.records import is_not_blank
from tollbook.operators.skew import skew_join

QUOTA_KEY = ["un", "group_id"]
QUOTA_TERMS = ["balance", "on_limit", "off_limit"]


def is_matchable_key() -> Column:
    """Check whether a quota key can match a message; null or empty key columns never match."""
    return is_not_blank("un") & is_not_blank("group_id")


def remaining_balance(balance: Column, usage: Column) -> Column:
    """Subtract `usage` from `balance`, floored at 0. Non-positive balances are unchanged."""
    return F.when(balance > 0, F.greatest(balance - usage, F.lit(0))).otherwise(balance)


def apply_balance_delta(before: Column, after: Column, onto: Column) -> Column:
    """Apply the debit or credit between `before` and `after` to the balance `onto`."""
    delta = after.cast("bigint") - before
    adjusted = F.when(delta < 0, remaining_balance(onto, -delta)).otherwise(
        onto + delta
    )
    return F.when(onto == before, after).otherwise(adjusted)


def summarise_quota_keys(quotas: DataFrame) -> DataFrame:
    """Return one row per key with its terms, `usable` if it has one distinct row and no nulls."""
    terms = F.struct(*QUOTA_TERMS)
    min_terms, max_terms = F.min(terms), F.max(terms)
    is_complete = F.lit(True)
    for column in [*map(F.col, QUOTA_KEY), *(min_terms[name] for name in QUOTA_TERMS)]:
        is_complete &= column.isNotNull()
    return (
        quotas.groupBy(*QUOTA_KEY)
        .agg(
            min_terms.alias("terms"),
            (is_complete & (min_terms == max_terms)).alias("usable"),
        )
        .select(*QUOTA_KEY, "terms.*", "usable")
    )


def get_usable_balances(quotas: DataFrame, output_col: str) -> DataFrame:
    """Return each usable key with its balance aliased to `output_col`."""
    return (
        summarise_quota_keys(quotas)
        .filter("usable")
        .select(*QUOTA_KEY, F.col("balance").alias(output_col))
    )


def three_way_diff(
    base_quotas: DataFrame, our_quotas: DataFrame, their_quotas: DataFrame
) -> DataFrame:
    """Return the keys whose `base`, `ours` and `theirs` balances are not all equal.

    Only keys usable in both `our_quotas` and `their_quotas` are compared. `base` is null for a key
    that both sides created. `changed_by` is `ours`, `theirs` or `both`, or `neither` if both sides
    created the key with the same balance. `merged` is their balance with our delta applied, which
    equals `theirs` when there is no base.
    """
    base = F.col("base")
    ours = F.col("ours")
    theirs = F.col("theirs")
    changed_by = (
        F.when(theirs == base, "ours")
        .when(ours == base, "theirs")
        .when(base.isNull() & (ours == theirs), "neither")
        .otherwise("both")
    )
    merged = apply_balance_delta(F.coalesce(base, ours), ours, onto=theirs)
    return (
        get_usable_balances(our_quotas, "ours")
        .join(get_usable_balances(their_quotas, "theirs").hint("merge"), QUOTA_KEY)
        .join(get_usable_balances(base_quotas, "base").hint("merge"), QUOTA_KEY, "left")
        .filter(~(base.eqNullSafe(ours) & base.eqNullSafe(theirs)))
        .select(*QUOTA_KEY, *(side.cast("bigint") for side in (base, ours, theirs)))
        .withColumns({"changed_by": changed_by, "merged": merged})
    )


def find_unusable_keys(quotas: DataFrame) -> DataFrame:
    """Return the keys that have conflicting rows or null values."""
    return summarise_quota_keys(quotas).filter(~F.col("usable")).select(*QUOTA_KEY)


def compute_quota_usage(messages: DataFrame) -> DataFrame:
    """Sum usage per key as `used`. A segment counts against its payer's total and group quotas."""
    quota_groups = F.array(F.lit(codes.TOTAL_GROUP), F.col("tag"))
    return (
        messages.select(
            F.col("payer").alias("un"),
            F.explode(quota_groups).alias("group_id"),
            "segments",
        )
        .filter(is_matchable_key())
        .groupBy(*QUOTA_KEY)
        .agg(F.sum("segments").alias("used"))
    )


def settle_quotas(quotas: DataFrame, messages: DataFrame) -> DataFrame:
    """Return each quota row with its `opening` balance, amount `used` and remaining `balance`.

    Usage against a missing quota does not create a row. The result is independent of message
    order, so no sort is needed.
    """
    balance_type = quotas.schema["balance"].dataType
    used = F.coalesce("used", F.lit(0))
    return skew_join(quotas, compute_quota_usage(messages), QUOTA_KEY).withColumns(
        {
            "opening": F.col("balance"),
            "used": used,
            "balance": remaining_balance(F.col("balance"), used).cast(balance_type),
        }
    )


def compute_quota_movements(quotas: DataFrame, messages: DataFrame) -> DataFrame:
    """Return one row of `opening`, `used` and `closing` per key charged by accepted messages."""
    opening_balances = quotas.groupBy(*QUOTA_KEY).agg(
        F.max("balance").cast("bigint").alias("opening")
    )
    with_usage = opening_balances.join(
        compute_quota_usage(messages).hint("merge"), QUOTA_KEY
    )
    return with_usage.withColumn(
        "closing", remaining_balance(F.col("opening"), F.col("used"))
    )


def apply_draws(quotas: DataFrame, draws: DataFrame) -> DataFrame:
    """Deduct each key's total `drawn` amount from its quota balance."""
    totals = draws.groupBy(*QUOTA_KEY).agg(F.sum("drawn").alias("drawn"))
    remaining = remaining_balance(F.col("balance"), F.zeroifnull("drawn"))
    return _with_balance(skew_join(quotas, totals, QUOTA_KEY), remaining, like=quotas)


def with_new_balances(quotas: DataFrame, balances: DataFrame) -> DataFrame:
    """Overwrite `balance` for the keys in `balances`, which must have one row per key."""
    updates = balances.select(*QUOTA_KEY, F.col("balance").alias("given"))
    return _with_balance(
        skew_join(quotas, updates, QUOTA_KEY), F.coalesce("given", "balance"), quotas
    )


def upsert_quotas(quotas: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert `updates` into the quota table, replacing all existing rows for their keys."""
    unchanged = skew_join(quotas, updates.select(*QUOTA_KEY), QUOTA_KEY, "anti")
    return updates.select(*QUOTA_KEY, *QUOTA_TERMS).unionByName(unchanged)


def quota_changes(stored: DataFrame, source: DataFrame) -> DataFrame:
    """Return the upserts that sync `stored` with the usable keys of `source`, with a `change` type.

    Missing keys (`added`) and unusable keys (`mended`) take the source row. Other keys keep their
    stored balance, which rating may have reduced, and are `recoded` if their tariff codes differ.
    Keys that are missing or unusable in the source are left unchanged.
    """
    incoming = (
        summarise_quota_keys(source.filter(is_matchable_key()))
        .filter("usable")
        .drop("usable")
    )
    existing = summarise_quota_keys(stored).select(
        *QUOTA_KEY, F.struct(*QUOTA_TERMS, "usable").alias("held")
    )
    change_type = (
        F.when(F.isnull("held"), "added")
        .when(~F.col("held.usable"), "mended")
        .when(F.col("on_limit") != F.col("held.on_limit"), "recoded")
        .when(F.col("off_limit") != F.col("held.off_limit"), "recoded")
    )
    balance = F.when(F.col("held.usable"), F.col("held.balance")).otherwise(
        F.col("balance")
    )
    joined = incoming.join(existing, QUOTA_KEY, "left").withColumns(
        {"balance": balance, "change": change_type}
    )
    return joined.filter(F.isnotnull("change")).drop("held")


def _with_balance(df: DataFrame, balance: Column, like: DataFrame) -> DataFrame:
    typed_balance = balance.cast(like.schema["balance"].dataType)
    return df.withColumn("balance", typed_balance).select(*like.columns)
