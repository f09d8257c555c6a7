"""Credits and debits that reconcile published billing lines with the current source data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollbook.functions.records import clamp_non_negative, is_sms
from tollbook.operators.archive import get_distinct_valid_lines
from tollbook.operators.ingest import to_pool_rows
from tollbook.sources.store import Store
from tollbook.sources.tables import Source

ADJUSTMENTS = "billing_adjustments"

_UNITS = ("seconds", "segments")
_POSTINGS = "postings"


def post_adjustments(source: Source, store: Store) -> DataFrame:
    """Atomically append the outstanding `adjustments` to a stored table and return them.

    Each run has a `posting_no`. Earlier postings are immutable and count as billed, so a rerun on
    unchanged input posts nothing, and a withdrawn correction produces a reversing entry.
    """
    archive, records, subscribers = source.read_all("billing_archive", "cdr", "un_data")
    billed = _compute_charges(
        get_distinct_valid_lines(archive, "id", "un", "type", "duration"), F.lit(1)
    )
    owed = _compute_charges(to_pool_rows(records, subscribers), F.col("duration"))
    with store.transaction() as txn:
        if txn.has(ADJUSTMENTS):
            billed = billed.union(txn.read(ADJUSTMENTS).select(*billed.columns))
        txn.notes[_POSTINGS] = txn.notes.get(_POSTINGS, 0) + 1
        posted = adjustments(billed, owed).withColumn(
            "posting_no", F.lit(txn.notes[_POSTINGS])
        )
        return txn.append(ADJUSTMENTS, posted)


def adjustments(billed: DataFrame, owed: DataFrame) -> DataFrame:
    """Return the billed amounts and the `seconds` and `segments` deltas per record and account.

    Both inputs contain `id`, the account `un` and the two amounts, and `owed` has one row per id.
    Ids present in only one input and accounts with no difference are excluded. A null account is
    treated as a separate account.
    """

    def build_entry(side: str, other_side: str) -> Column:
        """Build a struct with the account and amounts of `side`, and zeros for `other_side`."""
        amounts = {f"{side}_{unit}": F.col(f"{side}.{unit}") for unit in _UNITS}
        amounts |= {f"{other_side}_{unit}": F.lit(0) for unit in _UNITS}
        return F.struct(
            f"{side}.un", *(amounts[name].alias(name) for name in sorted(amounts))
        )

    billed_totals = billed.groupBy("id", "un").agg(
        *(F.sum(unit).alias(unit) for unit in _UNITS)
    )
    return (
        billed_totals.alias("billed")
        .join(owed.alias("owed"), "id")
        .select(
            "id",
            F.inline(
                F.array(build_entry("billed", "owed"), build_entry("owed", "billed"))
            ),
        )
        .groupBy("id", "un")
        .agg(
            *(F.sum(f"billed_{unit}").alias(f"billed_{unit}") for unit in _UNITS),
            # Use max because the join duplicates a record's owed amount for each billed account.
            *(
                (F.max(f"owed_{unit}") - F.sum(f"billed_{unit}")).alias(unit)
                for unit in _UNITS
            ),
        )
        .filter((F.col("seconds") != 0) | (F.col("segments") != 0))
    )


def _compute_charges(df: DataFrame, segments: Column) -> DataFrame:
    """Compute each row's charge to its account: `segments` for an SMS, otherwise its duration."""
    return df.select(
        "id",
        "un",
        F.when(is_sms(), 0)
        .otherwise(clamp_non_negative(F.col("duration")))
        .alias("seconds"),
        clamp_non_negative(F.when(is_sms(), segments)).cast("bigint").alias("segments"),
    )
