"""Longest-prefix matching of dialled numbers against the numbering plan."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollbook.operators.skew import skew_join


def with_plan_entry(calls: DataFrame, plan: DataFrame) -> DataFrame:
    """Add `entry`: the plan row with the longest prefix matching `dialled`, or null if none match.

    A "starts with" join would compare every prefix with every call. There are only a few distinct
    prefix lengths, so this runs one equi-join per length instead.
    """
    prefix_lengths = [
        row[0] for row in plan.select(F.length("prefix")).distinct().collect()
    ] or [0]
    matched, entry_cols = calls, []
    for length in sorted(prefix_lengths, reverse=True):
        entry_cols.append(f"entry_{length}")
        matched = skew_join(
            matched.withColumn("prefix", F.left("dialled", F.lit(length))),
            plan.select("prefix", F.struct(*plan.columns).alias(entry_cols[-1])),
            ["prefix"],
        )
    return matched.select(*calls.columns, F.coalesce(*entry_cols).alias("entry"))
