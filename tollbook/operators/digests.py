"""Change detection without shuffling the table or keeping a snapshot of its rows.

Keys are hashed into a fixed number of buckets (`slot`). A bucket's digest is a sum of row hashes,
so it can be aggregated map-side and is independent of row order and partitioning.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollbook.operators.skew import skew_join

# Bounds both the partial aggregates per task and the number of changed buckets.
NUM_BUCKETS = 1 << 16


def compute_bucket_digests(rows: DataFrame, key: str) -> DataFrame:
    """Compute the `digest` of each non-empty bucket. The collision probability is 1 in 2^64."""
    # Spark's hash skips nulls, so include a null indicator for each column.
    row_hash = F.xxhash64(*rows.columns, *map(F.isnull, rows.columns))
    # Split the hash into 32-bit halves so that billions of rows can be summed without overflow.
    halves = (F.shiftright(bits, 32) for bits in (row_hash, F.shiftleft(row_hash, 32)))
    digest = F.array(F.count("*"), *map(F.sum, halves))
    return rows.groupBy(_hash_bucket(key)).agg(digest.alias("digest"))


def find_changed_buckets(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the buckets added, removed or changed between two `compute_bucket_digests` results."""
    joined_df = before.withColumnRenamed("digest", "earlier").join(
        after, "slot", "full"
    )
    return joined_df.filter(~F.col("digest").eqNullSafe(F.col("earlier"))).select(
        "slot"
    )


def in_slots(rows: DataFrame, key: str, slots: DataFrame) -> DataFrame:
    """Filter to the rows whose key hashes to one of the buckets in `slots`."""
    return skew_join(rows.select("*", _hash_bucket(key)), slots, ["slot"], "semi").drop(
        "slot"
    )


def _hash_bucket(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(NUM_BUCKETS)).alias("slot")
