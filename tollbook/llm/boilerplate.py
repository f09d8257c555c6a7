"""Prune near-duplicate candidates with too much unique content, without pairwise comparison.

Pages that share a long template land in the same LSH buckets, but few are near duplicates, and
comparing them would take quadratic time. A text's intersection with a text in another connected
component contains only shingles that occur under more than one label. Counting those takes linear
time and gives an upper bound on the text's similarity to all such texts, so no true match is lost.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollbook.llm.minhash import Similarity
from tollbook.llm.sieve import BloomFilter
from tollbook.llm.workers import text_udf
from tollbook.operators.skew import skew_join
from tollbook.sources.scratch import materialize


def filter_linkable_members(
    members: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Keep rows whose `doc_id` could match one with the same `pivot` and a different `label`."""
    overlaps = _compute_overlap_bounds(
        members.select("doc_id", "label").distinct(), texts, similarity
    )
    member_bounds = materialize(
        members.select("pivot", "doc_id").join(overlaps, "doc_id"), "overlaps"
    )
    size, shared = F.col("size"), F.col("shared")
    pivot_minimums = member_bounds.groupBy("pivot").agg(
        F.min(size).alias("least_size"), F.min(size - shared).alias("least_own")
    )
    # Lower bound on the union: the other text adds at least its unshared shingles, and at least
    # its size minus the largest possible intersection.
    min_union_size = size + F.greatest(F.col("least_own"), F.col("least_size") - shared)
    linkable = skew_join(member_bounds, pivot_minimums, ["pivot"], "inner").filter(
        100 * shared >= similarity.percent * min_union_size
    )
    return members.join(linkable, ["pivot", "doc_id"], "semi")


def _compute_overlap_bounds(
    doc_labels: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return each shingle set's `size` and an upper bound on the count `shared` across labels.

    Sets that share no shingles with another label are omitted.
    """
    shingle_udf = text_udf(texts.sparkSession, similarity.shingle_hashes, "array<long>")
    candidates = (
        BloomFilter(doc_labels, ["doc_id"])
        .keep(texts)
        .join(doc_labels, "doc_id")
        .distinct()
    )
    shingle_sets = materialize(
        candidates.withColumn("shingles", shingle_udf("text")).drop("text"), "shingles"
    )
    shingles = shingle_sets.withColumn(
        "size", F.size("shingles").cast("bigint")
    ).select("doc_id", "label", "size", F.explode("shingles").alias("shingle"))
    shingle_flags = shingles.groupBy("shingle").agg(
        (F.min("label") < F.max("label")).alias("several")
    )
    shared_shingles = materialize(
        shingle_flags.filter("several").select("shingle"), "common"
    )
    # Texts with the same id and size are counted together, which only loosens their bound.
    shared = F.least(F.count("*"), "size").alias("shared")
    return (
        skew_join(shingles, shared_shingles, ["shingle"], "semi")
        .groupBy("doc_id", "size")
        .agg(shared)
    )
