"""Near-duplicate detection: circulant MinHash, LSH, exact verification and connected components.

A skewed bucket may hold a third of the corpus, so matches are found without enumerating its pairs
and without loss of recall:

1. Texts with identical shingle sets are deduplicated to one representative.
2. A bucket's *pivot* is the member with the most bucket collisions; among copies, this is the
   original or a text close to it. Buckets with the same pivot form a *candidate group*, so a text
   is shuffled once per group rather than once per band.
3. A task compares a group's members on their full shingle sets and returns one label per member.
   A large group is split into blocks, with the pivot replicated to each so that its duplicates
   are connected across blocks.
4. Only members still not connected to the pivot are compared with the other blocks, one *tile*
   (pair of blocks) at a time. If they fill more than a few blocks, shingle counts are first used
   to prune members with too little overlap to match anything.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tollbook.llm.boilerplate import filter_linkable_members
from tollbook.llm.columns import select_id_and_text, expand_struct
from tollbook.llm.minhash import SKETCH_SCHEMA, Similarity
from tollbook.llm.sieve import BloomFilter, exclude_documents
from tollbook.llm.workers import text_udf
from tollbook.operators.graph import connected_components
from tollbook.operators.skew import skew_join
from tollbook.sources.scratch import materialize, materialize_with_metric

BLOCK_TEXTS = 500

_BLOCK_BYTES = 8 << 20
# Shuffling a text to this many tiles costs about as much as counting its shingles.
_BLOCK_COUNT_THRESHOLD = 4
_LABELS_SCHEMA = (
    "pivot long, block long, doc_id long, weight double, "
    "before long, label long, company long, inner boolean"
)


def group_near_duplicates(
    docs: DataFrame,
    similarity: Similarity | None = None,
    block_texts: int = BLOCK_TEXTS,
) -> DataFrame:
    """Cluster near duplicates and return `n_shingles`, `component_id` and `kept` per `doc_id`.

    Matches are verified on the full shingle sets of whole texts and grouped transitively;
    `component_id` is the minimum id in the component. Null texts and texts with no words match
    nothing. Duplicate rows count once; an id with several texts gets their maximum shingle count
    and minimum component id. Rows with a null id are dropped, other columns are ignored, and empty
    input produces empty output.

    Args:
        block_texts: Approximate number of texts per block. Blocks are also limited to about 8 MB.
    """
    similarity = similarity or Similarity()
    texts = select_id_and_text(docs)
    sketch_udf = text_udf(docs.sparkSession, similarity.sketch, SKETCH_SCHEMA)
    block_fraction = F.greatest(
        F.octet_length("text") / _BLOCK_BYTES, F.lit(1 / block_texts)
    )
    sketches = expand_struct(texts, sketch_udf("text")).withColumn(
        "weight", block_fraction
    )
    sketches = materialize(sketches.drop("text"), "sketches")
    sketch_aggs = (F.any_value(name).alias(name) for name in ("buckets", "parity"))
    distinct_sets = materialize(
        sketches.filter(F.col("n_shingles") > 0)
        .groupBy("set_hash", "n_shingles")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.max("weight").alias("weight"),
            *sketch_aggs
        ),
        "sets",
    )
    return (
        skew_join(
            sketches, _find_components(distinct_sets, texts, similarity), ["set_hash"]
        )
        .groupBy("doc_id")
        .agg(
            F.max("n_shingles").alias("n_shingles"),
            F.min(F.coalesce("least", "doc_id")).alias("component_id"),
        )
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity | None = None
) -> DataFrame:
    """Return the rows whose id `group_near_duplicates` marks as `kept`, preserving all columns."""
    return exclude_documents(
        docs, group_near_duplicates(docs, similarity).filter(~F.col("kept"))
    )


def _find_components(
    distinct_sets: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Map each `set_hash` to the minimum id (`least`) in its connected component."""
    candidate_groups = _build_candidate_groups(distinct_sets)
    num_blocks = F.ceil(F.sum("weight")).alias("blocks")
    split_groups, num_split_groups = materialize_with_metric(
        candidate_groups.groupBy("pivot").agg(num_blocks).filter(F.col("blocks") > 1),
        "split",
        F.count("*"),
    )

    def link_tiles(tiles: DataFrame) -> DataFrame:
        bloom_filter = BloomFilter(candidate_groups, ["doc_id"])
        sketches = bloom_filter.keep(
            distinct_sets.select("doc_id", "n_shingles", "parity")
        )
        enriched = tiles.join(
            sketches.join(bloom_filter.keep(texts), "doc_id").distinct(), "doc_id"
        )
        grouped = enriched.groupBy("pivot", "low", "high")
        return grouped.applyInArrow(
            lambda tile: _link_tile(tile, similarity), _LABELS_SCHEMA
        )

    block_labels = materialize(
        link_tiles(_blocks(candidate_groups, split_groups)), "labels"
    )
    # A text in several groups has a label in each, which connects those labels. A pivot may be
    # replicated to any number of blocks, so emit its labels there as edges without collecting them.
    is_pivot_replica = (F.col("doc_id") == F.col("pivot")) & (F.col("block") > 0)
    labels = (
        block_labels.filter(F.col("company") > 1)
        .withColumn(
            "label", F.when(is_pivot_replica, F.col("pivot")).otherwise(F.col("label"))
        )
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.collect_set("label").alias("labels"))
    )
    edges = labels.select(F.col("label").alias("src"), F.explode("labels").alias("dst"))
    if num_split_groups:
        edges = edges.union(
            block_labels.filter(is_pivot_replica).select("pivot", "label")
        )
        members = skew_join(
            block_labels.filter(F.col("doc_id") != F.col("pivot")),
            split_groups,
            ["pivot"],
            "semi",
        )
        members = _prune_members(
            _attach_labels(members.drop("label"), labels),
            block_labels,
            texts,
            similarity,
        )
        edges = edges.union(
            link_tiles(_build_comparison_tiles(members, block_labels)).select(
                "label", "before"
            )
        )
    components = connected_components(edges.filter(F.col("src") != F.col("dst")))
    min_ids = components.groupBy("component").agg(F.min("node").alias("least"))
    components = skew_join(components, min_ids, ["component"]).select(
        F.col("node").alias("label"), "least"
    )

    components = materialize(components, "components")
    resolved = skew_join(
        _attach_labels(distinct_sets, labels), components, ["label"], like=block_labels
    )
    return resolved.select("set_hash", F.coalesce("least", "label").alias("least"))


def _attach_labels(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Add the `label` that represents each `doc_id` in the graph across all candidate groups."""
    return df.join(labels.drop("labels"), "doc_id", "left").withColumn(
        "label", F.coalesce("label", "doc_id")
    )


def _build_candidate_groups(distinct_sets: DataFrame) -> DataFrame:
    """Assign each `doc_id` and its `weight` to the `pivot` of every bucket shared with others."""
    banded = distinct_sets.select(
        "doc_id", "weight", F.explode("buckets").alias("bucket")
    )
    bucket_sizes = materialize(
        banded.groupBy("bucket").count().filter(F.col("count") > 1), "buckets"
    )
    # Both join sides come directly from a shuffle, so Spark can split a skewed bucket's partition.
    members = (
        BloomFilter(bucket_sizes, ["bucket"]).keep(banded).join(bucket_sizes, "bucket")
    )
    collision_count = F.sum("count").over(Window.partitionBy("doc_id"))
    members = materialize(members.withColumn("count", collision_count), "members")
    pivots = members.groupBy("bucket").agg(
        F.max_by("doc_id", F.struct("count", "doc_id")).alias("pivot")
    )
    candidate_groups = skew_join(members, pivots, ["bucket"], "inner").select(
        "pivot", "doc_id", "weight"
    )
    return materialize(candidate_groups.distinct(), "circles")


def _blocks(candidate_groups: DataFrame, split_groups: DataFrame) -> DataFrame:
    """Assign each member to one block and the pivot to all, pairing each block with itself."""
    num_blocks = F.coalesce("blocks", F.lit(1))
    assigned_block = F.array(_assign_block(num_blocks))
    all_blocks = F.sequence(F.lit(0), num_blocks - 1)
    block = F.explode(
        F.when(F.col("doc_id") == F.col("pivot"), all_blocks).otherwise(assigned_block)
    )
    assignments = skew_join(candidate_groups, split_groups, ["pivot"]).select(
        *candidate_groups.columns, block.alias("block")
    )
    return assignments.withColumns(
        {"label": F.col("doc_id"), "low": F.col("block"), "high": F.col("block")}
    )


def _prune_members(
    members: DataFrame,
    block_labels: DataFrame,
    texts: DataFrame,
    similarity: Similarity,
) -> DataFrame:
    """Drop unmatchable members from split groups where many are not connected to the pivot."""
    outer_weight = F.sum(F.when(~F.col("inner"), F.col("weight"))).alias("outer")
    sparse_groups, num_sparse_groups = materialize_with_metric(
        block_labels.groupBy("pivot")
        .agg(outer_weight)
        .filter(F.col("outer") > _BLOCK_COUNT_THRESHOLD),
        "loose",
        F.count("*"),
    )
    if not num_sparse_groups:
        return members
    members = materialize(
        skew_join(members, sparse_groups, ["pivot"], like=block_labels), "members"
    )
    linkable = filter_linkable_members(
        members.filter(F.isnotnull("outer")), texts, similarity
    )
    return materialize(
        members.filter(F.isnull("outer")).unionByName(linkable), "linkable"
    )


def _build_comparison_tiles(members: DataFrame, block_labels: DataFrame) -> DataFrame:
    """Build the tiles for the remaining cross-block comparisons in split groups.

    `inner` members are already connected to the pivot and need not be compared with each other.
    Outer members fill the first blocks, each of which is paired with itself and every later block.
    """
    is_inner = F.col("inner")
    inner_blocks = F.col("inner_blocks")
    outer_blocks = F.col("outer_blocks")
    layouts = members.groupBy("pivot").agg(
        F.min(F.when(is_inner, F.col("label"))).alias("inner_label"),
        F.ceil(F.sum(F.when(is_inner, F.col("weight")).otherwise(0))).alias(
            "inner_blocks"
        ),
        F.ceil(F.sum(F.when(~is_inner, F.col("weight")))).alias("outer_blocks"),
    )
    block = F.when(is_inner, outer_blocks + _assign_block(inner_blocks)).otherwise(
        _assign_block(outer_blocks)
    )
    paired_blocks = F.sequence(
        F.lit(0),
        F.when(is_inner, outer_blocks).otherwise(outer_blocks + inner_blocks) - 1,
    )
    return (
        skew_join(
            members,
            layouts.filter(outer_blocks > 0),
            ["pivot"],
            "inner",
            like=block_labels,
        )
        .withColumn(
            "label", F.when(is_inner, F.col("inner_label")).otherwise(F.col("label"))
        )
        .select(
            "pivot",
            "doc_id",
            "weight",
            "label",
            block.alias("block"),
            F.explode(paired_blocks),
        )
        .withColumns(
            {"low": F.least("block", "col"), "high": F.greatest("block", "col")}
        )
    )


def _assign_block(num_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("doc_id"), num_blocks)


def _link_tile(tile: pa.Table, similarity: Similarity) -> pa.Table:
    """Compare blocks `low` and `high`, which may be the same, and return updated member labels."""
    doc_ids = tile["doc_id"].to_numpy()
    blocks = tile["block"].to_numpy()
    low, high, pivot = (tile[name][0].as_py() for name in ("low", "high", "pivot"))
    labels = similarity.connect(tile, blocks == low, blocks == high)
    _, inverse, component_sizes = np.unique(
        labels, return_inverse=True, return_counts=True
    )
    return pa.table(
        {
            **{name: tile[name] for name in ("pivot", "block", "doc_id", "weight")},
            "before": tile["label"],
            "label": labels,
            "company": component_sizes[inverse],
            "inner": np.isin(labels, labels[doc_ids == pivot]),
        }
    )
