"""Exact deduplication by progressive refinement: compare length, then prefix, then content.

Texts are duplicates if they are identical after ASCII lowercasing. The first scan computes only the
length and a prefix hash of each text. The second scan normalises and fully hashes only the texts
that share both with another. Finding the groups never shuffles the texts, and each group's rows are
counted map-side before the shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollbook.llm.columns import (
    ascii_lower,
    drop_null_doc_ids,
    null_to_empty,
    select_id_and_text,
    unique_column_name,
)
from tollbook.llm.sieve import BloomFilter
from tollbook.operators.skew import skew_join
from tollbook.sources.scratch import materialize

PREFIX_CHARS = 256


def content_sha256() -> Column:
    """Return the hex SHA-256 digest of the normalised `text`, used as the deduplication key."""
    return F.sha2(ascii_lower(null_to_empty("text")), 256)


def group_exact_duplicates(
    docs: DataFrame, prefix_chars: int = PREFIX_CHARS, with_digests: bool = False
) -> DataFrame:
    """Return each `doc_id` with its group's largest id (`keep_id`), `group_size` and `kept`.

    Null and empty texts form one group. Rows with the same id and text count once; an id with
    several texts gets one row per text. Rows without an id are dropped, other columns are ignored,
    and empty input yields an empty report. Texts are compared in full regardless of length.

    Args:
        with_digests: Also return `text_sha256`. The second scan then hashes every text, but only
            the candidates that pass the length and prefix filters are grouped by hash.
    """
    unique_docs, candidates = _split_unique_and_candidates(
        select_id_and_text(docs), prefix_chars, with_digests
    )
    singletons = unique_docs.withColumns(
        {"keep_id": F.col("doc_id"), "group_size": F.lit(1)}
    )
    groups = (
        _assign_duplicate_groups(candidates)
        .select(*singletons.columns)
        .union(singletons)
    )
    groups = groups.withColumn("kept", F.col("doc_id") == F.col("keep_id"))
    if with_digests:
        groups = groups.withColumn("text_sha256", ascii_lower(F.hex("digest")))
    return groups.drop("digest")


def drop_exact_duplicates(
    docs: DataFrame, prefix_chars: int = PREFIX_CHARS
) -> DataFrame:
    """Keep one row per text, as chosen by `group_exact_duplicates`, preserving all columns."""
    _, candidates = _split_unique_and_candidates(select_id_and_text(docs), prefix_chars)
    digest_col = unique_column_name(docs, "_digest")
    is_duplicate = F.col("doc_id") != F.col("keep_id")
    duplicates = materialize(
        _assign_duplicate_groups(candidates).filter(
            is_duplicate | (F.col("repeats") > 1)
        ),
        "surplus",
    )
    possible_duplicates, unaffected_docs = BloomFilter(duplicates, ["doc_id"]).split(
        drop_null_doc_ids(docs)
    )
    keys_to_drop = duplicates.filter(is_duplicate).select(
        "doc_id", F.col("digest").alias(digest_col)
    )
    deduplicated = (
        possible_duplicates.withColumn(digest_col, F.unhex(content_sha256()))
        .join(keys_to_drop, ["doc_id", digest_col], "left_anti")
        .dropDuplicates(["doc_id", digest_col])
    )
    return unaffected_docs.unionByName(deduplicated.drop(digest_col))


def _split_unique_and_candidates(
    texts: DataFrame, prefix_chars: int, digest_all: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Split ids into those unique by length or prefix, and candidates with their full `digest`."""
    fingerprinted = texts.withColumns(
        {
            "length": F.octet_length("text"),
            "prefix": F.xxhash64(ascii_lower(F.substring("text", 1, prefix_chars))),
        }
    )
    fingerprints = materialize(fingerprinted.select("length", "prefix"), "outlines")
    same_length = _build_duplicate_key_filter(fingerprints, "length").keep(fingerprints)
    flagged = _build_duplicate_key_filter(same_length, "length", "prefix").mark(
        fingerprinted, "survives"
    )
    is_candidate = F.col("survives")
    digest = F.when(is_candidate | F.lit(digest_all), F.unhex(content_sha256()))
    digests = materialize(
        flagged.select("doc_id", is_candidate, digest.alias("digest")), "digests"
    )
    return digests.filter(~is_candidate).drop("survives"), digests.filter(
        is_candidate
    ).drop("survives")


def _build_duplicate_key_filter(df: DataFrame, *key: str) -> BloomFilter:
    return BloomFilter(df.groupBy(*key).count().filter(F.col("count") > 1), key)


def _assign_duplicate_groups(candidates: DataFrame) -> DataFrame:
    members = candidates.groupBy("doc_id", "digest").agg(F.count("*").alias("repeats"))
    groups = members.groupBy("digest").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    return skew_join(members, groups, ["digest"], "inner", like=candidates)
