"""Substring deduplication using a relative Lempel-Ziv parse of the corpus against itself.

Factorizing every document against every block of the corpus would be a cross join, so blocks are
content-defined instead. Texts are split into pieces around *anchors*, such that identical windows
have the same anchor, and all pieces with the same anchor go into one reference block. A piece is
factorized only against that block, since no other block can contain a match for its windows. Pieces
with a unique anchor are skipped entirely. The long factors are the duplicate spans.

Pieces of a hot anchor that is too frequent for one block are flagged as `crowded`. They are treated
as factors, except for the first occurrence of each window. Two aggregations find those occurrences
without collecting all duplicates in one task: one over identical pieces, and one over the distinct
windows of each remaining piece.

The task count scales with the text size in bytes, so task size stays constant as the corpus grows.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollbook.llm.arrays import as_bytes, struct_array
from tollbook.llm.columns import select_id_and_text, expand_struct, split_words
from tollbook.llm.lempel_ziv import (
    FACTORS_SCHEMA,
    PIECES_SCHEMA,
    cut_pieces,
    factorize_block,
    first_starts,
)
from tollbook.llm.sizing import override_shuffle_partitions, estimate_task_count
from tollbook.llm.workers import text_udf
from tollbook.session import shuffle_partitions
from tollbook.sources.scratch import (
    materialize_with_metric,
    scratch_folder,
    scratch_scope,
)

WINDOW_WORDS = 20
BLOCK_PIECES = 10_000

_HOT_ANCHOR_SHARE = 0.25
# Blocks are hash-partitioned, which only balances the load if each task gets many of them.
_BLOCKS_PER_TASK = 32
_DEDUP_RESULT_SCHEMA = "text string, n_words long, n_removed long, spans array<struct<start: int, end: int>>"
_ARROW_SPANS = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
_IS_WORD_BYTE = np.array([not bytes([value]).isspace() for value in range(256)])


def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW_WORDS, block_pieces: int = BLOCK_PIECES
) -> DataFrame:
    """Remove every word covered by a sequence of `window` words that also starts earlier.

    "Earlier" means in a document with a smaller id, or at a lower offset in the same document.
    Words are split on ASCII whitespace and compared without normalization, and duplicates are
    detected on the original input. Each output row has `doc_id`, the remaining `text`, `n_words`,
    `n_removed` and the removed `spans` as word offsets. A word is removed together with its
    trailing whitespace.

    Null text is treated as empty, and texts shorter than a window are unchanged. Rows with the same
    id are treated as one document: they are not duplicates of each other, and the spans found for
    that id are removed from each. Rows with a null id are dropped, other columns are ignored, and
    empty input returns an empty DataFrame.

    Args:
        block_pieces: Approximate number of pieces that a task factorizes at a time.
    """
    if window < 1:
        raise ValueError("a window must have a word")
    spark = docs.sparkSession
    texts = select_id_and_text(docs)
    candidates, num_tasks = _find_candidate_pieces(texts, window, block_pieces)
    texts = texts.repartition(num_tasks, "doc_id")
    candidates = candidates.repartition(num_tasks, "doc_id")
    factors = (
        _with_piece_text(candidates, texts, crowded=False)
        .repartition(num_tasks, "block")
        .groupBy("block")
        .applyInArrow(lambda block: factorize_block(block, window), FACTORS_SCHEMA)
    )
    first_occurrences = _find_first_occurrences(
        _with_piece_text(candidates, texts, crowded=True), window
    )
    factor = F.when(F.isnotnull("start"), F.struct("start", "length"))
    matches_by_doc = (
        factors.unionByName(first_occurrences, allowMissingColumns=True)
        .repartition(num_tasks, "doc_id")
        .groupBy("doc_id")
        .agg(
            F.collect_list(factor).alias("factors"),
            F.collect_list("novel").alias("novel"),
        )
    )
    hot_pieces = F.transform(
        F.filter("pieces", lambda piece: piece["crowded"]),
        lambda piece: piece.dropFields("block", "crowded"),
    )
    repeats = F.flatten(F.array_compact(F.array("factors", hot_pieces)))
    deduped = text_udf(
        spark, partial(_remove_repeats_batch, window=window), _DEDUP_RESULT_SCHEMA
    )("text", repeats, "novel")
    # All joins with `texts` reuse the same shuffle.
    joined = texts.join(matches_by_doc, "doc_id", "left").join(
        _filter_candidate_docs(candidates, True), "doc_id", "left"
    )
    return expand_struct(joined, deduped).drop("factors", "novel", "pieces")


def _find_candidate_pieces(
    texts: DataFrame, window: int, block_pieces: int
) -> tuple[DataFrame, int]:
    """Return the `pieces` with a repeated anchor per `doc_id`, each `crowded` or in a `block`.

    Also returns the task count estimated from the text size. Texts are split once and not shuffled.
    """
    spark = texts.sparkSession
    total = F.col("total")
    hot_threshold = _HOT_ANCHOR_SHARE * block_pieces
    path = f"{scratch_folder(spark, 'shared-pieces')}/rows"
    default_partitions = shuffle_partitions(spark)
    # Shorter anchors produce fewer, longer pieces, but repeat by chance more often.
    split_into_pieces = partial(
        cut_pieces, window=window, anchor_words=math.ceil(window / 3)
    )
    doc_pieces = texts.select(
        "doc_id",
        F.octet_length("text").alias("bytes"),
        text_udf(spark, split_into_pieces, PIECES_SCHEMA)("text").alias("pieces"),
    )
    with scratch_scope():
        doc_pieces, total_bytes = materialize_with_metric(
            doc_pieces, "pieces", F.sum("bytes")
        )
        pieces = doc_pieces.select("doc_id", F.inline("pieces"))
        num_tasks = estimate_task_count(spark, total_bytes or 0)
        with override_shuffle_partitions(spark, num_tasks):
            anchors, num_pieces = materialize_with_metric(
                pieces.groupBy("anchor")
                .agg(F.sum("occurrences").alias("total"))
                .filter(total > 1),
                "anchors",
                F.sum(F.when(total <= hot_threshold, total)),
            )
            min_blocks = math.ceil((num_pieces or 0) / block_pieces)
            num_blocks = max(
                min_blocks, default_partitions, _BLOCKS_PER_TASK * num_tasks
            )
            block = F.pmod("anchor", F.lit(num_blocks)).alias("block")
            piece = F.struct(
                block, "start", "length", (total > hot_threshold).alias("crowded")
            )
            # Both sides come directly from a shuffle, so Spark can split skewed anchor partitions.
            repeated = pieces.join(anchors, "anchor")
            candidates = repeated.groupBy("doc_id").agg(
                F.collect_list(piece).alias("pieces")
            )
            candidates.write.parquet(path)
    return spark.read.schema(candidates.schema).parquet(path), num_tasks


def _filter_candidate_docs(candidates: DataFrame, crowded: bool) -> DataFrame:
    return candidates.filter(F.array_contains("pieces.crowded", crowded))


def _with_piece_text(
    candidates: DataFrame, texts: DataFrame, crowded: bool
) -> DataFrame:
    """Return one row per piece with the given `crowded` flag, including the piece's `text`."""
    return (
        texts.join(_filter_candidate_docs(candidates, crowded), "doc_id")
        .withColumn("words", split_words(F.col("text")))
        .select("doc_id", "words", F.inline("pieces"))
        .filter(F.col("crowded") == crowded)
        .select("doc_id", "block", "start", _passage_text())
    )


def _find_first_occurrences(pieces: DataFrame, window: int) -> DataFrame:
    """Return the `doc_id` and start offset (`novel`) of each distinct window's first occurrence."""
    starts_udf = text_udf(
        pieces.sparkSession, partial(first_starts, window=window), "array<int>"
    )
    position = F.struct(
        "first.doc_id", (F.col("first.start") + F.col("start")).alias("novel")
    )
    return (
        pieces.groupBy("text")
        .agg(F.min(F.struct("doc_id", "start")).alias("first"))
        .withColumns({"words": F.split("text", " "), "length": F.lit(window)})
        .withColumn("start", F.explode(starts_udf("text")))
        .groupBy(F.unhex(F.md5(_passage_text())))
        .agg(F.min(position).alias("place"))
        .select("place.*")
    )


def _passage_text() -> Column:
    return F.array_join(
        F.slice("words", F.col("start") + 1, F.col("length")), " "
    ).alias("text")


def _remove_repeats_batch(
    texts: pa.Array, factors: pa.Array, novel: pa.Array, window: int
) -> pa.StructArray:
    rows = [
        _remove_repeats_from_text(*row, window)
        for row in zip(as_bytes(texts), factors, novel)
    ]
    deduped_texts, word_counts, spans = zip(*rows)
    return struct_array(
        text=pa.array(deduped_texts, pa.binary()).view(pa.string()),
        n_words=pa.array(word_counts, pa.int64()),
        n_removed=pa.array(
            [sum(end - start for start, end in row) for row in spans], pa.int64()
        ),
        spans=pa.array(spans, _ARROW_SPANS),
    )


def _remove_repeats_from_text(
    text: bytes, factors: pa.ListScalar, novel: pa.ListScalar, window: int
) -> tuple[bytes, int, list[tuple[int, int]]]:
    """Return the deduplicated text, the original word count and the merged duplicate spans."""
    if not len(factors):
        return text, len(text.split()), []
    in_word = _IS_WORD_BYTE[np.frombuffer(text, np.uint8)]
    word_starts = np.append(
        np.flatnonzero(np.diff(in_word, prepend=False) & in_word), len(text)
    )
    num_words = len(word_starts) - 1

    def build_span_mask(starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        num_started, num_ended = (
            np.bincount(positions.clip(max=num_words), minlength=num_words + 1).cumsum()
            for positions in (starts, starts + lengths)
        )
        return num_started > num_ended

    starts, lengths = (field.to_numpy() for field in factors.values.flatten())
    is_repeat_start = build_span_mask(starts, lengths - window + 1)
    if novel.is_valid:
        is_repeat_start &= ~build_span_mask(novel.values.to_numpy(), 1)
    span_bounds = np.flatnonzero(
        np.diff(build_span_mask(np.flatnonzero(is_repeat_start), window), prepend=False)
    )
    byte_bounds = [0, *word_starts[span_bounds].tolist(), len(text)]
    deduped_text = b"".join(
        text[start:end] for start, end in zip(byte_bounds[::2], byte_bounds[1::2])
    )
    return (
        deduped_text,
        num_words,
        list(zip(span_bounds[::2].tolist(), span_bounds[1::2].tolist())),
    )
