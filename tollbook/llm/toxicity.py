"""A toxicity classifier: a bidirectional GRU with attention, over overlapping windows of words.

Labels apply to whole documents, but only a few words in a document may be toxic. Training therefore
alternates between two steps: Spark finds the most toxic windows of each example, and the network
trains on those. Only windows and a fixed-size vocabulary are collected to the driver, never full
texts.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollbook.llm.arrays import iter_bounded_slices, distinct
from tollbook.llm.columns import null_to_empty, expand_struct
from tollbook.llm.quality import join_texts_with_labels
from tollbook.llm.recurrent import Adam
from tollbook.llm.spelling import Spelling
from tollbook.llm.toxicity_model import VECTORS, ToxicityModel, Vocabulary
from tollbook.llm.workers import text_udf
from tollbook.sources.scratch import materialize, materialize_with_metric
from tollbook.sources.shipping import ship_library

_FRAGMENTS_PER_WORD = 4
_MIN_DOCUMENT_FREQUENCY = 3
_BATCH_PER_CLASS = 16
_RATE, _VECTOR_RATE, _DECAY = 0.01, 0.002, 0.05
# Embeddings overfit small samples, so their learning rate is scaled down below this many examples.
_SUFFICIENT_EXAMPLES = 1_000


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 3_000,
    vocabulary_size: int = 30_000,
    window: int = 32,
    stride: int = 24,
    searches: int = 3,
    steps: int = 80,
) -> ToxicityModel:
    """Train on the full `text` of documents whose `doc_id` has `label` 1 (toxic) or 0 (clean).

    Other or missing labels are ignored, null text is treated as empty, and duplicates count once.
    If only one class is present, the model predicts that class. With no examples, it classifies
    every text as clean.

    Args:
        max_examples: Approximate maximum number of training documents per class. Documents are
            sampled by a hash of their id, so only the sampled texts are shuffled.
        vocabulary_size: Number of most frequent words that get an embedding. Other words are
            represented by character features only.
        window: Number of words in each input window.
        stride: Number of words between the starts of consecutive windows.
        searches: Number of times to search the examples for their most toxic windows.
        steps: Number of gradient steps after each search.
    """
    if not 0 < stride < window:
        raise ValueError("windows must advance, and overlap")
    sample, class_counts = _sample_by_label(docs, labels, max_examples)
    word_vocab = _build_vocabulary(sample, class_counts, vocabulary_size)
    fragment_vocab = _build_vocabulary(
        sample, class_counts, _FRAGMENTS_PER_WORD * vocabulary_size, of_fragments=True
    )
    model = ToxicityModel.untrained(word_vocab, fragment_vocab, window, stride)
    embedding_lr = _VECTOR_RATE * min(1.0, min(class_counts) / _SUFFICIENT_EXAMPLES)
    learning_rates = dict.fromkeys(model.weights, _RATE) | dict.fromkeys(
        VECTORS, embedding_lr
    )
    optimizer, rng, clean = (
        Adam(model.weights, learning_rates, _DECAY),
        np.random.default_rng(0),
        [],
    )
    for search_idx in range(searches if any(class_counts) else 0):
        # Every window of a clean text is clean, so negatives from earlier searches remain valid.
        new_clean, toxic = _find_most_toxic_windows(
            sample, model, by_leaning=search_idx == 0
        )
        clean += new_clean
        examples_by_label = {
            label: examples for label, examples in enumerate((clean, toxic)) if examples
        }
        labels = np.repeat(list(examples_by_label), _BATCH_PER_CLASS)
        for _ in range(steps):
            batch = [
                examples_by_label[label][rng.integers(len(examples_by_label[label]))]
                for label in labels
            ]
            optimizer.step(model.gradients(pa.array(batch), labels))
    return model


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Add a toxicity `score` from 0 to 1, the `worst_windows` it is based on, and `predicted`.

    `predicted` is 1 when the score is at least `threshold`. Only `text` is read, and it is never
    truncated; ties between windows go to the earliest. Null text, or text with no words, is scored
    as one empty window. Rows are scored independently, including duplicates. Existing columns with
    the three output names are overwritten, and empty input returns an empty DataFrame.
    """
    spark = docs.sparkSession
    broadcast_model = spark.sparkContext.broadcast(model)
    result_schema = "struct<score: double, worst_windows: array<string>>"
    score_udf = text_udf(
        spark, lambda texts: broadcast_model.value.judge(texts), result_schema
    )
    scored = expand_struct(docs, score_udf(null_to_empty("text")))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _sample_by_label(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> tuple[DataFrame, list[int]]:
    """Sample about `max_examples` documents per label; return distinct texts and class counts."""
    label = F.col("label")
    valid_labels = (
        labels.filter(label.isin(0, 1)).select("doc_id", label.cast("int")).dropna()
    )
    doc_counts = dict(
        valid_labels.groupBy(label).agg(F.count_distinct("doc_id")).collect()
    )
    fractions = F.array(
        *(F.lit(max_examples / doc_counts.get(value, 1)) for value in (0, 1))
    )
    sampled_labels = valid_labels.filter(
        F.xxhash64("doc_id") / 2.0**64 + 0.5 <= F.get(fractions, label)
    )
    texts = (
        join_texts_with_labels(docs, materialize(sampled_labels, "labels"))
        .select("label", "text")
        .distinct()
    )
    # The sample is small but expensive to search, so its size must not determine the parallelism.
    repartitioned = texts.repartition(
        docs.sparkSession.sparkContext.defaultParallelism, "text"
    )
    class_counts = F.array(*(F.count_if(label == value) for value in (0, 1)))
    return materialize_with_metric(repartitioned, "examples", class_counts)


def _build_vocabulary(
    sample: DataFrame,
    class_counts: list[int],
    max_size: int,
    of_fragments: bool = False,
) -> Vocabulary:
    """Build a vocabulary of the words, or word fragments, with the highest document frequency."""

    def count_doc_frequencies(texts: pa.Array, labels: np.ndarray) -> pa.RecordBatch:
        words = Spelling.of(texts)
        rows = words.rows.repeat(words.lengths) if of_fragments else words.rows
        encoded = pa.array(
            words.fragments if of_fragments else words.hashes
        ).dictionary_encode()
        pairs = distinct(
            encoded.indices.to_numpy().astype(np.int64) * len(texts) + rows
        )
        codes, rows = np.divmod(pairs, len(texts))
        counts = np.bincount(codes), np.bincount(codes, labels[rows]).astype(np.int64)
        return pa.record_batch(
            [encoded.dictionary, *counts], ["hash", "examples", "toxic"]
        )

    def count_partition(batches):
        for texts, labels in (batch.columns for batch in batches):
            for chunk in iter_bounded_slices(texts):
                yield count_doc_frequencies(texts[chunk], labels[chunk].to_numpy())

    ship_library(sample.sparkSession)
    top_terms = (
        sample.select("text", "label")
        .mapInArrow(count_partition, "hash long, examples long, toxic long")
        .groupBy("hash")
        .agg(*(F.sum(name).alias(name) for name in ("examples", "toxic")))
        .filter((F.col("hash") != 0) & (F.col("examples") >= _MIN_DOCUMENT_FREQUENCY))
        .orderBy(F.desc("examples"), "hash")
        .limit(max_size)
    )
    hashes, doc_counts, toxic_counts = (
        column.to_numpy() for column in top_terms.toArrow().sort_by("hash")
    )
    return Vocabulary(
        hashes, np.array([doc_counts - toxic_counts, toxic_counts]), class_counts
    )


def _find_most_toxic_windows(
    sample: DataFrame, model: ToxicityModel, by_leaning: bool
) -> list[list[list[str]]]:
    """Return each example's most toxic windows by label, in a partition-independent order."""
    spark = sample.sparkSession
    broadcast_model = spark.sparkContext.broadcast(model)

    def find_top_windows(texts: pa.Array, labels: pa.Array) -> pa.Array:
        return broadcast_model.value.judge(texts, labels, by_leaning).field(
            "worst_windows"
        )

    top_windows_udf = text_udf(spark, find_top_windows, "array<string>")
    rows = sample.select("label", top_windows_udf("text", "label")).collect()
    broadcast_model.unpersist()
    return [
        sorted(windows for label, windows in rows if label == value) for value in (0, 1)
    ]
