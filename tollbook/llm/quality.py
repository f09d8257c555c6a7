"""Text quality classifier: a linear support vector machine on naive Bayes features (NBSVM).

Each text is represented as a set of hashed word and word-shape n-grams. Each binary feature is
scaled by its log-count ratio between good and bad texts (Wang and Manning: Baselines and Bigrams,
2012). Spark aggregates the counts for these ratios over all examples. The hinge loss is then
minimized by dual coordinate descent (Hsieh et al., 2008) on a sample of bounded size.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollbook.llm.arrays import (
    Words,
    distinct,
    hash_ngrams,
    hash_uint64,
    compute_row_offsets,
)
from tollbook.llm.columns import null_to_empty, select_id_and_text
from tollbook.llm.sieve import BloomFilter
from tollbook.llm.workers import text_udf
from tollbook.sources.scratch import materialize, materialize_with_metric

# Word and shape features each get a hash space of this many bits and are L2-normalized separately,
# so that a long text's many word features do not dominate its few shape features.
_FAMILY_BITS = 18
_NUM_FAMILIES = 2
_NUM_FEATURES = _NUM_FAMILIES << _FAMILY_BITS
_WORD_NGRAM_ORDERS = (1, 2)
_SHAPE_NGRAM_ORDERS = (1, 2, 3)
_SHORT_WORD_LENGTH = 3

_MAX_EPOCHS = 50
_TOLERANCE = 0.05
# A margin of +1 or -1 maps to a score of 0.88 or 0.12.
_SCORE_SLOPE = 2.0


@dataclass(frozen=True)
class QualityModel:
    """Trained NBSVM parameters: per-feature log-count ratios and weights, plus a bias."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return each text's margin, mapped to a score between 0 and 1 by a sigmoid."""
        features = features_of(texts)
        indices = features.flatten().to_numpy()
        rows = pc.list_parent_indices(features).to_numpy()
        contributions = self.weights[indices] * _scale_features(
            indices, rows, self.ratios
        )
        margins = np.bincount(rows, contributions, len(texts)) + self.bias
        return pa.array((1 + np.tanh(_SCORE_SLOPE * margins / 2)) / 2)


def join_texts_with_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Join texts to distinct labels on `doc_id`, prefiltering to avoid shuffling unlabeled texts."""
    valid_labels = labels.select(F.col("doc_id").cast("bigint"), "label").dropna()
    return (
        BloomFilter(valid_labels, ["doc_id"])
        .keep(select_id_and_text(docs))
        .join(valid_labels.distinct(), "doc_id")
    )


def train_quality(
    examples: DataFrame,
    cost: float = 1.0,
    max_examples: int = 20_000,
    max_entries: int = 6_000_000,
) -> QualityModel:
    """Train the classifier on the full `text` of rows whose `label` is 1 (good) or 0 (bad).

    Rows with a null or any other label are ignored, and duplicate rows count once per occurrence.
    With only one class, the model predicts that class; with no examples, every text scores 0.5.

    Args:
        cost: Weight of the hinge loss relative to the regularizer (the SVM's C parameter).
        max_examples: Maximum number of examples passed to the solver, sampled by content hash.
        max_entries: Approximate limit on the total feature entries in the sample, at 8 bytes each.
    """
    features_udf = text_udf(examples.sparkSession, features_of, "array<int>")
    label = F.col("label").cast("int")
    featurized, (num_examples, num_entries) = materialize_with_metric(
        examples.filter(label.isin(0, 1)).select(
            label, features_udf(null_to_empty("text")).alias("features")
        ),
        "features",
        F.array(F.count("*"), F.sum(F.size("features"))),
    )
    ratios = _log_count_ratios(featurized)
    sample_fraction = min(
        max_examples / (num_examples or 1), max_entries / (num_entries or 1)
    )
    content_hash = F.xxhash64("features", "label")
    sample = featurized.withColumn("draw", content_hash).filter(
        content_hash / 2.0**64 + 0.5 <= sample_fraction
    )
    # Duplicates share a hash, so collect them as a single example weighted by their count.
    sample = sample.groupBy("draw").agg(
        *(F.any_value(name).alias(name) for name in featurized.columns),
        F.count("*").alias("copies"),
    )
    sample = materialize(sample, "sample")
    hash_cutoff = (
        sample.orderBy("draw").limit(max_examples).agg(F.max("draw")).first()[0]
    )
    training_data = sample.filter(F.col("draw") <= F.lit(hash_cutoff)).toArrow()
    return QualityModel(ratios, *_fit_linear_model(training_data, ratios, cost))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a `score` between 0 and 1 and a `predicted` label, which is 1 when `score` >= 0.5.

    Only `text` is used, without truncation. The score increases with the margin but is not a
    probability. Null and empty texts are scored on the bias alone. Rows are processed
    independently, existing `score` and `predicted` columns are replaced, and empty input produces
    empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    score_udf = text_udf(
        docs.sparkSession, lambda texts: broadcast_model.value.scores(texts), "double"
    )
    scored = docs.withColumn("score", score_udf(null_to_empty("text")))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def features_of(texts: pa.Array) -> pa.ListArray:
    """Return the sorted, distinct n-gram feature indices of each text."""
    words = Words.of(texts)
    entries = []
    families = (words.hashes(), _WORD_NGRAM_ORDERS), (
        _hash_word_shapes(words),
        _SHAPE_NGRAM_ORDERS,
    )
    for family, (hashes, orders) in enumerate(families):
        for order in orders:
            starts = words.starts(order)
            buckets = (hash_ngrams(hashes, order)[starts] >> 64 - _FAMILY_BITS).astype(
                np.int64
            )
            entries.append(
                words.rows[starts] * _NUM_FEATURES + (family << _FAMILY_BITS) + buckets
            )
    rows, indices = np.divmod(distinct(np.concatenate(entries)), _NUM_FEATURES)
    return pa.ListArray.from_arrays(
        compute_row_offsets(rows, len(texts)), indices.astype(np.int32)
    )


def _hash_word_shapes(words: Words) -> np.ndarray:
    """Hash each word's case, character classes, and whether it is short or repeats the previous."""
    shape_features = (
        pc.utf8_is_lower(words.vocabulary),
        pc.utf8_is_upper(words.vocabulary),
        pc.utf8_is_title(words.vocabulary),
        pc.utf8_is_alpha(words.vocabulary),
        pc.utf8_is_alpha(pc.ascii_rtrim(words.vocabulary, ".,;:")),
        pc.utf8_is_alnum(words.vocabulary),
        pc.less_equal(pc.utf8_length(words.vocabulary), _SHORT_WORD_LENGTH),
    )
    flags = np.array(
        [feature.to_numpy(zero_copy_only=False) for feature in shape_features], bool
    )
    is_repeat = np.diff(words.codes, prepend=-1) == 0
    is_repeat &= np.diff(words.rows, prepend=-1) == 0
    return hash_uint64(
        (np.packbits(flags, axis=0)[0][words.codes] | is_repeat).astype(np.uint64) + 1
    )


def _log_count_ratios(featurized: DataFrame) -> np.ndarray:
    """Compute log-count ratios with an average pseudocount of 1 per class. Unseen features get 0."""
    feature_counts = (
        featurized.select("label", F.explode("features").alias("feature"))
        .groupBy("feature")
        .agg(F.sum(1 - F.col("label")).alias("bad"), F.sum("label").alias("good"))
        .toArrow()
    )
    counts = np.zeros((2, _NUM_FEATURES))
    counts[:, feature_counts["feature"].to_numpy()] = (
        feature_counts["bad"],
        feature_counts["good"],
    )
    class_totals = counts.sum(axis=1, keepdims=True) + 1
    log_freq_bad, log_freq_good = np.log(counts / class_totals + 2 / class_totals.sum())
    return (log_freq_good - log_freq_bad).astype(np.float32)


def _scale_features(
    indices: np.ndarray, rows: np.ndarray | int, ratios: np.ndarray
) -> np.ndarray:
    """Return each feature's log-count ratio, L2-normalized per row and feature family."""
    values = ratios[indices]
    group_ids = rows * _NUM_FAMILIES + (indices >> _FAMILY_BITS)
    norms = np.sqrt(np.bincount(group_ids, values**2))
    return (values / np.where(norms > 0, norms, 1)[group_ids]).astype(np.float32)


def _fit_linear_model(
    sample: pa.Table, ratios: np.ndarray, cost: float
) -> tuple[np.ndarray, float]:
    """Fit the SVM weights and bias, treating the bias as the weight of a constant feature."""
    order = np.argsort(sample["draw"].to_numpy())
    indices = [sample["features"][row].values.to_numpy() for row in order]
    values = [_scale_features(row_indices, 0, ratios) for row_indices in indices]
    signs = (2 * sample["label"].to_numpy()[order] - 1).tolist()
    upper_bounds = (cost * sample["copies"].to_numpy()[order]).tolist()
    hessian_diag = [float(row_values @ row_values) + 1 for row_values in values]

    weights = np.zeros(_NUM_FEATURES, np.float32)
    bias = 0.0
    duals = [0.0] * len(order)
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_gradient = 0.0
        for row in rng.permutation(len(order)).tolist():
            gradient = (
                signs[row] * (float(weights.take(indices[row]) @ values[row]) + bias)
                - 1
            )
            dual = min(
                max(duals[row] - gradient / hessian_diag[row], 0.0), upper_bounds[row]
            )
            if step := (dual - duals[row]) * signs[row]:
                weights[indices[row]] += step * values[row]
                bias, duals[row], max_gradient = (
                    bias + step,
                    dual,
                    max(max_gradient, abs(gradient)),
                )
        if max_gradient < _TOLERANCE:
            break
    return weights, bias
