"""Language identification using character n-gram models with calibrated rejection thresholds.

Each text is assigned the language whose model gives the lowest cross-entropy, in bits per symbol.
It is rejected if that value is too far above the language's mean. The threshold is calibrated on a
holdout of one fifth of the labelled texts, scored by models trained on the rest, so that Cantelli's
inequality bounds each language's false rejection rate at a chosen level.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollbook.llm.arrays import as_strings, iter_bounded_slices, struct_array
from tollbook.llm.columns import null_to_empty, unique_column_name, expand_struct
from tollbook.llm.kneser_ney import CharacterModel, estimate_models, extract_ngrams
from tollbook.llm.stored_models import StoredModels, as_matrix
from tollbook.llm.workers import text_udf
from tollbook.operators.skew import skew_join
from tollbook.sources.scratch import materialize
from tollbook.sources.shipping import ship_library

UNDETERMINED = "und"

_CALIBRATION_FOLDS = 5
# Weight of the pooled variance in each language's estimate, as a pseudo-count of texts.
_PRIOR_TEXT_COUNT = 5
# Text length at which the sampling variance of cross-entropy equals the between-text variance.
_VARIANCE_LENGTH_SCALE = 100
# Minimum tolerance in bits per symbol, since a few similar texts underestimate the variance.
_MIN_TOLERANCE = 1.5
# Approximate number of 64-bit values a broadcast model stores per highest-order n-gram.
_VALUES_PER_NGRAM = 8

_COUNTS_SCHEMA = "gram long, count long, lang string, aside boolean"
_PREDICTION_SCHEMA = (
    "lang_pred string, score double, cross_entropy double, rejected boolean"
)

Models = dict[str, CharacterModel] | StoredModels


class Calibration(NamedTuple):
    """A language's mean cross-entropy (`usual`) and the `tolerance` above it for long texts."""

    usual: float = 0.0
    tolerance: float = math.inf


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language character models, with calibrations for languages trained on multiple texts."""

    models: Models = field(default_factory=dict)
    calibrations: dict[str, Calibration] = field(default_factory=dict)


def train_identifier(
    docs: DataFrame, false_rejection_rate: float = 0.01, max_grams: int = 1_000_000
) -> LanguageIdentifier:
    """Train on the full `text` of rows that have a non-null `lang` and at least one letter.

    Duplicate rows are counted each time they occur. Every `lang` value gets a model; a language
    with only one distinct text cannot be calibrated and rejects nothing. If no rows qualify, the
    identifier has no models.

    Args:
        false_rejection_rate: The maximum fraction of a language's own texts that may be rejected.
        max_grams: The maximum number of distinct n-grams to collect and broadcast, at up to 80
            bytes each. Larger models are stored in a table and joined, with the same results.
    """
    ship_library(docs.sparkSession)
    examples = _split_holdout(docs)
    counts = _build_ngram_counts(examples)
    estimate = estimate_models
    if counts.select("lang", "gram").distinct().count() > max_grams:
        estimate = partial(
            StoredModels.estimate, max_numbers=_VALUES_PER_NGRAM * max_grams
        )
    calibration_models = estimate(counts.where(~F.col("aside")))
    calibrations = _calibrate(
        calibration_models, examples.where("aside"), false_rejection_rate
    )
    return LanguageIdentifier(estimate(counts), calibrations)


def identify_languages(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Add `lang_pred`, `score`, `cross_entropy` and `rejected`, based only on the full `text`.

    `score` is the language's posterior probability, penalized for excess cross-entropy so that it
    is halved at the rejection threshold. Rejected texts still report their closest language, and
    ties are broken by language name. Null texts and texts without letters are labelled `und`, score
    0 and are rejected. If the identifier has no models, other texts are also `und` but are not
    rejected. Rows are scored independently, existing columns with these four names are replaced,
    and empty input yields empty output.
    """
    df, prediction = _predict_languages(docs, identifier)
    return expand_struct(df, prediction).drop(*df.columns[len(docs.columns) :])


def drop_rejected(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Drop the rows that `identify_languages` rejects, leaving the rest unchanged."""
    df, prediction = _predict_languages(docs, identifier)
    return df.where(~prediction["rejected"]).drop(*df.columns[len(docs.columns) :])


def _predict_languages(
    docs: DataFrame, identifier: LanguageIdentifier
) -> tuple[DataFrame, Column]:
    return _apply_models(
        docs,
        identifier.models,
        partial(_classify, identifier.calibrations),
        _PREDICTION_SCHEMA,
    )


def _apply_models(
    docs: DataFrame,
    models: Models,
    postprocess: Callable[..., pa.Array],
    schema: str,
    *columns: str,
) -> tuple[DataFrame, Column]:
    """Return `docs`, possibly with a temporary column appended, and the `postprocess` result column.

    `postprocess` receives the languages, each text's symbol count and cross-entropies, and any
    extra `columns`.
    """
    spark = docs.sparkSession
    if isinstance(models, dict):
        broadcast_models = spark.sparkContext.broadcast(models)

        def score_from_texts(texts: pa.Array, *extra_arrays: pa.Array) -> pa.Array:
            return postprocess(
                list(broadcast_models.value),
                *_compute_cross_entropies(broadcast_models.value, texts),
                *extra_arrays,
            )

        return docs, text_udf(spark, score_from_texts, schema)(
            null_to_empty("text"), *columns
        )
    langs = models.langs
    costs_col = unique_column_name(docs, "_costs")

    def score_from_costs(*arrays: pa.Array) -> pa.Array:
        lengths = arrays[0].to_numpy()
        bits = as_matrix(arrays[1], len(langs))
        return postprocess(
            langs, lengths, bits / lengths.clip(min=1)[:, None], *arrays[2:]
        )

    result = F.arrow_udf(score_from_costs, schema)(
        f"{costs_col}.symbols", f"{costs_col}.bits", *columns
    )
    return models.with_costs(docs, costs_col), result


def _compute_cross_entropies(
    models: dict[str, CharacterModel], texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's symbol count and bits per symbol under each model (0 if no symbols)."""
    ngrams = [extract_ngrams(text) for text in as_strings(texts)]
    lengths = np.array([len(text_ngrams) for text_ngrams in ngrams])
    nonempty_rows = np.flatnonzero(lengths)
    starts = (lengths.cumsum() - lengths)[nonempty_rows]
    codes, unique_ngrams = pd.factorize(np.concatenate(ngrams))
    entropies = np.zeros((len(texts), len(models)))
    for model_index, model in enumerate(models.values()):
        bits = -np.log2(model.probabilities(unique_ngrams))
        entropies[nonempty_rows, model_index] = (
            np.add.reduceat(bits[codes], starts) / lengths[nonempty_rows]
        )
    return lengths, entropies


def _classify(
    calibrations: dict[str, Calibration],
    langs: list[str],
    lengths: np.ndarray,
    entropies: np.ndarray,
) -> pa.StructArray:
    """Compute the prediction columns that `identify_languages` adds."""
    if not langs:
        return struct_array(
            lang_pred=pa.repeat(UNDETERMINED, len(lengths)),
            score=np.zeros(len(lengths)),
            cross_entropy=pa.nulls(len(lengths), pa.float64()),
            rejected=lengths == 0,
        )
    best_index = entropies.argmin(axis=1)
    min_entropy = entropies.min(axis=1)
    is_empty = lengths == 0
    calibration_params = np.array(
        [calibrations.get(lang, Calibration()) for lang in langs]
    )
    mean_entropy, tolerance = calibration_params[best_index].T
    excess = (min_entropy - mean_entropy).clip(min=0) / (
        tolerance * np.sqrt(_relative_variance(lengths))
    )
    posterior = 1 / np.exp2((min_entropy[:, None] - entropies) * lengths[:, None]).sum(
        axis=1
    )
    return struct_array(
        lang_pred=np.where(is_empty, UNDETERMINED, np.array(langs, object)[best_index]),
        score=np.where(is_empty, 0.0, posterior / (1 + excess**2)),
        cross_entropy=pa.array(min_entropy, mask=is_empty),
        rejected=is_empty | (excess > 1),
    )


def _split_holdout(docs: DataFrame) -> DataFrame:
    """Return the labelled texts with an `aside` flag that marks the holdout set.

    The split is based on a hash of the text, so duplicates stay together. Within each language, the
    text with the smallest hash is never held out, and the one with the largest always is unless it
    is the only distinct text.
    """
    text = null_to_empty("text")
    text_hash = F.col("draw")
    labelled = docs.where(F.isnotnull("lang") & text.rlike(r"\p{L}")).select(
        text.alias("text"), F.col("lang").cast("string"), F.xxhash64(text).alias("draw")
    )
    hash_bounds = labelled.groupBy("lang").agg(
        F.min(text_hash).alias("least"), F.max(text_hash).alias("greatest")
    )
    in_holdout_fold = (F.pmod(text_hash, F.lit(_CALIBRATION_FOLDS)) == 0) | (
        text_hash == F.col("greatest")
    )
    return skew_join(
        labelled, materialize(hash_bounds, "languages"), ["lang"], "inner"
    ).select(
        "text", "lang", (in_holdout_fold & (text_hash != F.col("least"))).alias("aside")
    )


def _build_ngram_counts(examples: DataFrame) -> DataFrame:
    """Count n-grams by `lang`, `aside` and `gram`, and materialize the result."""
    grouped = examples.mapInArrow(_count_batch_ngrams, _COUNTS_SCHEMA).groupBy(
        "lang", "aside", "gram"
    )
    return materialize(grouped.agg(F.sum("count").alias("count")), "grams")


def _count_batch_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_bounded_slices(batch["text"]):
            rows = batch[row_slice]
            ngrams_by_key = defaultdict(list)
            keys = zip(rows["lang"].to_pylist(), rows["aside"].to_pylist())
            for key, text in zip(keys, as_strings(rows["text"])):
                ngrams_by_key[key].append(extract_ngrams(text))
            for key, ngrams in ngrams_by_key.items():
                codes, unique_ngrams = pd.factorize(
                    np.concatenate(ngrams).view(np.int64)
                )
                columns = [unique_ngrams, np.bincount(codes)]
                columns += [pa.repeat(value, len(unique_ngrams)) for value in key]
                yield pa.record_batch(columns, ["gram", "count", "lang", "aside"])


def _calibrate(
    models: Models, examples: DataFrame, false_rejection_rate: float
) -> dict[str, Calibration]:
    def compute_entropy_and_weight(
        langs: list[str], lengths: np.ndarray, entropies: np.ndarray, labels: pa.Array
    ) -> pa.Array:
        label_indices = pc.index_in(labels, pa.array(langs)).to_numpy()
        return struct_array(
            entropy=entropies[np.arange(len(lengths)), label_indices],
            weight=(lengths > 0) / _relative_variance(lengths),
        )

    df, metrics = _apply_models(
        examples,
        models,
        compute_entropy_and_weight,
        "entropy double, weight double",
        "lang",
    )
    entropy = F.col("entropy")
    weight = F.col("weight")
    mean = F.try_divide(F.sum(weight * entropy), F.sum(weight))
    sum_squares = F.sum(weight * entropy**2) - F.sum(weight) * mean**2
    grouped = expand_struct(df, metrics).groupBy("lang")
    moments = grouped.agg(mean, sum_squares, F.count_if(weight > 0)).dropna().collect()
    pooled_variance = sum(row[2] for row in moments) / max(
        sum(row[3] - 1 for row in moments), 1
    )
    odds = 1 / false_rejection_rate - 1
    calibrations = {}
    for lang, mean_entropy, lang_sum_squares, num_texts in moments:
        variance = (lang_sum_squares + _PRIOR_TEXT_COUNT * pooled_variance) / (
            num_texts - 1 + _PRIOR_TEXT_COUNT
        )
        # Widen the tolerance for small samples, where the estimated mean is less certain.
        tolerance = math.sqrt(
            max(odds * variance * (1 + 1 / num_texts), _MIN_TOLERANCE**2)
        )
        calibrations[lang] = Calibration(mean_entropy, tolerance)
    return calibrations


def _relative_variance(lengths: np.ndarray) -> np.ndarray:
    """Return the cross-entropy variance at each text length, relative to that of long texts."""
    return 1 + _VARIANCE_LENGTH_SCALE / lengths.clip(min=1)
