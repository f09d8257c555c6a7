"""PCA whitening of embeddings: project onto principal components and scale to unit variance.

Vectors are deduplicated first, so one shared by a third of all rows costs no more than any other.
Each task centres its distinct vectors and computes a partial weighted Gram matrix. Only the sum of
these reaches the driver, so the data collected and broadcast scales with the number of dimensions
rather than the row count. Each distinct vector is then whitened once and joined back to the input
rows.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollbook.llm.columns import unique_column_name
from tollbook.operators.skew import skew_join
from tollbook.sources.scratch import materialize
from tollbook.sources.shipping import ship_library

# Larger values could overflow a double in the sums of squares.
_MAX_ABS_VALUE = 1e140
_HASH_KEY_COLUMNS = ("_key", "_other_key")
_HOT_KEY_THRESHOLD = 1 << 22


@dataclass(frozen=True)
class Moments:
    """The total weight, weighted mean and population covariance of a set of vectors."""

    weight: int
    mean: np.ndarray
    covariance: np.ndarray


@dataclass(frozen=True)
class Whitening:
    """A fitted PCA whitening model.

    Attributes:
        axes: Unit eigenvectors of the covariance matrix as columns, in descending eigenvalue order.
            The largest-magnitude entry of each is positive.
        variances: The corresponding eigenvalues.
    """

    moments: Moments
    axes: np.ndarray
    variances: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / np.trace(self.moments.covariance)

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        """Whiten each row of a matrix."""
        return (vectors - self.moments.mean) @ (self.axes / np.sqrt(self.variances))


def whiten(
    df: DataFrame,
    column: str = "embedding",
    components: int | None = None,
    by_count: bool = False,
) -> DataFrame:
    """Fit a whitening model to a vector column and add the transformed vectors as `whitened`.

    The result is null if the vector is null or empty, contains a null or non-finite element, or
    differs from the most common length among distinct vectors. Duplicate rows are preserved.
    Zero-variance components are dropped, so a single distinct vector yields an empty array. Tied
    eigenvalues get arbitrary orthogonal axes. An existing `whitened` column is replaced, and empty
    input produces empty output.

    Args:
        components: Maximum number of components to keep. Defaults to all.
        by_count: Weight each distinct vector by its row count instead of equally.
    """
    groups = group_vectors(df, column)
    model = fit_whitening(groups, components, by_count)
    return join_whitened(df, whiten_groups(groups, model), column)


def group_vectors(df: DataFrame, column: str = "embedding") -> DataFrame:
    """Materialize each distinct valid `vector` with its row `count`.

    Valid vectors are finite and have the most common length, with ties going to the longest.
    """
    vector = F.col(column).cast("array<double>")
    length = F.col("length")
    # Spark sorts NaN above all numbers; array_contains is null given a null element and no match.
    is_finite = (
        ~F.array_contains(vector, float("inf"))
        & (F.array_min(vector) > -_MAX_ABS_VALUE)
        & (F.array_max(vector) < _MAX_ABS_VALUE)
    )
    # Group invalid vectors under null. A filter would re-evaluate a derived column per predicate.
    counts = df.groupBy(F.when(is_finite, F.col(column)).alias("vector")).count()
    groups = materialize(counts.withColumn("length", F.array_size("vector")), "vectors")
    modal_length = groups.agg(-F.mode(-length, deterministic=True)).first()[0]
    return groups.filter(length == F.lit(modal_length)).drop("length")


def compute_moments(
    groups: DataFrame, column: str = "vector", by_count: bool = False
) -> Moments:
    """Compute the moments of equal-length vectors, optionally weighted by `count`.

    Vectors are centred before multiplication, so a large common offset causes no precision loss.
    """
    weighted_df = groups.select(
        F.col(column).cast("array<double>").alias("vector"),
        (F.col("count") if by_count else F.lit(1)).alias("weight"),
    )
    totals = sorted(
        weighted_df.select("weight", F.posexplode("vector"))
        .groupBy("pos")
        .agg(
            F.sum("weight").alias("weight"),
            F.sum(F.col("weight") * F.col("col")).alias("sum"),
        )
        .collect()
    )
    if not totals:
        return Moments(0, np.zeros(0), np.zeros((0, 0)))
    weight = totals[0].weight
    mean = np.array([row.sum / row.weight for row in totals])
    gram = _centred_gram(weighted_df, mean) / weight
    # The products with the constant last column give the rounding error in the mean.
    residual = gram[-1, :-1]
    return Moments(
        weight, mean + residual, gram[:-1, :-1] - np.outer(residual, residual)
    )


def fit_whitening(
    groups: DataFrame, components: int | None = None, by_count: bool = False
) -> Whitening:
    """Fit a model to `group_vectors` output, dropping components with numerically zero variance."""
    moments = compute_moments(groups, by_count=by_count)
    variances, axes = np.linalg.eigh(moments.covariance)
    precision = len(variances) * np.finfo(float).eps
    tolerance = precision * variances.max(initial=0) + precision**2 * (
        moments.mean @ moments.mean
    )
    component_indices = np.flatnonzero(variances > tolerance)[::-1][:components]
    signs = [np.sign(axis[np.abs(axis).argmax()]) for axis in axes.T[component_indices]]
    return Whitening(
        moments, axes[:, component_indices] * signs, variances[component_indices]
    )


def whiten_groups(groups: DataFrame, model: Whitening) -> DataFrame:
    """Materialize each group's `whitened` vector, replacing the original with a 128-bit hash key.

    The groups need not be the training data; vectors of a different dimension are dropped. `count`
    and any additional columns are preserved.
    """
    spark = groups.sparkSession
    dimensions = len(model.moments.mean)
    ship_library(spark)
    broadcast_model = spark.sparkContext.broadcast(model)

    @F.arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        whitened = broadcast_model.value.apply(_to_matrix(vectors, dimensions))
        offsets = np.arange(len(vectors) + 1, dtype=np.int32) * whitened.shape[1]
        return pa.ListArray.from_arrays(offsets, whitened.ravel())

    vector = F.col("vector").cast("array<double>")
    valid_df = groups.filter(F.size(vector) == dimensions).withColumns(
        _hashes(vector, _HASH_KEY_COLUMNS)
    )
    return materialize(
        valid_df.withColumn("whitened", project(vector)).drop("vector"), "white"
    )


def join_whitened(
    df: DataFrame, whitened_df: DataFrame, column: str = "embedding"
) -> DataFrame:
    """Left join the output of `whiten_groups`, excluding `count`, on the vector hash."""
    join_keys = tuple(unique_column_name(df, name) for name in _HASH_KEY_COLUMNS)
    new_cols = whitened_df.drop(*_HASH_KEY_COLUMNS, "count").columns
    keyed_df = df.withColumns(
        _hashes(F.col(column).cast("array<double>"), join_keys)
    ).drop(*new_cols)
    lookup_df = whitened_df.withColumnsRenamed(dict(zip(_HASH_KEY_COLUMNS, join_keys)))
    # Derive the hot keys from the counts to avoid scanning the input for skew detection.
    copies = F.array_repeat(
        F.lit(0), F.least("count", F.lit(_HOT_KEY_THRESHOLD)).cast("int")
    )
    key_distribution = lookup_df.select(*join_keys, F.explode(copies))
    return skew_join(
        keyed_df, lookup_df.drop("count"), join_keys, like=key_distribution
    ).drop(*join_keys)


def exact_squared_deviation(groups: DataFrame, group_count: int) -> Column:
    """Return the squared norm of `group_count` * x - S for integer vectors x that sum to S.

    This is the squared distance from the mean, scaled to an integer. It is null on int64 overflow.
    """
    by_dimension = groups.select(F.posexplode("vector")).groupBy("pos")
    totals = [
        total for _, total in sorted(by_dimension.agg(F.try_sum("col")).collect())
    ]
    if None in totals:
        return F.lit(None).cast("bigint")
    sums = np.array(totals, np.int64)

    @F.arrow_udf("long")
    def compute_squared_deviation(vectors: pa.Array) -> pa.Array:
        matrix = _to_matrix(vectors, len(sums)).astype(np.int64)
        deltas = group_count * matrix - sums
        sq_norms = (deltas * deltas).sum(axis=1)
        # Integers overflow silently. Floats bound the magnitude, then the sign reveals wraparound.
        is_exact = (np.abs(float(group_count) * matrix - sums) < 2.0**62).all(axis=1)
        is_exact &= (np.square(deltas, dtype=float).sum(axis=1) < 1.5 * 2.0**63) & (
            sq_norms >= 0
        )
        return pa.array(sq_norms, mask=~is_exact)

    ship_library(groups.sparkSession)
    return compute_squared_deviation("vector")


def identity_error(whitened_df: DataFrame, by_count: bool = False) -> float:
    """Return the maximum absolute deviation of the `whiten_groups` covariance from the identity."""
    covariance = compute_moments(whitened_df, "whitened", by_count).covariance
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))


def _hashes(vector: Column, names: tuple[str, ...]) -> dict[str, Column]:
    # Spark's hash skips null elements, so include the array length.
    return {
        name: F.xxhash64(F.lit(n), F.size(vector), vector)
        for n, name in enumerate(names)
    }


def _to_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), dimensions)


def _centred_gram(weighted_df: DataFrame, mean: np.ndarray) -> np.ndarray:
    """Sum the weighted outer products of the centred vectors, each augmented with a constant 1."""
    size = len(mean) + 1

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((size, size))
        for batch in batches:
            centred = np.ones((len(batch), size))
            centred[:, :-1] = _to_matrix(batch["vector"], len(mean)) - mean
            gram += (centred.T * batch["weight"].to_numpy()) @ centred
        flat_indices = np.flatnonzero(np.tril(gram))
        yield pa.record_batch({"cell": flat_indices, "value": gram.flat[flat_indices]})

    ship_library(weighted_df.sparkSession)
    partial_grams = weighted_df.mapInArrow(
        compute_partial_gram, "cell long, value double"
    )
    flat_indices, values = partial_grams.groupBy("cell").sum("value").toArrow().columns
    lower = np.zeros((size, size))
    lower.flat[flat_indices.to_numpy()] = values.to_numpy()
    return lower + np.tril(lower, -1).T
