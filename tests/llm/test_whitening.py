"""Compare whitening with a reference SVD of the full vector matrix."""

import numpy as np
import pytest

from tests.llm.corpus import (
    collect_by_id,
    read_sample_rows,
    table,
    add_conflicting_columns,
)
from tollbook.llm import whitening
from tollbook.llm.queries import read_table, whitened_components
from tollbook.llm.whitening import (
    exact_squared_deviation,
    whiten,
)

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def reference_whitening(
    vectors: np.ndarray, train: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the whitened vectors and the explained variance ratio of each component."""
    _, singular_values, axes = np.linalg.svd(
        train - train.mean(axis=0), full_matrices=False
    )
    axes *= np.sign(axes[range(len(axes)), np.abs(axes).argmax(axis=1)])[:, None]
    projected = (vectors - train.mean(axis=0)) @ axes.T
    return (
        projected / singular_values * len(train) ** 0.5,
        singular_values**2 / (singular_values**2).sum(),
    )


def generate_correlated_vectors(count: int, dimensions: int) -> np.ndarray:
    rng = np.random.default_rng(count)
    return rng.normal(size=(count, dimensions)) @ rng.normal(
        size=(dimensions, dimensions)
    )


def collect_whitened_vectors(df) -> np.ndarray:
    return np.array(
        [row.whitened for _, row in sorted(collect_by_id(df, "vec_id").items())]
    )


@pytest.mark.parametrize("by_count", [False, True])
def test_duplicate_vectors_are_weighted_once_or_by_count(spark, as_if_huge, by_count):
    distinct = generate_correlated_vectors(200, 6)
    vectors = np.concatenate([distinct, distinct[:20], distinct[[7] * 120]])
    df = table(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    expected, _ = reference_whitening(vectors, vectors if by_count else distinct)
    np.testing.assert_allclose(
        collect_whitened_vectors(whiten(df, by_count=by_count)), expected, atol=1e-8
    )


def test_large_offset_preserves_accuracy(spark):
    vectors = np.round(generate_correlated_vectors(300, 5) * 16)
    df = table(spark, enumerate((vectors + 1e9).tolist()), VECTORS_SCHEMA)
    expected, _ = reference_whitening(vectors, vectors)
    np.testing.assert_allclose(
        collect_whitened_vectors(whiten(df, components=3)), expected[:, :3], atol=1e-7
    )


def test_whitened_sample_embeddings_have_identity_covariance(spark, samples):
    actual = collect_whitened_vectors(
        whiten(read_table(spark, str(samples), "embeddings"))
    )
    assert actual.shape == (len(read_sample_rows(samples, "embeddings")), 64)
    np.testing.assert_allclose(actual.T @ actual / len(actual), np.eye(64), atol=1e-9)


def test_whitening_and_identity_error_on_held_out_vectors(spark):
    train = generate_correlated_vectors(100, 3)
    holdout = generate_correlated_vectors(10, 3)
    train_df, holdout_df = (
        table(spark, enumerate(split.tolist()), VECTORS_SCHEMA)
        for split in (train, holdout)
    )
    model = whitening.fit_whitening(whitening.group_vectors(train_df))
    whitened = whitening.whiten_groups(whitening.group_vectors(holdout_df), model)
    expected, _ = reference_whitening(holdout, train)
    np.testing.assert_allclose(
        collect_whitened_vectors(whitening.join_whitened(holdout_df, whitened)),
        expected,
    )
    error = np.abs(np.cov(expected.T, bias=True) - np.eye(3)).max()
    assert whitening.identity_error(whitened) == pytest.approx(error)


def test_invalid_vectors_and_tied_eigenvalues(spark):
    square = [[1.0, 1.0, 5.0], [1.0, -1.0, 5.0], [-1.0, 1.0, 5.0], [-1.0, -1.0, 5.0]]
    invalid = [None, [], [1.0], [1.0, None, 5.0], [1.0, None, 1.0, 5.0]]
    invalid += [[value, 1.0, 5.0] for value in (float("nan"), float("inf"), -1e300)]
    df = table(
        spark, [*enumerate(square + invalid), *[(None, square[0])] * 2], VECTORS_SCHEMA
    )
    df = add_conflicting_columns(df, "whitened", "vector", "_key", "_other_key")
    whitened_df = whiten(df)
    assert sorted(whitened_df.columns) == sorted(df.columns)
    results = [(row.vec_id, row.whitened) for row in whitened_df.collect()]
    corners = np.array([dict(results)[vec_id] for vec_id in range(4)])
    np.testing.assert_allclose(corners.T @ corners / 4, np.eye(2), atol=1e-12)
    assert results.count((None, corners[0].tolist())) == 2
    assert sorted(vec_id for vec_id, value in results if value is None) == list(
        range(4, 12)
    )


def test_empty_and_zero_variance_tables(spark):
    assert whiten(table(spark, [], VECTORS_SCHEMA)).isEmpty()
    whitened_df = whiten(
        table(spark, [(1, [0.1, 0.7])] * 3, VECTORS_SCHEMA), by_count=True
    )
    assert [row.whitened for row in whitened_df.collect()] == [[]] * 3
    assert whitened_components(
        table(spark, [], "vec_id long, embedding array<long>")
    ).isEmpty()


def test_whitened_components_of_integer_vectors(spark):
    distinct = (
        np.floor(generate_correlated_vectors(90, 20) * 4).astype(np.int64) + 10**6
    )
    vectors = np.concatenate([distinct, distinct[:30]])
    rows = [*enumerate(vectors.tolist()), (-1, None), (-2, [None] * 20)]
    actual = sorted(
        whitened_components(
            table(spark, rows, "vec_id long, embedding array<long>")
        ).collect()
    )
    deviations = ((90 * vectors - distinct.sum(axis=0)) ** 2).sum(axis=1)
    assert [tuple(row)[:4] for row in actual] == [
        (vec_id, component, 90, deviation)
        for vec_id, deviation in enumerate(deviations)
        for component in range(1, 17)
    ]
    whitened, explained, error = np.array([row[4:] for row in actual]).T.reshape(
        3, -1, 16
    )
    expected, variance_ratios = reference_whitening(vectors, distinct)
    np.testing.assert_allclose(whitened, expected[:, :16], atol=1e-8)
    np.testing.assert_allclose(
        explained, np.tile(variance_ratios[:16], (len(vectors), 1))
    )
    assert error.min() == error.max() < 1e-10


def test_squared_deviation_is_exact_or_null_on_int64_overflow(spark):
    # With eight zero-sum vectors, the first two magnitudes straddle the overflow threshold.
    magnitudes = [379_625_062, 379_625_063, 1 << 29, 1 << 61]
    rows = [([sign * magnitude, 0],) for magnitude in magnitudes for sign in (1, -1)]
    groups = spark.createDataFrame(rows, "vector array<long>").coalesce(1)
    actual = groups.select(
        "vector", exact_squared_deviation(groups, len(rows))
    ).collect()
    squares = [(len(rows) * vector[0]) ** 2 for vector, _ in actual]
    assert [row[1] for row in actual] == [
        value if value < 1 << 63 else None for value in squares
    ]
    assert sum(row[1] is not None for row in actual) == 2
