import numpy as np
import pytest

from tallyhouse.llm import qdwh
from tallyhouse.llm.qdwh import leading_eigenpairs, polar_factor
from tallyhouse.llm.whitening import (
    MAX_DIMENSIONS,
    Moments,
    Whitening,
    fit_whitening,
    compute_moments,
    whiten,
)
from tests.llm.corpus import with_conflicting_columns
from tests.support import make_df, get_physical_plan, collect_tuples

SPECTRA = {
    "spread": np.linspace(1, 2, 64),
    "graded": 10.0 ** -np.arange(20),
    "tied": np.repeat([3.0, 2.0, 1.0], 7),
    "nearly tied": 1 + 1e-13 * np.arange(30),
    "singular": np.append(np.zeros(40), [5.0, 1.0]),
    "one outlier": np.append(np.ones(99), 1e12),
    "flat": np.ones(9),
    "zero": np.zeros(4),
    "single": np.array([7.0]),
}


def make_embeddings_df(spark, vectors):
    rows = [
        (vec_id, None if vector is None else list(vector))
        for vec_id, vector in enumerate(vectors)
    ]
    return with_conflicting_columns(
        make_df(spark, "vec_id bigint, embedding array<double>", rows)
    )


def collect_whitened_vectors(df, whitening):
    return [
        vector
        for _, vector in collect_tuples(whiten(df, whitening), "vec_id", "whitened")
    ]


def assert_decomposes(matrix):
    eigenvalues, eigenvectors = leading_eigenpairs(matrix)
    tolerance = 1e-13 * np.linalg.norm(matrix)
    assert np.allclose(eigenvalues, np.linalg.eigvalsh(matrix)[::-1], 0, tolerance)
    assert np.allclose(matrix @ eigenvectors, eigenvectors * eigenvalues, 0, tolerance)
    assert np.allclose(eigenvectors.T @ eigenvectors, np.eye(len(matrix)), 0, 1e-13)


def test_polar_factor_matches_svd():
    matrix = np.random.default_rng(1).standard_normal((30, 30))
    u, _, vt = np.linalg.svd(matrix)
    assert np.allclose(polar_factor(matrix), u @ vt, 0, 1e-11)


@pytest.mark.parametrize("spectrum", SPECTRA)
def test_eigenpairs_are_accurate_within_rounding_error(spectrum):
    eigenvalues = SPECTRA[spectrum]
    for seed in range(5):
        rotation, _ = np.linalg.qr(
            np.random.default_rng(seed).standard_normal(
                (len(eigenvalues), len(eigenvalues))
            )
        )
        matrix = rotation * eigenvalues @ rotation.T
        assert_decomposes((matrix + matrix.T) / 2)


def test_decomposes_small_integer_matrices_when_shifts_equal_eigenvalues():
    rng = np.random.default_rng(2)
    for size in rng.integers(2, 7, 500):
        matrix = rng.integers(-1, 2, (size, size)).astype(float)
        assert_decomposes(matrix + matrix.T)


def test_subspaces_outside_requested_components_are_not_split(monkeypatch):
    block_sizes = []
    matrix = np.random.default_rng(3).standard_normal((64, 64))
    monkeypatch.setattr(
        qdwh,
        "polar_factor",
        lambda block: block_sizes.append(len(block)) or polar_factor(block),
    )
    assert np.allclose(
        leading_eigenpairs(matrix + matrix.T, 2)[0],
        np.linalg.eigvalsh(matrix + matrix.T)[:-3:-1],
    )
    assert block_sizes[0] == 64 and len(block_sizes) < 12


def test_whitened_vectors_have_identity_covariance_despite_large_mean(spark):
    rng = np.random.default_rng(4)
    vectors = rng.standard_normal((600, 12)) @ rng.standard_normal((12, 12)) + 1e8
    vectors[:200] = vectors[0]
    df = make_embeddings_df(spark, vectors)
    whitening = fit_whitening(df)
    assert np.allclose(
        np.cov(np.array(collect_whitened_vectors(df, whitening)).T, bias=True),
        np.eye(12),
        0,
        1e-6,
    )
    assert np.allclose(
        whitening.variances, np.linalg.eigvalsh(np.cov(vectors.T, bias=True))[::-1]
    )
    assert whitening.explained.sum() == pytest.approx(1)
    assert compute_moments(whiten(df, whitening), "whitened").identity_error < 1e-6
    assert "Exchange" not in get_physical_plan(whiten(df, whitening))


def test_known_example_with_short_and_invalid_vectors(spark):
    invalid = [None, [1.0, None], [np.nan, 1.0], [np.inf, 0.0]]
    df = make_embeddings_df(
        spark,
        [
            [14.0, 5.0],
            [6.0, 5.0],
            [10.0, 7.0],
            [10.0, 3.0],
            [10.0],
            [10.0],
            [],
            [],
            *invalid,
        ],
    )
    whitening = fit_whitening(df, components=8)
    assert whitening.fitted_on.count == 8 and whitening.explained.tolist() == [0.8, 0.2]
    assert collect_whitened_vectors(df, whitening) == [
        [2, 0],
        [-2, 0],
        [0, 2],
        [0, -2],
        *[[0, 0]] * 4,
        *[None] * 4,
    ]
    assert collect_whitened_vectors(
        make_embeddings_df(spark, [[1.0, 2.0, 3.0]]), whitening
    ) == [None]
    assert whiten(df, whitening, output="score").columns == df.columns


def test_zero_variance_components_are_zeroed(spark):
    collinear_df = make_embeddings_df(spark, [[0.1, 0.2], [0.3, 0.6]])
    duplicates_df = make_embeddings_df(spark, [[0.1, 0.7]] * 11)
    assert np.allclose(
        collect_whitened_vectors(collinear_df, fit_whitening(collinear_df)),
        [[-1, 0], [1, 0]],
    )
    assert (
        collect_whitened_vectors(duplicates_df, fit_whitening(duplicates_df))
        == [[0, 0]] * 11
    )


@pytest.mark.parametrize(
    ("vectors", "expected"), [([], []), ([None], [None]), ([[], None], [[], None])]
)
def test_empty_and_null_inputs(spark, vectors, expected):
    df = make_embeddings_df(spark, vectors)
    assert collect_whitened_vectors(df, fit_whitening(df)) == expected


def test_rejects_too_many_dimensions(spark):
    with pytest.raises(ValueError, match="dimensions"):
        fit_whitening(make_embeddings_df(spark, [np.ones(MAX_DIMENSIONS + 1)]))


def test_saved_whitening_round_trips_and_supports_incremental_update(spark, warehouse):
    rng = np.random.default_rng(5)
    old_vectors = rng.standard_normal((50, 6)) + 1e6
    new_vectors = 3 * rng.standard_normal((20, 6)) + 1e6 + 2
    fitted = fit_whitening(make_embeddings_df(spark, old_vectors), components=4)
    new_df = make_embeddings_df(spark, new_vectors)
    fitted.save(warehouse.root / "whitening")
    loaded = Whitening.load(warehouse.root / "whitening")
    assert collect_whitened_vectors(new_df, loaded) == collect_whitened_vectors(
        new_df, fitted
    )

    pooled = Whitening.of(loaded.fitted_on + compute_moments(new_df))
    all_vectors = np.vstack((old_vectors, new_vectors))
    assert pooled.fitted_on.count == 70 and np.allclose(
        pooled.fitted_on.mean, all_vectors.mean(axis=0), 0, 1e-8
    )
    assert np.allclose(
        np.cov((all_vectors @ pooled.matrix).T, bias=True), np.eye(6), 0, 1e-8
    )
    with pytest.raises(ValueError, match="cannot be pooled"):
        Whitening.of(
            loaded.fitted_on + Moments(1, np.ones(1), np.ones(1), np.zeros((1, 1)))
        )


def test_empty_whitening_round_trips_and_its_moments_are_additive_identity(
    spark, warehouse
):
    fit_whitening(make_embeddings_df(spark, [])).save(warehouse.root / "whitening")
    empty = Whitening.load(warehouse.root / "whitening")
    moments = Moments(1, np.ones(1), np.ones(1), np.zeros((1, 1)))
    assert (
        empty.axes.shape == (0, 0)
        and empty.fitted_on + moments is moments
        and moments + empty.fitted_on is moments
    )
