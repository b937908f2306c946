import numpy as np
import pyarrow as pa
import pytest
from numpy.polynomial.chebyshev import Chebyshev

from postlens.llm import queries
from postlens.llm.subspace import DampedInterval, compute_leading_eigenpairs
from postlens.llm.whitening import fit_whitening, whiten
from tests.llm.tables import make_df, collect_sorted_tuples

SPECTRA = {
    "flat": np.linspace(1.1, 0.9, 64),
    "flat and long": np.linspace(1.5, 0.5, 400),
    "falling slowly": 1 / np.arange(1, 301),
    "falling steeply": 0.3 ** np.arange(100),
    "one giant": np.append(1e9, np.linspace(2, 1, 199)),
    "a thin low tail": np.append(np.linspace(1.02, 1, 380), np.linspace(0.99, 0, 120)),
    "repeated beyond the block": np.append(np.ones(100), np.linspace(0.7, 0, 100)),
    "all equal": np.ones(80),
    "low rank": np.append([3, 2, 1], np.zeros(97)),
    "zero": np.zeros(50),
    "few dimensions": np.array([5.0, 2, 1]),
}


def make_matrix_with_spectrum(eigenvalues):
    eigenvectors = np.linalg.qr(
        np.random.default_rng(7).normal(size=(len(eigenvalues), len(eigenvalues)))
    ).Q
    return eigenvectors * eigenvalues @ eigenvectors.T


def make_embeddings(spark, vectors, ids=None):
    rows = list(zip(ids or range(len(vectors)), vectors))
    return make_df(spark, rows, vec_id=pa.int64(), embedding=pa.list_(pa.float64()))


def assert_whitened(actual, vectors, n_components):
    """Assert that ``actual`` matches whitening by full eigendecomposition of the distinct vectors' covariance."""
    vectors = np.array(vectors) - vectors[0]
    distinct = np.unique(vectors, axis=0)
    eigenvalues, eigenvectors = np.linalg.eigh(np.cov(distinct.T, bias=True))
    leading = slice(None, -n_components - 1, -1)
    expected = (
        (vectors - distinct.mean(axis=0))
        @ eigenvectors[:, leading]
        / np.sqrt(eigenvalues[leading])
    )
    np.testing.assert_allclose(
        actual, expected * np.sign(np.sum(expected * actual, axis=0)), atol=1e-8
    )
    return eigenvalues[leading] / eigenvalues.sum()


def collect_whitened_vectors(whitened_df):
    return np.array([row.whitened for row in whitened_df.orderBy("vec_id").collect()])


@pytest.mark.parametrize("name", SPECTRA)
def test_leading_eigenpairs_meet_tolerance_for_each_spectrum(name):
    eigenvalues = SPECTRA[name]
    matrix = make_matrix_with_spectrum(SPECTRA[name])
    result = compute_leading_eigenpairs(
        matrix.__matmul__, len(eigenvalues), 16, 1e-13, 1000
    )
    np.testing.assert_allclose(
        result.values, eigenvalues[:16], atol=1e-12 * eigenvalues[0]
    )
    np.testing.assert_allclose(
        matrix @ result.vectors,
        result.vectors * result.values,
        atol=2e-13 * eigenvalues[0],
    )
    np.testing.assert_allclose(
        result.vectors.T @ result.vectors, np.eye(len(result.values)), atol=1e-12
    )
    assert result.residual <= 1e-13


def test_filter_recurrence_matches_chebyshev_polynomial():
    eigenvalues = np.linspace(1, 3, 9)[:, None]
    filtered = DampedInterval(1, 2).filter(
        lambda block: eigenvalues * block,
        np.ones((9, 1)),
        eigenvalues,
        np.zeros((9, 0)),
        6,
    )
    np.testing.assert_allclose(
        filtered / filtered[0],
        Chebyshev.basis(6, domain=[1, 2])(eigenvalues),
        atol=1e-9,
    )


def test_flat_spectrum_converges_quickly_and_low_pass_limit_raises():
    matrix = make_matrix_with_spectrum(SPECTRA["flat"])
    assert compute_leading_eigenpairs(matrix.__matmul__, 64, 16, 1e-13, 500).passes < 30
    with pytest.raises(ArithmeticError, match="after 8 passes"):
        compute_leading_eigenpairs(matrix.__matmul__, 64, 16, 1e-13, 8)


def test_fit_is_robust_to_large_offset_and_duplicate_vectors(cluster_like):
    samples = (
        np.random.default_rng(1).normal(size=(600, 40)) * 0.8 ** np.arange(40) * 100
    )
    vectors = (np.floor(samples) + 1e9).tolist()
    vectors += vectors[:1] * 300
    df = make_embeddings(cluster_like, vectors)
    model = fit_whitening(df, components=4, fan_in=2)
    assert model.explained == pytest.approx(
        assert_whitened(collect_whitened_vectors(whiten(df, model)), vectors, 4)
    )
    assert model.count == 600 and model.identity_error < 1e-12 and 3 < model.passes < 15


def test_handles_edge_case_rows(spark):
    corners = [[0.0, 0.0, 5.0], [2.0, 0.0, 5.0], [0.0, 2.0, 5.0], [2.0, 2.0, 5.0]]
    invalid_vectors = [
        None,
        [],
        [1.0, None, 1.0],
        [1.0, float("nan"), 1.0],
        [float("-inf"), 1.0, 1.0],
        [1.0, 2.0],
    ]
    df = make_embeddings(
        spark,
        [*corners, corners[3], [-0.0, 0.0, 5.0], *invalid_vectors],
        [0, 1, 2, 3, 3, None, *range(4, 10)],
    )
    model = fit_whitening(df)
    assert model.count == 4 and model.variances == pytest.approx([1, 1])
    whitened_df = whiten(df, model, name="score")
    assert whitened_df.columns == df.columns
    assert collect_sorted_tuples(whitened_df, "vec_id", "key") == [
        (vec_id, "extra") for vec_id in (0, 1, 2, 3, 3, None)
    ]
    assert [
        np.sum(np.square(row.score)) for row in whitened_df.collect()
    ] == pytest.approx([2] * 6)
    assert np.array_equal(fit_whitening(df).components, model.components)


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]] * 3])
def test_zero_variance_input_returns_no_model_or_rows(spark, vectors):
    df = make_embeddings(spark, vectors)
    assert fit_whitening(df) is None and whiten(df, None).collect() == []


def test_query_matches_full_eigendecomposition(spark, sample_dir, sample):
    vectors = [
        row["embedding"]
        for row in sorted(sample("embeddings"), key=lambda row: row["vec_id"])
    ]
    assert_whitened(
        collect_whitened_vectors(queries.whitened_vectors(spark, sample_dir)),
        vectors,
        16,
    )
