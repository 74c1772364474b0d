"""Tests comparing spectral divide-and-conquer with LAPACK and whitening with a NumPy reference."""

import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql.functions import lit

from formtide.llm.qdwh import eigen_decomposition, polar_factor
from formtide.llm.queries import whitened_embeddings
from formtide.llm.whitening import fit_whitening
from tests.llm.support import get_query_plan, collect_records
from tests.llm.test_neighbours import make_embeddings_df

INVALID_VECTORS = [None, [], [1, None, 1], [math.nan, 1, 1], [1, 1, -math.inf]]


def make_matrix_with_eigenvalues(eigenvalues):
    rotation = np.linalg.qr(
        np.random.default_rng(0).normal(size=(len(eigenvalues),) * 2)
    ).Q
    return rotation * eigenvalues @ rotation.T


def assert_valid_eigendecomposition(matrix):
    eigenvalues, eigenvectors = eigen_decomposition(matrix)
    tolerance = 1e-12 * np.abs(matrix).max()
    assert np.abs(eigenvalues - np.linalg.eigvalsh(matrix)[::-1]).max() <= tolerance
    assert np.abs(matrix @ eigenvectors - eigenvectors * eigenvalues).max() <= tolerance
    assert np.abs(eigenvectors.T @ eigenvectors - np.eye(len(matrix))).max() < 1e-13


def assert_matches_reference_whitening(rows, points, n_components=4):
    quantized = np.floor(256 * np.array(points, float)).astype(int)
    distinct = np.unique(quantized, axis=0)
    n = len(distinct)
    sums = distinct.sum(axis=0)
    centred = distinct - distinct.mean(axis=0)
    variances, axes = (
        part[..., ::-1] for part in np.linalg.eigh(centred.T @ centred / n)
    )
    assert len(rows) == n_components * len(quantized)
    for component in range(n_components):
        actual = pa.Table.from_pylist(rows[component::n_components]).to_pydict()
        expected = (
            (quantized - sums / n)
            @ axes[:, component]
            / math.sqrt(variances[component])
        )
        assert actual["whitened"] == pytest.approx(
            expected * np.sign(expected @ actual["whitened"]), abs=1e-9
        )
        assert actual["deviation"] == ((n * quantized - sums) ** 2).sum(axis=1).tolist()
        assert actual["explained"] == pytest.approx(
            [variances[component] / variances.sum()] * len(quantized)
        )
        assert (set(actual["n"]), set(actual["component"])) == ({n}, {component + 1})
    (error,) = {row["identity_error"] for row in rows}
    assert 0 <= error < 1e-9


def run_whitening_report(spark, folder, vectors):
    make_embeddings_df(spark, vectors).withColumn("x", lit("clash")).write.parquet(
        str(folder / "embeddings.parquet")
    )
    return collect_records(
        whitened_embeddings(spark, str(folder)), "vec_id", "component"
    )


def test_polar_factor_matches_matrix_sign():
    eigenvalues = np.array([3.0, 1e-5, -1e-5, -2.0, 7.0])
    assert polar_factor(make_matrix_with_eigenvalues(eigenvalues)) == pytest.approx(
        make_matrix_with_eigenvalues(np.sign(eigenvalues))
    )


@pytest.mark.parametrize(
    "values",
    [
        np.linspace(-3, 5, 96),
        np.logspace(-18, 0, 40),
        np.repeat([0.0, 1.0, 1 + 1e-14, 2.0], 9),
        np.ones(12),
        np.append(np.zeros(30), 1e200),
    ],
)
def test_recovers_spectrum_within_rounding_error(values):
    assert_valid_eigendecomposition(make_matrix_with_eigenvalues(values))


@settings(deadline=None, max_examples=300)
@given(
    st.integers(1, 6).flatmap(
        lambda n: arrays(int, (n, n), elements=st.integers(-2, 2))
    )
)
def test_handles_shifts_equal_to_eigenvalues(matrix):
    assert_valid_eigendecomposition((matrix + matrix.T).astype(float))


def test_whitening_yields_identity_covariance_with_large_mean(spark):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(500, 6)) @ rng.normal(size=(6, 6)) + 1e8
    table = pa.table(
        {"vec_id": range(500), "embedding": list(points), "whitened": ["x"] * 500}
    )
    vectors_df = spark.createDataFrame(table)
    model = fit_whitening(vectors_df)
    result_df = model.apply(vectors_df)
    whitened = np.array(
        [row["whitened"] for row in collect_records(result_df, "vec_id")]
    )
    assert whitened.T @ whitened / 500 == pytest.approx(np.eye(6), abs=1e-9)
    assert model.explained().sum() == pytest.approx(
        1
    ) and "Exchange" not in get_query_plan(result_df)
    assert (
        model.identity_error(vectors_df)
        < 1e-9
        < 0.1
        < model.identity_error(vectors_df.limit(9))
    )


def test_invalid_vectors_are_retained_with_null_output(spark):
    valid_vectors = [[0, 0, 0], [2, 0, 0], [2, 0, 0], [0, 0, 0]]
    vectors_df = make_embeddings_df(
        spark, [*valid_vectors, *INVALID_VECTORS, [5]], ids=[*range(9), None]
    )
    rows = collect_records(fit_whitening(vectors_df).apply(vectors_df), "vec_id")
    assert [row["whitened"] for row in rows] == [[-1], [1], [1], [-1], *[None] * 6]


def test_report_fits_on_deduplicated_vectors_and_returns_all_valid_rows(
    spark, tmp_path
):
    points = np.random.default_rng(1).normal(size=(60, 3)).astype(np.float32)
    points[::3], points[1], points[4] = points[0], 0, (0.001, -0.0, 0.003)
    assert_matches_reference_whitening(
        run_whitening_report(spark, tmp_path, points.tolist() + INVALID_VECTORS),
        points,
        3,
    )


def test_handles_equal_variances_and_int64_deviation_overflow(spark, tmp_path):
    rows = run_whitening_report(
        spark, tmp_path, [[x, y] for x in (-1e9, 1e9) for y in (-1e9, 1e9)]
    )
    assert [(row["explained"], row["deviation"]) for row in rows] == [(0.5, None)] * 8
    assert rows[0]["identity_error"] < 1e-12


@pytest.mark.parametrize("vectors", [[], INVALID_VECTORS, [[1, 2], [1, 2]]])
def test_returns_no_components_without_variance(spark, tmp_path, vectors):
    assert run_whitening_report(spark, tmp_path, vectors) == []
