from __future__ import annotations

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from pitchpace.llm import eigen_refinement, queries, whitening
from pitchpace.llm.eigen_refinement import compute_eigenpairs
from pitchpace.llm.whitening import fit_whitening
from tests.llm.corpus import with_colliding_columns

SCHEMA = "vec_id long, embedding array<double>"

SPECTRA = {
    "separate": np.linspace(1, 9, 40),
    "steep": np.logspace(0, -14, 30),
    "close pairs": np.repeat(np.arange(1.0, 11), 2) + np.tile([0, 1e-9], 10),
    "nested clusters": 1 + np.array([0, 1e-13, 2e-13, 1e-8, 1e-8 + 1e-12, 1e-5, 3]),
    "ties": np.array([2.0] * 5 + [1.0] * 5 + [0.0] * 5),
    "all equal": np.ones(12),
    "beyond single precision": np.array([1e200, 3e199, 1e190]),
    "wide": np.linspace(1, 1.001, 300),
    "single": np.array([4.0]),
}


def make_matrix_with_spectrum(eigenvalues):
    basis, _ = np.linalg.qr(
        np.random.default_rng(1).normal(size=(len(eigenvalues), len(eigenvalues)))
    )
    matrix = basis * eigenvalues @ basis.T
    return (matrix + matrix.T) / 2


def make_embeddings_df(spark, vectors, n_parts=3):
    rows = [(i, None if v is None else list(v)) for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, SCHEMA).repartition(n_parts)


def run_query(spark, data_dir, vectors):
    with_colliding_columns(make_embeddings_df(spark, vectors)).write.parquet(
        str(data_dir / "embeddings.parquet")
    )
    return queries.whitened_embeddings(spark, str(data_dir))


@pytest.mark.parametrize("name", SPECTRA)
def test_refinement_reaches_double_precision(name):
    matrix = make_matrix_with_spectrum(SPECTRA[name])
    scale = SPECTRA[name].max()
    eigenvalues, basis = compute_eigenpairs(matrix)
    np.testing.assert_allclose(
        eigenvalues / scale, np.sort(SPECTRA[name])[::-1] / scale, atol=2e-14
    )
    assert np.abs(basis.T @ basis - np.eye(len(eigenvalues))).max() < 1e-13
    assert np.abs(matrix @ basis - basis * eigenvalues).max() / scale < 1e-13


def test_close_eigenvalues_fail_without_cluster_handling(monkeypatch):
    monkeypatch.setattr(eigen_refinement, "_clusters", lambda *_: [])
    compute_eigenpairs(make_matrix_with_spectrum(SPECTRA["separate"]))
    with pytest.raises(ArithmeticError):
        compute_eigenpairs(make_matrix_with_spectrum(SPECTRA["close pairs"]))


@pytest.mark.parametrize("merge_bytes", [whitening.MERGE_BYTES, 1])
def test_fit_is_numerically_stable_with_large_offset_across_tree_depths(
    spark, monkeypatch, merge_bytes
):
    monkeypatch.setattr(whitening, "MERGE_BYTES", merge_bytes)
    rng = np.random.default_rng(2)
    data = rng.integers(-50, 50, (400, 6)) @ rng.integers(-3, 4, (6, 6))
    df = make_embeddings_df(spark, (data + 1e9).tolist(), n_parts=7)
    model = fit_whitening(df)
    expected = np.linalg.eigvalsh(np.cov(data.T, bias=True))[::-1]
    np.testing.assert_allclose(model.variances, expected, rtol=1e-8)
    assert (model.n, model.explained.sum()) == (400, pytest.approx(1))
    assert model.identity_error(df) < 1e-8


def test_whitens_invalid_vectors_to_null_and_zero_variance_components_to_zero(spark):
    valid_vectors = [[1.0, 5.0], [1.0, 5.0], [3.0, 5.0], [3.0, 5.0]]
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0, 2.0, 3.0],
        [None, 1.0],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    df = with_colliding_columns(
        make_embeddings_df(spark, valid_vectors + invalid_vectors)
    )
    model = fit_whitening(df)
    actual = model.apply(df).orderBy("vec_id")
    assert actual.columns == [*df.columns, "whitened"]
    assert [row.whitened for row in actual.collect()] == [[-1, 0]] * 2 + [
        [1, 0]
    ] * 2 + [None] * 7
    assert model.explained.tolist() == [1, 0]


def test_query_matches_numpy_reference(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/embeddings.parquet").sort_by("vec_id")
    x = (
        np.floor(np.array(table["embedding"].to_pylist()) * 1024).astype(np.int64)
        + 100_000
    )
    eigenvalues, basis = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = ((x - x.mean(axis=0)) @ basis / np.sqrt(eigenvalues))[:, :-9:-1]

    actual = (
        queries.whitened_embeddings(spark, sample_dir)
        .orderBy("vec_id", "component")
        .toPandas()
    )
    assert actual.vec_id.tolist() == np.repeat(table["vec_id"], 8).tolist()
    assert actual.component.tolist() == list(range(1, 9)) * len(x)
    assert set(actual.n) == {len(x)}
    assert (
        actual.deviation[::8].tolist()
        == ((len(x) * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()
    )
    whitened = actual.whitened.to_numpy().reshape(-1, 8)
    np.testing.assert_allclose(
        whitened * np.sign(whitened[0] * expected[0]), expected, atol=1e-9
    )
    np.testing.assert_allclose(
        actual.explained[:8], eigenvalues[:-9:-1] / eigenvalues.sum(), rtol=1e-12
    )
    assert actual.identity_error.nunique() == 1 and actual.identity_error[0] < 1e-11


@pytest.mark.parametrize("values", [[], [None, [math.nan]], [[]]])
def test_query_returns_no_rows_without_valid_vectors(spark, tmp_path, values):
    assert run_query(spark, tmp_path, values).collect() == []


def test_query_handles_single_valid_vector(spark, tmp_path):
    actual = run_query(
        spark, tmp_path, [[0.5, -0.25], None, [None, 1.0], [math.inf, 0.0]]
    )
    assert sorted(map(tuple, actual.collect())) == [
        (0, k, 1, 0, 0.0, 0.0, 1.0) for k in (1, 2)
    ]


def test_deviation_is_null_on_long_overflow(spark, tmp_path):
    actual = run_query(spark, tmp_path, [[1e12], [-1e12]]).orderBy("vec_id")
    assert [(row.deviation, row.whitened) for row in actual.collect()] == [
        (None, 1),
        (None, -1),
    ]


@pytest.mark.parametrize("n_components", [4, 2])
def test_reconstruction_error_equals_variance_of_dropped_components(
    spark, n_components
):
    data = np.random.default_rng(3).normal(size=(50, 4)) * [9, 4, 2, 1] + 100
    df = make_embeddings_df(spark, [*data.tolist(), None])
    model = fit_whitening(df, n_components=n_components)
    *valid_rows, invalid_row = (
        model.restore(model.apply(df)).orderBy("vec_id").collect()
    )
    reconstruction_error = (
        ((np.array([row.restored for row in valid_rows]) - data) ** 2)
        .sum(axis=1)
        .mean()
    )
    assert reconstruction_error == pytest.approx(
        model.total_variance - model.variances.sum(), abs=1e-9
    )
    assert invalid_row.restored is None


@pytest.mark.parametrize(
    "values", [[], [[1.0, 2.5, 0.1], [0.3, -1.0, 7.0], [4.0, 0.0, 0.2]]]
)
def test_model_save_load_round_trip_is_exact(spark, tmp_path, values):
    model = fit_whitening(make_embeddings_df(spark, values), n_components=2)
    model.save(spark, f"{tmp_path}/model")
    np.testing.assert_equal(
        vars(whitening.WhiteningModel.load(spark, f"{tmp_path}/model")), vars(model)
    )
