"""Whitened embeddings against plain numpy, and the eigenvectors behind them."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from adpulse.llm import queries, whitening
from adpulse.llm.spectral import leading_eigenvectors, polar_factor

SCHEMA = "vec_id long, embedding array<float>, n int, whitened string"


def _grid(vectors):
    return np.array([[math.floor(1024 * float(np.float32(c))) + 100_000 for c in v] for v in vectors], dtype=object)


@pytest.mark.parametrize("values", [np.arange(1.0, 41), 2.0 ** -np.arange(40), np.repeat([5.0, 2.0, 1.0, 0.0], 10), np.ones(5), np.zeros(3), [1.0], [-1.0, 0.0, 1.0]])
def test_leading_eigenvectors_of_known_spectra(values):
    values = np.array(values)
    basis, _ = np.linalg.qr(np.random.default_rng(1).standard_normal((len(values), len(values))))
    matrix = basis * values @ basis.T
    found, vectors = leading_eigenvectors((matrix + matrix.T) / 2, 8)
    assert np.allclose(found, np.sort(values)[::-1][:8], atol=1e-12)
    assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-13)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-12)


@settings(max_examples=50, deadline=None)
@given(st.integers(2, 12), st.integers(0, 2**32 - 1))
def test_polar_factor_is_the_sign_of_the_eigenvalues(size, seed):
    matrix = np.random.default_rng(seed).standard_normal((size, size))
    matrix += matrix.T
    values, vectors = np.linalg.eigh(matrix)
    if abs(values).min() > 1e-6:
        assert np.allclose(polar_factor(matrix), vectors * np.sign(values) @ vectors.T, atol=1e-8)


def test_all_columns_match_a_direct_computation(spark, tmp_path):
    rng = np.random.default_rng(7)
    vectors = (rng.standard_normal((300, 12)) * np.linspace(1, 0.2, 12) + 3).astype(np.float32)
    rows = [(i, v.tolist(), 1, "x") for i, v in enumerate(vectors)]
    rows += [rows[5], rows[5], (None, rows[6][1], 1, "x")]
    used = [r[1] for r in rows]
    odd = [None, [], [None] * 12, [float("nan")] * 12, [float("inf")] + [0.0] * 11, [1.0, 2.0]]
    spark.createDataFrame(rows + [(1000 + i, v, 1, "x") for i, v in enumerate(odd)], SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")

    x, n = _grid(used), len(used)
    sums = x.sum(0)
    centred = (n * x - sums).astype(np.float64) / n
    values, components = np.linalg.eigh(centred.T @ centred / n)
    values, components = values[::-1][:8], components[:, ::-1][:, :8]
    whitened, trace = centred @ components / np.sqrt(values), np.square(centred).sum() / n

    found = queries.whitened_embeddings(spark, str(tmp_path)).collect()
    assert len(found) == 8 * n
    by_row = {(r.vec_id, r.component): r for r in found}
    signs = {k: np.sign(by_row[0, k].whitened * whitened[0, k - 1]) for k in range(1, 9)}
    for i, (vec_id, *_) in enumerate(rows):
        for k in range(1, 9):
            r = by_row[vec_id, k]
            assert (r.n, r.deviation) == (n, int(((n * x[i] - sums) ** 2).sum()))
            assert r.whitened * signs[k] == pytest.approx(whitened[i, k - 1], abs=1e-9)
            assert r.explained == pytest.approx(values[k - 1] / trace, rel=1e-9)
            assert r.identity_error < 1e-9


def test_vectors_that_do_not_vary_have_no_components(spark):
    same = spark.createDataFrame([(i, [1.0, 2.0], 1, "x") for i in range(5)], SCHEMA)
    model = whitening.fit(same)
    assert len(model.eigenvalues) == 0
    assert whitening.identity_error(same, model) == 0
    assert [(r.whitened, r.deviation) for r in whitening.whiten(same, model).collect()] == [([], 0)] * 5


def test_an_empty_table_gives_no_rows(spark, tmp_path):
    spark.createDataFrame([(1, None, 1, "x")], SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert queries.whitened_embeddings(spark, str(tmp_path)).count() == 0


def test_a_deviation_beyond_64_bits_is_null(spark):
    rows = spark.createDataFrame([(1, [1e12], 1, "x"), (2, [-1e12], 1, "x"), (3, [0.0], 1, "x")], SCHEMA)
    found = {r.vec_id: r.deviation for r in whitening.whiten(rows, whitening.fit(rows)).collect()}
    assert found[1] is None and found[3] is not None
