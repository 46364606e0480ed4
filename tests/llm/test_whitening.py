"""Whitening against numpy's own eigenvectors, on vectors made up here."""

import numpy as np
import pytest

from larder.llm.whitening import fit_whitening, principal_components, whiten

VECTORS = "vec_id long, embedding array<float>, n string"


@pytest.mark.parametrize("values", [np.arange(1, 41.0), [3.0, 2, 1], [9.0, 9, 9, 1], [5.0], [1e9, 1e3, 1, 0, 0], [2.0] * 6])
def test_components_equal_those_of_a_dense_solver(values):
    rng = np.random.default_rng(1)
    basis, _ = np.linalg.qr(rng.standard_normal((len(values), len(values))))
    a = (basis * np.array(values)) @ basis.T
    got, vectors = principal_components((a + a.T) / 2, 8)
    assert np.allclose(got, np.sort(values)[::-1][:8], rtol=1e-12, atol=1e-13 * max(values))
    assert np.allclose(vectors.T @ vectors, np.eye(len(got)), atol=1e-13)
    assert np.linalg.norm(a @ vectors - vectors * got) < 1e-13 * len(values) * max(values)


def test_whitened_vectors_equal_brute_force_and_odd_ones_are_left_out(spark):
    rng = np.random.default_rng(2)
    given = (rng.standard_normal((700, 12)) * np.linspace(0.1, 1, 12) + 0.3).astype(np.float32)
    odd = [None, [], [None] * 12, [float("nan")] * 12, [float("inf")] * 12, [1e35] * 12, [0.5] * 5]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(given)] + [(None, given[0].tolist(), "x")]
    rows += [(1000 + i, v, None) for i, v in enumerate(odd)]
    vectors = spark.createDataFrame(rows, VECTORS).repartition(5)
    got = whiten(vectors, fit_whitening(vectors)).orderBy("vec_id", "component").collect()
    x = np.floor(np.vstack([given[:1], given]).astype(float) * 1024) + 100_000
    values, basis = np.linalg.eigh(np.cov(x.T, bias=True))
    values, basis = values[::-1][:8], basis[:, ::-1][:, :8]
    white = np.array([r.whitened for r in got]).reshape(-1, 8)
    want = (x - x.mean(axis=0)) @ basis / np.sqrt(values)
    assert np.allclose(white * np.sign(white[5]) * np.sign(want[5]), want, atol=1e-8)
    assert [r.vec_id for r in got[::8]] == [None, *range(700)] and {r.n for r in got} == {701}
    whole = [[int(v) for v in row] for row in x]
    sums = [sum(column) for column in zip(*whole)]
    assert [r.deviation for r in got[::8]] == [sum((701 * v - s) ** 2 for v, s in zip(row, sums)) for row in whole]
    assert np.allclose([r.explained for r in got[:8]], values / np.trace(np.cov(x.T, bias=True))) and got[0].identity_error < 1e-9


def test_vectors_that_do_not_vary_and_empty_tables(spark):
    same = spark.createDataFrame([(i, [1.0, 2.0], "") for i in range(3)], VECTORS)
    assert {(r.component, r.deviation, r.whitened, r.explained) for r in whiten(same, fit_whitening(same)).collect()} == {(1, 0, None, 0.0), (2, 0, None, 0.0)}
    for none in (same.limit(0), same.where("vec_id < 0").union(spark.createDataFrame([(1, None, "")], VECTORS))):
        assert whiten(none, fit_whitening(none)).count() == 0
