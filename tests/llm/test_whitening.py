"""Whitened embeddings against a direct eigendecomposition."""

import numpy as np
import pytest

from snapforge.llm.whitening import Spectrum, incremental_spectrum, whiten

SCHEMA = "vec_id long, embedding array<float>, n long, component string"


def frame(spark, vectors):
    return spark.createDataFrame([(k, v, 1, "clash") for k, v in enumerate(vectors)], SCHEMA)


@pytest.mark.parametrize("size", [1, 7, 30])
def test_rank_one_changes_equal_a_direct_decomposition(size):
    rng = np.random.default_rng(size)
    rows = np.concatenate([rng.normal(size=(60, size)), np.repeat(rng.integers(-2, 3, (9, size)), 3, 0)]) * np.logspace(0, -6, size)
    whole, rest = Spectrum.empty(size), Spectrum.empty(size)
    for k, row in enumerate(rows):
        (whole if k < 50 else rest).add(row)
    whole.merge(rest)
    centred = rows - rows.mean(0)
    scatter = centred.T @ centred
    top = np.linalg.eigvalsh(scatter).max()
    assert np.allclose(whole.values, np.linalg.eigvalsh(scatter), atol=1e-12 * top)
    assert np.allclose(whole.vectors.T @ whole.vectors, np.eye(size), atol=1e-12)
    assert np.allclose(whole.vectors * whole.values @ whole.vectors.T, scatter, atol=1e-12 * top)


def test_whitening_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(400, 20)) @ rng.normal(size=(20, 20))).astype(np.float32)
    rows = [*vectors.tolist(), *vectors[:30].tolist(), None, [float("nan")] * 20, [float("inf")] + [0.0] * 19, [None] + [0.0] * 19, [3e30] * 20]
    found = whiten(frame(spark, rows).repartition(5)).collect()
    x = np.floor(vectors.astype(float) * 64).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    n, total = len(fit), fit.sum(0)
    centred = (n * fit - total) / n
    values, basis = np.linalg.eigh(centred.T @ centred / n)
    values, basis = values[::-1], basis[:, ::-1]
    expected = (n * x - total) / n @ basis / np.sqrt(values)
    got = np.full((430, 16), np.nan)
    for r in found:
        got[r.vec_id, r.component - 1] = r.whitened
        assert r.n == n and r.identity_error < 1e-10
        assert int(r.deviation) == sum(int(d) ** 2 for d in n * x[r.vec_id % 400] - total)
        assert abs(r.explained - values[r.component - 1] / values.sum()) < 1e-12
    sign = np.sign((got[:400] * expected[:, :16]).sum(0))
    assert np.allclose(got[:400] * sign, expected[:, :16], atol=1e-9)
    assert np.array_equal(got[400:], got[:30]) and len(found) == 430 * 16


def test_many_spectra_are_combined_in_steps(spark):
    rows = np.random.default_rng(5).integers(0, 9, (300, 6)) + 1_000_000
    found = incremental_spectrum(spark.createDataFrame([(r.tolist(),) for r in rows], "x array<long>").repartition(40), 6)
    centred = rows - rows.mean(0)
    assert found.n == 300 and np.allclose(found.values, np.linalg.eigvalsh(centred.T @ centred))


def test_large_deviations_stay_exact(spark):
    vectors = [[3e7, -3e7]] * 2 + [[float(k), 1.0] for k in range(50)]
    found = {r.vec_id: int(r.deviation) for r in whiten(frame(spark, vectors)).collect()}
    x = [[int(np.floor(64 * np.float32(c))) + 10**6 for c in v] for v in vectors]
    fit = {tuple(v) for v in x}
    total = [sum(v[k] for v in fit) for k in (0, 1)]
    assert found == {k: sum((len(fit) * c - t) ** 2 for c, t in zip(v, total)) for k, v in enumerate(x)}


def test_odd_tables(spark):
    assert whiten(frame(spark, [])).count() == 0
    assert whiten(frame(spark, [None, [None]])).count() == 0
    same = whiten(frame(spark, [[1.0, 2.0], [1.0, 2.0]])).collect()
    assert len(same) == 4 and all(r.whitened is None and r.explained == 0 and r.deviation == 0 for r in same)
    short = whiten(frame(spark, [[1.0], [1.0, 0.0], [4.0, 5.0], []])).collect()
    assert {r.vec_id for r in short} == {0, 1, 2, 3} and {r.n for r in short} == {3}
