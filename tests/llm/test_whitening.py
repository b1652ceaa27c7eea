"""Whitening, against numpy's eigendecomposition of the whole covariance."""

import numpy as np
import pytest

from shelfwise.llm import whitening
from shelfwise.llm.whitening import Spectrum


@pytest.mark.parametrize("rows, size, rank", [(300, 12, 12), (5, 12, 12), (200, 12, 3), (1, 4, 4), (2000, 64, 64)])
def test_rank_one_updates_follow_the_scatter(rows, size, rank):
    rng = np.random.default_rng(rows)
    vectors = rng.integers(-60, 60, (rows, rank)) @ rng.integers(-2, 3, (rank, size)) + 5.0
    vectors[rows // 2:rows // 2 + 3] = vectors[0]
    halves = [Spectrum.of(x) for x in np.array_split(vectors, 2) if len(x)]
    joined = halves[0]
    for other in halves[1:]:
        joined.join(other)
    away = vectors - vectors.mean(0)
    scale = max(1.0, np.abs(away.T @ away).max())
    assert joined.n == rows and np.allclose(joined.mean, vectors.mean(0))
    assert np.abs(joined.axes.T @ joined.axes - np.eye(size)).max() < 1e-10
    assert np.abs(joined.axes * joined.values @ joined.axes.T - away.T @ away).max() < 1e-9 * scale


@pytest.mark.parametrize("task_rows", [100_000, 30])
def test_whitened_rows_match_numpy(spark, monkeypatch, task_rows):
    monkeypatch.setattr(whitening, "TASK_ROWS", task_rows)  # many tasks, so that spectra are joined in several rounds
    rng = np.random.default_rng(3)
    vectors = 1_000_000 + np.floor(rng.normal(size=(700, 20)) * np.linspace(2, 70, 20)).astype(int)
    vectors[100:140] = vectors[7]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)] + [(None, vectors[3].tolist(), "x")]
    odd = [(901, None, "x"), (902, [None] * 20, "x"), (903, [1], "x"), (904, [], "x")]
    table = spark.createDataFrame(rows + odd, "vec_id long, vector array<long>, place string")
    got = whitening.whiten(table, 16).toPandas()
    fit = np.unique(vectors, axis=0)
    away = fit - fit.mean(0)
    values, axes = np.linalg.eigh(away.T @ away / len(fit))
    values, axes = values[::-1], axes[:, ::-1]
    want = (vectors - fit.mean(0)) @ axes[:, :16] / np.sqrt(values[:16])
    assert len(got) == 16 * len(rows) and (got["n"] == len(fit)).all() and got["identity_error"].max() < 1e-9
    known = got[got["vec_id"].notna()].sort_values(["component", "vec_id"])
    found = known["whitened"].to_numpy().reshape(16, -1).T
    assert np.abs(found * np.sign((found * want).sum(0)) - want).max() < 1e-7
    assert np.allclose(known["explained"].to_numpy()[::len(vectors)], values[:16] / values.sum(), rtol=1e-10)
    exact = [sum((len(fit) * int(x) - int(s)) ** 2 for x, s in zip(v, fit.sum(0))) for v in vectors]
    assert list(map(int, known["deviation"][:len(vectors)])) == exact


def test_few_vectors_have_few_components(spark):
    table = lambda rows: spark.createDataFrame(rows, "vec_id long, vector array<long>")
    assert whitening.whiten(table([])).count() == 0
    assert whitening.whiten(table([(1, [5, 5]), (2, [5, 5])])).count() == 0
    got = whitening.whiten(table([(1, [5, 5, 0]), (2, [7, 5, 0])])).collect()
    assert sorted((r.vec_id, r.component, int(r.deviation), abs(round(r.whitened, 12))) for r in got) == [(1, 1, 4, 1.0), (2, 1, 4, 1.0)]
