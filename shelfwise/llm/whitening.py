"""Whitening of embeddings: uncorrelated components of unit variance.

Each task goes through its vectors one by one and keeps the eigendecomposition of
their scatter around their mean. A new vector changes the scatter by one centred
rank-one term, whose effect on the eigenvalues is found by solving a secular
equation; directions that the term does not touch, and equal eigenvalues, are
deflated first. The tasks' spectra are joined by adding one's eigenvectors to the
other, again as rank-one terms. A last pass over all vectors takes their exact
covariance in the found basis and turns the basis accordingly (Rayleigh-Ritz).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.session import store

TASK_ROWS = 8192
JOINED = 16
EPSILON = np.finfo(float).eps
# Variances below this share of the largest are rounding errors, not components.
LEAST_SHARE = 1e-12


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Solve ``1 + sum(weights / (poles - x)) = 0``; returns ``poles[j] - root[i]`` at ``[i, j]``.

    ``poles`` ascend strictly and ``weights`` are positive, so there is one root
    right of each pole. Each is sought as a distance from its nearer pole, which
    keeps the small differences exact.
    """
    size, at = len(poles), np.arange(len(poles))
    gap = np.append(np.diff(poles), weights.sum())
    near_left = 1 + (weights / (poles - (poles + gap / 2)[:, None])).sum(1) >= 0
    origin = np.where(near_left, at, np.minimum(at + 1, size - 1))
    shifted = poles - poles[origin][:, None]
    low, high = np.where(near_left, 0, -gap / 2), np.where(near_left, gap / 2, 0)
    if not near_left[-1]:
        low[-1], high[-1] = gap[-1] / 2, gap[-1]
    left = at <= at[:, None]  # poles at or below each root
    after = np.minimum(at + 1, size - 1)
    x = (low + high) / 2
    for _ in range(60):
        away = shifted - x[:, None]
        term = weights / away
        value = 1 + term.sum(1)
        low, high = np.where(value < 0, x, low), np.where(value < 0, high, x)
        done = np.abs(value) <= 4 * EPSILON * size * (1 + np.abs(term).sum(1))
        if done.all():
            break
        # both sides' sums are taken for one pole each, of the same value and slope
        slope = term / away
        down, up = np.where(left, slope, 0).sum(1), np.where(left, 0, slope).sum(1)
        a, b = away[at, at], np.where(at < size - 1, away[at, after], 1)
        c = value - down * a - up * b
        with np.errstate(all="ignore"):
            p, q = c * (a + b) + down * a * a + up * b * b, a * b * value
            root = np.sqrt(np.maximum(0, p * p - 4 * c * q))
            step = np.where(p > 0, 2 * q / (p + root), (p - root) / (2 * c))
            step[-1] = a[-1] + down[-1] * a[-1] ** 2 / c[-1]
        guess = x + step
        x = np.where(done, x, np.where((guess > low) & (guess < high), guess, (low + high) / 2))
    return shifted - x[:, None]


class Spectrum:
    """Number, mean and scatter of some vectors; the scatter as ascending eigenvalues and their axes (columns)."""

    def __init__(self, n: int, mean: np.ndarray, values: np.ndarray, axes: np.ndarray):
        self.n, self.mean, self.values, self.axes = n, mean, values, axes

    def add_term(self, vector: np.ndarray) -> None:
        """Add the product of ``vector`` with itself to the scatter."""
        part = vector @ self.axes
        limit = 8 * EPSILON * max(self.values[-1], part @ part)
        # within equal eigenvalues the axes are free: turn them so that one takes the whole part
        edges = np.flatnonzero(np.concatenate(([True], np.diff(self.values) > limit, [True])))
        for low, high in zip(edges[:-1], edges[1:]):
            if high - low > 1:
                mirror, length = part[low:high].copy(), np.linalg.norm(part[low:high])
                length = -length if mirror[-1] >= 0 else length
                mirror[-1] -= length
                if length:
                    mirror /= np.linalg.norm(mirror)
                    block = self.axes[:, low:high]
                    self.axes[:, low:high] = block - 2 * np.outer(block @ mirror, mirror)
                part[low:high] = 0
                part[high - 1] = length
        live = np.flatnonzero(np.abs(part) * np.linalg.norm(part) > limit)
        if not len(live):
            return
        poles = self.values[live]
        away = secular_roots(poles, part[live] ** 2)
        self.values[live] = poles - np.diagonal(away)
        # the part for which these roots are exact makes the new axes orthogonal
        apart = poles - poles[:, None]
        np.fill_diagonal(apart, 1)
        exact = np.sqrt(np.abs(np.prod(away / apart, axis=0))) * np.where(part[live] < 0, -1, 1)
        turn = exact / away
        self.axes[:, live] = self.axes[:, live] @ (turn / np.linalg.norm(turn, axis=1, keepdims=True)).T
        order = np.argsort(self.values, kind="stable")
        self.values, self.axes = self.values[order], self.axes[:, order]

    def join(self, other: Spectrum) -> None:
        """Take in the vectors of another spectrum."""
        n = self.n + other.n
        away = other.mean - self.mean
        self.add_term(away * np.sqrt(self.n * other.n / n))
        for value, axis in zip(other.values, other.axes.T):
            if value > 0:
                self.add_term(axis * np.sqrt(value))
        self.n, self.mean = n, self.mean + away * (other.n / n)

    @classmethod
    def of(cls, vectors: np.ndarray) -> Spectrum:
        out = cls(1, vectors[0].copy(), np.zeros(vectors.shape[1]), np.eye(vectors.shape[1]))
        for vector in vectors[1:]:
            away = vector - out.mean
            out.add_term(away * np.sqrt(out.n / (out.n + 1)))
            out.n += 1
            out.mean = out.mean + away / out.n
        return out


_SPECTRUM = "part bigint, n bigint, mean array<double>, spread array<double>, axes array<double>"


def _row(part: int, s: Spectrum) -> pd.DataFrame:
    return pd.DataFrame({"part": [part], "n": [s.n], "mean": [s.mean], "spread": [s.values], "axes": [s.axes.ravel()]})


def _estimate(fit: DataFrame, n: int, centre: np.ndarray) -> np.ndarray:
    """Axes of the joined spectra of all tasks, by falling eigenvalue."""
    def follow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for batch in batches:
            if len(batch):
                new = Spectrum.of((np.stack(batch["vector"]) - centre).astype(float))
                if total is None:
                    total = new
                else:
                    total.join(new)
        if total is not None:
            yield _row(TaskContext.get().partitionId(), total)

    def join(rows: pd.DataFrame) -> pd.DataFrame:
        first, *others = [Spectrum(r.n, r.mean.copy(), r.spread.copy(), r.axes.reshape(len(r.mean), -1).copy())
                          for r in rows.sort_values("part").itertuples()]
        for other in others:
            first.join(other)
        return _row(int(rows["part"].min()) // JOINED, first)

    tasks = -(-n // TASK_ROWS)
    found = store(fit.repartition(tasks).mapInPandas(follow, _SPECTRUM), "spectra")
    while tasks > 1:
        found = store(found.groupBy(F.floor(F.col("part") / JOINED)).applyInPandas(join, _SPECTRUM), "spectra")
        tasks = -(-tasks // JOINED)
    axes = found.first()["axes"]
    return np.reshape(axes, (len(centre), -1))[:, ::-1]


def _covariance(fit: DataFrame, n: int, centre: np.ndarray, rest: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Exact covariance of all vectors in the basis ``axes``; only sums of a task leave it."""
    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((axes.shape[1], axes.shape[1]))
        for batch in batches:
            if len(batch):
                part = ((np.stack(batch["vector"]) - centre) - rest) @ axes
                total += part.T @ part
        yield pd.DataFrame({"place": np.arange(total.size), "value": total.ravel()})

    sums = fit.mapInPandas(add, "place int, value double").groupBy("place").agg(F.sum("value").alias("value"))
    out = sums.toPandas().sort_values("place")["value"].to_numpy()
    return out.reshape(axes.shape[1], -1) / n


def whiten(rows: DataFrame, components: int = 16) -> DataFrame:
    """``vec_id, component, n, deviation, whitened, explained, identity_error`` of each row and component.

    ``rows`` holds ``vec_id`` and ``vector`` (whole numbers, so that sums are exact).
    The components are fitted to each distinct vector once; ``n`` is their number.
    ``whitened`` is a vector's distance from the mean along the component (from 1, by
    falling variance) in standard deviations, ``explained`` the component's share of
    the whole variance. ``deviation`` is the squared distance from the mean times ``n``
    squared, exact, as a decimal. ``identity_error`` is how far the covariance of
    ``whitened`` lies from the identity at most. There are at most as many components
    as directions in which the vectors differ: none for fewer than two distinct ones.
    Rows whose vector is null, holds a null or is shorter than the longest take no part.
    """
    full = rows.select("vec_id", F.col("vector").cast("array<bigint>").alias("vector")).where(
        F.forall("vector", lambda x: x.isNotNull()))
    size = full.agg(F.coalesce(F.max(F.size("vector")), F.lit(0))).first()[0]
    full = full.where(F.size("vector") == size)
    fit = store(full.select("vector").distinct(), "distinct_vectors")
    schema = "vec_id bigint, component int, n bigint, deviation decimal(38,0), whitened double, explained double, identity_error double"
    if not size or not (n := fit.count()):
        return rows.sparkSession.createDataFrame([], schema)
    sums = fit.agg(*[F.sum(F.col("vector")[i].cast("decimal(38,0)")).cast("bigint") for i in range(size)]).first()
    # whole and broken part of the mean are subtracted one after the other, which loses nothing
    centre, rest = np.array([s // n for s in sums], np.int64), np.array([(s % n) / n for s in sums])

    axes = _estimate(fit, n, centre)
    for _ in range(2):
        spread, turn = np.linalg.eigh(_covariance(fit, n, centre, rest, axes))
        spread, axes = spread[::-1], np.linalg.qr(axes @ turn[:, ::-1])[0]
    kept = int((spread[:components] > LEAST_SHARE * spread[0]).sum()) if spread[0] > 0 else 0
    if not kept:
        return rows.sparkSession.createDataFrame([], schema)
    scaled, explained = axes[:, :kept] / np.sqrt(spread[:kept]), spread[:kept] / spread.sum()
    error = float(np.abs(_covariance(fit, n, centre, rest, scaled) - np.eye(kept)).max())

    @F.pandas_udf("array<double>")
    def project(vectors: pd.Series) -> pd.Series:
        return pd.Series(list(((np.stack(vectors) - centre) - rest) @ scaled) if len(vectors) else [], dtype=object)

    away = F.zip_with("vector", F.lit(list(sums)), lambda x, s: (x * n - s).cast("decimal(19,0)"))
    deviation = F.aggregate(away, F.lit(0).cast("decimal(38,0)"), lambda total, x: (total + x * x).cast("decimal(38,0)"))
    out = full.select("vec_id", deviation.alias("deviation"), F.posexplode(project("vector")).alias("place", "whitened"))
    return out.select("vec_id", (F.col("place") + 1).alias("component"), F.lit(n).cast("bigint").alias("n"), "deviation", "whitened",
                      F.lit(explained.tolist())[F.col("place")].alias("explained"), F.lit(error).alias("identity_error"))
