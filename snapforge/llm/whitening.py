"""Whitening of embeddings: principal components of equal variance.

The eigendecomposition is built up incrementally. Each task keeps a spectrum (size,
mean, eigenvalues and eigenvectors) and adds one vector after another to it: a centred
rank-one change, whose new eigenvalues solve a secular equation. Spectra of several
tasks are combined, few at a time, by adding one's eigenvectors to the other in the same
way. A last pass projects all vectors on the basis found (Rayleigh-Ritz) and so removes the
rounding errors of the many small changes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapforge.llm.components import saved

#: An embedding entry c becomes the integer floor(SCALE * c) + SHIFT.
SCALE, SHIFT = 64, 1_000_000
#: Entries beyond this size, after scaling, leave no room for exact sums.
LARGEST = 2.0**31
#: Spectra that one task combines.
FAN_IN = 16
EPS = np.finfo(float).eps
_SPECTRUM = "part long, n double, mean array<double>, values array<double>, vectors array<double>"


def secular_roots(d: np.ndarray, z2: np.ndarray, rho: float) -> np.ndarray:
    """Roots of 1 + rho * sum(z2 / (d - x)) = 0, for rising ``d``, ``z2`` > 0 and ``rho`` > 0.

    Returns root j less d[i] at [i, j]. Each root lies between two poles and is kept as its
    distance from the nearer one, so that small differences keep all their digits. All roots are
    improved at once by fitting a simple rational function through both poles, and by halving the
    bracket where that leaves it.
    """
    k = len(d)
    upper = np.append(d[1:], d[-1] + rho * z2.sum())
    half = (upper - d) / 2
    weight = rho * z2[:, None]
    at_half = 1 + (weight / (d[:, None] - d - half)).sum(0)
    left = at_half >= 0
    left[-1] = True
    pole = d[:, None] - np.where(left, d, upper)  # poles as seen from each root's origin
    low = np.where(left, 0.0, -half)
    high = np.where(left, half, 0.0)
    high[-1] = 2 * half[-1]
    x = (low + high) / 2
    below = np.tri(k, dtype=bool).T  # poles at or below each root
    first, second = np.diag(pole), np.append(np.diag(pole, -1), upper[-1] - d[-1])
    for _ in range(80):
        gap = pole - x
        term = weight / gap
        f = 1 + term.sum(0)
        done = np.abs(f) <= 4 * k * EPS * (1 + np.abs(term).sum(0))
        if done.all():
            break
        low, high = np.where(f < 0, x, low), np.where(f < 0, high, x)
        slope = term / gap
        lower = np.where(below, slope, 0).sum(0)
        higher = slope.sum(0) - lower
        a1, a2 = first - x, second - x
        a = (a1 + a2) * f - a1 * a2 * (lower + higher)
        b = a1 * a2 * f
        c = f - a1 * lower - a2 * higher
        with np.errstate(divide="ignore", invalid="ignore"):
            root = np.sqrt(np.maximum(a * a - 4 * b * c, 0))
            step = np.where(a <= 0, (a - root) / (2 * c), 2 * b / (a + root))
            step[-1] = a1[-1] * f[-1] / c[-1]  # no pole above the last root
            new = x + step
            ok = (new > low) & (new < high)
        x = np.where(done, x, np.where(ok, new, (low + high) / 2))
    return x - pole


@dataclass
class Spectrum:
    """Size and mean of a set of vectors, and the eigenvalues (rising) and eigenvectors
    (columns) of their scatter, the sum of outer products of centred vectors."""

    n: float
    mean: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, size: int) -> Spectrum:
        return cls(0, np.zeros(size), np.zeros(size), np.eye(size))

    def add(self, vector: np.ndarray) -> None:
        """Take in one more vector."""
        off = vector - self.mean
        self._change(off, self.n / (self.n + 1))
        self.n += 1
        self.mean = self.mean + off / self.n

    def merge(self, other: Spectrum) -> None:
        """Take in another set by its eigenvectors and the difference of the means."""
        if not other.n:
            return
        for value, vector in zip(other.values, other.vectors.T):
            self._change(vector, value)
        total = self.n + other.n
        off = other.mean - self.mean
        self._change(off, self.n * other.n / total)
        self.mean = self.mean + off * (other.n / total)
        self.n = total

    def _change(self, vector: np.ndarray, rho: float) -> None:
        """Add rho times the outer product of a vector to the scatter."""
        d, z = self.values, vector @ self.vectors
        length = np.sqrt(z @ z)
        if rho * length <= 0:
            return
        z, rho = z / length, rho * length * length
        tiny = 8 * EPS * max(abs(d[-1]), rho)
        # Deflation: a component without weight keeps its eigenvector; of two equal eigenvalues
        # one can be turned so that it has no weight.
        keep = np.flatnonzero(rho * np.abs(z) > tiny)
        i, j = keep[:-1], keep[1:]
        if len(i) and ((d[j] - d[i]) * np.abs(z[i] * z[j]) <= tiny * (z[i] ** 2 + z[j] ** 2)).any():
            last = keep[0]
            for k in keep[1:]:
                r = np.hypot(z[last], z[k])
                c, s = z[k] / r, z[last] / r
                if (d[k] - d[last]) * abs(c * s) <= tiny:
                    a, b = self.vectors[:, last].copy(), self.vectors[:, k].copy()
                    self.vectors[:, last], self.vectors[:, k] = c * a - s * b, s * a + c * b
                    z[last], z[k] = 0, r
                last = k
            keep = np.flatnonzero(rho * np.abs(z) > tiny)
        if not len(keep):
            return
        old = d[keep]
        apart = secular_roots(old, z[keep] ** 2, rho)  # new eigenvalue j less old one i
        # Weights for which the roots found are exact; they keep the eigenvectors orthogonal.
        between = old - old[:, None]
        np.fill_diagonal(between, 1)
        weight = np.sqrt(np.abs((apart / between).prod(1)))
        turn = np.copysign(weight, z[keep])[:, None] / apart
        turn /= np.sqrt((turn * turn).sum(0))
        self.vectors[:, keep] = self.vectors[:, keep] @ turn
        d[keep] = old + np.diag(apart)
        order = np.argsort(d, kind="stable")
        self.values, self.vectors = d[order], self.vectors[:, order]

    def row(self, part: int) -> dict:
        return {"part": [part], "n": [float(self.n)], "mean": [self.mean.tolist()], "values": [self.values.tolist()], "vectors": [self.vectors.ravel().tolist()]}

    @classmethod
    def of_row(cls, row: dict) -> Spectrum:
        size = len(row["mean"])
        return cls(row["n"], np.array(row["mean"]), np.array(row["values"]), np.array(row["vectors"]).reshape(size, size))


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    """The rows of a list column, each filled up with zeros to ``size`` entries."""
    flat, length = column.flatten().to_numpy(zero_copy_only=False), column.value_lengths().to_numpy(zero_copy_only=False)
    if (length == size).all():
        return flat.reshape(len(column), size)
    out = np.zeros((len(column), size), flat.dtype)
    out[np.arange(size) < length[:, None]] = flat
    return out


def _sum(rows: DataFrame, size: int, work, length: int, kind: str) -> np.ndarray:
    """Sum of the arrays that ``work`` gives for batches of vectors: one array for each task, added up by position."""

    def run(batches):
        total = 0
        for batch in batches:
            total = total + work(_matrix(batch["x"], size))
        if not np.isscalar(total):
            yield pa.RecordBatch.from_pydict({"at": np.arange(length), "v": total.ravel()})

    out = np.zeros(length, np.int64 if kind == "long" else float)
    for at, v in rows.select("x").mapInArrow(run, f"at long, v {kind}").groupBy("at").agg(F.sum("v")).collect():
        out[at] = v
    return out


def incremental_spectrum(vectors: DataFrame, size: int) -> Spectrum:
    """The spectrum of all vectors (column x), built up in every task and then combined."""

    def build(batches):
        own = Spectrum.empty(size)
        for batch in batches:
            for x in _matrix(batch["x"], size).astype(float):
                own.add(x - SHIFT)
        if own.n:
            yield pa.RecordBatch.from_pydict(own.row(0))

    def combine(table: pa.Table) -> pa.Table:
        rows = sorted(table.to_pylist(), key=lambda r: r["part"])
        whole = Spectrum.of_row(rows[0])
        for row in rows[1:]:
            whole.merge(Spectrum.of_row(row))
        return pa.table(whole.row(rows[0]["part"] // FAN_IN))

    parts = vectors.select("x").mapInArrow(build, _SPECTRUM).withColumn("part", F.monotonically_increasing_id())
    # Number the tasks' spectra without gaps, a partition's number being its upper bits.
    parts = saved(parts.withColumn("part", F.shiftright("part", 33)), "spectra")
    while parts.count() > 1:
        parts = saved(parts.groupBy(F.floor(F.col("part") / FAN_IN)).applyInArrow(combine, _SPECTRUM), "spectra")
    return Spectrum.of_row(parts.first().asDict())


def whiten(embeddings: DataFrame, components: int = 16, column: str = "embedding", key: str = "vec_id") -> DataFrame:
    """Per vector and component: its whitened value, and how well the whitening holds.

    Vectors are rounded to whole numbers first; each distinct one counts once in the
    means and variances. Columns: the key, component (from 1, by falling variance), n (distinct
    vectors), deviation (exact sum over dimensions of (n * x - total)^2, decimal), whitened,
    explained (share of the variance) and identity_error (largest difference between the
    covariance of the whitened vectors and the identity).

    Rows whose vector is null or has entries that are null, not finite or beyond 2^31 / 64 are left
    out. A shorter vector counts as ending in zeros before rounding. A component without variance has
    a NULL whitened value. Other columns are ignored, repeated rows give repeated results, and a table
    without vectors gives none.
    """
    entry = lambda c: F.floor(c.cast("double") * SCALE)
    fine = lambda c: F.coalesce(F.abs(c.cast("double") * SCALE) <= LARGEST, F.lit(False))
    rows = embeddings.filter(F.col(column).isNotNull()).filter(F.forall(column, fine))
    rows = rows.select(F.col(key).alias("id"), F.transform(column, lambda c: (entry(c) + SHIFT).cast("long")).alias("x"))
    size = rows.agg(F.max(F.size("x"))).first()[0] or 0
    missing = F.array_repeat(F.lit(SHIFT).cast("long"), F.lit(size) - F.size("x"))
    rows = saved(rows.withColumn("x", F.concat("x", missing)), "vectors")
    distinct = saved(rows.select("x").distinct(), "distinct-vectors")
    n, found = distinct.count(), min(components, size)
    schema = f"id {rows.schema['id'].dataType.simpleString()}, whitened array<double>, a long, b long, c long"
    if not found:
        basis = total = scale = np.zeros((0, 0))
        explained, error = np.zeros(0), 0.0
    else:
        total = _sum(distinct, size, lambda x: x.sum(0), size, "long")
        centred = lambda x: (n * x - total) / n
        basis = np.linalg.qr(incremental_spectrum(distinct, size).vectors)[0]
        inner = _sum(distinct, size, lambda x: (y := centred(x) @ basis).T @ y, size * size, "double").reshape(size, size) / n
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        order = np.argsort(-values, kind="stable")[:found]
        explained = values[order] / max(np.trace(inner), np.finfo(float).tiny)
        real = values[order] > size * EPS * max(values.max(), 0)
        scale = np.where(real, 1 / np.sqrt(np.where(real, values[order], 1)), np.nan)
        basis = basis @ turn[:, order] * scale
        own = basis[:, real]
        square = _sum(distinct, size, lambda x: (y := centred(x) @ own).T @ y, own.shape[1] ** 2, "double") if own.size else np.zeros(0)
        error = float(np.abs(square.reshape(own.shape[1], -1) / n - np.eye(own.shape[1])).max()) if own.size else 0.0

    def project(batches):
        for batch in batches:
            off = n * _matrix(batch["x"], size) - total
            high, low = off >> 20, off & 0xFFFFF  # squares summed in three parts that fit 64 bits
            values = (off / n) @ basis
            yield pa.RecordBatch.from_arrays([
                batch["id"], pa.FixedSizeListArray.from_arrays(pa.array(values.ravel(), from_pandas=True), found).cast(pa.list_(pa.float64())),
                *(pa.array(s.sum(1)) for s in (high * high, 2 * high * low, low * low))], ["id", "whitened", "a", "b", "c"])

    out = rows.mapInArrow(project, schema) if found else rows.select("id", F.array().cast("array<double>").alias("whitened"), *(F.lit(0).cast("long").alias(c) for c in "abc"))
    wide = lambda c: F.col(c).cast("decimal(38,0)")
    power = lambda k: F.lit(2**k).cast("decimal(13,0)")
    deviation = (wide("a").cast("decimal(20,0)") * power(40) + wide("b").cast("decimal(20,0)") * power(20) + wide("c")).cast("decimal(38,0)")
    share = F.get(F.array(*[F.lit(float(e)) for e in explained]).cast("array<double>"), F.col("at"))
    return out.select("id", F.posexplode("whitened").alias("at", "whitened"), deviation.alias("deviation")).select(
        F.col("id").alias(key), (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        share.alias("explained"), F.lit(error).alias("identity_error"))
