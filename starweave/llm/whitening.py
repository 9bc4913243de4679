"""Whitening of vectors by an eigendecomposition that grows with every vector read.

A partition's covariance starts empty, and each of its vectors adds one centred rank-one
term. The new eigenvalues are the roots of the secular equation; directions that the vector
does not touch, or that share an eigenvalue, are deflated. The spectra of the partitions are
added up by the same updates, one for each eigenvector. Rounding errors of the many small
steps go in the end: one more pass projects the covariance onto the eigenvectors found
(Rayleigh-Ritz), and the small matrix that this gives is solved as it is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Partial results that one task adds up.
FAN_IN = 16

_EPS = np.finfo(np.float64).eps


def secular_roots(poles: np.ndarray, z: np.ndarray, weight: float) -> np.ndarray:
    """Distances from all poles (rows) to the roots (columns) of 1 + weight * sum(z^2 / (pole - x)).

    Poles rise strictly and z has no zeros, so root i lies between pole i and the next one,
    or above the last one by at most weight * sum(z^2). Each step replaces the terms on both
    sides of the root by one pole each, with equal value and slope.
    """
    n = len(poles)
    square = weight * z * z
    gaps = np.append(poles[1:] - poles[:-1], square.sum())
    # Roots are measured from the nearer pole, which keeps small distances exact.
    middle = (poles[:, None] - poles[None, :]) - gaps[None, :] / 2
    upper = (1 + (square[:, None] / middle).sum(axis=0) < 0) & (np.arange(n) < n - 1)
    origin = np.arange(n) + upper
    from_origin = poles[:, None] - poles[origin][None, :]
    low, high = np.where(upper, -gaps / 2, 0.0), np.where(upper, 0.0, gaps / 2)
    high[-1] = gaps[-1]
    x = (low + high) / 2
    below = np.tri(n, dtype=bool).T
    left = np.diagonal(from_origin)
    right = np.append(np.diagonal(from_origin, -1), np.inf)
    for _ in range(60):
        away = from_origin - x
        terms = square[:, None] / away
        slopes = terms / away
        value = 1 + terms.sum(axis=0)
        low, high = np.where(value < 0, x, low), np.where(value < 0, high, x)
        pending = np.abs(value) > 8 * _EPS * n * (1 + np.abs(terms).sum(axis=0))
        if not pending.any():
            break
        down, up = (slopes * below).sum(axis=0), (slopes * ~below).sum(axis=0)
        a, b = left - x, np.where(np.isfinite(right), right - x, 1.0)
        # Solve rest + down * a^2 / (a - t) + up * b^2 / (b - t) = 0 for the step t.
        rest = value - down * a - up * b
        p, q = down * a * a, up * b * b
        half = (rest * (a + b) + p + q) / 2
        root = np.sqrt(np.maximum(half * half - rest * a * b * value, 0))
        with np.errstate(divide="ignore", invalid="ignore"):
            step = np.where(half > 0, a * b * value / (half + root), (half - root) / rest)
            step[-1] = a[-1] + p[-1] / rest[-1]
        new = x + step
        x = np.where(pending, np.where((new > low) & (new < high), new, (low + high) / 2), x)
    return from_origin - x


def add_direction(values: np.ndarray, vectors: np.ndarray, x: np.ndarray, weight: float) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (rising) and eigenvectors of a matrix after weight * x x' was added to it."""
    z = x @ vectors
    weight = weight * (z @ z)
    if not weight > 0:
        return values, vectors
    z = z / np.sqrt(z @ z)
    small = 8 * _EPS * max(values[-1], weight)
    # Within equal eigenvalues, reflect the eigenvectors so that only the last one sees x.
    equal = np.append(np.diff(values) <= small, False)
    if equal.any():
        vectors = vectors.copy()
        ends = np.flatnonzero(~equal)
        for begin, end in zip(np.append(0, ends[:-1] + 1), ends):
            own = slice(begin, end + 1)
            length = np.sqrt(z[own] @ z[own])
            if end > begin and length > 0:
                u = z[own].copy()
                sign = 1.0 if u[-1] >= 0 else -1.0
                u[-1] += sign * length
                vectors[:, own] -= np.outer(vectors[:, own] @ u, u * (2 / (u @ u)))
                z[own] = 0
                z[end] = -sign * length
    active = np.flatnonzero((np.abs(z) * weight > small) & ~equal)
    if not len(active):
        return values, vectors
    poles = values[active]
    away = secular_roots(poles, z[active], weight)
    # The vector for which these roots are exact gives orthogonal eigenvectors.
    apart = poles[:, None] - poles[None, :]
    n = len(active)
    other = np.arange(n - 1)[None, :] + (np.arange(n - 1)[None, :] >= np.arange(n)[:, None])
    ratio = away[:, :-1] / apart[np.arange(n)[:, None], other]
    exact = np.sqrt(np.abs(away[:, -1] * ratio.prod(axis=1))) * np.sign(z[active])
    turned = exact[:, None] / away
    turned /= np.sqrt((turned * turned).sum(axis=0))
    values, vectors = values.copy(), vectors.copy()
    values[active] = poles - np.diagonal(away)
    vectors[:, active] = vectors[:, active] @ turned
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


@dataclass
class Spectrum:
    """Number, exact sums, mean and eigendecomposed scatter of some vectors of integers."""

    n: int
    sums: np.ndarray
    mean: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, width: int) -> Spectrum:
        return cls(0, np.zeros(width, dtype=np.int64), np.zeros(width), np.zeros(width), np.eye(width))

    def add(self, x: np.ndarray) -> None:
        """Add one vector."""
        apart = x - self.mean
        self.values, self.vectors = add_direction(self.values, self.vectors, apart, self.n / (self.n + 1))
        self.n, self.sums = self.n + 1, self.sums + x
        self.mean = self.mean + apart / self.n

    def merge(self, other: Spectrum) -> None:
        """Add all vectors behind another spectrum: its eigenvectors, then the distance of the means."""
        if not other.n:
            return
        if not self.n:
            self.__dict__.update(other.__dict__)
            return
        n = self.n + other.n
        for value, vector in zip(other.values, other.vectors.T):
            self.values, self.vectors = add_direction(self.values, self.vectors, vector, value)
        apart = other.mean - self.mean
        self.values, self.vectors = add_direction(self.values, self.vectors, apart, self.n * other.n / n)
        self.n, self.sums, self.mean = n, self.sums + other.sums, self.mean + apart * (other.n / n)

    def pack(self) -> bytes:
        return np.array([self.n], dtype=np.int64).tobytes() + self.sums.tobytes() + np.concatenate([self.mean, self.values, self.vectors.ravel()]).tobytes()

    @classmethod
    def unpack(cls, state: bytes, width: int) -> Spectrum:
        whole, real = np.frombuffer(state, np.int64, width + 1), np.frombuffer(state, np.float64, offset=8 * (width + 1))
        return cls(int(whole[0]), whole[1:], real[:width], real[width: 2 * width], real[2 * width:].reshape(width, width))


def _added_up(data: DataFrame, start: Callable[[Iterator[np.ndarray]], bytes], merge: Callable[[list[bytes]], bytes]) -> bytes | None:
    """One small state per partition of data(x), added up in tasks of FAN_IN states each.

    start makes a partition's state from its matrices of rows. Returns the last state, or None without rows.
    """
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        state = start(_matrix(b.column("x")) for b in batches if b.num_rows)
        yield pa.record_batch([pa.array([TaskContext.get().partitionId()], pa.int64()), pa.array([state], pa.binary())], ["part", "state"])

    def joined(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("part")
        return pa.table({"part": pa.array([rows["part"][0].as_py() // FAN_IN], pa.int64()), "state": pa.array([merge(rows["state"].to_pylist())], pa.binary())})

    states = data.select("x").mapInArrow(partial, "part bigint, state binary").checkpoint()
    left = (states.agg(F.max("part")).first()[0] or 0) + 1
    while left > 1:
        states = states.groupBy(F.expr(f"part div {FAN_IN}")).applyInArrow(joined, "part bigint, state binary")
        left = -(-left // FAN_IN)
    found = states.first()
    return None if found is None else bytes(found["state"])


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


@dataclass
class Whitening:
    """The fit: n vectors with sums per dimension, and eigenvectors by falling eigenvalue."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    kept: int

    def centred(self, x: np.ndarray) -> np.ndarray:
        """Exact differences n * x - sums."""
        return self.n * x - self.sums

    def whiten(self, x: np.ndarray) -> np.ndarray:
        """Vectors on the kept components, each with variance 1, or 0 where there is none."""
        real = self.values[: self.kept] > _EPS * len(self.values) * self.values[0]
        scale = np.where(real, 1 / np.sqrt(np.where(real, self.values[: self.kept], 1)), 0)
        return self.centred(x) / self.n @ self.vectors[:, : self.kept] * scale


def _products(change: Callable[[np.ndarray], np.ndarray], width: int) -> Callable[[Iterator[np.ndarray]], bytes]:
    """A start for _added_up: the sum of the outer products of the changed rows."""
    def start(blocks: Iterator[np.ndarray]) -> bytes:
        total = np.zeros((width, width))
        for block in blocks:
            rows = change(block)
            total += rows.T @ rows
        return total.tobytes()

    return start


def _sum(states: list[bytes]) -> bytes:
    return np.sum([np.frombuffer(s) for s in states], axis=0).tobytes()


def fit_whitening(data: DataFrame, *, components: int = 32) -> Whitening | None:
    """Eigenvectors of the covariance of data(x array<bigint>), whose arrays have one length.

    Returns None for an empty table. Only matrices of the vectors' width reach the driver.
    """
    width = data.select(F.size("x").alias("n")).agg(F.max("n")).first()["max(n)"]
    if not width:
        return None

    def grown(blocks: Iterator[np.ndarray]) -> bytes:
        found = Spectrum.empty(width)
        for block in blocks:
            for x in block:
                found.add(x)
        return found.pack()

    def merged(states: list[bytes]) -> bytes:
        total = Spectrum.empty(width)
        for state in states:
            total.merge(Spectrum.unpack(state, width))
        return total.pack()

    spectrum = Spectrum.unpack(_added_up(data, grown, merged), width)
    basis = np.linalg.qr(spectrum.vectors)[0]
    n, sums = spectrum.n, spectrum.sums
    projected = np.frombuffer(_added_up(data, _products(lambda x: (n * x - sums) / n @ basis, width), _sum)).reshape(width, width) / n
    values, turn = np.linalg.eigh(projected)
    order = np.argsort(-values, kind="stable")
    return Whitening(n, sums, np.maximum(values[order], 0), basis @ turn[:, order], min(components, width))


def whiten(vectors: DataFrame, *, scale: int = 64, offset: int = 1_000_000, components: int = 32) -> DataFrame:
    """Put vectors(vec_id, embedding) on the main components of their covariance.

    Components of embedding become floor(scale * c) + offset. Rows whose vector is null, empty
    or holds null or non-finite entries are dropped; shorter vectors are filled up with zeros.
    Returns a row for each remaining row and component: vec_id, component (from 1, by falling
    variance), n (vectors fitted), deviation (sum of squares of n * x - sums, exact; null
    beyond 64 bits), whitened (0 on components without variance), explained (the component's
    share of all variance) and identity_error (how far the covariance of all whitened vectors
    is from the identity, among components with variance).
    """
    good = F.expr("size(embedding) > 0 and not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))")
    rows = vectors.where(good).select("vec_id", "embedding")
    width = rows.agg(F.coalesce(F.max(F.size("embedding")), F.lit(0))).first()[0]
    full = F.concat(F.transform("embedding", lambda x: x.cast("double")), F.array_repeat(F.lit(0.0), F.lit(width) - F.size("embedding")))
    data = rows.select("vec_id", F.transform(full, lambda x: F.floor(x * scale) + offset).alias("x"))
    kind = "component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    fit = fit_whitening(data, components=components)
    if fit is None:
        return data.selectExpr("vec_id", *(f"cast(null as {k.split()[1]}) as {k.split()[0]}" for k in kind.split(", ")))
    spread = np.frombuffer(_added_up(data, _products(fit.whiten, fit.kept), _sum)).reshape(fit.kept, fit.kept) / fit.n
    error = float(np.abs(spread - np.diag(np.diagonal(spread) > 0.5)).max())
    explained = fit.values[: fit.kept] / (fit.values.sum() or 1)

    @F.arrow_udf("struct<deviation:bigint,whitened:array<double>>")
    def placed(x: pa.Array) -> pa.Array:
        rows = _matrix(x)
        apart = fit.centred(rows)
        fits = (apart.astype(np.float64) ** 2).sum(axis=1) < 2.0 ** 63 * (1 - 1e-9)
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * fit.kept), pa.array(fit.whiten(rows).ravel()))
        return pa.StructArray.from_arrays([pa.array((apart * apart).sum(axis=1), mask=~fits), lists], ["deviation", "whitened"])

    share = F.element_at(F.array(*map(F.lit, explained.tolist())), F.col("component"))
    found = data.select("vec_id", placed("x").alias("at")).select("vec_id", "at.deviation", F.posexplode("at.whitened").alias("place", "whitened"))
    return found.withColumn("component", F.col("place") + 1).select(
        "vec_id", "component", F.lit(fit.n).cast("bigint").alias("n"), "deviation", "whitened", share.alias("explained"), F.lit(error).alias("identity_error"))
