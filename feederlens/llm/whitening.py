"""Whitening of embeddings by an incremental eigendecomposition.

1. Every task keeps the spectrum of the vectors it has read: the eigenvalues and
   eigenvectors of their scatter around their mean. A new vector is a rank-one
   update. The new eigenvalues are the roots of a secular equation; directions that
   the vector doesn't touch, and repeated eigenvalues, are deflated first.
2. Spectra are combined in a few rounds of tasks, by one update per eigenvector and
   one for the distance between the means.
3. The result is a basis close to the components. One more pass over all vectors
   projects their covariance onto it, and a Rayleigh-Ritz step turns the basis into
   the components, to double precision.

Only sums, spectra and matrices of the vectors' dimension squared leave the tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE, SHIFT = 64, 1_000_000
_EPS = np.finfo(float).eps
_SPECTRUM = "number long, n long, sums binary, values binary, vectors binary"


def _roots(poles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Solve 1 + sum(weights / (poles - x)) = 0 for all x; returns each pole less each root, which stays exact near poles.

    One root lies behind each of the rising poles. A step fits a curve with the two
    poles next to the root; where it leaves the bracket, the bracket is halved.
    """
    k = len(poles)
    each = np.arange(k)
    width = np.diff(poles, append=poles[-1] + weights.sum())
    middle = 1 + (weights[:, None] / (poles[:, None] - (poles + width / 2))).sum(axis=0)
    right = (middle < 0) & (each < k - 1)
    base = poles[each + right]
    apart = poles[:, None] - base
    low, high = np.where(right, -width / 2, 0), np.where(right, 0, np.where(middle < 0, width, width / 2))
    x = (low + high) / 2
    left = each[:, None] <= each
    for _ in range(60):
        gap = apart - x
        part = weights[:, None] / gap
        value = 1 + part.sum(axis=0)
        open_ = np.abs(value) > 8 * k * _EPS * (1 + np.abs(part).sum(axis=0))
        if not open_.any():
            break
        slope = part / gap
        below = (slope * left).sum(axis=0)
        above = slope.sum(axis=0) - below
        low, high = np.where(value < 0, x, low), np.where(value < 0, high, x)
        near = gap[each, each]
        far = near + width
        a = (near + far) * value - near * far * (below + above)
        b, c = near * far * value, value - near * below - far * above
        root = np.sqrt(np.maximum(a * a - 4 * b * c, 0))
        with np.errstate(divide="ignore", invalid="ignore"):
            step = x + np.where(a <= 0, (a - root) / (2 * c), 2 * b / (a + root))
        x = np.where(open_, np.where((step > low) & (step < high), step, (low + high) / 2), x)
    return apart - x


def add_outer(values: np.ndarray, vectors: np.ndarray, v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rising eigenvalues and the eigenvectors (columns) of a symmetric matrix, given by its own, plus the outer product of ``v``."""
    z = v @ vectors
    length = np.sqrt(z @ z)
    tiny = 8 * _EPS * max(values[-1], length * length)
    if not length:
        return values, vectors
    values, vectors = values.copy(), vectors.copy()
    for i in np.flatnonzero(np.diff(values) <= tiny):
        # Of two equal eigenvalues, turn the eigenvectors so that v touches only the second.
        size = np.hypot(z[i], z[i + 1])
        if size:
            cos, sin = z[i + 1] / size, z[i] / size
            vectors[:, [i, i + 1]] = vectors[:, [i, i + 1]] @ np.array([[cos, sin], [-sin, cos]])
            z[i], z[i + 1] = 0, size
    live = np.flatnonzero(np.abs(z) * length > tiny)
    if not len(live):
        return values, vectors
    poles = values[live]
    gap = _roots(poles, z[live] ** 2)
    # The vector for which these roots are exact; it keeps the eigenvectors at right angles.
    apart = poles[:, None] - poles
    np.fill_diagonal(apart, -1)
    exact = np.sqrt(np.abs((gap / apart).prod(axis=1))) * np.sign(z[live])
    turned = exact[:, None] / gap
    vectors[:, live] = vectors[:, live] @ (turned / np.linalg.norm(turned, axis=0))
    values[live] = poles - np.diag(gap)
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


@dataclass
class Spectrum:
    """Number and sums of some vectors, and the eigenvalues and eigenvectors of their scatter around their mean."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, width: int) -> Spectrum:
        return cls(0, np.zeros(width, np.int64), np.zeros(width), np.eye(width))

    def _move(self, n: int, sums: np.ndarray) -> None:
        """Count ``n`` more vectors with these sums, whose scatter around their own mean is already in."""
        if self.n:
            apart = sums / n - self.sums / self.n
            self.values, self.vectors = add_outer(self.values, self.vectors, apart * np.sqrt(n * self.n / (n + self.n)))
        self.n, self.sums = self.n + n, self.sums + sums

    def add(self, x: np.ndarray) -> None:
        """Add the rows of ``x``, equal ones at once."""
        for row, copies in zip(*np.unique(x, axis=0, return_counts=True), strict=True):
            self._move(int(copies), row * copies)

    def merge(self, other: Spectrum) -> None:
        for value, vector in zip(other.values, other.vectors.T, strict=True):
            if value > 0:
                self.values, self.vectors = add_outer(self.values, self.vectors, np.sqrt(value) * vector)
        self._move(other.n, other.sums)

    def record(self, number: int) -> pa.RecordBatch:
        parts = [self.sums.tobytes(), self.values.tobytes(), np.ascontiguousarray(self.vectors).tobytes()]
        return pa.RecordBatch.from_pydict({"number": [number], "n": [self.n], "sums": parts[:1], "values": parts[1:2], "vectors": parts[2:]})

    @classmethod
    def read(cls, n: int, sums: bytes, values: bytes, vectors: bytes) -> Spectrum:
        values = np.frombuffer(values)
        return cls(n, np.frombuffer(sums, np.int64), values, np.frombuffer(vectors).reshape(len(values), -1))


def lattice(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors have ``width`` entries, all of them finite, and those entries as whole numbers: 64 to a unit, shifted."""
    rows = np.flatnonzero(column.value_lengths().fill_null(-1).to_numpy() == width)
    entries = column.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)
    good = np.isfinite(entries).all(axis=1)
    return rows[good], np.floor(SCALE * entries[good]).astype(np.int64) + SHIFT


def _deviations(off: np.ndarray) -> list[int | None]:
    """Sum of squares of each row, exactly; null where 64 bits can't hold it."""
    if off.size and (off.astype(float) ** 2).sum(axis=1).max() > 2.0 ** 62:
        off = off.astype(object)
    return [int(d) if d < 1 << 63 else None for d in (off * off).sum(axis=1)]


def _spectrum(vectors: DataFrame, width: int) -> Spectrum:
    """The spectrum of all vectors."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spectrum, number = Spectrum.empty(width), 0
        for batch in batches:
            spectrum.add(lattice(batch["embedding"], width)[1])
            number = number or (batch["number"][0].as_py() if batch.num_rows else 0)
        if spectrum.n:
            yield spectrum.record(number)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, number = Spectrum.empty(width), 0
        for batch in batches:
            for number, *parts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                total.merge(Spectrum.read(*parts))
        if total.n:
            yield total.record(number)

    spectra = vectors.select("embedding", F.monotonically_increasing_id().alias("number")).mapInArrow(read, _SPECTRUM)
    for tasks in (64, 8, 1):
        spectra = spectra.repartition(tasks, "number").sortWithinPartitions("number").mapInArrow(merge, _SPECTRUM)
    found = spectra.first()
    return Spectrum.read(*found[1:]) if found else Spectrum.empty(width)


def _second_moments(vectors: DataFrame, width: int, project: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """Sum over all vectors of the outer product of what ``project`` makes of them (``size`` numbers each)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            y = project(lattice(batch["embedding"], width)[1])
            total += y.T @ y
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size * size)), pa.array(total.ravel())], names=["cell", "total"])

    cells = vectors.select("embedding").mapInArrow(run, "cell long, total double").groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
    out = np.zeros(size * size)
    out[cells["cell"].to_numpy()] = cells["total"].to_numpy()
    return out.reshape(size, size)


def whitened_vectors(vectors: DataFrame, most: int = 32) -> DataFrame:
    """Project all vectors (``vec_id``, ``embedding``) on their ``most`` strongest components, scaled to variance 1.

    An entry c counts as floor(64 * c) + 1000000. Components are unit eigenvectors
    of the covariance of all vectors (divisor n), strongest first; those without
    variance are left out, so that equal vectors have none. Returns per vector:

    - ``n``, the number of vectors, and ``deviation``, the sum over dimensions of the
      squares of n times the entry less its sum, exact (null beyond 64 bits)
    - ``whitened``, its components, and ``explained``, the share of all variance in each
    - ``identity_error``: how far the covariance of ``whitened``, computed from all
      vectors, is from the identity at most

    Vectors that are null or hold null or non-finite entries are dropped, and so are
    those with another length than most have (of two as frequent, the longer one
    counts). Repeated rows count as often as they occur.
    """
    lengths = vectors.groupBy(F.size("embedding").alias("width")).count().where("width > 0").orderBy(F.desc("count"), F.desc("width")).first()
    width = lengths["width"] if lengths else 1
    found = _spectrum(vectors, width)
    n, sums = max(found.n, 1), found.sums
    centred = lambda x: (n * x - sums) / n

    basis = np.linalg.qr(found.vectors)[0]
    covariance = _second_moments(vectors, width, lambda x: centred(x) @ basis, width) / n
    strength, turn = np.linalg.eigh(covariance)
    strong = np.flatnonzero(strength > 8 * width * _EPS * strength[-1])[::-1][:most]
    explained = strength[strong] / max(np.trace(covariance), np.finfo(float).tiny)
    whiten = basis @ turn[:, strong] / np.sqrt(strength[strong])
    size = len(strong)
    error = np.abs(_second_moments(vectors, width, lambda x: centred(x) @ whiten, size) / n - np.eye(size)).max(initial=0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, x = lattice(batch["embedding"], width)
            off = n * x - sums
            yield pa.RecordBatch.from_arrays([batch["vec_id"].take(pa.array(rows)), pa.array(_deviations(off), pa.int64()),
                                              pa.array(list(off / n @ whiten), pa.list_(pa.float64()))], names=["vec_id", "deviation", "whitened"])

    white = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").mapInArrow(run, "vec_id long, deviation long, whitened array<double>")
    shares = F.array(*(F.lit(float(e)) for e in explained)).cast("array<double>")
    return white.select("vec_id", F.lit(found.n).cast("long").alias("n"), "deviation", "whitened", shares.alias("explained"), F.lit(float(error)).alias("identity_error"))
