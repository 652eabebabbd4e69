"""Whitened embeddings: the leading components of all vectors, each with unit variance.

Tasks sum what the covariance needs; only a matrix as wide as a vector reaches the driver, however
many vectors there are. Its components come from spectral divide and conquer: the polar factor of
the covariance, shifted by the mean eigenvalue, tells the directions above the shift from those
below. Each side is a smaller problem of the same kind, until a side has one direction or one
eigenvalue. The polar factor comes from the dynamically weighted Halley iteration, which needs only
QR decompositions and some six steps, whatever the condition of the matrix.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE, OFFSET = 1024, 100_000  # entries become whole numbers: floor(SCALE * entry) + OFFSET
LARGEST = float(1 << 50)  # larger entries would not fit the whole numbers
COMPONENTS = 8
NOISE = 1e-12  # eigenvalues below this share of the largest are rounding errors


class Whitening(NamedTuple):
    """What whitens a vector: the count and exact sums of the fit, and scaled components as columns."""

    count: int
    sums: list[int]
    projection: np.ndarray
    explained: list[float]


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """The orthogonal factor of a symmetric matrix: its eigenvalues replaced by their signs."""
    size = len(matrix)
    x = matrix / np.linalg.norm(matrix)
    least = 1e-16  # a lower bound of the singular values, which each step raises
    for _ in range(12):
        square = least * least
        root = np.cbrt(4 * (1 - square) / (square * square))
        a = np.sqrt(1 + root) + np.sqrt(8 - 4 * root + 8 * (2 - square) / (square * np.sqrt(1 + root))) / 2
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(c) * x, np.eye(size)]))
        stepped = b / c * x + (a - b / c) / np.sqrt(c) * (q[:size] @ q[size:].T)
        stepped = (stepped + stepped.T) / 2
        moved, x = np.abs(stepped - x).max(), stepped
        least = min(least * (a + b * square) / (1 + c * square), 1.0)
        if moved < 1e-15 * size:
            break
    return x


def split(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Orthonormal bases of the directions with eigenvalues above and below a shift.

    The mean eigenvalue always lies between the largest and the smallest. A shift that hits an
    eigenvalue gives no projector; then it moves a little.
    """
    size = len(matrix)
    mean, spread = np.trace(matrix) / size, np.linalg.norm(matrix - np.trace(matrix) / size * np.eye(size))
    probe = np.random.default_rng(size).standard_normal((size, size))
    for nudge in (0.0, 1e-3, -1e-3, 3e-3, -3e-3, 1e-2, -1e-2):
        shifted = matrix - (mean + nudge * spread / size) * np.eye(size)
        projector = (polar_factor(shifted) + np.eye(size)) / 2
        above = round(np.trace(projector))
        if 0 < above < size and np.abs(projector @ projector - projector).max() < 1e-10:
            break
    upper, _ = np.linalg.qr(projector @ probe[:, :above])
    # The rest of a complete basis spans the other side.
    whole, _ = np.linalg.qr(upper, mode="complete")
    return upper, whole[:, above:]


def leading_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors."""
    size = len(matrix)
    mean = np.trace(matrix) / size
    if size == 1 or np.linalg.norm(matrix - mean * np.eye(size)) <= 1e-15 * size * abs(mean):
        return np.diag(matrix)[:count], np.eye(size)[:, :count]
    values, vectors = [], []
    for basis in split(matrix):
        missing = count - sum(map(len, values))
        if missing > 0:
            inner = basis.T @ matrix @ basis
            found, directions = leading_components((inner + inner.T) / 2, missing)
            values.append(found)
            vectors.append(basis @ directions)
    return np.concatenate(values), np.hstack(vectors)


def vectors_of(batch: pa.RecordBatch, size: int) -> np.ndarray:
    """The batch's vectors as whole numbers, one row each."""
    flat = batch.column("embedding").flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(SCALE * flat).astype(np.int64).reshape(-1, size) + OFFSET


def summed(df: DataFrame, size: int, width: int, terms: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """``terms`` of each batch's vectors, a matrix of ``width`` columns, summed over all rows.

    Each task adds its own matrices first, so a partition sends one, whatever its length.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = terms(vectors_of(batch, size))
                total = part if total is None else total + part
        if total is not None:
            cells = np.arange(total.size, dtype=np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total.ravel())], ["cell", "term"])

    kind = "long" if terms(np.zeros((1, size), np.int64)).dtype == np.int64 else "double"
    rows = df.mapInArrow(run, f"cell int, term {kind}").groupBy("cell").agg(F.sum("term")).collect()
    return np.array([term for _, term in sorted(rows)]).reshape(-1, width)


def usable(embeddings: DataFrame) -> DataFrame:
    """Rows whose vector is neither null nor empty and has only finite entries, as ``vec_id`` and
    ``embedding``. Entries beyond 2^50 count as not finite."""
    numbers = F.col("embedding").cast("array<double>")
    finite = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST))
    return embeddings.where(finite & (F.size("embedding") > 0)).select("vec_id", numbers.alias("embedding"))


def fit(vectors: DataFrame, size: int, count: int = COMPONENTS) -> Whitening | None:
    """The whitening of ``vectors``, which all have ``size`` entries; None if they don't vary.

    Products are taken of entries less their rounded mean, which keeps them small and, for the usual
    data, exact; so the result does not depend on how rows are dealt.
    """
    ones = summed(vectors, size, size + 1, lambda x: np.append(x.sum(axis=0), len(x))[None, :])[0]
    n, sums = int(ones[-1]), [int(s) for s in ones[:-1]]
    near = np.array([round(s / n) for s in sums])

    def products(x: np.ndarray) -> np.ndarray:
        centred = (x - near).astype(np.float64)
        return centred.T @ centred

    rest = np.array([(s - n * int(m)) / n for s, m in zip(sums, near, strict=True)])
    covariance = summed(vectors, size, size, products) / n - np.outer(rest, rest)
    trace = np.trace(covariance)
    if not trace > 0:
        return None
    values, directions = leading_components(covariance, min(count, size))
    kept = values > NOISE * values[0]
    explained = [float(e) for e in values[kept] / trace]
    return Whitening(n, sums, directions[:, kept] / np.sqrt(values[kept]), explained)


def deviations(x: np.ndarray, model: Whitening) -> tuple[np.ndarray, list[int | None]]:
    """Each row less the mean, in double precision, and the exact square length of ``n * x - sums``.

    A length beyond 64 bits is null.
    """
    largest = max(model.count * int(np.abs(x).max(initial=0)), *map(abs, model.sums))
    kind = np.int64 if largest < 1 << 62 else object
    apart = x.astype(kind) * model.count - np.array(model.sums, dtype=kind)
    fits = float(np.abs(apart).max(initial=0)) ** 2 * x.shape[1] < 2.0**62
    lengths = (apart.astype(np.int64 if fits else object) ** 2).sum(axis=1).tolist()
    return apart.astype(np.float64) / model.count, [s if s < 1 << 63 else None for s in lengths]


def whiten(embeddings: DataFrame, count: int = COMPONENTS) -> DataFrame:
    """Each usable vector along the ``count`` leading components, with unit variance over all.

    Returns one row for each vector and component: ``vec_id``, ``component`` (from 1, falling
    variance), ``n`` (vectors of the fit), ``deviation`` (exact square distance from the mean, times n
    squared), ``whitened``, ``explained`` (the component's share of the variance) and
    ``identity_error`` (how far the covariance of the results is from the identity at most).

    Vectors of another length than most are fitted and whitened among themselves. Components without
    variance are left out, so vectors that are all equal give no rows. Repeated rows count each.
    """
    vectors = usable(embeddings)
    sizes = [row[0] for row in vectors.select(F.size("embedding").alias("size")).distinct().collect()]
    result = embeddings.sparkSession.createDataFrame([], SCHEMA)
    for size in sorted(sizes):
        result = result.unionByName(whiten_equal(vectors.where(F.size("embedding") == size), size, count))
    return result


SCHEMA = (
    "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
)


def whiten_equal(vectors: DataFrame, size: int, count: int) -> DataFrame:
    """``whiten`` for vectors of one length."""
    model = fit(vectors, size, count)
    if model is None:
        return vectors.sparkSession.createDataFrame([], SCHEMA)
    width = len(model.explained)

    def moments(x: np.ndarray) -> np.ndarray:
        done = deviations(x, model)[0] @ model.projection
        return np.vstack([done.T @ done, done.sum(axis=0)])

    seen = summed(vectors, size, width, moments) / model.count
    error = float(np.abs(seen[:-1] - np.outer(seen[-1], seen[-1]) - np.eye(width)).max())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.num_rows
            if rows:
                centred, lengths = deviations(vectors_of(batch, size), model)
                columns = [
                    pa.array(np.repeat(np.arange(rows), width)),
                    pa.array(np.tile(np.arange(1, width + 1, dtype=np.int32), rows)),
                    pa.array(np.full(rows * width, model.count)),
                    pa.array([length for length in lengths for _ in range(width)], pa.int64()),
                    pa.array((centred @ model.projection).ravel()),
                    pa.array(np.tile(model.explained, rows)),
                    pa.array(np.full(rows * width, error)),
                ]
                columns[0] = batch.column("vec_id").cast(pa.int64()).take(columns[0])
                yield pa.RecordBatch.from_arrays(columns, [part.split()[0] for part in SCHEMA.split(", ")])

    return vectors.mapInArrow(run, SCHEMA)
