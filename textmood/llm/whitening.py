"""Whitening directions of embeddings by a bidiagonal singular value solver.

Every block of centred vectors is reduced to a triangle by QR, and stacked
triangles are reduced again, so what reaches the Spark driver is one small
triangle however many vectors there are. Its singular values are those of
all vectors. Householder reflections make it bidiagonal; the differential
qd algorithm with shifts (dqds) finds the singular values to full relative
accuracy, as it never subtracts what it has squared; twisted factorisations
give each value's vector.

The covariance matrix, whose condition is the square of the vectors', is
never formed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textmood.session import fresh_folder

EPS = np.finfo(float).eps
TINY = np.finfo(float).tiny / EPS
#: Tasks that reduce the first tasks' triangles before the driver does the last reduction.
MERGERS = 16
#: Numbers up to this size can be squared and summed as longs.
SMALL = 1 << 26


def _reflection(x: np.ndarray) -> np.ndarray:
    """Unit vector of the Householder reflection that sends ``x`` to a multiple of the first axis."""
    v = x.copy()
    v[0] += np.copysign(np.linalg.norm(x), x[0])
    length = np.linalg.norm(v)
    return v / length if length else v


def bidiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and upper diagonal of a square matrix after reflections, and the product of those from the right."""
    a, right = matrix.astype(float), np.eye(len(matrix))
    for k in range(len(a)):
        v = _reflection(a[k:, k])
        a[k:, k:] -= 2 * np.outer(v, v @ a[k:, k:])
        if k + 2 < len(a):
            v = _reflection(a[k, k + 1 :])
            a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ v, v)
            right[:, k + 1 :] -= 2 * np.outer(right[:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), right


def _lower_bound(q: list[float], e: list[float]) -> float:
    """A number just below the smallest eigenvalue: one over the trace of the inverse, a sum of positive terms."""
    total, row = 1 / q[0] if q[0] else np.inf, 1.0
    for above, link, here in zip(q, e, q[1:]):
        row = 1 + row * link / above if above else np.inf
        total += row / here if here else np.inf
    return (1 - 4 * len(q) * EPS) / total


def squared_singular_values(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Squared singular values of a bidiagonal matrix in falling order, by dqds.

    Each sweep shifts by a bound below the smallest value, so it never fails;
    bounds come ever closer until the last value splits off.
    """
    found: list[float] = []
    blocks = [((diagonal**2).tolist(), (upper**2).tolist(), 0.0)]
    while blocks:
        q, e, shifted = blocks.pop()
        if len(q) > 1 and q[0] < q[-1]:
            q, e = q[::-1], e[::-1]
        while len(q) > 1:
            split = next((i for i in reversed(range(len(e))) if e[i] <= EPS**2 * max(shifted + min(q[i], q[i + 1]), TINY)), None)
            if split is not None:
                blocks.append((q[: split + 1], e[:split], shifted))
                q, e = q[split + 1 :], e[split + 1 :]
                continue
            shift = _lower_bound(q, e)
            shifted, d = shifted + shift, q[0] - shift
            for i, link in enumerate(e):
                q[i] = max(d + link, TINY)
                ratio = q[i + 1] / q[i]
                e[i], d = link * ratio, max(d * ratio - shift, 0.0)
            q[-1] = d
        found.append(shifted + q[0])
    return np.array(sorted(found, reverse=True))


def right_vectors(diagonal: np.ndarray, upper: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Right singular vectors of a bidiagonal matrix for its largest squared singular values, as columns.

    B'B - value is factorised from the top and from the bottom; where both
    meet with the smallest remainder, the vector is largest and the rest of it
    follows by multiplications. Of almost equal values, later ones meet where
    the vectors before them are small, and are made orthogonal to them.
    """
    q, e, both = diagonal**2, np.append(upper**2, 0.0), diagonal[:-1] * upper
    n, vectors = len(q), np.zeros((len(diagonal), 0))
    for value in values:
        top, bottom = np.empty(n), np.empty(n)
        down, up = np.empty(n - 1), np.empty(n - 1)
        top[0], bottom[-1] = -value, q[-1] - value
        for i in range(n - 1):
            pivot = top[i] + q[i] or TINY
            down[i] = both[i] / pivot
            top[i + 1] = e[i] * (top[i] / pivot) - value
        for i in reversed(range(n - 1)):
            below = bottom[i + 1] or TINY
            pivot = e[i] + below or TINY
            up[i] = both[i] / pivot
            bottom[i] = q[i] * (below / pivot) - value
        free = np.maximum(1 - (vectors**2).sum(axis=1), EPS)
        at = int(((np.abs(top + bottom + value) + EPS * value) / free).argmin())
        z = np.zeros(n)
        z[at] = 1.0
        for i in reversed(range(at)):
            z[i] = -down[i] * z[i + 1]
        for i in range(at, n - 1):
            z[i + 1] = -up[i] * z[i]
        for _ in range(2):
            z /= np.linalg.norm(z)
            z -= vectors @ (vectors.T @ z)
        vectors = np.column_stack([vectors, z / np.linalg.norm(z)])
    return vectors


@dataclass(frozen=True)
class Whitening:
    """``directions`` (columns) and their ``variances`` in falling order, over ``n`` vectors with these ``sums``."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float


def whole_numbers(vector: Column, scale: float = 256.0) -> Column:
    """``vector`` times ``scale``, rounded down to longs; null if the vector or an entry is null, infinite or no number."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(F.coalesce(finite, F.lit(False)), F.transform(vector, lambda c: F.floor(c.cast("double") * scale).cast("long")))


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as the rows of a matrix."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _triangles(rows: DataFrame, centred: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """Reduce each task's rows to the triangle of their QR factorisation, batch by batch."""

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        triangle = None
        for batch in batches:
            if len(batch):
                block = centred(_matrix(batch.column(0)))
                triangle = np.linalg.qr(block if triangle is None else np.vstack([triangle, block]), mode="r")
        if triangle is not None:
            yield pa.RecordBatch.from_arrays([pa.array(list(triangle), pa.list_(pa.float64()))], ["row"])

    return rows.mapInArrow(reduce, "row array<double>")


def fit(vectors: DataFrame, components: int = 4) -> Whitening:
    """Whitening of the distinct vectors in the only column of ``vectors``, lists of longs of one length.

    Copies count once, and fold in the map tasks. Returns at most
    ``components`` directions, fewer if the vectors have fewer entries or
    don't spread in so many directions, and none for an empty table.
    """
    column = vectors.columns[0]

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = n = 0
        for batch in batches:
            if len(batch):
                sums, n = sums + _matrix(batch.column(0)).sum(axis=0), n + len(batch)
        if n:
            yield pa.RecordBatch.from_pydict({"sums": [sums.tolist()], "n": [n]})

    partial = vectors.mapInArrow(summed, "sums array<long>, n long")
    totals = partial.select("n", F.posexplode("sums")).groupBy("pos").agg(F.sum("col").alias("sum"), F.sum("n").alias("n"))
    totals = totals.orderBy("pos").collect()
    if not totals:
        return Whitening(0, np.zeros(0, np.int64), np.zeros((0, 0)), np.zeros(0), 0.0)
    n, sums = totals[0].n, np.array([row.sum for row in totals], np.int64)
    blocks = _triangles(vectors.select(column), lambda x: (x * n - sums) / n)
    merged = _triangles(blocks.repartition(MERGERS), lambda x: x).collect()
    triangle = np.linalg.qr(np.array([row.row for row in merged]), mode="r") / np.sqrt(n)
    square = np.zeros((len(sums), len(sums)))
    square[: len(triangle)] = triangle
    diagonal, upper, right = bidiagonal(square)
    variances = squared_singular_values(diagonal, upper)
    total = float(variances.sum())
    kept = variances[:components]
    kept = kept[kept > total * (len(sums) * EPS) ** 2]
    return Whitening(n, sums, right @ right_vectors(diagonal, upper, kept), kept, total)


def whitened(vector: Column, model: Whitening) -> Column:
    """``deviation`` and ``whitened`` of a list of longs.

    ``deviation`` is the exact squared distance from the mean, times n
    squared, or null where that exceeds a long. ``whitened`` has a number for
    each direction: the centred vector along it, in standard deviations.
    """
    scaled = model.directions / np.sqrt(model.variances)
    lengths = int(sum(int(s) ** 2 for s in model.sums))
    most = np.iinfo(np.int64).max

    @F.arrow_udf("struct<deviation: long, whitened: array<double>>")
    def projected(vectors: pa.Array) -> pa.Array:
        x = _matrix(vectors) if len(vectors) else np.zeros((0, len(model.sums)), np.int64)
        exact = x if np.abs(x).max(initial=0) < SMALL and np.abs(model.sums).max() * len(model.sums) < most // SMALL else x.astype(object)
        squares, products = (exact * exact).sum(axis=1).tolist(), (exact * model.sums).sum(axis=1).tolist()
        far = [model.n * (model.n * a - 2 * b) + lengths for a, b in zip(squares, products)]
        along = ((x * model.n - model.sums) / model.n) @ scaled
        return pa.StructArray.from_arrays(
            [pa.array([d if d <= most else None for d in far], pa.int64()), pa.array(list(along), pa.list_(pa.float64()))],
            ["deviation", "whitened"],
        )

    return projected(vector)


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened ``vectors`` is from the identity, at its worst entry."""
    k = len(model.variances)
    if not k:
        return 0.0
    rows = vectors.select(whitened(F.col(vectors.columns[0]), model)["whitened"].alias("w"))
    pairs = [(i, j) for i in range(k) for j in range(i + 1)]
    found = rows.agg(*[F.covar_pop(F.col("w")[i], F.col("w")[j]) for i, j in pairs]).first()
    return max((abs(value - (i == j)) for value, (i, j) in zip(found, pairs)))


def whiten_embeddings(embeddings: DataFrame, vector: str = "embedding", key: str = "vec_id", components: int = 4) -> DataFrame:
    """A row for each usable vector and component.

    Returns ``key``, ``component`` (from 1, by falling variance), ``n``
    (distinct vectors), ``deviation``, ``whitened``, ``explained`` (the
    component's share of all variance) and ``identity_error``. Vectors that are
    null or hold null or non-finite entries are left out, as are those of
    another length than most have (of equally frequent lengths, the longest
    counts). Rows that repeat key and vector stay. Where all vectors are equal
    there is no component, and an empty table gives no rows.
    """
    rows = embeddings.select(F.col(key).alias("key"), whole_numbers(F.col(vector)).alias("x")).where(F.size("x") > 0)
    length = rows.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    path = fresh_folder(embeddings.sparkSession, "distinct-vectors")
    rows = rows.where(F.size("x") == (length.length if length else 0))
    rows.select("x").distinct().write.parquet(path)
    distinct = embeddings.sparkSession.read.schema("x array<long>").parquet(path)
    model = fit(distinct, components)
    shares = F.array(*[F.lit(float(e / model.total_variance)) for e in model.variances]).cast("array<double>")
    return (
        rows.select("key", whitened(F.col("x"), model).alias("w"))
        .select("key", "w.deviation", F.posexplode("w.whitened").alias("at", "whitened"))
        .select(
            F.col("key").alias(key),
            (F.col("at") + 1).alias("component"),
            F.lit(model.n).cast("long").alias("n"),
            "deviation",
            "whitened",
            shares[F.col("at")].alias("explained"),
            F.lit(identity_error(distinct, model)).alias("identity_error"),
        )
    )
