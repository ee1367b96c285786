"""Whitening of embeddings: project vectors on the directions in which they vary most, at unit variance.

The covariance matrix is never formed, since that would square the rounding
errors. Instead its square root is reduced step by step:

1. QR factorisations, block by block within tasks and then in a tree, turn all
   centred vectors into one small triangle R with the same variances.
2. Householder reflections from both sides make R bidiagonal.
3. The differential qd algorithm with shifts finds its singular values, each to
   high relative accuracy.
4. Twisted factorisations give the direction of each of the largest ones.

Vectors are used as integers (entries times a scale, rounded down), so sums are
exact and repeated vectors are recognised; each distinct vector counts once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salegrain.functions.frames import materialize
from salegrain.llm.words import flat_map

SCALE = 256
COMPONENTS = 4
# Vectors that a task factorises at a time.
BLOCK_ROWS = 4096
# Triangles that the last step of the tree takes at most.
LAST_TRIANGLES = 64
_EPS = np.finfo(float).eps


@dataclass
class Whitening:
    """Directions (one a column) with their variances, for ``count`` distinct vectors that add up to ``sums``."""
    count: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors minus their mean, with one rounding."""
        return (vectors * self.count - self.sums) / self.count

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return self.centred(vectors) @ self.directions / np.sqrt(self.variances)


def integer_vector(vector: Column | str, scale: int = SCALE) -> Column:
    """The entries times ``scale``, rounded down; null if any entry is null, infinite or NaN."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(fine, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("bigint")))


def _blocks(rows: Iterator[tuple], size: int = BLOCK_ROWS) -> Iterator[list[tuple]]:
    rows = iter(rows)
    while block := list(islice(rows, size)):
        yield block


def bidiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """diagonal, superdiagonal and W, with matrix = U B W' for some orthogonal U, by Householder reflections."""
    a = np.array(matrix, float)
    n = a.shape[1]
    right = np.eye(n)

    def reflector(x: np.ndarray) -> np.ndarray | None:
        v = x.copy()
        v[0] += np.copysign(np.linalg.norm(x), x[0])
        size = np.linalg.norm(v)
        return v / size if size else None

    for k in range(n):
        v = reflector(a[k:, k])
        if v is not None:
            a[k:, k:] -= 2 * np.outer(v, v @ a[k:, k:])
        if k + 2 < n:
            v = reflector(a[k, k + 1:])
            if v is not None:
                a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ v, v)
                right[:, k + 1:] -= 2 * np.outer(right[:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), right


def _qd_step(q: np.ndarray, e: np.ndarray, shift: float) -> tuple[np.ndarray, np.ndarray, float, bool]:
    """One differential qd transform; also its smallest pivot and whether that came last."""
    n = len(q)
    new_q, new_e = np.empty(n), np.empty(n - 1)
    d = least = q[0] - shift
    for k in range(n - 1):
        if d < 0:
            return new_q, new_e, d, False
        new_q[k] = d + e[k]
        if new_q[k] > 0:
            ratio = q[k + 1] / new_q[k]
            new_e[k] = e[k] * ratio
            d = d * ratio - shift
        else:
            new_e[k], d = 0.0, q[k + 1] - shift
        least = min(least, d)
    new_q[-1] = d
    return new_q, new_e, least, True


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Squares of the singular values of a bidiagonal matrix, largest first, by the qd algorithm with shifts."""
    found, blocks = [], [(diagonal**2, above**2, 0.0)]
    while blocks:
        q, e, shifted = blocks.pop()
        while len(q) > 1:
            gaps = np.flatnonzero(e <= _EPS**2 * (shifted + np.minimum(q[:-1], q[1:])))
            if len(gaps):
                cut = gaps[-1] + 1
                blocks.append((q[:cut], e[:cut - 1], shifted))
                q, e = q[cut:], e[cut:]
                continue
            # The smaller eigenvalue of the last two rows lies just above the smallest of all.
            a, b, c = q[-2] + (e[-2] if len(e) > 1 else 0.0), q[-2] * e[-1], q[-1] + e[-1]
            half = (a - c) / 2
            shift = max(0.0, c - b / (abs(half) + np.hypot(half, np.sqrt(b)))) if half >= 0 else max(0.0, a - b / (
                abs(half) + np.hypot(half, np.sqrt(b))))
            for attempt in range(9):
                if attempt == 8 or shift <= _EPS * shifted:
                    shift = 0.0
                new_q, new_e, least, last = _qd_step(q, e, shift)
                if least >= 0:
                    break
                shift = max(0.0, shift + least) if last else shift / 4
            q, e, shifted = new_q, new_e, shifted + shift
        found.extend(shifted + q)
    return np.sort(np.maximum(found, 0.0))[::-1]


def tridiagonal_vectors(diagonal: np.ndarray, beside: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit eigenvectors of a symmetric tridiagonal matrix for the given eigenvalues, one a column.

    Each comes from two factorisations, from the top and from the bottom, that
    meet where the remainder is smallest. Equal eigenvalues take another
    meeting point each, and all vectors are made orthogonal.
    """
    n = len(diagonal)
    tiny = _EPS * max(1e-300, np.abs(diagonal).max(), np.abs(beside).max(initial=0.0))
    vectors = np.zeros((n, 0))
    for value in values:
        down, up = diagonal - value, diagonal - value
        for k in range(n):
            if k:
                down[k] -= beside[k - 1]**2 / down[k - 1]
            down[k] = down[k] if abs(down[k]) > tiny * _EPS else tiny * _EPS
        for k in range(n - 1, -1, -1):
            if k < n - 1:
                up[k] -= beside[k]**2 / up[k + 1]
            up[k] = up[k] if abs(up[k]) > tiny * _EPS else tiny * _EPS
        remainder = np.abs(down + up - (diagonal - value))
        best = None
        for meet in np.argsort(remainder, kind="stable"):
            z = np.zeros(n)
            z[meet] = 1.0
            for k in range(meet - 1, -1, -1):
                z[k] = -beside[k] * z[k + 1] / down[k]
            for k in range(meet + 1, n):
                z[k] = -beside[k - 1] * z[k - 1] / up[k]
            z /= np.linalg.norm(z)
            for _ in range(2):
                z -= vectors @ (vectors.T @ z)
            size = np.linalg.norm(z)
            if best is None or size > 2 * np.linalg.norm(best):
                best = z
            if size > 0.5:
                break
        vectors = np.column_stack([vectors, best / np.linalg.norm(best)])
    return vectors


def principal_directions(triangle: np.ndarray, components: int) -> tuple[np.ndarray, np.ndarray]:
    """The right singular vectors of a matrix for its largest singular values, and these values squared.

    Values that are zero but for rounding are left out.
    """
    diagonal, above, right = bidiagonal(triangle)
    squares = squared_singular_values(diagonal, above)
    squares = squares[:components][squares[:components] > (len(diagonal) * _EPS)**2 * squares[0]]
    own = diagonal**2 + np.append(0.0, above**2)
    return right @ tridiagonal_vectors(own, diagonal[:-1] * above, squares), squares


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit on ``vectors`` (vector, distinct lists of integers of one length); None if there are none."""
    def sums(rows):
        total, count = 0, 0
        for block in _blocks(rows):
            total, count = total + np.sum([v for v, in block], axis=0), count + len(block)
        if count:
            yield from enumerate([count, *total.tolist()])

    totals = flat_map(vectors, sums, "place int, total bigint").groupBy("place").agg(F.sum("total")).collect()
    if not totals:
        return None
    count, *total = (int(t) for _, t in sorted(map(tuple, totals)))
    total = np.array(total, np.int64)

    def reduced(blocks: Iterator[np.ndarray]) -> Iterator[tuple]:
        triangle = np.zeros((0, len(total)))
        for block in blocks:
            triangle = np.linalg.qr(np.vstack([triangle, block]), mode="r")
        if len(triangle):
            yield triangle.tobytes(),

    def first(rows):
        return reduced((np.array([v for v, in block]) * count - total) / count for block in _blocks(rows))

    def next_level(rows):
        return reduced(np.frombuffer(t).reshape(-1, len(total)) for t, in rows)

    triangles = materialize(flat_map(vectors, first, "triangle binary"), "triangles")
    tree = triangles.repartition(LAST_TRIANGLES, F.xxhash64("triangle"))
    last = [(r["triangle"],) for r in flat_map(tree, next_level, "triangle binary").collect()]
    triangle = np.frombuffer(next(next_level(sorted(last)))[0]).reshape(-1, len(total))
    square = np.zeros((len(total), len(total)))
    square[:len(triangle)] = triangle
    total_variance = float((square**2).sum()) / count
    if not total_variance:
        return Whitening(count, total, np.zeros((len(total), 0)), np.zeros(0), 0.0)
    directions, squares = principal_directions(square, components)
    return Whitening(count, total, directions, squares / count, total_variance)


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """Largest entry by which the covariance of the whitened ``vectors`` differs from the identity."""
    size = len(model.variances)

    def products(rows):
        total = 0
        for block in _blocks(rows):
            white = model.apply(np.array([v for v, in block]))
            total = total + white.T @ white
        if size and np.ndim(total):
            yield from enumerate(total.reshape(-1).tolist())

    sums = flat_map(vectors, products, "place int, total double").groupBy("place").agg(F.sum("total")).collect()
    covariance = np.array([t for _, t in sorted(map(tuple, sums))]).reshape(size, size) / model.count
    return float(np.abs(covariance - np.eye(size)).max(initial=0.0))


def whiten(rows: DataFrame, components: int = COMPONENTS, scale: int = SCALE) -> DataFrame:
    """Whitened values of ``rows`` (vec_id, embedding), one row for each vector and component.

    Returns vec_id, component (1 has the largest variance), n (distinct
    vectors), deviation (squared distance from the mean of the integer vector,
    times n squared), whitened, explained (share of the whole variance) and
    identity_error. Null vectors, and those with a null, infinite or NaN entry,
    take no part, nor do vectors shorter than the longest. Rows that repeat an
    id or a vector are all returned. Directions without variance are left
    out, so equal vectors alone, or none, return no rows.
    """
    kept = materialize(rows.select("vec_id", integer_vector("embedding", scale).alias("vector"))
                       .where("size(vector) > 0"), "vectors")
    length = kept.agg(F.max(F.size("vector"))).first()[0]
    kept = kept.where(F.size("vector") == F.lit(length or 0))
    distinct = materialize(kept.select("vector").distinct(), "distinct-vectors")
    model = fit_whitening(distinct, components)
    schema = ("vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, "
              "identity_error double")
    if model is None:
        return rows.sparkSession.createDataFrame([], schema)
    error = identity_error(distinct, model)
    explained = (model.variances / (model.total_variance or 1.0)).tolist()

    def project(rows):
        for block in _blocks(rows):
            vectors = np.array([v for _, v in block])
            deviations = ((vectors * model.count - model.sums)**2).sum(axis=1).tolist()
            for (vec_id, _), deviation, white in zip(block, deviations, model.apply(vectors).tolist()):
                for k, value in enumerate(white):
                    yield vec_id, k + 1, model.count, deviation, value, explained[k], error

    return flat_map(kept, project, schema)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The embeddings' four directions of largest variance, at unit variance."""
    return whiten(spark.read.parquet(f"{folder}/embeddings.parquet"))
