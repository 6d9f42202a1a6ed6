"""Principal components and whitening of embeddings, with eigenvectors found by contour integration (FEAST).

1. Entries become integers on a fine grid, and each distinct vector counts once.
2. Sums and centred products are added up in tasks. Products of integers are
   exact as long as they fit a double, so results don't depend on partitions.
3. The covariance is as small as the vectors are short; its eigenvectors are
   found on the driver. Inertia counts (signs of pivots) bracket the greatest
   eigenvalues in intervals. Shifted solves at complex points around an interval
   add up to a projection onto its eigenvectors, and Rayleigh-Ritz extracts them.
   An interval is done only when it yields as many as its inertia count says.
4. All vectors are projected in tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from carelens.config import run_id, work_dir

GRID = 256  # steps between two whole numbers
LARGEST = 1 << 32  # entries this large are treated like infinite ones
POINTS, WIDTH, ROUNDS = 8, 16, 60


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and side diagonal of a symmetric matrix turned by reflections, which keep its eigenvalues."""
    rest, n = matrix.copy(), len(matrix)
    for k in range(n - 2):
        v = rest[k + 1:, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        if v.any():
            v /= np.linalg.norm(v)
            w = rest[k + 1:, k + 1:] @ v
            w -= (v @ w) * v
            rest[k + 1:, k + 1:] -= 2 * (np.outer(v, w) + np.outer(w, v))
            rest[k + 1:, k] -= 2 * v * (v @ rest[k + 1:, k])
    return rest.diagonal().copy(), rest.diagonal(-1).copy()


def inertia_above(tri: tuple[np.ndarray, np.ndarray], shift: float) -> int:
    """Number of eigenvalues above ``shift``: positive pivots of the shifted tridiagonal matrix."""
    above, pivot, side = 0, 1.0, 0.0
    for entry, after in zip(tri[0].tolist(), [*tri[1].tolist(), 0.0]):
        pivot = entry - shift - side * side / pivot
        above += pivot > 0
        pivot, side = pivot or -1e-300, after
    return above


def intervals(matrix: np.ndarray, wanted: int, width: int = WIDTH) -> list[tuple[float, float, int]]:
    """Intervals that hold the ``wanted`` greatest positive eigenvalues, from the top, and the number in each.

    Bisection by inertia counts places their ends in gaps between eigenvalues. An
    interval holds ``width`` eigenvalues at most, unless more are practically
    equal, and spans no more than a factor of ten, so that both ends are sharp.
    """
    tri = tridiagonal(matrix)
    top = float(np.abs(matrix).sum(axis=1).max()) * 1.01
    floor = 1e-14 * len(matrix) * top

    def greatest(k: int) -> float:
        low, high = 0.0, top
        while high - low > 1e-15 * top:
            middle = (low + high) / 2
            low, high = (middle, high) if inertia_above(tri, middle) >= k else (low, middle)
        return high

    positive = inertia_above(tri, floor)
    found, start, above = [], greatest(1), 0
    while above < min(wanted, positive):
        end, last = above + 1, start
        while True:
            after = greatest(end + 1) if end < positive else 0.0
            equal = last - after < 1e-10 * top and after > 0
            if not equal and (end - above >= min(width, wanted - above) or after < start / 10):
                break
            end, last = end + 1, after
        low = (last + after) / 2
        high = min(found[-1][0] if found else top, 2 * start - low)
        found.append((low, high, end - above))
        start, above = after, end
    return found


def eigenpairs_within(matrix: np.ndarray, low: float, high: float, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` eigenvalues of a symmetric matrix in an interval, and their unit eigenvectors as columns."""
    dims = len(matrix)
    nodes, weights = np.polynomial.legendre.leggauss(POINTS)
    turns = np.exp(-0.5j * np.pi * (nodes - 1))  # the upper half circle; the lower half gives the conjugates
    centre, radius = (low + high) / 2, (high - low) / 2
    random = np.random.default_rng(7)
    basis = random.standard_normal((dims, min(dims, count + max(4, count // 2))))
    scale = np.abs(matrix).sum(axis=1).max()
    best, waited = (np.inf, None, None), 0
    for _ in range(ROUNDS):
        projected = sum(w / 2 * (radius * t * np.linalg.solve((centre + radius * t) * np.eye(dims) - matrix, basis)).real
                        for w, t in zip(weights, turns))
        q, _ = np.linalg.qr(projected)
        values, inner = np.linalg.eigh(q.T @ matrix @ q)
        basis = q @ inner
        errors = np.linalg.norm(matrix @ basis - basis * values, axis=0)
        inside = np.flatnonzero((values > low) & (values <= high))
        inside = inside[np.argsort(errors[inside])][:count]  # mixtures may fall inside too; they have larger errors
        error = errors[inside].max(initial=0)
        waited += 1
        if len(inside) == count and error < best[0]:
            best, waited = (error, values[inside], basis[:, inside]), 0 if error < best[0] / 2 else waited
        if best[0] < 1e-15 * scale or waited > 3 and best[0] < 1e-12 * scale:
            return best[1], best[2]
        if len(inside) < count and basis.shape[1] < dims:  # some are still missed: a wider subspace
            basis = np.column_stack([basis, random.standard_normal((dims, min(4, dims - basis.shape[1])))])
    raise ArithmeticError(f"found no {count} eigenvalues between {low} and {high}")


def top_eigenpairs(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` greatest eigenvalues of a covariance, falling, and their unit eigenvectors as columns.

    Eigenvalues that are zero up to rounding are left out. The largest entry of
    an eigenvector is positive.
    """
    if not matrix.any():
        return np.zeros(0), np.zeros((len(matrix), 0))
    pairs = [eigenpairs_within(matrix, *span) for span in intervals(matrix, wanted)]
    values, vectors = np.concatenate([v for v, _ in pairs]), np.column_stack([u for _, u in pairs])
    order = np.argsort(-values, kind="stable")[:wanted]
    vectors = vectors[:, order]
    signs = np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(len(order))])
    return values[order], vectors * signs


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _totals(fit: DataFrame, kind: str, parts: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum over all stored vectors of what ``parts`` gives for a batch of them, an array of fixed length."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                part = parts(_matrix(batch.column(0)))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["cell", "value"])

    cells = fit.select("x").mapInArrow(add, f"cell long, value {kind}")
    return cells.groupBy("cell").agg(F.sum("value").alias("value")).toPandas().sort_values("cell")["value"].to_numpy()


def grid_vector(vector: Column) -> Column:
    """Entries as whole grid steps, or null if the vector or an entry is null, not finite or too large."""
    usable = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < LARGEST, F.lit(False)))
    return F.when(usable & (F.size(vector) > 0), F.transform(vector, lambda c: F.floor(c.cast("double") * GRID)))


def squared_distances(x: np.ndarray, n: int, sums: np.ndarray) -> pa.Array:
    """Exact sum over the entries of ``(n * x - sums) ** 2``, also beyond 64 bits."""
    largest = n * int(np.abs(x).max()) + int(np.abs(sums).max())
    if largest ** 2 * x.shape[1] < 1 << 63:
        return pa.array(((n * x - sums) ** 2).sum(axis=1)).cast(pa.decimal128(38, 0))
    exact = ((n * x.astype(object) - sums.astype(object)) ** 2).sum(axis=1)
    return pa.array([Decimal(v) for v in exact], pa.decimal128(38, 0))


@dataclass
class Whitening:
    """Components of a table of vectors.

    ``n`` distinct vectors with ``sums`` per entry were fitted; ``values`` and the
    columns of ``vectors`` are the greatest eigenvalues of their covariance and
    their eigenvectors; ``trace`` is the total variance. ``identity_error`` is the
    largest difference between the whitened vectors' covariance and the identity.
    """

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    trace: float
    identity_error: float | None = None

    def whiten(self, x: np.ndarray) -> np.ndarray:
        return (x - self.sums / self.n) @ self.vectors / np.sqrt(self.values)

    def project(self, vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
        """``id``, ``component`` (from 1), ``deviation``, ``whitened`` and ``explained`` for every row and component.

        ``deviation`` is the exact squared distance from the mean, times the
        square of ``n``. Vectors of another length than the fitted ones are left out.
        """
        rows = vectors.select(F.col(id_col).alias("id"), grid_vector(F.col(vector_col)).alias("x"))
        schema = T.StructType([rows.schema["id"], T.StructField("component", T.IntegerType()),
                               T.StructField("deviation", T.DecimalType(38, 0)),
                               T.StructField("whitened", T.DoubleType()), T.StructField("explained", T.DoubleType())])
        names, count = to_arrow_schema(schema), len(self.values)
        explained = self.values / self.trace if count else self.values

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if not len(batch):
                    continue
                x = _matrix(batch.column(1))
                each = pa.array(np.repeat(np.arange(len(x)), count))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(each), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                     squared_distances(x, self.n, self.sums).take(each), pa.array(self.whiten(x).ravel()),
                     pa.array(np.tile(explained, len(x)))], schema=names)

        return rows.where(F.size("x") == len(self.sums)).mapInArrow(run, schema)


def fit_whitening(vectors: DataFrame, vector_col: str = "embedding", components: int = 4) -> Whitening:
    """Fit the ``components`` of greatest variance to the distinct vectors of a table.

    Vectors that are null or empty or hold null, infinite or huge entries are
    left out. Where lengths differ, only vectors of the most frequent one count.
    Directions without variance are no components, so equal vectors or an empty
    table have none.
    """
    spark = vectors.sparkSession
    path = work_dir(spark, "whitening", run_id())
    fit = vectors.select(grid_vector(F.col(vector_col)).alias("x")).where("x is not null").distinct()
    fit.write.parquet(path)
    fit = spark.read.schema(fit.schema).parquet(path)
    lengths = fit.groupBy(F.size("x").alias("dims")).count().orderBy(F.desc("count"), "dims").first()
    if lengths is None:
        return Whitening(0, np.zeros(0, np.int64), np.zeros(0), np.zeros((0, 0)), 0.0)
    dims, n = lengths
    fit = fit.where(F.size("x") == dims)

    sums = _totals(fit, "long", lambda x: x.sum(axis=0))
    centre = np.array([round(int(s) / n) for s in sums])
    upper = np.triu_indices(dims)

    def products(x: np.ndarray) -> np.ndarray:
        x = (x - centre).astype(float)
        return (x.T @ x)[upper]

    # centred on whole numbers, so all sums are exact; the rest of the mean is taken off at the end
    rest = sums - n * centre
    exact = [(n * int(p) - int(rest[i]) * int(rest[j])) / n ** 2
             for p, i, j in zip(_totals(fit, "double", products).tolist(), *upper)]
    covariance = np.zeros((dims, dims))
    covariance[upper] = exact
    covariance += np.triu(covariance, 1).T

    values, columns = top_eigenpairs(covariance, components)
    found = Whitening(n, sums, values, columns, float(np.trace(covariance)))
    if len(values):
        def moments(x: np.ndarray) -> np.ndarray:
            white = found.whiten(x)
            return np.concatenate([white.sum(axis=0), (white.T @ white).ravel()])

        first, second = np.split(_totals(fit, "double", moments) / n, [len(values)])
        error = second.reshape(len(values), -1) - np.outer(first, first) - np.eye(len(values))
        found.identity_error = float(np.abs(error).max())
    return found
