"""Whitening of embeddings: projection on the leading principal components, each scaled to variance 1.

The covariance is summed over all tasks from vectors that are centred first. Its leading eigenvalues come from
Householder tridiagonalisation and bisection with Sturm counts, its eigenvectors from inverse iteration. Components that
belong to close eigenvalues are made orthogonal to each other again. The driver holds matrices of one vector length
squared, never vectors.

Every distinct vector counts once, so that copies don't bend the components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from summitry.llm.tasks import freed_shuffles, send_package
from summitry.session import cut_lineage

#: Vectors are rounded down to multiples of 1 / GRID, which makes sums exact.
GRID = 256
COMPONENTS = 4
_LARGEST = float(1 << 52)
_ROWS_AT_ONCE = 4096


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """(diagonal, off-diagonal, reflectors) of a symmetric matrix, by Householder reflections."""
    a = np.array(matrix, dtype=np.float64)
    reflectors = []
    for k in range(len(a) - 2):
        x = a[k + 1:, k].copy()
        x[0] += np.copysign(np.linalg.norm(x), x[0])
        size = np.linalg.norm(x)
        v = x / size if size else x
        reflectors.append(v)
        p = a[k + 1:, k + 1:] @ v
        q = 2 * (p - (v @ p) * v)
        a[k + 1:, k + 1:] -= np.outer(v, q) + np.outer(q, v)
        a[k + 1:, k] -= 2 * v * (v @ a[k + 1:, k])
    return np.diag(a).copy(), np.diag(a, -1).copy(), reflectors


def count_below(diagonal: np.ndarray, beside: np.ndarray, x: np.ndarray) -> np.ndarray:
    """How many eigenvalues of a tridiagonal matrix are below each ``x``: the negative terms of its Sturm sequence."""
    tiny = np.finfo(np.float64).tiny / np.finfo(np.float64).eps
    term = diagonal[0] - x
    below = (term < 0).astype(np.int64)
    for d, e in zip(diagonal[1:], beside):
        term = np.where(np.abs(term) < tiny, -tiny, term)
        term = d - x - e * e / term
        below += term < 0
    return below


def leading_eigenvalues(diagonal: np.ndarray, beside: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` largest eigenvalues of a tridiagonal matrix, falling, to the last digits that a double has."""
    reach = np.abs(np.concatenate([[0.0], beside])) + np.abs(np.concatenate([beside, [0.0]]))
    places = len(diagonal) - 1 - np.arange(n)
    low = np.full(n, (diagonal - reach).min())
    high = np.full(n, (diagonal + reach).max())
    high += np.abs(high) * 1e-15
    while True:
        middle = (low + high) / 2
        if np.all((middle <= low) | (middle >= high)):
            return middle
        under = count_below(diagonal, beside, middle) <= places
        low, high = np.where(under, middle, low), np.where(under, high, middle)


def _solve(diagonal: np.ndarray, beside: np.ndarray, right: np.ndarray, least: float) -> np.ndarray:
    """Solve a tridiagonal system by elimination with row exchanges; pivots below ``least`` count as that."""
    n = len(diagonal)
    rows = np.zeros((n, 3))  # of the upper triangle: the diagonal and two entries beside it
    out = right.copy()
    d, e, f = diagonal[0], beside[0] if n > 1 else 0.0, 0.0
    for i in range(n - 1):
        below = (beside[i], diagonal[i + 1], beside[i + 1] if i + 2 < n else 0.0)
        if abs(d) < abs(below[0]):
            (d, e, f), below = below, (d, e, f)
            out[i], out[i + 1] = out[i + 1], out[i]
        d = d if abs(d) >= least else least
        factor = below[0] / d
        rows[i] = d, e, f
        d, e, f = below[1] - factor * e, below[2] - factor * f, 0.0
        out[i + 1] -= factor * out[i]
    rows[n - 1] = d if abs(d) >= least else least, 0.0, 0.0
    for i in range(n - 1, -1, -1):
        if i + 1 < n:
            out[i] -= rows[i, 1] * out[i + 1]
        if i + 2 < n:
            out[i] -= rows[i, 2] * out[i + 2]
        out[i] /= rows[i, 0]
    return out


def leading_components(matrix: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(eigenvalues, unit eigenvectors as rows) of a covariance matrix, falling, ``n`` at most.

    Components whose eigenvalue is no more than rounding error are left out, as nothing varies along them.
    """
    size = float(np.abs(matrix).max(initial=0.0))
    if not size:
        return np.zeros(0), np.zeros((0, len(matrix)))
    diagonal, beside, reflectors = tridiagonal(matrix / size)
    n = min(n, len(matrix))
    values = leading_eigenvalues(diagonal, beside, n)
    norm = float(np.abs(diagonal).max() + 2 * np.abs(beside).max(initial=0.0))
    values = values[values > norm * len(matrix) * 1e-14]
    vectors = np.zeros((len(values), len(matrix)))
    draw = np.random.default_rng(1)
    for i, value in enumerate(values):
        close = vectors[:i][values[:i] - value < 1e-3 * norm]
        # Equal shifts would give equal vectors, so values that touch are moved apart by a rounding error.
        shift = value - (i - np.argmax(values - value <= norm * 1e-14)) * norm * 1e-15
        x = draw.standard_normal(len(matrix))
        for _ in range(5):
            x = _solve(diagonal - shift, beside, x / np.linalg.norm(x), norm * np.finfo(np.float64).eps)
            for _ in range(2):
                x -= close.T @ (close @ x)
        vectors[i] = x / np.linalg.norm(x)
    for k in range(len(reflectors) - 1, -1, -1):
        v = reflectors[k]
        vectors[:, k + 1:] -= 2 * np.outer(vectors[:, k + 1:] @ v, v)
    return values * size, vectors


def on_grid(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(places of usable vectors, their entries on the grid as a flat array), for vectors of any lengths."""
    vectors = vectors.cast(pa.large_list(pa.float64()))
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    sizes = np.nan_to_num(vectors.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
    row = np.repeat(np.arange(len(vectors)), sizes)
    # A null entry has become a NaN.
    bad = np.zeros(len(vectors), dtype=bool)
    bad[row[~np.isfinite(flat)]] = True
    bad |= sizes == 0
    with np.errstate(over="ignore", invalid="ignore"):
        steps = np.clip(np.floor(flat * GRID), -_LARGEST, _LARGEST)
    return np.flatnonzero(~bad), steps[~bad[row]] + 0.0


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Every vector on the leading components of the distinct vectors: one row for each vector and component.

    ``embeddings`` has vec_id and embedding; other columns are ignored. Columns: vec_id, component (from 1), n (distinct
    vectors), deviation (squared distance from the mean, times n squared, exact), whitened, explained (the component's
    share of all variance) and identity_error (how far the covariance of the whitened vectors is from the identity).
    Vectors that are null or empty, or hold null or non-finite entries, are left out; repeated rows and keys stay. Vectors
    of different lengths are whitened apart. There are no rows where nothing varies, as with a single distinct vector.
    """
    spark = embeddings.sparkSession
    send_package(spark)

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, steps = on_grid(batch["embedding"])
            sizes = np.array(batch["embedding"].value_lengths().to_pylist(), dtype=object)[rows].astype(np.int64)
            ends = np.cumsum(sizes)
            small = np.abs(steps).max(initial=0) < 1 << 15
            # The type is part of the key: a vector is stored in two bytes an entry if all its entries fit.
            kinds = np.ones(len(rows), dtype=bool) if small else np.array(
                [np.abs(steps[b - s:b]).max() < 1 << 15 for b, s in zip(ends, sizes)], dtype=bool)
            yield pa.RecordBatch.from_arrays(
                [pa.array(sizes, pa.int32()),
                 pa.array([steps[b - s:b].astype(np.int16 if k else np.int64).tobytes() for b, s, k in zip(ends, sizes, kinds)],
                          pa.binary())], ["size", "entries"])

    with freed_shuffles(spark):
        distinct = cut_lineage(embeddings.select("embedding").mapInArrow(keys, "size int, entries binary").distinct())
    models = {}
    for row in distinct.groupBy("size").agg(F.count(F.lit(1)).alias("n")).collect():
        size, n = row["size"], row["n"]
        own = distinct.where(F.col("size") == size)
        total = _summed(own, size, 1, lambda x: x.sum(axis=0)[None])[0]
        mean = total / n
        covariance = _summed(own, size, size, lambda x: (x - mean).T @ (x - mean)) / n
        values, vectors = leading_components((covariance + covariance.T) / 2, components)
        scaled = vectors / np.sqrt(values)[:, None]
        if len(values):
            # The mean of the whitened vectors is 0, as they are centred.
            again = _summed(own, size, len(values), lambda x: ((x - mean) @ scaled.T).T @ ((x - mean) @ scaled.T), len(values)) / n
            models[size] = (n, total, mean, scaled, values / np.trace(covariance), float(np.abs(again - np.eye(len(values))).max()))
    known = spark.sparkContext.broadcast(models)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, steps = on_grid(batch["embedding"])
            sizes = np.array(batch["embedding"].value_lengths().to_pylist(), dtype=object)[rows].astype(np.int64)
            for size in np.unique(sizes).tolist():
                if size not in known.value:
                    continue
                n, total, mean, scaled, explained, error = known.value[size]
                x = steps[np.repeat(sizes == size, sizes)].reshape(-1, size)
                values = (x - mean) @ scaled.T
                k, m = len(scaled), len(x)
                yield pa.RecordBatch.from_arrays(
                    [batch["vec_id"].take(pa.array(np.repeat(rows[sizes == size], k))), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), m)),
                     pa.array(np.full(m * k, n)), pa.array(np.repeat(_deviations(x, total, n), k), pa.string()), pa.array(values.ravel()),
                     pa.array(np.tile(explained, m)), pa.array(np.full(m * k, error))],
                    ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    kind = embeddings.schema["vec_id"].dataType.simpleString()
    return embeddings.select("vec_id", "embedding").mapInArrow(
        project, f"vec_id {kind}, component int, n long, deviation string, whitened double, explained double, identity_error double"
    ).withColumn("deviation", F.col("deviation").cast("decimal(38,0)"))


def _summed(vectors: DataFrame, size: int, rows: int, part: Callable[[np.ndarray], np.ndarray], width: int | None = None) -> np.ndarray:
    """The sum over all vectors of what ``part`` returns for some of them, a matrix of ``rows`` by ``width`` numbers.

    Every task adds up its vectors; Spark adds up the tasks, row by row of the matrix.
    """
    width = width or size

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((rows, width))
        for batch in batches:
            for some in (batch["entries"].slice(i, _ROWS_AT_ONCE).to_pylist() for i in range(0, len(batch), _ROWS_AT_ONCE)):
                short = b"".join(x for x in some if len(x) == 2 * size)
                long = b"".join(x for x in some if len(x) != 2 * size)
                x = np.concatenate([np.frombuffer(short, dtype=np.int16), np.frombuffer(long, dtype=np.int64)]).astype(np.float64)
                total += part(x.reshape(-1, size))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(rows, dtype=np.int32)), pa.array(total.tolist(), pa.list_(pa.float64()))], ["row", "cells"])

    cells = F.array(*[F.sum(F.col("cells")[i]) for i in range(width)])
    added = vectors.mapInArrow(add, "row int, cells array<double>").groupBy("row").agg(cells.alias("cells"))
    return np.array([r["cells"] for r in added.sort("row").collect()]).reshape(rows, width)


def _deviations(x: np.ndarray, total: np.ndarray, n: int) -> np.ndarray:
    """Sum over the entries of (n * x - total) squared for every row, as text; exact whatever its size."""
    most = float(np.abs(x).max(initial=0)) * n + float(np.abs(total).max(initial=0))
    if most * most * x.shape[1] < 1 << 62:
        off = x.astype(np.int64) * n - total.astype(np.int64)
        return (off * off).sum(axis=1).astype(str)
    whole = [int(t) for t in total]
    return np.array([str(sum((int(v) * n - t) ** 2 for v, t in zip(row, whole))) for row in x.tolist()], dtype=object)


def whitening_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding on the four leading components of the table."""
    found = whiten(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
    return found.withColumn("deviation", F.expr("try_cast(deviation AS bigint)"))
