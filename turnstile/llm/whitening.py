"""Whitened principal components of embeddings, by a block Jacobi-Davidson method.

Vectors are first put on an integer grid, where sums are exact and each distinct grid vector counts
once.  The covariance matrix is never formed: a product with it is a pass over the distinct
vectors, which are centred before they are multiplied.  All wanted components advance together, so
every pass serves a whole block of vectors.

Each step takes the best approximations within a small subspace (Rayleigh-Ritz), locks those whose
residual has reached double precision, and extends the subspace by corrections for the rest.  A
correction solves its equation, projected off the known directions, by a few steps of MINRES; all
corrections share the passes.  The driver holds only matrices of a vector's length by the size of
the subspace.

Rows whose vector is null, empty or holds null or non-finite entries are left out, and so are those
of another length than the commonest (the longer one if tied).  Directions without variance can't be
whitened and are no components, so a table with a single distinct vector has none.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile.llm.tables import pin

GRID, ORIGIN = 64, 1_000_000
BLOCK_ROWS = 4096
#: A residual this far below the largest eigenvalue is as small as doubles allow.
PRECISION = 1e-14
INNER_STEPS, MOST_ROUNDS = 8, 60

Product = Callable[[np.ndarray], np.ndarray]


class Components(NamedTuple):
    n: int                  # distinct vectors
    sums: np.ndarray        # of each dimension, exact
    values: np.ndarray      # eigenvalues, largest first
    vectors: np.ndarray     # unit eigenvectors, one a column
    trace: float
    identity_error: float   # of the whitened vectors' covariance


def gridded(vector: Column) -> Column:
    """Whole-number coordinates of a vector."""
    return F.transform(vector, lambda c: (F.floor(c.cast("double") * GRID) + ORIGIN).cast("long"))


def usable(table: DataFrame) -> DataFrame:
    """vec_id and grid vector ``x`` of the rows that count."""
    vector = F.col("embedding")
    whole = F.coalesce((F.size(vector) > 0) & F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < math.inf)), F.lit(False))
    rows = table.where(whole).select(F.col("vec_id").cast("long"), gridded(vector).alias("x"))
    commonest = rows.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return rows.where(F.size("x") == (commonest["length"] if commonest else 0))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """``x`` less the mean; the difference is taken in integers."""
    return (n * x - sums) / n


def covariance_product(distinct: DataFrame, n: int, sums: np.ndarray) -> Product:
    """A function that multiplies the covariance matrix of ``distinct`` with the columns of a matrix."""

    def product(block: np.ndarray) -> np.ndarray:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(block.shape)
            for batch in batches:
                for at in range(0, len(batch), BLOCK_ROWS):
                    rows = centred(_matrix(batch["x"].slice(at, BLOCK_ROWS)), n, sums)
                    total += rows.T @ (rows @ block)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "value"])

        parts = distinct.mapInArrow(run, "place long, value double").groupBy("place").agg(F.sum("value").alias("value")).toPandas()
        out = np.zeros(block.size)
        out[parts["place"]] = parts["value"]
        return out.reshape(block.shape) / n

    return product


def _orthonormal(block: np.ndarray, against: np.ndarray) -> np.ndarray:
    """An orthonormal base of what ``block`` adds to the orthonormal columns of ``against``."""
    for _ in range(2):
        block = block - against @ (against.T @ block)
        length = np.linalg.norm(block, axis=0)
        block = block[:, length > 0] / length[length > 0]
        left, size, _ = np.linalg.svd(block, full_matrices=False)
        block = left[:, size > 1e-8]
    return block


def corrections(product: Product, values: np.ndarray, known: np.ndarray, residuals: np.ndarray) -> np.ndarray:
    """For each approximate value, a few MINRES steps for its projected correction equation.

    The equation is (I - QQ')(A - value)(I - QQ') t = -residual with Q the ``known`` directions.  The
    recurrences run side by side, one column each, and share every product.
    """
    off = lambda block: block - known @ (known.T @ block)
    r = off(-residuals)
    beta = np.linalg.norm(r, axis=0)
    live = beta > 0
    safe = lambda x: np.where(x > 0, x, 1.0)
    v, before = r / safe(beta), np.zeros_like(r)
    step, older = np.zeros_like(r), np.zeros_like(r)
    t, left, last = np.zeros_like(r), beta.copy(), np.zeros(len(beta))
    cos, sin, cos_before, sin_before = np.ones_like(beta), np.zeros_like(beta), np.ones_like(beta), np.zeros_like(beta)
    for _ in range(INNER_STEPS):
        w = off(product(v) - v * values) - before * last
        alpha = (w * v).sum(axis=0)
        w = off(w - v * alpha)
        beta = np.linalg.norm(w, axis=0)
        # The new column of the tridiagonal matrix, turned by the last two rotations and by one of its own.
        far, near = sin_before * last, cos * cos_before * last + sin * alpha
        own = cos * alpha - sin * cos_before * last
        size = np.hypot(own, beta)
        live &= size > 0
        cos_before, sin_before = cos, sin
        cos, sin = np.where(live, own / safe(size), 1.0), np.where(live, beta / safe(size), 0.0)
        step, older = np.where(live, (v - near * step - far * older) / safe(size), 0.0), step
        t += cos * left * step
        left = -sin * left
        before, v, last = v, w / safe(beta), beta
        live &= beta > 0
    return t


def leading_pairs(product: Product, length: int, wanted: int, seed: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues, falling, and their unit eigenvectors."""
    wanted = min(wanted, length)
    locked, locked_values = np.zeros((length, 0)), np.zeros(0)
    base = _orthonormal(np.random.default_rng(seed).standard_normal((length, min(length, wanted + 4))), locked)
    image = product(base)
    best, stalled = math.inf, 0
    for _ in range(MOST_ROUNDS):
        small = base.T @ image
        values, inner = np.linalg.eigh((small + small.T) / 2)
        values, inner = values[::-1], inner[:, ::-1]
        left = wanted - locked.shape[1]
        ritz, images = base @ inner, image @ inner
        residuals = images[:, :left] - ritz[:, :left] * values[:left]
        residuals -= locked @ (locked.T @ residuals)
        error = np.linalg.norm(residuals, axis=0)
        scale = max([values[0], *locked_values])
        worst = error.max()
        best, stalled = (worst, 0) if worst < best / 2 else (best, stalled + 1)
        full = base.shape[1] + locked.shape[1] == length  # nothing is left to search
        done = (error <= PRECISION * scale) | full | ((stalled > 2) & (error <= 100 * PRECISION * scale))
        ready = int(np.argmin(done)) if not done.all() else left  # lock from the largest on
        locked, locked_values = np.hstack([locked, ritz[:, :ready]]), np.append(locked_values, values[:ready])
        if ready == left:
            break
        base, image = ritz[:, ready:], images[:, ready:]
        if base.shape[1] > 6 * wanted:  # start again from the best
            base, image = base[:, : 2 * wanted], image[:, : 2 * wanted]
        todo = slice(0, left - ready)
        more = corrections(product, values[ready:left], np.hstack([locked, base[:, todo]]), residuals[:, ready:])
        more = _orthonormal(more, np.hstack([locked, base]))
        if not more.shape[1]:
            more = _orthonormal(np.random.default_rng(seed + base.shape[1]).standard_normal((length, 1)), np.hstack([locked, base]))
        base, image = np.hstack([base, more]), np.hstack([image, product(more)])
    else:
        raise ArithmeticError("components did not converge")
    order = np.argsort(-locked_values, kind="stable")
    return locked_values[order], locked[:, order]


def fit(rows: DataFrame, wanted: int = 16) -> Components | None:
    """Principal components of the distinct vectors ``x`` of ``rows``; None for an empty table."""
    distinct = pin(rows.select("x").distinct())
    sums = distinct.select(F.posexplode("x").alias("i", "c")).groupBy("i").agg(F.sum("c").alias("sum"), F.count("*").alias("n")).orderBy("i").collect()
    if not sums:
        return None
    n, sums = sums[0]["n"], np.array([r["sum"] for r in sums], np.int64)
    product = covariance_product(distinct, n, sums)
    values, vectors = leading_pairs(product, len(sums), wanted)

    def squares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                yield pa.RecordBatch.from_arrays([pa.array([float((centred(_matrix(batch["x"]), n, sums) ** 2).sum())])], ["square"])

    trace = distinct.mapInArrow(squares, "square double").agg(F.sum("square")).first()[0] / n
    some = values > max(trace, 0.0) * 1e-12
    values, vectors = values[some], vectors[:, some]
    white = vectors / np.sqrt(values)
    error = float(np.abs(white.T @ product(white) - np.eye(len(values))).max()) if len(values) else 0.0
    return Components(n, sums, values, vectors, trace, error)


def whitened(table: DataFrame, wanted: int = 16) -> DataFrame:
    """vec_id, component, n, deviation, whitened, explained and identity_error for every row and component.

    ``deviation`` is exact; it is null where it exceeds a 64-bit integer.
    """
    rows = usable(table)
    model = fit(rows, wanted)
    columns = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if model is None:
        return table.sparkSession.createDataFrame([], columns)
    shared = table.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        k = len(m.values)
        for batch in batches:
            for at in range(0, len(batch), BLOCK_ROWS):
                part = batch.slice(at, BLOCK_ROWS)
                apart = m.n * _matrix(part["x"]) - m.sums
                size = (apart.astype(float) ** 2).sum(axis=1)
                deviation = pa.array((apart ** 2).sum(axis=1), mask=size >= 2.0 ** 63)
                row = pa.array(np.repeat(np.arange(len(part)), k))
                same = lambda value, kind: pa.array(np.full(len(part) * k, value, kind))
                yield pa.RecordBatch.from_arrays(
                    [part["vec_id"].take(row), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(part))), same(m.n, np.int64), deviation.take(row),
                     pa.array((apart / m.n @ m.vectors / np.sqrt(m.values)).ravel()), pa.array(np.tile(m.values / m.trace, len(part))),
                     same(m.identity_error, float)], ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(run, columns)
