"""Whitening of vectors through the exact characteristic polynomial of their scatter.

Spark sums the products of all distinct vectors as whole numbers. The tasks of a
second job each reduce that matrix to Hessenberg form modulo some primes and give
the polynomial's coefficients there; Chinese remaindering joins them into the exact
ones. All roots of a symmetric matrix are real, so Descartes' rule of signs counts
those above any number exactly, and halving intervals isolates and refines them.
Inverse iteration in long decimals then finds the direction that belongs to each root.
"""

from __future__ import annotations

import math
import random
from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal, localcontext
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabmetrics.llm.text import add_columns, saved
from cabmetrics.llm.vectors import matrix, products, rounded, size, width

SCALE = 64
#: Bits after the binary point to which roots are found.
ROOT_BITS = 128
PRIME_BITS = 31


@dataclass(frozen=True)
class Whitening:
    """Directions of the largest variances and what is needed to apply them."""

    n: int
    sums: list[int]
    variances: list[float]
    explained: list[float]
    directions: np.ndarray
    identity_error: float = 0.0


def moments(points: DataFrame, dims: int) -> tuple[list[int], list[list[int]]]:
    """Exact sums of the ``cells`` and of all their products."""
    upper = np.triu_indices(dims + 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dims + 1, dims + 1), object)
        for batch in batches:
            rows = matrix(batch.column(0))
            rows = np.column_stack([np.ones(len(rows), np.int64), rows])
            total = total + products(rows.T, rows.T)
        numbers = pa.array([Decimal(int(x)) for x in total[upper]], pa.decimal128(38, 0))
        yield pa.RecordBatch.from_arrays([pa.array(range(len(numbers)), pa.int32()), numbers], names=["at", "value"])

    parts = points.select("cells").mapInArrow(run, "at int, value decimal(38,0)")
    full = np.zeros((dims + 1, dims + 1), object)
    for at, value in parts.groupBy("at").agg(F.sum("value")).collect():
        i, j = upper[0][at], upper[1][at]
        full[i, j] = full[j, i] = int(value)
    return full[0, 1:].tolist(), full[1:, 1:].tolist()


def primes(count: int) -> list[int]:
    """The largest primes under 2 to the power of 31."""
    top = 1 << PRIME_BITS
    span = 64 * count + 1024
    divisors = np.ones(math.isqrt(top) + 1, bool)
    divisors[:2] = False
    for k in range(2, math.isqrt(len(divisors)) + 1):
        divisors[k * k :: k] = False
    left = np.ones(span, bool)
    for k in np.flatnonzero(divisors):
        left[(top - 1) % k :: k] = False
    return [top - 1 - int(k) for k in np.flatnonzero(left)[:count]]


def residue_polynomial(square: np.ndarray, p: int) -> np.ndarray:
    """Coefficients of det(x - square) modulo a prime, lowest first, through Hessenberg form."""
    h, dims = square.copy(), len(square)
    for k in range(dims - 2):
        filled = np.flatnonzero(h[k + 1 :, k])
        if not len(filled):
            continue
        swap = [k + 1, k + 1 + filled[0]]
        h[swap] = h[swap[::-1]]
        h[:, swap] = h[:, swap[::-1]]
        factors = h[k + 2 :, k] * pow(int(h[k + 1, k]), -1, p) % p
        h[k + 2 :] = (h[k + 2 :] - factors[:, None] * h[k + 1] % p) % p
        h[:, k + 1] = (h[:, k + 1] + (h[:, k + 2 :] * factors % p).sum(1)) % p
    found = np.zeros((dims + 1, dims + 1), np.int64)
    found[0, 0] = 1
    chain = np.ones(dims, np.int64)
    for k in range(dims):
        if k:
            chain[:k] = chain[:k] * h[k, k - 1] % p
        weights = h[: k + 1, k] * chain[: k + 1] % p
        found[k + 1, 1:] = found[k, :-1]
        found[k + 1] = (found[k + 1] - (weights[:, None] * found[: k + 1] % p).sum(0)) % p
    return found[dims]


def characteristic_polynomial(spark: SparkSession, square: list[list[int]]) -> list[int]:
    """Exact coefficients, lowest first, for a symmetric matrix without negative roots."""
    dims, trace = len(square), sum(square[k][k] for k in range(len(square)))
    # No coefficient exceeds (1 + mean root) ** dims; one bit more holds the sign.
    need = math.ceil(dims * math.log2(trace // dims + 2)) + 2
    moduli = primes(need // (PRIME_BITS - 1) + 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in batch.column(0).to_pylist():
                p = moduli[k]
                found = residue_polynomial(np.array([[x % p for x in row] for row in square], np.int64), p)
                yield pa.RecordBatch.from_arrays([pa.array([p]), pa.array([found.tolist()])], names=["p", "found"])

    residues = spark.range(len(moduli)).mapInArrow(run, "p bigint, found array<bigint>").collect()
    whole = math.prod(moduli)
    shares = [whole // r.p * pow(whole // r.p, -1, r.p) for r in residues]
    sums = (sum(share * r.found[k] for share, r in zip(shares, residues)) % whole for k in range(dims + 1))
    return [x - whole if x > whole // 2 else x for x in sums]


def largest_roots(polynomial: list[int], count: int, bits: int = ROOT_BITS) -> list[int]:
    """The largest positive roots times 2 ** bits, rounded up, falling; all roots must be real."""
    degree = len(polynomial) - 1
    scaled = [c << bits * (degree - k) for k, c in enumerate(polynomial)]

    def above(x: int) -> int:
        """Number of roots above ``x``: changes of sign in the polynomial moved by ``x``."""
        moved = scaled[::-1]
        for end in range(degree, 0, -1):
            for k in range(1, end + 1):
                moved[k] += x * moved[k - 1]
        signs = [c > 0 for c in moved if c]
        return sum(a != b for a, b in zip(signs, signs[1:]))

    def value(x: int) -> int:
        total = 0
        for c in reversed(scaled):
            total = total * x + c
        return total

    seen, roots = {0: above(0), max(-scaled[-2], 0): 0}, []
    for k in range(min(count, seen[0])):
        low, high = max(x for x, n in seen.items() if n > k), min(x for x, n in seen.items() if n <= k)
        while high - low > 1 and seen[low] - seen[high] > 1:
            middle = (low + high) // 2
            seen[middle] = above(middle)
            low, high = (middle, high) if seen[middle] > k else (low, middle)
        while high - low > 1:
            middle = (low + high) // 2
            # Past an even number of roots, counted from the top, the value is positive.
            at = value(middle)
            low, high = (low, middle) if at == 0 or (at > 0) == (k % 2 == 0) else (middle, high)
        roots.append(high)
    return roots


def null_vectors(square: list[list[int]], root: int, count: int, bits: int = ROOT_BITS) -> np.ndarray:
    """Unit vectors, at right angles, that ``square`` multiplies by root / 2 ** bits."""
    dims, draw = len(square), random.Random(1)
    with localcontext() as context:
        context.prec = len(str(root)) + 40
        left = np.array([[Decimal((x << bits) - root * (i == j)) for j, x in enumerate(row)] for i, row in enumerate(square)], object)
        order = np.arange(dims)
        for k in range(dims):
            best = k + int(np.argmax(np.abs(left[k:, k])))
            left[[k, best]], order[[k, best]] = left[[best, k]], order[[best, k]]
            left[k, k] = left[k, k] or Decimal(1)
            left[k + 1 :, k] /= left[k, k]
            left[k + 1 :, k + 1 :] -= np.multiply.outer(left[k + 1 :, k], left[k, k + 1 :])
        found = []
        for _ in range(count):
            x = np.array([Decimal(draw.randint(1, 1 << 30)) for _ in range(dims)], object)
            for _ in range(3):
                x = x[order]
                for k in range(1, dims):
                    x[k] -= left[k, :k] @ x[:k]
                for k in reversed(range(dims)):
                    x[k] = (x[k] - left[k, k + 1 :] @ x[k + 1 :]) / left[k, k]
                for other in found:
                    x = x - other * (x @ other)
                x = x / (x @ x).sqrt()
            found.append(x if x[np.argmax(np.abs(x))] > 0 else -x)
        return np.array(found).astype(float)


def directions(spark: SparkSession, square: list[list[int]], roots: list[int]) -> np.ndarray:
    """The direction of every root, one row each; equal roots are solved together."""
    groups = [(root, len(list(same))) for root, same in groupby(roots)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in batch.column(0).to_pylist():
                found = null_vectors(square, *groups[k]).tolist()
                yield pa.RecordBatch.from_arrays([pa.array([k] * len(found)), pa.array(found)], names=["k", "found"])

    rows = spark.range(len(groups)).mapInArrow(run, "k bigint, found array<double>").collect()
    return np.array([r.found for r in sorted(rows, key=lambda r: r.k)])


def fit(vectors: DataFrame, vector: str = "embedding", components: int = 16) -> Whitening | None:
    """Directions of the largest variances of the distinct rounded vectors.

    Repeated vectors count once. Directions without any variance are left out, so
    there may be fewer than ``components``; None if no vector takes part.
    """
    spark = vectors.sparkSession
    points = saved(rounded(vectors, vector, SCALE).select("cells").distinct())
    n, dims = width(points)
    if not n:
        return None
    sums, squares = moments(points, dims)
    scatter = [[n * squares[i][j] - sums[i] * sums[j] for j in range(dims)] for i in range(dims)]
    trace = sum(scatter[k][k] for k in range(dims))
    roots = largest_roots(characteristic_polynomial(spark, scatter), components) if trace else []
    found = Whitening(
        n, sums, [root / (n * n << ROOT_BITS) for root in roots], [root / (trace << ROOT_BITS) for root in roots],
        directions(spark, scatter, roots) if roots else np.zeros((0, dims)),
    )
    return Whitening(**{**vars(found), "identity_error": identity_error(points, found)})


def project(cells: np.ndarray, model: Whitening) -> np.ndarray:
    """Centred rows along every direction, in units of its deviation."""
    centred = cells - np.array([s / model.n for s in model.sums])
    return centred @ model.directions.T / np.sqrt(model.variances)


def identity_error(points: DataFrame, model: Whitening) -> float:
    """Largest difference between the covariance of the whitened ``points`` and the identity."""
    kept = len(model.variances)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((kept, kept))
        for batch in batches:
            rows = project(matrix(batch.column(0)), model)
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(range(kept * kept), pa.int32()), pa.array(total.ravel())], names=["at", "value"])

    parts = points.select("cells").mapInArrow(run, "at int, value double").groupBy("at").agg(F.sum("value")).collect()
    return max((abs(value / model.n - (at % (kept + 1) == 0)) for at, value in parts), default=0.0)


def whiten(vectors: DataFrame, model: Whitening | None, vector: str = "embedding") -> DataFrame:
    """Add ``whitened``, the vector along every direction, and ``deviation``.

    ``deviation`` is the exact squared distance to the mean, times the squared number of
    fitted vectors. Rows whose vector is null, empty or holds a null or non-finite number
    are dropped; repeated rows stay. Columns named ``cells``, ``whitened`` or
    ``deviation`` are replaced.
    """
    points = rounded(vectors, vector, SCALE)

    def work(lists: pa.Array) -> list[pa.Array]:
        rows = matrix(lists)
        n, sums = model.n, np.array(model.sums, object)
        if (n * size(rows) + size(sums)) ** 2 * len(sums) < 1 << 63:
            sums = sums.astype(np.int64)
        apart = rows * n - sums
        return [
            pa.array([Decimal(int(x)) for x in (apart * apart).sum(1)], pa.decimal128(38, 0)),
            pa.array(list(project(rows, model)), pa.list_(pa.float64())),
        ]

    return add_columns(points, ["cells"], "deviation decimal(38,0), whitened array<double>", lambda: work).drop("cells")
