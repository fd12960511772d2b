"""Vectors as whole numbers: rounding down, exact products, Arrow lists as NumPy rows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Doubles hold every whole number below this one.
EXACT = 1 << 53


def rounded(vectors: DataFrame, vector: str, scale: int) -> DataFrame:
    """Rows whose ``vector`` holds finite numbers only, with ``cells``: each as floor(scale * x).

    Rows with a null vector, a null or non-finite number, or no number at all take no part.
    All other columns pass through, except one named ``cells``, which is replaced.
    """
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    cells = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    return vectors.where(F.coalesce(finite & (F.size(vector) > 0), F.lit(False))).withColumn("cells", cells)


def width(points: DataFrame) -> tuple[int, int]:
    """Number of rows and the one length of their ``cells``; other lengths raise an error."""
    found = points.agg(F.count("*").alias("n"), F.min(F.size("cells")).alias("low"), F.max(F.size("cells")).alias("high")).first()
    if found.low != found.high:
        raise ValueError(f"vectors of {found.low} to {found.high} numbers have no common space")
    return found.n, found.low or 0


def matrix(lists: pa.Array) -> np.ndarray:
    """Equally long lists as the rows of one array."""
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def size(numbers: np.ndarray) -> int:
    """The largest absolute value."""
    return max(int(numbers.max()), -int(numbers.min())) if numbers.size else 0


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows of ``a`` and ``b``.

    Doubles are used where no sum can reach what they round, else Python's integers.
    """
    if size(a) * size(b) * a.shape[1] < EXACT:
        return (a.astype(float) @ b.astype(float).T).astype(np.int64)
    return a.astype(object) @ b.astype(object).T


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances between the rows of ``a`` and ``b``."""
    if (size(a) + size(b)) ** 2 * a.shape[1] >= EXACT:
        a, b = a.astype(object), b.astype(object)
    return (a * a).sum(1)[:, None] - 2 * products(a, b) + (b * b).sum(1)
