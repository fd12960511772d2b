"""Vectors as short codes: every part becomes the number of its nearest codebook entry.

Codebooks are learned by Lloyd's rounds over all vectors. In every task, the parts of
some thousand vectors stand in a tree of boxes, and so do the entries. Both trees are
walked together: the bounds between two boxes rule out entries for all parts in a box at
once. A box with one entry left is assigned whole, with its stored sum; what stays
uncertain at the leaves is settled by exact distances between whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabmetrics.llm.text import add_columns, saved
from cabmetrics.llm.vectors import matrix, rounded, squared_distances, width

SCALE = 1024
PARTS = 4
ENTRIES = 256
ROUNDS = 4
LEAF_ROWS = 32


class BoxTree:
    """Rows sorted so that the boxes of every level halve those above."""

    def __init__(self, rows: np.ndarray, leaf: int):
        self.rows, self.order = rows, np.arange(len(rows))
        self.cuts, self.low, self.high = [], [], []
        self.depth = max(0, int(np.ceil(np.log2(len(rows) / leaf))))
        for level in range(self.depth + 1):
            cuts = len(rows) * np.arange((1 << level) + 1) // (1 << level)
            placed = rows[self.order]
            # Boxes of one row may split into that row and an empty box, which `nearest` leaves out.
            starts = cuts[:-1].clip(max=len(rows) - 1)
            low, high = np.minimum.reduceat(placed, starts), np.maximum.reduceat(placed, starts)
            self.cuts.append(cuts)
            self.low.append(low.astype(float))
            self.high.append(high.astype(float))
            if level < self.depth:
                box = np.repeat(np.arange(1 << level), np.diff(cuts))
                widest = (high - low).argmax(1)[box]
                self.order = self.order[np.lexsort((placed[np.arange(len(rows)), widest], box))]
        self.sums = np.vstack([np.zeros_like(rows[:1]), np.cumsum(rows[self.order], 0)])


def nearest(parts: BoxTree, entries: BoxTree) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest entry of every row, the lower of equally near ones; rows and their sum per entry."""
    codes = np.empty(len(parts.rows), np.int64)
    counts, sums = np.zeros(len(entries.rows), np.int64), np.zeros_like(entries.rows)
    a, b = np.zeros(1, np.int64), np.zeros(1, np.int64)
    for level in range(max(parts.depth, entries.depth) + 1):
        i, j = min(level, parts.depth), min(level, entries.depth)
        if level:
            if level <= parts.depth:
                a, b = np.concatenate([2 * a, 2 * a + 1]), np.tile(b, 2)
            if level <= entries.depth:
                a, b = np.tile(a, 2), np.concatenate([2 * b, 2 * b + 1])
                filled = np.diff(entries.cuts[level])[b] > 0
                a, b = a[filled], b[filled]
        over, under = parts.low[i][a] - entries.high[j][b], entries.low[j][b] - parts.high[i][a]
        least = (np.maximum(np.maximum(over, under), 0) ** 2).sum(1)
        most = (np.minimum(over, under) ** 2).sum(1)
        best = np.full(1 << i, np.inf)
        np.minimum.at(best, a, most)
        # The margin keeps equally near entries where doubles round.
        kept = least <= best[a] * (1 + 1e-12)
        a, b = a[kept], b[kept]
        if j == entries.depth:
            alone = np.bincount(a, minlength=1 << i)[a] == 1
            starts, ends = parts.cuts[i][a[alone]], parts.cuts[i][a[alone] + 1]
            entry = entries.order[entries.cuts[-1][b[alone]]]
            for start, end, code in zip(starts, ends, entry):
                codes[parts.order[start:end]] = code
            np.add.at(counts, entry, ends - starts)
            np.add.at(sums, entry, parts.sums[ends] - parts.sums[starts])
            a, b = a[~alone], b[~alone]
    single = entries.order[entries.cuts[-1][b]]
    order = np.lexsort((single, a))
    boxes, first = np.unique(a[order], return_index=True)
    for box, left in zip(boxes, np.split(single[order], first[1:])):
        rows = parts.order[parts.cuts[-1][box] : parts.cuts[-1][box + 1]]
        codes[rows] = left[squared_distances(parts.rows[rows], entries.rows[left]).argmin(1)]
        np.add.at(counts, codes[rows], 1)
        np.add.at(sums, codes[rows], parts.rows[rows])
    return codes, counts, sums


def first_codebooks(points: DataFrame, key: str, entries: int, dims: int) -> np.ndarray:
    """The parts of the vectors with the lowest keys: parts x entries x numbers."""
    rows = points.orderBy(key, "cells").limit(entries).select("cells").collect()
    return np.array([r.cells for r in rows], np.int64).reshape(len(rows), PARTS, dims // PARTS).swapaxes(0, 1)


def moved(points: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Every entry as the mean, rounded down, of the parts nearest to it; unused ones stay."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [BoxTree(book, 1) for book in codebooks]
        counts, sums = np.zeros(codebooks.shape[:2], np.int64), np.zeros_like(codebooks)
        for batch in batches:
            rows = matrix(batch.column(0))
            for k, part in enumerate(np.split(rows, PARTS, 1) if len(rows) else ()):
                _, more, added = nearest(BoxTree(part, LEAF_ROWS), trees[k])
                counts[k] += more
                sums[k] += added
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(part), pa.array(entry), pa.array(counts[part, entry]), pa.array(sums[part, entry].tolist(), pa.list_(pa.int64()))],
            names=["part", "entry", "n", "sums"],
        )

    parts = points.select("cells").mapInArrow(run, "part bigint, entry bigint, n bigint, sums array<bigint>")
    totals = F.array(*(F.sum(F.col("sums")[k]) for k in range(codebooks.shape[2])))
    after = codebooks.copy()
    for part, entry, n, sums in parts.groupBy("part", "entry").agg(F.sum("n"), totals).collect():
        after[part, entry] = np.array(sums) // n
    return after


def learn(points: DataFrame, key: str = "vec_id", entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks for ``points`` (see :func:`vectors.rounded`), after some rounds over all of them.

    Fewer vectors than ``entries`` give smaller codebooks. The vectors' length must
    divide into equal parts.
    """
    n, dims = width(points)
    if dims % PARTS:
        raise ValueError(f"vectors of {dims} numbers do not divide into {PARTS} parts")
    if not n:
        return np.zeros((PARTS, 0, 0), np.int64)
    codebooks = first_codebooks(points, key, entries, dims)
    for _ in range(rounds):
        codebooks = moved(points, codebooks)
    return codebooks


def encode(points: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """Add ``code``, two hex digits a part, and ``error``, the squared distance to what it stands for."""

    def make():
        trees = [BoxTree(book, 1) for book in codebooks if len(book)]

        def work(lists: pa.Array) -> list[pa.Array]:
            rows = matrix(lists)
            parts = np.split(rows, PARTS, 1)
            codes = np.array([nearest(BoxTree(part, LEAF_ROWS), tree)[0] for part, tree in zip(parts, trees)])
            apart = rows - np.concatenate([book[code] for book, code in zip(codebooks, codes)], 1)
            text = codes.T.astype(np.uint8).tobytes().hex()
            return [
                pa.array([text[k : k + 2 * PARTS] for k in range(0, len(text), 2 * PARTS)], pa.string()),
                pa.array((apart * apart).sum(1)),
            ]

        return work

    return add_columns(points, ["cells"], "code string, error bigint", make)


def compress(vectors: DataFrame, vector: str = "embedding", key: str = "vec_id") -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors beside their other columns, and the codebooks.

    Rows whose vector is null, empty or holds a null or non-finite number are dropped;
    repeated rows stay and count each time. Columns named ``cells``, ``code`` or ``error``
    are replaced.
    """
    points = saved(rounded(vectors, vector, SCALE).drop(vector))
    codebooks = learn(points, key)
    return encode(points, codebooks).drop("cells"), codebooks
