"""Exact search for the largest inner products, by distances to pivots.

Every vector is keyed by its nearest pivot and its distance from it, and vectors of
neighbouring keys share a bucket. A question is first put to its own bucket, which gives
a score to beat. By the triangle inequality, no vector of an annulus (one pivot, a range
of distances) can lie nearer than the gap between the question's distance and that range;
with the longest vector in it, this bounds every score. Only buckets that can still beat
or equal the score are asked next, nearest annuli first, until no bound reaches it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cabmetrics.llm.text import add_columns, saved
from cabmetrics.llm.vectors import matrix, products, rounded, squared_distances, width

SCALE = 256
PIVOTS = 32
#: Vectors that pivots are chosen from. Results are exact whatever the pivots.
SAMPLE_ROWS = 2048
BUCKET_ROWS = 1 << 15
ANNULUS_ROWS = 1 << 10
#: Questions that meet a bucket in one task, and those scored at once.
SHARE_ROWS = 1 << 14
BLOCK_ROWS = 1 << 11
FOUND = "question bigint, id bigint, score bigint"
#: Below every score; its negative still fits 64 bits.
NONE = -(1 << 62)


def choose_pivots(points: DataFrame) -> np.ndarray:
    """Vectors far from each other, out of a fixed-size sample by a hash of their ids."""
    rows = points.orderBy(F.xxhash64("id"), "id", "cells").limit(SAMPLE_ROWS).select("cells").collect()
    sample = np.array([r.cells for r in rows], np.int64)
    chosen, apart = [0], squared_distances(sample, sample[:1])[:, 0]
    while len(chosen) < PIVOTS and apart.max() > 0:
        chosen.append(int(apart.argmax()))
        apart = np.minimum(apart, squared_distances(sample, sample[chosen[-1:]])[:, 0])
    return sample[chosen]


def distances(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(squared_distances(rows, pivots).astype(float))


def index(points: DataFrame, pivots: np.ndarray, rows: int) -> DataFrame:
    """``points`` with ``pivot``, ``apart``, the squared ``length`` and ``bucket``, stored by key."""

    def work(lists: pa.Array) -> list[pa.Array]:
        cells = matrix(lists)
        apart = distances(cells, pivots)
        squares = (cells.astype(float) ** 2).sum(1)
        return [pa.array(apart.argmin(1).astype(np.int32)), pa.array(apart.min(1)), pa.array(squares)]

    keyed = add_columns(points, ["cells"], "pivot int, apart double, length double", lambda: work)
    dealt = keyed.repartitionByRange(-(-rows // BUCKET_ROWS), "pivot", "apart", "id")
    return saved(dealt.withColumn("bucket", F.spark_partition_id()))


def bounds(rows: np.ndarray, pivots: np.ndarray, annuli: np.ndarray) -> np.ndarray:
    """No score of a row (down) within an annulus (across: pivot, near, far, length) is higher."""
    apart = distances(rows, pivots)[:, annuli[:, 0].astype(int)]
    gap = np.maximum(np.maximum(annuli[:, 1] - apart, apart - annuli[:, 2]), 0)
    ends = (rows.astype(float) ** 2).sum(1)[:, None] + annuli[:, 3]
    # The margin outweighs what doubles round.
    return (ends - gap**2 + 1e-9 * (ends + apart**2) + 1) / 2


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k highest scores of every row and their ids, the lower id first among equal scores."""
    order = np.lexsort((ids, -scores))[:, :k]
    return np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


def search_bucket(asked: pa.Table, rows: pa.Table, pivots: np.ndarray, k: int) -> pa.Table:
    """The k best rows of a bucket for every question, without those under its score to beat."""
    found = [[np.zeros(0, np.int64)] for _ in range(3)]
    if len(asked) and len(rows):
        rows = rows.sort_by([("pivot", "ascending"), ("apart", "ascending")])
        pivot, apart, length, ids = (rows.column(c).to_numpy() for c in ("pivot", "apart", "length", "id"))
        cells = matrix(rows.column("cells").combine_chunks())
        cuts = np.union1d(np.arange(0, len(rows) + ANNULUS_ROWS, ANNULUS_ROWS).clip(max=len(rows)), np.flatnonzero(np.diff(pivot)) + 1)
        annuli = np.array([(pivot[a], apart[a], apart[b - 1], length[a:b].max()) for a, b in zip(cuts, cuts[1:])])
        # Within an annulus, the lower id stands first.
        order = np.lexsort((ids, np.repeat(np.arange(len(annuli)), np.diff(cuts))))
        ids, cells = ids[order], cells[order]
    for at in range(0, len(asked) if len(rows) else 0, BLOCK_ROWS):
        block = asked.slice(at, BLOCK_ROWS)
        own, beat = block.column("id").to_numpy(), block.column("beat").to_numpy()
        questions = matrix(block.column("cells").combine_chunks())
        reach, bar = bounds(questions, pivots, annuli), beat.astype(float)
        top, top_ids = (np.full((len(own), k), NONE) for _ in range(2))
        for a in np.argsort(-reach.max(0)):
            left = np.flatnonzero(reach[:, a] >= bar)
            if not len(left):
                continue
            near = ids[cuts[a] : cuts[a + 1]]
            scores = products(questions[left], cells[cuts[a] : cuts[a + 1]])
            ranked = scores * len(near) - np.arange(len(near))
            itself = own[left, None] == near
            scores[itself], ranked[itself] = NONE, ranked.min() - 1
            picked = np.argpartition(ranked, max(len(near) - k, 0), 1)[:, -k:]
            scores = np.take_along_axis(scores, picked, 1).astype(np.int64)
            top[left], top_ids[left] = best(np.hstack([top[left], scores]), np.hstack([top_ids[left], near[picked]]), k)
            bar = np.maximum(bar, top[:, -1])
        row, place = np.nonzero((top > NONE) & (top >= beat[:, None]))
        for column, values in zip(found, (own[row], top_ids[row, place], top[row, place])):
            column.append(values)
    return pa.table([np.concatenate(column) for column in found], names=["question", "id", "score"])


def ask(questions: DataFrame, points: DataFrame, pivots: np.ndarray, k: int, shares: int) -> DataFrame:
    """Put every question to its ``bucket``; so many shares of the questions each meet a copy of it."""
    share = F.pmod(F.xxhash64("id"), F.lit(shares)).cast("int")
    asked = questions.select("id", "cells", "beat", "bucket", share.alias("share"))
    met = points.select("id", "cells", "pivot", "apart", "length", "bucket", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))).alias("share"))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        return search_bucket(left, right, pivots, k)

    return asked.groupBy("bucket", "share").cogroup(met.groupBy("bucket", "share")).applyInArrow(search, FOUND)


def other_buckets(questions: DataFrame, points: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Every question beside the other buckets that may hold a score it has to beat or equal."""
    rings = points.groupBy("bucket", "pivot").agg(F.min("apart"), F.max("apart"), F.max("length")).orderBy("bucket", "pivot").collect()
    annuli, buckets = np.array([tuple(r)[1:] for r in rings], float), np.array([r.bucket for r in rings], np.int32)

    def work(cells: pa.Array, beat: pa.Array, own: pa.Array) -> list[pa.Array]:
        own, beat = own.to_numpy(), beat.to_numpy()
        open_ = bounds(matrix(cells), pivots, annuli) >= beat[:, None].astype(float)
        return [pa.array([np.setdiff1d(buckets[o], [b]) for o, b in zip(open_, own)], pa.list_(pa.int32()))]

    listed = add_columns(questions, ["cells", "beat", "bucket"], "others array<int>", lambda: work)
    return listed.withColumn("bucket", F.explode("others"))


def search(vectors: DataFrame, asked: Column, k: int = 5, vector: str = "embedding", key: str = "vec_id") -> DataFrame:
    """The k rows with the highest inner products with every row that ``asked`` picks.

    Returns ``question``, ``rank`` from 1, ``id`` and ``score``, the lower id first among
    equal scores, and fewer ranks if there are fewer other rows. Rows with the question's
    own id never answer it. Rows whose vector is null, empty or holds a null or non-finite
    number take no part; nor do rows without an id. Other columns do not matter.
    """
    chosen = vectors.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("id"), asked.alias("asked"), F.col(vector).alias("vector"))
    points = saved(rounded(chosen, "vector", SCALE).drop("vector"))
    rows, _ = width(points)
    if not rows:
        return vectors.sparkSession.createDataFrame([], "question bigint, rank int, id bigint, score bigint")
    pivots = choose_pivots(points)
    points = index(points, pivots, rows)
    questions = points.where("asked").drop("asked")
    shares = max(1, -(-questions.count() // SHARE_ROWS))
    first = saved(ask(questions.withColumn("beat", F.lit(NONE)), points, pivots, k, shares))
    beat = first.groupBy("question").agg(F.when(F.count("*") == k, F.min("score")).alias("least"))
    known = questions.join(beat.withColumnRenamed("question", "id"), "id", "left").withColumn("beat", F.coalesce("least", F.lit(NONE)))
    found = first.union(ask(other_buckets(known.drop("least"), points, pivots), points, pivots, k, shares))
    rank = F.row_number().over(W.partitionBy("question").orderBy(F.desc("score"), "id"))
    return found.select("question", rank.alias("rank"), "id", "score").where(F.col("rank") <= k)
