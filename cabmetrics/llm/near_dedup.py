"""Near-duplicate classes by ProbMinHash signatures, banding and verification.

Every shingle of five words starts a Poisson process whose rate is the
shingle's weight in its text; each arrival falls into a random register, and a
register keeps its earliest one. Two texts agree in a register with the
probability Jaccard similarity of their weighted shingles. Arrivals later than
the latest register of a text change nothing, so each process ends early.
Registers are grouped into bands, and texts that agree in a whole band are
candidates. Candidates whose shingle sets have a Jaccard similarity of at least
the threshold are linked, and linked texts form a class. Each band's texts are
first compared with two leaders, which joins most of a large group; then all
candidates that are still in different classes are compared, block by block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabmetrics.llm.text import add_columns, mix, range_hashes, saved, text_blocks, windows, words

SHINGLE = 5
BANDS, ROWS = 20, 4
#: About so many texts and shingles of a band are compared with each other at once.
SLOT_TEXTS, SLOT_SHINGLES = 500, 1_000_000
_STEP = np.uint64(0xD1B54A32D192ED03)


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows, hashes and counts of the distinct shingles; fewer than five words are one shingle."""
    found = []
    for row, data, offsets in text_blocks(texts):
        _, _, rows, hashes = words(data, offsets)
        first, shingle = windows(rows, hashes, SHINGLE)
        counts = np.bincount(rows, minlength=len(offsets) - 1)
        short = np.flatnonzero((counts > 0) & (counts < SHINGLE))
        begins = np.cumsum(counts) - counts
        at = np.concatenate((rows[first], short))
        values = np.concatenate((shingle, range_hashes(hashes, begins[short], begins[short] + counts[short])))
        order = np.lexsort((values, at))
        at, values = at[order], values[order]
        new = np.flatnonzero(np.concatenate(([True], (at[1:] != at[:-1]) | (values[1:] != values[:-1])))[: len(at)])
        found.append((at[new] + row, values[new], np.diff(np.append(new, len(at)))))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, int),) * 3


def signatures(rows: np.ndarray, hashes: np.ndarray, weights: np.ndarray, n: int, size: int) -> np.ndarray:
    """Registers of ``n`` texts: the shingle that arrived first in each of ``size`` registers."""
    times, holders = np.full(n * size, np.inf), np.zeros(n * size, np.uint64)
    now, turn = np.zeros(len(rows)), 0
    while len(rows):
        turn = (turn + int(_STEP)) % (1 << 64)
        x = mix(hashes + np.uint64(turn))
        now = now - np.log(((x >> np.uint64(11)) + np.uint64(1)) * 2.0**-53) / weights
        at = rows * size + (mix(x) % np.uint64(size)).astype(np.int64)
        np.minimum.at(times, at, now)
        won = times[at] == now
        holders[at[won]] = hashes[won]
        live = now < times.reshape(n, size).max(axis=1)[rows]
        rows, hashes, weights, now = rows[live], hashes[live], weights[live], now[live]
    return holders.reshape(n, size)


def _band_keys(texts: pa.Array) -> list[pa.Array]:
    """The band keys of each text, none for a text without words, and its number of distinct shingles."""
    rows, hashes, counts = shingles(texts)
    kept, dense = np.unique(rows, return_inverse=True)
    keys = np.zeros((len(kept), BANDS), np.uint64)
    for a in range(0, len(kept), 1000):
        part = slice(*np.searchsorted(dense, (a, a + 1000)))
        n = min(1000, len(kept) - a)
        found = signatures(dense[part] - a, hashes[part], 1 + np.log(counts[part]), n, BANDS * ROWS)
        for band in range(BANDS):
            key = np.full(n, band, np.uint64)
            for register in range(ROWS):
                key = mix(key * _STEP + found[:, band * ROWS + register])
            keys[a : a + n, band] = key
    has = np.bincount(kept, minlength=len(texts)) if len(kept) else np.zeros(len(texts), int)
    offsets = np.append(0, np.cumsum(has * BANDS))
    sizes = pa.array(np.bincount(rows, minlength=len(texts)), pa.int64())
    return [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(keys.ravel().view(np.int64))), sizes]


def _jaccard(left: pa.Array, right: pa.Array) -> list[pa.Array]:
    """Jaccard similarity of the shingle sets of two texts per row."""
    (a, x, _), (b, y, _) = shingles(left), shingles(right)
    rows, hashes = np.concatenate((a, b)), np.concatenate((x, y))
    order = np.lexsort((hashes, rows))
    both = (rows[order][1:] == rows[order][:-1]) & (hashes[order][1:] == hashes[order][:-1])
    common = np.bincount(rows[order][1:][both], minlength=len(left))
    total = np.bincount(rows, minlength=len(left)) - common
    return [pa.array(common / np.maximum(total, 1))]


def connected(edges: DataFrame) -> DataFrame:
    """Each node of the edges ``(a, b)`` with the least node of its component, ``(node, least)``.

    Alternates large-star and small-star steps, which hang nodes under ever
    smaller ones, until the edges stay the same.
    """
    def state(frame: DataFrame) -> tuple:
        return tuple(frame.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())

    now = saved(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct())
    before, after = None, state(now)
    while before != after:
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        now = saved(small.union(least).distinct())
        before, after = after, state(now)
    return now.select(F.col("a").alias("node"), F.col("b").alias("least")).union(now.select("b", "b").distinct())


def _links(table: pa.Table, threshold: float) -> pa.Table:
    """Pairs of similar texts that join the classes of one block; slots that have met before are not compared within."""
    rows, hashes, _ = shingles(table["text"].combine_chunks())
    sizes = np.bincount(rows, minlength=len(table))
    edges = np.append(0, np.cumsum(sizes))
    values, shingle = np.unique(hashes, return_inverse=True)
    label = table["class"].combine_chunks().dictionary_encode().indices.to_numpy().copy()
    slot, met = table["slot"].to_numpy(), table["step"][0].as_py() > 0
    held, one, other = np.zeros(len(values), bool), [], []
    for k in range(len(table) - 1):
        later = slice(k + 1, None)
        open_ = (label[later] != label[k]) & (np.minimum(sizes[later], sizes[k]) >= threshold * np.maximum(sizes[later], sizes[k]))
        if met:
            open_ &= slot[later] != slot[k]
        if not open_.any():
            continue
        mine = shingle[edges[k] : edges[k + 1]]
        held[mine] = True
        common = np.diff(np.append(0, np.cumsum(held[shingle[edges[k + 1] :]]))[edges[later] - edges[k + 1]])
        held[mine] = False
        similar = np.flatnonzero(open_ & (common / np.maximum(sizes[later] + sizes[k] - common, 1) >= threshold)) + k + 1
        joined, at = np.unique(label[similar], return_index=True)
        one += [k] * len(at)
        other += similar[at].tolist()
        label[np.isin(label, joined)] = label[k]
    ids = table["id"].combine_chunks()
    return pa.table({"a": ids.take(pa.array(one, pa.int64())), "b": ids.take(pa.array(other, pa.int64()))})


def _join_separate(texts: DataFrame, members: DataFrame, least: DataFrame, threshold: float) -> DataFrame:
    """Join the classes ``least`` by all similar pairs of ``members`` of one band.

    ``texts`` holds at least the texts of all members.
    A band's texts are dealt into slots of bounded size. Each slot is compared
    within itself, then with the slots 1, 2 to 3, 4 to 7 and so on places further,
    around to all of them. Bands whose texts are all in one class drop out in between.
    """
    slots = F.ceil(F.greatest(F.col("n") / SLOT_TEXTS, F.col("shingles") / SLOT_SHINGLES))
    members = saved(members.select("band", "id", slots.alias("slots"), F.pmod(F.xxhash64("id", "band"), slots).alias("slot")))
    kind = members.schema["id"].dataType.simpleString()
    farthest = (members.agg(F.max("slots")).first()[0] or 0) // 2
    first, last = 0, 0
    while first <= farthest:
        labelled = saved(
            members.where(F.floor(F.col("slots") / 2) >= first).join(least.withColumnRenamed("node", "id"), "id", "left")
            .withColumn("class", F.coalesce("least", "id")).drop("least")
        )
        several = labelled.groupBy("band").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low <> high")
        steps = labelled.join(several.select("band"), "band").withColumn(
            "step", F.explode(F.sequence(F.lit(first), F.least(F.lit(last), F.floor(F.col("slots") / 2))))
        )
        # A block is a slot and the one that many steps further.
        dealt = steps.withColumn("block", F.explode(F.array_distinct(F.array("slot", F.pmod(F.col("slot") - F.col("step"), "slots")))))
        blocks = dealt.join(texts, "id").groupBy("band", "step", "block")
        links = saved(blocks.applyInArrow(lambda table: _links(table, threshold), f"a {kind}, b {kind}"))
        if not links.isEmpty():
            least = connected(links.union(least.select("node", "least")))
        first, last = last + 1, 2 * last + 1
    return least


def classes(docs: DataFrame, key: str = "doc_id", text: str = "text", threshold: float = 0.8, broadcast_keys: int = 4_000_000) -> DataFrame:
    """One row ``(key, class_id)`` per document; a class is named by its least key.

    Exact copies are one text from the start. Every other text is compared with
    the two leaders of each band it shares, which joins most of a large group at a
    few comparisons per text. Candidates that are still in different classes are
    then all compared. Texts without words, null and empty
    ones included, are classes of their own. The keys of the texts to compare are
    broadcast if there are at most ``broadcast_keys``, and shuffled otherwise. Keys must be unique and not null.
    """
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"), F.unhex(F.md5(text)).alias("content"))
    banded = add_columns(rows, ["text"], "bands array<bigint>, size bigint", lambda: _band_keys)
    banded = saved(banded.select("id", F.when(F.size("bands") > 0, F.col("content")).alias("content"), "bands", "size"))
    texts = banded.where("content is not null").groupBy("content").agg(F.min("id").alias("id"))
    first = banded.join(texts.select("id"), "id", "left_semi")
    bands = first.select("id", "size", F.explode("bands").alias("band"))
    leaders = saved(bands.groupBy("band").agg(
        F.min_by("id", F.xxhash64("id")).alias("one"), F.max_by("id", F.xxhash64("id")).alias("other"),
        F.count("*").alias("n"), F.sum("size").alias("shingles"),
    ).where("n > 1"))
    pairs = saved(
        bands.join(leaders.select("band", F.explode(F.array("one", "other")).alias("leader")), "band")
        .where("id <> leader").select(F.greatest("id", "leader").alias("a"), F.least("id", "leader").alias("b")).distinct()
    )
    needed = saved(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct())
    if needed.count() <= broadcast_keys:
        needed = F.broadcast(needed)
    compared = saved(rows.select("id", "text").join(needed, "id"))
    sides = (
        pairs.join(compared.select(F.col("id").alias("a"), F.col("text").alias("left")), "a")
        .join(compared.select(F.col("id").alias("b"), F.col("text").alias("right")), "b")
    )
    similar = add_columns(sides, ["left", "right"], "similarity double", lambda: _jaccard).where(F.col("similarity") >= threshold)
    least = connected(similar.select("a", "b"))
    others = bands.join(leaders.where("n > 3"), "band").where("id <> one AND id <> other")  # leaders have met their whole band
    least = _join_separate(compared, others, least, threshold)
    named = texts.join(least, texts["id"] == least["node"], "left").select("content", F.coalesce("least", "id").alias("class_id"))
    return banded.select("id", "content").join(named, "content", "left").select(
        F.col("id").alias(key), F.coalesce("class_id", "id").alias("class_id")
    )


def keep_one(docs: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """One document of every class, the one with the least key; all columns stay.

    Repeated rows of one key and text count once. Different texts under one key
    all stay if that key stays. Rows without a key stay, exact copies among them
    once.
    """
    kept = saved(
        classes(docs, key, text, **options).where(F.col(key) == F.col("class_id"))
        .groupBy(key).agg((F.count("*") > 1).alias("repeated"))
    )

    def rows(which: str) -> DataFrame:
        return docs.join(kept.where(which).select(key), key, "left_semi").select(docs.columns)

    odd = rows("repeated").union(docs.where(F.col(key).isNull()))
    return rows("not repeated").union(odd.dropDuplicates([key, text]))
