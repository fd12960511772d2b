"""Removal of long byte strings that occur more than once in a corpus.

Every byte covered by a string of ``length`` bytes that also starts anywhere else
is removed. Strings are grouped by anchors instead of sorting all suffixes: the
anchor of a string is the 32-byte gram in it with the least hash, so equal strings
have equal anchors at equal places. Consecutive strings share an anchor and
form a stretch. A stretch whose anchor occurs once repeats nothing, and one whose
whole content occurs again is a repeat from end to end; these two cases settle
nearly all of the text. Only in the stretches at the edges of repeats are single
strings compared, each distinct stretch once. Every string reaches far to the left
or far to the right of its anchor, so it can only repeat if the text on that side
of the anchor does; the others are not even looked at.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cabmetrics.llm.text import add_columns, byte_codes, range_hashes, saved, text_blocks

GRAM = 32


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` consecutive values."""
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(values) - width + 1
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def stretches(data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """The stretches of a text: anchor hash, first and last string start, content hash, and two sides.

    Strings that start at ``middle`` or before it hold the text hashed as ``left``,
    those that start there or later the one hashed as ``right``; a side without strings is 0.
    """
    codes = byte_codes(data)
    at = np.arange(len(data) - GRAM + 1)
    grams = range_hashes(codes, at, at + GRAM)
    ranked = (grams & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
    anchors = (_sliding_least(ranked, length - GRAM + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.concatenate(([True], anchors[1:] != anchors[:-1])))
    last = np.append(first[1:], len(anchors)) - 1
    anchor, reach = anchors[first], (length - GRAM) // 2
    middle, sides = anchor - reach, np.zeros((2, len(first)), np.uint64)
    for side, has, shift in ((0, first <= middle, reach), (1, last >= middle, 0)):
        begin = anchor[has] - shift
        sides[side, has] = range_hashes(codes, begin, begin + GRAM + reach)
    return grams[anchor], first, last, range_hashes(codes, first, last + length), middle, *sides


def _rows(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    for row, data, offsets in text_blocks(texts):
        for k in range(len(offsets) - 1):
            yield row + k, data[offsets[k] : offsets[k + 1]]


def _stretch_table(texts: DataFrame, length: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, out = batch.column("id"), []
            for row, data in _rows(batch.column("text")):
                if len(data) >= length:
                    found = stretches(data, length)
                    out.append((np.full(len(found[0]), row), *found))
            if out:
                rows, *found = (np.concatenate(x) for x in zip(*out, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(rows)), *(pa.array(x.view(np.int64) if x.dtype == np.uint64 else x.astype(np.int32)) for x in found)],
                    names=["id", "anchor", "first", "last", "whole", "middle", "left", "right"],
                )

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(run, f"id {kind}, anchor bigint, first int, last int, whole bigint, middle int, left bigint, right bigint")


def _single_strings(texts: DataFrame, length: int) -> DataFrame:
    """Hash and place in its stretch of every string from ``low`` to ``high`` of the ``asked`` stretches."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            asked = batch.column("asked").to_pylist()
            for row, data in _rows(batch.column("text")):
                if not asked[row]:
                    continue
                codes = byte_codes(data)
                sizes = np.array([x["high"] - x["low"] + 1 for x in asked[row]])
                begin = np.cumsum(sizes) - sizes
                starts = np.arange(sizes.sum()) - np.repeat(begin - [x["low"] for x in asked[row]], sizes)
                place = starts - np.repeat([x["first"] for x in asked[row]], sizes)
                yield pa.RecordBatch.from_arrays([
                    pa.array(range_hashes(codes, starts, starts + length).view(np.int64)),
                    pa.array(np.repeat(np.array([x["whole"] for x in asked[row]], np.int64), sizes)),
                    pa.array(np.repeat(np.array([x["n"] > 1 for x in asked[row]]), sizes)), pa.array(place.astype(np.int32)),
                ], names=["string", "whole", "again", "place"])

    return texts.mapInArrow(run, "string bigint, whole bigint, again boolean, place int")


def _worth_asking(wholes: DataFrame) -> DataFrame:
    """The strings of mixed stretches that may repeat, from ``low`` to ``high``."""
    mixed = wholes.where("mixed").select("whole", "n", "at.*")
    for side in ("left", "right"):
        again = mixed.where(F.col(side) != 0).groupBy(side).agg((F.count("*") > 1).alias(f"{side}_again"))
        mixed = mixed.join(again.where(f"{side}_again"), side, "left")
    return mixed.where("left_again or right_again").withColumns({
        "low": F.when(F.col("left_again"), F.col("first")).otherwise(F.greatest("first", "middle")),
        "high": F.when(F.col("right_again"), F.col("last")).otherwise(F.least("last", "middle")),
    })


def repeated_spans(docs: DataFrame, key: str, text: str, length: int) -> DataFrame:
    """Per document with repeats, ``id`` and the byte ranges ``spans`` to remove (they may overlap)."""
    texts = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    table = saved(_stretch_table(texts, length))
    common = table.groupBy("anchor").agg(F.count("*").alias("n"), F.min("whole").alias("low"), F.max("whole").alias("high"))
    common = common.where("n > 1").select("anchor", (F.col("low") != F.col("high")).alias("mixed"))
    kept = saved(table.join(common, "anchor"))
    wholes = kept.groupBy("whole", "mixed").agg(F.count("*").alias("n"), F.min(F.struct("id", "first", "last", "middle", "left", "right")).alias("at"))
    wholes = saved(wholes.where("n > 1 or mixed"))
    asked = _worth_asking(wholes).groupBy("id").agg(F.collect_list(F.struct("first", "low", "high", "whole", "n")).alias("asked"))
    # A left join deals the documents out as remove_repeats does, so Spark shuffles their texts once for both.
    beside = docs.select(key, text).join(asked.withColumnRenamed("id", key), key, "left")
    beside = beside.select(F.when(F.col("asked").isNotNull(), F.col(text)).alias("text"), "asked")
    same = W.partitionBy("string")
    shared = (
        _single_strings(beside, length)
        .withColumns({"n": F.count("*").over(same), "known": F.max("again").over(same)}).where("(n > 1 or known) and not again")
    )
    edges = shared.groupBy("whole").agg(F.min("place").alias("low"), F.max("place").alias("high"))
    entire = wholes.where("n > 1").select("whole", F.lit(0).alias("low"), (F.col("at.last") - F.col("at.first")).alias("high"))
    found = kept.join(entire.union(edges), "whole")
    return found.groupBy("id").agg(F.collect_list(F.struct(
        (F.col("first") + F.col("low")).alias("start"), (F.col("first") + F.col("high") + length).alias("end")
    )).alias("spans"))


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 400) -> DataFrame:
    """Documents with ``kept``, the UTF-8 bytes left of each text, ``n_bytes``, ``n_removed`` and ``n_spans``.

    Strings are looked for in all whole texts as they came in, within and across
    documents, and never span two documents. Null texts are empty. Keys must be
    unique and not null. ``kept`` may start or end inside a character.
    """

    def work(texts: pa.Array, spans: pa.Array) -> list[pa.Array]:
        out, spans = [], spans.to_pylist()
        for row, data in _rows(texts):
            if not spans[row]:
                out.append((data.tobytes(), len(data), 0, 0))
                continue
            depth = np.zeros(len(data) + 1, np.int64)
            np.add.at(depth, [x["start"] for x in spans[row]], 1)
            np.add.at(depth, [x["end"] for x in spans[row]], -1)
            gone = np.cumsum(depth)[:-1] > 0
            runs = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
            out.append((data[~gone].tobytes(), len(data), int(gone.sum()), runs))
        kinds = pa.binary(), pa.int64(), pa.int64(), pa.int64()
        return [pa.array([x[k] for x in out], kind) for k, kind in enumerate(kinds)]

    found = repeated_spans(docs, key, text, length)
    joined = docs.join(found.toDF(key, "_repeats"), key, "left")
    return add_columns(joined, [text, "_repeats"], "kept binary, n_bytes bigint, n_removed bigint, n_spans bigint", lambda: work).drop("_repeats")
