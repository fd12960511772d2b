"""Benchmark decontamination: find and cut benchmark passages in training texts.

Words are lower-cased runs of digits, letters and non-ASCII characters. Every
window of ten consecutive words of a benchmark item is looked for in the
documents; an item of fewer words is one window. The windows' hashes are
broadcast in blocks of bounded size, the documents are scanned once, and every
hit of a hash is verified by comparing the words themselves.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabmetrics.llm.text import LOWER, add_columns, text_blocks, windows, words

WINDOW = 10
_SPANS = "array<struct<first: bigint, stop: bigint, start_byte: bigint, end_byte: bigint>>"


def _spelled(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> bytes:
    return b" ".join(LOWER[data[a:b]].tobytes() for a, b in zip(starts, ends, strict=True))


def item_windows(items: DataFrame, item_id: str = "item_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """All distinct windows of the items: hash, length in words, spelling and item ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.columns
            out = []
            for row, data, offsets in text_blocks(texts):
                starts, ends, rows, hashes = words(data, offsets)
                for at, n in enumerate(np.bincount(rows, minlength=len(offsets) - 1)):
                    size = min(int(n), window)
                    a = int(np.searchsorted(rows, at))
                    first, found = windows(rows[a : a + n], hashes[a : a + n], size) if size else ([], [])
                    for k, h in zip(first, found, strict=True):
                        out.append((int(h.astype(np.int64)), size, _spelled(data, starts[a + k : a + k + size], ends[a + k : a + k + size]), ids[row + at].as_py()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(zip(*out, strict=True) if out else [[]] * 4, (pa.int64(), pa.int32(), pa.binary(), pa.string()), strict=True)],
                names=["hash", "size", "spelling", "item"],
            )

    rows = items.select(F.col(item_id).cast("string").alias("item"), F.col(text).alias("text"))
    found = rows.mapInArrow(run, "hash bigint, size int, spelling binary, item string")
    return found.groupBy("hash", "size", "spelling").agg(F.collect_set("item").alias("items"))


def _scan(docs: DataFrame, block: list, text: str) -> DataFrame:
    """Add the hits of one block of windows to those that ``docs`` carries already."""
    shared = docs.sparkSession.sparkContext.broadcast([(r.hash, r.size, bytes(r.spelling), r["items"]) for r in block])

    def make():
        by_size: dict[int, dict] = defaultdict(lambda: defaultdict(dict))
        for h, size, spelling, items in shared.value:
            by_size[size][h % (1 << 64)][spelling] = items
        tables = {}
        for size, known in by_size.items():
            hashes = np.sort(np.fromiter(known, np.uint64, len(known)))
            likely = np.zeros(1 << 22, bool)
            likely[hashes >> np.uint64(42)] = True
            tables[size] = hashes, likely

        def work(texts: pa.Array, hits: pa.Array, items: pa.Array) -> list[pa.Array]:
            counts, spans, names = np.zeros(len(texts), np.int64), hits.to_pylist(), items.to_pylist()
            for row, data, offsets in text_blocks(texts):
                starts, ends, rows, hashes = words(data, offsets)
                n = np.bincount(rows, minlength=len(offsets) - 1)
                counts[row : row + len(n)] = n
                before = np.cumsum(n) - n
                hit, touched = np.zeros(len(rows), bool), defaultdict(set)
                for size, (wanted, likely) in tables.items():
                    first, found = windows(rows, hashes, size)
                    maybe = np.flatnonzero(likely[found >> np.uint64(42)])
                    maybe = maybe[np.isin(found[maybe], wanted)]
                    for k, h in zip(first[maybe], found[maybe], strict=True):
                        of = by_size[size][int(h)].get(_spelled(data, starts[k : k + size], ends[k : k + size]))
                        if of is not None:
                            hit[k : k + size] = True
                            touched[int(rows[k])].update(of)
                for at, of in touched.items():
                    a, b = before[at], before[at] + n[at]
                    for x in spans[row + at] or []:
                        hit[a + x["first"] : a + x["stop"]] = True
                    edge = np.flatnonzero(np.diff(np.concatenate(([0], hit[a:b].view(np.int8), [0]))))
                    spans[row + at] = [
                        {"first": int(i), "stop": int(j), "start_byte": int(starts[a + i] - offsets[at]), "end_byte": int(ends[a + j - 1] - offsets[at])}
                        for i, j in zip(edge[::2], edge[1::2], strict=True)
                    ]
                    names[row + at] = sorted({*of, *(names[row + at] or [])})
            kind = pa.list_(pa.struct([(x, pa.int64()) for x in ("first", "stop", "start_byte", "end_byte")]))
            return [pa.array(counts), pa.array([x or [] for x in spans], kind), pa.array([x or [] for x in names], pa.list_(pa.string()))]

        return work

    return add_columns(docs, [text, "hits", "items"], f"n_words bigint, hits {_SPANS}, items array<string>", make)


def find_passages(
    docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text",
    window: int = WINDOW, block_windows: int = 200_000,
) -> DataFrame:
    """Add what benchmark items share with each document.

    ``n_words``; ``hits``, the maximal runs of document words inside any
    occurrence of a window, as word numbers and byte offsets; ``items``, the ids
    (as strings, sorted) of the items with occurring windows. An item without an
    id counts in ``hits`` only. At most ``block_windows`` windows are broadcast
    at once; more take further scans of the documents. Null and empty texts have
    no words; items without words have no window.
    """
    found = item_windows(items, item_id, item_text, window).persist()
    blocks = max(1, -(-found.count() // block_windows))
    out = docs.withColumns({"hits": F.lit(None).cast(_SPANS), "items": F.lit(None).cast("array<string>")})
    for k in range(blocks):
        out = _scan(out, found.where(F.pmod("hash", F.lit(blocks)) == k).collect(), text)
    found.unpersist()
    return out


def remove_passages(docs: DataFrame, items: DataFrame, text: str = "text", **options) -> DataFrame:
    """Cut every hit out of the texts; a document of which no word is left goes.

    Documents without a hit stay as they are, those without words included.
    """
    others = [F.col(f"`{c}`") for c in docs.columns if c != text]
    packed = docs.select(F.col(text).alias("text"), F.struct(F.lit(0), *others).alias("row"))
    found = find_passages(packed, items, "text", **options)
    left = F.col("n_words") - F.aggregate("hits", F.lit(0).cast("bigint"), lambda n, x: n + x["stop"] - x["first"])

    def kept_after(k):
        begin = F.when(k == 0, F.lit(0)).otherwise(F.get("hits", k - 1)["end_byte"])
        end = F.coalesce(F.get("hits", k)["start_byte"], F.octet_length("text"))
        return F.decode(F.substring(F.encode("text", "UTF-8"), (begin + 1).cast("int"), (end - begin).cast("int")), "UTF-8")

    pieces = F.transform(F.sequence(F.lit(0), F.size("hits")), kept_after)
    cut = F.when(F.size("hits") > 0, F.concat_ws("", pieces)).otherwise(F.col("text"))
    return found.where((F.size("hits") == 0) | (left > 0)).select(
        *(cut.alias(c) if c == text else F.col(f"row.`{c}`") for c in docs.columns)
    )
