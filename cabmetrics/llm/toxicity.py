"""Toxicity of texts whose words may be disguised.

A disguised word is seen as a clear word sent through a noisy channel that
writes letters as look-alike digits and signs, repeats them, or spaces them out.
Every reading of such a word is a path through a lattice of characters; the
Viterbi path under a character language model of the corpus is taken as the
clear word. The restored texts are then scored by a list of words and word
beginnings learned from labelled texts.
"""

from __future__ import annotations

import re
import unicodedata
from collections import defaultdict
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabmetrics.llm.language_id import ContextTrees
from cabmetrics.llm.language_id import train as train_trees
from cabmetrics.llm.text import LOWER, add_columns, byte_codes, range_hashes, text_blocks, words

#: Letters that a digit or sign may stand for.
LOOK_ALIKES = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t",
}
_SIGNS = re.escape("".join(LOOK_ALIKES))
_LETTER = r"[^\W\d_]"
_SPACED = re.compile(rf"(?<!\w)(?:{_LETTER}|[{_SIGNS}])(?:[ .*_-](?:{_LETTER}|[{_SIGNS}])(?!\w)){{3,}}")
_MIXED = re.compile(rf"{_LETTER}[0-9@$+|]|[{_SIGNS}]{_LETTER}|({_LETTER})\1\1")  # an exclamation mark that ends a word is one
_WORD = re.compile(rf"[\w{_SIGNS}]*")
#: Lengths in bytes of the word beginnings that are learned beside whole words.
BEGINNINGS = (4, 6)
_IS_LETTER = np.isin(LOWER, np.arange(0x61, 0x7B)) | (np.arange(256) >= 0x80)
_IS_SIGN = np.isin(np.arange(256), list("".join(LOOK_ALIKES).encode()))
_ENDS = np.isin(np.arange(256), list(b"0123456789@$+|"))
_IS_GAP = np.isin(np.arange(256), list(b" .*_-"))
#: Bytes of a character by its first byte.
_WIDTH = 1 + sum((np.arange(256) >= first).astype(np.int64) for first in (0xC0, 0xE0, 0xF0))


def train_characters(docs: DataFrame, text: str = "text") -> ContextTrees:
    """The character model: one context tree of all lower-cased texts."""
    return train_trees(docs.select(F.lower(text).alias("text"), F.lit("all").alias("lang")))


def _spelt(char: str) -> bytes:
    """A character's bytes as the character model knows them, accents after their letters."""
    return unicodedata.normalize("NFD", char).encode()


class Restorer:
    """Viterbi decoding of disguised words."""

    def __init__(self, trees: ContextTrees):
        self.trees = trees
        self.read = lru_cache(maxsize=100_000)(self._read)
        self.after = lru_cache(maxsize=20_000)(self._after)

    def _after(self, context: bytes) -> np.ndarray:
        """Bits of every next byte after three bytes."""
        return self.trees.bits(np.arange(256, dtype=np.uint32) | np.uint32(int.from_bytes(context, "big") << 8))[:, 0]

    def _cost(self, context: bytes, char: str) -> float:
        total = 0.0
        for byte in _spelt(char):
            total += float(self.after(context)[byte])
            context = context[1:] + bytes([byte])
        return total

    def _read(self, word: str, spaced: bool) -> str:
        """The likeliest clear text of a lower-cased disguised word."""
        paths = {b"\0\0 ": (0.0, "")}  # the last three bytes decide what a path costs from there on
        runs = [m[0] for m in re.finditer(r"(.)\1*", word, re.DOTALL)]
        for at, run in enumerate(runs):
            readings = LOOK_ALIKES.get(run[0], "") + run[0]
            copies = {min(len(run), k) for k in ((1, 2) if len(run) > 2 else (len(run),))}
            options = [c * k for c in readings for k in copies]
            if spaced and at:
                options += [" " + x for x in options]
            best: dict[bytes, tuple[float, str]] = {}
            for context, (cost, text) in paths.items():
                for option in options:
                    now, after = cost, context
                    for char in option:
                        now += self._cost(after, char)
                        after = (after + _spelt(char))[-3:]
                    if after not in best or now < best[after][0]:
                        best[after] = (now, text + option)
            paths = best
        return min((cost + self._cost(after, " "), text) for after, (cost, text) in paths.items())[1]

    def _joined(self, spaced: re.Match) -> str:
        """The reading of spaced characters; mostly digits and signs, they are no words."""
        chars = spaced[0][::2]
        return self.read(chars.lower(), True) if 2 * sum(map(str.isalpha, chars)) >= len(chars) else spaced[0]

    def restore(self, text: str) -> str:
        """The text with every disguised word replaced by its likeliest reading."""
        text = _SPACED.sub(self._joined, text)
        out, at = [], 0
        while m := _MIXED.search(text, at):
            start = m.start()
            while start > at and _WORD.fullmatch(text, start - 1, start):
                start -= 1
            end = _WORD.match(text, m.end()).end()
            end = max(m.end(), start + len(text[start:end].rstrip("!")))
            out += [text[at:start], self.read(text[start:end].lower(), False)]
            at = end
        return "".join([*out, text[at:]])

    def restore_all(self, texts: pa.Array) -> pa.Array:
        """The restored texts; only those with a possible disguise are searched."""
        texts = pc.fill_null(texts, "")
        suspects = _suspects(texts)
        clear = [self.restore(t) for t in texts.filter(pa.array(suspects)).to_pylist()]
        return pc.replace_with_mask(texts, pa.array(suspects), pa.array(clear, pa.string()))


def _suspects(texts: pa.Array) -> np.ndarray:
    """Rows in which a disguised word is possible, by the bytes alone."""
    out = np.zeros(len(texts), bool)
    for row, data, offsets in text_blocks(texts):
        letter, sign, low = _IS_LETTER[data], _IS_SIGN[data], LOWER[data]
        seen = np.zeros(len(data), bool)
        seen[1:] = (letter[1:] & sign[:-1]) | (_ENDS[data[1:]] & letter[:-1])
        seen[2:] |= letter[2:] & (low[2:] == low[1:-1]) & (low[2:] == low[:-2])
        for width in (2, 3, 4):  # repeated letters outside ASCII
            back = 2 * width
            seen[back:] |= (data[back:] >= 0x80) & (data[back:] == data[width:-width]) & (data[back:] == data[:-back])
        gap = _IS_GAP[data]
        starts = np.flatnonzero(gap[:-1]) + 1
        ends = starts + _WIDTH[data[starts]]
        alone = (letter | sign)[starts] & gap[np.minimum(ends, len(data) - 1)]
        starts, ends = starts[alone], ends[alone]
        seen[starts[1:][starts[1:] == ends[:-1] + 1]] = True  # two single characters in a row, each between gaps
        out[row + np.searchsorted(offsets, np.flatnonzero(seen), "right") - 1] = True
    return out


def restore(docs: DataFrame, trees: ContextTrees, text: str = "text", to: str = "restored") -> DataFrame:
    """Add the restored text as column ``to``; null is empty."""
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    def make():
        restorer = Restorer(shared.value)

        return lambda texts: [restorer.restore_all(texts)]

    return add_columns(docs, [text], f"{to} string", make)


def _stems(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Rows and hashes of the distinct words and word beginnings of each text."""
    found = []
    for row, data, offsets in text_blocks(texts):
        starts, ends, rows, hashes = words(data, offsets)
        codes = byte_codes(LOWER[data])
        parts = [(rows, hashes)] + [
            (rows[ends - starts >= k], ~range_hashes(codes, starts[ends - starts >= k], starts[ends - starts >= k] + k)) for k in BEGINNINGS
        ]
        rows, hashes = (np.concatenate(x) for x in zip(*parts, strict=True))
        found.append((rows + row, hashes))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, int), np.zeros(0, np.uint64))


def train(
    docs: DataFrame, labels: DataFrame, trees: ContextTrees, key: str = "doc_id", text: str = "text", label: str = "toxic",
    max_rows: int = 20_000, least: int = 3,
) -> dict[int, float]:
    """Learn which words and word beginnings mark toxic texts: hash to probability.

    Of the stems that at least ``least`` toxic texts hold, and hardly any other,
    the one that explains the most toxic texts is taken, then the one that
    explains the most of the rest, and so on. So words that merely occur beside
    toxic ones stay out. The texts are those of at most ``max_rows`` labelled
    rows, drawn by a hash of the key; null labels are left out.
    """
    sample = (
        labels.where(F.col(label).isNotNull() & F.col(key).isNotNull())
        .select(F.col(key).alias("key"), F.col(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("key"), "key", "label").limit(max_rows)
    )
    rows = restore(docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(sample), "key"), trees)

    def work(texts: pa.Array) -> list[pa.Array]:
        at, stems = _stems(texts)
        order = np.lexsort((stems, at))
        at, stems = at[order], stems[order]
        new = np.concatenate(([True], (at[1:] != at[:-1]) | (stems[1:] != stems[:-1])))[: len(at)]
        edges = np.searchsorted(at[new], np.arange(len(texts) + 1))
        return [pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(stems[new].view(np.int64)))]

    held = add_columns(rows, ["restored"], "stems array<bigint>", lambda: work).select("key", "label", "stems").persist()
    counts = (
        held.select("label", F.explode("stems").alias("stem")).groupBy("stem")
        .agg(F.sum("label").alias("toxic"), F.count("*").alias("all"))
        .where((F.col("toxic") >= least) & (F.col("toxic") >= 0.9 * F.col("all")))
    ).persist()
    texts = (
        held.where("label = 1").select("key", F.explode("stems").alias("stem")).join(counts, "stem")
        .select("key", "stem", "toxic", "all").collect()
    )
    held.unpersist()
    counts.unpersist()
    return _decision_list(texts, least)


def _decision_list(rows: list, least: int) -> dict[int, float]:
    texts: dict[int, set] = defaultdict(set)
    share = {}
    for r in rows:
        texts[r.stem].add(r.key)
        share[r.stem] = (r.toxic + 0.1) / (r["all"] + 1)
    out: dict[int, float] = {}
    while texts:
        stem = max(texts, key=lambda x: (len(texts[x]) * share[x], x))
        explained = texts[stem]
        if len(explained) < least:
            break
        out[stem] = share[stem]
        texts = {k: left for k, v in texts.items() if (left := v - explained)}
    return out


def score(docs: DataFrame, trees: ContextTrees, stems: dict[int, float], text: str = "text") -> DataFrame:
    """Add ``score``, the probability that each whole text is toxic: that of its worst stem.

    Null, empty and unsuspicious texts score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast((trees, stems))

    def make():
        restorer = Restorer(shared.value[0])
        known = np.sort(np.array(list(shared.value[1]), np.int64))
        worth = np.array([shared.value[1][int(k)] for k in known])
        likely = np.zeros(1 << 20, bool)
        likely[known.view(np.uint64) >> np.uint64(44)] = True

        def work(texts: pa.Array) -> list[pa.Array]:
            rows, found = _stems(restorer.restore_all(texts))
            maybe = np.flatnonzero(likely[found >> np.uint64(44)])
            rows, found = rows[maybe], found[maybe].view(np.int64)
            at = np.minimum(np.searchsorted(known, found), max(len(known) - 1, 0))
            hit = np.flatnonzero(known[at] == found) if len(known) else np.zeros(0, int)
            out = np.zeros(len(texts))
            np.maximum.at(out, rows[hit], worth[at[hit]])
            return [pa.array(out)]

        return work

    return add_columns(docs, [text], "score double", make)
