"""Language identification by prediction by partial matching (PPM).

Every language has a tree of byte contexts up to three bytes long. The context
tree of a language gives each next byte an exact code length: bytes seen after
the context cost ``-log2(n / (total + distinct))``, others pay the escape
``-log2(distinct / (total + distinct))`` and are coded in the next shorter
context, down to a uniform byte. The statistics are frozen after training, so
the cost of a byte depends on its context only and whole batches of texts are
scored by looking up their distinct grams. The language with the shortest code wins.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabmetrics.llm.text import add_columns, text_blocks

UNDETERMINED = "und"
ORDER = 3


@dataclass(frozen=True)
class Level:
    """What all languages know about contexts of one length, a column per language.

    ``contexts`` and ``grams`` (a context and its next byte) are sorted numbers.
    ``escapes`` are the bits a language pays to leave a context for the next
    shorter one, 0 if it never saw the context; ``costs`` are the bits of a next
    byte, NaN if the language never saw it there.
    """

    contexts: np.ndarray
    escapes: np.ndarray
    grams: np.ndarray
    costs: np.ndarray


@dataclass(frozen=True)
class ContextTrees:
    """Frozen trees of all languages, one level for each length of context."""

    languages: tuple[str, ...]
    levels: tuple[Level, ...]

    def bits(self, grams: np.ndarray) -> np.ndarray:
        """Bits that each language needs for the last byte of each gram after the bytes before it."""
        out = np.full((len(grams), len(self.languages)), 8, np.float32)
        for k, level in enumerate(self.levels):
            gram = grams & np.uint32((1 << 8 * (k + 1)) - 1)
            at, known = _places(level.contexts, gram >> np.uint32(8))
            out[known] += level.escapes[at]
            at, known = _places(level.grams, gram)
            costs = level.costs[at]
            out[known] = np.where(np.isnan(costs), out[known], costs)
        return out


def _places(known: np.ndarray, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the asked numbers stand among the known sorted ones, and which of them do."""
    at = np.searchsorted(known, asked)
    hit = np.flatnonzero(at < len(known))
    hit = hit[known[at[hit]] == asked[hit]]
    return at[hit], hit


def _plain(texts: pa.Array) -> pa.Array:
    """Texts in lower case, accents after their letters: neither case nor Unicode form tells languages apart."""
    return pc.utf8_lower(pc.utf8_normalize(texts.cast(pa.large_string()), "NFD"))


def _grams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Each byte with the three before it as one number; zero bytes stand before a text."""
    grams = data.astype(np.uint32)
    begins = offsets[:-1][offsets[:-1] < len(data)]
    for back in range(1, ORDER + 1):
        earlier = np.zeros(len(data), np.uint32)
        earlier[back:] = data[:-back]
        for place in range(back):
            at = begins + place
            earlier[at[at < len(data)]] = 0
        grams |= earlier << np.uint32(8 * back)
    return grams


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, list] = defaultdict(list)

    def merged(parts: list) -> tuple[np.ndarray, np.ndarray]:
        grams, where = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
        return grams, np.bincount(where, np.concatenate([n for _, n in parts])).astype(np.int64)

    for batch in batches:
        texts, langs = batch.columns
        for lang in pc.unique(langs).to_pylist():
            for _, data, offsets in text_blocks(_plain(texts.filter(pc.equal(langs, lang)))):
                counts[lang].append(np.unique(_grams(data, offsets), return_counts=True))
                if len(counts[lang]) > 15:
                    counts[lang] = [merged(counts[lang])]
    for lang, parts in counts.items():
        grams, n = merged(parts)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(grams)), pa.array(grams.astype(np.int64)), pa.array(n)],
            names=["lang", "gram", "n"],
        )


def train(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = 2) -> ContextTrees:
    """Learn the context trees from all rows whose text and language are not null.

    A language keeps every context that it has seen at least ``least`` times, so
    its tree grows with the corpus. Different contexts of three bytes are few
    beside the texts, and Spark counts them; only the counts reach the driver.
    No labelled row gives trees without languages.
    """
    rows = docs.select(F.col(text).alias("text"), F.col(lang).cast("string").alias("lang"))
    grams = (
        rows.where("text is not null and lang is not null")
        .mapInArrow(_count_grams, "lang string, gram bigint, n bigint")
        .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    )
    return _freeze(grams.toArrow(), least)


def _freeze(counts: pa.Table, least: int) -> ContextTrees:
    names = pc.unique(counts["lang"]).sort()
    lang = pc.index_in(counts["lang"], names).to_numpy().astype(np.int64)
    gram, n = counts["gram"].to_numpy(), counts["n"].to_numpy()
    levels = []
    for k in range(ORDER + 1):
        # One number per language and gram: the language stands above the gram's four bytes.
        keys, where = np.unique(lang << 32 | gram & ((1 << 8 * (k + 1)) - 1), return_inverse=True)
        seen = np.bincount(where, n, len(keys))
        owners, context = np.unique(keys >> 32 << 32 | (keys & 0xFFFFFFFF) >> 8, return_inverse=True)
        total, distinct = np.bincount(context, seen, len(owners)), np.bincount(context, minlength=len(owners))
        kept = total >= least
        contexts, escapes = _by_language(owners[kept], -np.log2(distinct / (total + distinct))[kept], len(names), 0)
        kept = kept[context]
        followed, costs = _by_language(keys[kept], -np.log2(seen / (total + distinct)[context])[kept], len(names), np.nan)
        levels.append(Level(contexts, escapes, followed, costs))
    return ContextTrees(tuple(names.to_pylist()), tuple(levels))


def _by_language(keys: np.ndarray, values: np.ndarray, languages: int, missing: float) -> tuple[np.ndarray, np.ndarray]:
    """The distinct lower halves of the keys, and a table of values with a column per upper half."""
    found, row = np.unique((keys & 0xFFFFFFFF).astype(np.uint32), return_inverse=True)
    table = np.full((len(found), languages), missing, np.float32)
    table[row, keys >> 32] = values
    return found, table


def code_lengths(trees: ContextTrees, texts: pa.Array) -> np.ndarray:
    """Bits that each language needs for each whole text."""
    out = np.zeros((len(texts), len(trees.languages)))
    for row, data, offsets in text_blocks(_plain(texts)):
        if not len(data):
            continue
        grams, where = np.unique(_grams(data, offsets), return_inverse=True)
        filled = np.flatnonzero(np.diff(offsets))
        for k, bits in enumerate(trees.bits(grams).T.astype(np.float64)):
            out[row + filled, k] = np.add.reduceat(bits[where], offsets[filled])
    return out


def predict(docs: DataFrame, trees: ContextTrees, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1, the share of the winner among all codes).

    A null text or one without any letter is ``und`` with score 0, and so is
    every text if the trees know no language. Ties go to the first language by
    name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    def make():
        trees = shared.value
        names = np.array([*trees.languages, UNDETERMINED], dtype=object)

        def work(texts: pa.Array) -> list[pa.Array]:
            letters = pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False).to_numpy(zero_copy_only=False)
            if not trees.languages:
                return [pa.array([UNDETERMINED] * len(texts), pa.string()), pa.array(np.zeros(len(texts)))]
            lengths = code_lengths(trees, texts)
            best = lengths.argmin(axis=1)
            gap = np.minimum(lengths - lengths.min(axis=1, keepdims=True), 1000)
            score = np.where(letters, 1 / np.exp2(-gap).sum(axis=1), 0.0)
            return [pa.array(names[np.where(letters, best, len(trees.languages))], pa.string()), pa.array(score)]

        return work

    return add_columns(docs, [text], "lang_pred string, score double", make)
