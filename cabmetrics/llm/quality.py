"""Quality classifier: a generalised additive model with pairwise interactions.

A text is described by a dozen surface features. Boosting goes round the
features in cycles; each step fits a tree of at most three leaves on one
feature's bins and adds it, shrunk, to that feature's lookup table. Pairs of
features that explain most of what is left get tables of their own in the same
way. A text's score is the sum of one entry per table, so scoring is a few
vectorised additions and every entry can be read as the effect of its bin.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabmetrics.llm.text import LOWER, add_columns, byte_codes, range_hashes, spans, text_blocks

FEATURES = (
    "log_bytes", "word_length", "distinct_words", "repeated_neighbours", "wordless_tokens",
    "symbols", "digits", "capitals", "non_ascii", "lines", "sentence_ends", "top_symbol",
)
_SPACE = np.isin(np.arange(256), [9, 10, 13, 32])
_DIGIT = np.isin(np.arange(256), np.arange(0x30, 0x3A))
_CAPITAL = np.isin(np.arange(256), np.arange(0x41, 0x5B))
_LETTER = np.isin(LOWER, np.arange(0x61, 0x7B)) | (np.arange(256) >= 0x80)
_SYMBOL = ~(_SPACE | _DIGIT | _LETTER)
_PLAIN = np.isin(np.arange(256), list(b".,;:!?'\"-()"))


def features(texts: pa.Array) -> np.ndarray:
    """One row of :data:`FEATURES` per whole text; zeros for null and empty ones."""
    out = np.zeros((len(texts), len(FEATURES)))
    for row, data, offsets in text_blocks(texts):
        n = len(offsets) - 1
        size = np.maximum(np.diff(offsets), 1)

        def count(of: np.ndarray) -> np.ndarray:
            sums = np.append(0, np.cumsum(of[data], dtype=np.int64))
            return sums[offsets[1:]] - sums[offsets[:-1]]

        starts, ends, rows = spans(~_SPACE[data], offsets)
        tokens = np.bincount(rows, minlength=n)
        per_token = np.maximum(tokens, 1)
        hashes = range_hashes(byte_codes(data), starts, ends)
        order = np.lexsort((hashes, rows))
        fresh = np.ones(len(rows), bool)
        fresh[1:] = (hashes[order][1:] != hashes[order][:-1]) | (rows[order][1:] != rows[order][:-1])
        again = np.flatnonzero((hashes[1:] == hashes[:-1]) & (rows[1:] == rows[:-1]))
        lettered = np.append(0, np.cumsum(_LETTER[data] | _DIGIT[data], dtype=np.int64))
        wordless = rows[lettered[ends] == lettered[starts]]
        odd = np.flatnonzero(_SYMBOL[data] & ~_PLAIN[data])
        tops = np.bincount((np.searchsorted(offsets, odd, "right") - 1) * 128 + data[odd], minlength=128 * n)
        out[row : row + n] = np.column_stack([
            np.log1p(np.diff(offsets)), np.bincount(rows, ends - starts, n) / per_token,
            np.bincount(rows[order][fresh], minlength=n) / np.maximum(per_token, 1) ** 0.9,
            np.bincount(rows[again], minlength=n) / per_token, np.bincount(wordless, minlength=n) / per_token,
            count(_SYMBOL) / size, count(_DIGIT) / size, count(_CAPITAL) / size, count(np.arange(256) >= 0x80) / size,
            count(np.arange(256) == 10) / per_token, count(np.isin(np.arange(256), list(b".!?"))) / per_token,
            tops.reshape(n, 128).max(axis=1) / size,
        ])
    return out


@dataclass
class AdditiveModel:
    """Bin edges and lookup tables in log-odds; ``pairs`` are indexed by two features' bins."""

    edges: list[np.ndarray]
    base: float
    tables: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(e, x[:, k], "right") for k, e in enumerate(self.edges)])

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of the positive class."""
        bins, total = self.bins(x), np.full(len(x), self.base)
        for k, table in enumerate(self.tables):
            total += table[bins[:, k]]
        for (a, b), table in self.pairs.items():
            total += table[bins[:, a], bins[:, b]]
        return 1 / (1 + np.exp(-total))


def _gain(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    return g * g / (h + 1.0)


def _tree(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    """Step per bin of the best tree of up to three leaves over the bins in order."""
    edges = [0, len(g)]
    for _ in range(2):
        best = (1e-9, 0)
        for a, b in zip(edges, edges[1:], strict=False):
            gs, hs = np.cumsum(g[a:b])[:-1], np.cumsum(h[a:b])[:-1]
            if len(gs):
                gains = _gain(gs, hs) + _gain(g[a:b].sum() - gs, h[a:b].sum() - hs) - _gain(g[a:b].sum(), h[a:b].sum())
                best = max(best, (float(gains.max()), a + 1 + int(gains.argmax())))
        if best[1]:
            edges = sorted({*edges, best[1]})
    return np.concatenate([np.full(b - a, g[a:b].sum() / (h[a:b].sum() + 1.0)) for a, b in zip(edges, edges[1:], strict=False)])


def _quadrants(g: np.ndarray, h: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and step per cell of the best tree that cuts each of two features once."""
    gs, hs = (np.cumsum(np.cumsum(x, axis=0), axis=1) for x in (g, h))
    parts = []
    for x in (gs, hs):
        top, left, all_ = x[:-1, -1:], x[-1:, :-1], x[-1, -1]
        parts.append((x[:-1, :-1], top - x[:-1, :-1], left - x[:-1, :-1], all_ - top - left + x[:-1, :-1]))
    gains = sum(_gain(a, b) for a, b in zip(*parts, strict=True)) - _gain(gs[-1, -1], hs[-1, -1])
    if not gains.size:
        return 0.0, np.zeros_like(g)
    i, j = np.unravel_index(gains.argmax(), gains.shape)
    steps = [a[i, j] / (b[i, j] + 1.0) for a, b in zip(*parts, strict=True)]
    out = np.empty_like(g)
    out[: i + 1, : j + 1], out[: i + 1, j + 1 :], out[i + 1 :, : j + 1], out[i + 1 :, j + 1 :] = steps
    return float(gains[i, j]), out


def boost(x: np.ndarray, y: np.ndarray, cycles: int = 150, rate: float = 0.15, pairs: int = 6, n_bins: int = 32) -> AdditiveModel:
    """Fit the tables to rows ``x`` with classes ``y`` (0 or 1)."""
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, n_bins + 1)[1:-1])) if len(c) else np.zeros(0) for c in x.T]
    share = (y.sum() + 1) / (len(y) + 2)
    model = AdditiveModel(edges, float(np.log(share / (1 - share))), [np.zeros(len(e) + 1) for e in edges])
    bins, total = model.bins(x), np.full(len(y), model.base)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    for _ in range(cycles):
        for k, table in enumerate(model.tables):
            g, h = (np.bincount(bins[:, k], v, len(table)) for v in slopes())
            step = rate * _tree(g, h)
            table += step
            total += step[bins[:, k]]
    cells = {
        (a, b): (bins[:, a] * len(model.tables[b]) + bins[:, b], (len(model.tables[a]), len(model.tables[b])))
        for a, b in combinations(range(x.shape[1]), 2)
    }

    def fit(pair: tuple[int, int]) -> tuple[float, np.ndarray]:
        at, shape = cells[pair]
        return _quadrants(*(np.bincount(at, v, shape[0] * shape[1]).reshape(shape) for v in slopes()))

    chosen = sorted(cells, key=lambda pair: -fit(pair)[0])[:pairs]
    model.pairs = {pair: np.zeros(cells[pair][1]) for pair in chosen}
    for _ in range(cycles // 2):
        for pair in chosen:
            step = rate * fit(pair)[1]
            model.pairs[pair] += step
            total += step.ravel()[cells[pair][0]]
    return model


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality", max_rows: int = 20_000) -> AdditiveModel:
    """Fit the model to the texts of at most ``max_rows`` labelled rows.

    The sample is drawn by a hash of the key, so it is the same in every run;
    only its features reach the driver. Null labels are left out; without any
    labelled row the model gives every text one half.
    """
    sample = (
        labels.where(F.col(label).isNotNull() & F.col(key).isNotNull())
        .select(F.col(key).alias("key"), F.col(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("key"), "key", "label").limit(max_rows)
    )
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(sample), "key")

    def work(texts: pa.Array) -> list[pa.Array]:
        return [pa.array(list(features(texts)), pa.list_(pa.float64()))]

    rows = add_columns(texts, ["text"], "features array<double>", lambda: work).select("features", "label").toArrow()
    x = np.array(rows["features"].to_pylist()).reshape(-1, len(FEATURES))
    return boost(x, rows["label"].to_numpy().astype(float))


def score(docs: DataFrame, model: AdditiveModel, text: str = "text") -> DataFrame:
    """Add ``score``, the probability of good quality of each whole text; null is empty."""

    def work(texts: pa.Array) -> list[pa.Array]:
        return [pa.array(model.score(features(texts)))]

    return add_columns(docs, [text], "score double", lambda: work)
