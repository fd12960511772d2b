"""SentencePiece encoding by a score-ordered agenda of adjacent symbol pairs.

A merge-type vocabulary is applied to the characters of a text: of all adjacent
symbols whose joined text is a piece, the pair with the highest score (the
leftmost of equals) is merged, until no pair is left. Pieces hold a space mark
only at their front, so no merge reaches across the start of a word; each
distinct word of a batch is therefore merged once, all words side by side. The
sentencepiece library encodes the same words as a check, and decodes.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Callable
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from cabmetrics.llm.text import add_columns, mix, range_hashes

MARK = "▁"
_SPACE, _MARK = 0x20, 0x2581
#: Longer words are merged one by one.
LONG_WORD = 500
_NEVER = (1 << 22) - 1  # the order of pairs that don't merge
#: Characters that are encoded at once, and texts that are decoded at once; a longer text is taken whole.
BLOCK_CHARS, BLOCK_TEXTS = 1 << 18, 500
#: A worker remembers the ids of about so many words (some 10 MB), then starts anew.
KEPT_WORDS = 200_000


class PieceMerger:
    """The merge table of a vocabulary, laid out for lookups of many pairs at once."""

    def __init__(self, model_file: str):
        self.library = SentencePieceProcessor(model_file=model_file)
        sp, size = self.library, self.library.get_piece_size()
        ids = {
            sp.id_to_piece(i): i for i in range(size)
            if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i))
        }
        if any(MARK in piece.lstrip(MARK) for piece in ids):
            raise ValueError("pieces with a space mark behind other characters are not supported")
        symbols = dict(ids)  # characters that only occur in longer pieces come after the pieces
        for char in sorted({c for piece in ids for c in piece} - set(ids)):
            symbols[char] = size + len(symbols)
        order = {i: k for k, i in enumerate(sorted(ids.values(), key=lambda i: -sp.get_score(i)))}
        pairs = {
            (symbols[piece[:k]] << 32) | symbols[piece[k:]]: (order[i], i)
            for piece, i in ids.items() for k in range(1, len(piece))
            if piece[:k] in symbols and piece[k:] in symbols
        }
        self.bytes = np.array([sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        self.size, self.bos, self.eos, self.unknown = size, sp.bos_id(), sp.eos_id(), sp.unk_id()
        self.falls_back = self.bytes[0] != self.unknown
        self.chars = np.full(0x110000, -1, np.int64)
        for symbol, i in symbols.items():
            if len(symbol) == 1:
                self.chars[ord(symbol)] = i
        self._fill(pairs)
        self._forget()

    def _fill(self, pairs: dict) -> None:
        """An open hash table of pairs: key, order by score, merged piece."""
        self.bits = max(4, (4 * len(pairs)).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.orders = np.full(1 << self.bits, _NEVER, np.int64)
        self.merged = np.zeros(1 << self.bits, np.int64)
        keys = np.fromiter(pairs, np.int64, len(pairs))
        values = np.array(list(pairs.values()), np.int64).reshape(-1, 2)
        left, slot = np.arange(len(keys)), self._slot(keys)
        self.probes, self.none = 0, 0
        while len(left):
            self.probes += 1
            free = self.keys[slot[left]] < 0
            placed = left[free]
            self.keys[slot[placed]] = keys[placed]  # the last one of equal slots stays
            won = placed[self.keys[slot[placed]] == keys[placed]]
            self.orders[slot[won]], self.merged[slot[won]] = values[won].T
            left = np.setdiff1d(left, won)
            slot[left] = (slot[left] + 1) & ((1 << self.bits) - 1)
        self.none = int(np.flatnonzero(self.keys < 0)[0])  # a free place: no merge

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (mix(keys.astype(np.uint64)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Table places of the pairs; places of order ``_NEVER`` for those that don't merge."""
        keys = np.where((left < 0) | (right < 0), -2, (left << 32) | right)
        at = self._slot(keys)
        off = np.flatnonzero(self.keys[at] != keys)
        for _ in range(self.probes):
            off = off[self.keys[at[off]] >= 0]
            if not len(off):
                break
            at[off] = (at[off] + 1) & ((1 << self.bits) - 1)
            off = off[self.keys[at[off]] != keys[off]]
        at[self.keys[at] != keys] = self.none
        return at

    def merge_long(self, symbols: list[int]) -> tuple[list[int], list[int]]:
        """Merge one long word with a heap as agenda: the symbols left and their first places."""
        before, after = list(range(-1, len(symbols) - 1)), [*range(1, len(symbols)), -1]
        agenda: list[tuple[int, int, int, int, int]] = []

        def add(pairs: list[tuple[int, int]]) -> None:
            pairs = [(a, b) for a, b in pairs if a >= 0 and b >= 0]
            if pairs:
                left, right = (np.array([symbols[x[k]] for x in pairs]) for k in (0, 1))
                for (a, b), place in zip(pairs, self._look_up(left, right).tolist(), strict=True):
                    if place != self.none:
                        heapq.heappush(agenda, (int(self.orders[place]), a, symbols[a], symbols[b], int(self.merged[place])))

        add(list(zip(range(len(symbols)), after, strict=True)))
        while agenda:
            _, a, left, right, merged = heapq.heappop(agenda)
            b = after[a]
            if symbols[a] != left or b < 0 or symbols[b] != right:
                continue  # one of the two has been merged since
            symbols[a], symbols[b], after[a] = merged, -2, after[b]
            if after[b] >= 0:
                before[after[b]] = a
            after[b] = -1
            add([(before[a], a), (a, after[a])])
        kept = [k for k, x in enumerate(symbols) if x != -2]
        return [symbols[k] for k in kept], kept

    def merge(self, symbols: np.ndarray, word: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Merge the symbols of many words: symbols left, their words and first characters.

        Each round merges the best pair of every word, as the agenda of each
        word would, and drops the words that have none left.
        """
        done = []
        while len(symbols):
            places = np.full(len(symbols), self.none)
            places[:-1] = self._look_up(symbols[:-1], symbols[1:])
            order = self.orders[places]
            order[:-1][word[:-1] != word[1:]] = _NEVER
            order[-1] = _NEVER
            starts = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
            best = np.minimum.reduceat((order << 40) + np.arange(len(order)), starts)
            live = best < (_NEVER << 40)
            lengths = np.diff(np.append(starts, len(word)))
            ended = np.repeat(~live, lengths)
            done.append((symbols[ended], word[ended], first[ended]))
            at = best[live] & ((1 << 40) - 1)
            symbols[at] = self.merged[places[at]]
            ended[at + 1] = True
            symbols, word, first = symbols[~ended], word[~ended], first[~ended]
        symbols, word, first = (np.concatenate(x) for x in zip(*done, strict=True)) if done else (symbols, word, first)
        order = np.argsort(first, kind="stable")
        return symbols[order], word[order], first[order]

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words that start with a space mark and hold none behind other characters.

        Returns all ids in a row and how many each word has.
        """
        chars = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        word = np.repeat(np.arange(len(words)), lengths)
        long = np.repeat(lengths > LONG_WORD, lengths)
        symbols, word, first = self.merge(self.chars[chars[~long]], word[~long], np.flatnonzero(~long))
        for k in np.flatnonzero(lengths > LONG_WORD):
            at = int(lengths[:k].sum())
            kept, places = self.merge_long(self.chars[chars[at : at + lengths[k]]].tolist())
            into = int(np.searchsorted(word, k))
            symbols, word, first = (
                np.insert(x, into, y) for x, y in ((symbols, kept), (word, [k] * len(kept)), (first, np.array(places) + at))
            )
        lone = np.flatnonzero((symbols < 0) | (symbols >= self.size))
        if len(lone) and self.falls_back:
            spelled = [self.bytes[list(chr(chars[first[k]]).encode())] for k in lone]
            counts = np.ones(len(symbols), np.int64)
            counts[lone] = [len(x) for x in spelled]
            symbols, word = np.repeat(symbols, counts), np.repeat(word, counts)
            begin = np.cumsum(counts) - counts
            for k, x in zip(lone, spelled, strict=True):
                symbols[begin[k] : begin[k] + len(x)] = x
        elif len(lone):
            symbols[lone] = self.unknown
        return self._checked(words, symbols, np.bincount(word, minlength=len(words)))

    def _checked(self, words: list[str], ids: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The same ids, or the library's where a word's differ."""
        # The library puts one space mark in front of a text by itself, but for the empty text.
        theirs = self.library.encode([w[1:].replace(MARK, " ") for w in words], num_threads=1)
        theirs = [x or [self.library.piece_to_id(MARK)] for x in theirs]
        their_sizes = np.fromiter(map(len, theirs), np.int64, len(words))
        flat = np.fromiter(chain.from_iterable(theirs), np.int64, int(their_sizes.sum()))
        return (ids, sizes) if np.array_equal(sizes, their_sizes) and np.array_equal(ids, flat) else (flat, their_sizes)

    def _ids_of(self, hashes: np.ndarray, words: Callable[[np.ndarray], list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """Where the ids of distinct words lie in the pool; new words are encoded and kept."""
        if len(self.known) > KEPT_WORDS:
            self._forget()
        at = np.minimum(np.searchsorted(self.known, hashes), max(len(self.known) - 1, 0))
        new = np.flatnonzero(self.known[at] != hashes) if len(self.known) else np.arange(len(hashes))
        if len(new):
            ids, sizes = self.encode_words(words(new))
            begin = self.pooled + np.cumsum(sizes) - sizes
            self.pool.append(ids.astype(np.int32))
            self.pooled += len(ids)
            known = np.concatenate((self.known, hashes[new]))
            order = np.argsort(known, kind="stable")
            self.known = known[order]
            self.begin = np.concatenate((self.begin, begin))[order]
            self.sizes = np.concatenate((self.sizes, sizes))[order]
            self.pool = [np.concatenate(self.pool)]
            at = np.searchsorted(self.known, hashes)
        return self.begin[at], self.sizes[at]

    def _forget(self) -> None:
        self.known, self.pool, self.pooled = np.zeros(0, np.uint64), [np.zeros(0, np.int32)], 0
        self.begin, self.sizes = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of whole texts, with the begin and end ids around them."""
        out: list[np.ndarray] = []
        at = 0
        while at < len(texts):
            stop, n = at, 0
            while stop < len(texts) and (stop == at or n + len(texts[stop]) < BLOCK_CHARS):
                n += len(texts[stop])
                stop += 1
            out += self._encode_block(texts[at:stop])
            at = stop
        return out

    def _encode_block(self, texts: list[str]) -> list[np.ndarray]:
        marked = "".join(MARK + t if t else "" for t in texts)
        if not marked:
            return [np.array([self.bos, self.eos])] * len(texts)
        chars = np.frombuffer(marked.encode("utf-32-le"), np.uint32)
        space = (chars == _SPACE) | (chars == _MARK)
        lengths = np.array([len(t) + 1 if t else 0 for t in texts])
        rows = np.cumsum(lengths) - lengths
        begins = space.copy()
        begins[1:] &= ~space[:-1]
        begins[rows[lengths > 0]] = True
        starts = np.flatnonzero(begins)
        stops = np.append(starts[1:], len(chars))
        codes = mix(np.where(space, _MARK, chars).astype(np.uint64) + np.uint64(1))
        hashes, one, which = np.unique(range_hashes(codes, starts, stops), return_index=True, return_inverse=True)
        begin, sizes = self._ids_of(
            hashes, lambda new: [marked[a:b].replace(" ", MARK) for a, b in zip(starts[one[new]].tolist(), stops[one[new]].tolist(), strict=True)]
        )
        taken = sizes[which]
        total = np.append(0, np.cumsum(taken))
        flat = self.pool[0][np.repeat(begin[which] - total[:-1], taken) + np.arange(total[-1])]
        edges = total[np.searchsorted(starts, np.append(rows, len(chars)))]
        return [np.concatenate(([self.bos], flat[a:b], [self.eos])) for a, b in zip(edges[:-1], edges[1:], strict=True)]

    def decode(self, ids: list[np.ndarray]) -> list[str]:
        """Texts of whole id lists, by the library."""
        return self.library.decode([x.tolist() for x in ids], num_threads=1) if ids else []


@lru_cache(maxsize=1)
def _merger(model_file: str) -> PieceMerger:
    return PieceMerger(model_file)


def encode(docs: DataFrame, model_file: str, text: str = "text") -> DataFrame:
    """Add ``ids``, the piece ids of each whole text with begin and end ids; null is empty.

    ``model_file`` is a path that every executor can open.
    """

    def work(texts: pa.Array) -> list[pa.Array]:
        return [_lists(_merger(model_file).encode([t or "" for t in texts.to_pylist()]))]

    return add_columns(docs, [text], "ids array<int>", lambda: work)


def encode_and_decode(docs: DataFrame, model_file: str, text: str = "text") -> DataFrame:
    """Add ``ids`` as :func:`encode` does, and a digest of the text that they decode to."""

    def work(texts: pa.Array) -> list[pa.Array]:
        merger, encoded, decoded = _merger(model_file), [], []
        for at in range(0, len(texts), BLOCK_TEXTS):
            ids = merger.encode([t or "" for t in texts.slice(at, BLOCK_TEXTS).to_pylist()])
            encoded.append(_lists(ids))
            decoded += [_digest(t.encode()) for t in merger.decode(ids)]
        return [pa.concat_arrays(encoded or [_lists([])]), pa.array(decoded, pa.string())]

    return add_columns(docs, [text], "ids array<int>, decoded_sha256 string", lambda: work)


def _lists(ids: list[np.ndarray]) -> pa.Array:
    sizes = np.cumsum([0, *map(len, ids)])
    return pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), pa.array(np.concatenate([*ids, np.zeros(0, np.int64)]).astype(np.int32)))


def _digest(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def round_trip(docs: DataFrame, model_file: str, text: str = "text") -> DataFrame:
    """Add ``n_tokens`` and digests of the ids (32-bit little-endian) and of the decoded text."""

    def work(texts: pa.Array) -> list[pa.Array]:
        merger = _merger(model_file)
        counts, encoded, decoded = [], [], []
        for at in range(0, len(texts), BLOCK_TEXTS):
            ids = merger.encode([t or "" for t in texts.slice(at, BLOCK_TEXTS).to_pylist()])
            counts += map(len, ids)
            encoded += [_digest(x.astype("<u4").tobytes()) for x in ids]
            decoded += [_digest(t.encode()) for t in merger.decode(ids)]
        return [pa.array(counts, pa.int64()), pa.array(encoded, pa.string()), pa.array(decoded, pa.string())]

    return add_columns(docs, [text], "n_tokens bigint, ids_sha256 string, decoded_sha256 string", lambda: work)
