"""Secret scans: known credential forms and strings that look random.

Three forms are found by pattern. Beside them, every run of token characters
is put to a battery of randomness tests within the encoding it seems to use:
chi-squared uniformity of its alphabet, the number of runs above and below the
middle of the alphabet, and serial correlation. A string that passes all three
is a finding if ordinary text would hardly produce it. The likelihood of the
string as ordinary text against uniform characters bounds that probability at
every length, so short strings need more surprising characters than long ones,
and the Benjamini-Hochberg rule keeps the expected share of false findings among
a text's strings below ``false_share``.
"""

from __future__ import annotations

import math
import re
import string
from bisect import bisect_left
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabmetrics.llm.text import add_columns

KINDS = ("assign", "access", "hex", "random")
_BASE = {
    "assign": re.compile(r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""),
    "access": re.compile(r"(AKIA[A-Z0-9]+)"),
    "hex": re.compile(r"([0-9a-f]{32,})"),
}
_SHORTEST = {"assign": 8, "access": 16, "hex": 32}
_TOKENS = re.compile(r"[A-Za-z0-9+/]{16,}"), re.compile(r"[A-Za-z0-9_-]{16,}")

#: Encodings from the smallest alphabet to the largest, in the order of their values.
ENCODINGS = {
    "hex": "0123456789abcdef",
    "upper hex": "0123456789ABCDEF",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "lower base36": string.digits + string.ascii_lowercase,
    "upper base36": string.digits + string.ascii_uppercase,
    "base62": string.digits + string.ascii_uppercase + string.ascii_lowercase,
    "base64": string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/",
    "url-safe base64": string.ascii_uppercase + string.ascii_lowercase + string.digits + "-_",
}
_PLACES = {name: {c: i for i, c in enumerate(letters)} for name, letters in ENCODINGS.items()}
_SETS = {name: frozenset(letters) for name, letters in ENCODINGS.items()}
_MIXTURE = frozenset(string.ascii_lowercase), frozenset(string.ascii_uppercase), frozenset(string.digits)

#: Percent of each letter a to z in ordinary text.
_LETTERS = (8.2, 1.5, 2.8, 4.3, 12.7, 2.2, 2.0, 6.1, 7.0, 0.15, 0.77, 4.0, 2.4, 6.7, 7.5, 1.9, 0.095, 6.0, 6.3, 9.1, 2.8, 0.98, 2.4, 0.15, 2.0, 0.074)
_ORDINARY = (
    {c: math.log(0.87 * p / 100) for c, p in zip(string.ascii_lowercase, _LETTERS, strict=True)}
    | {c: math.log(0.05 * p / 100) for c, p in zip(string.ascii_uppercase, _LETTERS, strict=True)}
    | dict.fromkeys(string.digits, math.log(0.04 / 10))
    | dict.fromkeys("+/-_", math.log(0.04 / 2))
)


def encoding_of(token: str) -> str | None:
    """The smallest encoding that has all characters; None for plain words and numbers.

    Hyphens and underscores join words, dates and serial numbers too, so a token
    with them is taken as encoded only if it has letters of both cases and digits.
    """
    if token.isdigit() or (token.isalpha() and (token[1:].islower() or token.isupper())):
        return None
    used = set(token)
    if used & {"-", "_"} and not all(used & kind for kind in _MIXTURE):
        return None
    return next((name for name, known in _SETS.items() if used <= known), None)


def _tail(z: float) -> float:
    """Two-sided probability of a standard normal value at least this far out."""
    return math.erfc(abs(z) / math.sqrt(2))


def battery(token: str, encoding: str) -> tuple[float, float, float]:
    """Probabilities that random characters look at least as odd: uniformity, runs, correlation."""
    places, size, n = _PLACES[encoding], len(ENCODINGS[encoding]), len(token)
    x = [places[c] for c in token]
    chi = size / n * sum(k * k for k in Counter(x).values()) - n
    free = size - 1  # the statistic's variance is exact for uniform characters
    uniform = _tail(max(0.0, (chi - free) / math.sqrt(2 * free * (n - 1) / n)))
    middle = (size - 1) / 2
    high = [v > middle for v in x]
    changes = sum(a != b for a, b in zip(high, high[1:], strict=False))
    runs = _tail((changes - (n - 1) / 2) / (math.sqrt(n - 1) / 2))
    spread = (size * size - 1) / 12
    serial = sum((a - middle) * (b - middle) for a, b in zip(x, x[1:], strict=False)) / spread
    return uniform, runs, _tail(serial / math.sqrt(n - 1))


def surprise(token: str, encoding: str) -> float:
    """Bound on the probability that ordinary text yields a string as unlike itself."""
    text = sum(_ORDINARY[c] for c in token)
    return math.exp(min(0.0, text + len(token) * math.log(len(ENCODINGS[encoding]))))


def _outermost(found: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The distinct spans that lie in no other one, by start."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(set(found), key=lambda x: (x[0], -x[1])):
        if not out or end > out[-1][1]:
            out.append((start, end))
    return out


def find_secrets(text: str, false_share: float = 0.001, level: float = 0.001) -> list[tuple[int, int, str]]:
    """Spans ``(start, end, kind)`` in code points, by start and then kind.

    ``level`` is the probability at which each test of the battery calls a
    random string not random. Findings that overlap a known form are left out.
    A token may be tested whole and between its hyphens; of findings within each
    other the longest stays.
    """
    found = []
    for kind, pattern in _BASE.items():
        if kind != "access" or "AKIA" in text:
            found += [(*m.span(), kind) for m in pattern.finditer(text) if len(m[1]) >= _SHORTEST[kind]]
    known = _outermost([x[:2] for x in found])
    ends = [end for _, end in known]
    tested = []
    for start, end in {m.span() for pattern in _TOKENS for m in pattern.finditer(text)}:
        at = bisect_left(ends, start + 1)  # the first known form that ends after the token's start
        encoding = encoding_of(text[start:end])
        if encoding and (at == len(known) or known[at][0] >= end):
            tested.append((surprise(text[start:end], encoding), start, end, encoding))
    tested.sort()
    passed = max((k for k, x in enumerate(tested, 1) if x[0] <= false_share * k / len(tested)), default=0)
    random = [(a, b) for _, a, b, encoding in tested[:passed] if min(battery(text[a:b], encoding)) >= level]
    found += [(a, b, "random") for a, b in _outermost(random)]
    return sorted(found, key=lambda x: (x[0], KINDS.index(x[2])))


_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))


def scan(docs: DataFrame, text: str = "text", **options) -> DataFrame:
    """Add ``secrets``, the spans of :func:`find_secrets` in each whole text; null has none."""

    def work(texts: pa.Array) -> list[pa.Array]:
        spans = (find_secrets(t, **options) if t else [] for t in map(pa.StringScalar.as_py, texts))
        return [pa.array([[{"start": a, "end": b, "kind": k} for a, b, k in x] for x in spans], _SPANS)]

    return add_columns(docs, [text], "secrets array<struct<start: bigint, end: bigint, kind: string>>", lambda: work)


def redact(docs: DataFrame, text: str = "text", mark: str = "[secret]", **options) -> DataFrame:
    """Put ``mark`` in place of each secret (overlapping ones together); keep all rows and columns."""

    def hidden(value: str | None) -> str | None:
        spans = find_secrets(value, **options) if value else []
        if not spans:
            return value
        out, at = [], 0
        for start, end, _ in spans:
            if start >= at:
                out += [value[at:start], mark]
            at = max(at, end)
        return "".join([*out, value[at:]])

    def work(texts: pa.Array) -> list[pa.Array]:
        return [pa.array([hidden(t.as_py()) for t in texts], pa.string())]

    return add_columns(docs, [text], f"`{text}` string", lambda: work).select(*(F.col(f"`{c}`") for c in docs.columns))
