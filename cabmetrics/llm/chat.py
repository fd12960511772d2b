"""Chat formatting: conversations as training windows with a loss mask.

A turn is written as ``<s>role``, a line feed, the text and ``</s>``. Control
strings inside roles and texts are escaped with a backslash, so the marks can be
told apart and every turn can be read back. A conversation that exceeds the
token budget becomes several windows: prefix sums of the turns' tokens choose
spans of whole turns, every window repeats the latest system turn and as
much of the latest history as fits the history budget, and only assistant texts
that no earlier window has taught count in the loss.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from cabmetrics.llm.text import add_columns

BEGIN, END = "<s>", "</s>"
_CONTROL = re.compile(r"\\|<(?=/?s>)|\[(?=/?INST\])|<(?=unk>)")
_ESCAPED = re.compile(r"\\(\\|n)?")
_TURN = re.compile(r"<s>(.*?)\n(.*?)</s>", re.DOTALL)
_WINDOWS = "array<struct<text: string, loss: array<struct<start: int, end: int>>, n_tokens: bigint, n_repeated: int>>"


def escape(text: str) -> str:
    """Text without control strings; :func:`unescape` restores it."""
    return _CONTROL.sub(lambda m: "\\\\" if m[0] == "\\" else m[0] + "\\", text)


def unescape(text: str) -> str:
    return re.sub(r"\\(\\?)", r"\1", text) if "\\" in text else text


def split_windows(tokens: list[int], roles: list[str], budget: int, history: int) -> list[tuple[list[int], int, int]]:
    """Windows as ``(repeated turns, first new turn, end)``; every turn is new in one window.

    A window takes new turns while the latest system turn, history and new turns
    fit the budget, and one new turn at least, so a longer turn stays whole.
    """
    sums = np.concatenate(([0], np.cumsum(tokens, dtype=np.int64)))
    out, first, system = [], 0, None
    while first < len(tokens):
        oldest = int(np.searchsorted(sums, sums[first] - history))
        for start in (oldest, first):  # no history where the next turn needs its room
            repeated = [system] * (system is not None and system < start) + list(range(start, first))
            used = sum(tokens[k] for k in repeated)
            if used + tokens[first] <= budget:
                break
        end = max(first + 1, int(np.searchsorted(sums, sums[first] + budget - used, "right")) - 1)
        out.append((repeated, first, end))
        system = max((k for k in range(first, end) if roles[k] == "system"), default=system)
        first = end
    return out


def format_turns(turns: list[dict], budget: int, history: int) -> list[dict]:
    """The windows of one conversation, whose turns have ``role``, ``text`` and ``tokens``."""
    roles = [t["role"] or "" for t in turns]
    written = [(BEGIN + escape(r).replace("\n", "\\n") + "\n", escape(t["text"] or "")) for r, t in zip(roles, turns, strict=True)]
    tokens = [t["tokens"] for t in turns]
    out = []
    for repeated, first, end in split_windows(tokens, roles, budget, history):
        parts, loss, at = [], [], 0
        for k in [*repeated, *range(first, end)]:
            head, text = written[k]
            if k >= first and roles[k] == "assistant" and text:
                loss.append({"start": at + len(head), "end": at + len(head) + len(text)})
            parts += [head, text, END]
            at += len(head) + len(text) + len(END)
        out.append({
            "text": "".join(parts), "loss": loss, "n_repeated": len(repeated),
            "n_tokens": sum(tokens[k] for k in repeated) + sum(tokens[first:end]),
        })
    return out


def read_turns(windows: list[dict]) -> list[tuple[str, str]]:
    """Role and text of every turn of a conversation, read back from its windows."""
    return [
        (_ESCAPED.sub(lambda m: {"n": "\n", None: ""}.get(m[1], m[1]), role), unescape(text))
        for w in windows for role, text in _TURN.findall(w["text"])[w["n_repeated"] :]
    ]


def read_loss(windows: list[dict]) -> str:
    """All text under the loss mask, in order and unescaped."""
    return "".join(unescape(w["text"][x["start"] : x["end"]]) for w in windows for x in w["loss"])


@lru_cache(maxsize=1)
def _tokenizer(model_file: str) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=model_file)


def format_conversations(
    turns: DataFrame, model_file: str, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
    text: str = "text", budget: int = 2048, history: int = 512,
) -> DataFrame:
    """One row per conversation with ``windows``, its training examples in order.

    ``turns`` has one row per turn, in any order. Turns of equal number, repeated
    ones included, all stay, ordered by role and text. Null texts and roles are
    empty; null turn numbers come first; a null conversation is one of its own.
    ``model_file`` is the sentencepiece model whose tokens the budget counts.
    """

    def count(texts: pa.Array) -> list[pa.Array]:
        ids = _tokenizer(model_file).encode([t or "" for t in texts.to_pylist()], num_threads=1)
        return [pa.array([len(x) + 4 for x in ids], pa.int64())]  # the marks of a turn take about four

    def shape(found: pa.Array) -> list[pa.Array]:
        kind = pa.list_(pa.struct([
            ("text", pa.string()), ("loss", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
            ("n_tokens", pa.int64()), ("n_repeated", pa.int32()),
        ]))
        return [pa.array([format_turns(x.as_py(), budget, history) for x in found], kind)]

    rows = turns.select(F.col(conversation).alias("conversation"), F.col(turn).alias("turn"), F.col(role).alias("role"), F.col(text).alias("text"))
    counted = add_columns(rows, ["text"], "tokens bigint", lambda: count)
    grouped = counted.groupBy("conversation").agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text", "tokens"))).alias("turns")
    )
    shaped = add_columns(grouped, ["turns"], f"windows {_WINDOWS}", lambda: shape)
    return shaped.select(F.col("conversation").alias(conversation), "windows")
