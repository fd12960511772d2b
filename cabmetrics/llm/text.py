"""Whole texts of Arrow batches as NumPy arrays: blocks, words and hashes.

The operators that scan texts work on the bytes of many texts at once. Nothing
here cuts a text: a text longer than a block is a block of its own.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from cabmetrics.session import fresh_path

BLOCK_BYTES = 1 << 19
#: Columns are added to about so many bytes of rows at once.
BATCH_BYTES = 1 << 22
_ODD = np.uint64(0x9E3779B97F4A7C15)
_ODD_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_CODES = np.random.default_rng(20260301).integers(1, 1 << 63, 256, dtype=np.uint64)

#: Bytes of words: digits, letters after lower-casing A-Z, everything non-ASCII.
WORD_BYTES = np.zeros(256, bool)
WORD_BYTES[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32


def text_blocks(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(first row, bytes, offsets)`` of consecutive rows; null is an empty text."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + block_bytes, "right")) - 1
        end = min(max(end, row + 1), len(texts))
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def spans(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and rows of the maximal runs of ``inside`` that stay within a row."""
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(inside))]
    begins[edges] = inside[edges]
    stops[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers_to(n: int) -> list[np.ndarray]:
    if len(_powers[0]) < n:
        n = 1 << (n - 1).bit_length()
        for k, base in enumerate((_ODD, _ODD_INVERSE)):
            factors = np.full(n, base, np.uint64)
            factors[0] = 1
            _powers[k] = np.multiply.accumulate(factors)
    return _powers


def range_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the ranges ``codes[start:end]``, equal for equal contents."""
    powers, inverses = _powers_to(len(codes) + 1)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * powers[: len(codes)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts])


def byte_codes(data: np.ndarray) -> np.ndarray:
    """The random 64-bit code of each byte, for :func:`range_hashes`."""
    return _BYTE_CODES[data]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Starts, ends, rows and hashes of the lower-cased words of a block."""
    data = LOWER[data]
    starts, ends, rows = spans(WORD_BYTES[data], offsets)
    return starts, ends, rows, range_hashes(byte_codes(data), starts, ends)


def windows(rows: np.ndarray, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First words and hashes of all windows of ``size`` words within one row."""
    first = np.flatnonzero(rows[: len(rows) - size + 1] == rows[size - 1 :]) if len(rows) >= size else np.zeros(0, np.int64)
    return first, range_hashes(hashes, first, first + size)


def release_memory() -> None:
    """Give freed memory back to the system: Python workers live on after a task and would keep it."""
    _powers[:] = [np.ones(1, np.uint64)] * 2
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only where the C library is glibc
    if trim:
        trim(0)


def saved(frame: DataFrame) -> DataFrame:
    """The frame written once to the shared checkpoint folder and read back."""
    path = fresh_path(frame.sparkSession, "llm")
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def add_columns(
    frame: DataFrame, inputs: list[str], ddl: str, make: Callable[[], Callable[..., list]]
) -> DataFrame:
    """Add the columns of ``ddl``, computed batch by batch from the ``inputs`` columns.

    ``make()`` runs once per task and returns the function of some rows' input
    arrays. Columns of the same names are replaced; all others pass through.
    """
    added = T.StructType.fromDDL(ddl)
    taken = {name.lower() for name in added.names}
    kept = [f for f in frame.schema.fields if f.name.lower() not in taken or f.name in inputs]
    schema = T.StructType([f for f in kept if f.name.lower() not in taken] + added.fields)
    passed = [f.name for f in kept if f.name.lower() not in taken]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for batch in batches:
            step = max(1, len(batch) * BATCH_BYTES // max(batch.nbytes, 1))
            for part in (batch.slice(at, step) for at in range(0, len(batch), step)):
                made = work(*(part.column(name) for name in inputs))
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(name) for name in passed), *made], names=schema.names
                )
        release_memory()

    return frame.select(*(f"`{f.name}`" for f in kept)).mapInArrow(run, schema)
