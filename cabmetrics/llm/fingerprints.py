"""Document fingerprints: invertible Bloom lookup sketches of paragraphs.

A text is a set of paragraph pieces: every line, cut into pieces of at most 24
words, each with a 64-bit digest. A sketch adds each digest to three of 24 cells,
which hold a count and the digests' exclusive or. Subtracting the sketches of two
versions cancels what they share; peeling cells that hold a single digest then
recovers the digests that differ. If that gets stuck, the digests are dealt
to several sketches, and those that get stuck again are split further, so only the
stuck part grows. Everything is expressed in DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Cells in three groups of eight; a digest belongs to the cell of each group that three of its bits name.
_CELL_BITS = [(7 << shift, place << shift) for shift in (20, 27, 34) for place in range(8)]
#: A stuck sketch is split into up to so many, this many times; then digests are compared one by one.
_PARTS, _SPLITS = 32, 3
_PIECE = r"(\S+(?:[^\S\n]+\S+){0,23})"


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with the value computed once."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def _checked(value: Column) -> Column:
    """A hash whose lowest 16 bits check the others, so that a mixture of several is told apart."""
    high = value.bitwiseAND(F.lit(-1 << 16))
    return high.bitwiseOR(F.xxhash64(high).bitwiseAND(F.lit(0xFFFF)))


def digests(text: Column) -> Column:
    """The distinct digests of a text's pieces; none for null and empty texts."""
    pieces = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_PIECE))
    return F.array_distinct(F.transform(pieces, lambda x: _checked(F.xxhash64(x))))


def _cell(n: Column, x: Column, bits: Column, place: Column) -> Column:
    return F.struct(n.alias("n"), x.alias("x"), bits.alias("bits"), place.alias("place"))


def _belongs(digest: Column, cell: Column) -> Column:
    return digest.bitwiseAND(cell["bits"]) == cell["place"]


def sketch(found: Column) -> Column:
    """Cells of some digests: their number ``n``, their exclusive or ``x``, and which digests belong there."""
    empty = F.array(*(_cell(F.lit(0), *(F.lit(v).cast("bigint") for v in (0, *where))) for where in _CELL_BITS))
    return F.transform(empty, lambda cell: F.aggregate(
        F.filter(found, lambda d: _belongs(d, cell)), cell,
        lambda c, d: _cell(c["n"] + 1, c["x"].bitwiseXOR(d), c["bits"], c["place"]),
    ))


def written(cells: Column) -> Column:
    """A sketch as text."""
    return F.array_join(F.transform(cells, lambda c: F.concat(c["n"].cast("string"), F.lit(":"), F.hex(c["x"]))), " ")


def _peel(left: Column, right: Column) -> Column:
    """How many digests differ between two sketches; null if peeling gets stuck."""
    difference = F.zip_with(left, right, lambda a, b: _cell(a["n"] - b["n"], a["x"].bitwiseXOR(b["x"]), a["bits"], a["place"]))

    def singles(cells: Column) -> Column:
        alone = F.filter(cells, lambda c: (F.abs(c["n"]) == 1) & _belongs(c["x"], c) & (_checked(c["x"]) == c["x"]))
        return F.array_distinct(F.transform(alone, lambda c: F.struct(c["n"], c["x"])))

    def state(cells: Column, found: Column) -> Column:
        return _let(cells, lambda now: F.struct(now.alias("cells"), singles(now).alias("alone"), found.alias("found")))

    def step(now: Column) -> Column:
        left_over = F.transform(now["cells"], lambda cell: F.aggregate(
            F.filter(now["alone"], lambda g: _belongs(g["x"], cell)), cell,
            lambda c, g: _cell(c["n"] - g["n"], c["x"].bitwiseXOR(g["x"]), c["bits"], c["place"]),
        ))
        return state(left_over, now["found"] + F.size(now["alone"]))

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(len(_CELL_BITS))), state(difference, F.lit(0)),
        lambda now, _: F.when(F.size(now["alone"]) > 0, step(now)).otherwise(now),
        lambda now: F.when(~F.exists(now["cells"], lambda c: (c["n"] != 0) | (c["x"] != 0)), now["found"]),
    )


def _peel_split(left: Column, right: Column, salt: int = 1) -> Column:
    """The same over several sketches, to which the digests are dealt anew."""
    if salt > _SPLITS:
        return F.size(F.array_except(left, right)) + F.size(F.array_except(right, left))

    def dealt(found: Column) -> Column:
        return F.transform(found, lambda d: _checked(F.xxhash64(d, F.lit(salt))))

    def differing(a: Column, b: Column) -> Column:
        few = F.size(a) + F.size(b) <= len(_CELL_BITS)
        return F.coalesce(F.when(few, _peel(sketch(a), sketch(b))), _peel_split(a, b, salt + 1))

    def part(found: Column, k: Column, parts: Column) -> Column:
        return F.filter(found, lambda d: F.pmod(F.shiftright(d, 40), parts) == k)

    parts = F.least(F.lit(_PARTS), F.greatest(F.lit(2), F.ceil((F.size(left) + F.size(right)) / 8))).cast("int")
    return _let(F.struct(dealt(left).alias("a"), dealt(right).alias("b"), parts.alias("parts")), lambda all: F.aggregate(
        F.sequence(F.lit(0), all["parts"] - 1), F.lit(0),
        lambda total, k: total + _let(
            F.struct(part(all["a"], k, all["parts"]).alias("a"), part(all["b"], k, all["parts"]).alias("b")),
            lambda some: differing(some["a"], some["b"]),
        ),
    ))


def likeness(left: Column, right: Column, left_sketch: Column, right_sketch: Column) -> Column:
    """Share of common digests among all of two texts, 0 to 1; two texts without any are alike.

    ``left`` and ``right`` are the texts' digests, needed where their sketches are
    too small for all that differs.
    """
    total = F.size(left) + F.size(right)
    return F.when(total == 0, 1.0).otherwise(_let(
        F.coalesce(_peel(left_sketch, right_sketch), _peel_split(left, right)),
        lambda differing: (total - differing) / (total + differing),
    ))
