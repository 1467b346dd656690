"""Document fingerprints by winnowing.

A text is a sequence of words; every k words in a row have a hash. Of every
``window`` neighbouring hashes the smallest is selected, the rightmost of equal
ones, together with its position. Whatever ``k + window - 1`` words two texts
share, they share a selected hash, and the position says where. All of it is
Spark SQL expressions over one row, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

GRAM_WORDS = 3
WINDOW = 4
#: Low bits of a selected value, which hold how far its gram is from the end of
#: the range. The bits above hold the hash, so that the smallest value is the
#: smallest hash, and of equal ones the rightmost.
POSITION_BITS = 24


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), body)[0]


def _gram(hashes: Column, i: Column, k: int) -> Column:
    top = F.shiftrightunsigned(F.xxhash64(*(F.get(hashes, i + j) for j in range(k))), POSITION_BITS + 1)
    place = F.lit((1 << POSITION_BITS) - 1) - i % (1 << POSITION_BITS)
    return F.shiftleft(top, POSITION_BITS).bitwiseOR(place.cast("long"))


def fingerprint(text: Column, k: int = GRAM_WORDS, window: int = WINDOW) -> Column:
    """Selected hashes with their positions, in text order: an array of longs.

    A text with fewer than ``k`` words has one hash, of all of them; one that is
    null or has no words has an empty array. Equal texts have equal arrays.
    """
    words = F.filter(F.split(F.coalesce(text, F.lit("")), "[ \\t\\n\\r\\f\\x0b]+"), lambda w: w != "")

    def grams(h: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.greatest(F.size(h) - k, F.lit(0))), lambda i: _gram(h, i, k))

    def select(g: Column) -> Column:
        at = F.sequence(F.lit(1), F.greatest(F.size(g) - window + 1, F.lit(1)))
        return F.array_distinct(F.transform(at, lambda i: F.array_min(F.slice(g, i, window))))

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    none = F.array().cast("array<long>")
    return _let(hashes, lambda h: F.when(F.size(h) == 0, none).otherwise(_let(grams(h), select)))


def as_text(selected: Column) -> Column:
    """A fingerprint as a string: hexadecimal values, comma-joined."""
    return F.array_join(F.transform(selected, lambda x: F.hex(x)), ",")


def hashes_only(selected: Column) -> Column:
    """The distinct hashes of a fingerprint, without positions."""
    return F.array_distinct(F.transform(selected, lambda x: F.shiftright(x, POSITION_BITS)))


def likeness(a: Column, b: Column) -> Column:
    """Shared hashes of all hashes in two results of ``hashes_only``, 0 to 1; two
    empty ones are alike."""

    def share(common: Column) -> Column:
        every = F.size(a) + F.size(b) - common
        return F.when(every == 0, F.lit(1.0)).otherwise(common / every)

    return _let(F.size(F.array_intersect(a, b)), share)
