"""Document fingerprints by winnowing.

All runs of GRAM words are hashed, and of every WINDOW consecutive hashes the
smallest is kept, the rightmost where several are equal.  Neighbouring windows
mostly keep the same hash, so a fingerprint is short; and any passage of at
least GRAM + WINDOW - 1 words that two texts share leaves a common hash in
both, with the positions where it stands.

Everything is built from Spark's own functions on arrays.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F

GRAM = 4
# A power of two: window minima come from doubling the span of each comparison.
WINDOW = 8

# White space, ASCII punctuation and the general punctuation of other scripts part words.
_BETWEEN_WORDS = r"[\x00-/:-@\[-`{-\x7f\u00a0\u2000-\u206f\u3000-\u3002]+"
# Thai, Lao, Burmese, Khmer, kana and Han characters, written without spaces, are words of their own.
_UNSPACED = r"([\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3041-\u30ff\u3400-\u9fff])"

_POSITION_BITS = 31
_LAST_POSITION = (1 << _POSITION_BITS) - 1


def fingerprint(text: Column, gram: int = GRAM, window: int = WINDOW) -> Column:
    """The marks of a text in order, as an array of longs; see mark_hash and mark_position.

    A text shorter than a gram is one gram, one with fewer grams than a window
    has the smallest of them, and one without words is a gram of its own.  A
    null or empty text has no marks.
    """
    if window < 1 or window & (window - 1):
        raise ValueError("window must be a power of two")
    words = F.array_remove(F.split(F.regexp_replace(text, _UNSPACED, " $1 "), _BETWEEN_WORDS), "")
    marks = _with(words, partial(_marks, gram=gram))
    span = 1
    while span < window:
        marks = _with(marks, partial(_least_within, distance=span))
        span *= 2
    wordless = F.when(text != "", F.array(_mark(F.xxhash64(text), F.lit(0)))).otherwise(F.array().cast("array<long>"))
    return _with(F.array_distinct(marks), lambda m: F.when(F.size(m) > 0, m).otherwise(wordless))


def mark_hash(mark: Column) -> Column:
    return F.shiftright(mark, _POSITION_BITS)


def mark_position(mark: Column) -> Column:
    """The number of words before the mark's gram."""
    return F.lit(_LAST_POSITION) - mark.bitwiseAND(F.lit(_LAST_POSITION))


def printed(marks: Column) -> Column:
    """The hashes of a fingerprint as text, equal for equal texts."""
    return F.array_join(F.transform(marks, lambda m: F.hex(mark_hash(m))), " ")


def likeness(a: Column, b: Column) -> Column:
    """Jaccard similarity of the hashes of two fingerprints; 1 when both have none."""
    hashes = F.array(*[F.array_distinct(F.transform(marks, mark_hash)) for marks in (a, b)])
    return _with(hashes, lambda h: _with(F.size(F.array_intersect(h[0], h[1])), lambda shared: F.when(
        F.size(h[0]) + F.size(h[1]) == 0, 1.0).otherwise(shared / (F.size(h[0]) + F.size(h[1]) - shared))))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), lambda v: use(v)), F.lit(0))


def _mark(value: Column, position: Column) -> Column:
    """Hash above, position below and counted down: the least mark has the
    smallest hash, and the rightmost place among equals."""
    return F.shiftleft(F.shiftrightunsigned(value, 32), _POSITION_BITS).bitwiseOR(F.lit(_LAST_POSITION) - position)


def _marks(words: Column, gram: int) -> Column:
    """One mark for every run of ``gram`` words."""
    starts = F.when(F.size(words) > 0, F.slice(words, 1, F.greatest(F.size(words) - (gram - 1), F.lit(1)))).otherwise(words)
    return F.transform(starts, lambda word, i: _mark(
        F.xxhash64(word, *[F.get(words, i + j) for j in range(1, gram)]), i))


def _least_within(values: Column, distance: int) -> Column:
    """Each value or the one ``distance`` further on, whichever is less, while both exist."""
    rest = F.size(values) - distance
    return F.when(rest > 0, F.zip_with(F.slice(values, 1, rest), F.slice(values, distance + 1, rest),
                                       lambda a, b: F.least(a, b))).otherwise(values)
