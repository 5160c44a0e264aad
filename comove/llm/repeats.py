"""Periodic runs in texts: stretches of words that repeat the same few words over and over.

A run with period q matches itself shifted by q words.  Its first two periods
start a maximal pair: two places whose following words are equal up to the
run's end, preceded by different words.  So runs are found among the maximal
pairs, and nothing has to be extended afterwards.

Suffixes are sorted, and the intervals of suffixes that share their first words
are visited from the longest shared part to the shortest.  Each interval keeps
its places in order, each place with its class: the word to its left.  Where
two children of an interval meet, their places share exactly the interval's
words, and places of different classes that lie close enough are a run.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A run has at least this many words and this many periods.
MIN_WORDS, MIN_PERIODS = 6, 4

RUNS_TYPE = "runs array<struct<start long, length long, period long>>, collapsed string"

# The two parts of a maximal pair share at least this many words.
_SHARED_WORDS = MIN_WORDS - 1


def _may_repeat(words: list[bytes]) -> bool:
    """False only if no five words in a row occur twice."""
    n = len(words) - _SHARED_WORDS + 1
    if n < 2:
        return False
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    grams = np.zeros(n, np.uint64)
    for i in range(_SHARED_WORDS):
        grams = grams * np.uint64(0x9E3779B97F4A7C15) + hashes[i:i + n]
    grams.sort()
    return bool((grams[1:] == grams[:-1]).any())


def sorted_suffixes(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of all suffixes of ``ids`` (from 1), and how many ids each shares with the next one."""
    n = len(ids)
    # ranks[k] orders the stretches of 2**k ids from each place; the end counts as 0.
    ranks = [np.append(ids, 0).astype(np.int64)]
    while (1 << len(ranks) - 1) < n and ranks[-1].max() < n:
        last, width = ranks[-1], 1 << len(ranks) - 1
        following = np.append(last[width:], np.zeros(min(width, n + 1), np.int64))
        ranks.append(np.unique(last * (last.max() + 1) + following, return_inverse=True)[1])
    order = np.argsort(ranks[-1][:n], kind="stable")
    a, b = order[:-1].copy(), order[1:].copy()
    shared = np.zeros(len(a), np.int64)
    for k in range(len(ranks) - 1, -1, -1):
        equal = ranks[k][a] == ranks[k][b]
        equal &= (a < n) & (b < n)
        step = equal.astype(np.int64) << k
        shared, a, b = shared + step, np.minimum(a + step, n), np.minimum(b + step, n)
    return order, np.append(shared, 0)


class _Pairs:
    """Collects the smallest distance of the maximal pairs that span each stretch."""

    def __init__(self, ids: np.ndarray):
        self.left = [0, *ids.tolist()]
        self.periods: dict[tuple[int, int], int] = {}

    def _add(self, a: int, b: int, shared: int) -> None:
        if self.left[a] != self.left[b]:
            stretch = (a, b + shared)
            self.periods[stretch] = min(b - a, self.periods.get(stretch, b))

    def merged(self, some: list[int], more: list[int], shared: int) -> list[int]:
        """The places of two children of an interval, whose pairs share exactly ``shared`` words.

        Of the places within reach before a place, all but the first continue
        one period and so have its class; the nearest place after it has the
        smallest distance.  Two looks thus cover all classes within reach.
        """
        if len(some) > len(more):
            some, more = more, some
        reach = shared // (MIN_PERIODS - 1)
        for place in some:
            i = bisect_left(more, place - reach)
            if i < len(more) and more[i] < place:
                self._add(more[i], place, shared)
            i = bisect_right(more, place, i)
            if i < len(more) and more[i] <= place + reach:
                self._add(place, more[i], shared)
        if len(some) < 8:
            for place in some:
                insort(more, place)
        else:
            more += some
            more.sort()
        return more


def find_runs(words: list[bytes] | list[str]) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run of ``words``, by start and period.

    A run is as long as its smallest period holds, has at least six words and
    four periods.  Runs may overlap.
    """
    if not _may_repeat(words):
        return []
    known: dict = {}
    ids = np.fromiter((known.setdefault(w, len(known) + 1) for w in words), np.int64, len(words))
    order, shared = sorted_suffixes(ids)
    pairs = _Pairs(ids)
    open_intervals: list[tuple[int, list[int]]] = []
    for place, common in zip(order.tolist(), shared.tolist()):
        places = [place]
        while open_intervals and open_intervals[-1][0] >= max(common, _SHARED_WORDS):
            depth, others = open_intervals.pop()
            places = pairs.merged(others, places, depth)
        if common >= _SHARED_WORDS:
            open_intervals.append((common, places))
    return sorted((start, end - start, period) for (start, end), period in pairs.periods.items())


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words without those that a run repeats after its first period."""
    if not runs:
        return words
    change = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]


def repeats(text: Column | str) -> Column:
    """A struct of a text's ``runs`` and its words without the repeated ones, ``collapsed``.

    Words are what spaces, tabs and line breaks separate.  Null and empty texts
    have no runs and an empty ``collapsed``.
    """

    @F.pandas_udf(RUNS_TYPE)
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found = []
            for text in texts:
                # For bytes, split() knows just these separators: space, tab, line feed, vertical tab, form feed, return.
                words = (text or "").encode("utf-8").split()
                runs = find_runs(words)
                listed = [dict(zip(("start", "length", "period"), run)) for run in runs]
                found.append((listed, b" ".join(collapse(words, runs)).decode("utf-8")))
            yield pd.DataFrame(found, columns=["runs", "collapsed"])

    return find(text)


def report_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its number of runs, its longest run and digests of both results.

    Of runs of equal length the one with the smallest start, then period, is
    reported; its columns are null where there is none.
    """
    found = docs.select(F.col(key), repeats(text).alias("_found")).select(key, "_found.*")
    longest = F.array_min(F.transform("runs", lambda r: F.struct(
        (-r["length"]).alias("order"), *[r[c].alias(c) for c in ("start", "period", "length")])))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("_longest", longest).select(
        key, F.size("runs").cast("long").alias("n_runs"), "_longest.start", "_longest.length", "_longest.period",
        F.expr("(1000 * _longest.length) div _longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
