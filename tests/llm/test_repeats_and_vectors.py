"""Periodic runs, vector codes and neighbour search on small invented rows, against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest

from comove.llm import neighbours, repeats, vector_codes

VECTORS = "vec_id long, label string, embedding array<float>, code string"


def plain_runs(words):
    """Every shift is tried, and the smallest period of a stretch wins."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            if at + period - start >= max(6, 4 * period):
                found.setdefault((start, at + period - start), period)
            at += 1
    return sorted((start, length, period) for (start, length), period in found.items())


def test_runs_equal_brute_force():
    draw = random.Random(11)
    for _ in range(4000):
        letters, words = "abcd"[:draw.randint(1, 4)], []
        while len(words) < draw.randint(0, 60):
            words += (draw.choices(letters, k=draw.randint(1, 7)) * 12)[:draw.randint(1, 50)]
        assert repeats.find_runs(words) == plain_runs(words)


def test_a_run_is_collapsed_to_its_first_period():
    words = "say it again and again and again and again and again then stop".split()
    assert repeats.find_runs(words) == [(2, 9, 2)]
    assert repeats.collapse(words, [(2, 9, 2)]) == "say it again and then stop".split()


def test_runs_of_odd_texts(spark):
    texts = [None, "", " \t\n", "a b " * 6, "long " * 60_000, "a a a a a", "é\x1fé é\x1fé"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    rows = {r.doc_id: r for r in repeats.report_repeats(docs).collect()}
    assert [rows[i].n_runs for i in range(7)] == [0, 0, 0, 1, 1, 0, 0]
    assert (rows[4].start, rows[4].length, rows[4].period, rows[4].exponent_milli) == (0, 60_000, 1, 60_000_000)
    assert rows[0][2:6] == (None,) * 4 and rows[0].runs_sha256 == rows[0].collapsed_sha256 == rows[1].collapsed_sha256
    assert repeats.report_repeats(docs.limit(0)).count() == 0


# ------------------------------------------------------------------ vector codes

def test_nearest_entries_equal_brute_force():
    draw = np.random.default_rng(12)
    for _ in range(200):
        parts, entries = draw.integers(-6, 7, (80, 3)), draw.integers(-6, 7, (draw.integers(1, 9), 3))
        found, least = vector_codes.nearest_entries(parts, entries, draw.integers(0, len(entries), 80))
        every = ((parts[:, None] - entries[None]) ** 2).sum(axis=2)
        assert (found == every.argmin(axis=1)).all() and (least == every.min(axis=1)).all()


def plain_codebooks(rows):
    """Whole comparisons in each round; rows are (vectors, parts, places)."""
    books = [rows[:16, p].copy() for p in range(8)]
    for done in range(7):
        every = [((rows[:, p, None] - books[p][None]) ** 2).sum(axis=2) for p in range(8)]
        if done == 6:
            return books, np.stack([e.argmin(axis=1) for e in every], axis=1), sum(e.min(axis=1) for e in every)
        for p, nearest in enumerate(e.argmin(axis=1) for e in every):
            for j in range(len(books[p])):
                if (nearest == j).any():
                    books[p][j] = rows[nearest == j, p].sum(axis=0) // (nearest == j).sum()


@pytest.mark.parametrize("n", [5, 400])
def test_codes_equal_plain_rounds(spark, n):
    vectors = np.random.default_rng(13).normal(size=(n, 24)).astype(np.float32)
    vectors[n // 2:n // 2 + 2] = vectors[0]
    unusable = [None, [], [None] * 24, [float("nan")] * 24, [float("inf")] + [0.0] * 23, [1.0]]
    rows = [(i, "a", v.tolist(), "x") for i, v in enumerate(vectors)] + [(n + i, None, v, "x") for i, v in enumerate(unusable)]
    found, books = vector_codes.compress(spark.createDataFrame(rows, VECTORS).select("vec_id", "embedding"))
    expected, codes, errors = plain_codebooks(np.floor(vectors.astype(float) * 4096).astype(int).reshape(n, 8, 3))
    assert {r.vec_id: (list(r.code), r.error) for r in found.collect()} == {
        i: (c, e) for i, (c, e) in enumerate(zip(codes.tolist(), errors.tolist()))}
    assert all((a == b).all() for a, b in zip(books, expected))


def test_no_vectors_have_no_codes(spark):
    found, books = vector_codes.compress(spark.createDataFrame([(1, None, None, "x")], VECTORS).select("vec_id", "embedding"))
    assert found.count() == 0 and books == []


# ------------------------------------------------------------------ neighbours

def test_chi_square_quantile():
    squares = (np.random.default_rng(14).normal(size=(200_000, 8)) ** 2).sum(axis=1)
    assert np.mean(squares < neighbours.chi_square_quantile(0.9, 8)) == pytest.approx(0.9, abs=0.005)


def test_neighbours_equal_brute_force(spark):
    draw = np.random.default_rng(15)
    centres = draw.normal(size=(40, 12)) * 3
    vectors = centres[draw.integers(0, 40, 6000)] + draw.normal(size=(6000, 12)) * 0.4
    vectors *= draw.lognormal(0, 0.3, size=(6000, 1))
    vectors = vectors.astype(np.float32).astype(float)
    vectors[1000:3000] = vectors[1000]  # a third of all rows are copies
    rows = spark.createDataFrame([(i, "a", v.tolist(), "x") for i, v in enumerate(vectors)], VECTORS)
    found = {}
    for r in neighbours.nearest_neighbours(rows, rows.where("vec_id % 40 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    hits = 0
    assert set(found) == set(range(0, 6000, 40))
    for query, listed in found.items():
        scores = (vectors * vectors[query]).sum(axis=1)
        expected = [i for i in np.lexsort((np.arange(6000), -scores)) if i != query][:20]
        assert len(listed) == 20 and listed == sorted(listed, key=lambda x: (-x[1], x[0]))
        assert np.allclose([s for _, s in listed], scores[[i for i, _ in listed]], rtol=1e-12)
        hits += len({i for i, _ in listed} & set(expected))
    assert hits >= 0.95 * 20 * len(found)


def test_neighbours_of_odd_rows(spark):
    vectors = [[1.0, 0.0], [1.0, 0.0], [0.0, 2.0], [0.0, 0.0], None, [None, 1.0], [float("nan"), 1.0], [-1.0, 0.0], [1.0]]
    rows = spark.createDataFrame([(i, "a", v, "x") for i, v in enumerate(vectors)] + [(0, "b", vectors[0], "y"), (None, "a", [1.0, 1.0], "x")], VECTORS)
    found = neighbours.nearest_neighbours(rows, rows)
    assert {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in found.collect() if r.query_id in (0, 2)} == {
        (0, 1): (1, 1.0), (0, 2): (2, 0.0), (0, 3): (7, -1.0), (2, 1): (0, 0.0), (2, 2): (1, 0.0), (2, 3): (7, 0.0)}
    assert {r.query_id for r in found.collect()} == {0, 1, 2, 7}
    assert neighbours.nearest_neighbours(rows.limit(0), rows).count() == 0
