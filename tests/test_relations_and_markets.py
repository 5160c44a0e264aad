"""Breaks, lags, pooling, look-alikes, splits and breadth by hand and by brute force; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from comove.plans import pairs, relations
from comove.sources.tables import SCHEMAS
from comove.streaming import silence

D = dt.date
M = [D(2000 + i // 12, i % 12 + 1, 1) for i in range(120)]
FEATURES = "pair_id long, exchange_code string, period date, indicator_pct_change double, return_pct double"
BARS = "exchange_code string, symbol string, trade_date date, open double, high double, low double, close double, volume long"


# ------------------------------------------------------------------ breaks

def squared_residuals(x, y):
    if min(x) == max(x):
        return float(((y - y.mean()) ** 2).sum())
    return float(((y - np.polyval(np.polyfit(x, y, 1), x)) ** 2).sum())


def test_breaks_equal_all_cuts():
    draw = np.random.default_rng(1)
    for n in (24, 30, 37, 44):
        for _ in range(6):
            x, slopes = draw.normal(size=n), draw.choice([-3.0, 0.0, 2.0], 3)
            x[:draw.integers(0, 14)] = 0.5  # a constant beginning
            y = x * slopes[np.minimum(np.arange(n) // 13, 2)] + draw.normal(size=n) * 0.3
            penalty = 3 * math.log(n) * squared_residuals(x, y) / n
            cuts = [c for k in range(3) for c in itertools.combinations(range(12, n - 11), k)
                    if all(b - a >= 12 for a, b in zip((0, *c), (*c, n)))]
            cost = lambda c: sum(squared_residuals(x[a:b], y[a:b]) for a, b in zip((0, *c), (*c, n))) + penalty * len(c)
            best = min(cuts, key=cost)
            assert relations.segment_starts(x, y) == relations.segment_starts(x * -40, y * 0.01) == [0, *best]


def test_segments_by_hand(spark):
    changes = [float(i % 5) for i in range(40)]
    rows = [(1, "X", M[i], c, 2 * c if i < 20 else 5 - c) for i, c in enumerate(changes)]
    rows += [(1, "X", M[50], None, 1.0), *[(2, "X", M[i], 1.0, float(i)) for i in range(5)], (3, "X", M[0], None, None)]
    found = sorted(tuple(r) for r in relations.segments_of(spark.createDataFrame(rows, FEATURES)).collect())
    assert found == [(1, 1, M[0], M[19], 20, pytest.approx(2.0), pytest.approx(1.0)),
                     (1, 2, M[20], M[39], 20, pytest.approx(-1.0), pytest.approx(-1.0)), (2, 1, M[0], M[4], 5, None, None)]


# ------------------------------------------------------------------ lags and pooling

@pytest.fixture(scope="module")
def noisy(spark):
    draw, rows = random.Random(2), []
    for pair in range(6):
        for i in range((14, 20, 40, 90, 30, 11)[pair]):
            change = 1.0 if pair == 4 else draw.choice((None, *range(-5, 6)) if i % 7 == 0 else range(-5, 6))
            rows.append((pair, "XA" if pair < 3 else "XB", M[i], None if change is None else float(change), draw.gauss(0, 3) + (change or 0)))
    return rows, spark.createDataFrame(rows, FEATURES)


def test_lagged_effects_equal_a_plain_solver(noisy):
    rows, table = noisy
    found = {(r.pair_id, r.lag): (r.n, r.coefficient, r.r2) for r in relations.lagged_effects(table).collect()}
    assert len(found) == 24
    for pair in range(6):
        own = [r for r in rows if r[0] == pair]
        used = [([own[i - lag][3] for lag in range(4)], own[i][4]) for i in range(3, len(own)) if None not in [own[i - lag][3] for lag in range(4)]]
        if len(used) < 12 or pair == 4:
            assert all(found[pair, lag] == (len(used), None, None) for lag in range(4))
            continue
        x, y = np.array([[1, *u] for u, _ in used]), np.array([v for _, v in used])
        solved = np.linalg.lstsq(x, y, rcond=None)[0]
        r2 = 1 - ((y - x @ solved) ** 2).sum() / ((y - y.mean()) ** 2).sum()
        assert all(found[pair, lag] == (len(used), pytest.approx(solved[lag + 1]), pytest.approx(r2)) for lag in range(4))


def test_one_lag_is_the_plain_regression(spark, noisy, monkeypatch):
    monkeypatch.setattr(pairs, "features", lambda *_: noisy[1])
    plain = {r.pair_id: r for r in pairs.return_regression(spark, "").collect()}
    for r in relations.lagged_effects(noisy[1], [0]).collect():
        line = plain[r.pair_id]
        assert (r.n, r.coefficient, r.r2) == (line.n, *[None if v is None else pytest.approx(v) for v in (line.slope, line.r2)])


def test_uncertain_slopes_are_drawn_to_their_exchange(noisy):
    rows, table = noisy
    found = {r.pair_id: r for r in relations.pooled_slopes(table).collect()}
    assert set(found) == {0, 1, 2, 3}
    for pair, r in found.items():
        x, y = map(np.array, zip(*[(x, y) for p, _, _, x, y in rows if p == pair and x is not None]))
        error = math.sqrt(squared_residuals(x, y) / (len(x) - 2) / ((x - x.mean()) ** 2).sum())
        assert r.slope_error == pytest.approx(error) and r.n == len(x)
        assert min(r.slope, r.exchange_mean) <= r.pooled_slope <= max(r.slope, r.exchange_mean)
    assert found[3].weight == 1.0 and found[3].pooled_slope == found[3].slope  # alone at its exchange
    spread = np.var([found[p].slope for p in range(3)], ddof=1)
    assert all(found[p].weight == pytest.approx(spread / (spread + found[p].slope_error ** 2)) for p in range(3))


# ------------------------------------------------------------------ instruments


# ------------------------------------------------------------------ silent series

def test_alerts_come_once_and_are_withdrawn(spark, tmp_path):
    at = lambda n: dt.datetime(2020, 1, 1, 9) + dt.timedelta(n)
    def land(name, rows):
        spark.createDataFrame([(s, M[0], v, t, "final", None) for s, v, t in rows], SCHEMAS["indicator_readings"]).coalesce(1).write.parquet(f"{tmp_path}/in/{name}")
    def alerts(now):
        found = silence.run_silence_alerts(spark, f"{tmp_path}/in/*", f"{tmp_path}/state", now).collect()
        assert all(r.alert_at == r.last_report + dt.timedelta(60) for r in found) and len(found) == len(set(found))
        return sorted((r.series_id, r.last_report) for r in found)
    land("a", [("S", 1.0, at(0)), ("S", 1.0, at(0)), ("S", 2.0, at(60)), ("S", None, at(100)), ("S", float("nan"), at(110)),
               ("S", 3.0, at(200)), ("T", None, at(0)), ("s", 1.0, at(190)), ("S", 9.0, at(900))])
    assert alerts(at(260)) == [("S", at(60)), ("s", at(190))]
    assert alerts(at(261)) == [("S", at(60)), ("S", at(200)), ("s", at(190))]
    land("b", [("S", 5.0, at(115)), ("s", 5.0, at(205))])
    assert alerts(at(261)) == [("S", at(115)), ("S", at(200))]


def test_no_readings_have_no_alerts_and_no_latest_month(spark, tmp_path):
    from comove.streaming import series_latest

    spark.createDataFrame([], SCHEMAS["indicator_readings"]).write.parquet(f"{tmp_path}/in")
    assert silence.run_silence_alerts(spark, f"{tmp_path}/in", f"{tmp_path}/a").count() == 0
    assert series_latest.run_series_latest(spark, f"{tmp_path}/in", f"{tmp_path}/b").count() == 0
