"""Backtests on published values and regional indices; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from comove.operators import curate
from comove.plans import signals
from comove.sources.tables import SCHEMAS

M = [dt.date(2000 + i // 12, i % 12 + 1, 1) for i in range(40)]


def noon(day: dt.date, days: int = 0) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day, 12) + dt.timedelta(days)


def write(spark, folder, **tables):
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def plain_changes(releases, last):
    """Looks at all releases again for every month."""
    found = {}
    for month in (m for m in M if m <= last):
        start = dt.datetime(month.year, month.month, 1)
        known = {}
        for period, value, released in sorted(releases, key=lambda r: r[2]):
            if released < start:
                known[period] = value
        newest = sorted((p for p, v in known.items() if v is not None), reverse=True)[:2]
        if len(newest) == 2:
            found[month] = (newest[1], known[newest[0]] > known[newest[1]])
    return found


def test_known_changes_equal_a_plain_replay(spark):
    draw = random.Random(1)
    releases = {}
    for s in range(25):
        rows = {}
        for m in M[:25]:
            for _ in range(draw.choice((0, 1, 1, 1, 2, 3))):
                # Released soon after the month, or years later; at times on the first of a month at midnight.
                at = noon(m, draw.choice((20, 33, 45, 400))) + dt.timedelta(minutes=draw.randint(0, 500))
                at = draw.choice((at, at, dt.datetime(at.year, at.month, 1)))
                rows[at, m] = (m, draw.choice((None, 1.0, 2.0, 3.0)), at)
        releases[f"S{s}"] = list(rows.values())
    raw = [(s, p, v, at, "final", None) for s, rows in releases.items() for p, v, at in rows]
    found = signals.known_changes(curate.reading_releases(spark.createDataFrame(raw, SCHEMAS["indicator_readings"])), M[35])
    by_series = {s: {} for s in releases}
    for r in found.collect():
        by_series[r.series_id][r.month] = (r.earlier_period, r.rose)
    assert by_series == {s: plain_changes(rows, M[35]) for s, rows in releases.items()}


def backtest_rows(spark, folder, extra=()):
    levels = [50.0, 51.0, 49.0, None, 55.0]
    readings = [("S", m, v, noon(m, 40), "final", None) for m, v in zip(M, levels)] + list(extra)
    closes = [100.0, 110.0, 99.0, 99.0, 118.8, 118.8, 237.6]
    bars = [("a ", "X", m, c, c, c, c, 1, "v", noon(m)) for m, c in zip(M, closes)]
    pairings = [(1, "S", "X", "A", None, noon(M[0])), (2, "S", "X", "A", M[1], noon(M[0])), (3, "S", "X", "B", None, noon(M[0])),
                (4, "none", "X", "A", None, noon(M[0]))]
    path = write(spark, folder, indicator_readings=readings, daily_bars=bars, pairings=pairings)
    return {r.pair_id: tuple(r)[1:] for r in signals.indicator_signal_backtest(spark, path).collect()}


def test_backtest_by_hand(spark, tmp_path):
    # Values come out 40 days later: month 3 knows periods 0 and 1, month 4 knows 2, month 6 knows 4.
    found = backtest_rows(spark, tmp_path / "a")
    assert set(found) == {1, 2}
    # Held: month 3 (51 over 50) at 0%, not 4 and 5 (49 under 51), held in 6 (55 over 49) at 100%.
    assert found[1] == (4, 2, pytest.approx(100.0), pytest.approx(140.0))
    # From month 1 on, periods 1 and 2 are the first two; month 3 has no signal.
    assert found[2] == (3, 1, pytest.approx(100.0), pytest.approx(140.0))


def test_releases_during_a_month_do_not_change_its_decision(spark, tmp_path):
    late = [("S", M[2], 90.0, dt.datetime(2000, 7, 1), "revised", None), ("S", M[5], 1.0, noon(M[6], 3), "final", None)]
    assert backtest_rows(spark, tmp_path / "a") == backtest_rows(spark, tmp_path / "b", late)


def regional_rows(spark, folder, scale=lambda v: v):
    readings = [("A", m, float(v), noon(m), "final", None) for m, v in zip(M, (1, 2, 3))]
    readings += [("B", m, None if v is None else scale(v), noon(m), "final", None) for m, v in zip(M, (10.0, None, 30.0, 20.0))]
    readings += [("C", m, 5.0, noon(m), "final", None) for m in M[:3]] + [("unlisted", M[0], 1.0, noon(M[0]), "final", None)]
    series = [(s, "", region, None, "monthly", "SA", "", M[0]) for s, region in (("A", "north"), ("B", "north"), ("C", "south"))]
    bars = [("^QX500", "XIDX", M[i], c, c, c, c, 1, "v", noon(M[i])) for i, c in ((0, 100.0), (1, 110.0), (3, 121.0))]
    path = write(spark, folder, indicator_readings=readings, indicator_series=series, daily_bars=bars)
    return {(r.region, r.period): tuple(r)[2:] for r in signals.regional_indicator_features(spark, path).collect()}


def test_regional_index_by_hand(spark, tmp_path):
    found = regional_rows(spark, tmp_path / "a")
    assert found == {("north", M[0]): (2, pytest.approx(-1.0), 100.0, None, None),
                     ("north", M[1]): (1, pytest.approx(0.0), 110.0, pytest.approx(10.0), None),
                     ("north", M[2]): (2, pytest.approx(1.0), None, None, None),  # a month without bars
                     ("north", M[3]): (1, pytest.approx(0.0), 121.0, None, None)}


def test_rescaling_a_series_changes_nothing(spark, tmp_path):
    plain, scaled = regional_rows(spark, tmp_path / "a"), regional_rows(spark, tmp_path / "b", lambda v: 7 * v - 300)
    assert {k: v[1] for k, v in scaled.items()} == {k: pytest.approx(v[1]) for k, v in plain.items()}
