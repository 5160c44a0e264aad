"""Hand-worked cases for publishing, dashboard pages and analyses; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from comove.plans import bars as bar_jobs
from comove.plans import curation, dashboard
from comove.plans import features as feature_jobs
from comove.plans import pairs
from comove.sources.tables import SCHEMAS


def month(n: int) -> dt.date:
    return dt.date(2000 + n // 12, n % 12 + 1, 1)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Two instruments of one venue, one series and one pairing; A has no bar in its third month."""
    base = str(tmp_path_factory.mktemp("tables"))
    seen = dt.datetime(2030, 1, 1)
    prices = {("A", 0): 10.0, ("A", 1): 11.0, ("A", 3): 22.0, ("B", 1): 50.0, ("B", 2): 25.0}
    bars = [(s, "XTST", month(m), p, p, p, p, None if s == "B" else 5, "v", seen) for (s, m), p in prices.items()]
    tables = {
        "daily_bars": bars + [("a ", "XTST", dt.date(2000, 1, 31), 9.0, 12.0, 8.0, 10.0, 7, "v", seen)],
        "indicator_readings": [("S", month(m), 100.0 + m, seen, "final", None) for m in range(4)],
        "pairings": [(1, "S", "XTST", "A", None, seen)],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{base}/{name}.parquet")
    return base


def test_exchange_summary_by_hand(spark, folder):
    found = {r.period: tuple(r)[2:] for r in bar_jobs.exchange_monthly_summary(spark, folder).collect()}
    assert found[month(0)] == (1, 2, 12, 0, None)
    assert found[month(1)][:4] == (2, 2, 5, 1) and found[month(1)][4] == pytest.approx(10.0)
    # A's return in month 3 has no month before it to compare with.
    assert found[month(2)] == (1, 1, None, 1, -50.0) and found[month(3)] == (1, 1, 5, 0, None)


def test_published_files_are_reported_and_served(spark, folder):
    report = {r.column_name: (r.position, r.n_rows, r.n_null) for r in feature_jobs.publish_with_report(spark, folder).collect()}
    assert len(report) == 15 and report["period"] == (1, 4, 0) and report["pair_id"] == (2, 4, 0)
    assert report["return_pct"][1:] == (4, 3) and report["rolling_corr"][1:] == (4, 4)
    kept, last = feature_jobs.latest_report(spark, "feature_csv")
    assert kept.count() == 15 and last.count() == 4
    assert {r.period for r in feature_jobs.published_csv(spark).collect()} == {month(m) for m in range(4)}


def test_building_the_table_keeps_its_report(spark, folder):
    feature_jobs.build_feature_table(spark, folder)
    report, last = feature_jobs.latest_report(spark, "feature_table")
    assert report.where("column_name = 'indicator'").first().n_rows == 4 and last.count() == 4
    assert feature_jobs.published(spark).count() == 4


def test_pages_are_served_without_building_again(spark, folder, monkeypatch):
    first = dashboard.serve_dashboard_pages(spark, folder).collect()
    monkeypatch.setattr(dashboard, "features", None)
    assert sorted(map(str, dashboard.serve_dashboard_pages(spark, folder).collect())) == sorted(map(str, first))
    panels = {p: sum(r.panel == p for r in first) for p in ("metric", "zscore", "correlation", "change", "recent")}
    assert panels == {"metric": 4, "zscore": 8, "correlation": 4, "change": 8, "recent": 52}
    card = next(r for r in first if r.panel == "metric" and r.series == "indicator")
    assert (card.period, card.value, card.text, card.delta_text) == (month(3), 103.0, "103.0", "1.0 vs last month")


def test_explained_share_of_a_line_and_of_noise(spark):
    change = [None, 1.0, 2.0, 3.0, 4.0, 4.0, 4.0]
    returns = [1.0, 3.0, 5.0, 7.0, None, 2.0, 2.0]
    table = spark.createDataFrame([(1, month(i), c, r) for i, (c, r) in enumerate(zip(change, returns))],
                                  "pair_id long, period date, indicator_pct_change double, return_pct double")
    found = {r.period: (r.n_pairs, r.explained_share) for r in pairs.explained_shares(table, [(3, 2)]).collect()}
    assert found[month(1)] == (1, None) and found[month(3)] == (3, pytest.approx(1.0))
    assert found[month(5)][0] == 2 and found[month(5)][1] == pytest.approx(1.0)
    assert found[month(6)] == (2, None)  # both pairs are equal


def test_a_repeating_year_is_adjusted_to_its_mean(spark):
    pattern = [3, -1, 0, 5, -2, 1, 4, -6, 2, -3, -4, 1]
    rows = [("S", month(i), 50.0 + pattern[i % 12]) for i in range(36)] + [("T", month(i), 1.0) for i in range(12)]
    found = curation.adjust_seasonally(spark.createDataFrame(rows, "series_id string, period date, value double")).collect()
    assert all(r.adjusted == pytest.approx(50.0) and r.seasonal_effect == pytest.approx(pattern[r.period.month - 1])
               for r in found if r.series_id == "S")
    assert sum(r.trend is not None for r in found) == 24
    assert {(r.trend, r.adjusted) for r in found if r.series_id == "T"} == {(None, None)}


def test_returns_around_publications_by_hand(spark, tmp_path):
    late = dt.datetime(2030, 1, 1)
    # The value of month 2 is published on Saturday 8 April 2000, then revised; the market opens again on Monday.
    readings = [("S", month(0), 5.0, dt.datetime(2000, 2, 1, 9), "final", None),
                ("S", month(1), 5.0, dt.datetime(2000, 3, 1, 9), "final", None),
                ("S", month(2), 7.0, dt.datetime(2000, 4, 8, 9), "final", None),
                ("S", month(2), 1.0, dt.datetime(2000, 5, 8, 9), "revised", None),
                ("S", month(4), 9.0, dt.datetime(2000, 4, 10, 9), "final", None)]
    closes = {dt.date(2000, 4, 6): 100.0, dt.date(2000, 4, 7): 110.0, dt.date(2000, 4, 9): None,
              dt.date(2000, 4, 10): 55.0, dt.date(2000, 4, 12): 66.0}
    tables = {"indicator_readings": readings, "pairings": [(1, "S", "XTST", " a", None, late)],
              "daily_bars": [("A", "XTST", d, c, c, c, c, 1, "v", late) for d, c in closes.items()]}
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    found = {(r.direction, r.day): (r.n_events, round(r.mean_return_pct, 9))
             for r in pairs.release_event_study(spark, str(tmp_path)).collect()}
    assert found == {("up", -1): (1, 10.0), ("up", 0): (1, -50.0), ("up", 1): (1, 20.0)}


def test_slumps_by_hand(spark):
    closes = [100.0, 100.0, 90.0, 70.0, None, 70.0, 100.0, 120.0, 110.0, 130.0, 60.0]
    levels = [9.0, 8.0, 5.0, 6.0, 1.0, 5.0, 7.0, 7.0, 7.0, None, 3.0]
    table = spark.createDataFrame([(1, month(i), c, x) for i, (c, x) in enumerate(zip(closes, levels))],
                                  "pair_id long, period date, close double, indicator double")
    found = sorted(tuple(r)[1:] for r in pairs.slumps(table).collect())
    assert [f[:3] + f[4:] for f in found] == [(month(1), month(3), month(6), month(2), -2.0),
                                             (month(9), month(10), None, month(10), None)]
    assert [round(f[3], 9) for f in found] == [-30.0, round(-700 / 13, 9)]


def test_moments_do_not_depend_on_the_machines_time_zone(spark, monkeypatch):
    import time

    from comove.operators import curate

    rows = spark.createDataFrame([(1, "2020-01-01 00:00:00"), (2, "2020-01-01 02:00:00")], "k int, t string").select(
        "k", F.col("t").cast("timestamp_ntz").alias("received_at"))
    for zone in ("UTC", "America/New_York", "Asia/Tokyo"):
        monkeypatch.setenv("TZ", zone)
        time.tzset()
        assert [r.k for r in curate.bars_known_at(rows, dt.datetime(2020, 1, 1)).collect()] == [1]
    monkeypatch.undo()
    time.tzset()


def test_the_library_runs_in_a_plain_session(tmp_path, folder):
    """A fresh process without any Spark configuration can build the table."""
    import os
    import subprocess
    import sys

    code = ("from comove.session import local_session; from comove.plans import features; "
            f"print(features.build_feature_table(local_session(2), {folder!r}).count())")
    env = {k: v for k, v in os.environ.items() if not k.startswith("SPARK")} | {"SPARK_CONF_DIR": str(tmp_path)}
    done = subprocess.run([sys.executable, "-c", code], env=env, capture_output=True, text=True, timeout=300)
    assert done.stdout.strip().endswith("4"), done.stderr[-2000:]
