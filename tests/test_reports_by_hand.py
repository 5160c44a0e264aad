"""Hand-worked cases for reports on inputs and pairings; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from itertools import accumulate

import pytest

from comove.plans import bars as bar_jobs
from comove.plans import curation, pairs
from comove.sources.tables import SCHEMAS

SEEN = dt.datetime(2024, 1, 1)
# Monthly changes of the indicator in percent, from the second month on.
CHANGES = [1.0, -2.0, 3.0, 0.5, -1.0, 2.0, -3.0, 4.0, 1.5, -0.5, 2.5, -1.5, 0.0, 3.5, -2.5, 1.0, 2.0]


def month(n: int) -> dt.date:
    return dt.date(2020 + n // 12, n % 12 + 1, 1)


def levels(changes: list[float]) -> list[float]:
    return list(accumulate(changes, lambda level, change: level * (1 + change / 100), initial=100.0))


def bar(symbol, day, price, received=SEEN, volume=1):
    return symbol, "XTST", day, price, price, price, price, volume, "v", received


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """SAME returns twice the indicator's change plus 1 in the same month, NEXT one month later; GAP misses months."""
    base = str(tmp_path_factory.mktemp("tables"))
    same, later = [2 * c + 1 for c in CHANGES], [0.0, *(2 * c + 1 for c in CHANGES[:-1])]
    bars = [bar("SAME", month(i), p) for i, p in enumerate(levels(same))]
    bars += [bar("NEXT", month(i), p) for i, p in enumerate(levels(later))]
    bars += [bar("GAP", month(i), 5.0) for i in (0, 1, 4, 6)]
    resent, corrected = dt.date(2020, 1, 15), dt.date(2020, 1, 16)
    bars += [bar("GAP", resent, 5.0), bar("gap ", resent, 5.0), bar("GAP", corrected, 5.0),
             bar("GAP", corrected, 6.0, dt.datetime(2024, 2, 1))]
    readings = [("S", month(i), v, dt.datetime(2024, 1, 1), "final", None) for i, v in enumerate(levels(CHANGES))]
    # R: months 0, 1 and 3; month 0 was published twice, month 1 had no value at first.
    readings += [("R", month(0), 50.0, dt.datetime(2020, 2, 5), "preliminary", None),
                 ("R", month(0), 51.5, dt.datetime(2020, 3, 5), "revised", None),
                 ("R", month(1), None, dt.datetime(2020, 3, 10), "preliminary", None),
                 ("R", month(1), 52.0, dt.datetime(2020, 4, 10), "revised", None),
                 ("R", month(3), 53.0, dt.datetime(2020, 9, 30), "final", None)]
    series = [(s, None, None, None, "monthly", "SA", None, None) for s in ("S", "R", "EMPTY")]
    instruments = [(i, "XTST", s, None, "equity", None, None, None, None) for i, s in enumerate(("SAME", "NEXT", "gap "))]
    pairings = [(1, "S", "XTST", "SAME", None, SEEN), (2, "S", "XTST", "NEXT", None, SEEN), (3, "R", "XTST", "GAP", month(1), SEEN),
                (4, "LOST", "XTST", "GAP", None, SEEN), (5, "S", "XTST", "LOST", None, SEEN), (6, "S", "XTST", "SAME", month(60), SEEN)]
    for name, rows in {"daily_bars": bars, "indicator_readings": readings, "indicator_series": series,
                       "instruments": instruments, "pairings": pairings}.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{base}/{name}.parquet")
    return base


def test_regression_finds_the_line(spark, folder):
    found = {r.pair_id: r for r in pairs.return_regression(spark, folder).collect()}
    assert tuple(found[1])[1:] == pytest.approx((17, 2.0, 1.0, 1.0))
    assert found[2].r2 < 0.9
    # Too few months for a line.
    assert found[3].slope is None


def test_rolling_beta_starts_with_six_months(spark, folder):
    found = {r.period: r for r in pairs.rolling_beta(spark, folder).where("pair_id = 1").collect()}
    assert [found[month(i)].n_pairs for i in (0, 1, 6, 17)] == [0, 1, 6, 12]
    assert all(found[month(i)].beta is None for i in range(6))
    assert [found[month(i)].beta for i in range(6, 18)] == pytest.approx([2.0] * 12)


def test_lead_lag_finds_the_delay(spark, folder):
    found = {(r.pair_id, r.lag): r for r in pairs.lead_lag_correlation(spark, folder).collect()}
    assert found[1, 0].corr == pytest.approx(1.0) and found[1, 0].n_pairs == 17
    assert found[2, 1].corr == pytest.approx(1.0) and found[2, 1].n_pairs == 16
    assert max(abs(found[p, lag].corr) for p, best in ((1, 0), (2, 1)) for lag in range(-6, 7) if lag != best) < 0.95


def test_coverage_of_a_pairing_with_gaps(spark, folder):
    found = {r.pair_id: r for r in pairs.pair_coverage_overlap(spark, folder).collect()}
    # From month 1 on: readings of months 1 and 3, bars from month 1 to 6, empty months between them included.
    assert tuple(found[3])[1:] == (2, 6, 2, 0, 4, month(1), month(3))
    assert tuple(found[1])[1:] == (18, 18, 18, 0, 0, month(0), month(17))
    assert tuple(found[6])[1:] == (0, 0, 0, 0, 0, None, None)


def test_pairings_that_cannot_work(spark, folder):
    assert sorted(map(tuple, pairs.pairing_validation(spark, folder).collect())) == [
        (4, "no_joined_month"), (4, "unknown_series"), (5, "no_joined_month"), (5, "unknown_instrument"), (6, "no_joined_month")]


def test_gaps_between_months(spark, folder):
    found = {r.symbol: tuple(r)[2:] for r in bar_jobs.monthly_bars_gap_report(spark, folder).select(
        "exchange_code", "symbol", "n_months", "n_empty", "n_null_close", "longest_gap", "first_gap").collect()}
    assert found == {"GAP": (7, 3, 3, 2, month(2)), "SAME": (18, 0, 0, 0, None), "NEXT": (18, 0, 0, 0, None)}


def test_days_delivered_twice(spark, folder):
    found = {r.trade_date.day: r for r in curation.duplicate_bar_report(spark, folder).collect()}
    assert {day: (r.symbol, r.n_rows, r.n_distinct, r.values_changed) for day, r in found.items()} == {
        15: ("GAP", 2, 1, False), 16: ("GAP", 2, 2, True)}
    assert (found[16].first_received, found[16].last_received) == (SEEN, dt.datetime(2024, 2, 1))


def test_revised_readings(spark, folder):
    found = {r.period: (r.first_value, r.latest_value, r.revision) for r in curation.reading_revisions(spark, folder).collect()}
    assert found == {month(0): (50.0, 51.5, 1.5), month(1): (None, 52.0, None)}
    stats = {r.series_id: tuple(r)[1:] for r in curation.revision_stats(spark, folder).collect()}
    assert stats == {"R": (3, 2, 1.5, 1.5), "S": (18, 0, None, None)}


def test_days_until_publication(spark, folder):
    lags = {r.series_id: tuple(r)[1:] for r in curation.release_lag_stats(spark, folder).collect()}
    # Month ends 31 January, 29 February and 30 April; published on 5 February, 10 March and 30 September.
    assert lags["R"] == (3, 5, 10.0, 153, 1)


def test_series_that_went_stale(spark, folder):
    found = {r.series_id: tuple(r)[1:] for r in curation.stale_series(spark, folder, dt.date(2021, 8, 31)).collect()}
    assert found == {"S": (month(17), 2, False), "R": (month(3), 16, True), "EMPTY": (None, None, True)}
    starts = {r.series_id: tuple(r)[1:] for r in curation.coverage_start(spark, folder).collect()}
    assert starts == {"S": (month(0), month(17)), "R": (month(3), month(3))}
