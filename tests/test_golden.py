"""Hand-checked cases: resampling with gaps, pairing features, coverage, edges."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from comove.functions.exprs import fixed_text, grouped_text, stable_round
from comove.operators import curate, series
from comove.operators import features as feat
from comove.operators import resample as rs
from comove.plans.curation import coverage
from comove.plans.features import diff_snapshots
from tests.helpers import D, bars, by_key, months, pairings, readings

NAN = float("nan")


def _approx(a, b, tol=1e-4):
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) <= tol


# --------------------------------------------------------------------------- resampling

RESAMPLE_ROWS = [
    (D(2019, 12, 31), 90.0, 95.0, 89.0, 94.0, 500),
    (D(2020, 1, 2), 100.0, 104.0, 99.0, 103.0, 1000),
    (D(2020, 1, 31), 103.0, 110.0, 101.0, 108.0, 3000),
    (D(2020, 2, 3), None, 109.0, 100.0, 102.0, 2000),
    (D(2020, 2, 14), 102.0, 105.0, 96.0, 99.0, None),
    (D(2020, 2, 28), 99.0, 101.0, 90.0, None, 4000),
    (D(2020, 4, 1), 95.0, 120.0, 95.0, 118.8, 5000),
]


def _cutoff_months(spark, rows, cutoff=D(2020, 1, 1)):
    curated = curate.curate_bars(bars(spark, rows))
    cuts = spark.createDataFrame([("XTST", "TEST", cutoff)], "exchange_code string, _symbol_key string, cutoff date")
    months_df = feat.bar_months_from_cutoffs(curated, cuts)
    months_df = rs.forward_filled_return(months_df, ["exchange_code", "_symbol_key", "cutoff"])
    return by_key(months_df.collect())


def test_resample_with_nulls_and_empty_month(spark):
    got = _cutoff_months(spark, RESAMPLE_ROWS)
    assert sorted(got) == [D(2020, 1, 1), D(2020, 2, 1), D(2020, 3, 1), D(2020, 4, 1)]
    jan, feb, mar, apr = (got[m] for m in sorted(got))
    assert (jan.open, jan.high, jan.low, jan.close) == (100.0, 110.0, 99.0, 108.0)
    assert jan.avg_close == 105.5 and jan.avg_volume == 2000.0 and jan.return_pct is None
    assert _approx(jan.range_pct, 11.1111)
    assert (feb.open, feb.high, feb.low, feb.close) == (102.0, 109.0, 90.0, 99.0)
    assert feb.avg_close == 100.5 and feb.avg_volume == 3000.0
    assert _approx(feb.return_pct, -8.3333) and _approx(feb.range_pct, 21.1111)
    assert feb.period_end == D(2020, 2, 29)
    assert mar.n_days == 0 and mar.close is None and mar.return_pct is None and mar.range_pct is None
    assert _approx(mar.return_pct_pad, 0.0)
    assert apr.return_pct is None and _approx(apr.return_pct_pad, 20.0) and _approx(apr.range_pct, 26.3158)


def test_cutoff_inside_a_month_reaggregates_that_month(spark):
    got = _cutoff_months(spark, RESAMPLE_ROWS, cutoff=D(2020, 1, 15))
    jan = got[D(2020, 1, 1)]
    # Only the 31 January bar is on or after the cutoff.
    assert (jan.open, jan.close, jan.n_days, jan.avg_volume) == (103.0, 108.0, 1, 3000.0)
    assert jan.return_pct is None


def test_resample_by_quarter_and_year(spark):
    curated = curate.curate_bars(bars(spark, RESAMPLE_ROWS))
    q = by_key(rs.resample(curated, unit="quarter", with_return=True).collect())
    assert sorted(q) == [D(2019, 10, 1), D(2020, 1, 1), D(2020, 4, 1)]
    assert q[D(2020, 1, 1)].close == 99.0 and q[D(2020, 1, 1)].period_end == D(2020, 3, 31)
    assert _approx(q[D(2020, 1, 1)].return_pct, (99.0 / 94.0 - 1) * 100)
    y = by_key(rs.resample(curated, unit="year", with_return=True).collect())
    assert y[D(2020, 1, 1)].open == 100.0 and y[D(2020, 1, 1)].close == 118.8


def test_nan_is_missing_and_zero_low_gives_null(spark):
    rows = [(D(2020, 1, 2), NAN, 10.0, 0.0, NAN, 10), (D(2020, 1, 3), 5.0, 10.0, 1.0, 6.0, 20)]
    m = rs.with_range_pct(rs.resample(curate.curate_bars(bars(spark, rows)))).collect()[0]
    assert m.open == 5.0 and m.close == 6.0 and m.avg_close == 6.0
    assert m.low == 0.0 and m.range_pct is None


def test_latest_delivery_wins_whole_row(spark):
    rows = [
        (D(2020, 1, 2), 1.0, 2.0, 0.5, 1.5, 100, D(2020, 1, 2)),
        (D(2020, 1, 2), 1.0, 2.0, 0.5, 1.5, 100, D(2020, 1, 2)),  # exact repeat
        (D(2020, 1, 2), None, 3.0, 0.4, 2.5, None, D(2020, 3, 1)),  # later correction
    ]
    raw = bars(spark, [(*r[:6], dt.datetime.combine(r[6], dt.time())) for r in rows], symbol=" test ")
    out = curate.curate_bars(raw).collect()
    assert len(out) == 1
    r = out[0]
    assert r.symbol == "TEST" and r.open is None and r.volume is None and r.close == 2.5


# --------------------------------------------------------------------------- pairing features

G2_INDICATOR = [80, 82, 78, 85, 90, 88, 84, 86, 91, 95, 93, 89, 92, 96]
G2_CLOSE = [100, 104, 101, 108, 112, 115, 110, 109, 118, 121, 125, 120, 119, 130]
G2_EXPECTED = {
    # period index: (return_pct, indicator_z, close_z, indicator_pct_change, rolling_corr)
    0: (None, -1.41, -1.5268, None, None),
    1: (4.0, -1.0478, -1.0815, 2.5, None),
    2: (-2.8846, -1.7722, -1.4155, -4.878, None),
    5: (2.6786, 0.0388, 0.1431, -2.2222, 0.9392),
    6: (-4.3478, -0.6856, -0.4135, -4.5455, 0.9189),
    12: (-0.8333, 0.7632, 0.5885, 3.3708, 0.9274),
    13: (9.2437, 1.4876, 1.8131, 4.3478, 0.9273),
}


def _g2_features(spark, drop_month=None):
    periods = months(D(2020, 1, 1), 14)
    bar_rows = [(p.replace(day=15), float(c), float(c), float(c), float(c), 1000)
                for p, c in zip(periods, G2_CLOSE)]
    reading_rows = [(p, float(v)) for p, v in zip(periods, G2_INDICATOR) if p != drop_month]
    pairs = pairings(spark, [(1, "S1", "XTST", "TEST", D(2020, 1, 1))])
    table = feat.feature_table(pairs, curate.curate_readings(curate.reading_releases(readings(spark, reading_rows))),
                               curate.curate_bars(bars(spark, bar_rows)))
    return table, periods


def test_fourteen_month_features(spark):
    table, periods = _g2_features(spark)
    rows = by_key(table.collect())
    assert len(rows) == 14
    for i, expected in G2_EXPECTED.items():
        r = rows[periods[i]]
        got = (r.return_pct, r.indicator_z, r.close_z, r.indicator_pct_change, r.rolling_corr)
        for g, e in zip(got, expected):
            assert _approx(g, e), (periods[i], got, expected)
    assert all(rows[periods[i]].rolling_corr is None for i in range(5))


def test_kpis_and_ranges_read_finished_values(spark):
    table, periods = _g2_features(spark)
    latest = series.latest_delta(table, {"indicator": "indicator_delta",
                                         "indicator_pct_change": "pct_change_delta"}).collect()[0]
    assert latest.indicator == 96.0 and latest.indicator_delta == 4.0
    assert _approx(latest.pct_change_delta, 0.977)
    delta_text = spark.createDataFrame([(latest.pct_change_delta,)], "d double").select(
        fixed_text("d", 1, " vs last month").alias("t")).collect()[0].t
    assert delta_text == "1.0 vs last month"
    text = table.where(F.col("period") == periods[-1]).select(
        fixed_text("indicator", 1).alias("i"), fixed_text("return_pct", 1, "% this month").alias("r"),
        fixed_text("rolling_corr", 2).alias("c"), grouped_text("close").alias("k")).collect()[0]
    assert (text.i, text.r, text.c, text.k) == ("96.0", "9.2% this month", "0.93", "130")
    narrowed = series.period_range(table, D(2020, 6, 1), D(2020, 8, 1)).collect()
    assert [r.period for r in sorted(narrowed, key=lambda r: r.period)] == periods[5:8]
    full = by_key(table.collect())
    for r in narrowed:
        assert r == full[r.period]
    assert series.period_range(table, D(2020, 8, 1), D(2020, 6, 1)).count() == 0


def test_return_before_join_and_change_after_join(spark):
    table, periods = _g2_features(spark, drop_month=D(2020, 3, 1))
    april = by_key(table.collect())[periods[3]]
    assert _approx(april.return_pct, 6.9307)
    assert _approx(april.indicator_pct_change, 3.6585)


def test_constant_series_gives_null_scores_without_error(spark):
    periods = months(D(2020, 1, 1), 12)
    aligned = spark.createDataFrame([(1, p, 5.0, 7.0) for p in periods],
                                    "pair_id bigint, period date, indicator double, close double")
    out = aligned.select(feat.zscore("indicator").alias("z"),
                         feat.rolling_corr("indicator", "close").alias("c")).collect()
    assert all(r.z is None and r.c is None for r in out)


def test_correlation_counts_complete_pairs(spark):
    periods = months(D(2020, 1, 1), 6)
    rows = [(1, p, float(i), float(i * i) if i != 2 else None) for i, p in enumerate(periods)]
    aligned = spark.createDataFrame(rows, "pair_id bigint, period date, indicator double, close double")
    out = aligned.select("period", feat.rolling_corr("indicator", "close").alias("c")).collect()
    assert all(r.c is None for r in out)


@pytest.mark.parametrize("value,expected", [(0.03125, 0.0312), (0.00015, 0.0001), (1.00005, 1.0001),
                                            (-0.00001, 0.0), (None, None)])
def test_stable_round(spark, value, expected):
    r = spark.createDataFrame([(value,)], "x double").select(stable_round("x").alias("r")).collect()[0].r
    assert r == expected
    if r is not None:
        assert math.copysign(1.0, r) == math.copysign(1.0, expected)


def test_text_rounding_is_half_even_on_binary_value(spark):
    df = spark.createDataFrame([(0.25, 5000.5, -1234567.891)], "a double, b double, c double")
    r = df.select(fixed_text("a", 1).alias("a"), grouped_text("b").alias("b"),
                  grouped_text("c").alias("c"), fixed_text(F.lit(None).cast("double"), 1).alias("n")).collect()[0]
    assert (r.a, r.b, r.c, r.n) == ("0.2", "5,000", "-1,234,568", None)


def test_single_row_pairing_has_null_deltas(spark):
    table = spark.createDataFrame([(1, D(2020, 1, 1), 5.0, 1.0)],
                                  "pair_id bigint, period date, indicator double, indicator_pct_change double")
    r = series.latest_delta(table, {"indicator": "d1", "indicator_pct_change": "d2"}).collect()[0]
    assert r.d1 is None and r.d2 is None


# --------------------------------------------------------------------------- coverage and refresh

def test_coverage_start_ignores_null_rows(spark):
    values = [90, None, None, 84, None, 83, 84, 79]
    periods = months(D(1977, 8, 1), 8)
    df = spark.createDataFrame([("S", p, None if v is None else float(v)) for p, v in zip(periods, values)],
                               "series_id string, period date, value double")
    r = coverage(df, ["series_id"], "value").collect()[0]
    assert r.coverage_start == D(1978, 1, 1) and r.last_valid == D(1978, 3, 1)
    assert df.where(F.col("value").isNull()).count() == 3
    r2 = coverage(df.where(F.col("value").isNotNull()), ["series_id"], "value").collect()[0]
    assert r2.coverage_start == r.coverage_start


def test_refresh_reports_real_changes_only(spark):
    schema = "pair_id bigint, period date, v double"
    old = spark.createDataFrame([(1, D(2020, 1, 1), 1.2346), (1, D(2020, 2, 1), None), (1, D(2020, 3, 1), None),
                                 (1, D(2020, 5, 1), 4.0)], schema)
    new = spark.createDataFrame([(1, D(2020, 1, 1), 1.23460001), (1, D(2020, 2, 1), None),
                                 (1, D(2020, 3, 1), 2.0), (1, D(2020, 4, 1), 3.0)], schema)
    new = new.withColumn("v", stable_round("v"))
    got = {(r.period, r.change) for r in diff_snapshots(old, new, values=("v",)).collect()}
    assert got == {(D(2020, 3, 1), "changed"), (D(2020, 4, 1), "added"), (D(2020, 5, 1), "removed")}
    assert diff_snapshots(new, new, values=("v",)).isEmpty()
