"""Approximate aggregates against exact brute force; learned models on made-up data."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from comove.operators import stats
from comove.plans import bars as bar_jobs
from comove.plans import pairs as pair_jobs
from comove.plans.learning import (direction_classifier, direction_examples, fit_direction_model,
                                   instrument_return_clusters)
from comove.plans import inputs


def test_approx_distinct_within_five_percent(spark, medium_dir):
    approx = {r.period: r for r in bar_jobs.approx_distinct_instruments(spark, medium_dir).collect()}
    b = inputs.bars(spark, medium_dir)
    exact = b.groupBy(F.trunc("trade_date", "month").alias("period")).agg(
        F.count_distinct("exchange_code", "symbol").alias("n"), F.count(F.lit(1)).alias("bars")).collect()
    assert len(exact) == len(approx)
    for r in exact:
        a = approx[r.period]
        assert abs(a.n_instruments_approx - r.n) <= 0.05 * r.n and a.n_bars == r.bars


def test_approx_return_quantiles_rank_error(spark, medium_dir):
    got = bar_jobs.approx_return_quantiles(spark, medium_dir).collect()
    returns = bar_jobs.monthly_return(spark, medium_dir).where(F.col("return_pct").isNotNull())
    values = {}
    for r in returns.select("exchange_code", "return_pct").collect():
        values.setdefault(r.exchange_code, []).append(r.return_pct)
    for r in got:
        vals = sorted(values[r.exchange_code])
        n = len(vals)
        assert r.n_values == n
        lo = sum(v < r.value for v in vals)
        hi = sum(v <= r.value for v in vals)
        target = r.q * n
        assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_approx_quantiles_on_skewed_groups(spark):
    # Made-up values: one key holds most rows.
    rows = [("hot", float(i)) for i in range(20000)] + [("cold", float(i)) for i in range(50)]
    df = spark.createDataFrame(rows, "k string, v double")
    got = {(r.k, r.q): r for r in stats.approx_quantiles(df, ["k"], "v", [0.5]).collect()}
    assert abs(got[("hot", 0.5)].value - 10000) <= 200 and got[("hot", 0.5)].n_values == 20000
    assert abs(got[("cold", 0.5)].value - 25) <= 2


def test_correlation_ranking_breaks_ties_by_pairing(spark, small_dir):
    ranked = pair_jobs.pair_correlation_ranking(spark, small_dir, k=10).collect()
    by_series = {}
    for r in ranked:
        by_series.setdefault(r.series_id, []).append(r)
    for rows in by_series.values():
        rows.sort(key=lambda r: r.rank)
        assert [r.rank for r in rows] == list(range(1, len(rows) + 1))
        keys = [(-r.rolling_corr, r.pair_id) for r in rows]
        assert keys == sorted(keys)


def test_direction_model_learns_a_plain_rule(spark):
    # Made-up examples: next month is up exactly when the indicator rose.
    rng = random.Random(11)
    rows = []
    for i in range(600):
        change = rng.uniform(-5, 5)
        rows.append((1, dt.date(1980 + i // 12, i % 12 + 1, 1), rng.gauss(0, 1), rng.gauss(0, 1), change,
                     rng.gauss(0, 3), rng.uniform(1, 5), rng.uniform(-1, 1), 1.0 if change > 0 else 0.0,
                     "train" if i < 450 else "test"))
    cols = ("pair_id bigint, period date, indicator_z double, close_z double, indicator_pct_change double, "
            "return_pct double, range_pct double, rolling_corr double, label double, split string")
    scored = fit_direction_model(spark.createDataFrame(rows, cols))
    test = scored.where(F.col("split") == "test")
    accuracy = test.where(F.col("actual_up") == F.col("predicted_up")).count() / test.count()
    assert accuracy >= 0.9


def test_clusters_separate_two_made_up_groups(spark, scratch):
    # Made-up bars: two groups of instruments whose monthly closes move in opposite directions.
    from comove.sources.tables import SCHEMAS
    rows = []
    for g, sign in (("A", 1), ("B", -1)):
        for k in range(4):
            price = 100.0
            for m in range(40):
                price *= 1 + sign * (0.05 if m % 2 == 0 else -0.02) + 0.001 * k
                d = dt.date(2020 + m // 12, m % 12 + 1, 10)
                rows.append((f"{g}{k}", "XTST", d, price, price, price, price, 100, "v",
                             dt.datetime(2030, 1, 1)))
    # An instrument that stopped trading long before the others started.
    rows += [("OLD", "XTST", dt.date(2001, m, 10), 10.0 + m % 3, 13.0, 9.0, 10.0 + m % 3, 100, "v",
              dt.datetime(2030, 1, 1)) for m in range(1, 8)]
    folder = f"{scratch}/data"
    spark.createDataFrame(rows, SCHEMAS["daily_bars"]).write.parquet(f"{folder}/daily_bars.parquet")
    out = instrument_return_clusters(spark, folder, k=2).collect()
    cluster = {r.symbol: r.cluster for r in out}
    assert len({cluster[f"A{k}"] for k in range(4)}) == 1
    assert len({cluster[f"B{k}"] for k in range(4)}) == 1
    assert cluster["A0"] != cluster["B0"]
    assert len(out) == 9 and {r.n_returns for r in out if r.symbol == "OLD"} == {6}


def test_direction_label_is_the_next_calendar_month(spark):
    # Made-up features: March is missing, so February has no label, nor has the latest month.
    rows = [(1, dt.date(2020, m, 1), float(m), 10.0 * m, 1.0, r, 2.0, 0.5) for m, r in ((1, 1.0), (2, 2.0), (4, -3.0), (5, 4.0))]
    table = spark.createDataFrame(rows, "pair_id long, period date, indicator double, close double, "
                                        "indicator_pct_change double, return_pct double, range_pct double, rolling_corr double")
    found = {r.period.month: r for r in direction_examples(table).collect()}
    assert {m: r.label for m, r in found.items()} == {1: 1.0, 2: None, 4: 1.0, 5: None}
    # The first month has nothing to be compared with; the second is one deviation of two values above their mean.
    assert found[1].indicator_z == 0.0 and abs(found[2].indicator_z - 0.5 ** 0.5) < 1e-12


def test_every_latest_month_gets_a_direction(spark, small_dir):
    scored = direction_classifier(spark, small_dir)
    latest = scored.groupBy("pair_id").agg(F.max_by("predicted_up", "period").alias("up"), F.max_by("split", "period").alias("split"))
    assert {(r.split, r.up is None) for r in latest.collect()} == {("latest", False)}
    assert scored.where("split = 'train'").count() > 0 and scored.where("split = 'test'").count() > 0
