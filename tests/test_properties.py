"""Properties: order and partitioning never matter, keys are independent, laws hold."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from comove.functions.exprs import stable_round
from comove.operators import curate
from comove.operators import features as feat
from comove.plans import features as feature_jobs
from comove.plans import inputs
from tests.helpers import D, months

SETTINGS = dict(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_row_order_and_partitioning_do_not_matter(spark, small_dir):
    base = feature_jobs.features(spark, small_dir)
    pairings = inputs.pairings(spark, small_dir).orderBy(F.rand(1)).repartition(3)
    readings = inputs.raw(spark, small_dir, "indicator_readings").orderBy(F.rand(2)).repartition(5)
    bars = inputs.raw(spark, small_dir, "daily_bars").orderBy(F.rand(3)).repartition(7)
    shuffled = feat.feature_table(pairings, curate.curate_readings(curate.reading_releases(readings)),
                                  curate.curate_bars(bars))
    assert _rows(shuffled) == _rows(base)


def test_keyed_run_equals_separate_runs(spark, small_dir):
    base = feature_jobs.features(spark, small_dir)
    pairings = inputs.pairings(spark, small_dir)
    readings, bars = inputs.readings(spark, small_dir), inputs.bars(spark, small_dir)
    for row in pairings.select("pair_id").collect():
        one = feat.feature_table(pairings.where(F.col("pair_id") == row.pair_id), readings, bars)
        assert _rows(one) == _rows(base.where(F.col("pair_id") == row.pair_id))


@settings(**SETTINGS)
@given(st.lists(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False), min_size=1, max_size=30))
def test_rounding_is_idempotent(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    once = df.select(stable_round("x").alias("x"))
    twice = once.select(stable_round("x").alias("x"))
    assert once.collect() == twice.collect()


@settings(**SETTINGS)
@given(st.lists(st.tuples(st.one_of(st.none(), st.floats(50, 150)), st.one_of(st.none(), st.floats(50, 150))),
                min_size=2, max_size=40))
def test_scores_and_correlations_obey_their_laws(spark, pairs_list):
    periods = months(D(2000, 1, 1), len(pairs_list))
    rows = [(1, p, x, y) for p, (x, y) in zip(periods, pairs_list)]
    df = spark.createDataFrame(rows, "pair_id bigint, period date, indicator double, close double")
    out = df.select(feat.zscore("indicator").alias("z"),
                    feat.rolling_corr("indicator", "close").alias("c"),
                    feat.rolling_corr("close", "indicator").alias("c_swapped")).collect()
    zs = [r.z for r in out if r.z is not None]
    if len(zs) >= 2:
        mean = sum(zs) / len(zs)
        var = sum((z - mean) ** 2 for z in zs) / (len(zs) - 1)
        assert abs(mean) < 1e-9 and abs(var - 1) < 1e-9
    for r in out:
        assert (r.c is None) == (r.c_swapped is None)
        if r.c is not None:
            assert -1 - 1e-9 <= r.c <= 1 + 1e-9 and abs(r.c - r.c_swapped) < 1e-9
