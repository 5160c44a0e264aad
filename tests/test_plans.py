"""Physical-plan properties the jobs rely on at scale."""

from __future__ import annotations

import contextlib
import io

from comove.plans import curation, features, pairs


def _formatted(df) -> str:
    df.collect()
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def _plan(df) -> str:
    df.collect()  # adaptive plans are final after execution
    return df._jdf.queryExecution().executedPlan().toString()


def test_instrument_and_date_filters_reach_the_scan(spark, small_dir):
    plan = _formatted(curation.scan_daily_bars(spark, small_dir))
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters")][0]
    assert "EqualTo(exchange_code,XIDX)" in pushed and "GreaterThanOrEqual(trade_date,1978-01-01)" in pushed


def test_reading_scan_prunes_columns(spark, small_dir):
    plan = _formatted(curation.scan_indicator(spark, small_dir))
    schema = [line for line in plan.splitlines() if line.startswith("ReadSchema")][0]
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters")][0]
    assert "note" not in schema and "status" not in schema
    assert "In(series_id, [CNFX_MAIN])" in pushed or "EqualTo(series_id,CNFX_MAIN)" in pushed


def test_feature_plan_has_no_python_and_combines_map_side(spark, small_dir):
    plan = _plan(features.features(spark, small_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan
    assert "partial_max(struct(received_at" in plan  # bar curation reduces before its shuffle
    assert "partial_min_by(open" in plan  # monthly measures combine before their shuffle


def test_pairing_windows_share_one_shuffle(spark, small_dir):
    plan = _plan(features.features(spark, small_dir))
    window_exchanges = [line for line in plan.splitlines()
                        if "Exchange hashpartitioning(pair_id" in line and "ENSURE_REQUIREMENTS" in line]
    assert len(window_exchanges) == 1


def test_top_k_is_limited_before_the_series_shuffle(spark, small_dir):
    plan = _plan(pairs.pair_correlation_ranking(spark, small_dir))
    assert "WindowGroupLimit [series_id" in plan and "Partial" in plan
