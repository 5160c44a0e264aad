"""Batches, restarts and streams converge to the one-pass result."""

from __future__ import annotations

import os
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from comove.operators import curate
from comove.operators import resample as rs
from comove.plans import bars as bar_jobs
from comove.plans import curation
from comove.plans import features as feature_jobs
from comove.plans.curation import upsert_bars, upsert_readings
from comove.plans import inputs
from comove.sources import store
from comove.sources.tables import read_table
from comove.streaming import series_latest
from comove.streaming.feature_refresh import run_feature_refresh, stream_feature_refresh


def _rows(df, cols=None):
    cols = cols or df.columns
    return sorted(tuple(r) for r in df.select(*cols).collect())


def _split_files(df, folder: str, n: int, column: str):
    """Land ``df`` as ``n`` flat Parquet files split by ``column`` (newest first)."""
    os.makedirs(folder, exist_ok=True)
    ranked = df.withColumn("_b", F.ntile(n).over(Window.orderBy(F.desc(column))))
    paths = []
    for b in range(1, n + 1):
        path = f"{folder}/part_{b}.parquet"
        pq.write_table(ranked.where(F.col("_b") == b).drop("_b").toArrow(), path)
        paths.append(path)
    return paths


def test_reading_batches_in_any_order_and_reruns(spark, small_dir, scratch):
    raw = read_table(spark, small_dir, "indicator_readings")
    one_pass = curate.curate_readings(curate.reading_releases(raw))
    a, b = raw.randomSplit([0.5, 0.5], seed=3)
    ledger = os.path.join(scratch, "ledger")
    upsert_readings(b, ledger)
    upsert_readings(a, ledger)
    merged = upsert_readings(b, ledger)  # rerun of a batch changes nothing
    assert _rows(merged) == _rows(one_pass.select(*merged.columns))


def test_bar_batches_in_any_order_and_reruns(spark, small_dir, scratch):
    raw = read_table(spark, small_dir, "daily_bars")
    one_pass = curate.curate_bars(raw)
    a, b, c = raw.randomSplit([0.3, 0.3, 0.4], seed=5)
    path = os.path.join(scratch, "bars")
    for batch in (c, a, b, a):
        table = upsert_bars(batch, path)
    assert _rows(table) == _rows(one_pass.select(*table.columns))


def test_monthly_upsert_equals_one_pass(spark, small_dir):
    expected = bar_jobs.resample_monthly(spark, small_dir)
    got = bar_jobs.upsert_monthly_bars(spark, small_dir, n_batches=3)
    assert _rows(got) == _rows(expected.select(*got.columns))


def test_stream_series_latest(spark, small_dir, scratch):
    raw = read_table(spark, small_dir, "indicator_readings")
    src = os.path.join(scratch, "src")
    _split_files(raw, src, 2, "released_at")
    got = series_latest.run_series_latest(spark, src, os.path.join(scratch, "state"), files_per_trigger=1)
    curated = curate.curate_readings(curate.reading_releases(raw))
    expected = series_latest.latest_per_series(curated)
    assert _rows(got) == _rows(expected)


def test_stream_feature_refresh_converges(spark, small_dir, scratch):
    readings_src, bars_src = os.path.join(scratch, "r"), os.path.join(scratch, "b")
    _split_files(read_table(spark, small_dir, "indicator_readings"), readings_src, 2, "released_at")
    _split_files(read_table(spark, small_dir, "daily_bars"), bars_src, 2, "received_at")
    got = run_feature_refresh(spark, read_table(spark, small_dir, "pairings"), readings_src, bars_src,
                              os.path.join(scratch, "state"), files_per_trigger=1)
    expected = feature_jobs.features(spark, small_dir)
    assert _rows(got) == _rows(expected.select(*got.columns))


def test_resume_after_stop_equals_full_build(spark, small_dir, scratch, monkeypatch):
    run_dir, built, plain = os.path.join(scratch, "run"), [], feature_jobs.feat.feature_table

    def stop_at_second(pairings, *args, **kwargs):
        if len(built) == 1:
            raise RuntimeError("stopped for the test")
        built.append({r.pair_id for r in pairings.select("pair_id").collect()})
        return plain(pairings, *args, **kwargs)

    expected = feature_jobs.features(spark, small_dir)
    monkeypatch.setattr(feature_jobs.feat, "feature_table", stop_at_second)
    with pytest.raises(RuntimeError, match="stopped for the test"):
        feature_jobs.resume_feature_build(spark, small_dir, batch_size=2, run_dir=run_dir)
    later = []
    monkeypatch.setattr(feature_jobs.feat, "feature_table", lambda pairings, *args, **kwargs: (
        later.extend(r.pair_id for r in pairings.select("pair_id").collect()), plain(pairings, *args, **kwargs))[1])
    final = feature_jobs.resume_feature_build(spark, small_dir, batch_size=2, run_dir=run_dir)
    assert later and not built[0] & set(later)
    assert _rows(final) == _rows(expected.select(*final.columns))


def test_many_pairings_make_larger_batches_not_more(spark, small_dir, scratch, monkeypatch):
    calls, plain = [], feature_jobs.feat.feature_table
    expected = _rows(feature_jobs.features(spark, small_dir))
    monkeypatch.setattr(feature_jobs, "_MOST_BATCHES", 2)
    monkeypatch.setattr(feature_jobs.feat, "feature_table", lambda *args, **kwargs: (calls.append(args), plain(*args, **kwargs))[1])
    final = feature_jobs.resume_feature_build(spark, small_dir, batch_size=1, run_dir=os.path.join(scratch, "run"))
    assert _rows(final) == expected and len(calls) == 2


def test_a_batch_reads_only_the_years_it_touches(spark, small_dir, scratch, monkeypatch):
    raw = read_table(spark, small_dir, "daily_bars")
    bars, months, read = os.path.join(scratch, "bars"), os.path.join(scratch, "months"), []
    bar_jobs.merge_monthly_batch(raw, bars, months)
    plain, day = bar_jobs.rs.aggregate_bars, raw.agg(F.max("trade_date")).first()[0]
    monkeypatch.setattr(bar_jobs.rs, "aggregate_bars", lambda df, *args: (read.extend(df.inputFiles()), plain(df, *args))[1])
    bar_jobs.merge_monthly_batch(raw.where(F.col("trade_date") == F.lit(day)), bars, months)
    assert {f.split("_part=")[1].split("/")[0] for f in read if "_part=" in f} == {str(day.year)}


def test_one_day_rewrites_one_year_and_removed_rows_stay_removed(spark, small_dir, scratch):
    raw = read_table(spark, small_dir, "daily_bars")
    bars, months = os.path.join(scratch, "bars"), os.path.join(scratch, "months")
    bar_jobs.merge_monthly_batch(raw, bars, months)
    before = set(store.partition_paths(spark, months))
    day = raw.agg(F.max("trade_date")).first()[0]
    got = bar_jobs.merge_monthly_batch(raw.where(F.col("trade_date") == F.lit(day)), bars, months)
    assert len(before) > 1 and len(set(store.partition_paths(spark, months)) - before) == 1
    assert _rows(got) == _rows(bar_jobs.resample_monthly(spark, small_dir))
    base, row = os.path.join(scratch, "t"), spark.createDataFrame([(1, 5)], "p int, v int")
    store.upsert_partitions(row, base, "p", lambda r: r)
    assert store.upsert_partitions(row, base, "p", lambda r: r.where("v > 5")).count() == 0
    assert store.read_partitioned(spark, base) is None


def test_ingest_merges_only_new_files(spark, small_dir, scratch, monkeypatch):
    folder, merged, plain = os.path.join(scratch, "data"), [], store.upsert_partitions
    for name in ("daily_bars", "indicator_readings"):
        read_table(spark, small_dir, name).repartition(2).write.parquet(f"{folder}/{name}.parquet")

    def watched(batch, *args):
        merged.append(batch.count())
        return plain(batch, *args)

    monkeypatch.setattr(store, "upsert_partitions", watched)
    jobs = {"daily_bars": (curation.ingest_daily_bars, inputs.bars, "received_at"),
            "indicator_readings": (curation.ingest_indicator_readings, inputs.readings, "released_at")}
    for name, (ingest, expected, arrived) in jobs.items():
        first = _rows(ingest(spark, folder))
        assert len(merged) == 1 and _rows(ingest(spark, folder)) == first and len(merged) == 1
        # A made-up later delivery in a file of its own.
        time.sleep(0.05)
        (read_table(spark, small_dir, name).limit(1).withColumn(arrived, F.lit("2099-01-01 00:00:00").cast("timestamp_ntz"))
         .write.mode("append").parquet(f"{folder}/{name}.parquet"))
        wanted = expected(spark, folder)
        again = ingest(spark, folder)
        assert merged[1:] == [1] and _rows(again) == _rows(wanted.select(*again.columns)) != first
        merged.clear()


def test_ingest_goes_on_after_a_stop(spark, small_dir, scratch, monkeypatch):
    folder = os.path.join(scratch, "data")
    read_table(spark, small_dir, "daily_bars").write.parquet(f"{folder}/daily_bars.parquet")

    def stop(*args):
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as patched:
        patched.setattr(store, "upsert_partitions", stop)
        with pytest.raises(RuntimeError, match="stopped for the test"):
            curation.ingest_daily_bars(spark, folder)
    table = curation.ingest_daily_bars(spark, folder)
    assert _rows(table) == _rows(inputs.bars(spark, small_dir).select(*table.columns))


def test_unchanged_refresh_reports_nothing(spark, small_dir):
    table = feature_jobs.features(spark, small_dir)
    assert feature_jobs.diff_snapshots(table, table).isEmpty()


def test_features_as_of_after_every_row_equal_build(spark, small_dir):
    late = feature_jobs.features_as_of(spark, small_dir, as_of="2100-01-01 00:00:00")
    assert _rows(late) == _rows(feature_jobs.features(spark, small_dir))


def test_csv_round_trip_keeps_values_and_nulls(spark, small_dir, scratch):
    from comove.sources import csv as csvio
    table = feature_jobs.features(spark, small_dir)
    path = os.path.join(scratch, "csv")
    csvio.write_feature_csv(table, path)
    back = csvio.read_feature_csv(spark, path)
    assert _rows(back) == _rows(table.select(*back.columns))


def test_csv_with_blank_first_header_reads_period_by_position(spark, scratch):
    from comove.sources import csv as csvio
    path = os.path.join(scratch, "blank.csv")
    with open(path, "w") as f:
        f.write(",pair_id,indicator,rolling_corr\n2020-01,7,96.5,\n2020-02,7,,0.25\n")
    rows = sorted(csvio.read_feature_csv(spark, path).collect(), key=lambda r: r.period)
    assert [r.period.isoformat() for r in rows] == ["2020-01-01", "2020-02-01"]
    assert rows[0].pair_id == 7 and rows[0].indicator == 96.5 and rows[0].rolling_corr is None
    assert rows[1].indicator is None and rows[1].close is None and rows[1].rolling_corr == 0.25


def test_earlier_versions_stay_readable(spark, scratch):
    base = os.path.join(scratch, "table")
    first = spark.createDataFrame([(2020, 1, 1.0), (2021, 2, 2.0)], "y int, k int, v double")

    def upsert(batch):
        return store.upsert_partitions(batch, base, "y", lambda r: r.dropDuplicates(["y", "k"]))

    upsert(first)
    old_paths = store.partition_paths(spark, base)
    second = spark.createDataFrame([(2021, 3, 3.0)], "y int, k int, v double")
    current = upsert(second)
    assert sorted(tuple(r) for r in current.collect()) == [(2020, 1, 1.0), (2021, 2, 2.0), (2021, 3, 3.0)]
    # The version that was current before the second batch is untouched.
    before = spark.read.parquet(*old_paths)
    assert sorted(tuple(r) for r in before.select("y", "k", "v").collect()) == [(2020, 1, 1.0), (2021, 2, 2.0)]
    snap_base = os.path.join(scratch, "snapshots")
    p1 = store.write_snapshot(first, snap_base)
    p2 = store.write_snapshot(second, snap_base)
    assert store.latest_path(spark, snap_base) == p2
    assert spark.read.parquet(p1).count() == 2
