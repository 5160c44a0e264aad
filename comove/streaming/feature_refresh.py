"""The feature table kept current from reading and delivery streams.

Two streams feed the curated stores (the readings ledger and the curated
bars).  After each micro-batch, the pairings whose series or instrument
received rows are rebuilt from the current stores and their rows replace
the published ones whole; all other pairings keep their files untouched.

The published table is partitioned by a hash bucket of ``pair_id``.  Each
rebuild carries a generation number; within a rewritten bucket only the
newest generation of each pairing survives, and a marker row per rebuilt
pairing makes a pairing that lost all rows disappear too.  Merges are
idempotent, so a micro-batch replayed from the checkpoint is harmless.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comove.operators import curate
from comove.operators import features as feat
from comove.plans.curation import upsert_bars, upsert_readings
from comove.session import input_state_path
from comove.sources import store
from comove.sources.tables import read_table, stream_path
from comove.streaming.monthly_bars import file_stream

BUCKETS = 64


def _generation() -> int:
    return time.time_ns()


def rebuild_pairings(spark: SparkSession, affected: DataFrame, readings_ledger: str, bars_path: str,
                     features_path: str) -> None:
    """Recompute the affected pairings and replace their published rows whole."""
    ledger = store.read_partitioned(spark, readings_ledger)
    stored_bars = store.read_partitioned(spark, bars_path)
    readings = None
    if ledger is not None and stored_bars is not None:
        readings = curate.curate_readings(ledger.drop("_year"))
    gen = F.lit(_generation())
    bucket = F.pmod(F.col("pair_id"), F.lit(BUCKETS)).cast("int")
    markers = affected.select("pair_id", *[F.lit(None).cast(f.dataType).alias(f.name)
                                           for f in _feature_schema(spark).fields if f.name != "pair_id"])
    rows = markers
    if readings is not None:
        bars = stored_bars.drop("_year")
        rows = feat.feature_table(affected, readings, bars).unionByName(markers)
    rows = rows.withColumn("_gen", gen).withColumn("_bucket", bucket)

    def merge(r: DataFrame) -> DataFrame:
        newest = F.max("_gen").over(Window.partitionBy("pair_id"))
        kept = r.withColumn("_newest", newest).where(F.col("_gen") == F.col("_newest")).drop("_newest")
        return kept.where(F.col("period").isNotNull())

    store.upsert_partitions(store.stored(rows, "rebuilt_pairings"), features_path, "_bucket", merge)


def _feature_schema(spark: SparkSession):
    cols = ", ".join([
        "pair_id bigint", "series_id string", "exchange_code string", "symbol string", "period date",
        *[f"{c} double" for c in feat.FEATURE_VALUES]])
    return spark.createDataFrame([], cols).schema


def run_feature_refresh(spark: SparkSession, pairings: DataFrame, readings_source: str, bars_source: str,
                        state_dir: str,
                        files_per_trigger: int | None = None) -> DataFrame:
    """Run both streams over the files available now; return the published table.

    Each source is a folder of files or a pattern.  Running again with the
    same ``state_dir`` resumes from the checkpoints.
    """
    ledger, bars_path = f"{state_dir}/ledger", f"{state_dir}/bars"
    features_path = f"{state_dir}/features"
    pairs = pairings.select("pair_id", "series_id", "exchange_code", "symbol", "since_date", "created_at")

    def on_readings(batch: DataFrame, _batch_id: int) -> None:
        if batch.isEmpty():
            return
        upsert_readings(batch, ledger)
        touched = batch.select("series_id").distinct()
        rebuild_pairings(spark, pairs.join(touched, "series_id", "left_semi"), ledger, bars_path, features_path)

    def on_bars(batch: DataFrame, _batch_id: int) -> None:
        if batch.isEmpty():
            return
        upsert_bars(batch, bars_path)
        touched = curate.normalize_bars(batch).select("exchange_code", "symbol").distinct()
        keyed = pairs.withColumn("_sym", F.upper(F.trim("symbol")))
        affected = keyed.join(touched.withColumnRenamed("symbol", "_sym"), ["exchange_code", "_sym"],
                              "left_semi").drop("_sym")
        rebuild_pairings(spark, affected, ledger, bars_path, features_path)

    def run(table, source, handler, name):
        stream = file_stream(spark, table, source, files_per_trigger)
        q = (stream.writeStream.foreachBatch(handler)
             .option("checkpointLocation", f"{state_dir}/checkpoint_{name}")
             .trigger(availableNow=True).start())
        q.awaitTermination()

    run("indicator_readings", readings_source, on_readings, "readings")
    run("daily_bars", bars_source, on_bars, "bars")
    table = store.read_partitioned(spark, features_path)
    if table is None:
        return spark.createDataFrame([], _feature_schema(spark))
    return table.select(*feat.FEATURE_COLUMNS)


def stream_feature_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature table maintained from the readings and deliveries streams."""
    sources = [stream_path(data_dir, "indicator_readings"), stream_path(data_dir, "daily_bars")]
    # Changed pairings concern all published rows, so they start a new state.
    pairings = store.state_folder(spark, input_state_path(spark, "stream_feature_refresh", data_dir),
                                  [stream_path(data_dir, "pairings")], may_grow=False)
    state = store.state_folder(spark, pairings, sources, may_grow=True)
    return run_feature_refresh(spark, read_table(spark, data_dir, "pairings"), *sources, state)
