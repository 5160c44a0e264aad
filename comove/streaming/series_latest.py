"""Each series' latest month, value, previous value and change, from a stream.

Micro-batches are merged into the release ledger (see
``plans.curation.upsert_readings``); the latest and previous months are then
read off the curated readings with one window per series.  Replaying a
micro-batch leaves the ledger unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comove.functions.exprs import stable_round
from comove.operators import curate
from comove.operators import series as ser
from comove.plans.curation import upsert_readings
from comove.session import input_state_path
from comove.sources import store
from comove.sources.tables import SCHEMAS, stream_path
from comove.streaming.monthly_bars import file_stream


def latest_per_series(curated: DataFrame) -> DataFrame:
    prev = curated.select(
        "series_id", "period", "value",
        ser.previous("period", ["series_id"]).alias("prev_period"),
        ser.previous("value", ["series_id"]).alias("prev_value"))
    latest = ser.nth_latest(prev, 1, ["series_id"])
    return latest.select("series_id", "period", "value", "prev_period", "prev_value",
                         stable_round(F.col("value") - F.col("prev_value")).alias("delta"))


def merge_readings(spark: SparkSession, folder: str, state_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Merge the readings that are new in ``folder`` into the release ledger; return the ledger."""
    ledger = f"{state_dir}/ledger"

    def merge(batch: DataFrame, _batch_id: int) -> None:
        if not batch.isEmpty():
            upsert_readings(batch, ledger)

    stream = file_stream(spark, "indicator_readings", folder, files_per_trigger)
    query = (stream.writeStream.foreachBatch(merge)
             .option("checkpointLocation", f"{state_dir}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    releases = store.read_partitioned(spark, ledger)
    if releases is None:
        return curate.reading_releases(spark.createDataFrame([], SCHEMAS["indicator_readings"]))
    return releases.drop("_year")


def run_series_latest(spark: SparkSession, folder: str, state_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    return latest_per_series(curate.curate_readings(merge_readings(spark, folder, state_dir, files_per_trigger)))


def stream_series_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest month per series maintained from the readings stream."""
    source = stream_path(data_dir, "indicator_readings")
    state = store.state_folder(spark, input_state_path(spark, "stream_series_latest", data_dir), [source], may_grow=True)
    return run_series_latest(spark, source, state)
